SELECT q.request_id, q.key, max(c.seq) FILTER (c.arrival_time < date_trunc('minute', q.requested_at)) AS answered_seq,
       count(c.seq) FILTER (c.arrival_time >= date_trunc('minute', q.requested_at) AND c.arrival_time < q.requested_at) AS newer_rows
FROM lookup_requests q LEFT JOIN (SELECT c.key, c.seq, h.arrival_time FROM changelog c JOIN history h ON h.seq = c.seq) c ON c.key = q.key
GROUP BY q.request_id, q.key
