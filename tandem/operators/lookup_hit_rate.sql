SELECT q.client, count(*) AS requests, count(s.key) AS hits, count(s.key) / count(*) AS hit_rate
FROM lookup_requests q LEFT JOIN snapshot s ON q.key = s.key GROUP BY q.client
