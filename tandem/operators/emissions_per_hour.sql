SELECT date_trunc('hour', h.arrival_time) AS hour, c.trigger_side, count(DISTINCT c.seq) AS records, count(*) AS emitted
FROM changelog c JOIN history h ON h.seq = c.seq
GROUP BY ALL
