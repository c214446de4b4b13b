SELECT c.log_partition, c.log_offset, c.group_id, c.topic, c."partition", c.commit_ts, count(r."offset") AS lag,
       (epoch_us(c.commit_ts) - epoch_us(arg_min(r.arrival_time, r."offset"))) // 1000 AS lag_ms
FROM (SELECT DISTINCT * FROM committed_offsets WHERE committed_offset IS NOT NULL) c
LEFT JOIN arrived r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed_offset AND r.arrival_time <= c.commit_ts
GROUP BY c.log_partition, c.log_offset, c.group_id, c.topic, c."partition", c.commit_ts
