SELECT CAST(t.ttl_days AS INTEGER) AS ttl_days,
       (SELECT count(*) FROM (SELECT max(arrival_time) AS written FROM history WHERE side = 'L' GROUP BY key)
        WHERE (SELECT max(arrival_time) FROM history) - written < to_days(CAST(t.ttl_days AS INTEGER))) AS left_keys,
       (SELECT count(*) FROM (SELECT max(arrival_time) AS written FROM history WHERE side = 'R' GROUP BY fk)
        WHERE (SELECT max(arrival_time) FROM history) - written < to_days(CAST(t.ttl_days AS INTEGER))) AS right_keys,
       count(*) FILTER (age < t.ttl_days * 86400000000) AS joined_rows,
       count(*) FILTER (age >= t.ttl_days * 86400000000) AS lost_rows
FROM range(1, 8) t(ttl_days) LEFT JOIN (
  SELECT epoch_us(l.arrival_time) - epoch_us(r.arrival_time) AS age
  FROM left_history l ASOF JOIN right_history r ON l.fk = r.fk AND l.seq > r.seq
  UNION ALL
  SELECT epoch_us(r.arrival_time) - epoch_us(l.arrival_time)
  FROM left_history l JOIN right_history r ON l.fk = r.fk AND r.seq > l.seq AND (l.next_seq IS NULL OR r.seq < l.next_seq)
) ON true
GROUP BY t.ttl_days
