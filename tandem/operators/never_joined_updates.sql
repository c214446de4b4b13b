SELECT l.fk, count(*) AS left_updates, count(*) FILTER (NOT joined) AS never_joined,
       CAST(floor((epoch_us(any_value(first_right)) - epoch_us(arg_min(l.arrival_time, l.seq))) / 1000.0) AS BIGINT) AS wait_ms
FROM (
  SELECT *, EXISTS (SELECT 1 FROM right_history r WHERE r.fk = h.fk AND (h.next_seq IS NULL OR r.seq < h.next_seq)) AS joined
  FROM left_history h
) l LEFT JOIN (SELECT fk, arg_min(arrival_time, seq) AS first_right FROM right_history GROUP BY fk) f ON f.fk = l.fk
GROUP BY l.fk HAVING never_joined > 0
