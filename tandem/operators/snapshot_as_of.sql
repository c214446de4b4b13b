SELECT l.key, l.fk, l.value AS left_value, r.value AS right_value,
       'lhs: (' || l.key || ',' || l.value || '), rhs: (' || l.fk || ',' || r.value || ')' AS result
FROM (SELECT key, fk, arg_max(value, seq) AS value FROM history
      WHERE side = 'L' AND arrival_time < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY key, fk) l
JOIN (SELECT fk, arg_max(value, seq) AS value FROM history
      WHERE side = 'R' AND arrival_time < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY fk) r ON l.fk = r.fk
