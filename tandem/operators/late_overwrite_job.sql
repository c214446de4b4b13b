SELECT l.key, l.fk, l.now AS left_value, r.now AS right_value, l.newest AS newest_left, r.newest AS newest_right,
       'lhs: (' || l.key || ',' || l.newest || '), rhs: (' || l.fk || ',' || r.newest || ')' AS corrected
FROM (
  SELECT key, fk, last(value ORDER BY seq) AS now, last(value ORDER BY "timestamp", seq) AS newest
  FROM (SELECT * EXCLUDE (key, value) FROM records) JOIN history USING ("partition", "offset") WHERE side = 'L' AND topic = 'fleet.vehicle-status' GROUP BY ALL
) l JOIN (
  SELECT fk, last(value ORDER BY seq) AS now, last(value ORDER BY "timestamp", seq) AS newest
  FROM (SELECT * EXCLUDE (key, value) FROM records) JOIN history USING ("partition", "offset") WHERE side = 'R' AND topic = 'fleet.depot-tariff' GROUP BY ALL
) r ON r.fk = l.fk
WHERE l.now <> l.newest OR r.now <> r.newest
