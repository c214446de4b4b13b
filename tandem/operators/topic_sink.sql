SELECT encode(key) AS key,
       encode('lhs: (' || key || ',' || left_value || '), rhs: (' || fk || ',' || right_value || ')') AS value,
       'fleet.depot-join' AS topic
FROM changelog
