SELECT trigger_side, trigger_partition, trigger_offset, key, encode(key) AS out_key,
       encode('lhs: (' || key || ',' || left_value || '), rhs: (' || fk || ',' || right_value || ')') AS out_value
FROM changelog
