SELECT key, arg_max('lhs: (' || key || ',' || left_value || '), rhs: (' || fk || ',' || right_value || ')', seq) AS result
FROM changelog GROUP BY key
