SELECT key, arg_max('lhs: (' || key || ',' || left_value || '), rhs: (' || fk || ',' || right_value || ')', seq) AS result,
       max(seq) AS last_seq
FROM changelog GROUP BY key
