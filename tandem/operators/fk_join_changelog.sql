SELECT *, 'lhs: (' || key || ',' || left_value || '), rhs: (' || fk || ',' || right_value || ')' AS result FROM changelog
