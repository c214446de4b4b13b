SELECT l.key, l.fk, l.value AS left_value FROM left_state l
WHERE NOT EXISTS (SELECT 1 FROM right_state r WHERE r.fk = l.fk)
