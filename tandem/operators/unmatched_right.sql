SELECT r.fk, r.value AS right_value FROM right_state r
WHERE NOT EXISTS (SELECT 1 FROM history l WHERE l.side = 'L' AND l.fk = r.fk)
