SELECT h.fk,
       (SELECT count(DISTINCT key) FROM history l WHERE l.side = 'L' AND l.fk = h.fk) AS left_keys,
       (SELECT count(*) FROM history r WHERE r.side = 'R' AND r.fk = h.fk) AS right_updates,
       (SELECT count(*) FROM changelog c WHERE c.fk = h.fk) AS emitted,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM changelog c
                 WHERE c.fk = h.fk AND c.trigger_side = 'R' GROUP BY c.seq)), 0) AS max_fanout
FROM (SELECT DISTINCT fk FROM history) h
