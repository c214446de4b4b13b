SELECT l.fk, r.fk AS right_key, count(*) AS left_keys
FROM left_state l JOIN right_state r
  ON lower(regexp_replace(l.fk, '^[\s\x{85}\x{a0}\p{Z}]+|[\s\x{85}\x{a0}\p{Z}]+$', '', 'g')) = lower(regexp_replace(r.fk, '^[\s\x{85}\x{a0}\p{Z}]+|[\s\x{85}\x{a0}\p{Z}]+$', '', 'g'))
WHERE l.fk NOT IN (SELECT fk FROM right_state)
GROUP BY ALL
