SELECT split_part(key, ':', 1) AS id, count(DISTINCT fk) AS fks, arg_max(fk, seq) AS latest_fk
FROM history WHERE side = 'L' GROUP BY 1 HAVING count(DISTINCT fk) >= 2
