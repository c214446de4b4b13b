SELECT DISTINCT key, split_part(key, ':', 1) AS id, fk, split_part(key, ':', 1) || ':' || fk AS composed
FROM history WHERE side = 'L'
