SELECT DISTINCT key_text AS key,
       CASE WHEN position(':' IN rtrim(key_text, ':')) > 0 THEN split_part(key_text, ':', 2) END AS fk
FROM decoded WHERE topic = 'fleet.vehicle-status' AND key_text IS NOT NULL
