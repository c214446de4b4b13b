SELECT topic, "partition", "offset", previous_offset FROM (
  SELECT *, lag("offset") OVER w AS previous_offset, lag(key) OVER w AS pk, lag(value) OVER w AS pv,
         lag("timestamp") OVER w AS pt
  FROM records WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
) WHERE key IS NOT NULL AND value IS NOT NULL AND key = pk AND value = pv AND "timestamp" = pt
