SELECT topic, CAST(rank AS INTEGER) AS rank, key, records FROM (
  SELECT topic, key, records, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank
  FROM (SELECT topic, key, count(*) AS records FROM records WHERE key IS NOT NULL GROUP BY topic, key)
) WHERE rank <= 10
