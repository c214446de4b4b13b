SELECT topic, error, count(*) AS records FROM decoded WHERE error IS NOT NULL GROUP BY topic, error
