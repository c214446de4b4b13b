SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS records FROM counters GROUP BY key
