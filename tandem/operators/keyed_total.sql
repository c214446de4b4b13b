SELECT key, CAST(((sum(value) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS total,
       count(*) AS records
FROM counters GROUP BY key
