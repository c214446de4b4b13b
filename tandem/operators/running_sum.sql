SELECT "partition", "offset", key, value,
       CAST(((sum(value) OVER (PARTITION BY key ORDER BY arrival_time, "partition", "offset"
                               ROWS UNBOUNDED PRECEDING) + 2147483648) % 4294967296 + 4294967296) % 4294967296
            - 2147483648 AS INTEGER) AS total
FROM counters
