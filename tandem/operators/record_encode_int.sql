SELECT key, encode(key) AS out_key,
       unhex(lpad(hex(CAST(sum(value) AS BIGINT) & 4294967295), 8, '0')) AS out_value
FROM counters GROUP BY key
