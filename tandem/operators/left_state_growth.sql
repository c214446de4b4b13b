SELECT day, new_keys, sum(new_keys) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS held_keys
FROM (
  SELECT CAST(timezone('UTC', first_arrival) AS DATE) AS day, count(*) AS new_keys
  FROM (SELECT key, arg_min(arrival_time, seq) AS first_arrival FROM history WHERE side = 'L' GROUP BY key)
  GROUP BY ALL
)
