SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset, count(*) AS records,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM records GROUP BY topic, "partition"
