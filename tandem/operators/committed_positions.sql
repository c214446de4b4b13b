SELECT group_id, topic, "partition", arg_max_null(committed_offset, log_offset) AS committed_offset,
       arg_max_null(commit_ts, log_offset) AS commit_ts
FROM committed_offsets GROUP BY ALL
HAVING arg_max_null(committed_offset, log_offset) IS NOT NULL
