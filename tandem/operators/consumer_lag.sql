WITH pos AS (
  SELECT group_id, topic, "partition", arg_max_null(committed_offset, log_offset) AS committed_offset
  FROM committed_offsets GROUP BY ALL
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL
)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.end_offset, e.end_offset - p.committed_offset AS lag
FROM pos p LEFT JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
WHERE p.committed_offset IS NOT NULL
