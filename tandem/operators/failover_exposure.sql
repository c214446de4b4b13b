WITH c AS (
  SELECT topic, "partition", arg_max_null(committed_offset, log_offset) AS committed_offset
  FROM committed_offsets WHERE group_id = 'fleet-join' GROUP BY ALL
), k AS (
  SELECT topic, "partition", arg_max(upstream_offset, ckpt_offset) AS checkpointed_offset
  FROM mirror_checkpoints WHERE group_id = 'fleet-join' AND source_cluster = 'dc-north' GROUP BY ALL
)
SELECT c.topic, c."partition", c.committed_offset, k.checkpointed_offset, c.committed_offset - k.checkpointed_offset AS reread
FROM c JOIN k ON k.topic = 'dc-north.' || c.topic AND k."partition" = c."partition"
WHERE c.committed_offset IS NOT NULL
