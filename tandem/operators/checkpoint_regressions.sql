SELECT source_cluster, group_id, topic, "partition", ckpt_offset, previous_downstream_offset, downstream_offset FROM (
  SELECT *, lag(downstream_offset) OVER (PARTITION BY source_cluster, group_id, topic, "partition" ORDER BY ckpt_offset)
         AS previous_downstream_offset
  FROM (SELECT DISTINCT * FROM mirror_checkpoints)
) WHERE downstream_offset < previous_downstream_offset
