SELECT topic, "partition", resume_offset, min(resume_offset) OVER (PARTITION BY topic) AS topic_min_offset
FROM (
  SELECT topic, "partition", arg_max(downstream_offset, ckpt_offset) AS resume_offset
  FROM mirror_checkpoints WHERE source_cluster = 'dc-north' AND group_id = 'fleet-join'
  GROUP BY topic, "partition"
)
