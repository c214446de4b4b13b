SELECT source_cluster, group_id, topic, "partition", arg_max(downstream_offset, ckpt_offset) AS resume_offset
FROM mirror_checkpoints GROUP BY ALL
