SELECT q.*, CASE WHEN resume_offset IS NOT NULL AND checkpoint_offset IS NOT NULL THEN (
         SELECT count(DISTINCT m."offset") FROM mirror_records m
         WHERE m.topic = 'dc-north.' || q.topic AND m."partition" = q."partition" AND m."offset" >= checkpoint_offset AND m."offset" < resume_offset) END AS repeats_avoided,
       CASE WHEN resume_offset IS NOT NULL AND checkpoint_offset IS NOT NULL THEN (
         SELECT count(DISTINCT m."offset") FROM mirror_records m
         WHERE m.topic = 'dc-north.' || q.topic AND m."partition" = q."partition" AND m."offset" >= resume_offset AND m."offset" < checkpoint_offset) END AS skips_avoided
FROM (
  SELECT p.group_id, p.topic, p."partition", p.committed_offset, coalesce(x.first_copy, e.end_offset) AS resume_offset, k.checkpoint_offset
  FROM (
    SELECT group_id, topic, "partition", last.o AS committed_offset
    FROM (SELECT group_id, topic, "partition", arg_max({'o': committed_offset}, log_offset) AS last FROM committed_offsets GROUP BY ALL)
    WHERE last.o IS NOT NULL
  ) p
  LEFT JOIN (
    SELECT group_id, s.topic, s."partition", committed_offset, min(m."offset") AS first_copy
    FROM (
      SELECT group_id, topic, "partition", last.o AS committed_offset
      FROM (SELECT group_id, topic, "partition", arg_max({'o': committed_offset}, log_offset) AS last FROM committed_offsets GROUP BY ALL)
    ) s
    JOIN records r ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.committed_offset
    JOIN mirror_records m ON m.topic = 'dc-north.' || r.topic AND m."partition" = r."partition" AND m."timestamp" = r."timestamp"
     AND m.key IS NOT DISTINCT FROM r.key AND m.value IS NOT DISTINCT FROM r.value
    GROUP BY ALL
  ) x ON x.group_id = p.group_id AND x.topic = p.topic AND x."partition" = p."partition"
  LEFT JOIN (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM mirror_records GROUP BY ALL) e
    ON e.topic = 'dc-north.' || p.topic AND e."partition" = p."partition"
  LEFT JOIN (
    SELECT group_id, topic, "partition", arg_max(downstream_offset, ckpt_offset) AS checkpoint_offset
    FROM mirror_checkpoints WHERE source_cluster = 'dc-north' GROUP BY ALL
  ) k ON k.group_id = p.group_id AND k.topic = 'dc-north.' || p.topic AND k."partition" = p."partition"
) q
