SELECT c.group_id, c.topic, c."partition", c.d AS resume_offset, count(*) FILTER (side = 'U') AS unread, count(*) FILTER (side = 'M') AS readable,
       count(*) FILTER (side = 'U' AND copy > partners) AS lost
FROM (
  SELECT group_id, topic, "partition", arg_max(upstream_offset, ckpt_offset) AS u, arg_max(downstream_offset, ckpt_offset) AS d
  FROM mirror_checkpoints WHERE source_cluster = 'dc-north' GROUP BY ALL
) c LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition", key, value, "timestamp", side) AS copy,
         count(*) FILTER (side = 'M') OVER (PARTITION BY group_id, topic, "partition", key, value, "timestamp") AS partners
  FROM (
    SELECT p.group_id, p.topic, p."partition", r.key, r.value, r."timestamp", r.side
    FROM (
      SELECT group_id, topic, "partition", arg_max(upstream_offset, ckpt_offset) AS u, arg_max(downstream_offset, ckpt_offset) AS d
      FROM mirror_checkpoints WHERE source_cluster = 'dc-north' GROUP BY ALL
    ) p JOIN (
      SELECT 'dc-north.' || topic AS topic, "partition", "offset", key, value, "timestamp", 'U' AS side FROM records
      UNION ALL
      SELECT * FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp", 'M' FROM mirror_records)
    ) r ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= CASE side WHEN 'U' THEN p.u ELSE p.d END
  )
) x ON x.group_id = c.group_id AND x.topic = c.topic AND x."partition" = c."partition"
GROUP BY ALL
