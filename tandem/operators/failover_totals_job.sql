SELECT key, CAST(sum(value * is_source) AS BIGINT) AS total, CAST(sum(value * counted) AS BIGINT) AS failover_total,
       CAST(sum(value * counted) - sum(value * is_source) AS BIGINT) AS drift
FROM (
  SELECT c.key, c.value::BIGINT AS value, 1 AS is_source, CASE WHEN c."offset" < k.u THEN 1 ELSE 0 END AS counted
  FROM counters c LEFT JOIN (
    SELECT "partition", arg_max(upstream_offset, ckpt_offset) AS u FROM mirror_checkpoints
    WHERE source_cluster = 'dc-north' AND group_id = 'trip-totals' AND topic = 'dc-north.fleet.trip-meters' GROUP BY ALL
  ) k ON k."partition" = c."partition"
  UNION ALL
  SELECT m.key, CASE WHEN m.u32 >= 2147483648 THEN m.u32 - 4294967296 ELSE m.u32 END, 0, 1
  FROM (
    SELECT DISTINCT "partition", "offset", try(decode(key)) AS key, CASE WHEN octet_length(value) = 4 THEN ('0x' || hex(value))::BIGINT END AS u32
    FROM mirror_records WHERE topic = 'dc-north.fleet.trip-meters'
  ) m LEFT JOIN (
    SELECT "partition", arg_max(downstream_offset, ckpt_offset) AS d FROM mirror_checkpoints
    WHERE source_cluster = 'dc-north' AND group_id = 'trip-totals' AND topic = 'dc-north.fleet.trip-meters' GROUP BY ALL
  ) k ON k."partition" = m."partition"
  WHERE m.key IS NOT NULL AND m.u32 IS NOT NULL AND (k.d IS NULL OR m."offset" >= k.d)
)
GROUP BY key
