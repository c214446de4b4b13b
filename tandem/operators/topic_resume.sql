SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM records r JOIN (
  SELECT topic, "partition", arg_max_null(committed_offset, log_offset) AS pos
  FROM committed_offsets WHERE group_id = 'fleet-join' GROUP BY topic, "partition"
) p ON r.topic = p.topic AND r."partition" = p."partition"
WHERE r.topic IN ('fleet.vehicle-status', 'fleet.depot-tariff') AND p.pos IS NOT NULL AND r."offset" >= p.pos
