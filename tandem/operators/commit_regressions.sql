SELECT group_id, topic, "partition", log_offset, previous_offset, committed_offset FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY log_offset) AS previous_offset
  FROM (SELECT DISTINCT * FROM committed_offsets) WHERE committed_offset IS NOT NULL
) WHERE committed_offset < previous_offset
