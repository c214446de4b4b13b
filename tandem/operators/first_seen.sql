SELECT key, min(seq) AS first_seq, arg_min("partition", seq) AS first_partition, arg_min("offset", seq) AS first_offset
FROM history WHERE side = 'L' GROUP BY key
