SELECT topic, "partition", "offset", key, value, error FROM decoded WHERE error IS NOT NULL
