SELECT topic, "partition", "offset", key_text AS key, int_value AS value, error FROM decoded
