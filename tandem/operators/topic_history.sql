-- Shared views over topic_records for the reference SQL of the topic queries
-- (DuckDB). Each query file is a final SELECT that may use these views.
records AS (
  -- rows repeating a (topic, partition, offset) are copies: keep one
  SELECT DISTINCT ON (topic, "partition", "offset")
         key, value, topic, "partition", "offset", "timestamp", timestampType
  FROM topic_records
),
arrived AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrival_time
  FROM records
),
unsigned AS (
  SELECT *, try(decode(key)) AS key_text,
         CASE WHEN octet_length(value) = 4 THEN ('0x' || hex(value))::BIGINT END AS u32
  FROM arrived
),
decoded AS (
  SELECT * EXCLUDE (u32),
         CAST(CASE WHEN u32 >= 2147483648 THEN u32 - 4294967296 ELSE u32 END AS INTEGER) AS int_value,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN key_text IS NULL THEN 'bad_utf8'
              WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) <> 4 THEN 'bad_length'
              WHEN topic = 'fleet.vehicle-status' AND position(':' IN rtrim(key_text, ':')) = 0 THEN 'no_fk'
         END AS error
  FROM unsigned
),
updates AS (
  SELECT CASE WHEN topic = 'fleet.depot-tariff' THEN 'R' ELSE 'L' END AS side,
         "partition", "offset", arrival_time, key_text AS key,
         CASE WHEN topic = 'fleet.depot-tariff' THEN key_text ELSE split_part(key_text, ':', 2) END AS fk,
         int_value AS value
  FROM decoded
  WHERE error IS NULL AND topic IN ('fleet.vehicle-status', 'fleet.depot-tariff')
),
history AS (
  SELECT row_number() OVER (ORDER BY arrival_time, CASE side WHEN 'R' THEN 0 ELSE 1 END, "partition", "offset") AS seq, *
  FROM updates
),
left_history AS (
  SELECT *, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS next_seq FROM history WHERE side = 'L'
),
right_history AS (
  SELECT *, row_number() OVER (PARTITION BY fk ORDER BY seq) AS version,
         lead(seq) OVER (PARTITION BY fk ORDER BY seq) AS next_seq
  FROM history WHERE side = 'R'
),
lookup_rows AS (
  SELECT l."partition" AS trigger_partition, l."offset" AS trigger_offset, l.seq, l.key, l.fk,
         l.value AS left_value, r.value AS right_value
  FROM left_history l ASOF JOIN right_history r ON l.fk = r.fk AND l.seq > r.seq
),
fanout_rows AS (
  SELECT r."partition" AS trigger_partition, r."offset" AS trigger_offset, r.seq, l.key, l.fk,
         l.value AS left_value, r.value AS right_value
  FROM left_history l JOIN right_history r
    ON l.fk = r.fk AND r.seq > l.seq AND (l.next_seq IS NULL OR r.seq < l.next_seq)
),
changelog AS (
  SELECT 'L' AS trigger_side, * FROM lookup_rows
  UNION ALL
  SELECT 'R' AS trigger_side, * FROM fanout_rows
),
left_state AS (
  SELECT key, fk, arg_max(value, seq) AS value, count(*) AS versions FROM history WHERE side = 'L' GROUP BY key, fk
),
right_state AS (
  SELECT fk, arg_max(value, seq) AS value, count(*) AS versions FROM history WHERE side = 'R' GROUP BY fk
),
snapshot AS (
  SELECT l.key, l.fk, l.value AS left_value, r.value AS right_value,
         'lhs: (' || l.key || ',' || l.value || '), rhs: (' || l.fk || ',' || r.value || ')' AS result
  FROM left_state l JOIN right_state r ON l.fk = r.fk
),
counters AS (
  SELECT "partition", "offset", arrival_time, key_text AS key, int_value AS value
  FROM decoded WHERE error IS NULL AND topic = 'fleet.trip-meters'
)
