SELECT 'fleet.vehicle-status.seed' AS topic, encode(key) AS key,
       unhex(lpad(hex(CAST(value AS BIGINT) & 4294967295), 8, '0')) AS value
FROM left_state
