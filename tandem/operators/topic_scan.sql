SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM records
WHERE topic IN ('fleet.vehicle-status', 'fleet.depot-tariff', 'fleet.trip-meters')
