SELECT topic, "partition", "offset", "timestamp", arrival_time,
       (epoch_us(arrival_time) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM arrived WHERE "timestamp" < arrival_time
