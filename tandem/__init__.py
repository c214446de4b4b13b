"""tandem: keyed update streams on Spark.

Joins two changing keyed tables on a foreign key and emits a fresh result
whenever either side changes, keeps the latest result per key for lookup,
computes keyed running totals, reads and writes keyed topic records, and works
out where consumers resume after failover to a mirrored cluster.

Every job is a function from DataFrames to DataFrames, so the same logic serves
batch replay of a recorded history and Structured Streaming.
"""

from tandem.config import FleetTopics, FLEET

__all__ = ["FleetTopics", "FLEET"]
