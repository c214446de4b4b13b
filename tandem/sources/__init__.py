"""Sources and sinks: topic records, offset logs, lookup requests."""

from tandem.sources.tables import read_checkpoints, read_commits, read_lookups
from tandem.sources.topics import (
    WIRE_COLUMNS,
    WIRE_SCHEMA,
    distinct_records,
    read_record_stream,
    read_records,
    topic_scan,
)

__all__ = [
    "WIRE_COLUMNS",
    "WIRE_SCHEMA",
    "distinct_records",
    "read_checkpoints",
    "read_commits",
    "read_lookups",
    "read_record_stream",
    "read_records",
    "topic_scan",
]
