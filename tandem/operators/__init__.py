"""Operators: DataFrame-to-DataFrame building blocks of the fleet jobs.

scan      skew-safe ordered scans (running aggregates, neighbours, dense positions)
history   copies dropped, arrival time, decoding, the ordered update history
fkjoin    the foreign-key join: state tables, changelog, snapshot, audits
records   decoding, quarantine, encoding, sinks and record audits
totals    keyed running totals
offsets   consumer positions, mirror checkpoints and failover offsets
lookups   answering and auditing lookups against the latest-result view
"""
