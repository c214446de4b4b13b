"""Deployment parameters: topic names and the defaults of the fleet jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetTopics:
    """Names of the topics the jobs read and write.

    left: the "many" side, keyed `<id>:<fk>`.
    right: the "one" side, keyed `<fk>`.
    counter: keyed integer increments for running totals.
    output: where joined records are written.
    """

    left: str = "fleet.vehicle-status"
    right: str = "fleet.depot-tariff"
    counter: str = "fleet.trip-meters"
    output: str = "fleet.depot-join"
    seed: str = "fleet.vehicle-status.seed"


FLEET = FleetTopics()

# The consumer group of the join job and the cluster it normally runs on.
JOIN_GROUP = "fleet-join"
TOTALS_GROUP = "trip-totals"
PRIMARY_CLUSTER = "dc-north"
