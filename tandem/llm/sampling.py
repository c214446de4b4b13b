"""Bounded samples of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_value(rows: DataFrame, value: str, per_value: int) -> DataFrame:
    """About `per_value` rows for each value of the column `value` (all, if it has fewer).

    Rows are chosen by a hash of doc_id, so the same rows are chosen every
    time. Rows whose value is null are left out. Counting reads doc_id and
    `value` only; then rows are chosen where they are read, without moving any.
    """
    # One row for each label there is.
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).count().collect()
    if not counts:
        return rows.where(F.lit(False))
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], per_value / r[1])])
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(F.col(value).isNotNull() & (place < F.try_element_at(shares, F.col(value))))
