"""Reference SQL (DuckDB dialect) stating what each query returns.

Each `<query>.sql` beside the operators is a final SELECT over the raw tables,
written without the operators' plans: a global row_number for history order,
an ASOF join for lookups and an interval join for fan-outs. Queries over
topic_records may use the shared views of topic_history.sql. The tests run
this SQL in DuckDB over the same tables and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "topic_history"


def _prelude_views() -> list[str]:
    text = (_HERE / f"{_PRELUDE}.sql").read_text()
    return re.findall(r"^([a-z_]+) AS \(", text, flags=re.M)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PRELUDE)


def reference_sql(name: str) -> str:
    """The SQL for `name`, with the shared topic views prepended where it uses them."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    views = _prelude_views()
    if any(re.search(rf"\b{v}\b", body) for v in views):
        prelude = "\n".join(
            line for line in (_HERE / f"{_PRELUDE}.sql").read_text().splitlines() if not line.startswith("--")
        )
        return f"WITH {prelude}\n{body}"
    return body
