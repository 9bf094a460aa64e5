"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file reads the input tables registered as views under their own names
(``mock_records``, ``load_files``, ``prior_customers``, ``prior_sellers``). ``{warehouse}``
expands to the warehouse tables as common table expressions; ``{warehouse:p_:source}`` expands
to the same tables named with the prefix ``p_`` and built from the relation ``source`` instead.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_TABLE_NAMES = re.compile(r"\b(dim_[a-z_]+|fact_sales)\b")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "warehouse_tables")
