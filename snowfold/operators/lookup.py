"""Natural-key lookups: resolve a record's business columns to a dimension's surrogate id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str, bool]],
    id_col: str,
    how: str = "inner",
    id_alias: str | None = None,
) -> DataFrame:
    """Adds the dimension id matched on the given key columns.

    ``pairs`` holds (record column, dimension column, null_safe). Plain equality never matches
    NULL; null-safe equality matches NULL with NULL and is still planned as a hash-key join.
    ``how='inner'`` drops unmatched records, ``how='left'`` keeps them with a NULL id. The join
    strategy is left to adaptive execution: a small dimension is broadcast once its measured
    size is under the broadcast threshold, a large one is shuffled, and a hot key is split by
    skew-join handling.
    """
    right_cols = [r for _, r, _ in pairs]
    dim_side = dim.select(F.col(id_col).alias(id_alias or id_col), *[F.col(c).alias(f"_lk_{c}") for c in right_cols])
    cond = F.lit(True)
    for left_col, right_col, null_safe in pairs:
        lhs, rhs = df[left_col], dim_side[f"_lk_{right_col}"]
        cond = cond & (lhs.eqNullSafe(rhs) if null_safe else (lhs == rhs))
    joined = df.join(dim_side, cond, how)
    return joined.drop(*[f"_lk_{c}" for c in right_cols])
