"""Keep one row per key with a fully determined survivor.

The survivor is the first row under an explicit total order, so reruns and
different partitionings pick the same row. ``row_number() = 1`` lets
Catalyst insert a partial ``WindowGroupLimit`` before the shuffle: each map
task forwards at most one row per key, so a hot key (or a flood of exact
duplicates) is collapsed before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survivor_order(df: DataFrame, key: Sequence[str], first: Sequence[Column],
                   exclude: Sequence[str] = ()) -> list[Column]:
    """``first`` then every other non-key column ascending, NULLs last."""
    skip = set(key) | set(exclude)
    return list(first) + [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key`` (NULLs equal): the first under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return (
        df.withColumn("_survivor_rank", F.row_number().over(w))
        .where(F.col("_survivor_rank") == 1)
        .drop("_survivor_rank")
    )


def dedup_earliest(df: DataFrame, key: Sequence[str], loaded: str = "extracted_at") -> DataFrame:
    """First load wins; ties go to the smallest remaining columns in order."""
    order = survivor_order(df, key, [F.col(loaded).asc_nulls_last()], exclude=[loaded])
    return keep_first(df, key, order)


def dedup_latest(df: DataFrame, key: Sequence[str], loaded: str = "extracted_at") -> DataFrame:
    """Most recent load wins, so corrected reloads replace earlier copies."""
    order = survivor_order(df, key, [F.col(loaded).desc_nulls_last()], exclude=[loaded])
    return keep_first(df, key, order)
