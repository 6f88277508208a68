"""Duplicate elimination: whole-row distinct and one survivor per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, comparing structs field by field and arrays element by element.

    Plans as a partial aggregate before the shuffle, so repeated rows collapse
    on the map side.
    """
    return df.distinct()


def survivor_order(df: DataFrame, newest: str | None, exclude: Iterable[str] = ()) -> list[Column]:
    """A total order for picking survivors: ``newest`` descending, then every
    other column ascending, nulls last in both."""
    skip = set(exclude) | ({newest} if newest else set())
    order = [F.col(newest).desc_nulls_last()] if newest else []
    return order + [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; null key parts group together.

    ``row_number() = 1`` plans as a partial ``WindowGroupLimit`` on each map
    partition before the shuffle, so even a key holding a large share of the
    rows sends at most one row per input partition across the network.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__survivor_rank", rank).where(F.col("__survivor_rank") == 1).drop("__survivor_rank")
