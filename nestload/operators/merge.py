"""Keyed merge: null-safe key matching, upsert and merge-or-create.

Parquet files cannot be updated in place, so a load writes a new version of the
table: the rows of its batch, which hide the earlier rows of their keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestload.operators.dedupe import dedupe_by_key
from nestload.operators.nested import conform_schema
from nestload.operators import tables, versions


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality on every key part, a null matching a null.

    Catalyst plans ``<=>`` as an equi-join key, so this stays a hash or
    sort-merge join rather than a nested loop.
    """
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def null_safe_key_match(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key also occurs in ``updates``, null matching null."""
    return target.join(updates, null_safe_condition(target, updates, keys), "left_semi")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole and insert new keys; nothing is deleted.

    A matched row is always replaced, even when the update is older or holds
    nulls.  ``updates`` must already hold one row per key.
    """
    kept = target.join(updates, null_safe_condition(target, updates, keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def is_empty_batch(df: DataFrame) -> bool:
    """True when the batch has no rows (one short job that stops at the first row)."""
    return df.isEmpty()


def merge_or_create(
    spark: SparkSession,
    namespace: str,
    name: str,
    batch: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    path: str,
    order: Sequence[Column],
    namespace_location: str | None = None,
    bucket_bytes: int = versions.BUCKET_BYTES,
) -> bool:
    """Load one batch into a keyed table, creating the table when absent.

    The batch is reduced to one row per key under ``order`` and checked for
    emptiness (an empty batch writes nothing and creates nothing).  It is then
    bound by name to ``schema`` and upserted, or written as the first version.
    The table is found by its path, also by a process that does not know its name
    yet.  Returns whether anything was written.  Reloading the same batch leaves the
    table's rows unchanged.

    A load writes only its own rows, however large the table is.  All rows are written
    again when a table outgrows ``bucket_bytes``, to split it into hash buckets of about
    that size, and after every ``versions.MAX_PARTS`` loads.
    """
    if is_empty_batch(batch):
        return False
    conformed = conform_schema(dedupe_by_key(batch, keys, order), schema)
    last = versions.open_version(spark, path)
    number = 0 if last is None else last.number + 1
    rows = conformed.withColumn(versions.LOADED, F.lit(number))
    kind, n_buckets = "whole", 1
    if last is not None:
        full = last.parts >= versions.MAX_PARTS
        kind, n_buckets = "part", last.n_buckets
        if n_buckets == 1 or full:
            n_buckets = max(n_buckets, versions.fitting_buckets(spark, last, bucket_bytes))
        if full or n_buckets > last.n_buckets:
            kind = "whole"
            rows = upsert(versions.stored_rows(spark, last, schema), rows, keys)
    written = versions.write_version(spark, path, rows, keys, number, kind, n_buckets)
    tables.ensure_namespace(spark, namespace, namespace_location)
    versions.register_version(spark, namespace, name, written, path, schema)
    return True
