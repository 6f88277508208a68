"""Reshaping nested records: explode, expand, project, rebuild and filter.

Every operator is a single projection, filter or generator over the input, so
it runs inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_records(df: DataFrame, array_col: str, alias: str = "record", pos: str | None = None) -> DataFrame:
    """One row per element of an array column; null or empty arrays give no rows."""
    others = [c for c in df.columns if c != array_col]
    if pos:
        return df.select(*others, F.posexplode(array_col).alias(pos, alias))
    return df.select(*others, F.explode(array_col).alias(alias))


def struct_expand(df: DataFrame, struct_col: str, keep: Iterable[str] = ()) -> DataFrame:
    """Promote every field of a struct column to a top-level column of the same name."""
    return df.select(*keep, f"{struct_col}.*")


def nested_project(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select dotted struct paths under new names; a null parent gives null leaves."""
    return df.select(*[F.col(path).alias(alias) for alias, path in paths.items()])


def explode_child(
    df: DataFrame,
    array_path: str,
    carry: Mapping[str, str] | Iterable[str],
    element: str = "element",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per element of a nested array, carrying parent columns.

    A null or empty array drops the parent row unless ``keep_empty`` is set, in
    which case it yields one row with a null element.
    """
    carry_cols = (
        [F.col(path).alias(alias) for alias, path in carry.items()]
        if isinstance(carry, Mapping)
        else [F.col(c) for c in carry]
    )
    gen = F.explode_outer if keep_empty else F.explode
    return df.select(*carry_cols, gen(F.col(array_path)).alias(element))


def struct_add_field(df: DataFrame, struct_col: str, name: str, value: Column) -> DataFrame:
    """Rebuild a struct with a computed first field.

    The rebuilt struct is never null: a null input struct gives a struct whose
    other fields are null.  (``withField`` would keep a null struct null.)
    """
    fields = df.schema[struct_col].dataType.fieldNames()
    rebuilt = F.struct(value.alias(name), *[F.col(f"{struct_col}.{f}").alias(f) for f in fields])
    return df.withColumn(struct_col, rebuilt)


def drop_null_any(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop rows holding a null in any listed column; empty strings survive."""
    return df.na.drop(how="any", subset=list(subset))


def drop_null_all(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Drop rows in which every column is null; an empty array is a value.

    Columns in ``ignore`` (helper columns) do not count as values.
    """
    cols = [c for c in df.columns if c not in set(ignore)]
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols]))


def nonempty_array_filter(df: DataFrame, array_path: str) -> DataFrame:
    """Keep rows whose array has at least one element; null arrays count as empty."""
    return df.where(F.coalesce(F.size(F.col(array_path)) > 0, F.lit(False)))


def struct_to_foreign_key(df: DataFrame, struct_cols: Iterable[str], id_field: str = "id") -> DataFrame:
    """Replace each struct column ``x`` by ``x.id`` named ``x_id``, in the same position."""
    targets = set(struct_cols)
    return df.select(
        *[
            F.col(f"{c}.{id_field}").alias(f"{c}_id") if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns that moved to child tables."""
    return df.drop(*cols)


class SchemaConformError(ValueError):
    """A frame cannot be bound by name to the target schema."""


def conform_schema(df: DataFrame, schema: StructType, ignore_extra: bool = True) -> DataFrame:
    """Bind columns to the target schema by name and cast them to its types.

    A target column missing from the input is an error before anything runs
    (never filled with nulls).  Casts follow ANSI rules, so an overflow such as
    a bigint that does not fit an int fails the job.  Extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaConformError(f"input lacks target columns: {missing}")
    if not ignore_extra:
        extra = sorted(present - {f.name for f in schema.fields})
        if extra:
            raise SchemaConformError(f"input has columns the target lacks: {extra}")
    return df.select(*[_strict_cast(F.col(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name)
                       for f in schema.fields])


def _strict_cast(col: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString():
        return col
    if isinstance(target, NumericType):
        # A value that does not fit the target type fails the job, whatever the
        # session's ANSI setting, instead of being wrapped or nulled.
        return F.when(
            col.isNotNull() & col.try_cast(target).isNull(),
            F.raise_error(F.concat(F.lit(f"value out of range for {target.simpleString()}: "), col.cast("string"))),
        ).otherwise(col.try_cast(target))
    return col.cast(target)
