"""Loading listings into the eight staging tables, and single-table variants of the load."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.functions import parse_timestamp_utc
from nestload.operators import tables, versions
from nestload.operators.dedupe import dedupe_by_key
from nestload.operators.merge import is_empty_batch, merge_or_create
from nestload.plans import listing_model as model
from nestload.settings import new_run_dir


def load_staging(
    spark: SparkSession,
    listings: DataFrame,
    namespace: str,
    root: str,
    only: list[str] | None = None,
    max_concurrent_loads: int = 8,
) -> dict[str, bool]:
    """Normalise listings and upsert all eight staging tables under ``root``.

    Each table is derived from the (listing, agent) base and reduced to one row
    per key (newest parsed last_update wins, then the other columns ascending,
    nulls last), conformed by name to its declared schema and upserted
    null-safely, or created when absent.  The base is not cached: every
    table's plan reads only the nested columns it needs from the input, which
    at scale costs less than caching all 68 columns of every (listing, agent)
    row.  An
    empty batch leaves its table untouched.  Reloading the same listings leaves
    every table's rows unchanged.  Returns which tables were written.

    The eight loads are independent, so they are submitted as concurrent Spark
    jobs (one driver thread each) and share the cluster; a failure in any load
    is raised after the others finish.
    """
    base = model.listing_base(listings)
    batches = [b for b in model.staging_batches(base) if only is None or b.table in only]
    tables.ensure_namespace(spark, namespace, root)

    def load(batch: model.StagingBatch) -> bool:
        return merge_or_create(
            spark,
            namespace,
            batch.table,
            batch.rows,
            batch.schema,
            batch.keys,
            f"{root.rstrip('/')}/{batch.table}",
            batch.survivor_order(),
            namespace_location=root,
        )

    with ThreadPoolExecutor(max_workers=max(1, min(len(batches), max_concurrent_loads))) as pool:
        futures = {b.table: pool.submit(load, b) for b in batches}
        return {t: f.result() for t, f in futures.items()}


def staging_row_counts(spark: SparkSession, namespace: str, table_names: list[str] | None = None) -> DataFrame:
    """One row per staging table: table_name and row_count (0 when the table is absent)."""
    parts = []
    for name in table_names or model.STAGING_TABLES:
        qualified = tables.qualified(namespace, name)
        if tables.table_exists(spark, qualified):
            counted = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_days(spark: SparkSession, listings: DataFrame, namespace: str, root: str) -> DataFrame:
    """Load listings one batch date at a time, in date order, and report every table version this made.

    One row per table and version: table_name, version, batch_date (the day loaded),
    inserted, replaced and row_count.  Starts from absent tables, so that each version
    belongs to one day.  Any version can be read or restored afterwards (``versions``).
    """
    days = [r.batch_date for r in listings.select("batch_date").distinct().orderBy("batch_date").collect() if r.batch_date]
    # Listings are laid out by day once, so that each load reads its own day and no other.
    by_day = new_run_dir(spark, "days")
    listings.withColumn("_day", F.col("batch_date")).write.partitionBy("_day").parquet(by_day)
    made: dict[str, list] = {t: [] for t in model.STAGING_TABLES}
    for day in days:
        written = load_staging(spark, spark.read.schema(listings.schema).parquet(f"{by_day}/_day={day}"), namespace, root)
        for table in sorted(t for t, done in written.items() if done):
            made[table].append(day)
    with ThreadPoolExecutor(max_workers=len(made)) as pool:
        histories = pool.map(lambda t: versions.version_history(spark, f"{root.rstrip('/')}/{t}"), made)
        rows = [
            (table, h["version"], day, h["inserted"], h["replaced"], h["row_count"])
            for table, history in zip(made, histories)
            for h, day in zip(history, made[table], strict=True)
        ]
    return spark.createDataFrame(
        rows, "table_name string, version bigint, batch_date date, inserted bigint, replaced bigint, row_count bigint"
    )


def stored_row_counts(spark: SparkSession, root: str) -> dict[str, int | None]:
    """Rows of every staging table stored under ``root``, None where there is no table."""
    out = {}
    for table in model.STAGING_TABLES:
        path = f"{root.rstrip('/')}/{table}"
        found = versions.open_version(spark, path) is not None
        out[table] = versions.read_version(spark, path).count() if found else None
    return out


def latest_rows_by_day(rows: DataFrame, keys: list[str], day: str, within_day: list[Column]) -> DataFrame:
    """The table that daily upserts in date order leave behind, computed in one pass.

    Loading day after day, a later day replaces a matched row whole, so the
    survivor of each key comes from its latest day, chosen within that day by
    ``within_day``.  One shuffle on the key replaces one full table rewrite per day.
    """
    return dedupe_by_key(rows, keys, [F.col(day).desc(), *within_day])


def daily_property_rows(listings: DataFrame) -> DataFrame:
    """Properties rows of each listing and agent, with the batch date and the parsed last_update."""
    agents = listings.select(
        F.explode("agents").alias("agent"), "office", "property_id", "list_date", "price",
        "price_reduced_date", "prop_status", "last_update", "batch_date",
    )
    return agents.select(
        F.col("agent.id").alias("agent_id"),
        F.col("office.id").alias("office_id"),
        "property_id", "list_date", "price", "price_reduced_date", "prop_status", "last_update", "batch_date",
        parse_timestamp_utc("last_update").alias(model.NEWEST),
    )


def write_batches(
    spark: SparkSession, rows: DataFrame, batches: list[tuple], batch_columns: tuple[str, str], namespace: str, root: str
) -> DataFrame:
    """Write every batch that has rows to a table of its own; an empty one gets neither table nor files.

    ``batches`` are the planned values of ``batch_columns``, a name and a date.  One
    aggregate finds the batches with rows and one pass over the rows writes all of them.
    Returns one row per planned batch: its columns, ``rows`` and ``written``.
    """
    name_col, date_col = batch_columns
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy(*batch_columns).agg(F.count(F.lit(1))).collect()}
    tables.ensure_namespace(spark, namespace, root)

    names = {batch: f"{batch[0].replace('-', '_')}_{batch[1]:%Y_%m_%d}" for batch in batches}
    filled = [batch for batch in batches if counts.get(batch)]
    fs, base = versions.file_system(spark, root)
    parts = f"{base.toString()}/.parts-{uuid.uuid4().hex[:12]}"
    if filled:
        numbers = spark.createDataFrame([(*batch, i) for i, batch in enumerate(filled)], f"{name_col} string, {date_col} date, _batch int")
        own = rows.join(F.broadcast(numbers), [name_col, date_col]).select(*rows.columns, "_batch")
        own.hint("rebalance", "_batch").write.partitionBy("_batch").parquet(parts)

    def write(batch: tuple) -> tuple:
        table = tables.qualified(namespace, names[batch])
        if counts.get(batch):
            _, target = versions.file_system(spark, f"{base.toString()}/{names[batch]}")
            if fs.exists(target):
                raise ValueError(f"{target.toString()} exists")
            fs.rename(versions.file_system(spark, f"{parts}/_batch={filled.index(batch)}")[1], target)
            spark.catalog.createTable(table, path=target.toString(), source="parquet", schema=rows.schema)
        return (*batch, counts.get(batch, 0), tables.table_exists(spark, table))

    with ThreadPoolExecutor(max_workers=8) as pool:
        report = list(pool.map(write, batches))
    if filled:
        fs.delete(versions.file_system(spark, parts)[1], True)
    return spark.createDataFrame(report, f"{name_col} string, {date_col} date, rows bigint, written boolean")
