"""Keyed tables stored as versions, each adding its rows to those before.

A load writes the rows of its batch and no others.  A version consists of the files
of the last version that held all rows and of those added since; of the rows with
one key the newest counts.  A large table is also split into buckets by a hash of
the key.  Versions are folders below ``<path>/_versions``::

    v000004-part-16-1f0c…/_bucket=3/…

that is the version's number, whether it holds all rows (``whole``, ``restored``)
or those of one batch (``part``), and the number of buckets.  A version counts once
its write has ended, so a load that broke off leaves the table as it was.  The
folders alone describe the table (its key columns are marked in the files' schema):
a new process needs only the path.  There is
one writer per table at a time.

Each stored row also carries the number of the version that loaded it last, from
which ``version_history`` derives what every load inserted and replaced.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

BUCKET = "_bucket"
LOADED = "_loaded"
LAYER = "_layer"
KEY_PART = "key_part"
BUCKET_BYTES = 256 << 20
MAX_PARTS = 64
"""Partial versions in a row before a load writes all rows, which bounds the folders to look at."""


@dataclass(frozen=True)
class Version:
    """One complete version: its number, its bucket count and where its rows are.

    ``folders`` has the newest folder of every bucket that has rows, ``layers`` all folders
    to read: the number of the version that wrote it, the bucket and the place.
    """

    number: int
    kind: str
    n_buckets: int
    parts: int
    folders: dict[int, str]
    layers: tuple[tuple[int, int, str], ...]

    @property
    def layered(self) -> bool:
        """Whether a key may have rows in several folders."""
        return len(self.layers) > len(self.folders)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as that file system writes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _complete_folders(fs, base) -> list:
    """Folders of the versions whose write ended, oldest first."""
    root = base.suffix("/_versions")
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root)]
    return sorted((p for p in found if fs.exists(p.suffix("/_SUCCESS"))), key=lambda p: p.getName())


def open_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """A version of the table at ``path``, the newest by default; None when there is none."""
    fs, base = file_system(spark, path)
    folders: dict[int, str] = {}
    layers = []
    newest = None
    parts = 0
    for folder in reversed(_complete_folders(fs, base)):
        order, kind, n_buckets, _ = folder.getName().split("-")
        if number is not None and int(order[1:]) > number:
            continue
        newest = newest or (int(order[1:]), kind, int(n_buckets))
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(BUCKET + "="):
                bucket, place = int(name.split("=")[1]), status.getPath().toString()
                folders.setdefault(bucket, place)
                layers.append((int(order[1:]), bucket, place))
        if kind != "part":
            break
        parts += 1
    if newest is None or (number is not None and newest[0] != number):
        return None
    return Version(*newest, parts, folders, tuple(layers))


def bucket_of(keys: Sequence[str], n_buckets: int) -> Column:
    """The bucket of a row; null key parts count as equal."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def stored_rows(spark: SparkSession, version: Version, columns: StructType | None = None) -> DataFrame:
    """Rows of a version, with its own or the given columns and the number of the version that loaded each."""
    schema = declared_schema(spark, version)
    found = spark.read.schema(StructType([*(columns or schema).fields]).add(LOADED, IntegerType())).parquet(*[f for _, _, f in version.layers])
    if not version.layered:
        return found
    newest = F.row_number().over(Window.partitionBy(*key_columns(schema)).orderBy(F.desc(LOADED)))
    return found.withColumn(LAYER, newest).where(F.col(LAYER) == 1).drop(LAYER)


def key_columns(schema: StructType) -> list[str]:
    """The columns marked as the table's key."""
    return [f.name for f in schema.fields if KEY_PART in f.metadata]


def read_version(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The table as it was at a version, the newest by default."""
    version = open_version(spark, path, number)
    if version is None:
        raise ValueError(f"no version {'' if number is None else number} at {path}")
    return stored_rows(spark, version).drop(LOADED)


def declared_schema(spark: SparkSession, version: Version) -> StructType:
    """The table's own columns, from the newest files' footers."""
    newest = max(version.folders.values())
    return StructType([f for f in spark.read.parquet(newest).schema.fields if f.name != LOADED])


def write_version(
    spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], number: int, kind: str, n_buckets: int
) -> Version:
    """Write rows, which carry ``_loaded``, as version ``number`` and return it."""
    folder = f"{path.rstrip('/')}/_versions/v{number:06d}-{kind}-{n_buckets}-{uuid.uuid4().hex[:12]}"
    marked = [F.col(c).alias(c, metadata={KEY_PART: True}) if c in keys else F.col(c) for c in rows.columns]
    placed = rows.select(*marked).withColumn(BUCKET, bucket_of(keys, n_buckets) if n_buckets > 1 else F.lit(0))
    if n_buckets > 1:
        placed = placed.repartition(BUCKET)
    placed.write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
    return open_version(spark, path, number)


def fitting_buckets(spark: SparkSession, version: Version, bucket_bytes: int) -> int:
    """A power of two of buckets of about ``bucket_bytes``; sizes are taken from a few, as a hash fills all alike."""
    some = set(list(version.folders)[:8])
    looked_at = [f for _, b, f in version.layers if b in some]
    if not looked_at:
        return version.n_buckets
    fs, _ = file_system(spark, looked_at[0])
    sizes = [fs.getContentSummary(file_system(spark, f)[1]).getLength() for f in looked_at]
    total = sum(sizes) / len(some) * len(version.folders)
    return 1 << max(0, int(total // bucket_bytes)).bit_length()


def restore_version(spark: SparkSession, path: str, number: int, keys: Sequence[str]) -> Version:
    """Make the rows of an earlier version the newest version; the versions between stay readable."""
    wanted, last = open_version(spark, path, number), open_version(spark, path)
    if wanted is None:
        raise ValueError(f"no version {number} at {path}")
    rows = stored_rows(spark, wanted)
    return write_version(spark, path, rows, keys, last.number + 1, "restored", wanted.n_buckets)


def version_history(spark: SparkSession, path: str) -> list[dict]:
    """Every version with its row count and the rows its load inserted and replaced.

    A scan of the key columns finds the version in which each key first stands since all
    rows were last written; what comes to the driver is one row per version.  A restored
    version has neither insertions nor replacements (None).
    """
    last = open_version(spark, path)
    if last is None:
        return []
    fs, base = file_system(spark, path)
    versions, starts = [], []
    for folder in _complete_folders(fs, base):
        number, kind = re.match(r"v(\d+)-([a-z]+)-", folder.getName()).groups()
        versions.append((int(number), kind, folder.toString()))
        starts.append(starts[-1] if kind == "part" else int(number))
    schema = declared_schema(spark, last)
    keys = key_columns(schema)
    start_of = F.element_at(F.create_map(*[F.lit(x) for (number, *_), start in zip(versions, starts) for x in (number, start)]), F.col("version"))
    rows = (
        spark.read.schema(StructType([schema[k] for k in keys]).add(LOADED, IntegerType()))
        .option("recursiveFileLookup", "true").parquet(*[folder for *_, folder in versions])
        .withColumn("version", F.regexp_extract("_metadata.file_path", r"/v(\d+)-[a-z]+-\d+-[0-9a-f]+/", 1).cast("int"))
    )
    loaded = rows.where(F.col(LOADED) == F.col("version")).groupBy("version").count().collect()
    first = rows.groupBy(start_of.alias("start"), *keys).agg(F.min("version").alias("version")).groupBy("version").count().collect()
    loads, new_keys = {r[0]: r[1] for r in loaded}, {r[0]: r[1] for r in first}
    history, before = [], 0
    for number, kind, _ in versions:
        row_count = new_keys.get(number, 0) + (before if kind == "part" else 0)
        inserted = None if kind == "restored" else row_count - before
        history.append({
            "version": number, "inserted": inserted,
            "replaced": None if inserted is None else loads.get(number, 0) - inserted, "row_count": row_count,
        })
        before = row_count
    return history


def register_version(spark: SparkSession, namespace: str, name: str, version: Version, path: str,
                     schema: StructType | None = None) -> None:
    """Make ``<namespace>.<name>`` show a version.

    The version's folders become the partitions of a catalog table of its own, and
    the name is a view of its declared columns with the newest row of every key.
    Replacing the view is one step, so a reader sees all rows of one version.
    """
    stored = declared_schema(spark, version)
    schema = schema or stored
    prefix = f"{name}__v"
    files = f"`{namespace}`.`{prefix}{version.number}`"
    former = [r.tableName for r in spark.sql(f"SHOW TABLES IN `{namespace}` LIKE '{prefix}*'").collect()]
    if f"{prefix}{version.number}" not in former:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {files} ({columns}, {LAYER} int, {BUCKET} int) USING parquet PARTITIONED BY ({LAYER}, {BUCKET}) "
                  f"LOCATION '{path.rstrip('/')}/_versions'")
        if version.layers:
            spark.sql(f"ALTER TABLE {files} ADD " + " ".join(
                f"PARTITION ({LAYER}={n}, {BUCKET}={b}) LOCATION '{f}'" for n, b, f in version.layers))
    shown = ", ".join(f"`{f.name}`" for f in schema.fields)
    rows = files
    if version.layered:
        keys = ", ".join(f"`{k}`" for k in key_columns(stored))
        rows = (f"(SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {LAYER} DESC) AS _newest FROM {files}) "
                "WHERE _newest = 1")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT {shown} FROM {rows}")
    for old in former:
        if old != f"{prefix}{version.number}":
            spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{old}`")
