"""Load listings into stored staging tables from a process of its own.

    python -m nestload.load_listings '{"listings": "…/listings.parquet", "root": "…/staging",
        "namespace": "staging", "from_date": "2022-04-15", "conf": {"spark.master": "yarn"}}'

The process needs only the tables' storage path: it finds them there, makes them
readable by name, loads the listings from ``from_date`` on and prints, as its last
line, the rows that it found in each table (null for an absent one).
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from nestload.plans.staging import load_staging, stored_row_counts

_OWN_SETTINGS = ("spark.app.", "spark.driver.host", "spark.driver.port", "spark.executor.id", "spark.submit.")


def load_from_date(spark: SparkSession, listings: str, root: str, namespace: str, from_date: str) -> dict[str, int | None]:
    """Load the listings of a Parquet path from a batch date on; the rows found in each table before."""
    found = stored_row_counts(spark, root)
    rows = spark.read.parquet(listings).where(F.col("batch_date") >= F.lit(from_date).cast("date"))
    load_staging(spark, rows, namespace, root)
    return found


@contextmanager
def lent_executors(spark: SparkSession) -> Iterator[None]:
    """Give this application's executors back to the cluster for a while.

    An application may hold all cores of its cluster, and another one would then wait for
    them without end.  What executors cached is computed again afterwards.  With dynamic
    allocation idle executors go by themselves.
    """
    context = spark.sparkContext._jsc.sc()
    dynamic = spark.sparkContext.getConf().get("spark.dynamicAllocation.enabled", "false") == "true"
    held = None if context.isLocal() or dynamic else context.getExecutorIds()
    if held is None or not held.size():
        yield
        return
    context.killExecutors(held)
    try:
        yield
    finally:
        context.requestExecutors(held.size())


def load_in_new_process(
    spark: SparkSession, listings: str, root: str, namespace: str, from_date: str, timeout: float = 3600
) -> dict[str, int | None]:
    """Run ``load_from_date`` in a new process with this session's settings.

    The process starts a Spark application of its own, which gets this one's executors meanwhile.
    """
    conf = {k: v for k, v in spark.sparkContext.getConf().getAll() if not k.startswith(_OWN_SETTINGS)}
    job = {"listings": listings, "root": root, "namespace": namespace, "from_date": from_date,
           "conf": conf | {"spark.ui.enabled": "false"}}
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    package_home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = os.pathsep.join(p for p in [package_home, env.get("PYTHONPATH")] if p)
    with lent_executors(spark):
        done = subprocess.run([sys.executable, "-m", "nestload.load_listings", json.dumps(job)],
                              env=env, capture_output=True, text=True, timeout=timeout)
    if done.returncode:
        raise RuntimeError(f"the load ended with code {done.returncode}:\n{done.stderr[-4000:]}")
    return json.loads(done.stdout.strip().splitlines()[-1])


def main() -> None:
    job = json.loads(sys.argv[1])
    builder = SparkSession.builder.appName("load-listings")
    for key, value in job.pop("conf", {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    found = load_from_date(spark, **job)
    spark.stop()
    print(json.dumps(found))


if __name__ == "__main__":
    main()
