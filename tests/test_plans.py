"""Physical plan checks: pruning, pushdown, map-side reduction and how often Python runs."""

from __future__ import annotations

from nestload import entrypoints
from nestload.operators.dedupe import dedupe_by_key, survivor_order
from nestload.plans import listing_model as model
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_projection_prunes_scan_columns(spark):
    plan = _plan(entrypoints.nested_project(spark, tables_dir("sf0.01")))
    read_schema = plan[plan.index("ReadSchema:"):]
    assert "photos" not in read_schema and "agents" not in read_schema and "lead_forms" not in read_schema


def test_date_filter_reaches_the_scan(spark):
    plan = _plan(entrypoints.null_safe_key_match(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(batch_date), LessThan(batch_date" in plan


def test_dedupe_limits_rows_before_the_shuffle(spark):
    listings = spark.read.parquet(f"{tables_dir('sf0.01')}/listings.parquet")
    rows = model.stage_agents(model.listing_base(listings), keep_newest=True)
    plan = _plan(dedupe_by_key(rows, ["agent_id"], survivor_order(rows, model.NEWEST)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staging_rows_run_without_python(spark):
    listings = spark.read.parquet(f"{tables_dir('sf0.01')}/listings.parquet")
    base = model.listing_base(listings)
    for table, build in model.STAGE_BUILDERS.items():
        plan = _plan(build(base, keep_newest=True))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, table


def test_documents_are_taken_apart_once(spark):
    plan = _plan(entrypoints.cdc_fingerprint(spark, tables_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
