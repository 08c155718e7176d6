"""Plan properties: reports stay in the JVM, per-key limits cut before the shuffle,
scans read only the columns they need, and results do not depend on partitioning."""

import pytest

from hoardline.operators import backfill
from hoardline.plans import changes, reports, traffic
from hoardline.sources.tables import load
from tests.compare import spark_rows

REPORTS = ["company_dashboard", "company_detail", "platform_overview", "public_listings", "review_queue",
           "advertiser_suggestions", "company_audit_feed", "member_logins", "visible_listings"]
TRAFFIC = ["current_density", "congestion_range", "traffic_history", "insight_digest", "insights_due",
           "sampling_plan", "reading_duplicates"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS + TRAFFIC)
def test_reports_run_no_python(spark, sf001, name):
    mod = traffic if name in TRAFFIC else reports
    plan = _plan(getattr(mod, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["traffic_history", "insight_digest", "company_audit_feed"])
def test_per_key_limits_cut_before_the_shuffle(spark, sf001, name):
    mod = traffic if name in TRAFFIC else reports
    df = getattr(mod, name)(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_dashboard_scan_prunes_columns(spark, sf001):
    plan = reports.company_dashboard(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "image_data" not in plan and "data_sources" not in plan and "description" not in plan


def test_constraint_check_counts_keys_in_more_tasks_as_tables_grow(spark, sf001, monkeypatch):
    want = spark_rows(changes.constraint_check(spark, sf001))
    monkeypatch.setattr(backfill, "KEYS_A_TASK", 100)
    found = changes.constraint_check(spark, sf001)
    tasks = 1 + load(spark, sf001, "traffic_snapshots").count() // 100
    assert f", {tasks}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(found) == want


@pytest.mark.parametrize("name", ["company_dashboard", "review_queue", "traffic_history", "advertiser_suggestions"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    mod = traffic if name in TRAFFIC else reports
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(mod, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(mod, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
