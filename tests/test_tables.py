"""Table-level properties: reports round-trip through JSON records, audit rows are
numbered after the log, and change jobs add no constraint violations."""

import os
import tempfile

from pyspark.sql import functions as F

from hoardline.operators import backfill, requests
from hoardline.plans import changes, reports
from hoardline.sources import load, load_all, write_json_records
from tests.compare import spark_rows


def test_report_round_trips_through_json_records(spark, sf001):
    df = reports.company_detail(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="hoardline-json-", dir="/tmp"), "detail")
    write_json_records(df, path)
    back = spark.read.schema(df.schema).json(path)
    assert spark_rows(back) == spark_rows(df)
    text = spark.read.text(path).first()[0]
    assert '"last_login":null' in text or '"last_login":' in text


def test_audit_rows_are_numbered_after_the_log(spark, sf001):
    log = load(spark, sf001, "audit_log")
    top = log.agg(F.max("id")).first()[0]
    events = changes.outputs(spark, sf001, "company_creations")["audit"].unionByName(
        changes.outputs(spark, sf001, "owner_verifications")["audit"])
    events = events.unionByName(events.limit(1).withColumn("user_id", F.lit("")).withColumn("detail", F.lit(None)))
    out = requests.append_audit(log, events)
    new = out.where(F.col("id") > top).orderBy("id").collect()
    assert [r.id for r in new] == list(range(top + 1, top + 1 + events.count()))
    assert out.count() == log.count() + events.count()
    assert any(r.user_id is None and r.detail == "" for r in new)


def _violations(spark, tables):
    return {tuple(r) for r in backfill.constraint_check(tables).collect()}


def test_change_jobs_add_no_violations(spark, sf001):
    base = load_all(spark, sf001, list(backfill.NOT_NULL))
    before = _violations(spark, base)
    for job in ("listing_deletions", "user_deletions", "advertiser_deletions", "format_changes", "company_backfill",
                "customer_assignments", "advertiser_changes"):
        out = changes.outputs(spark, sf001, job)
        tables = dict(base, **{k: v for k, v in out.items() if k in base})
        after = _violations(spark, tables)
        assert not after - before, (job, sorted(after - before)[:5])
