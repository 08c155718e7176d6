from pyspark.sql import functions as F

from hoardline.operators import traffic as operators
from hoardline.operators.traffic import CONGESTION_BY_HOUR_SQL
from hoardline.plans import traffic
from hoardline.sources import load
from tests.compare import assert_same


def test_congestion_by_hour_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(traffic.congestion_by_hour(spark, root), root, CONGESTION_BY_HOUR_SQL)


def test_every_wanted_capture_is_queued_blocked_or_missed(spark, sf001):
    start = 1_740_000_000_000
    span = {"start": start, "end": start + 20 * 86_400_000}
    found = traffic.sampling_coverage(spark, sf001, **span)
    totals = found.agg(F.sum("wanted"), F.sum(F.col("queued") + F.col("blocked") + F.col("missed")), F.sum("queued")).first()
    assert totals[0] == totals[1] == traffic.sampling_plan(spark, sf001, **span).count()
    assert totals[2] > 0


def test_coverage_spans_all_captures_by_default(spark, sf001):
    local = F.to_date(F.timestamp_millis(F.col("tick_at") + 330 * 60_000))
    first, last = load(spark, sf001, "captures").agg(F.min(local), F.max(local)).first()
    found = traffic.sampling_coverage(spark, sf001).agg(F.min("day"), F.max("day"), F.countDistinct("day")).first()
    assert tuple(found) == (first, last, (last - first).days + 1)


def test_coverage_matches_the_plan_without_expanding_its_ticks(spark):
    day, tick = 86_400_000, 900_000
    start, end = 20_000 * day + 7 * tick, 20_003 * day + 50 * tick
    boards = spark.createDataFrame(
        [("a", "approved", "[8, 9.5, 23]", 1.0, 2.0), ("b", "approved", None, 1.0, 2.0), ("b", "approved", "[1, null]", 1.0, 2.0),
         (None, "approved", "[]", 1.0, 2.0), ("c", "draft", None, 1.0, 2.0)],
        "id string, approval_state string, peak_hours string, lat double, lng double")
    captures = spark.createDataFrame(
        [(board, start + i * tick + (i % 7 == 0), i % 3 == 0, "consent" if i % 3 == 1 else None)
         for board in ("a", "b", None) for i in range(-9, 320) for _ in range(1 + i % 2)],
        "billboard_id string, tick_at bigint, usable boolean, block_rule string")
    seen = {(r["billboard_id"], r["tick_at"]): (r["usable"], r["block_rule"]) for r in captures.collect() if r["billboard_id"]}
    for offset in (330, -200, 7):
        want = {}
        for row in operators.sampling_plan(boards, start, end, offset).collect():
            usable, rule = seen.get((row["billboard_id"], row["tick"]), (False, None))
            counts = want.setdefault((row["billboard_id"], (row["tick"] + offset * 60_000) // day), [0, 0, 0, 0])
            for i, hit in enumerate((True, usable, not usable and rule, not usable and not rule)):
                counts[i] += bool(hit)
        found = operators.sampling_coverage(boards, captures, start, end, offset)
        epoch = F.datediff("day", F.lit("1970-01-01").cast("date"))
        assert {(r[0], r[1]): list(r[2:]) for r in found.select(
            "billboard_id", epoch, "wanted", "queued", "blocked", "missed").collect()} == want
        assert str(start + 5 * tick) not in found._jdf.queryExecution().optimizedPlan().toString()
