"""Congestion readings: current labels, chart ranges, histories, digests and sampling.

One board holds a large share of all readings, so every per-board step is either a
partial aggregate (which collapses the hot board before the shuffle) or a ranked window
with a small limit (which Spark cuts inside each input partition).  Full per-board
windows without a limit are avoided.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoardline.defaults import (
    DAY_MS,
    DEFAULT_PEAK_HOURS,
    HISTORY_ROWS,
    INSIGHT_DIGEST_ROWS,
    INSIGHT_MAX_AGE_MS,
    INSIGHT_MIN_READINGS,
    INSIGHT_NEW_READINGS,
    LOCAL_OFFSET_MINUTES,
    MINUTE_MS,
    REPORT_NOW,
    TICK_MS,
)

# Thresholds of the fixed congestion scale: free below 50, heavy from 50, severe from 85.
HEAVY_FROM = 50
SEVERE_FROM = 85


def latest_readings(snapshots: DataFrame) -> DataFrame:
    """All readings at each board's latest capture time, ties and repeats included."""
    latest = snapshots.groupBy("billboard_id").agg(F.max("captured_at").alias("captured_at"))
    return snapshots.join(latest, ["billboard_id", "captured_at"], "left_semi")


def current_density(snapshots: DataFrame) -> DataFrame:
    """Boards per congestion label, judged by each board's latest readings.

    The latest time is chosen first; NULL labels are dropped after that choice.
    """
    return (latest_readings(snapshots.select("billboard_id", "captured_at", "density_label"))
            .where(F.col("density_label").isNotNull())
            .groupBy("density_label").agg(F.count(F.lit(1)).alias("boards")))


def board_score_range(snapshots: DataFrame) -> DataFrame:
    """Per board: minimum, maximum and number of readings."""
    return snapshots.groupBy("billboard_id").agg(
        F.min("congestion_score").alias("_min"), F.max("congestion_score").alias("_max"),
        F.count(F.lit(1)).alias("_readings"))


def congestion_range(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per listing, the chart scale: the range over all approved boards widened by its own.

    The approved range is two scalars computed once from per-board ranges; each listing
    then combines them with its own range, so the ``OR`` in the definition never becomes
    a join.
    """
    per_board = board_score_range(snapshots)
    approved = listings.where(F.col("approval_state") == "approved").select(F.col("id").alias("billboard_id"))
    approved_ranges = per_board.join(approved, "billboard_id", "left_semi")
    lo = approved_ranges.select(F.min("_min")).scalar()
    hi = approved_ranges.select(F.max("_max")).scalar()
    out = listings.select(F.col("id").alias("billboard_id")).join(per_board, "billboard_id", "left")
    return out.select("billboard_id", F.least(lo, F.col("_min")).cast("int").alias("range_min"),
                      F.greatest(hi, F.col("_max")).cast("int").alias("range_max"))


def _newest_first(k: int) -> tuple[Window, Column]:
    w = Window.partitionBy("billboard_id").orderBy(F.col("captured_at").desc(), F.col("id").asc())
    return w, F.row_number().over(w)


def traffic_history(listings: DataFrame, snapshots: DataFrame, k: int = HISTORY_ROWS) -> DataFrame:
    """Each listing's latest ``k`` readings with its cached insight and chart range."""
    _, pos = _newest_first(k)
    recent = (snapshots.withColumn("pos", pos.cast("int")).where(F.col("pos") <= k)
              .withColumnRenamed("id", "snapshot_id"))
    boards = listings.select(F.col("id").alias("billboard_id"), "ai_insights", "ai_insights_updated_at")
    ranges = congestion_range(listings, snapshots)
    return (recent.join(boards, "billboard_id").join(ranges, "billboard_id")
            .select("billboard_id", "snapshot_id", "pos", "captured_at", "congestion_score", "density_label",
                    "note", "ai_insights", "ai_insights_updated_at", "range_min", "range_max"))


def utc_minute_text(epoch_ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm' in UTC, whatever the session time zone."""
    wall = F.timestamp_add("MILLISECOND", epoch_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd HH:mm")


def digest_line(captured_at: Column, score: Column, label: Column) -> Column:
    """One digest line: time, an em dash, the score and the label; NULL prints as 'null'."""
    return F.concat(utc_minute_text(captured_at), F.lit(" — score "),
                    F.coalesce(score.cast("string"), F.lit("null")), F.lit(" ("),
                    F.coalesce(label, F.lit("null")), F.lit(")"))


def insight_digest(listings: DataFrame, snapshots: DataFrame, k: int = INSIGHT_DIGEST_ROWS,
                   min_readings: int = INSIGHT_MIN_READINGS) -> DataFrame:
    """Text digest of the latest ``k`` readings of every board with enough history.

    The cut to ``k`` happens before the lines are gathered, so a digest never exceeds it.
    """
    counts = snapshots.groupBy("billboard_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_readings)
    _, pos = _newest_first(k)
    recent = (snapshots.withColumn("_pos", pos).where(F.col("_pos") <= k)
              .select("billboard_id", "_pos", digest_line(F.col("captured_at"), F.col("congestion_score"),
                                                          F.col("density_label")).alias("_line")))
    lines = recent.groupBy("billboard_id").agg(F.sort_array(F.collect_list(F.struct("_pos", "_line"))).alias("_l"))
    boards = listings.select(F.col("id").alias("billboard_id"), "title", "area", "type", "price", "traffic")
    return (boards.join(counts.select("billboard_id"), "billboard_id").join(lines, "billboard_id")
            .select("billboard_id", "title", "area", "type", "price", "traffic",
                    F.transform("_l", lambda s: s["_line"]).alias("lines")))


def insights_due(listings: DataFrame, snapshots: DataFrame, now: int = REPORT_NOW,
                 min_readings: int = INSIGHT_MIN_READINGS, max_age_ms: int = INSIGHT_MAX_AGE_MS,
                 new_readings: int = INSIGHT_NEW_READINGS) -> DataFrame:
    """Boards whose written insight is stale by age or by new readings, with enough history.

    A board never refreshed counts as refreshed at time 0.  Readings are counted per board
    and day before they meet boards, so a board with very many readings stays small; only
    readings of the day of the last refresh are compared with its exact time.
    """
    day = lambda time: F.floor(F.col(time) / DAY_MS)
    last = listings.select(F.col("id").alias("billboard_id"),
                           F.coalesce(F.col("ai_insights_updated_at"), F.lit(0)).alias("last_refresh"))
    readings = snapshots.select("billboard_id", "captured_at", day("captured_at").alias("_day"))
    board = ["billboard_id", "last_refresh"]
    whole_days = (readings.groupBy("billboard_id", "_day").agg(F.count(F.lit(1)).alias("_n")).join(last, "billboard_id")
                  .groupBy(*board).agg(F.sum("_n").alias("total_readings"),
                                       F.sum(F.when(F.col("_day") > day("last_refresh"), F.col("_n"))).alias("_later")))
    same_day = (readings.join(last.withColumn("_day", day("last_refresh")), ["billboard_id", "_day"])
                .where(F.col("captured_at") > F.col("last_refresh")).groupBy(*board).agg(F.count(F.lit(1)).alias("_same")))
    counted = whole_days.join(same_day, board, "left").withColumn(
        "new_readings", F.coalesce("_later", F.lit(0)) + F.coalesce("_same", F.lit(0)))
    by_age = F.lit(now) - F.col("last_refresh") > max_age_ms
    by_volume = F.col("new_readings") >= new_readings
    return (counted.select("billboard_id", "last_refresh", "total_readings", "new_readings",
                           by_age.alias("by_age"), by_volume.alias("by_volume"))
            .where((F.col("total_readings") >= min_readings) & (F.col("by_age") | F.col("by_volume"))))


def scaled_label(score: Column) -> Column:
    """The fixed scale: NULL, 'free' below 50, 'heavy' from 50, 'severe' from 85."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score < HEAVY_FROM, F.lit("free")).when(score < SEVERE_FROM, F.lit("heavy"))
            .otherwise(F.lit("severe")))


def label_density(snapshots: DataFrame) -> DataFrame:
    """Every reading relabelled on the fixed scale, flagged where the stored label differs."""
    scaled = scaled_label(F.col("congestion_score"))
    return snapshots.select("id", "billboard_id", "congestion_score", "density_label", scaled.alias("scaled_label"),
                            (F.col("density_label") != scaled).alias("disagrees"))


READING_KEY = ["billboard_id", "captured_at", "congestion_score", "density_label", "note"]


def reading_duplicates(snapshots: DataFrame) -> DataFrame:
    """Readings stored twice: one row per group of equal readings, the one to keep and the rest.

    Readings are equal when board, capture time, score, label and note match, NULLs
    matching NULLs.  The earliest-scored member, then the smallest id, is kept.
    """
    groups = snapshots.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("id", F.struct("created_at", "id")).alias("keep_id"),
        F.sort_array(F.collect_list("id")).alias("_ids"))
    return (groups.where(F.col("copies") >= 2)
            .select("billboard_id", "captured_at", "keep_id", "copies",
                    F.array_remove("_ids", F.col("keep_id")).alias("drop_ids")))


def duplicate_reading_members(snapshots: DataFrame) -> DataFrame:
    """The same grouping in long form: one row per reading to drop, with the one it repeats.

    This form never gathers a group into one row, so it suits very large groups of copies.
    """
    groups = (snapshots.groupBy(*READING_KEY)
              .agg(F.count(F.lit(1)).alias("copies"), F.min_by("id", F.struct("created_at", "id")).alias("keep_id"))
              .where(F.col("copies") >= 2))
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in READING_KEY])
    return (snapshots.alias("r").join(groups.alias("g"), same)
            .where(F.col("r.id") != F.col("g.keep_id"))
            .select(F.col("r.id").alias("drop_id"), "g.keep_id", "r.billboard_id", "r.captured_at"))


def peak_hours(raw: Column) -> Column:
    """The numbers of a board's peak-hour JSON array; default hours when NULL, broken or empty."""
    parsed = F.from_json(raw, "array<double>")
    default = F.array(*[F.lit(float(h)) for h in DEFAULT_PEAK_HOURS])
    return F.when(parsed.isNull() | (F.size(parsed) <= 0), default).otherwise(parsed)


def local_time(at: Column, offset_minutes: int) -> tuple[Column, Column]:
    """Hour of the day and minute of the hour at a place ``offset_minutes`` ahead of UTC."""
    local = at + F.lit(offset_minutes * MINUTE_MS)
    return F.floor(local / 3_600_000) % 24, F.floor(local / MINUTE_MS) % 60


def sampling_plan(listings: DataFrame, start: int, end: int, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Approved boards due for a map capture at each 15-minute tick in [start, end).

    A board is due at every tick whose local hour is one of its peak hours, and hourly
    otherwise (local minute 0).  Each board expands its own ticks with a generator, so
    the plan is a narrow per-board step with no join.
    """
    first = -(-start // TICK_MS) * TICK_MS
    boards = listings.where(F.col("approval_state") == "approved").select(
        F.col("id").alias("billboard_id"), "lat", "lng", peak_hours(F.col("peak_hours")).alias("_peaks"))
    if first >= end:
        return boards.where(F.lit(False)).select(F.lit(0).cast("bigint").alias("tick"), "billboard_id", "lat", "lng")
    ticks = boards.select("*", F.explode(F.sequence(F.lit(first), F.lit(end - 1), F.lit(TICK_MS))).alias("tick"))
    hour, minute = local_time(F.col("tick"), offset_minutes)
    due = F.array_contains(F.col("_peaks"), hour.cast("double")) | (minute == 0)
    return ticks.where(due).select(F.col("tick").cast("bigint").alias("tick"), "billboard_id", "lat", "lng")


def congestion_by_hour(snapshots: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Congestion per board and local hour of day: readings, mean, spread and range of the scores.

    One aggregate, so the board with most readings is reduced before the shuffle.
    """
    hour = F.pmod(F.floor((F.col("captured_at") + offset_minutes * MINUTE_MS) / 3_600_000), F.lit(24)).cast("int")
    score = F.col("congestion_score")
    return (snapshots.where(score.isNotNull()).groupBy("billboard_id", hour.alias("local_hour"))
            .agg(F.count(score).alias("readings"), F.avg(score).alias("mean_score"), F.stddev_pop(score).alias("stddev_score"),
                 F.min(score).alias("min_score"), F.max(score).alias("max_score")))


def sampling_coverage(listings: DataFrame, classified: DataFrame, start: int, end: int,
                      offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Per approved board and local day: captures the plan wants, and how many were queued, blocked or missed.

    ``classified`` are captures with ``usable`` and ``block_rule``.  The plan repeats daily, so
    the captures it wants are counted per board and hour of day and expanded to days, never
    to ticks; only ticks that have captures are looked up in it one by one.
    """
    first, offset = -(-start // TICK_MS) * TICK_MS, offset_minutes * MINUTE_MS
    first_day, last_day = (first + offset) // DAY_MS, (end - 1 + offset) // DAY_MS
    # An id on several rows is due once for each of them, as in the plan.
    boards = (listings.where(F.col("approval_state") == "approved")
              .select(F.col("id").alias("billboard_id"), peak_hours(F.col("peak_hours")).alias("_peaks"))
              .groupBy("billboard_id").agg(F.count(F.lit(1)).alias("_hourly"), F.array(
                  *[F.count_if(F.array_contains("_peaks", F.lit(float(h)))) for h in range(24)]).alias("_peak")))

    def wanted_on(day: int) -> Column:
        begin = max(first, -(-(day * DAY_MS - offset) // TICK_MS) * TICK_MS)
        local = [tick + offset for tick in range(begin, min(end, (day + 1) * DAY_MS - offset), TICK_MS)]
        between = Counter(at // 3_600_000 % 24 for at in local if at // MINUTE_MS % 60)
        return sum((F.col("_peak")[hour] * n for hour, n in between.items()), F.col("_hourly") * (len(local) - between.total()))

    hour, minute = local_time(F.col("tick_at"), offset_minutes)
    due = F.coalesce(F.when(minute == 0, F.col("_hourly")).otherwise(F.get("_peak", hour.cast("int"))), F.lit(0))
    usable, blocked = F.coalesce("usable", F.lit(False)), F.coalesce("blocked", F.lit(False))
    captured = (classified.where((F.col("tick_at") >= first) & (F.col("tick_at") < end) & (F.col("tick_at") % TICK_MS == 0))
                .groupBy("billboard_id", "tick_at")
                .agg(F.max("usable").alias("usable"), F.max(F.col("block_rule").isNotNull()).alias("blocked"))
                .join(boards, "billboard_id")
                .groupBy("billboard_id", F.floor((F.col("tick_at") + offset) / DAY_MS).alias("day"))
                .agg(F.sum(F.when(usable, due).otherwise(0)).alias("queued"),
                     F.sum(F.when(~usable & blocked, due).otherwise(0)).alias("blocked"))
                .groupBy("billboard_id").agg(F.collect_list(F.struct("day", "queued", "blocked")).alias("_captured")))
    none = F.lit(0).cast("bigint")
    others = F.array_except(F.sequence(F.lit(first_day).cast("bigint"), F.lit(last_day).cast("bigint")),
                            F.coalesce("_captured.day", F.array().cast("array<bigint>")))
    others = F.transform(others, lambda day: F.struct(day.alias("day"), none.alias("queued"), none.alias("blocked")))
    empty = F.array().cast("array<struct<day:bigint,queued:bigint,blocked:bigint>>")
    days = (boards.join(captured, "billboard_id", "left")
            .select("billboard_id", wanted_on(first_day).alias("_first"), wanted_on(first_day + 1).alias("_whole"),
                    wanted_on(last_day).alias("_last"), F.concat(F.coalesce("_captured", empty), others).alias("_days"))
            .select("billboard_id", "_first", "_whole", "_last", F.explode("_days").alias("_on")))
    wanted = F.when(F.col("_on.day") == first_day, F.col("_first")).when(F.col("_on.day") == last_day, F.col("_last")).otherwise(F.col("_whole"))
    return (days.select("billboard_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_on.day").cast("int")).alias("day"),
                        wanted.alias("wanted"), "_on.queued", "_on.blocked")
            .where(F.col("wanted") > 0).withColumn("missed", F.col("wanted") - F.col("queued") - F.col("blocked")))


CONGESTION_BY_HOUR_SQL = """
SELECT billboard_id, (((captured_at + 330 * 60000) // 3600000) % 24)::INTEGER AS local_hour, count(*) AS readings,
       avg(congestion_score) AS mean_score, stddev_pop(congestion_score) AS stddev_score,
       min(congestion_score) AS min_score, max(congestion_score) AS max_score
FROM traffic_snapshots WHERE congestion_score IS NOT NULL GROUP BY ALL
"""

CURRENT_DENSITY_SQL = """
SELECT density_label, count(*)::BIGINT AS boards
FROM traffic_snapshots t
WHERE captured_at = (SELECT max(captured_at) FROM traffic_snapshots s WHERE s.billboard_id = t.billboard_id)
  AND density_label IS NOT NULL
GROUP BY density_label
"""

CONGESTION_RANGE_SQL = """
WITH a AS (SELECT min(congestion_score) AS lo, max(congestion_score) AS hi FROM traffic_snapshots
           WHERE billboard_id IN (SELECT id FROM billboards WHERE approval_state = 'approved'))
SELECT b.id AS billboard_id,
       (SELECT min(congestion_score) FROM traffic_snapshots s
        WHERE s.billboard_id = b.id OR s.billboard_id IN (SELECT id FROM billboards WHERE approval_state = 'approved'))::INTEGER AS range_min,
       (SELECT max(congestion_score) FROM traffic_snapshots s
        WHERE s.billboard_id = b.id OR s.billboard_id IN (SELECT id FROM billboards WHERE approval_state = 'approved'))::INTEGER AS range_max
FROM billboards b
"""

TRAFFIC_HISTORY_SQL = """
WITH r AS (
  SELECT s.billboard_id, s.id AS snapshot_id,
         (row_number() OVER (PARTITION BY s.billboard_id ORDER BY s.captured_at DESC, s.id ASC))::INTEGER AS pos,
         s.captured_at, s.congestion_score, s.density_label, s.note
  FROM traffic_snapshots s
), ap AS (SELECT min(congestion_score) AS lo, max(congestion_score) AS hi FROM traffic_snapshots
          WHERE billboard_id IN (SELECT id FROM billboards WHERE approval_state = 'approved')),
own AS (SELECT billboard_id, min(congestion_score) AS lo, max(congestion_score) AS hi
        FROM traffic_snapshots GROUP BY billboard_id)
SELECT r.*, b.ai_insights, b.ai_insights_updated_at,
       least(ap.lo, own.lo)::INTEGER AS range_min, greatest(ap.hi, own.hi)::INTEGER AS range_max
FROM r JOIN billboards b ON b.id = r.billboard_id JOIN own ON own.billboard_id = r.billboard_id, ap
WHERE r.pos <= 500
"""

INSIGHT_DIGEST_SQL = """
WITH r AS (
  SELECT billboard_id, captured_at, id,
         strftime(make_timestamp(captured_at * 1000), '%Y-%m-%d %H:%M') || ' — score '
           || coalesce(congestion_score::VARCHAR, 'null') || ' (' || coalesce(density_label, 'null') || ')' AS line,
         row_number() OVER (PARTITION BY billboard_id ORDER BY captured_at DESC, id ASC) AS pos,
         count(*) OVER (PARTITION BY billboard_id) AS n
  FROM traffic_snapshots
)
SELECT b.id AS billboard_id, b.title, b.area, b.type, b.price, b.traffic, list(r.line ORDER BY r.pos) AS lines
FROM billboards b JOIN r ON r.billboard_id = b.id
WHERE r.n >= 5 AND r.pos <= 200
GROUP BY b.id, b.title, b.area, b.type, b.price, b.traffic
"""

INSIGHTS_DUE_SQL = f"""
WITH c AS (
  SELECT b.id AS billboard_id, coalesce(b.ai_insights_updated_at, 0) AS last_refresh,
         count(*)::BIGINT AS total_readings,
         count(*) FILTER (WHERE s.captured_at > coalesce(b.ai_insights_updated_at, 0))::BIGINT AS new_readings
  FROM billboards b JOIN traffic_snapshots s ON s.billboard_id = b.id
  GROUP BY b.id, b.ai_insights_updated_at
)
SELECT billboard_id, last_refresh, total_readings, new_readings,
       {REPORT_NOW} - last_refresh > {INSIGHT_MAX_AGE_MS} AS by_age, new_readings >= 20 AS by_volume
FROM c
WHERE total_readings >= 5 AND ({REPORT_NOW} - last_refresh > {INSIGHT_MAX_AGE_MS} OR new_readings >= 20)
"""

LABEL_DENSITY_SQL = """
SELECT id, billboard_id, congestion_score, density_label,
       CASE WHEN congestion_score IS NULL THEN NULL WHEN congestion_score < 50 THEN 'free'
            WHEN congestion_score < 85 THEN 'heavy' ELSE 'severe' END AS scaled_label,
       density_label <> CASE WHEN congestion_score IS NULL THEN NULL WHEN congestion_score < 50 THEN 'free'
            WHEN congestion_score < 85 THEN 'heavy' ELSE 'severe' END AS disagrees
FROM traffic_snapshots
"""

READING_DUPLICATES_SQL = """
SELECT billboard_id, captured_at, keep_id, copies, list_sort(list_filter(ids, lambda x: x <> keep_id)) AS drop_ids
FROM (SELECT billboard_id, captured_at, arg_min(id, (created_at, id)) AS keep_id, count(*)::BIGINT AS copies,
             list(id) AS ids
      FROM traffic_snapshots
      GROUP BY billboard_id, captured_at, congestion_score, density_label, note
      HAVING count(*) >= 2)
"""

_PLAN_START = REPORT_NOW - 86_400_000
_PLAN_FIRST = -(-_PLAN_START // TICK_MS) * TICK_MS
_OFFSET_MS = LOCAL_OFFSET_MINUTES * MINUTE_MS

SAMPLING_PLAN_SQL = f"""
WITH b AS (
  SELECT id, lat, lng,
         CASE WHEN json_valid(peak_hours) AND json_type(peak_hours::JSON) = 'ARRAY'
                   AND json_array_length(peak_hours::JSON) > 0
              THEN TRY_CAST(peak_hours::JSON AS DOUBLE[]) END AS parsed
  FROM billboards WHERE approval_state = 'approved'
), p AS (SELECT id, lat, lng, coalesce(parsed, [8, 9, 14, 17, 18]::DOUBLE[]) AS peaks FROM b),
t AS (SELECT unnest(range({_PLAN_FIRST}::BIGINT, {REPORT_NOW}::BIGINT, {TICK_MS}::BIGINT)) AS tick)
SELECT t.tick::BIGINT AS tick, p.id AS billboard_id, p.lat, p.lng
FROM p, t
WHERE list_contains(p.peaks, (((t.tick + {_OFFSET_MS}) // 3600000) % 24)::DOUBLE)
   OR ((t.tick + {_OFFSET_MS}) // 60000) % 60 = 0
"""

DUPLICATE_READING_MEMBERS_SQL = """
WITH g AS (
  SELECT *, arg_min(id, (created_at, id)) OVER (PARTITION BY billboard_id, captured_at, congestion_score,
                                                density_label, note) AS keep_id
  FROM traffic_snapshots
)
SELECT id AS drop_id, keep_id, billboard_id, captured_at FROM g WHERE id <> keep_id
"""
