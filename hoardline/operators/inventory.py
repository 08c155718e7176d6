"""Company inventory reports: counts, revenue, renewals, approval mix and favorites.

Listings are aggregated once per company in a single pass that carries every measure
(partial aggregation runs before the shuffle, so a company holding a large share of the
boards costs no more than any other).  Favorites are counted per board first and only
then attached to boards, so a join never multiplies revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.defaults import RENEWAL_HORIZON_MS, REPORT_NOW

APPROVAL_SEGMENTS = ["approved", "pending", "draft", "rejected"]


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _listing_measures(now: int) -> list[F.Column]:
    booked = F.col("availability") == "booked"
    return [
        F.count(F.lit(1)).alias("total"),
        _count_if(booked).alias("booked"),
        _count_if(F.col("availability") == "available").alias("available"),
        _count_if(F.col("availability") == "pending").alias("avail_pending"),
        F.coalesce(F.sum(F.when(booked, F.col("price"))), F.lit(0)).cast("bigint").alias("revenue"),
        _count_if(booked & F.col("booking_end").isNotNull()
                  & (F.col("booking_end") <= F.lit(now + RENEWAL_HORIZON_MS))).alias("expiring_soon"),
    ]


def _approval_measures() -> list[F.Column]:
    return [
        _count_if(F.col("approval_state") == "approved").alias("approved"),
        _count_if(F.col("approval_state") == "pending").alias("review_pending"),
        _count_if(F.col("approval_state") == "draft").alias("draft"),
        _count_if(F.col("approval_state") == "rejected").alias("rejected"),
    ]


def company_inventory_stats(listings: DataFrame, now: int = REPORT_NOW) -> DataFrame:
    """Per company id on listings: board counts by availability, booked revenue and renewals due.

    Renewals due are booked boards whose booking ends by ``now`` + 30 days, with no lower
    bound, so bookings that already ended count.  Approval state is ignored.
    """
    return (listings.where(F.col("company_id").isNotNull())
            .groupBy("company_id").agg(*_listing_measures(now)))


def company_approval_breakdown(listings: DataFrame) -> DataFrame:
    """Per company id on listings: approved, pending review, draft and rejected counts."""
    return (listings.where(F.col("company_id").isNotNull())
            .groupBy("company_id").agg(*_approval_measures()))


def favorites_per_board(favorites: DataFrame) -> DataFrame:
    """Distinct (user, board) favorites counted per board."""
    return (favorites.select("user_id", "billboard_id").dropDuplicates()
            .groupBy("billboard_id").agg(F.count(F.lit(1)).alias("favorites")))


def company_favorites(favorites: DataFrame, listings: DataFrame) -> DataFrame:
    """Per company: how often its boards, in any state, were saved; dangling favorites drop."""
    boards = listings.where(F.col("company_id").isNotNull()).select(F.col("id").alias("billboard_id"), "company_id")
    return (favorites_per_board(favorites).join(boards, "billboard_id")
            .groupBy("company_id").agg(F.sum("favorites").cast("bigint").alias("favorites")))


def company_dashboard(companies: DataFrame, listings: DataFrame, favorites: DataFrame,
                      now: int = REPORT_NOW) -> DataFrame:
    """One zero-filled row per company: inventory, revenue, renewals, approval mix and favorites.

    Boards whose company is NULL or unknown count nowhere.  Favorites are reduced to one
    count per board before they meet the boards, then every measure comes out of one
    aggregate over boards, which is left-joined onto the companies.
    """
    boards = (listings.where(F.col("company_id").isNotNull())
              .select("id", "company_id", "availability", "price", "booking_end", "approval_state"))
    with_favs = boards.join(favorites_per_board(favorites).withColumnRenamed("billboard_id", "id"), "id", "left")
    stats = with_favs.groupBy("company_id").agg(
        *_listing_measures(now), *_approval_measures(),
        F.coalesce(F.sum("favorites"), F.lit(0)).cast("bigint").alias("favorites"))
    measures = ["total", "booked", "available", "avail_pending", "revenue", "expiring_soon",
                "approved", "review_pending", "draft", "rejected", "favorites"]
    out = companies.select(F.col("id").alias("company_id")).join(stats, "company_id", "left")
    return out.select("company_id", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def renewal_list(listings: DataFrame, now: int = REPORT_NOW) -> DataFrame:
    """Booked boards ending by ``now`` + 30 days or already ended: the renewal worklist."""
    due = ((F.col("availability") == "booked") & F.col("booking_end").isNotNull()
           & (F.col("booking_end") <= F.lit(now + RENEWAL_HORIZON_MS)))
    return listings.where(due).select(
        F.col("id").alias("billboard_id"), "company_id", "customer_id", "price", "booking_end",
        (F.col("booking_end") < F.lit(now)).alias("ended"))


def segment_shares(listings: DataFrame) -> DataFrame:
    """Donut-chart segments of each company's listings by approval state.

    Four rows per company in the fixed order approved, pending, draft, rejected, with the
    share of the company total (0 when the total is 0), the percent rounded half up and the
    running start, the sum of the earlier shares.  The four segments come out of one
    aggregate and are unpivoted in place, so no window or second shuffle is needed.
    """
    counts = company_approval_breakdown(listings)
    cols = ["approved", "review_pending", "draft", "rejected"]
    total = F.col("approved") + F.col("review_pending") + F.col("draft") + F.col("rejected")

    def share_of(c: str) -> F.Column:
        return F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col(c) / F.col("total"))

    segments = []
    start = F.lit(0.0)
    for i, (name, c) in enumerate(zip(APPROVAL_SEGMENTS, cols)):
        segments.append(F.struct(F.lit(i + 1).alias("seq"), F.lit(name).alias("segment"),
                                 F.col(c).alias("n"), share_of(c).alias("share"), start.alias("start")))
        start = start + share_of(c)
    rows = counts.select("company_id", *cols, total.alias("total")).select(
        "company_id", "total", F.explode(F.array(*segments)).alias("s"))
    return rows.select(
        "company_id", F.col("s.seq").cast("int").alias("seq"), F.col("s.segment").alias("segment"),
        F.col("s.n").cast("bigint").alias("n"), F.col("total").cast("bigint").alias("total"),
        F.col("s.share").alias("share"), F.floor(F.col("s.share") * 100 + 0.5).cast("int").alias("percent"),
        F.col("s.start").alias("start"))


# Reference SQL (DuckDB) for the reports above, written with correlated subqueries rather
# than one aggregate so that it checks the Spark plan from a different direction.
_NOW = REPORT_NOW
_HORIZON = REPORT_NOW + RENEWAL_HORIZON_MS

COMPANY_INVENTORY_STATS_SQL = f"""
SELECT company_id,
       count(*)::BIGINT AS total,
       count(*) FILTER (WHERE availability = 'booked')::BIGINT AS booked,
       count(*) FILTER (WHERE availability = 'available')::BIGINT AS available,
       count(*) FILTER (WHERE availability = 'pending')::BIGINT AS avail_pending,
       coalesce(sum(price) FILTER (WHERE availability = 'booked'), 0)::BIGINT AS revenue,
       count(*) FILTER (WHERE availability = 'booked' AND booking_end IS NOT NULL
                        AND booking_end <= {_HORIZON})::BIGINT AS expiring_soon
FROM billboards WHERE company_id IS NOT NULL GROUP BY company_id
"""

COMPANY_APPROVAL_BREAKDOWN_SQL = """
SELECT company_id,
       count(*) FILTER (WHERE approval_state = 'approved')::BIGINT AS approved,
       count(*) FILTER (WHERE approval_state = 'pending')::BIGINT AS review_pending,
       count(*) FILTER (WHERE approval_state = 'draft')::BIGINT AS draft,
       count(*) FILTER (WHERE approval_state = 'rejected')::BIGINT AS rejected
FROM billboards WHERE company_id IS NOT NULL GROUP BY company_id
"""

COMPANY_FAVORITES_SQL = """
SELECT b.company_id, count(*)::BIGINT AS favorites
FROM (SELECT DISTINCT user_id, billboard_id FROM favorites) f
JOIN billboards b ON b.id = f.billboard_id
WHERE b.company_id IS NOT NULL GROUP BY b.company_id
"""

COMPANY_DASHBOARD_SQL = f"""
SELECT c.id AS company_id,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id)::BIGINT AS total,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND availability = 'booked')::BIGINT AS booked,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND availability = 'available')::BIGINT AS available,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND availability = 'pending')::BIGINT AS avail_pending,
  (SELECT coalesce(sum(price), 0) FROM billboards b WHERE b.company_id = c.id AND availability = 'booked')::BIGINT AS revenue,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND availability = 'booked'
      AND booking_end IS NOT NULL AND booking_end <= {_HORIZON})::BIGINT AS expiring_soon,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND approval_state = 'approved')::BIGINT AS approved,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND approval_state = 'pending')::BIGINT AS review_pending,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND approval_state = 'draft')::BIGINT AS draft,
  (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND approval_state = 'rejected')::BIGINT AS rejected,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, billboard_id FROM favorites) f
      WHERE f.billboard_id IN (SELECT id FROM billboards b WHERE b.company_id = c.id))::BIGINT AS favorites
FROM companies c
"""

RENEWAL_LIST_SQL = f"""
SELECT id AS billboard_id, company_id, customer_id, price, booking_end, booking_end < {_NOW} AS ended
FROM billboards
WHERE availability = 'booked' AND booking_end IS NOT NULL AND booking_end <= {_HORIZON}
"""

SEGMENT_SHARES_SQL = """
WITH c AS (
  SELECT company_id, s.seq, s.segment,
         count(*) FILTER (WHERE approval_state = s.segment) AS n
  FROM billboards,
       (VALUES (1, 'approved'), (2, 'pending'), (3, 'draft'), (4, 'rejected')) s(seq, segment)
  WHERE company_id IS NOT NULL
  GROUP BY company_id, s.seq, s.segment
), t AS (
  SELECT *, sum(n) OVER (PARTITION BY company_id) AS total FROM c
), s AS (
  SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE n / total END AS share FROM t
)
SELECT company_id, seq::INTEGER AS seq, segment, n::BIGINT AS n, total::BIGINT AS total, share,
       floor(share * 100 + 0.5)::INTEGER AS percent,
       coalesce(sum(share) OVER (PARTITION BY company_id ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start
FROM s
"""
