"""Advertiser reports: spend against budget and board suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoardline.defaults import SUGGESTION_ROWS


def advertiser_spend(advertisers: DataFrame, listings: DataFrame) -> DataFrame:
    """Per advertiser: booked boards, their monthly price and the budget left.

    Boards are counted whatever their approval state or company.  The remainder is NULL
    without a budget and negative when over it.  Booked boards are reduced to one row per
    advertiser before the join.
    """
    spend = (listings.where((F.col("availability") == "booked") & F.col("customer_id").isNotNull())
             .groupBy(F.col("customer_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("booked_boards"), F.sum("price").cast("bigint").alias("spend")))
    out = advertisers.select("id", "company_id", "name", "budget").join(spend, "id", "left")
    booked = F.coalesce(F.col("booked_boards"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("spend"), F.lit(0)).cast("bigint")
    return out.select(F.col("id").alias("advertiser_id"), "company_id", "name", "budget",
                      booked.alias("booked_boards"), total.alias("spend"),
                      (F.col("budget") - total).alias("remaining"))


def advertiser_suggestions(advertisers: DataFrame, listings: DataFrame, k: int = SUGGESTION_ROWS) -> DataFrame:
    """Up to ``k`` available boards of the advertiser's company in the categories it already uses.

    An advertiser's categories come from boards of its own company tagged with it, in any
    state.  Candidates are cut to the ``k`` smallest ids per (company, category) before they
    meet the advertisers, so a large company never fans out; the final cut is again ``k``
    per advertiser, by id.
    """
    cats = (listings.where(F.col("customer_id").isNotNull())
            .select(F.col("customer_id").alias("advertiser_id"), "company_id", "category").distinct())
    cats = cats.join(advertisers.select(F.col("id").alias("advertiser_id"), "company_id"),
                     ["advertiser_id", "company_id"])
    per_cat = Window.partitionBy("company_id", "category").orderBy(F.col("billboard_id"))
    candidates = (listings.where((F.col("availability") == "available") & F.col("company_id").isNotNull())
                  .select(F.col("id").alias("billboard_id"), "company_id", "category")
                  .withColumn("_r", F.row_number().over(per_cat)).where(F.col("_r") <= k).drop("_r"))
    pairs = cats.join(candidates, ["company_id", "category"])
    per_adv = Window.partitionBy("advertiser_id").orderBy(F.col("billboard_id"))
    return (pairs.withColumn("rank", F.row_number().over(per_adv).cast("int")).where(F.col("rank") <= k)
            .select("advertiser_id", "billboard_id", "category", "rank"))


ADVERTISER_SPEND_SQL = """
SELECT a.id AS advertiser_id, a.company_id, a.name, a.budget,
       (SELECT count(*) FROM billboards b WHERE b.customer_id = a.id AND b.availability = 'booked')::BIGINT AS booked_boards,
       (SELECT coalesce(sum(price), 0) FROM billboards b WHERE b.customer_id = a.id AND b.availability = 'booked')::BIGINT AS spend,
       (a.budget - (SELECT coalesce(sum(price), 0) FROM billboards b
                    WHERE b.customer_id = a.id AND b.availability = 'booked'))::BIGINT AS remaining
FROM advertisers a
"""

ADVERTISER_SUGGESTIONS_SQL = """
WITH cats AS (
  SELECT DISTINCT a.id AS advertiser_id, a.company_id, b.category
  FROM advertisers a JOIN billboards b ON b.customer_id = a.id AND b.company_id = a.company_id
), cand AS (
  SELECT c.advertiser_id, b.id AS billboard_id, b.category,
         row_number() OVER (PARTITION BY c.advertiser_id ORDER BY b.id) AS r
  FROM cats c JOIN billboards b
    ON b.company_id = c.company_id AND b.category = c.category AND b.availability = 'available'
)
SELECT advertiser_id, billboard_id, category, r::INTEGER AS rank FROM cand WHERE r <= 10
"""
