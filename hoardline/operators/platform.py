"""Platform-wide counts and the admin overview.

Each measure is one global or low-cardinality aggregate, so partial aggregation keeps the
shuffle to a handful of rows whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.defaults import TOP_AREAS
from hoardline.functions.frames import single_row
from hoardline.functions.ordering import ranked_top


def _cnt(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def users_by_role(users: DataFrame) -> DataFrame:
    """Accounts per stored role; roles nobody holds give no row."""
    return users.groupBy("role").agg(F.count(F.lit(1)).alias("users"))


def listings_by_state(listings: DataFrame) -> DataFrame:
    """Listings per stored approval state, with or without a company."""
    return listings.groupBy("approval_state").agg(F.count(F.lit(1)).alias("listings"))


def approved_by_availability(listings: DataFrame) -> DataFrame:
    """Approved listings per availability value."""
    return (listings.where(F.col("approval_state") == "approved")
            .groupBy("availability").agg(F.count(F.lit(1)).alias("listings")))


def platform_revenue(listings: DataFrame) -> DataFrame:
    """Monthly price of approved booked boards, and of all approved boards; 0 when none."""
    approved = listings.where(F.col("approval_state") == "approved")
    return approved.agg(
        F.coalesce(F.sum(F.when(F.col("availability") == "booked", F.col("price"))), F.lit(0)).cast("bigint").alias("booked_revenue"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("potential_revenue"))


def area_spend(listings: DataFrame) -> DataFrame:
    """Spend and distinct advertisers per exact area text over approved booked boards."""
    booked = listings.where((F.col("approval_state") == "approved") & (F.col("availability") == "booked"))
    return booked.groupBy("area").agg(F.sum("price").cast("bigint").alias("spend"),
                                      F.count_distinct("customer_id").alias("customers"))


def top_areas_by_spend(listings: DataFrame, k: int = TOP_AREAS) -> DataFrame:
    """The ``k`` areas with the highest spend, ties by area in binary order."""
    top = ranked_top(area_spend(listings), [F.col("spend").desc(), F.col("area").asc()], k)
    return top.select("rank", "area", "spend", "customers")


def company_totals(companies: DataFrame, users: DataFrame, listings: DataFrame) -> DataFrame:
    """Provider and agency companies, and users and listings that name a company; one row."""
    c = companies.agg(_cnt(F.col("type") == "provider").alias("providers"),
                      _cnt(F.col("type") == "agency").alias("agencies"))
    u = users.agg(F.count("company_id").alias("users_with_company"))
    b = listings.agg(F.count("company_id").alias("listings_with_company"))
    return single_row(c, u, b)


def control_counts(pending: DataFrame, users: DataFrame) -> DataFrame:
    """Queue depth, superuser count and whether there are no accounts; one row."""
    q = pending.agg(F.count(F.lit(1)).alias("queue_depth"))
    u = users.agg(_cnt(F.col("role") == "superuser").alias("superusers"),
                  (F.count(F.lit(1)) == 0).alias("no_users"))
    return single_row(q, u)


def _as_map(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.agg(F.map_from_entries(F.coalesce(F.collect_list(F.struct(F.col(key), F.col(value).cast("bigint"))),
                                                F.array())).alias(name))


def platform_overview(users: DataFrame, companies: DataFrame, listings: DataFrame,
                      density: DataFrame) -> DataFrame:
    """The admin overview in one row.

    ``density`` is the current-density table (label, boards).  The maps are built from
    grouped results whose size is the number of distinct stored values, not the number
    of rows, and the top areas are a bounded top-k.
    """
    roles = _as_map(users_by_role(users), "role", "users", "users_by_role")
    states = _as_map(listings_by_state(listings), "approval_state", "listings", "by_state")
    avail = _as_map(approved_by_availability(listings), "availability", "listings", "approved_by_availability")
    dens = _as_map(density, "density_label", "boards", "density")
    top = top_areas_by_spend(listings).agg(
        F.coalesce(F.transform(F.sort_array(F.collect_list(F.struct("rank", "area", "spend", "customers"))),
                               lambda s: F.struct(s["area"].alias("area"), s["spend"].alias("spend"),
                                                  s["customers"].alias("customers"))),
                   F.array()).alias("top_areas"))
    totals = company_totals(companies, users, listings)
    revenue = platform_revenue(listings)
    return (single_row(roles, totals, states, avail, revenue, dens, top)
            .select("users_by_role", "providers", "agencies", "users_with_company", "listings_with_company",
                    "by_state", "approved_by_availability", "booked_revenue", "potential_revenue",
                    "density", "top_areas"))


USERS_BY_ROLE_SQL = "SELECT role, count(*)::BIGINT AS users FROM users GROUP BY role"

LISTINGS_BY_STATE_SQL = "SELECT approval_state, count(*)::BIGINT AS listings FROM billboards GROUP BY approval_state"

APPROVED_BY_AVAILABILITY_SQL = """
SELECT availability, count(*)::BIGINT AS listings FROM billboards
WHERE approval_state = 'approved' GROUP BY availability
"""

PLATFORM_REVENUE_SQL = """
SELECT coalesce(sum(CASE WHEN availability = 'booked' THEN price END), 0)::BIGINT AS booked_revenue,
       coalesce(sum(price), 0)::BIGINT AS potential_revenue
FROM billboards WHERE approval_state = 'approved'
"""

TOP_AREAS_BY_SPEND_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY spend DESC, area ASC))::INTEGER AS rank, area, spend, customers
  FROM (SELECT area, sum(price)::BIGINT AS spend, count(DISTINCT customer_id)::BIGINT AS customers
        FROM billboards WHERE approval_state = 'approved' AND availability = 'booked' GROUP BY area)
) WHERE rank <= 8
"""

COMPANY_TOTALS_SQL = """
SELECT (SELECT count(*) FROM companies WHERE type = 'provider')::BIGINT AS providers,
       (SELECT count(*) FROM companies WHERE type = 'agency')::BIGINT AS agencies,
       (SELECT count(*) FROM users WHERE company_id IS NOT NULL)::BIGINT AS users_with_company,
       (SELECT count(*) FROM billboards WHERE company_id IS NOT NULL)::BIGINT AS listings_with_company
"""

CONTROL_COUNTS_SQL = """
SELECT (SELECT count(*) FROM pending_snapshots)::BIGINT AS queue_depth,
       (SELECT count(*) FROM users WHERE role = 'superuser')::BIGINT AS superusers,
       (SELECT count(*) = 0 FROM users) AS no_users
"""

PLATFORM_OVERVIEW_SQL = """
WITH latest AS (
  SELECT density_label FROM traffic_snapshots t
  WHERE captured_at = (SELECT max(captured_at) FROM traffic_snapshots s WHERE s.billboard_id = t.billboard_id)
    AND density_label IS NOT NULL
), areas AS (
  SELECT area, sum(price)::BIGINT AS spend, count(DISTINCT customer_id)::BIGINT AS customers
  FROM billboards WHERE approval_state = 'approved' AND availability = 'booked' GROUP BY area
  ORDER BY spend DESC, area ASC LIMIT 8
)
SELECT
  (SELECT map_from_entries(list({'k': role, 'v': n}))
     FROM (SELECT role, count(*)::BIGINT AS n FROM users GROUP BY role)) AS users_by_role,
  (SELECT count(*) FROM companies WHERE type = 'provider')::BIGINT AS providers,
  (SELECT count(*) FROM companies WHERE type = 'agency')::BIGINT AS agencies,
  (SELECT count(*) FROM users WHERE company_id IS NOT NULL)::BIGINT AS users_with_company,
  (SELECT count(*) FROM billboards WHERE company_id IS NOT NULL)::BIGINT AS listings_with_company,
  (SELECT map_from_entries(list({'k': approval_state, 'v': n}))
     FROM (SELECT approval_state, count(*)::BIGINT AS n FROM billboards GROUP BY approval_state)) AS by_state,
  (SELECT map_from_entries(list({'k': availability, 'v': n}))
     FROM (SELECT availability, count(*)::BIGINT AS n FROM billboards WHERE approval_state = 'approved'
           GROUP BY availability)) AS approved_by_availability,
  (SELECT coalesce(sum(price) FILTER (WHERE availability = 'booked'), 0) FROM billboards
     WHERE approval_state = 'approved')::BIGINT AS booked_revenue,
  (SELECT coalesce(sum(price), 0) FROM billboards WHERE approval_state = 'approved')::BIGINT AS potential_revenue,
  (SELECT map_from_entries(list({'k': density_label, 'v': n}))
     FROM (SELECT density_label, count(*)::BIGINT AS n FROM latest GROUP BY density_label)) AS density,
  (SELECT list({'area': area, 'spend': spend, 'customers': customers} ORDER BY spend DESC, area ASC) FROM areas) AS top_areas
"""
