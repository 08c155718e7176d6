"""Audit feeds and per-company membership and sign-in reports.

Sign-in counts are reduced to one row per user before they meet the accounts, so an
account with a flood of events is a single row by the time it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoardline.defaults import AUDIT_FEED_ROWS, REPORT_NOW
from hoardline.functions.ordering import ranked_top
from hoardline.operators.inventory import company_dashboard


def logins_per_user(audit: DataFrame) -> DataFrame:
    """Successful sign-ins per user id."""
    return (audit.where((F.col("action") == "login_ok") & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count")))


def audit_feed(audit: DataFrame, users: DataFrame, k: int = AUDIT_FEED_ROWS) -> DataFrame:
    """The ``k`` latest events by id, with the acting user's email; anonymous events stay.

    The cut happens first; the ``k`` rows are then broadcast against the accounts, which
    are streamed once instead of shuffled.
    """
    top = ranked_top(audit.select("id", "user_id", "action", "detail", "created_at"), [F.col("id").desc()], k)
    emails = users.select(F.col("id").alias("user_id"), "email")
    joined = emails.join(F.broadcast(top), "user_id", "right")
    return joined.select("rank", "id", "user_id", "email", "action", "detail", "created_at")


def company_audit_feed(audit: DataFrame, users: DataFrame, k: int = AUDIT_FEED_ROWS) -> DataFrame:
    """Per company, the ``k`` latest events by its current members.

    The per-company limit is a ranked window that Spark cuts inside each partition before
    the shuffle, so even a company that owns most events moves only ``k`` rows per task.
    """
    members = users.where(F.col("company_id").isNotNull()).select(F.col("id").alias("user_id"), "company_id", "email")
    events = audit.where(F.col("user_id").isNotNull()).select("id", "user_id", "action", "detail", "created_at")
    joined = events.join(members, "user_id")
    w = Window.partitionBy("company_id").orderBy(F.col("id").desc())
    return (joined.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("company_id", "rank", "id", "user_id", "email", "action", "detail", "created_at"))


def company_rollup(companies: DataFrame, users: DataFrame, listings: DataFrame, audit: DataFrame) -> DataFrame:
    """Every company with its member, listing and member sign-in counts, each aggregated alone."""
    members = (users.where(F.col("company_id").isNotNull()).groupBy("company_id")
               .agg(F.count(F.lit(1)).alias("members")))
    boards = (listings.where(F.col("company_id").isNotNull()).groupBy("company_id")
              .agg(F.count(F.lit(1)).alias("listings")))
    logins = (logins_per_user(audit)
              .join(users.where(F.col("company_id").isNotNull()).select(F.col("id").alias("user_id"), "company_id"),
                    "user_id")
              .groupBy("company_id").agg(F.sum("login_count").alias("logins")))
    out = (companies.select(F.col("id").alias("company_id"), "name", "type", "created_at")
           .join(members, "company_id", "left").join(boards, "company_id", "left").join(logins, "company_id", "left"))
    return out.select("company_id", "name", "type", "created_at",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("members", "listings", "logins")])


def member_logins(users: DataFrame, audit: DataFrame) -> DataFrame:
    """Each company member with the last sign-in time and the number of successful sign-ins."""
    members = users.where(F.col("company_id").isNotNull()).select(
        F.col("id").alias("user_id"), "company_id", "email", "name", "role", "created_at", "last_login")
    out = members.join(logins_per_user(audit), "user_id", "left")
    return out.withColumn("login_count", F.coalesce(F.col("login_count"), F.lit(0)).cast("bigint"))


def company_detail(companies: DataFrame, users: DataFrame, listings: DataFrame, favorites: DataFrame,
                   audit: DataFrame, now: int = REPORT_NOW) -> DataFrame:
    """One nested record per company: members, latest member events and dashboard figures.

    Members are ordered by account age, then id; events newest first.  The event list is a
    per-company top-k cut before it is gathered, so it never exceeds ``AUDIT_FEED_ROWS``.
    """
    m = member_logins(users, audit)
    members = m.groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("created_at").alias("_created"), F.col("user_id").alias("_id"),
        F.struct("user_id", "email", "name", "role", "last_login", "login_count").alias("m")))).alias("_ms"))
    members = members.select("company_id", F.transform("_ms", lambda s: s["m"]).alias("members"))
    feed = company_audit_feed(audit, users)
    recent = feed.groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("rank").alias("_rank"), F.struct("id", "user_id", "action", "detail", "created_at").alias("e")))).alias("_es"))
    recent = recent.select("company_id", F.transform("_es", lambda s: s["e"]).alias("recent_audit"))
    dash = company_dashboard(companies, listings, favorites, now).select(
        "company_id", F.struct("total", "booked", "revenue", "expiring_soon", "approved", "favorites").alias("stats"))
    out = (companies.select(F.col("id").alias("company_id"), "name", "type", "created_at")
           .join(members, "company_id", "left").join(recent, "company_id", "left").join(dash, "company_id", "left"))
    member_t = "array<struct<user_id:string,email:string,name:string,role:string,last_login:bigint,login_count:bigint>>"
    audit_t = "array<struct<id:bigint,user_id:string,action:string,detail:string,created_at:bigint>>"
    return out.select("company_id", "name", "type", "created_at",
                      F.coalesce(F.col("members"), F.array().cast(member_t)).alias("members"),
                      F.coalesce(F.col("recent_audit"), F.array().cast(audit_t)).alias("recent_audit"),
                      "stats")


AUDIT_FEED_SQL = """
SELECT (row_number() OVER (ORDER BY a.id DESC))::INTEGER AS rank, a.id, a.user_id,
       (SELECT u.email FROM users u WHERE u.id = a.user_id) AS email, a.action, a.detail, a.created_at
FROM audit_log a ORDER BY a.id DESC LIMIT 100
"""

COMPANY_AUDIT_FEED_SQL = """
SELECT * FROM (
  SELECT u.company_id, (row_number() OVER (PARTITION BY u.company_id ORDER BY a.id DESC))::INTEGER AS rank,
         a.id, a.user_id, u.email, a.action, a.detail, a.created_at
  FROM audit_log a JOIN users u ON u.id = a.user_id WHERE u.company_id IS NOT NULL
) WHERE rank <= 100
"""

COMPANY_ROLLUP_SQL = """
SELECT c.id AS company_id, c.name, c.type, c.created_at,
       (SELECT count(*) FROM users u WHERE u.company_id = c.id)::BIGINT AS members,
       (SELECT count(*) FROM billboards b WHERE b.company_id = c.id)::BIGINT AS listings,
       (SELECT count(*) FROM audit_log a JOIN users u ON u.id = a.user_id
        WHERE a.action = 'login_ok' AND u.company_id = c.id)::BIGINT AS logins
FROM companies c
"""

MEMBER_LOGINS_SQL = """
SELECT u.id AS user_id, u.company_id, u.email, u.name, u.role, u.created_at, u.last_login,
       (SELECT count(*) FROM audit_log a WHERE a.action = 'login_ok' AND a.user_id = u.id)::BIGINT AS login_count
FROM users u WHERE u.company_id IS NOT NULL
"""

COMPANY_DETAIL_SQL = f"""
SELECT c.id AS company_id, c.name, c.type, c.created_at,
  coalesce((SELECT list({{'user_id': u.id, 'email': u.email, 'name': u.name, 'role': u.role,
                          'last_login': u.last_login,
                          'login_count': (SELECT count(*) FROM audit_log a
                                          WHERE a.action = 'login_ok' AND a.user_id = u.id)::BIGINT}}
                        ORDER BY u.created_at, u.id)
            FROM users u WHERE u.company_id = c.id), []) AS members,
  coalesce((SELECT list({{'id': e.id, 'user_id': e.user_id, 'action': e.action, 'detail': e.detail,
                          'created_at': e.created_at}} ORDER BY e.id DESC)
            FROM (SELECT a.* FROM audit_log a JOIN users u ON u.id = a.user_id
                  WHERE u.company_id = c.id ORDER BY a.id DESC LIMIT 100) e), []) AS recent_audit,
  {{'total': (SELECT count(*) FROM billboards b WHERE b.company_id = c.id)::BIGINT,
    'booked': (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND b.availability = 'booked')::BIGINT,
    'revenue': (SELECT coalesce(sum(price), 0) FROM billboards b
                WHERE b.company_id = c.id AND b.availability = 'booked')::BIGINT,
    'expiring_soon': (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND b.availability = 'booked'
                      AND b.booking_end IS NOT NULL AND b.booking_end <= {REPORT_NOW + 30 * 86_400_000})::BIGINT,
    'approved': (SELECT count(*) FROM billboards b WHERE b.company_id = c.id AND b.approval_state = 'approved')::BIGINT,
    'favorites': (SELECT count(*) FROM (SELECT DISTINCT user_id, billboard_id FROM favorites) f
                  JOIN billboards b ON b.id = f.billboard_id WHERE b.company_id = c.id)::BIGINT}} AS stats
FROM companies c
"""
