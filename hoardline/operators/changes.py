"""Change feeds over listings, advertisers, formats and favorites, applied in request order.

Every job reads the request log once per request id, decides each request with checks
that are column expressions, and returns a dict of frames: the ``result`` the job
reports, every table version it produces and the audit rows of accepted requests.
Where the contract is "last accepted request wins", requests are reduced with
``max_by`` before they meet the table; where it is "first accepted request wins", the
winner is the minimum request id per key, an aggregate that Spark runs partially before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.functions import body as B
from hoardline.functions.roles import LISTING_TYPES, is_creator, is_manager, is_staff, same_company
from hoardline.functions.text import cut, form_trim
from hoardline.operators.requests import (
    actions,
    audit_events,
    derived_id,
    first_reason,
    sql_blank,
    sql_number,
    sql_requests,
    sql_text,
    sql_trimmed,
)

NOTES_MAX = 500
ADVERTISER_NAME_MAX = 150


def _replace(df: DataFrame, updates: dict[str, F.Column]) -> DataFrame:
    return df.select(*[updates[c].alias(c) if c in updates else F.col(c) for c in df.columns])


def favorite_toggles(api_requests: DataFrame, users: DataFrame, listings: DataFrame,
                     favorites: DataFrame) -> dict[str, DataFrame]:
    """The favorites table after toggles: a pair is present when stored-plus-toggles is odd.

    A toggle is refused when its actor is unknown, names no board, or names a board that
    does not exist.  A present pair keeps the time of its last accepted toggle, or its
    stored time when it has none.
    """
    reqs = actions(api_requests, users, ["favorite_toggle"])
    boards = listings.select(F.col("id").alias("billboard_id"), F.lit(True).alias("_board_ok"))
    r = reqs.withColumn("billboard_id", B.text(F.col("v"), "billboardId")).join(boards, "billboard_id", "left")
    reason = first_reason((~F.col("actor_known"), "unknown_user"),
                          (F.col("billboard_id").isNull() | (F.col("billboard_id") == ""), "no_board"),
                          (F.col("_board_ok").isNull(), "not_found"))
    r = r.withColumn("reason", reason)
    ok = r.where(F.col("reason").isNull())
    toggles = ok.groupBy(F.col("actor_id").alias("user_id"), "billboard_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("received_at", "request_id").alias("_last"))
    stored = favorites.groupBy("user_id", "billboard_id").agg(F.min("created_at").alias("_stored"))
    j = stored.join(toggles, ["user_id", "billboard_id"], "full")
    present = ((F.when(F.col("_stored").isNotNull(), 1).otherwise(0) + F.coalesce(F.col("_n"), F.lit(0))) % 2) == 1
    result = j.where(present).select("user_id", "billboard_id",
                                     F.when(F.col("_n") > 0, F.col("_last")).otherwise(F.col("_stored")).alias("created_at"))
    return {"result": result, "favorites": result,
            "rejects": r.where(F.col("reason").isNotNull()).select("request_id", "actor_id", "billboard_id", "reason")}


def customer_assignments(api_requests: DataFrame, users: DataFrame, listings: DataFrame,
                         advertisers: DataFrame) -> dict[str, DataFrame]:
    """Advertiser tags set or cleared on boards; per board the last accepted request wins.

    The actor must manage inventory and own the board's company (staff may act on any);
    the advertiser, when given, must belong to the board's company.  Booking state is not
    checked, and a tag is bumped with the request's time.
    """
    reqs = actions(api_requests, users, ["billboard_assign_customer"])
    v = F.col("v")
    boards = listings.select(F.col("id").alias("billboard_id"), F.col("company_id").alias("_board_company"),
                             F.lit(True).alias("_found"))
    advs = advertisers.select(F.col("id").alias("_cid"), F.col("company_id").alias("_adv_company"))
    r = (reqs.withColumn("billboard_id", B.text(v, "id")).withColumn("_clear", B.blank(v, "customerId"))
         .withColumn("_cid", B.text(v, "customerId"))
         .join(boards, "billboard_id", "left").join(advs, "_cid", "left"))
    reason = first_reason(
        (~is_manager(F.col("actor_role")), "forbidden"),
        (F.col("_found").isNull(), "not_found"),
        (~(is_staff(F.col("actor_role")) | same_company(F.col("actor_company"), F.col("_board_company"))), "forbidden"),
        (~F.col("_clear") & ~same_company(F.col("_adv_company"), F.col("_board_company")), "bad_customer"))
    r = r.withColumn("reason", reason)
    ok = r.where(F.col("reason").isNull()).withColumn("customer_id", F.when(~F.col("_clear"), F.col("_cid")))
    result = ok.groupBy("billboard_id").agg(
        F.max_by(F.struct("customer_id", "received_at"), "request_id").alias("_last"),
        F.count(F.lit(1)).alias("accepted"))
    result = result.select("billboard_id", F.col("_last.customer_id").alias("customer_id"),
                           F.col("_last.received_at").alias("updated_at"), "accepted")
    upd = result.select(F.col("billboard_id").alias("id"), F.col("customer_id").alias("_new_cid"),
                        F.col("updated_at").alias("_new_at"), F.lit(True).alias("_hit"))
    j = listings.join(upd, "id", "left")
    new_listings = _replace(j, {"customer_id": F.when(F.col("_hit"), F.col("_new_cid")).otherwise(F.col("customer_id")),
                                "updated_at": F.coalesce(F.col("_new_at"), F.col("updated_at"))}).select(*listings.columns)
    return {"result": result, "billboards": new_listings,
            "rejects": r.where(F.col("reason").isNotNull()).select("request_id", "actor_id", "billboard_id", "reason"),
            "audit": audit_events(ok, F.lit("billboard_assign_customer"), F.concat_ws(":", "billboard_id", "customer_id"))}


def advertiser_deletions(api_requests: DataFrame, users: DataFrame, advertisers: DataFrame,
                         listings: DataFrame) -> dict[str, DataFrame]:
    """Advertisers deleted on request; their tags are cleared from boards, which stay booked
    and keep their update time.  The first acceptable request per advertiser deletes it."""
    reqs = actions(api_requests, users, ["customer_delete"])
    advs = advertisers.select(F.col("id").alias("advertiser_id"), F.col("company_id").alias("_adv_company"),
                              F.lit(True).alias("_found"))
    r = reqs.withColumn("advertiser_id", B.text(F.col("v"), "id")).join(advs, "advertiser_id", "left")
    valid = (is_manager(F.col("actor_role")) & F.col("_found").isNotNull()
             & (is_staff(F.col("actor_role")) | same_company(F.col("actor_company"), F.col("_adv_company"))))
    winners = (r.where(valid).groupBy("advertiser_id")
               .agg(F.min_by(F.struct("request_id", "actor_id", "received_at"), "request_id").alias("w")))
    tagged = (listings.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("advertiser_id"))
              .agg(F.count(F.lit(1)).alias("boards_cleared")))
    result = winners.join(tagged, "advertiser_id", "left").select(
        "advertiser_id", F.col("w.request_id").alias("request_id"),
        F.coalesce(F.col("boards_cleared"), F.lit(0)).cast("bigint").alias("boards_cleared"))
    gone = result.select(F.col("advertiser_id").alias("customer_id"), F.lit(True).alias("_gone"))
    new_listings = _replace(listings.join(gone, "customer_id", "left"),
                            {"customer_id": F.when(F.col("_gone"), F.lit(None).cast("string"))
                             .otherwise(F.col("customer_id"))}).select(*listings.columns)
    events = winners.select(F.col("w.actor_id").alias("actor_id"), F.col("w.received_at").alias("received_at"),
                            "advertiser_id")
    return {"result": result,
            "advertisers": advertisers.join(result.select(F.col("advertiser_id").alias("id")), "id", "left_anti"),
            "billboards": new_listings,
            "audit": audit_events(events, F.lit("customer_delete"), F.col("advertiser_id"))}


def listing_deletions(api_requests: DataFrame, users: DataFrame, listings: DataFrame, snapshots: DataFrame,
                      pending: DataFrame, favorites: DataFrame) -> dict[str, DataFrame]:
    """Listings deleted on request with their readings, queued images and favorites.

    The first acceptable request per board deletes it.  Child rows are counted per board
    with partial aggregates, so the board holding most readings is one row per task by
    the time it meets the deleted boards.
    """
    reqs = actions(api_requests, users, ["billboard_delete"])
    boards = listings.select(F.col("id").alias("billboard_id"), F.col("company_id").alias("_board_company"),
                             F.lit(True).alias("_found"))
    r = reqs.withColumn("billboard_id", B.text(F.col("v"), "id")).join(boards, "billboard_id", "left")
    valid = (is_manager(F.col("actor_role")) & F.col("_found").isNotNull()
             & (is_staff(F.col("actor_role")) | same_company(F.col("actor_company"), F.col("_board_company"))))
    winners = (r.where(valid).groupBy("billboard_id")
               .agg(F.min_by(F.struct("request_id", "actor_id", "received_at"), "request_id").alias("w")))

    def per_board(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("billboard_id").agg(F.count(F.lit(1)).alias(name))

    result = (winners.join(per_board(snapshots, "snapshots_removed"), "billboard_id", "left")
              .join(per_board(pending, "pending_removed"), "billboard_id", "left")
              .join(per_board(favorites, "favorites_removed"), "billboard_id", "left")
              .select("billboard_id", F.col("w.request_id").alias("request_id"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("snapshots_removed", "pending_removed", "favorites_removed")]))
    gone = result.select("billboard_id")
    events = winners.select(F.col("w.actor_id").alias("actor_id"), F.col("w.received_at").alias("received_at"),
                            "billboard_id")
    return {"result": result,
            "billboards": listings.join(gone.withColumnRenamed("billboard_id", "id"), "id", "left_anti"),
            "traffic_snapshots": snapshots.join(gone, "billboard_id", "left_anti"),
            "pending_snapshots": pending.join(gone, "billboard_id", "left_anti"),
            "favorites": favorites.join(gone, "billboard_id", "left_anti"),
            "audit": audit_events(events, F.lit("billboard_delete"), F.col("billboard_id"))}


def _budget(v: F.Column) -> tuple[F.Column, F.Column]:
    """(given, value) of a budget: given unless null, '' or absent; value NULL unless a
    finite number >= 0."""
    m = B.Member.of(v, "budget")
    given = ~m.blank()
    x = m.number()
    numeric = m.is_number() | (m.kind == "STRING")
    ok = numeric & B.is_finite(x) & (x >= 0)
    return given, F.when(given & ok, x)


def advertiser_changes(api_requests: DataFrame, users: DataFrame, advertisers: DataFrame) -> dict[str, DataFrame]:
    """Advertisers created and edited on request, after role, company and field checks.

    Creates add an advertiser of the actor's company; per advertiser the last accepted edit
    wins.  Names are trimmed (2 to 150 characters), budgets rounded half up, notes trimmed
    and cut to 500, empty notes becoming NULL.
    """
    reqs = actions(api_requests, users, ["customer_create", "customer_update"])
    v = F.col("v")
    is_create = F.col("action") == "customer_create"
    advs = advertisers.select(F.col("id").alias("_target"), F.col("company_id").alias("_adv_company"),
                              F.lit(True).alias("_found"))
    r = reqs.withColumn("_target", F.when(~is_create, B.text(v, "id"))).join(advs, "_target", "left")
    raw_name = B.text(v, "name")
    name = form_trim(raw_name)
    given, budget = _budget(v)
    notes = cut(form_trim(B.text(v, "notes")), NOTES_MAX)
    reason = first_reason(
        (~is_manager(F.col("actor_role")), "forbidden"),
        (is_create & F.col("actor_company").isNull(), "forbidden"),
        (~is_create & F.col("_found").isNull(), "not_found"),
        (~is_create & ~(is_staff(F.col("actor_role")) | same_company(F.col("actor_company"), F.col("_adv_company"))),
         "forbidden"),
        (~B.is_object(v) | raw_name.isNull() | (F.char_length(name) < 2)
         | (F.char_length(raw_name) > ADVERTISER_NAME_MAX) | (given & budget.isNull()), "invalid"))
    r = r.withColumn("outcome", F.coalesce(reason, F.lit("ok")))
    ok = F.col("outcome") == "ok"
    r = r.withColumn("advertiser_id", F.when(is_create, derived_id("CUST-", F.col("request_id"))).otherwise(F.col("_target")))
    r = r.withColumn("company_id", F.when(is_create, F.col("actor_company")).otherwise(F.col("_adv_company")))
    result = r.select("request_id", "outcome", "advertiser_id", "company_id",
                      F.when(ok, name).alias("name"), F.when(ok, B.round_half_up(budget)).alias("budget"),
                      F.when(ok, F.when(notes != "", notes)).alias("notes"))
    accepted = result.join(r.select("request_id", "action", "actor_id", "received_at"), "request_id").where(ok)
    created = accepted.where(F.col("action") == "customer_create").select(
        F.col("advertiser_id").alias("id"), "company_id", "name", "budget", "notes",
        F.col("actor_id").alias("created_by"), F.col("received_at").alias("created_at"))
    last_edit = (accepted.where(F.col("action") == "customer_update").groupBy(F.col("advertiser_id").alias("id"))
                 .agg(F.max_by(F.struct("name", "budget", "notes"), "request_id").alias("e")))
    j = advertisers.join(last_edit, "id", "left")
    edited = _replace(j, {c: F.when(F.col("e").isNotNull(), F.col(f"e.{c}")).otherwise(F.col(c))
                          for c in ("name", "budget", "notes")}).select(*advertisers.columns)
    return {"result": result, "advertisers": edited.unionByName(created),
            "audit": audit_events(accepted.where(F.col("action") == "customer_create"), F.lit("customer_create"),
                                  F.col("advertiser_id"))}


def format_changes(api_requests: DataFrame, users: DataFrame, formats: DataFrame,
                   listings: DataFrame | None = None) -> dict[str, DataFrame]:
    """Catalog formats created after validation and deleted only for their owner.

    Digital displays need a building name and a resolution of 2+ characters and keep an
    optional ad duration; other types need a size of 2+.  Fields of the other kind become
    NULL.  A delete of a format the actor does not own is 'ignored'; listings of deleted
    formats lose ``format_id`` but keep the fields copied from it.
    """
    reqs = actions(api_requests, users, ["format_create", "format_delete"])
    v = F.col("v")
    is_create = F.col("action") == "format_create"
    kind = B.text(v, "type")
    digital = kind == "digital_display"
    building = cut(form_trim(B.text(v, "buildingName")), 200)
    resolution = cut(form_trim(B.text(v, "resolution")), 50)
    duration = cut(form_trim(B.text(v, "adDuration")), 100)
    size = cut(form_trim(B.text(v, "size")), 60)
    fmts = formats.select(F.col("id").alias("_target"), F.col("owner_id").alias("_owner"))
    r = reqs.withColumn("_target", F.when(~is_create, B.text(v, "id"))).join(fmts, "_target", "left")
    valid_fields = F.coalesce(kind.isin(LISTING_TYPES), F.lit(False)) & F.when(
        digital, F.coalesce((F.char_length(form_trim(B.text(v, "buildingName"))) >= 2)
                            & (F.char_length(form_trim(B.text(v, "resolution"))) >= 2), F.lit(False))
    ).otherwise(F.coalesce(F.char_length(form_trim(B.text(v, "size"))) >= 2, F.lit(False)))
    create_outcome = F.when(~is_creator(F.col("actor_role")), F.lit("forbidden")).when(~valid_fields, F.lit("invalid")).otherwise(F.lit("ok"))
    owns = F.coalesce((F.col("_owner") == F.col("actor_id")), F.lit(False))
    r = r.withColumn("_owns", owns)
    first_delete = (r.where(~is_create & F.col("_owns")).groupBy("_target").agg(F.min("request_id").alias("_first")))
    r = r.join(first_delete, "_target", "left")
    delete_outcome = F.when(F.col("_owns") & (F.col("_first") == F.col("request_id")), F.lit("ok")).otherwise(F.lit("ignored"))
    r = r.withColumn("outcome", F.when(is_create, create_outcome).otherwise(delete_outcome))
    made = is_create & (F.col("outcome") == "ok")
    result = r.select(
        "request_id", "outcome",
        F.when(is_create, F.when(made, derived_id("FMT-", F.col("request_id")))).otherwise(F.col("_target")).alias("format_id"),
        F.when(made, kind).alias("type"),
        F.when(made & ~digital, size).alias("size"),
        F.when(made & digital, building).alias("building_name"),
        F.when(made & digital, resolution).alias("resolution"),
        F.when(made & digital, F.when(duration != "", duration)).alias("ad_duration"))
    created = result.where(F.col("format_id").isNotNull() & F.col("type").isNotNull()).join(
        r.select("request_id", "actor_id", "received_at"), "request_id").select(
        F.col("format_id").alias("id"), F.col("actor_id").alias("owner_id"), "type", "size", "building_name",
        "resolution", "ad_duration", F.col("received_at").alias("created_at"))
    deleted = r.where(~is_create & (F.col("outcome") == "ok")).select(F.col("_target").alias("id"))
    out = {"result": result,
           "billboard_formats": formats.join(deleted, "id", "left_anti").unionByName(created)}
    if listings is not None:
        gone = deleted.select(F.col("id").alias("format_id"), F.lit(True).alias("_gone"))
        out["billboards"] = _replace(listings.join(gone, "format_id", "left"),
                                     {"format_id": F.when(F.col("_gone"), F.lit(None).cast("string"))
                                      .otherwise(F.col("format_id"))}).select(*listings.columns)
    return out



FAVORITE_TOGGLES_SQL = f"""
WITH {sql_requests(["favorite_toggle"])},
q AS (SELECT request_id, received_at, actor_id, {sql_text("billboardId")} AS b FROM r),
acc AS (
  SELECT actor_id AS user_id, b AS billboard_id, count(*) AS n, arg_max(received_at, request_id) AS last_at
  FROM q WHERE actor_id IN (SELECT id FROM users) AND b <> '' AND b IN (SELECT id FROM billboards)
  GROUP BY actor_id, b
), st AS (SELECT user_id, billboard_id, min(created_at) AS stored FROM favorites GROUP BY user_id, billboard_id)
SELECT coalesce(st.user_id, acc.user_id) AS user_id, coalesce(st.billboard_id, acc.billboard_id) AS billboard_id,
       CASE WHEN coalesce(acc.n, 0) > 0 THEN acc.last_at ELSE st.stored END AS created_at
FROM st FULL JOIN acc ON st.user_id = acc.user_id AND st.billboard_id = acc.billboard_id
WHERE ((CASE WHEN st.stored IS NOT NULL THEN 1 ELSE 0 END) + coalesce(acc.n, 0)) % 2 = 1
"""

CUSTOMER_ASSIGNMENTS_SQL = f"""
WITH {sql_requests(["billboard_assign_customer"])},
q AS (
  SELECT r.request_id, r.received_at, u.role, u.company_id AS actor_company, b.id AS billboard_id,
         b.company_id AS board_company,
         json_type(r.j, '$.customerId') IS NULL OR json_type(r.j, '$.customerId') = 'NULL'
           OR {sql_text("customerId", "r.j")} = '' AS clear,
         {sql_text("customerId", "r.j")} AS cid
  FROM r LEFT JOIN users u ON u.id = r.actor_id LEFT JOIN billboards b ON b.id = {sql_text("id", "r.j")}
), ok AS (
  SELECT q.*, CASE WHEN clear THEN NULL ELSE cid END AS customer_id FROM q
  WHERE role IN ('provider', 'agent', 'admin', 'superuser') AND billboard_id IS NOT NULL
    AND (role IN ('admin', 'superuser') OR (actor_company IS NOT NULL AND actor_company = board_company))
    AND (clear OR EXISTS (SELECT 1 FROM advertisers a WHERE a.id = q.cid AND a.company_id = q.board_company))
)
SELECT billboard_id, arg_max_null(customer_id, request_id) AS customer_id, arg_max(received_at, request_id) AS updated_at,
       count(*)::BIGINT AS accepted
FROM ok GROUP BY billboard_id
"""

ADVERTISER_DELETIONS_SQL = f"""
WITH {sql_requests(["customer_delete"])},
ok AS (
  SELECT a.id AS advertiser_id, min(r.request_id) AS request_id
  FROM r JOIN users u ON u.id = r.actor_id JOIN advertisers a ON a.id = {sql_text("id", "r.j")}
  WHERE u.role IN ('provider', 'agent', 'admin', 'superuser')
    AND (u.role IN ('admin', 'superuser') OR (u.company_id IS NOT NULL AND u.company_id = a.company_id))
  GROUP BY a.id
)
SELECT advertiser_id, request_id,
       (SELECT count(*) FROM billboards b WHERE b.customer_id = ok.advertiser_id)::BIGINT AS boards_cleared
FROM ok
"""

LISTING_DELETIONS_SQL = f"""
WITH {sql_requests(["billboard_delete"])},
ok AS (
  SELECT b.id AS billboard_id, min(r.request_id) AS request_id
  FROM r JOIN users u ON u.id = r.actor_id JOIN billboards b ON b.id = {sql_text("id", "r.j")}
  WHERE u.role IN ('provider', 'agent', 'admin', 'superuser')
    AND (u.role IN ('admin', 'superuser') OR (u.company_id IS NOT NULL AND u.company_id = b.company_id))
  GROUP BY b.id
)
SELECT billboard_id, request_id,
       (SELECT count(*) FROM traffic_snapshots s WHERE s.billboard_id = ok.billboard_id)::BIGINT AS snapshots_removed,
       (SELECT count(*) FROM pending_snapshots p WHERE p.billboard_id = ok.billboard_id)::BIGINT AS pending_removed,
       (SELECT count(*) FROM favorites f WHERE f.billboard_id = ok.billboard_id)::BIGINT AS favorites_removed
FROM ok
"""


def _advertiser_changes_sql() -> str:
    name = sql_text("name", "r.j")
    bt = "json_type(r.j, '$.budget')"
    budget = sql_number("budget", "r.j")
    notes = f"substring({sql_trimmed(sql_text('notes', 'r.j'))}, 1, {NOTES_MAX})"
    return f"""
WITH {sql_requests(["customer_create", "customer_update"])},
q AS (
  SELECT r.request_id, r.action = 'customer_create' AS is_create, u.role, u.company_id AS actor_company,
         {sql_text("id", "r.j")} AS target, a.id AS adv_id, a.company_id AS adv_company,
         coalesce(json_type(r.j) = 'OBJECT', false) AS is_object, {name} AS raw_name,
         {sql_trimmed(name)} AS name, NOT {sql_blank("budget", "r.j")} AS given,
         coalesce(({bt} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')) AND isfinite({budget}) AND {budget} >= 0,
                  false) AS budget_ok,
         {budget} AS budget, {notes} AS notes
  FROM r LEFT JOIN users u ON u.id = r.actor_id
         LEFT JOIN advertisers a ON r.action = 'customer_update' AND a.id = {sql_text("id", "r.j")}
), o AS (
  SELECT *, CASE
      WHEN role IS NULL OR role NOT IN ('provider', 'agent', 'admin', 'superuser') THEN 'forbidden'
      WHEN is_create AND actor_company IS NULL THEN 'forbidden'
      WHEN NOT is_create AND adv_id IS NULL THEN 'not_found'
      WHEN NOT is_create AND NOT (role IN ('admin', 'superuser')
                                  OR (actor_company IS NOT NULL AND actor_company = adv_company)) THEN 'forbidden'
      WHEN NOT is_object OR raw_name IS NULL OR length(name) < 2 OR length(raw_name) > {ADVERTISER_NAME_MAX}
           OR (given AND NOT budget_ok) THEN 'invalid'
      ELSE 'ok' END AS outcome
  FROM q
)
SELECT request_id, outcome,
       CASE WHEN is_create THEN 'CUST-' || lpad(upper(to_base(request_id, 36)), 10, '0') ELSE target END AS advertiser_id,
       CASE WHEN is_create THEN actor_company ELSE adv_company END AS company_id,
       CASE WHEN outcome = 'ok' THEN name END AS name,
       CASE WHEN outcome = 'ok' AND given THEN floor(budget + 0.5)::BIGINT END AS budget,
       CASE WHEN outcome = 'ok' THEN nullif(notes, '') END AS notes
FROM o
"""


ADVERTISER_CHANGES_SQL = _advertiser_changes_sql()


def _format_changes_sql() -> str:
    def trimmed(k):
        return sql_trimmed(sql_text(k, "r.j"))

    return f"""
WITH {sql_requests(["format_create", "format_delete"])},
q AS (
  SELECT r.request_id, r.action, r.actor_id, u.role, {sql_text("type", "r.j")} AS kind,
         {trimmed("size")} AS size, {trimmed("buildingName")} AS building, {trimmed("resolution")} AS resolution,
         {trimmed("adDuration")} AS duration, {sql_text("id", "r.j")} AS target,
         coalesce(f.owner_id = r.actor_id, false) AS owns
  FROM r LEFT JOIN users u ON u.id = r.actor_id
         LEFT JOIN billboard_formats f ON r.action = 'format_delete' AND f.id = {sql_text("id", "r.j")}
), d AS (
  SELECT *, CASE WHEN action = 'format_delete' THEN
                   CASE WHEN owns AND request_id = min(request_id) FILTER (WHERE owns) OVER (PARTITION BY target)
                        THEN 'ok' ELSE 'ignored' END
                 WHEN role IS NULL OR role NOT IN ('provider', 'admin', 'superuser') THEN 'forbidden'
                 WHEN kind IS NULL OR kind NOT IN ('hoarding', 'banner', 'digital_display') THEN 'invalid'
                 WHEN kind = 'digital_display' AND NOT coalesce(length(building) >= 2 AND length(resolution) >= 2, false)
                   THEN 'invalid'
                 WHEN kind <> 'digital_display' AND NOT coalesce(length(size) >= 2, false) THEN 'invalid'
                 ELSE 'ok' END AS outcome
  FROM q
)
SELECT request_id, outcome,
       CASE WHEN action = 'format_delete' THEN target
            WHEN outcome = 'ok' THEN 'FMT-' || lpad(upper(to_base(request_id, 36)), 10, '0') END AS format_id,
       CASE WHEN action = 'format_create' AND outcome = 'ok' THEN kind END AS type,
       CASE WHEN action = 'format_create' AND outcome = 'ok' AND kind <> 'digital_display' THEN substring(size, 1, 60) END AS size,
       CASE WHEN action = 'format_create' AND outcome = 'ok' AND kind = 'digital_display'
            THEN substring(building, 1, 200) END AS building_name,
       CASE WHEN action = 'format_create' AND outcome = 'ok' AND kind = 'digital_display'
            THEN substring(resolution, 1, 50) END AS resolution,
       CASE WHEN action = 'format_create' AND outcome = 'ok' AND kind = 'digital_display'
            THEN nullif(substring(duration, 1, 100), '') END AS ad_duration
FROM d
"""


FORMAT_CHANGES_SQL = _format_changes_sql()
