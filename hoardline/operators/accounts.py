"""Account and company change feeds: company creation, sign-ups, verification, roles, deletion.

Each job takes the current tables and the request log and returns a dict of frames: the
per-request ``result`` plus every table version and audit rows it produces.  Nothing is
written in place; ``hoardline.sources.write_tables`` stores the versions elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.functions import body as B
from hoardline.functions.claims import settle_claims
from hoardline.functions.roles import COMPANY_ROLES, ROLES, is_staff
from hoardline.functions.text import WHITESPACE_CHARS, cut, form_trim
from hoardline.operators.requests import actions, audit_events, derived_id, first_reason, sql_requests, sql_text, sql_truthy

# One or more characters that are neither whitespace nor '@', then '@', the same, '.', the same.
# The form-trim whitespace class, spelled for DuckDB's regular expressions.
_SQL_WS = "[" + WHITESPACE_CHARS.replace("\\x0B", "\\v") + "]"
EMAIL_SHAPE = f"^[^@{WHITESPACE_CHARS}]+@[^@{WHITESPACE_CHARS}]+\\.[^@{WHITESPACE_CHARS}]+\\z"
EMAIL_MAX = 200
NAME_MAX = 100
COMPANY_NAME_MAX = 150


def company_creations(api_requests: DataFrame, users: DataFrame, companies: DataFrame) -> dict[str, DataFrame]:
    """Companies created by staff requests, in request order.

    The name is trimmed and cut to 150; under 2 characters is 'invalid'; a name already in
    use, or accepted earlier in the batch, is 'taken' (case-sensitive).  Type is 'agency'
    when asked for exactly, else 'provider'.
    """
    reqs = actions(api_requests, users, ["company_create"])
    name = cut(form_trim(B.text(F.col("v"), "name")), COMPANY_NAME_MAX)
    typed = reqs.withColumn("name", name).withColumn(
        "_type", F.when(B.text(F.col("v"), "type") == "agency", F.lit("agency")).otherwise(F.lit("provider")))
    existing = companies.select(F.col("name").alias("name"), F.lit(True).alias("_exists")).distinct()
    typed = typed.join(existing, "name", "left")
    static = first_reason((~is_staff(F.col("actor_role")), "forbidden"),
                          (F.col("name").isNull() | (F.length("name") < 2), "invalid"),
                          (F.col("_exists"), "taken"))
    typed = typed.withColumn("_static", static)
    claims = settle_claims(typed.where(F.col("_static").isNull()).select("request_id", "name"), "request_id", ["name"])
    out = typed.join(claims.select("request_id", "accepted"), "request_id", "left")
    outcome = F.coalesce(F.col("_static"), F.when(F.col("accepted"), F.lit("ok")).otherwise(F.lit("taken")))
    out = out.withColumn("outcome", outcome)
    result = out.select("request_id", "outcome", "name", F.when(F.col("outcome") == "ok", F.col("_type")).alias("type"))
    ok = out.where(F.col("outcome") == "ok")
    created = ok.select(derived_id("CO-", F.col("request_id")).alias("id"), "name", F.col("_type").alias("type"),
                        F.col("received_at").alias("created_at"))
    return {"result": result, "companies": companies.unionByName(created),
            "audit": audit_events(ok, F.lit("company_create"), F.col("name"))}


def signup_intake(api_requests: DataFrame, users: DataFrame, companies: DataFrame) -> dict[str, DataFrame]:
    """Registrations validated, companies resolved or created, email clashes settled.

    Checks in order: email shape and length, name, email taken (by an account or an earlier
    accepted sign-up), then for providers and agents the company: a given id must exist,
    otherwise a new name of 2+ characters that no company has and no earlier accepted
    sign-up created.  Clashes inside the batch are settled first-come by request id.
    """
    reqs = (api_requests.where(F.col("action") == "register").dropDuplicates(["request_id"])
            .withColumn("v", B.parse(F.col("body"))))
    v = F.col("v")
    email = F.lower(form_trim(B.text(v, "email")))
    name = cut(form_trim(B.text(v, "name")), NAME_MAX)
    account = B.text(v, "accountType")
    role = F.when(account.isin(COMPANY_ROLES), account).otherwise(F.lit("user"))
    company_id = B.text(v, "companyId")
    new_name = cut(form_trim(B.text(v, "newCompanyName")), COMPANY_NAME_MAX)
    new_type = F.when(B.text(v, "newCompanyType") == "agency", F.lit("agency")).otherwise(F.lit("provider"))
    r = reqs.select("request_id", "received_at", "actor_id", email.alias("email"), name.alias("name"),
                    role.alias("role"), company_id.alias("_cid"), new_name.alias("_new_name"), new_type.alias("_new_type"))
    taken_emails = users.select(F.lower(F.col("email")).alias("email"), F.lit(True).alias("_email_taken")).distinct()
    known = companies.select(F.col("id").alias("_cid"), F.col("name").alias("_cid_name"), F.lit(True).alias("_cid_ok"))
    names = companies.select(F.col("name").alias("_new_name"), F.lit(True).alias("_name_taken")).distinct()
    r = r.join(taken_emails, "email", "left").join(known, "_cid", "left").join(names, "_new_name", "left")
    needs_company = F.col("role").isin(COMPANY_ROLES)
    uses_id = needs_company & F.coalesce(F.col("_cid") != "", F.lit(False))
    creates = needs_company & ~uses_id
    static = first_reason(
        (F.col("email").isNull() | ~F.col("email").rlike(EMAIL_SHAPE) | (F.length("email") > EMAIL_MAX), "bad_email"),
        (F.col("name").isNull() | (F.col("name") == ""), "no_name"),
        (F.col("_email_taken"), "email_taken"),
        (uses_id & F.col("_cid_ok").isNull(), "no_company"),
        (creates & (F.col("_new_name").isNull() | (F.length("_new_name") < 2)), "no_company"),
        (creates & F.col("_name_taken"), "company_taken"))
    r = r.withColumn("_static", static).withColumn("_claim_name", F.when(creates, F.col("_new_name")))
    claims = settle_claims(r.where(F.col("_static").isNull()).select("request_id", "email", "_claim_name"),
                           "request_id", ["email", "_claim_name"])
    r = r.join(claims.select("request_id", "accepted", "lost_on"), "request_id", "left")
    dynamic = F.when(F.col("accepted"), F.lit("ok")).when(F.col("lost_on") == "email", F.lit("email_taken")).otherwise(
        F.lit("company_taken"))
    r = r.withColumn("outcome", F.coalesce(F.col("_static"), dynamic))
    new_cid = derived_id("CO-", F.col("request_id"))
    result = r.select(
        "request_id", "outcome", "email", "name", "role",
        F.when(uses_id, F.col("_cid")).when(creates, F.when(F.col("outcome") == "ok", new_cid)).alias("company_id"),
        F.when(uses_id, F.col("_cid_name")).when(creates, F.col("_new_name")).alias("company_name"),
        F.when(needs_company, creates & (F.col("outcome") == "ok")).alias("new_company"))
    ok = r.where(F.col("outcome") == "ok")
    created = ok.where(creates).select(new_cid.alias("id"), F.col("_new_name").alias("name"),
                                       F.col("_new_type").alias("type"), F.col("received_at").alias("created_at"))
    new_users = result.where(F.col("outcome") == "ok").join(r.select("request_id", "received_at"), "request_id").select(
        derived_id("U-", F.col("request_id")).alias("id"), "email", "name", "role", "company_name", "company_id",
        F.lit(0).alias("mfa_enabled"), F.lit(0).alias("failed_attempts"), F.lit(None).cast("bigint").alias("locked_until"),
        F.col("received_at").alias("created_at"), F.lit(None).cast("bigint").alias("last_login"), F.lit(0).alias("verified"))
    events = ok.select(derived_id("U-", F.col("request_id")).alias("actor_id"), "received_at", "email")
    return {"result": result, "users": users.unionByName(new_users), "companies": companies.unionByName(created),
            "audit": audit_events(events, F.lit("register"), F.col("email"))}


def owner_verifications(api_requests: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Verified badges set or cleared by staff; per account the last accepted request wins."""
    reqs = actions(api_requests, users, ["owner_verify"])
    targets = users.select(F.col("id").alias("_target"), F.lit(True).alias("_target_ok"))
    r = (reqs.withColumn("_target", B.text(F.col("v"), "userId"))
         .withColumn("_verified", B.truthy(F.col("v"), "verified").cast("int"))
         .join(targets, "_target", "left"))
    ok = r.where(is_staff(F.col("actor_role")) & F.col("_target_ok").isNotNull())
    result = ok.groupBy(F.col("_target").alias("user_id")).agg(
        F.max_by("_verified", "request_id").cast("int").alias("verified"), F.count(F.lit(1)).alias("requests"))
    upd = result.select(F.col("user_id").alias("id"), F.col("verified").alias("_v"))
    new_users = users.join(upd, "id", "left").select(
        *[F.coalesce(F.col("_v"), F.col("verified")).alias(c) if c == "verified" else F.col(c) for c in users.columns])
    action = F.when(F.col("_verified") == 1, F.lit("owner_verify")).otherwise(F.lit("owner_unverify"))
    return {"result": result, "users": new_users, "audit": audit_events(ok, action, F.col("_target"))}


def role_changes(api_requests: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Superuser role changes applied in request order.

    'forbidden' unless the actor is stored as a superuser, 'bad_role' for a role outside the
    five, 'not_found' for an unknown account, 'last_superuser' when the change would demote
    the only remaining superuser.  The last rule depends on every earlier accepted change,
    a serial rule over the whole batch: only the checked candidates (a small, staff-made
    set) pass through one ordered task, with the accounts they touch as its state.
    """
    reqs = actions(api_requests, users, ["role_change"])
    targets = users.select(F.col("id").alias("target_id"), F.col("role").alias("_stored_role"),
                           F.lit(True).alias("_found"))
    r = (reqs.withColumn("target_id", B.text(F.col("v"), "userId")).withColumn("role", B.text(F.col("v"), "role"))
         .join(targets, "target_id", "left"))
    static = first_reason((F.coalesce(F.col("actor_role") != "superuser", F.lit(True)), "forbidden"),
                          (~F.coalesce(F.col("role").isin(ROLES), F.lit(False)), "bad_role"),
                          (F.col("_found").isNull(), "not_found"))
    r = r.withColumn("_static", static)
    supers = users.where(F.col("role") == "superuser").select(F.count(F.lit(1))).scalar()
    cands = (r.where(F.col("_static").isNull())
             .select("request_id", "target_id", "role", F.col("_stored_role").alias("stored_role"),
                     supers.alias("superusers"))
             .coalesce(1).sortWithinPartitions("request_id"))
    decided = cands.mapInPandas(_fold_role_changes, "request_id bigint, _ok boolean").checkpoint()
    r = r.join(decided, "request_id", "left")
    outcome = F.coalesce(F.col("_static"), F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("last_superuser")))
    r = r.withColumn("outcome", outcome)
    result = r.select("request_id", "outcome", "target_id", "role")
    ok = r.where(F.col("outcome") == "ok")
    last = ok.groupBy(F.col("target_id").alias("id")).agg(F.max_by("role", "request_id").alias("_role"))
    new_users = users.join(last, "id", "left").select(
        *[F.coalesce(F.col("_role"), F.col("role")).alias(c) if c == "role" else F.col(c) for c in users.columns])
    return {"result": result, "users": new_users,
            "audit": audit_events(ok, F.lit("role_change"), F.concat_ws(":", F.col("target_id"), F.col("role")))}


def _fold_role_changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current: dict = {}
    supers = None
    for pdf in batches:
        ok = []
        for row in pdf.itertuples(index=False):
            if supers is None:
                supers = int(row.superusers)
            now_role = current.get(row.target_id, row.stored_role)
            if now_role == "superuser" and row.role != "superuser" and supers <= 1:
                ok.append(False)
                continue
            if now_role == "superuser" and row.role != "superuser":
                supers -= 1
            elif now_role != "superuser" and row.role == "superuser":
                supers += 1
            current[row.target_id] = row.role
            ok.append(True)
        yield pd.DataFrame({"request_id": pdf["request_id"], "_ok": ok})


def user_deletions(api_requests: DataFrame, users: DataFrame, listings: DataFrame, formats: DataFrame,
                   favorites: DataFrame, snapshots: DataFrame, pending: DataFrame,
                   advertisers: DataFrame) -> dict[str, DataFrame]:
    """Superuser deletions of accounts, in request order, with their cascade.

    Refused: a non-superuser actor ('forbidden'), deleting oneself ('self'), an unknown or
    already deleted account ('not_found'), and the last superuser ('last_superuser').  The
    last two depend on earlier deletions in the batch, so the checked candidates pass
    through one ordered task whose state is the set of accounts deleted so far.  The
    cascade is joins: owned listings with their readings, queued images and favorites,
    owned formats, the account's favorites, and references set to NULL.
    """
    reqs = actions(api_requests, users, ["user_delete"])
    targets = users.select(F.col("id").alias("target_id"), F.col("role").alias("_target_role"),
                           F.lit(True).alias("_found"))
    r = reqs.withColumn("target_id", B.text(F.col("v"), "userId")).join(targets, "target_id", "left")
    static = first_reason((F.coalesce(F.col("actor_role") != "superuser", F.lit(True)), "forbidden"),
                          (F.coalesce(F.col("target_id") == F.col("actor_id"), F.lit(False)), "self"),
                          (F.col("_found").isNull(), "not_found"))
    r = r.withColumn("_static", static)
    supers = users.where(F.col("role") == "superuser").select(F.count(F.lit(1))).scalar()
    cands = (r.where(F.col("_static").isNull())
             .select("request_id", "target_id", F.col("_target_role").alias("target_role"), supers.alias("superusers"))
             .coalesce(1).sortWithinPartitions("request_id"))
    decided = cands.mapInPandas(_fold_user_deletions, "request_id bigint, _verdict string").checkpoint()
    r = r.join(decided, "request_id", "left").withColumn("outcome", F.coalesce(F.col("_static"), F.col("_verdict")))
    ok = r.where(F.col("outcome") == "ok")
    gone = ok.select(F.col("target_id").alias("_uid"), "request_id")
    owned = listings.select(F.col("id").alias("billboard_id"), F.col("owner_id").alias("_uid")).join(gone, "_uid")
    n_listings = owned.groupBy("_uid").agg(F.count(F.lit(1)).alias("listings_removed"))
    n_formats = (formats.select(F.col("owner_id").alias("_uid")).join(gone, "_uid")
                 .groupBy("_uid").agg(F.count(F.lit(1)).alias("formats_removed")))
    fav_by_user = favorites.select(F.col("user_id").alias("_uid"), "billboard_id").join(gone.select("_uid"), "_uid")
    fav_on_owned = favorites.select("user_id", "billboard_id").join(owned.select("billboard_id", "_uid"), "billboard_id")
    fav_rows = (fav_by_user.select("_uid", F.col("_uid").alias("user_id"), "billboard_id")
                .unionByName(fav_on_owned.select("_uid", "user_id", "billboard_id")).distinct())
    n_favs = fav_rows.groupBy("_uid").agg(F.count(F.lit(1)).alias("favorites_removed"))
    counts = (gone.join(n_listings, "_uid", "left").join(n_formats, "_uid", "left").join(n_favs, "_uid", "left")
              .select("request_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("listings_removed", "formats_removed", "favorites_removed")]))
    result = r.select("request_id", "outcome", "target_id").join(counts, "request_id", "left").select(
        "request_id", "outcome", "target_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("listings_removed", "formats_removed", "favorites_removed")])
    dead_users = gone.select(F.col("_uid").alias("id"))
    dead_boards = owned.select(F.col("billboard_id"))
    nulls = dead_users.select(F.col("id").alias("_dead"), F.lit(True).alias("_is_dead"))
    kept_listings = listings.join(dead_boards.withColumnRenamed("billboard_id", "id"), "id", "left_anti")
    kept_listings = (kept_listings.join(nulls.withColumnRenamed("_dead", "reviewed_by"), "reviewed_by", "left")
                     .withColumn("reviewed_by", F.when(F.col("_is_dead"), F.lit(None).cast("string"))
                                 .otherwise(F.col("reviewed_by"))).select(*listings.columns))
    kept_advertisers = (advertisers.join(nulls.withColumnRenamed("_dead", "created_by"), "created_by", "left")
                        .withColumn("created_by", F.when(F.col("_is_dead"), F.lit(None).cast("string"))
                                    .otherwise(F.col("created_by"))).select(*advertisers.columns))
    return {"result": result,
            "users": users.join(dead_users, "id", "left_anti"),
            "billboards": kept_listings,
            "billboard_formats": formats.join(dead_users.withColumnRenamed("id", "owner_id"), "owner_id", "left_anti"),
            "favorites": (favorites.join(dead_users.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
                          .join(dead_boards, "billboard_id", "left_anti")),
            "traffic_snapshots": snapshots.join(dead_boards, "billboard_id", "left_anti"),
            "pending_snapshots": pending.join(dead_boards, "billboard_id", "left_anti"),
            "advertisers": kept_advertisers,
            "audit": audit_events(ok, F.lit("user_delete"), F.col("target_id"))}


def _fold_user_deletions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    deleted: set = set()
    supers = None
    for pdf in batches:
        verdicts = []
        for row in pdf.itertuples(index=False):
            if supers is None:
                supers = int(row.superusers)
            if row.target_id in deleted:
                verdicts.append("not_found")
            elif row.target_role == "superuser" and supers <= 1:
                verdicts.append("last_superuser")
            else:
                deleted.add(row.target_id)
                if row.target_role == "superuser":
                    supers -= 1
                verdicts.append("ok")
        yield pd.DataFrame({"request_id": pdf["request_id"], "_verdict": verdicts})


OWNER_VERIFICATIONS_SQL = f"""
WITH {sql_requests(["owner_verify"])},
q AS (SELECT request_id, actor_id, {sql_text("userId")} AS target, {sql_truthy("verified")} AS v FROM r)
SELECT q.target AS user_id, arg_max(CASE WHEN q.v THEN 1 ELSE 0 END, q.request_id)::INTEGER AS verified,
       count(*)::BIGINT AS requests
FROM q JOIN users a ON a.id = q.actor_id
WHERE a.role IN ('admin', 'superuser') AND q.target IN (SELECT id FROM users)
GROUP BY q.target
"""

COMPANY_CREATIONS_SQL = f"""
WITH {sql_requests(["company_create"])},
q AS (
  SELECT r.request_id, u.role,
         substring(regexp_replace({sql_text("name")}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), 1, 150) AS name,
         CASE WHEN {sql_text("type")} = 'agency' THEN 'agency' ELSE 'provider' END AS kind
  FROM r LEFT JOIN users u ON u.id = r.actor_id
), s AS (
  SELECT *, CASE WHEN role IS NULL OR role NOT IN ('admin', 'superuser') THEN 'forbidden'
                 WHEN name IS NULL OR length(name) < 2 THEN 'invalid'
                 WHEN name IN (SELECT name FROM companies) THEN 'taken' END AS static
  FROM q
)
SELECT request_id,
       coalesce(static, CASE WHEN request_id = min(request_id) FILTER (WHERE static IS NULL)
                                               OVER (PARTITION BY name) THEN 'ok' ELSE 'taken' END) AS outcome,
       name,
       CASE WHEN static IS NULL AND request_id = min(request_id) FILTER (WHERE static IS NULL)
                                               OVER (PARTITION BY name) THEN kind END AS type
FROM s
"""


# Reference SQL (DuckDB) for the serial guards: a recursive walk through the requests in
# order, carrying the superuser count and the accounts changed so far in a map.
ROLE_CHANGES_SQL = f"""
WITH RECURSIVE {sql_requests(["role_change"])},
q AS (
  SELECT r.request_id, u.role AS actor_role, {sql_text("userId", "r.j")} AS target, {sql_text("role", "r.j")} AS role,
         t.role AS stored_role, t.id IS NOT NULL AS found, row_number() OVER (ORDER BY r.request_id) AS rn
  FROM r LEFT JOIN users u ON u.id = r.actor_id LEFT JOIN users t ON t.id = {sql_text("userId", "r.j")}
), s AS (
  SELECT 0::BIGINT AS rn, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome, NULL::VARCHAR AS target,
         NULL::VARCHAR AS role, (SELECT count(*) FROM users WHERE role = 'superuser') AS supers,
         MAP([]::VARCHAR[], []::VARCHAR[]) AS roles
  UNION ALL
  SELECT q.rn, q.request_id, v.outcome, q.target, q.role,
         CASE WHEN v.outcome = 'ok' THEN s.supers + (q.role = 'superuser')::INT - (v.cur = 'superuser')::INT
              ELSE s.supers END,
         CASE WHEN v.outcome = 'ok' THEN map_concat(s.roles, MAP([q.target], [q.role])) ELSE s.roles END
  FROM s JOIN q ON q.rn = s.rn + 1,
       LATERAL (SELECT coalesce(s.roles[q.target], q.stored_role) AS cur,
                       CASE WHEN q.actor_role IS DISTINCT FROM 'superuser' THEN 'forbidden'
                            WHEN q.role IS NULL OR q.role NOT IN ('user', 'provider', 'agent', 'admin', 'superuser')
                              THEN 'bad_role'
                            WHEN NOT q.found THEN 'not_found'
                            WHEN coalesce(s.roles[q.target], q.stored_role) = 'superuser' AND q.role <> 'superuser'
                                 AND s.supers <= 1 THEN 'last_superuser'
                            ELSE 'ok' END AS outcome) v
)
SELECT request_id, outcome, target AS target_id, role FROM s WHERE rn > 0
"""

USER_DELETIONS_SQL = f"""
WITH RECURSIVE {sql_requests(["user_delete"])},
q AS (
  SELECT r.request_id, r.actor_id, u.role AS actor_role, {sql_text("userId", "r.j")} AS target,
         t.role AS target_role, t.id IS NOT NULL AS found, row_number() OVER (ORDER BY r.request_id) AS rn
  FROM r LEFT JOIN users u ON u.id = r.actor_id LEFT JOIN users t ON t.id = {sql_text("userId", "r.j")}
), s AS (
  SELECT 0::BIGINT AS rn, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome, NULL::VARCHAR AS target,
         (SELECT count(*) FROM users WHERE role = 'superuser') AS supers,
         MAP([]::VARCHAR[], []::BOOLEAN[]) AS gone
  UNION ALL
  SELECT q.rn, q.request_id, v.outcome, q.target,
         CASE WHEN v.outcome = 'ok' AND q.target_role = 'superuser' THEN s.supers - 1 ELSE s.supers END,
         CASE WHEN v.outcome = 'ok' THEN map_concat(s.gone, MAP([q.target], [true])) ELSE s.gone END
  FROM s JOIN q ON q.rn = s.rn + 1,
       LATERAL (SELECT CASE WHEN q.actor_role IS DISTINCT FROM 'superuser' THEN 'forbidden'
                            WHEN q.target = q.actor_id THEN 'self'
                            WHEN NOT q.found OR coalesce(s.gone[q.target], false) THEN 'not_found'
                            WHEN q.target_role = 'superuser' AND s.supers <= 1 THEN 'last_superuser'
                            ELSE 'ok' END AS outcome) v
), done AS (SELECT request_id, outcome, target FROM s WHERE rn > 0)
SELECT d.request_id, d.outcome, d.target AS target_id,
       CASE WHEN d.outcome = 'ok' THEN (SELECT count(*) FROM billboards b WHERE b.owner_id = d.target) ELSE 0 END::BIGINT
         AS listings_removed,
       CASE WHEN d.outcome = 'ok' THEN (SELECT count(*) FROM billboard_formats f WHERE f.owner_id = d.target) ELSE 0 END::BIGINT
         AS formats_removed,
       CASE WHEN d.outcome = 'ok' THEN (SELECT count(*) FROM (SELECT DISTINCT user_id, billboard_id FROM favorites f
                                         WHERE f.user_id = d.target OR f.billboard_id IN
                                           (SELECT id FROM billboards b WHERE b.owner_id = d.target))) ELSE 0 END::BIGINT
         AS favorites_removed
FROM done d
"""

SIGNUP_INTAKE_SQL = f"""
WITH RECURSIVE {sql_requests(["register"])},
q AS (
  SELECT r.request_id,
         lower(regexp_replace({sql_text("email", "r.j")}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS email,
         substring(regexp_replace({sql_text("name", "r.j")}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), 1, 100) AS name,
         CASE WHEN {sql_text("accountType", "r.j")} IN ('provider', 'agent') THEN {sql_text("accountType", "r.j")}
              ELSE 'user' END AS role,
         {sql_text("companyId", "r.j")} AS cid,
         substring(regexp_replace({sql_text("newCompanyName", "r.j")}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), 1, 150)
           AS new_name,
         row_number() OVER (ORDER BY r.request_id) AS rn
  FROM r
), p AS (
  SELECT q.*, c.name AS cid_name, c.id IS NOT NULL AS cid_ok,
         role IN ('provider', 'agent') AND coalesce(cid, '') <> '' AS uses_id,
         role IN ('provider', 'agent') AND coalesce(cid, '') = '' AS creates,
         NOT coalesce(regexp_full_match(email, '[^@{_SQL_WS[1:-1]}]+@[^@{_SQL_WS[1:-1]}]+\\.[^@{_SQL_WS[1:-1]}]+'), false)
           OR length(email) > 200 AS bad_email,
         email IN (SELECT lower(email) FROM users) AS email_in_users,
         new_name IN (SELECT name FROM companies) AS name_in_companies
  FROM q LEFT JOIN companies c ON c.id = q.cid
), s AS (
  SELECT 0::BIGINT AS rn, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome,
         MAP([]::VARCHAR[], []::BOOLEAN[]) AS emails, MAP([]::VARCHAR[], []::BOOLEAN[]) AS names
  UNION ALL
  SELECT p.rn, p.request_id, v.outcome,
         CASE WHEN v.outcome = 'ok' THEN map_concat(s.emails, MAP([p.email], [true])) ELSE s.emails END,
         CASE WHEN v.outcome = 'ok' AND p.creates THEN map_concat(s.names, MAP([p.new_name], [true])) ELSE s.names END
  FROM s JOIN p ON p.rn = s.rn + 1,
       LATERAL (SELECT CASE WHEN p.email IS NULL OR p.bad_email THEN 'bad_email'
                            WHEN p.name IS NULL OR p.name = '' THEN 'no_name'
                            WHEN p.email_in_users OR coalesce(s.emails[p.email], false) THEN 'email_taken'
                            WHEN p.uses_id AND NOT p.cid_ok THEN 'no_company'
                            WHEN p.creates AND (p.new_name IS NULL OR length(p.new_name) < 2) THEN 'no_company'
                            WHEN p.creates AND (p.name_in_companies OR coalesce(s.names[p.new_name], false))
                              THEN 'company_taken'
                            ELSE 'ok' END AS outcome) v
)
SELECT p.request_id, s.outcome, p.email, p.name, p.role,
       CASE WHEN p.uses_id THEN p.cid
            WHEN p.creates AND s.outcome = 'ok' THEN 'CO-' || lpad(upper(to_base(p.request_id, 36)), 10, '0') END
         AS company_id,
       CASE WHEN p.uses_id THEN p.cid_name WHEN p.creates THEN p.new_name END AS company_name,
       CASE WHEN p.role IN ('provider', 'agent') THEN p.creates AND s.outcome = 'ok' END AS new_company
FROM p JOIN s ON s.rn = p.rn
"""
