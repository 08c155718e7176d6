"""The whole write-request log applied in order to all tables it touches.

A request sees what earlier ones changed, yet nothing here steps through the log.  The
tables depend on each other in one direction only: roles and deleted accounts decide who may
act, these decide which advertisers, formats and boards are gone by when, and those decide
what may still be edited, tagged or saved.  So each layer is settled for all its rows at
once, and the next one looks up how things stood at a request's time.  Only requests about
accounts that are ever superusers go through one ordered step, because the last superuser
has to stay.

Rows that the log itself makes get new ids, which no request of the same log can name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoardline.functions import body as B
from hoardline.functions.claims import settle_claims
from hoardline.functions.ordering import global_position
from hoardline.functions.roles import ROLES, is_staff
from hoardline.functions.text import form_trim
from hoardline.operators import accounts, approvals, changes, listings
from hoardline.operators.requests import (AUDIT_DETAIL_MAX, authorization_reason, derived_id, mfa_restricted, with_target)

TABLES = ["users", "companies", "billboards", "billboard_formats", "advertisers", "favorites", "traffic_snapshots",
          "pending_snapshots"]
#: Accepted requests of these actions leave no audit event.
UNAUDITED = ["favorite_toggle", "format_create", "format_delete", "customer_update"]
_NEW_IDS = {"billboard_create": "BB-", "customer_create": "CUST-", "company_create": "CO-", "register": "U-"}


def _read(api_requests: DataFrame) -> DataFrame:
    """Each request once, with what the rules read from its body; the body itself stays behind."""
    once = api_requests.dropDuplicates(["request_id"]).withColumn("v", B.parse(F.col("body")))
    r = B.with_members(once, "v", ["id", "billboardId", "userId", "role", "note", "verified", "customerId", "formatId", "email", "name"])
    m = B.projected
    return with_target(r, lambda key: m(key).text()).select(
        "request_id", "received_at", "actor_id", "action", "target_table", "target_id", m("role").text().alias("new_role"),
        F.coalesce(form_trim(m("note").text()) != "", F.lit(False)).alias("has_note"), m("verified").truthy().alias("verified"),
        m("customerId").blank().alias("clears"), m("customerId").text().alias("customer_id"),
        F.when(~m("formatId").falsy(), m("formatId").spelled()).alias("format_id"),
        F.coalesce(form_trim(m("email").text()), form_trim(m("name").text())).alias("label"))


def _with_actor(reqs: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Requests with their actor's account as it stood just before; ``events`` hold role changes, NULL for a deletion."""
    past = events.groupBy(F.col("user_id").alias("actor_id")).agg(F.array_sort(F.collect_list(F.struct("at", "role"))).alias("_past"))
    actors = users.select(F.col("id").alias("actor_id"), F.col("role").alias("_role"), F.col("company_id").alias("actor_company"),
                          F.col("mfa_enabled").alias("actor_mfa")).join(past, "actor_id", "left")
    last = F.try_element_at(F.filter("_past", lambda e: e["at"] < F.col("request_id")), F.lit(-1))
    r = reqs.join(actors, "actor_id", "left").withColumn("_last", last)
    role = F.when(F.col("_last").isNotNull(), F.col("_last.role")).otherwise(F.col("_role"))
    return (r.withColumn("actor_role", role).withColumn("actor_known", F.when(F.col("actor_role").isNotNull(), F.lit(True)))
            .drop("_past", "_last", "_role"))


def _settle_superusers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accepted requests among ordered ones about accounts that are superusers at some time."""
    roles, superusers = {}, None
    for batch in batches:
        accepted = []
        for r in batch.itertuples(index=False):
            superusers = r.superusers if superusers is None else superusers
            actor, target = roles.get(r.actor_id, r.actor_role), roles.get(r.target_id, r.target_role)
            change = r.action == "role_change"
            after = r.new_role if change else "deleted"
            fits = after in ROLES if change else r.actor_id != r.target_id
            stays = target != "superuser" or after == "superuser" or superusers > 1
            ok = actor == "superuser" and target != "deleted" and fits and stays
            if ok:
                superusers += (after == "superuser") - (target == "superuser")
                roles[r.target_id] = after
            accepted.append(ok)
        yield batch.loc[accepted, ["request_id"]]


def _account_events(reqs: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id``, ``at`` (request id) and the new ``role`` (NULL: deleted) of all accepted role changes and deletions."""
    asked = reqs.where(F.col("action").isin("role_change", "user_delete"))
    ever = (users.where("role = 'superuser'").select(F.col("id").alias("target_id"))
            .union(asked.where("action = 'role_change' and new_role = 'superuser'").select("target_id")).distinct())
    stored = users.select(F.col("id").alias("target_id"), F.col("role").alias("target_role"))
    acting = users.where(~mfa_restricted(F.lit("superuser"), F.col("mfa_enabled"))).select(
        F.col("id").alias("actor_id"), F.col("role").alias("actor_role"))
    event = [F.col("target_id").alias("user_id"), F.col("request_id").alias("at"),
             F.when(F.col("action") == "role_change", F.col("new_role")).alias("role")]

    critical = (asked.join(ever, "target_id", "left_semi").join(stored, "target_id").join(acting, "actor_id")
                .join(ever.withColumnRenamed("target_id", "actor_id"), "actor_id", "left_semi")
                .withColumn("superusers", users.where("role = 'superuser'").select(F.count(F.lit(1))).scalar())
                .coalesce(1).sortWithinPartitions("request_id"))
    settled = asked.join(critical.mapInPandas(_settle_superusers, "request_id bigint").checkpoint(), "request_id").select(*event)

    others = _with_actor(asked.join(ever, "target_id", "left_anti").join(stored, "target_id"), users, settled)
    others = others.where((F.col("actor_role") == "superuser") & ~mfa_restricted(F.col("actor_role"), F.col("actor_mfa")))
    gone = (others.where("action = 'user_delete' and actor_id <> target_id").groupBy("target_id").agg(F.min("request_id").alias("request_id")))
    changed = (others.where((F.col("action") == "role_change") & F.col("new_role").isin(ROLES))
               .join(gone.withColumnRenamed("request_id", "_gone"), "target_id", "left").where("_gone is null or request_id < _gone"))
    return (settled.union(changed.select(*event))
            .union(gone.select("target_id", "request_id", F.lit(None).cast("string"))).checkpoint())


def _rows(t: dict[str, DataFrame], gone_users: DataFrame) -> DataFrame:
    """Every row that requests can name, with its company, its owner and when it went with an account."""
    null = F.lit(None).cast("string")
    parts = {"billboards": ("company_id", "owner_id"), "billboard_formats": (None, "owner_id"),
             "advertisers": ("company_id", None), "users": (None, "id")}
    rows = None
    for table, (company, owner) in parts.items():
        part = t[table].select(F.lit(table).alias("target_table"), F.col("id").alias("target_id"),
                               (F.col(company) if company else null).alias("target_company"), (F.col(owner) if owner else null).alias("owner"),
                               F.lit(True).alias("stored"))
        rows = part if rows is None else rows.union(part)
    return rows.join(gone_users.select(F.col("id").alias("owner"), F.col("died").alias("went")), "owner", "left")


def _claimed(allowed: DataFrame, trusted: DataFrame, users: DataFrame, gone_users: DataFrame, companies: DataFrame) -> DataFrame:
    """Sign-ups and new companies whose content is right and whose email and company name are still free."""
    staying = users.join(gone_users, "id", "left_anti")
    signups = accounts.signup_intake(allowed, staying, companies)["result"].where(F.col("outcome").isin("ok", "email_taken", "company_taken"))
    new = F.col("company_id").isNull() | F.coalesce("new_company", F.lit(False))
    made = accounts.company_creations(allowed, trusted, companies)["result"].where(F.col("outcome").isin("ok", "taken"))
    asked = signups.select("request_id", "email", F.when(new, F.col("company_name")).alias("name")).union(
        made.select("request_id", F.lit(None).cast("string"), "name"))
    holders = users.join(gone_users, "id", "left").groupBy(F.lower("email").alias("email")).agg(
        F.max(F.coalesce("died", F.lit((1 << 63) - 1))).alias("held_until"))
    free = (asked.checkpoint().join(holders, "email", "left").where("held_until is null or held_until < request_id")
            .join(companies.select("name").distinct(), "name", "left_anti"))
    return settle_claims(free.select("request_id", "email", "name"), "request_id", ["email", "name"]).where("accepted").select("request_id")


def _states(r: DataFrame, stored: DataFrame) -> DataFrame:
    """Board requests with the board's ``approval_state`` after each and whether it ``fits`` the state before.

    Approvals and rejections set the state; between two of them only the first submit and the
    first edit by others than staff can change it, so running counts tell the state.
    """
    b = r.where("target_table = 'billboards' and action <> 'favorite_toggle'").join(stored, "target_id")
    ok, action = F.col("ok"), F.col("action")
    sets = F.when(ok & (action == "billboard_approve"), F.lit("approved")).when(ok & (action == "billboard_reject"), F.lit("rejected"))
    by_board = Window.partitionBy("target_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    b = (b.withColumn("_sets", sets).withColumn("_turn", F.count("_sets").over(by_board))
         .withColumn("_from", F.coalesce(F.last("_sets", ignorenulls=True).over(by_board), F.col("stored_state"))))
    in_turn = Window.partitionBy("target_id", "_turn").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    b = (b.withColumn("_submits", F.count_if(ok & (action == "billboard_submit")).over(in_turn))
         .withColumn("_edits", F.count_if(ok & (action == "billboard_update") & ~is_staff(F.col("actor_role"))).over(in_turn)))
    waiting = F.col("_from").isin("draft", "rejected")
    moved = (waiting & (F.col("_submits") > 0)) | ((F.col("_from") == "approved") & (F.col("_edits") > 0))
    return b.select("request_id", "target_id", "received_at", F.when(moved, F.lit("pending")).otherwise(F.col("_from")).alias("approval_state"),
                    ((action != "billboard_submit") | (waiting & (F.col("_submits") == 1))).alias("fits"))


@dataclass
class Decisions:
    """What became of the requests, and which rows went by when."""

    #: ``request_id``, ``action``, ``reason`` and ``approval_state`` of every request.
    result: DataFrame
    accepted: DataFrame
    events: DataFrame
    gone_users: DataFrame
    dead: DataFrame


def decide_requests(api_requests: DataFrame, t: dict[str, DataFrame]) -> Decisions:
    """Settle every request on the tables as they stand at its time.

    ``reason`` is why a request is denied, 'rule' where its content or the present state
    refuses it, or NULL; ``approval_state`` is that of the board after a board request.
    """
    users, companies = t["users"], t["companies"]
    reqs = _read(api_requests).checkpoint()
    events = _account_events(reqs, users)
    gone_users = events.where("role is null").groupBy(F.col("user_id").alias("id")).agg(F.min("at").alias("died"))

    rows = _rows(t, gone_users)
    r = _with_actor(reqs, users, events).join(rows, ["target_table", "target_id"], "left")
    there = F.col("stored") & (F.col("went").isNull() | (F.col("request_id") <= F.col("went")))
    r = r.withColumn("target_found", F.when(there, F.lit(True))).withColumn("denied", authorization_reason()).checkpoint()
    deletes = F.col("action").isin("billboard_delete", "customer_delete") | ((F.col("action") == "format_delete") & (F.col("owner") == F.col("actor_id")))
    cut = r.where(deletes & F.col("denied").isNull()).groupBy("target_table", "target_id").agg(F.min("request_id").alias("cut"))
    dead = (rows.join(cut, ["target_table", "target_id"], "left").select("target_table", "target_id", F.least("went", "cut").alias("died"))
            .where("died is not null").checkpoint())
    r = r.join(cut, ["target_table", "target_id"], "left")
    late = (F.col("request_id") > F.col("cut")) & (F.col("denied").isNull() | (F.col("denied") == "tenant"))
    r = r.withColumn("denied", F.when(late, F.lit("not_found")).otherwise(F.col("denied")))

    allowed = api_requests.join(r.where("denied is null").select("request_id"), "request_id", "left_semi").select(api_requests.columns).checkpoint()
    # Rights are settled above; the jobs of the single actions only judge and apply the content.
    trusted = users.withColumn("role", F.lit("superuser"))
    passed = (changes.advertiser_changes(allowed, trusted, t["advertisers"])["result"].where("outcome = 'ok'").select("request_id")
              .union(changes.format_changes(allowed, trusted, t["billboard_formats"])["result"].where("outcome = 'ok'").select("request_id"))
              .union(listings.validate_listings(allowed).where("valid").select("request_id"))
              .union(_claimed(allowed, trusted, users, gone_users, companies)).union(events.select("at"))
              .withColumn("passed", F.lit(True)).checkpoint())
    r = _judged(r.join(passed, "request_id", "left"), rows, dead, companies).checkpoint()
    stored = t["billboards"].select(F.col("id").alias("target_id"), F.col("approval_state").alias("stored_state"))
    states = _states(r, stored).checkpoint()
    r = r.join(states.select("request_id", "approval_state", "fits"), "request_id", "left")
    refused = ~F.col("ok") | ~F.coalesce("fits", F.lit(True))
    r = r.withColumn("reason", F.coalesce("denied", F.when(refused, F.lit("rule")))).checkpoint()
    gone = F.coalesce(F.least("went", "cut") <= F.col("request_id"), F.lit(False))
    state = F.when((F.col("action") == "billboard_create") & F.col("reason").isNull(), F.lit("draft")).when(~gone, F.col("approval_state"))
    return Decisions(r.select("request_id", "action", "reason", state.alias("approval_state")), r.where("reason is null"), events,
                     gone_users, dead)


def request_log_replay(api_requests: DataFrame, t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every request's outcome, and all tables as the accepted requests leave them.

    The tables, and the ``audit`` events in request order, belong together: write them as one set.
    """
    d = decide_requests(api_requests, t)
    log = api_requests.join(d.accepted.select("request_id"), "request_id", "left_semi").select(api_requests.columns).checkpoint()
    trusted = t["users"].withColumn("role", F.lit("superuser"))
    return ({"result": d.result, "audit": _audit(d.accepted)} | _new_accounts(log, t, trusted, d.events, d.gone_users)
            | _new_inventory(log, t, trusted, d.accepted, d.dead, d.gone_users))


def _judged(r: DataFrame, rows: DataFrame, dead: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``ok``: the request is allowed, its content is right and what it refers to exists at its time."""
    def standing(table: str, name: str) -> DataFrame:
        return (rows.where(F.col("target_table") == table).join(dead, ["target_table", "target_id"], "left")
                .select(F.col("target_id").alias(name), F.col("target_company").alias(f"{name}_company"),
                        F.coalesce("died", F.lit((1 << 63) - 1)).alias(f"{name}_until")))

    r = (r.join(standing("billboard_formats", "format_id"), "format_id", "left").join(standing("advertisers", "customer_id"), "customer_id", "left")
         .join(companies.select(F.col("id").alias("actor_company"), F.lit(True).alias("company_known")).distinct(), "actor_company", "left"))
    action, now = F.col("action"), F.col("request_id")
    own_customer = (F.col("customer_id_until") > now) & (F.col("customer_id_company") == F.col("target_company"))
    content = (F.when(action == "billboard_reject", F.col("has_note"))
               .when(action == "billboard_assign_customer", F.col("clears") | own_customer)
               .when(action.isin("billboard_submit", "billboard_approve", "billboard_delete", "customer_delete", "favorite_toggle", "owner_verify"), F.lit(True))
               .otherwise(F.col("passed")))
    refers = (F.when(action.isin("billboard_create", "customer_create"), F.col("company_known")).otherwise(F.lit(True))
              & F.when(action.isin("billboard_create", "billboard_update") & F.col("format_id").isNotNull(), F.col("format_id_until") > now)
              .otherwise(F.lit(True)))
    return r.withColumn("ok", F.col("denied").isNull() & F.coalesce(content, F.lit(False)) & F.coalesce(refers, F.lit(False)))


def _audit(accepted: DataFrame) -> DataFrame:
    """Audit events of accepted requests, numbered from 1 in request order."""
    made = F.lit(None).cast("string")
    for action, prefix in _NEW_IDS.items():
        made = F.when(F.col("action") == action, derived_id(prefix, F.col("request_id"))).otherwise(made)
    detail = (F.when(F.col("action").isin("register", "company_create"), F.col("label"))
              .when(F.col("action") == "role_change", F.concat_ws(":", "target_id", "new_role"))
              .when(F.col("action") == "billboard_assign_customer", F.concat_ws(":", "target_id", "customer_id"))
              .otherwise(F.coalesce("target_id", made)))
    name = F.when((F.col("action") == "owner_verify") & ~F.col("verified"), F.lit("owner_unverify")).otherwise(F.col("action"))
    events = accepted.where(~F.col("action").isin(UNAUDITED)).select(
        "request_id", F.when(F.col("action") == "register", made).otherwise(F.col("actor_id")).alias("user_id"), name.alias("action"),
        F.substring(F.coalesce(detail, F.lit("")), 1, AUDIT_DETAIL_MAX).alias("detail"), F.col("received_at").alias("created_at"))
    return global_position(events, [F.col("request_id").asc()], "id").select("id", "user_id", "action", "detail", "created_at")


def _new_accounts(log: DataFrame, t: dict[str, DataFrame], trusted: DataFrame, events: DataFrame, gone_users: DataFrame) -> dict[str, DataFrame]:
    """Users and companies after the accepted requests."""
    users, companies = t["users"], t["companies"]
    signed = accounts.signup_intake(log, users.join(gone_users, "id", "left_anti").select(users.columns), companies)
    made = accounts.company_creations(log, trusted, companies)["companies"].join(companies.select("id"), "id", "left_anti")
    roles = events.groupBy(F.col("user_id").alias("id")).agg(F.max_by("role", "at").alias("_role"))
    badges = accounts.owner_verifications(log, trusted)["result"].select(F.col("user_id").alias("id"), F.col("verified").alias("_verified"))
    changed = {"role": F.coalesce("_role", "role"), "verified": F.coalesce("_verified", "verified")}
    return {"users": signed["users"].join(roles, "id", "left").join(badges, "id", "left").select(
                *[changed.get(c, F.col(c)).alias(c) for c in users.columns]),
            "companies": signed["companies"].unionByName(made)}


def _cleared(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``df`` with NULL where ``column`` names one of the ids in ``gone``."""
    marked = df.join(gone.select(F.col("id").alias(column), F.lit(True).alias("_gone")), column, "left")
    return marked.withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).select(df.columns)


def _new_inventory(log: DataFrame, t: dict[str, DataFrame], trusted: DataFrame, accepted: DataFrame, dead: DataFrame,
                   gone_users: DataFrame) -> dict[str, DataFrame]:
    """Boards and what belongs to them after the accepted requests, without anything that was deleted."""
    gone = {table: dead.where(F.col("target_table") == table).select(F.col("target_id").alias("id"))
            for table in ("billboards", "billboard_formats", "advertisers")}
    kept = lambda df, column, ids: df.join(ids.select(F.col("id").alias(column)), column, "left_anti").select(df.columns)
    boards = listings.listing_updates(log, trusted, t["billboards"])["billboards"]
    boards = changes.customer_assignments(log, trusted, boards, t["advertisers"])["billboards"]
    reviews = approvals.approval_replay(log, trusted, t["billboards"])["result"].select(
        F.col("billboard_id").alias("id"), F.struct("rejection_note", "reviewed_by", "reviewed_at").alias("_review"))
    last = (accepted.where("target_table = 'billboards' and action <> 'favorite_toggle'").groupBy(F.col("target_id").alias("id"))
            .agg(F.max_by(F.struct("approval_state", F.col("received_at").alias("updated_at")), "request_id").alias("_last")))
    changed = ({c: F.when(F.col("_review").isNotNull(), F.col(f"_review.{c}")).otherwise(F.col(c)) for c in ("rejection_note", "reviewed_by", "reviewed_at")}
               | {c: F.coalesce(f"_last.{c}", c) for c in ("approval_state", "updated_at")})
    boards = boards.join(reviews, "id", "left").join(last, "id", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in t["billboards"].columns])
    boards = boards.unionByName(listings.listing_intake(log, trusted)["result"].drop("request_id"))
    boards = kept(kept(boards, "id", gone["billboards"]), "owner_id", gone_users)
    for column, ids in (("customer_id", gone["advertisers"]), ("format_id", gone["billboard_formats"]), ("reviewed_by", gone_users)):
        boards = _cleared(boards, column, ids)
    advertisers = changes.advertiser_changes(log, trusted, t["advertisers"])["advertisers"]
    formats = changes.format_changes(log, trusted, t["billboard_formats"])["billboard_formats"]
    favorites = changes.favorite_toggles(log, trusted, t["billboards"], t["favorites"])["favorites"]
    return {"billboards": boards, "advertisers": _cleared(kept(advertisers, "id", gone["advertisers"]), "created_by", gone_users),
            "billboard_formats": kept(kept(formats, "id", gone["billboard_formats"]), "owner_id", gone_users),
            "favorites": kept(kept(favorites, "billboard_id", gone["billboards"]), "user_id", gone_users),
            "traffic_snapshots": kept(t["traffic_snapshots"], "billboard_id", gone["billboards"]),
            "pending_snapshots": kept(t["pending_snapshots"], "billboard_id", gone["billboards"])}
