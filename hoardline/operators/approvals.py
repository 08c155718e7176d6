"""Replaying submit, approve, reject and owner-edit requests per listing.

The approval states form a small machine: approve and reject set the state outright;
between two such events only submits and owner edits act, and each of them can change
the state at most once (to pending, which they never leave).  So the state after every
request follows from running counts per listing and per stretch between absolute events:
two windows over the listing's requests, with no gathered event list and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoardline.functions import body as B
from hoardline.functions.roles import is_manager, is_staff, same_company
from hoardline.functions.text import cut, form_trim
from hoardline.operators.listings import drop_listing_fields, listing_problem, with_listing_fields
from hoardline.operators.requests import actions, audit_events, first_reason

REVIEW_NOTE_MAX = 500
APPROVAL_ACTIONS = ["billboard_submit", "billboard_approve", "billboard_reject", "billboard_update"]


def approval_replay(api_requests: DataFrame, users: DataFrame, listings: DataFrame) -> dict[str, DataFrame]:
    """Each listing's approval state and review stamp after its requests, in request order.

    Submit (a manager of the board's company, or staff): draft or rejected becomes
    pending and the note is cleared; other states refuse.  Approve and reject (staff) act
    from any state and stamp the reviewer and time; reject needs a note, cut to 500.  An
    edit (a manager, with a valid body) moves approved to pending unless staff made it.
    Every accepted request stamps ``updated_at``.
    """
    reqs = actions(api_requests, users, APPROVAL_ACTIONS)
    v = F.col("v")
    boards = listings.select(F.col("id").alias("billboard_id"), F.col("company_id").alias("_company"),
                             F.col("approval_state").alias("_stored"), F.lit(True).alias("_found"))
    r = with_listing_fields(reqs.withColumn("billboard_id", B.text(v, "id")).join(boards, "billboard_id", "left"))
    action = F.col("action")
    manager = is_manager(F.col("actor_role")) & (is_staff(F.col("actor_role"))
                                                 | same_company(F.col("actor_company"), F.col("_company")))
    staff = is_staff(F.col("actor_role"))
    note = cut(form_trim(B.text(v, "note")), REVIEW_NOTE_MAX)
    r = r.withColumn("_note", note)
    refusal = first_reason(
        (F.col("_found").isNull(), "not_found"),
        ((action == "billboard_submit") & ~manager, "forbidden"),
        (action.isin("billboard_approve", "billboard_reject") & ~staff, "forbidden"),
        ((action == "billboard_reject") & (F.col("_note").isNull() | (F.col("_note") == "")), "no_note"),
        ((action == "billboard_update") & ~manager, "forbidden"),
        ((action == "billboard_update") & listing_problem(v).isNotNull(), "invalid"))
    r = drop_listing_fields(r.withColumn("_refusal", refusal)).drop("v").checkpoint()
    cands = r.where(F.col("_refusal").isNull()).select(
        "request_id", "billboard_id", "action", "actor_id", "received_at", "_note", "_stored", "actor_role")
    is_abs = F.col("action").isin("billboard_approve", "billboard_reject")
    set_to = F.when(F.col("action") == "billboard_approve", F.lit("approved")).when(
        F.col("action") == "billboard_reject", F.lit("rejected"))
    by_board = Window.partitionBy("billboard_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    cands = (cands.withColumn("_seg", F.sum(is_abs.cast("int")).over(by_board))
             .withColumn("_s0", F.coalesce(F.last(set_to, ignorenulls=True).over(by_board), F.col("_stored"))))
    by_seg = (Window.partitionBy("billboard_id", "_seg").orderBy("request_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    submits = F.sum((F.col("action") == "billboard_submit").cast("int")).over(by_seg)
    edits = F.sum(((F.col("action") == "billboard_update") & ~is_staff(F.col("actor_role"))).cast("int")).over(by_seg)
    cands = cands.withColumn("_submits", submits).withColumn("_edits", edits)
    from_draft = F.col("_s0").isin("draft", "rejected")
    accepted = (is_abs | (F.col("action") == "billboard_update")
                | ((F.col("action") == "billboard_submit") & from_draft & (F.col("_submits") == 1)))
    state_after = (F.when(is_abs, set_to)
                   .when(from_draft & (F.col("_submits") >= 1), F.lit("pending"))
                   .when((F.col("_s0") == "approved") & (F.col("_edits") >= 1), F.lit("pending"))
                   .otherwise(F.col("_s0")))
    touches_note = is_abs | (F.col("action") == "billboard_submit")
    new_note = F.when(F.col("action") == "billboard_reject", F.col("_note"))
    cands = (cands.withColumn("_accepted", accepted).withColumn("_state", state_after)
             .withColumn("_touch", accepted & touches_note).withColumn("_new_note", new_note).checkpoint())
    acc = cands.where(F.col("_accepted"))
    final = acc.groupBy("billboard_id").agg(
        F.max_by("_state", "request_id").alias("approval_state"),
        F.max_by(F.when(F.col("_touch"), F.struct(F.col("_new_note").alias("n"))), 
                 F.when(F.col("_touch"), F.col("request_id"))).alias("_note_struct"),
        F.max_by(F.when(is_abs, F.struct(F.col("actor_id").alias("by"), F.col("received_at").alias("at"))),
                 F.when(is_abs, F.col("request_id"))).alias("_review"),
        F.max_by("received_at", "request_id").alias("updated_at"))
    stored = listings.select(F.col("id").alias("billboard_id"), "rejection_note", "reviewed_by", "reviewed_at")
    result = final.join(stored, "billboard_id").select(
        "billboard_id", "approval_state",
        F.when(F.col("_note_struct").isNotNull(), F.col("_note_struct.n")).otherwise(F.col("rejection_note")).alias("rejection_note"),
        F.when(F.col("_review").isNotNull(), F.col("_review.by")).otherwise(F.col("reviewed_by")).alias("reviewed_by"),
        F.when(F.col("_review").isNotNull(), F.col("_review.at")).otherwise(F.col("reviewed_at")).alias("reviewed_at"),
        "updated_at")
    upd = result.select(F.col("billboard_id").alias("id"), *[F.col(c).alias(f"_n_{c}") for c in
                        ("approval_state", "rejection_note", "reviewed_by", "reviewed_at", "updated_at")],
                        F.lit(True).alias("_hit"))
    j = listings.join(upd, "id", "left")
    new_listings = j.select(*[F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                              if c in ("approval_state", "rejection_note", "reviewed_by", "reviewed_at", "updated_at")
                              else F.col(c) for c in listings.columns])
    refused = (r.where(F.col("_refusal").isNotNull()).select("request_id", "billboard_id", "action",
                                                              F.col("_refusal").alias("reason"))
               .unionByName(cands.where(~F.col("_accepted")).select("request_id", "billboard_id", "action",
                                                                    F.lit("bad_state").alias("reason"))))
    events = acc.where(F.col("action") != "billboard_update")
    return {"result": result, "billboards": new_listings, "refused": refused,
            "audit": audit_events(events, F.col("action"), F.col("billboard_id"))}


def _approval_replay_sql() -> str:
    """Reference SQL (DuckDB): a recursive walk through each board's requests, one at a time."""
    from hoardline.operators.listings import VALIDATE_LISTINGS_SQL
    from hoardline.operators.requests import SQL_WHITESPACE, sql_requests, sql_text

    note = f"substring(regexp_replace({sql_text('note', 'r.j')}, '^{SQL_WHITESPACE}+|{SQL_WHITESPACE}+$', '', 'g'), 1, {REVIEW_NOTE_MAX})"
    return f"""
WITH RECURSIVE val AS (SELECT * FROM ({VALIDATE_LISTINGS_SQL})),
{sql_requests(APPROVAL_ACTIONS)},
c AS (
  SELECT r.request_id, r.received_at, r.action, r.actor_id, b.id AS board, {note} AS note,
         coalesce(u.role IN ('admin', 'superuser'), false) AS staff,
         coalesce(u.role IN ('provider', 'agent', 'admin', 'superuser'), false)
           AND (coalesce(u.role IN ('admin', 'superuser'), false)
                OR (u.company_id IS NOT NULL AND u.company_id = b.company_id)) AS manager,
         coalesce(val.valid, false) AS valid,
         row_number() OVER (PARTITION BY b.id ORDER BY r.request_id) AS rn
  FROM r JOIN billboards b ON b.id = {sql_text("id", "r.j")}
         LEFT JOIN users u ON u.id = r.actor_id LEFT JOIN val ON val.request_id = r.request_id
), s AS (
  SELECT id AS board, 0::BIGINT AS rn, approval_state, rejection_note, reviewed_by, reviewed_at, updated_at,
         false AS touched
  FROM billboards WHERE id IN (SELECT board FROM c)
  UNION ALL
  SELECT s.board, c.rn,
    CASE WHEN c.action = 'billboard_submit' AND c.manager AND s.approval_state IN ('draft', 'rejected') THEN 'pending'
         WHEN c.action = 'billboard_approve' AND c.staff THEN 'approved'
         WHEN c.action = 'billboard_reject' AND c.staff AND coalesce(c.note, '') <> '' THEN 'rejected'
         WHEN c.action = 'billboard_update' AND c.manager AND NOT c.staff AND c.valid
              AND s.approval_state = 'approved' THEN 'pending'
         ELSE s.approval_state END,
    CASE WHEN c.action = 'billboard_submit' AND c.manager AND s.approval_state IN ('draft', 'rejected') THEN NULL
         WHEN c.action = 'billboard_approve' AND c.staff THEN NULL
         WHEN c.action = 'billboard_reject' AND c.staff AND coalesce(c.note, '') <> '' THEN c.note
         ELSE s.rejection_note END,
    CASE WHEN (c.action = 'billboard_approve' AND c.staff)
              OR (c.action = 'billboard_reject' AND c.staff AND coalesce(c.note, '') <> '') THEN c.actor_id
         ELSE s.reviewed_by END,
    CASE WHEN (c.action = 'billboard_approve' AND c.staff)
              OR (c.action = 'billboard_reject' AND c.staff AND coalesce(c.note, '') <> '') THEN c.received_at
         ELSE s.reviewed_at END,
    CASE WHEN (c.action = 'billboard_submit' AND c.manager AND s.approval_state IN ('draft', 'rejected'))
              OR (c.action = 'billboard_approve' AND c.staff)
              OR (c.action = 'billboard_reject' AND c.staff AND coalesce(c.note, '') <> '')
              OR (c.action = 'billboard_update' AND c.manager AND c.valid) THEN c.received_at
         ELSE s.updated_at END,
    s.touched OR (c.action = 'billboard_submit' AND c.manager AND s.approval_state IN ('draft', 'rejected'))
              OR (c.action = 'billboard_approve' AND c.staff)
              OR (c.action = 'billboard_reject' AND c.staff AND coalesce(c.note, '') <> '')
              OR (c.action = 'billboard_update' AND c.manager AND c.valid)
  FROM s JOIN c ON c.board = s.board AND c.rn = s.rn + 1
)
SELECT board AS billboard_id, approval_state, rejection_note, reviewed_by, reviewed_at, updated_at
FROM s
WHERE touched AND rn = (SELECT max(rn) FROM c WHERE c.board = s.board)
"""


APPROVAL_REPLAY_SQL = _approval_replay_sql()
