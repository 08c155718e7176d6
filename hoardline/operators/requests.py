"""The write-request log: one row per request, its parsed body and its actor.

Requests can be delivered twice as exact copies, so the log is first reduced to one row
per request id.  Every change job reads the log through ``actions``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoardline.functions import body as B
from hoardline.functions.roles import MANAGER_ROLES, STAFF_ROLES
from hoardline.functions.text import WHITESPACE_CHARS


def actions(api_requests: DataFrame, users: DataFrame, names: list[str]) -> DataFrame:
    """Requests of the given actions, once each, with the parsed body and the actor's role
    and company (NULL when the actor is unknown)."""
    reqs = (api_requests.where(F.col("action").isin(names)).dropDuplicates(["request_id"])
            .withColumn("v", B.parse(F.col("body"))))
    actors = users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                          F.col("company_id").alias("actor_company"), F.lit(True).alias("actor_known"))
    return (reqs.join(actors, "actor_id", "left")
            .withColumn("actor_known", F.coalesce(F.col("actor_known"), F.lit(False))))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that fails, else NULL; a check is a (failed, reason) pair."""
    out = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def derived_id(prefix: str, request_id: Column) -> Column:
    """A new row's id derived from the request that made it: prefix and ten base-36 digits."""
    return F.concat(F.lit(prefix), F.lpad(F.upper(F.conv(request_id.cast("string"), 10, 36)), 10, "0"))


def audit_events(rows: DataFrame, action: Column, detail: Column | None = None) -> DataFrame:
    """Audit rows for accepted requests: actor, action, detail (cut to 300) and time.

    Ids are left NULL for the log's writer to number.
    """
    return rows.select(F.lit(None).cast("bigint").alias("id"), F.col("actor_id").alias("user_id"),
                       action.alias("action"),
                       F.substring(F.coalesce(detail, F.lit("")) if detail is not None else F.lit(""), 1, 300).alias("detail"),
                       F.col("received_at").alias("created_at"))


# Roles allowed to send each write action.  ``None`` means any known account; register
# needs no account.
ACTION_ROLES = {
    "billboard_create": ["provider", "admin", "superuser"],
    "billboard_update": ["provider", "agent", "admin", "superuser"],
    "billboard_submit": ["provider", "agent", "admin", "superuser"],
    "billboard_delete": ["provider", "agent", "admin", "superuser"],
    "billboard_assign_customer": ["provider", "agent", "admin", "superuser"],
    "billboard_approve": ["admin", "superuser"],
    "billboard_reject": ["admin", "superuser"],
    "customer_create": ["provider", "agent", "admin", "superuser"],
    "customer_update": ["provider", "agent", "admin", "superuser"],
    "customer_delete": ["provider", "agent", "admin", "superuser"],
    "format_create": ["provider", "admin", "superuser"],
    "format_delete": ["provider", "admin", "superuser"],
    "favorite_toggle": None,
    "company_create": ["admin", "superuser"],
    "owner_verify": ["admin", "superuser"],
    "role_change": ["superuser"],
    "user_delete": ["superuser"],
}
# Body member naming each action's target and the table it must exist in.
ACTION_TARGETS = {
    "billboard_update": ("id", "billboards"), "billboard_submit": ("id", "billboards"),
    "billboard_delete": ("id", "billboards"), "billboard_assign_customer": ("id", "billboards"),
    "billboard_approve": ("id", "billboards"), "billboard_reject": ("id", "billboards"),
    "customer_update": ("id", "advertisers"), "customer_delete": ("id", "advertisers"),
    "format_delete": ("id", "billboard_formats"), "favorite_toggle": ("billboardId", "billboards"),
    "owner_verify": ("userId", "users"), "role_change": ("userId", "users"), "user_delete": ("userId", "users"),
}
# Actions whose target must belong to the actor's company unless the actor is staff.
TENANT_ACTIONS = ["billboard_update", "billboard_submit", "billboard_delete", "billboard_assign_customer",
                  "customer_update", "customer_delete"]
# Actions that make something for the actor's company, so the actor needs one, staff included.
COMPANY_ACTIONS = ["billboard_create", "customer_create"]


def with_target(reqs: DataFrame, text: Callable[[str], Column] = lambda key: B.text(F.col("v"), key)) -> DataFrame:
    """Add ``target_table`` and ``target_id``: the row that a request acts on, NULL for those that make one.

    ``text`` reads a text member of the body.
    """
    key, table = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, (name, of) in ACTION_TARGETS.items():
        key = F.when(F.col("action") == action, text(name)).otherwise(key)
        table = F.when(F.col("action") == action, F.lit(of)).otherwise(table)
    return reqs.withColumn("target_id", key).withColumn("target_table", table)


def mfa_restricted(role: Column, mfa: Column) -> Column:
    """Whether the role has to use a second factor and the account has none."""
    return F.coalesce(role.isin(MANAGER_ROLES) & (mfa == 0), F.lit(False))


def authorization_reason() -> Column:
    """Why a request is denied, else NULL, from its actor's and its target's columns."""
    role_ok = F.lit(False)
    for action, roles in ACTION_ROLES.items():
        allowed = F.col("actor_known").isNotNull() if roles is None else F.coalesce(F.col("actor_role").isin(roles), F.lit(False))
        role_ok = F.when(F.col("action") == action, allowed).otherwise(role_ok)
    register = F.col("action") == "register"
    staff = F.coalesce(F.col("actor_role").isin(STAFF_ROLES), F.lit(False))
    tenant_ok = staff | F.coalesce((F.col("actor_company") == F.col("target_company")), F.lit(False))
    return first_reason(
        (~register & F.col("actor_known").isNull(), "unknown_actor"),
        (~register & mfa_restricted(F.col("actor_role"), F.col("actor_mfa")), "mfa_required"),
        (~register & ~role_ok, "role"),
        (F.col("target_table").isNotNull() & F.col("target_found").isNull(), "not_found"),
        (F.col("action").isin(TENANT_ACTIONS) & ~tenant_ok, "tenant"),
        (F.col("action").isin(COMPANY_ACTIONS) & ~F.coalesce(F.col("actor_company") != "", F.lit(False)), "tenant"))


def request_authorization(api_requests: DataFrame, users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every write request once, allowed or denied with the first reason.

    Checks in order: a known actor (except for sign-ups), MFA restriction (a role that must
    use MFA without it enabled), the action's role set, the target's existence and the
    tenant match.  Roles and targets are those stored at the start of the batch; the role
    table is a literal map, so no join is needed for it.
    """
    reqs = api_requests.dropDuplicates(["request_id"]).withColumn("v", B.parse(F.col("body")))
    actors = users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                          F.col("company_id").alias("actor_company"), F.col("mfa_enabled").alias("actor_mfa"),
                          F.lit(True).alias("actor_known"))
    r = with_target(reqs.join(actors, "actor_id", "left"))
    owners = []
    for table, company_col in (("billboards", "company_id"), ("advertisers", "company_id"),
                               ("billboard_formats", None), ("users", None)):
        df = tables[table]
        owners.append(df.select(F.lit(table).alias("target_table"), F.col("id").alias("target_id"),
                                (F.col(company_col) if company_col else F.lit(None).cast("string")).alias("target_company"),
                                F.lit(True).alias("target_found")))
    targets = owners[0]
    for o in owners[1:]:
        targets = targets.unionByName(o)
    r = r.join(targets, ["target_table", "target_id"], "left")
    reason = authorization_reason()
    return r.select("request_id", "received_at", "actor_id", "action", "target_id", reason.isNull().alias("allowed"),
                    reason.alias("reason"))


# Reference SQL (DuckDB) pieces for the change feeds: the request log once per request id
# with its body as JSON, and readers of string and truthy members.
def sql_requests(names: list[str]) -> str:
    actions_list = ", ".join(f"'{n}'" for n in names)
    return (f"r AS (SELECT DISTINCT ON (request_id) request_id, received_at, actor_id, action, "
            f"CASE WHEN json_valid(body) THEN body::JSON END AS j FROM api_requests WHERE action IN ({actions_list}))")


def sql_text(key: str, j: str = "j") -> str:
    return f"(CASE WHEN json_type({j}, '$.{key}') = 'VARCHAR' THEN {j} ->> '$.{key}' END)"


SQL_WHITESPACE = "[" + WHITESPACE_CHARS.replace("\\x0B", "\\v") + "]"
_SQL_NUMERIC = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^{SQL_WHITESPACE}+|{SQL_WHITESPACE}+$', '', 'g')"


def sql_spelled(key: str, j: str = "j") -> str:
    return f"(CASE WHEN json_type({j}, '$.{key}') = 'VARCHAR' THEN {j} ->> '$.{key}' ELSE ({j} -> '$.{key}')::VARCHAR END)"


def sql_number(key: str, j: str = "j") -> str:
    t, s = f"json_type({j}, '$.{key}')", f"({j} ->> '$.{key}')"
    tr = sql_trimmed(s)
    return (f"(CASE WHEN {t} IS NULL THEN 'NaN'::DOUBLE WHEN {t} = 'NULL' THEN 0.0 "
            f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1.0 ELSE 0.0 END "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({j} -> '$.{key}')::DOUBLE "
            f"WHEN {t} = 'VARCHAR' THEN CASE WHEN {tr} = '' THEN 0.0 "
            f"WHEN regexp_full_match({tr}, '{_SQL_NUMERIC}') THEN TRY_CAST({tr} AS DOUBLE) ELSE 'NaN'::DOUBLE END "
            f"ELSE 'NaN'::DOUBLE END)")


def sql_blank(key: str, j: str = "j") -> str:
    t = f"json_type({j}, '$.{key}')"
    return f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND ({j} ->> '$.{key}') = ''))"


def sql_falsy(key: str, j: str = "j") -> str:
    t, s = f"json_type({j}, '$.{key}')", f"({j} ->> '$.{key}')"
    return (f"({sql_blank(key, j)} OR ({t} = 'BOOLEAN' AND {s} = 'false') "
            f"OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND ({j} -> '$.{key}')::DOUBLE = 0))")


def sql_truthy(key: str, j: str = "j") -> str:
    t = f"json_type({j}, '$.{key}')"
    return (f"(CASE WHEN {t} = 'BOOLEAN' THEN ({j} ->> '$.{key}') = 'true' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({j} ->> '$.{key}')::DOUBLE <> 0 "
            f"WHEN {t} = 'VARCHAR' THEN ({j} ->> '$.{key}') <> '' "
            f"WHEN {t} IN ('ARRAY', 'OBJECT') THEN true ELSE false END)")


AUDIT_DETAIL_MAX = 300


def append_audit(audit_log: DataFrame, events: DataFrame) -> DataFrame:
    """The audit log with ``events`` appended and numbered after its highest id.

    An empty user becomes NULL and the detail defaults to '' and is cut to 300.  New ids
    follow the events' time, then action, user and detail; they come from a
    range-partitioned numbering, so no single task sees every new event.
    """
    from hoardline.functions.ordering import global_position

    start = audit_log.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    clean = events.select(
        F.when(F.col("user_id") != "", F.col("user_id")).alias("user_id"), "action",
        F.substring(F.coalesce(F.col("detail"), F.lit("")), 1, AUDIT_DETAIL_MAX).alias("detail"), "created_at")
    order = [F.col("created_at").asc(), F.col("action").asc(), F.col("user_id").asc_nulls_first(),
             F.col("detail").asc()]
    numbered = global_position(clean, order, "_n").select(
        (start + F.col("_n")).cast("bigint").alias("id"), "user_id", "action", "detail", "created_at")
    return audit_log.unionByName(numbered)
