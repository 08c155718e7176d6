"""Backfills and integrity checks over the stored tables.

``legacy_upgrade`` recodes old board types, ``company_backfill`` gives company-less
accounts and listings a company by name, and ``constraint_check`` reports every row that
breaks a declared key, uniqueness, not-null, allowed-value or reference rule, which
Parquet files do not enforce.  All of it is projections, aggregates and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.defaults import REPORT_NOW
from hoardline.functions.roles import APPROVAL_STATES, AVAILABILITY, CATEGORIES, COMPANY_TYPES, LISTING_TYPES, ROLES

# Old board types and the current type each one becomes.
LEGACY_TYPES = {"digital": "digital_display", "static": "hoarding"}
# Suffix of a company named after its owner.
FALLBACK_SUFFIX = " — Co."


def legacy_upgrade(listings: DataFrame) -> dict[str, DataFrame]:
    """Old board types recoded; running it again changes nothing."""
    mapping = F.create_map(*[F.lit(x) for kv in LEGACY_TYPES.items() for x in kv])
    new_type = F.coalesce(mapping[F.col("type")], F.col("type"))
    result = listings.select("id", new_type.alias("type"), F.col("type").isin(list(LEGACY_TYPES)).alias("recoded"))
    upgraded = listings.select(*[new_type.alias(c) if c == "type" else F.col(c) for c in listings.columns])
    return {"result": result, "billboards": upgraded}


def _fallback_name(users: DataFrame) -> F.Column:
    trimmed = F.trim(F.col("name"))
    return F.concat(F.when(F.coalesce(trimmed, F.lit("")) != "", trimmed).otherwise(F.col("email")),
                    F.lit(FALLBACK_SUFFIX))


def company_backfill(users: DataFrame, listings: DataFrame, companies: DataFrame,
                     now: int = REPORT_NOW) -> dict[str, DataFrame]:
    """Company-less providers and listing owners linked to a company by name.

    In order: providers without a company name get their name (or email) plus ' — Co.';
    company-less listings inherit their owner's company; company-less owners of
    company-less listings get that fallback name, overwriting theirs; every company-less
    account with a company name links to the company of exactly that name, created once
    per distinct name when none exists (so a name in use is never created again); and
    company-less listings inherit again.  The result lists each account and listing whose
    company changed.
    """
    u = users.withColumn("_fallback", _fallback_name(users))
    no_name = F.col("company_name").isNull() | (F.trim(F.col("company_name")) == "")
    u = u.withColumn("company_name", F.when((F.col("role") == "provider") & no_name, F.col("_fallback"))
                     .otherwise(F.col("company_name")))
    owners = u.select(F.col("id").alias("owner_id"), F.col("company_id").alias("_owner_company"))
    step2 = (listings.select("id", "owner_id", "company_id").join(owners, "owner_id", "left")
             .withColumn("company_id", F.coalesce(F.col("company_id"), F.col("_owner_company"))).drop("_owner_company"))
    orphan_owners = step2.where(F.col("company_id").isNull()).select(F.col("owner_id").alias("id")).distinct()
    u = (u.join(orphan_owners.withColumn("_orphan", F.lit(True)), "id", "left")
         .withColumn("company_name", F.when(F.col("_orphan") & F.col("company_id").isNull(), F.col("_fallback"))
                     .otherwise(F.col("company_name"))))
    wanted = u.where(F.col("company_id").isNull() & F.col("company_name").isNotNull()
                     & (F.trim(F.col("company_name")) != "")).select("company_name").distinct()
    existing = companies.select(F.col("name").alias("company_name"), F.col("id").alias("_existing_id"))
    resolved = wanted.join(existing, "company_name", "left")
    new_id = F.concat(F.lit("CO-"), F.upper(F.substring(F.sha2(F.concat(F.lit("backfill:"), F.col("company_name")), 256), 1, 10)))
    resolved = resolved.select("company_name", F.coalesce(F.col("_existing_id"), new_id).alias("_linked_id"),
                               F.col("_existing_id").isNull().alias("_created"))
    created = resolved.where(F.col("_created")).select(F.col("_linked_id").alias("id"), F.col("company_name").alias("name"),
                                                       F.lit("provider").alias("type"), F.lit(now).cast("bigint").alias("created_at"))
    u = u.join(resolved, "company_name", "left").withColumn(
        "_new_company", F.when(F.col("company_id").isNull(), F.col("_linked_id")).otherwise(F.col("company_id")))
    owners2 = u.select(F.col("id").alias("owner_id"), F.col("_new_company").alias("_owner_company"))
    step5 = (step2.join(owners2, "owner_id", "left")
             .withColumn("_new_company", F.coalesce(F.col("company_id"), F.col("_owner_company"))))
    all_companies = companies.unionByName(created)
    names = all_companies.select(F.col("id").alias("_cid"), F.col("name").alias("_cname"))
    made = created.select(F.col("id").alias("_cid"), F.lit(True).alias("_made"))
    user_changes = (u.where(F.col("company_id").isNull() & F.col("_new_company").isNotNull())
                    .select(F.lit("user").alias("entity"), "id", F.col("_new_company").alias("_cid")))
    stored = listings.select("id", F.col("company_id").alias("_stored_company"))
    board_changes = (step5.join(stored, "id").where(F.col("_stored_company").isNull() & F.col("_new_company").isNotNull())
                     .select(F.lit("billboard").alias("entity"), "id", F.col("_new_company").alias("_cid")))
    result = (user_changes.unionByName(board_changes).join(names, "_cid", "left").join(made, "_cid", "left")
              .select("entity", "id", F.col("_cid").alias("company_id"), F.col("_cname").alias("company_name"),
                      F.coalesce(F.col("_made"), F.lit(False)).alias("created")))
    new_users = u.select(*[F.col("_new_company").alias(c) if c == "company_id" else F.col(c) for c in users.columns])
    board_company = step5.select("id", F.col("_new_company").alias("_bc"))
    new_listings = listings.join(board_company, "id", "left").select(
        *[F.col("_bc").alias(c) if c == "company_id" else F.col(c) for c in listings.columns])
    return {"result": result, "users": new_users, "billboards": new_listings, "companies": all_companies}


# Declared NOT NULL columns of each table.
NOT_NULL = {
    "companies": ["id", "name", "type", "created_at"],
    "users": ["id", "email", "name", "role", "mfa_enabled", "failed_attempts", "created_at", "verified"],
    "billboards": ["id", "owner_id", "title", "area", "lat", "lng", "size", "type", "category", "illuminated", "price",
                   "traffic", "availability", "approval_state", "owner_verified", "created_at", "updated_at"],
    "billboard_formats": ["id", "owner_id", "type", "created_at"],
    "advertisers": ["id", "company_id", "name", "created_at"],
    "favorites": ["user_id", "billboard_id", "created_at"],
    "traffic_snapshots": ["id", "billboard_id", "captured_at", "created_at"],
    "pending_snapshots": ["id", "billboard_id", "captured_at", "image_data", "created_at"],
}
# Allowed values of the checked columns.
CHECKS = [
    ("users", "role", ROLES), ("billboards", "type", LISTING_TYPES), ("billboard_formats", "type", LISTING_TYPES),
    ("billboards", "category", CATEGORIES), ("billboards", "availability", AVAILABILITY),
    ("billboards", "approval_state", APPROVAL_STATES), ("companies", "type", COMPANY_TYPES),
]
# Reference columns and the table each one points at.
REFERENCES = [
    ("billboards", "owner_id", "users"), ("billboards", "reviewed_by", "users"), ("billboards", "company_id", "companies"),
    ("billboards", "customer_id", "advertisers"), ("billboards", "format_id", "billboard_formats"),
    ("users", "company_id", "companies"), ("billboard_formats", "owner_id", "users"),
    ("advertisers", "company_id", "companies"), ("advertisers", "created_by", "users"),
    ("favorites", "user_id", "users"), ("favorites", "billboard_id", "billboards"),
    ("traffic_snapshots", "billboard_id", "billboards"), ("pending_snapshots", "billboard_id", "billboards"),
]
UNIQUE = [("users", "email"), ("companies", "name")]
#: Rows of a table whose keys one task counts, about.
KEYS_A_TASK = 500_000
#: Values that break a rule are dealt to this many partitions.  Their size is then known before
#: they meet the rows, so few of them are sent to the rows, which need no sorting.
FOUND_PARTS = 4


def _row_id(table: str) -> F.Column:
    if table == "favorites":
        return F.concat_ws("|", F.col("user_id"), F.col("billboard_id"))
    return F.col("id")


def _violation(df: DataFrame, table: str, rule: str, col: str, value: F.Column) -> DataFrame:
    return df.select(F.lit(table).alias("tbl"), F.lit(rule).alias("rule"), F.lit(col).alias("col"),
                     _row_id(table).alias("row_id"), value.cast("string").alias("value"))


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """NOT NULL and allowed-value violations of one table in a single pass over it."""
    found = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("col"),
                                                F.lit(None).cast("string").alias("value")))
             for c in NOT_NULL[table]]
    found += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(allowed),
                     F.struct(F.lit("check").alias("rule"), F.lit(c).alias("col"), F.col(c).cast("string").alias("value")))
              for t, c, allowed in CHECKS if t == table]
    hits = df.select(_row_id(table).alias("row_id"),
                     F.filter(F.array(*found), lambda x: x.isNotNull()).alias("_hits")).where(F.size("_hits") > 0)
    return hits.select(F.lit(table).alias("tbl"), F.explode("_hits").alias("h"), "row_id").select(
        "tbl", F.col("h.rule").alias("rule"), F.col("h.col").alias("col"), "row_id", F.col("h.value").alias("value"))


def _repeated(df: DataFrame, *key: str) -> DataFrame:
    """Keys on more than one row and their number ``_n``, counted by more tasks for a larger table."""
    keys = df.select(*key).repartition(1 + df.count() // KEYS_A_TASK, *key)
    return keys.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken rule: (tbl, rule, col, row_id, value); nothing for clean tables.

    Not-null and allowed-value rules are checked in one pass per table.  Extra copies of a
    key are counted by aggregation and expanded, one row per copy, so a key repeated a
    million times is never gathered into a window; keys are dealt to more tasks as a table
    grows, so that no task holds counts for more of them.  The different values that refer to
    a table are compared with its keys first; only rows whose value names no row are fetched.
    """
    parts = []
    for table in NOT_NULL:
        df = tables[table]
        key = ["user_id", "billboard_id"] if table == "favorites" else ["id"]
        dup = _repeated(df, *key)
        extra = dup.select(*key, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))
        parts.append(_violation(extra, table, "pk", "|".join(key), _row_id(table)))
        parts.append(_row_rules(df, table))
    for table, col in UNIQUE:
        df = tables[table]
        shared = _repeated(df.where(F.col(col).isNotNull()), col).select(col).repartition(FOUND_PARTS)
        parts.append(_violation(df.join(shared, col, "left_semi"), table, "unique", col, F.col(col)))
    for target in sorted({t for _, _, t in REFERENCES}):
        own = [(table, col) for table, col, t in REFERENCES if t == target]
        refs = reduce(DataFrame.unionByName, [
            tables[table].where(F.col(col).isNotNull()).select(
                F.lit(i).alias("_ref"), _row_id(table).alias("row_id"), F.col(col).cast("string").alias("value"))
            for i, (table, col) in enumerate(own)])
        missing = refs.select("value").distinct().join(tables[target].select(F.col("id").alias("value")), "value", "left_anti")
        named = [F.get(F.array(*[F.lit(ref[n]) for ref in own]), F.col("_ref")) for n in range(2)]
        parts.append(refs.join(missing.repartition(FOUND_PARTS), "value", "left_semi").select(
            named[0].alias("tbl"), F.lit("fk").alias("rule"), named[1].alias("col"), "row_id", "value"))
    return reduce(lambda a, b: a.unionByName(b), parts)


LEGACY_UPGRADE_SQL = """
SELECT id, CASE WHEN type = 'digital' THEN 'digital_display' WHEN type = 'static' THEN 'hoarding' ELSE type END AS type,
       coalesce(type IN ('digital', 'static'), false) AS recoded
FROM billboards
"""


def _sql_row_id(table: str) -> str:
    return "user_id || '|' || billboard_id" if table == "favorites" else "id"


def _constraint_sql() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        key = "user_id, billboard_id" if table == "favorites" else "id"
        col_name = "user_id|billboard_id" if table == "favorites" else "id"
        parts.append(f"SELECT '{table}' AS tbl, 'pk' AS rule, '{col_name}' AS col, {_sql_row_id(table)} AS row_id, "
                     f"{_sql_row_id(table)} AS value FROM (SELECT {key}, row_number() OVER (PARTITION BY {key}) AS rn "
                     f"FROM {table}) WHERE rn > 1")
        for c in cols:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', {_sql_row_id(table)}, NULL FROM {table} WHERE {c} IS NULL")
    for table, col in UNIQUE:
        parts.append(f"SELECT '{table}', 'unique', '{col}', id, {col} FROM {table} t WHERE {col} IN "
                     f"(SELECT {col} FROM {table} GROUP BY {col} HAVING count(*) > 1)")
    for table, col, allowed in CHECKS:
        values = ", ".join(f"'{a}'" for a in allowed)
        parts.append(f"SELECT '{table}', 'check', '{col}', {_sql_row_id(table)}, {col} FROM {table} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN ({values})")
    for table, col, target in REFERENCES:
        parts.append(f"SELECT '{table}', 'fk', '{col}', {_sql_row_id(table)}, {col}::VARCHAR FROM {table} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_CHECK_SQL = _constraint_sql()

COMPANY_BACKFILL_SQL = f"""
WITH u1 AS (
  SELECT id, role, email, company_id, company_name,
         coalesce(nullif(trim(name), ''), email) || '{FALLBACK_SUFFIX}' AS fallback
  FROM users
), u2 AS (
  SELECT id, role, email, company_id, fallback,
         CASE WHEN role = 'provider' AND (company_name IS NULL OR trim(company_name) = '') THEN fallback
              ELSE company_name END AS company_name
  FROM u1
), b2 AS (
  SELECT b.id, b.owner_id, b.company_id AS stored, coalesce(b.company_id, o.company_id) AS company_id
  FROM billboards b LEFT JOIN u2 o ON o.id = b.owner_id
), u3 AS (
  SELECT id, company_id,
         CASE WHEN company_id IS NULL AND id IN (SELECT owner_id FROM b2 WHERE company_id IS NULL) THEN fallback
              ELSE company_name END AS company_name
  FROM u2
), resolved AS (
  SELECT w.company_name, coalesce(c.id, 'CO-' || upper(substring(sha256('backfill:' || w.company_name), 1, 10))) AS cid,
         c.id IS NULL AS created
  FROM (SELECT DISTINCT company_name FROM u3
        WHERE company_id IS NULL AND company_name IS NOT NULL AND trim(company_name) <> '') w
  LEFT JOIN companies c ON c.name = w.company_name
), u4 AS (
  SELECT u3.id, u3.company_id AS stored, CASE WHEN u3.company_id IS NULL THEN r.cid ELSE u3.company_id END AS company_id
  FROM u3 LEFT JOIN resolved r ON r.company_name = u3.company_name
), b5 AS (
  SELECT b2.id, b2.stored, coalesce(b2.company_id, u4.company_id) AS company_id
  FROM b2 LEFT JOIN u4 ON u4.id = b2.owner_id
), changed AS (
  SELECT 'user' AS entity, id, company_id FROM u4 WHERE stored IS NULL AND company_id IS NOT NULL
  UNION ALL
  SELECT 'billboard', id, company_id FROM b5 WHERE stored IS NULL AND company_id IS NOT NULL
), names AS (
  SELECT id, name FROM companies UNION ALL SELECT cid, company_name FROM resolved WHERE created
)
SELECT ch.entity, ch.id, ch.company_id, n.name AS company_name,
       ch.company_id IN (SELECT cid FROM resolved WHERE created) AS created
FROM changed ch LEFT JOIN names n ON n.id = ch.company_id
"""
