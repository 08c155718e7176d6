"""Catalog reads: directories, inventory pages, formats, advertisers and listing feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.defaults import ADMIN_FEED_ROWS, PUBLIC_FEED_ROWS
from hoardline.functions.ordering import global_position, ranked_top
from hoardline.functions.roles import APPROVAL_STATES
from hoardline.functions.text import empty_to_null


def company_directory(companies: DataFrame) -> DataFrame:
    """Companies with id, name and type, unchanged."""
    return companies.select("id", "name", "type")


def user_directory(users: DataFrame) -> DataFrame:
    """Accounts with role, company, flags as booleans and sign-in dates; no credentials.

    ``restricted`` is false here by definition: this listing does not evaluate sessions.
    """
    return users.select(
        "id", "email", "name", "role", "company_id", "company_name",
        F.coalesce(F.col("mfa_enabled") != 0, F.lit(False)).alias("mfa_enabled"),
        F.coalesce(F.col("verified") != 0, F.lit(False)).alias("verified"),
        F.lit(False).alias("restricted"), "last_login", "created_at")


def company_inventory(listings: DataFrame) -> DataFrame:
    """Every listing with a company, in any state."""
    return listings.where(F.col("company_id").isNotNull()).select(
        "company_id", "id", "title", "area", "type", "availability", "approval_state", "price", "updated_at")


def format_catalog(formats: DataFrame) -> DataFrame:
    """Each user's formats; empty text fields become NULL, blanks are kept."""
    return formats.select("id", "owner_id", "type", *[empty_to_null(F.col(c)).alias(c) for c in
                                                       ("size", "building_name", "resolution", "ad_duration")],
                          "created_at")


def advertiser_list(advertisers: DataFrame) -> DataFrame:
    """Each company's advertisers; a budget of 0 stays 0, empty notes become NULL."""
    return advertisers.select("id", "company_id", "name", "budget", empty_to_null(F.col("notes")).alias("notes"),
                              "created_by", "created_at")


def user_favorites(favorites: DataFrame) -> DataFrame:
    """The distinct saved listing ids of each user, sorted in binary order."""
    return favorites.groupBy("user_id").agg(F.sort_array(F.collect_set("billboard_id")).alias("billboard_ids"))


def _owners(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("owner_id"), F.col("email").alias("owner_email"),
                        F.col("name").alias("owner_name"), F.col("company_name").alias("owner_company"),
                        F.col("verified").alias("_verified"))


def public_listings(listings: DataFrame, users: DataFrame, k: int = PUBLIC_FEED_ROWS) -> DataFrame:
    """The public feed: the ``k`` latest-updated approved listings whose owner exists.

    The verified badge is the owner's live flag, not the copy stored on the listing.
    """
    approved = listings.where(F.col("approval_state") == "approved").select(
        "id", "title", "area", "type", "category", "price", "availability", "updated_at", "owner_id")
    joined = approved.join(_owners(users), "owner_id")
    top = ranked_top(joined, [F.col("updated_at").desc(), F.col("id").asc()], k)
    return top.select("rank", "id", "title", "area", "type", "category", "price", "availability", "updated_at",
                      "owner_name", "owner_company",
                      F.coalesce(F.col("_verified") != 0, F.lit(False)).alias("owner_verified"))


def review_queue(listings: DataFrame, users: DataFrame) -> DataFrame:
    """Listings pending review, oldest update first, with the owner's contact details.

    The queue has no limit, so its position comes from a range-partitioned numbering
    rather than a single-task window.
    """
    pending = listings.where(F.col("approval_state") == "pending").select(
        "id", "title", "company_id", "updated_at", "owner_id")
    joined = pending.join(_owners(users), "owner_id")
    ranked = global_position(joined, [F.col("updated_at").asc(), F.col("id").asc()], "position")
    return ranked.select("position", "id", "title", "company_id", "updated_at", "owner_email", "owner_name",
                         "owner_company")


def admin_listings(listings: DataFrame, users: DataFrame, state: str | None = None,
                   k: int = ADMIN_FEED_ROWS) -> DataFrame:
    """The staff browser: the ``k`` latest-updated listings, of one state when ``state`` is one."""
    rows = listings
    if state in APPROVAL_STATES:
        rows = rows.where(F.col("approval_state") == state)
    joined = rows.select("id", "title", "approval_state", "company_id", "updated_at", "owner_id").join(
        _owners(users), "owner_id")
    top = ranked_top(joined, [F.col("updated_at").desc(), F.col("id").asc()], k)
    return top.select("rank", "id", "title", "approval_state", "company_id", "updated_at", "owner_email",
                      "owner_name", "owner_company")


COMPANY_DIRECTORY_SQL = "SELECT id, name, type FROM companies"

USER_DIRECTORY_SQL = """
SELECT id, email, name, role, company_id, company_name, coalesce(mfa_enabled <> 0, false) AS mfa_enabled,
       coalesce(verified <> 0, false) AS verified, false AS restricted, last_login, created_at
FROM users
"""

COMPANY_INVENTORY_SQL = """
SELECT company_id, id, title, area, type, availability, approval_state, price, updated_at
FROM billboards WHERE company_id IS NOT NULL
"""

FORMAT_CATALOG_SQL = """
SELECT id, owner_id, type, nullif(size, '') AS size, nullif(building_name, '') AS building_name,
       nullif(resolution, '') AS resolution, nullif(ad_duration, '') AS ad_duration, created_at
FROM billboard_formats
"""

ADVERTISER_LIST_SQL = """
SELECT id, company_id, name, budget, nullif(notes, '') AS notes, created_by, created_at FROM advertisers
"""

USER_FAVORITES_SQL = """
SELECT user_id, list_sort(list_distinct(list(billboard_id))) AS billboard_ids FROM favorites GROUP BY user_id
"""

PUBLIC_LISTINGS_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY b.updated_at DESC, b.id ASC))::INTEGER AS rank,
         b.id, b.title, b.area, b.type, b.category, b.price, b.availability, b.updated_at,
         u.name AS owner_name, u.company_name AS owner_company, coalesce(u.verified <> 0, false) AS owner_verified
  FROM billboards b JOIN users u ON u.id = b.owner_id
  WHERE b.approval_state = 'approved'
) WHERE rank <= 1000
"""

REVIEW_QUEUE_SQL = """
SELECT (SELECT count(*) FROM billboards p JOIN users pu ON pu.id = p.owner_id
        WHERE p.approval_state = 'pending'
          AND (p.updated_at < b.updated_at OR (p.updated_at = b.updated_at AND p.id <= b.id)))::BIGINT AS position,
       b.id, b.title, b.company_id, b.updated_at, u.email AS owner_email, u.name AS owner_name,
       u.company_name AS owner_company
FROM billboards b JOIN users u ON u.id = b.owner_id
WHERE b.approval_state = 'pending'
"""

ADMIN_LISTINGS_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY b.updated_at DESC, b.id ASC))::INTEGER AS rank,
         b.id, b.title, b.approval_state, b.company_id, b.updated_at,
         u.email AS owner_email, u.name AS owner_name, u.company_name AS owner_company
  FROM billboards b JOIN users u ON u.id = b.owner_id
) WHERE rank <= 500
"""


# Optional listing fields shown as NULL when stored as '' or 0.
OPTIONAL_TEXT = ["customer_id", "rejection_note", "reviewed_by", "format_id", "building_name", "resolution",
                 "ad_duration", "facing", "ai_insights"]
OPTIONAL_NUMBERS = ["reviewed_at", "booking_start", "booking_end", "ai_insights_updated_at"]
# Stored form of the data sources, read back from their JSON text.
STORED_DATA_SOURCES = (
    "struct<google:struct<enabled:boolean,roadName:string,roadCategory:string,"
    "nearbyBusinesses:map<string,string>,totalPOIs:bigint>,"
    "manual:struct<enabled:boolean,traffic:bigint,peakHours:array<double>,"
    "audience:struct<male:int,female:int,age:string,income:string>,source:string,date:string,notes:string>>"
)


def listing_view(listings: DataFrame) -> DataFrame:
    """The canonical listing as the catalog shows it.

    The photo is replaced by ``has_image``; the audience columns are nested; peak hours and
    data sources are parsed, with missing or broken text giving no peak hours and NULL
    sources; optional fields stored as '' or 0 become NULL, and a NULL description ''.
    """
    peaks = F.from_json(F.col("peak_hours"), "array<double>")
    out = []
    for c in listings.columns:
        if c in ("image_data", "audience_male", "audience_female", "audience_age", "audience_income"):
            continue
        if c in OPTIONAL_TEXT:
            out.append(F.when(F.col(c) != "", F.col(c)).alias(c))
        elif c in OPTIONAL_NUMBERS:
            out.append(F.when(F.col(c) != 0, F.col(c)).alias(c))
        elif c == "description":
            out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        elif c == "peak_hours":
            out.append(F.coalesce(peaks, F.array().cast("array<double>")).alias(c))
        elif c == "data_sources":
            readable = F.schema_of_variant(F.try_parse_json(F.col(c))).startswith("OBJECT")
            out.append(F.when(readable, F.from_json(F.col(c), STORED_DATA_SOURCES)).alias(c))
        elif c in ("illuminated", "owner_verified"):
            out.append(F.coalesce(F.col(c) != 0, F.lit(False)).alias(c))
        else:
            out.append(F.col(c))
    audience = F.struct(F.col("audience_male").alias("male"), F.col("audience_female").alias("female"),
                        F.col("audience_age").alias("age"), F.col("audience_income").alias("income"))
    has_image = F.coalesce(F.col("image_data") != "", F.lit(False))
    return listings.select(*out, audience.alias("audience"), has_image.alias("has_image"))
