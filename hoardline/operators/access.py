"""Who may see what: listing visibility, favorite access and photo export.

A viewer is resolved to its company and role by a scalar subquery, so a one-viewer
report is a filter over the listings, never a join that fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoardline.functions.roles import STAFF_ROLES, is_staff, same_company

IMAGE_MIMES = ["image/jpeg", "image/png", "image/webp"]
# A standard base64 text: groups of four, optional '=' padding at the end only.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_DATA_URL = r"^data:(image/(?:jpeg|png|webp));base64,(.*)\z"


def _viewer(users: DataFrame, viewer_id: str | Column | None) -> tuple[Column, Column]:
    target = viewer_id if isinstance(viewer_id, Column) else F.lit(viewer_id)
    me = users.where(F.col("id") == target)
    company = me.select(F.max("company_id")).scalar()
    staff = me.select(F.max(is_staff(F.col("role")).cast("int"))).scalar()
    return company, F.coalesce(staff == 1, F.lit(False))


def visibility_reason(listings_company: Column, approval_state: Column, viewer_company: Column,
                      viewer_staff: Column) -> Column:
    """'staff', 'company' or 'approved', the first that applies, else NULL (not visible)."""
    return (F.when(viewer_staff, F.lit("staff"))
            .when(same_company(viewer_company, listings_company), F.lit("company"))
            .when(approval_state == "approved", F.lit("approved")))


def visible_listings(listings: DataFrame, users: DataFrame, viewer_id: str | Column | None) -> DataFrame:
    """Listings whose photos and traffic the viewer may see, and why.

    Approved boards are public; a viewer also sees its own company's boards, and staff see
    every board.  A NULL company never matches, and an unknown viewer sees approved ones.
    """
    company, staff = _viewer(users, viewer_id)
    reason = visibility_reason(F.col("company_id"), F.col("approval_state"), company, staff)
    return (listings.select("id", "company_id", "approval_state", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def favorite_access(favorites: DataFrame, users: DataFrame, listings: DataFrame) -> DataFrame:
    """For each saved pair, whether its user may still open the full listing.

    'not_found' when the board is gone; 'allowed' for staff or the board's own company;
    otherwise 'forbidden', even when the board is approved.
    """
    pairs = favorites.select("user_id", "billboard_id").dropDuplicates()
    boards = listings.select(F.col("id").alias("billboard_id"), F.col("company_id").alias("_board_company"),
                             F.lit(True).alias("_found"))
    people = users.select(F.col("id").alias("user_id"), F.col("company_id").alias("_user_company"),
                          F.col("role").alias("_role"))
    j = pairs.join(boards, "billboard_id", "left").join(people, "user_id", "left")
    outcome = (F.when(F.col("_found").isNull(), F.lit("not_found"))
               .when(F.col("_role").isin(STAFF_ROLES) | same_company(F.col("_user_company"), F.col("_board_company")),
                     F.lit("allowed"))
               .otherwise(F.lit("forbidden")))
    return j.select("user_id", "billboard_id", outcome.alias("outcome"))


def decode_data_url(image: Column) -> tuple[Column, Column, Column]:
    """(status, mime, bytes) of a stored listing photo.

    'missing' for NULL or ''; 'ok' for a JPEG, PNG or WebP data URL whose payload is valid
    standard base64; 'unreadable' otherwise.  The bytes are not inspected.
    """
    mime = F.regexp_extract(image, _DATA_URL, 1)
    payload = F.regexp_extract(image, _DATA_URL, 2)
    matched = image.rlike(_DATA_URL)
    valid = matched & (payload != "") & payload.rlike(BASE64_PATTERN)
    status = (F.when(image.isNull() | (image == ""), F.lit("missing"))
              .when(valid, F.lit("ok")).otherwise(F.lit("unreadable")))
    ok = status == "ok"
    return status, F.when(ok, mime), F.when(ok, F.try_to_binary(payload, F.lit("base64")))


def photo_export(listings: DataFrame, users: DataFrame, viewer_id: str | Column | None) -> DataFrame:
    """Photos of the listings a viewer may see, decoded to bytes, missing told from unreadable."""
    company, staff = _viewer(users, viewer_id)
    visible = listings.where(visibility_reason(F.col("company_id"), F.col("approval_state"), company, staff).isNotNull())
    status, mime, data = decode_data_url(F.col("image_data"))
    return visible.select("id", status.alias("status"), mime.alias("mime"), data.alias("bytes"))


def default_viewer(users: DataFrame) -> Column:
    """A representative tenant viewer: the oldest provider account that has a company."""
    return (users.where((F.col("role") == "provider") & F.col("company_id").isNotNull())
            .select(F.min_by("id", F.struct("created_at", "id"))).scalar())


_DEFAULT_VIEWER_SQL = """(SELECT id FROM users WHERE role = 'provider' AND company_id IS NOT NULL
                           ORDER BY created_at, id LIMIT 1)"""

VISIBLE_LISTINGS_SQL = f"""
WITH v AS (SELECT max(company_id) AS company_id, coalesce(max(role IN ('admin', 'superuser')::INT) = 1, false) AS staff
           FROM users WHERE id = {_DEFAULT_VIEWER_SQL})
SELECT b.id, b.company_id, b.approval_state,
       CASE WHEN v.staff THEN 'staff'
            WHEN v.company_id IS NOT NULL AND b.company_id = v.company_id THEN 'company'
            ELSE 'approved' END AS reason
FROM billboards b, v
WHERE v.staff OR (v.company_id IS NOT NULL AND b.company_id = v.company_id) OR b.approval_state = 'approved'
"""

FAVORITE_ACCESS_SQL = """
SELECT f.user_id, f.billboard_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM billboards b WHERE b.id = f.billboard_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM users u JOIN billboards b ON b.id = f.billboard_id
                         WHERE u.id = f.user_id AND (u.role IN ('admin', 'superuser')
                               OR (u.company_id IS NOT NULL AND u.company_id = b.company_id))) THEN 'allowed'
            ELSE 'forbidden' END AS outcome
FROM (SELECT DISTINCT user_id, billboard_id FROM favorites) f
"""

PHOTO_EXPORT_SQL = f"""
WITH v AS (SELECT max(company_id) AS company_id, coalesce(max(role IN ('admin', 'superuser')::INT) = 1, false) AS staff
           FROM users WHERE id = {_DEFAULT_VIEWER_SQL}),
b AS (
  SELECT billboards.id, image_data,
         regexp_matches(image_data, '^data:image/(jpeg|png|webp);base64,(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?$')
           AND length(image_data) > length(regexp_extract(image_data, '^data:image/(jpeg|png|webp);base64,', 0)) AS ok
  FROM billboards, v
  WHERE v.staff OR (v.company_id IS NOT NULL AND billboards.company_id = v.company_id)
        OR approval_state = 'approved'
)
SELECT id,
       CASE WHEN image_data IS NULL OR image_data = '' THEN 'missing' WHEN ok THEN 'ok' ELSE 'unreadable' END AS status,
       CASE WHEN ok THEN regexp_extract(image_data, '^data:(image/(jpeg|png|webp));base64,', 1) END AS mime,
       CASE WHEN ok THEN from_base64(regexp_replace(image_data, '^data:image/(jpeg|png|webp);base64,', '')) END AS bytes
FROM b
"""
