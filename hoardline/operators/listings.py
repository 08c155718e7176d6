"""Listing submissions: validation, normalization, data sources, intake and edits.

Create and edit bodies arrive as loose JSON.  ``listing_problem`` names the first rule a
body breaks; ``normalized_listing`` turns an accepted body into stored columns with the
form defaults; ``clean_data_sources`` turns the map and manual data-source objects into
the stored nested form.  All of it is column expressions over a parsed VARIANT, so a
batch of millions of submissions is one narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoardline.functions import body as B
from hoardline.functions.roles import (
    AVAILABILITY,
    CATEGORIES,
    FACINGS,
    LISTING_TYPES,
    is_creator,
    is_manager,
    is_staff,
    same_company,
)
from hoardline.functions.text import cut, form_trim
from hoardline.operators.requests import (
    actions,
    audit_events,
    derived_id,
    first_reason,
    sql_blank,
    sql_falsy,
    sql_number,
    sql_spelled,
    sql_text,
    sql_trimmed,
)

TITLE_MIN, TITLE_MAX, AREA_MIN, SIZE_MIN = 3, 120, 2, 2
PRICE_MAX = 100_000_000
IMAGE_MAX_CHARS = 1_600_000
IMAGE_PATTERN = r"^data:image/(jpeg|png|webp);base64,[A-Za-z0-9+/=]+\z"
# Form defaults of the audience fields.
DEFAULT_SHARE = 50
DEFAULT_AGE = "25-44"
DEFAULT_INCOME = "Mid"
ROAD_CATEGORIES = CATEGORIES


LISTING_KEYS = ["title", "area", "lat", "lng", "size", "type", "category", "price", "traffic", "availability",
                "bookingStart", "bookingEnd", "facing", "imageData", "description", "illuminated", "audience_male",
                "audience_female", "audience_age", "audience_income", "formatId", "buildingName", "resolution",
                "adDuration"]
_P = "_l"


def _m(key: str) -> B.Member:
    return B.projected(key, _P)


def with_listing_fields(df: DataFrame, v: str = "v") -> DataFrame:
    """Project the readings of every listing member of body column ``v``, and the
    data-source objects, so that the rules refer to columns instead of re-reading the body."""
    ds = B.member(F.col(v), "dataSources")
    g = F.try_variant_get(ds, "$.google", "variant")
    m = F.try_variant_get(ds, "$.manual", "variant")
    nested = df.select("*", ds.alias(f"{_P}_ds"), g.alias(f"{_P}_ds_g"), m.alias(f"{_P}_ds_m"),
                       F.try_variant_get(m, "$.audience", "variant").alias(f"{_P}_ds_aud"))
    return B.with_members(nested, v, LISTING_KEYS, _P)


def drop_listing_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(f"{_P}_")])


def _trimmed_len(key: str) -> Column:
    return F.char_length(form_trim(_m(key).spelled()))


def _number_outside(key: str, lo: float | None, hi: float | None) -> Column:
    x = _m(key).number()
    bad = ~B.is_finite(x)
    if lo is not None:
        bad = bad | (x < lo)
    if hi is not None:
        bad = bad | (x > hi)
    return bad


def _given(key: str) -> Column:
    """Present, not null and not ''."""
    return ~_m(key).blank()


def _in(key: str, values: list[str]) -> Column:
    return F.coalesce(_m(key).text().isin(values), F.lit(False))


def image_problem() -> Column:
    """True when an image is given and is not an acceptable photo data URL."""
    img = _m("imageData").text()
    ok = img.isNotNull() & (F.char_length(img) <= IMAGE_MAX_CHARS) & F.coalesce(img.rlike(IMAGE_PATTERN), F.lit(False))
    return _given("imageData") & ~ok


def listing_problem(v: Column) -> Column:
    """The first rule a listing body breaks, or NULL; needs ``with_listing_fields`` first."""
    booked = F.coalesce(_m("availability").text() == "booked", F.lit(False))
    start, end = _m("bookingStart").number(), _m("bookingEnd").number()
    return first_reason(
        (~B.is_object(v), "body"),
        (_m("title").falsy() | (_trimmed_len("title") < TITLE_MIN)
         | (F.char_length(_m("title").spelled()) > TITLE_MAX), "title"),
        (_m("area").falsy() | (_trimmed_len("area") < AREA_MIN), "area"),
        (_number_outside("lat", -90, 90), "lat"),
        (_number_outside("lng", -180, 180), "lng"),
        (_m("size").falsy() | (_trimmed_len("size") < SIZE_MIN), "size"),
        (~_in("type", LISTING_TYPES), "type"),
        (~_in("category", CATEGORIES), "category"),
        (_number_outside("price", 0, PRICE_MAX), "price"),
        (_number_outside("traffic", 0, None), "traffic"),
        (_given("availability") & ~_in("availability", AVAILABILITY), "availability"),
        (booked & (~B.is_finite(start) | ~B.is_finite(end) | (end <= start)), "booking"),
        (_given("facing") & ~_in("facing", FACINGS), "facing"),
        (image_problem(), "image"))


def validate_listings(api_requests: DataFrame) -> DataFrame:
    """Each create and edit request once, valid or with the first rule it breaks."""
    reqs = (api_requests.where(F.col("action").isin("billboard_create", "billboard_update"))
            .dropDuplicates(["request_id"]).withColumn("v", B.parse(F.col("body"))))
    checked = with_listing_fields(reqs).withColumn("reason", listing_problem(F.col("v")))
    return checked.select("request_id", "action", F.col("reason").isNull().alias("valid"), "reason")


def _hours(arr: Column) -> Column:
    """Peak hours kept in 0-23, order and repeats kept, fractions allowed."""
    return F.filter(arr, lambda h: h.isNotNull() & (h >= 0) & (h <= 23))


def _share(x: Column, fallback: Column) -> Column:
    """A share clamped to 0-100 on its own, the fallback when it is not a finite number."""
    return F.when(B.is_finite(x), B.round_half_up(F.greatest(F.lit(0.0), F.least(F.lit(100.0), x))).cast("int")).otherwise(fallback)


def _filled(text: Column) -> Column:
    """The text, NULL when empty."""
    return F.when(text != "", text)


def hours_json(hours: Column) -> Column:
    """Hours as a JSON array in which whole hours have no decimal point."""
    spelled = F.transform(hours, lambda h: F.when(h == F.floor(h), h.cast("int").cast("string")).otherwise(h.cast("string")))
    return F.concat(F.lit("["), F.array_join(spelled, ","), F.lit("]"))


def data_sources_json(ds: Column) -> Column:
    """Cleaned data sources as stored JSON text, NULL members kept."""
    return F.to_json(ds.withField("manual.peakHours", F.parse_json(hours_json(ds["manual"]["peakHours"]))),
                     {"ignoreNullFields": "false"})


def _opt_text(key: str, n: int) -> Column:
    t = cut(form_trim(_m(key).spelled()), n)
    return F.when(~_m(key).falsy() & (t != ""), t)


DATA_SOURCES_TYPE = (
    "struct<google:struct<enabled:boolean,roadName:string,roadCategory:string,"
    "nearbyBusinesses:map<string,string>,totalPOIs:bigint>,"
    "manual:struct<enabled:boolean,traffic:bigint,peakHours:array<double>,"
    "audience:struct<male:int,female:int,age:string,income:string>,source:string,date:string,notes:string>>"
)


def clean_data_sources(v: Column) -> Column:
    """``clean_data_sources_of`` over a body read directly."""
    ds = B.member(v, "dataSources")
    m = F.try_variant_get(ds, "$.manual", "variant")
    return clean_data_sources_of(ds, F.try_variant_get(ds, "$.google", "variant"), m,
                                 F.try_variant_get(m, "$.audience", "variant"))


def projected_data_sources() -> Column:
    """``clean_data_sources_of`` over the objects projected by ``with_listing_fields``."""
    return clean_data_sources_of(F.col(f"{_P}_ds"), F.col(f"{_P}_ds_g"), F.col(f"{_P}_ds_m"), F.col(f"{_P}_ds_aud"))


def clean_data_sources_of(ds: Column, g: Column, m: Column, aud: Column) -> Column:
    """The stored nested form of a body's ``dataSources``, NULL members where not enabled or absent.

    Empty text is stored as NULL.

    Map member: road name (200), road category in the enum or NULL, nearby businesses as
    given (default empty), points of interest (default 0).  Manual member: traffic rounded
    (NULL when negative or not a finite number), peak hours in 0-23, audience shares
    clamped (NULL fallback), age, income and date (20), source (200) and notes (500).
    """
    pois = B.number(g, "totalPOIs")
    google = F.when(B.truthy(g, "enabled") & B.is_object(g), F.struct(
        F.lit(True).alias("enabled"),
        _filled(cut(B.text(g, "roadName"), 200)).alias("roadName"),
        F.when(B.text(g, "roadCategory").isin(ROAD_CATEGORIES), B.text(g, "roadCategory")).alias("roadCategory"),
        F.coalesce(F.try_variant_get(g, "$.nearbyBusinesses", "map<string,string>"),
                   F.create_map().cast("map<string,string>")).alias("nearbyBusinesses"),
        F.when(B.is_finite(pois), B.round_half_up(pois)).otherwise(F.lit(0)).cast("bigint").alias("totalPOIs")))
    traffic = B.number(m, "traffic")
    peaks = F.coalesce(F.try_variant_get(m, "$.peakHours", "array<double>"), F.array().cast("array<double>"))
    manual = F.when(B.truthy(m, "enabled") & B.is_object(m), F.struct(
        F.lit(True).alias("enabled"),
        F.when(B.is_finite(traffic) & (traffic >= 0), B.round_half_up(traffic)).alias("traffic"),
        _hours(peaks).alias("peakHours"),
        F.when(B.is_object(aud), F.struct(
            _share(B.number(aud, "male"), F.lit(None).cast("int")).alias("male"),
            _share(B.number(aud, "female"), F.lit(None).cast("int")).alias("female"),
            _filled(cut(B.text(aud, "age"), 20)).alias("age"),
            _filled(cut(B.text(aud, "income"), 20)).alias("income"))).alias("audience"),
        _filled(cut(form_trim(B.text(m, "source")), 200)).alias("source"),
        _filled(cut(B.text(m, "date"), 20)).alias("date"),
        _filled(cut(B.text(m, "notes"), 500)).alias("notes")))
    return F.struct(google.alias("google"), manual.alias("manual")).cast(DATA_SOURCES_TYPE)


def data_sources_cleaning(api_requests: DataFrame) -> DataFrame:
    """The cleaned data sources of every listing create and edit request, with their JSON text."""
    reqs = (api_requests.where(F.col("action").isin("billboard_create", "billboard_update"))
            .dropDuplicates(["request_id"]).withColumn("v", B.parse(F.col("body"))))
    ds = clean_data_sources(F.col("v"))
    return reqs.select("request_id", "action", ds.alias("data_sources")).withColumn(
        "data_sources_json", data_sources_json(F.col("data_sources")))


def normalized_listing(v: Column) -> dict[str, Column]:
    """Stored columns of an accepted listing body, with the form's defaults; needs
    ``with_listing_fields`` first.

    Text is trimmed; price and traffic are rounded half up; peak hours keep values in 0-23
    with their order and repeats; each audience share is clamped on its own; digital
    fields are kept only for digital displays and booking dates only for booked boards.
    """
    kind = _m("type").text()
    digital = kind == "digital_display"
    availability = F.coalesce(F.when(_given("availability"), _m("availability").text()), F.lit("available"))
    booked = availability == "booked"
    peaks_raw = F.try_variant_get(v, "$.peak_hours", "array<double>")
    return {
        "title": form_trim(_m("title").spelled()),
        "area": form_trim(_m("area").spelled()),
        "description": F.coalesce(form_trim(_m("description").text()), F.lit("")),
        "lat": _m("lat").number(), "lng": _m("lng").number(),
        "size": form_trim(_m("size").spelled()),
        "type": kind, "category": _m("category").text(),
        "illuminated": _m("illuminated").truthy().cast("int"),
        "price": B.round_half_up(_m("price").number()),
        "traffic": B.round_half_up(_m("traffic").number()),
        "peak_hours": hours_json(_hours(F.coalesce(peaks_raw, F.array().cast("array<double>")))),
        "audience_male": _share(_m("audience_male").number(), F.lit(DEFAULT_SHARE)),
        "audience_female": _share(_m("audience_female").number(), F.lit(DEFAULT_SHARE)),
        "audience_age": F.coalesce(_opt_text("audience_age", 20), F.lit(DEFAULT_AGE)),
        "audience_income": F.coalesce(_opt_text("audience_income", 20), F.lit(DEFAULT_INCOME)),
        "availability": availability,
        "format_id": F.when(~_m("formatId").falsy(), _m("formatId").spelled()),
        "building_name": F.when(digital, _opt_text("buildingName", 200)),
        "resolution": F.when(digital, _opt_text("resolution", 50)),
        "ad_duration": F.when(digital, _opt_text("adDuration", 100)),
        "booking_start": F.when(booked, B.round_half_up(_m("bookingStart").number())),
        "booking_end": F.when(booked, B.round_half_up(_m("bookingEnd").number())),
        "facing": F.when(_given("facing"), _m("facing").text()),
        "data_sources": data_sources_json(projected_data_sources()),
    }


def _image() -> Column:
    return F.when(_given("imageData"), _m("imageData").text())


def _settled(checked: DataFrame, v: Column) -> DataFrame:
    """Checked requests with their normalized columns; each output of the job keeps only
    the columns it needs, so Catalyst prunes the rest of the normalization away."""
    normalized = [c.alias(f"_n_{k}") for k, c in normalized_listing(v).items()]
    done = checked.select("*", *normalized, _image().alias("_image"))
    return drop_listing_fields(done).drop("v")


def listing_intake(api_requests: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """New draft listings from create requests, with rejects and audit events.

    Only providers, admins and superusers with a company may create; the listing belongs to the actor and
    the actor's company, starts as a draft and carries the normalized body.
    """
    reqs = with_listing_fields(actions(api_requests, users, ["billboard_create"]))
    v = F.col("v")
    problem = listing_problem(v)
    may_create = is_creator(F.col("actor_role")) & F.coalesce(F.col("actor_company") != "", F.lit(False))
    reason = first_reason((~may_create, "forbidden"), (problem.isNotNull(), "invalid"))
    r = drop_listing_fields(reqs.withColumn("reason", reason).withColumn("problem", problem)).checkpoint()
    ok = _settled(with_listing_fields(r.where(F.col("reason").isNull())), v)
    cols = {k: F.col(f"_n_{k}") for k in normalized_listing(v)}
    new = ok.select(
        derived_id("BB-", F.col("request_id")).alias("id"), F.col("actor_id").alias("owner_id"),
        F.col("actor_company").alias("company_id"), F.lit(None).cast("string").alias("customer_id"),
        *[c.alias(k) for k, c in cols.items()],
        F.lit("draft").alias("approval_state"), F.lit(None).cast("string").alias("rejection_note"),
        F.lit(None).cast("string").alias("reviewed_by"), F.lit(None).cast("bigint").alias("reviewed_at"),
        F.lit(0).alias("owner_verified"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"), F.col("_image").alias("image_data"),
        F.lit(None).cast("string").alias("ai_insights"), F.lit(None).cast("bigint").alias("ai_insights_updated_at"),
        F.col("request_id"))
    rejects = r.where(F.col("reason").isNotNull()).select("request_id", "actor_id", "reason", "problem")
    return {"result": new, "rejects": rejects,
            "audit": audit_events(ok.withColumn("_id", derived_id("BB-", F.col("request_id"))),
                                  F.lit("billboard_create"), F.col("_id"))}


EDITABLE = ["title", "area", "description", "lat", "lng", "size", "type", "category", "illuminated", "price",
            "traffic", "peak_hours", "audience_male", "audience_female", "audience_age", "audience_income",
            "availability", "format_id", "building_name", "resolution", "ad_duration", "booking_start",
            "booking_end", "facing", "data_sources"]


def listing_updates(api_requests: DataFrame, users: DataFrame, listings: DataFrame) -> dict[str, DataFrame]:
    """Listing edits applied: every editable field replaced by the last accepted edit.

    ``result`` holds the edited listings whole, with the last edit's request id and the
    number of edits.  Omitted fields fall back to the form defaults; the image is that of
    the last accepted edit that sent one, null or '' clearing it, and stays when none did.
    An approved listing edited by anyone but staff goes back to pending.  Owner, company and advertiser never
    change.  An edit is accepted from a manager of the board's company, or staff, with a
    valid body.  Only the last accepted edit per board matters, so edits are reduced with
    ``max_by`` before they meet the boards.
    """
    reqs = actions(api_requests, users, ["billboard_update"])
    v = F.col("v")
    boards = listings.select(F.col("id").alias("_board"), F.col("company_id").alias("_board_company"),
                             F.lit(True).alias("_found"))
    r = with_listing_fields(reqs.withColumn("_board", B.text(v, "id")).join(boards, "_board", "left"))
    problem = listing_problem(v)
    reason = first_reason((~is_manager(F.col("actor_role")), "forbidden"), (F.col("_found").isNull(), "not_found"),
                          (~(is_staff(F.col("actor_role")) | same_company(F.col("actor_company"), F.col("_board_company"))),
                           "forbidden"),
                          (problem.isNotNull(), "invalid"))
    r = drop_listing_fields(r.withColumn("reason", reason).withColumn("_sent", _m("imageData").present())).checkpoint()
    ok = r.where(F.col("reason").isNull())
    counts = ok.groupBy("_board").agg(
        F.max("request_id").alias("request_id"), F.count(F.lit(1)).alias("edits"),
        F.max(F.when(F.col("_sent"), F.col("request_id"))).alias("_photo_request"),
        F.max(~is_staff(F.col("actor_role"))).alias("_requeued"))
    photos = ok.join(counts.select(F.col("_photo_request").alias("request_id")), "request_id", "left_semi").select(
        "_board", _filled(B.text(v, "imageData")).alias("_photo"))
    winners = _settled(with_listing_fields(ok.join(counts.select("request_id"), "request_id", "left_semi")), v)
    cols = {k: F.col(f"_n_{k}") for k in normalized_listing(v)}
    e = winners.select("_board", F.struct("request_id", "received_at", *[c.alias(k) for k, c in cols.items()]).alias("e"))
    last = (e.join(counts.select("_board", "edits", "_photo_request", "_requeued"), "_board")
            .join(photos, "_board", "left"))
    j = listings.join(last.withColumnRenamed("_board", "id"), "id", "left")
    changed = F.col("e").isNotNull()
    out_cols = []
    for c in listings.columns:
        if c in EDITABLE:
            out_cols.append(F.when(changed, F.col(f"e.{c}")).otherwise(F.col(c)).cast(listings.schema[c].dataType).alias(c))
        elif c == "image_data":
            out_cols.append(F.when(F.col("_photo_request").isNotNull(), F.col("_photo")).otherwise(F.col(c)).alias(c))
        elif c == "approval_state":
            out_cols.append(F.when(F.coalesce("_requeued", F.lit(False)) & (F.col(c) == "approved"), F.lit("pending"))
                            .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out_cols.append(F.when(changed, F.col("e.received_at")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    updated = j.select(*out_cols)
    result = j.where(changed).select(*out_cols, F.col("e.request_id").alias("request_id"), "edits")
    rejects = r.where(F.col("reason").isNotNull()).select("request_id", "actor_id", F.col("_board").alias("billboard_id"),
                                                           "reason")
    return {"result": result, "billboards": updated, "rejects": rejects,
            "audit": audit_events(ok, F.lit("billboard_update"), F.col("_board"))}


def _validate_sql() -> str:
    """Reference SQL (DuckDB) for ``validate_listings``, one CASE over JSON readers."""
    blank, falsy, num, spelled, text, trimmed = sql_blank, sql_falsy, sql_number, sql_spelled, sql_text, sql_trimmed

    def outside(k, lo, hi):
        x = num(k)
        cond = f"NOT isfinite({x})"
        if lo is not None:
            cond += f" OR {x} < {lo}"
        if hi is not None:
            cond += f" OR {x} > {hi}"
        return f"({cond})"

    def inset(k, values):
        vals = ", ".join(f"'{v}'" for v in values)
        return f"coalesce({text(k)} IN ({vals}), false)"

    booked = f"coalesce({text('availability')} = 'booked', false)"
    bs, be = num("bookingStart"), num("bookingEnd")
    img = text("imageData")
    rules = [
        (f"NOT coalesce(json_type(j) = 'OBJECT', false)", "body"),
        (f"{falsy('title')} OR length({trimmed(spelled('title'))}) < {TITLE_MIN} OR length({spelled('title')}) > {TITLE_MAX}", "title"),
        (f"{falsy('area')} OR length({trimmed(spelled('area'))}) < {AREA_MIN}", "area"),
        (outside("lat", -90, 90), "lat"),
        (outside("lng", -180, 180), "lng"),
        (f"{falsy('size')} OR length({trimmed(spelled('size'))}) < {SIZE_MIN}", "size"),
        (f"NOT {inset('type', LISTING_TYPES)}", "type"),
        (f"NOT {inset('category', CATEGORIES)}", "category"),
        (outside("price", 0, PRICE_MAX), "price"),
        (outside("traffic", 0, None), "traffic"),
        (f"NOT {blank('availability')} AND NOT {inset('availability', AVAILABILITY)}", "availability"),
        (f"{booked} AND (NOT isfinite({bs}) OR NOT isfinite({be}) OR {be} <= {bs})", "booking"),
        (f"NOT {blank('facing')} AND NOT {inset('facing', FACINGS)}", "facing"),
        (f"NOT {blank('imageData')} AND NOT coalesce(length({img}) <= {IMAGE_MAX_CHARS} AND "
         f"regexp_full_match({img}, 'data:image/(jpeg|png|webp);base64,[A-Za-z0-9+/=]+'), false)", "image"),
    ]
    chain = " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in rules)
    return f"""
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, action, CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM api_requests WHERE action IN ('billboard_create', 'billboard_update')
), c AS (SELECT request_id, action, CASE WHEN j IS NULL THEN 'body' {chain} END AS reason FROM r)
SELECT request_id, action, reason IS NULL AS valid, reason FROM c
"""


VALIDATE_LISTINGS_SQL = _validate_sql()
