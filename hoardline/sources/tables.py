"""Explicit schemas of the marketplace tables and a typed Parquet scan.

Tables keep the stored form: flags are INT 0/1, times are epoch milliseconds and JSON
columns are raw text.  Nothing is inferred, so a file with a drifted type fails at the
scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, BIN = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(("id", S), ("name", S), ("type", S), ("created_at", L)),
    "users": _schema(
        ("id", S), ("email", S), ("name", S), ("role", S), ("company_name", S), ("company_id", S),
        ("mfa_enabled", I), ("failed_attempts", I), ("locked_until", L), ("created_at", L),
        ("last_login", L), ("verified", I),
    ),
    "billboards": _schema(
        ("id", S), ("owner_id", S), ("company_id", S), ("customer_id", S), ("title", S), ("area", S),
        ("description", S), ("lat", D), ("lng", D), ("size", S), ("type", S), ("category", S),
        ("illuminated", I), ("price", L), ("traffic", L), ("peak_hours", S), ("audience_male", I),
        ("audience_female", I), ("audience_age", S), ("audience_income", S), ("availability", S),
        ("approval_state", S), ("rejection_note", S), ("reviewed_by", S), ("reviewed_at", L),
        ("owner_verified", I), ("created_at", L), ("updated_at", L), ("data_sources", S),
        ("image_data", S), ("format_id", S), ("building_name", S), ("resolution", S),
        ("ad_duration", S), ("booking_start", L), ("booking_end", L), ("facing", S),
        ("ai_insights", S), ("ai_insights_updated_at", L),
    ),
    "billboard_formats": _schema(
        ("id", S), ("owner_id", S), ("type", S), ("size", S), ("building_name", S), ("resolution", S),
        ("ad_duration", S), ("created_at", L),
    ),
    "advertisers": _schema(
        ("id", S), ("company_id", S), ("name", S), ("budget", L), ("notes", S), ("created_by", S),
        ("created_at", L),
    ),
    "favorites": _schema(("user_id", S), ("billboard_id", S), ("created_at", L)),
    "traffic_snapshots": _schema(
        ("id", S), ("billboard_id", S), ("captured_at", L), ("congestion_score", I),
        ("density_label", S), ("note", S), ("created_at", L),
    ),
    "pending_snapshots": _schema(
        ("id", S), ("billboard_id", S), ("captured_at", L), ("image_data", S), ("created_at", L),
    ),
    "captures": _schema(
        ("capture_id", L), ("billboard_id", S), ("tick_at", L), ("attempt", I), ("captured_at", L),
        ("final_url", S), ("page_text", S), ("content", BIN),
    ),
    "audit_log": _schema(("id", L), ("user_id", S), ("action", S), ("detail", S), ("created_at", L)),
    "api_requests": _schema(
        ("request_id", L), ("received_at", L), ("actor_id", S), ("action", S), ("body", S),
    ),
    "auth_attempts": _schema(
        ("attempt_id", L), ("at", L), ("user_id", S), ("email", S), ("kind", S), ("ok", B),
        ("challenge_id", S), ("challenge_issued_at", L), ("ip", S), ("user_agent", S),
    ),
    "bookings": _schema(
        ("booking_id", L), ("billboard_id", S), ("customer_id", S), ("start_at", L), ("end_at", L),
        ("price", L), ("created_at", L),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_all(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Scan several tables; all of them when ``names`` is None."""
    return {name: load(spark, root, name) for name in (names or list(SCHEMAS))}
