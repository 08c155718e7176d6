"""Runners for the change feeds, backfills and integrity checks.

Each returns the job's per-request (or per-key) result; ``hoardline.plans.changes.outputs``
returns every frame a job produces, for writing with ``hoardline.sources.write_tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoardline.defaults import REPORT_NOW
from hoardline.operators import accounts, approvals, backfill, changes, listings, replay, requests
from hoardline.session import ensure_checkpoint_dir
from hoardline.sources import load, load_all


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load(spark, root, n) for n in names]


def outputs(spark: SparkSession, root: str, job: str, **params) -> dict[str, DataFrame]:
    """Every frame of one change job, by the job's name."""
    ensure_checkpoint_dir(spark)
    t = load_all(spark, root)
    api, users = t["api_requests"], t["users"]
    jobs = {
        "company_creations": lambda: accounts.company_creations(api, users, t["companies"]),
        "signup_intake": lambda: accounts.signup_intake(api, users, t["companies"]),
        "owner_verifications": lambda: accounts.owner_verifications(api, users),
        "role_changes": lambda: accounts.role_changes(api, users),
        "user_deletions": lambda: accounts.user_deletions(api, users, t["billboards"], t["billboard_formats"],
                                                          t["favorites"], t["traffic_snapshots"],
                                                          t["pending_snapshots"], t["advertisers"]),
        "favorite_toggles": lambda: changes.favorite_toggles(api, users, t["billboards"], t["favorites"]),
        "customer_assignments": lambda: changes.customer_assignments(api, users, t["billboards"], t["advertisers"]),
        "advertiser_deletions": lambda: changes.advertiser_deletions(api, users, t["advertisers"], t["billboards"]),
        "listing_deletions": lambda: changes.listing_deletions(api, users, t["billboards"], t["traffic_snapshots"],
                                                               t["pending_snapshots"], t["favorites"]),
        "advertiser_changes": lambda: changes.advertiser_changes(api, users, t["advertisers"]),
        "format_changes": lambda: changes.format_changes(api, users, t["billboard_formats"], t["billboards"]),
        "approval_replay": lambda: approvals.approval_replay(api, users, t["billboards"]),
        "listing_intake": lambda: listings.listing_intake(api, users),
        "listing_updates": lambda: listings.listing_updates(api, users, t["billboards"]),
        "request_log_replay": lambda: replay.request_log_replay(api, t),
        "legacy_upgrade": lambda: backfill.legacy_upgrade(t["billboards"]),
        "company_backfill": lambda: backfill.company_backfill(users, t["billboards"], t["companies"],
                                                              params.get("now", REPORT_NOW)),
    }
    return jobs[job]()


def company_creations(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "company_creations")["result"]


def signup_intake(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "signup_intake")["result"]


def owner_verifications(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "owner_verifications")["result"]


def role_changes(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "role_changes")["result"]


def user_deletions(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "user_deletions")["result"]


def favorite_toggles(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "favorite_toggles")["result"]


def customer_assignments(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "customer_assignments")["result"]


def advertiser_deletions(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "advertiser_deletions")["result"]


def listing_deletions(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "listing_deletions")["result"]


def advertiser_changes(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "advertiser_changes")["result"]


def format_changes(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "format_changes")["result"]


def approval_replay(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "approval_replay")["result"]


def listing_intake(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "listing_intake")["result"]


def listing_updates(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "listing_updates")["result"]


def request_log_replay(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return replay.decide_requests(load(spark, root, "api_requests"), load_all(spark, root, replay.TABLES)).result


def legacy_upgrade(spark: SparkSession, root: str) -> DataFrame:
    return outputs(spark, root, "legacy_upgrade")["result"]


def company_backfill(spark: SparkSession, root: str, now: int = REPORT_NOW) -> DataFrame:
    return outputs(spark, root, "company_backfill", now=now)["result"]


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings.validate_listings(load(spark, root, "api_requests"))


def data_sources_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return listings.data_sources_cleaning(load(spark, root, "api_requests"))


def request_authorization(spark: SparkSession, root: str) -> DataFrame:
    t = load_all(spark, root, ["api_requests", "users", "billboards", "advertisers", "billboard_formats"])
    return requests.request_authorization(t["api_requests"], t["users"], t)


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return backfill.constraint_check(load_all(spark, root, list(backfill.NOT_NULL)))
