"""Runners for the company, platform and catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoardline.defaults import OCCUPANCY_MONTHS, REPORT_NOW
from hoardline.operators import access, advertisers, audit, catalog, inventory, market, platform, traffic
from hoardline.sources import load


def company_dashboard(spark: SparkSession, root: str, now: int = REPORT_NOW) -> DataFrame:
    return inventory.company_dashboard(load(spark, root, "companies"), load(spark, root, "billboards"),
                                       load(spark, root, "favorites"), now)


def company_inventory_stats(spark: SparkSession, root: str, now: int = REPORT_NOW) -> DataFrame:
    return inventory.company_inventory_stats(load(spark, root, "billboards"), now)


def company_approval_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return inventory.company_approval_breakdown(load(spark, root, "billboards"))


def company_favorites(spark: SparkSession, root: str) -> DataFrame:
    return inventory.company_favorites(load(spark, root, "favorites"), load(spark, root, "billboards"))


def renewal_list(spark: SparkSession, root: str, now: int = REPORT_NOW) -> DataFrame:
    return inventory.renewal_list(load(spark, root, "billboards"), now)


def segment_shares(spark: SparkSession, root: str) -> DataFrame:
    return inventory.segment_shares(load(spark, root, "billboards"))


def price_comparables(spark: SparkSession, root: str, radius_km: float = market.COMPARABLE_RADIUS_KM) -> DataFrame:
    return market.price_comparables(load(spark, root, "billboards"), radius_km)


def occupancy_by_month(spark: SparkSession, root: str, first: str = OCCUPANCY_MONTHS[0],
                       last: str = OCCUPANCY_MONTHS[1]) -> DataFrame:
    return market.occupancy_by_month(load(spark, root, "bookings"), load(spark, root, "billboards"), first, last)


# Platform counts and the admin overview.

def users_by_role(spark: SparkSession, root: str) -> DataFrame:
    return platform.users_by_role(load(spark, root, "users"))


def listings_by_state(spark: SparkSession, root: str) -> DataFrame:
    return platform.listings_by_state(load(spark, root, "billboards"))


def approved_by_availability(spark: SparkSession, root: str) -> DataFrame:
    return platform.approved_by_availability(load(spark, root, "billboards"))


def platform_revenue(spark: SparkSession, root: str) -> DataFrame:
    return platform.platform_revenue(load(spark, root, "billboards"))


def top_areas_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return platform.top_areas_by_spend(load(spark, root, "billboards"))


def company_totals(spark: SparkSession, root: str) -> DataFrame:
    return platform.company_totals(load(spark, root, "companies"), load(spark, root, "users"),
                                   load(spark, root, "billboards"))


def control_counts(spark: SparkSession, root: str) -> DataFrame:
    return platform.control_counts(load(spark, root, "pending_snapshots"), load(spark, root, "users"))


def platform_overview(spark: SparkSession, root: str) -> DataFrame:
    density = traffic.current_density(load(spark, root, "traffic_snapshots"))
    return platform.platform_overview(load(spark, root, "users"), load(spark, root, "companies"),
                                      load(spark, root, "billboards"), density)


# Catalog reads.

def company_directory(spark: SparkSession, root: str) -> DataFrame:
    return catalog.company_directory(load(spark, root, "companies"))


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return catalog.user_directory(load(spark, root, "users"))


def company_inventory(spark: SparkSession, root: str) -> DataFrame:
    return catalog.company_inventory(load(spark, root, "billboards"))


def format_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.format_catalog(load(spark, root, "billboard_formats"))


def advertiser_list(spark: SparkSession, root: str) -> DataFrame:
    return catalog.advertiser_list(load(spark, root, "advertisers"))


def user_favorites(spark: SparkSession, root: str) -> DataFrame:
    return catalog.user_favorites(load(spark, root, "favorites"))


def public_listings(spark: SparkSession, root: str) -> DataFrame:
    return catalog.public_listings(load(spark, root, "billboards"), load(spark, root, "users"))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return catalog.review_queue(load(spark, root, "billboards"), load(spark, root, "users"))


def admin_listings(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return catalog.admin_listings(load(spark, root, "billboards"), load(spark, root, "users"), state)


# Advertisers.

def advertiser_spend(spark: SparkSession, root: str) -> DataFrame:
    return advertisers.advertiser_spend(load(spark, root, "advertisers"), load(spark, root, "billboards"))


def advertiser_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return advertisers.advertiser_suggestions(load(spark, root, "advertisers"), load(spark, root, "billboards"))


# Audit and membership.

def audit_feed(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_feed(load(spark, root, "audit_log"), load(spark, root, "users"))


def company_audit_feed(spark: SparkSession, root: str) -> DataFrame:
    return audit.company_audit_feed(load(spark, root, "audit_log"), load(spark, root, "users"))


def company_rollup(spark: SparkSession, root: str) -> DataFrame:
    return audit.company_rollup(load(spark, root, "companies"), load(spark, root, "users"),
                                load(spark, root, "billboards"), load(spark, root, "audit_log"))


def member_logins(spark: SparkSession, root: str) -> DataFrame:
    return audit.member_logins(load(spark, root, "users"), load(spark, root, "audit_log"))


def company_detail(spark: SparkSession, root: str, now: int = REPORT_NOW) -> DataFrame:
    return audit.company_detail(load(spark, root, "companies"), load(spark, root, "users"),
                                load(spark, root, "billboards"), load(spark, root, "favorites"),
                                load(spark, root, "audit_log"), now)


# Access.

def visible_listings(spark: SparkSession, root: str, viewer_id: str | None = None) -> DataFrame:
    """Listings one viewer may see; without ``viewer_id``, the oldest provider with a company."""
    users = load(spark, root, "users")
    viewer = viewer_id if viewer_id is not None else access.default_viewer(users)
    return access.visible_listings(load(spark, root, "billboards"), users, viewer)


def favorite_access(spark: SparkSession, root: str) -> DataFrame:
    return access.favorite_access(load(spark, root, "favorites"), load(spark, root, "users"),
                                  load(spark, root, "billboards"))


def photo_export(spark: SparkSession, root: str, viewer_id: str | None = None) -> DataFrame:
    """Photos one viewer may see; without ``viewer_id``, the oldest provider with a company."""
    users = load(spark, root, "users")
    viewer = viewer_id if viewer_id is not None else access.default_viewer(users)
    return access.photo_export(load(spark, root, "billboards"), users, viewer)


def listing_view(spark: SparkSession, root: str) -> DataFrame:
    return catalog.listing_view(load(spark, root, "billboards"))
