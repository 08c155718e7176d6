"""Role vocabulary and the permission sets built on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every role an account may hold.
ROLES = ["user", "provider", "agent", "admin", "superuser"]
# Roles that manage inventory and advertisers; they must also enrol in MFA.
MANAGER_ROLES = ["provider", "agent", "admin", "superuser"]
# Roles that may create listings and formats.
CREATOR_ROLES = ["provider", "admin", "superuser"]
# Staff: rank 2 and above, allowed across companies.
STAFF_ROLES = ["admin", "superuser"]
# Roles that need a company at sign-up.
COMPANY_ROLES = ["provider", "agent"]

LISTING_TYPES = ["hoarding", "banner", "digital_display"]
CATEGORIES = ["highway", "arterial", "local"]
AVAILABILITY = ["available", "pending", "booked"]
APPROVAL_STATES = ["draft", "pending", "approved", "rejected"]
COMPANY_TYPES = ["provider", "agency"]
FACINGS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def is_manager(role: Column) -> Column:
    return F.coalesce(role.isin(MANAGER_ROLES), F.lit(False))


def is_staff(role: Column) -> Column:
    return F.coalesce(role.isin(STAFF_ROLES), F.lit(False))


def is_creator(role: Column) -> Column:
    return F.coalesce(role.isin(CREATOR_ROLES), F.lit(False))


def same_company(a: Column, b: Column) -> Column:
    """Tenant match: both companies known and equal; a NULL company matches nothing."""
    return F.coalesce(a.isNotNull() & b.isNotNull() & (a == b), F.lit(False))
