"""Change feeds compared with the plain-Python statements of their rules."""

import pytest

from hoardline.plans import changes
from tests import rules
from tests.compare import spark_rows


def _set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_root

    return data_root(request.param)


def test_owner_verifications(spark, root):
    got = _set(changes.owner_verifications(spark, root), ["user_id", "verified", "requests"])
    assert got == rules.owner_verifications(root)


def test_favorite_toggles(spark, root):
    got = _set(changes.favorite_toggles(spark, root), ["user_id", "billboard_id", "created_at"])
    assert got == rules.favorite_toggles(root)


def test_two_toggles_restore_membership(spark, sf001):
    from hoardline.operators import changes as ops
    from hoardline.sources import load

    api = load(spark, sf001, "api_requests")
    toggles = api.where("action = 'favorite_toggle'")
    doubled = api.unionByName(toggles.selectExpr("request_id + 1000000000 AS request_id", "received_at", "actor_id",
                                                 "action", "body"))
    out = ops.favorite_toggles(doubled, load(spark, sf001, "users"), load(spark, sf001, "billboards"),
                               load(spark, sf001, "favorites"))["result"]
    stored = load(spark, sf001, "favorites").select("user_id", "billboard_id").distinct()
    assert out.select("user_id", "billboard_id").exceptAll(stored).count() == 0
    assert stored.exceptAll(out.select("user_id", "billboard_id")).count() == 0


def test_customer_assignments(spark, root):
    got = _set(changes.customer_assignments(spark, root), ["billboard_id", "customer_id", "updated_at", "accepted"])
    assert got == rules.customer_assignments(root)


def test_advertiser_deletions(spark, root):
    got = _set(changes.advertiser_deletions(spark, root), ["advertiser_id", "request_id", "boards_cleared"])
    assert got == rules.advertiser_deletions(root)


def test_company_creations(spark, root):
    got = _set(changes.company_creations(spark, root), ["request_id", "outcome", "name", "type"])
    assert got == rules.company_creations(root)


def test_role_changes(spark, root):
    got = _set(changes.role_changes(spark, root), ["request_id", "outcome", "target_id", "role"])
    assert got == rules.role_changes(root)


def test_user_deletions(spark, root):
    cols = ["request_id", "outcome", "target_id", "listings_removed", "formats_removed", "favorites_removed"]
    assert _set(changes.user_deletions(spark, root), cols) == rules.user_deletions(root)


def test_approval_replay(spark, root):
    valid = {r.request_id for r in changes.validate_listings(spark, root).where("valid").collect()}
    cols = ["billboard_id", "approval_state", "rejection_note", "reviewed_by", "reviewed_at", "updated_at"]
    assert _set(changes.approval_replay(spark, root), cols) == rules.approval_replay(root, valid)


def test_constraint_check_is_clean_after_legacy_upgrade(spark, sf001):
    from hoardline.operators import backfill
    from hoardline.sources import load_all

    t = load_all(spark, sf001, list(backfill.NOT_NULL))
    before = backfill.constraint_check(t).where("rule = 'check' AND col = 'type'").count()
    t["billboards"] = backfill.legacy_upgrade(t["billboards"])["billboards"]
    after = backfill.constraint_check(t).where("rule = 'check' AND col = 'type'").count()
    assert before > 0 and after == 0
    assert spark_rows(backfill.legacy_upgrade(t["billboards"])["result"].where("recoded"))[1] == []


def test_validate_listings(spark, root):
    got = _set(changes.validate_listings(spark, root), ["request_id", "action", "valid", "reason"])
    want = rules.validate_listings(root)
    assert got == want
    assert len({r[3] for r in want}) >= 10


def test_signup_intake(spark, root):
    cols = ["request_id", "outcome", "email", "name", "role", "company_name", "new_company"]
    got = _set(changes.signup_intake(spark, root), cols)
    assert got == rules.signup_intake(root)


def test_advertiser_changes(spark, root):
    cols = ["request_id", "outcome", "advertiser_id", "company_id", "name", "budget", "notes"]
    got = _set(changes.advertiser_changes(spark, root), cols)
    want = rules.advertiser_changes(root)
    assert got == want
    assert {w[1] for w in want} >= {"ok", "forbidden", "invalid"}


def test_format_changes(spark, root):
    cols = ["request_id", "outcome", "format_id", "type", "size", "building_name", "resolution", "ad_duration"]
    assert _set(changes.format_changes(spark, root), cols) == rules.format_changes(root)


def test_company_backfill(spark, root):
    got = changes.company_backfill(spark, root)
    assert _set(got, ["entity", "id", "company_name", "created"]) == rules.company_backfill(root)
    assert got.where("company_id IS NULL").count() == 0
    made = got.where("created").select("company_name", "company_id").distinct()
    assert made.count() == made.select("company_name").distinct().count()
