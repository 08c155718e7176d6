"""Hand-built rows for the rules that are easy to get wrong.

All ids, names and times below are made up for the tests.
"""

from pyspark.sql import functions as F

from hoardline.defaults import DAY_MS, REPORT_NOW
from hoardline.operators import inventory, platform, queue, traffic
from hoardline.sources.tables import SCHEMAS

NOW = REPORT_NOW


def frame(spark, table, rows):
    """Rows given as dicts, every other column NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def attempts(spark, rows):
    return frame(spark, "auth_attempts", [dict(r, email="x@example.test", ip="0.0.0.0", user_agent="ua") for r in rows])


def test_expiring_soon_has_no_lower_bound_and_revenue_ignores_approval(spark):
    companies = frame(spark, "companies", [{"id": "CO-A", "name": "A", "type": "provider", "created_at": 1},
                                           {"id": "CO-EMPTY", "name": "E", "type": "agency", "created_at": 1}])
    boards = frame(spark, "billboards", [
        {"id": "B1", "company_id": "CO-A", "availability": "booked", "approval_state": "draft", "price": 100,
         "booking_end": NOW - 400 * DAY_MS},
        {"id": "B2", "company_id": "CO-A", "availability": "booked", "approval_state": "approved", "price": 50,
         "booking_end": NOW + 30 * DAY_MS},
        {"id": "B3", "company_id": "CO-A", "availability": "booked", "approval_state": "approved", "price": 7,
         "booking_end": NOW + 30 * DAY_MS + 1},
        {"id": "B4", "company_id": "CO-A", "availability": "booked", "approval_state": "pending", "price": 1},
        {"id": "B5", "company_id": None, "availability": "booked", "approval_state": "approved", "price": 1000}])
    favorites = frame(spark, "favorites", [{"user_id": "u", "billboard_id": "B1", "created_at": 1},
                                           {"user_id": "u", "billboard_id": "B1", "created_at": 1},
                                           {"user_id": "v", "billboard_id": "GONE", "created_at": 1}])
    out = {r.company_id: r for r in inventory.company_dashboard(companies, boards, favorites, NOW).collect()}
    a = out["CO-A"]
    assert (a.total, a.booked, a.revenue, a.expiring_soon, a.favorites) == (4, 4, 158, 2, 1)
    assert all(getattr(out["CO-EMPTY"], c) == 0 for c in ("total", "revenue", "favorites"))
    renewals = {r.billboard_id: r.ended for r in inventory.renewal_list(boards, NOW).collect()}
    assert renewals == {"B1": True, "B2": False}
    rev = platform.platform_revenue(boards).collect()[0]
    assert (rev.booked_revenue, rev.potential_revenue) == (1057, 1057)


def test_segment_shares_thirds_and_empty(spark):
    boards = frame(spark, "billboards", [
        {"id": "B1", "company_id": "C", "approval_state": "approved"},
        {"id": "B2", "company_id": "C", "approval_state": "pending"},
        {"id": "B3", "company_id": "C", "approval_state": "draft"},
        {"id": "B4", "company_id": "D", "approval_state": "archived"}])
    out = sorted(inventory.segment_shares(boards).collect(), key=lambda r: (r.company_id, r.seq))
    c = [r for r in out if r.company_id == "C"]
    assert [r.percent for r in c] == [33, 33, 33, 0]
    assert abs(c[3].start - 1.0) < 1e-12 and c[0].start == 0.0
    d = [r for r in out if r.company_id == "D"]
    assert [(r.n, r.share, r.total) for r in d] == [(0, 0.0, 0)] * 4


def test_current_density_ties_and_null_latest(spark):
    snaps = frame(spark, "traffic_snapshots", [
        {"id": "1", "billboard_id": "A", "captured_at": 10, "density_label": "free"},
        {"id": "2", "billboard_id": "A", "captured_at": 10, "density_label": "free"},
        {"id": "3", "billboard_id": "A", "captured_at": 9, "density_label": "severe"},
        {"id": "4", "billboard_id": "B", "captured_at": 5, "density_label": None},
        {"id": "5", "billboard_id": "B", "captured_at": 4, "density_label": "heavy"},
        {"id": "6", "billboard_id": "C", "captured_at": 7, "density_label": "moderate"}])
    out = {r.density_label: r.boards for r in traffic.current_density(snaps).collect()}
    assert out == {"free": 2, "moderate": 1}


def test_congestion_range_widened_by_own_readings(spark):
    boards = frame(spark, "billboards", [{"id": "A", "approval_state": "approved"},
                                         {"id": "D", "approval_state": "draft"},
                                         {"id": "N", "approval_state": "draft"}])
    snaps = frame(spark, "traffic_snapshots", [
        {"id": "1", "billboard_id": "A", "captured_at": 1, "congestion_score": 20},
        {"id": "2", "billboard_id": "A", "captured_at": 2, "congestion_score": 60},
        {"id": "3", "billboard_id": "D", "captured_at": 1, "congestion_score": 100},
        {"id": "4", "billboard_id": "D", "captured_at": 2, "congestion_score": None}])
    out = {r.billboard_id: (r.range_min, r.range_max) for r in traffic.congestion_range(boards, snaps).collect()}
    assert out == {"A": (20, 60), "D": (20, 100), "N": (20, 60)}


def test_scale_labels_and_disagreement(spark):
    snaps = frame(spark, "traffic_snapshots", [
        {"id": str(i), "billboard_id": "A", "captured_at": i, "congestion_score": s, "density_label": lab}
        for i, (s, lab) in enumerate([(49, "free"), (50, "moderate"), (84, "heavy"), (85, "heavy"), (140, "severe"),
                                      (None, "free"), (10, None)])])
    out = [(r.scaled_label, r.disagrees) for r in traffic.label_density(snaps).orderBy(F.col("captured_at")).collect()]
    assert out == [("free", False), ("heavy", True), ("heavy", False), ("severe", True), ("severe", False),
                   (None, None), ("free", None)]


def test_queue_expiry_boundary(spark):
    pend = frame(spark, "pending_snapshots", [
        {"id": "P1", "billboard_id": "A", "captured_at": 1, "image_data": "x", "created_at": NOW - 7 * DAY_MS},
        {"id": "P2", "billboard_id": "A", "captured_at": 1, "image_data": "x", "created_at": NOW - 7 * DAY_MS - 1}])
    out = {r.id: r.expired for r in queue.expire_pending(pend, NOW).collect()}
    assert out == {"P1": False, "P2": True}


def test_payload_decoding(spark):
    import base64

    good = base64.b64encode(b"\xff\xd8\xff" + bytes(range(40))).decode()
    wrapped = "\r\n".join(good[i:i + 76] for i in range(0, len(good), 76))
    pend = frame(spark, "pending_snapshots", [
        {"id": "ok", "image_data": "data:image/jpeg;base64," + good},
        {"id": "wrapped", "image_data": "data:image/png;base64," + wrapped},
        {"id": "empty", "image_data": "data:image/jpeg;base64,"},
        {"id": "bad", "image_data": "data:image/jpeg;base64,!!not-base64!!"},
        {"id": "noprefix", "image_data": good}])
    out = {r.id: (r.prefix_ok, r.mime, r.status, r.bytes) for r in queue.score_payloads(pend).collect()}
    assert out["ok"] == (True, "jpeg", "ok", base64.b64decode(good))
    assert out["wrapped"][1:3] == ("png", "ok")
    assert out["empty"] == (True, "jpeg", "empty", None)
    assert out["bad"] == (True, "jpeg", "bad", None)
    assert out["noprefix"] == (False, None, "ok", base64.b64decode(good))


def test_sampling_plan_day_has_39_due_ticks(spark):
    boards = frame(spark, "billboards", [
        {"id": "A", "approval_state": "approved", "peak_hours": None, "lat": 1.0, "lng": 2.0},
        {"id": "B", "approval_state": "approved", "peak_hours": "[8.5]", "lat": 1.0, "lng": 2.0},
        {"id": "C", "approval_state": "approved", "peak_hours": "not json", "lat": 1.0, "lng": 2.0},
        {"id": "D", "approval_state": "draft", "peak_hours": "[]", "lat": 1.0, "lng": 2.0}])
    day = 1_751_328_000_000
    counts = {r.billboard_id: r["count"] for r in traffic.sampling_plan(boards, day, day + DAY_MS)
              .groupBy("billboard_id").count().collect()}
    assert counts == {"A": 39, "B": 24, "C": 39}


def test_duplicate_readings_keep_the_earliest_scored(spark):
    snaps = frame(spark, "traffic_snapshots", [
        {"id": "TS-3", "billboard_id": "A", "captured_at": 1, "congestion_score": None, "note": "", "created_at": 5},
        {"id": "TS-2", "billboard_id": "A", "captured_at": 1, "congestion_score": None, "note": "", "created_at": 5},
        {"id": "TS-1", "billboard_id": "A", "captured_at": 1, "congestion_score": None, "note": "", "created_at": 9},
        {"id": "TS-9", "billboard_id": "A", "captured_at": 1, "congestion_score": 3, "note": "", "created_at": 1}])
    out = traffic.reading_duplicates(snaps).collect()
    assert [(r.keep_id, r.copies, list(r.drop_ids)) for r in out] == [("TS-2", 3, ["TS-1", "TS-3"])]
    long = {(r.drop_id, r.keep_id) for r in traffic.duplicate_reading_members(snaps).collect()}
    assert long == {("TS-1", "TS-2"), ("TS-3", "TS-2")}


def test_first_claims_follow_request_order_through_chains(spark):
    from hoardline.functions.claims import settle_claims

    rows = [(1, "e1", "n1"), (2, "e1", "n2"), (3, "e3", "n2"), (4, "e4", "n1"), (5, "e5", None), (6, "e6", "n6")]
    df = spark.createDataFrame(rows, "request_id long, email string, name string")
    out = {r.request_id: (r.accepted, r.lost_on) for r in settle_claims(df, "request_id", ["email", "name"]).collect()}
    assert out == {1: (True, None), 2: (False, "email"), 3: (True, None), 4: (False, "name"),
                   5: (True, None), 6: (True, None)}


def test_single_key_claims_go_to_the_earliest(spark):
    from hoardline.functions.claims import settle_claims

    df = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b"), (4, None)], "request_id long, name string")
    out = {r.request_id: (r.accepted, r.lost_on) for r in settle_claims(df, "request_id", ["name"]).collect()}
    assert out == {1: (True, None), 2: (True, None), 3: (False, "name"), 4: (True, None)}


def test_listing_view_shapes_the_stored_row(spark):
    from hoardline.operators import catalog

    boards = frame(spark, "billboards", [
        {"id": "B1", "image_data": "data:image/png;base64,AAAA", "peak_hours": "[8, 9.5]", "description": None,
         "facing": "", "reviewed_at": 0, "audience_male": 60, "audience_age": "25-44", "illuminated": 1,
         "data_sources": '{"google": null, "manual": {"enabled": true, "traffic": 5, "peakHours": [7]}}'},
        {"id": "B2", "image_data": "", "peak_hours": "broken", "description": "x", "facing": "N", "reviewed_at": 7,
         "data_sources": "not json"}])
    out = {r.id: r for r in catalog.listing_view(boards).collect()}
    assert out["B1"].has_image and not out["B2"].has_image
    assert list(out["B1"].peak_hours) == [8.0, 9.5] and list(out["B2"].peak_hours) == []
    assert out["B1"].description == "" and out["B1"].facing is None and out["B1"].reviewed_at is None
    assert out["B2"].facing == "N" and out["B2"].reviewed_at == 7
    assert out["B1"].audience.male == 60 and out["B1"].audience.age == "25-44" and out["B1"].illuminated
    assert out["B1"].data_sources.manual.traffic == 5 and out["B2"].data_sources is None
    assert "image_data" not in catalog.listing_view(boards).columns
