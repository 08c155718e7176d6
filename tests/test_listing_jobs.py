"""Listing intake, edits, data sources and authorization on requests made up for the test."""

import json

from hoardline.operators import listings, queue, requests
from hoardline.sources.tables import SCHEMAS

USERS = [("u1", "provider", "C1", 1), ("u2", "provider", None, 1), ("u3", "superuser", "C9", 1)]
BODY = {"title": "A board", "area": "Town", "lat": 7, "lng": 80, "size": "20x10", "type": "hoarding", "category": "local",
        "price": 10, "traffic": 5}
PHOTO = "data:image/png;base64,AAAA"


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def setup(spark, bodies, action):
    users = table(spark, "users", [{"id": i, "role": r, "company_id": c, "mfa_enabled": m, "email": i} for i, r, c, m in USERS])
    log = table(spark, "api_requests", [{"request_id": n, "received_at": 1000 + n, "actor_id": actor, "action": action,
                                         "body": json.dumps(BODY | body)} for n, (actor, body) in enumerate(bodies, 1)])
    return log, users


def test_intake_needs_a_company_and_stores_what_the_form_stores(spark):
    body = {"availability": "booked", "bookingStart": 10.6, "bookingEnd": 20.2, "peak_hours": [8, 9.5, 30], "formatId": "F" * 300,
            "audience_male": -3000000000, "audience_female": 1e12}
    out = listings.listing_intake(*setup(spark, [("u1", body), ("u2", body)], "billboard_create"))
    new, = out["result"].collect()
    assert (new.booking_start, new.booking_end, new.peak_hours, new.format_id) == (11, 20, "[8,9.5]", "F" * 300)
    assert (new.audience_male, new.audience_female, new.company_id) == (0, 100, "C1")
    assert json.loads(new.data_sources) == {"google": None, "manual": None}
    assert [(r.request_id, r.reason) for r in out["rejects"].collect()] == [(2, "forbidden")]


def test_an_edit_keeps_the_photo_of_an_earlier_edit(spark):
    log, users = setup(spark, [("u1", {"id": "B1", "imageData": PHOTO}), ("u1", {"id": "B1", "title": "Second"}),
                               ("u3", {"id": "B2"}), ("u3", {"id": "B3", "imageData": None})], "billboard_update")
    boards = table(spark, "billboards", [{"id": b, "company_id": "C1", "approval_state": "approved", "image_data": "old", "owner_id": "u1"}
                                         for b in ("B1", "B2", "B3", "B4")])
    out = listings.listing_updates(log, users, boards)
    got = {r.id: (r.title, r.image_data, r.approval_state, r.edits, r.request_id) for r in out["result"].collect()}
    assert got == {"B1": ("Second", PHOTO, "pending", 2, 2), "B2": ("A board", "old", "approved", 1, 3),
                   "B3": ("A board", None, "approved", 1, 4)}
    assert {r.id for r in out["billboards"].where("title is null").collect()} == {"B4"}


def test_data_sources_are_stored_with_nulls_for_empty_text(spark):
    sources = {"google": {"enabled": True, "roadName": "", "totalPOIs": 3}, "manual": {
        "enabled": True, "traffic": 7.5, "peakHours": [8, 14], "source": " ", "audience": {"male": 130, "age": ""}}}
    log, _ = setup(spark, [("u1", {"dataSources": sources}), ("u1", {})], "billboard_create")
    found = {r.request_id: json.loads(r.data_sources_json) for r in listings.data_sources_cleaning(log).collect()}
    assert found[2] == {"google": None, "manual": None}
    assert found[1]["google"] == {"enabled": True, "roadName": None, "roadCategory": None, "nearbyBusinesses": {}, "totalPOIs": 3}
    assert found[1]["manual"] == {"enabled": True, "traffic": 8, "peakHours": [8, 14], "source": None, "date": None, "notes": None,
                                  "audience": {"male": 100, "female": None, "age": None, "income": None}}


def test_creating_needs_a_company(spark):
    log, users = setup(spark, [("u1", {}), ("u2", {}), ("u3", {}), ("nobody", {})], "customer_create")
    tables = {n: table(spark, n, []) for n in ("billboards", "advertisers", "billboard_formats", "users")}
    found = {r.request_id: r.reason for r in requests.request_authorization(log, users, tables).collect()}
    assert found == {1: None, 2: "tenant", 3: None, 4: "unknown_actor"}


def test_a_bad_answer_fails_its_own_row_only(spark):
    answers = {b"a" * 20: 7, b"b" * 20: (float("inf"), "free", ""), b"c" * 20: (1 << 40, "free", ""), b"d" * 20: (12.7, "free", "ok")}
    rows = table(spark, "pending_snapshots", [{"id": k.decode()[0], "billboard_id": "B", "captured_at": 1, "created_at": 1,
                                               "image_data": __import__("base64").b64encode(k).decode()} for k in answers])
    found = {r.id: r.congestion_score for r in queue.score_queue(rows, answers.__getitem__).collect()}
    assert found == {"a": None, "b": None, "c": None, "d": 12}
