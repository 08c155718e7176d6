import math
import random
from statistics import median

import pytest

from hoardline.defaults import DAY_MS
from hoardline.operators import market
from tests.test_edge_cases import frame


def distance(a: dict, b: dict) -> float:
    """Kilometres between two boards along the sphere, from the angle between their directions."""
    def direction(p):
        lat, lng = math.radians(p["lat"]), math.radians(p["lng"])
        return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)
    return 6371 * 2 * math.asin(min(1.0, math.dist(direction(a), direction(b)) / 2))


@pytest.mark.parametrize("radius", [0.5, 40.0, 900.0, 11_000.0])
def test_comparables_match_all_pairs(spark, radius):
    rng = random.Random(radius)
    spread = math.degrees(radius / 6371)
    centres = [(0, 0), (6.9, 79.9), (6.9, 180), (-45, -180), (90, 0), (-90, 12), (89.9, -170), (60, 179.99)]
    boards = []
    for i in range(400):
        lat, lng = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-2, 2) * spread))
        lng = (lng + rng.uniform(-2, 2) * spread / max(0.05, math.cos(math.radians(lat))) + 180) % 360 - 180
        boards.append({"id": f"B{i}", "approval_state": "approved", "type": rng.choice(["banner", "hoarding"]), "category": "local",
                       "lat": lat, "lng": lng, "price": rng.choice([0, 10, 25, 70])})
    boards += [dict(b, id=f"{b['id']}-again") for b in boards[:40]]
    boards += [dict(boards[0], id="off", lat=91.0), dict(boards[0], id="nowhere", lng=math.nan), dict(boards[0], id="draft", approval_state="draft")]
    real = [b for b in boards if b["id"] not in ("off", "nowhere", "draft")]
    found = {r["billboard_id"]: r for r in market.price_comparables(frame(spark, "billboards", boards), radius).collect()}
    assert found.keys() == {b["id"] for b in boards} - {"draft"}
    for b in real:
        prices = [o["price"] for o in real if o is not b and o["type"] == b["type"] and distance(b, o) <= radius]
        row, middle = found[b["id"]], median(prices) if prices else None
        assert (row["comparables"], row["median_price"]) == (len(prices), middle)
        assert row["price_ratio"] == (b["price"] / middle if middle else None)
    assert found["off"]["comparables"] == found["nowhere"]["comparables"] == 0


def test_days_match_a_count_by_day(spark):
    rng = random.Random(6)
    boards = [{"id": f"B{i}", "company_id": rng.choice(["C1", "C2", None]), "created_at": rng.randrange(19_700 * DAY_MS, 19_800 * DAY_MS)}
              for i in range(12)]
    bookings = []
    for i in range(90):
        start = rng.randrange(19_680 * DAY_MS, 19_820 * DAY_MS)
        bookings.append({"booking_id": i, "billboard_id": f"B{rng.randrange(14)}", "price": rng.randrange(900), "start_at": start,
                         "customer_id": rng.choice(["A", None]), "created_at": i,
                         "end_at": rng.choice([None, start - 5, start + rng.randrange(60 * DAY_MS), start + rng.randrange(9 * DAY_MS)])})
    bookings += [dict(b, booking_id=b["booking_id"] + 100, created_at=0) for b in bookings[:30]]
    once = {(b["billboard_id"], b["customer_id"], b["start_at"], b["end_at"], b["price"]) for b in bookings}
    want = {}
    for month, first, stop in market._months("2023-12", "2024-03"):
        for board in boards:
            for day in range(max(first, board["created_at"] // DAY_MS), stop):
                row = want.setdefault((board["company_id"], month), [0, 0, 0])
                prices = [p for b, _, s, e, p in once if b == board["id"] and s // DAY_MS <= day and (e is None or day < e // DAY_MS)]
                row[0] += 1
                row[1] += bool(prices)
                row[2] += sum(prices) / (stop - first)
    got = market.occupancy_by_month(frame(spark, "bookings", bookings), frame(spark, "billboards", boards), "2023-12", "2024-03").collect()
    assert {(r["company_id"], r["month"]) for r in got} == {k for k in want if k[0]}
    for r in got:
        days, booked, earned = want[r["company_id"], r["month"]]
        assert (r["open_days"], r["booked_days"], r["occupancy"]) == (days, booked, booked / days)
        assert r["revenue"] == pytest.approx(earned)
