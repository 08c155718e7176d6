"""How boards are priced against their surroundings, and how much of their time is sold.

Neighbours meet in the cells of a grid on the sphere, so that only boards near each other
are compared.  Booked days are kept as one bit for each day of a month: overlapping
bookings merge in an ordinary aggregate, without a row for every day.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoardline.defaults import DAY_MS, OCCUPANCY_MONTHS

EARTH_RADIUS_KM = 6371.0
COMPARABLE_RADIUS_KM = 5.0


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two points with ``lat`` and ``lng`` in degrees."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half = lambda x: F.pow(F.sin(x / 2), 2)
    h = half(lat_a - lat_b) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(F.col(f"{a}.lng") - F.col(f"{b}.lng")))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


class _Grid:
    """Bands of latitude as high as a radius, each cut into cells about as wide where it is narrowest."""

    def __init__(self, radius_km: float):
        self.reach = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.reach)

    def cells(self, band: Column) -> Column:
        """Number of cells around the sphere in a band."""
        edge = F.greatest(F.abs(band * self.reach - 90), F.abs((band + 1) * self.reach - 90))
        return F.greatest(F.floor(360 / self.reach * F.cos(F.radians(F.least(edge, F.lit(90.0))))), F.lit(1))

    def cell(self, band: Column, lng: Column) -> Column:
        """Number of the cell from the 180th meridian on; beyond a full turn it goes on counting."""
        return F.floor((lng + 180) * self.cells(band) / 360)

    def width(self, lat: Column) -> Column:
        """Degrees of longitude that the radius reaches to either side; all of them where it holds a pole."""
        reach = F.asin(F.least(F.sin(F.radians(F.lit(self.reach))) / F.cos(F.radians(lat)), F.lit(1.0)))
        return F.when(F.abs(lat) + self.reach >= 90, F.lit(180.0)).otherwise(F.degrees(reach) + 1e-6)


def price_comparables(listings: DataFrame, radius_km: float = COMPARABLE_RADIUS_KM) -> DataFrame:
    """Each approved board's price against the median of like boards within ``radius_km``.

    Like boards are approved and have the same type and category.  Boards without valid
    coordinates have none.  Boards alike in place and price are compared once for all.
    """
    grid, like = _Grid(radius_km), ["type", "category"]
    spot = [*like, "lat", "lng", "price"]
    approved = listings.where("approval_state = 'approved'").select(F.col("id").alias("billboard_id"), *spot)
    points = approved.where("lat between -90 and 90 and lng between -180 and 180").groupBy(*spot).agg(F.count("*").alias("n"))
    placed = points.withColumn("band", grid.band(F.col("lat")))
    placed = placed.withColumn("cell", F.pmod(grid.cell(F.col("band"), F.col("lng")), grid.cells(F.col("band"))))
    wide, band, lng = grid.width(F.col("lat")), F.col("band"), F.col("lng")
    first, last = grid.cell(band, lng - wide), grid.cell(band, lng + wide)
    near = (points.withColumn("band", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: grid.band(F.col("lat")) + i)))
            .withColumn("cell", F.explode(F.sequence(first, F.least(last, first + grid.cells(band) - 1))))
            .withColumn("cell", F.pmod("cell", grid.cells(band))))
    keys = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*like, "band", "cell")]
    same = (F.col("a.lat") == F.col("b.lat")) & (F.col("a.lng") == F.col("b.lng")) & (F.col("a.price") == F.col("b.price"))
    found = (near.alias("a").join(placed.alias("b"), [*keys, _distance_km("a", "b") <= radius_km])
             .select(*[f"a.{c}" for c in spot], F.col("b.price").alias("other"), (F.col("b.n") - same.cast("int")).alias("n"))
             .where("n > 0").groupBy(*spot).agg(F.sum("n").alias("comparables"), F.percentile("other", 0.5, F.col("n")).alias("median_price")))
    return approved.join(found, spot, "left").select(
        "billboard_id", "price", F.coalesce("comparables", F.lit(0)).cast("bigint").alias("comparables"), "median_price",
        F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price")).alias("price_ratio"))


PRICE_COMPARABLES_SQL = """
WITH approved AS (SELECT * FROM billboards WHERE approval_state = 'approved'),
pairs AS (
    SELECT a.id, b.price FROM approved a JOIN approved b
      ON a.id <> b.id AND a.type = b.type AND a.category = b.category
     AND abs(a.lat) <= 90 AND abs(b.lat) <= 90 AND abs(a.lng) <= 180 AND abs(b.lng) <= 180
     AND 2 * 6371 * asin(sqrt(least(1.0, sin(radians(a.lat - b.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2))) <= 5),
medians AS (SELECT id, count(*) AS comparables, median(price)::DOUBLE AS median_price FROM pairs GROUP BY id)
SELECT a.id AS billboard_id, a.price, coalesce(comparables, 0)::BIGINT AS comparables, median_price,
       a.price / nullif(median_price, 0) AS price_ratio
FROM approved a LEFT JOIN medians m ON a.id = m.id
"""


def _months(first: str, last: str) -> list[tuple[str, int, int]]:
    """Each month from ``first`` to ``last`` ('yyyy-MM') with its first day and the day after its end, counted from 1970."""
    number = lambda month: int(month[:4]) * 12 + int(month[5:]) - 1
    day = lambda n: (date(n // 12, n % 12 + 1, 1) - date(1970, 1, 1)).days
    return [(f"{n // 12:04}-{n % 12 + 1:02}", day(n), day(n + 1)) for n in range(number(first), number(last) + 1)]


def occupancy_by_month(bookings: DataFrame, listings: DataFrame, first: str = OCCUPANCY_MONTHS[0],
                       last: str = OCCUPANCY_MONTHS[1]) -> DataFrame:
    """Per company and month: days its boards were open, days they were booked, and what the bookings earned.

    A board is open from the day it was created.  A booking covers the days from its start
    up to its end, or all later ones without an end; entered twice it counts once.
    Overlapping bookings share their days, but each of them earns.
    """
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(a).alias("begin"), F.lit(b).alias("end")) for m, a, b in _months(first, last)])
    day = lambda at: F.floor(F.col(at) / DAY_MS)
    boards = listings.where("company_id is not null").select(F.col("id").alias("billboard_id"), "company_id", day("created_at").alias("opened"))
    by_month = lambda rows, start, stop: rows.select("*", F.inline(F.filter(months, lambda m: (m["begin"] < stop) & (m["end"] > start))))
    opened = (by_month(boards, F.col("opened"), F.lit(1 << 40)).groupBy("company_id", "month", "begin", "end")
              .agg(F.sum(F.col("end") - F.greatest("opened", "begin")).alias("open_days")))
    terms = ["billboard_id", "customer_id", "start_at", "end_at", "price"]
    sold = (bookings.select(*terms).distinct().join(boards, "billboard_id")
            .withColumns({"start": F.greatest(day("start_at"), "opened"), "stop": F.coalesce(day("end_at"), F.lit(1 << 40))})
            .where("start < stop"))
    days = (by_month(sold, F.col("start"), F.col("stop"))
            .withColumns({"start": F.greatest("start", "begin") - F.col("begin"), "stop": F.least("stop", "end") - F.col("begin")}))
    bits = F.expr("shiftleft(1L, cast(stop as int)) - shiftleft(1L, cast(start as int))")
    booked = (days.groupBy("company_id", "month", "billboard_id")
              .agg(F.bit_count(F.bit_or(bits)).alias("booked_days"), F.sum(F.col("price") * (F.col("stop") - F.col("start"))).alias("earned"))
              .groupBy("company_id", "month").agg(F.sum("booked_days").alias("booked_days"), F.sum("earned").alias("earned")))
    total = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return opened.join(booked, ["company_id", "month"], "left").select(
        "company_id", "month", total("open_days").alias("open_days"), total("booked_days").alias("booked_days"),
        (total("booked_days") / F.col("open_days")).alias("occupancy"), (total("earned") / (F.col("end") - F.col("begin"))).alias("revenue"))


OCCUPANCY_BY_MONTH_SQL = f"""
WITH days AS (
    SELECT d::DATE AS d, strftime(d, '%Y-%m') AS month, day(last_day(d)) AS in_month
    FROM generate_series(DATE '{OCCUPANCY_MONTHS[0]}-01', last_day(DATE '{OCCUPANCY_MONTHS[1]}-01'), INTERVAL 1 DAY) t(d)),
open AS (
    SELECT b.id, b.company_id, d, month, in_month FROM billboards b JOIN days ON d >= epoch_ms(b.created_at)::DATE
    WHERE b.company_id IS NOT NULL),
once AS (SELECT DISTINCT billboard_id, customer_id, start_at, end_at, price FROM bookings),
per_day AS (
    SELECT o.company_id, o.month, in_month, o.id, o.d, count(k.billboard_id) AS bookings, coalesce(sum(k.price), 0) AS earned
    FROM open o LEFT JOIN once k ON k.billboard_id = o.id AND (k.end_at IS NULL OR k.end_at > k.start_at)
     AND o.d >= epoch_ms(k.start_at)::DATE AND (k.end_at IS NULL OR o.d < epoch_ms(k.end_at)::DATE)
    GROUP BY ALL)
SELECT company_id, month, count(*) AS open_days, count_if(bookings > 0)::BIGINT AS booked_days,
       count_if(bookings > 0) / count(*) AS occupancy, (sum(earned) / in_month)::DOUBLE AS revenue
FROM per_day GROUP BY company_id, month, in_month
"""
