"""Secret scan with linking of credentials that come in parts.

Three kinds are reported wherever they occur: values assigned to a password-like name,
cloud access identifiers, and long hexadecimal keys.  A bare 40-character key or an
endpoint means little alone; those weak parts are reported only where a complementary
part lies within reach, which an interval join over spans decides.

Spark has no function that returns match positions, so a span's start is the running
length of the text pieces between matches and the matches before it.  All steps are
built-in functions over DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """One kind of span.  ``needles`` are lower-case strings one of which a match contains."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    needles: tuple[str, ...] = ()
    #: Kinds one of which has to lie within reach; none for parts reported on their own.
    beside: tuple[str, ...] = ()


ASSIGN = Part("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              6, 2, ("password", "passwd", "secret", "token", "apikey", "api_key"))
ACCESS = Part("access", r"AKIA[A-Z0-9]+", 20, 0, ("akia",))
HEX = Part("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 24)
BASE = (ASSIGN, ACCESS, HEX)
KEY = Part("key", r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[A-Z])"
                  r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 40, beside=("access",))
ENDPOINT = Part("endpoint", r"(?:https?|s3|ftp|jdbc:[a-z]+)://[^\s\"'<>]+", 8, 0, ("://",), ("access", "assign"))
WEAK = (KEY, ENDPOINT)
#: Code points between two parts that can still belong to one credential.
REACH = 300


def _pieces(text: Column, part: Part) -> Column:
    """For each match in order: length of the text since the last match, of the match, and
    of the part that has to be long enough."""
    hits = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    measured = F.char_length if not part.group else (
        lambda hit: F.char_length(F.regexp_extract(hit, part.pattern, part.group)))
    return F.zip_with(
        F.slice(F.split(text, part.pattern, -1), F.lit(1), F.size(hits)), hits,
        lambda gap, hit: F.struct(F.char_length(gap).alias("gap"), F.char_length(hit).alias("length"),
                                  measured(hit).alias("measured")))


def _found(text: Column, parts: tuple[Part, ...]) -> Column:
    """A map-like array of kind and pieces; a cheap substring test spares most texts the patterns."""
    lower = F.lower(text)

    def one(part: Part) -> Column:
        test = F.lit(True)
        if part.needles:
            test = lower.contains(part.needles[0])
            for n in part.needles[1:]:
                test = test | lower.contains(n)
        return F.struct(F.lit(part.kind).alias("kind"), F.when(test, _pieces(text, part)).alias("pieces"))

    return F.filter(F.array(*[one(p) for p in parts]), lambda x: F.size(x["pieces"]) > 0)


def _spans(found: DataFrame, column: str, parts: tuple[Part, ...]) -> DataFrame:
    """One row per span: ``_row``, ``kind``, ``start``, ``end`` (code points, end exclusive)."""
    flat = (found.select("_row", F.explode(column).alias("_k"))
            .select("_row", F.col("_k.kind").alias("kind"), F.posexplode("_k.pieces").alias("_n", "_p")))
    before = Window.partitionBy("_row", "kind").orderBy("_n")
    end = F.sum(F.col("_p.gap") + F.col("_p.length")).over(before)
    long_enough = F.lit(False)
    for p in parts:
        long_enough = long_enough | ((F.col("kind") == p.kind) & (F.col("_p.measured") >= p.least))
    return (flat.withColumn("end", end).where(long_enough)
            .select("_row", "kind", (F.col("end") - F.col("_p.length")).alias("start"), "end"))


def linked_parts(weak: DataFrame, strong: DataFrame, parts: tuple[Part, ...] = WEAK, reach: int = REACH) -> DataFrame:
    """Weak spans with a complementary span of the same text at most ``reach`` away.

    Both sides are dealt into all stretches of ``reach`` code points that they touch, the weak
    ones with their surroundings, so the interval join is an equality join on text and stretch
    however long a text is.
    """
    near = (weak.withColumn("_cell", F.explode(F.sequence(F.floor((F.col("start") - reach) / reach),
                                                          F.floor((F.col("end") + reach) / reach)))))
    others = strong.select(F.col("_row").alias("_r"), F.col("kind").alias("_k"), F.col("start").alias("_s"),
                           F.col("end").alias("_e"),
                           F.explode(F.sequence(F.floor(F.col("start") / reach), F.floor(F.col("end") / reach))).alias("_c"))
    fits = F.lit(False)
    for p in parts:
        fits = fits | ((F.col("kind") == p.kind) & F.col("_k").isin(*p.beside))
    return (near.join(others, (F.col("_row") == F.col("_r")) & (F.col("_cell") == F.col("_c")) & fits
                      & (F.col("_s") <= F.col("end") + reach) & (F.col("_e") >= F.col("start") - reach), "left_semi")
            .select("_row", "kind", "start", "end").distinct())


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every text: ``key``, ``n_<kind>`` for the three base kinds, ``base`` and ``spans``.

    ``base`` and ``spans`` are arrays of (start, rank, kind, end) in order; ``spans`` also
    holds the linked weak parts.  A null or empty text has none.  Equal keys are separate
    rows, and no other column of ``docs`` is read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = (docs.select(F.col(key), body.alias("_text"), _found(body, BASE).alias("_base"))
             .select(key, "_base", F.when(F.exists("_base", lambda x: x["kind"].isin("access", "assign")),
                                          _found(F.col("_text"), WEAK)).alias("_weak"))
             .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    base = _spans(found, "_base", BASE)
    weak = linked_parts(_spans(found, "_weak", WEAK), base)
    order = {p.kind: i for i, p in enumerate(BASE + WEAK)}
    rank = F.coalesce(*[F.when(F.col("kind") == k, F.lit(i)) for k, i in order.items()])
    listed = (base.unionByName(weak).select("_row", F.struct("start", rank.alias("rank"), "kind", "end").alias("_s"))
              .groupBy("_row").agg(F.array_sort(F.collect_list("_s")).alias("spans")))
    spans = F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType))
    out = found.select(key, "_row").join(listed, "_row", "left").select(key, spans.alias("spans"))
    out = out.withColumn("base", F.filter("spans", lambda s: s["rank"] < len(BASE)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return out.select(key, *[count(p.kind).alias(f"n_{p.kind}") for p in BASE], "base", "spans")


def written(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
