import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from hoardline.llm.source_divergence import distances, source_divergence
from tests.llm.data import documents, odd_documents


def brute_force(rows: list[tuple]) -> set[tuple]:
    """The whole result from (text, lang, source), term by term with Python's numbers."""
    found, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        found[lang][source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in found.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]
        both = {s: {t: n[t] for t in kept} for s, n in sources.items()}
        whole = {t: sum(n[t] for n in sources.values()) for t in kept}
        shares = lambda n: {t: 1 + 10 ** 9 * (n[t] + 2) // (sum(n.values()) + 2 * len(kept)) for t in kept}
        price = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(n) for s, n in both.items()}, shares(whole)
        for s in sources:
            pairs = [(-sum(price(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-price(p[s][t], q[t]), t) for t in kept if both[s][t] and p[s][t] > q[t]]
            for part, listed, most in (("pair", pairs, len(pairs)), ("term", terms, 10)):
                ranked = sorted(listed, key=lambda x: (x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_result_matches_all_terms(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "aBcÉß好" for b in "xyÄzuvw"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "É", None, "zz"])
        text = rng.choice([" ", "-", "3", "\n"]).join(rng.choices(vocabulary, range(1, len(vocabulary) + 1), k=rng.randrange(40)))
        rows.append((text, lang, source))
    rows += [("rare words", "de", "a"), ("", "de", "b"), (None, "en", "silent"), (None, "one", "x")]
    docs = documents(spark, [r[0] for r in rows], lang=[r[1] for r in rows], source=[r[2] for r in rows])
    assert {tuple(r) for r in source_divergence(docs).collect()} == brute_force(rows)


def test_distances_of_more_sources_and_terms_than_a_block_holds():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 6, (150, 70)) ** 3
    totals = counts.sum(axis=0) + 300
    p = 1 + 10 ** 9 * (counts + 2) // totals
    want = ((p[:, :, None] - p[:, None]) ** 2 // (p[:, :, None] + p[:, None])).sum(axis=0)
    assert (distances(counts, totals) == want).all()


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark).withColumns({"term": F.lit(1), "n": F.lit("x"), "total": F.lit(0)})
    rows = [(r["text"], r["lang"], r["source"]) for r in docs.collect()]
    assert {tuple(r) for r in source_divergence(docs).collect()} == brute_force(rows)
    assert source_divergence(docs.limit(0)).count() == 0
