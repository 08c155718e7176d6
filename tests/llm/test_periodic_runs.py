import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoardline.llm.periodic_runs import collapse_runs, find_runs
from hoardline.llm.queries import run_digests
from tests.llm.data import documents, odd_documents


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """All runs, from the stretches of every period; the smallest period of a stretch counts."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(24, 3 * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repeating(rng: random.Random) -> list[str]:
    """Words with stretches repeated a few times, some of them inside repeats of their own."""
    words = [rng.choice("abcdefgh") for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(5)):
        at, size = rng.randrange(len(words) + 1), rng.randrange(1, 40)
        piece = words[at:at + size]
        words[at:at + size] = piece * rng.randrange(1, 30 if size < 5 else 6)
        words += [rng.choice("abcdefgh") for _ in range(rng.randrange(9))]
    return words


@pytest.mark.parametrize("seed", range(300))
def test_runs_match_all_periods(seed):
    words = repeating(random.Random(seed))
    assert find_runs(np.array([ord(w) for w in words], np.int64)) == brute_force(words)


def test_a_very_long_run_of_one_word():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_digests_of_documents(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "\x0b".join("ab" * 15) + " ", *("\t ".join(repeating(rng)) for _ in range(60))]
    for row in run_digests(documents(spark, texts)).collect():
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = brute_force(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(b" ".join(kept)).hexdigest()


def test_odd_rows_keep_their_number(spark):
    docs = odd_documents(spark).withColumns({"runs": F.lit(1), "collapsed": F.lit("x")})
    found = collapse_runs(docs)
    assert found.count() == docs.count() and found.columns == docs.columns
    assert found.where("text is null and size(runs) = 0 and collapsed = ''").count() == 1
    assert collapse_runs(docs.limit(0)).count() == 0
