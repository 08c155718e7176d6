"""Hashed words and word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed together up to this many characters, and longer ones in pieces of about as many.
GROUP_CHARACTERS = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that end at white space."""
    at = 0
    while at < len(text):
        to = at + GROUP_CHARACTERS
        while to < len(text) and text[to] not in " \n\t\r":
            to += 1
        yield text[at:to]
        at = to


def _hash_group(texts: list[str], bare: bool) -> list[np.ndarray]:
    raw = [t.lower().encode("utf-8", "replace").translate(None, _PUNCTUATION if bare else b"") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    power, inverse = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * power[:len(data)], out=sums[1:])
    space = data <= 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    cuts = np.searchsorted(starts, np.cumsum([1] + [len(r) + 1 for r in raw]))
    return [hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def word_hashes(texts: Iterable[str], bare: bool = False) -> Iterator[np.ndarray]:
    """For each text the hashes of its words in order.

    Words are stretches between ASCII white space, in lower case; ``bare`` ones leave out
    ASCII punctuation.  A word's hash is a difference of running sums over the bytes of a
    whole group of texts, so short texts cost little more than their length.
    """
    group, size = [], 0
    for text in texts:
        if len(text) > GROUP_CHARACTERS:
            yield from _hash_group(group, bare) if group else ()
            group, size = [], 0
            yield np.concatenate([_hash_group([p], bare)[0] for p in _pieces(text)])
            continue
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARACTERS:
            yield from _hash_group(group, bare)
            group, size = [], 0
    yield from _hash_group(group, bare) if group else ()


def distinct_shingles(words: np.ndarray, n: int = 5) -> np.ndarray:
    """The different runs of ``n`` words as sorted hashes; fewer words are one run."""
    n = max(1, min(n, len(words)))
    runs = np.zeros(max(1, len(words) - n + 1), np.uint64)
    for i in range(n if len(words) else 0):
        runs = (runs + words[i:i + len(runs)]) * np.uint64(_BASE)
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]
