"""Passages that an earlier document already has, found by sorting suffixes.

Sorting every suffix of a large collection in one place is out of the question, so suffixes
meet by what they begin with.  The smallest hash among the short strings inside a passage is
its anchor; equal passages have equal anchors, and neighbouring suffixes mostly share one and
travel together as a piece.  First only anchors travel, to tell which occur in several
documents with the same bytes on one side, as they do in every repeated passage.  Then the pieces around those are sorted: by whole machine words to a shallow depth,
and the groups that still agree by blind tries, which look only at the bytes where a group
branches.  Equal neighbours in this order are the repeats.  Every task first sorts the suffixes
that it holds itself and passes on one of each, so thousands of copies stay cheap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.llm.shingles import mix

#: Bytes that a repeated passage has at least, and of the strings that anchors are chosen from.
LENGTH, ANCHOR = 50, 16
#: Suffixes are sorted by words of eight bytes up to this depth, and by tries beyond.
SHALLOW = 16
#: Bytes of text that a task works on at once; longer texts are taken in parts.
BLOCK_BYTES = 3 << 20
#: Groups of anchors or pieces for each shuffle partition.
BUCKETS = 4
#: Stands for a null key, which counts as the smallest.
_NO_KEY = -1 << 63


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from every place on as a number that sorts like them; zeros follow the end."""
    padded = data + bytes(LENGTH + 16)
    return np.ndarray(len(data) + LENGTH + 8, ">u8", padded, strides=(1,)).astype(np.uint64)


def _slide(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The value that ``choose`` prefers among those of the strings inside a passage, from every place on."""
    size, width = 1, LENGTH - ANCHOR + 1
    while size < width:
        step = min(size, width - size)
        values = choose(values[:-step], values[step:])
        size += step
    return values


def _hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of the strings that anchors are chosen from, one for each place."""
    return mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:])


def _anchors(words: np.ndarray) -> np.ndarray:
    """For the passage that begins at each place the smallest hash of the strings inside it."""
    return _slide(np.minimum, _hashes(words))


def _surroundings(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of an anchor in a passage that it stands for, as a key, and the part it lies in.

    A key holds 32 bits of the anchor and 16 each for the anchor with the bytes before and
    after it.  A passage has room for half of its other bytes on one side at least, so equal
    passages agree in the first or in the second of these.
    """
    side, ends = (LENGTH - ANCHOR) // 2, np.cumsum(sizes)
    hashes = _hashes(words)
    least = _slide(np.minimum, hashes)[:ends[-1]]
    least[_spread(ends - LENGTH + 1, np.full(len(ends), LENGTH - 1))] = 0  # would run into the next part
    most = _slide(np.maximum, np.concatenate([np.zeros(LENGTH - ANCHOR, np.uint64), least]))
    place = np.flatnonzero(hashes[:ends[-1]] == most)

    def around(start: np.ndarray) -> np.ndarray:
        found = hashes[start] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[start + side]
        return mix(found) >> np.uint64(48)

    anchor = hashes[place] >> np.uint64(32) << np.uint64(32)
    return anchor | around(np.maximum(place - side, 0)) << np.uint64(16) | around(place), np.searchsorted(ends, place, "right")


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]`` on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs that begin wherever ``breaks`` holds, and at 0."""
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(breaks) + 1), bool), breaks]))
    return first, np.diff(np.append(first, len(breaks) + 1))


def _several(new: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Whether each member's group holds more than one unit; a group begins where ``new`` holds."""
    if not len(units):
        return np.zeros(0, bool)
    first = np.flatnonzero(new)
    return (np.minimum.reduceat(units, first) != np.maximum.reduceat(units, first))[np.cumsum(new) - 1]


def repeats(words: np.ndarray, places: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Whether the passage at each place also begins in a smaller unit.

    Groups of one unit leave the sort as soon as they show.
    """
    found = np.zeros(len(places), bool)
    at, group, depth = np.arange(len(places)), np.zeros(len(places), np.uint64), 0
    while depth < SHALLOW and len(at):
        # Group, next bytes and number of each member share one machine word, which sorts fastest.
        low, high = len(at).bit_length(), int(group[-1]).bit_length()
        taken = min(7, (64 - low - high) // 8)
        symbol = words[places[at] + depth] >> np.uint64(64 - 8 * taken)
        key = (group << np.uint64(8 * taken) | symbol) << np.uint64(low) | np.arange(len(at), dtype=np.uint64)
        key.sort()
        at = at[(key & np.uint64((1 << low) - 1)).astype(np.int64)]
        at, group = _open_groups(key >> np.uint64(low), at, units)
        depth += taken
    while len(at):
        # A group's branching place is the first one at which any member differs from its first member.
        first = np.flatnonzero(np.diff(group, prepend=group[0] + np.uint64(1)))
        member = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
        branch = np.minimum.reduceat(_common(words, places[at], places[at[first]][member], depth), first)[member]
        leaf = branch >= LENGTH
        found[at[leaf]] = units[at[leaf]] > np.minimum.reduceat(units[at], first)[member[leaf]]
        at, member, branch = at[~leaf], member[~leaf].astype(np.uint64), branch[~leaf]
        key = member << np.uint64(8) | words[places[at] + branch] >> np.uint64(56)
        order = np.argsort(key)
        at, group = _open_groups(key[order], at[order], units)
    return found


def _open_groups(keys: np.ndarray, at: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of the groups of equal sorted ``keys`` that hold several units, and their groups' numbers."""
    new = np.ones(len(at), bool)
    new[1:] = keys[1:] != keys[:-1]
    keep = _several(new, units[at])
    return at[keep], (np.cumsum(new[keep]) - 1).astype(np.uint64)


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes the passages at ``a`` and ``b`` have in common, which is at least ``depth``."""
    same, going = np.full(len(a), LENGTH), np.arange(len(a))
    for depth in range(depth, LENGTH, 8):
        differ = words[a[going] + depth] ^ words[b[going] + depth]
        ended = differ > 0
        same[going[ended]] = depth + sum((differ[ended] < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(1, 8))
        going = going[~ended]
    return same


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, pd.DataFrame]]:
    """Texts joined to blocks, with the unit, checksum, offset and length of each part and the batch's other columns."""
    parts, rows, size = [], [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            raw = row.text.encode()
            for start in range(0, len(raw) - LENGTH + 1, BLOCK_BYTES):
                parts.append(raw[start:start + BLOCK_BYTES + LENGTH - 1])
                rows.append((row.unit, zlib.crc32(raw), start, len(parts[-1]), getattr(row, "anchors", None)))
                size += len(parts[-1])
                if size >= BLOCK_BYTES:
                    yield b"".join(parts), pd.DataFrame(rows, columns=["unit", "sum", "offset", "size", "anchors"])
                    parts, rows, size = [], [], 0
    if rows:
        yield b"".join(parts), pd.DataFrame(rows, columns=["unit", "sum", "offset", "size", "anchors"])


def _pieces(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor: first place, number of passages, anchor and the part they lie in."""
    anchors, ends = _anchors(words), np.cumsum(sizes)
    cuts = np.unique(np.concatenate([ends - sizes, ends - LENGTH + 1, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1]))
    cuts = cuts[cuts <= ends[-1]]
    start, part = cuts[:-1], np.searchsorted(ends, cuts[:-1], "right")
    inside = start <= ends[part] - LENGTH
    return start[inside], np.diff(cuts)[inside], anchors[start[inside]], part[inside]


def _by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each bucket with the bytes of its part of every column."""
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return pd.DataFrame({"bucket": bucket[order][first]} | {
        name: [x.tobytes() for x in np.split(values[order], first[1:])] if len(first) else [] for name, values in columns.items()})


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _twice(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order, found = np.argsort(values), np.zeros(len(values), bool)
    equal = np.concatenate([[False], values[order[1:]] == values[order[:-1]], [False]])
    found[order] = equal[1:] | equal[:-1] if len(values) else False
    return found


def _shared_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """``unit`` and the ``anchors`` of passages in it that other units may have too, as 32-bit numbers."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = pa.Codec("zstd")
        for data, rows in _blocks(batches):
            key, part = _surroundings(_words(data), rows["size"].to_numpy())
            unit = rows["unit"].to_numpy()[part]
            order = np.lexsort((unit, key))
            key, unit = key[order], unit[order]
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            # Keys of several units in this block are known to be shared; one unit of each goes on to meet other blocks.
            known = _several(new, unit)
            yield _by_bucket(unit[known] % buckets, units=unit[known], keys=(key[known] >> np.uint64(32)).astype(np.uint32)).assign(known=True)
            order = np.flatnonzero(new)[np.argsort(unit[new], kind="stable")]
            key, unit = key[order], unit[order]
            found = _by_bucket((key >> np.uint64(32)).astype(np.int64) % buckets, units=unit, keys=key)
            # Steps between sorted units are small numbers, which pack well.
            steps = [np.diff(np.frombuffer(u, np.int64), prepend=0).tobytes() for u in found["units"]]
            yield found.assign(units=[pack.compress(x, asbytes=True) for x in steps], known=False)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        pack = pa.Codec("zstd")
        known, met = group[group["known"]], group[~group["known"]]
        steps = [np.frombuffer(pack.decompress(u, len(k), asbytes=True), np.int64) for u, k in zip(met["units"], met["keys"])]
        key, unit = _joined(met["keys"], np.uint64), np.concatenate([np.zeros(0, np.int64), *map(np.cumsum, steps)])
        shared = _twice(key >> np.uint64(16)) | _twice(key & np.uint64(0xFFFFFFFF0000FFFF))
        return pd.DataFrame({
            "unit": np.concatenate([unit[shared], _joined(known["units"], np.int64)]),
            "anchor": np.concatenate([(key[shared] >> np.uint64(32)).astype(np.uint32), _joined(known["keys"], np.uint32)]).view(np.int32)})

    return (texts.mapInPandas(anchors, "bucket bigint, units binary, keys binary, known boolean")
            .groupBy("bucket").applyInPandas(meet, "unit bigint, anchor int")
            .groupBy("unit").agg(F.collect_set("anchor").alias("anchors")))


def _repeated(texts: DataFrame, buckets: int) -> DataFrame:
    """``unit``, ``sum`` (its text's checksum), ``start`` and ``count`` of consecutive passages that begin in a smaller unit."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = pa.Codec("zstd")
        for data, rows in _blocks(batches):
            words = _words(data)
            start, count, anchor, part = _pieces(words, rows["size"].to_numpy())
            own = np.repeat(np.arange(len(rows)), [len(a) for a in rows["anchors"]]) << 32
            own |= np.concatenate(rows["anchors"].to_list()).astype(np.int32).view(np.uint32)
            shared = np.isin(part << 32 | (anchor >> np.uint64(32)).astype(np.int64), own)
            start, count, anchor, part = start[shared], count[shared], anchor[shared], part[shared]
            place, piece = _spread(start, count), np.repeat(np.arange(len(start)), count)
            unit, total, offset = (rows[c].to_numpy() for c in ("unit", "sum", "offset"))
            begin = np.cumsum(rows["size"].to_numpy()) - rows["size"].to_numpy() - offset
            order = np.argsort(anchor)
            met = np.zeros(len(start), bool)
            met[order] = _several(np.diff(anchor[order], prepend=~anchor[order[:1]]) != 0, unit[part[order]])
            again = np.zeros(len(place), bool)
            again[met[piece]] = repeats(words, place[met[piece]], unit[part[piece[met[piece]]]])
            for chosen in (again, ~again):
                at, of = place[chosen], piece[chosen]
                if not len(at):
                    continue
                apart = (np.diff(at) != 1) | ((of[1:] != of[:-1]) if chosen is not again else False)
                first, length = _runs(apart)
                own, at, of = part[of[first]], at[first], of[first]
                bucket = unit[own] % buckets if chosen is again else (anchor[of] % np.uint64(buckets)).astype(np.int64)
                found = _by_bucket(bucket, units=unit[own], sums=total[own].astype(np.uint32), starts=(at - begin[own]).astype(np.uint32),
                                   counts=length.astype(np.uint32))
                if chosen is again:
                    yield found.assign(pieces=None)
                else:
                    order, raw = np.argsort(bucket, kind="stable"), np.frombuffer(data, np.uint8)
                    sizes = length[order] + LENGTH - 1
                    text = raw[_spread(at[order], sizes)]
                    cuts = np.cumsum(np.bincount(np.unique(bucket[order], return_inverse=True)[1], sizes)).astype(np.int64)[:-1]
                    yield found.assign(pieces=[pack.compress(x.tobytes(), asbytes=True) for x in np.split(text, cuts)])

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        settled, met = group[group["pieces"].isna()], group[group["pieces"].notna()]
        read = lambda rows: [_joined(rows["units"], np.int64), *(_joined(rows[c], np.uint32).astype(np.int64) for c in ("sums", "starts", "counts"))]
        done = pd.DataFrame(dict(zip(("unit", "sum", "start", "count"), read(settled))))
        unit, total, start, count = read(met)
        sizes = count + LENGTH - 1
        begin, piece = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(count)), count)
        place = _spread(begin, count)
        pack = pa.Codec("zstd")
        sized = [int(np.frombuffer(c, np.uint32).sum()) + len(c) // 4 * (LENGTH - 1) for c in met["counts"]]
        text = b"".join(pack.decompress(x, n, asbytes=True) for x, n in zip(met["pieces"], sized))
        again = np.flatnonzero(repeats(_words(text), place, unit[piece]))
        if not len(again):
            return done
        first, length = _runs((np.diff(again) != 1) | (np.diff(piece[again]) != 0))
        of = piece[again[first]]
        return pd.concat([done, pd.DataFrame({"unit": unit[of], "sum": total[of], "start": start[of] + place[again[first]] - begin[of],
                                              "count": length})])

    return (texts.join(_shared_anchors(texts, buckets), "unit").select("unit", "text", "anchors")
            .mapInPandas(pieces, "bucket bigint, units binary, sums binary, starts binary, counts binary, pieces binary")
            .groupBy("bucket").applyInPandas(sort, "unit bigint, sum bigint, start bigint, count bigint"))


def _without(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
    """Merged spans of the marked passages and the bytes outside them."""
    rows = []
    for text, found in zip(texts, marks):
        if text is None:
            rows.append((None, None, None))
            continue
        found, raw = np.sort(found), np.frombuffer(text.encode(), np.uint8)
        start = found >> 31
        stop = np.maximum.accumulate(start + (found & (1 << 31) - 1) + LENGTH - 1)
        first, length = _runs(start[1:] > stop[:-1])
        start, stop = start[first], stop[first + length - 1]
        edges = np.zeros(len(raw) + 1, np.int8)
        edges[start] += 1
        edges[stop] -= 1
        rows.append((start, stop, raw[np.cumsum(edges[:-1], dtype=np.int8) == 0].tobytes()))
    return pd.DataFrame(rows, columns=["starts", "stops", "kept"])


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text``, ``spans`` and ``kept`` for every row of ``docs``, whose other columns are not read.

    ``spans`` (``start``, ``stop`` in bytes of UTF-8) cover every string of 50 bytes that also
    starts in a document with a smaller key; ``kept`` holds the bytes outside them.  Repeats
    inside one document stay, and so do those between rows that share a key.  A null text
    counts as empty, a null key as the smallest.
    """
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both joins below use the same columns of the texts, so that Spark shuffles them once.
    texts = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_KEY)).alias("unit"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = (_repeated(texts, buckets).repartition("unit").groupBy("unit", "sum")
             .agg(F.collect_list(F.shiftleft("start", 31) + F.col("count")).alias("marks"))
             .groupBy("unit").agg(F.map_from_entries(F.collect_list(F.struct("sum", "marks"))).alias("by_sum")))
    found = texts.join(marks, "unit", "left").withColumn("marks", F.try_element_at("by_sum", F.crc32("text")))
    without = F.pandas_udf(_without, "starts array<bigint>, stops array<bigint>, kept binary")
    found = found.withColumn("found", without(F.when(F.col("marks").isNotNull(), F.col("text")), F.col("marks")))
    spans = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.stops").alias("stop"))
    return found.select(F.nullif("unit", F.lit(_NO_KEY)).alias(key), F.col("text").alias(text),
                        F.coalesce(spans, F.array().cast("array<struct<start:bigint,stop:bigint>>")).alias("spans"),
                        F.coalesce("found.kept", F.encode("text", "UTF-8")).alias("kept"))
