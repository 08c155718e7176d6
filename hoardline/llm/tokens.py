"""Token ids in ORC files that can be read stripe by stripe.

Documents are range-partitioned by id, encoded, and written in id order.  ORC stores the
ids with its integer run-length encoding and keeps row indexes and a Bloom filter on the
document id, so a lookup or a range of ids opens few row groups, and a plain read splits
a file at its stripes.  The position of a document in the whole token stream is its
position within its part plus the totals of the parts before.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Runs of letters, marks and other words whose ids a worker remembers; beyond them it starts anew.
MEMORY_WORDS = 300_000
#: Bytes of text that are encoded together, about.
GROUP_BYTES = 2 << 20
#: New words go to the tokenizer together, this many to a text.
WORDS_A_TEXT = 2000
#: Stands between new words in such a text; words that hold it are encoded alone.
_BETWEEN = "\x01"
#: Latin letters, then punctuation but for the apostrophe, which can begin an ending of its own.
#: Letters beyond these can turn into a letter and a mark in lower case, and the mark joins the punctuation.
_ACCENTED = "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_LETTERS = string.ascii_letters + _ACCENTED
_MARKS = string.punctuation.replace("'", "")
STRIPE_BYTES = 32 << 20
INDEX_STRIDE = 1000


class WordEncoder:
    """Token ids of texts, for a tokenizer that drops white space.

    Such a tokenizer encodes the stretches between spaces independently, so each different
    stretch of a group of texts is encoded once.  Where the tokenizer also parts letters from
    the punctuation after them and ignores case, only new runs of letters are encoded.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # None of these is spelled with another one, so they can be replaced one by one.
        self._spelled = [(c, as_bytes.pre_tokenize_str(c)[0][0]) for c in _ACCENTED if c == c.lower()]
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        between, upper, lower, stop = self._encode([_BETWEEN, "ABÉ.", "abé.", "."])
        self._between = between[0] if len(between) == 1 else None
        self._learn_letters(["abé"])
        self._parted = upper.tobytes() == lower.tobytes() == self._known.pop("abé") + stop.tobytes()

    def __call__(self, text: str) -> np.ndarray:
        return self.encode(pa.array([text])).values.to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text."""
        if len(self._known) > MEMORY_WORDS:
            self.forget()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        starts = split.offsets.to_numpy()
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(starts - starts[0])), ids.values)

    def remembered(self) -> int:
        """Words and parts of words whose ids are in memory."""
        return len(self._known)

    def forget(self) -> None:
        """Give back the memory that the words took."""
        self._known.clear()
        pa.default_memory_pool().release_unused()

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of different words, each put together from those of its letters and of the marks after them."""
        if not self._parted:
            return self._piece_ids(words, self._learn)
        letters, marks = pc.utf8_rtrim(words, _MARKS), pc.utf8_ltrim(words, _LETTERS)
        size = pc.binary_length(letters)
        parted = pc.and_(pc.greater(size, 0), pc.equal(pc.add(size, pc.binary_length(marks)), pc.binary_length(words)))
        runs = pc.utf8_lower(pc.if_else(parted, letters, "")).dictionary_encode()
        others = pc.if_else(parted, marks, words).dictionary_encode()
        run_ids, other_ids = self._piece_ids(runs.dictionary, self._learn_letters), self._piece_ids(others.dictionary, self._learn)
        pieces = np.stack([runs.indices.to_numpy(), others.indices.to_numpy() + len(run_ids)], axis=1).ravel()
        ids = pa.concat_arrays([run_ids, other_ids]).take(pa.array(pieces))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.arange(0, len(pieces) + 1, 2))), ids.values)

    def _piece_ids(self, pieces: pa.Array, learn: Callable[[list[str]], None]) -> pa.ListArray:
        wanted = pieces.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, wanted))
        if new := [x for x, ids in zip(wanted, found) if ids is None]:
            learn(new)
            found = [ids or self._known[x] for x, ids in zip(wanted, found)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if _BETWEEN in w] if self._between is not None else words
        self._known.update(zip(alone, (x.tobytes() for x in self._encode(alone))))
        plain = [w for w in words if w not in self._known]
        groups = [plain[i:i + WORDS_A_TEXT] for i in range(0, len(plain), WORDS_A_TEXT)]
        for group, ids in zip(groups, self._encode([f" {_BETWEEN} ".join(g) for g in groups])):
            cuts = np.flatnonzero(ids == self._between) * 4
            raw, starts, ends = ids.tobytes(), [0, *(cuts + 4).tolist()], [*cuts.tolist(), 4 * len(ids)]
            self._known.update((w, raw[a:b]) for w, a, b in zip(group, starts, ends))

    def _learn_letters(self, runs: list[str]) -> None:
        """Ids of lower-case letters, straight from the model: they need no cleaning and no splitting."""
        written = " ".join(runs)
        for letter, as_bytes in self._spelled:
            written = written.replace(letter, as_bytes)
        for run, word in zip(runs, written.split(" ")):
            self._known[run] = array("i", [x.id for x in self._model.tokenize(word)]).tobytes()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, read once by each worker."""
    return WordEncoder(path)


def _groups(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in groups of about ``GROUP_BYTES`` bytes of text; a longer text is a group of its own."""
    before = np.cumsum(pc.binary_length(batch.column(text)).to_numpy()) // GROUP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write the token ids of every document, closed by ``end_id``, to ORC files under ``path``.

    Each row holds ``key``, ``part``, ``offset`` (tokens before it in its part), ``n_tokens``
    and ``ids``.  A null text counts as empty; repeated keys stay, ordered by their text;
    null keys come first; no other column of ``docs`` is read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = word_encoder(tokenizer), 0
        for batch in batches:
            for rows in _groups(batch, "_text"):
                found = encoder.encode(rows.column("_text"))
                ends = found.offsets.to_numpy()
                ids = np.insert(found.values.to_numpy(), ends[1:], end_id)
                ends = ends + np.arange(len(ends), dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    key: rows.column(key), "part": rows.column("part"), "offset": offset + ends[:-1].astype(np.int64),
                    "n_tokens": np.diff(ends).astype(np.int64), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))})
                offset += len(ids)
        # Workers stay for later jobs, which need the memory.
        encoder.forget()

    ordered = (docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
               .repartitionByRange(key).sortWithinPartitions(key, "_text")
               .withColumn("part", F.spark_partition_id()))
    (ordered.mapInArrow(encode, f"`{key}` {kind}, part int, offset bigint, n_tokens bigint, ids array<int>")
     .write.option("orc.bloom.filter.columns", key).option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", str(INDEX_STRIDE)).option("orc.stripe.size", str(STRIPE_BYTES))
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with ``start``: how many ids stand before the document in the whole stream."""
    rows = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
             .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(parts), "part")
            .withColumn("start", (F.col("_before") + F.col("offset")).cast("bigint")).drop("_before"))


def with_checksum(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and the crc32 of the ids as little-endian 32-bit integers."""
    import zlib

    kind = tokens.schema[key].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw, ends = memoryview(ids.values.to_numpy().astype("<u4", copy=False)), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", sums)

    return tokens.select(key, "start", "n_tokens", "ids").mapInArrow(
        check, f"`{key}` {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
