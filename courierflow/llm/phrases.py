"""Find phrases whose words stand together more often than their parts would suggest.

Every word begins a suffix of its sentence part, cut to three words. Suffixes are routed by their leading word, so
all phrases with one beginning are counted in one place, and sorted there by multikey three-way quicksort: it splits
them by one word at a time into less, equal and more, and the size of an equal part is the count of a phrase.
Parts with too few suffixes are dropped without looking at further words. Very common leading words would send too much
to one place; their suffixes are routed by all three words, and the counts of their pairs added up.

Equal suffixes are merged with their number before they are sent. Words travel as 64-bit hashes, which are
turned back at the end by a join with the vocabulary.

Edge cases: a null text is empty; a null language is ``und``; repeated rows count as often as they occur; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.hashing import mixed, part_hashes, prefix_sums
from courierflow.llm.scratch import stored

MAX_WORDS = 3
#: A leading word is very common from this share of all words on, so there are at most so many of them.
COMMON_WORDS = 256
#: Bytes of text handled at once, suffixes sorted at once, and the size from which a part is sorted at one go.
SLICE_BYTES, BUCKET_SUFFIXES, SMALL_PART = 4_000_000, 2_000_000, 1 << 15

_SEPARATORS = b".,;:!?\n\v\f\r"
_OTHER, _BLANK, _SEPARATOR = range(3)
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[list(b" \t")] = _BLANK
_CLASSES[list(_SEPARATORS)] = _SEPARATOR


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end at separators."""
    while len(text) > SLICE_BYTES:
        end = 1 + max(text.rfind(c, 0, SLICE_BYTES) for c in _SEPARATORS)
        if not end:
            end = 1 + min((i for c in _SEPARATORS if (i := text.find(c, SLICE_BYTES)) >= 0), default=len(text) - 1)
        yield text[:end]
        text = text[end:]
    yield text


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and lower-case texts, a few megabytes at a time."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for part in _parts((text.as_py() or "").encode().lower()):
                langs.append(lang.as_py())
                texts.append(part)
                size += len(part)
                if size >= SLICE_BYTES:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


class _Words:
    """The words of several texts: their place, the text and sentence part they stand in, and their keys.

    A key is a hash of word and language, and never 0.
    """

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.data = b"\n" + b"\n".join(texts) + b"\n"
        chars = np.frombuffer(self.data, np.uint8)
        kind = _CLASSES[chars]
        edges = np.flatnonzero((kind[1:] == _OTHER) != (kind[:-1] == _OTHER)) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.part = np.cumsum(kind == _SEPARATOR, dtype=np.int32)[self.starts]
        self.text = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts[:-1]]), self.starts, side="right") - 1
        lang_hash = {lang: xxhash.xxh64_intdigest(lang) for lang in set(langs)}
        own = np.array([lang_hash[lang] for lang in langs], np.uint64)[self.text]
        self.keys = np.maximum(mixed(part_hashes(prefix_sums(chars), self.starts, self.ends) ^ own), np.uint64(1))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for langs, texts in _slices(batches):
        words = _Words(langs, texts)
        keys, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
        spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
        yield pa.RecordBatch.from_arrays([
            pa.array(keys.view(np.int64)), pa.array([langs[t] for t in words.text[first].tolist()], pa.string()),
            pa.array([words.data[a:b].decode() for a, b in spans], pa.string()), pa.array(counts)], ["key", "lang", "word", "n"])


def _suffixes(langs: list[str], texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct suffixes of the texts, one array for each word (0 where the part has ended), and their counts."""
    words = _Words(langs, texts)
    known, ids = np.unique(words.keys, return_inverse=True)
    known = np.concatenate([np.zeros(1, np.uint64), known])
    ids = ids.astype(np.uint64) + np.uint64(1)
    size, code, same = np.uint64(len(known)), ids, np.ones(len(ids), bool)
    for k in range(1, MAX_WORDS):
        later, inside = np.zeros_like(ids), np.zeros(len(ids), bool)
        inside[:-k] = words.part[k:] == words.part[:-k]
        later[:-k] = ids[k:]
        same &= inside
        code = code * size + later * same
    code, counts = np.unique(code, return_counts=True)
    columns = []
    for _ in range(MAX_WORDS):
        code, word = np.divmod(code, size)
        columns.append(known[word])
    return columns[::-1], counts


def _routed(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Suffixes packed by bucket."""
    packer = zstandard.ZstdCompressor(level=1)
    for langs, texts in _slices(batches):
        columns, counts = _suffixes(langs, texts)
        spread = mixed(columns[1] + mixed(columns[2])) * np.isin(columns[0], common)
        bucket = (mixed(columns[0] ^ spread) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        columns = [c[order] for c in (*columns, counts.astype(np.uint64))]
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else []
        packed = [packer.compress(np.stack([c[a:b] for c in columns]).tobytes())
                  for a, b in zip(starts, [*starts[1:], len(bucket)])]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[starts], pa.int64()), pa.array(packed, pa.binary())], ["bucket", "packed"])


def _sorted_at_one_go(columns, counts, pointers, depth: int, least: tuple[int, ...]) -> Iterator[tuple]:
    """What the quicksort finds in a small part, all its parts at once."""
    part = np.zeros(len(pointers), np.int64)
    while depth < len(columns) and len(pointers):
        words = columns[depth][pointers]
        order = np.lexsort((words, part))
        pointers, words, part = pointers[order], words[order], part[order]
        fresh = np.concatenate([[True], (words[1:] != words[:-1]) | (part[1:] != part[:-1])])
        starts, part = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        totals = np.add.reduceat(counts[pointers], starts)
        frequent = (totals >= least[depth]) & (words[starts] != 0)
        yield depth, pointers[starts[frequent]], totals[frequent]
        pointers, part = pointers[frequent[part]], part[frequent[part]]
        depth += 1


def frequent_phrases(columns: list[np.ndarray], counts: np.ndarray, least: tuple[int, ...]) -> Iterator[tuple]:
    """Multikey three-way quicksort of suffixes: ``depth``, pointers to suffixes that begin with a phrase of ``depth + 1``
    words, and how often it occurs. ``least`` is the smallest count of interest at each depth."""
    parts = [(np.arange(len(counts)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if len(pointers) <= SMALL_PART:
            yield from _sorted_at_one_go(columns, counts, pointers, depth, least)
            continue
        words = columns[depth][pointers]
        pivot = np.partition(words[::len(words) // 99], 49)[49]
        parts += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        equal = pointers[words == pivot]
        total = counts[equal].sum()
        if pivot and total >= least[depth]:
            yield depth, equal[:1], total[None]
            if depth + 1 < len(columns):
                parts.append((equal, depth + 1))


def _counted(batches: Iterator[pa.RecordBatch], common: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of two words and more, bucket by bucket. Pairs that begin with a common word are
    spread over buckets, so all of them are reported."""
    unpacker = zstandard.ZstdDecompressor()
    rows = ((b, p) for batch in batches for b, p in zip(batch["bucket"].to_pylist(), batch["packed"]))
    for _, group in groupby(rows, key=lambda row: row[0]):
        blocks = [np.frombuffer(unpacker.decompress(p.as_py()), np.uint64).reshape(MAX_WORDS + 1, -1) for _, p in group]
        block = np.concatenate(blocks, axis=1)
        shared = np.isin(block[0], common)
        for chosen, limits in ((~shared, (least,) * MAX_WORDS), (shared, (1,) * (MAX_WORDS - 1) + (least,))):
            *columns, counts = block[:, chosen]
            for depth, pointers, totals in frequent_phrases(columns, counts.astype(np.int64), limits):
                if depth and len(pointers):
                    words = [c[pointers] if i <= depth else np.zeros(len(pointers), np.uint64) for i, c in enumerate(columns)]
                    yield pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)) for w in words] + [pa.array(totals)],
                                                     ["k1", "k2", "k3", "a"])


def _score(a: str, left: str, right: str) -> Column:
    """``1000000 * a * a / (left * right)`` rounded down, exact beyond 64 bits."""
    a, left, right = (f"CAST({c} AS DECIMAL(15, 0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * CAST(1000000 AS DECIMAL(7, 0))) div ({left} * {right})")


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l``
    and ``r`` (counts of its parts), ``n`` (words of the language) and ``score``.

    A phrase of ``least`` occurrences or more is scored by how much more often it occurs than its two parts would by chance,
    cut where this is least. A pair is left out if a longer phrase makes up ``inside_percent`` of its occurrences.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_vocabulary, "key long, lang string, word string, n long")
    words = stored(counted.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") * COMMON_WORDS >= total).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * (1 + total // (BUCKET_SUFFIXES * partitions))
    routed = texts.mapInArrow(lambda b: _routed(b, common, buckets), "bucket long, packed binary")
    routed = routed.repartitionById(partitions, F.expr(f"CAST(bucket % {partitions} AS INT)")).sortWithinPartitions("bucket")
    found = routed.mapInArrow(lambda b: _counted(b, common, least), "k1 long, k2 long, k3 long, a long")
    found = stored(found.groupBy("k1", "k2", "k3").agg(F.sum("a").alias("a")).where(F.col("a") >= least))

    def word(i: int) -> DataFrame:
        names = [F.col("word").alias(f"w{i}"), F.col("n").alias(f"n{i}")] + [F.col("lang")] * (i == 1)
        return words.where(F.col("n") >= least).select(F.col("key").alias(f"k{i}"), *names)

    def pair(i: int) -> DataFrame:
        return pairs.select(F.col("k1").alias(f"k{i}"), F.col("k2").alias(f"k{i + 1}"), F.col("a").alias(f"a{i}"))

    pairs, triples = found.where("k3 = 0").drop("k3"), found.where("k3 != 0")
    longer = triples.select("k1", "k2", "a").unionAll(triples.select("k2", "k3", "a")).groupBy("k1", "k2").agg(
        F.max("a").alias("longer"))
    own = pairs.join(longer, ["k1", "k2"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    own = own.join(word(1), "k1").join(word(2), "k2").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"),
        _score("a", "n1", "n2").alias("score"))
    three = triples.join(pair(1), ["k1", "k2"]).join(pair(2), ["k2", "k3"]).join(word(1), "k1").join(word(2), "k2").join(word(3), "k3")
    three = three.withColumns({"s1": _score("a", "n1", "a2"), "s2": _score("a", "a1", "n3")})
    second = F.col("s2") < F.col("s1")
    three = three.select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", F.when(second, F.col("a1")).otherwise(F.col("n1")).alias("l"),
        F.when(second, F.col("n3")).otherwise(F.col("a2")).alias("r"), F.least("s1", "s2").alias("score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.unionByName(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
