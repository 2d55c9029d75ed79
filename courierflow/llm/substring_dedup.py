"""Remove passages that already stand earlier in the corpus, to the byte.

Every string of ``LENGTH`` bytes that occurs before, in a document with a smaller id or further up in the same
one, is cut out. This is what a suffix array of the corpus would show, whose groups of equal beginnings are found here by
bucket-pointer refinement: suffixes are put into buckets by their first bytes, and buckets are refined by
the bucket identifiers of later offsets, which double the length they stand for each time. Identifiers are
hashes of the bytes, so tasks agree on them without exchanging any.

Sorting every suffix would multiply the data. Instead each string is represented by its anchor, the
``GRAM`` bytes in it with the smallest hash: equal strings have equal anchors, and neighbouring strings share
one. The strings of an anchor are a run; runs with equal bytes repeat as a whole, and only runs that share
their anchor but differ elsewhere are refined string by string.

Strings are told apart by 64-bit hashes. Edge cases: null texts are empty; texts shorter than ``LENGTH`` stay
whole; rows that repeat an id and its text do not count as earlier than each other; rows with one id and different texts
are separate documents, in the order of a hash; null ids come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.batches import small_batches
from courierflow.llm.hashing import mixed, part_hashes, prefix_sums
from courierflow.llm.scratch import stored

LENGTH = 100
GRAM = 24
#: Bytes handled at once; a longer text is handled in overlapping pieces.
PIECE_BYTES = 1 << 20
#: Bytes of contexts that a task refines together, unless one anchor has more.
TASK_BYTES = 1 << 20
#: Anchors with more runs than this are refined with one row per string.
MANY_CONTEXTS = 50_000
_AT = np.uint64((1 << 21) - 1)


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from every offset."""
    starts = np.arange(len(sums) - size)
    return part_hashes(sums, starts, starts + size)


def anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """For every offset the place of the smallest of the next ``span`` hashes, the leftmost of equal ones."""
    least = grams & ~_AT | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    return (least & _AT).astype(np.int64)


def runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one anchor: anchor's hash, hash of the run's bytes, first offset, number of strings."""
    for at in range(0, max(1, len(data) - length + 1), PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES + length - 1]
        if len(piece) < length:
            return
        sums = prefix_sums(piece)
        grams = gram_hashes(sums, gram)
        anchor = anchors(grams, length - gram + 1)
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        ends = np.append(starts[1:], len(anchor))
        place = anchor[starts]
        content = part_hashes(sums, starts, ends + length - 1) + (place - starts).astype(np.uint64)
        yield grams[place], mixed(content), starts + at, ends - starts


def refined_buckets(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Bucket of the ``length`` bytes from every offset, refined from buckets of a quarter of the length."""
    quarter = length // 4
    bucket = gram_hashes(prefix_sums(data), quarter)
    for step in (quarter, 2 * quarter):
        # A bucket is split by the bucket of the suffix ``step`` bytes later; the new buckets serve the next step.
        bucket = mixed(bucket[:-step] * np.uint64(0x9E3779B97F4A7C15) + bucket[step:])
    rest = length - 4 * quarter
    if rest:
        bucket = mixed(bucket[:-rest] * np.uint64(0x9E3779B97F4A7C15) + bucket[rest:])
    return bucket


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the spans."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(s) for s in out]


def _rows(parts: list[tuple], names: list[str], batch: pa.RecordBatch, repeated: list[str]) -> pa.RecordBatch:
    """``parts``: a row of ``batch`` and arrays of equal length; the ``repeated`` columns are taken from the row."""
    rows = pa.array(np.concatenate([np.full(len(p[1]), p[0]) for p in parts]))
    own = [np.concatenate([p[k] for p in parts]) for k in range(1, len(parts[0]))]
    own = [pa.array(a.view(np.int64) if a.dtype == np.uint64 else a) for a in own]
    return pa.RecordBatch.from_arrays([*own, *(batch.column(c).take(rows) for c in repeated)], [*names, *repeated])


def _schema(docs: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)


def spread_repeats(anchor: np.ndarray, content: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Mark runs that repeat an earlier one of their document with content 0, and give them an anchor of their own.

    They are known to repeat, so they need not meet all other runs of a frequent anchor.
    """
    key = mixed(anchor) + content
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return np.where(again, mixed(key + at.view(np.uint64)), anchor), np.where(again, np.uint64(0), content), at


def _run_rows(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run; ``at`` holds its first offset and, in the last seven bits, how many strings follow from it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = [(i, *spread_repeats(anchor, content, start.astype(np.int64) << 7 | strings))
                     for i, text in enumerate(batch.column("text"))
                     for anchor, content, start, strings in runs(np.frombuffer((text.as_py() or "").encode(), np.uint8))]
            if parts:
                yield _rows(parts, ["anchor", "content", "at"], batch, keys)

    return docs.mapInArrow(split, f"anchor bigint, content bigint, at bigint, {_schema(docs, keys)}")


def _contexts(docs: DataFrame, open_runs: DataFrame, keys: list[str]) -> DataFrame:
    """The bytes of the runs that are still open."""
    wanted = open_runs.groupBy(keys).agg(F.collect_list(F.struct("anchor", "at")).alias("runs"))
    texts = _joined(docs, wanted, keys, "inner").select(*keys, "text", "runs")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for i, (text, found) in enumerate(zip(batch.column("text"), batch.column("runs"))):
                data, found = text.as_py().encode(), found.values
                starts = found.field("at").to_numpy() >> 7
                ends = starts + (found.field("at").to_numpy() & 127) + LENGTH - 1
                repeated = [batch.column(k).take(pa.array(np.full(len(starts), i))) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [found.field("anchor"), pa.array(starts), pa.array([data[a:b] for a, b in zip(starts, ends)]),
                     *repeated], ["anchor", "start", "bytes", *keys])

    return texts.mapInArrow(take, f"anchor bigint, start bigint, bytes binary, {_schema(docs, keys)}")


def _joined(docs: DataFrame, other: DataFrame, keys: list[str], how: str) -> DataFrame:
    other = other.withColumnsRenamed({k: f"{k}_of" for k in keys})
    return docs.join(other, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys], how)


def repeats_among(contexts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ranges of each context whose strings occur in an earlier one: its number, first offsets and ends."""
    data = np.frombuffer(b"".join(contexts), np.uint8)
    bounds = np.cumsum([0, *map(len, contexts)])
    counts = np.diff(bounds) - LENGTH + 1
    starts = np.repeat(bounds[:-1] - np.cumsum([0, *counts[:-1]]), counts) + np.arange(counts.sum())
    buckets = refined_buckets(data)[starts]
    order = np.argsort(buckets, kind="stable")
    again = np.zeros(len(buckets), bool)
    again[order[1:]] = buckets[order[1:]] == buckets[order[:-1]]
    # Ranges end where the flag changes or a context ends.
    owner = np.repeat(np.arange(len(contexts)), counts)
    change = np.concatenate([[True], (again[1:] != again[:-1]) | (owner[1:] != owner[:-1]), [True]])
    edges = np.flatnonzero(change)
    first, last = edges[:-1][again[edges[:-1]]], edges[1:][again[edges[:-1]]] - 1
    local = starts - bounds[owner]
    for i, a, b in zip(owner[first].tolist(), local[first].tolist(), (local[last] + LENGTH).tolist()):
        yield i, a, b


def _refined(contexts: DataFrame, keys: list[str]) -> DataFrame:
    """Repeated ranges of contexts. All contexts of an anchor meet in one task, in the order of the corpus."""
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []

        def resolved() -> pa.RecordBatch:
            found = list(repeats_among([r["bytes"] for r in rows])) if rows else []
            own = pa.array([i for i, _, _ in found], pa.int64())
            starts = np.array([rows[i]["start"] for i, _, _ in found], np.int64)
            values = [pa.array(starts + np.array([f[k] for f in found], np.int64)) for k in (1, 2)]
            ids = [pa.array([r[k] for r in rows], kinds[k]).take(own) for k in keys]
            return pa.RecordBatch.from_arrays([*values, *ids], ["start", "end", *keys])

        size, last, kinds = 0, None, {}
        for batch in small_batches(batches):
            kinds = {k: batch.schema.field(k).type for k in keys}
            for row in batch.to_pylist():
                place = [row["anchor"], row["start"], *(row[k] for k in keys)]
                if place == last:  # the row of a document that occurs twice
                    continue
                if size > TASK_BYTES and row["anchor"] != last[0]:
                    yield resolved()
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row["bytes"]), place
        if rows:
            yield resolved()

    schema = f"start bigint, end bigint, {_schema(contexts, keys)}"
    return contexts.repartition("anchor").sortWithinPartitions("anchor", *keys, "start").mapInArrow(refine, schema)


def _refined_by_rows(contexts: DataFrame, keys: list[str]) -> DataFrame:
    """The same for anchors with very many contexts: one row per string, so that buckets are spread over tasks."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = []
            for i, (data, start) in enumerate(zip(batch.column("bytes"), batch.column("start"))):
                buckets = refined_buckets(np.frombuffer(data.as_py(), np.uint8))
                parts.append((i, buckets, start.as_py() + np.arange(len(buckets))))
            if parts:
                yield _rows(parts, ["bucket", "start"], batch, keys)

    rows = contexts.mapInArrow(expand, f"bucket bigint, start bigint, {_schema(contexts, keys)}")
    place = f"struct({', '.join(keys)}, start)"
    first = rows.groupBy("bucket").agg(F.min(F.expr(place)).alias("first"))
    return rows.join(first, "bucket").where(f"first < {place}").selectExpr("start", f"start + {LENGTH} AS end", *keys)


def _repeated_spans(docs: DataFrame, keys: list[str]) -> DataFrame:
    """For each document the byte ranges that stand earlier in the corpus."""
    place = f"struct({', '.join(keys)}, at)"
    rows = _run_rows(docs, keys).selectExpr(
        "*", f"content = 0 OR min({place}) OVER (PARTITION BY anchor, content) < {place} AS again",
        "min(content) OVER (PARTITION BY anchor) < max(content) OVER (PARTITION BY anchor) AS differ",
        f"count(*) OVER (PARTITION BY anchor) > {MANY_CONTEXTS} AS frequent")
    rows = stored(rows.where("again OR differ").drop("content", "differ"))
    start = "shiftright(at, 7)"
    spans = rows.where("again").selectExpr(f"{start} AS start", f"{start} + (at & 127) - 1 + {LENGTH} AS end", *keys)
    spans = spans.union(_refined(_contexts(docs, rows.where("NOT again AND NOT frequent"), keys), keys))
    frequent = rows.where("NOT again AND frequent")
    if not frequent.isEmpty():
        spans = spans.union(_refined_by_rows(_contexts(docs, frequent, keys), keys))
    # Ranges come from disjoint runs, so a document has no more of them than bytes.
    return spans.groupBy(keys).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for text, found in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            cuts = merged([(s["start"], s["end"]) for s in found.as_py() or ()])
            edges = [0, *(x for cut in cuts for x in cut), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(cuts), kept))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``.

    A cut may fall within a character, so the rest is binary.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    unique = docs.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
    keys = ["id"] if unique else ["id", "version"]
    docs = docs if unique else docs.withColumn("version", F.xxhash64("text"))
    # One plan, so that the texts are shuffled once for both joins.
    found = _joined(docs, _repeated_spans(docs, keys), keys, "left")
    return found.select("id", "text", "spans").mapInArrow(
        _cut, f"{_schema(docs, ['id'])}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
