"""Group documents whose sets of word runs overlap by a given Jaccard similarity.

Two sets that are similar enough differ in few elements. The universe of elements is split by a
hash into more segments than two linked sets may differ in, so at least one segment of theirs is equal:
the pigeonhole principle. The number of segments depends on a band of set sizes; a set also takes part
in the next band if a partner may lie there.

A set only needs as many segments as it may differ in, plus one. Segments that no other set has cost
nothing, so a set with enough of those has no partner and is done. The others use their least frequent
segments. Sets that share one of these form families, in which similarities are verified exactly.

A family too large for one task is first compared with a central member. By the triangle inequality only
few members can then still have an unseen link, and only those are compared with each other, in
blocks of bounded size. This finds all groups without writing all pairs of a group.

Most documents resemble no other one. To spare them the segments, a sketch of 30 to 60 hashed elements per
set is compared first: linked sets share four fifths of them on average, and the chance that
they share less than ``MIN_SHARED`` is below one in ten billion.

Sets and elements are told apart by 64-bit hashes. Edge cases: a null text or one without words is an empty set,
linked with nothing; copies of one set form a group; ids may repeat or be null, and every row gets a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.llm.components import connected_components
from courierflow.llm.hashing import mixed, shingle_sets
from courierflow.llm.ngrams import slices_of
from courierflow.llm.scratch import stored

WORDS = 5
#: Similarity in percent from which two sets are linked.
PERCENT = 80
#: The largest set of a band is so many times as large as the smallest.
BAND = 2.0
#: Sets up to this size have a segment for every element.
SMALL = 24
#: Sets up to this size are compared with all their elements, larger ones with half of these at least.
SKETCH = 64
#: Part of its sketch that a set must share with others.
MIN_SHARED = 0.2
#: Elements that one task compares with each other.
BLOCK_ELEMENTS = 1_000_000
CENTER_ROUNDS = 4


def text_sets(texts: list[str | None], words: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """Index and hashed word runs of each text with a word; A to Z count as lower case."""
    for group in slices_of([i for i, t in enumerate(texts) if t], texts):
        # bytes.lower changes ASCII letters only.
        for i, elements in zip(group, shingle_sets([texts[i].encode().lower() for i in group], words)):
            if len(elements):
                yield i, elements


def set_key(elements: np.ndarray) -> int:
    """A signed 64-bit name for a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64))


def most_different(size: float, other: float, percent: int) -> int:
    """Elements that lie in only one of two linked sets of these sizes, at most."""
    return int((100 - percent) * (size + other) / (100 + percent) + 1e-9)


def band_of(size: float) -> int:
    return int(np.log(size) / np.log(BAND) + 1e-9)


def sketches(elements: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Level and elements: those whose hash ends in as many zero bits as the level says.

    The level rises with the size of the set. A set whose smaller partner may be one level lower has two sketches.
    """
    size = len(elements)
    for level in sorted({max(0, int(np.ceil(np.log2(s / SKETCH)))) for s in (size, max(1, size * percent / 100))}):
        yield level, elements[elements & np.uint64((1 << level) - 1) == 0]


def segments(elements: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """For each band that a set takes part in: its number, names of segments, and how many of these are needed.

    Band 0 has a segment for every element. It is for small sets, and for larger ones
    that fall into too few segments.
    """
    size, top = len(elements), 100 * len(elements) / percent
    alone = size <= SMALL
    if top > SMALL:
        for band in range(band_of(size), band_of(top) + 1):
            largest = BAND ** (band + 1)
            needed = most_different(size, min(top, largest), percent) + 1
            count = int(1.05 * most_different(largest, largest, percent)) + 5
            place = mixed(elements) % np.uint64(count)
            order = np.argsort(place, kind="stable")
            place = place[order]
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            names = np.add.reduceat(mixed(elements[order] ^ np.uint64(0xA5A5A5A5)), starts)
            names = mixed(names + place[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))
            yield band + 1, names, needed
            alone |= len(names) < needed
    if alone:
        yield 0, elements, most_different(size, top, percent) + 1


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """id, size and key of the set of every document; the key is null without a word."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [0] * len(batch), [None] * len(batch)
            for i, elements in text_sets(batch.column("text").to_pylist(), words):
                sizes[i], keys[i] = len(elements), set_key(elements)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["id", "n", "key"])

    return docs.mapInArrow(summarise, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, key bigint")


def _sketched(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per sketched element of each distinct set; copies within a task are skipped."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for _, elements in text_sets(batch.column("text").to_pylist(), words):
                key = set_key(elements)
                if key in done:
                    continue
                done.add(key)
                for level, chosen in sketches(elements, percent):
                    values = (mixed(chosen + np.uint64(level)).view(np.int64), np.int64(key), np.int8(level),
                              np.int32(len(chosen)))
                    for column, value in zip(columns, values):
                        column.append(np.broadcast_to(value, len(chosen)))
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in columns], ["element", "key", "level", "size"])

    return docs.mapInArrow(sketch, "element bigint, key bigint, level tinyint, size int")


def _segmented(sets: DataFrame, percent: int) -> DataFrame:
    """One row per segment of each set."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for key, elements in zip(batch.column("key").to_pylist(), batch.column("elements")):
                for band, names, needed in segments(elements.values.to_numpy().view(np.uint64), percent):
                    values = names.view(np.int64), np.int64(key), np.int16(band), np.int32(len(names) - needed)
                    for column, value in zip(columns, values):
                        column.append(np.broadcast_to(value, len(names)))
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in columns], ["segment", "key", "band", "spare"])

    return sets.select("key", "elements").mapInArrow(split, "segment bigint, key bigint, band smallint, spare int")


#: Rows whose ``{0}`` occurs with more than one key. Copies in different tasks have one key.
_SHARED = "min(key) OVER (PARTITION BY {0}) < max(key) OVER (PARTITION BY {0})"


def _candidates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Keys of the sets whose sketches overlap enough with others."""
    rows = _sketched(docs, words, percent).withColumn("shared", F.expr(_SHARED.format("element")))
    rows = rows.where("shared").groupBy("key", "level", "size").agg(F.countDistinct("element").alias("n"))
    return rows.where(F.col("n") >= MIN_SHARED * F.col("size")).select("key").distinct()


def _elements(docs: DataFrame, summaries: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """The elements of the sets with these keys, each taken from one of its documents."""
    owners = summaries.join(keys, "key").groupBy("key").agg(F.min("id").alias("owner"))
    texts = docs.join(owners, F.col("id").eqNullSafe(F.col("owner"))).select("key", "text")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("key").to_pylist()
            found = [(wanted[i], e) for i, e in text_sets(batch.column("text").to_pylist(), words)
                     if set_key(e) == wanted[i]]  # ids may repeat with other texts
            sizes = [len(e) for _, e in found]
            values = np.concatenate([e for _, e in found]).view(np.int64) if found else np.empty(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), pa.array(sizes, pa.int64()), lists],
                ["key", "n", "elements"])

    return texts.mapInArrow(expand, "key bigint, n bigint, elements array<bigint>").dropDuplicates(["key"])


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``key``, ``family`` and ``support`` (how much of a set is shared) of the sets that may be linked."""
    rows = _segmented(sets, percent).withColumn("shared", F.expr(_SHARED.format("segment")))
    rows = rows.withColumn("users", F.expr("count(*) OVER (PARTITION BY segment)")).where("shared")
    # ``spare`` segments may be left out. Unshared ones are used first, then the least frequent.
    ranked = stored(rows.selectExpr(
        "segment", "key", "spare", "users", "count(*) OVER (PARTITION BY key, band) AS shared",
        "row_number() OVER (PARTITION BY key, band ORDER BY users DESC, segment) AS place").where("shared > spare"))
    used = ranked.where("place > spare").select("segment").distinct()
    members = ranked.join(used, "segment")
    centers = members.groupBy("segment").agg(F.min("key").alias("center"))
    found = connected_components(members.join(centers, "segment").select("key", "center").distinct())
    roots = found.select("root").distinct().select(F.col("root").alias("key"), F.col("root").alias("family"))
    support = ranked.groupBy("key").agg(F.sum("users").alias("support"))
    return found.toDF("key", "family").union(roots).join(support, "key")


def _distance(a: str, b: str) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 1 - common / (F.size(a) + F.size(b) - common)


def _compare_with_centers(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between each family's best supported member and the others, and the members that may have more.

    The Jaccard distance is a metric: two linked members' distances from the center differ by the linking
    distance at most. Links among members that are linked with the center add nothing.
    """
    reach = 1 - percent / 100
    centers = members.groupBy("family").agg(
        F.max_by(F.struct("key", "elements"), F.struct("support", "n", "key")).alias("center"))
    compared = members.join(centers, "family").where(F.col("key") != F.col("center.key"))
    compared = stored(compared.select("family", "key", "n", "support", "elements", F.col("center.key").alias("center"),
                                      _distance("elements", "center.elements").alias("d")))
    linked = F.col("d") <= reach + 1e-12
    nearest = compared.where(~linked).groupBy("family").agg(F.min("d").alias("nearest"))
    rest = compared.join(nearest, "family").where(~linked | (F.col("d") >= F.col("nearest") - reach - 1e-9))
    return compared.where(linked).select("key", "center"), rest.select(members.columns)


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are connected by similarity, found without comparing all pairs.

    Elements have lists of their sets, so one set is compared with all others at once. Members of the
    largest group need no comparison of their own: every other set is compared with them.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    group, waiting, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    while True:
        left = np.flatnonzero(waiting)
        counts = np.bincount(group[left], minlength=len(sets))
        others = left[group[left] != counts.argmax()]
        if not len(others):
            return links
        pivot = int(others[0])
        waiting[pivot] = False
        first, last = (np.searchsorted(elements, sets[pivot], side=side) for side in ("left", "right"))
        spans = last - first
        places = np.repeat(first - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        near = np.flatnonzero(waiting & (100 * common >= percent * (sizes + sizes[pivot] - common)))
        for other in near.tolist():
            if group[other] != group[pivot]:
                links.append((pivot, other))
                group[group == group[other]] = group[pivot]


def _compare_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links within each family; large families are cut into blocks, and every two blocks meet in one task."""
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "family").withColumn("own", own).select(
        "family", "key", "elements", "own", F.explode(F.expr("sequence(0, int(blocks) - 1)")).alias("other"))

    def link(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        sets = [e.values.to_numpy() for e in table.column("elements")]
        links = np.array(linked_sets(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"key": keys[links[:, 0]], "center": keys[links[:, 1]]})

    pair = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return placed.select("family", "key", "elements", *pair).groupBy("family", "low", "high").applyInArrow(
        link, "key bigint, center bigint")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    members = stored(_families(sets, percent).join(sets, "key").select("family", "key", "n", "support", "elements"))
    links = []
    for _ in range(CENTER_ROUNDS):
        large = members.groupBy("family").agg(F.sum("n").alias("total")).where(F.col("total") > BLOCK_ELEMENTS)
        large = stored(large.select("family"))
        if large.isEmpty():
            break
        found, rest = _compare_with_centers(members.join(large, "family"), percent)
        links.append(found)
        members = stored(members.join(large, "family", "left_anti").unionByName(rest))
    links.append(_compare_in_blocks(members, percent))
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id``, ``n`` (elements of its set), ``key`` (of the set; null if empty) and
    ``component``, the smallest id that it reaches through links, its own included."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    summaries = stored(_summaries(docs, words))
    keys = stored(_candidates(docs, words, percent))
    sets = stored(_elements(docs, summaries, keys, words))
    groups = connected_components(_links(sets, percent)).toDF("node", "root")
    named = summaries.join(groups, F.col("key") == F.col("node"), "left").select(
        "id", "n", "key", F.coalesce("root", "key").alias("group"))
    least = named.where("key IS NOT NULL").groupBy("group").agg(F.min("id").alias("component"))
    return named.join(least, "group", "left").select(
        "id", "n", "key", F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))
