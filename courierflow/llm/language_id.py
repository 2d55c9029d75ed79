"""Name the language of a text by the character n-grams that each language is known to use.

A Bloom filter is cut into slices, one bit per language in every cell, so a single
lookup returns all languages that know an n-gram. For each text the hits per language
are counted, corrected for the false positives that the filling of its slice makes likely,
and the language with the largest share wins.

The filters are fitted on a bounded sample of labelled rows (``SAMPLE_PER_LANGUAGE``);
every text is judged whole.

Edge cases: a text that is null or has no letter is ``und`` with score 0; with no labelled
row everything is ``und``; a text too short for any known n-gram gets the most frequent language with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.ngrams import distinct_grams, grams_of, prepared, slices_of

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 3000
#: A language knows an n-gram that is in this share of its sampled texts, and in at least two.
MIN_SHARE = 0.002
#: With fewer texts than this, a language also knows the n-grams of a single one.
FEW_TEXTS = 10
#: It also needs this part of the share that the n-gram has in the language that uses it most.
MIN_RELATIVE_SHARE = 0.1
#: Texts whose n-grams are gathered before they are counted.
TEXTS_AT_ONCE = 1000
CELL_BITS = 21
HASHES = ((0x9E3779B97F4A7C15, 64 - CELL_BITS), (0xC2B2AE3D27D4EB4F, 64 - CELL_BITS), (0x165667B19E3779F9, 64 - CELL_BITS))


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams ^ (grams >> np.uint64(29))
    return [(mixed * np.uint64(m)) >> np.uint64(s) for m, s in HASHES]


@dataclass
class LanguageFilters:
    """``cells`` holds one bit per language, eight languages to a byte."""

    languages: list[str]
    cells: np.ndarray
    false_positive: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, known_by: np.ndarray) -> LanguageFilters:
        """``known_by``: for each n-gram the index of one language that knows it."""
        cells = np.zeros((-(-len(languages) // 8) or 1, 1 << CELL_BITS), np.uint8)
        for i in range(len(languages)):
            for cell in _cells(grams[known_by == i]):
                cells[i // 8, cell] |= np.uint8(1 << i % 8)
        filled = np.array([((cells[i // 8] >> i % 8) & 1).mean() for i in range(len(languages))])
        return cls(languages, cells, filled ** len(HASHES))

    def hits(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Corrected share of each text's n-grams that each language knows; texts begin at ``starts``."""
        lookups = _cells(grams)
        lengths = np.diff(np.append(starts, len(grams)))
        shares = np.empty((len(starts), len(self.languages)))
        for k, row in enumerate(self.cells):
            masks = row[lookups[0]] & row[lookups[1]] & row[lookups[2]]
            for i in range(8 * k, min(8 * k + 8, len(self.languages))):
                counts = np.add.reduceat((masks >> np.uint8(i % 8)) & np.uint8(1), starts, dtype=np.int64)
                rate = self.false_positive[i]
                shares[:, i] = np.maximum(0, counts / lengths - rate) / max(1 - rate, 1e-9)
        return shares

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """Language, its part of all languages' hits, and the share of n-grams it knows."""
        out = [(UNKNOWN, 0.0, 0.0)] * len(texts)
        worded = [i for i, t in enumerate(texts) if self.languages and t and any(map(str.isalpha, t))]
        for group in slices_of(worded, texts):
            grams, starts = grams_of([prepared(texts[i]) for i in group])
            for i, shares in zip(group, self.hits(grams, starts)):
                best = int(shares.argmax())
                out[i] = (self.languages[best], float(shares[best] / max(shares.sum(), 1e-9)), float(shares[best]))
        return out


def fit_language_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Learn from about ``sample_per_language`` rows of each language, chosen by a hash of the id."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    if not languages:
        return LanguageFilters.build([], np.empty(0, np.uint64), np.empty(0, np.int64))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    part = F.create_map(*[F.lit(x) for name in languages for x in (name, sample_per_language / sizes[name])])
    index = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    sample = rows.where(draw < part[F.col("lang")]).select(index[F.col("lang")].alias("language"), "text")
    counts = sample.mapInArrow(_texts_by_gram, "language int, gram bigint, texts bigint")
    sampled = {i: min(sizes[name], sample_per_language) for i, name in enumerate(languages)}
    size = F.create_map(*[F.lit(x) for pair in sampled.items() for x in pair])
    shares = (
        counts.groupBy("gram", "language").agg(F.sum("texts").alias("texts"))
        .withColumn("share", F.col("texts") / size[F.col("language")])
        .where(((F.col("texts") >= 2) | (size[F.col("language")] < FEW_TEXTS)) & (F.col("share") >= MIN_SHARE))
    )
    # At most one entry per language meets in a row. An n-gram seen once takes none from other languages.
    known = shares.groupBy("gram").agg(
        F.coalesce(F.max(F.when(F.col("texts") >= 2, F.col("share"))), F.lit(0.0)).alias("top"),
        F.collect_list(F.struct("language", "share")).alias("users"))
    known = known.select("gram", F.explode("users").alias("user"), "top").where(
        F.col("user.share") >= MIN_RELATIVE_SHARE * F.col("top")).select("gram", "user.language")
    table = known.toArrow()
    grams = table.column("gram").to_numpy().view(np.uint64)
    return LanguageFilters.build(languages, grams, table.column("language").to_numpy())


def _texts_by_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.asarray(batch.column("language"))
        texts = batch.column("text").to_pylist()
        for language in np.unique(languages):
            own = [t for t, code in zip(texts, languages) if code == language]
            for s in range(0, len(own), TEXTS_AT_ONCE):
                grams, counts = distinct_grams(own[s:s + TEXTS_AT_ONCE])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(grams), language, np.int32)), pa.array(grams.view(np.int64)),
                     pa.array(counts)], ["language", "gram", "texts"])


def predicted_language(text: Column | str, filters: LanguageFilters) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``coverage`` (share of n-grams the language knows)."""
    # The filters have a fixed number of cells, so what is broadcast does not grow with the data.
    shared = SparkSession.active().sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang:string,score:double,coverage:double>")
    def predict(texts: pa.Array) -> pa.Array:
        rows = list(zip(*shared.value.predict(texts.to_pylist()))) or [()] * 3
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(rows, (pa.string(), pa.float64(), pa.float64()))],
            ["lang", "score", "coverage"])

    return predict(text)

