"""Reject repetitive or incompressible texts by how well they compress.

Text that shrinks far more under zstandard than others of its length repeats itself;
text that hardly shrinks is encoded data or noise. Short texts always compress worse, so
each band of lengths has its own limits, fitted to the ratios of all texts of the corpus. Fixed chunks are measured too: they
find a long document most of which is repetition although the whole looks average.

Alongside the verdict come counts that quality filters use: words, symbols, repeated
lines, and words in repeated three-word windows.

Edge cases: a null text has no words and fails; repeated rows are judged alike; any
length is measured whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Limits lie beyond the ratios that bound the middle nine tenths of a band, by these factors.
OUTER_SHARE, BELOW, ABOVE = 0.05, 1.25, 1.5
#: Limits for a band without texts. In any band they weigh as much as this many texts.
ASSUMED, ASSUMED_TEXTS = (1.0, 4.0), 50
#: The band of chunks; that of a whole text is the number of binary digits of its length.
CHUNKS = 0
CHUNK_BYTES = 4096
#: A text fails if more than this share of its chunks lies outside the limits of chunks.
MAX_BAD_CHUNKS = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"
#: The characters that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "band:int,ratio:double,chunks:array<double>,base_failed:boolean>")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs at least twice, its first occurrence included."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) >= 2_000_000:  # three codes would no longer fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
    windows = pairs[:-1] * len(codes) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(words), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        repeated[starts + shift] = True
    return int(repeated.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``RESULT`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    counts = (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
              repeated_lines(text), repeated_words(words))
    base_failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
    if not data:
        return (*counts, None, None, [], base_failed)
    # The rest after the last full chunk counts as a chunk if it is at least half as long.
    starts = range(0, max(1, len(data) - CHUNK_BYTES // 2 + 1), CHUNK_BYTES)
    chunks = [data[s:s + CHUNK_BYTES] for s in starts] if len(data) > CHUNK_BYTES else []
    ratios = [len(part) / len(compressor.compress(part)) for part in (data, *chunks)]
    return (*counts, len(data).bit_length(), ratios[0], ratios[1:], base_failed)


def _measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=3)
    names = [*FIELDS, "band", "ratio", "chunks", "base_failed"]
    kinds = [*[pa.int64()] * 5, pa.int32(), pa.float64(), pa.list_(pa.float64()), pa.bool_()]
    for texts in batches:
        columns = list(zip(*(measure(t.as_py(), compressor) for t in texts))) or [()] * len(names)
        yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def text_quality(text: Column | str) -> Column:
    """A struct of counts, ``base_failed`` and the compression ratios of the whole and of its chunks for each text."""
    return F.arrow_udf(_measured, RESULT)(text)


def fit_limits(texts: DataFrame, quality: str = "quality") -> dict[int, tuple[float, float]]:
    """The lowest and highest ratio of each band, from a column of :func:`text_quality`. Texts that fail the base rules don't count.

    Ratios are rounded, so Spark keeps a bounded number of counts per band; there are no more bands than binary digits."""
    q = F.col(quality)
    whole = F.array(F.struct(q["band"].alias("band"), q["ratio"].alias("ratio")))
    parts = F.transform(q["chunks"], lambda ratio: F.struct(F.lit(CHUNKS).alias("band"), ratio.alias("ratio")))
    ratios = texts.where(~q["base_failed"]).select(F.inline(F.concat(whole, parts)))
    bands = ratios.groupBy("band").agg(
        F.count("*").alias("n"), F.percentile(F.round(F.least("ratio", F.lit(100.0)), 2), [OUTER_SHARE, 1 - OUTER_SHARE]).alias("outer"))

    def mixed(fitted: float, assumed: float, n: int) -> float:
        return (fitted * n + assumed * ASSUMED_TEXTS) / (n + ASSUMED_TEXTS)

    return {r.band: (mixed(r.outer[0] / BELOW, ASSUMED[0], r.n), mixed(r.outer[1] * ABOVE, ASSUMED[1], r.n)) for r in bands.collect()}


def bad_chunks(quality: Column, limits: dict[int, tuple[float, float]]) -> Column:
    """The share of a text's chunks outside the limits."""
    low, high = limits.get(CHUNKS, ASSUMED)
    return F.size(F.filter(quality["chunks"], lambda r: ~r.between(low, high))) / F.greatest(F.size(quality["chunks"]), F.lit(1))


def is_kept(quality: Column, limits: dict[int, tuple[float, float]]) -> Column:
    """Whether a text passes the base rules and compresses like others of its length."""
    low, high = F.lit(ASSUMED[0]), F.lit(ASSUMED[1])
    for band, (least, most) in limits.items():
        low, high = (F.when(quality["band"] == band, value).otherwise(rest) for value, rest in ((least, low), (most, high)))
    return ~quality["base_failed"] & F.coalesce(quality["ratio"].between(low, high), F.lit(False)) & (
        bad_chunks(quality, limits) <= MAX_BAD_CHUNKS)
