"""Score texts for toxicity after undoing the disguises that hide words from filters.

Writers hide words by swapping letters for digits and signs, by spacing letters out, and
by repeating them. Each disguised token becomes a lattice of the letters it may stand for, and a
Viterbi search under a character language model of the whole corpus picks the likeliest word. The
restored text is then scored by character n-grams that labelled toxic texts contain and others hardly do.

The n-grams are learned from a bounded sample of labelled rows (``SAMPLE_ROWS``); the language model
counts every text. Edge cases: null and empty texts get the score of a text without any evidence; with
no labelled row every score is 0; texts are scored whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.ngrams import grams_of, letters_only, slices_of

SAMPLE_ROWS = 30_000

#: Signs that stand for letters, with the letters they may be.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}

# Symbols of the language model: 0 is anything between words, 1 to 26 are a to z, 27 is any other letter.
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 27 if b >= 128 else 0 for b in range(256)], np.uint8)
_ORDER = 28
_LETTER, _SIGN = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[_SYMBOL > 0] = _LETTER
_KIND[[ord(c) for c in DISGUISES]] = _SIGN
#: Signs that stand for letters at the end of a word too; the others are punctuation there.
_FINAL = np.zeros(256, bool)
_FINAL[[ord(c) for c in DISGUISES if c not in "!|*"]] = True
_SPACED = re.compile(rb"(?<![a-z\x80-\xff])(?:[a-z0-9@$!|+*][ ._-]){3,}[a-z0-9@$!|+*](?![a-z\x80-\xff])")


@dataclass
class CharacterModel:
    """Log probabilities of a symbol after the two before it."""

    log: np.ndarray
    seen: dict[bytes, bytes] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, trigrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        table = np.full(_ORDER ** 3, 0.1)
        table[trigrams] += counts
        table = table.reshape(_ORDER, _ORDER, _ORDER)
        return cls(np.log(table / table.sum(axis=2, keepdims=True)))

    def decode(self, token: bytes) -> bytes:
        """The likeliest plain word behind a disguised token."""
        if token not in self.seen:
            if len(self.seen) > 200_000:
                self.seen.clear()
            self.seen[token] = self._viterbi(token)
        return self.seen[token]

    def _viterbi(self, token: bytes) -> bytes:
        best = {(0, 0): (0.0, b"")}
        for run in re.finditer(rb"(?s)(.)\1*", token):
            char, length = run[1], len(run[0])
            letters = [c.encode() for c in DISGUISES.get(chr(char[0]), "")] or [char]
            lengths = [length] if length < 3 else [1, 2]
            step: dict[tuple[int, int], tuple[float, bytes]] = {}
            for (a, b), (score, word) in best.items():
                for letter in letters:
                    x, p, q, total = int(_SYMBOL[letter[0]]), a, b, score
                    for n in range(1, max(lengths) + 1):
                        # Every letter earns the mean cost of a letter, so that short readings have no advantage.
                        total += self.log[p, q, x] + math.log(_ORDER)
                        p, q = q, x
                        if n in lengths and (total, word) > step.get((p, q), (-math.inf, b"")):
                            step[p, q] = (total, word + letter * n)
            best = step
        return max((score + self.log[a, b, 0], word) for (a, b), (score, word) in best.items())[1]

    def readings(self, token: bytes) -> bytes:
        """The plain words a token may be: signs at its end are letters, punctuation, or a number after the word."""
        bodies = dict.fromkeys(token.rstrip(signs) for signs in (b"!*|", b"!*+$@|", b"!*+$@|013456789"))
        found = [self.decode(b) for b in bodies if (_KIND[np.frombuffer(b, np.uint8)] == _LETTER).any()]
        return b" ".join(dict.fromkeys(found))

    def restore(self, data: bytes) -> bytes:
        """Lower-case text with its disguised tokens decoded."""
        if len(data) < 3:
            return data
        chars = np.frombuffer(data, np.uint8)
        kind = _KIND[chars]
        letter = kind == _LETTER
        same = chars[1:] == chars[:-1]
        odd = np.flatnonzero((kind[:-1] == _SIGN) & letter[1:])
        long = np.flatnonzero(same[1:] & same[:-1] & letter[2:] & (chars[2:] < 128))
        gap = ~letter
        lone = gap[:-4] & letter[1:-3] & gap[2:-2] & letter[3:-1] & gap[4:] if len(data) > 4 else gap[:0]
        final = np.flatnonzero(letter[:-1] & _FINAL[chars[1:]])
        spots = np.concatenate([odd, long, final])
        if len(spots):
            edges = np.concatenate([[-1], np.flatnonzero(kind == 0), [len(data)]])
            at = np.unique(np.searchsorted(edges, spots, side="right"))
            out, last = [], 0
            for start, end in zip(edges[at - 1] + 1, edges[at]):
                words = self.readings(data[start:end])
                if words:
                    out += [data[last:start], words, b" "]
                    last = end
            data = b"".join(out) + data[last:]
        if lone.any():
            data = _SPACED.sub(lambda m: self.decode(re.sub(rb"[ ._-]", b"", m[0])), data)
        return data


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_ORDER ** 3, np.int64)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for group in slices_of([i for i, t in enumerate(texts) if t], texts):
            data = b"  ".join(letters_only(texts[i].lower().encode()) for i in group)
            s = _SYMBOL[np.frombuffer(b"  " + data + b" ", np.uint8)].astype(np.int32)
            total += np.bincount((s[:-2] * _ORDER + s[1:-1]) * _ORDER + s[2:], minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["trigram", "n"])


def fit_character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Count the letter triples of all texts."""
    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(_trigrams, "trigram bigint, n bigint")
    counts = parts.groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    return CharacterModel.from_counts(counts.column("trigram").to_numpy(), counts.column("n").to_numpy())


@dataclass
class ToxicityModel:
    """N-grams in ascending order with the smoothed share of their texts that are toxic."""

    letters: CharacterModel
    grams: np.ndarray
    share: np.ndarray
    #: Strongest share in a text, ascending, and how likely such a text is toxic.
    strongest: np.ndarray = field(default_factory=lambda: np.zeros(1))
    likelihood: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def __post_init__(self):
        self.cells = np.zeros(1 << 20, bool)
        self.cells[self._cell(self.grams)] = True

    @staticmethod
    def _cell(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return np.interp(self.evidence(texts), self.strongest, self.likelihood)

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """The largest share of toxic texts among those of any known n-gram of a text; 0 without one."""
        out = np.zeros(len(texts))
        if not len(self.grams):
            return out
        for group in slices_of([i for i, t in enumerate(texts) if t], texts):
            grams, starts = grams_of([letters_only(self.letters.restore(texts[i].lower().encode())) for i in group])
            at = np.flatnonzero(self.cells[self._cell(grams)])
            place = np.searchsorted(self.grams, grams[at]).clip(max=len(self.grams) - 1)
            exact = self.grams[place] == grams[at]
            owner = np.searchsorted(starts, at[exact], side="right") - 1
            np.maximum.at(out, np.asarray(group)[owner], self.share[place[exact]])
        return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from about ``sample_rows`` rows of ``labels``, chosen by a hash of the id, and all texts of ``docs``."""
    letters = fit_character_model(docs, text_col)
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    labels = labels.where(F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    counted = labels.agg(F.count("*"), F.sum("toxic")).first()
    rows, toxic = counted[0], counted[1] or 0
    if not toxic:
        return ToxicityModel(letters, np.empty(0, np.uint64), np.empty(0))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    # No more than the sample's rows are broadcast: one id and one flag each.
    sample = F.broadcast(labels.where(draw < sample_rows / rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = np.asarray(batch.column("toxic"))
            texts = batch.column("text").to_pylist()
            for s in range(0, len(texts), 1000):
                found, owners = [], []
                for text, flag in zip(texts[s:s + 1000], flags[s:s + 1000]):
                    plain = letters_only(shared.value.restore(text.lower().encode()))
                    found.append(np.unique(grams_of([plain])[0]) << np.uint64(1) | np.uint64(flag))
                if found:
                    keys, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((keys >> np.uint64(1)).view(np.int64)),
                         pa.array(np.where(keys & np.uint64(1), counts, 0)), pa.array(counts)],
                        ["gram", "toxic", "texts"])

    labelled = texts.join(sample, "id").select("text", "toxic")
    counts = labelled.mapInArrow(occurrences, "gram bigint, toxic bigint, texts bigint")
    rate = toxic / rows
    both = counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    share = F.col("toxic") / F.col("texts")
    # Likelihood ratio of the n-gram's share against the overall rate; the bar rises with the number of
    # n-grams tried, so that rare ones do not pass by chance.
    gain = F.col("texts") * (share * F.log(share / rate) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate)))
                             .otherwise(0.0))
    telling = both.where((F.col("texts") >= 3) & (share > max(0.5, rate))).where(gain > MIN_GAIN).toArrow()
    grams = telling.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    tox, n = telling.column("toxic").to_numpy(), telling.column("texts").to_numpy()
    model = ToxicityModel(letters, grams[order], ((tox + rate) / (n + 1))[order])
    untuned = docs.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = untuned.value.evidence(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("toxic")], ["evidence", "toxic"])

    # One row per text of the bounded sample.
    known = labelled.mapInArrow(evidence, "evidence double, toxic int").toArrow()
    model.strongest, model.likelihood = rising_rates(
        known.column("evidence").to_numpy(), known.column("toxic").to_numpy())
    return model


def rising_rates(x: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the share of hits as a function of ``x`` that never falls."""
    values, place = np.unique(x, return_inverse=True)
    blocks: list[list[float]] = []  # hits, rows, values joined
    for hits, rows in zip(np.bincount(place, hit), np.bincount(place)):
        blocks.append([hits, rows, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    rates = np.repeat([h / n for h, n, _ in blocks], [int(k) for *_, k in blocks])
    return (values, rates) if len(values) else (np.zeros(1), np.zeros(1))


#: Natural logarithm of the odds against chance that an n-gram must reach: about a million n-grams are tried.
MIN_GAIN = math.log(1e6) + 2


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1."""
    # The model's size is bounded by the sample it was fitted on.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()))

    return score(text)
