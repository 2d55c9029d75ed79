"""Mix sources of documents to target weights by entropy balancing.

Every document gets a rate, the number of copies it should have in the mix. Of all rates
that meet a source's target, those nearest to one copy each (least relative entropy) are the
exponential of the document's size times one multiplier per source, cut off at the largest
allowed number of copies. Newton steps on the convex dual find the multipliers; each
step is one aggregation over the table of sizes.

Rates are then rounded: every document has its whole copies, and a hashed draw decides the order in which
documents get one more until the source's target is met; the last one may be taken in part.
All values depend on ids and sizes alone, so runs agree.

What reaches the driver is one row per source. Edge cases: a null text has size 0 and adds nothing; a null
source is a source of its own, listed last; repeated rows count once each; an empty table gives an empty mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from courierflow.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Newton stops when each source's expected words are this near to its target; rounding does the rest.
TOLERANCE = 1e-3
MAX_STEPS = 60
#: Classes of the draw among which the class with the last extra copy is sought.
DRAW_CLASSES = 1 << 14


@dataclass
class Source:
    name: str | None
    size: int
    target: float = 0.0
    multiplier: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    last_class: int = -1
    last_draw: float = -1.0
    last_words: int = 0

    @property
    def full(self) -> bool:
        """The target takes all copies that are allowed."""
        return self.target >= MAX_COPIES * self.size * (1 - 1e-12)


def set_targets(sources: list[Source], weights: tuple[float, ...] = WEIGHTS) -> None:
    """Share the total size by repeating weights; what a source cannot take is shared again among the others."""
    open_, left = {i: weights[i % len(weights)] for i in range(len(sources))}, float(sum(s.size for s in sources))
    while open_:
        total = sum(open_.values())
        above = [i for i, w in open_.items() if left * w / total > MAX_COPIES * sources[i].size]
        for i in above or open_:
            sources[i].target = float(MAX_COPIES * sources[i].size) if above else left * open_[i] / total
        if not above:
            return
        left -= sum(sources[i].target for i in above)
        open_ = {i: w for i, w in open_.items() if i not in above}


def _with_source(rows: DataFrame, sources: list[Source], fields: dict[str, str], kind: str = "double") -> DataFrame:
    """Join values of each source; the table has one row per source."""
    spark = rows.sparkSession
    schema = "mix_source string, " + ", ".join(f"{name} {t}" for name, t in fields.items())
    table = spark.createDataFrame([tuple([s.name, *(getattr(s, n) for n in fields)]) for s in sources], schema)
    return rows.join(table, F.col("source").eqNullSafe(F.col("mix_source")), "left").drop("mix_source")


def _rate() -> Column:
    return F.when(F.col("full"), F.lit(float(MAX_COPIES))).otherwise(
        F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("multiplier") * F.col("words"))))


def solve_multipliers(groups: DataFrame, sources: list[Source]) -> None:
    """Newton steps for all sources at once. ``groups``: source, words and how many documents have them."""
    active = [s for s in sources if s.size and not s.full]
    for _ in range(MAX_STEPS):
        if not active:
            return
        rated = _with_source(groups.where(F.col("words") > 0), active, {"multiplier": "double", "full": "boolean"})
        taken = F.col("documents") * F.col("words") * _rate()
        slope = F.when(_rate() < MAX_COPIES, taken * F.col("words")).otherwise(0.0)
        found = {r["source"]: r for r in rated.where(F.col("multiplier").isNotNull()).groupBy("source")
                 .agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope")).collect()}
        for s in active:
            _step(s, found[s.name])
        active = [s for s in active if abs(found[s.name]["taken"] - s.target) > TOLERANCE * s.target]


def _step(s: Source, at: Row) -> None:
    """One Newton step, halved into the bracket where it would leave it."""
    gap = at["taken"] - s.target
    if abs(gap) <= TOLERANCE * s.target:
        return
    if gap > 0:
        s.high = s.multiplier
    else:
        s.low = s.multiplier
    # In the logarithm of the words taken, the dual is nearly linear even far from the solution.
    step = math.log(s.target / at["taken"]) * at["taken"] / at["slope"] if at["slope"] > 0 else math.inf
    new = s.multiplier + step
    if not s.low < new < s.high:
        if math.isinf(s.low) or math.isinf(s.high):
            new = 2 * s.multiplier or math.copysign(1e-6, -gap)
        else:
            new = (s.low + s.high) / 2
    s.multiplier = float(f"{new:.9g}")  # sums of doubles differ in their last digits from run to run


def _rated(rows: DataFrame, sources: list[Source]) -> DataFrame:
    """Add the rate, its whole copies and the draw: documents with small draws get one more copy first."""
    fields = {"multiplier": "double", "full": "boolean", "last_class": "int", "last_draw": "double",
              "last_words": "bigint", "target": "double", "size": "bigint"}
    rows = _with_source(rows, sources, fields).withColumn("rate", _rate())
    whole = F.floor("rate")
    part = F.greatest(F.col("rate") - whole, F.lit(1e-9))
    luck = (F.pmod(F.xxhash64("id", "words"), F.lit(1 << 52)) + 1) / float(1 << 52)
    draw = F.when((whole < MAX_COPIES) & (F.col("words") > 0), luck / part)
    return rows.withColumns({"whole": whole, "draw": draw}).withColumn(
        "draw_class", F.floor(F.col("draw") / (1 + F.col("draw")) * DRAW_CLASSES).cast("int"))


def _find_last_copies(sizes: DataFrame, sources: list[Source]) -> None:
    """Find the document of each source with which its target is met."""
    by = {s.name: s for s in sources}
    rows = _rated(sizes, sources)
    classes = rows.groupBy("source", "draw_class").agg(
        F.sum(F.col("whole") * F.col("words")).alias("whole_words"), F.sum("words").alias("words"),
        F.first("target").alias("target"))
    # At most DRAW_CLASSES rows per source.
    need = F.expr("round(target) - sum(whole_words) OVER (PARTITION BY source)")
    before = F.expr("coalesce(sum(words) OVER (PARTITION BY source ORDER BY draw_class"
                    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    ranked = classes.withColumns({"need": need}).where(F.col("draw_class").isNotNull()).withColumn("before", before)
    last = ranked.where((F.col("before") < F.col("need")) & (F.col("before") + F.col("words") >= F.col("need")))
    left = {}
    for r in last.select("source", "draw_class", (F.col("need") - F.col("before")).alias("left")).collect():
        by[r["source"]].last_class, left[r["source"]] = r["draw_class"], r["left"]
    found = {r["source"] for r in ranked.where(F.col("before") + F.col("words") < F.col("need"))
             .groupBy("source").agg(F.max("draw_class")).collect()}
    for name in found - set(left):  # all of them get one more copy
        by[name].last_draw = math.inf
    in_class = _rated(sizes, sources).where(F.col("draw_class") == F.col("last_class"))
    run = in_class.groupBy("source", "draw").agg(F.sum("words").alias("words")).withColumn(
        "before", F.expr("coalesce(sum(words) OVER (PARTITION BY source ORDER BY draw"
                         " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"))
    marks = _with_left(run, left).where((F.col("before") < F.col("left")) & (F.col("before") + F.col("words") >= F.col("left")))
    for r in marks.collect():
        by[r["source"]].last_draw = r["draw"]
        by[r["source"]].last_words = int(r["left"] - r["before"])


def _with_left(rows: DataFrame, left: dict[str | None, float]) -> DataFrame:
    table = rows.sparkSession.createDataFrame([(k, float(v)) for k, v in left.items()], "of string, left double")
    return rows.join(table, F.col("source").eqNullSafe(F.col("of")))


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("words"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: ``id``, ``source``, ``words``, ``source_words``, ``target``, ``rate``, ``taken``
    (words the mix takes, repeats counted) and ``copies`` (``taken`` in whole copies)."""
    sizes = stored(_sizes(docs, id_col, text_col, source_col))
    totals = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    sources = [Source(name, totals[name]) for name in sorted(totals, key=lambda n: (n is None, n or ""))]
    set_targets(sources, weights)
    groups = stored(sizes.groupBy("source", "words").agg(F.count("*").alias("documents")))
    solve_multipliers(groups, sources)
    _find_last_copies(sizes, sources)
    more = (F.when(F.col("draw") < F.col("last_draw"), F.col("words"))
            .when(F.col("draw") == F.col("last_draw"), F.least("words", "last_words")).otherwise(0))
    rows = _rated(sizes, sources)
    taken = (F.col("whole") * F.col("words") + F.coalesce(more, F.lit(0))).cast("long")
    return rows.select(
        "id", "source", "words", F.col("size").alias("source_words"), "target", "rate", taken.alias("taken"),
        F.coalesce(F.round(taken / F.nullif(F.col("words"), F.lit(0))), F.lit(0)).cast("int").alias("copies"))
