"""Mixing of sources and rendering of chats. The chats are made up for the tests."""

from collections import Counter, defaultdict

import corpus_pipeline
from courierflow.llm import chat
from courierflow.llm.chat import render_chats
from courierflow.llm.mixing import Source, mix_sources, set_targets
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_targets_by_hand():
    sources = [Source("a", 100), Source("b", 10), Source("c", 50)]
    set_targets(sources)
    assert [round(s.target, 6) for s in sources] == [32.5, 30, 97.5]  # b stops at 30; 130 is left for weights 1 and 3


def test_mix_meets_targets(spark):
    docs = documents(spark, [*ODD_TEXTS, *[prose(i, 5 + i * 3 % 400) for i in range(300)]])
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect()))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.words
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == docs.count() and all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mix_sources(docs.limit(0)).count() == 0


def test_snapshots_collapse(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 2)
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in range(n)]
    rows += [(5, t + 7, *talk[t]) for t in range(2)] + [(6, 0, "user", "hi"), (6, 1, "user", "other")]
    rows += [(7, None, None, None), (3, 0, "user", "hi")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {(r.id, r.part): (r.n_turns, r.copies, r.text) for r in render_chats(df).collect()}
    assert set(got) == {(3, 0), (3, 1), (6, 0), (7, 0)}
    assert got[3, 0] == (2, 2, "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n")
    assert got[3, 1] == (1, 2, "<|user|>\nbye\n<|end|>\n") and got[7, 0][2] == "<|unknown|>\n\n<|end|>\n"


def test_pipeline_stages(spark):
    texts = [*ODD_TEXTS[:5], *[prose(i, 80) for i in range(20)], prose(3, 80), "password=0123456789abcdef " + prose(77, 60)]
    docs = documents(spark, texts, lang={i: "xx" for i in range(5, 25)}).withColumnRenamed("n", "n_chars")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "key"], name
        counts.append(docs.count())
    assert counts[0] == 22 and counts[1] == counts[2] == counts[0] - 1
    assert not docs.where("text LIKE '%0123456789abcdef%'").count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_stages_hold_when_the_input_is_split_anew(spark, scratch, monkeypatch):
    copies = [prose(i, 80) for i in range(10)]
    texts = [*copies, *copies, *[prose(100 + i, 80 + i) for i in range(40)]]
    documents(spark, texts).coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    before, found = spark.conf.get("spark.sql.files.maxPartitionBytes"), []

    def then_split_anew(find):
        def finding(*args, **more):
            found.append(corpus_pipeline.stored(find(*args, **more)))
            spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
            return found[-1]
        return finding

    monkeypatch.setattr(corpus_pipeline, "similar_groups", then_split_anew(corpus_pipeline.similar_groups))
    monkeypatch.setattr(corpus_pipeline, "mix_sources", then_split_anew(corpus_pipeline.mix_sources))
    try:
        kept = [r.text for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        mix = Counter((r.source, len(r.text.split())) for r in corpus_pipeline.mixed(spark, docs, "").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(kept) == sorted(set(texts))
    want = Counter()
    for r in found[1].collect():
        want[r.source, r.words] += r.copies
    assert mix == +want
