"""The joins against versions that compare all pairs."""

import numpy as np
import pytest

from courierflow.llm import ngram_join
from courierflow.llm.components import connected_components
from courierflow.llm.embedding_dedup import near_duplicates
from courierflow.llm.ngram_join import linked_sets, similar_groups
from tests.llm.rows import ODD_TEXTS, documents, prose


def smallest_reachable(n, linked):
    group = list(range(n))
    for a, b in linked:
        x, y = sorted((group[a], group[b]))
        group = [x if g == y else g for g in group]
    return group


def word_runs(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts):
    sets = [word_runs(t) for t in texts]
    return [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and
            100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]


def edited(text, *places):
    words = text.split()
    for p in places:
        words[p % len(words)] = "changed"
    return " ".join(words)


@pytest.mark.parametrize("block", [ngram_join.BLOCK_ELEMENTS, 500])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ELEMENTS", block)  # small blocks: centres and several blocks take part
    texts = [*ODD_TEXTS, "one two three", "One TWO three", "a b c d e", "a b c d e f"]
    for i, size in enumerate([9, 12, 30, 60, 150, 400]):
        base = prose(i, size)
        texts += [base, base.upper(), edited(base, 2), edited(base, 2, size // 2), base + " more words", prose(50 + i, size)]
        texts += [edited(base, 7 * k, 11 * k) for k in range(6)]
    got = {r.id: r.component for r in similar_groups(documents(spark, texts)).collect()}
    want = smallest_reachable(len(texts), all_pairs(texts))
    assert [got[i] for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 20


def test_linked_sets_connects_chains():
    sets = [np.arange(i, i + 100) for i in range(0, 100, 10)] + [np.arange(1000, 1050)]
    group = smallest_reachable(len(sets), linked_sets(sets, 80))
    assert group == [0] * 10 + [10]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    roots = {r.node: r.root for r in found.collect()}
    assert all(roots[i] == 100 for i in range(101, 141)) and all(roots[i] == 7 for i in range(200, 260))


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, base[:10] * 3, base[:3]])
    labels = [int(i % 3) for i in range(60)] + [int(i % 3) for i in range(20)] + [int(i % 3) for i in range(10)] + [2, 2, 2]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(110, rows[0][1], None), (111, [1.0, 2.0], 0), (112, [2.0, 4.0], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component) for r in near_duplicates(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    want = smallest_reachable(len(unit), np.argwhere(np.tril(near, -1)).tolist())
    assert [got[i] for i in range(len(unit))] == [(int(n) - 1, c) for n, c in zip(near.sum(axis=1), want)]
    assert all(got[i] == (0, i) for i in (100, 101, 102, 103, 104, 110)) and got[112] == (1, 111)
