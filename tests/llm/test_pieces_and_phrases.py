"""SentencePiece ids against the library, and phrase counts against a plain count. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from courierflow.llm import phrases, queries
from courierflow.llm.phrases import mine_phrases
from courierflow.llm.piece_encoding import encode_documents, load_encoder
from tests.conftest import sf_dir
from tests.llm.rows import ODD_TEXTS, documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(spark):
    texts = [*ODD_TEXTS, "<s> a  b </s>", "▁ under▁line", "漢字 \U0001f600 ﬁ\x00", " " * 40, *[prose(i, 30 * i) for i in range(20)]]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = encode_documents(documents(spark, texts), MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and row.decoded == model.decode(ids)


def test_ids_of_random_pieces_equal_the_library():
    encoder, rng = load_encoder(MODEL), random.Random(3)
    pieces = sorted(encoder.ids)
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))).replace("▁", " ")
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.model.encode(text)


def test_digests_of_all_documents(spark):
    got = queries.piece_tokens(spark, sf_dir("odd"))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert got.count() == queries.read(spark, sf_dir("odd"), "documents").count()
    assert encode_documents(documents(spark, []), MODEL).count() == 0


def plain_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for part in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", part)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if len(p) == 2 and any(2 * b >= a and p in (q[:2], q[1:]) for q, b in found.items() if len(q) == 3):
                continue
            score, k = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("slice_bytes,small,share", [(4_000_000, 1 << 15, 256), (700, 100, 8)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, slice_bytes, small, share):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(phrases, "SMALL_PART", small)
    monkeypatch.setattr(phrases, "COMMON_WORDS", share)
    rng = random.Random(8)
    words = ["The", "of", "ÉTÉ", "|", "x" * 90, "new", "york"]
    texts = [*ODD_TEXTS, "new york city, " * 40, "The of " * 500]
    texts += [" ".join(rng.choices(words, [9, 5, 2, 2, 1, 3, 3], k=80)) + rng.choice(".\n\t!") for _ in range(60)]
    langs = {i: rng.choice(["de", "en", None]) for i in range(len(texts))}
    docs = documents(spark, texts, lang=langs).repartition(3)
    want = plain_phrases([(langs[i], t) for i, t in enumerate(texts)], 10, 25)
    assert sorted(map(tuple, mine_phrases(docs, top=25).collect())) == want


def test_phrases_of_a_folder(spark):
    rows = queries.read(spark, sf_dir("odd"), "documents").select("lang", "text").collect()
    assert sorted(map(tuple, queries.phrase_collocations(spark, sf_dir("odd")).collect())) == plain_phrases(rows, 10, 2000)
    assert mine_phrases(documents(spark, [])).count() == 0
