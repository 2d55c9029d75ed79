"""What the queries return, column by column, against plain versions. Texts, chats and credentials are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from courierflow.llm import queries
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SOUNDS = {"xx": ["kal", "mor", "tin"], "yy": ["züg", "häf", "lön"], "zz": ["quei", "joua", "vée"]}


def spoken(lang: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(30, 90)))


def secret(seed: int) -> str:
    rng = random.Random(seed)
    value = "".join(rng.choice("abcdef0123456789") for _ in range(rng.randint(8, 24)))
    return rng.choice(['Password = "{}"', "api-key: {}", "APIKEY:{}", "é secret='{}' token={}", "AKIA{}", "AKIA" + "Q7" * 8 + " {}"]).replace("{}", value)


@pytest.fixture(scope="module")
def texts():
    looped = [" ".join(["one two three", *([f"w{i}", "one two three"] * i)]) + "\n" + "same line\n \n" * (i % 4) + "#<|>" for i in range(40)]
    langs = [lang for lang in SOUNDS for _ in range(60)]
    return [*ODD_TEXTS, *looped, *(f"{spoken(lang, i)} {secret(i)} {'you grimble' if i % 3 == 0 else 'you friend'}" for i, lang in enumerate(langs))]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    first = len(texts) - 180
    langs = {first + i: list(SOUNDS)[i // 60] for i in range(180)}
    documents(spark, texts, lang=langs).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(first + i, int(i % 3 == 0), 5) for i in range(180)], "doc_id bigint, toxic int, quality int").write.parquet(
        os.path.join(path, "labels.parquet"))
    return path


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    covered, places = Counter(), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and len(own) == r.length > 0
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))
        covered.update((r.doc_id, r.start + k) for k in range(r.length))
        places[r.sequence_id].append((r.offset, r.length))
    assert len(covered) == sum(map(len, ids.values())) and set(covered.values()) == {1}
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_quality(spark, folder, texts):
    found = by_id(queries.document_quality(spark, folder))
    assert len(found) == len(texts) and any(r.kept for r in found.values())
    for i, text in enumerate(t or "" for t in texts):
        r, words = found[i], WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_languages(spark, folder, texts):
    found, right = by_id(queries.document_languages(spark, folder)), []
    for i, text in enumerate(texts):
        r = found[i]
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred in (*SOUNDS, "und")
        if not any(c.isalpha() for c in text or ""):
            assert r.lang_pred == "und"
        if r.held_out and i >= len(texts) - 180:
            right.append(r.lang_pred == list(SOUNDS)[(i - len(texts) + 180) // 60])
    assert len(right) > 20 and all(right)


def test_secrets(spark, folder, texts):
    found, kinds = by_id(queries.document_secrets(spark, folder)), Counter()
    patterns = {"assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    for i, text in enumerate(t or "" for t in texts):
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        count, r = Counter(kind for _, _, kind, _ in spans), found[i]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(count[k] for k in patterns)
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("literal")] == listed
        kinds += count
    assert all(kinds[k] for k in patterns)


def test_toxicity(spark, folder, texts):
    found, right = by_id(queries.document_toxicity(spark, folder)), []
    for i in range(len(texts)):
        r = found[i]
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        if r.held_out and i >= len(texts) - 180:
            right.append(r.predicted == ((i - len(texts) + 180) % 3 == 0))
    assert len(right) > 20 and sum(right) >= 0.95 * len(right)


def test_mix(spark, folder, texts):
    found, sizes, taken = by_id(queries.mixed_sources(spark, folder)), Counter(), Counter()
    source = lambda i: f"s{i % 3}" if i % 7 else None
    for i, text in enumerate(texts):
        size = len(WORD.findall(text or ""))
        assert found[i].size == size and 0 <= found[i].taken <= 3 * size
        sizes[source(i)] += size
        taken[source(i)] += found[i].taken
    weight = dict(zip(["s0", "s1", "s2", None], [1, 2, 3, 1]))
    target, total = {}, sum(sizes.values())
    while len(target) < len(sizes):  # what is over three times a source's size is shared again among the others
        open_ = {s: w for s, w in weight.items() if s not in target}
        left = total - sum(target.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        target |= {s: 3 * sizes[s] for s in share if share[s] > 3 * sizes[s]} or share
    for i in range(len(texts)):
        assert found[i].source_size == sizes[source(i)] and found[i].target == pytest.approx(target[source(i)])
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 1 for s in sizes)


def test_chats_equal_a_search_for_prefixes(spark, tmp_path):
    rng = random.Random(4)
    chats = {}
    for i in range(120):
        turns = [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randint(1, 5))]
        chats[i] = chats[rng.randrange(i)] + turns[:rng.randint(0, 2)] if i and rng.random() < 0.5 else turns
    rows = [(i, k, *turn, 7) for i, turns in chats.items() for k, turn in enumerate(turns)]
    spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns int").write.parquet(
        str(tmp_path / "conversations.parquet"))
    want = {i: "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns) for i, turns in chats.items()
            if not any(other[:len(turns)] == turns and (len(other) > len(turns) or j < i) for j, other in chats.items() if j != i)}
    assert {r.conv_id: r.text for r in queries.rendered_chats(spark, str(tmp_path)).collect()} == want
