import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from courierflow.llm.packing import balance, fitting_windows, pack_documents, token_ids
from tests.llm.rows import ODD_TEXTS, documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_restore_every_document(spark):
    texts = [*ODD_TEXTS, *[prose(i, 40 * i) for i in range(30)], "ends with <|endoftext|> inside", prose(3, 120)]
    rows = pack_documents(documents(spark, texts), TOKENIZER).collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        found[r.doc_id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        pieces = [found[i][s] for s in sorted(found[i])]
        assert sum(pieces, []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        end = 0
        for offset in sorted(places):
            assert offset == end
            end += places[offset]
        assert end <= 2048
    assert sum(r.length for r in rows) > 0.9 * 2048 * (len(sequences) - 4)  # each task ends with a part of a window


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), TOKENIZER).count() == 0


def test_balance_is_nearly_equal_and_capacity_holds():
    sizes = [(i * 37) % 250 + 1 for i in range(200)]
    totals = [sum(sizes[i] for i in w) for w in balance(sizes, 16)]
    assert max(totals) - min(totals) < 20 and sum(totals) == sum(sizes)
    windows = fitting_windows([60, 60, 60], 100)  # two windows would have to hold 120
    assert len(windows) == 3


@pytest.mark.parametrize("text", [
    " " * 1_000_000, "a" + "\t" * 300_000 + "b", "a" + " " * 20_000 + "<|endoftext|>\n" + "\n" * 20_000, "\xa0" * 15_000 + " b",
    "x\n" + " " * 12_000 + "\u3000!" + "\x1c" * 12_000, "z" * 300_000])
def test_long_runs_of_one_character(text):
    assert token_ids(text, TOKENIZER).tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
