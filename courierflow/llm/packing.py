"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised, closed with an end token, and cut into full windows
where they are long enough. What is left over is balanced over a group of
windows with Karmarkar-Karp multiway differencing: partial partitions are merged
so that the fullest window of one meets the emptiest of the other, which leaves
nearly equal windows. If the fullest one still exceeds the capacity, the group
gets one more window and is balanced anew.

Rows are packed task by task, so there is no shuffle and memory is bounded by
one Arrow batch and one group of windows.

Edge cases: a null or empty text is a document of one end token; a text may be as long as memory allows; repeated rows
are packed once each; null ids are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPACITY = 2048
END_TOKEN = 1
#: Windows balanced together, and the room left free in each window when a group is closed, so that
#: balancing rarely needs another window.
GROUP_WINDOWS = 64
SPARE_TOKENS = 16
#: What is left of a document stays whole, but the last part of a group is cut into small pieces, which even out the rest.
FILLER_SHARE = 0.3
FILLER_TOKENS = 128

#: How byte-level BPE files split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of so many blanks are encoded by themselves, since the split pattern would run out of stack.
LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The byte-level BPE of a ``tokenizers`` JSON file, whose ids ascend in merge order, and the same for texts that are not split."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {
        bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return (tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special),
            tiktoken.Encoding("byte-bpe-run", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}))


def token_ids(text: str, tokenizer_file: str) -> np.ndarray:
    """The ids of a text. A run of blanks gives its last one to the word after it, as the split pattern does."""
    encoding, unsplit = load_encoding(tokenizer_file)
    ids, at = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), unsplit.encode_to_numpy(text[run.start():end])]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype(np.uint32)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp: indices of ``sizes`` dealt to ``windows`` of nearly equal totals, fullest first."""
    heap = [(-s, i, [(s, [i])] + [(0, [])] * (windows - 1)) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b))]
        merged.sort(key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
        order += 1
    return [members for _, members in heap[0][2]] if heap else []


def fitting_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows, as few as keep the fullest within the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = balance(sizes, windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in dealt):
            return [w for w in dealt if w]
        windows += 1


class _Packer:
    """Packs the documents of one task; ``rows`` are finished pieces."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence = first_sequence
        self.capacity = capacity
        self.pool: list[tuple] = []  # id, start, ids, document's tokens
        self.pooled = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        total, cap = len(ids), self.capacity
        start = total // cap * cap
        for s in range(0, start, cap):
            self._emit([(doc_id, s, ids[s:s + cap], total)])
        limit = GROUP_WINDOWS * (cap - min(SPARE_TOKENS, cap // 8))
        while start < total:
            longest = cap if self.pooled < (1 - FILLER_SHARE) * limit else min(FILLER_TOKENS, cap)
            piece = ids[start:start + min(longest, limit - self.pooled)]
            self.pool.append((doc_id, start, piece, total))
            self.pooled += len(piece)
            start += len(piece)
            if self.pooled == limit:
                self.flush()

    def flush(self) -> None:
        for window in fitting_windows([len(p[2]) for p in self.pool], self.capacity):
            self._emit([self.pool[i] for i in sorted(window)])
        self.pool, self.pooled = [], 0


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``tokens`` (ids as little-endian unsigned 32-bit integers, the layout of token files),
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` in the sequence.
    ``tokenizer_file`` must exist on every machine. The end token is appended to each document.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    kinds = [rows.schema["doc_id"].dataType, T.LongType(), T.LongType(), T.BinaryType(), *[T.LongType()] * 3]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_token], dtype=np.uint32)
        packer = _Packer(TaskContext.get().partitionId() << 33, capacity)
        types: list[pa.DataType] = []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                packer.add(doc_id.as_py(), np.concatenate([token_ids(text.as_py() or "", tokenizer_file), end]))
                if len(packer.rows) >= 2000:
                    yield finished()
        if types:
            packer.flush()
            yield finished()

    return rows.mapInArrow(pack, schema)
