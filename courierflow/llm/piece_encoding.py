"""Encode texts with a SentencePiece BPE model and decode the ids again.

Merging pieces pair by pair, as BPE is defined, needs a queue of merges per text. The same result
follows from the left: take the longest piece at a position (an Aho-Corasick search), keep it if merging it
anew with the piece before leaves the two apart, else try its next shorter beginning, and step back where
none is left. Positions from which no encoding goes on are marked in a bitfield, so none is tried twice.
This is exact because a boundary between pieces stands or falls with the two pieces beside it.

Edge cases: a null text is encoded like an empty one, as the begin and end ids alone; characters
outside the vocabulary become byte ids; repeated rows are encoded once each; an empty table gives no rows.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.llm.batches import small_batches

BLANK = "▁"  # stands for a blank in pieces
#: Words kept with their ids: how many, and up to which length.
CACHED_WORDS, CACHED_CHARS = 500_000, 40


class _Words(dict):
    """The ids of words as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.encode_word(word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceEncoder:
    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = self.model
        ids = range(model.get_piece_size())
        self.bytes_of = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes_of)):
            raise ValueError(f"{model_file} has no pieces for single bytes")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # Pieces that merging never builds cannot be part of a result. Each comes with its shorter beginnings.
        built = {piece for piece in self.ids if self.merged(piece) == [piece]}
        self.matcher = ahocorasick.Automaton()
        for piece in built:
            beginnings = [piece[:n] for n in range(len(piece), 0, -1)]
            self.matcher.add_word(piece, tuple(b for b in beginnings if b in built or len(b) == 1))
        self.matcher.make_automaton()
        # Where blanks only begin pieces, words can be encoded one by one, and so can characters that no longer piece has.
        joined = "".join(map(re.escape, sorted({c for p in self.ids if len(p) > 1 for c in p} - {BLANK})))
        inside = any(BLANK in piece.lstrip(BLANK) for piece in self.ids)
        self.word = re.compile(r"(?s).+" if inside else f"(?s){BLANK}*[{joined}]+|{BLANK}+|.")
        self.apart = lru_cache(maxsize=1 << 20)(self._apart)
        self.words = _Words(self)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until no pair is a piece."""
        parts, score, none = list(text), self.scores.get, -sys.float_info.max
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > none:
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _apart(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def _choices(self, word: str, at: int) -> tuple[str, ...]:
        """The pieces that begin at a position, longest first."""
        end, choices = next(self.matcher.iter_long(word[at:at + self.longest]), (-1, ("",)))
        return choices if end >= 0 and end + 1 == len(choices[0]) else (word[at],)

    def pieces(self, word: str) -> list[str]:
        apart, size = self.apart, len(word)
        found: list[str] = []
        failed = bytearray(size // 8 + 1)  # one bit for each position
        at, last, choices = 0, "", self._choices(word, 0)
        while at < size:
            for piece in choices:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not last or apart(last, piece)):
                    found.append(piece)
                    at, last = end, piece
                    choices = self._choices(word, at) if at < size else ()
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""
                choices = [c for c in self._choices(word, at) if len(c) < len(piece)]
        return found

    def encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes_of[b] for b in piece.encode()]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text, without begin and end ids."""
        return b"".join(map(self.words.__getitem__, self.word.findall(self.model.normalize(text))))


@lru_cache(maxsize=2)
def load_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``tokens`` (ids as little-endian unsigned 32-bit integers, with the begin and end ids) and
    ``decoded``, the text that the ids stand for. ``model_file`` must exist on every machine."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("tokens", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model_file)
        begin, end = (struct.pack("<I", i) for i in (encoder.model.bos_id(), encoder.model.eos_id()))
        for batch in small_batches(batches):
            tokens = [begin + encoder.encode(t.as_py() or "") + end for t in batch["text"]]
            decoded = [encoder.model.decode(np.frombuffer(t, "<u4").tolist()) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(tokens, pa.binary()), pa.array(decoded, pa.string())], schema.names)

    return rows.mapInArrow(encode, schema)
