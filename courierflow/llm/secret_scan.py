"""Find credentials in texts, both by their form and by the names they are assigned to.

Fixed patterns find assignments to well-known names, access keys and long hexadecimal
strings. On top of that the text is lexed as source or configuration: every
``name = literal``, ``name := literal`` or ``name: literal`` becomes a pair, with or without
a type after the name, names that stand for other names pass their literal on, and a literal is reported when a sensitive name receives it
and it does not look like a word or a placeholder.

Offsets count code points; ends are exclusive. Edge cases: a null text has no spans;
repeated rows give the same spans; texts are scanned whole.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_ASSIGNED = 12
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

#: How strongly a part of a name says that its value is secret.
SENSITIVE_PARTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "privatekey": 1.0, "accesskey": 1.0, "auth": 0.8, "bearer": 0.8,
    "signature": 0.6, "key": 0.6, "pass": 0.6, "salt": 0.6, "cookie": 0.5, "session": 0.5,
}
MIN_LITERAL = 8
MIN_SCORE = 0.5
#: Bits of entropy per character at which a literal counts as fully random.
RANDOM_BITS = 3.0
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|xxxx|\*\*\*|dummy|sample|<|\$\{|\{\{")

_OPERATOR = re.compile(r"(?<![=!<>:])(?::=|[:=])(?!=)>?")
_NAME_BEFORE = re.compile(r"""([A-Za-z_][A-Za-z0-9_.-]{0,79})["'?]?(?:\]|\[\d*\])?[ \t]*$""")
#: What may stand between a name and ``=``: ``: str``, ``: Optional[str]``, ``: string | null``, ``: &'static str``, `` string``.
_WORD = r"[A-Za-z_](?:\w|\.|::)*+(?:[\[<][^=\n]*[\]>])?"
_TYPE_BEFORE = re.compile(rf"(?:(?<!:):(?!:)[ \t]*&?(?:'\w+[ \t]+)?{_WORD}(?:[ \t]*\|[ \t]*{_WORD})*|[ \t](?:string|\[\]byte))[ \t]*$")
_TYPE_AFTER = re.compile(rf"[ \t]*{_WORD}(?:[ \t]*\|[ \t]*{_WORD})*[ \t]+=[ \t]")
#: Type names, which never stand for a literal themselves.
_TYPES = {"str", "string", "String", "bytes", "byte", "null", "None"}
#: A literal may hold the other quotes, but one that begins by ending another string is code between two strings.
_VALUE_AFTER = re.compile(r"""[ \t]*(?:(["'`])(?!["'`][ \t]*[+.,&)])((?:(?!\1)[^\n])+)\1|([A-Za-z0-9+/_.=-]+))""")
#: Code without quotes that is no literal: a call or an index, a name with its owner, and a plain word.
_CODE_AFTER = re.compile(r"[ \t]*[(\[]")
_REFERENCE = re.compile(r"[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+|[A-Za-z_.-]+")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def patterned(text: str) -> list[Span]:
    """Leftmost matches of the fixed patterns that are long enough."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def sensitivity(name: str) -> float:
    """The strongest part of a name, single or joined with the next: ``dbPassword``, ``private_key``."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    joined = parts + [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE_PARTS.get(p, 0.0) for p in joined), default=0.0)


def randomness(literal: str) -> float:
    if len(literal) < MIN_LITERAL or " " in literal or PLACEHOLDER.search(literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    mixed = any(map(str.isdigit, literal)) or (literal != literal.lower() and literal != literal.upper())
    return min(1.0, entropy / RANDOM_BITS) * (1.0 if mixed else 0.4)


def _names_before(text: str, operator: re.Match) -> list[str]:
    """The word before an operator and, if that word can be a type, the name declared with it."""
    at = operator.start()
    if operator[0] == ":" and _TYPE_AFTER.match(text, at + 1, at + 84):
        return []  # a type follows, and the literal after it
    ends = [at]
    if operator[0] != ":" and (kind := _TYPE_BEFORE.search(text, max(0, at - 84), at)):
        ends.append(kind.start())
    found = [_NAME_BEFORE.search(text, max(0, end - 84), end) for end in ends]
    return [name[1] for name in found if name]


def assigned(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    constants: dict[str, tuple[str, int, int]] = {}
    found = set()
    for m in _OPERATOR.finditer(text):
        value = _VALUE_AFTER.match(text, m.end())
        names = _names_before(text, m) if value else []
        if not names:
            continue
        group = 2 if value[1] else 3
        literal = constants.get(value[3]) if group == 3 else None
        if not literal and group == 3 and (_REFERENCE.fullmatch(value[3]) or _CODE_AFTER.match(text, value.end())):
            continue
        literal = literal or (value[group], *value.span(group))
        constants.update((name, literal) for name in names if name not in _TYPES)
        if max(map(sensitivity, names)) * randomness(literal[0]) >= MIN_SCORE:
            found.add(Span("literal", *literal[1:]))
    return sorted(found)


def find_secrets(text: str | None) -> list[Span]:
    """All spans by start, then kind. A literal inside a patterned span is not listed again."""
    if not text:
        return []
    base = patterned(text)
    starts = sorted((s.start, s.end) for s in base)
    reach = list(accumulate((end for _, end in starts), max))  # how far the spans up to each one extend

    def covered(span: Span) -> bool:
        before = bisect_right(starts, (span.start, math.inf))
        return before > 0 and span.end <= reach[before - 1]

    more = [s for s in assigned(text) if not covered(s)]
    return sorted(base + more, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None) -> str | None:
    """The text with every found span replaced by ``[SECRET]``."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if end <= at:
            continue
        out += [text[at:start], "[SECRET]"] if start >= at else []
        at = end
    return "".join(out) + text[at:] if out else text


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[s._asdict() for s in find_secrets(t.as_py())] for t in texts], kind)


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(t.as_py()) for t in texts], pa.string())


def secret_spans(text: Column | str) -> Column:
    """An array of ``kind``, ``start`` and ``end`` for each text."""
    return F.arrow_udf(_spans, "array<struct<kind:string,start:int,end:int>>")(text)


def without_secrets(text: Column | str) -> Column:
    return F.arrow_udf(_redacted, "string")(text)
