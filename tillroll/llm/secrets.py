"""Find secrets in texts: plain patterns, and weak candidates that make sense only together.

Three patterns stand on their own: assigned secrets, access identifiers and long
hex strings.  A credential may also lie about in parts, each too common to
report: an account or key name, a random-looking string and an endpoint.  Parts
in the same scope (a stretch of text without an empty line) are joined by
interval: a weak secret is reported, with the parts nearest to it, only if
both an identifier and an endpoint stand within ``reach`` code points of it.
An access identifier is such an identifier too, and a URL is the endpoint of a
weak secret among its own parameters.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

REACH = 300

# Kind, pattern, group whose length counts, and the least length.
BASE = [
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
# Names may end a longer one, as in DB_USER or PGHOST; a value may follow its "=" without a space.
PARTS = {
    "identifier": re.compile(r"""(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.ASCII | re.IGNORECASE),
    "weak_secret": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])"),
    "endpoint": re.compile(r"\b[a-z][a-z0-9+.-]{0,30}://[^\s\"'<>]+|(?:host|server|endpoint)[\"']?\x20*[:=]\x20*[\"']?[\w.:-]{4,}", re.ASCII | re.IGNORECASE),
}
KINDS = [kind for kind, *_ in BASE] + list(PARTS)
_EMPTY_LINE = re.compile(r"\n[\x20\t\r]*\n")

SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
    StructField("linked", BooleanType()),
]))


class Span(NamedTuple):
    """A finding in code points, end exclusive; ``linked`` if it counts only together with others."""

    kind: str
    start: int
    end: int
    linked: bool


def base_spans(text: str) -> list[Span]:
    """Matches of the patterns that stand on their own, leftmost first and not overlapping within a kind."""
    return [
        Span(kind, *match.span(), False)
        for kind, pattern, group, least in BASE for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]


def _is_random(value: str) -> bool:
    """Letters of both cases and digits, as in generated keys; words and numbers lack one of them."""
    return any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)


def linked_spans(text: str, base: list[Span], reach: int = REACH) -> list[Span]:
    """Weak secrets with the identifier and the endpoint nearest to each, where both are within reach and scope."""
    weak = [m.span() for m in PARTS["weak_secret"].finditer(text) if _is_random(m[0])]
    # What a base pattern covers is reported already: one that starts before b and ends after a.
    known = sorted((s.start, s.end) for s in base)
    starts, furthest = [start for start, _ in known], [0, *accumulate((end for _, end in known), max)]
    weak = [(a, b) for a, b in weak if furthest[bisect_left(starts, b)] <= a]
    if not weak:
        return []
    others = {kind: [m.span() for m in PARTS[kind].finditer(text)] for kind in ("identifier", "endpoint")}
    others["identifier"] = _outermost(others["identifier"] + [(s.start, s.end) for s in base if s.kind == "access"])
    if not all(others.values()):
        return []
    breaks = [m.start() for m in _EMPTY_LINE.finditer(text)]
    found = set()
    for a, b in weak:
        scope = bisect_left(breaks, a)
        low = max(a - reach, breaks[scope - 1] if scope else 0)
        high = min(b + reach, breaks[scope] if scope < len(breaks) else len(text))
        around = _around(others["endpoint"], a, b) if text[a - 1 : a] == "=" else None
        partners = [_nearest(others["identifier"], a, b, low, high), around or _nearest(others["endpoint"], a, b, low, high)]
        if all(partners):
            found.add(Span("weak_secret", a, b, True))
            found.update(Span(kind, *part, True) for kind, part in zip(others, partners, strict=True))
    return sorted(found, key=lambda s: s.start)


def _outermost(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts that lie in no other one, by start and so by end as well."""
    kept: list[tuple[int, int]] = []
    for start, end in sorted(parts, key=lambda p: (p[0], -p[1])):
        if not kept or end > kept[-1][1]:
            kept.append((start, end))
    return kept


def _around(parts: list[tuple[int, int]], a: int, b: int) -> tuple[int, int] | None:
    """The part that holds [a, b) and begins before it."""
    i = bisect_left(parts, a, key=lambda p: p[0]) - 1
    return parts[i] if i >= 0 and parts[i][1] >= b else None


def _nearest(parts: list[tuple[int, int]], a: int, b: int, low: int, high: int) -> tuple[int, int] | None:
    """The part within [low, high) that ends or starts closest to [a, b) without overlapping it."""
    before = bisect_right(parts, a, key=lambda p: p[1]) - 1
    after = bisect_left(parts, b, key=lambda p: p[0])
    near = [parts[i] for i in (before, after) if 0 <= i < len(parts) and parts[i][0] >= low and parts[i][1] <= high]
    return min(near, key=lambda p: max(a - p[1], p[0] - b), default=None)


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secrets", reach: int = REACH) -> DataFrame:
    """Add the array ``output`` of findings (kind, start, end, linked) to every row, by start and kind.

    Null and empty texts have none.  All columns stay; ``output`` replaces a
    column of that name.
    """
    kept = docs.drop(output)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch[text]:
                spans = base_spans(value) if isinstance(value, str) else []
                spans += linked_spans(value, spans, reach) if isinstance(value, str) else []
                found.append([s._asdict() for s in sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))])
            yield batch.assign(**{output: found})

    return kept.mapInPandas(run, StructType([*kept.schema.fields, StructField(output, SPANS)]))
