"""Finds secrets in texts: keys of known shape, and values in the context of a
credential that would take many guesses.

How many guesses a value takes is the minimum over all ways to cut it into
common words, dates, repeats, keyboard walks and stretches that only brute
force finds, computed by dynamic programming along the value. Words are ranked by
frequency; a tokenizer's vocabulary gives tens of thousands of them in that order.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent words of passwords and placeholders, roughly by frequency.
COMMON_WORDS = """password secret admin welcome login user test example changeme letmein master
default sample token dummy guest root demo pass monkey dragon sunshine princess football baseball
shadow superman hello freedom whatever summer winter spring autumn love computer internet service
access server public private database mysql postgres oracle company office secure system manager
your here null none true false undefined placeholder redacted hidden""".split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")

_NEXT = {(a, b) for row in KEYBOARD_ROWS for x in (row, row[::-1]) for a, b in zip(x, x[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_LEET = str.maketrans("@4301$57", "aaeoisst")
_PIECE = math.log10(2)  # for each further piece: where it ends has to be guessed as well

_CASELESS = re.ASCII | re.IGNORECASE
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", _CASELESS)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?"""
                     r"""|(?:api|access|private|auth|secret|encryption)[_-]?key)["']?[ \t]*[:=][ \t]*"""
                     r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""", _CASELESS)
# Paths and URLs, and what separates their parts.
PLACE = re.compile(r"[a-z][a-z0-9+.-]*://|~?/|\.\.?/|[a-z]:\\", _CASELESS)
_PLACE_PARTS = re.compile(r"[/\\:?&=#@._-]+")
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
KINDS = ("assign", "access", "hex", "guess")


def frequent_words(tokenizer_file: str) -> list[str]:
    """``COMMON_WORDS`` and the words of a vocabulary that marks their ends, which
    byte-pair encoding numbers from the most frequent down."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    mark = model["end_of_word_suffix"]
    whole = (token.removesuffix(mark) for token in sorted(model["vocab"], key=model["vocab"].get)
             if token.endswith(mark))
    return COMMON_WORDS + [word for word in whole if len(word) > 3 and word.isalpha()]


class Guesser:
    """Counts guesses, given ``words`` from the most frequent down."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        self.ranks: dict[str, int] = {}
        for word in words:
            self.ranks.setdefault(word, len(self.ranks) + 1)
        self.longest = max(map(len, self.ranks), default=0)

    def log10_guesses(self, value: str) -> float:
        """The least number of guesses that finds ``value``, as a power of ten. A path
        or URL is public but for its parts, so the hardest of them counts."""
        if PLACE.match(value):
            return max(map(self._least, _PLACE_PARTS.split(value)))
        return self._least(value)

    def _least(self, value: str) -> float:
        return _least_guesses(value, self.ranks, self.longest)


def _least_guesses(value: str, ranks: dict[str, int], longest: int) -> float:
    if not value:
        return 0.0
    lower = value.lower()
    plain = lower.translate(_LEET)
    forms = ((lower, 0.0),) if plain == lower else ((lower, 0.0), (plain, _PIECE))
    pool = sum(n for n, found in ((26, any("a" <= c <= "z" for c in value)),
                                  (26, any("A" <= c <= "Z" for c in value)),
                                  (10, any("0" <= c <= "9" for c in value)),
                                  (33, any(not c.isalnum() and c < "\x80" for c in value)),
                                  (100, any(c >= "\x80" for c in value))) if found)
    brute = math.log10(max(pool, 10))
    least = [0.0] + [math.inf] * len(value)
    # First characters of the longest repeat and the longest walk that end here.
    repeat = walk = 0
    dates = {}
    for start in range(len(value)):
        if value[start].isdigit() and (m := _DATE.match(value, start)):
            dates.setdefault(m.end(), []).append(start)
    for end in range(1, len(value) + 1):
        options = [least[end - 1] + brute]
        if end > 1:
            repeat = repeat if lower[end - 1] == lower[end - 2] else end - 1
            walk = walk if (lower[end - 2], lower[end - 1]) in _NEXT else end - 1
        if end - repeat >= 3:
            options.append(least[repeat] + _PIECE + brute + math.log10(end - repeat))
        if end - walk >= 3:
            options.append(least[walk] + _PIECE + 2 + math.log10(end - walk))
        options += [least[start] + _PIECE + (4.6 if end - start > 4 else 2.1)
                    for start in dates.get(end, ())]
        for start in range(max(0, end - longest), end - 3):
            for form, extra in forms:
                if rank := ranks.get(form[start:end]):
                    capitals = _PIECE * (value[start:end] != lower[start:end])
                    options.append(least[start] + _PIECE + math.log10(rank) + extra + capitals)
        least[end] = min(options)
    return least[-1]


def find_secrets(text: str | None, guesser: Guesser,
                 least_guesses: float = 10.0) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` are keys by their shape. ``guess`` is the
    value of any credential that takes 10 ** ``least_guesses`` guesses or more
    and overlaps none of those."""
    text = text or ""
    found = []
    parted = ":" in text or "=" in text
    hinted = parted and any(hint in low for low in [text.lower()] for hint in _HINTS)
    if hinted:
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if hinted:
        shaped = sorted((start, end) for _, start, end in found)
        k, reached = 0, 0
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            while k < len(shaped) and shaped[k][0] < end:
                reached = max(reached, shaped[k][1])
                k += 1
            if reached <= start and guesser.log10_guesses(text[start:end]) >= least_guesses:
                found.append(("guess", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: Iterable[str] = COMMON_WORDS, least_guesses: float = 10.0) -> DataFrame:
    """A row per document: id, n_assign, n_access, n_hex, base_sha256 (of the
    spans found by shape), spans (all, as ``kind:start:end`` joined by commas).
    NULL and empty texts have none; texts of any length are read whole. ``words``,
    from the most frequent down, are cheap to guess."""
    guesser = docs.sparkSession.sparkContext.broadcast(Guesser(words))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py(), guesser.value, least_guesses) for text in batch.column(1)]
            counts = [pa.array([sum(x[0] == kind for x in spans) for spans in found], pa.int64())
                      for kind in KINDS[:3]]
            shaped = [listed([x for x in spans if x[0] != "guess"]) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in shaped], pa.string()),
                 pa.array([listed(x) for x in found], pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scanned, f"id {kind}, n_assign long, n_access long, n_hex long, "
                                      "base_sha256 string, spans string").withColumnRenamed("id", id_col)
