"""Finds personal data in texts: mail and network addresses, card and phone numbers.

Spans in their standard form are found by rule and always reported. The rules miss
numbers that stand close to others, and what people write in a free form ("jo at
example dot org", "(030) 901-820"); no rule tells these from dates, prices and order
numbers. For them, generous generators propose spans, which may overlap. Boosted
trees judge each from its format and its surroundings. They learn from the collection
itself: standard spans, as they are and rewritten in a free form, are examples of
personal data; ordinary numbers in the same places and the other proposals are
examples against. All examples fit the trees, and all set the score that a proposal of
each kind needs, judged by trees that were fitted without them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.scratch import saved

# Matches never start within a run of the same characters, except right after another
# match: the lookbehinds only save time on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
STANDARD = ("email", "ip", "card", "phone")

# Free forms: a mail address in words, an address of colon-separated hex groups, and
# digits with any separators.
_SPELT = re.compile(r"([\w.%+-]{1,64})(?: ?[\[({] ?at ?[\])}] ?| at )"
                    r"([A-Za-z0-9-]{1,63}(?:(?:\.| dot | ?[\[({] ?dot ?[\])}] ?)[A-Za-z0-9-]{1,63}){1,5})", re.IGNORECASE)
_AT = re.compile(r"[\s\])}(\[{]at[\s\])}(\[{]", re.IGNORECASE)
_GROUPS = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_DIGITS = re.compile(r"(?<![\w+(])[(+]?[0-9](?:[ ()./-]{0,3}[0-9]){6,18}(?!\w)")

# Words that announce personal data, and words that announce other numbers.
_TELLING = re.compile(r"\b(?:tel|phone|call|fax|mobile?|cell|handy|e-?mail|contact|write|card|visa|account|iban|"
                      r"ip|host|server|whatsapp|sms)\b", re.IGNORECASE)
_OTHER = re.compile(r"\b(?:isbn|issn|doi|order|invoice|version|page|year|date|no|nr|id|ref|serial|total|sum|price)\b",
                    re.IGNORECASE)
_DATE = re.compile(r"\b(?:19|20)\d\d[-/. ]\d\d?[-/. ]\d\d?|\b\d\d?[-/. ]\d\d?[-/. ](?:19|20)\d\d")
_DOMAIN_ENDING = re.compile(r"\b(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca|jp|cn|br|in)$", re.IGNORECASE)
# Numbers that are no personal data.
_ORDINARY = ("2024-03-17 10", "17.03.2024", "1.250.000", "978-3-16-148410-0", "2019/20 2020/21", "10 000 000",
             "3.141592653", "1998-2004 12")
_AROUND = 40
# Parts of the examples that are scored by trees fitted to the other parts.
_FOLDS = 3


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def standard_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points of the spans that are found by rule, by kind and start."""
    found = {kind: [] for kind in STANDARD}
    reached = 0
    while "@" in text and (m := _EMAIL.match(text, reached) or _NEXT_EMAIL.search(text, reached)):
        found["email"].append(m.span())
        reached = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(kind, start, end) for kind, spans in found.items() for start, end in spans]


def proposed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all that may be personal data in a free form."""
    for at in _AT.finditer(text):
        line = max(0, at.start() - 64)
        if m := _SPELT.search(text, line, at.end() + 200):
            if m.start(2) <= at.end() + 2 and not re.fullmatch(r"(?s).* at [^ ]*", m[0]):
                yield "email", *m.span()
    if ":" in text:
        for m in _GROUPS.finditer(text):
            if sum(x.isalnum() for x in m[0]) >= 3:
                yield "ip", *m.span()
    for m in _DIGITS.finditer(text):
        gaps = [m.start() + k for k, x in enumerate(m[0]) if x == " "]
        for start, end in [m.span(), *((m.start(), gap) for gap in gaps), *((gap + 1, m.end()) for gap in gaps)]:
            n = sum(map(str.isdigit, text[start:end]))
            if n >= 7:
                yield "card" if n >= 16 else "phone", start, end


def _features(kind: str, value: str, before: str, after: str) -> list[float]:
    """What the trees see of a span: its format, and what stands beside it."""
    runs = [len(x) for x in re.findall("[0-9]+", value)] or [0]
    digits = "".join(re.findall("[0-9]", value))
    return [float(x) for x in (
        STANDARD.index(kind), len(value), len(digits), len(runs), runs[0], runs[-1], max(runs), min(runs),
        *(value.count(mark) for mark in " -./():["), sum(map(str.isalpha, value)), value.startswith("+"),
        value.startswith(("0", "(0")), value.startswith("00"), " dot " in value.lower(), "::" in value, bool(_DOMAIN_ENDING.search(value)),
        bool(_DATE.search(value)), len(digits) > 12 and _luhn(digits),
        bool(_TELLING.search(before)), bool(_OTHER.search(before)), sum(map(str.isdigit, before + after)),
        before[-1:].isalnum(), before.rstrip()[-1:] in set(":="), after.lstrip()[:1] in set("%$€£°"))]


def _rewritten(kind: str, value: str) -> tuple[list[str], list[str]]:
    """A standard span as people also write it, and ordinary text that looks like it."""
    if kind == "email":
        free = []
        for local, domain in (value.split("@"), re.sub("[0-9]", "", value).split("@")):
            free += [f"{local} at {domain.replace('.', ' dot ')}", f"{local} [at] {domain}",
                     f"{local}(at){domain.replace('.', '(dot)')}"]
        return free, ["looked at the dot there", "was at one dot or another", "meet (at) noon.then"]
    if kind == "ip":
        a, b, c, d = (int(x) for x in value.split("."))
        return [f"2001:db8:{a:x}:{b:x}::{c:x}{d:02x}", f"2002:{a:x}{b:02x}:{c:x}{d:02x}::1",
                f"fe80::{a:x}:{b:x}:{c:x}:{d:x}"], \
            [f"{a % 24:02d}:{b % 60:02d}:{c % 60:02d}", f"{a % 10}:{b % 10}:{c % 10}", f"{a}:{b}:{c}:{d}"]
    digits = "".join(re.findall("[0-9]", value))
    if kind == "card":
        fours = [digits[k:k + 4] for k in range(0, len(digits), 4)]
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + int(digits[0])) % 10)
        return [mark.join(fours) for mark in " -./"], [wrong] if not _luhn(wrong) else []
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}",
            f"0{area} {middle}{last}", f"0{area}/{middle} {last}", f"(0{area}) {middle} {last}",
            f"00{digits[:-10]} {area} {middle} {last}"], [*_ORDINARY, digits]


def _scan(text: str) -> tuple[list[tuple], list[tuple]]:
    """Standard spans, and examples (kind, start, end, features): proposals that no
    standard span overlaps, and made-up ones, whose start is -1 for personal data and
    -2 for others."""
    standard = standard_spans(text)
    taken = sorted((start, end) for _, start, end in standard)
    around = lambda start, end: (text[max(0, start - _AROUND):start], text[end:end + _AROUND])
    examples, k, reached = [], 0, 0
    for kind, start, end in sorted(proposed_spans(text), key=lambda x: (x[1], x[2])):
        while k < len(taken) and taken[k][0] < end:
            reached = max(reached, taken[k][1])
            k += 1
        if reached <= start:
            examples.append((kind, start, end, _features(kind, text[start:end], *around(start, end))))
    for kind, start, end in standard:
        free, ordinary = _rewritten(kind, text[start:end])
        for label, values in ((-1, [text[start:end], *free]), (-2, ordinary)):
            examples += [(kind, label, label, _features(kind, value, *around(start, end))) for value in values]
    return standard, examples


_SPANS = "array<struct<kind: string, start: long, end: long>>"
_EXAMPLES = "array<struct<kind: string, start: long, end: long, features: array<double>>>"


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, spans and examples of every text."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    kinds = pa.list_(pa.struct(span)), pa.list_(pa.struct([*span, ("features", pa.list_(pa.float64()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scan(text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array([[dict(zip(("kind", "start", "end", "features"), x)) for x in row[k]]
                                 for row in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "spans", "examples"])

    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, spans {_SPANS}, "
                                   f"examples {_EXAMPLES}")


def fit_spans(examples: DataFrame, precision: float) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """The trees and the least score of each kind, both from all ``examples``; None if
    those for or those against are missing. For the least scores, every example is scored
    by trees fitted to the other parts of the examples: of a kind's examples above its
    least score, which is at least 0.5, ``precision`` are personal data."""
    # Most examples look like many others, so equal ones are counted and weighed together.
    fold = F.pmod(F.xxhash64("id", "kind", "features"), F.lit(_FOLDS)).alias("fold")
    counted = saved(examples.groupBy("kind", "label", "features", fold)
                    .agg(F.count(F.lit(1)).cast("double").alias("weight"))
                    .withColumn("vector", array_to_vector("features")).drop("features"), "examples")
    parts = counted.groupBy("label", "fold").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")).collect()
    # Trees look for places to split in as many rows as the square of their bins: in all.
    bins = max(32, min(40_000, math.isqrt(sum(r["n"] for r in parts)) + 1))

    def fitted(without: int | None) -> GBTClassificationModel | None:
        used = [r for r in parts if r["fold"] != without]
        if len({r["label"] for r in used}) < 2:
            return None
        return GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxDepth=4, maxIter=20,
                             stepSize=0.3, maxBins=bins, seed=1,
                             minWeightFractionPerNode=min(0.49, 3 / sum(r["weight"] for r in used))) \
            .fit(counted if without is None else counted.where(F.col("fold") != without))

    model = fitted(None)
    if model is None:
        return None
    judged = [_scored(trees, counted.where(F.col("fold") == k)) for k in range(_FOLDS) if (trees := fitted(k))]
    if not judged:
        return model, {}
    scores = reduce(DataFrame.unionByName, judged).groupBy("kind", F.floor(F.col("score") * 100).alias("step")) \
        .agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n")) \
        .orderBy(F.desc("step")).collect()
    least = {}
    for kind in STANDARD:
        steps = [row for row in scores if row.kind == kind]
        good = n = 0
        for row, below in zip(steps, [*(x.step for x in steps[1:]), 0], strict=False):
            good, n = good + row.good, n + row.n
            if good and good >= precision * n:  # halfway to the next score that examples have
                least[kind] = max(0.5, (row.step + below) / 200)
    return model, least


def _scored(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1]) \
        .drop("vector", "rawPrediction", "probability", "prediction")


def without_overlaps(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Of accepted (kind, start, end) in order of their starts, the longest where some
    overlap, so that a redaction leaves nothing of them; of equally long ones the first."""
    kept = []
    for span in spans:
        if not kept or kept[-1][2] <= span[1]:
            kept.append(span)
        elif span[2] - span[1] > kept[-1][2] - kept[-1][1]:
            kept[-1] = span
    return kept


def listed(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in
                    sorted(spans, key=lambda x: (STANDARD.index(x[0]), x[1])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       precision: float = 0.95) -> DataFrame:
    """A row per document: id, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    spans in standard form) and spans (all, as ``listed``; offsets in code points).

    NULL and empty texts have none. Repeated rows are judged alike. A collection
    without standard spans teaches nothing, so only they are reported. Time and
    memory grow in proportion to the length of a text."""
    rows = saved(_scanned(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "personal")
    examples = rows.select("row", "id", F.explode("examples").alias("x")).select("row", "id", "x.*") \
        .withColumn("label", (F.col("start") == -1).cast("double"))
    model = fit_spans(examples, precision)
    found = rows.select("row", "id", "spans")
    if model is None or not model[1]:
        found = found.withColumn("free", F.array().cast(_SPANS))
    else:
        trees, least = model
        wanted = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("kind")]
        free = _scored(trees, examples.where("start >= 0").withColumn("vector", array_to_vector("features"))) \
            .where(F.col("score") >= wanted).groupBy("row").agg(F.array_sort(
                F.collect_list(F.struct("start", "end", "kind"))).alias("sorted"))
        found = found.join(free, "row", "left").withColumn("free", F.transform(
            F.coalesce("sorted", F.array()), lambda x: F.struct(x.kind, x.start, x.end)))

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[tuple(x.values()) for x in row] for row in batch.column(1).to_pylist()]
            free = [without_overlaps([tuple(x.values()) for x in row]) for row in batch.column(2).to_pylist()]
            counts = [pa.array([sum(x[0] == kind for x in row) for row in spans], pa.int64()) for kind in STANDARD]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([hashlib.sha256(listed(row).encode()).hexdigest() for row in spans], pa.string()),
                 pa.array([listed(a + b) for a, b in zip(spans, free, strict=True)], pa.string())], names)

    names = ["id", *(f"n_{kind}" for kind in STANDARD), "base_sha256", "spans"]
    return found.select("id", "spans", "free").mapInArrow(
        reported, f"id {found.schema['id'].dataType.simpleString()}, "
        + ", ".join(f"n_{kind} long" for kind in STANDARD) + ", base_sha256 string, spans string") \
        .withColumnRenamed("id", id_col)
