"""Personal data by rule against the plain patterns, and in free forms on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from functools import reduce

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import personal_data

# All addresses and numbers in this file are made up for the test.
PIECES = ["@", "@", ".", ".", "a", "b", "-", "+", "1", "22", "255", "256", "000", "0", " ", "(", ")", "é",
          "x.y", "12345678", "4111111111111111", "\n", "5000677111630122"]


def _checks(digits):
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def _by_pattern(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19),
                                       ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or _checks(digits)):
                found.append((kind, m))
    return [(kind, *m.span()) for kind, m in found]


def test_standard_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 16)))
        assert personal_data.standard_spans(text) == _by_pattern(text), text


@pytest.fixture(scope="module")
def rows():
    """Prose with two standard spans each, as a collection has them."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    makers = [lambda: f"{word()}.{word()}@{word()}.example.com",
              lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
              lambda: next(x for x in iter(lambda: digits(16), None) if _checks(x)),
              lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}"]
    prose = lambda: " ".join(word() for _ in range(rng.randint(3, 12)))
    return [(i, f"{prose()} {makers[i % 4]()} {word()} {makers[i // 4 % 4]()} {prose()}")
            for i in range(1600)]


def test_free_forms_are_found_and_ordinary_numbers_are_not(spark, rows):
    private = ["ring (415) 555-0133 soon", "ring 415-555-0133 soon", "jo.do [at] mail.example.com",
               "abc def +1 (269) 555-3296 4111111111111111 abc"]
    ordinary = ["on 2024-01-31 12:30:45 it", "it cost 1.250.000 then", "book 978-3-16-148410-0 here", "just words",
                "", None]
    probes = [(10_000 + i, text) for i, text in enumerate([*private, *ordinary])]
    docs = spark.createDataFrame([*rows, *probes, probes[0]], "doc_id long, text string").repartition(3)
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(rows) + len(probes) + 1
    texts = dict([*rows, *probes])
    for r in got:
        spans = [(kind, int(a), int(b)) for kind, a, b in (x.split(":") for x in r.spans.split(",") if x)]
        base = _by_pattern(texts[r.doc_id] or "")
        assert set(base) <= set(spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == \
            tuple(sum(x[0] == kind for x in base) for kind in personal_data.STANDARD)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest()
        if r.doc_id >= 10_000:
            assert bool(spans) == (r.doc_id < 10_000 + len(private)), (texts[r.doc_id], spans)
    both = next(r for r in got if r.doc_id == 10_003)
    assert both.spans == "card:26:42,phone:8:25"


def test_without_standard_spans_nothing_is_learnt(spark):
    docs = spark.createDataFrame([(1, "ring 415-555-0133"), (2, None)], "doc_id long, text string")
    assert [r.spans for r in personal_data.find_personal_data(docs).collect()] == ["", ""]
    assert personal_data.find_personal_data(docs.where("false")).count() == 0


def test_every_example_counts(spark):
    """60,000 examples of one form against 40,000 equal ones for it: no part of them is left out."""
    parts = [(0, 40_000, 1.0, 1.0), (40_000, 100_000, 0.0, 1.0), (100_000, 150_000, 1.0, 9.0), (150_000, 151_000, 0.0, 2.0)]
    examples = reduce(DataFrame.unionByName, (spark.range(a, b).select(
        "id", F.lit("phone").alias("kind"), F.lit(label).alias("label"), F.array(F.lit(x), F.lit(0.0)).alias("features"))
        for a, b, label, x in parts))
    model, least = personal_data.fit_spans(examples, 0.95)
    assert model.predict(Vectors.dense(9, 0)) == 1 and model.predict(Vectors.dense(1, 0)) == 0
    share = model.predictProbability(Vectors.dense(1, 0))[1]
    assert abs(share - 0.4) < 0.02 and least["phone"] > share


def test_rare_examples_count_wherever_they_fall(spark):
    """A form whose few examples lie in one fifth of all, as ids are dealt, is learnt as well."""
    form = lambda a, b, label, x: spark.range(a, b).select(
        "id", F.lit("phone").alias("kind"), F.lit(label).alias("label"), F.array(F.lit(x), F.lit(0.0)).alias("features"))
    rare = form(4000, 6000, 0.0, 9.0).where(F.pmod(F.xxhash64("id", "kind", "features"), F.lit(5)) == 0)
    model, _ = personal_data.fit_spans(
        form(0, 2000, 0.0, 1.0).unionByName(form(2000, 4000, 1.0, 5.0)).unionByName(rare), 0.95)
    assert [model.predict(Vectors.dense(x, 0)) for x in (1, 5, 9)] == [0, 1, 0]


def test_overlapping_spans_leave_the_longest():
    spans = [("phone", 0, 9), ("card", 5, 20), ("phone", 15, 30), ("ip", 30, 40)]
    assert personal_data.without_overlaps(spans) == [("card", 5, 20), ("ip", 30, 40)]
