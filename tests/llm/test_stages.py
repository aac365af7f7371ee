"""What the stages of a collection keep, on made-up documents."""

from __future__ import annotations

import random

import pytest

from meridian.llm.contamination import drop_contaminated
from meridian.llm.mixing import sample_to_targets
from meridian.llm.near_duplicates import drop_near_duplicates
from meridian.llm.quality import drop_low_quality


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(80))
    texts = [text() for _ in range(40)]
    rows = [(i, t, "en", "s", "x") for i, t in enumerate([*texts, texts[0], "too short"])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, `meta.url` string")


def test_short_items_drop_nothing(spark, docs):
    words = docs.where("doc_id = 5").first().text.split()
    items = spark.createDataFrame([(n, " ".join(words[:n])) for n in (2, 7)] + [(0, None)],
                                  "item_id int, text string")
    assert drop_contaminated(docs, items).count() == docs.count()
    assert drop_contaminated(docs, items, least_words=7).count() == docs.count() - 1


def test_stages_keep_the_columns_and_drop_what_they_should(spark, docs):
    ids = lambda df: {r.doc_id for r in df.collect()}
    item = docs.where("doc_id = 5").first().text.split()[10:40]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    results = {"quality": drop_low_quality(docs), "deduplicate": drop_near_duplicates(docs),
               "decontaminate": drop_contaminated(docs, items), "mix": sample_to_targets(docs)}
    assert all(df.columns == docs.columns for df in results.values())
    everything = set(range(42))
    assert ids(results["quality"]) == everything - {41}
    assert ids(results["deduplicate"]) == everything - {40}
    assert ids(results["decontaminate"]) == everything - {5}
    assert ids(results["mix"]) <= everything
