"""Groups of near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a percentage; links are transitive, and each group is named after
its smallest document id.

Ordinary banding needs fresh MinHash values for every table. Here two small
collections of ``side`` partial keys are made from ``2 * side * depth`` values,
and every pair (one partial key of each collection) is a table key: 8 x 8 = 64
tables from 32 values. At similarity 0.8 a pair shares no table with
probability 0.0006, at 0.9 with 0.000004.

The steps, none of which gathers a group in one place:

1. Sketch each text once: set size, set fingerprint, partial keys.
2. Documents with equal shingle sets are one node, the smallest id.
3. Each document is compared with one other, the smallest id that it shares a
   table bucket with; links are confirmed on the full sets.
4. Buckets may still hold members of different components. Shingles that no
   other such member has bound how similar a document can be to any of them,
   which rules out most that merely share a passage. The others are compared
   first with the most central member of the bucket, then with all members of
   other components that share a table with them. Here the leader that both were compared with
   in step 3 gives a second bound (``_within_reach``), which rules out most
   copies of one text with too many changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.scratch import ID_BROADCAST_ROWS, saved, without_ids
from meridian.llm.shingles import MinHasher, shingle_set
from meridian.operators.graph import connected_components
from meridian.operators.joins import broadcast_if_bounded


def _sketch(batches: Iterator[pa.RecordBatch], words: int, side: int,
            depth: int) -> Iterator[pa.RecordBatch]:
    """(id, n, print_a, print_b, left, right) for (id, text) rows."""
    hasher = MinHasher(2 * side * depth)
    for batch in batches:
        sizes, prints, keys = [], [], []
        for text in batch.column(1):
            found = shingle_set(text.as_py(), words)
            sizes.append(len(found))
            if len(found):
                prints.append((found.sum(), np.bitwise_xor.reduce(found * found)))
                keys.append(hasher.minima(found).reshape(2 * side, depth)
                            .dot(np.arange(1, 2 * depth, 2, dtype=np.uint64)))
            else:
                prints.append((0, 0))
                keys.append(np.zeros(2 * side, np.uint64))
        prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
        keys = np.array(keys, np.uint64).reshape(-1, 2, side).view(np.int64)
        every = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * side)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]),
             pa.array(prints[:, 1]), *(pa.ListArray.from_arrays(every, pa.array(keys[:, k].ravel()))
                                       for k in (0, 1))],
            ["id", "n", "print_a", "print_b", "left", "right"])


def _similar(batches: Iterator[pa.RecordBatch], words: int,
             percent: int) -> Iterator[pa.RecordBatch]:
    """(a, b, shared, linked) of (a, b, text_a, text_b) rows: how many shingles the
    full sets share, and whether they are similar enough."""
    last, first = None, np.zeros(0, np.uint64)
    for batch in batches:
        both, linked = [], []
        for text_a, text_b in zip(batch.column(2), batch.column(3), strict=True):
            text = text_a.as_py()
            if text != last:
                last, first = text, shingle_set(text, words)
            second = shingle_set(text_b.as_py(), words)
            union = len(np.unique(np.concatenate((first, second))))
            shared = len(first) + len(second) - union
            both.append(shared)
            linked.append(shared > 0 and 100 * shared >= percent * union)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(both, pa.int64()), pa.array(linked, pa.bool_())],
            ["a", "b", "shared", "linked"])


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) with what ``_similar`` says of their texts, written out."""
    kind = texts.schema["id"].dataType.simpleString()
    side = [texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
    both = pairs.join(side[1], "b").join(side[0], "a").select("a", "b", "text_a", "text_b")
    return saved(both.mapInArrow(partial(_similar, words=words, percent=percent),
                                 f"a {kind}, b {kind}, shared long, linked boolean"), "compared")


def _pair(left: str, right: str) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of every document that has a link."""
    members = links.select(F.col("b").alias("id"), F.col("a").alias("leader")) \
        .union(links.select("a", "a"))
    return connected_components(members, "id", "leader")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80, side: int = 8, depth: int = 2) -> DataFrame:
    """One row per document id: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; ``kept`` marks that document. Texts that are NULL, empty or
    white space have no shingles and no links; texts shorter than a shingle are
    one shingle. Rows that repeat an id are one document, with the links of
    each of its texts; rows without an id are left out. Other columns are
    not read.
    """
    texts = docs.where(F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = saved(texts.mapInArrow(
        partial(_sketch, words=words, side=side, depth=depth),
        f"id {kind}, n long, print_a long, print_b long, left array<long>, right array<long>"),
        "sketches")

    prints = ["n", "print_a", "print_b"]
    nodes = sketches.where("n > 0").groupBy(*prints).agg(F.min("id").alias("node"))
    shown = sketches.join(nodes, prints)
    tables = F.array(*[F.xxhash64(F.col("left")[i], F.col("right")[j], F.lit(i * side + j))
                       for i in range(side) for j in range(side)])
    keyed = shown.where("id = node").select("id", "n", F.explode(tables).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .where("low < high").drop("high")
    members = saved(keyed.join(shared, "key"), "buckets")

    stars = members.groupBy("id").agg(F.min("low").alias("low")).where("low < id") \
        .select(*_pair("low", "id"))
    # An id with several texts joins the groups of all of them.
    repeated = sketches.groupBy("id").count().where("count > 1").select("id")
    own = shown.join(repeated, "id").where("id != node").select(*_pair("node", "id")).distinct()
    stars = _compared(stars, texts, words, percent)
    groups = _merge_rest(members, sketches, stars, stars.where("linked").select("a", "b").union(own),
                         texts, words, percent, side)

    placed = shown.groupBy("id").agg(F.min("node").alias("node")) \
        .join(groups.withColumnRenamed("id", "node"), "node", "left") \
        .select("id", F.coalesce("component", "node").alias("component"))
    sizes = sketches.groupBy("id").agg(F.max("n").alias("n_shingles"))
    component = F.coalesce("component", "id")
    return sizes.join(placed, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column(1)]
        at = np.repeat(np.arange(len(found)), [len(x) for x in found])
        for start in range(0, len(at), 1_000_000):
            part = at[start:start + 1_000_000]
            low, high = part[0], part[-1] + 1
            skip = start - sum(len(x) for x in found[:low])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(part)),
                 pa.array(np.concatenate(found[low:high])[skip:skip + len(part)])], ["id", "shingle"])


def _shareable(members: DataFrame, sizes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(id, most): how many shingles of each member another member has as well.
    No member can share more than that with any other."""
    ids = broadcast_if_bounded(saved(members.select("id").distinct(), "ids"), ID_BROADCAST_ROWS)
    kind = texts.schema["id"].dataType.simpleString()
    shingles = texts.join(ids, "id", "left_semi") \
        .mapInArrow(partial(_shingles, words=words), f"id {kind}, shingle long")
    own = shingles.groupBy("shingle").agg(F.count("id").alias("times"), F.min("id").alias("id")) \
        .where("times = 1").groupBy("id").agg(F.count("shingle").alias("own"))
    return saved(sizes.join(ids, "id", "left_semi").join(own, "id", "left")
                 .select("id", (F.col("total") - F.coalesce("own", F.lit(0))).alias("most")), "shareable")


def _leaders(stars: DataFrame, sizes: DataFrame) -> DataFrame:
    """(id, hub, held): the leader each document was compared with and how many
    shingles they share. Leaders are their own; ids with several texts have none."""
    single = sizes.where("texts = 1")
    known = stars.select(F.col("b").alias("id"), F.col("a").alias("hub"), F.col("shared").alias("held"))
    first = stars.select(F.col("a").alias("id")).distinct().join(known, "id", "left_anti")
    return known.union(first.join(single, "id").select("id", "id", "total")) \
        .join(single.select("id"), "id", "left_semi") \
        .join(single.select(F.col("id").alias("hub")), "hub", "left_semi").select("id", "hub", "held")


def _within_reach(percent: int) -> Column:
    """Whether two documents with a common leader can be similar enough.

    What they share lies within the leader, where it is at most what either
    has of it, or outside, where it is at most what either has in common with
    any other member. Similarity s of sets of n and m needs s / (1 + s) * (n + m)."""
    inside = F.least("held", "their_held")
    outside = F.least(F.col("most") - F.col("held"), F.col("their_most") - F.col("their_held"))
    reached = (100 + percent) * (inside + outside) >= percent * (F.col("n") + F.col("their_n"))
    return F.coalesce((F.col("hub") != F.col("their_hub")) | reached, F.lit(True))


def _rest_pairs(able: DataFrame, sketches: DataFrame, side: int, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different components that share a table.

    A pair shares a table if it has an equal left key and an equal right key.
    Documents meet in the buckets of their left keys, and each pair is
    made once, in the first bucket that it shares."""
    rows = able.join(sketches.select("id", "n", "left", "right"), ["id", "n"]) \
        .select("*", F.posexplode("left").alias("at", "part"))
    first = rows.groupBy("at", "part").agg(F.min("own").alias("first"), F.max("own").alias("last")) \
        .where("first < last").drop("last")
    others = rows.select("at", "part", *[F.col(c).alias(f"their_{c}") for c in able.columns],
                         F.col("left").alias("their_left"), F.col("right").alias("their_right"))
    same = {c: [F.col(c)[i] == F.col(f"their_{c}")[i] for i in range(side)]
            for c in ("left", "right")}
    once = F.coalesce(*[F.when(x, i) for i, x in enumerate(same["left"])]) == F.col("at")
    fits = (100 + percent) * F.least("most", "their_most") >= percent * (F.col("n") + F.col("their_n"))
    return rows.join(first, ["at", "part"]).where("own != first").join(others, ["at", "part"]) \
        .where((F.col("own") != F.col("their_own"))
               & ((F.col("their_own") == F.col("first")) | (F.col("id") < F.col("their_id")))
               & fits & _within_reach(percent) & once & reduce(or_, same["right"])) \
        .select(*_pair("id", "their_id"))


def _central_pairs(able: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each document and the most central member of all its
    buckets, the one with the fewest shingles of its own."""
    lead = able.groupBy("key").agg(F.min(F.struct(
        (F.col("n") - F.col("most")).alias("alone"), F.col("id").alias("other"),
        F.col("own").alias("theirs"), F.col("n").alias("size"),
        F.col("most").alias("limit"))).alias("lead")).select("key", "lead.*")
    fits = (100 + percent) * F.least("most", "limit") >= percent * (F.col("n") + F.col("size"))
    return able.join(lead, "key").where((F.col("own") != F.col("theirs")) & fits) \
        .groupBy("id").agg(F.min(F.struct("alone", "other")).alias("lead")) \
        .select(*_pair("id", "lead.other"))


def _merge_rest(members: DataFrame, sketches: DataFrame, stars: DataFrame, links: DataFrame,
                texts: DataFrame, words: int, percent: int, side: int) -> DataFrame:
    """The components of ``links`` and of further links between bucket members
    that are in different components so far. ``stars`` are the comparisons made."""
    groups, shareable = _components(links), None
    sizes = sketches.groupBy("id").agg(F.sum("n").alias("total"), F.count("n").alias("texts"))
    for everyone in (False, True):
        placed = members.select("key", "id", "n").join(groups, "id", "left") \
            .select("key", "id", "n", F.coalesce("component", "id").alias("own"))
        heads = placed.groupBy("key").agg(
            F.min("own").alias("first"), F.max("own").alias("last"),
            F.min("n").alias("least")).where("first < last").select("key", "least")
        mixed = saved(placed.join(heads, "key"), "mixed")
        if mixed.isEmpty():
            return groups
        if shareable is None:
            shareable = _shareable(mixed, sizes, texts, words)
        able = mixed.join(shareable, "id") \
            .where((100 + percent) * F.col("most") >= percent * (F.col("n") + F.col("least")))
        if everyone:
            able = able.select("id", "n", "own", "most").distinct() \
                .join(_leaders(stars, sizes), "id", "left")
            pairs = _rest_pairs(able, sketches, side, percent)
        else:
            pairs = _central_pairs(able, percent)
        more = _compared(pairs.distinct(), texts, words, percent).where("linked").select("a", "b")
        if not more.isEmpty():
            links = links.union(more)
            groups = _components(links)
    return groups


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the
    smallest id. Rows without an id stay; of rows that repeat an id one stays."""
    found = saved(near_duplicates(docs, id_col, text_col, words, percent), "duplicates")
    kept = without_ids(docs, found.where("not kept"), id_col)
    rows = docs.where(F.col(id_col).isNotNull()).count()
    if rows > found.count():
        kept = kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]) \
            .union(kept.where(F.col(id_col).isNull()))
    return kept
