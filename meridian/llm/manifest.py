"""A manifest that proves, document by document, what a data set holds.

The digests of a group's documents (those of one source) are the leaves of a hash
tree, the roots of the groups are the leaves of one more tree, and its root stands
for the whole data set. A document's proof is the digests beside its way up:
with them, its digest gives the root again only if the document is unchanged.

Documents are numbered within their group by a distributed sort. Written in
base ``fanout``, a number names the document's way through the tree, one digit a
level. Blocks of at most ``fanout`` ** 5 neighbouring leaves are rolled up by
grouping the digits away one after the other, each time nesting the nodes below
as structs; all these steps share one shuffle. The roots of the blocks are the
leaves of the next, much smaller, roll-up. Unnesting a block hands every leaf its
proof: leaves are never joined, only whole blocks with the proof of their root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.scratch import saved
from meridian.operators.joins import broadcast_if_bounded
from meridian.operators.keys import assign_surrogate_key

_LEVELS = 5
# Proofs broadcast at most: one per block, up to about 4 kB each.
_PROOF_BROADCAST_ROWS = 10_000
PROOF = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns, each as its UTF-8 length, a colon and its value,
    or ``-`` if NULL, so that no two different records give the same input."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` and the digests of its proof give."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's neighbours up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _remaining(size: Column, fanout: int, level: int) -> Column:
    """How many nodes a tree of ``size`` leaves has after ``level`` roll-ups."""
    return F.ceil(size / F.lit(fanout ** level))


def _rolled_up(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Blocks of ``nodes`` (tree, size, place, digest, leaf), of the blocks' roots,
    and so on up to one block a tree. A block has tree, size, place, digest and
    the nodes below it."""
    stages = []
    while True:
        span = fanout ** _LEVELS
        digits = [F.floor(F.col("place") / fanout ** k).cast("long") % fanout for k in range(_LEVELS)]
        rows = nodes.select("tree", "size", F.floor(F.col("place") / span).cast("long").alias("block"),
                            *[digit.alias(f"d{k}") for k, digit in enumerate(digits)],
                            "digest", F.col("leaf").alias("below")).repartition("tree", "block")
        for k in range(_LEVELS):
            grouped = rows.groupBy("tree", "size", "block", *[f"d{j}" for j in range(k + 1, _LEVELS)]).agg(
                F.sort_array(F.collect_list(F.struct(F.col(f"d{k}").alias("place"), "digest", "below")))
                .alias("below"))
            # A node that is the only one left is the root: it is not hashed again.
            rows = grouped.withColumn("digest", F.when(
                _remaining(F.col("size"), fanout, k) > 1,
                F.sha2(F.array_join(F.col("below.digest"), ""), 256)).otherwise(F.col("below")[0]["digest"]))
        stages.append(saved(rows.withColumnRenamed("block", "place"), "blocks"))
        roots = stages[-1].select("tree", _remaining(F.col("size"), fanout, _LEVELS).cast("long").alias("size"),
                                  "place", "digest", F.lit(True).alias("leaf"))
        if roots.where("size > 1").isEmpty():
            return stages
        nodes = roots


def _unrolled(stages: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves of rolled-up blocks: tree, place, digest, leaf, proof and the
    further columns of ``tops`` (tree, place, proof, ...), which has a row per tree."""
    carried = [c for c in tops.columns if c not in ("tree", "place", "proof")]
    for blocks in reversed(stages):
        found = F.array(F.struct(F.lit(0).cast("long").alias("place"), "digest", "below", "proof"))
        for level in reversed(range(_LEVELS)):
            found = F.flatten(F.transform(found, _children(fanout, level)))
        rows = blocks.join(broadcast_if_bounded(tops, _PROOF_BROADCAST_ROWS), ["tree", "place"]).select(
            "tree", (F.col("place") * fanout ** _LEVELS).alias("first"), *carried, F.explode(found).alias("node"))
        tops = rows.select("tree", (F.col("first") + F.col("node.place")).alias("place"), "node.digest",
                           F.col("node.below").alias("leaf"), "node.proof", *carried)
        if blocks is not stages[0]:
            tops = saved(tops.drop("digest", "leaf"), "proofs")
    return tops


def _children(fanout: int, level: int) -> Callable[[Column], Column]:
    """Turns a node into those below it, each with its proof."""
    def below(parent: Column) -> Column:
        return F.transform(parent.below, lambda node: F.struct(
            (parent.place * fanout + node.place).alias("place"), node.digest.alias("digest"),
            node.below.alias("below"),
            F.concat(_step(parent.below, node.place, fanout, level), parent.proof).alias("proof")))
    return below


def _step(siblings: Column, place: Column, fanout: int, level: int) -> Column:
    """The digests before and after a node; nothing where its tree had only that node left."""
    def joined(keep: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.filter(siblings, keep), lambda x: x.digest), "")

    step = F.struct(joined(lambda x: x.place < place).alias("before"),
                    joined(lambda x: x.place > place).alias("after"))
    return F.when(_remaining(F.col("size"), fanout, level) > 1, F.array(step)).otherwise(F.array().cast(PROOF))


def merkle_manifest(docs: DataFrame, digest: Column, group_col: str = "source", order_col: str = "doc_id",
                    keep: Sequence[Column] = (), fanout: int = 3) -> DataFrame:
    """A row per document: ``order_col``, leaf (its ``digest``), subroot (of its
    group), root (of all), proof (an array of the digests before and after its
    way, from the leaf up), and the columns of ``keep``, such as the digest of
    another copy, which ``fold_proof`` checks.

    Leaves ascend by ``order_col``, NULL first, and equal ones by their digest;
    groups ascend bytewise, NULL first. Every ``fanout`` neighbours, fewer at the
    end, become one node until one is left. An empty table gives no rows."""
    kept = F.struct(F.col(order_col).alias("order"), *keep)
    # Texts are read once, for their digests; all further steps read only these.
    leaves = saved(docs.select(F.col(group_col).alias("group"), digest.alias("digest"), kept.alias("leaf")),
                   "leaves")
    numbered = saved(assign_surrogate_key(
        leaves, [F.col("group").asc_nulls_first(), F.col("leaf.order").asc_nulls_first(), F.col("digest")],
        "number"), "numbered")
    groups = saved(assign_surrogate_key(
        numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size")),
        [F.col("group").asc_nulls_first()], "tree"), "groups")
    nodes = numbered.join(broadcast_if_bounded(groups.withColumnRenamed("group", "name")),
                          F.col("group").eqNullSafe(F.col("name")))
    stages = _rolled_up(nodes.select("tree", "size", (F.col("number") - F.col("first")).alias("place"),
                                     "digest", "leaf"), fanout)
    subroots = stages[-1].select("tree", "digest")
    upper = _rolled_up(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("size"),
        (F.col("tree") - 1).alias("place"), "digest", F.lit(True).alias("leaf")), fanout)
    start = upper[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    tops = _unrolled(upper, start, fanout).select(
        (F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
        F.col("digest").alias("subroot"), "root")
    return _unrolled(stages, saved(tops, "subroots"), fanout).select(
        F.col("leaf.order").alias(order_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col("leaf")[name].alias(name) for name in nodes.schema["leaf"].dataType.fieldNames()[1:]])
