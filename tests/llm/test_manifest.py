"""The data set manifest against a hash tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from meridian.llm import manifest

SCHEMA = "doc_id long, source string, text string, leaf string, size int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes, fanout):
    """The root over ``nodes`` and each one's (before, after) digests on its way up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                step = tuple("".join(nodes[j] for j in run if keep(j, i)) for keep in (int.__lt__, int.__gt__))
                for leaf in members[i]:
                    proofs[leaf].append(step)
        members = [sum((members[i] for i in run), []) for run in runs]
        nodes = [_hash(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def _expected(rows, fanout):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    trees = [_tree([_record(r[:3]) for r in group], fanout) for group in groups]
    root, above = _tree([subroot for subroot, _ in trees], fanout)
    return {r[0]: (_record(r[:3]), subroot, root, below + up)
            for group, (subroot, proofs), up in zip(groups, trees, above, strict=True)
            for r, below in zip(group, proofs, strict=True)}


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one large source, small ones, one without a name, odd texts."""
    texts = ["é\n", "", None, "a", "a"]
    return [(3 * i, "big" if i < 900 else (None, "é", "z", "Z")[i % 4] if i % 31 else f"s{i}",
             texts[i % 5] if i % 3 else f"text {i}", "x", 1) for i in range(1000)]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_in_memory(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.merkle_manifest(docs, manifest.record_digest("doc_id", "source", "text"), fanout=fanout)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in got.collect()} \
        == _expected(rows, fanout)


def test_only_unchanged_copies_give_the_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    received = F.when(F.col("doc_id") % 2 == 0, F.col("text")).otherwise(F.concat("text", F.lit("!")))
    got = manifest.merkle_manifest(
        docs, manifest.record_digest("doc_id", "text"),
        keep=[manifest.record_digest("doc_id", received).alias("received")]).select(
        "doc_id", "root", manifest.fold_proof(F.col("received"), F.col("proof")).alias("folded")).collect()
    texts = {r[0]: r[2] for r in rows}
    assert len(got) == len(rows)
    assert all((r.root == r.folded) == (r.doc_id % 2 == 0 or texts[r.doc_id] is None) for r in got)


def test_one_document_repeated_rows_and_no_documents(spark, rows):
    digest = manifest.record_digest("doc_id", "text")
    docs = spark.createDataFrame(rows, SCHEMA)
    single, = manifest.merkle_manifest(docs.where("doc_id = 3"), digest).collect()
    assert single.leaf == single.subroot == single.root and single.proof == []
    odd = docs.where("doc_id < 30").union(docs.where("doc_id = 3")).union(
        docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    got = manifest.merkle_manifest(odd, digest)
    assert got.where(manifest.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 12
    assert manifest.merkle_manifest(docs.where("false"), digest).count() == 0
