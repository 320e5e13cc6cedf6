"""The dataset manifest against trees built one by one, over rows made up for the tests."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tomeflow.llm import dataset_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string, copy int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Last node, and for each leaf the digests on its way there."""
    nodes, paths, owners = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in owners[node]:
                    paths[leaf] += [nodes[i] for i in run if i != node]
        nodes, owners = [digest(*[nodes[i] for i in run]) for run in runs], [[leaf for i in run for leaf in owners[i]] for run in runs]
    return nodes[0], paths


def expected(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        doc_id, text, lang, source, n_chars = row[:5]
        groups.setdefault(source, []).append((doc_id, digest(*map(field, (doc_id, source, lang, n_chars, text)))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(groups[s], key=lambda r: (r[0] is not None, r)) for s in order}
    trees = {s: tree([leaf for _, leaf in members[s]]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    return sorted(((doc_id, leaf, trees[s][0], root, digest(*trees[s][1][i], *tops[k]))
                   for k, s in enumerate(order) for i, (doc_id, leaf) in enumerate(members[s])), key=str)


@pytest.mark.parametrize("levels", [2, 7])
def test_manifest_equals_trees_built_one_by_one(spark, tmp_path, levels):
    draw = random.Random(3)
    sources = ["big"] * 12 + ["b", "B", "é", "", None, "alone"]
    rows = [(i, draw.choice([None, "", "a\nb", "x", "😀\n\n", "long " * 500]), draw.choice(["en", None]), draw.choice(sources), draw.choice([None, 3]), "r", 1) for i in range(150)]
    rows += [(5, "again\n", "en", "b", 1, "r", 1)] * 2 + [(None, "x", None, None, None, "r", 1), (999, "only\n", None, "single", 0, "r", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    leaf = dataset_manifest.record_digest([F.col(c) for c in dataset_manifest.FIELDS])
    found = dataset_manifest.with_proofs(docs.withColumn("leaf", leaf), levels=levels)
    assert set(found.columns) == {*docs.columns, "leaf", "subroot", "proof"}
    kept = found.withColumn("digest", dataset_manifest.proof_digest(F.col("proof"))).withColumn("folded", dataset_manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in kept), key=str) == expected(rows)
    assert all(r.folded == r.root for r in kept)


def test_altered_records_do_not_fold_to_the_root(spark, tmp_path):
    rows = [(i, ["a\nb", "ab", None, ""][i % 4], "en", "s" if i % 3 else None, 1, None, 1) for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    for row in dataset_manifest.documents_manifest(spark, str(tmp_path)).collect():
        altered = row.doc_id % 4 == 0 and zlib.crc32(str(row.doc_id).encode()) % 2 == 0
        assert row.verified == (not altered)


def test_tables_without_rows_or_with_one(spark):
    leaves = spark.createDataFrame([(1, None, "d")], "doc_id long, source string, leaf string")
    assert dataset_manifest.with_proofs(leaves.limit(0)).count() == 0
    only = dataset_manifest.with_proofs(leaves).first()
    assert (only.subroot, only.root, only.proof) == ("d", "d", [])
