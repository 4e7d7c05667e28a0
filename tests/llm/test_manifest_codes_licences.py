"""Merkle manifests, vector codes and licence scans against plain versions, on small rows made up for the tests."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import licences, merkle, queries, vector_codes

TEXTS = ["one", "", None, "zwei\nzwei", "three " * 4000, "vier"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes, fan_out):
    """Root of a tree, and for each leaf what stands before and after it at every level."""
    proofs, covers = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fan_out, len(nodes))) for k in range(0, len(nodes), fan_out)]
        for run in runs:
            for k in run:
                for leaf in covers[k]:
                    proofs[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        nodes, covers = [digest(*(nodes[k] for k in run)) for run in runs], [sum((covers[k] for k in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fan_out, subtree", [(2, 4), (3, 9), (2, 1024)])
def test_manifest_matches_plain_trees(spark, monkeypatch, fan_out, subtree):
    monkeypatch.setattr(merkle, "SUBTREE_LEAVES", subtree)
    groups = {None: 1, "": 2, "a": 37, "é": 9}
    rows = [(k * 7 % 101, group, TEXTS[k % 6]) for group, size in groups.items() for k in range(size)]
    rows += [(3, "a", "one"), (3, "a", "one"), (None, "a", "no id")]
    table = spark.createDataFrame([(*row, "p", "r") for row in rows], "doc_id long, lang string, text string, proof string, root string")
    leaves = table.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    found = leaves.withColumn("later", F.when(F.col("doc_id") == 14, "changed"))

    def leaf(doc, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, text)))

    trees = {}
    for group in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        members = sorted((-1 if doc is None else doc, leaf(doc, text)) for doc, lang, text in rows if lang == group)
        trees[group] = members, *plain_tree([node for _, node in members], fan_out)
    root, tops = plain_tree([tree[1] for tree in trees.values()], fan_out)
    want = sorted(
        (doc, node, subroot, root, tuple(proof + top), doc != 14)
        for (members, subroot, proofs), top in zip(trees.values(), tops) for (doc, node), proof in zip(members, proofs)
    )
    out = merkle.merkle_manifest(found, found_column="later", fan_out=fan_out).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r.verified) for r in out)
    assert got == want
    assert all((r.folded_root == root) == r.verified for r in out)


def test_nearest_entries_match_all_distances():
    draw = np.random.default_rng(7)
    for high, size, count in [(2, 3, 256), (40, 4, 200), (1 << 27, 4, 70), (500, 1, 3), (9, 2, 1)]:
        parts, entries = draw.integers(-high, high, (700, size)), draw.integers(-high, high, (count, size))
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        index, best = vector_codes.nearest_entries(parts, entries)
        assert (index == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_codes_match_a_plain_version(spark):
    draw = np.random.default_rng(3)
    rows = [(k, draw.normal(size=8).round(2).tolist(), k % 3 or None) for k in range(90)]
    odd = [None, [], [1.0] * 7 + [None], [math.nan] * 8, [math.inf] + [0.0] * 7, [0.5] * 7, [1e30] * 8]
    table = spark.createDataFrame(
        [*rows, *((100 + k, vector, 1) for k, vector in enumerate(odd)), (None, [0.0] * 8, 1), rows[50]],
        "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("clashes"))
    codes, codebooks = vector_codes.encode_vectors(table, parts=4, entries=16, rounds=3)

    whole = np.array([[math.floor(1024 * x) for x in vector] for _, vector, _ in [*rows, rows[50]]]).reshape(91, 4, 2)
    books = whole[:16].swapaxes(0, 1).copy()
    for step in range(4):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        index = distance.argmin(axis=2)
        for part in range(4 if step < 3 else 0):
            for entry in set(index[:, part]):
                members = whole[index[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    assert (books == codebooks).all()
    errors = distance.min(axis=2).sum(axis=1)
    labels = [label for _, _, label in [*rows, rows[50]]]
    total = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in labels}
    want = [(k, label, "".join(f"{x:02x}" for x in code), error, total[label])
            for k, label, code, error in zip([*range(90), 50], labels, index, errors)]
    assert sorted(codes.collect()) == sorted(want)


NOTICE = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
          "documentation files (the \"Software\")")
QUOTES = [
    (1, f"/* {NOTICE} */ int main();", ["mit"]),
    (2, NOTICE.replace("associated", "attached"), ["mit"]),
    (3, "permission granted to any person: free copies of this software, files and documentation", []),
    (4, "Released UNDER the MIT-License.\nLicensed under the Apache License, Version 2.0 (CC BY NC), under the MIT license", ["apache-2", "cc-by-nc", "mit"]),
    (5, "Licensed under the GNU General Public License, version 3.", ["gpl-3"]),
    (6, "mit dem Zug, mit dem Rad, mit license", []),
    (7, "license under the mit", []),
    (7, None, []),
    (None, "", []),
    (8, "x " * 30000 + "cc by nc", ["cc-by-nc"]),
    (9, "é cc by ncé cc by nc", ["cc-by-nc"]),
]


def test_licences_named_and_quoted(spark):
    docs = spark.createDataFrame([(doc, text, "clashes") for doc, text, _ in QUOTES], "doc_id long, text string, words string")
    find = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    want = []
    for doc, text, labels in QUOTES:
        words = find((text or "").lower())
        names = sorted((at, label) for phrase, label in licences.NAMES.items() for at in range(len(words))
                       if words[at : at + len(phrase.split())] == phrase.split())
        want.append((str(doc), len(words), names, labels))
    out = licences.scan_licences(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(n) for n in r.names], r.labels) for r in out) == sorted(want)
    score = {r.doc_id: r.score for r in out if r.n_words}
    assert score[4] == 1 and score[1] > 0.99 > score[2] >= 0.6 and score[3] == 0


def test_a_notice_of_frequent_words_is_found_in_place(spark):
    # Every document has the notice's words, only one in their order.
    notices = [("own", "all of these words stand here", "words stand")]
    rows = [(k, "here stand words these of all " * (k + 1)) for k in range(20)] + [(20, "so all of these words stand here")]
    out = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), notices=notices)
    assert [r.doc_id for r in out.filter("size(labels) > 0").collect()] == [20]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string, leaf string")
    assert merkle.merkle_manifest(docs).count() == 0
    assert licences.scan_licences(docs).count() == 0
    codes, codebooks = vector_codes.encode_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and codebooks.size == 0


def test_reports_cover_whole_tables(spark, small_dir):
    docs, vectors = (spark.read.parquet(f"{small_dir}/{name}.parquet").count() for name in ("documents", "embeddings"))
    assert queries.embedding_codes(spark, small_dir).count() == vectors
    assert queries.document_licences(spark, small_dir).filter("score between 0 and 1").count() == docs
