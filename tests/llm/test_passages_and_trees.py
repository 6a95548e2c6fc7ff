"""Repeated passages, prefix trees and manifests against plain versions.  All texts and chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starflow.llm import passages
from starflow.llm.merkle import dataset_manifest, fold, leaf_digest, path_digest
from starflow.llm.passages import remove_passages
from starflow.llm.prefix_tree import prefix_tree


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _without_passages(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def test_repeated_passages_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    invented = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared, looped = invented(60), invented(7)
    texts = [" ".join(invented(rng.randrange(50)) + shared[rng.randrange(20):rng.randrange(40, 61)] + invented(30))
             for _ in range(60)]
    texts += [" ".join(["a"] * n) for n in (34, 35, 36, 120)] + [" ".join(looped * 12), " ".join(invented(60)) * 2]
    texts += [None, "", " \t\n", "one", " ".join(shared), "\x0b".join(shared), "\n ".join(shared) + "  "]
    texts += [" ".join(invented(passages.BLOCK + 100))] * 2
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)] + [(3, texts[3])] * 2
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, row string").repartition(4)
    for crowd in (passages.CROWD, 2):  # the second deals each frequent minimiser over many crowds
        monkeypatch.setattr(passages, "CROWD", crowd)
        got = sorted((tuple(r) for r in remove_passages(frame).select("doc_id", "n_words", "n_removed", "text").collect()),
                     key=str)
        assert got == _without_passages(rows)
    assert remove_passages(frame.limit(0)).count() == 0


def _tree(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return sorted(((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node],
                    saved[node], _sha(",".join(map(str, sorted(ends.get(node, [])))))) for node, own in members.items()),
                  key=str)


def test_prefix_tree_is_the_same_for_any_number_of_shards(spark):
    rng = random.Random(3)
    rows = [(i, [(rng.choice("ua"), rng.choice(["x", "yy", "", "é"])) for _ in range(rng.choice([0, 1, 2, 3, 20, 40]))])
            for i in range(300)]
    rows += [(1000 + i, [("u", "x")] * rng.choice([1, 2, 35])) for i in range(200)] + [(7, rows[7][1])]
    given = rows + [(None, [("u", "left out")])]
    frame = spark.createDataFrame(
        [(c, [(r, t or None) for r, t in turns] or None, b"clash") for c, turns in given],
        "conv_id long, turns array<struct<role:string,text:string>>, path binary").repartition(3)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    for shards in (1, 9):
        assert sorted((tuple(r) for r in prefix_tree(frame, shards).select(columns).collect()), key=str) == _tree(rows)
    assert prefix_tree(frame.limit(0)).count() == 0


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, at):
    for level in levels[:-1]:
        run = at // 8 * 8
        yield from level[run:at] + level[at + 1:run + 8]
        at //= 8


def test_manifest_matches_a_plain_tree_and_finds_changes(spark):
    rows = [(i, f"é{i}" if i % 11 else None, part) for part, n in (("b", 70), (None, 9), ("a", 1), ("", 65)) for i in range(n)]
    rows += [(None, "x", "a"), (5, "é5", "b"), (5, "é5", "b")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, part string, at int").repartition(3)
    changed = F.when(F.col("id") == 5, F.lit("forged")).otherwise(F.col("text"))
    manifest = dataset_manifest(frame.withColumn("received", leaf_digest(F.col("id"), changed)),
                                leaf_digest(F.col("id"), F.col("text")), "part", "id", keep=("received",))
    got = manifest.select("id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof"),
                          (fold(F.col("received"), F.col("path")) == F.col("root")).alias("sound")).collect()

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for i, text, part in rows:
        leaves.setdefault(part, []).append((i is not None, i or 0, _sha(written(i) + written(text))))
    parts = sorted(leaves, key=lambda p: (p is not None, p or ""))
    trees = {p: _levels([leaf for *_, leaf in sorted(leaves[p])]) for p in parts}
    top = _levels([trees[p][-1][0] for p in parts])
    want = [(i if named else None, leaf, trees[p][-1][0], top[-1][0],
             _sha("".join([*_siblings(trees[p], at), *_siblings(top, k)])), i != 5 or not named)
            for k, p in enumerate(parts) for at, (named, i, leaf) in enumerate(sorted(leaves[p]))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert dataset_manifest(frame.limit(0), leaf_digest(F.col("id")), "part", "id").count() == 0
