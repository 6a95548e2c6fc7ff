"""Operators over whole corpora, against brute force and their own guarantees.  All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starflow.llm.common import connected_components, stored
from starflow.llm.mixing import fair_pattern, mix_sources, schedule, tempered_units
from starflow.llm.packing import END, Encoder, best_fit, cut, improve, pack_documents
from starflow.llm.sharding import shard_by_bytes
from starflow.llm.shingle_join import (bucket_counts, may_be_similar, shingle_groups, shingles, signatures,
                                       similar)
from starflow.llm.vector_dedup import near_vectors

DOCS = "doc_id long, text string, source string, shard string"


def _groups(nodes, links):
    first = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _groups({n for link in links for n in link}, links)


def test_shards_are_contiguous_and_even(spark):
    rows = [(i // 2 if i % 7 else None, "é" * (i * 37 % 50), "s", "clash") for i in range(500)] + [(3, "x", "s", None)] * 300
    frame = spark.createDataFrame(rows, DOCS)
    got = shard_by_bytes(frame, F.octet_length("text"), 5).select("*", F.octet_length("text").alias("size")).collect()
    assert len(got) == 800
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 2 * 100
    for s in range(5):
        own = sorted((r for r in got if r.shard == s), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        ids = [-1 if r.doc_id is None else r.doc_id for r in own]
        assert ids == sorted(ids)
    assert shard_by_bytes(frame.limit(0), F.lit(1)).count() == 0


def test_bucket_counts_keep_similar_sets_and_part_others():
    draw = np.random.default_rng(5)
    parted = 0
    for size in (512, 1000, 1023, 1024, 5000, 40_000):
        whole = np.unique(draw.integers(0, 2**63, 2 * size).astype(np.uint64))
        for shared in (0, 0.3, 0.6, 0.88, 0.9, 1):  # of each set; 0.889 makes sets of one size similar
            common = int(size * shared)
            a, b = np.sort(whole[:size]), np.sort(np.concatenate((whole[:common], whole[size:2 * size - common])))
            close = may_be_similar(bucket_counts(a), bucket_counts(b))
            assert close or not similar(a, b)
            assert not close or shared > 0.3
            parted += not close
        longer = np.sort(whole[:size * 5 // 4])  # often with twice the buckets
        assert similar(whole[:size], longer) and may_be_similar(bucket_counts(whole[:size]), bucket_counts(longer))
    assert parted >= 12
    assert bucket_counts(whole[:511]) is None and may_be_similar(None, bucket_counts(whole))


def test_shingle_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = ["", None, "  \n", "one two", "ONE  two", "one two three"]
    for n in (4, 6, 9, 15, 40, 130, 400):
        for _ in range(6):
            base = [rng.choice(words) for _ in range(n)]
            texts += [" ".join(base)] * 2
            for edits in (1, 1, 2, 3, 5):
                near = list(base)
                for _ in range(edits):
                    near[rng.randrange(n)] = rng.choice(words)
                texts.append("\t".join(near[rng.randrange(2):]))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j in range(i) for b in [sets[j]]
             if a and 100 * len(a & b) >= 80 * len(a | b)]
    expected = _groups(range(len(texts)), links)
    frame = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(frame).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert shingle_groups(frame.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(30)) for w in ("a", "b", "c", "d"))
    rows = [(5, one), (5, one), (3, one + " x"), (None, two), (None, two), (7, three), (7, one), (None, four), (9, four), (8, None), (8, None)]
    frame = stored(spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS).repartition(3), "test-copies")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, frame, "").collect()]
    assert sorted(got, key=str) == sorted([(3, one + " x"), (None, two), (7, three), (9, four), (8, None), (8, None)], key=str)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for n in [*range(1, 60), 100, 400, 3000] * 3:
        a = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        changed = rng.integers(0, n // 8 + 2)
        b = np.unique(np.concatenate([rng.permutation(a)[changed:], rng.integers(0, 1 << 64, changed, dtype=np.uint64)]))
        if len(b) and similar(a, b) and not np.array_equal(a, b):
            assert len(np.intersect1d(signatures(a), signatures(b)))
    assert len(shingles(b"a b c d e f")) == 2


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([c + rng.normal(scale=0.12, size=(k, 16)) for k, c in enumerate(centres)] + [np.repeat(centres[:1], 30, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = _groups(range(len(rows)), zip(*np.nonzero(np.triu(near, 1))))
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()}
    assert got == {i: (int(near[i].sum()) - 1, expected[i], expected[i] == i) for i in range(len(rows))} | {
        i: (0, i, True) for i, _ in odd}
    assert near_vectors(frame.limit(0)).count() == 0


def test_links_inside_a_dense_topic_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    topic = unit(0.8 ** 0.5 * unit(rng.normal(size=64)) + 0.2 ** 0.5 * unit(rng.normal(size=(3000, 64))))
    near = unit(topic[:150] + 0.31 * unit(rng.normal(size=(150, 64))))
    vectors = np.concatenate([topic, near, rng.normal(size=(5000, 64))])
    expected = (unit(vectors) @ unit(vectors).T >= 0.95).sum(axis=1) - 1
    assert expected.sum() > 200
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in near_vectors(frame).collect()} == dict(enumerate(expected.tolist()))


def test_mix_stays_within_a_block_of_the_weights(spark):
    units = {"a": 7, "b": 2, None: 1}
    slots = fair_pattern(units)
    for t in range(11):
        assert all(abs(sum(s < t for s in slots[k]) - t * u / 10) < 1 for k, u in units.items())
    rows = [(i, None, "a", None) for i in range(400)] + [(i, None, "b", None) for i in range(90)] + [(None, None, None, None)] * 33
    got = mix_sources(spark.createDataFrame(rows, DOCS), units, block_rows=4).collect()
    assert len(got) == len(rows) == len({r.position for r in got})
    for end in range(10, 90, 10):  # all sources last this long
        sent = [r.source for r in got if r.slot < end]
        assert all(abs(sent.count(k) - 4 * end * u / 10) < 4 for k, u in units.items())
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_weights_hold_for_thousands_of_sources():
    counts = {"large": 10_000_000} | {f"s{i}": 6669 for i in range(2999)}
    units = tempered_units(counts)
    whole, roots = sum(units.values()), sum(n ** 0.5 for n in counts.values())
    assert all(abs(units[s] / whole / (n ** 0.5 / roots) - 1) < 0.07 for s, n in counts.items())
    blocks = {"a": 3, "b": 40, "c": 900}  # the first pattern ends early, the last one repeats
    phases = schedule(blocks, {"a": 50, "b": 40, "c": 10})
    slots = [p.first_slot + k // len(p.slots) * p.round_slots + p.slots[k % len(p.slots)]
             for p in phases for k in range(p.end_block - p.first_block)]
    assert sorted(slots) == list(range(943))


def test_packing_is_whole_and_tight(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(2)
    texts = ["", None, "a  b \n c", " x", "x ", "tab\tend\n", "<|endoftext|> é z", "\n\nA b", "very long " * 4000,
             "a" + " " * 1_000_000, "\n" * 300_000 + "b"]
    texts += [" ".join(rng.choice(["the", "of", "Word.", "x,\ny"]) for _ in range(rng.randrange(1, 900))) for _ in range(150)]
    encode = Encoder(*(Path(folder, f"byte_bpe_50k.{kind}").read_bytes() for kind in ("tiktoken", "json")))
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    encode("plain words")
    assert encode._whole.cache_info().currsize == 0  # loaded only for texts that need it
    assert [encode(t or "").tolist() for t in texts] == ids
    frame = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {(r.doc_id, r.piece): r for r in pack_documents(frame, keep_ids=True).collect()}
    expected = [(i, k, s, n) for i, x in enumerate(ids) for k, (s, n) in enumerate(cut(len(x) + 1, 1024))]
    assert len(got) == len(expected)
    for i, k, start, n in expected:
        piece = [*ids[i], END][start:start + n]
        row = got[i, k]
        assert (row.start, row.length, row.ids) == (start, n, piece)
        assert row.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
    places: dict[int, list] = {}
    for r in got.values():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)])
        assert ends[-1] <= 1024 and [o for o, _ in sorted(place)] == [0, *ends[:-1]]
    assert len(places) <= sum(n for *_, n in expected) / 1024 + 2
    assert pack_documents(frame.limit(0)).count() == 0


def test_sequences_follow_the_stored_order(spark):
    rows = [(i, "word " * (i * 37 % 900), None, None) for i in range(1200)]
    frame = stored(spark.createDataFrame(rows, DOCS).repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"), "test-order")
    got = corpus_pipeline.packed(spark, frame, "").select("doc_id", "length", "sequence_id").collect()
    longest = {}
    for r in got:
        longest[r.sequence_id] = max(longest.get(r.sequence_id, (0, 0)), (r.length, -r.doc_id))
    order = [-longest[s][1] for s in sorted(longest)]
    assert order == sorted(order)
    groups: dict[int, list[int]] = {}
    for r in pack_documents(frame, group_bytes=200_000, order_by="doc_id").collect():
        groups.setdefault(r.sequence_id >> 32, []).append(r.doc_id)
    runs = [sorted(groups[g]) for g in sorted(groups)]
    assert len(runs) > 5 and [i for run in runs for i in run] == list(range(1200))


def test_an_exchange_empties_a_bin():
    lengths = np.array([3, 6, 2, 8])  # 3 fits nowhere, but changes places with 2, which then does
    better = improve([[0], [1, 2], [3]], lengths, 10)
    assert sorted(map(sorted, better)) == [[0, 1], [2, 3]]
    assert sorted(i for b in best_fit(lengths, 10) for i in b) == [0, 1, 2, 3]


def test_an_exchange_for_two_pieces_is_found_among_many():
    lengths = np.array([50, 51] + [1] * 60 + [20, 21, 99 - 50 - 41])  # 50 changes places with the pair that leaves just enough room
    bins = [[0], [1, *range(62, 65)], list(range(2, 62))]
    better = improve(bins, lengths, 100)
    assert len(better) == -(-int(lengths.sum()) // 100) and sorted(i for b in better for i in b) == list(range(65))


def test_stages_keep_further_columns_whatever_their_names(spark):
    names = ["place", "position", "key", "language", "_place"]
    words = "the of and to in that with was for on".split()
    rows = [(i, " ".join(words[(i * k) % 10] + str(i // 2) * (k % 7 == 0) for k in range(1, 40)), "en", f"s{i % 3}", 9, *[f"{n}{i}" for n in names])
            for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                  + ", ".join(f"{n} string" for n in names))
    given = {r[0]: r[5:] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        frame = stored(stage(spark, frame, ""), "test-stage")
        got = frame.collect()
        assert got and all(tuple(r[n] for n in names) == given[r.doc_id] for r in got), name
    assert {r.doc_id for r in corpus_pipeline.packed(spark, frame, "").collect()} == {r.doc_id for r in got}
