"""The tree of shared beginnings of conversations, for computing each shared turn once.

Each turn has a 128-bit id, and a conversation is the sequence of its turns'
ids.  Conversations are range-partitioned by their sequences into shards, so
every node of the tree lies in one shard or in a few adjacent ones.  A shard
sorts its turn-id matrix with numpy, finds from the columns' changes where
nodes start, and sums up each depth with reduceat.  It also knows the
conversations just before and after it.  So what it counts for a node that
goes on in a neighbour is an exact share, and adding the shares gives the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

BAND = 16  # turns of each conversation that are in the matrix at one time
NODE = ("shard int, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends array<long>, ends_sha256 string")
_NONE = np.iinfo(np.int64).max


def _matrix(turns: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, start: int, width: int) -> np.ndarray:
    """The ids of turns ``start`` to ``start + width`` of each conversation, padded with zeros."""
    at = np.arange(start, start + width)
    inside = at < lengths[:, None]
    matrix = np.zeros((len(lengths), width, 2), np.uint64)
    matrix[inside] = turns[(firsts[:, None] + at)[inside]]
    return matrix


def sort_order(turns: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The order of the conversations by their turn ids; equal ones keep their order.

    Sorts by the last band of columns first.  Shorter conversations hold only
    padding there, which comes before any id.
    """
    order = np.arange(len(lengths))
    for start in reversed(range(0, lengths.max(initial=0), BAND)):
        longer = lengths[order] > start
        rows = order[longer]
        width = min(BAND, lengths[rows].max() - start)
        columns = _matrix(turns, firsts[rows], lengths[rows], start, width).reshape(len(rows), -1).T
        order = np.concatenate([order[~longer], rows[np.lexsort(columns[::-1])]])
    return order


def shared_turns(turns: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each sorted conversation shares with the one before it; -1 for the first."""
    shared = np.zeros(len(lengths), np.int64)
    changed_before = np.zeros(len(lengths), bool)
    for start in range(0, lengths.max(initial=0), BAND):
        rows = np.flatnonzero(lengths > start)
        width = min(BAND, lengths[rows].max() - start)
        matrix = _matrix(turns, firsts[rows], lengths[rows], start, width)
        changed = np.ones((len(rows), width), bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        changed[1:, 0] |= changed_before[rows[1:]] | (np.diff(rows) > 1)  # a shorter one lies between
        np.logical_or.accumulate(changed, axis=1, out=changed)
        shared[rows] += (~changed).sum(axis=1)
        changed_before[rows] = changed[:, -1]
    shared = np.minimum(shared, lengths)  # equal padding isn't shared
    shared[:1] = -1
    return shared


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each beginning of a path, up to ``depth`` turns."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(depth):
        digest.update(path[16 * at:16 * at + 16])
        keys.append(digest.digest())
    return keys


def _hash_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def shard_nodes(rows: pa.Table, around: pa.Table) -> pa.Table:
    """The nodes of one shard.

    ``rows`` has shard, conv_id, path and chars (code points of each turn's
    text); ``around`` has the paths ``before`` and ``after`` the shard, or null.
    Nodes that go on in a neighbour have a ``key`` and the shard's share.
    """
    shard = rows["shard"][0].as_py()
    before, after = around["before"][0].as_py(), around["after"][0].as_py()
    rows = rows.sort_by("conv_id")
    paths = [p for p in (before,) if p is not None] + rows["path"].to_pylist() + [p for p in (after,) if p is not None]
    own = np.ones(len(paths), bool)
    own[:1] = before is None
    if after is not None:
        own[-1] = False
    ids = np.full(len(paths), _NONE)
    ids[own] = rows["conv_id"].to_numpy()
    lengths = np.array([len(p) // 16 for p in paths])
    firsts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2)
    chars = np.zeros(len(turns), np.int64)
    chars[np.repeat(own, lengths)] = rows["chars"].combine_chunks().flatten().to_numpy()

    order = sort_order(turns, firsts, lengths)
    own, ids, lengths, firsts = own[order], ids[order], lengths[order], firsts[order]
    shared = shared_turns(turns, firsts, lengths)
    # A conversation ends in a leaf if the next one doesn't go through its end; of equal ones the last counts.
    leaf = own & (np.append(shared[1:], -1) < lengths)
    edge_keys = {}
    if before is not None:
        edge_keys[0] = _prefix_keys(before, shared[1])
    if after is not None:
        edge_keys[len(paths) - 1] = _prefix_keys(after, shared[-1])

    saved = np.zeros(len(paths), np.int64)
    found, below = [], None
    for start in reversed(range(0, lengths.max(initial=0) + 1, BAND)):
        band = np.flatnonzero(lengths >= start)
        for depth in range(min(start + BAND - 1, lengths[band].max()), start - 1, -1):
            members = band[lengths[band] >= depth]
            if depth:
                again = members[shared[members] >= depth]
                saved[again] += chars[firsts[again] + depth - 1]
            starts = np.flatnonzero(shared[members] < depth) if depth else np.array([0])
            total = lambda values: np.add.reduceat(values.astype(np.int64), starts)
            node = {"depth": depth, "first": members[starts], "conv_id": np.minimum.reduceat(ids[members], starts),
                    "n_convs": total(own[members]), "n_leaves": total(leaf[members]), "saved_tokens": total(saved[members]),
                    "n_children": total(own[members] & (shared[members] <= depth) & (lengths[members] > depth))}
            number = np.searchsorted(starts, np.arange(len(members)), side="right") - 1
            ending = own[members] & (lengths[members] == depth)
            node["ends"] = np.split(ids[members[ending]], np.cumsum(np.bincount(number[ending], minlength=len(starts)))[:-1])
            node["key"] = np.full(len(starts), None, object)
            for row, keys in edge_keys.items():
                if depth < len(keys):
                    node["key"][number[np.searchsorted(members, row)]] = keys[depth]
            node["parent"] = np.full(len(starts), -1)
            if below is not None:
                below["parent"] = number[np.searchsorted(members, below["first"])]
                below["parent_key"], below["parent_conv_id"] = node["key"][below["parent"]], node["conv_id"][below["parent"]]
            found.append(node)
            below = node
    below["parent_key"], below["parent_conv_id"] = np.array([None], object), np.array([_NONE])
    return _as_table(shard, found)


def _as_table(shard: int, levels: list[dict]) -> pa.Table:
    columns = {name: [] for name in ("shard", "depth", "key", "parent_key", "conv_id", "parent_conv_id", "n_convs",
                                     "n_children", "n_leaves", "saved_tokens", "ends", "ends_sha256")}
    empty = _hash_ids(())
    for node in levels:
        real = np.flatnonzero(node["n_convs"] > 0)  # others belong to a neighbour alone
        inner = [key is None for key in node["key"][real]]
        ends = [node["ends"][i] for i in real]
        columns["shard"].append(pa.array(np.full(len(real), shard), pa.int32()))
        columns["depth"].append(pa.array(np.full(len(real), node["depth"]), pa.int64()))
        for name in ("key", "parent_key"):
            columns[name].append(pa.array(node[name][real].tolist(), pa.binary()))
        for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"):
            columns[name].append(pa.array(node[name][real], pa.int64()))
        parents = node["parent_conv_id"][real]
        columns["parent_conv_id"].append(pa.array(parents, pa.int64(), mask=parents == _NONE))
        columns["ends"].append(pa.array([None if i else e for i, e in zip(inner, ends)], pa.list_(pa.int64())))
        columns["ends_sha256"].append(pa.array(
            [(_hash_ids(e.tolist()) if len(e) else empty) if i else None for i, e in zip(inner, ends)], pa.string()))
    return pa.table({name: pa.chunked_array(parts) for name, parts in columns.items()})


def _hash_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of comma-joined ids for each key, from rows in the order of key and id, however many there are."""
    now, digest = None, None
    for batch in batches:
        done = []
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if key != now:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = key, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield _digests(done)
    if now is not None:
        yield _digests([(now, digest.hexdigest())])


def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                           names=["key", "ends_sha256"])


def prefix_tree(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """Every distinct beginning of conversations, as a node of one tree.

    ``conversations`` has conv_id and turns, an array of structs (role, text).
    A node is known by its ``depth``, the number of its turns, and by
    ``conv_id``, the smallest of its members, the conversations that start with
    these turns.  The root has no turns and all conversations.  Also given are
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes
    without children in the subtree, itself included), saved_tokens (over the
    subtree, the code points of each node's last text times its members but
    one) and ends_sha256, a digest of the ids that end at the node, ascending
    and joined by commas.

    Null turns count as none, null roles and texts as empty.  Rows without a
    conv_id are left out, as nothing could name them; repeated rows are members
    each.  Other columns are ignored, and an empty table gives an empty result.
    ``shards`` sets the number of shards; by default Spark does.
    """
    turn = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    turn_id = lambda t: F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])
                              .cast("binary"))
    paths = conversations.where("conv_id is not null").select(
        "conv_id", F.transform(F.coalesce("turns", F.array()), turn).alias("turns")).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform("turns", turn_id), "")).alias("path"),
        F.transform("turns", lambda t: F.length(t["text"])).alias("chars"))
    by = ["path", "conv_id"]
    ranged = paths.repartitionByRange(shards, *by) if shards else paths.repartitionByRange(*by)
    ranged = stored(ranged.withColumn("shard", F.spark_partition_id()), "tree-shards")
    in_order = Window.orderBy("shard")  # one row for each shard
    around = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nodes = stored(ranged.groupBy("shard").cogroup(around.groupBy("shard")).applyInArrow(shard_nodes, NODE), "tree-nodes")

    shares = nodes.where("key is not null")
    ends = shares.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions(
        "key", "conv_id").mapInArrow(_hash_streams, "key binary, ends_sha256 string")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joined = stored(shares.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in sums]).join(ends, "key", "left"), "tree-edges")
    named = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    columns = ["conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), *sums, "ends_sha256"]
    across = joined.join(named, "parent_key", "left").withColumn("parent_conv_id", F.lit(None).cast("long")).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    # A shard's nodes look for parents among the shares of their own shard, so a frequent parent isn't one hot key.
    inside = nodes.where("key is null").join(
        shares.select("shard", F.col("key").alias("parent_key")).join(named, "parent_key"), ["shard", "parent_key"], "left")
    return inside.select(*columns).unionByName(across.select(*columns))
