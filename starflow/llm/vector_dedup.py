"""Near-duplicate vectors by random hyperplanes.

In each pass, every vector gets a few random hyperplane bits, and all vectors
with the same bits are compared, in blocks of bounded size.  Verified pairs of
all passes are united into groups.  Inside a group, links are then counted
exactly, in the same kind of blocks and without writing out pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import connected_components, read_table, stored

BLOCK = 2048  # vectors of a group or bucket that are compared with as many others at a time


def bits_needed(n_vectors: int, bucket: int) -> int:
    """Hyperplane bits that leave about ``bucket`` vectors together if they are evenly spread, and more where they aren't."""
    return max(0, math.ceil(math.log2(max(1, n_vectors) / bucket)))


def passes_needed(bits: int, threshold: float, miss: float = 0.001) -> int:
    """Passes after which a pair at the threshold has agreed on all bits of one but for a chance of ``miss``."""
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return 1 if meet >= 1 - miss else math.ceil(math.log(miss) / math.log(1 - meet))


def _unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision; missing components at the end are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _buckets(width: int, n_passes: int, bits: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _unit_rows(batch["embedding"], width)
            for k in range(n_passes):
                planes = np.random.default_rng((seed, k)).normal(size=(width, bits))
                bucket = (rows @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) + (k << 40)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), batch["node"]], ["bucket", "node"])
    return buckets


def _block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Each pair (i, j) of blocks of a group, i = j too, with the nodes of both; groups of one node are left out."""
    blocks = members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1").select(
        group, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .select(group, "node", "block", other.alias("other"))
            .select(group, "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))


def _links(width: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links from each vector to the first one it leads to among the rows at hand, which are sorted by pair of blocks."""
        rows, keys = np.zeros((0, width)), np.zeros((0, 5), np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = np.concatenate((rows, _unit_rows(batch["embedding"], width)))
                keys = np.concatenate((keys, np.stack([batch[c].to_numpy() for c in ("bucket", "i", "j", "block", "node")], axis=1)))
            ends = np.flatnonzero((keys[1:, :3] != keys[:-1, :3]).any(axis=1)) + 1
            if batch is None:  # until then, the last pair of blocks may go on
                ends = np.append(ends, len(rows))
            if not len(ends) or not len(rows):
                continue
            near = [_near(rows[s:e], keys[s:e, 3], threshold) + s for s, e in itertools.pairwise([0, *ends])]
            low, high = np.concatenate(near, axis=1)
            first = np.arange(ends[-1])
            while True:  # the smallest row number spreads over each group
                before = first.copy()
                np.minimum.at(first, high, first[low])
                np.minimum.at(first, low, first[high])
                first = first[first]
                if np.array_equal(first, before):
                    break
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked, 4]), pa.array(keys[first[linked], 4])], ["a", "b"])
            rows, keys = rows[ends[-1]:], keys[ends[-1]:]
    return links


def _near(rows: np.ndarray, block: np.ndarray, threshold: float) -> np.ndarray:
    """Row numbers of the similar pairs between two blocks, or inside one, as two rows."""
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block != block.min())
    if len(right):
        i, j = np.nonzero(rows[left] @ rows[right].T >= threshold)
        return np.stack((left[i], right[j]))
    return np.stack(np.nonzero(np.triu(rows @ rows.T >= threshold, 1)))


def _count_links(width: int, threshold: float) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        """Links between two blocks of a group, or inside one, for each of their vectors."""
        table = table.combine_chunks()
        rows = _unit_rows(table["embedding"].chunk(0), width)
        own, i, j = (table[c].to_numpy() for c in ("block", "i", "j"))
        links = np.zeros(len(rows), np.int64)
        if i[0] == j[0]:
            links += (rows @ rows.T >= threshold).sum(axis=1) - 1
        else:
            left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
            near = rows[left] @ rows[right].T >= threshold
            links[left], links[right] = near.sum(axis=1), near.sum(axis=0)
        return pa.table({"node": table["node"], "links": links})
    return count


def near_vectors(vectors: DataFrame, threshold: float = 0.95, bucket: int = 64, seed: int = 0) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding).

    Vectors link when their cosine is ``threshold`` or more.  ``component_id``
    is the smallest vec_id that links lead to; ``kept`` marks the vectors that
    have it.  Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing.  Shorter vectors count as ending in zeros.
    Each row is a vector of its own, also where ids repeat or are null; a null
    id is its own component and not kept.  Other columns are ignored; an empty
    table gives an empty result.

    The numbers of bits and passes follow from the number of vectors
    (:func:`bits_needed`, :func:`passes_needed`), so that a pair is found but
    for a small chance, however dense the vectors lie around it.  Dense places
    make larger buckets, whose cost grows with the square of their size; equal
    vectors are compared once.
    """
    each = stored(vectors.select("vec_id", "embedding").withColumn("node", F.monotonically_increasing_id()), "vectors")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = each.where(F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)).select("node", "embedding")
    n, width = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    kind = each.schema["embedding"].dataType.simpleString()
    width = width or 1

    hashed = usable.select("node", F.xxhash64("embedding").alias("vector"))
    firsts = stored(hashed.groupBy("vector").agg(F.min("node").alias("first")), "distinct-vectors")
    copies = hashed.join(firsts, "vector").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    distinct = usable.join(firsts.select(F.col("first").alias("node")), "node", "left_semi")

    bits = bits_needed(n, bucket)
    keyed = stored(distinct.mapInArrow(_buckets(width, passes_needed(bits, threshold), bits, seed), "bucket long, node long"),
                   "vector-buckets")
    order = ["bucket", "i", "j"]
    links = _block_pairs(keyed, "bucket").join(distinct, "node").repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _links(width, threshold), "a long, b long").unionByName(copies).distinct()
    groups = stored(connected_components(links), "vector-groups")

    counted = (_block_pairs(groups, "component").join(usable, "node").groupBy("component", "i", "j")
               .applyInArrow(_count_links(width, threshold), "node long, links long")
               .groupBy("node").agg(F.sum("links").alias("links")))
    named = groups.join(each.select("node", "vec_id"), "node")
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = named.join(least, "component").join(counted, "node").select("node", "links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return each.select("node", "vec_id").join(found, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector of the embeddings table."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
