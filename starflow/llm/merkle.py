"""A manifest that proves which rows a dataset holds, as a Merkle tree over their digests.

Each row's digest is a leaf.  The leaves of a part (a language, say) form a
tree of their own; the trees' roots form one more, whose root stands for the
whole dataset.  A row's path lists its siblings from the leaf to that root, so
anyone who knows the root can check one row without the others.

A level is one window over runs of eight nodes: lag and lead at the offsets 1
to 7 give each node its siblings, as offsets that leave the run give null, and
the first node of each run hashes it into the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import numbered, stored

RUN = 8  # nodes under one parent
NO_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 in hex of the fields: their length in bytes, a colon and their text; ``-`` for null."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[written(field) for field in fields]).cast("binary"), 256)


def _hashed(*digests: Column) -> Column:
    return F.sha2(F.concat(*digests).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda digest, step: _hashed(step["before"], digest, step["after"]))


def path_digest(path: Column) -> Column:
    """SHA-256 in hex of all siblings on a path, from the leaf to the root, each level from left to right."""
    return _hashed(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def _in_runs(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent``, ``step`` (the siblings before and after) and ``lone``, true for a finished root."""
    run = Window.partitionBy("tree", "parent").orderBy("at")
    sibling = lambda found: F.coalesce(found.over(run), F.lit(""))
    before = [sibling(F.lag("digest", k)) for k in range(RUN - 1, 0, -1)]
    after = [sibling(F.lead("digest", k)) for k in range(1, RUN)]
    return (nodes.withColumn("parent", F.floor(F.col("at") / RUN))
            .withColumn("step", F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after")))
            .withColumn("lone", (F.col("at") == 0) & (F.col("step.after") == "")))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from ``leaves`` (tree, at, digest, and columns to keep) to one root for each tree.

    Trees of any height climb together: a finished root moves up unchanged.
    """
    levels = [leaves]
    while len(levels) == 1 or not levels[-1].where("at > 0").isEmpty():
        parent = _hashed(F.col("digest"), F.col("step.after"))
        levels.append(stored(_in_runs(levels[-1]).where(F.col("at") % RUN == 0).select(
            "tree", F.col("parent").alias("at"), F.when(F.col("lone"), F.col("digest")).otherwise(parent).alias("digest")),
            "merkle-level"))
    return levels


def _descend(levels: list[DataFrame], found: DataFrame) -> DataFrame:
    """The leaves with their ``path``; ``found`` has the paths above the trees' roots, and columns to hand down."""
    for nodes in reversed(levels[:-1]):
        above = found.select("tree", F.col("at").alias("parent"), F.col("path").alias("above"), "subroot", "root")
        step = F.when(F.col("lone"), F.array().cast(NO_PATH)).otherwise(F.array("step"))
        found = _in_runs(nodes).join(above, ["tree", "parent"]).select(
            *nodes.columns, F.concat(step, "above").alias("path"), "subroot", "root")
    return found


def dataset_manifest(rows: DataFrame, digest: Column, part: str, order_by: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``order_by``, the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``path`` of every row.

    Leaves are ordered by ``order_by`` (null first), then by digest; the parts'
    roots by ``part``, null first, which is a part like any other.  Repeated
    rows are leaves each.  Other columns are ignored, and an empty table gives
    an empty result.  Whole rows are read once; only digests and kept columns
    are shuffled, in runs of eight, so a part may hold any share of the rows.
    """
    named = stored(rows.select(F.col(part).alias("part"), F.struct(order_by, *keep).alias("row"),
                               digest.alias("digest")), "merkle-leaves")
    leaves = numbered(named, "part", F.struct(F.col(f"row.{order_by}").alias("key"), "digest"))
    # A struct is never null, so rows without a part meet in plain joins.
    levels = _climb(stored(leaves.select(F.struct("part").alias("tree"), F.col("__index").alias("at"), "digest", "row"),
                           "merkle-level"))
    parts = numbered(levels[-1].withColumn("all", F.lit(0)), "all", F.col("tree.part"))
    tops = _climb(stored(parts.select("all", F.col("tree").alias("part"), F.col("__index").alias("at"), "digest")
                         .withColumnRenamed("all", "tree"), "merkle-level"))
    whole = tops[-1].select("tree", "at", F.array().cast(NO_PATH).alias("path"), F.lit(None).cast("string").alias("subroot"),
                            F.col("digest").alias("root"))
    roots = _descend(tops, whole).select(F.col("part").alias("tree"), F.lit(0).alias("at"), "path",
                                         F.col("digest").alias("subroot"), "root")
    return _descend(levels, roots).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
