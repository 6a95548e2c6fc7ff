"""Surrogate keys: number keyless landed lines consecutively in load order.

Load order is ascending file path (compared as text), then ascending line
number.  The n-th line in that order gets key ``start + n - 1``; keys have no
gaps and do not depend on how the input is split.

A single global ``row_number()`` would move every line through one task, and a
row number per file would put a file holding a third of all lines into one
task.  Instead lines are cut into *blocks* of at most ``block_size`` line
numbers of one file:

1. count lines per (file, block), with the smallest and largest line number --
   a small table, partially aggregated and stored once;
2. prefix-sum that table on two levels: over the blocks of each file, and over
   the files' totals (one row per file);
3. in a block without gaps in its line numbers (the usual case), a line's key
   is its block's first key plus its distance from the block's first line:
   arithmetic, done where the line is read;
4. lines of blocks with gaps are numbered by a window over their block (at
   most ``block_size`` rows) instead.

The line rows themselves are shuffled only in step 4, and only those of
blocks with gaps.  The block table reaches the lines by broadcast, which its
counted size has to allow.

Rows read straight from landed files (which carry no line number) are ordered
by file path, split start and read position within the split instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_root

# Lines per block: large enough that the block table stays small (one row per
# million lines), small enough that a
# block with gaps is still a modest window task.
DEFAULT_BLOCK_SIZE = 1 << 20
MOST_BROADCAST = 1_000_000  # blocks, at about 100 bytes each; more are joined by a shuffle


def assign_ordered_keys(rows: DataFrame, key: str, start: int, group_cols: list[str],
                        order_col: str, repeatable: bool = True) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` in (``group_cols``, ``order_col``) order.

    Groups are ordered by ``group_cols`` and rows within a group by the integer
    ``order_col``; the order must be total.  Each group must be bounded in size
    (a block of line numbers, a file split).

    A per-group table (count, smallest and largest order value) is the only
    thing aggregated, once and right away if ``repeatable`` says that reading
    the rows again gives the same groups; prefix sums over it give each group's
    first key.  In a group whose order values have no gaps, a row's key is then
    plain arithmetic, so those rows are keyed where they are read.  Only rows of
    groups with gaps are numbered by a window, one task per group; without such
    groups there is no such step.
    """
    stats = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"),
                                          F.min(order_col).alias("_first"),
                                          F.max(order_col).alias("_last"))
    dense = (F.col("_last") - F.col("_first") + 1) == F.col("_rows")
    number, gaps = None, True
    if repeatable:
        path = f"{new_work_root(rows.sparkSession, 'key-blocks')}/blocks"
        stats.write.parquet(path)
        stats = rows.sparkSession.read.parquet(path)
        number, gaps = stats.agg(F.count(F.lit(1)), F.count_if(~dense)).head()

    first, *rest = group_cols
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    files = stats.groupBy(first).agg(F.sum("_rows").alias("_total")).select(
        first, F.coalesce(F.sum("_total").over(earlier(Window.orderBy(first))), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum("_rows").over(earlier(Window.partitionBy(first).orderBy(*rest))), F.lit(0))
    groups = stats.withColumn("_inside", inside).join(files, first).select(
        *group_cols, "_first", (F.col("_inside") + F.col("_before")).alias("_offset"), dense.alias("_dense"))
    if number is not None and number <= MOST_BROADCAST:
        groups = F.broadcast(groups)
    base = F.lit(start - 1) + F.col("_offset")

    keyed = rows.join(groups.filter("_dense").drop("_dense"), group_cols).select(
        *rows.columns, (base + F.col(order_col) - F.col("_first") + 1).cast("long").alias(key))
    if not gaps:
        return keyed

    gapped_groups = groups.filter(~F.col("_dense")).select(*group_cols, "_offset")
    in_group = Window.partitionBy(*group_cols).orderBy(order_col)
    gapped = (rows.join(gapped_groups, group_cols)
              .withColumn("_pos", F.row_number().over(in_group))
              .select(*rows.columns, (base + F.col("_pos")).cast("long").alias(key)))
    return keyed.unionByName(gapped)


def assign_line_keys(lines: DataFrame, key: str, start: int = 30,
                     file_col: str = "src_file", line_col: str = "line_no",
                     block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` in (file, line) order.

    ``(file_col, line_col)`` must be unique and non-null; ``line_col`` is an
    integer.  Rows are never removed, so repeated content gets separate keys.
    """
    block = F.floor(F.col(line_col) / F.lit(block_size)).cast("long")
    keyed = assign_ordered_keys(lines.withColumn("_block", block), key, start,
                                [file_col, "_block"], line_col)
    return keyed.drop("_block")


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add the file, split and read position of each row of a file scan.

    Must be applied straight to the reader's DataFrame.  Within one split rows
    are read in file order, so (file, split start, read position) is the
    rows' order in their files.
    """
    return scan.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.monotonically_increasing_id().alias("_read_pos"))


def assign_file_order_keys(scan: DataFrame, key: str, start: int = 30) -> DataFrame:
    """Number the rows of a file scan from ``start`` in file-path, then in-file order.

    Each split is numbered by one task and splits are bounded in size
    (``spark.sql.files.maxPartitionBytes``), so a very large file is still
    numbered by many tasks.
    """
    positioned = with_file_position(scan)
    # Another read may split the files otherwise, so positions and counts have to come from one.
    keyed = assign_ordered_keys(positioned, key, start, ["_file", "_split"], "_read_pos", repeatable=False)
    return keyed.drop("_file", "_split", "_read_pos")


def next_key(existing: DataFrame, key: str, start: int = 30) -> int:
    """First key for lines appended after ``existing``: its largest key plus one."""
    largest = existing.agg(F.max(key)).head()[0]
    return start if largest is None else int(largest) + 1


def append_line_keys(existing: DataFrame, new_lines: DataFrame, key: str, start: int = 30,
                     file_col: str = "src_file", line_col: str = "line_no") -> DataFrame:
    """Key newly landed lines so that they continue after the existing keys."""
    return assign_line_keys(new_lines, key, next_key(existing, key, start), file_col, line_col)
