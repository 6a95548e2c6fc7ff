"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  Each window has a minimiser,
the smallest hash among its runs of four words, and equal windows have equal
ones.  Consecutive windows that share a minimiser overlap almost wholly, so
their words travel as one packed string to the minimiser's bucket, where the
windows are cut out again, sorted and counted.  Windows of a minimiser that
occurs once in the corpus can't repeat and don't travel at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WHITE_SPACE, let, read_table, stored

SPAN = 32  # runs of four words in a window; also the most windows in a packed string
WORDS = SPAN + 3  # words in a window
BLOCK = 8192  # windows of a text that are looked at together
CROWD = 100_000  # packed strings of one minimiser that go to one task

ROW = ["row", "check"]  # a 128-bit key of a row; rows equal in id and text share it, and their fate


def words_of(text: Column) -> Column:
    """The words of a text, cut at ASCII white space; none for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"{WHITE_SPACE}+"))


def _shifted(name: str, by: int) -> Column:
    """The array without its first elements.

    Beside the whole array it is too short, and counts as null at the end; nulls change no minimum.
    """
    return F.slice(name, by + 1, F.size(name))


def _joined_hashes(name: str, by: int) -> Column:
    """Each element hashed with the one ``by`` places on; the last ``by`` results mean nothing."""
    return F.zip_with(name, _shifted(name, by), lambda x, y: F.xxhash64(x, y))


def _packets(texts: DataFrame) -> DataFrame:
    """Each stretch of windows that share a minimiser: the row, ``minimiser``, ``start`` and number of ``windows``.

    ``twice`` tells that the minimiser occurs again inside the stretch.
    """
    # Texts without a window leave no block; a filter on their words would split every text twice.
    blocks = F.when(F.size("words") >= WORDS, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - WORDS, F.lit(0)), F.lit(BLOCK)),
        lambda at: F.slice("words", at + 1, BLOCK + WORDS - 1)))
    rows = texts.select(*ROW, words_of(F.col("text")).alias("words")).select(
        *ROW, F.posexplode(blocks).alias("block", "words"))

    rows = rows.withColumn("two", _joined_hashes("words", 1)).withColumn("four", _joined_hashes("two", 2))
    rows = rows.withColumn("runs", F.slice("four", 1, F.size("words") - 3))
    least, covers = "runs", 1
    while covers < SPAN:
        wider = f"least{2 * covers}"
        rows = rows.withColumn(wider, F.zip_with(least, _shifted(least, covers), lambda x, y: F.least(x, y)))
        least, covers = wider, 2 * covers
    rows = rows.withColumn("least", F.slice(least, 1, F.size("words") - WORDS + 1))

    rows = rows.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("least") - 1), lambda i: (
        i == 0) | (F.get("least", i) != F.get("least", i - 1))))
    ends = F.concat(_shifted("starts", 1), F.array(F.size("least")))
    stretches = F.flatten(F.zip_with("starts", ends, lambda start, end: F.transform(
        F.sequence(start, end - 1, F.lit(SPAN)),
        lambda at: F.struct(at.alias("start"), F.least(F.lit(SPAN), end - at).alias("windows")))))

    def packet(stretch: Column) -> Column:
        minimiser = F.get("least", stretch["start"])
        runs = F.slice("runs", stretch["start"] + 1, stretch["windows"] + SPAN - 1)
        rest = F.slice(runs, F.array_position(runs, minimiser).cast("int") + 1, F.size(runs))
        return F.struct(minimiser.alias("minimiser"), (F.col("block") * BLOCK + stretch["start"]).alias("start"),
                        stretch["windows"].alias("windows"), (F.array_position(rest, minimiser) > 0).alias("twice"))

    return rows.select(*ROW, F.inline(F.transform(stretches, packet)))


def _repeated(texts: DataFrame) -> DataFrame:
    """The windows that occur again anywhere: per packet, its row, ``start`` and ``marks``, a bit for each window."""
    packets = stored(_packets(texts), "passage-packets")
    shared = packets.groupBy("minimiser").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("uses")).where("uses > 1")
    wanted = packets.join(shared, "minimiser").groupBy(*ROW).agg(
        F.collect_list(F.struct("minimiser", "uses", "start", "windows")).alias("packets"))

    # A packet's words leave the text before the packets become rows, so no row carries a whole text along.
    packed = let(words_of(F.col("text")), lambda words: F.transform("packets", lambda p: p.withField(
        "packed", F.array_join(F.slice(words, p["start"] + 1, p["windows"] + WORDS - 1), " "))))
    # The packets of a very frequent minimiser are dealt over several crowds.
    buckets = texts.join(wanted, ROW).select(*ROW, F.inline(packed)).withColumn(
        "crowds", (F.col("uses") / CROWD).cast("int") + 1).withColumn(
        "crowd", F.pmod(F.xxhash64("row", "start"), "crowds")).repartition("minimiser", "crowd")

    # All windows of equal strings are repeated; one of the strings is cut up for comparison with others.
    # (Sorting starts with the hash that differs most, which settles nearly all comparisons.)
    alike = Window.partitionBy("whole", "minimiser", "crowd").orderBy("row", "start")
    strings = buckets.withColumn("whole", F.xxhash64("packed")).withColumn("copy", F.lag("start").over(alike).isNotNull())
    strings = strings.withColumn("copied", F.col("copy") | F.lead("start").over(alike).isNotNull()).withColumn(
        "prints", F.when(F.col("copy"), F.array().cast("array<string>")).otherwise(F.split("packed", " ")))
    for by in (1, 2, 4, 8, 16, WORDS - SPAN):  # hashes of 2, 4, 8, 16, 32 words, then of whole windows
        strings = strings.withColumn("prints", _joined_hashes("prints", by))
    prints = F.transform(F.slice("prints", F.lit(1), F.col("windows")),
                         lambda print_, at: F.struct(at.alias("at"), print_.alias("print")))
    windows = strings.select(*ROW, "minimiser", "crowds", "crowd", "start", "windows", "copy", "copied", F.inline(
        F.when(F.col("copy"), F.array(F.struct(F.lit(0).alias("at"), F.col("whole").alias("print")))).otherwise(prints)))
    equal = Window.partitionBy("print", "minimiser", "crowd").orderBy("row", "start", "at")
    seen = windows.withColumn("first", F.lag("at").over(equal).isNull() & ~F.col("copy")).withColumn(
        "again", F.col("copied") | F.lag("at").over(equal).isNotNull() | F.lead("at").over(equal).isNotNull())
    # One window of each kind speaks for its crowd when crowds are compared.
    mark = lambda at: F.expr(f"shiftleft(1L, {at})")
    found = stored(seen.where("again or crowds > 1").groupBy(*ROW, "start").agg(
        F.bit_or(F.when(F.col("copied"), mark("windows") - 1).when(F.col("again"), mark("at")).otherwise(F.lit(0))
                 ).alias("marks"),
        F.collect_list(F.when(F.col("first") & (F.col("crowds") > 1), F.struct("minimiser", "print", "at"))
                       ).alias("speakers")), "passage-windows")
    across = Window.partitionBy("print", "minimiser")
    late = found.select(*ROW, "start", F.inline("speakers")).withColumn("n", F.count("*").over(across)).where(
        "n > 1").select(*ROW, "start", mark("at").alias("marks"))
    return found.where("marks <> 0").select(*ROW, "start", "marks").unionByName(late)


def remove_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``text`` without words in repeated windows, its words joined by one space.

    A window of 35 words is repeated if its words also start anywhere else, in
    the same text or another.  All places lose it, the first included, and
    windows are judged on the texts as given.  Null, empty and blank texts have
    no words, and their result is an empty text.  Repeated rows are copies of
    each other and lose all they share.  Other columns are ignored, and an
    empty table gives an empty result.

    Windows are the same if two 64-bit hashes are, the minimiser's and the whole
    window's.  Even among 10^13 words no false match is to be expected.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"),
                             F.xxhash64(F.lit(1), "doc_id", "text").alias("check"))
    repeated = _repeated(texts).groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "marks"))).alias("found"))
    starts = F.array_sort(F.flatten(F.transform("found", lambda f: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(SPAN - 1)), lambda at: F.getbit(f["marks"], at) == 1),
        lambda at: f["start"] + at))))
    rows = texts.join(repeated, ROW, "left").select(
        "doc_id", words_of(F.col("text")).alias("words"),
        F.coalesce(starts, F.array().cast("array<int>")).alias("starts"))
    # What lies between the end of one repeated window and the start of the next stays.
    ends = F.concat(F.array(F.lit(0)), F.transform("starts", lambda at: at + WORDS))
    kept = F.flatten(F.transform(
        F.filter(F.arrays_zip(ends.alias("end"), F.concat("starts", F.array(F.size("words"))).alias("next")),
                 lambda gap: gap["next"] > gap["end"]),
        lambda gap: F.slice("words", gap["end"] + 1, gap["next"] - gap["end"])))
    return rows.select("doc_id", F.size("words").alias("n_words"), kept.alias("kept")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        (F.col("n_words") - F.size("kept")).cast("long").alias("n_removed"), F.array_join("kept", " ").alias("text"))


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages that occur again, and a digest of what is left."""
    return remove_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
