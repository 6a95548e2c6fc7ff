"""Quality rules: repetition inside a document, and lines that a host repeats on many documents.

A line is compared by a hash of its normalised form.  Lines that more
documents of a host share than the limit allows are its boilerplate: they go
from every document but one, and a document that loses most of its text is
rejected.  Exact copies of a document count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WHITE_SPACE, let, read_table, stored

WINDOW = 5  # words in a window that counts as repeated


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes in order."""
    def covered(starts: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0), lambda total, i: total + F.coalesce(
            F.least(F.lit(WINDOW), F.get(starts, i + 1) - F.get(starts, i)), F.lit(WINDOW)))

    def repeated(by_hash: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(by_hash, i)["hash"] == F.get(by_hash, j)["hash"], F.lit(False))
        again = F.filter(F.sequence(F.lit(0), F.size(by_hash) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
        return let(F.sort_array(F.transform(again, lambda i: F.get(by_hash, i)["at"])), covered)

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), repeated))


def text_measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (longs); null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def windows(words: Column) -> Column:
        return F.when(F.size(words) < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))

    def measures(words: Column) -> Column:
        hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        let(hashes, _repeated_words).cast("long").alias("n_repeat_words"))

    words = F.filter(F.split(text, f"{WHITE_SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    return let(words, measures).withField("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")).withField(
        "n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def normal_line(line: Column) -> Column:
    """Lower case, each number as 0, each run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{N}+", "0"), r"[^\p{L}0]+", " "))


def shared_lines(documents: DataFrame, host: str = "source", max_documents: int = 20) -> DataFrame:
    """Per host and text (``page``, a hash), the characters on lines that have to go, and their hashes.

    Lines without letters and digits (rules, brackets) belong to no text in particular and are left alone.

    Each occurrence of a line counts, as all of them go.  Copies of a text add
    the same characters each, so their sum is divided by the number of copies:
    how often the line is the first of its kind in a text.
    """
    def marked(lines: Column) -> Column:
        return F.transform(lines, lambda line, i: line.withField(
            "first", F.when(F.get(lines, i - 1)["hash"] == line["hash"], 0).otherwise(1)))

    lines = let(F.sort_array(F.transform(
        F.filter(F.split("text", "\n"), lambda line: normal_line(line) != ""),
        lambda line: F.struct(F.xxhash64(normal_line(line)).alias("hash"), F.length(line).alias("chars")))), marked)
    each = stored(documents.where("text is not null")
                  .select(F.xxhash64(host, "text").alias("page"), F.col(host).alias("host"), F.explode(lines).alias("line"))
                  .groupBy("page", F.xxhash64("host", "line.hash").alias("line")).agg(
                      F.first("line.hash").alias("hash"), F.expr("sum(line.chars) div sum(line.first)").alias("chars")),
                  "page-lines")
    frequent = each.groupBy("line").agg(F.count("*").alias("pages"), F.min("page").alias("keeper")).where(
        F.col("pages") > max_documents)
    return each.join(frequent, "line").where("page <> keeper").groupBy("page").agg(
        F.sum("chars").alias("shared_chars"), F.collect_set("hash").alias("shared"))


def judge_quality(documents: DataFrame, host: str = "source", max_documents: int = 20,
                  max_shared: float = 0.5) -> DataFrame:
    """doc_id, the measures of its text, base_failed, kept, shared_chars and clean_text.

    ``base_failed`` holds for under 10 words, or for more than a fifth of the
    words in repeated windows.  ``kept`` is false for these, and for documents
    with over ``max_shared`` of their characters on lines that more than
    ``max_documents`` different texts of their host hold.  ``clean_text`` is
    the text without these lines.

    A null text has no words and fails; its clean_text stays null.  Documents
    with a null host belong to one host.  Repeated rows are judged each, alike.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.xxhash64(host, "text").alias("page"),
                            text_measures(F.col("text")).alias("measures"), F.length("text").alias("chars"))
    shared = shared_lines(documents, host, max_documents)
    failed = (F.col("measures.n_words") < 10) | (100 * F.col("measures.n_repeat_words") > 20 * F.col("measures.n_words"))
    depleted = F.coalesce(F.col("shared_chars") > max_shared * F.col("chars"), F.lit(False))
    clean = F.when(F.col("shared").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains("shared", F.xxhash64(normal_line(line)))), "\n"))
    return rows.join(shared, "page", "left").select(
        "doc_id", "measures.*", failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
        F.coalesce("shared_chars", F.lit(0)).alias("shared_chars"), clean.alias("clean_text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "shared_chars")
