"""Groups of documents whose sets of word shingles have a Jaccard similarity over a threshold.

The join is exact.  The universe of shingles is cut into segments by their
hashes, in as many segments as a band of set sizes needs: two similar sets
differ in so few shingles that some segments hold the same ones in both.  Each
set is indexed by its shingles in each segment.  For small sets that may
differ in one shingle, the whole set and all its one-deletion neighbours cost
less; for the rest, a cost model picks the number of spare segments that makes
up for empty ones.

Texts with equal sets are one node.  The sets under one signature are first
compared with a few of them only, which settles groups of near copies without
all their pairs.  Then every pair under a signature that isn't connected yet
is compared.  Exact bounds on size and difference come first: a parity sketch of
fixed size for all sets, then, for large ones, counts in as many buckets as the
set needs, so that long texts are fetched only where they may be similar.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from .common import connected_components, read_table, stored

WORDS = 5  # words in a shingle
# Similar means 100 * intersection >= 80 * union, which allows |A| + |B| <= 9 * |A xor B| at most.
EFFORT = 20  # what it costs, in signatures, to look for a set's empty segments
HUBS = 4  # sets that each set is compared with before all pairs are looked at
LEAST = 12  # signatures by which repeated pairs are told
SKETCH = 16  # 64-bit words of the parity sketch
LARGE = 512  # sets from this size on have bucket counts too
FILTER_BITS = 1 << 24  # of the bitmap that keeps texts out of comparisons they aren't needed for

_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_TURN = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                  0x589965CC75374CC3], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random value for each byte; A-Z have those of a-z."""
    values = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=None)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, modulo 2**64."""
    ups, downs = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups, out=ups), np.multiply.accumulate(downs, out=downs)


def shingles(text: str | bytes | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles.

    Words are runs of other bytes than white space, with A-Z in lower case.  A
    text of fewer words than a shingle has one, all its words; without words
    there is none.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b"", dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    ups, downs = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * ups[:len(data)], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * downs[starts])
    n = max(1, len(words) - WORDS + 1)
    total = np.full(n, np.uint64(min(len(words), WORDS)))
    for k in range(min(WORDS, len(words))):
        total += words[k:k + n] * _TURN[k]
    found = np.sort(_mix(total))  # np.unique takes several times as long for sets of this size
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """True if 100 * intersection >= 80 * union, for two non-empty sorted sets."""
    together = np.sort(np.concatenate((a, b)))
    both = np.count_nonzero(together[1:] == together[:-1])
    return both > 0 and 100 * both >= 80 * (len(a) + len(b) - both)


def bucket_counts(hashes: np.ndarray) -> bytes | None:
    """How many of a large set's shingles fall into each bucket, a byte each; two to four on average.

    None for small sets, and where a count exceeds a byte.
    """
    if len(hashes) < LARGE:
        return None
    buckets = 1 << (len(hashes).bit_length() - 2)
    counts = np.bincount((hashes >> np.uint64(8)) & np.uint64(buckets - 1), minlength=buckets)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def may_be_similar(a: bytes | None, b: bytes | None) -> bool:
    """False if bucket counts differ by more than those of similar sets can."""
    if a is None or b is None:
        return True
    short, long = sorted((np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)), key=len)
    folded = long.reshape(-1, len(short)).sum(axis=0)
    return 9 * int(np.abs(short - folded).sum()) <= int(short.sum() + folded.sum())


def _bands() -> list[int]:
    """The least set size of each band; sizes under 8 allow no or one difference, larger ones grow by a quarter."""
    lows = [1, 4, 8]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 5 // 4)
    return lows


BANDS = _bands()


@lru_cache(maxsize=None)
def _allocation(band: int) -> tuple[int, int]:
    """(segments, spare segments) of least expected cost; (0, 0) for one-deletion neighbours, (0, -1) for nothing.

    With d differences at most and d + 1 + spare segments, at least spare + 1
    segments are equal.  If no more than ``spare`` of a set are empty, an equal
    one holds shingles.  A set with more empty ones is also indexed by each
    choice of spare + 1 of them, whose expected number counts as cost.
    """
    low, high = BANDS[band], BANDS[band + 1] - 1
    differences = (high + high * 5 // 4) // 9
    if differences <= 1:
        return 0, differences - 1

    def cost(spare: int) -> float:
        m = differences + 1 + spare
        empty = (1 - 1 / m) ** low
        total = m * (1 - empty)
        for z in range(spare + 1, min(m, spare + 40)):  # empty segments, taken as independent of each other
            chance = math.exp(math.lgamma(m + 1) - math.lgamma(z + 1) - math.lgamma(m - z + 1)
                              + z * math.log(empty) + (m - z) * math.log1p(-empty))
            total += chance * (EFFORT + math.comb(z, spare + 1))
        return total

    mean = differences * (1 - 1 / differences) ** low
    spare = min({int(mean + k * math.sqrt(mean + 1)) for k in range(16)}, key=cost)
    return differences + 1 + spare, spare


def signatures(hashes: np.ndarray) -> np.ndarray:
    """The 64-bit signatures of a set; any two similar, different sets have one in common."""
    n, found = len(hashes), []
    for band in range(bisect_right(BANDS, n) - 1, -1, -1):
        if (BANDS[band + 1] - 1) * 5 < n * 4:  # its largest sets are too small to be similar
            break
        m, spare = _allocation(band)
        tag = np.uint64((band + 1) * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
        spread = _mix(hashes ^ tag)
        if not m:
            if not spare:
                whole = spread.sum(dtype=np.uint64)
                found.append(_mix(np.append(whole - spread, whole) ^ tag))
            continue
        segment = ((hashes >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)  # grows with the hash
        first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        found.append(_mix(np.add.reduceat(spread, first) + _mix(segment[first] + tag)))
        if m - len(first) > spare:
            free = np.ones(m, bool)
            free[segment[first]] = False
            empty = _mix(np.flatnonzero(free).astype(np.uint64) ^ ~tag)
            found.append(_mix(np.array([sum(map(int, c)) & 0xFFFFFFFFFFFFFFFF for c in itertools.combinations(empty, spare + 1)],
                                       dtype=np.uint64)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _set_id(hashes: np.ndarray) -> int:
    return int(_mix(_mix(hashes).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(hashes))).astype(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set id, size, bucket counts and parity sketch of each text."""
    for batch in batches:
        ids, sizes, counts, sketches = [], [], [], np.zeros((batch.num_rows, SKETCH), np.int64)
        for i, text in enumerate(batch["text"]):
            hashes = shingles(text.as_py())
            sizes.append(len(hashes))
            ids.append(_set_id(hashes) if len(hashes) else None)
            counts.append(bucket_counts(hashes))
            odd = np.bincount((hashes >> np.uint64(20)) & np.uint64(64 * SKETCH - 1), minlength=64 * SKETCH) & 1
            sketches[i] = np.packbits(odd.astype(np.uint8)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(counts, pa.binary()), *(pa.array(np.ascontiguousarray(c)) for c in sketches.T)],
            ["doc_id", "text_key", "set_id", "n_shingles", "counts", *(f"s{k}" for k in range(SKETCH))])


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature with its set id; a set that a task meets again isn't repeated."""
    seen: set[int] = set()
    for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
        found, ids = [], []
        for text in batch["text"]:
            hashes = shingles(text.as_py())
            if len(hashes) and (set_id := _set_id(hashes)) not in seen:
                seen.add(set_id)
                found.append(signatures(hashes))
                ids.append(np.full(len(found[-1]), set_id, np.int64))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))],
                                             ["signature", "set_id"])


@F.pandas_udf(BooleanType())
def _close_counts(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([may_be_similar(x, y) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(BooleanType())
def _similar_texts(a: pd.Series, b: pd.Series) -> pd.Series:
    known = lru_cache(maxsize=64)(shingles)  # pairs of one set often follow each other
    return pd.Series([similar(known(x), known(y)) for x, y in zip(a, b)], dtype=bool)


def _needed_texts(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """set_id and text of the sets in ``needed`` (set_id, text_key).

    A bitmap of fixed size, made on the executors, keeps most other texts from
    being shuffled; the join then takes exactly those needed.
    """
    spark, bit = documents.sparkSession, F.pmod("text_key", F.lit(FILTER_BITS))
    words = needed.groupBy(F.floor(bit / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(bitmap)

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            bits = keys % FILTER_BITS
            take = (shared.value[bits // 64] >> (bits % 64)) & 1 == 1
            for i in np.flatnonzero(take):
                take[i] = int(keys[i]) not in seen
                seen.add(int(keys[i]))
            if take.any():
                yield batch.filter(pa.array(take))

    texts = (documents.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
             .mapInArrow(wanted, "text_key long, text string").dropDuplicates(["text_key"]))
    return stored(needed.join(texts, "text_key").select("set_id", "text"), "compared-texts")


def _close_pairs(pairs: DataFrame, each: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that may be similar by their bucket counts, if they have any."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    counts = (each.where("counts is not null").select("set_id", "counts").join(used, "set_id", "left_semi")
              .dropDuplicates(["set_id"]))
    left, right = (counts.select(F.col("set_id").alias(c), F.col("counts").alias(f"counts_{c}")) for c in "ab")
    return stored(pairs.join(right, "b", "left").join(left, "a", "left").where(_close_counts("counts_a", "counts_b"))
                  .select("a", "b"), "close-pairs")


def _verified(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that are similar, by their whole sets."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = _needed_texts(documents, stored(used.join(sets, "set_id").select("set_id", "text_key"), "compared-sets"))
    left, right = (texts.select(F.col("set_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return stored(pairs.join(right, "b").join(left, "a").where(_similar_texts("text_a", "text_b")).select("a", "b"), "similar-sets")


def _may_be_similar(a: str, b: str) -> Column:
    """What all similar pairs fulfil: close sizes, and no more odd counts in the sketch than differences allowed."""
    n, o = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    odd = sum((F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(SKETCH)), F.lit(0))
    return (5 * n >= 4 * o) & (5 * o >= 4 * n) & (9 * odd <= n + o)


def shingle_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that similar documents lead to.

    Texts that are null or have no word have no shingles and stay alone, with
    their own doc_id.  Each row is a document: rows with equal texts are in one
    group, even with equal ids; null ids count only where a group has no other.
    Other columns are ignored; an empty table gives an empty result.  Shingles
    are told apart by 64-bit hashes.
    """
    source = documents.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    sketch = [f"s{k}" for k in range(SKETCH)]
    each = stored(source.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _sets, f"doc_id {kind}, text_key long, set_id long, n_shingles long, counts binary, "
        + ", ".join(f"{s} long" for s in sketch)),
        "shingle-sets")
    sets = stored(each.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"),
        *[F.first(c).alias(c) for c in ("n_shingles", *sketch)]), "distinct-sets")

    rows = source.select("text").where("text is not null").mapInArrow(_signature_rows, "signature long, set_id long")
    # Most signatures have one set and go.  Near copies share many, so the others are told apart by their sets only:
    # by two sums of hash halves that can't overflow.
    over = "over (partition by signature)"
    shared = stored(rows.selectExpr(
        "set_id", f"min(set_id) {over} as first", f"max(set_id) {over} as last",
        f"sum(xxhash64(set_id) & 4294967295L) {over} as low",
        f"sum(shiftrightunsigned(xxhash64(set_id), 32)) {over} as high")
        .where("first <> last").groupBy(F.xxhash64("first", "last", "low", "high").alias("signature"), "set_id")
        .agg(F.min("first").alias("first"), F.min("last").alias("last"), F.count("*").alias("n")), "shared-signatures")

    # The sets at either end are the hubs; each set is compared with those it has most in common with.
    hubs = (shared.select("set_id", F.explode(F.array("first", "last")).alias("hub"), "n").where("set_id <> hub")
            .groupBy("set_id", "hub").agg(F.sum("n").alias("n"))
            .groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("n", "hub")), asc=False).alias("hubs"))
            .select("set_id", F.explode(F.slice("hubs", 1, HUBS)).alias("hub")).select("set_id", "hub.hub"))
    a, b = sets.alias("a"), sets.alias("b")
    pairs = (hubs.join(a, F.col("hub") == F.col("a.set_id")).join(b, hubs["set_id"] == F.col("b.set_id"))
             .where(_may_be_similar("a", "b"))
             .select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct())
    links = _verified(_close_pairs(stored(pairs, "near-pairs"), each), source, sets)

    found = stored(connected_components(links), "near-groups")
    member = (shared.select("signature", "set_id").join(found, F.col("set_id") == F.col("node"), "left")
              .select("signature", "set_id", F.coalesce("component", "set_id").alias("part")))
    open_signatures = member.groupBy("signature").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q")
    # Each set carries its least signatures: a pair with one of them in common is written there, not under later ones.
    least = shared.groupBy("set_id").agg(F.slice(F.sort_array(F.collect_set("signature")), 1, LEAST).alias("least"))
    rest = stored(member.join(open_signatures, "signature", "left_semi")
                  .join(sets.drop("doc_id", "text_key").join(least, "set_id"), "set_id"), "open-signatures")
    a, b = rest.alias("a"), rest.alias("b")
    written = F.exists("a.least", lambda v: (v < F.col("a.signature")) & F.array_contains("b.least", v))
    more = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.set_id") < F.col("b.set_id"))
                   & (F.col("a.part") != F.col("b.part")) & _may_be_similar("a", "b") & ~written)
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())
    links = links.unionByName(_verified(_close_pairs(stored(more, "near-pairs"), each), source, sets))

    groups = connected_components(links)
    part = F.coalesce("component", "set_id")
    named = sets.select("set_id", "doc_id").join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", part.alias("part"))
    least = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return (each.select("doc_id", "n_shingles", "set_id")
            .join(stored(named.join(least, "part").select("set_id", "component_id"), "set-groups"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under five-word shingles and a similarity of 0.8."""
    return shingle_groups(read_table(spark, tables_dir, "documents"))
