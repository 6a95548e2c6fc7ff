"""Packing documents into sequences of a fixed number of tokens.

Only documents longer than a sequence are cut.  Neighbouring documents form
groups of bounded size, so that sequences follow the order of the documents.
Each group is packed by itself: a best-fit start, then a local search that
moves and exchanges pieces between bins that aren't full.  Each step makes the
sum of squared fills larger, which drains the emptiest bins until they can go.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import read_table, with_place

END = 2  # the id that ends each document
LONG_SPACE = 10_000  # white space characters in a row
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts under a byte-level vocabulary, the same as the ``tokenizers`` library gives.

    Most texts take a faster way.  Those that name a token outside the ranked
    ones, such as ``<|endoftext|>``, or that hold a very long run of white space,
    which the faster way can't split, go through that library itself.
    """

    def __init__(self, ranks: bytes, tokenizer: bytes):
        self._encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})
        self._whole = lru_cache(maxsize=1)(lambda: Tokenizer.from_buffer(tokenizer))  # large, and few texts need it
        added = [re.escape(token["content"]) for token in json.loads(tokenizer)["added_tokens"]]
        self._special = re.compile("|".join([*added, rf"\s{{{LONG_SPACE}}}"]))

    def __call__(self, text: str) -> np.ndarray:
        if self._special.search(text):
            return np.array(self._whole().encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4")


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, tokenizer: bytes) -> Encoder:
    return Encoder(ranks, tokenizer)


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: one if it fits, else full ones after a first that may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        room = n + (fits & -fits).bit_length() - 1 if fits else capacity
        if fits:
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b = len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - n].append(b)
        if room > n:
            rooms |= 1 << (room - n)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fewer bins, by exchanges that increase the sum of squared fills.

    The emptiest bin gives its pieces to fuller ones: a piece that fits moves;
    else it changes places with one or with two shorter pieces, when the other
    bin gets fuller by that.  Ends when the bins are as few as the sum of
    lengths allows, or when no bin can be emptied.
    """
    size = lengths.tolist()
    bins = [list(b) for b in bins]
    fill = [sum(size[i] for i in b) for b in bins]
    fewest = -(-sum(size) // capacity)
    open_bins = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    count, failed = len(bins), 0
    while count > fewest and failed < len(open_bins):
        low = open_bins[failed]
        changed = True
        while bins[low] and changed:
            changed = False
            for i in sorted(bins[low], key=size.__getitem__, reverse=True):
                for b in reversed(open_bins):
                    room = capacity - fill[b]
                    if b == low or not room or fill[b] < fill[low]:
                        continue
                    back = _exchange(size[i], room, bins[b], size)
                    if back is not None:
                        gain = size[i] - sum(size[j] for j in back)
                        bins[low].remove(i)
                        bins[low] += back
                        bins[b] = [j for j in bins[b] if j not in back] + [i]
                        fill[low] -= gain
                        fill[b] += gain
                        changed = True
                        break
                if changed:
                    break
        if bins[low]:
            failed += 1
        else:
            count -= 1
            open_bins.remove(low)
            failed = 0
        open_bins = sorted((b for b in open_bins if fill[b] < capacity), key=fill.__getitem__)
    return [b for b in bins if b]


def _exchange(n: int, room: int, others: list[int], size: list[int]) -> list[int] | None:
    """The pieces (none, one or two) that a bin gives back for one of length ``n``, to get as full as it can."""
    if n <= room:
        return []
    others = sorted(others, key=size.__getitem__)
    least, best = n, None
    at = bisect_left(others, n - room, key=size.__getitem__)
    if at < len(others) and size[others[at]] < least:
        least, best = size[others[at]], [others[at]]
    low, high = 0, len(others) - 1
    while low < high:  # the smallest sum of two that leaves enough room
        both = size[others[low]] + size[others[high]]
        if both < n - room:
            low += 1
        else:
            if both < least:
                least, best = both, [others[low], others[high]]
            high -= 1
    return best


def _sequences(vocabulary, capacity: int, keep_ids: bool, group_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs the documents at hand in turn, a group whenever enough text has come."""
        encode = _encoder(*vocabulary.value)
        first = TaskContext.get().partitionId() << 32
        group, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # few texts at a time, as their ids take more memory
                part = batch.slice(at, 256)
                group.append(_pieces(part, encode, capacity, keep_ids))
                size += part["text"].nbytes
                if size >= 2 * group_bytes:
                    table, first = _packed(pa.Table.from_batches(group), capacity, first)
                    yield from table.to_batches()
                    group, size = [], 0
        if group:
            yield from _packed(pa.Table.from_batches(group), capacity, first)[0].to_batches()
    return sequences


def _pieces(part: pa.RecordBatch, encode: Encoder, capacity: int, keep_ids: bool) -> pa.RecordBatch:
    rows, ids_of = [], []
    for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
        ids = np.append(encode(text.as_py() or ""), np.array(END, "<u4"))
        for k, (start, length) in enumerate(cut(len(ids), capacity)):
            piece = ids[start:start + length]
            rows.append((doc_id, k, start, length, zlib.crc32(piece.tobytes())))
            ids_of.append(piece)
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
        part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if keep_ids:
        ends = np.cumsum([0, *map(len, ids_of)], dtype=np.int32)
        columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids_of).astype(np.int32))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names)


def _packed(table: pa.Table, capacity: int, first_id: int) -> tuple[pa.Table, int]:
    """The pieces of one group with sequence_id and offset, and the next free id.

    Sequences stand in the order of their longest pieces.
    """
    lengths = table["length"].to_numpy()
    size = lengths.tolist()
    bins = sorted(improve(best_fit(lengths, capacity), lengths, capacity), key=lambda b: max(b, key=lambda i: (size[i], -i)))
    order = np.fromiter(itertools.chain.from_iterable(bins), dtype=np.int64, count=len(lengths))
    bin_of = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    first = np.concatenate(([0], np.cumsum([len(b) for b in bins])[:-1]))
    return (table.take(pa.array(order))
            .append_column("sequence_id", pa.array(first_id + bin_of))
            .append_column("offset", pa.array(starts - starts[first][bin_of]))), first_id + len(bins)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = 1024,
                   keep_ids: bool = False, group_bytes: int = 8 << 20, order_by: str | None = None) -> DataFrame:
    """Each document's pieces with their place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    With ``keep_ids``, ``ids`` holds the token ids of the piece.  ``vocabulary``
    is a file of ranked byte-level tokens, by default byte_bpe_50k.tiktoken in
    the folder that TOKENIZER_DIR names, with the same vocabulary as a .json file
    of the ``tokenizers`` library beside it; only the driver reads them.

    A null or empty text is the end id alone.  Repeated rows are packed each,
    null ids too; other columns are ignored; an empty table gives an empty
    result.  Groups are runs of documents in the order of ``order_by``, a column
    of unique values, or else as Spark reads them; sequence ids follow this
    order from group to group.  A group has about ``group_bytes`` of text, and
    ends at twice that much where documents are long.
    """
    spark = documents.sparkSession
    ranks = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    files = spark.sparkContext.broadcast((ranks.read_bytes(), ranks.with_suffix(".json").read_bytes()))
    place = F.col(order_by) if order_by else F.monotonically_increasing_id()
    source = documents.select("doc_id", "text", place.alias("place"))
    n_groups = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes + 1
    kind = source.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return source.repartitionByRange(n_groups, "place").sortWithinPartitions("place").mapInArrow(
        _sequences(files, capacity, keep_ids, group_bytes), f"{columns}, sequence_id long, offset long")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 1,024 tokens."""
    return pack_documents(with_place(read_table(spark, tables_dir, "documents")), order_by="place")
