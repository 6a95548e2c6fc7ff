"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source hands out blocks of its documents.  With weight w, its k-th block
(from 0) may go out from slot k / w on and has to by slot (k + 1) / w; every
slot goes to the ready block with the earliest deadline.  At each point a
source is then less than one block away from its share.

Weights are whole units, so the schedule repeats after as many slots as there
are units.  One such pattern is worked out from the weights alone, and each
document finds its slot from its number in its source.  When a source runs
out, the others share its place by their weights under a new pattern.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import numbered, read_table

UNITS = 1000  # slots in the first pattern, at least about
LEAST_UNITS = 8  # of the smallest weight, where that takes more slots


def fair_pattern(units: Mapping[str | None, int], blocks: Mapping[str | None, int] | None = None) -> dict[str | None, list[int]]:
    """The slots of each source in one round of as many slots as there are units.

    With ``blocks``, it ends before the first slot whose source has none left.
    """
    total = sum(units.values())
    names = list(units)
    waiting = [(0, i, 0) for i in range(len(names))]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    slots: dict[str | None, list[int]] = {name: [] for name in names}
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // units[names[i]]), i, k))
        _, i, k = heapq.heappop(ready)
        if blocks and k == blocks[names[i]]:
            break
        slots[names[i]].append(slot)
        heapq.heappush(waiting, ((k + 1) * total // units[names[i]], i, k + 1))
    return slots


@dataclass(frozen=True)
class Phase:
    """A stretch of the schedule in which the same sources take part."""

    source: str | None
    first_block: int
    end_block: int
    first_slot: int
    round_slots: int
    slots: list[int]


def schedule(blocks: Mapping[str | None, int], units: Mapping[str | None, int]) -> list[Phase]:
    """Where each source's blocks go, until all are out."""
    left = {s: n for s, n in blocks.items() if n}
    done = dict.fromkeys(left, 0)
    phases, start = [], 0
    while left:
        pattern = fair_pattern({s: units[s] for s in left}, left)
        total = sum(units[s] for s in left)
        slot_of = lambda s, k: k // units[s] * total + pattern[s][k % units[s]]
        end = sum(map(len, pattern.values()))  # the first slot whose source has nothing left
        if end == total:
            end = min(slot_of(s, n) for s, n in left.items())
        for s in list(left):
            sent = end // total * units[s] + sum(slot < end % total for slot in pattern[s])
            if sent:
                phases.append(Phase(s, done[s], done[s] + sent, start, total, pattern[s]))
            done[s] += sent
            left[s] -= sent
            if not left[s]:
                del left[s]
        start += end
    return phases


def tempered_units(counts: Mapping[str | None, int], power: float = 0.5) -> dict[str | None, int]:
    """Weights in units that follow the size of a source to a power, so that large sources don't drown small ones."""
    size = {s: n ** power for s, n in counts.items()}
    if not size:
        return {}
    scale = max(UNITS / sum(size.values()), LEAST_UNITS / min(size.values()))
    return {s: round(scale * x) for s, x in size.items()}


def mix_sources(documents: DataFrame, units: Mapping[str | None, int] | None = None, block_rows: int = 16,
                source: str = "source") -> DataFrame:
    """``documents`` with their place in the mix: ``slot`` and ``position`` (longs).

    ``units`` are the target weights in whole units, by default from
    :func:`tempered_units`; a source that they leave out gets 1.  ``slot``
    counts blocks of ``block_rows`` documents; ``position`` orders the
    documents.  A source's last block may be short, which leaves a gap in the
    positions.

    Inside a source, documents go out in the order of a hash of their id.  All
    rows are kept: repeated ones, null ids, and null sources, which count as
    one source.  Columns named slot or position are replaced; an empty table
    gives an empty result.  One row per source and phase reaches the driver;
    sources are expected to number thousands at most.
    """
    documents = documents.drop("slot", "position")
    counts = {r[0]: r[1] for r in documents.groupBy(source).agg(F.count("*")).collect()}
    counts = dict(sorted(counts.items(), key=lambda x: (x[0] is not None, x[0])))
    weights = tempered_units(counts) if units is None else {s: units.get(s, 1) for s in counts}
    phases = schedule({s: -(-n // block_rows) for s, n in counts.items()}, weights)
    plan = documents.sparkSession.createDataFrame(
        [(p.source, p.first_block, p.end_block, p.first_slot, p.round_slots, p.slots) for p in phases],
        "__source string, __first long, __end long, __start long, __round long, __slots array<int>")
    block = F.floor(F.col("__index") / block_rows)
    since = F.col("__block") - F.col("__first")
    return (numbered(documents, source, F.xxhash64("doc_id")).withColumn("__block", block)
            .join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("__source"))  # bounded by sources, not documents
                  & (F.col("__block") >= F.col("__first")) & (F.col("__block") < F.col("__end")))
            .withColumn("slot", F.col("__start") + F.floor(since / F.size("__slots")) * F.col("__round")
                        + F.get("__slots", (since % F.size("__slots")).cast("int")))
            .withColumn("position", F.col("slot") * block_rows + F.col("__index") % block_rows)
            .select(*documents.columns, "slot", "position"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix whose weights follow the square root of each source's size."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
