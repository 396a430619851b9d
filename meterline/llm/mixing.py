"""Interleaving of sources to target weights by proportionate-fair scheduling.

Every source is cut into blocks of equal size. If the sources ran side by side, each at its weight's
share of the speed, block b of a source would begin and end at exact times, which also hold when other
sources run out and the rest go faster. A block may not run before the slot in which it would begin
and must run by the slot in which it would end. Running, in each slot, the released block with the
earliest deadline keeps every source within one block of its exact share at any point of the mixture.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import chain, islice
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table, stored, with_running_start
from meterline.operators.sizing import bounded_broadcast


def fair_order(blocks: Mapping, weights: Mapping) -> Iterator[tuple]:
    """The source and block of each slot, earliest deadline first; all weights must be above zero.

    Times are whole numbers or exact fractions, so no error adds up, however many slots there are.
    """
    exact = {s: Fraction(weights[s]) for s, n in blocks.items() if n}
    unit = lcm(*(w.denominator for w in exact.values()))
    # In the order in which the sources run out.
    sources = sorted(exact, key=lambda s: blocks[s] / exact[s])
    sizes, shares = [blocks[s] for s in sources], [int(exact[s] * unit) for s in sources]
    gone, running = [0], [sum(shares)]
    for size, share in zip(sizes, shares):
        gone.append(gone[-1] + size)
        running.append(running[-1] - share)
    phase = [0] * len(sources)

    def end(i: int, block: int) -> tuple[int, int]:
        """When ``block`` of source ``i`` would end, rounded down and up."""
        while (block + 1) * shares[phase[i]] > sizes[phase[i]] * shares[i]:
            phase[i] += 1
        whole, rest = divmod((block + 1) * running[phase[i]], shares[i])
        before = gone[phase[i]] + whole
        return before, before + (rest > 0)

    waiting, ready = [(0, i, 0) for i in range(len(sources))], []  # release or deadline, source, block
    for slot in range(sum(sizes)):
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            following, deadline = end(i, block)
            heapq.heappush(ready, (deadline, i, block, following))
        _, i, block, following = heapq.heappop(ready)
        yield sources[i], block
        if block + 1 < sizes[i]:
            heapq.heappush(waiting, (following, i, block + 1))


def mixing_plan(blocks: Mapping, weights: Mapping) -> Iterator[tuple]:
    """The source and block of each slot; sources without weight come after all others, in equal shares."""
    weightless = {s: n for s, n in blocks.items() if not weights[s]}
    return chain(fair_order({s: n for s, n in blocks.items() if weights[s]}, weights),
                 fair_order(weightless, dict.fromkeys(weightless, 1)))


def mix_sources(docs: DataFrame, weights: Mapping | None = None, block_chars: int = 100_000) -> DataFrame:
    """Give every row of ``docs`` its block and slot in a mixture of its sources.

    ``weights`` maps each source to its target share of characters. Sources that it leaves out, and all
    sources by default, divide what is left of 1 by the square root of their size; if nothing is left, they come
    after all others. Within a source, rows come in hash
    order. Returns ``doc_id``, ``source``, ``n_chars`` (counted in the text), ``weight``, ``block``,
    ``slot`` and ``row_key``, which tells repeated rows' texts apart. No row is left out or repeated: once
    a source has run out, the rest keep their shares. A null source is a source; a null text is empty.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                               F.xxhash64("text").alias("row_key")), "source-sizes")
    begun = stored(with_running_start(sized, "source", "n_chars", ["doc_id", "row_key"], "_start")
                   .withColumn("block", F.floor(F.col("_start") / block_chars)), "source-blocks")
    # One row per source, as the target weights have.
    totals = begun.groupBy("source").agg(F.max("block").alias("last"), F.sum("n_chars").alias("chars")).collect()
    targets = {r["source"]: (weights or {}).get(r["source"], None) for r in totals}
    given = sum(w for w in targets.values() if w) or 0.0
    roots = {r["source"]: max(r["chars"], 1) ** 0.5 for r in totals if targets[r["source"]] is None}
    free = 1 - given if given < 1 - 1e-9 else 0.0
    targets |= {s: free * root / sum(roots.values()) for s, root in roots.items()}
    blocks = {r["source"]: r["last"] + 1 for r in totals}

    def turns(_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, slot = mixing_plan(blocks, targets), 0
        while part := list(islice(plan, 100_000)):
            yield pd.DataFrame([(source, block, float(targets[source]), slot + i) for i, (source, block) in enumerate(part)],
                               columns=["_source", "_block", "weight", "slot"])
            slot += len(part)

    # Turns depend on all turns before, so one task deals them out; it handles one row per block, not per document.
    schedule = stored(docs.sparkSession.range(1, numPartitions=1).mapInPandas(
        turns, "_source string, _block long, weight double, slot long"), "mixing-plan")
    return (begun.join(bounded_broadcast(schedule, sum(blocks.values())),
                       F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
            .select("doc_id", "source", "n_chars", "weight", "block", "slot", "row_key"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their place in a mixture where large sources weigh less than their size."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("row_key")


def in_mixed_order(docs: DataFrame, slot_as: str | None = None, **settings) -> DataFrame:
    """``docs`` with all rows and columns unchanged, sorted by their slot in the mixture.

    The slot is added as column ``slot_as`` if given; stored tables lose the order of their rows, but not
    this column. ``settings`` go to ``mix_sources``.
    """
    placed = mix_sources(docs, **settings)
    place = stored(placed.groupBy("doc_id", "row_key").agg(F.min("slot").alias("_slot")), "mixed-order")
    place = place.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), "_slot")
    joined = docs.join(bounded_broadcast(place, place.count()), F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64("text") == F.col("_key")))
    return joined.repartitionByRange("_slot", "_id").sortWithinPartitions("_slot", "_id").select(
        *docs.columns, *([F.col("_slot").alias(slot_as)] if slot_as else []))
