"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the lengths matter for packing, and there are at most as many lengths as a sequence has tokens.
So the packing is worked out once on the histogram of piece lengths, whatever the number of documents,
and every piece then finds its place from its rank among the pieces of its length. Where sequences must
follow the order of the documents, consecutive stretches are packed one by one instead.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.common import read_table, stored, with_running_start
from meterline.operators.sizing import bounded_broadcast

# How the vocabulary's byte pairs were learned: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

Pattern = tuple[tuple[int, ...], int]  # piece lengths that share a sequence, and how many such sequences


def load_encoding(path: str):
    """A byte-level vocabulary from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int, *kept: str) -> DataFrame:
    """Tokenise each whole text, end it with id 0 and cut it into pieces of at most ``capacity`` ids.

    Only the first piece of a longer document may be shorter than ``capacity``. A null text is empty.
    Each piece keeps its document's whole numbers in the columns ``kept``.
    """
    keys = ["doc_id", *kept]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            rows = []
            for *key, text in zip(*(batch[k].tolist() for k in keys), batch["text"]):
                ids = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + bytes(4)
                length = len(ids) // 4
                cuts = [0, *range(length % capacity or capacity, length + 1, capacity)]
                rows += [(*key, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=[*keys, "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select(*(F.col(k).cast("long") for k in keys), "text").mapInPandas(
        pieces, "".join(f"{k} long, " for k in keys) + "piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that holds it; equal ones move together."""
    open_at: dict[int, list[Pattern]] = {capacity: []}
    rooms = [capacity]
    for size in sorted(counts, reverse=True):
        left = counts[size]
        for room in sorted(r for r in rooms if r >= size and r < capacity) + [capacity]:
            fits, waiting = room // size, open_at.pop(room, [])
            while left and (waiting or room == capacity):
                filling, repeat = waiting.pop() if waiting else ((), left)
                used = min(repeat, left // fits)
                taken = fits if used else left
                used = max(used, 1)
                left -= used * taken
                open_at.setdefault(room - taken * size, []).append((filling + (size,) * taken, used))
                if repeat > used and room < capacity:
                    waiting.append((filling, repeat - used))
            if waiting:
                open_at.setdefault(room, []).extend(waiting)
        rooms = [r for r, patterns in open_at.items() if patterns]
    return [p for patterns in open_at.values() for p in patterns]


def completions(sizes: list[int], counts: Counter, room: int, most_waste: int, width: int,
                max_nodes: int = 200) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room``, least waste first; ``sizes`` must rise.

    A filling is dominated when one piece that was left out could replace one or two of its pieces at
    no more waste: those pieces then do better elsewhere. Long pieces are tried first, so of several
    exact fillings the one with the fewest pieces comes first. At most ``max_nodes`` partial fillings
    are tried beyond the first complete one.
    """
    nodes = 0
    found: list[tuple[int, tuple[int, ...]]] = []

    def grow(last: int, free: int, chosen: tuple[int, ...]) -> bool:
        """Add pieces no longer than ``sizes[last]``; true once enough fillings are known."""
        nonlocal nodes
        nodes, fitting = nodes + 1, False
        for i in range(min(last, bisect_right(sizes, free) - 1), -1, -1):
            size = sizes[i]
            if counts[size] > chosen.count(size):
                fitting = True
                if grow(i, free - size, (*chosen, size)):
                    return True
                if size == free:
                    break
        if not fitting and free <= most_waste and not (free and dominated(free, chosen)):
            found.append((free, chosen))
        return nodes > max_nodes or sum(not waste for waste, _ in found) >= width

    def dominated(free: int, chosen: tuple[int, ...]) -> bool:
        for replaced in {*chosen, *(a + b for i, a in enumerate(chosen) for b in chosen[i + 1:])}:
            larger = sizes[bisect_right(sizes, replaced):bisect_right(sizes, replaced + free)]
            if any(counts[s] > chosen.count(s) for s in larger):
                return True
        return False

    grow(len(sizes) - 1, room, ())
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])[:width]]


def complete_bins(counts: dict[int, int], capacity: int, max_steps: int = 1_500, width: int = 2) -> list[Pattern]:
    """Bin completion: fill one sequence at a time around the longest piece left, by branch and bound.

    Best fit gives the first solution. A branch ends once its waste leaves no room to beat the best
    solution so far, and the search ends at the lower bound or after ``max_steps`` fillings.
    """
    total = sum(size * n for size, n in counts.items())
    best = best_fit(counts, capacity)
    best_count, least = sum(n for _, n in best), -(-total // capacity)
    # Each entry: what is left, the fillings so far (as a linked list), their number and their waste.
    stack = [(Counter(counts), None, 0, 0)]
    for _ in range(max_steps):
        if not stack or best_count == least:
            break
        left, fillings, used, waste = stack.pop()
        allowed = (best_count - 1) * capacity - total - waste
        if allowed < 0:
            continue
        sizes = sorted(s for s, n in left.items() if n)
        if not sizes:
            best, best_count = [], used
            while fillings:
                fillings, pattern = fillings
                best.append(pattern)
            continue
        longest = sizes[-1]
        left[longest] -= 1
        options = completions([s for s in sizes if left[s]], left, capacity - longest, allowed, width)
        left[longest] += 1
        for chosen in reversed(options):
            filling = Counter((longest, *chosen))
            wasted = capacity - sum(filling.elements())
            repeat = min(left[s] // n for s, n in filling.items())
            if wasted:  # wasteful fillings are not repeated unseen
                repeat = min(repeat, max(1, allowed // wasted))
            rest = left.copy()
            rest.subtract({s: n * repeat for s, n in filling.items()})
            stack.append((rest, (fillings, (tuple(filling.elements()), repeat)), used + repeat, waste + wasted * repeat))
    return best


def places(patterns: list[Pattern]) -> pd.DataFrame:
    """For each length, runs of ranks and where they go: first sequence, pieces per sequence, offset."""
    next_rank: Counter = Counter()
    rows, sequence = [], 0
    for filling, repeat in patterns:
        offset = 0
        for size, n in sorted(Counter(filling).items(), reverse=True):
            rows.append((size, next_rank[size], sequence, n, offset))
            next_rank[size] += n * repeat
            offset += n * size
        sequence += repeat
    return pd.DataFrame(rows, columns=["size", "rank", "sequence", "per", "offset"]).sort_values(["size", "rank"])


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. Repeated rows are packed each on their
    own; an empty table gives no pieces. ``vocabulary`` must be readable on every executor.
    """
    pieces = stored(tokenised_pieces(docs, vocabulary, capacity), "pieces")
    # At most ``capacity`` rows, one for each length.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = docs.sparkSession.sparkContext.broadcast(places(complete_bins(counts, capacity)))

    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        runs = table.value
        size, first = runs["size"].to_numpy(np.int64), runs["rank"].to_numpy(np.int64)
        begins = np.searchsorted(size, np.arange(capacity + 2))
        for lengths, ranks in batches:
            length, rank, at = lengths.to_numpy(), ranks.to_numpy(), np.empty(len(lengths), dtype=np.int64)
            for s in np.unique(length):
                mine = length == s
                a, b = begins[s], begins[s + 1]
                at[mine] = a + np.searchsorted(first[a:b], rank[mine], side="right") - 1
            run, beyond = runs.iloc[at], rank - first[at]
            per = run["per"].to_numpy()
            yield pd.DataFrame({"sequence_id": run["sequence"].to_numpy() + beyond // per,
                                "offset": run["offset"].to_numpy() + beyond % per * length})

    ranked = with_running_start(pieces.withColumn("_one", F.lit(1)), "length", "_one",
                                ["doc_id", "piece", "ids_crc32"], "_rank")
    place = F.pandas_udf(find, "sequence_id long, offset long")
    return ranked.withColumn("_at", place("length", "_rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset")


def pack_in_order(docs: DataFrame, vocabulary: str, slot: str, capacity: int = 2048, stretch_slots: int = 25) -> DataFrame:
    """Pack all rows of ``docs`` so that sequences, read by their number, follow the order of column ``slot``.

    Returns the columns of ``pack_documents``. Each stretch of ``stretch_slots`` slots is packed on its own, and
    its sequences come in the order of their longest pieces. Slots of 100,000 characters give about 500 sequences
    to a stretch, which is enough to fill nearly all of them; a short last stretch joins the one before.
    """
    pieces = stored(tokenised_pieces(docs.withColumn("_slot", F.col(slot)), vocabulary, capacity, "_slot"), "pieces")
    slots = pieces.agg(F.coalesce(F.max("_slot"), F.lit(0)) + 1).first()[0]
    last = max(slots // stretch_slots, 1) - 1

    def pack(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by([(c, "ascending") for c in ("_slot", "doc_id", "ids_crc32", "piece")])
        lengths = stretch["length"].to_numpy()
        waiting = {int(size): iter(np.flatnonzero(lengths == size).tolist()) for size in np.unique(lengths)}
        patterns = complete_bins(Counter(lengths.tolist()), capacity)
        filled = sorted([next(waiting[size]) for size in sorted(filling, reverse=True)]
                        for filling, repeat in patterns for _ in range(repeat))
        sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
        for number, rows in enumerate(filled):
            sequence[rows] = number
            offset[rows] = np.cumsum(lengths[rows]) - lengths[rows]
        return stretch.drop_columns("_slot").append_column("_number", pa.array(sequence)).append_column("offset", pa.array(offset))

    packed = stored(pieces.withColumn("_stretch", F.least(F.floor(F.col("_slot") / stretch_slots), F.lit(last)))
                    .groupBy("_stretch").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, _stretch long, _number long, offset long"), "packed")
    # One row per stretch.
    before = Window.partitionBy(F.lit(0)).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    firsts = packed.groupBy("_stretch").agg((F.max("_number") + 1).alias("_n")).select(
        "_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return packed.join(bounded_broadcast(firsts, last + 1), "_stretch").select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("_first") + F.col("_number")).alias("sequence_id"), "offset")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; see ``pack_documents``."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())
