"""Jaccard join of documents on their sets of word n-grams, with prefix trees.

The n-grams of a text are hashed. Similar sets differ in few elements, so they share one of their first
elements in any common order; here rare elements come first. Sets that meet in such an element compare
sketches, which give a lower bound of how much they differ, and only those that may be similar are
grouped. Groups are compared in a prefix tree, where common beginnings are compared once and branches
end when the remaining lengths cannot reach the threshold.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table, stored
from meterline.llm.graph import components, join_labels
from meterline.operators.sizing import bounded_broadcast

WORDS = 5
# Similar sets share at least this many hundredths of their union.
PERCENT = 80
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CHUNK_WORDS = 50_000
SLICE = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(words: list[bytes], n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, in order; of the whole list if it is shorter."""
    out = []
    n = min(n, len(words))
    for at in range(0, len(words) - n + 1, CHUNK_WORDS) if n else ():
        data = np.frombuffer(b" ".join(words[at:at + CHUNK_WORDS + n - 1]), dtype=np.uint8)
        # Sums of byte codes times powers of the base; dividing by the first power frees them of their place.
        power = np.full(len(data) + 1, BASE)
        power[0] = 1
        np.cumprod(power, out=power)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * power[:-1])])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        starts, ends = starts[:len(starts) - n + 1], ends[n - 1:]
        back = np.full(len(data) + 1, INVERSE)
        back[0] = 1
        np.cumprod(back, out=back)
        out.append(mixed((sums[ends] - sums[starts]) * back[starts]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct hashes of a text's runs of five words, rising. Only A-Z are lower-cased, only ASCII space parts words."""
    return np.unique(ngram_hashes((text or "").encode("utf-8", "surrogatepass").lower().split(), WORDS))


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set; 0 for an empty one."""
    if not len(shingles):
        return 0
    total = np.array([np.bitwise_xor.reduce(mixed(shingles + np.uint64(1))) + np.uint64(len(shingles))], np.uint64)
    return int(mixed(total).view(np.int64)[0]) or 1


def slices_for(size: int) -> int:
    """Into how many equal ranges of hashes a set is cut, a power of two: about ``SLICE`` elements each at most."""
    return 1 << max((size - 1).bit_length() - SLICE.bit_length() + 1, 0)


def set_slices(shingles: np.ndarray) -> np.ndarray:
    """Rows of name, number of slices in the set and four words of sketch, for each slice of a set.

    Long sets are cut into slices of the hash range; a similar set may be larger and cut into more of them, so
    some sets are cut in two ways. The sketch holds, for each of 256 classes, whether the slice has an odd
    number of elements in it, so two slices differ in at least as many elements as their sketches in bits.
    """
    size, out = len(shingles), [np.zeros((0, 6), np.uint64)]
    node = np.array([set_id(shingles)]).view(np.uint64)
    for slices in sorted({slices_for(size), slices_for(size * 100 // PERCENT)}) if size else ():
        part = (shingles >> np.uint64(32)).astype(np.int64) * slices >> 32
        odd = np.bincount(part * 256 + (shingles & np.uint64(255)).astype(np.int64), minlength=slices * 256) & 1
        names = mixed(node ^ mixed(np.arange(slices, 2 * slices, dtype=np.uint64)))
        out.append(np.column_stack([names, np.full(slices, slices, np.uint64),
                                    np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(slices, 4)]))
    return np.concatenate(out)


def meeting_keys(shingles: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Rows of a key and the name of a slice; some slices of two similar sets share at least one key.

    Two similar sets differ in at least one slice by no more than their mean difference. There, one of the
    first elements of both is the same, as the elements before the first common one are all different.
    Rare elements come first, then those in ``common`` (rising) by their ``ranks``.
    """
    size, out = len(shingles), [np.zeros((0, 2), np.uint64)]
    rank = np.zeros(size, dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank = np.where(common[at] == shingles, ranks[at] + 1, 0)
    node = np.array([set_id(shingles)]).view(np.uint64)
    for slices in sorted({slices_for(size), slices_for(size * 100 // PERCENT)}) if size else ():
        first = size * (100 - PERCENT) // (100 if slices == 1 else PERCENT * slices) + 1
        part = (shingles >> np.uint64(32)).astype(np.int64) * slices >> 32
        count = np.bincount(part, minlength=slices)
        order = np.lexsort((rank, part))
        chosen = order[np.arange(size) - np.repeat(np.cumsum(count) - count, count) < first]
        # Slices with hardly any elements might be similar without a common one.
        short = np.flatnonzero(count < first) if slices > 1 else np.zeros(0, np.int64)
        key = mixed(np.concatenate([shingles[chosen], short.astype(np.uint64)]) ^ mixed(np.full(1, slices, np.uint64)))
        names = mixed(node ^ mixed(np.arange(slices, 2 * slices, dtype=np.uint64)))
        out.append(np.column_stack([key, names[np.append(part[chosen], short)]]))
    return np.concatenate(out)


def may_match(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether sets may be similar, by rows of size, slices and sketch; never false for similar ones."""
    size, other, slices = (x.astype(np.int64) for x in (one[..., 0], two[..., 0], one[..., 1]))
    differ = np.bitwise_count(one[..., 2:] ^ two[..., 2:]).sum(axis=-1, dtype=np.int64)
    return ((100 * np.minimum(size, other) >= PERCENT * np.maximum(size, other))
            & (differ * (100 + PERCENT) * slices <= (100 - PERCENT) * (size + other)))


def possible_links(key: np.ndarray, node: np.ndarray, traits: np.ndarray, small: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Links between nodes with the same key (rising) that connect all those that may be similar.

    In small groups all pairs are tried at once. In large ones, rows that are reached already are not tried again.
    """
    begins = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
    counts = np.diff(np.append(begins, len(key)))
    ends, a, b = np.repeat(begins + counts, counts), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows = np.flatnonzero(np.repeat(counts <= small, counts))
    for ahead in range(1, small):
        rows = rows[rows + ahead < ends[rows]]
        near = rows[may_match(traits[rows], traits[rows + ahead])]
        a.append(near)
        b.append(near + ahead)
    for begin, count in zip(begins[counts > small], counts[counts > small]):
        waiting = begin + np.unique(node[begin:begin + count], return_index=True)[1]
        front = []
        while len(waiting):
            if not front:
                front, waiting = [waiting[0]], waiting[1:]
            row = front.pop()
            near = may_match(traits[row], traits[waiting])
            a.append(np.full(near.sum(), row))
            b.append(waiting[near])
            front += waiting[near].tolist()
            waiting = waiting[~near]
    return node[np.concatenate(a)], node[np.concatenate(b)]


def similar(common: np.ndarray, one: int, two: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (one + two - common)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of several runs, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class PrefixTree:
    """Ordered sets, stored by their common beginnings.

    A branch holds the elements between two forks and the rows (sets in order) that go through it. The
    branches that start at one fork are neighbours, so a whole generation is followed at once.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
        self.sizes = np.array([len(sets[i]) for i in self.order])
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        cuts = np.cumsum([0, *map(len, sets)])
        # Elements as their places in the common order: smaller numbers for the same comparisons.
        self.sets = [places[cuts[i]:cuts[i + 1]] for i in self.order]
        self.marked = np.zeros(places.max(initial=0) + 1, dtype=bool)
        lists, branches, elements, waiting = [s.tolist() for s in self.sets], [], [], [(0, len(sets), 0)]
        for low, high, depth in waiting:  # grows while it is read
            first, last, end = lists[low], lists[high - 1], depth
            while end < min(len(first), len(last)) and first[end] == last[end]:
                end += 1
            elements.append(self.sets[low][depth:end])
            at, children = low + (len(first) == end), len(waiting)
            while at < high and high - low > 1:
                until = bisect_right(lists, lists[at][end], at, high, key=lambda s: s[end])
                waiting.append((at, until, end))
                at = until
            branches.append((low, high, end, first[end - 1] if end else -1, self.sizes[low:high].min(),
                             self.sizes[low:high].max(), end - depth, children, len(waiting) - children))
        (self.low, self.high, self.depth, self.last, self.shortest, self.longest, self.length, self.child,
         self.children) = np.array(branches, dtype=np.int64).T
        self.elements, self.start = np.concatenate(elements), np.cumsum(self.length) - self.length

    def matches(self, row: int, done: np.ndarray) -> np.ndarray:
        """Rows similar to the set at ``row``.

        A branch is left when the elements ahead cannot reach the threshold, or all its rows are ``done``.
        """
        query, found = self.sets[row], []
        size, finished = len(query), np.concatenate([[0], np.cumsum(done)])
        self.marked[query] = True
        branch, overlap = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        while len(branch):
            open_rows = finished[self.high[branch]] - finished[self.low[branch]] < self.high[branch] - self.low[branch]
            branch, overlap = branch[open_rows], overlap[open_rows]
            length = self.length[branch]
            hits = np.concatenate([[0], np.cumsum(self.marked[self.elements[spread(self.start[branch], length)]])])
            ends = np.cumsum(length)
            overlap = overlap + hits[ends] - hits[ends - length]
            ended = (self.shortest[branch] == self.depth[branch]) & similar(overlap, size, self.depth[branch])
            found.append(self.low[branch[ended]])
            ahead = np.minimum(self.longest[branch] - self.depth[branch],
                               size - np.searchsorted(query, self.last[branch], side="right"))
            best = overlap + ahead
            on = similar(best, size, np.maximum(self.shortest[branch], best)) & (self.children[branch] > 0)
            counts = self.children[branch[on]]
            branch, overlap = spread(self.child[branch[on]], counts), np.repeat(overlap[on], counts)
        self.marked[query] = False
        return np.concatenate(found)


def similar_components(sets: list[np.ndarray]) -> np.ndarray:
    """For each of some distinct sets, the place of one set that stands for its component of similar sets.

    Sets that are already connected are not compared again, so a tight group costs few searches. After
    some searches, the largest component needs none of its own: a link from it to another set is found
    from the other side.
    """
    tree = PrefixTree(sets)
    labels = np.arange(len(sets))
    first = np.unique(np.linspace(0, len(sets) - 1, 16).astype(int))
    anchor = None
    for row in [*first, *np.setdiff1d(labels, first)]:
        if anchor is None and row not in first:
            anchor = np.bincount(labels).argmax()
        if anchor is not None and labels[row] == labels[anchor]:
            continue
        found = tree.matches(row, labels == labels[row])
        join_labels(labels, np.full(len(found), row), found)
    out = np.empty(len(sets), dtype=np.int64)
    out[tree.order] = np.array(tree.order)[labels]
    return out


def common_shingles(rows: DataFrame, one_in: int = 4, least: int = 10, most: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, rising, and their ranks from the rarest on, as found in one of ``one_in`` texts.

    They only steer which sets meet; the result is the same for any choice. A task counts one of the texts
    with the same smallest shingle, so that copies hardly make their own shingles frequent.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            sets = {int(s[0]): s for s in map(shingle_set, batch["text"]) if len(s)}
            new = [s for low, s in sets.items() if low not in seen]
            seen.update(sets)
            shingle, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *new]), return_counts=True)
            yield pd.DataFrame({"shingle": shingle.view(np.int64), "n": n})

    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")
    counts = (sample.mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("count"))
              .where(F.col("count") >= least).orderBy(F.desc("count"), "shingle").limit(most))
    found = counts.toArrow().to_pandas().sort_values(["count", "shingle"])
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], order


def shingle_sets(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (the set's number) and ``slices`` (see ``set_slices``, in one list) per row."""
    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "node": [set_id(s) for s in sets], "slices": [set_slices(s).view(np.int64).ravel() for s in sets]})

    return stored(rows.mapInPandas(sizes, "doc_id long, n_shingles long, node long, slices array<long>"), "shingle-sets")


def meeting_sets(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the sets of ``rows`` that connect all those that may be similar.

    Most keys occur once. Only slices with a repeated key are given their sketches, from ``known``.
    """
    frequent = rows.sparkSession.sparkContext.broadcast(common_shingles(rows))
    traits = ["size", "cuts", "s0", "s1", "s2", "s3"]

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0}
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = {set_id(s): s for s in map(shingle_set, batch["text"][at:at + 500])}
                found = [meeting_keys(s, *frequent.value) for node, s in sets.items() if node not in seen]
                seen.update(sets)
                if found:
                    yield pd.DataFrame(np.concatenate(found).view(np.int64), columns=["key", "slice"])

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            batch = pd.concat([last, batch]).drop_duplicates()
            last = batch[-1:]
            yield batch[batch["key"].duplicated(keep=False)]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows[rows["key"].duplicated(keep=False)]
            a, b = possible_links(rows["key"].to_numpy(), rows["node"].to_numpy(), rows[traits].to_numpy(np.int64).view(np.uint64))
            return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b].drop_duplicates()

        rest = None  # the rows of the last key, which may go on in the next batch
        for batch in batches:
            if len(batch):
                batch = batch if rest is None else pd.concat([rest, batch])
                last = np.searchsorted(batch["key"], batch["key"].iloc[-1])
                if last:
                    yield found(batch[:last])
                rest = batch[last:]
        if rest is not None:
            yield found(rest)

    shared = (rows.select("text").mapInPandas(keys, "key long, slice long").repartition("key")
              .sortWithinPartitions("key", "slice").mapInPandas(repeated, "key long, slice long"))
    at = F.explode(F.sequence(F.lit(0), F.size("slices") - 6, F.lit(6))).alias("at")
    sketches = (known.where("node != 0").dropDuplicates(["node"]).select("node", F.col("n_shingles").alias("size"), "slices", at)
                .select("node", "size", *(F.col("slices")[F.col("at") + i].alias(name) for i, name in enumerate(["slice", *traits[1:]]))))
    return (shared.join(sketches, "slice").select("key", "node", *traits).repartition("key").sortWithinPartitions("key")
            .mapInPandas(links, "a long, b long"))


def similar_sets(rows: DataFrame, groups: DataFrame, block_sets: int) -> DataFrame:
    """Links between the sets of each group (``root``) in ``groups`` that connect all similar ones.

    ``groups`` has a set's ``id`` and the row (``holder``) whose text is read. Groups are dealt into blocks of
    about ``block_sets`` sets. At first, the sets of a block meet each other and a few sets of the whole
    group. That connects most of a tight group; only the sets outside its largest component then meet all others.
    """
    counts = groups.groupBy("root").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("blocks"))
    dealt = stored(groups.join(counts, "root").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "shingle-blocks")

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for places in task.groupby(["root", "one", "two"]).indices.values():
            sets = {set_id(s): s for s in map(shingle_set, task["text"].to_numpy()[places])}
            # An id that is not unique may also bring other texts.
            ids = np.array([i for i in np.unique(task["id"].to_numpy()[places]) if i in sets], dtype=np.int64)
            roots = similar_components([sets[i] for i in ids])
            out.append(pd.DataFrame({"a": ids, "b": ids[roots]})[roots != np.arange(len(ids))])
        return pd.concat(out)

    def compared(meetings: DataFrame) -> DataFrame:
        """Compare the sets with the same ``root``, ``one`` and ``two``; small groups share a task's call."""
        n = meetings.count()
        texts = rows.join(bounded_broadcast(meetings, n), F.col("doc_id") == F.col("holder"))
        return (texts.select(F.pmod(F.xxhash64("root", "one", "two"), F.lit(n // block_sets + 1)).alias("call"),
                             "root", "one", "two", "id", "text")
                .groupBy("call").applyInPandas(compare, "a long, b long"))

    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    shown = F.pmod(F.xxhash64("id", F.lit(1)), 100 * F.col("blocks")) == 0
    first = dealt.select("root", "id", "holder", F.lit(0).alias("two"), F.explode(
        F.when((F.col("blocks") > 1) & shown, everywhere).otherwise(F.array("mine"))).alias("one"))
    links = stored(compared(first), "shingle-links")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    linked = components(links).select(F.col("id").alias("_id"), F.col("root").alias("_class"))
    parts = stored(large.join(linked, F.col("id") == F.col("_id"), "left").withColumn("_class", F.coalesce("_class", "id")).drop("_id"),
                   "shingle-parts")
    main = (parts.groupBy("root", "_class").count().groupBy("root")
            .agg(F.max_by("_class", F.struct("count", "_class")).alias("_main"), F.sum("count").alias("_all"), F.max("count").alias("_most"))
            .select("root", "_main", F.ceil((F.col("_all") - F.col("_most")) / block_sets).cast("int").alias("_open")).where("_open > 0"))
    apart = parts.join(main, "root").withColumn("_own", F.pmod(F.xxhash64("id", F.lit(2)), F.col("_open")).cast("int"))
    columns = ["root", "id", "holder", "one", "two"]
    as_member = apart.withColumn("one", F.col("mine")).withColumn("two", F.explode(F.sequence(F.lit(0), F.col("_open") - 1)))
    as_open = apart.where("_class != _main").withColumn("two", F.col("_own")).withColumn("one", F.explode(everywhere))
    return links.union(compared(stored(as_member.select(columns).union(as_open.select(columns)), "shingle-meetings")))


def similar_documents(docs: DataFrame, block_sets: int = 1500) -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets are linked by a Jaccard similarity of 0.8 or more.

    Returns per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Texts without words are linked with nothing. Repeated ids with different texts count as different
    texts of one id. Rows without an id are linked only through texts that also occur with one. Large
    groups are dealt into blocks of about ``block_sets`` sets; see ``similar_sets``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    known = shingle_sets(rows)
    # Each text is fetched once, by the smallest id that has it.
    holders = known.where("node != 0").groupBy("node").agg(F.min("doc_id").alias("holder"))
    groups = stored(components(meeting_sets(rows, known)).join(holders, F.col("id") == F.col("node")).select("id", "root", "holder"), "shingle-groups")
    linked = components(similar_sets(rows, groups, block_sets))
    nodes = known.where("node != 0").join(linked, F.col("node") == F.col("id"), "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("_class"))
    smallest = stored(nodes.groupBy("node", "_class").agg(F.min("doc_id").alias("_low")), "shingle-classes")
    lowest = smallest.groupBy("_class").agg(F.min("_low").alias("component_id"))
    named = smallest.join(lowest, "_class").select(F.col("node").alias("_node"), "component_id")
    return known.join(named, F.col("node") == F.col("_node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents; see ``similar_documents``."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose group of similar documents has a smaller id; columns unchanged."""
    found = similar_documents(docs).where("n_shingles > 0 and component_id != doc_id")
    others = stored(found.select(F.col("doc_id").alias("_id")).distinct(), "near-copies")
    return docs.join(bounded_broadcast(others, others.count()), F.col("doc_id") == F.col("_id"), "left_anti").select(docs.columns)
