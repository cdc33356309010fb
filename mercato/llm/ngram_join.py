"""Groups of near-duplicate documents by an exact join on word n-grams.

Documents are sets of distinct word n-grams.  Two of them link when their Jaccard similarity
reaches a threshold, and linked documents form groups.  The global order of n-grams is cut
into vertical fragments: a fragment's task sees the part of every set that falls into its
range, and partial counts are summed up afterwards, so no task needs whole sets of many
documents.

1. Documents with equal sets form a class; only classes are compared.
2. Per fragment, n-grams that occur in one class only are counted out.  They can't overlap
   with anything, so a class that keeps too few others has no link.  Most documents end here.
3. The rest is ordered by frequency, rarest first.  Linked sets share an n-gram within a
   short prefix of that order, which gives the pairs to look at.
4. Each class is first compared with one hub, a class in the middle of those around it.
   Copies of one text are joined that way with one pair each.
5. Only pairs that are then still in different groups are looked at one by one.  What each
   has in common with its hub, fragment by fragment, bounds what the two can have in common
   and rules out nearly all pairs that don't link.  The others' overlaps are counted per
   fragment and summed up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import hot_key_join, hot_keys
from .components import merge_labels
from .staging import Scratch
from .text import words
from .workers import give_back_memory

WORDS = 5
PERCENT = 75
GRAMS_PER_FRAGMENT = 1_000_000
#: N-grams that a task cuts into fragments at a time.
GRAMS_AT_ONCE = 1_000_000
#: N-grams on this share of a sample's documents are common; they count as being in MANY classes.
COMMON_SHARE, SAMPLE_ROWS, MANY = 0.01, 10_000, (1 << 31) - 1
PACKED_NAMES = ["part", "grams", "nodes", "sizes", "counts", "df"]
PACKED = "part int, " + ", ".join(f"{c} binary" for c in PACKED_NAMES[1:])
PACKED_SCHEMA = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in PACKED_NAMES[1:])])
#: Fragments in which the overlap of a pair is counted.
PAIR_FRAGMENTS = 8
MEMBER = ("node", "n", "label", "hub", "kept", "inside", "outside")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _MIX | np.uint64(1)))


def _word_hashes(found: list[bytes]) -> np.ndarray:
    """64-bit hashes of words: sums of their bytes times powers, mixed."""
    sizes = np.fromiter(map(len, found), "i8", len(found))
    data = np.frombuffer(b"".join(found), np.uint8).astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    h = np.add.reduceat(data * _POWERS[place % len(_POWERS)] * (place // len(_POWERS) * 2 + 1).astype(np.uint64), starts)
    return (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def gram_set(text: bytes | None, n: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text; a shorter text is one n-gram, an empty one none."""
    found = words(text)
    if not found:
        return np.zeros(0, np.uint64)
    h = _word_hashes(found)
    size = min(n, len(h))
    grams = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        grams = (grams ^ grams >> np.uint64(32)) * _MIX + h[k : len(h) - size + 1 + k]
    return np.unique(grams ^ grams >> np.uint64(31))


def _class_of(grams: np.ndarray) -> int:
    """Equal sets have equal numbers."""
    mixed = (grams ^ grams >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return int((mixed ^ mixed >> np.uint64(27)).sum().astype("i8"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(t, n) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "row_key", "n", "node"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, row_key long, n long, node long")


def _common_grams(docs: DataFrame, n: int, rows: int) -> np.ndarray:
    """N-grams that many documents of a sample have, sorted.  They only decide how work is dealt out, never what is found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(t, n) for t in batch["text"].to_pylist()]
            grams, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            often = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(grams[often].view("i8")), pa.array(times[often])], ["gram", "times"])

    every = max(1, rows // SAMPLE_ROWS)
    sample = docs.where(F.pmod(_row_key(), F.lit(every)) == 0).select(F.col("text").cast("binary").alias("text"))
    found = sample.mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    common = found.where(F.col("times") >= max(2.0, COMMON_SHARE * rows / every)).select("gram").collect()  # at most the n-grams of 1 / COMMON_SHARE texts
    return np.sort(np.array([r.gram for r in common], "i8").view(np.uint64))


def _within(grams: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which ``grams`` are among the sorted ``few``."""
    if not len(few):
        return np.zeros(len(grams), bool)
    return few[np.minimum(np.searchsorted(few, grams), len(few) - 1)] == grams


def _packed(part: np.ndarray, grams: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, df: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """A row for each part that has n-grams: those n-grams, the classes they belong to and the sizes of the classes' sets."""
    if not len(part):
        return
    order = np.lexsort((nodes, part))
    part, grams, nodes, sizes = part[order], grams[order], nodes[order], sizes[order]
    opens = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (nodes[1:] != nodes[:-1])])
    counts = np.diff(np.r_[opens, len(part)]).astype("i4")
    parts, first = np.unique(part[opens], return_index=True)
    for p, at, to in zip(parts.tolist(), first, np.r_[first[1:], len(opens)], strict=True):
        all_of = slice(opens[at], opens[to] if to < len(opens) else len(part))
        own = [grams[all_of], nodes[opens[at:to]], sizes[opens[at:to]], counts[at:to], np.zeros(0, "i4") if df is None else df[order][all_of].astype("i4")]
        yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in own)], PACKED_NAMES)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The n-grams of packed rows with their classes, the sizes of the classes' sets, and in how many classes each occurs."""
    grams, nodes, sizes, counts, df = (np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in zip(PACKED_NAMES[1:], (np.uint64, "i8", "i8", "i4", "i4"), strict=True))
    return grams, np.repeat(nodes, counts), np.repeat(sizes, counts), df


def _first_of_each(grams: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Places of the distinct pairs, by n-gram; a class may come from several tasks."""
    order = np.lexsort((nodes, grams))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (grams[order[1:]] != grams[order[:-1]]) | (nodes[order[1:]] != nodes[order[:-1]])
    return order[fresh]


def _linkable(docs: DataFrame, n: int, percent: int, fragments: int, common: np.ndarray) -> DataFrame:
    """Classes that have enough n-grams in common with others for a link, with those n-grams, rarest first.

    N-grams travel to their fragment to be counted, and the shared ones back to buckets of
    classes.  Both ways, all that a task has for a fragment or bucket is one row.
    """
    buckets = fragments // 2 + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(sets: dict[int, np.ndarray], turn: int) -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(s) for s in sets.values()], "i8")
            grams, nodes = np.concatenate(list(sets.values())), np.repeat(np.array(list(sets), "i8"), sizes)
            part = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype("i4")
            # The frequent ones of many texts would overload their fragments; any fragment will do for them.
            part[_within(grams, common)] = turn % fragments
            return _packed(part, grams, nodes, np.repeat(sizes, sizes))

        sets: dict[int, np.ndarray] = {}
        held = turn = 0
        for batch in batches:
            for text in batch["text"]:
                if len(grams := gram_set(text.as_py(), n)) and (node := _class_of(grams)) not in sets:
                    sets[node] = grams
                    held += len(grams)
                    turn = turn or node
                if held >= GRAMS_AT_ONCE:
                    yield from flush(sets, turn)
                    sets, held, turn = {}, 0, 0
        if sets:
            yield from flush(sets, turn)
        sets = {}
        give_back_memory()

    def count(table: pa.Table) -> pa.Table:
        grams, nodes, sizes, _ = _unpacked(table)
        kept = _first_of_each(grams, nodes)
        grams, nodes, sizes = grams[kept], nodes[kept], sizes[kept]
        _, at, times = np.unique(grams, return_inverse=True, return_counts=True)
        df = np.where(_within(grams, common), MANY, np.minimum(times[at], MANY))
        shared = df > 1
        bucket = ((nodes.view(np.uint64) * _MIX >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype("i4")
        return pa.Table.from_batches(_packed(bucket[shared], grams[shared], nodes[shared], sizes[shared], df[shared]), PACKED_SCHEMA)

    def gather(table: pa.Table) -> pa.Table:
        grams, nodes, sizes, df = _unpacked(table)
        kept = _first_of_each(grams, nodes)
        kept = kept[np.lexsort((grams[kept].view("i8"), df[kept], nodes[kept]))]
        grams, nodes, sizes, df = grams[kept], nodes[kept], sizes[kept], df[kept]
        opens = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if len(nodes) else np.zeros(0, "i8")
        shared, size = np.diff(np.r_[opens, len(nodes)]), sizes[opens]
        spare = shared - -(-size * percent // 100)  # beyond the least overlap of a link
        central = np.add.reduceat(np.log2(df), opens) / size if len(opens) else np.zeros(0)  # high where others have most n-grams, too
        able = spare >= 0
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(shared[able])], pa.int32()), pa.array(grams[np.repeat(able, shared)].view("i8")))
        return pa.table([pa.array(nodes[opens[able]]), pa.array(size[able]), lists, pa.array((spare[able] + 1).astype("i4")), pa.array(central[able])], ["node", "n", "grams", "prefix", "centrality"])

    pieces = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(cut, PACKED)
    return pieces.groupBy("part").applyInArrow(count, PACKED).groupBy("part").applyInArrow(gather, "node long, n long, grams array<long>, prefix int, centrality double")


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """How many n-grams the pairs (a, b) have in common: per fragment (``parts``), and summed up (``both``)."""
    a = fragments.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "part", F.col("grams").alias("grams_a"))
    b = fragments.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "part", F.col("grams").alias("grams_b"))
    counted = pairs.select("a", "b").join(a, "a").join(b, ["b", "part"]).select("a", "b", "part", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
    parts = F.array(*(F.sum(F.when(F.col("part") == f, F.col("common")).otherwise(0)).cast("int") for f in range(PAIR_FRAGMENTS)))
    return counted.groupBy("a", "b").agg(F.sum("common").alias("both"), parts.alias("parts"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))


def _reaches(both: Column, percent: int) -> Column:
    """Whether ``both`` common n-grams are enough for a link between sets of ``n_a`` and ``n_b``."""
    return both * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent


def _most_common() -> Column:
    """No two sets have more n-grams in common than this, going by what each shares with one hub.

    In each fragment, the common ones lie within the hub's set or outside of it, and there
    are at most as many of either kind as the set with fewer of them has.
    """
    def least(k: int, of: str) -> Column:
        return F.least(F.col(f"{of}_a")[k], F.col(f"{of}_b")[k])

    places = range(PAIR_FRAGMENTS)
    split = sum((least(k, "inside") + least(k, "outside") for k in places), F.lit(0))
    return F.when(F.col("hub_a") == F.col("hub_b"), split).otherwise(sum((least(k, "kept") for k in places), F.lit(0)))


def near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group of each document: doc_id, n_shingles (size of its set), component_id, group_key and row_key.

    The component id is the smallest doc_id that links lead to, the document's own included.
    Words are compared with A-Z in lower case.  Texts of fewer than ``n`` words are a single
    n-gram; null texts and those without words link with nothing.  One row is returned per
    input row; a null doc_id only counts where its group has no other.  ``group_key`` is the
    same for all rows of a group, ``row_key`` a hash of the row's id and text.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sets = scratch.write(_sets(docs, n), "sets")
    rows, grams = sets.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    able = scratch.write(_linkable(docs, n, percent, int(grams // GRAMS_PER_FRAGMENT) + 1, _common_grams(docs, n, rows)), "able")
    cuts = F.transform(F.sequence(F.lit(0), F.lit(PAIR_FRAGMENTS - 1)), lambda f: F.filter("grams", lambda g: F.pmod(g, F.lit(PAIR_FRAGMENTS)) == f))
    cut = scratch.write(able.select("node", "n", F.posexplode(cuts).alias("part", "grams")), "cut")
    postings = scratch.write(able.select("node", "n", "centrality", F.explode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("gram")), "postings")

    # Each class against the hub with which it has the most rare n-grams in common.
    alike = (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
    hubs = postings.groupBy("gram").agg(F.count("*").alias("size"), F.max(F.struct("centrality", "node", "n")).alias("hub")).where("size > 1")
    met = postings.join(hubs, "gram").select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("hub.node").alias("b"), F.col("hub.n").alias("n_b"), "hub.centrality")
    nearest = met.where("a <> b").where(alike).groupBy("a", "b").agg(F.count("*").alias("times"), F.first("centrality").alias("centrality"))
    chosen = nearest.groupBy("a").agg(F.max(F.struct("times", "centrality", "b")).alias("hub")).select("a", "hub.b")
    compared = scratch.write(_overlaps(chosen, cut), "hub-overlaps")
    labels = merge_labels(able.select("node", F.col("node").alias("label")), compared.where(_reaches(F.col("both"), percent)), scratch, "hub-merge")

    # N-grams that still lead from one group to another: members outside the main group against all others.
    placed = postings.drop("centrality").join(labels, "node")
    groups = placed.groupBy("gram", "label").agg(F.count("*").alias("m"))
    lists = groups.groupBy("gram").agg(F.max(F.struct("m", "label")).alias("main"), F.count("*").alias("k")).where("k > 1").select("gram", F.col("main.label").alias("main"))
    kept = cut.groupBy("node").agg(F.array(*(F.sum(F.when(F.col("part") == f, F.size("grams")).otherwise(0)).cast("int") for f in range(PAIR_FRAGMENTS))).alias("kept"))
    profiles = kept.join(compared.select(F.col("a").alias("node"), F.col("b").alias("hub"), F.col("parts").alias("inside")), "node", "left")
    profiles = profiles.withColumn("outside", F.array(*(F.col("kept")[k] - F.col("inside")[k] for k in range(PAIR_FRAGMENTS))))
    members = scratch.write(placed.join(lists, "gram").join(profiles, "node"), "members")
    one = members.where("label <> main").select("gram", "main", *(F.col(c).alias(f"{c}_a") for c in MEMBER))
    other = members.select("gram", *(F.col(c).alias(f"{c}_b") for c in MEMBER))
    pairs = one.join(other, "gram").where("label_a <> label_b AND (label_b = main OR node_a < node_b)").where(alike).where(_reaches(_most_common(), percent))
    pairs = scratch.write(pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct(), "pairs")
    labels = merge_labels(labels, _overlaps(pairs, cut).where(_reaches(F.col("both"), percent)), scratch, "merge")

    named = scratch.write(sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "named")
    first = named.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("first"))
    return hot_key_join(named, first, "label", "left", hot=hot_keys(named, "label"), spread_by=["row_key"]).select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"), F.coalesce("label", "row_key").alias("group_key"), "row_key")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest id of each group stays, once."""
    groups = near_duplicates(docs, **options)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = groups.groupBy("group_key").agg(first.alias("first")).select(F.col("first.row_key").alias("row_key")).distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _row_key().alias("row_key"))
    return rows.join(kept, "row_key").dropDuplicates(["row_key"]).select("row.*")
