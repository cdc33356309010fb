"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times.  The whole part
of that number is taken as it is; the fraction is a probability that has to become 0 or 1
so that the source as a whole still meets its target.  Pivotal rounding pairs two
fractional documents and moves probability from one to the other, in a random direction
that keeps both expectations, until one of them is integral.  The other one meets the next
document.  Groups of documents are rounded side by side; the one fraction that each leaves
is combined with those of its neighbours, level by level, up to one per source.

Documents of a group are paired from the longest to the shortest, so probability moves
between documents of similar length and the words taken stay near the target, too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import Scratch
from .text import word_count

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
GROUP_SIZE = 128


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """Target size per source, from a table with one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, have the ``weights`` in turn.  They share
    ``total_share`` of all sizes by weight; no target exceeds ``most_copies`` times its
    source, and what is cut off goes to the others by weight.  With sources ordered by
    capacity per weight, those that are full are a prefix, and the level of the others
    follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_fill = Window.orderBy("fill", "rank")
    everything = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    at = (F.col("rank") - 1) % len(weights)
    ranked = (
        sizes.withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (at + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(most_copies))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    )
    # The first source whose capacity is above the level that remains sets the level for the rest.
    open_level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "rank", "level"))).over(everything)["level"]
    return ranked.select(
        "source", "source_size",
        F.least(F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the arguments alone, so reruns agree."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _round_group(items: Column, seed: int) -> Column:
    """Pivotal rounding along an array of (size, unit, p): what is settled, and the fraction left."""
    settled = "array<struct<unit:bigint,taken:int>>"

    def meet(state: Column, item: Column) -> Column:
        held, done = state["held"], state["done"]
        both = held["p"] + item["p"]
        draw = _uniform(held["unit"], item["unit"], F.lit(seed))
        merge = both < 1
        # Below 1 the winner takes both shares; from 1 on it becomes whole and the other keeps the rest.
        held_wins = F.when(merge, draw * both < held["p"]).otherwise(draw * (2 - both) < 1 - item["p"])
        held_stays = held_wins == merge
        stays, leaves = F.when(held_stays, held).otherwise(item), F.when(held_stays, item).otherwise(held)
        rest = F.when(merge, both).otherwise(both - 1)
        out = F.struct(leaves["unit"].alias("unit"), F.when(merge, 0).otherwise(1).alias("taken"))
        return F.struct(
            F.struct(stays["size"].alias("size"), stays["unit"].alias("unit"), rest.alias("p")).alias("held"),
            F.concat(done, F.array(out)).alias("done"),
        )

    first = F.struct(F.element_at(items, 1).alias("held"), F.array().cast(settled).alias("done"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), first, meet)


def copies_per_unit(units: DataFrame, scratch: Scratch, group_size: int = GROUP_SIZE, seed: int = 0) -> DataFrame:
    """Whole copies (``unit``, ``taken`` 0 or 1) for rows (source_id, unit, size, p) with 0 < p < 1."""
    groups = F.ceil(F.col("n") / group_size)
    per_source = units.groupBy("source_id").agg(F.count("*").alias("n"))
    level = (
        units.join(per_source, "source_id")
        .select("source_id", F.pmod(F.xxhash64("unit", F.lit(seed + 1)), groups).alias("group"), groups.alias("groups"), "size", "unit", "p")
    )
    most = per_source.agg(F.max(groups)).first()[0] or 1
    settled, depth = [], 0
    while True:
        items = F.sort_array(F.collect_list(F.struct("size", "unit", "p")), asc=False)
        rounded = scratch.write(
            level.groupBy("source_id", "group", "groups").agg(_round_group(items, seed).alias("r")).select("source_id", "group", "groups", "r.*"),
            f"level-{depth}",
        )
        settled.append(rounded.select(F.inline("done")))
        if most <= 1:
            last = rounded.select("held.unit", (_uniform(F.col("held.unit"), F.lit(seed)) < F.col("held.p")).cast("int").alias("taken"))
            settled.append(last)
            break
        level = rounded.select(
            "source_id", F.floor(F.col("group") / group_size).alias("group"), F.ceil(F.col("groups") / group_size).alias("groups"), "held.*"
        )
        most, depth = -(-most // group_size), depth + 1
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def _unit(docs: DataFrame) -> Column:
    return F.xxhash64(*(F.col(c) for c in ("doc_id", "source", "text")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: doc_id, unit (a hash of the row's id, source and text),
    size (words), source_size, target (words wanted of the source) and copies.  A null text
    has size 0, a null source is a source of its own.  Rows that repeat another in id,
    source and text are decided together and get the same copies.  Other columns of
    ``docs`` are ignored.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.write(docs.select("doc_id", "source", _unit(docs).alias("unit"), word_count(F.col("text")).alias("size")), "sized")
    targets = scratch.write(
        source_targets(sized.groupBy("source").agg(F.sum("size").cast("double").alias("source_size")), weights, total_share, most_copies)
        .withColumn("times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("source_id", F.xxhash64("source")),
        "targets",
    )
    rated = sized.join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    fraction = F.col("times") - F.floor("times")
    units = (
        rated.where((fraction > 0) & (F.col("size") > 0))
        .groupBy("source_id", "unit").agg(F.sum("size").alias("size"), F.first(fraction).alias("p"))
    )
    extra = copies_per_unit(units, scratch, seed=seed)
    return rated.join(extra, "unit", "left").select(
        "doc_id", "unit", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.floor("times") + F.coalesce("taken", F.lit(0))).cast("int").alias("copies"),
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix_sources`` says; columns stay as they are."""
    copies = mix_sources(docs, **options).where("copies > 0").groupBy("unit").agg(F.max("copies").alias("copies"))
    picked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _unit(docs).alias("unit")).join(copies, "unit")
    return picked.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
