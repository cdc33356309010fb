"""Join helpers that keep broadcasts bounded and hot keys spread out.

``bounded_broadcast`` broadcasts a side only after proving it holds at most ``max_rows``
rows; the proof reads at most ``max_rows + 1`` rows.  Beyond the bound the side is
returned unchanged and Spark plans a shuffle join, which adaptive execution may still
turn into a broadcast at run time.

``hot_key_join`` joins a large table to a lookup table on a key that a few values
dominate (a bestselling product, a marketplace's biggest seller).  The hot values are
found on a cheap single-column aggregate of a given source, are bounded in number by
construction (a share threshold), and their lookup rows are broadcast; every other key
takes a normal shuffle join.  No row is dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows) else df


def hot_keys(source: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``key`` on at least ``min_share`` of ``source``'s rows.

    At most ``1 / min_share`` values qualify, so the result is safe to broadcast.
    """
    total = source.select(F.count(F.lit(1))).scalar()
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= total * F.lit(min_share)).select(key)


def hot_key_join(
    big: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    buckets: int = 32,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``big`` to ``lookup`` on ``on``, spreading each hot key over ``buckets`` tasks.

    ``hot`` is a one-column DataFrame of hot key values with a bounded size (see
    :func:`hot_keys`); it is broadcast to tag rows.  Rows of ``big`` with a hot key get
    a salt from a hash of ``spread_by`` (columns the query reads anyway, so column
    pruning is kept; a retried task salts identically); the
    lookup rows of hot keys are repeated once per salt value, every other key keeps
    salt 0.  The join then runs on (key, salt): one pass, and the lookup grows by only
    ``hot keys x buckets`` rows.  ``how`` is 'inner' or 'left'.
    """
    if hot is None:
        return big.join(lookup, on, how)
    flags = F.broadcast(hot.select(on).distinct().withColumn("_hot", F.lit(True)))
    if not spread_by:
        raise ValueError("hot_key_join needs spread_by columns that vary within a hot key")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    salted_big = (
        big.join(flags, on, "left")
        .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0).cast("long")))
        .drop("_hot")
    )
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    salted_lookup = lookup.join(flags, on, "left").withColumn("_salt", F.explode(spread)).drop("_hot")
    return salted_big.join(salted_lookup, [on, "_salt"], how).drop("_salt")


def semi_or_anti(df: DataFrame, other: DataFrame, keys: Sequence[str], keep_matches: bool) -> DataFrame:
    """Rows of ``df`` whose key does (or does not) occur in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_semi" if keep_matches else "left_anti")
