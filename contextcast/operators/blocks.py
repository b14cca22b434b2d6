"""Current rows, usability, splits and seeded samples over a keyed table.

Every operator here is a plain DataFrame -> DataFrame function. None of them
collects rows; the sample operators end in ``orderBy(...).limit(n)`` (planned as
a bounded top-n) or in a two-level per-group top-n that stays balanced when one
group holds most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contextcast.functions.columns import (
    FEATURES,
    TARGET,
    all_valid,
    seeded_digest,
    seeded_uniform,
)
from contextcast.operators.sizing import broadcast_if_small
from contextcast.session import written_once


def latest_per_key(df: DataFrame, key, order_cols) -> DataFrame:
    """One row per key: the row greatest by ``order_cols``.

    Implemented as ``max(struct(order..., other columns...))`` per key. The
    aggregate is combined map-side before the shuffle, so a key that holds a
    large share of the rows costs one partial row per input partition instead
    of landing whole in one task (which a window over the key would do).
    Struct ordering puts nulls first, so ``max`` naturally prefers non-null
    values ("nulls last" for a descending tie-break). Remaining columns in the
    struct make the choice deterministic when all ordering columns tie.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = list(order_cols)
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c) for c in others]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order_cols)]
    out += [F.col(f"_best.{c}").alias(c) for c in others]
    return picked.select(*out).select(*df.columns)


def current_blocks(blocks: DataFrame, key: str = "block_id", columns=None) -> DataFrame:
    """Per block: the row with the latest ``ingested_at``; ties go to the greatest
    ``MedHouseVal`` with nulls last. Exact reloads collapse to one row.

    ``columns`` names what the caller needs beside the key. Rows that are still tied
    are told apart by their first differing column, so the columns up to the last one
    needed are read and shuffled, and no others."""
    if columns is None:
        return latest_per_key(blocks, key, ["ingested_at", TARGET])
    order = {key, "ingested_at", TARGET}
    last = max([blocks.columns.index(c) for c in columns if c not in order], default=-1)
    needed = [c for i, c in enumerate(blocks.columns) if i <= last or c in order]
    latest = latest_per_key(blocks.select(*needed), key, ["ingested_at", TARGET])
    return latest.select(key, *[c for c in latest.columns if c in set(columns) - {key}])


def usable_blocks(current: DataFrame, features=FEATURES, target: str = TARGET) -> DataFrame:
    """Blocks whose features and label are all non-null, finite and not negative."""
    return current.where(all_valid(list(features) + [target]))


def scorable_blocks(current: DataFrame, features=FEATURES) -> DataFrame:
    """Blocks whose features are all non-null, finite and not negative."""
    return current.where(all_valid(features))


def assign_split(df: DataFrame, key: str = "block_id", test_size: float = 0.2,
                 seed=42, name: str = "split") -> DataFrame:
    """Add ``split``: 'test' when the key's seeded digest is below ``test_size``.

    A row-local expression: no shuffle, independent of partitioning, and a
    larger share only moves rows from train to test.
    """
    u = seeded_uniform(seed, "split", F.col(key))
    return df.withColumn(name, F.when(u < F.lit(test_size), "test").otherwise("train"))


def labeled_split(blocks: DataFrame, key: str = "block_id", test_size: float = 0.2,
                  seed=42, features=FEATURES, target: str = TARGET, also=()) -> DataFrame:
    """Current usable blocks of a raw block table with their train/test split:
    the key, the features, the target and the columns named in ``also``."""
    current = current_blocks(blocks, key, [*features, target, *also])
    return assign_split(usable_blocks(current, features, target), key, test_size, seed)


def digest_candidates(ranked: DataFrame, n: int) -> DataFrame:
    """The rows of ``ranked`` (with ``_group`` and ``_digest``) that can be among the ``n``
    smallest digests of their group.

    Rows are counted per group and length of the digest's first 32 bits as a number.
    Lengths before which a group already has ``n`` rows are left out; as digests are spread
    evenly, about ``2 n`` rows stay, however large the group is.
    """
    length = F.coalesce(F.length(F.conv(F.substring("_digest", 1, 8), 16, 2)), F.lit(0))
    sized = ranked.withColumn("_length", length)
    counts = sized.groupBy("_group", "_length").agg(F.count(F.lit(1)).alias("_rows"))
    shorter = Window.partitionBy("_group").orderBy("_length").rowsBetween(Window.unboundedPreceding, -1)
    longest = (counts.withColumn("_shorter", F.coalesce(F.sum("_rows").over(shorter), F.lit(0)))
               .where(F.col("_shorter") < n).groupBy("_group").agg(F.max("_length").alias("_longest")))
    longest = broadcast_if_small(written_once(longest, "digest-lengths"))
    return sized.join(longest, "_group").where(F.col("_length") <= F.col("_longest")).drop("_length", "_longest")


def smallest_by_digest(df: DataFrame, key: str = "block_id", n: int = 100, seed=42,
                       salt: str = "context", by=None, salt_buckets: int = 64) -> DataFrame:
    """The ``n`` rows smallest by ``(md5('<seed>:<salt>:<key>'), key)``.

    Without ``by`` this plans as a bounded top-n (``TakeOrderedAndProject``).
    With ``by`` (a column name or Column) it takes the ``n`` smallest per group;
    rows with a null group are excluded. ``df`` is passed over twice: to count, then to
    take the few rows that can be among the smallest, so that no task sorts its whole
    input. The top-n over those runs in two levels: first per (group, key bucket),
    over ``salt_buckets`` buckets, then per group over those survivors.
    """
    d = seeded_digest(seed, salt, F.col(key))
    ranked = df.withColumn("_digest", d)
    if by is None:
        return ranked.orderBy("_digest", key).limit(n).drop("_digest")
    group = F.col(by) if isinstance(by, str) else by
    ranked = ranked.withColumn("_group", group).where(F.col("_group").isNotNull())
    ranked = digest_candidates(ranked, n).withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
    order = [F.col("_digest"), F.col(key)]
    w1 = Window.partitionBy("_group", "_bucket").orderBy(*order)
    first = ranked.withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") <= n)
    w2 = Window.partitionBy("_group").orderBy(*order)
    second = first.withColumn("_rn", F.row_number().over(w2)).where(F.col("_rn") <= n)
    return second.drop("_digest", "_bucket", "_rn", "_group")


def context_sample(split_df: DataFrame, key: str = "block_id", n: int = 100, seed=42,
                   by=None) -> DataFrame:
    """Exactly ``n`` train rows (all when fewer), uniform by seeded digest."""
    train = split_df.where(F.col("split") == "train")
    return smallest_by_digest(train, key, n, seed, "context", by)


def eval_head(split_df: DataFrame, key: str = "block_id", n: int = 100, seed=42) -> DataFrame:
    """The first ``n`` test rows in seeded split-digest order, with ``rank`` 1..n.

    The first 3 and first 5 are prefixes of the first 100.
    """
    test = split_df.where(F.col("split") == "test")
    d = seeded_digest(seed, "split", F.col(key))
    top = test.withColumn("_digest", d).orderBy("_digest", key).limit(n)
    # The window below sees at most n rows (after the bounded top-n).
    w = Window.orderBy("_digest", key)
    return top.withColumn("rank", F.row_number().over(w)).drop("_digest")
