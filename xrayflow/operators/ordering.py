"""Reproducible order: seeded permutations, exact splits, shards, batches and epochs.

A global position ``0..n-1`` is built without funnelling rows into one task: rows are
spread over ``buckets`` hash buckets by the high bits of a seeded hash, each bucket is
ranked on its own by ``(hash, key)``, and a bucket's offset comes from a running sum over
the per-bucket counts (at most ``buckets`` rows per group). The result depends only on the
seed and the keys, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xrayflow.session import new_work_dir

from xrayflow.functions.columns import seeded_hash

DEFAULT_BUCKETS = 4096


def seeded_positions(df: DataFrame, key: str, seed, by: list[str] | tuple = (), buckets: int = DEFAULT_BUCKETS,
                     salt: list | tuple = ()) -> DataFrame:
    """Adds ``pos``, a seeded permutation of ``0..n-1`` within each ``by`` group, and
    ``group_size``, the group's row count. ``salt`` columns (such as an epoch) enter the hash."""
    by = list(by)
    bits = max(1, (buckets - 1).bit_length())
    h = seeded_hash(seed, *salt, key)
    hashed = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 60 - bits))
    counts = hashed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket",
                            F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_count").over(group.rowsBetween(Window.unboundedPreceding,
                                                                   Window.unboundedFollowing)).alias("group_size"))
    rank = Window.partitionBy(*by, "_bucket").orderBy("_h", key)
    return (hashed.join(offsets, [*by, "_bucket"])
            .withColumn("pos", (F.col("_offset") + F.row_number().over(rank) - 1).cast("bigint"))
            .drop("_h", "_bucket", "_offset"))


def exact_split(df: DataFrame, key: str, seed, train_fraction: float = 0.85) -> DataFrame:
    """Adds ``split`` (train or eval) and ``split_pos``, a seeded order within the split.

    Train gets exactly ``rint(train_fraction * N)`` rows (half to even); the first positions
    of one seeded permutation go to train, and the rest keep their order for eval.
    """
    ranked = seeded_positions(df, key, seed)
    n_train = F.rint(F.col("group_size") * F.lit(float(train_fraction))).cast("bigint")
    is_train = F.col("pos") < n_train
    return (ranked
            .withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("eval")))
            .withColumn("split_pos", F.when(is_train, F.col("pos")).otherwise(F.col("pos") - n_train))
            .withColumn("split_size", F.when(is_train, n_train).otherwise(F.col("group_size") - n_train))
            .drop("pos", "group_size"))


def shard_of(pos: Column, size: Column, shards: Column | int) -> Column:
    """Contiguous shards: ``pos div ceil(size / shards)``, so all but trailing shards are full."""
    shards = F.lit(shards) if isinstance(shards, int) else shards
    per_shard = F.greatest(F.ceil(size / shards), F.lit(1))
    return F.floor(pos / per_shard).cast("int")


def batch_of(pos: Column, batch_size: int) -> Column:
    """Consecutive batches of ``batch_size``; the last one keeps the remainder."""
    return F.floor(pos / F.lit(batch_size)).cast("bigint")


def repeat_epochs(df: DataFrame, key: str, seed, epochs: int, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Each row once per epoch ``0..epochs-1`` with its own seeded order per epoch."""
    repeated = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    return seeded_positions(repeated, key, seed, by=["epoch"], buckets=buckets, salt=[F.col("epoch")])


def coin(seed, key, purpose: str, p: float = 0.5) -> Column:
    """A reproducible Bernoulli(p) draw per key (a column name or a Column)."""
    return seeded_hash(seed, F.lit(purpose), key) < F.lit(int(p * (1 << 60)))


def running_offsets(df: DataFrame, order: list, weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """Adds ``_offset``: the number of rows (or the sum of ``weight``) before each row in the
    total ``order``, which must not tie.

    Rows are range-partitioned on ``order``; each range is totalled, a range starts after
    the totals of all lower ranges (a running sum over one row per range, at most
    ``partitions`` rows, broadcast), and rows are counted within their own range. No task
    sees more than its range.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    amount = F.col(weight) if weight else F.lit(1)
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id()).withColumn("_amount", amount.cast("bigint")))
    # Stored once: planned twice, the ranges could be cut at different sampled bounds.
    path = f"{new_work_dir(df.sparkSession, 'ranges')}/table"
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    totals = ranged.groupBy("_range").agg(F.sum("_amount").alias("_total"))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(lower), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn("_offset", F.col("_start") + F.coalesce(F.sum("_amount").over(before), F.lit(0)))
            .drop("_range", "_amount", "_start"))


def earlier_rows(df: DataFrame, by: list[str], order: list[str], totals: dict[str, Column] | None = None,
                 last: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Adds to each row what the rows before it in its ``by`` group hold, in ascending ``order``
    (which must not tie within a group).

    ``totals`` names sums over those rows, 0 for the first; ``last`` columns of the row directly
    before come as the struct ``_previous``, null for the first. Rows are range-partitioned on
    group and order. A group that goes on in the next range hands its totals and last row over in a
    table of one row per range, so a group of any size is worked on by many tasks.
    """
    spark, totals, last = df.sparkSession, totals or {}, last or []
    names = list(totals)
    ranged = (df.withColumns({f"_add_{n}": c for n, c in totals.items()})
              .repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *by, *order)
              .withColumn("_range", F.spark_partition_id()))
    # Stored once: planned twice, the ranges could be cut at different sampled bounds.
    path = f"{new_work_dir(spark, 'ranges')}/table"
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)

    end = F.max(F.struct(*order, F.struct(*(last or order)).alias("_last"))).alias("_end")
    groups = ranged.groupBy("_range", *by).agg(*[F.sum(f"_add_{n}").alias(f"_sum_{n}") for n in names], end)
    ends = groups.groupBy("_range").agg(F.max(F.struct(*by, *[f"_sum_{n}" for n in names], "_end")).alias("_e")).select("_range", "_e.*")
    so_far = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    handed = ends.select(F.lead("_range").over(Window.orderBy("_range")).alias("_to"), *[F.col(b).alias(f"_of_{b}") for b in by],
                         *[F.sum(f"_sum_{n}").over(so_far).alias(f"_carry_{n}") for n in names],
                         F.col("_end._last").alias("_carry_last"))
    same = F.col("_range") == F.col("_to")
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_of_{b}"))
    inside = Window.partitionBy("_range", *by).orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(F.broadcast(handed), same, "left")
    sums = [(F.coalesce(F.sum(f"_add_{n}").over(before), F.lit(0)) + F.coalesce(f"_carry_{n}", F.lit(0))).alias(n) for n in names]
    previous = [F.coalesce(F.lag(F.struct(*last)).over(inside), "_carry_last").alias("_previous")] if last else []
    return joined.select(*df.columns, *sums, *previous)
