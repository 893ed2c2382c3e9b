"""Fold assignment by a portable hash: stratified, repeated, within arms.

Within each stratum rows are ranked by H(seed, key), ties by key, and the
fold is (rank - 1) mod k, so every stratum's fold sizes differ by at most
one.  The rank is exact but computed in hash buckets, so a large stratum
(one label class can hold most rows) is not sorted by a single task.  Folds
are a pure function of the seed and the keys, independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.functions.hashing import portable_hash
from armwise.operators.ranking import hash_buckets, rank_in_buckets


def hash_folds(df: DataFrame, key: str, strata: Sequence[str], k: int, seed: str | int,
               fold_col: str = "fold", bits: int = 10) -> DataFrame:
    """Add `fold` in 0..k-1: rank by (H(seed, key), key) within strata, mod k."""
    hashed = df.withColumn("_fh", portable_hash(str(seed), F.col(key)))
    ranked = rank_in_buckets(hash_buckets(hashed, "_fh", bits), list(strata), ["_fh", key], "_frank")
    return ranked.withColumn(fold_col, ((F.col("_frank") - 1) % k).cast("int")).drop("_fh", "_frank")


def repeat_seeds(repeats: int, seed: int = 31, base: int = 67, step: int = 30) -> list[int]:
    """One seed for a single split; base + step*i (i = 1..repeats) for repeated splits."""
    if repeats <= 1:
        return [seed]
    return [base + step * i for i in range(1, repeats + 1)]


def repeated_folds(df: DataFrame, key: str, strata: Sequence[str], k: int,
                   seeds: Sequence[int], bits: int = 10) -> DataFrame:
    """(repeat, key, fold) for each seed, all repeats ranked in one job."""
    # One copy of each row per repeat, made by exploding the (small) seed list.
    seeds_arr = F.array(*[F.struct(F.lit(i).alias("repeat"), F.lit(int(s)).alias("_seed"))
                          for i, s in enumerate(seeds)])
    rows = df.select(key, *strata, F.explode(seeds_arr).alias("_r")).select(key, *strata, "_r.repeat", "_r._seed")
    hashed = rows.withColumn("_fh", portable_hash(F.col("_seed").cast("string"), F.col(key)))
    ranked = rank_in_buckets(hash_buckets(hashed, "_fh", bits), ["repeat", *strata], ["_fh", key], "_frank")
    return ranked.select("repeat", key, *strata, ((F.col("_frank") - 1) % k).cast("int").alias("fold"))
