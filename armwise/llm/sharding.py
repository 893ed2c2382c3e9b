"""Deal records to shards through a fixed number of virtual slots.

A record's slot is a hash of its id and never changes.  A small map, stored in
numbered versions, says which shard holds each slot.  Rebalancing adds up the
bytes of every slot and edits the map, so only the records of moved slots move.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armwise.session import cut_lineage, scratch_path

SLOTS, SHARDS = 4096, 24
MOST_EDITS = 5_000


def virtual_slot(id_column: str, text: str, slots: int = SLOTS) -> Column:
    """The slot of a record; one without an id goes by its text."""
    key = F.coalesce(F.col(id_column).cast("string"), F.col(text), F.lit(""))
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def save_map(spark: SparkSession, folder: str, version: int, shards: np.ndarray) -> None:
    """Write one version of the map: the shard of each slot."""
    rows = [(i, int(s)) for i, s in enumerate(shards)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, np.ndarray]:
    """A version of the map, the newest by default."""
    table = spark.read.parquet(folder)
    version = table.agg(F.max("version")).first()[0] if version is None else version
    rows = table.where(F.col("version") == version).orderBy("slot").collect()
    return version, np.array([r["shard"] for r in rows])


def rebalanced(shards: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """The map edited so that the `count` shards hold nearly equal sizes.

    Slots leave the fullest shard for the emptiest one, alone or in exchange for a smaller slot, as long as that
    brings the two closer.
    """
    shards = np.where(shards < count, shards, np.arange(len(shards)) % count)
    load = np.bincount(shards, sizes, count)
    for _ in range(MOST_EDITS):
        full, free = int(load.argmax()), int(load.argmin())
        gap = load[full] - load[free]
        out = np.flatnonzero((shards == full) & (sizes > 0))
        back = np.append(np.flatnonzero(shards == free), -1)
        moved = sizes[out][:, None] - np.append(sizes[back[:-1]], 0)
        best = int(np.abs(moved - gap / 2).argmin()) if moved.size else 0
        if not moved.size or not 0 < moved.flat[best] < gap:
            break
        i, j = divmod(best, len(back))
        shards[out[i]] = free
        if back[j] >= 0:
            shards[back[j]] = full
        load[full] -= moved.flat[best]
        load[free] += moved.flat[best]
    return shards


def assign(docs: DataFrame, folder: str, shards: int = SHARDS, id_column: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Every record's size, text checksum, virtual slot, shard, and gapless place in its shard.

    Starts a map in `folder` (a new folder) with equal numbers of slots per shard, and balances it by bytes as its
    second version.  A null text has no bytes; equal rows get different places.  A slot holds a 4096th of the
    records, whichever source or group they come from.
    """
    spark = docs.sparkSession
    data = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    records = cut_lineage(docs.select(
        id_column, (F.octet_length(F.coalesce(text, F.lit(""))) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), virtual_slot(id_column, text).alias("virtual_slot")))
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes, number = np.zeros(SLOTS), np.zeros(SLOTS, np.int64)
    for r in held:
        sizes[r["virtual_slot"]], number[r["virtual_slot"]] = r["size"], r["n"]

    save_map(spark, folder, 1, np.arange(SLOTS) * shards // SLOTS)
    version, before = load_map(spark, folder)
    save_map(spark, folder, version + 1, rebalanced(before, sizes, shards))
    _, shard = load_map(spark, folder)

    start = np.zeros(SLOTS, np.int64)
    for s in range(shards):
        own = np.flatnonzero(shard == s)
        start[own] = np.cumsum(number[own]) - number[own]
    table = spark.createDataFrame([(i, int(shard[i]), int(start[i])) for i in range(SLOTS)],
                                  "virtual_slot int, shard int, start long")
    within = Window.partitionBy("virtual_slot").orderBy(id_column, "text_crc32", "size")
    return records.withColumn("place", F.row_number().over(within) - 1).join(
        F.broadcast(table), "virtual_slot").select(
        id_column, "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("place"), "virtual_slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal the corpus to shards of nearly equal size."""
    placed = assign(spark.read.parquet(f"{root}/documents.parquet"), scratch_path(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
