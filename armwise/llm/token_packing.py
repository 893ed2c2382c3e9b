"""Tokenize documents and pack their pieces into as few training sequences as possible.

How many pieces there are of each length is a table no longer than a sequence,
whatever the corpus, so the packing itself is planned on those counts: bin
completion fills a sequence around the longest piece left, and one filling
serves as many sequences as the counts allow.  Spark then numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armwise.llm.text_arrays import TextBlock, text_blocks
from armwise.session import cut_lineage

CAPACITY = 2048
END_ID = 0
#: Bytes of text whose distinct words are encoded together.
BLOCK_BYTES = 4 << 20
#: Nodes that the search for a better plan visits after its first one.
SEARCH_NODES = 500
#: Fillings tried around one piece before the search turns back.
FILLINGS = 4
#: Room that may stay empty behind one or two pieces before other fillings are tried.
NEARLY = 8
_RANK_BITS = 44

#: How a byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class WordEncoder:
    """Encodes whole texts word by word, each distinct word of a block once, by a byte-level vocabulary's rank file."""

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.opens = np.zeros(len(ranks) + 1, bool)
        self.opens[[rank for token, rank in ranks.items() if token[:1] in (b" ", b"\n")]] = True

    def encode(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all")

    def _encode_words(self, data: np.ndarray, sign: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[
            np.ndarray, np.ndarray]:
        """Ids of many words in one go, and where each word's ids begin.

        Each word follows its sign, a space or a line break, and so begins at a token that starts with one; the line
        break that is put before a word without a sign is taken off again.
        """
        size = end - start + 1
        ends = np.cumsum(size)
        text = data[np.arange(size.sum()) + np.repeat(start - 1 - ends + size, size)]
        text[ends - size] = np.where(sign == 0, 0x0A, sign)
        ids = self.encode(text.tobytes())
        begin = np.flatnonzero(self.opens[ids])
        return ids, begin + (sign == 0)

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids end.

        Words may be encoded apart where one space or line break, or nothing, stands before them.  Texts with any
        other white space are encoded whole.
        """
        words, data, offsets = block.words(fold_case=False), block.data, block.offsets
        before = np.concatenate([[0], words.end])[:-1]
        before = np.maximum(before, offsets[words.row])
        gap = words.start - before
        sign = np.where(gap > 0, data[words.start - 1], 0) if len(data) else gap
        last = offsets[:-1].copy()
        last[words.row] = words.end
        whole = last != offsets[1:]
        whole[words.row[(gap > 1) | ((gap == 1) & (sign != 0x20) & (sign != 0x0A))]] = True
        after = np.append(data[1:], 0)
        wide = ((data == 0xC2) & ((after == 0x85) | (after == 0xA0))) | ((data == 0xE1) & (after == 0x9A)) | (
            (data == 0xE2) & ((after == 0x80) | (after == 0x81))) | ((data == 0xE3) & (after == 0x80))
        whole[np.searchsorted(offsets, np.flatnonzero(wide), side="right") - 1] = True

        apart = np.flatnonzero(~whole[words.row])
        _, first, back = np.unique(words.hash[apart] + sign[apart].astype(np.uint64), return_index=True,
                                   return_inverse=True)
        at = apart[first]
        ids, begin = self._encode_words(data, sign[at], words.start[at], words.end[at])
        size = np.append(begin - (sign[at] == 0), len(ids))[1:] - begin
        lone = np.flatnonzero(whole)
        more = [self.encode(data[offsets[i]:offsets[i + 1]].tobytes()) for i in lone]
        size = np.concatenate([size, np.array([len(x) for x in more], np.int64)])
        begin = np.concatenate([begin, len(ids) + np.cumsum(size[len(at):]) - size[len(at):]])
        ids = np.concatenate([ids, *more])

        row = np.concatenate([words.row[apart], lone])
        order = np.argsort(row, kind="stable")
        part = np.concatenate([back, len(at) + np.arange(len(lone))])[order].astype(np.int64)
        length = size[part]
        ends = np.cumsum(length)
        ids = ids[np.arange(length.sum()) + np.repeat(begin[part] - ends + length, length)]
        return ids, np.cumsum(np.bincount(row[order], length, block.rows)).astype(np.int64)


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Every document's ids and an end id, in pieces of at most `capacity`: id, piece, start, length, ids (bytes).

    Only longer documents are cut; their first piece is the short one.  A null or empty text is one piece with the
    end id.  Rows with repeated or null ids are cut like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, ends = _encoder(ranks).encode_block(block)
                data, rows, begin = ids.tobytes(), [], 0
                for i, end in enumerate(ends.tolist()):
                    own = data[4 * begin:4 * end] + END_ID.to_bytes(4, "little")
                    n, begin = end - begin + 1, end
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(low + i, k, a, b - a, own[4 * a:4 * b])
                             for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                at, piece, start, length, own = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(own, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), text).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def _closings(left: np.ndarray, room: int) -> Iterator[list[int]]:
    """One or two pieces that fill `room` but for at most NEARLY tokens, least waste first."""
    have = left[:room + 1] > 0
    have[0] = False
    for goal in range(room, max(room - NEARLY, 1) - 1, -1):
        if have[goal]:
            yield [goal]
        pair = np.flatnonzero(have[:goal + 1] & have[goal::-1])
        for a in pair[(2 * pair > goal) | ((2 * pair == goal) & (left[pair] > 1))][::-1]:
            yield [int(a), goal - int(a)]


def _best_fit(left: np.ndarray, room: int) -> list[int]:
    """One filling of `room`: the longest pieces that fit, until one or two more nearly fill it."""
    left, filling = left[:room + 1].copy(), []
    left[0] = 0
    while (lengths := np.flatnonzero(left[:room + 1])).size:
        longest = int(lengths[-1])
        # No two pieces reach the end from here, so many short ones are taken at once.
        far = room - NEARLY - 2 * longest
        if far <= 0 and (closing := next(_closings(left, room), None)):
            return filling + closing
        times = min(int(left[longest]), max(1, -(-far // longest)))
        filling += [longest] * times
        left[longest] -= times
        room -= longest * times
    return filling


def _fillings(left: np.ndarray, room: int) -> Iterator[list[int]]:
    """Fillings of `room` that no other one dominates, least waste first.

    A single piece that fits exactly dominates all; otherwise no piece of a filling can be swapped for a longer one.
    """
    lengths = np.flatnonzero(left[1:room + 1]) + 1
    if not lengths.size:
        yield []
        return
    given = 0
    for filling in islice(_closings(left, room), FILLINGS):
        yield filling
        if filling == [room]:
            return
        given += 1
    for a in lengths[::-1][:max(1, FILLINGS - given)]:
        left[a] -= 1
        rest = _best_fit(left, room - int(a))
        left[a] += 1
        yield [int(a), *rest]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Fillings (lengths in order) and how many sequences each serves, for `counts` pieces by length.

    Depth-first bin completion: the first descent is a best-fit plan and the incumbent.  The search goes back for a
    plan with fewer sequences, leaving branches whose waste rules one out, until it meets the lower bound or has
    visited its nodes.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    total = int(left @ np.arange(capacity + 1))
    bound = max(-(-total // capacity), int(left[capacity // 2 + 1:].sum()))
    best: list[tuple[list[int], int]] = []
    fewest = nodes = waste = used = 0
    path: list[tuple[list[int], int]] = []

    def branch() -> Iterator[list[int]]:
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        found = [[longest, *f] for f in _fillings(left, capacity - longest)]
        left[longest] += 1
        return iter(found)

    open_branches = [branch()] if total else []
    while open_branches and not (best and (fewest == bound or nodes > SEARCH_NODES)):
        filling = next(open_branches[-1], None)
        if filling is None:
            open_branches.pop()
            if path:
                old, times = path.pop()
                np.add.at(left, old, times)
                waste -= times * (capacity - sum(old))
                used -= times
            continue
        nodes += bool(best)
        length, each = np.unique(filling, return_counts=True)
        times = int((left[length] // each).min())
        more = times * (capacity - sum(filling))
        if best and waste + more > (fewest - 1) * capacity - total:
            continue
        left[length] -= times * each
        path.append((filling, times))
        waste, used = waste + more, used + times
        if left.any():
            open_branches.append(branch())
        else:
            if not best or used < fewest:
                best, fewest = list(path), used
            open_branches.append(iter(()))
    return best


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal pieces: length and first rank in one sorted key, its first sequence, and its offset."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            rows.append((length << _RANK_BITS | rank.get(length, 0), sequence, offset))
            rank[length] = rank.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` from 1 to `capacity`; all columns stay.

    `keys` order pieces of equal length; rows with equal keys are interchangeable.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_lineage(pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets))))
    # A frequent length spreads over all buckets; ranks count on from one bucket to the next.
    sizes = pieces.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["count"] for r in sizes.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        first, sequence, offset = places.value
        key = length.to_numpy() << _RANK_BITS | rank.to_numpy()
        at = np.searchsorted(first, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + key - first[at], "offset": offset[at]})

    within = Window.partitionBy("length", "_bucket").orderBy(*keys)
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_bucket"])
    return ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before"))).select(
        *(c for c in pieces.columns if c != "_bucket"), "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with all its ids (bytes), from packed pieces that still have theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))


def pack_table(docs: DataFrame, ranks: str) -> DataFrame:
    """Place and checksum of every piece of every document; the ids themselves are not kept."""
    pieces = token_pieces(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole corpus with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_table(spark.read.parquet(f"{root}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
