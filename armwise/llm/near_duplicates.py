"""Exact Jaccard join of documents on word shingles, by PartEnum signatures.

Sets whose Jaccard similarity reaches the threshold differ in few shingles for
their size.  The shingle domain is dealt into more parts than that, so two such
sets are equal within some part.  A signature is the content of one part; sets
are compared only where they share one.  Sizes fall into bands with a number of
parts each, and a set near its band's upper end also signs for the next band.

Shingles of very common passages are left out of the parts, which loses no
link: sets are no more different without them.  Sets with too little left sign
once more with all their shingles.

Equal sets are one node.  In a group of near copies every node is compared with
the group's most central one.  That connects most of them; each node outside the
group's largest component is then held against the others, in blocks.

Texts are compared only after sketches.  A sketch has some bits per shingle,
which tell whether the number of shingles that fall on them is odd.  Each
shingle that two sets don't share changes one bit, so sketches that differ in
too many bits rule a link out for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armwise.llm.components import connected_components
from armwise.llm.text_arrays import TextBlock, mix, text_blocks, windows
from armwise.operators.joins import join_small
from armwise.session import cut_lineage, written

SHINGLE, PERCENT = 5, 80
#: The largest Jaccard distance of a link, with room for rounding.
LIMIT = 1 - PERCENT / 100 + 1e-9
#: Shingles in at least this share of documents take no part in signatures, and how many shingles one count holds.
COMMON_SHARE, COUNTED_SHINGLES = 0.005, 4_000_000
#: About how many nodes of a large group one block holds.
BLOCK = 2_000
#: Ratio of a size band's lower to its upper end; it may not be above the threshold.
BAND = 0.64


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text; fewer words than a shingle are one shingle."""
    words = block.words()
    found, first = windows(words, SHINGLE)
    row = words.row[first]
    size = words.per_row()
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    begin = np.searchsorted(words.row, short)
    whole = [_join(words.hash[a:a + n]) for a, n in zip(begin, size[short].astype(int), strict=True)]
    row = np.concatenate([row, short])
    found = np.concatenate([found, np.array(whole, np.uint64)])
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def _join(hashes: np.ndarray) -> int:
    """One hash for a few words in order."""
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0x9E3779B97F4A7C15 + h) % (1 << 64)
    return total


def _sums(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum of 64-bit values per row, for sorted rows."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.searchsorted(row, np.arange(rows + 1))
    return total[ends[1:]] - total[ends[:-1]]


def set_names(row: np.ndarray, found: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets."""
    return mix(_sums(row, mix(found), rows)).view(np.int64)


def sketches(row: np.ndarray, found: np.ndarray, rows: int) -> list[bytes]:
    """Odd-even bits of each set, a power of two in number and at least two for each shingle."""
    size = np.bincount(row, minlength=rows)
    bits = 1 << np.ceil(np.log2(np.maximum(2 * size, 64))).astype(np.int64)
    ends = np.cumsum(bits)
    place = (mix(found ^ np.uint64(1)) & (bits[row] - 1).astype(np.uint64)).astype(np.int64) + (ends - bits)[row]
    data = np.packbits((np.bincount(place, minlength=int(bits.sum())) & 1).astype(bool)).tobytes()
    return [data[a:b] for a, b in zip(((ends - bits) // 8).tolist(), (ends // 8).tolist(), strict=True)]


def fewest_differences(first: bytes, second: bytes) -> int:
    """A lower bound on the number of shingles that only one of two sets has, from their sketches."""
    a, b = sorted((np.frombuffer(x, np.uint8) for x in (first, second)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def _upper(band: np.ndarray) -> np.ndarray:
    return np.floor(BAND ** -(band + 1.0) + 1e-9).astype(np.int64)


def _signatures(row: np.ndarray, found: np.ndarray, size: np.ndarray, band: np.ndarray, tag: int) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets for a band each, as (set, signature), and which sets have too many empty parts.

    Sets that match differ in at most `most` shingles, so they agree on all parts but `most`.  A set with fewer empty
    parts than that shares the content of a part with every match.
    """
    most = 2 * _upper(band) * (100 - PERCENT) // (100 + PERCENT)
    parts = most + 1 + (most + 1) // 4 + 2
    live = np.flatnonzero(most[row] > 0)  # only equal sets match without any difference
    row, found = row[live], found[live]
    part = (mix(found + np.uint64(tag)) >> np.uint64(33)).astype(np.int64) % parts[row]
    key = row << 32 | part
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    content = np.add.reduceat(mix(found[order]), first) if len(key) else np.zeros(0, np.uint64)
    owner, part = key[first] >> 32, key[first] & 0xFFFFFFFF
    place = ((band[owner] << 33) + (part << 1) + tag).astype(np.uint64)
    filled = np.bincount(owner, minlength=len(size))
    sparse = (most > 0) & (size > 0) & (parts - filled >= parts - most)
    return owner, mix(content + mix(place)), sparse


def sign(row: np.ndarray, found: np.ndarray, rows: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of a block of sets, as (set, signature)."""
    size = np.bincount(row, minlength=rows)
    band = np.zeros(rows, np.int64)
    while (low := _upper(band) < size).any():
        band[low] += 1
    out = []
    rare = ~np.isin(found, common)
    for step in (0, 1):
        takes_part = size > 0
        if step:
            takes_part &= size * 100 > _upper(band) * PERCENT  # a match may lie in the next band
        for tag, use in ((0, rare), (1, np.ones(len(row), bool))):
            mine = takes_part[row] & use
            owner, signature, sparse = _signatures(row[mine], found[mine], np.where(takes_part, size, 0),
                                                   band + step, tag)
            out.append((owner, signature))
            takes_part = sparse
        left = np.flatnonzero(takes_part)
        out.append((left, mix((band[left] + step).astype(np.uint64))))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _node_table(docs: DataFrame) -> DataFrame:
    """Size, name and sketch of every document's set, and beside them (without `row`) counts of common shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = documents = 0

        def common() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= max(2, COMMON_SHARE * documents)
            n = int(often.sum())
            return pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.array(times[often].astype(np.int64)),
                                               pa.array(found[often].view(np.int64)), pa.nulls(n, pa.binary())],
                                              ["row", "size", "node", "sketch"])

        for batch in batches:
            for low, block in text_blocks(batch.column(1)):
                row, found = shingle_sets(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, block.rows), pa.array(np.bincount(row, minlength=block.rows)),
                     pa.array(set_names(row, found, block.rows)),
                     pa.array(sketches(row, found, block.rows), pa.binary())], ["row", "size", "node", "sketch"])
                held.append(found)
                size, documents = size + len(found), documents + block.rows
                if size > COUNTED_SHINGLES:
                    yield common()
                    held, size, documents = [], 0, 0
        if size:
            yield common()

    return docs.select("row", "text").mapInArrow(run, "row long, size long, node long, sketch binary")


def _candidate_groups(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Groups of different sets that share signatures, as (group, node, weight).

    Near copies share many signatures; groups with the same members count as one.  The weight of a node in a group is
    the group's size times the number of its signatures.
    """
    spread = docs.sparkSession.sparkContext.broadcast(common)  # at most an average text's length / COMMON_SHARE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of one text sign once a task
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                row, found = shingle_sets(block)
                names = set_names(row, found, block.rows)
                once = np.array([n not in seen and not seen.add(n) for n in names.tolist()], bool)
                own = once[row]
                owner, signature = sign(row[own], found[own], block.rows, spread.value)
                yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(names[owner])],
                                                 ["signature", "node"])

    signed = docs.select("text").mapInArrow(run, "signature long, node long")
    own = Window.partitionBy("signature")
    once = signed.withColumn("last", F.lag("node").over(own.orderBy("node"))).where("last is null or last != node")
    named = once.select("node", F.count("*").over(own).alias("members"),
                        F.bit_xor(F.xxhash64("node")).over(own).alias("group")).where("members > 1")
    return named.groupBy("group", "node").agg(F.sum("members").alias("weight"))


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b, and any other columns) with `least`, the least Jaccard distance that their sketches allow."""

    @F.pandas_udf("double")
    def least(first: pd.Series, second: pd.Series, sizes: pd.Series) -> pd.Series:
        apart = np.array([fewest_differences(a, b) for a, b in zip(first, second, strict=True)])
        return pd.Series(2 * apart / np.maximum(sizes.to_numpy() + apart, 1))

    for side in "ab":
        pairs = pairs.join(nodes.select(*(F.col(c).alias(f"{c}_{side}") for c in ("size", "sketch")),
                                        F.col("node").alias(side)), side)
    smaller = 1 - F.least("size_a", "size_b") / F.greatest("size_a", "size_b")
    return pairs.withColumn("least", F.greatest(
        smaller, least("sketch_a", "sketch_b", F.col("size_a") + F.col("size_b")))).drop(
        "size_a", "size_b", "sketch_a", "sketch_b")


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar, with their Jaccard distance `far`, counted on the whole texts."""
    pairs = cut_lineage(pairs.where(F.col("least") <= LIMIT).select("a", "b").distinct())
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(
        nodes.select("node", "row"), "node")
    texts = written(join_small(docs.select("row", "text"), wanted, "row").dropDuplicates(["node"]).select("node", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 64):
                batch = whole.slice(low, 64)
                sets = []
                for column in (2, 3):
                    found = []
                    for at, block in text_blocks(batch.column(column)):
                        row, shingle = shingle_sets(block)
                        found.append((row + at, mix(shingle + (row + at).astype(np.uint64))))
                    sets.append([np.concatenate(x) for x in zip(*found, strict=True)])
                (row, first), (other, second) = sets
                both = np.bincount(row[np.isin(first, second)], minlength=batch.num_rows)
                every = np.bincount(np.concatenate([row, other]), minlength=batch.num_rows) - both
                near = pa.array(100 * both >= PERCENT * every)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(1 - both / every)],
                                                 ["a", "b", "far"]).filter(near)

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("first"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("second"))
    return cut_lineage(pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second").mapInArrow(
        run, "a long, b long, far double"))


def _links(shared: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes which chains of similar sets connect."""
    central = shared.groupBy("node").agg(F.sum("weight").alias("weight"))
    weighted = written(shared.select("group", "node").join(central, "node"))
    heads = weighted.groupBy("group").agg(F.max(F.struct("weight", "node")).alias("head"))
    best = weighted.join(heads, "group").groupBy("node").agg(F.max("head").alias("head"))
    stars = best.select(F.col("node").alias("a"), F.col("head.node").alias("b")).where("a != b")
    near = _linked(_possible(stars, nodes), docs, nodes)

    placed = written(weighted.select("group", "node").join(connected_components(near, "a", "b"), "node", "left").select(
        "group", "node", F.coalesce("component", "node").alias("component")))
    parts = placed.groupBy("group", "component").count().groupBy("group").agg(
        F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("n"), F.count("*").alias("parts"))
    mixed = placed.join(parts.where("parts > 1"), "group").join(nodes.select("node", "size", "sketch"), "node").select(
        "group", "node", "component", "size", "sketch", (F.col("component") != F.col("most.component")).alias("minor"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("most.count")) / BLOCK).cast("int").alias("parties"))
    # Every node has a block, and those of smaller components are dealt into parties.  Each party visits each block of
    # its group in a place of its own, so a place holds about two blocks of nodes at most.
    block, party = (F.pmod(F.hash("node"), F.col(c)) for c in ("blocks", "parties"))
    home = mixed.select("*", F.lit(True).alias("own"), block.alias("block"),
                        F.explode(F.sequence(F.lit(0), F.col("parties") - 1)).alias("party"))
    visits = mixed.where("minor").select("*", F.lit(False).alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), party.alias("party"))
    met = home.union(visits).select(
        F.xxhash64("group", "block", "party").alias("place"), "own", "node", "component", "size", "sketch")
    pairs = met.repartition("place").sortWithinPartitions("place").mapInArrow(_close_pairs, "a long, b long")
    return near.union(_linked(pairs.withColumn("least", F.lit(0.0)), docs, nodes)).select("a", "b")


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of visiting and own nodes of a place that may be similar by their sketches; rows come sorted by place."""
    held: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> pa.RecordBatch:
        place, own, node, component, size = (table.column(i).to_numpy() for i in range(5))
        sketch = table.column(5).to_pylist()
        ends = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]]))
        found = [(np.zeros(0, np.int64),) * 2]
        for low, high in zip(ends[:-1], ends[1:], strict=True):
            at = np.arange(low, high)
            length = np.array([len(x) for x in sketch[low:high]])
            for a in np.unique(length):
                for b in np.unique(length):
                    first, second = at[(length == a) & ~own[at]], at[(length == b) & own[at]]
                    left, right = (np.bitwise_xor.reduce(np.frombuffer(
                        b"".join(sketch[i] for i in side), np.uint64).reshape(
                        len(side), width // min(a, b), min(a, b) // 8), axis=1) for side, width in ((first, a), (second, b)))
                    for i in range(0, len(first), 128):
                        mine = first[i:i + 128]
                        apart = np.bitwise_count(left[i:i + 128, None] ^ right[None]).sum(-1, dtype=np.int64)
                        total = size[mine][:, None] + size[second][None]
                        close = (apart * (100 + PERCENT) <= total * (100 - PERCENT)) & (
                            component[mine][:, None] != component[second][None])
                        x, y = np.nonzero(close)
                        found.append((node[mine[x]], node[second[y]]))
        one, other = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        place = batch.column(0).to_numpy()
        last = int(np.searchsorted(place, place[-1]))
        if last or (held and held[-1].column(0)[0].as_py() != place[0]):
            yield pairs(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield pairs(pa.Table.from_batches(held))


def row_key(id_column: str, text: str) -> Column:
    """A hash of a document's id and text, by which `similar_groups` names its row."""
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text), F.lit("")))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of every document's shingle set, and the least id that chains of similar documents reach from it.

    Similar documents share at least 80 in 100 of all their five-word shingles.  A document without words is linked
    with nothing.  Rows with one id count as linked where their texts are.  Rows without id link like all others; the
    component of a group that has no id at all is null.

    `row` is the document's `row_key`, and `leads` tells whether it stands for its group: the row with the least id, or
    any document without words.  Rows with equal id and text lead together.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(id_column).alias("id"), whole.alias("text"), row_key(id_column, text).alias("row"))
    table = written(_node_table(docs))
    documents = docs.count()
    common = table.where("row is null").groupBy("node").agg(F.sum("size").alias("n")).where(
        F.col("n") >= COMMON_SHARE * documents).select("node").toArrow()["node"].to_numpy().view(np.uint64)
    sizes = table.where("row is not null").dropDuplicates(["row"])
    nodes = cut_lineage(docs.select("id", "row").join(sizes.drop("sketch"), "row"))
    named = nodes.where("size > 0").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row")).alias("first"))

    shared = written(_candidate_groups(docs, common))
    known = written(named.join(sizes.dropDuplicates(["node"]).select("node", "size", "sketch"), "node").select(
        "node", F.col("first.row").alias("row"), "size", "sketch"))
    groups = connected_components(_links(shared, docs.select("row", "text"), known), "a", "b")
    least = named.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    low = least.groupBy("component").agg(F.min("first").alias("low"))
    filled = F.col("size") > 0
    return nodes.join(least.join(low, "component").select("node", "low"), "node", "left").select(
        F.col("id").alias(id_column), "row", F.col("size").alias("n_shingles"),
        F.when(filled, F.col("low.id")).otherwise(F.col("id")).alias("component_id"),
        (~filled | (F.col("row") == F.col("low.row"))).alias("leads"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, that are like no row with a lesser id; repeated rows stay once.

    Documents without words all stay.
    """
    key = row_key(id_column, text)
    rows = similar_groups(docs, id_column, text).where("n_shingles > 0").groupBy("row").agg(
        F.first("leads").alias("leads"), F.count("*").alias("times")).where("not leads or times > 1")
    rows = cut_lineage(rows.select(F.col("row").alias("_row"), "leads"))
    keyed = docs.withColumn("_row", key)
    single = keyed.join(rows.select("_row").hint("shuffle_hash"), "_row", "left_anti")
    repeated = join_small(keyed, rows.where("leads").select("_row"), "_row").dropDuplicates(["_row"])
    return single.select(docs.columns).union(repeated.select(docs.columns))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the near duplicates of the whole corpus."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
