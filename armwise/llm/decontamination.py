"""Find benchmark passages in documents by winnowing.

Of every nine consecutive hashes of five words the least is a fingerprint.  Two
texts that share thirteen words in a row share nine such hashes and so a
fingerprint.  Documents and items that meet in a fingerprint are then compared
window by window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.llm.line_dedup import fold_case
from armwise.operators.joins import join_small
from armwise.session import cut_lineage

WINDOW, GRAM = 13, 5
#: A document is contaminated if at least one word in so many lies in a window of an item.
ONE_WORD_IN = 20
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words (ASCII letters and digits, and all other signs beyond ASCII) without the case of A-Z."""
    words = F.split(fold_case(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _runs(hashes: Column, length: Column | int, make) -> Column:
    """`make(i)` for the start i (from 0) of every run of `length` elements; none if there are fewer."""
    last = F.size(hashes) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), make)).otherwise(
        F.array().cast("array<bigint>"))


def run_hashes(hashes: Column, length: Column | int) -> Column:
    return _runs(hashes, length, lambda i: F.xxhash64(F.slice(hashes, i + 1, length)))


def winnowed(hashes: str) -> Column:
    """Fingerprints of a column of word hashes."""
    words = F.col(hashes)
    grams = _runs(words, GRAM, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(GRAM))))
    # Bound to a variable, so the hashes are computed once per text.
    return F.flatten(F.transform(F.array(grams), lambda g: _runs(
        g, WINDOW - GRAM + 1, lambda i: F.array_min(F.slice(g, i + 1, WINDOW - GRAM + 1)))))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Word windows and fingerprints of each item with words; one of fewer words than a window is one window.

    Rows with one id are items of their own with that id.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), word_hashes(F.col(text)).alias("words")).where(
        F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    items = words.select("item", "words", length.alias("length"))
    windows = run_hashes(F.col("words"), F.col("length"))
    return cut_lineage(items.select(
        "item", "length", F.array_distinct(windows).alias("windows"),
        F.array_distinct(F.when(F.col("length") < WINDOW, windows).otherwise(winnowed("words"))).alias("marks")))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: its words, the words inside benchmark windows (`n_hit`), the items found, and the verdict.

    A null text has no words.  Rows with equal id and text get equal results.
    """
    items = benchmark_windows(benchmark)
    short = [r[0] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    row = F.xxhash64(F.col(id_column), F.col(text))
    hashed = docs.select(F.col(id_column).alias("id"), row.alias("row"), word_hashes(F.col(text)).alias("words"))
    marks = reduce(F.concat, [run_hashes(F.col("words"), n) for n in sorted(short)], winnowed("words"))
    marked = cut_lineage(hashed.select("id", "row", F.size("words").cast("long").alias("n_words"),
                                       F.array_distinct(marks).alias("marks")))

    pairs = join_small(marked.select("row", F.explode("marks").alias("mark")),
                       items.select("item", "length", "windows", F.explode("marks").alias("mark")), "mark")
    found = cut_lineage(pairs.groupBy("row").agg(F.collect_set(F.struct("item", "length", "windows")).alias("items")))

    def places(words: Column, item: Column) -> Column:
        """Starts of the item's windows in the document."""
        length = item["length"]
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
        return F.filter(starts, lambda i: F.array_contains(
            item["windows"], F.xxhash64(F.slice(words, i + 1, length))))

    texts = join_small(docs.select(row.alias("row"), F.col(text).alias("text")), found, "row",
                       row_limit=20_000).dropDuplicates(["row"])
    hits = texts.select("row", "items", word_hashes(F.col("text")).alias("words")).select("row", F.filter(F.transform(
        "items", lambda x: F.struct(x["item"].alias("item"), x["length"].alias("length"),
                                    places(F.col("words"), x).alias("at"))), lambda x: F.size(x["at"]) > 0).alias("hits"))
    covered = F.flatten(F.transform("hits", lambda x: F.flatten(F.transform(
        x["at"], lambda i: F.sequence(i, i + x["length"] - 1)))))
    # Written down, as a caller's filter on the hits would otherwise be pushed into the comparison of every window.
    hits = cut_lineage(hits.select(
        "row", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda x: x["item"]))).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return marked.drop("marks").join(hits, "row", "left").select(
        F.col("id").alias(id_column), "row", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (ONE_WORD_IN * n_hit >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document against every benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"), "contaminated")
