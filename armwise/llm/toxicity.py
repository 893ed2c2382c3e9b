"""Toxicity: boosted trees over a few dense features of a text, calibrated to a chance.

A lexicon of words and word stems comes first: those found in toxic texts far more
often than in others, among labelled ones.  Features are how densely a text uses
them, also when written with digits or signs for letters, and near words that
address the reader, and how much of it is capitals and punctuation.  Trees learn
from most of the labelled sample, and an isotonic regression turns their output
on the rest of it into a chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.llm.lm_scoring import remainder
from armwise.llm.text_arrays import Spans, TextBlock, mix, text_blocks
from armwise.session import cut_lineage

#: Most labelled documents to learn from; they are the first by a hash of their id.
SAMPLE = 20_000
#: One in this many of them calibrates, the others grow the trees.
CALIBRATION_SHARE = 4
#: A word or stem enters the lexicon if it is this surprising (a likelihood ratio statistic) and this many times
#: likelier in toxic texts; the most surprising ones go first.
LEAST_SURPRISE, LEAST_RATIO, LEXICON_SIZE = 20.0, 5.0, 20_000
#: Stems are the first characters of a word, for languages that inflect or join words.
STEM_LENGTHS = (4, 5, 6, 7)
#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros")
#: How many words away such a word still counts as near.
NEAR = 5
#: Signs and digits that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "l"}
FEATURES = ("length", "lexicon_share", "lexicon_words", "lexicon_strength", "strongest_word", "disguised_words",
            "near_reader", "second_person_share", "capitals_share", "capital_words_share", "exclamations_share",
            "punctuation_share", "signs_in_words_share")
TREES = {"maxIter": 30, "maxDepth": 4, "stepSize": 0.2, "minInstancesPerNode": 3, "seed": 17}


def _flags(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _flags("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_PLAIN = np.arange(256, dtype=np.uint8)
for _sign, _letter in DISGUISES.items():
    _PLAIN[ord(_sign)] = ord(_letter)


@dataclass
class Lexicon:
    """Hashes of words and stems, sorted, and how much likelier each is in toxic texts, as a logarithm."""

    hashes: np.ndarray
    strength: np.ndarray

    def of(self, units: np.ndarray) -> np.ndarray:
        """The strength of each unit, 0 for those not in the lexicon."""
        if not len(self.hashes):
            return np.zeros(units.shape)
        at = np.minimum(np.searchsorted(self.hashes, units), len(self.hashes) - 1)
        return np.where(self.hashes[at] == units, self.strength[at], 0.0)


def _units(block: TextBlock, terms: Spans) -> np.ndarray:
    """Per term, the hashes of the whole word and of its stems; shorter words repeat the whole word's hash."""
    starts = np.flatnonzero(np.append(_STARTS_CHARACTER[block.data], True))
    first = np.searchsorted(starts, terms.start)
    out = [terms.hash]
    for length in STEM_LENGTHS:
        end = starts[np.minimum(first + length, len(starts) - 1)]
        stem = mix(block.hashes(terms.start, np.minimum(end, terms.end), True) + np.uint64(1))
        out.append(np.where(end < terms.end, stem, terms.hash))
    return np.column_stack(out)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def features(block: TextBlock, lexicon: Lexicon) -> np.ndarray:
    """The dense features of each text, in the order of FEATURES; all are 0 for an empty text."""
    terms, words = block.terms(), block.words(fold_case=False)
    strength = lexicon.of(_units(block, terms)).max(axis=1)
    hit = strength > 0
    count, n_words = terms.per_row(), words.per_row()
    strongest = np.zeros(block.rows)
    np.maximum.at(strongest, terms.row, strength)

    plain = TextBlock(_PLAIN[block.data], block.offsets)
    unmasked = plain.terms()
    disguised = np.isin(unmasked.start, terms.start[hit], invert=True)
    disguised &= lexicon.of(unmasked.hash) > 0

    reader = np.isin(terms.hash, _second_person())
    seen = np.concatenate([[0], np.cumsum(reader)])
    at = np.flatnonzero(hit)
    bounds = np.searchsorted(terms.row, np.arange(block.rows + 1))
    low, high = np.maximum(at - NEAR, bounds[terms.row[at]]), np.minimum(at + NEAR + 1, bounds[terms.row[at] + 1])
    near = np.bincount(terms.row[at], seen[high] > seen[low], block.rows)

    letters, capitals = block.count(_LETTER), block.count(_UPPER)
    upper, letter = (np.concatenate([[0], np.cumsum(x[block.data])]) for x in (_UPPER, _LETTER))
    in_word = letter[words.end] - letter[words.start]
    shouted = (in_word > 1) & (upper[words.end] - upper[words.start] == in_word)
    size = block.offsets[1:] - block.offsets[:-1]
    inner = words.end - words.start - in_word
    return np.column_stack([
        np.log1p(count), _share(terms.per_row(hit), count), np.log1p(terms.per_row(hit)),
        _share(terms.per_row(strength), count), strongest, np.log1p(unmasked.per_row(disguised)), np.log1p(near),
        _share(terms.per_row(reader), count), _share(capitals, letters), _share(words.per_row(shouted), n_words),
        _share(block.count(_flags("!?")), size), _share(block.count(_flags(".,;:!?\"'()-*#$%&|")), size),
        _share(words.per_row((in_word > 0) & (inner > 1)), n_words)])


def _second_person() -> np.ndarray:
    _, block = next(text_blocks(pa.array([" ".join(SECOND_PERSON)])))
    return block.terms().hash


def _surprise(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Twice the log likelihood ratio of two different shares of texts against one common share."""
    def fit(k: np.ndarray, n: float, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log1p(-p)
    both = (toxic + clean) / (n_toxic + n_clean)
    return 2 * (fit(toxic, n_toxic, toxic / n_toxic) + fit(clean, n_clean, clean / n_clean)
                - fit(toxic, n_toxic, both) - fit(clean, n_clean, both))


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "label") -> Lexicon:
    """Words and stems that mark toxic texts, from rows labelled 0 or 1; empty without both kinds of labels."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for low, block in text_blocks(batch.column(0)):
                terms = block.terms()
                units = _units(block, terms)
                row = np.repeat(terms.row, units.shape[1])
                # Each unit once per text, whatever its count there.
                once = np.unique(np.column_stack([row.astype(np.uint64), units.ravel()]), axis=0)
                unit, at = np.unique(once[:, 1], return_inverse=True)
                own = toxic[low + once[:, 0].astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unit.view(np.int64)), pa.array(np.bincount(at, own, len(unit)).astype(np.int64)),
                     pa.array(np.bincount(at, 1 - own, len(unit)).astype(np.int64))], ["unit", "toxic", "clean"])

    n_toxic, n_clean = labelled.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    if not n_toxic or not n_clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    found = labelled.select(text, F.col(label).cast("int")).mapInArrow(count, "unit long, toxic long, clean long")
    ratio = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    likely = found.groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (ratio >= LEAST_RATIO) & (F.col("toxic") > 2)).withColumn("ratio", ratio)
    # The sample bounds how many units this can be.
    rows = likely.toPandas()
    surprise = _surprise(rows["toxic"].to_numpy(float), rows["clean"].to_numpy(float), n_toxic, n_clean)
    rows = rows[surprise >= LEAST_SURPRISE].assign(surprise=surprise[surprise >= LEAST_SURPRISE])
    rows = rows.sort_values(["surprise", "unit"], ascending=[False, True]).head(LEXICON_SIZE)
    hashes = rows["unit"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], np.log(rows["ratio"].to_numpy(float))[order])


def with_features(docs: DataFrame, lexicon: Lexicon, columns: Sequence[str], text: str = "text") -> DataFrame:
    """The named columns of each row and the vector `features` of its text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # at most LEXICON_SIZE entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in text_blocks(batch.column(0)):
                found = features(block, shared.value)
                ends = pa.array(np.arange(block.rows + 1) * found.shape[1], pa.int32())
                rest = [batch.column(i + 1).slice(low, block.rows) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(found.ravel())), *rest],
                                                 ["found", *columns])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    made = docs.select(F.col(text), *columns).mapInArrow(run, f"found array<double>, {kinds}")
    return made.select(*columns, array_to_vector("found").alias("features"))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float

    def score(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """The chance that each text is toxic, for every row by itself; null texts score as empty ones."""
        if self.trees is None:
            return docs.select(id_column, F.lit(self.base).alias("score"))
        made = self.trees.transform(with_features(docs, self.lexicon, [id_column], text)).select(
            id_column, vector_to_array("probability")[1].alias("raw"))
        if self.calibration is None:
            return made.withColumnRenamed("raw", "score")
        return self.calibration.transform(made).select(id_column, "score")


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most `sample` documents labelled 0 or 1, in the order of a hash of their id.

    Ids that have both labels, other labels and null ids are left out.  Without both kinds of labels every text scores
    their share of toxic ones, or one half if there are none.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.min(label).cast("double").alias("label"), F.max(label).alias("most")).where("label = most").drop("most")
    chosen = known.orderBy(F.xxhash64(id_column), id_column).limit(sample)
    # The sample's ids are bounded, so no document without a label in it is moved.
    rows = cut_lineage(docs.select(id_column, F.col(text).alias("text")).join(F.broadcast(chosen), id_column).select(
        "text", "label", (F.pmod(F.xxhash64(id_column, F.lit(1)), F.lit(CALIBRATION_SHARE)) == 0).alias("calibrates")))
    n_rows, share = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    growing = rows.where(~F.col("calibrates"))
    lexicon = learn_lexicon(growing)
    if len({r[0] for r in growing.select("label").distinct().collect()}) < 2:
        return ToxicityModel(lexicon, None, None, share if n_rows else 0.5)
    made = cut_lineage(with_features(rows, lexicon, ["label", "calibrates"]).coalesce(4))
    trees = GBTClassifier(**TREES).fit(made.where(~F.col("calibrates")))
    held = trees.transform(made.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = None
    if len({r[0] for r in held.select("label").distinct().collect()}) == 2:
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(held)
    return ToxicityModel(lexicon, trees, calibration, share)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by labels of four fifths of them; the rest shows how well the scores carry over."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = remainder("doc_id", 5) == 0
    scored = train(docs, labels.where(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
