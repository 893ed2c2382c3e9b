"""Questionnaire answers: item codes, latest submissions, scores and audits.

`answers` is the long export, one row per answered cell; re-delivered rows are
exact copies sharing an answer_id.  Scoring follows a caller-supplied codebook
(`scale_items`: instrument, item_no, ordered labels, reversed flag).

Scale notes: `answers` is the largest table and one staff account may hold a
large share of it.  Every aggregation here is keyed by submission, cell or
(subject, item), never by subject alone over raw rows, so a hot subject is
spread over many keys.  Only the cells of latest submissions, few for any
subject, are brought together by subject.  The codebook is a fixed reference
table and is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.operators.joins import join_small
from armwise.functions.text import codebook_item_code, likert_score, reverse_score, with_item_code
from armwise.session import cut_lineage

FORM_OF_INSTRUMENT = {"AQ": "survey2"}
DEFAULT_FORM = "baseline"
SUBMISSION = ["subject_id", "form", "submission_id"]
# Replaced submissions up to which they are broadcast: three short values each, about 100 MB in all.
MOST_REPLACED = 1_000_000
# Answers that one task compares to find re-delivered copies; it holds each, about 150 bytes, in memory.
ROWS_A_TASK = 500_000


def codebook(scale_items: DataFrame) -> DataFrame:
    """One row per item: item_code, instrument, item_no, labels, reversed, form.

    Labels are lower-cased here so that answers can be matched
    case-insensitively with one lookup.
    """
    form = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in FORM_OF_INSTRUMENT.items()
                                    for x in (F.lit(k), F.lit(v))]), F.col("instrument")),
        F.lit(DEFAULT_FORM))
    return (
        scale_items.dropDuplicates(["instrument", "item_no"])
        .select(
            codebook_item_code("instrument", "item_no").alias("item_code"),
            "instrument", "item_no",
            F.transform("labels", lambda x: F.lower(x)).alias("labels"),
            F.col("reversed"),
            form.alias("form"),
        )
    )


def header_codes(answers: DataFrame) -> DataFrame:
    """(item_header, item_code) for every distinct raw header that names an item.

    Headers are a small vocabulary (format variants of each item), so the
    parsing runs once per distinct header, not once per answer row; the
    distinct is combined map-side before its shuffle.
    """
    headers = answers.groupBy("item_header").agg(F.count(F.lit(1)).alias("_rows"))
    coded = with_item_code(headers)
    # The filter names the aggregate's row count, so the optimizer keeps it
    # above the distinct instead of pushing the parsing down to every row.
    named = F.when(F.col("_rows") > 0, F.col("item_code")).isNotNull()
    return coded.where(named).select("item_header", "item_code")


def item_cells(answers: DataFrame) -> DataFrame:
    """Answer rows whose header names an item, with its item_code.

    The comment column and any header naming no item are left out by the
    inner join with the header codes, which is broadcast when the number of
    distinct headers is within the broadcast limit.  The codes are stored
    first: otherwise a condition on `item_code` further up would have the
    optimizer parse the header of every answer row.
    """
    return join_small(answers, cut_lineage(header_codes(answers)), "item_header")


def normalize_headers(answers: DataFrame) -> DataFrame:
    """One row per raw header: item_code and the number of distinct answer rows."""
    per_header = (
        answers.select("item_header", "answer_id").distinct()
        .groupBy("item_header").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return with_item_code(per_header).select("item_header", "item_code", "n_rows")


def submission_cells(cells: DataFrame) -> DataFrame:
    """One row per (subject_id, item_code, form, submission_id).

    Re-delivered copies collapse here; when a submission holds an item twice
    the last saved cell (then the larger answer_id) wins.  `at` is the
    (submitted_at, answer_id) ordering key of the kept cell.  Keyed by cell,
    so a hot subject is spread over its items and submissions.
    """
    key = F.struct("submitted_at", "answer_id")
    return cells.groupBy("subject_id", "item_code", "form", "submission_id").agg(
        F.max_by("answer", key).alias("answer"), F.max(key).alias("at"))


def latest_submissions(cells: DataFrame, submitted_at: str = "submitted_at") -> DataFrame:
    """Per (subject_id, form): the submission with the latest max(submitted_at).

    Ties go to the larger submission_id.  The first aggregation is keyed by
    submission, so a hot subject is spread over its submissions; the result
    has one row per subject and form.
    """
    return _latest(_save_times(cells, submitted_at))


def _save_times(cells: DataFrame, submitted_at: str = "submitted_at") -> DataFrame:
    return cells.groupBy(*SUBMISSION).agg(F.max(submitted_at).alias("last_at"))


def _latest(save_times: DataFrame) -> DataFrame:
    return save_times.groupBy("subject_id", "form").agg(
        F.max_by("submission_id", F.struct("last_at", "submission_id")).alias("submission_id"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """The cells of each subject's latest submission per form.

    Few submissions are replaced by later ones, so those are taken out, which
    seldom needs a shuffle of the cells.
    """
    times = cut_lineage(_save_times(cells))
    replaced = cut_lineage(times.join(_latest(times), SUBMISSION, "left_anti").select(*SUBMISSION))
    return join_small(cells.dropna(subset=SUBMISSION), replaced, SUBMISSION, "left_anti", MOST_REPLACED)


def score_cells(cells: DataFrame, book: DataFrame) -> DataFrame:
    """Attach the codebook and the 0-1 score (reversed where listed)."""
    return cells.join(F.broadcast(book.select("item_code", "labels", "reversed")),
                      "item_code", "left").withColumn(
        "score", reverse_score(likert_score("answer", "labels"), "reversed"))


def item_scores(answers: DataFrame, scale_items: DataFrame) -> DataFrame:
    """Scored items of each subject's latest submission per form.

    One row per (subject_id, item_code); re-delivered rows count once.
    Columns: subject_id, item_code, form, submission_id, raw_answer, score.

    The submissions are chosen from their save times alone, so only the cells
    of chosen submissions are grouped; when an item was saved twice the last
    cell (then the larger answer_id) wins.  Those are few for any subject, so
    they are moved once, by subject, and stay there for what follows.
    """
    kept = latest_cells(item_cells(answers))
    one = kept.repartition("subject_id").groupBy("subject_id", "item_code").agg(
        F.max_by(F.struct("form", "submission_id", "answer"), F.struct("submitted_at", "answer_id")).alias("c"))
    flat = one.select("subject_id", "item_code", "c.form", "c.submission_id",
                      F.col("c.answer").alias("answer"))
    scored = score_cells(flat, codebook(scale_items))
    return scored.select(
        "subject_id", "item_code", "form", "submission_id",
        F.col("answer").alias("raw_answer"), "score")


def unscorable_cells(answers: DataFrame, scale_items: DataFrame) -> DataFrame:
    """Item cells of any submission whose answer does not score.

    reason is `null_answer` for a null answer, else `unmapped_label`.  The
    filter runs before the de-duplication, so only the quarantined rows are
    shuffled.
    """
    scored = score_cells(item_cells(answers), codebook(scale_items))
    bad = scored.where(F.col("score").isNull()).select(
        "answer_id", "submission_id", "subject_id", "item_code", "answer",
        F.when(F.col("answer").isNull(), F.lit("null_answer"))
        .otherwise(F.lit("unmapped_label")).alias("reason"))
    return bad.dropDuplicates(["answer_id"])


def _score_rows(width: int):
    """Per subject, its (item number, score) pairs laid out as one array with a place for each of `width` items."""
    import numpy as np
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            pairs = batch.column(1)
            number, score = (pairs.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
            out = np.full((batch.num_rows, width), np.nan)
            out[np.repeat(np.arange(len(out)), np.diff(pairs.offsets.to_numpy())), number] = score
            starts = pa.array(np.arange(len(out) + 1) * width, pa.int32())
            arrays = pa.ListArray.from_arrays(starts, pa.array(out.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), arrays], ["subject_id", "scores"])
    return run


def score_arrays(scored: DataFrame, codes: list[str]) -> DataFrame:
    """One row per subject: `scores` holds its score of each item in `codes`, in that order, null where it has none.

    `scored` is the output of `item_scores`, which lies together by subject, so this needs no shuffle.
    """
    place = F.explode(F.array(*[F.struct(F.lit(c).alias("item_code"), F.lit(i).alias("number"))
                                for i, c in enumerate(codes)]))
    places = scored.sparkSession.range(1).select(place.alias("p")).select("p.*")
    pairs = scored.join(F.broadcast(places), "item_code").groupBy("subject_id").agg(
        F.collect_list(F.struct("number", "score")).alias("pairs"))
    return pairs.mapInArrow(_score_rows(len(codes)), f"subject_id {scored.schema['subject_id'].dataType.simpleString()}, "
                                                     "scores array<double>")


def scale_of_item() -> F.Column:
    """STAI_STATE for STAI items 1-20, STAI_TRAIT for 21-40, else the instrument.

    An item code is the instrument, for most an underscore, and a number.
    """
    inst = F.rtrim("item_code", F.lit("_0123456789"))
    num = F.substring_index("item_code", "_", -1).cast("int")
    return (F.when(inst != "STAI", inst)
            .when(num <= 20, F.lit("STAI_STATE"))
            .when(inst == "STAI", F.lit("STAI_TRAIT")))


def scale_totals(scored: DataFrame) -> DataFrame:
    """Per subject and scale: item count, scored count, mean and sum of scores."""
    return scored.withColumn("scale", scale_of_item()).groupBy("subject_id", "scale").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
        F.sum("score").alias("sum_score"),
    )


def submission_completeness(answers: DataFrame, scale_items: DataFrame) -> DataFrame:
    """Per submission: item cells, scored, null and unmapped counts, and its time span."""
    book = codebook(scale_items)
    cells = score_cells(item_cells(answers), book)
    distinct_cells = cells.groupBy("submission_id", "answer_id").agg(
        F.first("subject_id").alias("subject_id"), F.first("form").alias("form"),
        F.first("submitted_at").alias("submitted_at"),
        F.first(F.col("answer").isNull()).alias("is_null"),
        F.first(F.col("score").isNotNull()).alias("is_scored"))
    per = distinct_cells.groupBy("submission_id").agg(
        F.first("subject_id").alias("subject_id"), F.first("form").alias("form"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if("is_scored").alias("n_scored"),
        F.count_if("is_null").alias("n_null"),
        F.count_if(~F.col("is_scored") & ~F.col("is_null")).alias("n_unmapped"),
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"))
    expected = book.groupBy("form").agg(F.count(F.lit(1)).cast("int").alias("expected_items"))
    return per.join(F.broadcast(expected), "form", "left").select(
        "submission_id", "subject_id", "form", "n_cells", "n_scored", "n_null", "n_unmapped",
        "expected_items", "first_at", "last_at")


def late_arrivals(answers: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per form and UTC ingestion day: rows, rows later than the limit, largest lag.

    Nearly every answer is its own group when copies are sought, so a task's memory follows its rows; the number of
    tasks therefore follows the table's.
    """
    lag_us = (F.unix_micros(F.col("ingested_at").cast("timestamp"))
              - F.unix_micros(F.col("submitted_at").cast("timestamp")))
    rows = answers.select(
        "form", "answer_id", F.to_date("ingested_at").alias("day"), lag_us.alias("lag_us"))
    dealt = rows.repartition(answers.count() // ROWS_A_TASK + 1, "answer_id")
    distinct_rows = dealt.groupBy("form", "day", "answer_id").agg(F.max("lag_us").alias("lag_us"))
    return distinct_rows.groupBy("form", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_us") > F.lit(late_after_seconds * 1_000_000)).alias("n_late"),
        F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def feature_labels(item_texts: DataFrame, answers: DataFrame) -> DataFrame:
    """Display label of every feature code: `<text>-<code>` when the code has a digit.

    Codes are those of the question-text map plus the item codes found in the
    answers; text falls back to the code itself.
    """
    found = item_cells(answers.select("item_header")).select(F.col("item_code").alias("code"))
    codes = item_texts.select("code").unionByName(found).distinct()
    texts = item_texts.select("code", "question_text")
    joined = codes.join(texts, "code", "left")
    text = F.coalesce(F.col("question_text"), F.col("code"))
    return joined.select(
        "code", text.alias("text"),
        F.when(F.col("code").rlike("[0-9]"), F.concat(text, F.lit("-"), F.col("code")))
        .otherwise(text).alias("label"),
        F.col("question_text").isNotNull().alias("mapped"))


def serialize_subjects(scored: DataFrame, labels: DataFrame, codes: list[str] | None = None,
                       separator: str = "\n") -> DataFrame:
    """Each subject's answers as `label: answer` lines, for few-shot text.

    `scored` is the output of `item_scores`; `labels` that of `feature_labels`
    (its `text` is the question shown to the reader).  `codes` picks and
    orders the items; by default every answered item is written, ordered by
    form, instrument and item number.  A subject has at most one row per
    codebook item, so each group is small and bounded.
    """
    rows = scored.where(F.col("raw_answer").isNotNull())
    if codes is not None:
        order = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("item_code"))
        rows = rows.where(order > 0).withColumn("_ord", order.cast("long"))
    else:
        rows = rows.withColumn("_ord", F.lit(0).cast("long"))
    rows = rows.join(F.broadcast(labels.select(F.col("code").alias("item_code"), "text")),
                     "item_code", "left")
    line = F.concat(F.coalesce(F.col("text"), F.col("item_code")), F.lit(": "),
                    F.regexp_replace(F.col("raw_answer"), r"(?U)^\s+|\s+$", ""))
    inst = F.regexp_extract("item_code", r"^([A-Z]+?)_?[0-9]+$", 1)
    num = F.regexp_extract("item_code", r"([0-9]+)$", 1).cast("int")
    keyed = rows.select("subject_id", F.struct(
        F.col("_ord"), F.col("form"), inst.alias("inst"), num.alias("num"), line.alias("line")
    ).alias("s"))
    grouped = keyed.groupBy("subject_id").agg(F.array_sort(F.collect_list("s")).alias("ss"))
    return grouped.select(
        "subject_id", F.size("ss").alias("n_items"),
        F.array_join(F.transform("ss", lambda s: s["line"]), separator).alias("text"))
