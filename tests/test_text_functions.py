"""Column expressions over text, checked on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from armwise.functions.text import coerce_label, item_code, likert_score, parse_reply_label, strip_text


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_strip_text_removes_unicode_space(spark):
    assert _one_col(spark, ["  a b ", " x ", None], strip_text) == ["a b", "x", None]


def test_item_code_variants(spark):
    headers = ["12. STAI I feel calm", "12.STAI I feel calm", "  3 PSS upset  ", "AQ7", "AQ7 ",
               "Comments (optional)", "5. STAI and PSS together", "STAI 5 no number first", None]
    assert _one_col(spark, headers, item_code) == [
        "STAI_12", "STAI_12", "PSS_3", "AQ7", "AQ7", None, None, None, None]


def test_coerce_label(spark):
    raw = ["1", " 1 ", "+01", "1.0", "yes", "0", "no", None, "2", "-1"]
    assert _one_col(spark, raw, coerce_label) == [1, 1, 1, 0, 0, 0, 0, 0, 0, 0]


def test_parse_reply_label(spark):
    replies = ['{"label": 1}', '{"label": "0"}', '{"label": true}', '{"label": 1.7}',
               'Sure: {"label": 1} done', '```json\n{"label": "1"}\n```', "1", " 0 ",
               "maybe", None, '{"label": "x"}', '{"label": 2}']
    assert _one_col(spark, replies, parse_reply_label) == [1, 0, 1, 1, 1, 1, 1, 0, None, None, None, 0]


def test_likert_score_is_position_over_scale(spark):
    df = spark.createDataFrame(
        [("Somewhat",), ("NOT AT ALL",), (" somewhat",), (None,), ("junk",)], "a string")
    labels = F.array(*[F.lit(x) for x in ["not at all", "somewhat", "moderately so", "very much so"]])
    got = [r[0] for r in df.select(likert_score("a", labels)).collect()]
    assert got == [1 / 3, 0.0, None, None, None]
