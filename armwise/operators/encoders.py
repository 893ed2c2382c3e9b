"""Encoders for survey fields: centred binaries, dummies and multi-select flags.

Each encoder is fitted on the table (a small vocabulary reaches the Spark
driver, guarded by a size limit) and then applied as plain column
expressions.  Output is long form (subject, column, value) so that its schema
does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwise.functions.text import strip_text

MAX_LEVELS = 10_000
MULTI_SELECT_SPLIT = r",\s*"
NO_CONDITION = "No"


def _vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a column, refusing an unbounded vocabulary."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"{col} has more than {MAX_LEVELS} levels; it is not categorical")
    return sorted(r[0] for r in rows)


def center_binary(df: DataFrame, col: str, key: str = "subject_id", out: str | None = None) -> DataFrame:
    """Encode a two-level answer as -0.5 / +0.5.

    The level is the stripped, lower-cased value.  The level of the non-null
    row with the smallest key takes -0.5.  Fails unless there are exactly two
    levels; a null answer gives a null code.
    """
    out = out or f"{col}_centered"
    level = F.lower(strip_text(col))
    fit = df.select(key, level.alias("_lvl")).where(F.col("_lvl").isNotNull()).agg(
        F.count_distinct("_lvl").alias("n"), F.min_by("_lvl", F.col(key)).alias("first")).first()
    if fit["n"] != 2:
        raise ValueError(f"{col} must have exactly two levels, found {fit['n']}")
    return df.select(key, F.when(level.isNull(), F.lit(None).cast("double"))
                     .when(level == F.lit(fit["first"]), F.lit(-0.5))
                     .otherwise(F.lit(0.5)).alias(out))


def dummy_levels(df: DataFrame, col: str) -> list[str]:
    """Levels kept by drop-last dummy coding: sorted by code point, last dropped."""
    levels = _vocabulary(df, col)
    return levels[:-1]


def dummy_encode(df: DataFrame, col: str, key: str = "subject_id", prefix: str | None = None) -> DataFrame:
    """Long-form drop-last dummies: (key, level, column, value); null gives zeros."""
    prefix = prefix if prefix is not None else f"{col}_"
    levels = dummy_levels(df, col)
    if not levels:
        return df.sparkSession.createDataFrame([], f"{key} bigint, level string, column string, value double")
    pairs = F.explode(F.array(*[F.lit(v) for v in levels]))
    return df.select(key, col, pairs.alias("level")).select(
        key, "level", F.concat(F.lit(prefix), F.col("level")).alias("column"),
        F.when(F.col(col) == F.col("level"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"))


def tokens(col: str, keep_no: bool = False) -> F.Column:
    """Multi-select tokens: split on a comma plus any white space, strip, drop empties."""
    parts = F.transform(F.split(F.col(col), MULTI_SELECT_SPLIT), lambda p: strip_text(p))
    parts = F.filter(parts, lambda p: p != F.lit(""))
    if not keep_no:
        parts = F.filter(parts, lambda p: p != F.lit(NO_CONDITION))
    return F.coalesce(parts, F.array().cast("array<string>"))


def flag_name(prefix: str, token: str) -> str:
    return prefix + token.replace("(", "").replace(")", "").replace(" ", "_")


def multi_hot(df: DataFrame, columns: dict[str, str], key: str = "subject_id",
              match: str = "token") -> DataFrame:
    """Long-form multi-select flags: (key, flag, value).

    `columns` maps each multi-select column to its flag prefix.  The
    vocabulary is every distinct token of the column (the `No` answer is not
    a condition).  With match="token" a flag is 1 only for an exact token;
    match="substring" reproduces substring matching, where `Anxiety` also
    fires for `Social Anxiety`.
    """
    parts = []
    for col, prefix in columns.items():
        toks = df.select(F.explode(tokens(col)).alias("t"))
        vocab = _vocabulary(toks, "t")
        if not vocab:
            continue
        pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("tok"), F.lit(flag_name(prefix, v)).alias("flag"))
                                    for v in vocab]))
        base = df.select(key, tokens(col).alias("toks"), F.col(col).alias("raw"), pairs.alias("p"))
        if match == "substring":
            hit = F.coalesce(F.col("raw").contains(F.col("p.tok")), F.lit(False))
        else:
            hit = F.array_contains("toks", F.col("p.tok"))
        parts.append(base.select(key, F.col("p.flag").alias("flag"), hit.cast("int").alias("value")))
    if not parts:
        return df.sparkSession.createDataFrame([], f"{key} bigint, flag string, value int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(key, "flag").agg(F.max("value").alias("value"))


def field_levels(df: DataFrame, single: list[str], multi: list[str], key: str = "subject_id") -> DataFrame:
    """Vocabulary of categorical and multi-select fields with subject counts."""
    arms = [F.struct(F.lit(c).alias("field"), F.array(F.col(c)).alias("levels")) for c in single]
    arms += [F.struct(F.lit(c).alias("field"), tokens(c, keep_no=True).alias("levels")) for c in multi]
    long = df.select(key, F.explode(F.array(*arms)).alias("f")).select(
        key, F.col("f.field").alias("field"), F.explode("f.levels").alias("level"))
    return long.where(F.col("level").isNotNull()).groupBy("field", "level").agg(
        F.count_distinct(key).alias("n_subjects"))
