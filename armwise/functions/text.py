"""Column expressions over text: item codes, answer scores, labels and replies.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Instrument words that may appear in an exported baseline header, upper case
# as exported.  A header names an item when exactly one of them appears.
INSTRUMENT_WORDS = ("STAI", "PROMIS", "PSS", "PANAS", "MAAS", "FFMQ")

# Unicode-aware white space at either end, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


_INSTRUMENT_WORD = r"(?<![A-Za-z0-9])(" + "|".join(INSTRUMENT_WORDS) + r")(?![A-Za-z0-9])"


def item_code_from_stripped(h: Column | str) -> Column:
    """Canonical item code of a header that is already stripped, or null.

    `AQ7` gives `AQ7`.  A header whose text before the first dot or space is
    a number n, and whose words include exactly one instrument word (in any
    number of occurrences), gives `<INSTRUMENT>_<n>`.  Anything else (the
    comment column, a header naming no instrument or two) gives null.
    All instrument words are found in one regular-expression pass.
    """
    h = _col(h)
    aq = F.regexp_extract(h, r"^(AQ[0-9]+)$", 1)
    number = F.regexp_extract(h, r"^([0-9]+)(?:[. ]|$)", 1)
    found = F.array_distinct(F.regexp_extract_all(h, F.lit(_INSTRUMENT_WORD), 1))
    return (
        F.when(aq != "", aq)
        .when((number != "") & (F.size(found) == 1),
              F.concat(found.getItem(0), F.lit("_"), number))
    )


def item_code(header: Column | str) -> Column:
    """Canonical item code of a raw exported header, or null.

    `AQ7` and `AQ7 ` give `AQ7`; `12. STAI ...`, `12.STAI ...` and padded
    variants all give `STAI_12`.  For large tables prefer
    `with_item_code`, which strips each header once.
    """
    return item_code_from_stripped(strip_text(header))


def with_item_code(df: DataFrame, header: str = "item_header", out: str = "item_code") -> DataFrame:
    """`df` with the item code of column `header` added as `out`.

    The stripped header is projected first, so the strip runs once per row
    and the optimizer keeps it as its own projection instead of inlining it
    into every branch of the code expression.
    """
    tmp = f"__stripped_{out}"
    staged = df.withColumn(tmp, strip_text(header))
    return staged.withColumn(out, item_code_from_stripped(tmp)).drop(tmp)


def codebook_item_code(instrument: Column | str, item_no: Column | str) -> Column:
    """Item code of a codebook row: `AQ<n>` for AQ, else `<INSTRUMENT>_<n>`."""
    inst = _col(instrument)
    n = _col(item_no).cast("string")
    return F.when(inst == "AQ", F.concat(inst, n)).otherwise(F.concat(inst, F.lit("_"), n))


def likert_score(answer: Column | str, labels: Column | str) -> Column:
    """Score of an answer on a 0-1 scale: label i (from 0) of L gives i/(L-1).

    The answer is lower-cased but not trimmed, so padded or non-breaking-space
    variants and junk give null, as does a null answer.
    """
    labels_c = _col(labels)
    pos = F.array_position(labels_c, F.lower(_col(answer)))
    return F.when(pos > 0, (pos - 1).cast("double") / (F.size(labels_c) - 1).cast("double"))


def reverse_score(score: Column | str, reversed_flag: Column | str) -> Column:
    """1 - x on reversed items; null stays null."""
    s = _col(score)
    return F.when(_col(reversed_flag), F.lit(1.0) - s).otherwise(s)


def is_integer_text(raw: Column | str) -> Column:
    """True when the stripped text is an optional sign followed by digits."""
    return strip_text(raw).rlike(r"^[+-]?[0-9]+$")


def coerce_label(raw: Column | str) -> Column:
    """1 when the stripped label is an integer equal to 1 (`1`, ` 1 `, `+01`), else 0.

    `1.0`, `yes`, other numbers, junk and null all give 0.
    """
    t = strip_text(raw)
    return F.when(t.rlike(r"^\+?0*1$"), F.lit(1)).otherwise(F.lit(0))


def parse_reply_label(reply: Column | str) -> Column:
    """A 0/1 label read from a classifier reply, or null when unreadable.

    Step 1: the stripped reply is a JSON object whose `label` converts to an
    integer (integers; numbers truncated toward zero; booleans; strings holding
    an integer): 1 when that integer is 1, else 0.  Step 2: the first match of
    `"label"`, a colon and an optional quote before 0 or 1 gives that digit.
    Step 3: a bare `0` or `1`.  Otherwise null.

    Only text that starts with `{` and ends with `}` is tried as JSON, so a
    parsed object followed by trailing words falls through to step 2, as a
    strict parser would.  An object with a repeated key does not parse here
    and is read by step 2 from the first occurrence.
    """
    t = F.coalesce(strip_text(reply), F.lit(""))
    obj = F.when(t.startswith("{") & t.endswith("}"), F.try_parse_json(t))
    value = F.try_variant_get(obj, "$.label", "variant")
    vtype = F.schema_of_variant(value)
    num = F.try_variant_get(obj, "$.label", "double")
    text_value = strip_text(F.try_variant_get(obj, "$.label", "string"))
    numeric = vtype.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    step1 = (
        F.when(numeric & num.isNotNull(),
               F.when((num >= 1.0) & (num < 2.0), F.lit(1)).otherwise(F.lit(0)))
        .when(vtype == "BOOLEAN",
              F.when(F.try_variant_get(obj, "$.label", "boolean"), F.lit(1)).otherwise(F.lit(0)))
        .when((vtype == "STRING") & text_value.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$"),
              F.when(F.regexp_replace(text_value, "_", "").rlike(r"^\+?0*1$"), F.lit(1))
              .otherwise(F.lit(0)))
    )
    found = F.regexp_extract(t, r'(?U)"label"\s*:\s*"?([01])', 1)
    step2 = F.when(found != "", found.cast("int"))
    step3 = F.when(t.isin("0", "1"), t.cast("int"))
    return F.coalesce(step1, step2, step3)
