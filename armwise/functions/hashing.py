"""A portable 32-bit hash, so folds and draws can be reproduced in any engine.

H(tag, key) is the first 8 hexadecimal digits of md5(tag || ':' || key), read
as an unsigned integer.  Any SQL engine with md5 and base-16 conversion gives
the same value, which makes the assignment independent of partitioning (unlike
`rand(seed)`, whose stream depends on how rows are split into tasks).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 32


def portable_hash(tag: str | Column, key: Column | str) -> Column:
    """H(tag, key) as a bigint in [0, 2^32)."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(tag_col.cast("string"), F.lit(":"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_bucket(hash_col: Column, bits: int) -> Column:
    """The leading `bits` bits of a 32-bit hash: an order-preserving bucket."""
    return F.shiftright(hash_col, HASH_BITS - bits).cast("int")
