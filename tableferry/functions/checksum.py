"""Order-independent checksums of row sets.

``md5_xor`` is the bytewise XOR of every row's MD5 digest: 32 hex digits, 32
zeros for no rows, equal rows cancel in pairs.  The digest is split into four
32-bit lanes and each lane is XOR-aggregated with ``bit_xor``, which Spark
combines map-side, so the checksum costs one partial and one final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_XOR = "0" * 32


def md5_lanes(text: Column) -> list[Column]:
    """The four 32-bit lanes of ``md5(text)`` as bigints."""
    digest = F.md5(text)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def md5_xor(text: Column) -> Column:
    """Aggregate: XOR of MD5 digests of ``text`` (UTF-8), as 32 lowercase hex digits."""
    return xor_digest(md5_lanes(text))


def xor_digest(digests: list[Column]) -> Column:
    """Aggregate: XOR of digests that were already cut into lanes, as 32 lowercase hex digits."""
    lanes = [F.coalesce(F.bit_xor(lane), F.lit(0).cast("bigint")) for lane in digests]
    return F.concat(*[F.lpad(F.lower(F.hex(lane)), 8, "0") for lane in lanes])


def row_text(*cols: Column) -> Column:
    """Unambiguous text of typed values for hashing: NULL marked, lengths prefixed.

    ``concat_ws`` alone drops NULLs and cannot tell ``('a,b', 'c')`` from
    ``('a', 'b,c')``; prefixing each value with its length (or ``N`` for NULL)
    makes the text injective.
    """
    parts = []
    for c in cols:
        s = c.cast("string")
        parts.append(F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.concat_ws("|", *parts)
