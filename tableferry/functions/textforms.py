"""Decoders for the database's text forms of non-scalar values.

Arrays ``{a,"b c",NULL}``, composites ``("x",1)``, ranges ``[lo,hi)``,
intervals ``1 day 02:00:00`` and bytea ``\\x0a1b`` become Spark arrays, structs
and binaries.  Each decoder returns ``(value, fits)`` like
:func:`tableferry.functions.types.convert`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .records import NULL_MARK

# One array element: a quoted element with backslash escapes, or a bare one.
ARRAY_ELEMENT = r'(?:^|,)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,"]*+)'
INTERVAL_TEXT = (
    r"^(?:([+-]?[0-9]+) years? ?)?(?:([+-]?[0-9]+) mons? ?)?(?:([+-]?[0-9]+) days? ?)?"
    r"(?:([+-])?([0-9]+):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?$"
)
RANGE_TEXT = r'^([\[(])"?([^,"]*)"?,"?([^,"]*)"?([\])])$'


def text_array(v: Column) -> tuple[Column, Column]:
    """``{a,"b c",NULL}`` to ``array<string>``: bare NULL (any case) is a null element."""
    shaped = v.rlike(r"(?s)^\{.*\}$")
    inner = F.substring(v, F.lit(2), F.length(v) - 2)
    parts = F.regexp_extract_all(inner, F.lit(ARRAY_ELEMENT), 1)
    elems = F.transform(
        parts,
        lambda e: F.when(F.upper(e) == "NULL", F.lit(None).cast("string"))
        .when(F.startswith(e, F.lit('"')),
              F.regexp_replace(F.substring(e, F.lit(2), F.length(e) - 2), r"\\(.)", "$1"))
        .otherwise(e),
    )
    out = F.when(shaped & (inner == ""), F.array().cast("array<string>")).when(shaped, elems)
    return out, v.isNull() | shaped


def composite(v: Column, fields: list[str]) -> tuple[Column, Column]:
    """``("x",1)`` to a struct of string fields; an empty field is NULL."""
    shaped = v.rlike(r"(?s)^\(.*\)$")
    inner = F.substring(v, F.lit(2), F.length(v) - 2)
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = F.from_csv(inner, schema, {"sep": ",", "quote": '"', "escape": '"', "nullValue": NULL_MARK})
    unescaped = F.struct(*[F.replace(parsed[f], F.lit("\\\\"), F.lit("\\")).alias(f) for f in fields])
    return F.when(shaped, unescaped), v.isNull() | shaped


def date_range(v: Column) -> tuple[Column, Column]:
    """``[lo,hi)`` or ``empty`` to struct<lower,upper,lower_inc,upper_inc,empty>."""
    m = v.rlike(RANGE_TEXT)
    lo = F.nullif(F.regexp_extract(v, RANGE_TEXT, 2), F.lit("")).try_cast("date")
    hi = F.nullif(F.regexp_extract(v, RANGE_TEXT, 3), F.lit("")).try_cast("date")
    lo_txt = F.regexp_extract(v, RANGE_TEXT, 2)
    hi_txt = F.regexp_extract(v, RANGE_TEXT, 3)
    bounds_ok = ((lo_txt == "") | lo.isNotNull()) & ((hi_txt == "") | hi.isNotNull())
    ranged = F.struct(
        lo.alias("lower"),
        hi.alias("upper"),
        (lo.isNotNull() & (F.regexp_extract(v, RANGE_TEXT, 1) == "[")).alias("lower_inc"),
        (hi.isNotNull() & (F.regexp_extract(v, RANGE_TEXT, 4) == "]")).alias("upper_inc"),
        F.lit(False).alias("empty"),
    )
    empty = F.struct(
        F.lit(None).cast("date").alias("lower"),
        F.lit(None).cast("date").alias("upper"),
        F.lit(False).alias("lower_inc"),
        F.lit(False).alias("upper_inc"),
        F.lit(True).alias("empty"),
    )
    out = F.when(F.lower(v) == "empty", empty).when(m & bounds_ok, ranged)
    return out, v.isNull() | out.isNotNull()


def interval(v: Column) -> tuple[Column, Column]:
    """Interval text to struct<months:int, days:int, micros:bigint>.

    Years count 12 months; the clock part with its own sign gives micros; each
    unit keeps its own sign, so ``-1 days +23:00:00`` is days -1, 23 hours.
    """
    m = v.rlike(INTERVAL_TEXT) & (F.trim(v) != "")

    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(v, INTERVAL_TEXT, i), F.lit("")).try_cast("bigint"), F.lit(0))

    frac = F.rpad(F.regexp_extract(v, INTERVAL_TEXT, 8), 6, "0").try_cast("bigint")
    clock = (part(5) * 3600 + part(6) * 60 + part(7)) * 1_000_000 + F.coalesce(frac, F.lit(0))
    sign = F.when(F.regexp_extract(v, INTERVAL_TEXT, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    out = F.struct(
        (part(1) * 12 + part(2)).cast("int").alias("months"),
        part(3).cast("int").alias("days"),
        (sign * clock).cast("bigint").alias("micros"),
    )
    return F.when(m, out), v.isNull() | m


def bytea(v: Column) -> tuple[Column, Column]:
    """``\\x0a1b`` hex text to binary; ``\\x`` alone is empty."""
    m = v.rlike(r"^\\x[0-9a-fA-F]*$") & (F.length(v) % 2 == 0)
    out = F.when(m, F.unhex(F.substring(v, F.lit(3), F.length(v))))
    return out, v.isNull() | m
