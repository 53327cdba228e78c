"""Splitting export records into field texts.

A record is one line of the database's CSV export: fields joined by commas, a
field quoted with double quotes when needed, inner quotes doubled.  An unquoted
empty field is NULL, a quoted empty field (``""``) is the empty string.

Everything here is built from Spark built-ins (``from_csv``, ``regexp_replace``)
so the parsing runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The database's text values never contain NUL, so NUL can stand for "unquoted
# empty field" while parsing; the CSV parser turns it back into a real NULL.
NULL_MARK = "\u0000"

EXPORT_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "mode": "PERMISSIVE",
}

# A quoted section is a quote, any non-quotes, and a quote; doubled quotes are two
# adjacent sections.  The pattern has no repeated group, so it cannot exhaust the
# regex stack on long values.
_QUOTED_SECTION = '"[^"]*"'


def _unquoted_part(rec: Column) -> Column:
    return F.regexp_replace(rec, _QUOTED_SECTION, "")


def field_count(rec: Column) -> Column:
    """Number of fields in a record: commas outside quotes, plus one."""
    bare = _unquoted_part(rec)
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + F.lit(1)


def quotes_balanced(rec: Column) -> Column:
    """True when every quote in the record belongs to a closed quoted section."""
    return F.instr(_unquoted_part(rec), '"') == 0


def split_fields(rec: Column, n: int, prefix: str = "f") -> Column:
    """Parse a record into a struct of ``n`` string fields named f1..fn.

    Field texts are unquoted and unescaped; an unquoted empty field is NULL.
    Missing trailing fields are NULL and surplus fields are ignored, so pair
    this with :func:`field_count` when the count matters.
    """
    n = max(int(n), 1)
    schema = ", ".join(f"{prefix}{i} string" for i in range(1, n + 1))
    return F.from_csv(rec, schema, EXPORT_CSV_OPTIONS)


def fields_array(rec: Column, n: int) -> Column:
    """The first ``n`` field texts of a record as an array (NULL elements kept)."""
    s = split_fields(rec, n)
    return F.array(*[s[f"f{i}"] for i in range(1, max(int(n), 1) + 1)])


def csv_quote(text: Column) -> Column:
    """Render one field text in the export format (NULL becomes an empty field).

    A value is quoted when it is empty, holds a comma, quote, CR or LF, or is
    exactly ``\\.``; inner quotes are doubled.
    """
    needs = (
        (text == "")
        | text.rlike('[,"\r\n]')
        | (text == "\\.")
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def join_record(fields: list[Column]) -> Column:
    """Join already-rendered field texts into one export record."""
    return F.concat_ws(",", *[csv_quote(f) for f in fields])
