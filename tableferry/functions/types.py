"""Database type names and the conversion of exported field text to Spark values.

Every conversion returns ``(value, fits)``: the typed value (NULL when the text
does not convert) and a flag that is true when the text is NULL or converts.
All of it is built from Spark SQL built-ins, so it stays in generated code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import textforms

INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
FLOAT_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:infinity|inf)|(?i:nan))\s*$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
TIMESTAMPTZ_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"([+-][0-9]{2}(:?[0-9]{2})?(:?[0-9]{2})?|Z)$"
)
# The boolean spellings the database accepts on input.
TRUE_WORDS = ["t", "true", "y", "yes", "on", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "off", "0"]

_LEN_TYPE = re.compile(r"^(character varying|varchar|character|char|bpchar)\s*\((\d+)\)$")
_NUMERIC_TYPE = re.compile(r"^(numeric|decimal)\s*\((\d+)\s*(?:,\s*(\d+))?\)$")


@dataclass(frozen=True)
class ColumnType:
    """A destination column type: the database's name and its Spark form."""

    type_text: str
    spark_type: str
    length_limit: int | None = None
    enum_labels: tuple[str, ...] | None = None


def column_type(type_text: str, enum_labels=None) -> ColumnType:
    """Map a database type name to its Spark type string."""
    t = type_text.strip().lower()
    labels = tuple(enum_labels) if enum_labels else None
    if labels:
        return ColumnType(type_text, "string", enum_labels=labels)
    if t.endswith("[]"):
        return ColumnType(type_text, "array<string>")
    m = _LEN_TYPE.match(t)
    if m:
        return ColumnType(type_text, "string", length_limit=int(m.group(2)))
    m = _NUMERIC_TYPE.match(t)
    if m:
        p, s = int(m.group(2)), int(m.group(3) or 0)
        if p <= 38:
            return ColumnType(type_text, f"decimal({p},{s})")
        return ColumnType(type_text, "string")
    simple = {
        "bigint": "bigint", "int8": "bigint",
        "integer": "int", "int": "int", "int4": "int",
        "smallint": "smallint", "int2": "smallint",
        "double precision": "double", "float8": "double", "float": "double",
        "real": "float", "float4": "float",
        "boolean": "boolean", "bool": "boolean",
        "date": "date",
        "timestamp without time zone": "timestamp_ntz", "timestamp": "timestamp_ntz",
        "timestamp with time zone": "timestamp", "timestamptz": "timestamp",
        "bytea": "binary",
        "interval": "struct<months:int,days:int,micros:bigint>",
        "daterange": "struct<lower:date,upper:date,lower_inc:boolean,upper_inc:boolean,empty:boolean>",
        "char": "string", "character": "string", "bpchar": "string",
        "character varying": "string", "varchar": "string", "text": "string",
        "json": "string", "jsonb": "string", "uuid": "string",
    }
    return ColumnType(type_text, simple.get(t, "string"))


def _guarded(v: Column, pattern: str, value: Column) -> tuple[Column, Column]:
    ok_text = v.rlike(pattern)
    out = F.when(ok_text, value)
    return out, v.isNull() | out.isNotNull()


def convert(v: Column, ctype: ColumnType) -> tuple[Column, Column]:
    """Convert field text ``v`` to ``ctype``; returns ``(value, fits)``."""
    t = ctype.type_text.strip().lower()
    st = ctype.spark_type
    if ctype.enum_labels:
        out = F.when(v.isin(*ctype.enum_labels), v)
        return out, v.isNull() | out.isNotNull()
    if ctype.length_limit is not None:
        fits = v.isNull() | (F.char_length(v) <= ctype.length_limit)
        return F.when(fits, v), fits
    if st in ("bigint", "int", "smallint"):
        return _guarded(v, INT_TEXT, F.trim(v).try_cast(st))
    if st.startswith("decimal"):
        value, fits = _guarded(v, NUMERIC_TEXT, F.trim(v).try_cast(st))
        # Rounding to the scale would change the value, so digits beyond it do not fit.
        exact = F.coalesce(value == F.trim(v).try_cast("decimal(38,18)"), F.lit(True))
        return F.when(exact, value), fits & exact
    if st in ("double", "float"):
        return _guarded(v, FLOAT_TEXT, F.trim(v).try_cast(st))
    if st == "boolean":
        w = F.lower(F.trim(v))
        out = F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))
        return out, v.isNull() | out.isNotNull()
    if st == "date":
        return _guarded(v, DATE_TEXT, v.try_cast("date"))
    if st == "timestamp_ntz":
        return _guarded(v, TIMESTAMP_TEXT, v.try_cast("timestamp_ntz"))
    if st == "timestamp":
        return _guarded(v, TIMESTAMPTZ_TEXT, v.try_cast("timestamp"))
    if st == "binary":
        return textforms.bytea(v)
    if st.startswith("struct<months"):
        return textforms.interval(v)
    if t == "daterange":
        return textforms.date_range(v)
    if st == "array<string>":
        return textforms.text_array(v)
    if t in ("json", "jsonb"):
        fits = v.isNull() | F.try_parse_json(v).isNotNull()
        return F.when(fits, v), fits
    return v, F.lit(True)
