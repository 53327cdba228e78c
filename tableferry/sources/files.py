"""Landed files: readers for the external-table formats, with rejects.

A files DataFrame has one row per file: ``path``, ``modified_at``, ``content``
(bytes), the shape of Spark's ``binaryFile`` source (see :func:`binary_files`).
Files are split into records and fields inside Spark with built-in functions,
so each record keeps its file and position, which rejection logs need.  Only
gzip decompression runs in Python (an Arrow-batched pandas UDF), because Spark
has no built-in for it on a binary column.

Formats:

* ``csv`` in the database's export format (comma, double quotes) or an
  external table's own delimiter and quote, records ending LF, CR or CRLF, a
  quoted field may span lines;
* ``text``: tab-separated, ``\\N`` for NULL, backslash escapes, one record per
  LF-ended line, in a declared encoding such as LATIN1;
* fixed width: one width per column, lines ending CRLF;
* custom records: split on a multi-byte record delimiter.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.records import NULL_MARK
from ..functions.types import column_type, convert

RECORD_END = r"(?:\r\n|\r|\n|$)"


def binary_files(spark: SparkSession, paths) -> DataFrame:
    """Read files with Spark's ``binaryFile`` source into the files shape used here."""
    return (spark.read.format("binaryFile").load(paths)
            .select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
                    "content"))


def latest_versions(files: DataFrame) -> DataFrame:
    """The folder as it stands: per path only the version with the latest ``modified_at``."""
    return files.groupBy("path").agg(F.max_by(F.struct(*files.columns), "modified_at").alias("f")).select("f.*")


def first_versions(files: DataFrame) -> DataFrame:
    """Per path only its first version (the earliest ``modified_at``)."""
    return files.groupBy("path").agg(F.min_by(F.struct(*files.columns), "modified_at").alias("f")).select("f.*")


def under(files: DataFrame, prefixes) -> DataFrame:
    cond = None
    for p in prefixes:
        c = F.startswith(F.col("path"), F.lit(p))
        cond = c if cond is None else cond | c
    return files.filter(cond)


def glob_regex(pattern: str) -> str:
    """A location glob (``*`` within one folder level) as an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matching(files: DataFrame, globs) -> DataFrame:
    cond = None
    for g in globs:
        c = F.col("path").rlike(glob_regex(g))
        cond = c if cond is None else cond | c
    return files.filter(cond)


def gunzip_udf():
    """A pandas UDF that gzip-decompresses ``content`` where ``flag`` is true.

    It runs one Arrow batch of files at a time.  Spark evaluates a Python UDF
    for every row before a surrounding CASE, so the choice is made inside.  The
    function is built here (not at module level) so it is shipped to the
    workers by value and needs only pandas and gzip there.
    """
    series = pd.Series

    def gunzip_when(flag, content):
        import gzip as gz

        return series([gz.decompress(b) if f and b is not None else b for f, b in zip(flag, content)])

    gunzip_when.__annotations__ = {"flag": series, "content": series, "return": series}
    return pandas_udf(gunzip_when, "binary")


def decompressed(files: DataFrame) -> DataFrame:
    """Replace ``content`` of ``.gz`` files by its gzip-decompressed bytes."""
    gz = F.endswith(F.col("path"), F.lit(".gz"))
    return files.withColumn("content", gunzip_udf()(gz, F.col("content")))


def file_text(files: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Add ``text``: the file content decoded from ``encoding`` (LATIN1 maps byte to code point)."""
    enc = {"LATIN1": "ISO-8859-1", "UTF8": "UTF-8"}.get(encoding.upper(), encoding)
    return files.withColumn("text", F.decode(F.col("content"), enc))


def quoted_record_pattern(quote: str = '"') -> str:
    """A record: runs of non-quote, non-line-end characters and whole quoted sections.

    Written with possessive quantifiers and one loop per quoted section, so long
    records cannot exhaust the regex stack.
    """
    q = re.escape(quote)
    return f"([^{q}\\r\\n]*+(?:{q}[^{q}]*+{q}[^{q}\\r\\n]*+)*+){RECORD_END}"


def split_records(text: Column, pattern: str) -> Column:
    """Records of a file text (without line ends); the empty tail after the last line end is dropped."""
    parts = F.regexp_extract_all(text, F.lit(pattern), 1)
    n = F.size(parts)
    last_empty = (n > 0) & (F.element_at(parts, -1) == "")
    return F.when(last_empty, F.slice(parts, 1, n - 1)).otherwise(parts)


def records_of(files: DataFrame, pattern: str) -> DataFrame:
    """``(path, line_no, rec)`` per record, ``line_no`` counting from 1 within the file."""
    return files.select("path", F.posexplode(split_records(F.col("text"), pattern)).alias("pos", "rec")) \
        .select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "rec")


def lines_of(files: DataFrame, sep: str = "\n") -> DataFrame:
    """``(path, line_no, line)`` per ``sep``-ended line; a final line without ``sep`` counts too."""
    parts = F.split(F.col("text"), re.escape(sep), -1)
    n = F.size(parts)
    trimmed = F.when((n > 0) & (F.element_at(parts, -1) == ""), F.slice(parts, 1, n - 1)).otherwise(parts)
    return files.select("path", F.posexplode(trimmed).alias("pos", "line")) \
        .select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def delimited_fields(rec: Column, n: int, sep: str, quote: str, escape: str) -> tuple[Column, Column]:
    """Split a quoted delimited record into ``n`` field texts plus its field count.

    The count is taken from the record with quoted sections removed, so
    delimiters inside quotes do not count.
    """
    q = re.escape(quote)
    bare = F.regexp_replace(rec, f"{q}[^{q}]*{q}", "")
    count = F.length(bare) - F.length(F.regexp_replace(bare, re.escape(sep), "")) + F.lit(1)
    balanced = F.instr(bare, quote) == 0
    schema = ", ".join(f"f{i} string" for i in range(1, n + 1))
    parsed = F.from_csv(rec, schema, {"sep": sep, "quote": quote, "escape": escape, "nullValue": NULL_MARK,
                                      "mode": "PERMISSIVE"})
    return parsed, F.when(balanced, count).otherwise(F.lit(-1))


def typed(fields: list[Column], columns: list[tuple[str, str]]) -> tuple[list[Column], Column]:
    """Convert field texts to ``(name, type_text)`` columns; returns values and an all-fit flag."""
    values, ok = [], F.lit(True)
    for f, (name, type_text) in zip(fields, columns):
        v, fits = convert(f, column_type(type_text))
        values.append(v.alias(name))
        ok = ok & fits
    return values, ok


USAGE_CSV_COLUMNS = [("id", "bigint"), ("year", "integer"), ("month", "integer"), ("acct_id", "bigint"),
                     ("amount", "numeric(12,2)"), ("units", "double precision"), ("status", "text"),
                     ("recorded_at", "timestamp without time zone"), ("note", "text")]


def parse_export_csv(files: DataFrame, columns, sep: str = ",", quote: str = '"', escape: str = '"',
                     encoding: str = "UTF-8") -> DataFrame:
    """Records of export-format CSV files, typed, with ``_ok`` false for rejected records."""
    recs = records_of(file_text(files, encoding), quoted_record_pattern(quote))
    parsed, count = delimited_fields(F.col("rec"), len(columns), sep, quote, escape)
    values, ok = typed([parsed[f"f{i}"] for i in range(1, len(columns) + 1)], columns)
    return recs.select("path", "line_no", "rec", *values, ((count == len(columns)) & ok).alias("_ok"))


def import_csv_streams(spark: SparkSession, folder: str, prefix: str = "file:///landing/usage_csv/") -> DataFrame:
    """Typed rows of the export-format CSV files in a landing folder (latest version per path)."""
    from .snapshot import Snapshot

    files = latest_versions(under(Snapshot(spark, folder).table("landed_files"), [prefix]))
    rows = parse_export_csv(files, USAGE_CSV_COLUMNS)
    return rows.filter("_ok").select(*[n for n, _ in USAGE_CSV_COLUMNS])


def unescape_text_field(v: Column) -> Column:
    """TEXT-format field: ``\\N`` is NULL; ``\\n``, ``\\r``, ``\\t``, ``\\\\`` become LF, CR, TAB, backslash.

    Escapes are read from left to right, so ``\\\\n`` is a backslash and an
    ``n``; any other escaped character stands for itself.
    """
    def plain(part: Column) -> Column:
        escaped = F.substring(part, 2, 1)
        control = F.when(escaped == "n", "\n").when(escaped == "r", "\r").when(escaped == "t", "\t").otherwise(escaped)
        return F.when(F.startswith(part, F.lit("\\")) & (F.length(part) > 1), control).otherwise(part)

    parts = F.regexp_extract_all(v, F.lit(r"(?s)(\\.|[^\\]+|\\)"), 1)
    text = F.when(F.contains(v, F.lit("\\")), F.array_join(F.transform(parts, plain), "")).otherwise(v)
    return F.when(v == "\\N", F.lit(None).cast("string")).otherwise(text)


USAGE_TEXT_COLUMNS = [("id", "bigint"), ("acct_id", "bigint"), ("amount", "numeric(12,2)"), ("note", "text")]
USAGE_TEXT_PREFIXES = ("file:///landing/usage_text/", "hdfs://nn.cluster.test/landing/usage_text/")


def parse_text_format(files: DataFrame, columns, sep: str = "\t", encoding: str = "LATIN1") -> DataFrame:
    """Lines of TEXT-format files, typed, with ``_ok`` false for rejected lines."""
    lines = lines_of(file_text(files, encoding))
    parts = F.split(F.col("line"), re.escape(sep), -1)
    fields = [unescape_text_field(F.get(parts, i)) for i in range(len(columns))]
    values, ok = typed(fields, columns)
    return lines.select("path", "line_no", "line", *values, ((F.size(parts) == len(columns)) & ok).alias("_ok"))


def import_text_format(spark: SparkSession, folder: str, prefixes=USAGE_TEXT_PREFIXES,
                       root: str | None = None) -> DataFrame:
    """Typed rows of TEXT-format files (tab, ``\\N``, backslash escapes, LATIN1).

    The parsed lines are stored under ``root``; its table ``line_counts`` holds
    each file's lines and rejected lines.
    """
    from .. import session
    from .snapshot import Snapshot

    files = latest_versions(under(Snapshot(spark, folder).table("landed_files"), list(prefixes)))
    out = root or session.job_folder(spark, "import_text_format")
    parse_text_format(files, USAGE_TEXT_COLUMNS).write.parquet(f"{out}/lines")
    rows = spark.read.parquet(f"{out}/lines")
    rows.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("_ok")).alias("rejected")) \
        .write.parquet(f"{out}/line_counts")
    return rows.filter("_ok").select(*[n for n, _ in USAGE_TEXT_COLUMNS])


EVENT_COLUMNS = [("acct_id", "bigint"), ("kind", "text"), ("at", "timestamp without time zone")]


def parse_custom_records(files: DataFrame, delimiter: str, columns, encoding: str = "UTF-8") -> DataFrame:
    """Records split on a multi-byte delimiter; fields split on the first ``len(columns)-1`` commas."""
    text = file_text(files, encoding)
    parts = F.split(F.col("text"), re.escape(delimiter), -1)
    recs = text.select("path", F.posexplode(parts).alias("pos", "rec")).filter(F.col("rec") != "")
    n = len(columns)
    pat = "(?s)^" + ",".join(["([^,]*)"] * (n - 1) + ["(.*)"]) + "$"
    fields = [F.regexp_extract(F.col("rec"), pat, i) for i in range(1, n + 1)]
    fields = [F.when(F.col("rec").rlike(pat), F.nullif(f, F.lit(""))) for f in fields]
    values, ok = typed(fields, columns)
    return recs.select("path", (F.col("pos") + 1).alias("rec_no"), "rec", *values,
                       (F.col("rec").rlike(pat) & ok).alias("_ok"))


def import_custom_delimited(spark: SparkSession, folder: str, prefix: str = "file:///landing/events/",
                            delimiter: str = "~|~") -> DataFrame:
    """Typed rows of files whose records are separated by a multi-byte delimiter."""
    from .snapshot import Snapshot

    files = latest_versions(under(Snapshot(spark, folder).table("landed_files"), [prefix]))
    rows = parse_custom_records(files, delimiter, EVENT_COLUMNS)
    return rows.filter("_ok").select(*[n for n, _ in EVENT_COLUMNS])


METER_COLUMNS = [("meter_id", "bigint"), ("reading", "numeric(10,3)"), ("read_at", "timestamp without time zone")]


def parse_fixed_width(files: DataFrame, widths: list[int], columns, line_end: str = "\r\n",
                      encoding: str = "UTF-8") -> DataFrame:
    """Lines cut into fields by character widths; each field trimmed, empty is NULL."""
    lines = lines_of(file_text(files, encoding), sep=line_end)
    fields, start = [], 1
    for w in widths:
        f = F.trim(F.substring(F.col("line"), start, w))
        fields.append(F.nullif(f, F.lit("")))
        start += w
    values, ok = typed(fields, columns)
    return lines.select("path", "line_no", "line", *values, ok.alias("_ok"))


def import_fixed_width(spark: SparkSession, folder: str, table=("billing", "ext", "meter_fixed")) -> DataFrame:
    """Typed rows of fixed-width files, widths taken from the external table's spec."""
    from .snapshot import Snapshot

    snap = Snapshot(spark, folder)
    rel = snap.source.by_name(*table)
    spec = rel.ext
    cols = [(a.name, a.type_text) for a in snap.source.columns(rel.rel_id)]
    files = latest_versions(matching(snap.table("landed_files"), spec["locations"]))
    rows = parse_fixed_width(files, list(spec["widths"]), cols)
    return rows.filter("_ok").select(*[n for n, _ in cols])


def external_rows(snap, table) -> tuple[DataFrame, list[tuple[str, str]], dict]:
    """Records of a readable CSV external table's files, typed, with ``_ok`` per line."""
    rel = snap.source.by_name(*table)
    spec = rel.ext
    cols = [(a.name, a.type_text) for a in snap.source.columns(rel.rel_id)]
    files = decompressed(latest_versions(matching(snap.table("landed_files"), spec["locations"])))
    quote = spec.get("quote") or '"'
    escape = spec.get("escape") or quote
    rows = parse_export_csv(files, cols, sep=spec.get("delimiter") or ",", quote=quote, escape=escape,
                            encoding=spec.get("encoding") or "UTF-8")
    return rows, cols, spec


def read_external_table(spark: SparkSession, folder: str, table=("billing", "ext", "tariff_feed")) -> DataFrame:
    """Accepted rows of an external table, read by its declared format options (gzip by extension)."""
    from .snapshot import Snapshot

    rows, cols, _ = external_rows(Snapshot(spark, folder), table)
    return rows.filter("_ok").select(*[n for n, _ in cols])


def transcode_lines(files: DataFrame, encoding: str) -> DataFrame:
    """``(path, line_no, line)``: LF-ended lines decoded from ``encoding`` into Spark (UTF-8) strings."""
    return lines_of(file_text(files, encoding))


def reject_limit_exceeded(rejected: int, total: int, limit: int | None, unit: str | None) -> bool:
    """Whether rejects exceed an external table's limit (ROWS, or PERCENT of lines read)."""
    if limit is None:
        return False
    if (unit or "ROWS").upper() == "PERCENT":
        return rejected * 100 > limit * total
    return rejected > limit


def load_with_reject_limit(spark: SparkSession, folder: str, table=("billing", "ext", "tariff_feed"),
                           root: str | None = None) -> DataFrame:
    """Load an external table, logging malformed lines; abort the load when rejects exceed the limit.

    The lines are parsed once and cached as a checkpoint in the shared folder;
    the error log is always written, the accepted rows only when the limit holds.
    The table ``<name>__loads`` reports the decision with the counts behind it.
    """
    from .. import session
    from ..plans.warehouse import Warehouse
    from .snapshot import Snapshot

    snap = Snapshot(spark, folder)
    rows, cols, spec = external_rows(snap, table)
    wh = Warehouse(spark, root or session.job_folder(spark, "load_with_reject_limit"))
    session.shared_root(spark)
    parsed = rows.checkpoint(eager=True)
    totals = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_ok")).alias("bad")).first()
    log_key = (table[0], table[1], f"{table[2]}__errors")
    errors = parsed.filter(~F.col("_ok")).select("path", "line_no", F.col("rec").alias("raw_line"))
    wh.publish(1, wh.stage(1, log_key, errors))
    exceeded = reject_limit_exceeded(totals["bad"], totals["n"], spec.get("reject_limit"), spec.get("reject_unit"))
    if not exceeded:
        wh.publish(1, wh.stage(1, tuple(table), parsed.filter("_ok").select(*[n for n, _ in cols])))
    decision = spark.createDataFrame([(totals["n"], totals["bad"], "aborted" if exceeded else "loaded")],
                                     "lines bigint, rejected bigint, status string")
    wh.publish(1, wh.stage(1, (table[0], table[1], f"{table[2]}__loads"), decision))
    return wh.read(log_key).select("path", F.col("line_no").cast("bigint"), "raw_line")


def parsed_external_lines(files: DataFrame, columns, spec: dict) -> DataFrame:
    """``path``, ``line_no``, ``raw_line``, typed values and ``_ok``, by an external table's format options."""
    encoding = spec.get("encoding") or "UTF-8"
    if spec.get("widths"):
        rows = parse_fixed_width(files, list(spec["widths"]), columns, encoding=encoding)
    elif spec.get("record_delimiter"):
        rows = parse_custom_records(files, spec["record_delimiter"], columns, encoding).withColumnRenamed("rec_no", "line_no")
    elif spec["format"] == "text":
        rows = parse_text_format(files, columns, sep=spec.get("delimiter") or "\t", encoding=encoding)
    else:
        quote = spec.get("quote") or '"'
        rows = parse_export_csv(files, columns, spec.get("delimiter") or ",", quote, spec.get("escape") or quote, encoding)
    raw = "rec" if "rec" in rows.columns else "line"
    return rows.select("path", F.col("line_no").cast("bigint").alias("line_no"), F.col(raw).alias("raw_line"), "_ok",
                       F.struct(*[n for n, _ in columns]).alias("row"))


def load_external_tables(spark: SparkSession, folder: str, schema=("billing", "ext"), target: str = "feeds",
                         root: str | None = None) -> DataFrame:
    """Load a schema's readable external tables into ordinary tables, each within its own reject limit.

    A table with more rejects than its limit, or with any when it has none,
    stays empty; the others load.  Rejected lines are always written, to
    ``<name>__errors``.
    """
    from .. import session
    from ..plans.destination import spark_schema
    from ..plans.warehouse import Warehouse
    from .snapshot import Snapshot

    snap = Snapshot(spark, folder)
    cat = snap.source
    base = root or session.job_folder(spark, "load_external_tables")
    wh = Warehouse(spark, base)
    wh.create_namespace((schema[0], target))
    tables = sorted((r for r in cat.relations.values() if r.full_name[:2] == tuple(schema) and r.ext and not r.ext["writable"]),
                    key=lambda r: r.rel_id)

    def load(rel):
        attributes = cat.columns(rel.rel_id)
        chosen = latest_versions(matching(snap.table("landed_files"), rel.ext["locations"]))
        lines = session.cut(parsed_external_lines(decompressed(chosen), [(a.name, a.type_text) for a in attributes], rel.ext))
        n, rejected = lines.agg(F.count(F.lit(1)), F.count_if(~F.col("_ok"))).first()
        n_files = matching(snap.table("landed_files"), rel.ext["locations"]).select("path").distinct().count()
        key = (schema[0], target, rel.name)
        wh.create(key, spark_schema(attributes))
        errors = lines.filter(~F.col("_ok")).select("path", "line_no", "raw_line")
        wh.publish(1, wh.stage(1, (*key[:2], f"{rel.name}__errors"), errors))
        limit = rel.ext["reject_limit"] or 0
        aborted = reject_limit_exceeded(rejected, n, limit, rel.ext["reject_unit"])
        wh.publish(1, wh.stage(1, key, lines.filter(F.col("_ok") & F.lit(not aborted)).select("row.*")))
        return rel.name, n_files, n - rejected, rejected, "aborted" if aborted else "loaded", wh.read(key).count()

    return spark.createDataFrame(session.run_concurrently(load, tables), "table_name string, files bigint, accepted bigint, "
                                                                        "rejected bigint, status string, rows_after bigint")


def transcode_latin1(spark: SparkSession, folder: str, prefixes=USAGE_TEXT_PREFIXES, encoding: str = "LATIN1",
                     root: str | None = None) -> DataFrame:
    """Convert text files from their declared encoding to UTF-8, line by line, characters unchanged.

    The converted lines are written as UTF-8 text files, one folder per source
    file, and the lines are returned with their file and 1-based line number.
    """
    from .. import session
    from .snapshot import Snapshot

    files = latest_versions(under(Snapshot(spark, folder).table("landed_files"), list(prefixes)))
    lines = transcode_lines(files, encoding)
    out = root or session.job_folder(spark, "transcode_latin1")
    # The hash keeps paths apart that differ only in replaced characters.
    name = F.concat(F.regexp_replace("path", "[^A-Za-z0-9._-]", "_"), F.lit("-"), F.lower(F.hex(F.xxhash64("path"))))
    (lines.withColumn("file", name)
     .repartition("file").sortWithinPartitions("file", "line_no")
     .select("file", "line").write.partitionBy("file").text(f"{out}/utf8"))
    return lines
