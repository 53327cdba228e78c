"""Finding personal data, and the words around it that give it away.

Addresses and numbers are found by their form.  Taking them out is not enough
where a word occurs almost only in documents that hold one of them: who knows
that word can look up the rest.  How much a word tells about an entity is
measured over all documents as the share of the entity's information that the
two have in common.  Words above a threshold are taken out as well, wherever
they stand in a document that holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.key_filter import column_test, key_filter
from tableferry.llm.textscan import firsts, mix, row_of, summed, text_slices, word_hashes, word_spans
from tableferry.llm.workspace import written

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
DIGIT = re.compile("[0-9]")
#: Words for the corpus counts: letters of any script, without digits and ASCII punctuation.
WORD = re.compile("[A-Za-z\x80-\U0010ffff]+")
LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
#: The share of an entity's information that a word may tell.
DISCLOSED = 0.8
ODD = np.uint64(0x9E3779B97F4A7C15)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first: from each @ outwards, so that no text is scanned for their first part."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        width = 64
        while (head := text[max(done, at - width) : at]) and not head.strip(LOCAL) and at - width > done:
            width *= 4
        start = at - len(head) + len(head.rstrip(LOCAL))
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = "".join(c for c in found if "0" <= c <= "9")
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and then by start."""
    found = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        found += [(kind, *m.span()) for kind, form in NUMBERS.items() for m in form.finditer(text) if valid(kind, m[0])]
    return found


def hashes_of(words: list[str]) -> np.ndarray:
    """The hashes that the corpus counts use."""
    parts = [w.encode() for w in words]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    return word_hashes(np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends, lower=True).view(np.int64)


def words_outside(text: str, spans: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """Whole words that touch none of the spans."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return (m for m in WORD.finditer(text) if covered.find(1, *m.span()) < 0)


def row_key() -> Column:
    """Tells rows apart by id and text, so that repeated rows are one."""
    return F.xxhash64("doc_id", "text")


SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN_LISTS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan_entities(docs: DataFrame) -> DataFrame:
    """Base spans of each document, its hashed entities and, if it has any, its hashed words outside them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = pa.list_(pa.int64())
        for batch in batches:
            spans, entities, terms = [], [], []
            for text in batch.column("text").to_pylist():
                found = spans_of(text or "")
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
                entities.append(np.unique(hashes_of([f"{kind}:{text[start:end]}" for kind, start, end in found])))
                terms.append(np.unique(hashes_of(list({m[0] for m in words_outside(text, found)} if found else []))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(spans, SPAN_LISTS), pa.array(entities, hashed), pa.array(terms, hashed)], names=["doc_id", "key", "spans", "entities", "terms"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"), "text")
    return rows.mapInArrow(scan, f"doc_id bigint, key bigint, spans {SPANS}, entities array<bigint>, terms array<bigint>")


def count_terms(docs: DataFrame) -> DataFrame:
    """(term, n): in how many rows each word occurs, summed for each block of rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, data, offsets in text_slices(batch):
                starts, ends, bounds = word_spans(data, offsets, LETTERS)
                words = word_hashes(data, starts, ends, lower=True)
                inside = mix(words + row_of(bounds).astype(np.uint64) * ODD)
                order = np.argsort(inside)
                parts.append(np.unique(words[order[firsts(inside[order])]], return_counts=True))
            if parts:
                terms, n = summed(np.concatenate([t for t, _ in parts]), np.concatenate([c for _, c in parts]))
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n.astype(np.int64))], names=["term", "n"])

    return docs.select("text").mapInArrow(scan, "term bigint, n bigint")


def disclosing_terms(docs: DataFrame, scanned: DataFrame, share: float = DISCLOSED) -> DataFrame:
    """(key, terms): each document's words that tell at least ``share`` of the information of an entity in it.

    With N rows, an entity in e of them carries log2(N / e) bits.  A word in t
    rows, b of them with the entity, tells log2(b * N / (e * t)) of these.  One
    row alone is no evidence, so b is 2 or more.  As b is at most e, a word in
    more than e * (N / e) ** (1 - share) rows tells too little, and is not paired.
    """
    rows = float(max(1, scanned.count()))
    held = scanned.where(F.size("entities") > 0).select("key", "entities", "terms").dropDuplicates(["key"])
    entities = held.select("key", F.explode("entities").alias("entity"))
    entities = written(entities.join(entities.groupBy("entity").agg(F.count("*").alias("of_entity")).where("of_entity > 1"), "entity"), "entity-rows")
    # The small margin keeps rounding from dropping a word at the limit.
    most = 1.000001 * F.col("of_entity") * F.pow(rows / F.col("of_entity"), F.lit(1 - share))
    limits = entities.groupBy("key").agg(F.max(most).alias("most"))
    words = held.join(limits, "key").select("key", "most", F.explode("terms").alias("term"))
    counts = count_terms(docs).groupBy("term").agg(F.sum("n").alias("of_term")).where("of_term > 1")
    words = written(words.join(counts, "term").where(F.col("of_term") <= F.col("most")).select("key", "term", "of_term"), "term-rows")
    pairs = written(entities.join(words, "key").where(F.col("of_term") <= most), "entity-terms")
    told = F.log2(F.col("both") * rows / (F.col("of_entity") * F.col("of_term")))
    both = pairs.groupBy("entity", "term", "of_entity", "of_term").agg(F.count("*").alias("both")).where("both > 1")
    disclosing = both.where((told > 0) & (told >= share * F.log2(rows / F.col("of_entity")))).select("entity", "term")
    return pairs.join(disclosing, ["entity", "term"], "left_semi").groupBy("key").agg(F.collect_set("term").alias("terms"))


def with_terms(rows: DataFrame, told: DataFrame, key: str) -> DataFrame:
    """The rows, each with its disclosing words.

    Even a short list of words is joined by a shuffle.  What filters the rows and
    what reads the words then run in different tasks; in one, each would hold a
    Python worker, and these stay for the rest of the session.
    """
    return rows.join(told.hint("merge"), key, "left")


def spans_with_terms(text: str | None, terms: list[int] | None) -> list[tuple[str, int, int]]:
    """Base spans of a text, then every place of the words whose hashes are in ``terms``."""
    found = spans_of(text or "")
    if terms:
        words = list(words_outside(text, found))
        hit = np.isin(hashes_of([m[0] for m in words]), terms)
        found += [("term", *words[k].span()) for k in np.flatnonzero(hit)]
    return found


def find_personal_data(docs: DataFrame, share: float = DISCLOSED) -> DataFrame:
    """(doc_id, key, spans) for every document: base spans and disclosing terms.

    ``spans`` holds (kind, start, end) in code points, ends exclusive, ordered by
    kind (email, ip, card, phone, term) and start.  A null or empty text has
    none.  Repeated rows have the same spans; what occurs in them alone is no
    evidence.  Only texts with disclosing words are moved.
    """
    scanned = written(scan_entities(docs), "entities")
    told = written(disclosing_terms(docs, scanned, share), "told-terms")
    listed = column_test(key_filter(told))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans_with_terms(*row)] for row in zip(batch.column("text").to_pylist(), batch.column("terms").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(spans, SPAN_LISTS)], names=["doc_id", "key", "spans"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"), "text").where(listed("key"))
    located = with_terms(texts, told, "key").select("doc_id", "key", "text", "terms").mapInArrow(locate, f"doc_id bigint, key bigint, spans {SPANS}")
    return scanned.where(~listed("key")).select("doc_id", "key", "spans").union(located)


def without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; of overlapping spans, the first names both."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame, share: float = DISCLOSED) -> DataFrame:
    """The documents with personal data generalised to its kind, such as ``<EMAIL>``; all other columns stay.

    Addresses and numbers are found and replaced where the texts are; only texts
    with disclosing words are moved, to meet the list of these words.
    """
    told = written(disclosing_terms(docs, written(scan_entities(docs), "entities"), share), "told-terms")
    listed, columns = key_filter(told), docs.columns

    def redacted(batch: pa.RecordBatch, terms: list[list[int] | None]) -> pa.RecordBatch:
        at = batch.schema.get_field_index("text")
        texts = [without(text, spans) if (spans := spans_with_terms(text, of)) else text for text, of in zip(batch.column("text").to_pylist(), terms, strict=True)]
        return batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type)).select(columns)

    def replace_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (redacted(batch, batch.column("found_terms").to_pylist()) for batch in batches)

    def replace_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.filter(pa.array(~listed(batch.column("found_key").to_numpy())))
            yield redacted(others, [None] * others.num_rows)

    keyed, told = docs.withColumn("found_key", row_key()), told.select(F.col("key").alias("found_key"), F.col("terms").alias("found_terms"))
    moved = with_terms(keyed.where(column_test(listed)("found_key")), told, "found_key")
    return keyed.mapInArrow(replace_others, docs.schema).union(moved.mapInArrow(replace_listed, docs.schema))
