"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once and leaves one bit for each document, beside the
measurements behind it.  A policy is a versioned set of rules: applying it, or
asking what another policy would keep, compares bits and reads no text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.text_measures import measure_texts

#: SQL conditions under which a document fails; a rule's place is its bit, so new rules go last.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "10 * n_capitals > 4 * word_chars",
    "many_marks": "10 * n_marks > 2 * n_words",
    "stuttering": "10 * n_stuttered > 2 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "mostly_digits": "2 * n_digits > word_chars",
}
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "web-1": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """The ledger: doc_id, measurements and ``failed``, one bit for each failed rule.

    A null or empty text has measurements of 0 and fails ``few_words`` alone.
    Repeated rows each get a row; an empty table gives none.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0).cast("bigint") for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure_texts(docs).withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether no rule of the policy failed."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are counted by bit pattern first, so the rules are compared over a
    few patterns, however many documents there are.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit")) for r in POLICIES[policy])))
    hit = F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)
    alone = F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)
    return patterns.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(F.sum(hit).alias("failed"), F.sum(alone).alias("failed_alone"))
