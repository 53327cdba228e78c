"""Ready-made jobs over a folder of Parquet tables: ``job(spark, folder)``.

Each applies one operator to a whole table with its production settings and
returns one row for each document (or piece, or neighbour), with digests in
place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import session
from tableferry.llm import language_model, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, repeated_text, token_files, toxicity, vector_clusters, vector_search, word_runs, workspace

END_ID = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    workspace.ready_workers(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def crc_share(of_id: str, parts: int):
    """crc32 of an id's text, modulo ``parts``: a split that any tool can repeat."""
    return F.crc32(F.col(of_id).cast("string").cast("binary")) % parts


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document, evaluate the quality rules and apply the current policy."""
    ledger = quality_rules.evaluate_rules(documents(spark, folder))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("web-1").alias("kept"), "failed")


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2 and 1 in turn, share 150% of the words, and repeat twice at most."""
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (F.col("place") % 3 + 1).cast("int"))
    mixed = mixing.mix_sources(documents(spark, folder), weight, budget=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read every document back from them."""
    out = session.job_folder(spark, "token-files")
    files = token_files.write_token_files(documents(spark, folder), f"{out}/data", tokenizer_file("word_bpe_49k.json"), END_ID)
    files.write.parquet(f"{out}/files")
    read = token_files.read_token_files(spark.read.parquet(f"{out}/files"))
    return read.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn document quality from four fifths of the labels and score every document."""
    docs, held_out = documents(spark, folder), crc_share("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(docs.select("doc_id", "text"), quality_model.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    workspace.ready_workers(spark)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("id") % 50 == 0), count=5)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens at even cost."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), END_ID, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose pairs of neighbouring words are at least 80% the same."""
    groups = near_duplicates.group_near_duplicates(documents(spark, folder), width=2, percent=80)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Learn language models from nine tenths of the documents and score all of them."""
    docs, held_out = documents(spark, folder), crc_share("doc_id", 10) == 0
    scored = language_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Locate addresses, numbers and the words that give them away in every document."""
    found = personal_data.find_personal_data(documents(spark, folder))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(of, personal_data.KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Take every string of 100 bytes that occurs earlier out of all documents."""
    found = repeated_text.find_repeats(documents(spark, folder), depth=100)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256", "spans")


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all vectors of 64 components into eight clusters by ten rounds of Lloyd's algorithm on integers."""
    workspace.ready_workers(spark)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    groups = vector_clusters.cluster_vectors(vectors, width=64, clusters=8, rounds=10, seed="3")
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return groups.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn toxicity from two thirds of the labels and score every document."""
    docs, held_out = documents(spark, folder), crc_share("doc_id", 3) == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def summarise_word_runs(docs: DataFrame) -> DataFrame:
    """Count each document's periodic runs of words, describe the longest, and digest all of them and what is left without repeats."""
    workspace.ready_workers(docs.sparkSession)
    found = word_runs.find_word_runs(docs)
    # Greatest length first, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    found = found.withColumn("longest", longest)
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
