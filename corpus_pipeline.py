"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, and all but the last return documents with the same columns.
``run`` writes every step's result as Parquet, so a later step never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import session
from tableferry.llm import jobs, mixing, near_duplicates, packing, personal_data, quality_model, workspace

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn quality from the folder's labels and drop documents that score below 0.3."""
    workspace.ready_workers(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(docs, quality_model.train(docs, labels), column="found_quality")
    return scored.where(F.col("found_quality") >= LEAST_QUALITY).drop("found_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents whose runs of five words are at least 80% the same."""
    workspace.ready_workers(spark)
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by their kind."""
    workspace.ready_workers(spark)
    return personal_data.redact(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast("bigint"), F.col("n_chars"))).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources weigh more than their size, none more than twice over."""
    return mixing.repeat_documents(docs, F.pow(F.col("source_size"), F.lit(0.8)), budget=1.5, max_epochs=2.0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 tokens."""
    workspace.ready_workers(spark)
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.END_ID, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", generalise_personal_data),
    ("source mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = session.job_folder(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
