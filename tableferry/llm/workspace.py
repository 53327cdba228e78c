"""Intermediate tables in the session's shared folder, and code for the executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tableferry import session


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor recomputes nothing before this point, and Spark knows the table's
    real size when it plans joins.
    """
    spark = df.sparkSession
    path = session.job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Texts that Spark hands to a Python worker at a time; both sides hold several copies of them.
BATCH_BYTES = 1 << 22
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ready_workers(spark: SparkSession) -> None:
    """Prepare a session for functions that run in Python workers.

    Long texts then reach them 4 MB at a time, unless the session has a limit
    of its own; Spark's default is 64 MB.
    """
    ship_code(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, f"{BATCH_BYTES}b")


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, as ``--py-files`` does.

    Functions that run in Python workers are found there even where the package
    is not installed.
    """
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(application)
