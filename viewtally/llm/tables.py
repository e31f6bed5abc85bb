"""Readers for the corpus tables. They use the stored schema, which may have more columns than an operator needs."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.sources.tables import table_path
from viewtally.storage import size_in_bytes

ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any additional ``columns`` from the documents table.

    A single file no larger than a row group would be read by one task, so it is repartitioned to use all cores.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )
    if (
        size_in_bytes(spark, table_path(data_dir, "documents")) <= ROW_GROUP_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id", "text")
    return docs
