"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the schema of ``docs``. The first stage drops null,
empty and very short texts, and the second drops duplicate rows. Rows with null ids or sources are retained, and an
empty input produces no shards.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from viewtally.llm.decontamination import drop_contaminated
from viewtally.llm.mixing import mix_documents
from viewtally.llm.quality import drop_low_quality
from viewtally.llm.queries import MIXTURE, SHARD_COUNT
from viewtally.llm.sharding import shard_records, write_shards
from viewtally.llm.simhash import drop_near_duplicates
from viewtally.llm.tables import read_corpus_table
from viewtally.session import build_session, new_run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_documents(docs, MIXTURE, with_order=False)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its position within that shard."""
    return shard_records(docs, SHARD_COUNT)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents table.

    Each stage's output is written under ``output_dir`` and read back. ``output_dir`` defaults to a new run directory
    in the shared directory. The final output has one subdirectory per shard.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = f"{output_dir}/{name}"
        if stage is assign_shards:
            write_shards(stage_df, path)
        else:
            stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn stored documents into training shards.")
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run_pipeline(build_session("corpus_pipeline"), args.data_dir, args.output)
