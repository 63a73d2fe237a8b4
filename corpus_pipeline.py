"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but
the last preserve the input schema. The first stage drops null and empty texts, and the second
drops duplicate rows. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchledger.llm import queries
from touchledger.llm.decontamination import drop_contaminated
from touchledger.llm.jaccard_join import jaccard_join
from touchledger.llm.mixing import cycling_weights, mix_sources
from touchledger.llm.packing import pack_tokens
from touchledger.llm.quality_rules import drop_rejected, learn_rules
from touchledger.runtime import (
    build_session,
    repartition_small_scan,
    get_checkpoint_dir,
    generate_unique_name,
)
from touchledger.sources.files import Folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from labelled data."""
    labels = queries.read_table(spark, sf_dir, "labels")
    rules = learn_rules(queries.read_documents(spark, sf_dir), labels)
    return drop_rejected(repartition_small_scan(docs, "doc_id"), rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID from each cluster of exact and near duplicates."""
    return jaccard_join(docs).representatives()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) to match the target source weights."""
    return mix_sources(docs, cycling_weights(docs, queries.SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the token IDs into sequences."""
    return pack_tokens(docs, queries.default_vocabulary())


PIPELINE_STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each stage's output as Parquet.

    Output goes to a new directory under ``spark.checkpoint.dir``, unless ``work_dir`` is given.
    Restarting an interrupted run with the same ``work_dir`` skips the completed stages.
    """
    checkpoints = Folder(
        spark,
        work_dir or f"{get_checkpoint_dir(spark)}/{generate_unique_name('corpus')}",
    )
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        attempts = [
            f"{name}/{attempt}" for attempt in checkpoints.matching(f"{name}/attempt_*")
        ]
        output_path = next(
            (path for path in attempts if checkpoints.exists(f"{path}/_SUCCESS")), None
        )
        if output_path is None:
            output_path = f"{name}/{generate_unique_name('attempt')}"
            stage(spark, docs, sf_dir).write.parquet(checkpoints.path(output_path))
        docs = spark.read.parquet(checkpoints.path(output_path))
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument(
        "work_folder", help="where the stages are stored; give it again to resume"
    )
    args = parser.parse_args()
    sequences = run(build_session("corpus pipeline"), args.data, args.work_folder)
    print(
        f"{sequences.count()} sequences in {args.work_folder}/{PIPELINE_STAGES[-1][0]}"
    )


if __name__ == "__main__":
    main()
