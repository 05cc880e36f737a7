"""Build a training data mixture from raw documents in five stages.

Each stage consumes the full output of the previous one. The first four preserve the input columns,
and the last adds each document's position in the mixture. Every stage accepts empty input and
passes through columns that are not part of the `documents` schema.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sensorweir.llm.dataflow import materialize
from sensorweir.llm.decontamination import decontaminate
from sensorweir.llm.language_id import fit_language_model, filter_by_language
from sensorweir.llm.mixing import sort_in_training_order, mix_sources
from sensorweir.llm.secret_scan import redact_secrets
from sensorweir.llm.simhash import drop_near_duplicates
from sensorweir.llm.tables import read_corpus_table
from sensorweir.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mainly in a language learned from the corpus's own `lang` labels.

    Texts that are null, empty or contain no letters are dropped. Rows with a null `lang` are still
    classified by their text. If no row is labeled, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Clusters are connected components of SimHashes within Hamming distance 2. Null and empty texts
    form one cluster. A null ID is kept only if its cluster has no non-null ID.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with `[REDACTED]` and update `n_chars`. No rows are dropped."""
    return redact_secrets(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources, weighted by the square root of their size, and sort in training order.

    The total row count is preserved: large sources are downsampled and small ones are repeated.
    Null is treated as a separate source.
    """
    return sort_in_training_order(mix_sources(docs, size_exponent=0.5))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the mixture")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.out_dir
    )
