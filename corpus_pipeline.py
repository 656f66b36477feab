"""Build a training mix from raw documents in five stages.

Each stage takes a session, the previous stage's output, and the directory of corpus tables. Its result is
materialized as Parquet in the cluster's shared directory and read back by the next stage, so losing an executor only
recomputes part of one stage. All stages except the last preserve their input columns, regardless of column names.
Null, empty and very long texts are supported, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from etalage.llm.decontamination import drop_contaminated
from etalage.llm.frames import materialize_table
from etalage.llm.jaccard import drop_near_duplicates
from etalage.llm.mixing import plan_mix, prepare_mix_input, apply_mix_plan
from etalage.llm.queries import (
    SOURCE_WEIGHTS,
    TOXIC_FROM,
    learn_corpus_lexicon,
    read_corpus_table,
)
from etalage.llm.secrets import (
    build_training_samples,
    redact_secrets,
    train_secret_model,
)
from etalage.llm.toxicity import score_toxicity
from etalage.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``data_dir``. Rows are scored independently."""
    scored = score_toxicity(
        docs.select("text", struct("*").alias("row")),
        learn_corpus_lexicon(spark, data_dir),
    )
    return scored.filter(col("score") < TOXIC_FROM).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document of each near-duplicate cluster (Jaccard 0.8, five-word shingles).

    Documents with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows that share an id are kept or dropped together."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    model = train_secret_model(build_training_samples(docs))
    redacted = redact_secrets(docs.select("text", struct("*").alias("row")), model)
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the input's total word count, cycling source weights through 1, 2, 3; a null source sorts last.

    A document appears up to three times, numbered by ``copy``. Documents with no words are dropped.
    """
    return apply_mix_plan(docs, plan_mix(prepare_mix_input(docs), SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
