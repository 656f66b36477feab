"""Named queries over a directory of corpus tables. Each query applies one operator to a full table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id,
turn, role, text), each stored at ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    inline_outer,
    length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    zeroifnull,
)

from etalage.llm.chats import format_chats
from etalage.llm.decontamination import find_benchmark_overlaps
from etalage.llm.jaccard import JaccardJoin
from etalage.llm.licenses import find_licenses
from etalage.llm.main_text import extract_main_text
from etalage.llm.mixing import cycling_weights, plan_mix, prepare_mix_input
from etalage.llm.search import quantize, top_inner_products
from etalage.llm.secrets import (
    MODEL_KIND,
    PATTERN_KINDS,
    find_secrets,
    build_training_samples,
    train_secret_model,
)
from etalage.llm.substrings import remove_repeated_passages
from etalage.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from etalage.operators.keys import join_on
from etalage.sources.tables import ensure_min_partitions

SOURCE_WEIGHTS = cycling_weights(1, 2, 3)
TOXIC_FROM = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the corpus labels, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return learn_lexicon(read_corpus_table(spark, data_dir, "documents"), labels)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a hash of regex-matched spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_secrets(docs, train_secret_model(build_training_samples(docs)))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != MODEL_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(MODEL_KIND),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th vector id, after quantizing to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = extract_main_text(
        ensure_min_partitions(
            read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
        )
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    plan = plan_mix(
        prepare_mix_input(read_corpus_table(spark, data_dir, "documents")),
        SOURCE_WEIGHTS,
    )
    source, source_size, target = (
        col("shares")[0][name].alias(name)
        for name in ("source", "source_size", "target")
    )
    n_sampled_words = (col("size") * col("n_copies")).alias("taken")
    return plan.select(
        "doc_id", "size", source_size, target, n_sampled_words, source, "n_copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir), window_words=50)
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license notice with its coverage and span. Documents with no notice get one row of nulls."""
    return find_licenses(_texts(spark, data_dir)).select(
        "doc_id", inline_outer("licenses")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each maximal conversation as ChatML, with its training spans as ``start:end``."""
    chats = format_chats(read_corpus_table(spark, data_dir, "conversations"))
    spans = transform(
        "trained_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return chats.withColumn("trained_spans", array_join(spans, ","))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination for each document and list the matching passages as ``item_id:start:end``."""
    overlaps = find_benchmark_overlaps(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    passages = sort_array(collect_list(struct("start", "end", "item_id")))
    leaks = overlaps.groupBy("doc_id").agg(
        passages.alias("passages"), F.sum("n_windows").alias("n_windows")
    )
    spans = transform(
        "passages",
        lambda passage: concat_ws(":", passage.item_id, passage.start, passage.end),
    )
    return join_on(
        read_corpus_table(spark, data_dir, "documents").select("doc_id"),
        leaks,
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        col("passages").isNotNull().alias("contaminated"),
        zeroifnull("n_windows").alias("n_windows"),
        concat_ws(",", spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        _texts(spark, data_dir), learn_corpus_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    return JaccardJoin(
        _texts(spark, data_dir), shingle_words=4, threshold=0.85
    ).classes()


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
