"""Mix sources according to target weights, where a document may belong to several sources.

Document sizes are aggregated by membership *pattern*, the set of sources a document belongs to. A min-cost flow over
these totals determines how much each pattern contributes to each source while minimizing repetition. Each pattern's
documents are then assigned cumulative offsets in a seeded order. This sequence repeats up to the repeat limit, and
each source is allocated an interval of it. Running sums are computed in blocks to spread a large source over all tasks.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from etalage.llm.frames import materialize_table
from etalage.llm.quotas import Source, route_targets, allocate_budget
from etalage.llm.words import WORD_PATTERN
from etalage.operators.columns import create_local_dataframe
from etalage.operators.keys import first_per_key, is_small, join_on
from etalage.operators.ordering import (
    number_rows,
    with_window_measures,
    exclusive_running_sum,
)
from etalage.workspace import materialize

# A source-to-weight mapping, or a function that adds ``weight`` to a DataFrame of ``source`` and ``source_size``.
Weights = Mapping[Source, float] | Callable[[DataFrame], DataFrame]


def cycling_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_unnamed", col("source").isNull())
        numbered = number_rows(flagged, ["is_unnamed", "source"], "place", start=0).rows
        weight = lit(list(map(float, weights)))[col("place") % len(weights)]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def prepare_mix_input(docs: DataFrame) -> DataFrame:
    """Build ``plan_mix`` input from documents with a scalar or array ``source``. Null text counts as no words."""
    source = col("source")
    is_array = docs.select(source).dtypes[0][1].startswith("array")
    size = regexp_count("text", lit(WORD_PATTERN))
    return docs.select(
        "doc_id",
        size.alias("size"),
        (source if is_array else array(source)).alias("sources"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> DataFrame:
    """Compute how many copies of each document in ``docs`` (``doc_id``, ``size``, ``sources``) the mix includes.

    The budget, ``share`` times the total size, is split across sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed; sources without a weight get no
    allocation. Documents are sampled whole, at most ``max_repeats`` times across all sources. A source deviates from
    its target by at most half a document per interval boundary, unless overlapping sources exhaust its documents.

    Returns ``doc_id``, ``size``, ``n_copies``, and ``shares``, which holds ``source``, ``source_size``, ``target``
    and ``n_copies`` for each of the document's sources. The result is deterministic for a given ``seed``, regardless
    of partitioning. The number of sources is unlimited, but overlapping sources are rejected if they produce more
    than ``max_patterns`` patterns.

    Null sizes are treated as 0, and zero-size documents are never sampled. Null is a valid source, but a null or
    empty array means no sources. Every row counts as a document, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    sources = array_sort(
        array_distinct(coalesce(col("sources").cast("array<string>"), array()))
    )
    size = greatest(col("size").cast("long"), lit(0))
    docs = materialize_table(
        docs.select("doc_id", size.alias("size"), sources.alias("sources")), "sizes"
    )
    patterns = materialize(
        docs.groupBy("sources").agg(F.sum("size").alias("pattern_size"))
    )
    arcs = patterns.select("*", posexplode("sources").alias("place", "source"))
    budget = share * patterns.agg(zeroifnull(F.sum("pattern_size"))).first()[0]
    weighted_sources = _with_source_weights(
        arcs.groupBy("source").agg(F.sum("pattern_size").alias("source_size")), weights
    )
    targets = allocate_budget(
        weighted_sources.withColumn("limit", col("source_size") * max_repeats), budget
    )
    plan = _build_source_intervals(
        route_targets(
            arcs,
            targets.select("source", "source_size", "target"),
            max_repeats,
            max_patterns,
        )
    )

    hashed_docs = docs.withColumn("lot", xxhash64(lit(seed), "doc_id"))
    docs_with_offsets = with_window_measures(
        hashed_docs,
        ["sources"],
        ["lot", "doc_id", "size"],
        offset=exclusive_running_sum(col("size")),
    )
    doc_shares = coalesce(transform("stretches", _allocate_copies), array()).alias(
        "shares"
    )
    shares = join_on(docs_with_offsets, plan, ["sources"], "left").select(
        "doc_id", "size", doc_shares
    )
    n_copies = aggregate(
        "shares.n_copies", lit(0).cast("long"), lambda total, count: total + count
    )
    return shares.select("doc_id", "size", n_copies.alias("n_copies"), "shares")


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating documents per ``plan``, keeping all columns and adding a ``copy`` number.

    Rows with the same id, including null, are deduplicated to the row whose text sorts first.
    """
    # Wrapping the id in a struct makes the join null-safe, and lets deduplication and the join share one text shuffle.
    key = struct("doc_id").alias("key")
    copy_counts = (
        plan.filter(col("n_copies") > 0)
        .groupBy(key)
        .agg(F.sum("n_copies").alias("n_copies"))
    )
    deduplicated = first_per_key(
        docs.select(key, struct("*").alias("row")), ["key"], ["row.text"]
    )
    copies = deduplicated.join(copy_counts, "key").select(
        "row", explode(sequence(lit(1), "n_copies")).alias("copy")
    )
    return copies.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(sources)
    rows = [
        {"source": source, "weight": float(weight)}
        for source, weight in weights.items()
    ]
    return join_on(
        sources,
        create_local_dataframe(
            sources.sparkSession, rows, "source string, weight double"
        ),
        ["source"],
        "left",
    )


def _build_source_intervals(allocations: DataFrame) -> DataFrame:
    """Collect each pattern's per-source offset intervals, with a broadcast hint if the measured size is small."""
    allocations = materialize(allocations)
    intervals = sort_array(
        collect_list(struct("place", "source", "source_size", "target", "start", "end"))
    )
    plan = allocations.groupBy("sources", "pattern_size").agg(
        intervals.alias("stretches")
    )
    return plan.hint("broadcast" if is_small(allocations) else "merge")


def _allocate_copies(stretch: Column) -> Column:
    """Allocate to a source the document copies whose midpoints fall within its interval, ``stretch``."""
    midpoint = col("offset") + shiftright("size", 1)

    def count_copies_before(position: Column) -> Column:
        return call_function(
            "div", position - midpoint + col("pattern_size") - 1, col("pattern_size")
        )

    n_copies = when(
        col("size") > 0,
        count_copies_before(stretch["end"]) - count_copies_before(stretch["start"]),
    ).otherwise(0)
    source_fields = [
        stretch[name].alias(name) for name in ("source", "source_size", "target")
    ]
    return struct(*source_fields, n_copies.alias("n_copies"))
