"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Texts are compared in *tiles*: bounded batches from one size band, in which bitmap signatures prune most pairs and
the rest are verified by intersecting sorted arrays. Tiling entire bands would be quadratic, so each band is first
split into *pivot groups*, such that every matching pair shares a group and most texts belong to none:

1. Identical shingle sets are deduplicated, with the smallest ``doc_id`` as their representative (the *leader*).
2. Each text has blocking keys that any match must share (see ``Shingles``). Key frequencies are counted across all
   documents, and each text drops its ``n_spare`` most frequent keys, which typically come from boilerplate.
3. Each remaining key assigns the text to the group of the smallest ``doc_id`` with that key, the *pivot*.
4. A large group is split into tiles that each include the pivot. Only members still outside the group's largest
   component after this pass are compared with all others, so a huge cluster of near-duplicates takes linear work.

When computing components, tiles emit one edge per member instead of every pair, and connected components merges them.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from etalage.llm.frames import readable, materialize_table, with_computed_columns
from etalage.llm.shingles import PROFILE_SCHEMA, Shingles
from etalage.operators.graphs import connected_components
from etalage.operators.keys import (
    SaltedJoin,
    broadcast_if_small,
    first_per_key,
    join_on,
)
from etalage.session import register_pickle_by_value
from etalage.workspace import materialize

register_pickle_by_value(__name__)

_PIVOT_GROUP_KEY = ["band", "pivot"]
_TILE_KEY = [*_PIVOT_GROUP_KEY, "chunk", "other_chunk"]
_ROWS_PER_BATCH = 10_000
_SHINGLES_PER_CHUNK = 1 << 20


class JaccardJoin:
    """A similarity self-join of ``docs``, exposed as ``classes`` or as ``pairs`` of distinct texts plus ``membership``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents match
    when their Jaccard similarity is at least ``threshold``. A tile holds up to two chunks of about ``chunk_rows``
    texts (fewer for long texts); chunk size never affects the result. Pivot groups are computed eagerly.

    A text that is null or has no words has no shingles and matches nothing. Long texts are not truncated. Duplicate
    rows get the same result; different texts with the same id are compared separately, and their matches are
    attributed to that id. A row with a null id matches nothing and has a null component. Other columns are ignored,
    and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        chunk_rows: int = 1024,
    ):
        self._shingles = Shingles(shingle_words, threshold)
        self._chunk_rows = chunk_rows
        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"), readable("text").alias("text")
        )
        profiles = materialize_table(
            with_computed_columns(
                texts, self._shingles.profile, ["text"], PROFILE_SCHEMA
            ).drop("text"),
            "profiles",
        )
        self._copies = SaltedJoin(
            profiles.drop("bands"), ["fingerprint"], by=["doc_id"]
        )
        self._leaders = self._copies.per_key(leader=F.min("doc_id"))
        members = materialize_table(
            _circles(profiles.filter(col("doc_id").isNotNull()), self._leaders),
            "circles",
        )
        candidate_ids = broadcast_if_small(
            members.select(explode(array("doc_id", "pivot")).alias("doc_id")).distinct()
        )
        self._texts = materialize_table(
            texts.join(candidate_ids, "doc_id", "left_semi").distinct(), "circle-texts"
        )
        self._circles = members.groupBy(*_PIVOT_GROUP_KEY).agg(
            _n_chunks(F.count("*"), chunk_rows).alias("n_chunks")
        )
        self._members = join_on(members, self._circles, _PIVOT_GROUP_KEY).withColumn(
            "chunk", _hash_to_chunk("n_chunks")
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        edges = self._roots_in(self._tiles_around_pivots())
        roots = connected_components(edges.select("doc_id", "root"))
        cross_edges = self._roots_in(
            _build_cross_class_tiles(edges, roots, self._chunk_rows)
        )
        if not cross_edges.isEmpty():
            roots = connected_components(
                roots.union(cross_edges.select("doc_id", "root"))
            )
        leaders = self._leaders.join(roots.toDF("leader", "root"), "leader", "left")
        return self._for_each_row(leaders, coalesce("root", "leader"), "component_id")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``leader_id`` (the smallest id with the same shingles)."""
        return self._for_each_row(self._leaders, col("leader"), "leader_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of leaders: ``left_id``, the larger ``right_id``, ``n_shared`` and ``n_united``.

        Exact duplicates are not expanded, but a large cluster of near-duplicates still produces a quadratic number
        of pairs; see ``classes``.
        """
        shingles = self._shingles

        def find_tile_pairs(
            _tile_key: Sequence, ids: Sequence, _roots: Sequence, shingle_sets: Sequence
        ) -> Iterator[tuple]:
            for i, j, n_shared in shingles.links(shingle_sets, np.array(ids)):
                yield *sorted((ids[i], ids[j])), n_shared, len(shingle_sets[i]) + len(
                    shingle_sets[j]
                ) - n_shared

        cross_chunk_tiles = _replicate_to_tiles(
            self._members.withColumn("root", col("doc_id")), col("n_chunks")
        )
        output_cols = ["left_id", "right_id", "n_shared", "n_united"]
        return self._solve(
            self._tiles_around_pivots().unionByName(cross_chunk_tiles),
            find_tile_pairs,
            output_cols,
        ).distinct()

    def _for_each_row(
        self, leaders: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        value = when(is_matchable, value).otherwise(col("doc_id"))
        return self._copies.join(leaders).select(
            "doc_id", "n_shingles", value.alias(output_col)
        )

    def _tiles_around_pivots(self) -> DataFrame:
        """Build one tile per chunk of each pivot group, replicating the pivot to every tile."""
        pivots = self._circles.select(
            *_PIVOT_GROUP_KEY,
            _explode_range(col("n_chunks")),
            col("pivot").alias("doc_id"),
        )
        tiles = self._members.select(*_PIVOT_GROUP_KEY, "chunk", "doc_id").union(pivots)
        return tiles.withColumns({"other_chunk": col("chunk"), "root": col("doc_id")})

    def _roots_in(self, tiles: DataFrame) -> DataFrame:
        """Label each tile member with the smallest ``root`` it is connected to within that tile."""
        shingles = self._shingles

        def find_tile_roots(
            tile_key: Sequence, ids: Sequence, roots: Sequence, shingle_sets: Sequence
        ) -> Iterator[tuple]:
            return (
                (*tile_key, *edge)
                for edge in zip(ids, shingles.merged_roots(shingle_sets, roots))
            )

        return materialize_table(
            self._solve(tiles, find_tile_roots, [*_TILE_KEY, "doc_id", "root"]), "links"
        )

    def _solve(
        self,
        tiles: DataFrame,
        tile_func: Callable[..., Iterator[tuple]],
        output_cols: Sequence[str],
    ) -> DataFrame:
        """Apply ``tile_func`` to each tile and return the integer rows it yields.

        ``tile_func`` receives the tile key and the members' ids, roots and shingle sets, sorted by set size.
        """
        shingles = self._shingles
        arrow_schema = pa.schema([(name, pa.int64()) for name in output_cols])

        def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for *tile_key, doc_id, root, text in zip(*batch.to_pydict().values()):
                    yield tile_key, doc_id, root, shingles.of(text)

        def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for tile_key, tile_members in groupby(iter_members(batches), itemgetter(0)):
                _, ids, roots, shingle_sets = zip(
                    *sorted(tile_members, key=lambda member: len(member[-1]))
                )
                yield from tile_func(tile_key, ids, roots, shingle_sets)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = process_tiles(batches)
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

        tiles_with_text = tiles.join(self._texts, "doc_id").select(
            *_TILE_KEY, "doc_id", "root", "text"
        )
        partitioned = tiles_with_text.repartition(*_TILE_KEY).sortWithinPartitions(
            *_TILE_KEY
        )
        return partitioned.mapInArrow(
            process_batches, ", ".join(f"{name} long" for name in output_cols)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving all columns.

    If several rows share an id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    components = JaccardJoin(docs, shingle_words, threshold).classes()
    root_ids = components.filter(col("doc_id") == col("component_id")).select("doc_id")
    packed = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = first_per_key(packed, ["doc_id"], ["row.text"]).join(
        root_ids, "doc_id", "left_semi"
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _circles(profiles: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the members (``doc_id``) of each pivot group (``band``, ``pivot``), excluding the pivot itself."""
    bands = profiles.select("doc_id", inline("bands"))
    keys = bands.select("doc_id", "band", "n_spare", explode("keys").alias("key"))
    key_counts = keys.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n_holders")
    )
    shared_keys = materialize_table(
        key_counts.filter(col("n_holders") > 1), "shared-keys"
    )
    # Both texts in a matching pair rank their common keys in the same order, so neither drops the rarest one.
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("n_holders"), "key"
    )
    return (
        keys.join(shared_keys, "key")
        .repartition("doc_id")
        .withColumn("rank", row_number().over(frequency_window))
        .filter((col("rank") > col("n_spare")) & (col("pivot") != col("doc_id")))
        .select(*_PIVOT_GROUP_KEY, "doc_id")
        .distinct()
        .join(leaders.select(col("leader").alias("doc_id")), "doc_id", "left_semi")
    )


def _build_cross_class_tiles(
    edges: DataFrame, roots: DataFrame, chunk_rows: int
) -> DataFrame:
    """In multi-tile pivot groups, pair each chunk of members outside the largest component with every other chunk."""
    multi_tile_groups = (
        edges.filter(col("chunk") > 0).select(*_PIVOT_GROUP_KEY).distinct()
    )
    members = join_on(
        edges.filter(col("doc_id") != col("pivot")).drop("root"),
        multi_tile_groups,
        _PIVOT_GROUP_KEY,
        "left_semi",
    )
    members = join_on(members, roots.toDF("doc_id", "root"), ["doc_id"], "left")
    members = materialize(
        members.select(
            *_PIVOT_GROUP_KEY, "doc_id", coalesce("root", "doc_id").alias("root")
        )
    )
    component_sizes = members.groupBy(*_PIVOT_GROUP_KEY, "root").count()
    group_stats = component_sizes.groupBy(*_PIVOT_GROUP_KEY).agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        _n_chunks(F.max("count"), chunk_rows).alias("n_linked"),
        _n_chunks(F.sum("count") - F.max("count"), chunk_rows).alias("n_stray"),
    )
    is_outside_largest = col("root") != col("largest")
    chunk_id = when(is_outside_largest, _hash_to_chunk("n_stray")).otherwise(
        col("n_stray") + _hash_to_chunk("n_linked")
    )
    n_partner_chunks = col("n_stray") + when(
        is_outside_largest, col("n_linked")
    ).otherwise(0)
    members = join_on(members, group_stats.filter(col("n_stray") > 0), _PIVOT_GROUP_KEY)
    return _replicate_to_tiles(members.withColumn("chunk", chunk_id), n_partner_chunks)


def _replicate_to_tiles(members: DataFrame, n_partner_chunks: Column) -> DataFrame:
    """Replicate each member to every tile that pairs its ``chunk`` with another of the first ``n_partner_chunks``."""
    paired = members.withColumn("partner", _explode_range(n_partner_chunks)).filter(
        col("chunk") != col("partner")
    )
    chunk_cols = least("chunk", "partner").alias("chunk"), greatest(
        "chunk", "partner"
    ).alias("other_chunk")
    return paired.select(*_PIVOT_GROUP_KEY, *chunk_cols, "doc_id", "root")


def _n_chunks(n_members: Column, chunk_rows: int) -> Column:
    max_rows_for_band = greatest(_SHINGLES_PER_CHUNK / F.pow(lit(2), "band"), lit(1))
    return ceil(n_members / least(max_rows_for_band, lit(chunk_rows)))


def _hash_to_chunk(n_chunks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_chunks_col))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
