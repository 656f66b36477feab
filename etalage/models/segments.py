"""Cluster ads into market segments by year, mileage and price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    exp,
    floor,
    lit,
    ln,
    stddev_pop,
    struct,
)

from etalage.functions.vehicles import is_plausible_mileage
from etalage.workspace import materialize

DEFAULT_NUM_SEGMENTS = 6

# Both in standard deviations: the grid cell width, and the centre movement below which k-means stops.
_CELL_WIDTH = 0.2
_CONVERGENCE_TOLERANCE = 0.02

_FEATURE_COLUMNS = ("_year", "_mileage", "_log_price")

Centres = list[list[float]]


def segment_ads(
    ads: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Assign a ``segment``, numbered by ascending price, to each ad with a year, a plausible mileage and a price.

    Year, mileage and log price are standardised and clustered with k-means. Training runs on the weighted means
    of small grid cells, whose count barely grows with the table size. Fewer than ``num_segments`` segments are
    returned only if there are fewer distinct points.
    """
    is_valid = (
        col("annee").isNotNull()
        & is_plausible_mileage(col("kilometrage"))
        & (col("prix") > 0)
    )
    valid_df = ads.filter(is_valid).select("id", "annee", "kilometrage", "prix")
    points = _with_standardized_features(valid_df)
    cell = array(*[floor(col(name) / _CELL_WIDTH) for name in _FEATURE_COLUMNS]).alias(
        "cell"
    )
    cell_mean = array_to_vector(array(*map(avg, _FEATURE_COLUMNS))).alias("features")
    cells = materialize(points.groupBy(cell).agg(cell_mean, count("*").alias("n_ads")))
    if cells.count() < 2:
        return valid_df.withColumn("segment", lit(1).cast("long"))

    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="n_ads",
        maxIter=50,
        tol=_CONVERGENCE_TOLERANCE,
    ).fit(cells)
    centres = _reseed_empty_clusters(
        points, [centre.tolist() for centre in model.clusterCenters()], num_segments
    )
    return _assign_to_nearest_centre(points, centres).select(
        *valid_df.columns, "segment"
    )


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and centre, using the geometric mean for the price."""
    return segmented_df.groupBy("segment").agg(
        count("*").alias("n_ads"),
        avg("annee").alias("annee"),
        avg("kilometrage").alias("kilometrage"),
        exp(avg(ln("prix"))).alias("prix"),
    )


def _with_standardized_features(ads: DataFrame) -> DataFrame:
    """Add the three feature columns, scaled to zero mean and unit variance. Constant features are set to 0."""
    features = [col("annee"), col("kilometrage"), ln("prix")]
    stats = ads.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return ads.withColumns(dict(zip(_FEATURE_COLUMNS, scaled)))


def _assign_to_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the squared ``distance`` to the nearest centre, and that centre's 1-based index as ``segment``."""
    distances = [
        sum((col(name) - coord) ** 2 for name, coord in zip(_FEATURE_COLUMNS, centre))
        for centre in centres
    ]
    return (
        points.withColumn("distances", array(*distances))
        .withColumn("distance", array_min("distances"))
        .withColumn("segment", array_position("distances", col("distance")))
    )


def _reseed_empty_clusters(
    points: DataFrame, centres: Centres, num_segments: int
) -> Centres:
    """Return centres of non-empty clusters, ordered by mean log price.

    K-means can leave a cluster empty. Its centre is then replaced by the point furthest from its nearest centre.
    """
    while True:
        cluster_stats = (
            _assign_to_nearest_centre(points, centres)
            .groupBy("segment")
            .agg(avg("_log_price").alias("price"), F.max("distance").alias("reach"))
            .collect()
        )
        non_empty = [
            centres[row.segment - 1]
            for row in sorted(cluster_stats, key=lambda row: (row.price, row.segment))
        ]
        if len(non_empty) == num_segments or not any(
            row.reach for row in cluster_stats
        ):
            return non_empty
        furthest_point = (
            _assign_to_nearest_centre(points, non_empty)
            .orderBy(desc("distance"))
            .select(*_FEATURE_COLUMNS)
            .first()
        )
        centres = [*non_empty, list(furthest_point)]
