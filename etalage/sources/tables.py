"""Locate and read input tables.

A data folder stores each table as ``<name>.parquet`` (a file or folder) or as a versioned table ``<name>``.
"""

from pyspark.sql import DataFrame, SparkSession

from etalage import schemas
from etalage.operators.columns import empty_dataframe
from etalage.sources.filesystem import FileSystem
from etalage.sources.versions import Version, VersionedFolder

_TABLE_SCHEMAS = {
    "crawl_targets": schemas.CRAWL_TARGETS,
    "listing_pages": schemas.FETCHES,
    "detail_pages": schemas.FETCHES,
    "http_answers": schemas.HTTP_RESPONSES,
    "pages": schemas.WEB_PAGES,
    "raw_books": schemas.RAW_BOOKS,
    "raw_vehicles": schemas.RAW_VEHICLES,
    "export_files": schemas.EXPORT_FILES,
    "form_responses": schemas.RESPONSES,
    "form_fields": schemas.FORM_FIELDS,
    schemas.BOOKS: schemas.STORED_BOOKS,
    schemas.VEHICLES: schemas.STORED_VEHICLES,
    schemas.RUN_LOG: schemas.STORED_RUNS,
}


def find_table(spark: SparkSession, data_dir: str, name: str) -> Version | None:
    """Return a ``Version`` with the data paths of table ``name``, or None if it isn't in ``data_dir``."""
    fs = FileSystem(spark, data_dir)
    location = fs.qualified(f"{data_dir}/{name}")
    if (
        fs.exists(location)
        and (latest := VersionedFolder(spark, location).latest()).number
    ):
        return latest
    return (
        Version(folders=[f"{location}.parquet"])
        if fs.exists(f"{location}.parquet")
        else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` using its declared schema."""
    version = find_table(spark, data_dir, name)
    if version is None:
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    schema = _TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema).parquet(*version.folders)
        if version.folders
        else empty_dataframe(spark, schema)
    )


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive per-row work uses every core.

    Large scans already have more partitions than cores and are not shuffled.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() <= parallelism
        else scan
    )
