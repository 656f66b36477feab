"""Bring a table up to date with the Parquet files that have landed in a folder."""

import argparse

from pyspark.sql import SparkSession

from etalage.streaming.job import MAX_BYTES_PER_BATCH
from etalage.streaming.listings import (
    LatestBooksJob,
    VehicleCleaningJob,
    VehicleExtractionJob,
)
from etalage.streaming.responses import DailySatisfactionJob, SatisfactionBandsJob

_JOBS = {
    "satisfaction-bands": SatisfactionBandsJob,
    "daily-satisfaction": DailySatisfactionJob,
    "vehicle-extraction": VehicleExtractionJob,
    "vehicle-cleaning": VehicleCleaningJob,
    "latest-books": LatestBooksJob,
}


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "--keep-running",
        action="store_true",
        help="wait for more files instead of stopping",
    )
    parser.add_argument("--max-bytes-per-batch", type=int, default=MAX_BYTES_PER_BATCH)
    parser.add_argument(
        "--partitions",
        type=int,
        help="state partitions, fixed at the first start (default: cores)",
    )
    parser.add_argument(
        "--input", required=True, help="folder in which Parquet files land"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table and its checkpoint"
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _JOBS[options.job](spark, options.output)
    input_stream = job.read(options.input, options.max_bytes_per_batch)
    job.start(input_stream, options.keep_running, options.partitions).awaitTermination()
