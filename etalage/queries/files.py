"""Queries that read and write export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from etalage import schemas
from etalage.operators import export_records
from etalage.sources.export_files import read_export_files
from etalage.sources.exports import read_csv_export, write_csv_export
from etalage.sources.tables import read_table
from etalage.workspace import working_folder


def _read_raw_exports(
    spark: SparkSession, data_dir: str, with_empty: bool = False
) -> DataFrame:
    return export_records.select_raw_exports(
        read_export_files(spark, data_dir, with_empty)
    )


def raw_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw CSV and JSON export with its record and column counts, or its read error."""
    return export_records.build_export_catalog(
        _read_raw_exports(spark, data_dir, with_empty=True)
    )


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the readable raw CSV exports as an unmodified string."""
    return export_records.extract_cells(
        _read_raw_exports(spark, data_dir).filter(col("file_format") == "csv")
    ).drop("n_rows")


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value of the readable raw JSON exports as a string."""
    return export_records.extract_cells(
        _read_raw_exports(spark, data_dir).filter(col("file_format") == "json")
    ).drop("n_rows")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 records of each readable raw export, with the file's total record count."""
    return export_records.extract_cells(
        _read_raw_exports(spark, data_dir), export_records.PREVIEW_RECORDS
    )


def clean_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate ads across all raw vehicle exports, regardless of their schema."""
    return export_records.clean_vehicle_exports(_read_raw_exports(spark, data_dir))


def clean_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean vehicle exports as typed records, tolerating manual edits."""
    files = export_records.select_clean_exports(read_export_files(spark, data_dir))
    return export_records.parse_typed_records(files, schemas.CLEAN_VEHICLES)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored books as CSV for spreadsheets, and read the files back."""
    output_dir = working_folder(spark, "book-export")
    write_csv_export(
        read_table(spark, data_dir, schemas.BOOKS).select(*schemas.CLEAN_BOOKS.names),
        output_dir,
    )
    return read_csv_export(spark, output_dir, schemas.CLEAN_BOOKS)
