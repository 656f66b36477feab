"""Record extraction from export files (``file_path``, ``file_bytes``). Parse failures are isolated per file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    arrays_zip,
    col,
    get,
    lit,
    lower,
    posexplode,
    size,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from etalage import schemas
from etalage.functions.numbers import coerce_numeric, parse_whole_number
from etalage.functions.text import empty_to_null
from etalage.operators.cleaning import clean_vehicles
from etalage.operators.ordering import number_rows
from etalage.sources.export_files import parse_files
from etalage.workspace import materialize

PREVIEW_RECORDS = 200

_INFINITY_PATTERN = r"(?i)\A[+-]?inf(inity)?\z"
_PARSERS_BY_TYPE = {
    StringType(): empty_to_null,
    LongType(): parse_whole_number,
    DoubleType(): lambda text: when(
        text.rlike(_INFINITY_PATTERN), text.try_cast("double")
    ).otherwise(coerce_numeric(text)),
    BooleanType(): lambda text: text.try_cast("boolean"),
}


def select_raw_exports(files: DataFrame, folder: str = "raw/") -> DataFrame:
    """Return ``file_name``, ``file_format`` and the raw bytes of the CSV and JSON files directly in ``folder``."""
    name = substr("file_path", lit(len(folder) + 1))
    return files.filter(
        col("file_path").startswith(folder) & name.rlike(r"(?i)\A[^/]*\.(csv|json)\z")
    ).select(
        name.alias("file_name"),
        lower(substring_index(name, ".", -1)).alias("file_format"),
        "file_bytes",
    )


def get_export_bytes(exports: DataFrame, file_name: str) -> bytes:
    """Return the contents of one file from ``select_raw_exports``, for download."""
    row = exports.filter(col("file_name") == file_name).select("file_bytes").first()
    if row is None:
        raise FileNotFoundError(f"no raw export named {file_name}")
    return bytes(row.file_bytes)


def select_clean_exports(files: DataFrame, folder: str = "clean/") -> DataFrame:
    """Select the '.csv' files in ``folder`` and its subfolders."""
    return files.filter(
        col("file_path").startswith(folder) & col("file_path").endswith(".csv")
    )


def build_export_catalog(exports: DataFrame) -> DataFrame:
    """Return one row per raw export, numbered in name order, with its row and column counts or its parse error."""
    metadata = parse_files(exports).select(
        "file_name",
        "file_format",
        col("problem").isNull().alias("readable"),
        array_size("records").cast("long").alias("n_rows"),
        array_size("header").cast("long").alias("n_columns"),
        "problem",
    )
    # Materialize so the files are parsed only once: numbering reads its input twice, first to sample it.
    numbered = number_rows(materialize(metadata), ["file_name"], "file_no").rows
    return numbered.select("file_name", "file_no", *metadata.columns[1:])


def extract_cells(
    exports: DataFrame, limit: int | None = None, keep: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Explode raw exports into one row per cell, with its literal text and the file's total ``n_rows``.

    ``limit`` caps the number of records per file. ``keep`` lists the file-level columns to pass through.
    """
    records = col("records") if limit is None else F.slice("records", 1, limit)
    n_rows = size("records").cast("long").alias("n_rows")
    return (
        parse_files(exports)
        .select(*keep, "header", n_rows, records.alias("records"))
        .select(*keep, "header", "n_rows", posexplode("records").alias("row", "record"))
        .select(
            *keep,
            "row",
            "n_rows",
            posexplode(arrays_zip("header", "record")).alias("column", "pair"),
        )
        .select(
            *keep,
            (col("row").cast("long") + 1).alias("row_no"),
            (col("column").cast("long") + 1).alias("col_no"),
            col("pair.header").alias("column_name"),
            col("pair.record").alias("cell"),
            "n_rows",
        )
    )


def _extract_columns_by_header(
    files: DataFrame,
    file_key: str,
    headers: Mapping[str, str],
    required_header: str | None = None,
) -> DataFrame:
    """Return ``file_key``, ``row_no`` and a text column per ``headers`` entry, using '' if a file lacks the header."""

    def extract_column(name: str) -> Column:
        position = array_position("header", headers[name]).cast("int")
        return (
            when(position == 0, "").otherwise(get("record", position - 1)).alias(name)
        )

    include_file = (
        lit(True)
        if required_header is None
        else array_contains("header", required_header)
    )
    return (
        parse_files(files)
        .select(
            file_key,
            "header",
            posexplode(when(include_file, col("records"))).alias("row", "record"),
        )
        .select(
            file_key,
            (col("row").cast("long") + 1).alias("row_no"),
            *map(extract_column, headers),
        )
    )


def extract_csv_columns(csv_files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return ``file_path``, ``row_no`` and a text column per ``headers`` entry from all readable CSV files."""
    return _extract_columns_by_header(
        csv_files.withColumn("file_format", lit("csv")), "file_path", headers
    )


def parse_typed_records(csv_files: DataFrame, schema: StructType) -> DataFrame:
    """Parse clean CSV exports into the types of ``schema``, matching columns by name.

    Files may have been re-saved from a spreadsheet, so '2011.0' is accepted as an integer. A value that can't be
    converted becomes null and its row is retained.
    """
    records = extract_csv_columns(csv_files, {name: name for name in schema.names})
    return records.withColumns(
        {
            field.name: _PARSERS_BY_TYPE[field.dataType](col(field.name))
            for field in schema
        }
    )


def clean_vehicle_exports(exports: DataFrame) -> DataFrame:
    """Clean the ads from all raw vehicle exports as one batch in file and record order, regardless of layout."""
    raw = _extract_columns_by_header(
        exports,
        "file_name",
        {name: name for name in schemas.VEHICLE_CARD.names},
        "titre_annonce",
    )
    cleaned = clean_vehicles(raw, order_by=["file_name", "row_no"])
    return cleaned.select(
        "file_name",
        "row_no",
        *schemas.drop_fields(schemas.CLEAN_VEHICLES, "page").names,
    )
