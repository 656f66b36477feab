"""Write exports for users and downstream tools. Each export atomically replaces the previous one."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from etalage.functions.text import empty_to_null, null_to_empty
from etalage.operators.ordering import row_index_in_partition
from etalage.sources.named_files import FileEnvelope, write_named_files
from etalage.sources.versions import VersionedFolder

BOM = "\N{BYTE ORDER MARK}"

# Keeps each file small enough to open in a spreadsheet and to read back in a single task.
_RECORDS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_export(rows: DataFrame, location: str) -> str:
    """Export ``rows`` as spreadsheet-compatible CSV files and return the output folder.

    Every file is UTF-8 and starts with a BOM and the header. Null, '' and NaN are written as empty fields.
    """
    with VersionedFolder(rows.sparkSession, location).replacing() as folder:
        write_csv_files(rows, folder)
    return folder


def write_csv_files(rows: DataFrame, folder: str) -> None:
    """Write the files of a CSV export into a new ``folder``."""
    first_column, *other_columns = rows.columns
    # Spark's writer has no BOM option, so prepend the BOM to the first column name, which starts every file.
    rows_with_bom = rows.replace(float("nan"), None).toDF(
        BOM + first_column, *other_columns
    )
    rows_with_bom.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_csv_export(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame | None:
    """Read the latest ``write_csv_export`` output at ``location``, or return None if there is none."""
    folder = VersionedFolder(spark, location).current_folder()
    if folder is None:
        return None
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        folder, schema
    )


def write_json_export(rows: DataFrame, location: str) -> str:
    """Export ``rows`` as one JSON array of objects per file and return the output folder.

    Spark's built-in writer produces JSON Lines instead.
    """
    file_name = format_string(
        "%03d.json", floor(row_index_in_partition() / _RECORDS_PER_FILE)
    )
    line, envelope = _build_file_layout(rows.columns, "json")
    with VersionedFolder(rows.sparkSession, location).replacing() as folder:
        write_named_files(
            rows.select(file_name.alias("file_name"), line.alias("line")),
            folder,
            envelope,
            per_task=True,
        )
    return folder


def write_named_exports(
    rows: DataFrame, order_by: Sequence[str], folder: str, file_format: str
) -> None:
    """Write one 'csv' or 'json' file directly in ``folder`` for each name in the first column of ``rows``.

    Files contain the remaining columns, sorted by ``order_by``. Nulls become empty CSV fields or explicit JSON nulls.
    """
    name_column, *columns = rows.columns
    line, envelope = _build_file_layout(columns, file_format)
    sorted_rows = rows.repartition(name_column).sortWithinPartitions(
        name_column, *order_by
    )
    file_name = concat(name_column, lit(f".{file_format}"))
    write_named_files(
        sorted_rows.select(file_name.alias("file_name"), line.alias("line")),
        folder,
        envelope,
    )


def _build_file_layout(
    columns: Sequence[str], file_format: str
) -> tuple[Column, FileEnvelope]:
    """Return the row serialization expression and the file envelope for ``file_format``."""
    values = [col("`" + column.replace("`", "``") + "`") for column in columns]
    if file_format == "json":
        return to_json(struct(*values), {"ignoreNullFields": "false"}), FileEnvelope(
            "[", ",\n", "]\n"
        )
    header = io.StringIO()
    csv.writer(header).writerow(columns)
    return _format_csv_line(values), FileEnvelope(
        BOM + header.getvalue(), "\r\n", "\r\n"
    )


def _format_csv_line(values: Sequence[Column]) -> Column:
    def format_field(value: Column) -> Column:
        text = null_to_empty(value.cast("string"))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    # Readers skip empty lines, so write a quoted empty field instead.
    return coalesce(
        empty_to_null(concat_ws(",", *map(format_field, values))), lit('""')
    )
