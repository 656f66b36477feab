"""Read export files with unknown and varying schemas.

Spark's CSV and JSON readers expect one schema per folder and can't reject one malformed file while keeping the
rest. Each file is therefore loaded as a row (``file_path``, ``file_bytes``), from a table or from ``read_folder``,
and parsed into its own header and records with Spark's string and JSON functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    max_by,
    md5,
    nullifzero,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    url_decode,
    when,
)

from etalage import schemas
from etalage.functions.text import is_blank
from etalage.operators.columns import with_columns_computed_once
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.sources.exports import BOM
from etalage.sources.filesystem import FileSystem
from etalage.sources.tables import find_table, read_table, ensure_min_partitions
from etalage.sources.versions import DATA_FOLDER_PATTERN, POINTER_GLOB

# CSV dialect: comma delimiter, LF or CRLF line endings, and quotes escaped by doubling inside a quoted field. A quote
# is special only at the start of a field. Possessive quantifiers prevent stack overflows on large files.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_VALID_CSV = rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"

# Captures the text since the previous match and the next numeric JSON value. String literals are skipped.
_JSON_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NEXT_JSON_NUMBER = (
    rf'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_JSON_NUMBER})(?!\s*+:)'
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_export_files(
    spark: SparkSession, data_dir: str, with_empty: bool = False
) -> DataFrame:
    """Read the ``export_files`` table in ``data_dir``, falling back to the folder of the same name."""
    if find_table(spark, data_dir, "export_files"):
        return ensure_min_partitions(read_table(spark, data_dir, "export_files"))
    return read_folder(spark, f"{data_dir}/export_files", with_empty)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file, or all '.csv' files under a folder, with the same columns as ``read_folder``."""
    return read_folder(spark, path).filter(col("file_path").rlike(r"(?i)(\A|\.csv)\z"))


def read_folder(
    spark: SparkSession, folder: str, with_empty: bool = False
) -> DataFrame:
    """Read a folder recursively, one row per file: ``file_path`` (relative), ``modified_at`` and ``file_bytes``.

    For versioned exports, only the current version is returned, with the version folder stripped from its paths.
    Empty files have no records and are included only if ``with_empty`` is set. As usual in Spark, names that start
    with '_' or '.' are ignored.
    """
    root = FileSystem(spark, folder).qualified(folder).rstrip("/")
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files = scan.select(
        _relative_path(col("path"), root), "modificationTime", "content"
    ).toDF(*schemas.EXPORT_FILES.names)
    if with_empty:
        all_paths = _list_input_files(scan).select(
            _relative_path(_decode_uri(col("value")), root).alias("file_path")
        )
        empty_files = all_paths.join(files, "file_path", "left_anti").withColumn(
            "file_bytes", lit(b"")
        )
        files = files.unionByName(empty_files, allowMissingColumns=True)
    return _drop_old_versions(files, root)


def _list_input_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file URIs, including the empty files it skips. The list stays in the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def _drop_old_versions(files: DataFrame, root: str) -> DataFrame:
    """Drop files in data folders that are not referenced by their location's latest pointer file."""
    spark = files.sparkSession
    version_pattern = rf"(?s)\A((?:.*/)?)({DATA_FOLDER_PATTERN})/"
    location, folder = (
        regexp_extract("file_path", version_pattern, group) for group in (1, 2)
    )
    depths = (
        files.filter(folder != "")
        .select(regexp_count(location, lit("/")))
        .distinct()
        .collect()
    )
    pointer_globs = [f"{root}/{'*/' * depth}{POINTER_GLOB}" for (depth,) in depths]
    pointer_globs = list(filter(FileSystem(spark, root).last_matching, pointer_globs))
    if not pointer_globs:
        return files.filter(folder == "")
    pointers = spark.read.schema("number long, folders array<string>").json(
        pointer_globs
    )
    pointer_location = regexp_replace(
        _relative_path(_decode_uri(col("_metadata.file_path")), root),
        r"[^/]+/[^/]+\z",
        "",
    )
    latest = pointers.groupBy(pointer_location.alias("location")).agg(
        max_by("folders", "number").alias("folders")
    )
    current_folders = latest.select(
        "location", explode("folders").alias("folder"), lit(True).alias("is_current")
    )
    keyed_files = files.withColumns({"location": location, "folder": folder})
    return (
        join_on(
            keyed_files,
            broadcast_if_small(current_folders),
            ["location", "folder"],
            "left",
        )
        .filter((col("folder") == "") | col("is_current"))
        .withColumn("file_path", regexp_replace("file_path", version_pattern, "$1"))
        .select(*files.columns)
    )


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _relative_path(path: Column, root: str) -> Column:
    # File listings return 'file:///a', whereas scans return 'file:/a'.
    return substr(regexp_replace(path, "^([^:]+):///", "$1:/"), lit(len(root) + 2))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file according to its ``file_format`` ('csv' or 'json'), adding three columns.

    ``header`` holds the column names. ``records`` holds one array of strings per record, in header order; short
    CSV records are padded with '', and missing or null JSON values are null. ``problem`` holds the error message
    if a file can't be parsed, in which case the other two columns are null.
    """
    text = col("_text")
    is_csv = col("file_format") == "csv"
    lines = col("_lines")
    objects = col("_objects")
    decoded = regexp_replace(
        try_validate_utf8(col("file_bytes").cast("string")), rf"\A{BOM}", ""
    )
    parse_error = (
        when(text.isNull(), "the file is not valid UTF-8")
        .when(is_blank(text), "the file is empty")
        .when(
            ~is_csv,
            when(
                objects.isNull(), "the file is not one complete JSON array of objects"
            ),
        )
        .when(lines.isNull(), "a quote is never closed")
        .when(
            exists(lines, lambda line: size(line) > size("header")),
            "a record is longer than the header",
        )
    )
    is_valid = col("problem").isNull()
    records = when(is_csv, _extract_csv_records(lines, col("header"))).otherwise(
        _extract_json_records(objects, col("header"))
    )
    files = with_columns_computed_once(
        files.withColumn("_text", decoded).withColumn(
            "_marker", when(~is_csv, concat(lit("#"), md5(text)))
        ),
        _lines=when(is_csv, _parse_csv_rows(text)),
        _objects=when(~is_csv, _parse_json_objects(text)),
    )
    files = files.withColumn(
        "header", when(is_csv, get(lines, 0)).otherwise(_extract_json_keys(objects))
    )
    files = with_columns_computed_once(
        with_columns_computed_once(files, problem=parse_error),
        header=when(is_valid, col("header")),
        records=when(is_valid, records),
    )
    return files.drop("_text", "_marker", "_lines", "_objects")


def _parse_csv_rows(text: Column) -> Column:
    """Parse CSV text into an array of fields per row, including the header. Return null on an unclosed quote."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, rf'(?s)"({_QUOTED_TEXT})"(.*)', group)
            for group in (1, 2)
        )
        content = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), content).otherwise(field)

    def split_fields(line: Column) -> Column:
        raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
        return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
            split(line, ",")
        )

    lines = array_remove(regexp_extract_all(text, lit(rf"({_RECORD})(?:\r?\n|\z)")), "")
    return when(text.rlike(_VALID_CSV), transform(lines, split_fields))


def _extract_csv_records(lines: Column, header: Column) -> Column:
    def pad_record(line: Column) -> Column:
        return concat(line, array_repeat(lit(""), size(header) - size(line)))

    return transform(F.slice(lines, 2, size(lines)), pad_record)


def _parse_json_objects(text: Column) -> Column:
    """Parse JSON text into string maps. Return null unless the text is exactly one array of objects."""
    # from_json ignores trailing content, so wrap the text in an array followed by a marker that no file can
    # contain. The marker is parsed as the second element only if the text is exactly one complete value.
    # from_json would also round-trip numbers through a double, so quote each one and delimit it with markers.
    marker = col("_marker")
    escaped = regexp_replace(
        text, lit(_NEXT_JSON_NUMBER), format_string('$1"%s$2%s"', marker, marker)
    )
    wrapped = concat(lit("["), escaped, lit(',[{"end":"'), marker, lit('"}]]'))
    parsed = from_json(
        wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(pair: Column) -> Column:
        objects = get(pair, 0)
        end_marker = try_element_at(get(get(pair, 1), 0), lit("end"))
        return when(
            (end_marker == marker) & forall(objects, lambda item: item.isNotNull()),
            objects,
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def _extract_json_keys(objects: Column) -> Column:
    return sort_array(
        array_distinct(flatten(transform(objects, lambda item: map_keys(item))))
    )


def _extract_json_records(objects: Column, header: Column) -> Column:
    def strip_number_markers(value: Column) -> Column:
        marker, stripped = col("_marker"), value
        for token in (concat(lit('"'), marker), concat(marker, lit('"')), marker):
            stripped = replace(stripped, token)
        return when(value.contains(marker), stripped).otherwise(value)

    def extract_values(item: Column) -> Column:
        # Parsed objects retain duplicate keys, so use the last occurrence.
        def get_last_value(key: Column) -> Column:
            reverse_index = nullifzero(
                array_position(reverse(map_keys(item)), key)
            ).cast("int")
            return try_element_at(map_values(item), -reverse_index)

        return transform(transform(header, get_last_value), strip_number_markers)

    return transform(objects, extract_values)
