"""Ingest questionnaire responses, storing valid ones and quarantining the rest with their violations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from etalage import schemas
from etalage.operators.columns import empty_dataframe
from etalage.operators.questionnaire import validate_responses, read_form
from etalage.sources.export_files import read_csv_files
from etalage.sources.form_exports import Dialect, read_form_exports
from etalage.sources.store import publish
from etalage.sources.versions import VersionedFolder


class IntakeResult(NamedTuple):
    """Ingestion outputs. Both hold all original answers and the band; ``quarantine`` also has ``violations``."""

    accepted: DataFrame
    quarantine: DataFrame


def import_responses(
    exports: Sequence[tuple[Dialect, str]], form_fields: DataFrame, location: str
) -> DataFrame:
    """Publish form ``exports``, given as (dialect, file or folder) pairs, as the response table at ``location``."""
    spark = form_fields.sparkSession
    form = read_form(form_fields, empty_dataframe(spark, schemas.RESPONSES))
    files = [(dialect, read_csv_files(spark, path)) for dialect, path in exports]
    return publish(read_form_exports(files, form), location)


def ingest_responses(
    responses: DataFrame, form_fields: DataFrame, location: str
) -> IntakeResult:
    """Validate the responses and write them to a new version of ``location``, partitioned by ``accepted``.

    Both partitions are written by one job and published together, so every response is always in exactly one.
    """
    validated = validate_responses(responses, read_form(form_fields, responses))
    with VersionedFolder(responses.sparkSession, location).replacing() as folder:
        validated.write.partitionBy("accepted").parquet(folder)
    stored = responses.sparkSession.read.schema(validated.schema).parquet(folder)
    return IntakeResult(
        accepted=stored.filter("accepted").drop("accepted", "violations"),
        quarantine=stored.filter(~col("accepted")).drop("accepted"),
    )
