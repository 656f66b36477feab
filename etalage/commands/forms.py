"""Import the CSV exports of the questionnaire's hosted versions as the data folder's table form_responses."""

import argparse
import json
from pathlib import Path

from pyspark.sql import SparkSession

from etalage.plans.intake import import_responses
from etalage.sources.form_exports import CODED_DIALECT, build_sheet_dialect
from etalage.sources.tables import read_table


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sheet", help="file or folder exported with question texts and labels"
    )
    parser.add_argument(
        "--questions",
        type=Path,
        help="JSON object from field names to that export's headers",
    )
    parser.add_argument(
        "--coded", help="file or folder exported with field names and codes"
    )
    parser.add_argument(
        "--data", required=True, help="folder with the table form_fields"
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    exports = [(CODED_DIALECT, options.coded)] if options.coded else []
    if options.sheet:
        questions = (
            json.loads(options.questions.read_text("utf-8"))
            if options.questions
            else {}
        )
        exports.append((build_sheet_dialect(questions), options.sheet))
    if not exports:
        raise ValueError("name at least one of --sheet and --coded")
    import_responses(
        exports,
        read_table(spark, options.data, "form_fields"),
        f"{options.data}/form_responses",
    )
