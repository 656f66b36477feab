"""Queries over the questionnaire's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from etalage.operators import questionnaire
from etalage.plans.intake import ingest_responses
from etalage.sources.tables import read_table
from etalage.workspace import working_folder


def _read_responses_and_form(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[questionnaire.Question]]:
    responses_df = read_table(spark, data_dir, "form_responses")
    return responses_df, questionnaire.read_form(
        read_table(spark, data_dir, "form_fields"), responses_df
    )


def response_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers that are required but missing, not among the allowed choices, or out of range."""
    responses_df, form = _read_responses_and_form(spark, data_dir)
    return questionnaire.find_violations(
        responses_df, questionnaire.build_answer_rules(form)
    )


def skip_logic_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follow-up questions that were answered but not triggered, or triggered and required but unanswered."""
    responses_df, form = _read_responses_and_form(spark, data_dir)
    return questionnaire.find_violations(
        responses_df, questionnaire.build_skip_logic_rules(form)
    )


def response_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid responses, quarantine invalid ones, and return the status of each response."""
    responses_df, form_fields_df = (
        read_table(spark, data_dir, name) for name in ("form_responses", "form_fields")
    )
    result = ingest_responses(
        responses_df, form_fields_df, working_folder(spark, "responses")
    )
    output_columns = ["response_id", "rating", questionnaire.BAND_COLUMN]
    accepted_df = result.accepted.select(
        *output_columns,
        lit(0).cast("long").alias("n_violations"),
        lit(True).alias("accepted")
    )
    return accepted_df.union(
        result.quarantine.select(*output_columns, size("violations"), lit(False))
    )


def satisfaction_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's rating and satisfaction band."""
    ratings_df = (
        read_table(spark, data_dir, "form_responses")
        .select("response_id", "rating")
        .distinct()
    )
    return questionnaire.with_satisfaction_band(ratings_df)


def answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the answer distribution of each single-choice, Likert-scale and multi-select question."""
    return questionnaire.compute_answer_distribution(
        *_read_responses_and_form(spark, data_dir)
    )


def satisfaction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the satisfaction scores of valid responses by role and device."""
    validated_df = questionnaire.validate_responses(
        *_read_responses_and_form(spark, data_dir)
    )
    return questionnaire.aggregate_satisfaction_by_segment(
        validated_df.filter("accepted")
    )
