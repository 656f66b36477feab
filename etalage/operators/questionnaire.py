"""Validation and aggregation of questionnaire responses based on the form definition."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from etalage import schemas
from etalage.functions.answers import (
    RATING_BAND_THRESHOLDS,
    RATING_RANGE,
    agreement_score,
    satisfaction_band,
)
from etalage.functions.text import is_blank
from etalage.operators.columns import create_local_dataframe
from etalage.operators.keys import first_per_key

BAND_COLUMN = "niveau_satisfaction"

# Answer values that count as a reported problem and as a recommendation, respectively.
_HAD_PROBLEMS_ANSWER = "Oui"
_RECOMMEND_ANSWERS = ["Oui, sans hésiter", "Oui, probablement"]

_METADATA_COLUMNS = ("response_id", "submitted_at")


class Question(NamedTuple):
    """A form field. ``is_list`` marks multi-select questions; ``is_follow_up`` marks conditional questions."""

    field_name: str
    is_required: bool
    choices: list[str] | None
    asked_if_field: str | None
    asked_if_value: str | None
    is_list: bool
    is_follow_up: bool

    def is_missing(self) -> Column:
        """Return whether the answer is null, an empty list or blank text."""
        answer = col(self.field_name)
        return (
            zeroifnull(array_size(answer)) == 0
            if self.is_list
            else is_blank(answer.cast("string"))
        )

    def is_outside_choices(self) -> Column:
        """Return whether the answer, or any selected option, is not one of the allowed choices."""
        answer = col(self.field_name)
        if self.is_list:
            return size(array_except(answer, lit(self.choices))) > 0
        return ~answer.cast("string").isin(self.choices)


class ValidationRule(NamedTuple):
    """A validation rule for a form field. The ``broken`` predicate is true for responses that violate it."""

    field_name: str
    name: str
    broken: Column


def read_form(form_fields: DataFrame, responses: DataFrame) -> list[Question]:
    """Return the questions matching an answer column of ``responses``, collecting at most one row per column."""
    answer_types = {
        field.name: field.dataType
        for field in responses.schema
        if field.name not in _METADATA_COLUMNS
    }
    field_definitions = form_fields.filter(
        col("field_name").isin(list(answer_types))
    ).select(
        "field_name",
        "is_required",
        array_distinct(array_compact("choices")),
        "asked_if_field",
        "asked_if_value",
    )
    return [
        Question(
            *row,
            isinstance(answer_types[row.field_name], ArrayType),
            row.asked_if_field in answer_types
        )
        for row in field_definitions.collect()
    ]


def build_answer_rules(form: list[Question]) -> list[ValidationRule]:
    """Build rules for mandatory answers ('required'), allowed choices ('domain') and rating bounds ('range')."""
    rules = [ValidationRule("rating", "range", ~col("rating").between(*RATING_RANGE))]
    for question in form:
        is_missing = question.is_missing()
        if question.is_required and question.asked_if_field is None:
            rules.append(ValidationRule(question.field_name, "required", is_missing))
        if question.choices is not None:
            rules.append(
                ValidationRule(
                    question.field_name,
                    "domain",
                    question.is_outside_choices() & ~is_missing,
                )
            )
    return rules


def build_skip_logic_rules(form: list[Question]) -> list[ValidationRule]:
    """Build rules that flag unexpected ('not_asked') and missing mandatory ('required_follow_up') follow-up answers."""
    rules = []
    for question in form:
        if question.is_follow_up:
            trigger = col(question.asked_if_field).cast("string") == lit(
                question.asked_if_value
            )
            is_asked = coalesce(trigger, lit(False))
            is_missing = question.is_missing()
            rules.append(
                ValidationRule(
                    question.field_name, "not_asked", ~is_asked & ~is_missing
                )
            )
            if question.is_required:
                rules.append(
                    ValidationRule(
                        question.field_name, "required_follow_up", is_asked & is_missing
                    )
                )
    return rules


def violations(rules: list[ValidationRule]) -> Column:
    """Return an array of (``field_name``, ``rule``) structs for the rules a response violates."""
    checks = [
        when(rule.broken, struct(lit(rule.field_name), lit(rule.name)))
        for rule in rules
    ]
    return array_compact(
        array(*checks).cast("array<struct<field_name: string, rule: string>>")
    )


def find_violations(responses: DataFrame, rules: list[ValidationRule]) -> DataFrame:
    """Return one row per response and violated rule. Only the violations are shuffled for deduplication."""
    return responses.select("response_id", inline(violations(rules))).distinct()


def with_satisfaction_band(responses: DataFrame) -> DataFrame:
    """Add or overwrite the satisfaction band. Responses without a rating column pass through unchanged."""
    if "rating" not in responses.columns:
        return responses
    return responses.withColumn(BAND_COLUMN, satisfaction_band(col("rating")))


def validate_responses(responses: DataFrame, form: list[Question]) -> DataFrame:
    """Deduplicate responses and add their satisfaction band, ``violations`` and ``accepted`` flag."""
    validated = responses.withColumn(
        "violations",
        violations(build_answer_rules(form) + build_skip_logic_rules(form)),
    )
    deduplicated = first_per_key(validated, ["response_id"], ["submitted_at"])
    return with_satisfaction_band(deduplicated).withColumn(
        "accepted", size("violations") == 0
    )


def compute_answer_distribution(
    responses: DataFrame, form: list[Question]
) -> DataFrame:
    """Compute each choice's count and share per closed question, among responses with at least one valid choice."""
    closed_questions = [question for question in form if question.choices]
    schema = "field_name string, choices array<string>"
    questions = create_local_dataframe(
        responses.sparkSession,
        [question._asdict() for question in closed_questions],
        schema,
    )

    answers = [
        struct(
            lit(question.field_name),
            (col if question.is_list else array)(question.field_name).cast(
                "array<string>"
            ),
        )
        for question in closed_questions
    ]
    answer_counts = (
        responses.select(
            "response_id", *[question.field_name for question in closed_questions]
        )
        .distinct()
        .select(
            inline(
                array(*answers).cast(
                    "array<struct<field_name: string, given: array<string>>>"
                )
            )
        )
        .groupBy("field_name", "given")
        .count()
    )

    def count_responses(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    # Add a placeholder row per question so its choices appear even if there are no responses.
    return (
        answer_counts.unionByName(
            questions.select("field_name"), allowMissingColumns=True
        )
        .join(broadcast(questions), "field_name")
        .withColumn("choice", explode("choices"))
        .groupBy("field_name", "choice")
        .agg(
            count_responses(array_contains("given", col("choice"))).alias("n_chosen"),
            count_responses(arrays_overlap("given", "choices")).alias("n_answered"),
        )
        .withColumn("share", try_divide("n_chosen", "n_answered"))
    )


def aggregate_satisfaction_by_segment(valid_responses: DataFrame) -> DataFrame:
    """Compute mean rating and agreement, and excellent-rating, problem and recommendation rates per role and device."""

    def mean_agreement(questions: list[str]) -> Column:
        scores = [agreement_score(col(name)) for name in questions]
        return try_divide(
            sum(F.sum(zeroifnull(score)) for score in scores), sum(map(count, scores))
        )

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return valid_responses.groupBy("role", "appareil").agg(
        count("*").alias("n_responses"),
        avg("rating").alias("mean_rating"),
        mean_agreement(schemas.INTERFACE_QUESTIONS).alias("interface_score"),
        mean_agreement(schemas.FUNCTION_QUESTIONS).alias("function_score"),
        share(col("rating") >= RATING_BAND_THRESHOLDS["Excellent"]).alias(
            "excellent_share"
        ),
        share(col("problemes") == _HAD_PROBLEMS_ANSWER).alias("problem_share"),
        share(col("recommandation").isin(_RECOMMEND_ANSWERS)).alias("recommend_share"),
    )
