"""Estimate how much each agreement question contributes to the overall rating."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from etalage import schemas
from etalage.functions.answers import RATING_RANGE, agreement_score
from etalage.operators.columns import create_local_dataframe

_QUESTIONS = [*schemas.INTERFACE_QUESTIONS, *schemas.FUNCTION_QUESTIONS]
_TERMS = ["intercept", *_QUESTIONS]
_RESULT_SCHEMA = "term string, coefficient double, n_responses long, r_squared double"


def fit_rating_regression(responses: DataFrame) -> DataFrame:
    """Fit an ordinary least squares regression of the rating on the ten agreement scores.

    Return one row per term, or no rows if the solution is not unique. Only complete responses with an in-range
    rating are used. A single aggregation computes the sums of cross products. These are integers, so the eleven
    normal equations are solved exactly and the singularity check needs no tolerance.
    """
    scores = [agreement_score(col(name)).alias(name) for name in _QUESTIONS]
    valid_df = (
        responses.filter(col("rating").between(*RATING_RANGE))
        .select("response_id", "rating", *scores)
        .dropna()
    )
    columns = [lit(1), *map(col, _QUESTIONS), col("rating")]
    indices = range(len(columns))
    pairs = list(combinations_with_replacement(indices, 2))
    totals = (
        valid_df.distinct()
        .agg(*[F.sum(columns[i] * columns[j]) for i, j in pairs])
        .first()
    )
    cross_products = {pair: Fraction(total or 0) for pair, total in zip(pairs, totals)}
    *equations, rating_products = [
        [cross_products[min(i, j), max(i, j)] for j in indices] for i in indices
    ]

    rows = []
    if coefficients := _solve(equations):
        n_responses = equations[0][0]
        sum_squares = rating_products[-1]
        ss_total = sum_squares - rating_products[0] ** 2 / n_responses
        ss_residual = sum_squares - sum(
            coefficient * product
            for coefficient, product in zip(coefficients, rating_products)
        )
        fit_stats = {
            "n_responses": int(n_responses),
            "r_squared": float(1 - ss_residual / ss_total) if ss_total else None,
        }
        rows = [
            {"term": term, "coefficient": float(value), **fit_stats}
            for term, value in zip(_TERMS, coefficients)
        ]
    return create_local_dataframe(responses.sparkSession, rows, _RESULT_SCHEMA)


def _solve(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations by Gauss-Jordan elimination. Return None on a zero pivot (no unique solution)."""
    for i in range(len(equations)):
        if not equations[i][i]:
            return None
        pivot_row = [value / equations[i][i] for value in equations[i]]
        equations = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in equations
        ]
        equations[i] = pivot_row
    return [row[-1] for row in equations]
