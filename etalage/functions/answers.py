"""Scoring expressions for questionnaire answers."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, nullifzero, when

from etalage.functions.numbers import coerce_numeric

# Five-point Likert scale, ordered from score 1 to score 5.
AGREEMENT_SCALE = [
    "Tout à fait en désaccord",
    "En désaccord",
    "Neutre",
    "D'accord",
    "Tout à fait d'accord",
]

# Range of the overall rating, and the minimum rating for each satisfaction band.
RATING_RANGE = (0, 10)
RATING_BAND_THRESHOLDS = {"Excellent": 9, "Très bon": 7, "Bon": 5, "Passable": 3}
LOWEST_RATING_BAND = "Médiocre"


def satisfaction_band(rating: Column) -> Column:
    """Map an overall rating to its satisfaction band. Null or non-numeric ratings map to the lowest band."""
    score = coerce_numeric(rating)
    matching_bands = [
        when(score >= threshold, band)
        for band, threshold in RATING_BAND_THRESHOLDS.items()
    ]
    return coalesce(*matching_bands, lit(LOWEST_RATING_BAND))


def agreement_score(answer: Column) -> Column:
    """Return a score of 1 to 5 if the answer exactly matches an agreement scale label, otherwise null."""
    return nullifzero(array_position(lit(AGREEMENT_SCALE), answer))
