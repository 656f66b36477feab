"""Tests for column functions on edge-case inputs, with ANSI mode on and off."""

import random
from datetime import date

import pytest

from etalage.functions import answers, books, dates, labels, numbers, text, vehicles
from etalage.operators.cleaning import split_titles
from etalage.session import overriding
from tests import plain
from tests.helpers import apply_column_function, at, create_df, collect_rows

CASES = {
    numbers.parse_amount: {
        "£51.77": 51.77,
        "£0.00": 0.0,
        "£1,234.50": 1234.5,
        "51,77": 5177.0,
        "-5": 5.0,
        "£.5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(["1.2.3", ".", "", "free", None]),
    },
    numbers.parse_digits: {
        "136\u202f000\xa0km": 136_000,
        "CFA 2 800 000": 2_800_000,
        "0": 0,
        "1.5 km": 15,
        "0" * 30 + "7": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "Négociable", "٣", "", None]),
    },
    numbers.coerce_numeric: {
        " -1.5e2\t": -150.0,
        "7": 7.0,
        **dict.fromkeys(["7f", "1d", "NaN", "Infinity", "£5", "", None]),
    },
    numbers.parse_whole_number: {
        "2011.0": 2011,
        " 2.5e6 ": 2_500_000,
        "+7": 7,
        "-0.0": 0,
        "1200e-2": 12,
        ".5E1": 5,
        "0e99999999999": 0,
        "9007199254740993.0": 9_007_199_254_740_993,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "1500.5",
                "12 000",
                "7f",
                "NaN",
                "1e19",
                "1e99999999999",
                "1." + "0" * 50 + "1",
                "",
                None,
            ]
        ),
    },
    text.strip_text: {
        "\x1c\xa0 a  b\u3000\n": "a  b",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    },
    text.collapse_whitespace: {" a \n\t\x85 b\x1f": "a b", "\u2003": "", None: None},
    text.blank_to_null: {"": None, "nan": None, "NaN": "NaN", " ": " ", None: None},
    text.words: {"L'Été,  2 FOIS": ["l", "été", "2", "fois"], "…": [], None: None},
    books.is_in_stock: {
        **dict.fromkeys(["In stock (3 available)", "IN STOCK", "Not in stock"], True),
        **dict.fromkeys(["Out of stock", "En stock", "in  stock", "", None], False),
    },
    books.rating_token: {
        "star-rating Three": "Three",
        "x\tTwo Five": "Two",
        "three Ones a-One": "",
        "": "",
    },
    books.rating_value: {
        "One": 1,
        "Five": 5,
        **dict.fromkeys(["three", " Three", "", None]),
    },
    vehicles.asking_price: {"CFA 0": None, "000": None, "1 F": 1},
    vehicles.fuel_type: {
        "N/A (Diesel)": "Diesel",
        "1.6 ( Essence ) (x)": "Essence",
        "() (GPL)": "GPL",
        "(a\nb)": "a\nb",
        "( )": "",
        **dict.fromkeys(["()", "Diesel", "(Diesel", None]),
    },
    vehicles.gearbox_label: {
        "\xa0MANUELLE ": "Manuelle",
        "semi-automatique": "Semi-automatique",
        **dict.fromkeys(["auto", "", None], "Non renseignée"),
    },
    answers.satisfaction_band: {
        **dict.fromkeys(["-1", "2", "", "NaN", "ten", None], "Médiocre"),
        **dict.fromkeys(["3", "4"], "Passable"),
        **dict.fromkeys(["5", "6.9"], "Bon"),
        **dict.fromkeys(["7", "8"], "Très bon"),
        **dict.fromkeys(["9", "11"], "Excellent"),
    },
    answers.agreement_score: {
        "Tout à fait en désaccord": 1,
        "D'accord": 4,
        "neutre": None,
        None: None,
    },
}

TITLES = [
    ("2011 Citroen C3", 2011, "Citroen", "C3", True),
    (
        "\xa0 2015\tland  rover Range Rover Evoque ",
        2015,
        "Land Rover",
        "Range Rover Evoque",
        True,
    ),
    ("2015 MERCEDES-BENZ", 2015, "Mercedes-Benz", None, True),
    ("Great Wallaby", None, "Great Wall", "aby", True),
    ("peugeot 2008", None, "peugeot", "2008", True),
    ("2011", 2011, "", None, True),
    ("2011-Kia Rio", 2011, "-Kia", "Rio", True),
    ("2011 2012 Kia", 2011, "2012", "Kia", True),
    ("2011é Kia", None, "2011é", "Kia", True),
    ("2011_Kia", None, "2011_Kia", None, True),
    ("20111 Kia", None, "20111", "Kia", True),
    ("🚗 Kia", None, "🚗", "Kia", True),
    ("1899 Ford T", None, "1899", "Ford T", True),
    ("1949 Ford F1", 1949, "Ford", "F1", False),
    ("1950 Ford F1", 1950, "Ford", "F1", True),
    ("2030 Kia", 2030, "Kia", None, True),
    ("2031 Kia", 2031, "Kia", None, False),
    (" ", None, None, None, True),
    (None, None, None, None, True),
]


@pytest.fixture(params=["true", "false"])
def either_mode(spark, request):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("either_mode")
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_parse_whole_number_matches_exact_decimal_parsing(spark):
    rng = random.Random(1)
    inputs = [
        "".join(rng.choices("0001259.e-+ ", k=rng.randint(1, 7))) for _ in range(5000)
    ]
    assert apply_column_function(spark, numbers.parse_whole_number, inputs) == [
        plain.parse_long(value) for value in inputs
    ]


@pytest.mark.usefixtures("either_mode")
def test_splits_titles_and_validates_years(spark):
    df = create_df(spark, "titre_annonce string", [case[:1] for case in TITLES])
    assert (
        collect_rows(
            split_titles(df).withColumn(
                "kept", vehicles.has_plausible_year(df.titre_annonce)
            )
        )
        == TITLES
    )


def test_labels_round_half_to_even(spark):
    gbp_labels = apply_column_function(
        spark,
        lambda value: labels.format_decimal(value, "£"),
        [0.125, 0.375, 2.675, 1234.5, None],
        "double",
    )
    assert gbp_labels == ["£0.12", "£0.38", "£2.67", "£1234.50", "—"]
    fcfa_labels = apply_column_function(
        spark,
        lambda value: labels.format_integer(value, "FCFA"),
        [3_450_000.5, 999.5, None],
        "double",
    )
    assert fcfa_labels == ["3 450 000 FCFA", "1 000 FCFA", "—"]


def test_is_finite(spark):
    values = [0.0, -1e308, float("nan"), float("inf"), float("-inf"), None]
    assert apply_column_function(spark, numbers.is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_dates_ignore_the_session_time_zone(spark):
    with overriding(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert apply_column_function(
            spark, dates.utc_day, [at(31, hour=23)], "timestamp"
        ) == [date(2025, 1, 31)]
        assert apply_column_function(
            spark, dates.utc_month, [at(31, hour=23)], "timestamp"
        ) == [date(2025, 1, 1)]
