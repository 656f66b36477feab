"""Small synthetic tables of edge cases: nulls, ties, duplicates and boundary values."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from etalage.functions.answers import AGREEMENT_SCALE
from tests.helpers import at

_TIMES = [
    at(31, hour=23),
    at(1, month=2),
    at(7, month=2),
    at(8, month=2),
    at(1, month=4),
]
_TITLES = [
    "2011 Kia Rio",
    "2011  KIA rio",
    "2011",
    "",
    " ",
    "1949 Ford",
    "2030 land rover",
    "Émeraut\xa0X",
    "nan",
]
_NAMES = [
    "",
    " ",
    "a",
    "A",
    "é",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
    "🚗",
    "nan",
    *"bcdefgh",
]
_AMOUNTS = [
    0.0,
    0.1,
    0.1,
    0.25,
    0.3,
    0.5,
    0.5,
    0.7,
    -3.0,
    1e9,
    float("nan"),
    float("inf"),
]

_BOOK_CARDS = (
    "<article class=product_pod><p class='Two star-rating'><h3><a href=' a ' title=' A '>x</a></h3></article>"
    "<!-- <article class=product_pod> --><ARTICLE CLASS=product_pod><h3><a>no link</a></h3></article>"
    "<article class=product_pod><h3><a href=nowhere></a></h3><p class=price_color>&pound;1,5</article>"
)
_CAR_CARDS = (
    "<div class='ad-specification'><h4 title=' '>2011<br>Kia</h4><b class=engine-capacity hidden>(Diesel)</b></div>"
    "<div class=ad-specification><h4>1900 Ford</h4></div><div class=ad-specification>"
)
_FACTS = "<table class=table-striped><tr><th>Tax<td>1<tr><td>2<tr><th>Tax<td>3<tr><th>TAX</table>"
# The latest detail page fetches: a chain of links that ends in a cycle and a broken link.
_LINKED_PAGES = [
    {
        "url": url,
        "html": table_html
        + "<div class=related>"
        + "".join(f"<a href={link}></a>" for link in links),
    }
    for url, table_html, links in [
        ("a", _FACTS, "ab"),
        ("b", "", "cc"),
        ("c", _FACTS, "d"),
        ("d", "", "bz"),
        ("", _FACTS, ""),
    ]
]

_VALUES_BY_TABLE = {
    "crawl_targets": {
        "source": ["livres", "vehicules", "Livres"],
        "url_template": [
            "u{}",
            "{}/{}",
            "u[1-3]",
            "[03-004]/[1-2]",
            "u[3-1]",
            "u",
            "{}[5-6]",
            "[1-1234567]",
            "$1\\[0-0]",
        ],
        "nb_pages": [-1, 0, 1, 3, 100, 101],
    },
    "listing_pages": {
        "url": ["u1", "u2", "u4", "1/1", "U1", ""],
        "html": ["é", *[_BOOK_CARDS + _CAR_CARDS] * 9],
    },
    "detail_pages": {"url": _NAMES, "html": [None, None, "<p>"]},
    "http_answers": {
        "url": ["u1", "u2", "u3", "u4", "1/1", "a", "nowhere"],
        "status": [*[200] * 12, 404],
        "delay_ms": [*[0] * 6, 60_000, 60_001, 65_001],
        "body": [b"", *[(_FACTS + _BOOK_CARDS + _CAR_CARDS).encode()] * 12],
    },
    "pages": {
        "url": ["", "relative/page", "https://Host.example/a/b?q#f"],
        "html": [
            "",
            "<nav><a href='../é' title=' '></a></nav><h1></h1><p>a<p>b",
            "<footer hidden>x<script> &amp; </script>",
        ],
    },
    "raw_vehicles": {
        "vendeur": ["big"] * 5 + ["Big", "", "small"],
        "run_id": range(12),
        "titre_annonce": _TITLES,
        "prix": [
            "0",
            "",
            "1 000",
            "1000 F",
            "9" * 20,
            "à débattre",
            *map(str, range(2, 30)),
        ],
        "kilometrage": ["0", "", "1.5 km", "15", *map(str, range(20, 26))],
        "boite_vitesses": ["manuelle ", "AUTOMATIQUE", "auto"],
        "carburant": ["(Diesel)", "( )", "()", "x"],
    },
    "raw_books": {
        "run_id": range(90),
        "titre": ["a", " a\xa0", "", " ", "b", "new"],
        "url": ["u"] * 4 + ["U", ""],
        "prix": ["£1.50", "1.5", "1,5", "1.2.3", ""],
        "disponibilite": ["In stock", "gone"],
        "note": ["One", "one"],
    },
    "vehicules": {
        "marque": ["Varello"] * 9 + _NAMES,
        "modele": ["", "x"],
        "annee": [1950, 2030],
        "prix": [-5, 0, 1, 2, 2, 3, 4, 9, 30, 1000, 10**15],
        "kilometrage": [-1, 0, 15, 20_000, 600_000, 600_001],
        "boite_vitesses": ["", "Manuelle", "Automatique", "Non renseignée"],
        "titre_annonce": _TITLES,
    },
    "livres": {
        "titre": ["a", "", "old"],
        "url": ["u", ""],
        "note": [-1, 1, 1, 5],
        "type_produit": ["Café Tales"] * 9 + _NAMES,
    },
    "journal_scraping": {"source": ["livres", "unknown", ""]},
    "form_responses": {
        "role": ["a", "a", "Autre", "autre", " "],
        "appareil": ["a", "b", "\x1c"],
        "autre_profession": [None, None, "", "x"],
        "rating": [-1, 0, 3, 9, 10, 11],
        "interface_1": [*AGREEMENT_SCALE, "neutre"],
        "problemes": ["Oui", "Non"],
        "fonctions_testees": [
            [],
            ["a"],
            ["a", "a"],
            ["a", "b"],
            ["a", None],
            ["z"],
            [""],
        ],
        "types_problemes": [[], [], [], [None]],
    },
}

_FORM = [
    ("role", True, ["a", "Autre", "a", None], None, None),
    ("autre_profession", True, None, "role", "Autre"),
    ("appareil", False, ["a", "b", "unchosen"], None, None),
    ("fonctions_testees", False, ["a", "b"], None, None),
    ("types_problemes", False, [], "problemes", None),
    ("date_evaluation", True, None, None, None),
    ("nom", True, None, "no_such_field", "x"),
    ("manques", False, None, "response_id", "1"),
    ("no_such_field", True, ["a"], None, None),
    ("submitted_at", True, ["a"], None, None),
]

_NON_NULL_COLUMNS = {
    "crawl_targets": ["source", "url_template"],
    "listing_pages": ["url"],
    "detail_pages": ["url"],
    "http_answers": ["url"],
    "raw_vehicles": ["page", "run_id", "vendeur"],
    "raw_books": ["page", "run_id"],
    "livres": ["titre"],
}


def write_empty_tables(sample_dir, output_dir):
    """Write empty tables with the same schemas as those in ``sample_dir``."""
    for path in sample_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)


def write_edge_case_tables(sample_dir, output_dir, seed=0):
    """Write edge-case tables with the same schemas as those in ``sample_dir``.

    Rows with the same key (the first column) are exact duplicates.
    """
    write_empty_tables(sample_dir, output_dir)
    rng = random.Random(seed)
    for table_name in _VALUES_BY_TABLE:
        schema = pq.read_schema(sample_dir / f"{table_name}.parquet")
        key_field, *value_fields = schema
        ids = rng.sample(range(-50, 1000), 400)
        rows = [
            {key_field.name: id_}
            | {
                field.name: rng.choice(_get_candidate_values(table_name, field))
                for field in value_fields
            }
            for id_ in ids
        ]
        if table_name == "detail_pages":
            rows += [
                {"fetch_id": n, "fetched_at": at(1, month=5), **page}
                for n, page in enumerate(_LINKED_PAGES, 1000)
            ]
        duplicates = (
            []
            if key_field.name in ("id", "target_id", "answer_id")
            else rows[:1] * 200 + rows[:40]
        )
        pq.write_table(
            pa.Table.from_pylist(rows + duplicates, schema),
            output_dir / f"{table_name}.parquet",
        )
    columns = [
        "field_name",
        "is_required",
        "choices",
        "asked_if_field",
        "asked_if_value",
    ]
    form_fields = [
        dict(zip(columns, row), field_no=1, section_no=1, kind="text") for row in _FORM
    ]
    pq.write_table(
        pa.Table.from_pylist(
            form_fields, pq.read_schema(sample_dir / "form_fields.parquet")
        ),
        output_dir / "form_fields.parquet",
    )


def _get_candidate_values(table_name, field):
    if pa.types.is_timestamp(field.type):
        return _TIMES
    values_by_type = {
        pa.string(): _NAMES,
        pa.int64(): [0, 1, 7],
        pa.float64(): _AMOUNTS,
        pa.bool_(): [True, False],
    }
    values = list(
        _VALUES_BY_TABLE[table_name].get(field.name)
        or values_by_type.get(field.type)
        or [_TIMES[0].date()] * 9
    )
    return (
        values
        if field.name in _NON_NULL_COLUMNS.get(table_name, [])
        else [*values, None]
    )
