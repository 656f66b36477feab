"""Tests for the CLI commands and the files they write."""

import json
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from etalage import schemas
from etalage.cli import main
from etalage.plans.reports import BOOK_REPORT, VEHICLE_REPORT
from etalage.sources.exports import read_csv_export, write_csv_export
from etalage.sources.tables import read_table
from etalage.sources.versions import VersionedFolder
from etalage.sources.warehouse import Warehouse
from etalage.streaming.listings import VehicleExtractionJob
from tests.helpers import at, create_df, collect_rows


def make_book_page(title):
    return f"<article class=product_pod><h3><a href=book title={title}></a></h3><p class=price_color>£5"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Create a synthetic three-page shop, configured for one page without details, and a vehicle site with no pages."""
    folder = str(tmp_path_factory.mktemp("data"))
    tables = {
        "crawl_targets": [
            (1, "livres", "http://b.example/{}", 1, False),
            (2, "vehicules", "http://c.example/{}", 1, None),
        ],
        "listing_pages": [
            (page, f"http://b.example/{page}", at(1), make_book_page(f"T{page}"))
            for page in (1, 2, 3)
        ],
        "detail_pages": [
            (
                1,
                "http://b.example/book",
                at(1),
                "<table class=table-striped><tr><th>Tax<td>£1",
            )
        ],
    }
    for name, rows in tables.items():
        schema = schemas.CRAWL_TARGETS if name == "crawl_targets" else schemas.FETCHES
        create_df(spark, schema, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_collect_overwrites_table_exports_csv_and_logs_run(spark, data, tmp_path):
    def run_collect(*arguments):
        assert (
            main(
                ["collect", *arguments, "--data", data, "--warehouse", str(tmp_path)],
                spark,
            )
            == 0
        )

    warehouse = Warehouse(spark, str(tmp_path))
    run_collect("livres")
    assert all(table.exists() for table in warehouse.tables.values())
    assert sorted(collect_rows(warehouse.books.read(), "id", "titre", "tax")) == [
        (1, "T1", 1.0),
        (2, "T2", 1.0),
    ]
    run_collect("livres", "--pages", "1", "--no-details")
    assert collect_rows(warehouse.books.read(), "id", "titre", "tax") == [
        (3, "T1", None)
    ]
    assert collect_rows(
        read_csv_export(
            spark, warehouse.export_location("livres"), schemas.CLEAN_BOOKS
        ),
        "titre",
    ) == [("T1",)]

    warehouse.vehicles.insert(marque="Kia")
    run_collect("vehicules", "--pages", "100")
    assert collect_rows(warehouse.vehicles.read(), "marque") == [("Kia",)]
    assert (
        read_csv_export(
            spark, warehouse.export_location("vehicules"), schemas.CLEAN_VEHICLES
        )
        is None
    )

    run_log = sorted(collect_rows(read_table(spark, warehouse.root, schemas.RUN_LOG)))
    assert [entry[:4] for entry in run_log] == [
        (1, "livres", 2, 2),
        (2, "livres", 1, 1),
        (3, "vehicules", 100, 0),
    ]
    assert all(
        0 < seconds == round(seconds, 1) and timestamp.microsecond == 0
        for *_, seconds, timestamp in run_log
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "disques",
        "livres --pages 0",
        "livres --pages 101",
        "livres --pages two",
        "livres --data nowhere",
    ],
)
def test_invalid_command_writes_nothing(spark, data, tmp_path, arguments):
    assert (
        main(
            [
                "collect",
                "--data",
                data,
                "--warehouse",
                str(tmp_path),
                *arguments.split(),
            ],
            spark,
        )
        != 0
    )
    assert list(tmp_path.iterdir()) == []


def test_process_exits_with_error_on_invalid_arguments():
    command = [
        sys.executable,
        "-m",
        "etalage",
        "collect",
        "livres",
        "--pages",
        "101",
        "--data",
        "x",
        "--warehouse",
        "y",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=60,
    )
    assert result.returncode == 2 and "from 1 to 100" in result.stderr


@pytest.mark.parametrize(
    ("source", "layout", "report", "label"),
    [
        ("livres", schemas.CLEAN_BOOKS, BOOK_REPORT, "£2000.00"),
        ("vehicules", schemas.CLEAN_VEHICLES, VEHICLE_REPORT, "2 000 FCFA"),
    ],
)
def test_report_falls_back_to_csv_export(
    spark, tmp_path, source, layout, report, label
):
    output = VersionedFolder(spark, str(tmp_path / "report"))
    command = [
        "report",
        source,
        "--select",
        "A",
        "--warehouse",
        str(tmp_path),
        "--output",
        output.location,
    ]
    assert main(command, spark) == 0
    rows = [{report.facet: "A", "prix": 2000}, {report.facet: "B", "prix": 1}]
    write_csv_export(
        create_df(spark, layout, rows),
        Warehouse(spark, str(tmp_path)).export_location(source),
    )
    assert main(command, spark) == 0

    folder = Path(output.current_folder().removeprefix("file:"))
    assert {path.name for path in folder.iterdir()} == {
        "selected_rows",
        "facet_values",
        *report.panels,
        *report.listings,
    }
    assert collect_rows(
        spark.read.parquet(str(next(folder.glob("*_kpis")))), "price_label"
    ) == [(label,)]
    assert sorted(collect_rows(spark.read.parquet(str(folder / "facet_values")))) == [
        ("A", 1),
        ("B", 2),
    ]


def test_fetch_appends_to_data_folder(spark, tmp_path):
    # These URLs are rejected before any connection is made.
    create_df(
        spark, schemas.CRAWL_TARGETS, [(1, "livres", "ftp://b.example/{}", 2, True)]
    ).write.parquet(f"{tmp_path}/crawl_targets.parquet")
    existing_df = create_df(
        spark, schemas.FETCHES, [(7, "ftp://b.example/1", at(1), make_book_page("T"))]
    )
    existing_df.write.parquet(f"{tmp_path}/listing_pages.parquet")
    expected = {
        "listing_pages": [(7, "1"), (8, "1"), (9, "2")],
        "detail_pages": [(1, "book")],
    }
    for table, fetches in expected.items():
        assert main(["fetch", table, "--data", str(tmp_path)], spark) == 0
        stored_rows = sorted(
            collect_rows(read_table(spark, str(tmp_path), table), "fetch_id", "url")
        )
        assert stored_rows == [
            (fetch_id, f"ftp://b.example/{path}") for fetch_id, path in fetches
        ]


def test_extract(spark, data, tmp_path):
    selector = {
        "id": "price",
        "type": "SelectorText",
        "parentSelectors": ["_root"],
        "selector": "p",
    }
    (tmp_path / "spec.json").write_text(
        json.dumps({"startUrl": ["http://b.example/[3-9]"], "selectors": [selector]})
    )
    assert (
        main(
            [
                "extract",
                str(tmp_path / "spec.json"),
                "--format",
                "json",
                "--data",
                data,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    (export_path,) = tmp_path.glob("v*/*.json")
    assert json.loads(export_path.read_bytes()) == [
        {"url": "http://b.example/3", "price": "£5"}
    ]


def test_download_copies_corrupted_file_unchanged(spark, tmp_path):
    # The corrupted file is synthetic test data.
    (tmp_path / "export_files" / "raw").mkdir(parents=True)
    (tmp_path / "export_files" / "raw" / "a.csv").write_bytes(b'\xff"\r\n')
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path / "saved")]
    assert [
        main(["download", name, *path_args], spark)
        for name in ("b.csv", "a.csv", "a.csv")
    ] == [1, 0, 1]
    assert (tmp_path / "saved").read_bytes() == b'\xff"\r\n'


def test_stream(spark, data, tmp_path):
    assert (
        main(
            [
                "stream",
                "vehicle-extraction",
                "--input",
                f"{data}/listing_pages.parquet",
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert VehicleExtractionJob(spark, str(tmp_path)).result().isEmpty()


def test_query_writes_but_never_overwrites(spark, data, tmp_path):
    command = [
        "query",
        "page_prefix_scan",
        "--data",
        data,
        "--output",
        str(tmp_path / "out"),
    ]
    assert [main(command, spark), main(command, spark)] == [0, 1]
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, 1, "livres", "http://b.example/1", 1)
    ]


@pytest.mark.parametrize(
    ("source", "content", "figures"),
    [
        (
            "vehicules",
            "prix,annee,marque\r\n2000.0,2011.0,Kia\r\n7f,,Kia\r\n",
            {"n_ads": 2, "median_price": 2000},
        ),
        (
            "livres",
            "note,titre,en_stock\n3.0,A,True\n4.0,B,False",
            {"mean_rating": 3.5, "n_in_stock": 1},
        ),
    ],
)
def test_report_reads_plain_csv_file_or_folder(
    spark, tmp_path, source, content, figures
):
    (tmp_path / "clean").mkdir()
    (tmp_path / "clean" / "rows.csv").write_bytes(content.encode())
    csv_path = tmp_path / "clean" / ("rows.csv" if source == "livres" else "")
    path_args = [
        "--warehouse",
        str(tmp_path / "none yet"),
        "--output",
        str(tmp_path / "report"),
    ]
    assert main(["report", source, "--csv", str(csv_path), *path_args], spark) == 0
    (kpis_path,) = tmp_path.glob("report/v*/*_kpis")
    assert (
        spark.read.parquet(str(kpis_path)).select(*figures).first().asDict() == figures
    )


def test_fetch_supports_source_page_count_and_early_stop(spark, tmp_path):
    targets = [
        (1, "livres", "http://b.example/{}", 1, True),
        (2, "vehicules", "http://c.example/{}", 1, None),
    ]
    bodies = {1: make_book_page("A"), 2: "<p>the end", 3: make_book_page("B")}
    responses = [
        (page, f"http://b.example/{page}", 200, 5, None, body.encode())
        for page, body in bodies.items()
    ]
    create_df(spark, schemas.CRAWL_TARGETS, targets).write.parquet(
        f"{tmp_path}/crawl_targets.parquet"
    )
    create_df(spark, schemas.HTTP_RESPONSES, responses).write.parquet(
        f"{tmp_path}/http_answers.parquet"
    )
    command = "fetch listing_pages --source livres --pages 4 --connections-per-host 1 --recorded --data".split()
    for options in (["--stop-at-empty"], []):
        assert main([*command, str(tmp_path), *options], spark) == 0
    stored_rows = sorted(
        collect_rows(
            read_table(spark, str(tmp_path), "listing_pages"), "fetch_id", "url"
        )
    )
    assert [url for _, url in stored_rows] == [
        f"http://b.example/{page}" for page in (1, 2, 1, 2, 3, 4)
    ]


def test_published_sitemap_export_can_be_downloaded(spark, data, tmp_path):
    shutil.copytree(data, tmp_path / "data")
    selector = {
        "id": "price",
        "type": "SelectorText",
        "parentSelectors": ["_root"],
        "selector": "p",
    }
    (tmp_path / "spec.json").write_text(
        json.dumps({"startUrl": [], "selectors": [selector]})
    )
    path_args = ["--data", str(tmp_path / "data")]
    assert (
        main(
            [
                "extract",
                str(tmp_path / "spec.json"),
                "--source",
                "livres",
                "--publish",
                *path_args,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "download",
                "sitemap_1.csv",
                "--output",
                str(tmp_path / "saved"),
                *path_args,
            ],
            spark,
        )
        == 0
    )
    assert (tmp_path / "saved").read_bytes().decode(
        "utf-8-sig"
    ) == "page,price\r\n1,£5\r\n"


def test_forms_merges_both_exports_into_one_typed_table(spark, tmp_path):
    # The form and its responses are synthetic test data.
    fields = {
        "role": ["Étudiant", "Autre"],
        "types_problemes": ["Lent, très lent", "Perte de données", "Autre"],
    }
    form = [
        {"field_name": name, "is_required": False, "choices": choices}
        for name, choices in fields.items()
    ]
    create_df(spark, schemas.FORM_FIELDS, form).write.parquet(
        f"{tmp_path}/form_fields.parquet"
    )
    contents = {
        "questions": json.dumps(
            {"role": "Votre rôle ?", "types_problemes": "Lesquels ?"}
        ),
        "sheet": 'Lesquels ?,response_id,Votre rôle ?,nom\n"Lent, très lent, Autre",1,Étudiant," a\n""b"""\n',
        "coded": "response_id,rating,role,types_problemes\n2,7,etudiant,perte_de_donnees autre autre\n3,x,pilote,\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    assert (
        main(
            [
                "forms",
                *[f"--{name}={tmp_path / name}" for name in contents],
                "--data",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    responses_df = read_table(spark, str(tmp_path), "form_responses")
    assert sorted(
        collect_rows(
            responses_df, "response_id", "role", "types_problemes", "rating", "nom"
        )
    ) == [
        (1, "Étudiant", ["Lent, très lent", "Autre"], None, ' a\n"b"'),
        (2, "Étudiant", ["Perte de données", "Autre", "Autre"], 7, None),
        (3, "pilote", None, None, None),
    ]
