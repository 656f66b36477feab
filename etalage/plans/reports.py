"""Book and vehicle reports: the dashboard data for a filter selection, written as one table per panel."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StructType

from etalage import schemas
from etalage.operators import book_panels, vehicle_panels
from etalage.operators.columns import empty_dataframe
from etalage.operators.export_records import parse_typed_records
from etalage.operators.rankings import facet_values, select_values
from etalage.sources.fallback import resolve_source
from etalage.sources.versions import VersionedFolder
from etalage.workspace import materialize

FACETS = "facet_values"
SELECTED_ROWS = "selected_rows"


class Panel(NamedTuple):
    """A function that computes a panel from the selected rows, and the key column of its output."""

    compute: Callable[[DataFrame], DataFrame]
    key: str | None = None


@dataclass(frozen=True)
class Report:
    """A report with input schema ``layout``, filtered on ``facet``. ``listings`` are unaggregated, row-level panels."""

    layout: StructType
    facet: str
    panels: Mapping[str, Panel]
    listings: Mapping[str, Panel] = field(default_factory=dict)


BOOK_REPORT = Report(
    schemas.STORED_BOOKS,
    "type_produit",
    {
        "book_kpis": Panel(book_panels.book_kpis),
        "rating_counts": Panel(book_panels.rating_counts, "note"),
        "top_categories": Panel(book_panels.top_categories, "type_produit"),
        "price_histogram": Panel(book_panels.price_histogram, "bin"),
        "price_density": Panel(book_panels.price_density, "point_no"),
        "price_box_by_rating": Panel(book_panels.price_box_by_rating, "note"),
    },
)

VEHICLE_REPORT = Report(
    schemas.STORED_VEHICLES,
    "marque",
    {
        "vehicle_kpis": Panel(vehicle_panels.vehicle_kpis),
        "top_makes": Panel(vehicle_panels.top_makes, "marque"),
        "median_price_top_makes": Panel(
            vehicle_panels.median_price_top_makes, "marque"
        ),
        "gearbox_share": Panel(vehicle_panels.gearbox_share, "boite_vitesses"),
        "mileage_histogram": Panel(vehicle_panels.mileage_histogram, "bin"),
        "mileage_density": Panel(vehicle_panels.mileage_density, "point_no"),
        "top_regions": Panel(vehicle_panels.top_regions, "region"),
    },
    {"price_year_points": Panel(vehicle_panels.price_year_points, "id")},
)

REPORTS = {schemas.BOOKS: BOOK_REPORT, schemas.VEHICLES: VEHICLE_REPORT}


def write_report(
    spark: SparkSession,
    report: Report,
    location: str,
    selection: Collection[str] = (),
    table: DataFrame | None = None,
    export: DataFrame | None = None,
    session: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the selected rows and every panel as tables under a new version of ``location``, and return them.

    Rows are read from the first available of ``table``, ``export`` and ``session``; if there is none, no tables
    are written. An empty selection keeps every row. Facet values are computed before filtering.
    """
    source_df = resolve_source(spark, report.layout, table, export, session).rows
    with VersionedFolder(spark, location).replacing() as folder:
        if source_df.isEmpty():
            return {}

        def write_table(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
            result = compute()
            result.write.parquet(f"{folder}/{name}")
            return spark.read.schema(result.schema).parquet(f"{folder}/{name}")

        selected = write_table(
            SELECTED_ROWS, partial(select_values, source_df, report.facet, selection)
        )
        jobs = {
            name: partial(panel.compute, selected)
            for name, panel in {**report.panels, **report.listings}.items()
        }
        jobs[FACETS] = partial(facet_values, source_df, report.facet)
        # Each panel ends in a few small stages, so running them sequentially would leave the cluster idle.
        with ThreadPoolExecutor(len(jobs)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(spark)(write_table), name, jobs[name]
                )
                for name in jobs
            }
        return {
            SELECTED_ROWS: selected,
            **{name: future.result() for name, future in futures.items()},
        }


def write_report_from_csv(
    source: str,
    csv_files: DataFrame,
    location: str,
    selection: Collection[str] = (),
    table: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run ``write_report``, falling back to cleaned CSV files of any origin if ``table`` is missing or empty."""
    export = None
    if table is None or table.isEmpty():
        export = materialize(
            parse_typed_records(csv_files, schemas.CLEAN_SCHEMAS[source])
        )
    return write_report(
        csv_files.sparkSession, REPORTS[source], location, selection, table, export
    )


def collect_report_metrics(
    spark: SparkSession, report: Report, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Unpivot a written report's metrics into one long table: ``panel``, ``item``, ``metric`` and ``value``."""
    keys = {
        FACETS: "facet_value",
        **{name: panel.key for name, panel in report.panels.items()},
    }

    def unpivot_metrics(name: str) -> DataFrame:
        table, key = tables[name], keys[name]
        metrics = [
            c.name
            for c in table.schema
            if isinstance(c.dataType, NumericType) and c.name != key
        ]
        item = col(key).cast("string") if key else lit("")
        value_cols = [col(metric).cast("double").alias(metric) for metric in metrics]
        return table.unpivot(
            [lit(name).alias("panel"), item.alias("item")],
            value_cols,
            "metric",
            "value",
        )

    metric_dfs = [unpivot_metrics(name) for name in keys if name in tables]
    return reduce(
        DataFrame.union, metric_dfs, empty_dataframe(spark, schemas.REPORT_METRICS)
    )
