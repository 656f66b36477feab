"""Storage for collection runs: one table per source, the run log, and the cleaned exports."""

from pyspark.sql import SparkSession

from etalage import schemas
from etalage.sources.store import StoredTable
from etalage.sources.tables import find_table


class Warehouse:
    """The stored tables and exports under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.books = StoredTable(
            spark, f"{self.root}/{schemas.BOOKS}", schemas.STORED_BOOKS
        )
        self.vehicles = StoredTable(
            spark, f"{self.root}/{schemas.VEHICLES}", schemas.STORED_VEHICLES
        )
        self.run_log = StoredTable(
            spark, f"{self.root}/{schemas.RUN_LOG}", schemas.STORED_RUNS, "execute_le"
        )
        self.tables = {
            schemas.BOOKS: self.books,
            schemas.VEHICLES: self.vehicles,
            schemas.RUN_LOG: self.run_log,
        }

    def create_missing_tables(self, data_dir: str | None = None) -> None:
        """Create each missing table, seeded from the same-named table in ``data_dir`` if any, otherwise empty."""
        for name, table in self.tables.items():
            if not table.exists():
                table.start_from(
                    find_table(self.spark, data_dir, name) if data_dir else None
                )

    def export_location(self, source: str) -> str:
        """Return the location of the cleaned CSV export for ``source``."""
        return f"{self.root}/exports/{source}"

    def log_run(
        self, source: str, n_pages: int, n_rows: int, duration_seconds: float
    ) -> None:
        """Log a collection run: pages requested, rows written after cleaning, and duration rounded to 0.1 seconds."""
        self.run_log.insert(
            source=source,
            nb_pages=n_pages,
            nb_lignes=n_rows,
            duree_s=round(duration_seconds, 1),
        )
