"""A resumable job that collects multiple sellers and logs each as a separate run."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, zeroifnull

from etalage import schemas
from etalage.operators.cleaning import clean_vehicles
from etalage.operators.frontier import pages_requested
from etalage.plans.scrape import COLLECTION_ORDER, scrape_vehicles
from etalage.sources.store import LoadResult, StoredTable, get_id_ranges


class SellerRunLoader:
    """Cleans each vehicle target separately, appends it to ``ads`` and records it in ``log``, in ``target_id`` order.

    These two tables are the only progress state: a target in ``log`` is complete, and one that is only in ``ads``
    still needs its log entry. The job can therefore restart from any point without losing or duplicating rows.
    """

    def __init__(self, location: str, targets: DataFrame, listing_fetches: DataFrame):
        spark = targets.sparkSession
        self.ads = StoredTable(
            spark, f"{location}/{schemas.VEHICLES}", schemas.VEHICLES_BY_TARGET
        )
        self.log = StoredTable(
            spark, f"{location}/{schemas.RUN_LOG}", schemas.RUNS_BY_TARGET, "execute_le"
        )
        self._targets = targets.filter(col("source") == schemas.VEHICLES)
        self._fetches = listing_fetches

    def run(self, waves: int = 1) -> None:
        """Process pending targets in ``waves`` batches. More batches make restarts cheaper, but each scans the fetches."""
        for max_target_id in self.wave_ends(waves):
            started = time.monotonic()
            self.store(max_target_id)
            self.record(max_target_id, time.monotonic() - started)

    def wave_ends(self, waves: int) -> list[int]:
        """Split the pending targets into ``waves`` roughly equal batches and return the last ``target_id`` of each."""
        fractions = [(i + 1) / waves for i in range(waves)]
        bounds, max_target_id = (
            self._unfinished()
            .agg(percentile_approx("target_id", fractions), F.max("target_id"))
            .first()
        )
        return [] if max_target_id is None else sorted({*bounds[:-1], max_target_id})

    def store(self, max_target_id: int) -> LoadResult:
        """Append the ads of the pending targets up to ``max_target_id``, skipping targets that are already stored."""
        pending = self._unfinished().filter(col("target_id") <= max_target_id)
        pending = pending.join(
            self.ads.read().select("target_id").distinct(), "target_id", "left_anti"
        )
        ads = clean_vehicles(
            scrape_vehicles(pending, self._fetches), ["page", "pos"], per=["target_id"]
        )
        return self.ads.append(ads, COLLECTION_ORDER)

    def record(self, max_target_id: int, seconds: float) -> LoadResult:
        """Log the pending targets up to ``max_target_id`` with the number of rows ``store`` wrote for each.

        Runs in a batch are processed in parallel, so each is logged with the duration of the whole batch.
        """
        row_counts = self.ads.read().groupBy("target_id").count()
        entries = (
            self._unfinished()
            .filter(col("target_id") <= max_target_id)
            .join(row_counts, "target_id", "left")
            .withColumns(
                {
                    "nb_pages": pages_requested(),
                    "nb_lignes": zeroifnull("count"),
                    "duree_s": lit(round(seconds, 1)),
                }
            )
        )
        return self.log.append(entries, ["target_id"])

    def reconcile(self) -> DataFrame:
        """Return each logged run with its ``stored_rows``, ``first_id`` and ``last_id`` from the ads table."""
        logged = self.log.read().select("target_id", "nb_pages", "nb_lignes")
        stored = get_id_ranges(self.ads.read(), "target_id", "stored_rows")
        return logged.join(stored, "target_id", "left").fillna({"stored_rows": 0})

    def _unfinished(self) -> DataFrame:
        return self._targets.join(
            self.log.read().select("target_id"), "target_id", "left_anti"
        )
