"""Dashboards: named queries with cached results."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from facetwise.plans.layer import SemanticLayer
from facetwise.service.requests import summarize_error, utc_now
from facetwise.sources.results import ResultCache
from facetwise.sources.tables import create_literal_df

LOG_SCHEMA = "item string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, error string"


class Dashboard:
    """Named SQL queries (``items``) over ``layer``. Results and the refresh log are stored under ``path``."""

    def __init__(
        self, layer: SemanticLayer, items: Mapping[str, str], path: str
    ) -> None:
        self._layer, self._items = layer, items
        self._results = ResultCache(layer.spark, f"{path}/results")
        self._log_path = f"{path}/log"

    def serve(self, item: str, refresh: bool = False) -> DataFrame:
        """Return an item's cached result, computing it only if ``refresh`` is set or its SQL is new or changed."""
        statement = self._items[item]
        return self._results.serve(
            item, statement, lambda: self._layer.sql(statement), refresh
        )

    def refresh(self, concurrency: int = 4) -> dict[str, str]:
        """Recompute all items concurrently, then log and return the status of each.

        A failed item keeps its previous result and does not stop the others.
        """
        spark = self._layer.spark
        with ThreadPoolExecutor(concurrency) as pool:
            outcomes = list(
                pool.map(
                    inheritable_thread_target(spark)(self._refresh_item), self._items
                )
            )
        create_literal_df(spark, outcomes, LOG_SCHEMA).write.mode("append").parquet(
            self._log_path
        )
        return {outcome["item"]: outcome["status"] for outcome in outcomes}

    def log(self) -> DataFrame:
        """Return the refresh log, with one row per item per refresh."""
        return self._layer.spark.read.schema(LOG_SCHEMA).parquet(self._log_path)

    def _refresh_item(self, item: str) -> dict[str, str]:
        outcome = {"item": item, "started_at": utc_now(), "status": "success"}
        try:
            self.serve(item, refresh=True)
        except Exception as error:
            outcome |= {"status": "failed", "error": summarize_error(error)}
        return outcome | {"finished_at": utc_now()}
