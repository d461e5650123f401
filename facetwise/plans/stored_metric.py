"""A cached metric materialised as partial aggregates at one fine grain and refreshed incrementally by period.

The table stores sums, counts, minimums, maximums and, for distinct measures, the distinct values. These merge
exactly, so any coarser grain and any subset of the stored dimensions can be queried without reading the facts.
"""

import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.functions.dates import Period, day_of, from_epoch, add_periods, truncate
from facetwise.operators.joins import union_by_name
from facetwise.plans.dependencies import (
    compute_definition_digest,
    get_transitive_dependencies,
)
from facetwise.plans.fields import FieldJoiner
from facetwise.plans.manifest import ManifestError, Metric, Model, get_declaration
from facetwise.plans.metrics import PartialAggregates, MetricQuery, dimension_sql
from facetwise.plans.paths import Hop, extract_join_paths
from facetwise.sources.store import TableLayout, Store, Version
from facetwise.sources.tables import create_literal_df

_UNDATED_PARTITION = "undated"


class MaterialisedMetric:
    """The partial aggregates of a metric that declares a stored grain, kept in ``store`` with one partition per period.

    A refresh is committed atomically with its log entries. A failed or interrupted refresh changes nothing.
    """

    def __init__(self, joiner: FieldJoiner, metric: Metric, store: Store) -> None:
        if not (metric.cached and metric.stored_grain):
            raise ManifestError(
                f"Metric {metric.name!r} must be cached and declare a stored grain"
            )
        self._base = get_declaration(
            joiner.manifest.models, metric.base, "base model"
        ).name
        self._joiner = joiner
        self._metric = metric
        self._store = store
        self._time = metric.time_grains[0]
        self._grain = metric.stored_grain
        self._time_sql = dimension_sql(joiner.manifest, metric, self._time.column)
        self._definition = compute_definition_digest(joiner.manifest, metric.name)
        self.figures = PartialAggregates(
            self._current_rows,
            self._grain.dimensions,
            self._time.name,
            self._grain.unit,
        )

    def query(
        self, measures: Sequence[str] | None = None, where: str | None = None
    ) -> MetricQuery:
        """A query that is answered from the stored figures alone, and refused if they are too coarse for it."""
        return MetricQuery(
            self._joiner, self._metric, measures, where, self.figures, use_facts=False
        )

    def rebuild(self) -> None:
        """Recompute every period."""
        period_col = quote(self._time.name)
        layout = TableLayout(
            f"coalesce(string(date({period_col})), '{_UNDATED_PARTITION}')"
        )
        with self._store.update() as version:
            stored_df = version.replace("figures", self._computed(), layout)
            self._note_refresh(
                version, stored_df.select(day_of(period_col)).distinct(), is_full=True
            )

    def refresh(
        self,
        changed: Mapping[str, DataFrame] | None = None,
        days: Iterable[date | None] = (),
    ) -> int | None:
        """Recompute the periods affected by ``changed`` rows or containing one of ``days``, and return their count.

        ``changed`` maps the metric's base model, or any model on its join paths, to its inserted and deleted rows
        and the before and after images of its updated rows. ``None`` in ``days`` selects the facts with a null
        timestamp. Each period is fully overwritten, so a refresh is idempotent.

        Falls back to a full rebuild and returns None if nothing is stored yet, if a declaration the metric depends
        on has changed, or if the fact timestamp is an aggregate over changed rows, as its previous value is unknown.
        """
        manifest = self._joiner.manifest
        changed = {
            get_declaration(manifest.models, name, "model").name.lower(): df
            for name, df in (changed or {}).items()
        }
        time_hops = [
            path[-1]
            for path in extract_join_paths(manifest, self._base, self._time_sql)
        ]
        time_source_changed = any(hop.target.lower() in changed for hop in time_hops)
        if not self._is_built() or (
            time_source_changed and any(hop.to_many for hop in time_hops)
        ):
            return self.rebuild()
        # A fact's timestamp is null while the row that supplies it is missing, so include the undated partition.
        periods = self._periods(changed, [*days, None] if time_source_changed else days)
        time_col = quote(self._time.column)
        period_rows = [{"period": start} for start, _ in periods]
        predicates = [
            Period(*bounds).sql(time_col) if bounds[0] else f"{time_col} IS NULL"
            for bounds in _merge_adjacent_periods(periods)
        ]
        with self._store.update() as version:
            if periods:
                partitions = {str(start or _UNDATED_PARTITION) for start, _ in periods}
                version.replace_parts(
                    "figures", self._computed(" OR ".join(predicates)), partitions
                )
            self._note_refresh(
                version,
                create_literal_df(self._store.spark, period_rows, "period date"),
                is_full=False,
            )
        return len(periods)

    def models(self) -> list[Model]:
        """The base and every model on the paths that the stored figures follow."""
        model_names = set(map(self._end_of, self._routes()))
        return [
            model
            for model in self._joiner.manifest.models
            if model.name.lower() in model_names
        ]

    def log(self) -> DataFrame:
        """Return ``refresh_no``, ``period``, ``is_full``, ``is_latest`` and ``refreshed_at`` per recomputed period."""
        version = self._store.latest()
        return version.read("refreshes").withColumn(
            "is_latest", F.col("refresh_no") == version.number
        )

    def _is_built(self) -> bool:
        return self._store.latest().notes.get("definition") == self._definition

    def _current_rows(self) -> DataFrame:
        age = time.time() - self._store.latest().notes.get("refreshed_at", 0)
        max_age = self._metric.max_age
        if not self._is_built() or (
            max_age is not None and age > max_age.total_seconds()
        ):
            self.rebuild()
        return self._store.read("figures")

    def _computed(self, where: str | None = None) -> DataFrame:
        return MetricQuery(self._joiner, self._metric, where=where).figures(
            self._grain.dimensions, self._grain.unit
        )

    def _note_refresh(
        self, version: Version, periods_df: DataFrame, is_full: bool
    ) -> None:
        version.notes.update(definition=self._definition, refreshed_at=time.time())
        refreshed_at = from_epoch(
            F.lit(round(version.notes["refreshed_at"] * 1000)), "millis"
        )
        log_df = periods_df.select(
            F.lit(version.number + 1), "*", F.lit(is_full), refreshed_at
        )
        version.append(
            "refreshes", log_df.toDF("refresh_no", "period", "is_full", "refreshed_at")
        )

    def _periods(
        self, changed: Mapping[str, DataFrame], days: Iterable[date | None]
    ) -> list[tuple]:
        """Return the sorted ``[start, end)`` dates of the affected periods. The calendar bounds how many are collected."""

        def read_with_changes(model: str) -> DataFrame:
            current_df = self._joiner.rows(model)
            return (
                union_by_name(current_df, changed[model.lower()])
                if model.lower() in changed
                else current_df
            )

        # A fact whose timestamp comes from an updated row joins to both row versions, yielding its old and new periods.
        joiner = FieldJoiner(self._joiner.manifest, read_with_changes)
        fact_dfs = [
            df
            for model, changed_df in changed.items()
            for df in self._affected_facts(model, changed_df)
        ]
        time_dfs = [
            joiner.attach(df, self._base, {"_time": self._time_sql}) for df in fact_dfs
        ]
        time_dfs.append(
            create_literal_df(
                self._store.spark, [{"_time": day} for day in days], "_time string"
            )
        )
        starts_df = union_by_name(
            *(
                df.select(truncate("_time", self._grain.unit).alias("start"))
                for df in time_dfs
            )
        ).distinct()
        periods = starts_df.select(
            day_of("start"), day_of(add_periods("start", 1, self._grain.unit))
        ).collect()
        return sorted(map(tuple, periods), key=lambda period: period[0] or date.min)

    def _routes(self) -> set[tuple[Hop, ...]]:
        manifest = self._joiner.manifest
        metric = self._metric
        dimensions = [
            dimension_sql(manifest, metric, name) for name in self._grain.dimensions
        ]
        expressions = [
            self._time_sql,
            *dimensions,
            *(measure.expression for measure in metric.measures),
        ]
        return {
            (),
            *(
                path
                for sql in expressions
                for path in extract_join_paths(manifest, self._base, sql)
            ),
        }

    def _end_of(self, path: tuple[Hop, ...]) -> str:
        return (path[-1].target if path else self._base).lower()

    def _affected_facts(self, model: str, changed_df: DataFrame) -> list[DataFrame]:
        """Return the base rows that are in ``changed_df`` or join to it, as one DataFrame per join path to ``model``."""
        manifest = self._joiner.manifest
        metric = self._metric
        paths = [path for path in self._routes() if self._end_of(path) == model]
        if not paths and get_declaration(
            manifest.models, model, "model"
        ) in get_transitive_dependencies(manifest, metric.name):
            raise ManifestError(
                f"No path of {metric.name!r} leads to {model!r}; name the days, or rebuild"
            )
        reverse_paths = ([hop.backwards for hop in reversed(path)] for path in paths)
        return [
            reduce(self._joiner.related_rows, hops, changed_df)
            for hops in reverse_paths
        ]


def _merge_adjacent_periods(periods: Sequence[tuple]) -> Iterator[tuple]:
    """Merge adjacent periods into contiguous ranges. The input must be sorted."""
    starts = {start for start, _ in periods}
    ends = {end for _, end in periods}
    return zip(
        (start for start, _ in periods if start is None or start not in ends),
        (end for _, end in periods if end is None or end not in starts),
    )
