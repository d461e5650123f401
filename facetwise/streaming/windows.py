"""Streaming aggregation of a manifest metric over watermarked, tumbling event-time windows.

Spark's state holds the partial aggregates of open windows, and the watermark evicts each window once it
closes. Every micro-batch upserts the aggregates of the groups it changed, so closed periods remain queryable.
Periods longer than a day are stored at daily grain and rolled up on read.

A distinct measure keeps one state entry per value and open window. It is exact over any number of windows,
and the values of a hot group are distributed across all state partitions.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetwise.functions import quote
from facetwise.functions.dates import (
    SUB_DAY_UNITS,
    UNIT_INTERVALS,
    as_instant,
    add_periods,
    normalize_time_unit,
    truncate,
)
from facetwise.operators.joins import null_safe_join, union_by_name
from facetwise.plans.dependencies import compute_definition_digest
from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Manifest, ManifestError, get_declaration
from facetwise.plans.metrics import PartialAggregates, resolve_time_grain
from facetwise.sources.store import TableLayout, Store
from facetwise.streaming.arrivals import start


class WindowedMetric:
    """A metric aggregated by ``dimensions`` (all by default) and a declared time ``grain``, persisted in ``store``.

    A period closes once the latest accepted event time is at least ``lateness`` past its end. ``tables`` provides
    the static tables that the metric's join paths reference.
    """

    def __init__(
        self,
        store: Store,
        manifest: Manifest,
        metric: str,
        grain: str,
        lateness: timedelta,
        dimensions: Sequence[str] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._store = store
        self._manifest = manifest
        self._tables = {} if tables is None else tables
        self._metric = get_declaration(manifest.metrics, metric, "metric")
        self._grain = normalize_time_unit(grain)
        self._period = resolve_time_grain(self._metric, None, [grain]).name
        self._window = self._grain if self._grain in SUB_DAY_UNITS else "DAY"
        self._lateness = f"{lateness // timedelta(microseconds=1)} microseconds"
        self._dimensions = (
            [field.name for field in self._metric.dimensions]
            if dimensions is None
            else list(dimensions)
        )
        self._key = [self._period, *self._dimensions]
        self._definition = repr(
            (compute_definition_digest(manifest, metric), self._key, self._window)
        )

    def follow(
        self, stream: DataFrame, arrival: str | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating a stream of rows from the base model's table. Rows are not deduplicated.

        ``arrival`` is a field of that model, or a SQL expression over its fields, giving each row's arrival time.
        If set, a row is accepted only when ``event time <= arrival < event time + lateness``. This is independent
        of batch boundaries as long as rows are delivered in arrival order. All other rows are rejected (see
        :meth:`set_aside`), as are rows with a null event time and rows whose window has already closed.
        """
        if (
            self._store.latest().notes.get("definition", self._definition)
            != self._definition
        ):
            raise ManifestError(
                f"{self._store.path} holds another metric or grain; use a new folder"
            )
        table = get_declaration(
            self._manifest.models, self._metric.base, "base model"
        ).table
        if table is None:
            raise ManifestError(
                f"The base of {self._metric.name!r} must be a model over a table to be streamed"
            )
        layer = SemanticLayer(
            self._store.spark,
            self._manifest,
            ChainMap({table.table: stream}, self._tables),
        )
        query = layer.metric(self._metric.name)
        facts = query.per_fact(self._dimensions, {"_arrival": arrival or "NULL"})
        facts = facts.withColumns(
            {
                self._period: truncate("_time", self._window),
                "_instant": as_instant("_time"),
            }
        )

        is_accepted = F.col("_time").isNotNull()
        if arrival:
            is_accepted &= (F.col("_arrival") >= F.col("_time")) & (
                F.col("_arrival") < self._deadline(F.col("_time"))
            )
        accepted_df = facts.filter(is_accepted).withWatermark(
            "_instant", self._lateness
        )
        window = F.window("_instant", UNIT_INTERVALS[self._window]).alias("_window")
        key = list(map(quote, self._key))
        totals = query.as_figures(
            accepted_df, [window, *key], F.max("_time").alias("_newest")
        ).drop("_window")
        flagged_df = facts.select(
            *key, "_row", is_accepted.eqNullSafe(True).alias("_accepted")
        )
        write_batch = partial(self._publish, query.distinct_values())
        writer = (
            union_by_name(totals, flagged_df)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        )
        return start(self._store.spark, writer, self._store.path, interval)

    def totals(self) -> DataFrame:
        """Return the measures, ``set_aside`` count and ``is_closed`` flag for each group and period that has facts."""
        version = self._store.latest()
        key = list(map(quote, self._key))
        rejected_counts = version.read("set_aside").groupBy(*key).count()
        # A group with only rejected facts still gets a row, which does not contribute to any measure.
        partials_df = union_by_name(version.read("figures"), rejected_counts)
        partials = PartialAggregates(
            lambda: partials_df, self._dimensions, self._period, self._window
        )
        query = SemanticLayer(self._store.spark, self._manifest).metric(
            self._metric.name, figures=partials
        )

        period = quote(self._period)
        rejected_counts = (
            rejected_counts.withColumn(self._period, truncate(period, self._grain))
            .groupBy(*key)
            .agg(F.sum("count"))
        )
        max_event_time = F.lit(version.notes["newest"]).cast("timestamp_ntz")
        totals_df = null_safe_join(
            query.by(*self._dimensions, grain=self._grain),
            rejected_counts.toDF(*self._key, "set_aside"),
            self._key,
            "left",
        )
        is_closed = (
            self._deadline(add_periods(period, 1, self._grain)) <= max_event_time
        ).eqNullSafe(True)
        return totals_df.fillna(0, "set_aside").withColumn("is_closed", is_closed)

    def set_aside(self) -> DataFrame:
        """Return the rejected facts, each with a ``reason`` of ``untimely`` or ``period_closed``."""
        reason = F.when(F.col("_accepted"), "period_closed").otherwise("untimely")
        return self._store.read("set_aside").select("_row.*", reason.alias("reason"))

    def _deadline(self, timestamp: Column) -> Column:
        return timestamp + F.expr(f"INTERVAL {self._lateness}")

    def _publish(
        self, distinct_columns: Sequence[str], batch_df: DataFrame, batch_id: int
    ) -> None:
        """Atomically commit a batch's updated aggregates and rejected facts, unless it was already committed."""
        batch_df.persist()
        try:
            # Evaluate replayed batches too, because evaluation is what commits the streaming state.
            notes = self._store.latest().notes
            max_event_time = F.greatest(
                F.max("_newest"), F.lit(notes.get("newest")).cast("timestamp_ntz")
            )
            ((row_count, max_event_time),) = batch_df.agg(
                F.count("*"), max_event_time.cast("string")
            ).collect()
            if batch_id > notes.get("last_batch", -1) and (row_count or not notes):
                progress = {
                    "last_batch": batch_id,
                    "newest": max_event_time,
                    "definition": self._definition,
                }
                self._store_batch(batch_df, [*self._key, *distinct_columns], progress)
        finally:
            batch_df.unpersist()

    def _store_batch(
        self, batch_df: DataFrame, upsert_key: Sequence[str], notes: Mapping
    ) -> None:
        period = quote(self._period)
        totals = batch_df.filter(F.col("_row").isNull()).drop(
            "_row", "_accepted", "_newest"
        )
        facts = batch_df.filter(F.col("_row").isNotNull()).select(
            *map(quote, self._key), "_row", "_accepted"
        )
        # Spark silently drops rows behind the watermark. Detect them as accepted rows whose window was not updated.
        late_df = facts.filter("_accepted").join(
            totals.select(period).distinct(), [self._period], "left_anti"
        )
        monthly_layout = TableLayout(f"string(trunc(date({period}), 'month'))")
        with self._store.update() as version:
            version.patch("figures", upsert_key, totals, layout=monthly_layout)
            version.append(
                "set_aside", union_by_name(facts.filter(~F.col("_accepted")), late_df)
            )
            version.notes.update(notes)
