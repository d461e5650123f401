"""Streaming aggregations that update a stored metric incrementally."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetwise.functions.dates import day_of
from facetwise.sources.store import Store
from facetwise.streaming.arrivals import deduplicate_stream, start


def start_metric_stream(
    stream: DataFrame,
    dimensions: Mapping[str, Column],
    measures: Mapping[str, Column],
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``metric`` table in ``store``, aggregating ``measures`` by ``dimensions``.

    Spark's state holds each group's running aggregates, and a micro-batch upserts only the groups it changed.
    A batch replayed after a restart therefore writes the same values and does not double-count.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with store.update() as version:
            version.patch("metric", list(dimensions), batch_df)

    totals = stream.groupBy(
        *[column.alias(name) for name, column in dimensions.items()]
    ).agg(*[column.alias(name) for name, column in measures.items()])
    return start(
        store.spark,
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        store.path,
        interval,
    )


def start_daily_usage_stream(
    records: DataFrame,
    store: Store,
    lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts and duration statistics of deduplicated usage records per day and content kind."""
    dimensions = {"day": day_of("created_at"), "content_kind": F.col("content_kind")}
    measures = {
        "records": F.count("*"),
        "total_seconds": F.sum("seconds_taken"),
        "min_seconds": F.min("seconds_taken"),
        "max_seconds": F.max("seconds_taken"),
        "avg_seconds": F.avg("seconds_taken"),
    }
    usage_df = records.select(
        "record_id", "created_at", "content_kind", "seconds_taken"
    )
    return start_metric_stream(
        deduplicate_stream(usage_df, "record_id", "created_at", lateness),
        dimensions,
        measures,
        store,
        interval,
    )
