"""Tests for windowed streaming aggregation of manifest metrics, including restarts and window finalization."""

from datetime import UTC, datetime, timedelta

import pytest

from facetwise import Manifest, ManifestError
from facetwise.marts import load_mart_manifest, open_mart
from facetwise.sources.tables import TableFolder
from facetwise.streaming.windows import WindowedMetric
from tests.comparing import assert_same_rows, rows
from tests.test_layer import SHOP_MANIFEST, tables
from tests.test_streaming import deliver, delete_last_commit

__all__ = ["deliver", "tables"]

SCHEMA = (
    "record_id bigint, created_at timestamp_ntz, logged_ms bigint, points_earned int, content_kind string, "
    "seconds_taken int, user_id bigint, content_id string"
)
# The second hour (02:00) falls in a daylight saving time gap in the test time zone.
START = datetime(2025, 3, 30, 1)


def at(hours):
    return START + timedelta(hours=hours)


def record(record_id, hour, delay=0.0, kind=None):
    return (
        record_id,
        at(hour),
        round(at(hour + delay).replace(tzinfo=UTC).timestamp() * 1000),
        record_id,
        kind,
    )


def test_evicts_closed_windows_and_quarantines_late_rows_across_crash(
    deliver, store, tmp_path
):
    usage = WindowedMetric(
        store, load_mart_manifest("learning"), "live_usage", "HOUR", timedelta(hours=3)
    )

    def run_and_count_state_rows(*records):
        query = usage.follow(deliver(SCHEMA, *records), arrival="logged_at")
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert (
        run_and_count_state_rows(
            record(1, 0.5),
            record(1, 0.5),
            record(2, 1.5),
            record(3, 2),
            record(4, 2, -1, "Exam"),
        )
        == 3
    )
    delete_last_commit(tmp_path / "store")
    assert (
        run_and_count_state_rows(record(5, 0, 2.9), record(6, 1, 3), record(7, 6)) == 1
    )
    run_and_count_state_rows(record(8, 0))

    assert rows(
        usage.totals(),
        "period_start",
        "content_kind",
        "records",
        "points",
        "set_aside",
        "is_closed",
    ) == [
        (at(0), None, 3, 7, 1, True),
        (at(1), None, 1, 2, 1, True),
        (at(2), None, 1, 3, 0, True),
        (at(2), "Exam", 0, None, 1, True),
        (at(6), None, 1, 7, 0, False),
    ]
    assert rows(usage.set_aside(), "record_id", "reason") == [
        (4, "untimely"),
        (6, "untimely"),
        (8, "period_closed"),
    ]
    with pytest.raises(ManifestError, match="another metric"):
        WindowedMetric(
            store, load_mart_manifest("learning"), "live_usage", "DAY", timedelta(0)
        ).follow(deliver(SCHEMA))


def test_batch_replay_after_crash_is_idempotent(deliver, store, monkeypatch):
    usage = WindowedMetric(
        store, load_mart_manifest("learning"), "live_usage", "DAY", timedelta(hours=3)
    )
    store_batch = usage._store_batch

    def store_and_crash(*args):
        store_batch(*args)
        raise ConnectionError("made-up outage")

    monkeypatch.setattr(usage, "_store_batch", store_and_crash)
    stream = deliver(SCHEMA, record(1, 0), record(2, 0, 5))
    with pytest.raises(Exception, match="made-up outage"):
        usage.follow(stream, arrival="logged_at").awaitTermination()
    usage.follow(stream, arrival="logged_at").awaitTermination()
    assert rows(usage.totals(), "records", "set_aside") == [(1, 1)]


def test_monthly_streaming_metric_with_join_paths_matches_batch(
    spark, data_root, store
):
    data_dir = str(data_root / "sf0.001")
    tables = TableFolder(spark, data_dir)
    orders = spark.readStream.schema(tables["orders"].schema).parquet(
        f"{data_dir}/orders.parque[t]"
    )
    sales = WindowedMetric(
        store,
        load_mart_manifest("sales"),
        "regional_sales",
        "MONTH",
        timedelta(1),
        ["region"],
        tables,
    )
    sales.follow(orders).awaitTermination()
    expected = (
        open_mart(spark, data_dir, "sales")
        .metric("regional_sales")
        .by("region", grain="MONTH")
    )
    assert_same_rows(
        sales.totals().select(*expected.columns).toArrow(), expected.toArrow()
    )


def test_distinct_values_are_evicted_daily_and_counted_once_per_month(
    deliver, store, tmp_path
):
    audience = WindowedMetric(
        store,
        load_mart_manifest("learning"),
        "live_audience",
        "MONTH",
        timedelta(hours=3),
    )

    def run_and_count_state_rows(hour, *events):
        query = audience.follow(
            deliver(SCHEMA, *((*record(1, hour), None, *event) for event in events)),
            arrival="logged_at",
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert (
        run_and_count_state_rows(
            -48, *((user, content) for user in range(5) for content in "abcd")
        )
        == 5 + 4
    )
    delete_last_commit(tmp_path / "store")
    assert run_and_count_state_rows(-47, (0, "a"), (5, "a")) == 6 + 4
    assert run_and_count_state_rows(0, (0, "e"), (6, "a")) == 2 + 2
    run_and_count_state_rows(1, (None, None))
    run_and_count_state_rows(-48, (7, "f"))
    assert rows(audience.totals(), "records", "learners", "contents", "set_aside") == [
        (25, 7, 5, 1)
    ]


def test_rejects_undeclared_grain_and_distinct_measure_on_to_many_path(store, tables):
    with pytest.raises(ManifestError, match="does not declare"):
        WindowedMetric(
            store, load_mart_manifest("sales"), "sales", "HOUR", timedelta(1)
        )
    with pytest.raises(ManifestError, match="distinct"):
        WindowedMetric(
            store, Manifest.from_json(SHOP_MANIFEST), "trade", "MONTH", timedelta(1)
        ).follow(tables["orders"])
