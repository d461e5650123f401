"""Streaming tests for late data, duplicate records and replayed micro-batches, using synthetic rows."""

from datetime import date, datetime

import pytest
from facetwise.streaming.arrivals import RECORD_SCHEMA, read_file_stream
from facetwise.streaming.feed import append_mission_feed
from facetwise.streaming.metrics import start_daily_usage_stream
from tests.comparing import rows


@pytest.fixture
def deliver(spark, frame, tmp_path):
    def append_and_read_stream(schema, *records):
        frame(schema, *records).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return read_file_stream(spark, str(tmp_path / "inbox"), schema)

    return append_and_read_stream


def record(record_id, day, seconds=10, user_id=1, content_id="c"):
    return (
        record_id,
        user_id,
        content_id,
        None,
        datetime(2025, 3, day, 2, 30),
        seconds,
        0,
        True,
        "m",
    )


def change(change_id, day, change_type, item_id=None, project_id=1):
    return (
        change_id,
        project_id,
        change_type,
        "sql_pair",
        item_id,
        f"q{change_id}",
        "SQL",
        None,
        datetime(2025, 1, day),
    )


def delete_last_commit(output_dir):
    """Delete the checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in output_dir.glob("_checkpoint/commits/[0-9]*")
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (output_dir / "_checkpoint/commits" / filename).unlink(missing_ok=True)


def test_metric_counts_late_and_duplicate_records_exactly_once_after_crash(
    deliver, store, tmp_path
):
    start_daily_usage_stream(
        deliver(RECORD_SCHEMA, record(1, 30), record(1, 30), record(2, 1)), store
    ).awaitTermination()
    delete_last_commit(tmp_path / "store")
    late_stream_df = deliver(
        RECORD_SCHEMA, record(2, 1), record(3, 1, -4), record(4, 1, None)
    )
    start_daily_usage_stream(late_stream_df, store).awaitTermination()
    assert rows(store.read("metric")) == [
        (date(2025, 3, 1), None, 3, 6, -4, 10, 3.0),
        (date(2025, 3, 30), None, 1, 10, 10, 10, 10.0),
    ]


def test_drops_only_records_beyond_lateness_threshold(deliver, store):
    for records in ([record(1, 30)], [record(1, 30), record(2, 27), record(3, 1)]):
        start_daily_usage_stream(
            deliver(RECORD_SCHEMA, *records), store, lateness="5 days"
        ).awaitTermination()
    assert rows(store.read("metric"), "day", "records") == [
        (date(2025, 3, 27), 1),
        (date(2025, 3, 30), 1),
    ]


def test_feed_contains_each_event_exactly_once_after_crash(
    frame, deliver, store, tmp_path
):
    learners_df = frame(
        "user_id bigint, school_id string, user_city string", (1, "s", "Ashby")
    )
    contents_df = frame(
        "content_id string, content_kind string",
        ("c", "Video"),
        ("c", "Exam"),
        ("c", None),
    )

    def run_feed(*records):
        append_mission_feed(
            deliver(RECORD_SCHEMA, *records), learners_df, contents_df, store
        ).awaitTermination()

    run_feed(record(1, 9), record(2, 9, user_id=404))
    delete_last_commit(tmp_path / "store")
    run_feed(
        record(1, 9), record(3, 1, content_id="new"), record(4, 1, content_id=None)
    )
    assert rows(store.read("feed"), "record_id", "link") == [
        (1, "/exam/c?mission_id=m"),
        (3, "/c_exam/new?mission_id=m"),
        (4, None),
    ]
