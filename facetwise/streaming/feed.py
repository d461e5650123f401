"""A streaming feed of mission events, enriched with learner attributes and a content link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetwise.functions.text import map_text_values
from facetwise.operators.joins import salted_join
from facetwise.sources.store import Store
from facetwise.sources.tables import write_table
from facetwise.sources.workspace import checkpoint, new_scratch_path
from facetwise.streaming.arrivals import deduplicate_stream, start

# Maps each content kind to the first path segment of its link.
CONTENT_TAGS = {
    "Video": "v",
    "Exercise": "exercise",
    "Exam": "exam",
    "Article": "article",
}
OTHER_CONTENT_TAG = "c_exam"

_EVENT_COLUMNS = ["record_id", "user_id", "mission_id", "created_at"]


def append_mission_feed(
    records: DataFrame,
    learners: DataFrame,
    contents: DataFrame,
    store: Store,
    lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each mission event of a known learner exactly once to the ``feed`` table in ``store``.

    Joins run per micro-batch so that hot content and learner keys can be detected and salted; Spark does not
    split skewed joins in a stateful stream. The batch ID is committed with the rows, making replays idempotent.
    """
    # Materialize once so that batches do not re-aggregate the contents and Spark has size statistics.
    content_kinds = contents.groupBy("content_id").agg(
        F.min("content_kind").alias("content_kind")
    )
    content_kinds = write_table(
        content_kinds, new_scratch_path(store.spark, "content-kinds")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate replayed batches too, because evaluation is what commits the streaming state.
        events = checkpoint(batch_df)
        if batch_id > store.latest().notes.get("last_batch", -1):
            with store.update() as version:
                version.append("feed", _enrich_events(events, learners, content_kinds))
                version.notes["last_batch"] = batch_id

    mission_events = records.dropna(subset=["mission_id", "user_id"]).select(
        *_EVENT_COLUMNS, "content_id"
    )
    writer = deduplicate_stream(
        mission_events, "record_id", "created_at", lateness
    ).writeStream.foreachBatch(write_batch)
    return start(store.spark, writer, store.path, interval)


def _enrich_events(
    events: DataFrame, learners: DataFrame, content_kinds: DataFrame
) -> DataFrame:
    learner_events = salted_join(
        events, learners.select("user_id", "school_id", "user_city"), ["user_id"]
    )
    link = F.concat(
        F.lit("/"),
        "content_tag",
        F.lit("/"),
        "content_id",
        F.lit("?mission_id="),
        "mission_id",
    )
    return (
        salted_join(
            learner_events, content_kinds, ["content_id"], "left", keys_from=events
        )
        .withColumn(
            "content_tag",
            F.coalesce(
                map_text_values("content_kind", CONTENT_TAGS), F.lit(OTHER_CONTENT_TAG)
            ),
        )
        .select(
            *_EVENT_COLUMNS, "school_id", "user_city", "content_tag", link.alias("link")
        )
    )
