"""Content usage reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions import json
from facetwise.functions.arrays import distinct_non_null
from facetwise.functions.dates import add_periods, truncate
from facetwise.functions.numbers import null_to_zero, rounded_ratio
from facetwise.functions.text import matches_text
from facetwise.operators.joins import repartition_for_skew_join, union_by_name


def video_completion(
    records: DataFrame, learners: DataFrame, contents: DataFrame
) -> DataFrame:
    """Aggregate video viewers, completion, watch time and ratings per subject and course, excluding staff."""
    non_staff_df = learners.filter(
        ~F.col("is_moderator") & ~F.col("is_developer")
    ).select("user_id")
    content_courses_df = contents.select("content_id", "subject", "course").distinct()
    views_df = (
        records.filter(F.col("content_kind") == "Video")
        .groupBy("user_id", "content_id")
        .agg(
            F.bool_or("is_completed").alias("completed"),
            F.sum("seconds_taken").alias("seconds"),
            F.sum("rating").alias("stars"),
            F.count("rating").alias("ratings"),
        )
    )
    return (
        views_df.join(non_staff_df, "user_id", "left_semi")
        .join(content_courses_df, "content_id")
        .groupBy("subject", "course")
        .agg(
            F.count_distinct("content_id").alias("videos"),
            F.count_distinct("user_id").alias("viewers"),
            F.count("*").alias("views"),
            F.count_distinct(F.when(F.col("completed"), F.col("user_id"))).alias(
                "completed_viewers"
            ),
            F.count_if("completed").alias("completed_views"),
            rounded_ratio(F.count_if("completed") * 100, F.count("*")).alias(
                "completion_percent"
            ),
            F.sum("seconds").alias("total_seconds"),
            rounded_ratio(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
        )
    )


def recent_attempts(
    records: DataFrame, learners: DataFrame, contents: DataFrame, minutes: int
) -> DataFrame:
    """Return the exercise attempts in the last full ``minutes`` before the latest record, with topics and skills."""
    latest_minute = records.select(truncate(F.max("created_at"), "MINUTE")).scalar()
    attempts_df = (
        records.filter(F.col("content_kind") == "Exercise")
        .filter(
            F.col("created_at").between(
                add_periods(latest_minute, -minutes, "MINUTE"), latest_minute
            )
        )
        .select("record_id", "user_id", "content_id", "created_at")
        .distinct()
    )
    labels_df = union_by_name(
        contents.select("content_id", F.explode("topics").alias("topic")),
        contents.select("content_id", F.explode("skills").alias("skill")),
    )
    label_lists_df = labels_df.groupBy("content_id").agg(
        _join_distinct_labels("topic").alias("topic_list"),
        _join_distinct_labels("skill").alias("skill_list"),
    )
    return (
        attempts_df.join(learners, "user_id")
        .join(repartition_for_skew_join(label_lists_df), "content_id", "left")
        .select(
            "record_id",
            "user_id",
            "school_id",
            "content_id",
            "created_at",
            "topic_list",
            "skill_list",
        )
    )


def task_progress(
    learners: DataFrame, contents: DataFrame, records: DataFrame
) -> DataFrame:
    """Count, per content item, the assigned learners and those who started it, completed it or have it as first task."""
    assignments_df = learners.select(
        "user_id",
        F.get("assigned_tasks", 0).alias("first_task"),
        F.explode(F.array_distinct("assigned_tasks")).alias("content_id"),
    )
    progress_df = records.groupBy("user_id", "content_id").agg(
        F.count_if("is_completed").alias("completions")
    )
    return (
        assignments_df.join(progress_df, ["user_id", "content_id"], "left")
        .groupBy("content_id")
        .agg(
            F.count("*").alias("assignees"),
            F.count("completions").alias("started"),
            F.count_if(F.col("completions") > 0).alias("completed"),
            F.count_if(F.col("completions").isNull()).alias("not_started"),
            F.count_if(F.col("first_task") == F.col("content_id")).alias(
                "first_task_of"
            ),
        )
        .join(contents.select("content_id").distinct(), "content_id", "left_semi")
    )


def quiz_results(records: DataFrame) -> DataFrame:
    """Aggregate results per quiz from the answers in the JSON ``details`` column, parsed leniently."""
    details_df = records.select(json.parse("details").alias("details"))
    answers_array = json.get_array(
        "details", "$.answers", "struct<quiz:variant,correct:variant,ms:variant>"
    )
    hints = json.lax_integer(json.get_member("details", "$.hints"))
    answers_df = (
        details_df.select(
            hints.alias("hints"), F.explode(answers_array).alias("answer")
        )
        .filter(F.col("answer").isNotNull())
        .select(
            json.as_string("answer.quiz").alias("quiz"),
            json.lax_boolean("answer.correct").alias("correct"),
            json.lax_integer("answer.ms").alias("ms"),
            "hints",
        )
    )
    return answers_df.groupBy("quiz").agg(
        F.count("*").alias("answers"),
        F.count("correct").alias("graded"),
        F.count_if("correct").alias("correct_answers"),
        F.try_divide(F.count_if("correct"), F.count("correct")).alias("correct_rate"),
        F.avg("ms").alias("mean_ms"),
        F.avg("hints").alias("mean_hints"),
    )


def playback_settings(records: DataFrame) -> DataFrame:
    """Aggregate video views by playback speed and caption setting, parsed leniently from the JSON ``details`` column."""
    views_df = records.filter(F.col("content_kind") == "Video").withColumn(
        "details", json.parse("details")
    )
    return views_df.groupBy(
        json.lax_double(json.get_member("details", "$.speed")).alias("speed"),
        json.lax_boolean(json.get_member("details", "$.captions")).alias("captions"),
    ).agg(
        F.count("*").alias("views"),
        F.count_if("is_completed").alias("completed_views"),
        F.avg("seconds_taken").alias("mean_seconds"),
    )


def topic_skill_usage(contents: DataFrame, records: DataFrame) -> DataFrame:
    """Count content items and their uses for each topic and skill pair that co-occurs in a row of ``contents``."""
    topic_skills_df = (
        contents.select(
            "content_id",
            "skills",
            F.explode(distinct_non_null("topics")).alias("topic"),
        )
        .select(
            "content_id", "topic", F.explode(distinct_non_null("skills")).alias("skill")
        )
        .distinct()
    )
    return (
        topic_skills_df.join(
            records.groupBy("content_id").count(), "content_id", "left"
        )
        .groupBy("topic", "skill")
        .agg(
            F.count("*").alias("contents"),
            F.count("count").alias("used_contents"),
            null_to_zero(F.sum("count")).alias("uses"),
        )
    )


def search_usage(
    contents: DataFrame, records: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Find content whose title contains any of ``terms`` (case-insensitive), with a normalised heading and usage counts."""
    matches_df = (
        contents.select(
            F.explode(F.lit(list(terms))).alias("term"), "content_id", "title"
        )
        .filter(matches_text("title", F.col("term"), partial=True))
        .distinct()
    )
    usage_df = (
        records.groupBy("content_id")
        .agg(F.count("*").alias("uses"), F.count_distinct("user_id").alias("users"))
        .join(matches_df, "content_id", "left_semi")
    )
    heading = F.trim(F.regexp_replace(F.substring_index("title", ":", 1), " +", " "))
    return (
        matches_df.join(usage_df, "content_id", "left")
        .withColumns(
            {"is_exact": matches_text("title", F.col("term")), "heading": heading}
        )
        .select("term", "content_id", "title", "is_exact", "heading", "uses", "users")
        .fillna(0)
    )


def _join_distinct_labels(label_col: str) -> Column:
    return F.when(
        F.count(label_col) > 0,
        F.array_join(F.sort_array(F.collect_set(label_col)), ","),
    )
