"""Standard reports that read their input tables from a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.functions.dates import Period
from facetwise.reports import contents, learners, platform
from facetwise.sources.tables import read_table, read_tables


def school_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active users, minutes studied, and active teachers and classes by month and school."""
    return learners.monthly_school_activity(
        *read_tables(spark, data_dir, "learning_records", "learners")
    )


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users and teachers by week and city."""
    return learners.weekly_active_users_by_city(
        *read_tables(spark, data_dir, "learning_records", "learners")
    )


def registrations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by registered users, with a count for each role."""
    return learners.city_registrations(read_table(spark, data_dir, "learners"))


def teacher_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of teacher level scores in each city."""
    return learners.teacher_levels(read_table(spark, data_dir, "learners"))


def mission_finishers(
    spark: SparkSession,
    data_dir: str,
    missions: Sequence[str] = ("finale-1", "finale-2", "finale-3"),
    day: date = date(2025, 6, 30),
) -> DataFrame:
    """Return the users who completed all missions of a live event on the day of the event."""
    return learners.users_completing_missions(
        read_table(spark, data_dir, "learning_records"), missions, day
    )


def audience_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly audiences of video viewers and exercise solvers, plus learners who were never active."""
    return learners.monthly_audience_overlap(
        *read_tables(spark, data_dir, "learning_records", "learners")
    )


def video_completion_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewers, completion rates, watch time and ratings by content folder."""
    tables = read_tables(
        spark, data_dir, "learning_records", "learners", "course_contents"
    )
    return contents.video_completion(*tables)


def latest_attempts(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Return the exercise attempts from the last ``minutes`` minutes, for a live classroom view."""
    tables = read_tables(
        spark, data_dir, "learning_records", "learners", "course_contents"
    )
    return contents.recent_attempts(*tables, minutes)


def assigned_task_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assignees who started and finished each assigned task."""
    return contents.task_progress(
        *read_tables(spark, data_dir, "learners", "course_contents", "learning_records")
    )


def quiz_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answers, success rate, time taken and hints by quiz."""
    return contents.quiz_results(read_table(spark, data_dir, "learning_records"))


def video_playback_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, completions and watch time by playback speed and caption setting."""
    return contents.playback_settings(read_table(spark, data_dir, "learning_records"))


def topic_skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report content counts and usage for each combination of topic and skill."""
    return contents.topic_skill_usage(
        *read_tables(spark, data_dir, "course_contents", "learning_records")
    )


def content_search_usage(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("Fractions", "ÉQUATIONS", "分數", "100%"),
) -> DataFrame:
    """Return the content items matching each search term, with their usage and user counts."""
    return contents.search_usage(
        *read_tables(spark, data_dir, "course_contents", "learning_records"), terms
    )


def platform_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform's summary metrics as a single row."""
    tables = read_tables(
        spark, data_dir, "learners", "course_contents", "learning_records"
    )
    return platform.summary_metrics(*tables)


def hourly_usage_local(
    spark: SparkSession,
    data_dir: str,
    zones: Sequence[str] = ("Asia/Taipei", "Europe/Berlin"),
    as_of: date = date(2025, 6, 15),
) -> DataFrame:
    """Report usage by time zone and local hour of day over the three full months before ``as_of``."""
    records = read_table(spark, data_dir, "learning_records")
    return platform.usage_by_local_hour(records, zones, Period.months_before(as_of, 3))


def channel_month_totals(
    spark: SparkSession, data_dir: str, as_of: date = date(2001, 7, 15)
) -> DataFrame:
    """Report income from orders and returned or finished line items over the twelve full months before ``as_of``."""
    orders, line_items = read_tables(spark, data_dir, "orders", "lineitem")
    line_item_columns = ("l_shipdate", F.lit("lines"), "l_extendedprice")
    sources = [
        orders.select("o_orderdate", F.lit("orders"), "o_totalprice"),
        line_items.filter(F.col("l_returnflag") == "R").select(*line_item_columns),
        line_items.filter(F.col("l_linestatus") == "F").select(*line_item_columns),
    ]
    return platform.income_by_channel(sources, Period.months_before(as_of, 12))
