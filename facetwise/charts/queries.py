"""Chart jobs that read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.charts.points import compute_chart_points
from facetwise.charts.samples import sample_rows_with_total, sample_values
from facetwise.functions import json
from facetwise.functions.dates import month_start
from facetwise.operators.joins import union_by_name
from facetwise.sources.tables import read_table, read_tables


def chart_sample_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample 15 distinct usage records per content kind."""
    records = read_table(spark, data_dir, "learning_records")
    distinct_records = records.select(
        "content_kind", "record_id", "created_at", "seconds_taken"
    ).distinct()
    sample = sample_rows_with_total(
        distinct_records, ["content_kind"], "record_id", seed=seed
    )
    return sample.select(
        "content_kind",
        "sample_no",
        "result_rows",
        "record_id",
        "created_at",
        "seconds_taken",
    )


def chart_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct values of six learner attributes, ordered by user id."""
    columns = [
        "user_role",
        "user_city",
        "school_id",
        "school_level",
        "is_registered",
        "teacher_level",
    ]
    values = sample_values(read_table(spark, data_dir, "learners"), columns, "user_id")
    return values.select(
        "column_name", "position", "value", F.col("user_id").alias("first_user_id")
    )


def chart_points_from_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data points of each stored chart and flag whether it is within the category limit."""
    return compute_chart_points(
        read_table(spark, data_dir, "chart_requests"), "chart_id", "previous_spec"
    )
