"""Platform-wide reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions.dates import Period, day_of, to_local_time, month_start
from facetwise.functions.numbers import null_to_zero, rounded_ratio
from facetwise.operators.joins import cross_join_summaries, union_by_name


def summary_metrics(
    learners: DataFrame, contents: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row of user, content and usage totals. Only records with time spent or points earned count."""
    user_totals = learners.agg(
        F.count("*").alias("total_users"),
        F.count_if(F.col("school_level") == "elementary").alias("elementary_users"),
        F.try_divide(F.count_if("is_registered"), F.count("*")).alias(
            "registered_share"
        ),
    )
    active_records = records.filter(
        (F.col("seconds_taken") > 0) | (F.col("points_earned") > 0)
    )
    activity_filters = {
        "exercise": F.col("content_kind") == "Exercise",
        "video": F.col("content_kind") == "Video",
        "mission": F.col("mission_id").isNotNull(),
    }
    # Pre-aggregating by user turns three distinct counts into plain counts, which avoids expanding the rows.
    per_user = active_records.groupBy("user_id").agg(
        F.sum("seconds_taken").alias("seconds"),
        F.sum("points_earned").alias("points"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in activity_filters.items()
        ],
    )
    usage_totals = per_user.agg(
        rounded_ratio(F.sum("seconds"), F.lit(3600)).alias("total_hours"),
        F.sum("points").alias("total_points"),
        *[null_to_zero(F.sum(name)).alias(f"{name}_uses") for name in activity_filters],
        *[
            F.count(F.when(F.col(name) > 0, F.col("user_id"))).alias(f"{name}_users")
            for name in activity_filters
        ],
    )
    return cross_join_summaries(
        user_totals,
        contents.agg(F.count_distinct("content_id").alias("total_contents")),
        usage_totals,
        active_records.agg(F.count_distinct(day_of("created_at")).alias("active_days")),
    )


def usage_by_local_hour(
    records: DataFrame, zones: Sequence[str], period: Period
) -> DataFrame:
    """Compute average users and minutes per user by time zone and local hour of day during ``period``."""
    local_times = [
        F.struct(
            F.lit(zone).alias("zone"), to_local_time("created_at", zone).alias("local")
        )
        for zone in zones
    ]
    # UTC offsets are under a day, so filtering on the widened period loses no rows and can prune the scan.
    active_records = records.filter(
        period.widened(1).holds("created_at")
        & F.col("user_id").isNotNull()
        & (F.col("seconds_taken") > 0)
    )
    user_days = F.count_distinct("user_id", day_of("local"))
    return (
        active_records.select(
            "user_id", "seconds_taken", F.inline(F.array(*local_times))
        )
        .filter(period.holds("local"))
        .groupBy("zone", F.hour("local").alias("hour_of_day"))
        .agg(
            user_days.alias("user_days"),
            (user_days / period.days).alias("avg_users"),
            (F.sum("seconds_taken") / 60 / user_days).alias("minutes_per_user"),
        )
    )


def income_by_channel(sources: Sequence[DataFrame], period: Period) -> DataFrame:
    """Aggregate monthly income by channel, both over all facts and deduplicated by month, channel and amount.

    Each source must have three columns, matched by position: time, channel and amount.
    """
    facts = union_by_name(
        *[source.toDF("time", "channel", "amount") for source in sources]
    )
    return (
        facts.filter(period.holds("time") & F.col("amount").isNotNull())
        .groupBy(month_start("time").alias("month"), "channel", "amount")
        .agg(F.count("*").alias("copies"))
        .groupBy("month", "channel")
        .agg(
            F.sum("copies").alias("all_facts"),
            F.sum(F.col("amount") * F.col("copies")).alias("all_amount"),
            F.count("*").alias("distinct_facts"),
            F.sum("amount").alias("distinct_amount"),
        )
        .withColumn("month", F.date_format("month", "yyyy-MM"))
    )
