"""Reports on learner demographics and activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions.dates import Period, day_of, month_start, week_start
from facetwise.functions.numbers import rounded_ratio
from facetwise.operators.calendar import expand_interval
from facetwise.operators.joins import union_by_name
from facetwise.operators.ordered import with_row_number
from facetwise.sources.workspace import checkpoint

ROLES = ("student", "teacher", "parent")
UNKNOWN_CITY = "unknown"


def monthly_school_activity(records: DataFrame, learners: DataFrame) -> DataFrame:
    """Aggregate active users, minutes studied, and active teachers and classes by month and school."""
    per_user = (
        records.filter((F.col("seconds_taken") > 0) & F.col("user_id").isNotNull())
        .groupBy("user_id", month_start("created_at").alias("month"))
        .agg(F.sum("seconds_taken").alias("seconds"))
    )
    usage = checkpoint(
        per_user.join(learners, "user_id", "left")
        .groupBy("month", "school_id")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("is_registered").alias("registered_users"),
            rounded_ratio(F.sum("seconds"), F.lit(60)).alias("total_minutes"),
            rounded_ratio(F.sum("seconds"), F.count("*") * 60).alias(
                "minutes_per_user"
            ),
        )
    )

    # Clip validity intervals to the reported months, which also bounds the open-ended ones.
    min_month, max_month = (
        F.lit(month).cast("date")
        for month in usage.agg(F.min("month"), F.max("month")).first()
    )
    class_assignments = (
        learners.filter(F.col("user_role") == "teacher")
        .select("user_id", "school_id", F.inline("classes"))
        .filter(F.col("valid_from").isNotNull())
    )
    staffing = (
        expand_interval(
            class_assignments,
            F.greatest("valid_from", min_month),
            F.least("valid_to", max_month),
            "MONTH",
            "covered",
        )
        .groupBy(day_of("covered").alias("month"), "school_id")
        .agg(
            F.count_distinct("user_id").alias("active_teachers"),
            F.count_distinct("class_id").alias("active_classes"),
        )
    )
    return usage.join(staffing, ["month", "school_id"], "left").fillna(
        0, ["active_teachers", "active_classes"]
    )


def weekly_active_users_by_city(records: DataFrame, learners: DataFrame) -> DataFrame:
    """Count distinct active users by week and city, with weekly totals and a flag for the latest week."""
    user_records = records.filter(F.col("user_id").isNotNull())
    latest_week = user_records.select(week_start(F.max("created_at"))).scalar()
    city_counts = (
        user_records.select("user_id", week_start("created_at").alias("week"))
        .distinct()
        .join(learners, "user_id", "left")
        .groupBy("week", F.coalesce("user_city", F.lit(UNKNOWN_CITY)).alias("city"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("user_role") == "teacher").alias("active_teachers"),
        )
    )
    # Each user has one city, so the distinct counts per city sum to the weekly distinct count.
    week_users = F.sum("active_users").over(Window.partitionBy("week"))
    return city_counts.withColumns(
        {"week_users": week_users, "is_latest": F.col("week") == latest_week}
    )


def city_registrations(learners: DataFrame) -> DataFrame:
    """Count registered users by role for each city (trimmed and lowercased), and rank the cities by total."""
    role_counts = {f"{role}s": F.count_if(F.col("user_role") == role) for role in ROLES}
    city_counts = (
        learners.filter("is_registered")
        .withColumn("city", F.lower(F.trim("user_city")))
        .filter(~F.col("city").isin("", UNKNOWN_CITY))
        .groupBy("city")
        .agg(
            *[count.alias(name) for name, count in role_counts.items()],
            (F.count("*") - sum(role_counts.values())).alias("others"),
            F.count("*").alias("total"),
        )
    )
    ranked = with_row_number(city_counts, [], [F.desc("total"), "city"], "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def teacher_levels(learners: DataFrame) -> DataFrame:
    """Count teachers by city, school level and level score, with the city's total at or above that score."""
    teachers = learners.filter(
        (F.col("user_role") == "teacher") & F.col("teacher_level").isNotNull()
    )
    counts = teachers.groupBy("user_city", "school_level", "teacher_level").agg(
        F.count("*").alias("teachers")
    )
    level_desc_window = Window.partitionBy("user_city").orderBy(F.desc("teacher_level"))
    return counts.withColumn("at_or_above", F.sum("teachers").over(level_desc_window))


def users_completing_missions(
    records: DataFrame, missions: Sequence[str], day: date
) -> DataFrame:
    """Return the users who completed all ``missions`` on ``day``, with the time they finished the last one."""
    completions = records.filter(
        F.col("user_id").isNotNull()
        & F.col("is_completed")
        & F.col("mission_id").isin(*missions)
        & Period.day(day).holds("created_at")
    )
    return (
        completions.groupBy("user_id", "mission_id")
        .agg(
            F.count_distinct("record_id").alias("completions"),
            F.min("created_at").alias("first_at"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("missions"),
            F.sum("completions").alias("completions"),
            F.max("first_at").alias("finished_at"),
        )
        .filter(F.col("missions") == len(set(missions)))
        .drop("missions")
    )


def monthly_audience_overlap(records: DataFrame, learners: DataFrame) -> DataFrame:
    """Return the monthly union, intersection and difference of video viewers and exercise solvers.

    All three come from a single aggregation. Learners with no records are appended as ``never_active``.
    """
    kind = F.col("content_kind")
    user_activity = (
        records.filter(kind.isin("Video", "Exercise"))
        .groupBy(month_start("created_at").alias("month"), "user_id")
        .agg(
            F.bool_or(kind == "Video").alias("watched"),
            F.bool_or(kind == "Exercise").alias("solved"),
        )
    )
    viewer_audience = F.when(F.col("solved"), "both").otherwise("video_only")
    audiences = F.when(
        F.col("watched"), F.array(F.lit("either"), viewer_audience)
    ).otherwise(F.array(F.lit("either")))
    inactive_learners = learners.join(
        records.select("user_id").distinct(), "user_id", "left_anti"
    )
    return union_by_name(
        user_activity.select(
            F.explode(audiences).alias("audience"), "month", "user_id"
        ),
        inactive_learners.select(F.lit("never_active").alias("audience"), "user_id"),
    )
