"""Apply Vega-Lite specs to their query results, processing a table of charts in one batch."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.charts.series import MAX_CATEGORIES
from facetwise.functions import json
from facetwise.functions.text import map_text_values

# Prefix length that truncates an ISO date to each coarser time unit.
_DATE_PREFIX_LENGTHS = {"year": 4, "yearmonth": 7}
# In priority order: the first nominal channel determines the chart's categories.
_CATEGORY_CHANNELS = ("xOffset", "color", "x", "y")
_DECIMAL_PATTERN = r"\A[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
# Sentinel column indexes for the key and value fields that a fold transform adds to each row.
_FOLDED_NAME, _FOLDED_CELL = -2, -3


def compute_chart_points(
    charts: DataFrame, key_col: str, spec_col: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Compute chart data points, returning one row per ``key_col``, ``x``, ``x_offset`` and ``color``.

    Each chart has a JSON spec in ``spec_col`` and its query result as strings in ``column_names`` and
    ``result_rows``. A leading fold transform unpivots its columns, and a temporal x is truncated to its time
    unit. ``value`` sums the numeric theta values (y if there is no theta) over the point's ``source_rows``.
    A chart is ``drawable`` if its distinct ``categories`` count is at most ``max_categories``.

    Unknown fields and missing cells are null. Charts with no rows or no valid JSON object produce no points.
    """
    parsed_df = charts.select(
        key_col,
        "column_names",
        "result_rows",
        json.parse_object(spec_col).alias("_spec"),
    )
    planned_df = parsed_df.select(
        key_col,
        "result_rows",
        F.inline(F.array(F.when(F.col("_spec").isNotNull(), _build_chart_plan()))),
    )

    def build_mark(row: Column, fold_field: Column) -> Column:
        def get_channel_value(channel: str) -> Column:
            index = F.col(f"_{channel}")
            source_index = F.when(index == _FOLDED_CELL, fold_field["place"]).otherwise(
                index
            )
            return (
                F.when(index == _FOLDED_NAME, fold_field["name"])
                .otherwise(F.get(row, source_index))
                .alias(channel)
            )

        x = F.coalesce(
            F.left(get_channel_value("x"), F.col("_x_prefix")), get_channel_value("x")
        ).alias("x")
        return F.struct(
            x, *map(get_channel_value, ("x_offset", "color", "amount", "category"))
        )

    marks = F.transform(
        F.array_compact("result_rows"),
        lambda row: F.transform("_folded", lambda field: build_mark(row, field)),
    )
    category_count = F.when(
        F.col("_is_nominal"), F.array_size(F.array_distinct("_marks.category"))
    ).otherwise(0)
    amount = F.when(
        F.col("amount").rlike(_DECIMAL_PATTERN), F.col("amount").try_cast("double")
    )
    return (
        planned_df.withColumn("_marks", F.flatten(marks))
        .select(key_col, category_count.alias("categories"), "_marks")
        .select(key_col, "categories", F.inline("_marks"))
        .groupBy(key_col, "x", "x_offset", "color")
        .agg(
            F.count("*").alias("source_rows"),
            F.sum(F.when(F.abs(amount) < math.inf, amount)).alias("value"),
            F.max("categories").alias("categories"),
        )
        .withColumn("drawable", F.col("categories") <= max_categories)
    )


def _build_chart_plan() -> Column:
    """Resolve a spec, once per chart, into a struct with each channel's column index and the folded fields."""

    def get_string(path: str) -> Column:
        return json.as_string(json.get_member("_spec", path))

    def get_string_array(path: str) -> Column:
        return F.transform(
            json.get_array("_spec", path), lambda element: json.as_string(element)
        )

    def get_column_index(name: Column) -> Column:
        return (F.array_position("column_names", name) - 1).cast("int")

    fold_columns = get_string_array("$.transform[0].fold")
    fold_aliases = get_string_array("$.transform[0].as")
    has_fold = (
        fold_columns.isNotNull()
        & (F.array_size(fold_aliases) == 2)
        & ~F.exists(fold_aliases, F.isnull)
    )

    def get_field_index(field: Column) -> Column:
        fold_index = F.when(has_fold & (field == F.get(fold_aliases, 0)), _FOLDED_NAME)
        return fold_index.when(
            has_fold & (field == F.get(fold_aliases, 1)), _FOLDED_CELL
        ).otherwise(get_column_index(field))

    def get_field(channel: str) -> Column:
        return get_string(f"$.encoding.{channel}.field")

    def get_nominal_field(channel: str) -> Column:
        return F.when(
            get_string(f"$.encoding.{channel}.type") == "nominal",
            F.array(get_field(channel)),
        )

    category_field = F.coalesce(*map(get_nominal_field, _CATEGORY_CHANNELS))
    has_theta = json.get_member("_spec", "$.encoding.theta", "string").isNotNull()
    time_unit = F.when(
        get_string("$.encoding.x.type") == "temporal",
        get_string("$.encoding.x.timeUnit"),
    )
    folded_names = F.when(has_fold, fold_columns).otherwise(F.array(F.lit(None)))
    plan_fields = {
        "_x": get_field_index(get_field("x")),
        "_x_offset": get_field_index(get_field("xOffset")),
        "_color": get_field_index(get_field("color")),
        "_amount": get_field_index(
            F.when(has_theta, get_field("theta")).otherwise(get_field("y"))
        ),
        "_category": get_field_index(category_field[0]),
        "_is_nominal": category_field.isNotNull(),
        "_x_prefix": map_text_values(time_unit, _DATE_PREFIX_LENGTHS),
        "_folded": F.transform(
            folded_names,
            lambda name: F.struct(
                name.alias("name"), get_column_index(name).alias("place")
            ),
        ),
    }
    return F.struct(*[value.alias(name) for name, value in plan_fields.items()])
