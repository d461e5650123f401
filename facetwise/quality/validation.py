"""Count the rows that violate a manifest's constraints. Queries assume they hold, so run this on new data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from facetwise.functions import quote
from facetwise.functions.numbers import null_to_zero
from facetwise.operators.joins import union_by_name
from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import ManifestError, Model, Relationship, find
from facetwise.plans.paths import Hop
from facetwise.plans.types import to_spark_type


def count_column_violations(layer: SemanticLayer, model: Model) -> DataFrame:
    """Return one row per declared rule of a model, with the counts of checked and violating rows.

    The rules are ``key``, ``not_null``, ``enum`` and, where the source type differs from the declared type, ``type``.
    """
    source_df = layer.stored_values(model.name)
    checks = []
    for column in source_df.schema:
        field = find(model.columns, column.name)
        value = F.col(quote(column.name))
        enum = find(layer.manifest.enums, field.type or "")
        declared_type = to_spark_type(field.type)
        if field.not_null:
            checks.append((field.name, "not_null", value.isNull()))
        if enum:
            checks.append(
                (field.name, "enum", ~value.cast("string").isin(*enum.members.values()))
            )
        elif declared_type and declared_type != column.dataType.simpleString():
            checks.append(
                (
                    field.name,
                    "type",
                    value.isNotNull()
                    & ~_is_castable(value, column.dataType, declared_type),
                )
            )

    rule_results = [
        _rule_result_struct(name, rule, F.count("*"), F.count_if(is_violation))
        for name, rule, is_violation in checks
    ]
    report_dfs = [
        source_df.agg(
            F.array(*rule_results).cast(_RULE_RESULTS_SCHEMA).alias("findings")
        )
    ]
    if model.primary_key:
        key_counts_df = source_df.groupBy(
            F.col(quote(model.primary_key)).alias("key")
        ).count()
        violation_count = F.sum(
            F.when(F.col("key").isNull() | (F.col("count") > 1), F.col("count"))
        )
        key_result = _rule_result_struct(
            model.primary_key,
            "key",
            null_to_zero(F.sum("count")),
            null_to_zero(violation_count),
        )
        report_dfs.append(
            key_counts_df.agg(
                F.array(key_result).cast(_RULE_RESULTS_SCHEMA).alias("findings")
            )
        )
    return union_by_name(*report_dfs).select(
        F.lit(model.name).alias("model_name"), F.inline("findings")
    )


def build_relationship_report(
    layer: SemanticLayer, relationship: Relationship
) -> DataFrame:
    """Return one row with a relationship's orphan counts, fan-out and observed cardinality.

    Both sides are aggregated to a count per join key, which gives the joined row count without running the join.
    """
    hop = Hop.along(relationship, relationship.models[0])
    if not hop.on_keys:
        raise ManifestError(
            f"Only relationships on keys can be checked, and {relationship.name!r} is not one"
        )
    side_dfs = []
    for side, model in (("left", hop.source), ("right", hop.target)):
        join_keys = {
            f"key{index}": quote(name)
            for index, name in enumerate(hop.columns_of(model, repeats=True))
        }
        side_dfs.append(layer.select(model, {**join_keys, side: "1"}))
    key_counts_df = (
        union_by_name(*side_dfs)
        .groupBy(*join_keys)
        .agg(F.count("left").alias("left"), F.count("right").alias("right"))
    )

    left_count = F.col("left")
    right_count = F.col("right")
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in join_keys))
    is_matched = has_key & (left_count > 0) & (right_count > 0)
    totals_df = key_counts_df.agg(
        null_to_zero(F.sum(F.when(~has_key, left_count))).alias("null_keys"),
        null_to_zero(F.sum(F.when(has_key & ~is_matched, left_count))).alias("orphans"),
        null_to_zero(F.sum(F.when(~is_matched, right_count))).alias("childless"),
        null_to_zero(F.max(F.when(is_matched, left_count))).alias("max_left"),
        null_to_zero(F.max(F.when(is_matched, right_count))).alias("max_right"),
        null_to_zero(F.sum(F.when(is_matched, left_count * right_count))).alias(
            "joined_rows"
        ),
    )
    cardinalities = [
        F.when(F.col(name) > 1, "MANY").otherwise("ONE")
        for name in ("max_left", "max_right")
    ]
    cardinality_checks = [
        observed.isin("ONE", declared)
        for observed, declared in zip(
            cardinalities, relationship.join_type.split("_TO_")
        )
    ]
    return totals_df.select(
        F.lit(relationship.name).alias("relationship"),
        "*",
        F.concat_ws("_TO_", *cardinalities).alias("observed"),
        (cardinality_checks[0] & cardinality_checks[1]).alias("holds"),
    )


_RULE_RESULTS_SCHEMA = (
    "array<struct<column_name:string,rule:string,checked_rows:bigint,bad_rows:bigint>>"
)


def _rule_result_struct(
    column: str, rule: str, checked_count: Column, violation_count: Column
) -> Column:
    return F.struct(F.lit(column), F.lit(rule), checked_count, violation_count)


def _is_castable(value: Column, source_type: DataType, declared_type: str) -> Column:
    cast_succeeds = value.try_cast(declared_type).isNotNull()
    if declared_type == "date" and isinstance(source_type, StringType):
        # Require strict ISO format, as Spark's cast also accepts padding, one-digit months and a trailing time.
        return cast_succeeds & value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return cast_succeeds
