"""Compare each case's gold and predicted result sets, which are stored as nested arrays of strings."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions.arrays import item_count, array_or_empty, distinct_non_null

_SIDES = ("gold", "predicted")


def compute_result_accuracy(cases: DataFrame) -> DataFrame:
    """Score each case's first execution on the columns that both results share by name.

    ``accuracy`` is the fraction of gold columns that were predicted, or 0 if any predicted row is not in the
    gold result. Missing rows are not penalized and are reported separately in ``missing_rows``.
    """

    def project_shared_columns(side: str) -> Column:
        # Serialize rows to JSON so Spark compares them by hash; arrays would be compared pairwise.
        def serialize_row(row: Column) -> Column:
            return F.to_json(
                F.transform(
                    f"{side}_places", lambda position: F.try_element_at(row, position)
                )
            )

        return F.when(
            F.size("shared") > 0,
            F.transform(F.get(f"executions.{side}_rows", 0), serialize_row),
        )

    def get_shared_positions(side: str) -> Column:
        return F.transform(
            "shared", lambda name: F.array_position(f"{side}_columns", name).cast("int")
        )

    comparison_df = (
        cases.withColumn(
            "shared",
            F.array_intersect(
                distinct_non_null("gold_columns"), array_or_empty("predicted_columns")
            ),
        )
        .withColumns({f"{side}_places": get_shared_positions(side) for side in _SIDES})
        .withColumns({side: project_shared_columns(side) for side in _SIDES})
        .withColumns(
            {
                "shared_columns": F.size("shared"),
                "extra_rows": F.array_size(F.array_except("predicted", "gold")).cast(
                    "bigint"
                ),
                "missing_rows": F.array_size(F.array_except("gold", "predicted")).cast(
                    "bigint"
                ),
            }
        )
    )
    accuracy = F.when(
        F.col("extra_rows") == 0, F.col("shared_columns") / F.size("gold_columns")
    ).otherwise(0.0)
    return comparison_df.select(
        "case_id",
        "shared_columns",
        "extra_rows",
        "missing_rows",
        accuracy.alias("accuracy"),
    )


def compute_execution_match(cases: DataFrame) -> DataFrame:
    """Check whether each case's results are equal, up to a column permutation, on every test database.

    Row order matters if the gold SQL has an ORDER BY; otherwise rows are compared as multisets. Columns are
    first aligned by their values, which resolves nearly all results. If several columns have the same values
    and that alignment fails, the rows must still match after sorting the values within each row. Only then
    does an unbounded search try the remaining permutations.
    """
    is_ordered = F.col("ordered")
    group_cols = ["case_id", "ordered", "databases"]

    def build_column_signatures(side: str) -> Column:
        def build_signature(_: Column, index: Column) -> Column:
            values = F.transform(f"{side}_rows", lambda row: F.get(row, index))
            return F.struct(
                F.when(is_ordered, values)
                .otherwise(F.sort_array(values))
                .alias("values"),
                index.alias("place"),
            )

        return F.when(
            F.col("same_shape"),
            F.sort_array(
                F.transform(array_or_empty(F.get(f"{side}_rows", 0)), build_signature)
            ),
        )

    def align_columns(side: str) -> Column:
        indexes = F.col(f"{side}.place")
        return F.sort_array(
            F.transform(
                f"{side}_rows",
                lambda row: F.transform(indexes, lambda index: row[index]),
            )
        )

    def sort_row_values(side: str) -> Column:
        return F.sort_array(F.transform(f"{side}_rows", lambda row: F.sort_array(row)))

    column_count = F.array_size(F.get("gold_rows", 0))
    same_shape = (
        F.array_size("gold_rows") == F.array_size("predicted_rows")
    ) & F.forall(
        F.concat("gold_rows", "predicted_rows"),
        lambda row: F.array_size(row) == column_count,
    )
    fast_path_match = (
        F.when(
            ~(F.col("gold.values") == F.col("predicted.values")).eqNullSafe(True), False
        )
        .when(is_ordered | (align_columns("gold") == align_columns("predicted")), True)
        .when(F.size(F.array_distinct("gold.values")) == column_count, False)
        .when(sort_row_values("gold") != sort_row_values("predicted"), False)
    )
    unresolved_json = F.when(
        F.col("verdict").isNull(), F.to_json(F.array("gold_rows", "predicted_rows"))
    )

    @F.arrow_udf("boolean")
    def search_permutations(pairs: pa.Array) -> pa.Array:
        return pa.array(
            [
                pair and _has_matching_column_permutation(*json.loads(pair))
                for pair in pairs.to_pylist()
            ],
            pa.bool_(),
        )

    executions_df = (
        cases.withColumns(
            {
                "ordered": F.lower("gold_sql").contains("order by"),
                "databases": item_count("executions"),
            }
        )
        .select(*group_cols, F.inline_outer("executions"))
        .withColumn("same_shape", same_shape)
        .withColumns({side: build_column_signatures(side) for side in _SIDES})
        .withColumn("verdict", fast_path_match)
        .select(*group_cols, "verdict", unresolved_json.alias("undecided"))
        .withColumn("verdict", F.coalesce("verdict", search_permutations("undecided")))
    )
    match_counts = executions_df.groupBy(*group_cols).agg(
        F.count_if("verdict").cast("int").alias("matched")
    )
    return match_counts.withColumn(
        "is_match", (F.col("databases") > 0) & (F.col("matched") == F.col("databases"))
    )


def _has_matching_column_permutation(
    gold_rows: list[list], predicted_rows: list[list]
) -> bool:
    """Search for a matching column permutation, backtracking when the assigned columns differ as row multisets.

    A row's multiset of values is permutation-invariant, so it serves as an already assigned first column.
    """

    def to_multisets(rows: list[list]) -> list[frozenset]:
        return [frozenset(Counter(row).items()) for row in rows]

    gold_columns = [to_multisets(gold_rows), *zip(*gold_rows)]

    def backtrack(assigned: list, remaining: Counter) -> bool:
        if not remaining:
            return True
        expected = Counter(zip(*gold_columns[: len(assigned) + 1]))
        candidates = (
            column
            for column in remaining
            if Counter(zip(*assigned, column)) == expected
        )
        return any(
            backtrack([*assigned, column], remaining - Counter([column]))
            for column in candidates
        )

    return backtrack([to_multisets(predicted_rows)], Counter(zip(*predicted_rows)))
