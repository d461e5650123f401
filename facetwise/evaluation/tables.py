"""Comparison of table-sized query results."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from facetwise.functions import quote
from facetwise.functions.numbers import fingerprint, null_to_zero
from facetwise.operators.joins import union_by_name
from facetwise.sources.tables import create_literal_df

_REPORT_SCHEMA = "candidate string, extra_rows bigint, missing_rows bigint, accuracy double, equivalent boolean"

ColumnIndices = tuple[int, ...]
Fingerprints = dict[ColumnIndices, int]


def compare_results(
    expected: DataFrame, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each candidate with ``expected`` and return one row per candidate. All comparisons are null-safe.

    ``extra_rows`` and ``missing_rows`` count the distinct rows found on only one side, using the columns that
    match by name. ``accuracy`` is the fraction of expected columns present, or 0 if there are extra rows.
    ``equivalent`` is true if some permutation of the candidate's columns makes the results equal as multisets.

    Columns with a mismatched type are cast to the expected type, and rows that fail the cast count as extra.
    Candidates with the same shared columns are compared in a single shuffle. That pass also computes row counts
    and column fingerprints, which avoids a second scan just to search for a column permutation.
    """
    candidates_by_columns: dict[tuple[str, ...], dict[str, DataFrame]] = defaultdict(
        dict
    )
    for name, candidate in candidates.items():
        if shared_columns := tuple(
            quote(column) for column in expected.columns if column in candidate.columns
        ):
            candidates_by_columns[shared_columns][name] = candidate.select(
                *shared_columns
            )
    stats_dfs = [
        _compute_diff_stats(
            expected.select(*shared_columns),
            group,
            with_prints=len(shared_columns) == len(expected.columns),
        )
        for shared_columns, group in candidates_by_columns.items()
    ]
    stats_by_name = (
        {row.candidate: row for row in union_by_name(*stats_dfs).collect()}
        if stats_dfs
        else {}
    )

    report = [
        {"candidate": name, **_build_report_row(expected, df, stats_by_name.get(name))}
        for name, df in candidates.items()
    ]
    return create_literal_df(expected.sparkSession, report, _REPORT_SCHEMA)


def are_equivalent(
    expected: DataFrame,
    candidate: DataFrame,
    known_fingerprints: Sequence[Fingerprints] = (),
) -> bool:
    """Check whether some permutation of the candidate's columns makes the results equal as multisets.

    Two empty results are always equivalent. Single-column fingerprints, plus column-pair fingerprints when those
    are ambiguous, prune permutations without shuffling the rows. Only the remaining permutations are verified
    against the data. Pass ``known_fingerprints`` to reuse the single-column fingerprints of both results.
    """
    num_columns = len(expected.columns)
    if num_columns != len(candidate.columns):
        return expected.isEmpty() and candidate.isEmpty()
    expected, candidate = _normalize_columns(expected), _normalize_columns(candidate)
    indices = range(num_columns)

    single_columns = [(index,) for index in indices]
    expected_hashes, candidate_hashes = known_fingerprints or _compute_fingerprints(
        expected, candidate, single_columns
    )
    if (
        not expected_hashes
        or not candidate_hashes
        or sorted(expected_hashes.values()) != sorted(candidate_hashes.values())
    ):
        return expected_hashes == candidate_hashes
    canonical_indices = list(indices)
    if len(set(expected_hashes.values())) < num_columns:
        expected_hashes, candidate_hashes = _compute_fingerprints(
            expected, candidate, [*single_columns, *product(indices, indices)]
        )
        canonical_indices = [
            next(i for i in indices if candidate_hashes[i, j] == candidate_hashes[j, j])
            for j in indices
        ]

    def iter_permutations(prefix: ColumnIndices) -> Iterator[ColumnIndices]:
        index = len(prefix)
        if index == num_columns:
            yield prefix
        # Identical columns are interchangeable, so try only one of them.
        for candidate_index in {
            canonical_indices[i]: i for i in indices if i not in prefix
        }.values():
            pairs = (
                ((prev_index, index), (prev_match, candidate_index))
                for prev_index, prev_match in enumerate(prefix)
            )
            if expected_hashes[(index,)] == candidate_hashes[
                (candidate_index,)
            ] and all(
                expected_hashes.get(left) == candidate_hashes.get(right)
                for left, right in pairs
            ):
                yield from iter_permutations((*prefix, candidate_index))

    permuted_dfs = (
        candidate.select(*[candidate.columns[index] for index in order])
        for order in iter_permutations(())
    )
    return any(
        not _compute_diff_stats(expected, {"arranged": df}).first().unequal
        for df in permuted_dfs
    )


def _build_report_row(
    expected: DataFrame, candidate: DataFrame, stats: Row | None
) -> dict:
    if stats is None:
        return {"accuracy": 0.0, "equivalent": are_equivalent(expected, candidate)}
    return {
        "extra_rows": stats.extra,
        "missing_rows": stats.missing,
        "accuracy": 0.0 if stats.extra else stats.width / len(expected.columns),
        "equivalent": stats.surplus == 0
        and _is_multiset_equal(expected, candidate, stats),
    }


def _is_multiset_equal(expected: DataFrame, candidate: DataFrame, stats: Row) -> bool:
    """Check whether a candidate with the expected row count is equivalent, reusing the by-name diff ``stats``."""
    if len(expected.columns) != len(candidate.columns):
        return stats.rows == 0
    if not stats.unequal and stats.width == len(expected.columns):
        return True
    if not stats.prints:
        return are_equivalent(expected, candidate)
    known_fingerprints = [
        {(index,): value for index, value in enumerate(hashes)}
        for hashes in stats.prints
    ]
    return are_equivalent(
        expected, candidate.select(*map(quote, expected.columns)), known_fingerprints
    )


def _normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns by position and upcast integers and floats so that type width does not affect comparisons."""
    renamed_df = df.toDF(*[f"column{index}" for index in range(len(df.columns))])
    upcast_columns = {
        field.name: F.col(field.name).cast(
            "double" if isinstance(field.dataType, FloatType) else "bigint"
        )
        for field in renamed_df.schema
        if isinstance(field.dataType, (IntegralType, FloatType))
    }
    return renamed_df.withColumns(upcast_columns)


def _cast_to_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types in ``schema``. Failed casts go to ``misfits``, so those rows match no expected row."""
    cast_columns, cast_failures = {}, []
    for field, target_field in zip(df.schema, schema):
        data_types = (field.dataType, target_field.dataType)
        if data_types[0] != data_types[1] and not all(
            isinstance(data_type, NumericType) for data_type in data_types
        ):
            text = F.col(field.name).cast("string")
            is_nested = "<" in target_field.dataType.simpleString()
            cast_columns[field.name] = (
                F.col(field.name) if is_nested else text
            ).try_cast(target_field.dataType)
            cast_failures.append(
                F.when(
                    cast_columns[field.name].isNull(),
                    F.concat(F.lit(f"{field.name}="), text),
                )
            )
    return df.withColumns(
        {**cast_columns, "misfits": F.concat_ws(",", F.lit(""), *cast_failures)}
    )


def _is_hashable_type(data_type: DataType) -> bool:
    """Check whether a type is hashable and its equal values always have equal hashes."""
    return (
        data_type == StringType()
        if isinstance(data_type, StringType)
        else isinstance(data_type, AtomicType)
    )


def _compute_diff_stats(
    expected: DataFrame, candidates: Mapping[str, DataFrame], with_prints: bool = False
) -> DataFrame:
    """Return one row of diff statistics per candidate, comparing columns by position.

    ``extra``, ``missing`` and ``unequal`` count the distinct rows that are only in the candidate, only in
    ``expected``, or differ in multiplicity. ``rows`` is the candidate's row count and ``surplus`` is that count
    minus the expected one. If ``with_prints`` is set, ``prints`` holds the expected and candidate column
    fingerprints. It is left empty if casting or grouping the values could change them.
    """
    dfs = [_normalize_columns(df) for df in (expected, *candidates.values())]
    schema = dfs[0].schema
    has_same_types = all(df.dtypes == dfs[0].dtypes for df in dfs)
    with_prints = (
        with_prints
        and has_same_types
        and all(_is_hashable_type(field.dataType) for field in schema)
    )
    tagged_df = union_by_name(
        *[
            _cast_to_types(df, schema).withColumn("side", F.lit(side))
            for side, df in enumerate(dfs)
        ]
    )
    side_counts = [
        F.count_if(F.col("side") == side).alias(f"copies{side}")
        for side in range(len(dfs))
    ]
    summaries = []
    for side, name in enumerate(candidates, start=1):
        expected_count, actual_count = F.col("copies0"), F.col(f"copies{side}")
        fingerprints = [
            F.array(*[fingerprint(column, copies=count) for column in schema.names])
            for count in (expected_count, actual_count)
        ]
        summaries.append(
            F.struct(
                F.lit(name).alias("candidate"),
                F.lit(len(expected.columns)).alias("width"),
                F.count_if((expected_count == 0) & (actual_count > 0)).alias("extra"),
                F.count_if((expected_count > 0) & (actual_count == 0)).alias("missing"),
                F.count_if(expected_count != actual_count).alias("unequal"),
                null_to_zero(F.sum(actual_count)).alias("rows"),
                (
                    null_to_zero(F.sum(actual_count))
                    - null_to_zero(F.sum(expected_count))
                ).alias("surplus"),
                F.array(*(fingerprints if with_prints else ()))
                .cast("array<array<bigint>>")
                .alias("prints"),
            )
        )
    row_counts_df = tagged_df.groupBy(*tagged_df.columns[:-1]).agg(*side_counts)
    return row_counts_df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _compute_fingerprints(
    left_df: DataFrame, right_df: DataFrame, groups: Sequence[ColumnIndices]
) -> list[Fingerprints]:
    """Compute the fingerprint of each column group in both DataFrames. An empty DataFrame yields an empty dict."""
    fingerprints = F.array(
        *[fingerprint(*[left_df.columns[index] for index in group]) for group in groups]
    )
    sides = {"first": left_df, "second": right_df}
    aggregated_dfs = [
        df.groupBy(F.lit(side).alias("side")).agg(fingerprints.alias("prints"))
        for side, df in sides.items()
    ]
    fingerprints_by_side = {
        row.side: dict(zip(groups, row.prints))
        for row in union_by_name(*aggregated_dfs).collect()
    }
    return [fingerprints_by_side.get(side, {}) for side in sides]
