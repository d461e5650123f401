"""Metric queries that group measures of different grains by dimensions without double counting from join fan-out.

Every aggregate in a measure is first reduced to one partial aggregate per base row. The partial aggregates are
then merged by the requested dimensions, and the measures are computed from the merged values.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.functions import quote
from facetwise.functions.dates import UNIT_INTERVALS, can_roll_up_from, truncate
from facetwise.operators.calendar import Calendar, fill_calendar, to_date
from facetwise.operators.joins import union_by_name
from facetwise.plans.dependencies import compute_definition_digest
from facetwise.plans.expressions import (
    Aggregate,
    Name,
    extract_names,
    replace_aggregates,
    replace_names,
    to_spark_sql,
)
from facetwise.plans.fields import FieldJoiner, typed
from facetwise.plans.manifest import (
    Field,
    Manifest,
    ManifestError,
    Metric,
    TimeGrain,
    find,
    get_declaration,
)
from facetwise.plans.paths import fans_out, follow, extract_hops
from facetwise.plans.shared import SharedResultCache


class PartialAggregates(NamedTuple):
    """Stored partial aggregates of all a metric's measures, by ``dimensions`` and ``unit`` of the grain ``time``."""

    rows: Callable[[], DataFrame]
    dimensions: Sequence[str]
    time: str
    unit: str


def resolve_time_grain(
    metric: Metric, name: str | None, units: Sequence[str]
) -> TimeGrain:
    """Return the named time grain, or the metric's first by default, and check that it supports all ``units``."""
    if not metric.time_grains:
        raise ManifestError(f"Metric {metric.name!r} declares no time grain")
    grain = (
        get_declaration(metric.time_grains, name, "time grain")
        if name
        else metric.time_grains[0]
    )
    for unit in units:
        if unit.upper() not in grain.units:
            raise ManifestError(
                f"Metric {metric.name!r} does not declare the grain {unit!r}"
            )
    return grain


def dimension_sql(manifest: Manifest, metric: Metric, name: str) -> str:
    """Return a dimension's SQL over the metric's base, falling back to the base field of that name."""
    field = find(metric.dimensions, name)
    return (
        typed(manifest, field, field.expression or quote(field.name))
        if field
        else quote(name)
    )


class MetricQuery:
    """A query for selected measures of a metric, over the base rows that match ``where``.

    ``where`` is a SQL predicate over the metric's dimensions and the fields of its base. It is applied before
    grouping, so it may reference dimensions that are not in the output.

    A request is served from ``stored_aggregates`` if they are granular enough. Otherwise it is computed
    from the facts, or raises :class:`ManifestError` if ``use_facts`` is false.

    With a ``shared`` cache, measures on to-many paths are aggregated once for all base rows, and ``where`` is applied
    afterwards. Queries for the same measures then reuse those rows, regardless of their filters and grouping.
    """

    def __init__(
        self,
        joiner: FieldJoiner,
        metric: Metric,
        measures: Sequence[str] | None = None,
        where: str | None = None,
        stored_aggregates: PartialAggregates | None = None,
        use_facts: bool = True,
        shared: SharedResultCache | None = None,
    ) -> None:
        self._joiner = joiner
        self._manifest = joiner.manifest
        self._metric = metric
        self._where = where
        self._stored = stored_aggregates
        self._use_facts = use_facts
        self._shared = shared
        self._columns: dict[Aggregate, str] = {}
        selected = [
            get_declaration(metric.measures, name, f"measure of {metric.name}")
            for name in measures or ()
        ]
        self._measures = {
            field.name: self._measure_sql(field)
            for field in selected or metric.measures
        }

    def by(
        self,
        *dimensions: str,
        grain: str | None = None,
        time_grain_name: str | None = None,
        examples: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per combination of ``dimensions`` and, if a ``grain`` is given, period.

        The period column is named after the time grain; ``time_grain_name`` selects one if the metric has several.
        ``examples`` are extra dimensions that are not grouped by; their values come from one base row of each group.
        """
        time_grain = (
            resolve_time_grain(self._metric, time_grain_name, [grain])
            if grain
            else None
        )
        keys = [
            quote(name)
            for name in (*dimensions, *([time_grain.name] if time_grain else []))
        ]
        example_aggs = [F.first(quote(name)).alias(name) for name in examples]
        totals_df = (
            self._partials([*dimensions, *examples], time_grain, grain)
            .groupBy(*keys)
            .agg(*example_aggs, *self.merges())
        )
        return totals_df.selectExpr(*keys, *map(quote, examples), *self._results())

    def by_levels(self, levels: Mapping[str, Sequence[str]]) -> DataFrame:
        """Aggregate by grouping sets. ``level`` names each row's set; dimensions outside that set are null."""
        if len({frozenset(names) for names in levels.values()}) < len(levels):
            raise ManifestError("Two levels group by the same dimensions")
        dimensions = list(
            dict.fromkeys(name for names in levels.values() for name in names)
        )
        keys = [quote(name) for name in dimensions]
        label = F.lit(None)
        for level, names in levels.items():
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(reversed(dimensions))
                if name not in names
            )
            label = F.when(F.grouping_id() == grouping_id, level).otherwise(label)
        grouping_sets = [[quote(name) for name in names] for names in levels.values()]
        grouped = self._partials(dimensions, compact=True).groupingSets(
            grouping_sets, *keys
        )
        return grouped.agg(label.alias("level"), *self.merges()).selectExpr(
            "level", *keys, *self._results()
        )

    def by_grains(
        self,
        *dimensions: str,
        grains: Sequence[str] = (),
        time_grain_name: str | None = None,
    ) -> DataFrame:
        """Aggregate by ``grain``, ``period_start`` and ``dimensions``, for the given or all declared grains.

        The base is aggregated once, at a grain that rolls up to all the others.
        """
        time_grain = resolve_time_grain(self._metric, time_grain_name, grains)
        units = [unit.upper() for unit in grains or time_grain.units]
        base_unit = next(
            candidate
            for candidate in UNIT_INTERVALS
            if all(can_roll_up_from(unit, candidate) for unit in units)
        )
        periods = [
            F.struct(
                F.lit(unit).alias("grain"),
                truncate(quote(time_grain.name), unit).alias("period_start"),
            )
            for unit in units
        ]
        keys = [quote(name) for name in dimensions]
        partials_df = self._partials(dimensions, time_grain, base_unit, compact=True)
        return (
            partials_df.select(
                F.inline(F.array(*periods)), *keys, *self._columns.values()
            )
            .groupBy("grain", "period_start", *keys)
            .agg(*self.merges())
            .selectExpr("grain", "period_start", *keys, *self._results())
        )

    def over_calendar(
        self,
        calendar: Calendar,
        *dimensions: str,
        cumulative: Mapping[str, str] | None = None,
        time_grain_name: str | None = None,
    ) -> DataFrame:
        """Return one row per series and calendar period, including periods without facts.

        ``cumulative`` maps extra output column names to measures, accumulated from the start of the calendar through
        each period.
        """
        time_grain = resolve_time_grain(self._metric, time_grain_name, [calendar.unit])
        keys = [quote(name) for name in (*dimensions, time_grain.name)]
        cumulative_sql = {
            name: self._measures[measure]
            for name, measure in (cumulative or {}).items()
        }
        referenced_names = {
            name[0] for sql in cumulative_sql.values() for name in extract_names(sql)
        }
        cumulative_aggs = {
            column: agg
            for agg, column in self._columns.items()
            if column in referenced_names
        }
        distinct_columns = [
            column for column, agg in cumulative_aggs.items() if agg.distinct
        ]

        # A distinct value contributes to the running total only in the first period in which it appears.
        partials_df = self._partials(
            dimensions, time_grain, calendar.unit, compact=bool(distinct_columns)
        )
        delta_sql = {
            column: agg.merge(column) for column, agg in cumulative_aggs.items()
        }
        first_seen_dfs = []
        for column in distinct_columns:
            grouped = partials_df.filter(calendar.holds(keys[-1])).groupBy(
                *keys[:-1], F.col(column).alias(f"_new{column}")
            )
            first_seen_dfs.append(grouped.agg(F.min(keys[-1]).alias(time_grain.name)))
            delta_sql[column] = replace(cumulative_aggs[column], distinct=False).over(
                f"_new{column}"
            )
        delta_aggs = [
            F.expr(sql).alias(f"_gain{column}") for column, sql in delta_sql.items()
        ]
        totals_df = (
            union_by_name(partials_df, *first_seen_dfs)
            .groupBy(*keys)
            .agg(*self.merges(), *delta_aggs)
        )

        filled_df = fill_calendar(
            totals_df, dimensions, time_grain.name, calendar
        ).selectExpr("*", *self._results())
        merge_sql = {
            column: replace(agg, distinct=False).merge(f"_gain{column}")
            for column, agg in cumulative_aggs.items()
        }
        filled_df = filled_df.withColumns(
            {
                name: to_date(F.expr(sql), dimensions, time_grain.name)
                for name, sql in merge_sql.items()
            }
        )
        cumulative_exprs = [
            f"{sql} AS {quote(name)}" for name, sql in cumulative_sql.items()
        ]
        return filled_df.selectExpr(
            *keys, *map(quote, self._measures), *cumulative_exprs
        )

    def figures(self, dimensions: Sequence[str], unit: str) -> DataFrame:
        """Compute the rows of :class:`PartialAggregates` by ``dimensions`` and by ``unit`` of the first time grain."""
        time_grain = resolve_time_grain(self._metric, None, [unit])
        keys = [quote(name) for name in (*dimensions, time_grain.name)]
        return self.as_figures(self._partials(dimensions, time_grain, unit), keys)

    def distinct_values(self) -> list[str]:
        """Return the columns that hold the values of distinct aggregates, which act as extra grouping keys."""
        return [name for aggregate, name in self._columns.items() if aggregate.distinct]

    def as_figures(
        self, partials_df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
    ) -> DataFrame:
        """Merge partial aggregates by ``keys``, keeping them exactly re-aggregatable, and compute ``extra_aggs``.

        Each distinct aggregate gets separate rows, so a group's row count is the sum of their cardinalities
        rather than the product.
        """
        distinct_columns = self.distinct_values()
        if len(distinct_columns) > 1:
            row_tags = {
                name: name if name in distinct_columns else distinct_columns[0]
                for name in self._columns.values()
            }
            masked_columns = {
                name: F.when(F.col("_turn") == tag, F.col(name))
                for name, tag in row_tags.items()
            }
            partials_df = partials_df.withColumn(
                "_turn", F.explode(F.lit(distinct_columns))
            ).withColumns(masked_columns)
        merges = [
            *extra_aggs,
            *(
                merge
                for merge, agg in zip(self.merges(), self._columns)
                if not agg.distinct
            ),
        ]
        return (
            partials_df.groupBy(*keys, *distinct_columns).agg(*merges)
            if merges
            else partials_df.select(*keys, *distinct_columns).distinct()
        )

    def per_fact(
        self, dimensions: Sequence[str], expressions: Mapping[str, str]
    ) -> DataFrame:
        """Return each base row as ``_row``, with its ``_time``, dimensions, ``expressions`` and partial aggregates.

        Base rows are not aggregated until :meth:`as_figures`, so the base may be a streaming DataFrame.
        """
        joiner = self._joiner
        base = self._metric.base
        time_column = resolve_time_grain(self._metric, None, []).column
        if any(
            agg.distinct and fans_out(self._manifest, base, agg.argument)
            for agg in self._columns
        ):
            raise ManifestError(
                "A distinct measure on a to-many path has no value per fact; store it by period"
            )
        output_exprs = {
            name: self._required_dimension(name) for name in dimensions
        } | dict(expressions)
        output_exprs["_time"] = (
            f"CAST({dimension_sql(self._manifest, self._metric, time_column)} AS TIMESTAMP_NTZ)"
        )
        output_exprs |= {
            name: joiner.partial(base, aggregate)
            for aggregate, name in self._columns.items()
        }
        facts_df = self._passing(joiner.rows(base)).withColumn("_row", F.struct("*"))
        return joiner.attach(facts_df, base, output_exprs).select(
            "_row", *map(quote, output_exprs)
        )

    def merges(self) -> list[Column]:
        """The aggregates that combine partial results, under the same names."""
        return [
            F.expr(aggregate.merge(name)).alias(name)
            for aggregate, name in self._columns.items()
        ]

    def _measure_sql(self, field: Field) -> str:
        sql = replace_aggregates(field.expression or "", self._column)
        if sql == (field.expression or ""):
            raise ManifestError(
                f"Measure {field.name!r} needs one of sum, count, avg, min and max"
            )
        return typed(self._manifest, field, to_spark_sql(sql))

    def _column(self, aggregate: Aggregate) -> str:
        """The name of an aggregate's partial results, which is the same in every query and in stored figures."""
        digest = hashlib.sha256(aggregate.over(aggregate.argument).encode()).hexdigest()
        return self._columns.setdefault(
            aggregate, f"_{aggregate.function}_{digest[:10]}"
        )

    def _results(self) -> list[str]:
        return [f"{sql} AS {quote(name)}" for name, sql in self._measures.items()]

    def _dimension_sql(self, name: Name) -> str | None:
        is_dimension = len(name) == 1 and find(self._metric.dimensions, name[0])
        return (
            dimension_sql(self._manifest, self._metric, name[0])
            if is_dimension
            else None
        )

    def _required_dimension(self, name: str) -> str:
        return dimension_sql(
            self._manifest,
            self._metric,
            get_declaration(self._metric.dimensions, name, "dimension").name,
        )

    def _passing(self, df: DataFrame) -> DataFrame:
        if not self._where:
            return df
        filter_exprs = {"_passes": replace_names(self._where, self._dimension_sql)}
        return (
            self._joiner.attach(df, self._metric.base, filter_exprs)
            .filter("_passes")
            .drop("_passes")
        )

    def _shared_rows(self, partial_exprs: Mapping[str, str]) -> DataFrame:
        """Return all base rows with their partial aggregates, using the shared cache."""
        joiner, base = self._joiner, self._metric.base
        cache_key = (
            compute_definition_digest(self._manifest, self._metric.name),
            base,
            frozenset(partial_exprs.items()),
        )
        return self._shared.get(
            cache_key, lambda: joiner.attach(joiner.rows(base), base, partial_exprs)
        )

    def _beyond_stored(
        self, dimensions: Sequence[str], time_grain: TimeGrain | None, unit: str | None
    ) -> list[str]:
        """What a request groups or filters by that the stored figures do not have."""
        fields = [
            *self._metric.dimensions,
            *self._manifest.columns_of(self._metric.base),
        ]
        stored = self._stored
        filter_columns = [
            ".".join(name)
            for name in extract_names(self._where or "")
            if len(name) > 1 or find(fields, name[0])
        ]
        missing = [
            name
            for name in (*dimensions, *filter_columns)
            if name.lower() not in map(str.lower, stored.dimensions)
        ]
        if time_grain and not (
            time_grain.name == stored.time and can_roll_up_from(unit, stored.unit)
        ):
            missing.append(f"{time_grain.name} by {unit.upper()}")
        return missing

    def _stored_partials(
        self, dimensions: Sequence[str], time_grain: TimeGrain | None, unit: str | None
    ) -> DataFrame:
        periods = (
            [truncate(quote(time_grain.name), unit).alias(time_grain.name)]
            if time_grain
            else []
        )
        stored_df = self._stored.rows().filter(to_spark_sql(self._where or "TRUE"))
        return stored_df.select(
            *map(quote, dimensions), *periods, *self._columns.values()
        )

    def _partials(
        self,
        dimensions: Sequence[str],
        time_grain: TimeGrain | None = None,
        unit: str | None = None,
        compact: bool = False,
    ) -> DataFrame:
        """Return dimension values with partial aggregates. ``compact`` pre-aggregates rows with the same keys."""
        if self._stored:
            missing = self._beyond_stored(dimensions, time_grain, unit)
            if not missing:
                return self._stored_partials(dimensions, time_grain, unit)
            if not self._use_facts:
                raise ManifestError(
                    f"The stored figures of {self._metric.name!r} do not have {', '.join(missing)}"
                )

        # Distinct aggregates across a to-many hop have no partial value per base row, so they get separate rows.
        joiner, base = self._joiner, self._metric.base
        to_many_aggs = [
            agg for agg in self._columns if fans_out(self._manifest, base, agg.argument)
        ]
        distinct_to_many = {
            agg: self._columns[agg] for agg in to_many_aggs if agg.distinct
        }
        partial_exprs = {
            name: joiner.partial(base, agg)
            for agg, name in self._columns.items()
            if agg not in distinct_to_many
        }
        use_cache = self._shared is not None and len(distinct_to_many) < len(
            to_many_aggs
        )

        df = self._passing(
            self._shared_rows(partial_exprs) if use_cache else joiner.rows(base)
        )
        dimension_exprs = {name: self._required_dimension(name) for name in dimensions}
        if time_grain:
            period_column = dimension_exprs[time_grain.name] = joiner.new_name()
            time_sql = dimension_sql(self._manifest, self._metric, time_grain.column)
            df = joiner.attach(df, base, {period_column: time_sql}).withColumn(
                period_column, truncate(period_column, unit)
            )

        distinct_dfs = []
        for aggregate, name in distinct_to_many.items():
            key_exprs = {joiner.new_name(): sql for sql in dimension_exprs.values()}
            values_df = joiner.reach(
                joiner.attach(df, base, key_exprs),
                base,
                aggregate.argument,
                name,
                key_exprs,
            )
            # Rebalance by value: with the joins' partitioning, nearly all values would be in every task's hash table.
            values_df = values_df.hint("rebalance", name)
            distinct_dfs.append(
                (values_df.distinct() if compact else values_df).toDF(
                    *dimension_exprs, name
                )
            )
        if not use_cache:
            df = joiner.attach(df, base, partial_exprs, filtered=bool(self._where))
        return union_by_name(
            self._with_dimensions(df, dimension_exprs, list(partial_exprs), compact),
            *distinct_dfs,
        )

    def _with_dimensions(
        self,
        df: DataFrame,
        dimensions: Mapping[str, str],
        partial_columns: Sequence[str],
        compact: bool,
    ) -> DataFrame:
        """Select dimensions and partial aggregates, pre-aggregating by foreign key before any lookup join."""
        joiner, base = self._joiner, self._metric.base
        lookup_inputs = {
            name: self._lookup_inputs(sql) for name, sql in dimensions.items()
        }
        local_aliases = {
            name: joiner.new_name() for name in dimensions if not lookup_inputs[name]
        }
        df = joiner.attach(
            df,
            base,
            {column: dimensions[name] for name, column in local_aliases.items()},
        )

        if compact or len(local_aliases) < len(dimensions):
            aggs_by_column = {
                name: agg
                for agg, name in self._columns.items()
                if name in partial_columns
            }
            distinct_columns = [
                name for name, agg in aggs_by_column.items() if agg.distinct
            ]
            keys = dict.fromkeys(
                [
                    *local_aliases.values(),
                    *distinct_columns,
                    *(key for inputs in lookup_inputs.values() for key in inputs),
                ]
            )
            merges = [
                F.expr(agg.merge(name)).alias(name)
                for name, agg in aggs_by_column.items()
                if name not in keys
            ]
            df = df.groupBy(*map(quote, keys)).agg(
                F.count("*").alias(joiner.new_name()), *merges
            )
        return joiner.attach(df, base, {**dimensions, **local_aliases}).select(
            *map(quote, dimensions), *partial_columns
        )

    def _lookup_inputs(self, sql: str) -> list[str]:
        """Return the base columns that a dimension depends on, or an empty list if it needs no join."""
        base, columns, hops = self._metric.base, [], []
        pending = [sql]
        while pending:
            expression = pending.pop()
            hops += extract_hops(self._manifest, base, expression)
            for name in extract_names(expression):
                path, _ = follow(self._manifest, base, name)
                field = find(self._manifest.columns_of(base), name[0])
                if path:
                    columns += path[0].columns_of(base)
                    if path[0].to_many:
                        columns.append(
                            get_declaration(
                                self._manifest.models, base, "model"
                            ).primary_key
                        )
                elif field and field.calculated:
                    pending.append(field.expression)
                elif field:
                    columns.append(field.name)
        return [name.lower() for name in columns if name] if hops else []
