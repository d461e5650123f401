"""The entry point for querying a manifest."""

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from facetwise.functions import quote
from facetwise.plans.calculated import Calculation
from facetwise.plans.dependencies import compute_definition_digest
from facetwise.plans.expressions import Name, replace_names, to_spark_sql, quote_name
from facetwise.plans.fields import FieldJoiner, typed
from facetwise.plans.lineage import SemanticObject, is_row_wise
from facetwise.plans.macros import define_macros
from facetwise.plans.manifest import (
    Field,
    Manifest,
    ManifestError,
    Metric,
    Model,
    TimeGrain,
    View,
    find,
    get_declaration,
)
from facetwise.plans.metrics import PartialAggregates, MetricQuery
from facetwise.plans.paths import Hop, resolve_hop
from facetwise.plans.readings import Reading, find_readings
from facetwise.plans.related import collect_top_related_rows, join_related_pairs
from facetwise.plans.rules import validate_manifest
from facetwise.plans.shared import SharedResultCache
from facetwise.plans.statements import (
    PREVIEW_ROWS,
    normalise_statement,
    run_statement,
    apply_replacements,
    extract_table_name_candidates,
)
from facetwise.plans.stored_metric import MaterialisedMetric
from facetwise.plans.types import to_spark_type
from facetwise.sources.dataset import find_table
from facetwise.sources.results import ResultCache

Columns = Sequence[str] | Mapping[str, str]

# Names of the objects the current thread is building, used to detect circular definitions.
_OBJECTS_BEING_OPENED: ContextVar[frozenset[str]] = ContextVar(
    "opening", default=frozenset()
)


class SemanticLayer:
    """A manifest bound to source data. Queries return ordinary DataFrames.

    Source tables are looked up in ``tables`` first, then in the Spark catalog. Models and metrics
    that the manifest marks as cached are served from ``cache``, if provided. A batch of metric
    queries can use the same ``shared`` cache so that common results are computed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        manifest: Manifest,
        tables: Mapping[str, DataFrame] | None = None,
        cache: ResultCache | None = None,
        shared: SharedResultCache | None = None,
    ) -> None:
        validate_manifest(manifest)
        self.spark, self.manifest = spark, manifest
        self._tables = {} if tables is None else tables
        self.cache = cache
        self._shared = shared
        self._bound: dict[str, DataFrame] = {}

    def select(
        self, model: str, columns: Columns, where: str | None = None
    ) -> DataFrame:
        """Select columns at the model's row grain, joining only the referenced relationship paths.

        ``columns`` lists field names, or maps output names to expressions such as
        ``customer.nation.n_name`` or ``count(lines.l_linenumber) > 1``.
        """
        expressions = _to_expression_map(columns)
        joiner = self._joiner(*expressions.values(), where)
        if where is None:
            return joiner.select(model, expressions)
        return (
            joiner.select(model, {**expressions, "_passes": where})
            .filter("_passes")
            .drop("_passes")
        )

    def metric(
        self,
        name: str,
        measures: Sequence[str] | None = None,
        where: str | None = None,
        figures: PartialAggregates | None = None,
    ) -> MetricQuery:
        """Start a metric query, to be completed with one of the grouping methods of :class:`MetricQuery`.

        The query uses the partial aggregates in ``figures`` whenever they are sufficient. These default
        to the aggregates materialised at the metric's stored grain.
        """
        metric = get_declaration(self.manifest.metrics, name, "metric")
        if figures is None and self._keeps_figures(metric):
            figures = self.stored_metric(name).figures
        return MetricQuery(
            self._metric_joiner(metric, where),
            metric,
            measures,
            where,
            figures,
            shared=self._shared,
        )

    def stored_metric(self, name: str) -> MaterialisedMetric:
        """Return the materialisation, in this layer's cache, of a metric that declares a stored grain."""
        metric = get_declaration(self.manifest.metrics, name, "metric")
        if self.cache is None:
            raise ManifestError(f"The layer needs a cache to store {metric.name!r} in")
        return MaterialisedMetric(
            self._metric_joiner(metric),
            metric,
            self.cache.store(f"figures of {metric.name}"),
        )

    def cumulative(
        self, name: str, by: Columns = (), per_period: str | None = None
    ) -> DataFrame:
        """Compute a cumulative metric for every period in its window, grouped by the base fields in ``by``.

        ``per_period`` names an additional column holding the non-cumulative value for each period.
        """
        cumulative_metric = get_declaration(
            self.manifest.cumulative_metrics, name, "cumulative metric"
        )
        dimensions = [
            Field(alias, expression=sql)
            for alias, sql in _to_expression_map(by).items()
        ]
        measure = Field(
            per_period or "_per_period", expression=cumulative_metric.expression
        )
        grain = TimeGrain(
            cumulative_metric.period,
            cumulative_metric.time_column,
            [cumulative_metric.calendar.unit],
        )
        metric = Metric(
            cumulative_metric.name,
            cumulative_metric.base,
            dimensions,
            [measure],
            [grain],
        )
        query = MetricQuery(self._metric_joiner(metric), metric)
        return query.over_calendar(
            cumulative_metric.calendar,
            *by,
            cumulative={cumulative_metric.measure: measure.name},
        ).drop("_per_period")

    def table(self, name: str, refresh: bool = False) -> DataFrame:
        """Return a full model, view or metric. A metric is grouped by all of its dimensions."""
        item = get_declaration(self.manifest.objects, name, "model, metric or view")
        if refresh and self._keeps_figures(item):
            self.stored_metric(name).rebuild()
        return self._open(item, refresh)

    def stored_values(self, name: str) -> DataFrame:
        """Return the raw values of a model's stored columns, before type casts and enum mappings."""
        model = get_declaration(self.manifest.models, name, "model")
        columns = {
            field.name: field.expression or quote(field.name)
            for field in model.stored_columns
        }
        self._define_macros(model.statement, *columns.values())
        return self._source(model).selectExpr(
            *(f"{to_spark_sql(sql)} AS {quote(name)}" for name, sql in columns.items())
        )

    def rows_from(
        self, model: str, sources: Mapping[str, DataFrame]
    ) -> DataFrame | None:
        """Compute a model's stored columns from a checkpointed subset of its source rows.

        Return None if the model is not a row-wise transformation of those rows, for example when it
        uses a join, an aggregate or a window.
        """
        df = SemanticLayer(
            self.spark, self.manifest, ChainMap(sources, self._tables)
        )._rows(model)
        return df if is_row_wise(df, sources.values()) else None

    def preview(self, name: str, limit: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to ``limit`` rows of a model, view or metric."""
        return self.table(name).limit(limit)

    def sql(
        self,
        statement: str,
        dimensions: Mapping[str, Sequence[str]] | None = None,
        filters: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Run a Spark SQL query that references manifest objects by name. Double quotes delimit identifiers.

        Only the calculated fields and measures that the statement references are computed. For each metric
        reference, predicates on dimensions are pushed down to the base rows, which are then aggregated by the
        dimensions that the same query block selects, groups by or joins on. A dimension used only for sorting,
        or only in a predicate with a measure, a subquery or another table, is rejected as ambiguous.

        ``dimensions`` and ``filters`` are keyed by metric name. ``dimensions`` fixes the dimensions that a metric
        exposes and is grouped by, and ``filters`` adds a predicate like ``where`` in :meth:`metric`.
        """
        statement = normalise_statement(replace_names(statement, self._unqualified))
        self._define_macros(statement)
        candidates = extract_table_name_candidates(statement)
        names = {
            item.name
            for item in self.manifest.objects
            if item.name.lower() in candidates
        } - _OBJECTS_BEING_OPENED.get()
        items = {name: find(self.manifest.objects, name) for name in sorted(names)}
        if not any(map(_depends_on_selected_fields, items.values())):
            return run_statement(
                self.spark,
                statement,
                {name: self._open(item) for name, item in items.items()},
            )

        dimensions, filters = self._by_metric(dimensions), self._by_metric(filters)
        for name in items.keys() & dimensions.keys():
            selected_dimensions = [
                get_declaration(items[name].dimensions, dimension, "dimension")
                for dimension in dimensions[name]
            ]
            items[name] = replace(items[name], dimensions=selected_dimensions)
        schema_dfs = {name: self._outline(item) for name, item in items.items()}
        dfs, replacements = {}, []
        for table_ref in find_readings(
            run_statement(self.spark, statement, schema_dfs), items
        ):
            name = binding = table_ref.table
            if name in dfs and _depends_on_selected_fields(items[name]):
                binding = f"{name}#{len(dfs)}"
                replacements.append(
                    (
                        table_ref.place,
                        quote(binding)
                        + ("" if table_ref.has_alias else f" AS {quote(name)}"),
                    )
                )
            if name in dimensions:
                table_ref.selected.update(
                    field.name for field in items[name].dimensions
                )
            dfs[binding] = self._read(items[name], table_ref, filters.get(name))
        return run_statement(
            self.spark, apply_replacements(statement, replacements), dfs
        )

    def register(self) -> None:
        """Register every object as a temporary view, for code that calls ``spark.sql`` directly."""
        for name, df in {
            item.name: self.table(item.name) for item in self.manifest.objects
        }.items():
            df.createOrReplaceTempView(quote(name))

    def with_calculations(
        self, model: str, calculations: Sequence[Calculation]
    ) -> "SemanticLayer":
        """Return a new layer with calculated fields added to ``model``, validated against the modelling rules."""
        model_def = get_declaration(self.manifest.models, model, "model")
        fields = []
        for calculation in calculations:
            target = model_def.name
            for step in calculation.path:
                target = self._hop(target, step).target
            column = get_declaration(
                self.manifest.columns_of(target),
                calculation.column,
                f"column of {target}",
            )
            target_df = (
                self.select(target, [column.name])
                if column.calculated
                else self._rows(target)
            )
            fields.append(calculation.as_field(target_df.schema[column.name].dataType))
        return self.with_fields(model, fields)

    def with_fields(self, model: str, fields: Sequence[Field]) -> "SemanticLayer":
        """Return a new layer with ``fields`` added to ``model``, validated against the modelling rules."""
        model_def = get_declaration(self.manifest.models, model, "model")
        extended_model = replace(model_def, columns=(*model_def.columns, *fields))
        models = tuple(
            extended_model if item is model_def else item
            for item in self.manifest.models
        )
        return SemanticLayer(
            self.spark, replace(self.manifest, models=models), self._tables, self.cache
        )

    def related(
        self, model: str, relationship: str, columns: Columns, related_columns: Columns
    ) -> DataFrame:
        """Return one row per matching pair in a relationship, for any cardinality and join condition."""
        left_exprs = _to_expression_map(columns)
        right_exprs = _to_expression_map(related_columns)
        return join_related_pairs(
            self._joiner(*left_exprs.values(), *right_exprs.values()),
            self._hop(model, relationship),
            left_exprs,
            right_exprs,
        )

    def first_related(
        self,
        model: str,
        relationship: str,
        columns: Columns,
        related_columns: Columns,
        n: int,
    ) -> DataFrame:
        """Return each row with its first ``n`` related rows, as an array of structs named after ``relationship``.

        Related rows are ordered by the relationship's sort keys (nulls last), then by the related model's primary key.
        """
        left_exprs = _to_expression_map(columns)
        right_exprs = _to_expression_map(related_columns)
        return collect_top_related_rows(
            self._joiner(*left_exprs.values(), *right_exprs.values()),
            self._hop(model, relationship),
            left_exprs,
            right_exprs,
            n,
            relationship,
        )

    def _joiner(self, *expressions: str | None) -> FieldJoiner:
        """Define the macros that ``expressions`` call and return a joiner for a single query."""
        self._define_macros(*expressions)
        return FieldJoiner(self.manifest, self._rows)

    def _hop(self, model: str, relationship: str) -> Hop:
        hop = resolve_hop(self.manifest, model, relationship)
        if hop is None:
            raise ManifestError(
                f"No relationship {relationship!r} leads away from {model!r}"
            )
        return hop

    def _metric_joiner(self, metric: Metric, where: str | None = None) -> FieldJoiner:
        return self._joiner(
            *(field.expression for field in (*metric.dimensions, *metric.measures)),
            where,
        )

    def _by_metric(self, options: Mapping | None) -> dict:
        return {
            get_declaration(self.manifest.metrics, name, "metric").name: value
            for name, value in (options or {}).items()
        }

    def _keeps_figures(self, item: SemanticObject) -> bool:
        return bool(
            self.cache
            and isinstance(item, Metric)
            and item.cached
            and item.stored_grain
        )

    def _keeps_result(self, item: SemanticObject) -> bool:
        return bool(
            self.cache
            and getattr(item, "cached", False)
            and not self._keeps_figures(item)
        )

    def _outline(self, item: SemanticObject) -> DataFrame:
        """Return a DataFrame with the object's schema, for query analysis.

        Use the declared types if every field has one; otherwise build the object to infer them.
        """
        types = {
            field.name: to_spark_type(field.type) for field in _get_visible_fields(item)
        }
        if not types or not all(types.values()):
            with _guard_against_cycles(item):
                return self._build(item)
        return self.spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {spark_type}) AS {quote(name)}"
                for name, spark_type in types.items()
            )
        )

    def _read(
        self, item: SemanticObject, table_ref: Reading, where: str | None
    ) -> DataFrame:
        """Read an object for one table reference, pruning unused fields and pushing down filters where possible."""
        if not _depends_on_selected_fields(item):
            return self._open(item)
        if isinstance(item, Model):
            required_fields = [
                field
                for field in item.columns
                if not field.calculated or field.name in table_ref.columns
            ]
            return self._open(replace(item, columns=required_fields))

        group_by = [
            field for field in item.dimensions if field.name in table_ref.selected
        ]
        filter_dimensions = [
            field.name
            for field in item.dimensions
            if field.name in table_ref.columns - table_ref.selected
        ]
        measures = [
            field.name for field in item.measures if field.name in table_ref.columns
        ]
        pushdown_filters = [
            sql
            for sql, columns in table_ref.filters.items()
            if columns.isdisjoint(measures)
        ]
        post_agg_filter_columns = [
            columns
            for sql, columns in table_ref.filters.items()
            if sql not in pushdown_filters
        ]
        if ambiguous := table_ref.tested.union(*post_agg_filter_columns).intersection(
            filter_dimensions
        ):
            raise ManifestError(
                f"It is ambiguous whether {item.name!r} is to be totalled by {min(ambiguous)!r}. Select that "
                "dimension, test it in a condition on dimensions alone, or pass the condition as a filter"
            )
        if self._keeps_result(item) and not (filter_dimensions or where):
            return self._open(replace(item, dimensions=group_by))
        where = " AND ".join(f"({sql}\n)" for sql in (*pushdown_filters, where) if sql)
        # The statement reapplies its filters, so each aggregated row carries dimension values from a matching base row.
        with _guard_against_cycles(item):
            return self._totals(
                item.name,
                [field.name for field in group_by],
                measures,
                where,
                filter_dimensions,
            )

    def _totals(
        self,
        metric: str,
        group_by: Sequence[str],
        measures: Sequence[str],
        where: str,
        filter_dimensions: Sequence[str],
    ) -> DataFrame:
        """Aggregate a metric, reusing the result across statements in a batch that request the same aggregation."""

        def compute() -> DataFrame:
            return self.metric(metric, measures, where).by(
                *group_by, examples=filter_dimensions
            )

        if self._shared is None:
            return compute()
        cache_key = (
            compute_definition_digest(self.manifest, metric),
            metric,
            tuple(group_by),
            tuple(measures),
            where,
            tuple(filter_dimensions),
        )
        return self._shared.get(cache_key, compute)

    def _open(self, item: SemanticObject, refresh: bool = False) -> DataFrame:
        """Build an object, or a copy with pruned fields, using the result cache where enabled.

        For a metric without a stored grain, each requested grain is cached separately.
        """
        with _guard_against_cycles(item):
            if not self._keeps_result(item):
                return self._build(item)
            cache_key = " by ".join(
                [item.name, *(field.name for field in getattr(item, "dimensions", ()))]
            )
            digest = compute_definition_digest(self.manifest, item.name)
            return self.cache.serve(
                cache_key,
                digest,
                lambda: self._build(item),
                refresh,
                item.max_age,
                item.name,
            )

    def _build(self, item: SemanticObject) -> DataFrame:
        if isinstance(item, Model):
            return self._joiner().select(
                item.name,
                _to_expression_map([field.name for field in _get_visible_fields(item)]),
            )
        if isinstance(item, Metric):
            query = self.metric(item.name, [field.name for field in item.measures])
            return query.by(*(field.name for field in item.dimensions))
        return (
            self.sql(item.statement)
            if isinstance(item, View)
            else self.cumulative(item.name)
        )

    def _rows(self, name: str) -> DataFrame:
        """Return a model's stored columns, or the full table for any other object."""
        model = find(self.manifest.models, name)
        if model is None:
            return self.table(name)
        self._define_macros(
            *(field.expression for field in model.columns if field.calculated)
        )
        if model.name not in self._bound:
            quoted_names = {field: quote(field.name) for field in model.stored_columns}
            columns = [
                f"{typed(self.manifest, field, name)} AS {name}"
                for field, name in quoted_names.items()
            ]
            self._bound[model.name] = self.stored_values(model.name).selectExpr(
                *columns
            )
        return self._bound[model.name]

    def _source(self, model: Model) -> DataFrame:
        if model.base:
            return self.table(model.base)
        if model.statement:
            return run_statement(self.spark, model.statement, self._tables)
        reference = model.table
        for name in (f"{reference.schema}.{reference.table}", reference.table):
            if name in self._tables:
                return self._tables[name]
        return find_table(
            self.spark, reference.table, reference.schema, reference.catalog
        )

    def _unqualified(self, name: Name) -> str | None:
        """Strip the manifest's catalog and schema prefix from an object name, or return None if not applicable."""
        for qualifiers in (
            (self.manifest.catalog, self.manifest.schema),
            (self.manifest.schema,),
        ):
            remaining_parts = name[len(qualifiers) :]
            if (
                name[: len(qualifiers)] == qualifiers
                and remaining_parts
                and find(self.manifest.objects, remaining_parts[0])
            ):
                return quote_name(remaining_parts)
        return None

    def _define_macros(self, *sql_fragments: str | None) -> None:
        define_macros(self.spark, self.manifest.macros, sql_fragments)


def _to_expression_map(columns: Columns) -> dict[str, str]:
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: quote(name) for name in columns}
    )


@contextmanager
def _guard_against_cycles(item: SemanticObject) -> Iterator[None]:
    if item.name in _OBJECTS_BEING_OPENED.get():
        raise ManifestError(f"{item.name!r} is defined in terms of itself")
    token = _OBJECTS_BEING_OPENED.set(_OBJECTS_BEING_OPENED.get() | {item.name})
    try:
        yield
    finally:
        _OBJECTS_BEING_OPENED.reset(token)


def _get_visible_fields(item: SemanticObject) -> list[Field]:
    """Return the declared fields that a statement can reference. Views and cumulative metrics declare none."""
    if isinstance(item, Model):
        return [
            field
            for field in item.columns
            if not field.relationship and not field.hidden
        ]
    return [*item.dimensions, *item.measures] if isinstance(item, Metric) else []


def _depends_on_selected_fields(item: SemanticObject) -> bool:
    """Return whether an object's plan depends on the fields referenced. Cached models are always stored in full."""
    return isinstance(item, Metric) or any(
        field.calculated and not item.cached for field in _get_visible_fields(item)
    )
