"""Data lineage for semantic objects, used to limit a source data change to the results it affects."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from facetwise.plans.manifest import (
    CumulativeMetric,
    Manifest,
    Metric,
    Model,
    View,
    find,
    get_declaration,
)
from facetwise.plans.metrics import dimension_sql
from facetwise.plans.paths import extract_join_paths
from facetwise.plans.statements import extract_table_name_candidates

SemanticObject = Model | Metric | CumulativeMetric | View

_ROW_WISE_OPERATORS = ("Project", "Filter", "Generate", "Union")


def sort_topologically(
    manifest: Manifest, items: Iterable[SemanticObject]
) -> list[SemanticObject]:
    """Return ``items`` and all objects they transitively read as tables, with dependencies first."""
    ordered, visited = [], set()

    def visit(nodes: Iterable[SemanticObject]) -> None:
        for node in nodes:
            if node.name not in visited:
                visited.add(node.name)
                visit(_get_referenced_objects(manifest, node))
                ordered.append(node)

    visit(items)
    return ordered


def get_source_tables(manifest: Manifest, item: SemanticObject) -> set[str]:
    """Return the lowercase, unqualified names of all source tables that an object may read."""
    upstream = sort_topologically(manifest, [item])
    return set().union(
        *(
            _get_referenced_tables(obj)
            for node in upstream
            for obj in (node, *_get_referenced_models(manifest, node))
        )
    )


def get_base_column_source_tables(manifest: Manifest, model: Model) -> set[str]:
    """Return the names of the source tables that a model may read, ignoring its calculated fields."""
    if model.base:
        return get_source_tables(
            manifest, get_declaration(manifest.objects, model.base, "base")
        )
    return _get_referenced_tables(model)


def is_row_wise(df: DataFrame, sources: Collection[DataFrame]) -> bool:
    """Return whether the optimized plan derives each row of ``df`` solely from one row of the checkpointed ``sources``."""
    plan, *source_plans = (
        input_df._jdf.queryExecution().optimizedPlan() for input_df in (df, *sources)
    )

    def is_row_wise_node(node) -> bool:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children:
            return any(node.sameResult(source_plan) for source_plan in source_plans)
        return node.nodeName() in _ROW_WISE_OPERATORS and all(
            map(is_row_wise_node, children)
        )

    return (
        plan.deterministic()
        and plan.subqueriesAll().isEmpty()
        and is_row_wise_node(plan)
    )


def _get_referenced_tables(item: SemanticObject) -> set[str]:
    if isinstance(item, Model) and item.table:
        return {item.table.table.rpartition(".")[2].lower()}
    return extract_table_name_candidates(getattr(item, "statement", None) or "")


def _get_referenced_objects(
    manifest: Manifest, item: SemanticObject
) -> list[SemanticObject]:
    if isinstance(item, View):
        return [
            obj
            for obj in manifest.objects
            if obj.name.lower() in extract_table_name_candidates(item.statement)
        ]
    objects = _get_referenced_models(manifest, item) or [item]
    return [
        get_declaration(manifest.objects, obj.base, "base")
        for obj in objects
        if obj.base
    ]


def _get_referenced_models(manifest: Manifest, item: SemanticObject) -> list[Model]:
    """Return the models whose stored columns an object reads: itself or its base, plus those on its join paths."""
    base = (
        item
        if isinstance(item, Model)
        else find(manifest.models, getattr(item, "base", ""))
    )
    if base is None:
        return []
    if isinstance(item, Model):
        expressions = [field.expression for field in item.columns if field.calculated]
    elif isinstance(item, Metric):
        names = [
            *(field.name for field in item.dimensions),
            *(grain.column for grain in item.time_grains),
        ]
        expressions = [dimension_sql(manifest, item, name) for name in names] + [
            field.expression for field in item.measures
        ]
    else:
        expressions = [item.expression, item.time_column]
    join_targets = {
        path[-1].target.lower()
        for sql in expressions
        for path in extract_join_paths(manifest, base.name, sql)
    }
    return [
        model
        for model in manifest.models
        if model.name == base.name or model.name.lower() in join_targets
    ]
