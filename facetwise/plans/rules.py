"""Validate manifest declarations against the modelling rules before any data is read."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import replace
from graphlib import CycleError, TopologicalSorter
from typing import Any, NamedTuple

from facetwise.plans.expressions import Aggregate, extract_names, replace_aggregates
from facetwise.plans.manifest import (
    Field,
    Manifest,
    ManifestError,
    Model,
    Relationship,
    find,
    get_declaration,
)
from facetwise.plans.paths import Hop, fans_out, split_first_hop, follow


class ValidationIssue(NamedTuple):
    declaration: Any
    message: str


def validate_manifest(manifest: Manifest) -> None:
    """Raise :class:`ManifestError` for the first validation issue in the manifest."""
    issue = next(_find_issues(manifest, manifest), None)
    if issue:
        raise ManifestError(issue.message)


def usable_part(source: str | Mapping[str, Any]) -> tuple[Manifest, list[str]]:
    """Parse a JSON manifest, drop invalid declarations and their dependents, and return it with the error messages.

    This way, one stale field does not prevent a deployment's valid models from being queried.
    """
    errors: list[str] = []
    manifest = original = Manifest.from_json(source, on_error=errors.append)
    while issues := list(_find_issues(manifest, original)):
        errors += [issue.message for issue in issues]
        manifest = _remove_declarations(
            manifest, {id(issue.declaration) for issue in issues}
        )
    return manifest, list(dict.fromkeys(errors))


def _remove_declarations(manifest: Manifest, excluded_ids: set[int]) -> Manifest:
    def drop_excluded(items: Iterable) -> tuple:
        return tuple(item for item in items if id(item) not in excluded_ids)

    return replace(
        manifest,
        models=tuple(
            replace(model, columns=drop_excluded(model.columns))
            for model in drop_excluded(manifest.models)
        ),
        relationships=drop_excluded(manifest.relationships),
        metrics=drop_excluded(manifest.metrics),
        cumulative_metrics=drop_excluded(manifest.cumulative_metrics),
    )


def _find_issues(manifest: Manifest, original: Manifest) -> Iterator[ValidationIssue]:
    """Yield the validation issues in ``manifest``, which is ``original`` or a subset of its declarations."""
    yield from _repeats(
        "model or metric",
        [*manifest.models, *manifest.metrics, *manifest.cumulative_metrics],
    )
    yield from _repeats("relationship", manifest.relationships)
    for relationship in manifest.relationships:
        yield from _run_check(_check_relationship, relationship, manifest)

    fields, dependencies = {}, {}
    for model in manifest.models:
        yield from _repeats(f"column of {model.name}", model.columns)
        for field in (field for field in model.columns if field.calculated):
            qualified_name = f"{model.name}.{field.name}".lower()
            fields[qualified_name], dependencies[qualified_name] = field, set()
            yield from _run_check(
                _check_calculated_field,
                field,
                model,
                manifest,
                original,
                dependencies[qualified_name].add,
            )
    yield from _find_cycle_issues("Calculated fields", fields, dependencies)

    derived = {
        item.name.lower(): item
        for item in manifest.objects
        if getattr(item, "base", None)
    }
    for item in derived.values():
        if not find(manifest.objects, item.base):
            yield ValidationIssue(
                item, f"{item.name}: Unknown base object: {item.base!r}"
            )
    yield from _find_cycle_issues(
        "Base objects",
        derived,
        {name: {item.base.lower()} for name, item in derived.items()},
    )


def _run_check(
    check: Callable[..., None], declaration: Any, *context: Any
) -> Iterator[ValidationIssue]:
    try:
        check(declaration, *context)
    except ManifestError as error:
        yield ValidationIssue(declaration, f"{declaration.name}: {error}")


def _repeats(kind: str, items: Iterable) -> Iterator[ValidationIssue]:
    seen = set()
    for item in items:
        if item.name.lower() in seen:
            yield ValidationIssue(item, f"More than one {kind} is named {item.name!r}")
        seen.add(item.name.lower())


def _find_cycle_issues(
    kind: str, declarations: Mapping[str, Any], dependencies: Mapping[str, set[str]]
) -> Iterator[ValidationIssue]:
    try:
        TopologicalSorter(dependencies).prepare()
    except CycleError as error:
        cycle = error.args[1]
        yield from (
            ValidationIssue(
                declarations[name], f"{kind} form a cycle: {' -> '.join(cycle)}"
            )
            for name in cycle
        )


def _check_relationship(relationship: Relationship, manifest: Manifest) -> None:
    hop = Hop.along(relationship, relationship.models[0])
    for name in relationship.models:
        model = get_declaration(manifest.models, name, "model")
        if not hop.columns_of(name):
            raise ManifestError(f"The condition reads no column of {name!r}")
        for column in hop.columns_of(name):
            get_declaration(model.stored_columns, column, f"column of {name}")
    if not (hop.spans or re.search(r"(?<![<>!])=|<=>", relationship.condition)):
        raise ManifestError(
            "The condition needs an equality, a column between two of the other model, or two ranges that overlap; "
            "otherwise every row would be compared with every other"
        )


def _check_calculated_field(
    field: Field,
    model: Model,
    manifest: Manifest,
    original: Manifest,
    note_read: Callable[[str], None],
) -> None:
    if not field.expression:
        raise ManifestError(f"A calculated field of {model.name!r} needs an expression")

    def validate_and_mask(aggregate: Aggregate) -> str:
        split_first_hop(manifest, model.name, aggregate.argument)
        return "NULL"

    if fans_out(
        manifest, model.name, replace_aggregates(field.expression, validate_and_mask)
    ):
        raise ManifestError(
            f"The path reaches many rows for one of {model.name!r}, so it needs an aggregate"
        )
    for name in extract_names(field.expression):
        hops, (column, *_) = follow(manifest, model.name, name)
        for index, hop in enumerate(hops):
            source = get_declaration(manifest.models, hop.source, "model")
            if (index == 0 or hop.to_many) and not find(
                source.stored_columns, source.primary_key or ""
            ):
                raise ManifestError(
                    f"The path leaves {source.name!r}, which has no primary key"
                )
        target_model = hops[-1].target if hops else model.name
        # An unqualified name that is not a column in the original manifest may be a keyword, so let Spark validate it.
        if len(name) > 1 or find(original.columns_of(target_model), column):
            get_declaration(
                manifest.columns_of(target_model), column, f"column of {target_model}"
            )
        note_read(f"{target_model}.{column}".lower())
