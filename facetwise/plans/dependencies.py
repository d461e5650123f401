"""Resolve an object's manifest dependencies, so that unrelated edits do not invalidate its materialised results."""

import hashlib
from collections.abc import Iterator
from dataclasses import astuple

from facetwise.plans.expressions import extract_names
from facetwise.plans.manifest import Manifest, Relationship


def compute_definition_digest(manifest: Manifest, name: str) -> str:
    """Return a SHA-256 digest of the declarations that an object depends on."""
    return hashlib.sha256(
        repr(sorted(map(repr, get_transitive_dependencies(manifest, name)))).encode()
    ).hexdigest()


def get_transitive_dependencies(manifest: Manifest, name: str) -> list:
    """Return every declaration that an object's rows may depend on, through direct or transitive references."""
    remaining = [
        *manifest.objects,
        *manifest.relationships,
        *manifest.enums,
        *manifest.macros,
    ]
    dependencies = []
    referenced_names = {name.lower()}

    def is_referenced(item) -> bool:
        joins_referenced_models = isinstance(
            item, Relationship
        ) and referenced_names.issuperset(map(str.lower, item.models))
        return item.name.lower() in referenced_names or joins_referenced_models

    while matched := [item for item in remaining if is_referenced(item)]:
        dependencies, remaining = dependencies + matched, [
            item for item in remaining if item not in matched
        ]
        for text in _iter_strings(tuple(map(astuple, matched))):
            names = [(text,), *extract_names(text), *extract_names(text, calls=True)]
            referenced_names.update(
                part.lower() for qualified_name in names for part in qualified_name
            )
    return dependencies


def _iter_strings(value) -> Iterator[str]:
    if isinstance(value, str):
        yield value
    elif isinstance(value, (tuple, list)):
        for element in value:
            yield from _iter_strings(element)
