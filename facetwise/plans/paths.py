"""Resolve dotted names such as ``orders.customer.c_name`` into join paths from a given model."""

import re
from dataclasses import dataclass, replace
from typing import NamedTuple

from facetwise.functions import quote
from facetwise.operators.intervals import Span
from facetwise.plans.expressions import Name, extract_names, replace_names, quote_name
from facetwise.plans.manifest import (
    Manifest,
    ManifestError,
    Relationship,
    find,
    get_declaration,
)

# A column in a normalised join condition: its index, followed by "~" if a null can satisfy its comparison.
_COLUMN_PLACEHOLDER = r"#\d+~?"


class _Comparison(NamedTuple):
    """A source column (``near``) compared with a target column (``far``) by one of ``< = >``.

    ``open`` indicates, for each of the two columns, whether a null can satisfy the comparison.
    """

    near: str
    operator: str
    far: str
    open: tuple[bool, bool]


@dataclass(frozen=True)
class Hop:
    """A relationship traversed in one direction, from a source model to a target model."""

    relationship: str
    source: str
    target: str
    to_many: bool
    condition: str

    @classmethod
    def along(cls, relationship: Relationship, source: str) -> "Hop":
        is_forward = relationship.models[0].lower() == source.lower()
        source_index, target_index = (0, 1) if is_forward else (1, 0)
        to_many = relationship.join_type.split("_TO_")[target_index] == "MANY"
        models = relationship.models
        return cls(
            relationship.name,
            models[source_index],
            models[target_index],
            to_many,
            relationship.condition,
        )

    def columns_of(self, model: str, repeats: bool = False) -> list[str]:
        """Return the columns of ``model`` that the join condition references.

        ``repeats`` keeps duplicates, so that the join keys of both sides align by position.
        """
        columns = [
            name[1]
            for name in extract_names(self.condition)
            if _is_qualified_by(name, model)
        ]
        return columns if repeats else list(dict.fromkeys(columns))

    def join_condition(self, prefix: str) -> str:
        """Return the join condition with model qualifiers removed and ``prefix`` added to the target's columns."""

        def unqualify(name: Name) -> str | None:
            if _is_qualified_by(name, self.target):
                return quote_name((prefix + name[1], *name[2:]))
            return quote_name(name[1:]) if _is_qualified_by(name, self.source) else None

        return replace_names(self.condition, unqualify)

    @property
    def on_keys(self) -> bool:
        """Whether this is a pure equi-join, with only equalities between source and target columns."""

        def get_join_side(name: Name) -> str:
            return (
                name[0]
                if len(name) != 2
                else "near" if _is_qualified_by(name, self.source) else "far"
            )

        normalised = re.sub(
            r"[\s()]", "", replace_names(self.condition, get_join_side).lower()
        )
        return set(normalised.split("and")) <= {"near=far", "far=near"}

    @property
    def backwards(self) -> "Hop":
        """The reversed hop, treated as to-many regardless of the declared cardinality."""
        return replace(self, source=self.target, target=self.source, to_many=True)

    @property
    def equated(self) -> list[tuple[str, str]]:
        """The equi-join keys: source and target columns that are equal in every matching pair of rows."""
        comparisons = self._comparisons()
        return [
            (comp.near, comp.far)
            for comp in comparisons
            if comp.operator == "=" and not any(comp.open)
        ]

    @property
    def spans(self) -> tuple[Span, Span] | None:
        """The source and target intervals that overlap in every matching pair of rows, if there are any."""

        def score_bounds(lower: _Comparison, upper: _Comparison) -> tuple:
            # A column compared with one of the same name, such as an id, is rarely an interval bound.
            return (
                lower.near == upper.near,
                lower.far == upper.far,
                lower.near != lower.far,
                upper.near != upper.far,
            )

        comparisons = self._comparisons()
        pairs = [
            (lower, upper)
            for lower in comparisons
            for upper in comparisons
            if lower.operator + upper.operator == "<>"
        ]
        if not pairs:
            return None
        lower, upper = best_pair = max(pairs, key=lambda pair: score_bounds(*pair))
        source_span = Span(
            lower.near,
            upper.near,
            frozenset(comp.near for comp in best_pair if comp.open[0]),
        )
        return source_span, Span(
            upper.far,
            lower.far,
            frozenset(comp.far for comp in best_pair if comp.open[1]),
        )

    def _comparisons(self) -> list[_Comparison]:
        """Extract the simple source-to-target column comparisons that the join condition requires."""
        column_indexes: dict[Name, int] = {}

        def to_placeholder(name: Name) -> str | None:
            return (
                f"#{column_indexes.setdefault(tuple(map(str.lower, name)), len(column_indexes))}"
                if len(name) == 2
                else None
            )

        normalised = re.sub(
            r"\s", "", replace_names(self.condition, to_placeholder).lower()
        )
        normalised = re.sub(
            r"coalesce\((#\d+),(?:[^()]|\([^()]*\))*\)", r"\1~", normalised
        )
        normalised = re.sub(
            rf"({_COLUMN_PLACEHOLDER})between({_COLUMN_PLACEHOLDER})and({_COLUMN_PLACEHOLDER})",
            r"\1>=\2and\1<=\3",
            normalised,
        )
        normalised = re.sub(
            rf"\((?:#\d+isnullor)*({_COLUMN_PLACEHOLDER}[<>]=?{_COLUMN_PLACEHOLDER})(?:or#\d+isnull)*\)",
            _mark_nullable_columns,
            normalised,
        )
        # Leave other parenthesised expressions to Spark. With a top-level OR, no comparison is guaranteed to hold.
        while (collapsed := re.sub(r"\([^()]*\)", "?", normalised)) != normalised:
            normalised = collapsed
        if re.search("or|case|between", normalised):
            return []

        comparisons, columns = [], list(column_indexes)
        for term in normalised.split("and"):
            if match := re.fullmatch(r"#(\d+)(~?)([<=>])=?#(\d+)(~?)", term):
                operands = [
                    (columns[int(match[1])], bool(match[2])),
                    (columns[int(match[4])], bool(match[5])),
                ]
                operator = match[3]
                if _is_qualified_by(operands[0][0], self.target):
                    operands = operands[::-1]
                    operator = operator.translate(str.maketrans("<>", "><"))
                (source_column, target_column), allows_null = zip(*operands)
                if _is_qualified_by(source_column, self.source) and _is_qualified_by(
                    target_column, self.target
                ):
                    comparisons.append(
                        _Comparison(
                            source_column[1], operator, target_column[1], allows_null
                        )
                    )
        return comparisons


def _mark_nullable_columns(alternatives: re.Match) -> str:
    """Reduce ``(a IS NULL OR a > b)`` to its comparison, appending ``~`` to each column that may be null."""
    nullable, compared = set(
        re.findall(r"#\d+(?=isnull)", alternatives[0])
    ), re.findall(r"#\d+", alternatives[1])
    if not nullable.issubset(compared):
        return alternatives[0]
    return re.sub(
        r"#\d++(?!~)",
        lambda column: column[0] + "~" * (column[0] in nullable),
        alternatives[1],
    )


def _is_qualified_by(name: Name, model: str) -> bool:
    return len(name) > 1 and name[0].lower() == model.lower()


def resolve_hop(manifest: Manifest, model: str, segment: str) -> Hop | None:
    """Return the hop for a path segment that names a relationship column, a relationship or a related model."""
    column = find(manifest.columns_of(model), segment)
    relationships = [
        rel
        for rel in manifest.relationships
        if model.lower() in map(str.lower, rel.models)
    ]
    if column and not column.relationship:
        return None
    relationship = (
        get_declaration(relationships, column.relationship, f"relationship of {model}")
        if column
        else find(relationships, segment)
    )
    if relationship:
        return Hop.along(relationship, model)
    hops = [
        hop
        for rel in relationships
        if (hop := Hop.along(rel, model)).target.lower() == segment.lower()
    ]
    if len(hops) > 1:
        raise ManifestError(
            f"Several relationships lead from {model!r} to {segment!r}; name one of them"
        )
    return hops[0] if hops else None


def follow(manifest: Manifest, model: str, name: Name) -> tuple[list[Hop], Name]:
    """Split a dotted name into its hops and the final column name."""
    hops: list[Hop] = []
    while len(name) > 1 and (hop := resolve_hop(manifest, model, name[0])):
        if any(previous.relationship == hop.relationship for previous in hops):
            raise ManifestError(
                f"A path may not use the relationship {hop.relationship!r} twice"
            )
        hops.append(hop)
        model, name = hop.target, name[1:]
    return hops, name


def extract_hops(manifest: Manifest, model: str, sql: str) -> list[Hop]:
    """Return the hops of all paths in an expression."""
    return [
        hop for name in extract_names(sql) for hop in follow(manifest, model, name)[0]
    ]


def extract_join_paths(
    manifest: Manifest, model: str, sql: str
) -> set[tuple[Hop, ...]]:
    """Return the join path to every intermediate and final model in an expression, expanding calculated fields."""
    paths = set()
    for name in extract_names(sql):
        hops, column = follow(manifest, model, name)
        paths.update(tuple(hops[: index + 1]) for index in range(len(hops)))
        target_model = hops[-1].target if hops else model
        if (
            field := find(manifest.columns_of(target_model), column[0])
        ) and field.calculated:
            paths.update(
                (*hops, *subpath)
                for subpath in extract_join_paths(
                    manifest, target_model, field.expression
                )
            )
    return paths


def fans_out(manifest: Manifest, model: str, sql: str) -> bool:
    """Return whether an expression crosses a to-many hop, and so can have several values per row of ``model``."""
    return any(hop.to_many for hop in extract_hops(manifest, model, sql))


def split_first_hop(manifest: Manifest, model: str, argument: str) -> tuple[Hop, str]:
    """Return the first hop common to all columns in an aggregate's argument, and the argument without that hop."""
    first_hops: set[Hop | None] = set()

    def strip_first_hop(name: Name) -> str | None:
        hops, column = follow(manifest, model, name)
        if hops or find(manifest.columns_of(model), column[0]):
            first_hops.add(hops[0] if hops else None)
        return quote_name(name[1:]) if hops else None

    remainder = replace_names(argument, strip_first_hop)
    if len(first_hops) != 1 or None in first_hops:
        raise ManifestError(
            f"The aggregate of {quote(argument)} must cross one relationship of {model!r}"
        )
    return first_hops.pop(), remainder
