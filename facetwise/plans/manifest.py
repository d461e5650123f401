"""Semantic manifest declarations and their JSON parsing.

Missing and null keys are equivalent, and unknown keys are ignored. As in Spark SQL, name lookups
are case-insensitive.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from pathlib import Path
from typing import Any, TypeVar

from facetwise.functions import quote
from facetwise.functions.dates import SUB_DAY_UNITS
from facetwise.operators.calendar import Calendar

JOIN_TYPES = ("ONE_TO_ONE", "ONE_TO_MANY", "MANY_TO_ONE", "MANY_TO_MANY")
_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}

Named = TypeVar("Named")


class ManifestError(ValueError):
    """Raised when a manifest, or a request against it, violates a modelling rule."""


def find(items: Iterable[Named], name: str) -> Named | None:
    """Return the declaration named ``name``, or None if there is no match."""
    return next((item for item in items if item.name.lower() == name.lower()), None)


def get_declaration(items: Iterable[Named], name: str, kind: str) -> Named:
    """Return the declaration named ``name``, or raise a :class:`ManifestError` with ``kind`` in its message."""
    item = find(items, name)
    if item is None:
        raise ManifestError(f"Unknown {kind}: {name!r}")
    return item


@dataclass(frozen=True)
class Field:
    """A column, calculated field, dimension or measure.

    A stored column's expression references the model's source; a calculated field's references the model's
    columns and join paths. A field with a ``relationship`` holds no data and only names a step in a join path.
    """

    name: str
    type: str | None = None
    expression: str | None = None
    calculated: bool = False
    relationship: str | None = None
    not_null: bool = False
    hidden: bool = False


@dataclass(frozen=True)
class TableReference:
    table: str
    schema: str | None = None
    catalog: str | None = None


@dataclass(frozen=True)
class Model:
    """Named columns defined over exactly one source: a table, a SQL statement or another semantic object."""

    name: str
    columns: Sequence[Field]
    table: TableReference | None = None
    statement: str | None = None
    base: str | None = None
    primary_key: str | None = None
    cached: bool = False
    max_age: timedelta | None = None

    def __post_init__(self) -> None:
        if sum(bool(source) for source in (self.table, self.statement, self.base)) != 1:
            raise ManifestError(
                f"Model {self.name!r} needs exactly one of a table, a statement and a base"
            )

    @property
    def stored_columns(self) -> list[Field]:
        """The columns that come from the model's source."""
        return [
            field
            for field in self.columns
            if not field.calculated and not field.relationship
        ]


@dataclass(frozen=True)
class SortKey:
    name: str
    descending: bool = False


@dataclass(frozen=True)
class Relationship:
    """A join between two models. ``sort_keys`` orders the rows on the many side."""

    name: str
    models: Sequence[str]
    join_type: str
    condition: str
    sort_keys: Sequence[SortKey] = ()

    def __post_init__(self) -> None:
        if len(self.models) != 2 or self.models[0].lower() == self.models[1].lower():
            raise ManifestError(
                f"Relationship {self.name!r} must link two different models"
            )
        if self.join_type not in JOIN_TYPES:
            raise ManifestError(
                f"Relationship {self.name!r} has the unknown join type {self.join_type!r}"
            )


@dataclass(frozen=True)
class TimeGrain:
    """A metric's time column and the units it can be truncated to."""

    name: str
    column: str
    units: Sequence[str]


@dataclass(frozen=True)
class StoredGrain:
    """The dimensions and time unit at which a cached metric's partial aggregates are materialised.

    ``unit`` applies to the metric's first time grain.
    """

    dimensions: Sequence[str]
    unit: str


@dataclass(frozen=True)
class Metric:
    """Measures over a base object that can be grouped by any of the declared dimensions."""

    name: str
    base: str
    dimensions: Sequence[Field]
    measures: Sequence[Field]
    time_grains: Sequence[TimeGrain] = ()
    cached: bool = False
    max_age: timedelta | None = None
    stored_grain: StoredGrain | None = None

    def __post_init__(self) -> None:
        if not self.measures:
            raise ManifestError(f"Metric {self.name!r} needs at least one measure")
        allowed_units = [
            unit
            for grain in self.time_grains[:1]
            for unit in grain.units
            if unit not in SUB_DAY_UNITS
        ]
        if self.stored_grain and self.stored_grain.unit not in allowed_units:
            raise ManifestError(
                f"Metric {self.name!r} must be stored at a declared grain of a day or longer"
            )


@dataclass(frozen=True)
class CumulativeMetric:
    """A running aggregate of ``column`` from the start of the calendar through each period.

    ``operator`` names an aggregate function, optionally over distinct values, as in ``count_distinct``.
    """

    name: str
    base: str
    measure: str
    operator: str
    column: str
    period: str
    time_column: str
    calendar: Calendar

    @property
    def expression(self) -> str:
        function = self.operator.removesuffix("_distinct")
        return f"{function}({'' if function == self.operator else 'DISTINCT '}{quote(self.column)})"


@dataclass(frozen=True)
class View:
    name: str
    statement: str


@dataclass(frozen=True)
class Enum:
    """A mapping of member names to stored values. Enum-typed columns return the member names."""

    name: str
    members: Mapping[str, str]


@dataclass(frozen=True)
class Macro:
    """A reusable expression, defined as ``(price DOUBLE, rate DOUBLE) => price * rate``."""

    name: str
    definition: str


@dataclass(frozen=True)
class Manifest:
    models: Sequence[Model] = ()
    relationships: Sequence[Relationship] = ()
    metrics: Sequence[Metric] = ()
    cumulative_metrics: Sequence[CumulativeMetric] = ()
    views: Sequence[View] = ()
    enums: Sequence[Enum] = ()
    macros: Sequence[Macro] = ()
    catalog: str | None = None
    schema: str | None = None

    @property
    def objects(self) -> list[Model | Metric | CumulativeMetric | View]:
        """All objects that can be queried by name. A model takes precedence over a view with the same name."""
        return [*self.models, *self.metrics, *self.cumulative_metrics, *self.views]

    def columns_of(self, name: str) -> Sequence[Field]:
        """Return a model's declared columns, or an empty sequence if ``name`` is not a model."""
        model = find(self.models, name)
        return model.columns if model else ()

    @classmethod
    def load(cls, path: str | Path) -> "Manifest":
        """Load a manifest from a local JSON file."""
        return cls.from_json(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def from_json(
        cls,
        source: str | Mapping[str, Any],
        on_error: Callable[[str], None] | None = None,
    ) -> "Manifest":
        """Parse a manifest from a JSON string or an already decoded mapping.

        If ``on_error`` is provided, invalid declarations are reported to it and skipped instead of raising.
        """
        try:
            raw = json.loads(source) if isinstance(source, str) else source
        except json.JSONDecodeError as error:
            raise ManifestError(f"The manifest is not valid JSON: {error}") from None
        if not isinstance(raw, Mapping):
            raise ManifestError("The manifest is not a JSON object")
        parse_section = partial(_parse_entries, raw, on_error=on_error)
        return cls(
            models=parse_section("models", _model),
            relationships=parse_section("relationships", _parse_relationship),
            metrics=parse_section("metrics", _metric),
            cumulative_metrics=parse_section(
                "cumulativeMetrics", _parse_cumulative_metric
            ),
            views=parse_section(
                "views", lambda view: View(view["name"], view["statement"])
            ),
            enums=parse_section("enumDefinitions", _parse_enum),
            macros=parse_section(
                "macros", lambda macro: Macro(macro["name"], macro["definition"])
            ),
            catalog=raw.get("catalog"),
            schema=raw.get("schema"),
        )


def _parse_entries(
    raw: Mapping[str, Any],
    key: str,
    read: Callable,
    on_error: Callable[[str], None] | None = None,
) -> tuple:
    declarations = []
    for entry in raw.get(key) or ():
        try:
            declarations.append(_parse_entry(entry, key, read))
        except ManifestError as error:
            if on_error is None:
                raise
            on_error(str(error))
    return tuple(declarations)


def _parse_entry(entry: Any, key: str, read: Callable):
    try:
        return read({name: value for name, value in entry.items() if value is not None})
    except KeyError as missing_key:
        raise ManifestError(f"An entry of {key!r} lacks {missing_key}") from None
    except (AttributeError, TypeError) as error:
        raise ManifestError(
            f"An entry of {key!r} has the wrong shape: {error}"
        ) from None


def _field(raw: Mapping[str, Any]) -> Field:
    return Field(
        name=raw["name"],
        type=raw.get("type"),
        expression=raw.get("expression") or None,
        calculated=raw.get("isCalculated", False),
        relationship=raw.get("relationship") or None,
        not_null=raw.get("notNull", False),
        hidden=raw.get("isHidden", False),
    )


def _parse_cache_options(raw: Mapping[str, Any]) -> dict[str, Any]:
    if not raw.get("refreshTime"):
        return {"cached": raw.get("cached", False)}
    match = re.fullmatch(
        rf"\s*([\d.]+)\s*({'|'.join(_DURATION_UNITS)})\s*", raw["refreshTime"]
    )
    if not match:
        raise ManifestError(
            f"{raw['name']!r} needs a refresh time such as '30m', '12h' or '1d'"
        )
    max_age = timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})
    return {"cached": raw.get("cached", False), "max_age": max_age}


def _model(raw: Mapping[str, Any]) -> Model:
    table = raw.get("tableReference")
    return Model(
        name=raw["name"],
        columns=_parse_entries(raw, "columns", _field),
        table=(
            TableReference(table["table"], table.get("schema"), table.get("catalog"))
            if table
            else None
        ),
        statement=raw.get("refSql"),
        base=raw.get("baseObject"),
        primary_key=raw.get("primaryKey") or None,
        **_parse_cache_options(raw),
    )


def _parse_relationship(raw: Mapping[str, Any]) -> Relationship:
    sort_keys = _parse_entries(
        raw,
        "manySideSortKeys",
        lambda key: SortKey(key["name"], key.get("descending", False)),
    )
    return Relationship(
        raw["name"], tuple(raw["models"]), raw["joinType"], raw["condition"], sort_keys
    )


def _parse_time_grain(raw: Mapping[str, Any]) -> TimeGrain:
    return TimeGrain(
        raw["name"], raw["refColumn"], tuple(unit.upper() for unit in raw["dateParts"])
    )


def _metric(raw: Mapping[str, Any]) -> Metric:
    raw_grain = raw.get("storedGrain")
    return Metric(
        name=raw["name"],
        base=raw["baseObject"],
        dimensions=_parse_entries(raw, "dimension", _field),
        measures=_parse_entries(raw, "measure", _field),
        time_grains=_parse_entries(raw, "timeGrain", _parse_time_grain),
        stored_grain=raw_grain
        and StoredGrain(
            tuple(raw_grain.get("dimensions") or ()), raw_grain["timeUnit"].upper()
        ),
        **_parse_cache_options(raw),
    )


def _parse_cumulative_metric(raw: Mapping[str, Any]) -> CumulativeMetric:
    measure, window = raw["measure"], raw["window"]
    return CumulativeMetric(
        name=raw["name"],
        base=raw["baseObject"],
        measure=measure["name"],
        operator=measure["operator"].lower(),
        column=measure["refColumn"],
        period=window["name"],
        time_column=window["refColumn"],
        calendar=Calendar(window["timeUnit"].upper(), window["start"], window["end"]),
    )


def _parse_enum(raw: Mapping[str, Any]) -> Enum:
    members = _parse_entries(
        raw,
        "values",
        lambda member: (member["name"], member.get("value", member["name"])),
    )
    return Enum(raw["name"], dict(members))
