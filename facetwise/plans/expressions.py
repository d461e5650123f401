"""Find and replace identifiers and aggregate calls in SQL text. Full parsing is left to Spark."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from facetwise.functions import quote

Name = tuple[str, ...]

AGGREGATE_FUNCTIONS = ("avg", "count", "max", "min", "sum")

_IDENTIFIER_PART = r""""(?:[^"]|"")+"|`(?:[^`]|``)+`|[^\W\d]\w*"""
_LITERAL_OR_COMMENT = r"""'(?:[^'\\]|\\.)*'|\d[\w.]*|--[^\n]*|/\*.*?\*/"""
_TIMESTAMP_TZ_TYPE = r"(?P<zoned>(?i:timestamp\s+with\s+time\s+zone)\b)"
_INTERVAL_UNIT = r"(?:year|quarter|month|week|day|hour|minute|second)s?\b"
# Match type names and time units only where they cannot be identifiers, since a column may have the same name.
_KEYWORDS = (
    rf"(?i:(?:date|timestamp)\s*(?=')|interval\s*(?:'[^']*'|\d+)\s*{_INTERVAL_UNIT}(?:\s+to\s+{_INTERVAL_UNIT})?"
    rf"|as\s+(?:date|timestamp)\s*(?=\))|(?<=\(){_INTERVAL_UNIT}\s+from\b)"
)
_NAME = (
    rf"(?P<name>(?:{_IDENTIFIER_PART})(?:\.(?:{_IDENTIFIER_PART}))*)(?P<call>\s*\()?"
)
_TOKEN = re.compile(
    rf"{_LITERAL_OR_COMMENT}|{_TIMESTAMP_TZ_TYPE}|{_KEYWORDS}|{_NAME}|[()]", re.DOTALL
)
_DISTINCT = re.compile(r"\s*distinct\b", re.IGNORECASE)


@dataclass(frozen=True)
class Aggregate:
    """An aggregate function call whose ``argument`` is a SQL expression."""

    function: str
    argument: str
    distinct: bool = False

    def over(self, argument: str) -> str:
        """Return the SQL that applies this aggregate to the given argument."""
        return f"{self.function}({'DISTINCT ' if self.distinct else ''}{argument})"

    def merge(self, partials: str) -> str:
        """Return the SQL that merges partial results. For a distinct aggregate, ``partials`` holds the raw values."""
        return (
            f"sum({partials})"
            if self.function == "count" and not self.distinct
            else self.over(partials)
        )


def quote_name(name: Name) -> str:
    """Format a qualified name as a quoted Spark SQL identifier."""
    return ".".join(map(quote, name))


def to_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def extract_names(sql: str, calls: bool = False) -> list[Name]:
    """Return the column names and keywords outside literals and comments, or the function names if ``calls`` is set."""
    tokens = (
        token
        for token in _TOKEN.finditer(sql)
        if token["name"] and bool(token["call"]) == calls
    )
    return [_split_name(token["name"]) for token in tokens]


def replace_names(sql: str, replace: Callable[[Name], str | None]) -> str:
    """Replace each identifier for which ``replace`` returns SQL text.

    ANSI SQL double-quoted identifiers and ``TIMESTAMP WITH TIME ZONE`` are also converted to Spark SQL syntax.
    """

    def substitute(token: re.Match) -> str:
        if not token["name"]:
            return "TIMESTAMP_LTZ" if token["zoned"] else token[0]
        name = _split_name(token["name"])
        identifier = quote_name(name) if '"' in token["name"] else token["name"]
        return (
            identifier + token["call"] if token["call"] else replace(name) or identifier
        )

    return _TOKEN.sub(substitute, sql)


def to_spark_sql(sql: str) -> str:
    """Convert double-quoted identifiers and ``TIMESTAMP WITH TIME ZONE`` to Spark SQL syntax."""
    return replace_names(sql, lambda name: None)


def replace_aggregates(sql: str, replace: Callable[[Aggregate], str]) -> str:
    """Replace each outermost aggregate call with the column name that ``replace`` returns for it.

    An average is decomposed into a sum and a count, since averages cannot be merged across aggregation levels.
    """
    segments = []
    offset = 0
    depth = 0
    call_token = None
    for token in _TOKEN.finditer(sql):
        if call_token is None:
            if token["call"] and token["name"].lower() in AGGREGATE_FUNCTIONS:
                call_token, depth = token, 1
            continue
        depth += bool(token["call"] or token[0] == "(") - (token[0] == ")")
        if depth == 0:
            replacement = _rewrite_aggregate(
                call_token["name"].lower(),
                sql[call_token.end() : token.start()],
                replace,
            )
            segments += [sql[offset : call_token.start()], replacement]
            offset, call_token = token.end(), None
    return "".join(segments) + sql[offset:]


def _rewrite_aggregate(
    function: str, argument: str, replace: Callable[[Aggregate], str]
) -> str:
    distinct_match = _DISTINCT.match(argument)
    argument = argument[distinct_match.end() if distinct_match else 0 :].strip()
    distinct = bool(distinct_match)
    if function == "count":
        return f"coalesce({replace(Aggregate('count', '1' if argument == '*' else argument, distinct))}, 0L)"
    if function == "avg":
        sum_col = replace(Aggregate("sum", f"double({argument})", distinct))
        return (
            f"try_divide({sum_col}, {replace(Aggregate('count', argument, distinct))})"
        )
    return replace(Aggregate(function, argument, distinct))


def _split_name(name: str) -> Name:
    parts = re.findall(_IDENTIFIER_PART, name)
    return tuple(
        part[1:-1].replace(part[0] * 2, part[0]) if part[0] in '"`' else part
        for part in parts
    )
