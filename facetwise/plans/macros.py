"""Register macros as Spark SQL functions, which the optimizer inlines."""

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from facetwise.functions import quote
from facetwise.plans.expressions import extract_names, to_spark_sql
from facetwise.plans.manifest import Macro, ManifestError

# Functions that are common in other warehouses' SQL dialects but missing from Spark.
PORTABILITY_MACROS = (
    Macro(
        "safe_divide",
        "(dividend DOUBLE, divisor DOUBLE) => try_divide(dividend, divisor)",
    ),
    Macro(
        "to_timestamp_seconds",
        "(n BIGINT) => TIMESTAMP_NTZ '1970-01-01' + n * INTERVAL '1' SECOND",
    ),
    Macro(
        "to_timestamp_millis",
        "(n BIGINT) => TIMESTAMP_NTZ '1970-01-01' + n * INTERVAL '0.001' SECOND",
    ),
    Macro(
        "to_timestamp_micros",
        "(n BIGINT) => TIMESTAMP_NTZ '1970-01-01' + n * INTERVAL '0.000001' SECOND",
    ),
    Macro(
        "json_query",
        "(doc STRING, path STRING) => to_json(try_variant_get(try_parse_json(doc), path))",
    ),
    Macro(
        "lax_string",
        "(doc STRING) => try_variant_get(try_parse_json(doc), '$', 'string')",
    ),
    Macro(
        "lax_bool",
        "(doc STRING) => decode(lower(lax_string(doc)), 'true', true, 'false', false)",
    ),
    Macro("lax_int64", "(doc STRING) => try_cast(lax_string(doc) AS BIGINT)"),
    Macro("lax_float64", "(doc STRING) => try_cast(lax_string(doc) AS DOUBLE)"),
)


def define_macros(
    spark: SparkSession, macros: Sequence[Macro], sql_fragments: Iterable[str | None]
) -> None:
    """Register the macros that ``sql_fragments`` call as temporary functions. A macro may call those listed before it."""
    called_functions = {
        name for sql in sql_fragments if sql for name in _extract_function_calls(sql)
    }
    all_macros = [*PORTABILITY_MACROS, *macros]
    for macro in reversed(all_macros):
        if macro.name.lower() in called_functions:
            called_functions |= _extract_function_calls(macro.definition)
    for macro in all_macros:
        if macro.name.lower() in called_functions:
            parameters, arrow, body = to_spark_sql(macro.definition).partition("=>")
            if not arrow:
                raise ManifestError(
                    f"Macro {macro.name!r} must be written as '(parameters) => expression'"
                )
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {quote(macro.name)}{parameters} RETURN {body}"
            )


def _extract_function_calls(sql: str) -> set[str]:
    return {name[-1].lower() for name in extract_names(sql, calls=True)}
