"""Calculated fields as defined in a model editor: one function applied to a column at the end of a relationship path."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from facetwise.plans.expressions import quote_name
from facetwise.plans.manifest import Field, ManifestError

# Maps each supported function to (required input type, result type). A result type of None keeps the input type.
FUNCTIONS: dict[str, tuple[type[DataType], str | None]] = {
    "AVG": (NumericType, "double"),
    "COUNT": (DataType, "bigint"),
    "MAX": (DataType, None),
    "MIN": (DataType, None),
    "SUM": (NumericType, None),
    "ABS": (NumericType, None),
    "CBRT": (NumericType, "double"),
    "CEIL": (NumericType, None),
    "EXP": (NumericType, "double"),
    "FLOOR": (NumericType, None),
    "LN": (NumericType, "double"),
    "LOG10": (NumericType, "double"),
    "ROUND": (NumericType, None),
    "SIGN": (NumericType, None),
    "LENGTH": (StringType, "bigint"),
    "REVERSE": (StringType, None),
}

# Floating-point values of at least this magnitude have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2**52


@dataclass(frozen=True)
class Calculation:
    """A calculated field that applies ``function`` to ``column``, resolved through the relationships in ``path``."""

    name: str
    function: str
    column: str
    path: Sequence[str] = ()

    @property
    def argument(self) -> str:
        return quote_name((*self.path, self.column))

    def as_field(self, input_type: DataType) -> Field:
        """Build the manifest field for this calculation, given the data type of its input column."""
        function = self.function.upper()
        if function not in FUNCTIONS:
            raise ManifestError(
                f"Unknown function {self.function!r}; expected one of {', '.join(FUNCTIONS)}"
            )
        required_type, result_type = FUNCTIONS[function]
        if not isinstance(input_type, required_type):
            type_label = "numeric" if required_type is NumericType else "text"
            raise ManifestError(
                f"{function} needs a {type_label} column; {self.column} is {input_type.typeName()}"
            )

        sql = f"{function}({self.argument})"
        if function in ("CEIL", "FLOOR") and isinstance(
            input_type, (FloatType, DoubleType)
        ):
            # Spark rounds to 64-bit integers, which cannot represent very large values, infinities or NaN.
            sql = f"if(abs({self.argument}) < {_INTEGRAL_DOUBLE_THRESHOLD}, {sql}, {self.argument})"
        if function not in ("SUM", "MIN", "MAX"):
            sql = f"CAST({sql} AS {result_type or input_type.simpleString()})"
        return Field(self.name, expression=sql, calculated=True)
