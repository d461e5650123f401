"""Column expressions for text, dates, numbers and JSON, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote(name: str) -> str:
    """Escape a name as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
