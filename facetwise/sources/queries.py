"""Source and sink jobs that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from facetwise.sources.tables import read_table

# In-memory Derby database in Spark's JVM. Predicate pushdown is off because Derby cannot compare CLOBs (Spark strings).
EMBEDDED_URL = "jdbc:derby:memory:facetwise;create=true"
EMBEDDED_OPTIONS = {"pushDownPredicate": "false"}
