"""Generation jobs that run on a directory of tables.

The caller supplies the language model and, for SQL generation, the embedder and dry-run validator. Responses
are cached under ``output``, so rerunning with the same directory does not repeat earlier model calls.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from facetwise.generation.feedback import regenerate_sql
from facetwise.sources.store import Store
from facetwise.sources.tables import read_table, read_tables
from facetwise.sources.workspace import new_scratch_path
