"""Jobs over catalog tables that keep the models of many projects in sync with their data sources.

``catalog`` has one row per project, source table and source column. ``columns`` has one row per model
column or calculated field, and ``relations`` has one row per relationship between two such columns.
"""

TABLE_KEY = ["project_id", "source_table"]
COLUMN_KEY = [*TABLE_KEY, "source_column"]

# Fallback data type for columns whose source does not report one.
DEFAULT_TYPE = "string"
