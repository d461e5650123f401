"""Data quality checks for models: column profiling, constraint validation and relationship discovery."""
