"""The semantic layer: a manifest's models, relationships, metrics and views as lazy DataFrames."""
