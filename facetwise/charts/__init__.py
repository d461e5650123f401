"""Chart data preparation and chart selection for query results."""
