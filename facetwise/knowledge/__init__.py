"""CSV import and export of example pairs and instructions."""
