"""Tests for the facetwise library."""
