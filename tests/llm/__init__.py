"""Tests for the corpus operators. All texts, addresses, numbers and keys in these tests are synthetic."""
