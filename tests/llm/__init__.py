"""Tests for the corpus operators. All texts, pages and notices are synthetic."""
