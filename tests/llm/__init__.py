"""Tests for the corpus operators. All texts and pages are synthetic."""
