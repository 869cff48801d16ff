"""Tests for the corpus operators. All texts, people and numbers are synthetic."""
