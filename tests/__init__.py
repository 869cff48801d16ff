"""Tests for the library. All charges, names and IDs are synthetic."""
