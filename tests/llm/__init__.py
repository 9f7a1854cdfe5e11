"""Tests for the corpus preparation jobs."""
