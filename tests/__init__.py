"""Tests for the scoutline library."""
