"""Tests for haulbook."""
