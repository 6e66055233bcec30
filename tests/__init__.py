"""Tests for the bidlens library."""
