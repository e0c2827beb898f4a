"""Tests for the ordermill library."""
