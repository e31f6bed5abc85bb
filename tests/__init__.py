"""Tests for the viewtally library."""
