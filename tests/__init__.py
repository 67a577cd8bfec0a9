"""Tests for the livetally library."""
