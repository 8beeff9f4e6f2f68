"""Test suite for questmill."""
