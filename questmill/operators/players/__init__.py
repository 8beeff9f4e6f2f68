"""Operators on player saves: dashboard views, save history and aggregate statistics."""
