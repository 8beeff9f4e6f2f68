"""Operators for archive packs, their manifests, and containers nested inside the game's files."""
