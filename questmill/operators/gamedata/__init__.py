"""Operators for game data: messages, settings records, entities and derived catalogs."""
