"""Operators to convert item icons from textures, download missing ones, and serve them."""
