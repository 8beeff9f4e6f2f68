"""Expressions for the per-character stats shown on dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column, floor_div

# Sentinel values that save files use for empty equipment slots.
UNARMED = 110000
NO_WEAPON = 4294967200
NO_SPELL = 4294967295

LEVELS_PER_BAND = 25


def split_weapon(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a value into weapon id and upgrade level, which save files store as their sum."""
    upgrade_level = F.pmod(value, F.lit(100))
    return as_column(value) - upgrade_level, upgrade_level.cast("int")


def is_empty_hand(weapon_id: ColumnOrName) -> Column:
    """Check whether a weapon id represents an empty slot."""
    return as_column(weapon_id).isin(UNARMED, NO_WEAPON)


def format_display_name(name: ColumnOrName, account_id: ColumnOrName) -> Column:
    """Format a display name such as ``Ada#0042``."""
    return F.concat(name, F.lit("#"), F.right(account_id, F.lit(4)))


def hours_played(seconds: ColumnOrName) -> Column:
    """Convert seconds to hours with one decimal. Integer arithmetic ensures ties round up."""
    return floor_div(as_column(seconds) + 180, 360) / 10


def gauge_percent(current: Column, maximum: Column) -> Column:
    """Return ``current`` as a percentage of ``maximum``, or null if ``maximum`` is 0."""
    return F.try_divide(current * 100, maximum)


def level_band(level: ColumnOrName) -> Column:
    """Return the lower bound of the band that contains the level."""
    return floor_div(level, LEVELS_PER_BAND) * LEVELS_PER_BAND
