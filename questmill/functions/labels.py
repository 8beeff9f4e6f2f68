"""Expressions for the names, labels and keys of game entities and message files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column, strip_prefix, zero_pad

ICON_FOLDER = "icons/"
TEXTURE_FOLDER = "menu/hi/00_solo/"

_ADDON_SUFFIX_PATTERN = r"_(dlc[^_]*)\z"


def normalize_name(name: ColumnOrName) -> Column:
    """Remove possessives, hyphens, commas and spaces from a name and lowercase it."""
    return F.lower(F.translate(F.replace(name, F.lit("'s ")), "-, ", ""))


def split_label(label: ColumnOrName) -> tuple[Column, Column]:
    """Split a ``[location] character`` label into its location and character."""
    parts = F.split(F.coalesce(strip_prefix(label, "["), as_column(label)), r"\] ")
    return F.get(parts, 0), F.get(parts, 1)


def split_file_name(file_name: ColumnOrName) -> tuple[Column, Column]:
    """Split a message file name like ``NpcName_dlc01`` into tag and add-on (null if base game)."""
    addon = F.nullif(F.regexp_extract(file_name, _ADDON_SUFFIX_PATTERN, 1), F.lit(""))
    return F.regexp_replace(file_name, _ADDON_SUFFIX_PATTERN, ""), addon


def map_cell_key(
    area_no: ColumnOrName, grid_x: ColumnOrName, grid_z: ColumnOrName
) -> Column:
    """Build a map cell key such as ``60_04_00``; null if any component is null."""
    area, x, z = (zero_pad(part, 2) for part in (area_no, grid_x, grid_z))
    return F.concat(area, F.lit("_"), x, F.lit("_"), z)


def icon_path(icon_id: ColumnOrName) -> Column:
    """Return the output path of an icon's PNG."""
    return F.concat(F.lit(f"{ICON_FOLDER}icon_"), zero_pad(icon_id, 5), F.lit(".png"))


def texture_path(icon_id: ColumnOrName) -> Column:
    """Return the path of an icon's texture in the game files."""
    prefix = F.lit(f"{TEXTURE_FOLDER}MENU_Knowledge_")
    return F.concat(prefix, zero_pad(icon_id, 5), F.lit(".dds"))
