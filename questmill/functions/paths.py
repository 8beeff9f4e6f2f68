"""Expressions for archive and directory paths. The separator is ``/`` unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column, strip_prefix

# Archive member names are often absolute paths from the game's build machine.
BUILD_DRIVE = "N:"
BUILD_ROOTS = ("N:\\work\\root\\",)

# Top-level folders large enough that each child is processed as a separate work unit.
LARGE_FOLDERS = ("map", "asset")

# Matches a base name's last dot and the text after it, unless the dot is the first character.
_EXTENSION_PATTERN = r"(?<=[^/])\.([^./]+)\z"


def normalize_path(path: ColumnOrName) -> Column:
    """Lowercase, use forward slashes and drop empty or ``.`` segments, keeping a leading slash."""
    collapsed_path = F.regexp_replace(path, r"[/\\](?:\.?[/\\])*+", "/")
    return F.lower(
        F.regexp_replace(collapsed_path, r"^\.(?:/|\z)|(?<!^)/\.?\z|(?<=/)\.\z", "")
    )


def base_name(path: ColumnOrName, separator: str = "/") -> Column:
    """Return the last path segment."""
    return F.substring_index(path, separator, -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the parent folder with its trailing slash, or an empty string for a bare name."""
    return F.left(path, F.length(path) - F.length(base_name(path)))


def top_folder(path: ColumnOrName) -> Column:
    """Return the first path segment."""
    return F.substring_index(path, "/", 1)


def extension(path: ColumnOrName) -> Column:
    """Return the text after the base name's last dot; empty if that dot is missing or leading."""
    return F.regexp_extract(path, _EXTENSION_PATTERN, 1)


def strip_extension(path: ColumnOrName) -> Column:
    """Remove the extension, including its dot."""
    return F.regexp_replace(path, _EXTENSION_PATTERN, "")


def relative_path(path: ColumnOrName) -> Column:
    """Remove a single leading slash, if present."""
    return F.coalesce(strip_prefix(path, "/"), as_column(path))


def companion_path(path: ColumnOrName, old: str, new: str) -> Column:
    """Replace ``old`` with ``new`` in the path's extension; null if the extension lacks ``old``."""
    ext = extension(path)
    new_ext = F.replace(ext, F.lit(old), F.lit(new))
    return F.when(
        ext.contains(old), F.concat(strip_extension(path), F.lit("."), new_ext)
    )


def ancestor_folders(folder: ColumnOrName) -> Column:
    """Return every path prefix that ends in a slash, shortest first."""
    depth = F.regexp_count(folder, F.lit("/"))
    return F.transform(
        F.array_repeat(folder, depth),
        lambda path, i: F.concat(
            F.call_function("substring_index", path, F.lit("/"), i + 1), F.lit("/")
        ),
    )


def resolve_member_path(
    name: Column, container_path: Column, roots: Sequence[str] = BUILD_ROOTS
) -> Column:
    """Return the normalized path of an archive member in the extracted tree.

    A name under a build root is made relative to that root. Any other name is resolved against the
    container's parent folder, using only the base name if it is elsewhere on the build drive.
    """
    local_name = F.when(name.startswith(BUILD_DRIVE), base_name(name, "\\")).otherwise(
        name
    )
    sibling_path = F.concat(parent_folder(container_path), local_name)
    return normalize_path(F.coalesce(strip_prefix(name, *roots), sibling_path))


def lineage_hash(path: ColumnOrName, parent_hash: ColumnOrName) -> Column:
    """Return the SHA-256 of a normalized path and its parent's hash (null if it has no parent)."""
    return F.sha2(F.concat_ws("::", parent_hash, path), 256)


def work_unit(
    path: ColumnOrName, large_folders: Sequence[str] = LARGE_FOLDERS
) -> Column:
    """Return a file's work unit: its first path segment, or the first two in a large folder."""
    top = top_folder(path)
    return F.when(top.isin(*large_folders), F.substring_index(path, "/", 2)).otherwise(
        top
    )
