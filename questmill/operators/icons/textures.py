"""Convert the game's uncompressed DDS textures to PNG icons."""

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.binary import byte_length, has_bytes_at, uint_le
from questmill.functions.labels import (
    ICON_FOLDER,
    TEXTURE_FOLDER,
    icon_path,
    texture_path,
)
from questmill.runtime.measured import materialize_and_measure
from questmill.runtime.tasks import flat_map_records

# DDS header length and the byte offsets of its height and width fields.
_HEADER_BYTES = 128
_HEIGHT_OFFSET = 12
_WIDTH_OFFSET = 16

# Layout of encode_png output up to the IDAT data. Only the height and data length are unpacked.
_PNG_HEADER_FORMAT = ">20xI9xI4x"

_CONVERTED_SCHEMA = """
    icon_id bigint, status string, path string, width int, height int, rgba_sha256 string,
    content binary
"""


def filter_icon_files(files: DataFrame) -> DataFrame:
    """Return the files in the icon folder."""
    return files.filter(F.col("path").startswith(ICON_FOLDER))


def plan_conversions(items: DataFrame, files: DataFrame, icons: DataFrame) -> DataFrame:
    """Determine the conversion status of each distinct item icon without decoding pixel data.

    ``status`` is ``kept`` if the icon's path is in ``icons``, ``missing`` if ``files`` has no
    texture for it, ``failed`` if the texture is invalid, and ``converted`` otherwise. ``path`` is
    set for kept and converted icons. Only converted icons have a ``width`` and a ``height``.
    """
    width = uint_le("content", _WIDTH_OFFSET)
    height = uint_le("content", _HEIGHT_OFFSET)
    pixel_bytes = F.try_multiply(width * 4, height)
    is_valid = (
        has_bytes_at("content", b"DDS ")
        & (pixel_bytes > 0)
        & (pixel_bytes == byte_length("content") - _HEADER_BYTES)
    )
    textures = files.filter(F.col("path").startswith(TEXTURE_FOLDER)).select(
        F.col("path").alias("source"),
        is_valid.alias("is_sound"),
        width.alias("width"),
        height.alias("height"),
        F.lit(True).alias("has_source"),
    )
    existing = icons.select("path", F.lit(True).alias("exists"))
    status = (
        F.when(F.col("exists"), "kept")
        .when(F.col("has_source").isNull(), "missing")
        .when(F.col("is_sound"), "converted")
        .otherwise("failed")
    )
    should_convert = F.col("status") == "converted"
    return (
        items.select("icon_id")
        .dropna()
        .distinct()
        .withColumns({"path": icon_path("icon_id"), "source": texture_path("icon_id")})
        .join(existing, "path", "left")
        .join(textures, "source", "left")
        .withColumn("status", status)
        .select(
            "icon_id",
            "status",
            F.when(should_convert | F.col("exists"), F.col("path")).alias("path"),
            F.when(should_convert, F.col("width").cast("int")).alias("width"),
            F.when(should_convert, F.col("height").cast("int")).alias("height"),
        )
    )


def convert_textures(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Add the PNG ``content`` and pixel hash to the icons marked for conversion.

    Only the required textures are selected from ``files``. ``plan`` is materialized once, and its
    measured size determines whether the join has to shuffle the textures.
    """

    def convert_icon(icon: dict) -> Iterator[dict]:
        bgra = np.frombuffer(icon["texture"], np.uint8, offset=_HEADER_BYTES)
        rgba = bgra.reshape(icon["height"], icon["width"], 4)[:, :, [2, 1, 0, 3]]
        digest = hashlib.sha256(rgba.tobytes()).hexdigest()
        yield {**icon, "rgba_sha256": digest, "content": encode_png(rgba)}

    should_convert = F.col("status") == "converted"
    materialized = materialize_and_measure(plan)
    pending = materialized.rows.filter(should_convert).withColumn(
        "source", texture_path("icon_id")
    )
    textures = files.filter(F.col("path").startswith(TEXTURE_FOLDER)).select(
        "path", "content"
    )
    joined = textures.toDF("source", "texture").join(
        pending.hint(materialized.strategy()), "source"
    )
    converted = flat_map_records(joined, convert_icon, _CONVERTED_SCHEMA)
    return converted.unionByName(
        materialized.rows.filter(~should_convert), allowMissingColumns=True
    )


def compute_pixel_digests(icons: DataFrame) -> DataFrame:
    """Return ``path`` and ``rgba_sha256`` for stored icons produced by :func:`encode_png`."""

    def hash_pixels(icon: dict) -> Iterator[dict]:
        height, size = struct.unpack_from(_PNG_HEADER_FORMAT, icon["content"])
        compressed = icon["content"][struct.calcsize(_PNG_HEADER_FORMAT) :][:size]
        scanlines = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(
            height, -1
        )
        yield {
            **icon,
            "rgba_sha256": hashlib.sha256(scanlines[:, 1:].tobytes()).hexdigest(),
        }

    schema = "path string, rgba_sha256 string"
    return flat_map_records(icons.select("path", "content"), hash_pixels, schema)


def encode_png(rgba: np.ndarray) -> bytes:
    """Encode a byte array of shape ``(height, width, 4)`` as an 8-bit RGBA PNG."""

    def build_chunk(tag: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + tag
            + data
            + struct.pack(">I", zlib.crc32(tag + data))
        )

    height, width, _ = rgba.shape
    unfiltered_scanlines = np.pad(rgba.reshape(height, -1), ((0, 0), (1, 0)))
    return (
        b"\x89PNG\r\n\x1a\n"
        + build_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0))
        + build_chunk(b"IDAT", zlib.compress(unfiltered_scanlines.tobytes()))
        + build_chunk(b"IEND", b"")
    )
