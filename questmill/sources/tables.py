"""The input tables, each stored as ``<data folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from questmill.runtime.filesystem import FileSystem
from questmill.sources.outputs import OutputFolder

# One row per upload of an account's save file. Rows with the same upload_id are duplicates.
SAVES = """
    upload_id bigint, received_at timestamp, account_id string, version bigint,
    file_exists boolean, file_size bigint, selected_slot int, format_version bigint,
    profiles array<struct<
        name string, level bigint, seconds_played bigint, total_runes bigint, map_id binary>>,
    active_flags array<boolean>,
    slot_data array<struct<
        runes bigint, total_runes bigint, deaths bigint, last_waypoint_id bigint,
        attrs array<bigint>, hp array<bigint>, fp array<bigint>, sp array<bigint>,
        lefthand array<bigint>, righthand array<bigint>, arrows array<bigint>,
        bolts array<bigint>, spells array<bigint>, event_flags binary>>
"""

# One row per icon request from a dashboard. Rows with the same request_id are duplicates.
ICON_REQUESTS = """
    request_id bigint, requested_at timestamp, account_id string, icon_id bigint,
    path string, url string
"""

# The position of each flag block within a bitmap; one row per block.
FLAG_BLOCKS = "block bigint, block_slot bigint"

# The union of waypoints, signs, areas, tabs, bosses, weapons and goods; row_no is unique.
ENTITY_ROWS = """
    row_no bigint, kind string, id bigint, parent_id bigint, text_id bigint, eventflag_id bigint,
    match_area_id bigint, icon_id bigint, type_code int, is_dlc int,
    area_no int, grid_x int, grid_z int, pos_x double, pos_y double, pos_z double
"""

# The entries of all message files; entry_no is unique.
MESSAGES = "entry_no bigint, lang string, file_name string, id bigint, text string"

# The raw lines of manually maintained label and alias lists; line_no is unique.
NAME_LISTS = "line_no bigint, list_name string, line string"

# The undecoded rows of the settings tables; record_no is unique.
PARAM_RECORDS = (
    "record_no bigint, param string, id bigint, row_name string, payload binary"
)

# One row per field of a record definition.
PARAM_FIELDS = """
    def_name string, field_no int, field_name string, field_type string, width int,
    first_version bigint, removed_version bigint
"""

# The entries of all archive packs; entry_id is unique.
PACK_INDEX = """
    entry_id bigint, pack string, path_hash decimal(20,0), padded_size bigint,
    unpadded_size bigint, file_offset bigint, checksum string
"""

# The binary content of the packs; one row per pack and chunk_no.
PACK_CHUNKS = "pack string, chunk_no bigint, content binary"

# Lookup table of known paths; one row per hash.
PATH_DICTIONARY = "path_hash decimal(20,0), path string"

# The files in the staging directory tree; one row per relative path.
STAGE_FILES = "path string, modified timestamp, content binary"

# Raw save files; file_id is unique.
SAVE_FILES = "file_id bigint, modified timestamp, content binary"

# Packs in the game's native formats, each with its key, encrypted index and known paths.
NATIVE_PACKS = """
    pack_id bigint, modulus binary, exponent bigint, sealed_index binary,
    known_paths array<struct<path_hash bigint, path string>>
"""

# The binary content of the native packs; one row per pack_id and chunk_no.
NATIVE_CHUNKS = "pack_id bigint, chunk_no bigint, content binary"

# Recorded HTTP responses; one row per url. The status is null if the connection failed.
HTTP_RESPONSES = "url string, status int, body binary"


def _table_property(name: str, schema: str) -> property:
    return property(lambda tables: tables.read(name, schema), doc=f"The {name} table.")


@dataclass(frozen=True)
class Tables:
    """Reads the input tables of a data directory with their declared schemas.

    ``data_dir`` may be a comma-separated search path. A table is read from the first directory
    that contains it: either a data directory or the output of a job that appends to that table.
    """

    spark: SparkSession
    data_dir: str

    saves = _table_property("saves", SAVES)
    icon_requests = _table_property("icon_requests", ICON_REQUESTS)
    flag_blocks = _table_property("flag_blocks", FLAG_BLOCKS)
    entity_rows = _table_property("entity_rows", ENTITY_ROWS)
    messages = _table_property("messages", MESSAGES)
    name_lists = _table_property("name_lists", NAME_LISTS)
    param_records = _table_property("param_records", PARAM_RECORDS)
    param_fields = _table_property("param_fields", PARAM_FIELDS)
    pack_index = _table_property("pack_index", PACK_INDEX)
    pack_chunks = _table_property("pack_chunks", PACK_CHUNKS)
    path_dictionary = _table_property("path_dictionary", PATH_DICTIONARY)
    stage_files = _table_property("stage_files", STAGE_FILES)
    save_files = _table_property("save_files", SAVE_FILES)
    native_packs = _table_property("native_packs", NATIVE_PACKS)
    native_chunks = _table_property("native_chunks", NATIVE_CHUNKS)
    http_responses = _table_property("http_responses", HTTP_RESPONSES)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table by name."""
        *override_dirs, source_dir = self.data_dir.split(",")
        for override_dir in override_dirs:
            entries = FileSystem(self.spark, override_dir).list_names(override_dir)
            if not entries:
                raise FileNotFoundError(f"{override_dir} is absent or empty")
            if name in entries:
                return OutputFolder(self.spark, override_dir).read(name, schema)
            if f"{name}.parquet" in entries:
                source_dir = override_dir
                break
        return self.spark.read.schema(schema).parquet(f"{source_dir}/{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether an optional table exists in any of the data directories."""
        data_dirs = self.data_dir.split(",")
        return any(
            f"{name}.parquet" in FileSystem(self.spark, d).list_names(d)
            for d in data_dirs
        )
