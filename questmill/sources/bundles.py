"""Read and write catalog bundles, the JSON format used to serve catalogs to dashboards::

    {"count": 2, "data": [{"id": 7, ...}, ...],
     "text": {"engus": {"name": {"7": "..."}, "map_name": {"3": "..."}}, ...}}

A document must fit in a single task, so large catalogs are split into shards. Each shard is a
complete bundle of consecutive data rows. For duplicate keys, the later shard takes precedence.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.basics import bind, map_of, trunc_div
from questmill.operators.common.columns import nest_columns, rename_prefix
from questmill.operators.common.joins import skew_join
from questmill.operators.common.keyed import last_per_key
from questmill.operators.common.ordering import with_row_index
from questmill.operators.gamedata.catalogs import TEXT_MAPS, get_text_maps
from questmill.operators.gamedata.entities import FLAGGED_KINDS
from questmill.operators.gamedata.messages import (
    LANGUAGES,
    localized_text,
    get_language_columns,
)
from questmill.runtime.scratch import checkpoint
from questmill.sources.json_documents import parse_document, serialize_document

ROWS_PER_SHARD = 50_000

# Data row columns and their types, across all catalog kinds.
COLUMN_TYPES = {
    "id": "bigint",
    "place_id": "bigint",
    "eventflag_id": "bigint",
    "block": "bigint",
    "byte_offset": "bigint",
    "bit_mask": "int",
    "icon_id": "bigint",
    "item_type": "string",
    "icon_path": "string",
}

# Published columns for each kind, mapped to their JSON field names.
_ADDRESS_FIELDS = {
    "eventflag_id": "eventflag_id",
    "block": "block",
    "byte_offset": "offset",
    "bit_mask": "bit_mask",
}
_ITEM_FIELDS = {
    "id": "id",
    "icon_id": "icon_id",
    "item_type": "type",
    "icon_path": "path",
}
FIELDS_BY_KIND = {
    "waypoint": {"id": "id", "place_id": "map_id", **_ADDRESS_FIELDS},
    "boss": {"id": "id", "place_id": "map_text_id", **_ADDRESS_FIELDS},
    "weapon": _ITEM_FIELDS,
    "goods": _ITEM_FIELDS,
}

_TEXT_SCHEMA = (
    "map<string, struct<name map<string, string>, map_name map<string, string>>>"
)


def write_bundle(
    data_rows: DataFrame, kind: str, folder: str, rows_per_shard: int = ROWS_PER_SHARD
) -> None:
    """Write a catalog's data rows as one JSON document per ``<folder>/shard=<n>`` partition."""

    def build_language_struct(lang: str) -> Column:
        text_maps = (
            _build_text_map(m.name, lang).alias(m.name)
            for m in get_text_maps(data_rows)
        )
        return F.struct(*text_maps).alias(lang)

    document = F.struct(
        F.size("data").alias("count"),
        F.col("data.row").alias("data"),
        F.struct(*map(build_language_struct, LANGUAGES)).alias("text"),
    )
    shards_df = _group_into_shards(data_rows, kind, rows_per_shard)
    documents_df = shards_df.select(
        "shard", serialize_document(document).alias("value")
    )
    documents_df.write.partitionBy("shard").text(folder)


def find_bundle_files(files_df: DataFrame, root: str = "bundles/") -> DataFrame:
    """Select files matching ``<root>MOD/KIND.out.json``, each as a single-shard bundle."""
    pattern = rf"^{re.escape(root)}[^/]*/({'|'.join(FIELDS_BY_KIND)})\.out\.json\z"
    return files_df.filter(
        F.col("path").startswith(root) & F.col("path").rlike(pattern)
    ).select(
        F.col("path").alias("bundle"),
        F.regexp_extract("path", pattern, 1).alias("kind"),
        F.lit(0).cast("bigint").alias("shard"),
        "content",
    )


def parse_bundle_files(bundle_files_df: DataFrame) -> DataFrame:
    """Parse each file with its kind's schema into a ``document`` column (null if malformed)."""
    parsed = (
        F.when(F.col("kind") == kind, _parse_bundle("content", kind))
        for kind in FIELDS_BY_KIND
    )
    return bundle_files_df.withColumn("document", F.coalesce(*parsed))


@dataclass(frozen=True)
class Bundles:
    """Parsed bundles, with columns ``bundle``, ``kind``, ``shard`` and ``document``."""

    shards: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, kind: str, folder: str) -> "Bundles":
        """Parse and checkpoint the output of :func:`write_bundle`, failing on malformed shards."""
        document = F.coalesce(
            _parse_bundle("value", kind), F.raise_error(f"malformed bundle in {folder}")
        )
        lines_df = spark.read.schema("value string, shard bigint").text(folder)
        id_columns = [F.lit(kind).alias("bundle"), F.lit(kind).alias("kind")]
        return cls(
            checkpoint(
                lines_df.select(*id_columns, "shard", document.alias("document"))
            )
        )

    def data_rows(self) -> DataFrame:
        """Return data rows with their ``position`` in the shard and its ``count_matches`` flag."""
        count_matches = F.col("document.count").eqNullSafe(F.size("document.data"))
        position = F.col("pos").cast("bigint").alias("position")
        return (
            self.shards.withColumn("count_matches", count_matches)
            .select("*", F.posexplode("document.data"))
            .select("bundle", "shard", position, "kind", "col.*", "count_matches")
        )

    def texts(self) -> DataFrame:
        """Return ``text_<language>`` and a ``languages`` count per bundle, text map and key."""
        group_keys = ["bundle", "kind", "text_map", "key"]
        text_maps = map_of({m.name: F.col("maps")[m.name] for m in TEXT_MAPS})
        text_entry = F.struct("shard", "pos", "text")
        latest = {
            lang: F.max(F.when(F.col("lang") == lang, text_entry)) for lang in LANGUAGES
        }
        return (
            self.shards.select("*", F.explode("document.text").alias("lang", "maps"))
            .select("*", F.explode(text_maps).alias("text_map", "entries"))
            .select("*", F.posexplode("entries").alias("pos", "key", "text"))
            .groupBy(*group_keys)
            .agg(
                *(latest[lang]["text"].alias(f"text_{lang}") for lang in LANGUAGES),
                F.size(F.array_compact(F.array(*latest.values()))).alias("languages"),
            )
        )

    def entries(self) -> DataFrame:
        """Return the last data row per bundle and id, with its ``copies`` count and texts."""
        order_by = ["shard", "position"]
        entries_df = last_per_key(
            self.data_rows(), ["bundle", "id"], order_by, count_as="copies"
        )
        texts_df = self.texts()
        for name, key, prefix in TEXT_MAPS:
            text_map_df = texts_df.filter(F.col("text_map") == name)
            lookup_df = rename_prefix(
                text_map_df.select("bundle", "key", *get_language_columns("text")),
                "text",
                prefix,
            )
            keyed_df = entries_df.withColumn("key", F.col(key).cast("string"))
            entries_df = skew_join(keyed_df, lookup_df, ["bundle", "key"])
        return entries_df.drop("key")

    def localized(self) -> DataFrame:
        """Return one row per entry and language. Names fall back to English, then to the id."""
        localized_names = [
            F.struct(
                F.lit(lang).alias("lang"),
                F.col(f"name_{lang}").alias("own_name"),
                F.coalesce(
                    localized_text("name", lang), F.col("id").cast("string")
                ).alias("name"),
                localized_text("mapname", lang).alias("place_name"),
            )
            for lang in LANGUAGES
        ]
        return self.entries().select(
            "bundle", "id", F.inline(F.array(*localized_names))
        )

    def tallies(self) -> list[DataFrame]:
        """Count data rows, distinct keys, declared rows and text entries per kind."""
        is_flagged = F.col("kind").isin(*FLAGGED_KINDS)
        key = F.when(is_flagged, F.col("eventflag_id")).otherwise(F.col("id"))
        row_counts = [
            F.count("*").alias("data_rows"),
            F.count_distinct(key).alias("distinct_keys"),
        ]
        return [
            self.data_rows().groupBy("kind").agg(*row_counts),
            self.shards.groupBy("kind").agg(
                F.sum("document.count").alias("declared_count")
            ),
            self.texts().groupBy("kind").agg(F.sum("languages").alias("text_entries")),
        ]


def _group_into_shards(
    data_rows: DataFrame, kind: str, rows_per_shard: int
) -> DataFrame:
    """Return one row per ``shard``, with ordered ``data`` and text map entries sorted by key."""
    row = F.struct(
        *(F.col(column).alias(field) for column, field in FIELDS_BY_KIND[kind].items())
    )
    structs = {"data": F.struct("position", row.alias("row"))}
    for name, key, prefix in get_text_maps(data_rows):
        data_rows = nest_columns(data_rows, prefix)
        entry = F.struct(
            F.col(key).alias("key"), "position", F.col(prefix).alias("texts")
        )
        structs[name] = F.when(F.col(key).isNotNull(), entry)

    sharded_df = with_row_index(data_rows, ["data_order"]).select(
        trunc_div("position", rows_per_shard).alias("shard"),
        *(struct.alias(name) for name, struct in structs.items()),
    )
    # Always include shard 0 so that an empty catalog still produces a bundle.
    first_shard_df = data_rows.sparkSession.range(1, numPartitions=1).toDF("shard")
    return (
        sharded_df.unionByName(first_shard_df, allowMissingColumns=True)
        .groupBy("shard")
        .agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in structs))
    )


def _build_text_map(entries: str, lang: str) -> Column:
    """Build a language's text map, keeping the last entry per key.

    ``entries`` must be sorted by key and position.
    """

    def is_last_for_key(entry: Column, index: Column) -> Column:
        return ~F.get(entries, index + 1)["key"].eqNullSafe(entry["key"])

    deduplicated = F.filter(entries, is_last_for_key)
    return F.map_from_arrays(deduplicated["key"], deduplicated["texts"][lang])


def _parse_bundle(content: str, kind: str) -> Column:
    """Parse a bundle of the given kind and align its data rows to the ``COLUMN_TYPES`` schema."""
    fields = FIELDS_BY_KIND[kind]

    def get_field_or_null(row: Column, name: str) -> Column:
        value = (
            row[fields[name]]
            if name in fields
            else F.lit(None).cast(COLUMN_TYPES[name])
        )
        return value.alias(name)

    def align_schema(bundle: Column) -> Column:
        data = F.transform(
            bundle["data"],
            lambda row: F.struct(*(get_field_or_null(row, c) for c in COLUMN_TYPES)),
        )
        return F.when(bundle["data"].isNotNull(), bundle.withField("data", data))

    row_schema = ", ".join(
        f"`{field}` {COLUMN_TYPES[name]}" for name, field in fields.items()
    )
    bundle_schema = (
        f"struct<count bigint, data array<struct<{row_schema}>>, text {_TEXT_SCHEMA}>"
    )
    return bind(parse_document(content, bundle_schema), align_schema)
