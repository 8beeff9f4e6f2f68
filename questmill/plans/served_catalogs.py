"""Catalog lookup tables for joining to saves, read from published output or computed on demand."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.flags import to_bit_index
from questmill.operators.common.joins import broadcast_if_small, union_all
from questmill.operators.gamedata import catalogs
from questmill.operators.gamedata.entities import FLAGGED_KINDS, ITEM_KINDS
from questmill.operators.gamedata.messages import localized_text
from questmill.plans.derived_tables import DerivedTables
from questmill.sources.bundles import Bundles
from questmill.sources.outputs import OutputFolder


class CatalogProvider(ABC):
    """Provides lookup tables for saves, measuring each first so small ones can be broadcast."""

    @abstractmethod
    def entries(self, kind: str) -> DataFrame:
        """Return a catalog's entries with their names, one row per id."""

    @abstractmethod
    def unnamed_rows(self, kind: str) -> DataFrame:
        """Return waypoint or boss data rows. Names and boss locations may be missing."""

    def flag_rows(self) -> DataFrame:
        """Return the ``bit`` and ``data_order`` of every waypoint and boss data row."""
        return broadcast_if_small(self._flag_rows(FLAGGED_KINDS))

    def flag_entries(self, kinds: Sequence[str] = FLAGGED_KINDS) -> DataFrame:
        """Return the ``bit`` of every waypoint or boss entry."""
        entries = catalogs.entries(self._flag_rows(kinds))
        return broadcast_if_small(entries.drop("data_order", "copies"))

    def named_flag_entries(
        self, lang: str, kinds: Sequence[str] = FLAGGED_KINDS
    ) -> DataFrame:
        """Return waypoint or boss entries with their flag, place and names in ``lang``."""
        place_name = localized_text("mapname", lang).alias("place_name")
        return self._named(
            kinds, lang, ["id", "bit", "eventflag_id", "place_id", place_name]
        )

    def item_entries(self, lang: str) -> DataFrame:
        """Return weapon and goods entries with their type, icon and name in ``lang``."""
        columns = [
            F.col("id").alias("item_id"),
            F.col("item_type").cast("string"),
            "icon_id",
        ]
        return self._named(ITEM_KINDS, lang, columns)

    def english_names(self, kind: str) -> DataFrame:
        """Return the English ``name`` for each ``<kind>_id``."""
        return self.entries(kind).select("id", "name_engus").toDF(f"{kind}_id", "name")

    def _flag_rows(self, kinds: Sequence[str]) -> DataFrame:
        columns = ["kind", "id", "data_order", "place_id", "bit"]
        return union_all(self.unnamed_rows(kind).select(*columns) for kind in kinds)

    def _named(
        self, kinds: Sequence[str], lang: str, columns: list[Column | str]
    ) -> DataFrame:
        name = localized_text("name", lang).alias("name")
        entries = union_all(
            self.entries(kind).select("kind", name, *columns) for kind in kinds
        )
        return broadcast_if_small(entries)


class ComputedCatalogs(CatalogProvider):
    """Catalogs computed from the current input tables."""

    def __init__(self, tables: DerivedTables):
        self._tables = tables

    def entries(self, kind: str) -> DataFrame:
        return catalogs.entries(self._tables.data_rows(kind, self._tables.sheet(kind)))

    def unnamed_rows(self, kind: str) -> DataFrame:
        return self._tables.data_rows(kind, self._tables.unnamed_sheet(kind))


class PublishedCatalogs(CatalogProvider):
    """Catalogs read from the latest bundles ``build_all_catalogs`` published to ``catalog_dir``."""

    def __init__(self, spark: SparkSession, catalog_dir: str):
        self._spark = spark
        output = OutputFolder.of_earlier_job(spark, catalog_dir, "build_all_catalogs")
        self._release = output.commits[-1]

    def entries(self, kind: str) -> DataFrame:
        return _with_bit_index(self._bundle(kind).entries())

    def unnamed_rows(self, kind: str) -> DataFrame:
        data_rows = self._bundle(kind).data_rows()
        return _with_bit_index(data_rows).withColumn(
            "data_order", F.struct("shard", "position")
        )

    def _bundle(self, kind: str) -> Bundles:
        return Bundles.read(self._spark, kind, self._release.folder(f"{kind}_bundle"))


def get_catalog_provider(
    spark: SparkSession, data_dir: str, catalog_dir: str | None
) -> CatalogProvider:
    """Return a provider backed by ``catalog_dir`` if given, otherwise by the input tables."""
    if catalog_dir:
        return PublishedCatalogs(spark, catalog_dir)
    return ComputedCatalogs(DerivedTables(spark, data_dir))


def _with_bit_index(df: DataFrame) -> DataFrame:
    return df.withColumn("bit", to_bit_index("byte_offset", "bit_mask"))
