"""Derived tables shared by multiple entry points, built directly from the input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.operators.gamedata import catalogs, matching, name_lists, sheets
from questmill.operators.gamedata.entities import filter_by_kind
from questmill.operators.icons import textures
from questmill.runtime.scratch import materialize
from questmill.sources.tables import Tables


@dataclass(frozen=True)
class DerivedTables(Tables):
    """The input tables plus the labels, sheets and catalogs derived from them."""

    label_rules: matching.LabelRules = matching.LabelRules()

    def labelled_bosses(self) -> DataFrame:
        """Return the boss rows with their manually curated labels."""
        return name_lists.labelled_bosses(self.entity_rows, self.name_lists)

    def name_candidates(self, repeats: bool = True) -> DataFrame:
        """Generate ranked candidate names for each distinct boss label."""
        aliases = name_lists.parse_aliases(
            self.name_lists, matching.PLACE, matching.CHARACTER
        )
        labels = matching.get_distinct_labels(self.labelled_bosses())
        return matching.generate_candidates(labels, aliases, self.label_rules, repeats)

    def name_matches(self) -> DataFrame:
        """Resolve each distinct boss label to a message id."""
        dictionary = matching.name_dictionary(self.messages)
        return matching.find_best_matches(
            self.name_candidates(repeats=False), dictionary
        )

    @cached_property
    def resolved_bosses(self) -> DataFrame:
        """The labelled boss rows with their place and character message ids."""
        return matching.with_text_ids(
            self.labelled_bosses(), materialize(self.name_matches())
        )

    def sheet(self, kind: str) -> DataFrame:
        """Return entities of the given kind with their names; item icon paths are not included."""
        if kind == "waypoint":
            return sheets.waypoint_sheet(self.entity_rows, self.messages)
        if kind == "boss":
            return sheets.boss_sheet(self.resolved_bosses, self.messages)
        return sheets.join_item_names(self.entity_rows, self.messages, [kind])

    def item_sheet(self, *kinds: str) -> DataFrame:
        """Return items of the given kinds with their names and icon paths."""
        staged_files = self.stage_files
        items = filter_by_kind(self.entity_rows, *kinds)
        icons = textures.plan_conversions(
            items, staged_files, textures.filter_icon_files(staged_files)
        )
        return sheets.item_sheet(
            sheets.join_item_names(self.entity_rows, self.messages, kinds), icons
        )

    def unnamed_sheet(self, kind: str) -> DataFrame:
        """Return the waypoint or boss data for catalog filtering, without reading messages."""
        if kind == "waypoint":
            return sheets.waypoints(self.entity_rows)
        # A boss has an English name if and only if its label includes a character name.
        return self.labelled_bosses().withColumns(
            {
                "name_engus": F.col("character_label"),
                "map_text_id": F.lit(None).cast("bigint"),
            }
        )

    def data_rows(self, kind: str, sheet: DataFrame) -> DataFrame:
        """Build a catalog's data rows from its sheet."""
        if kind == "waypoint":
            return catalogs.build_waypoint_rows(sheet, self.flag_blocks)
        if kind == "boss":
            return catalogs.build_boss_rows(sheet, self.flag_blocks)
        return (
            catalogs.build_weapon_rows(sheet)
            if kind == "weapon"
            else catalogs.build_goods_rows(sheet)
        )
