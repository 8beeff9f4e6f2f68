"""Resolve hand-written place and character labels to the game's message ids.

A label is expanded into ranked candidates, and the candidates are joined to the English names on
their exact and their normalized spelling. Each distinct label is resolved once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from questmill.functions.basics import (
    bind,
    map_of,
    matching_names,
    text_after,
    text_before,
    strip_suffix,
)
from questmill.functions.labels import normalize_name
from questmill.operators.common.edit_distance import fuzzy_join
from questmill.operators.common.joins import skew_join
from questmill.operators.common.keyed import first_per_key
from questmill.operators.gamedata.messages import (
    ENGLISH,
    get_effective_entries,
    filter_by_tags,
    with_tag,
)

PLACE = "place"
CHARACTER = "character"
PLACE_TAG = "PlaceName"
CHARACTER_TAG = "NpcName"

_LABEL_KEY = ["kind", "label"]


@dataclass(frozen=True)
class LabelRules:
    """Rules for stripping the qualifiers and suffixes that list maintainers add to names."""

    separator: str = " - "
    # Right-hand label parts that are too common to identify a place.
    generic_landmarks: tuple[str, ...] = ("Lesser Shrine",)
    place_suffixes: tuple[str, ...] = (" Entrance", " Midway")
    character_suffixes: tuple[str, ...] = ("s", " (Solo)", " (Duo)")


def get_distinct_labels(bosses: DataFrame) -> DataFrame:
    """Return the bosses' distinct non-empty place and character labels as ``kind``, ``label``."""
    labels_by_kind = map_of({PLACE: "place_label", CHARACTER: "character_label"})
    return (
        bosses.select(F.explode(labels_by_kind).alias(*_LABEL_KEY))
        .filter(F.col("label") != "")
        .distinct()
    )


def generate_candidates(
    labels_df: DataFrame,
    aliases_df: DataFrame,
    rules: LabelRules = LabelRules(),
    repeats: bool = True,
) -> DataFrame:
    """Generate candidate names for each label; a lower ``rank`` is a better candidate.

    The rules rewrite a label into a tree of progressively shorter texts. A rank encodes the path
    from the root, so ranks sort depth first. A text with an alias is followed by that alias and
    not rewritten. The tree may hold many duplicates, so its few distinct texts are joined to the
    aliases first. Both expansions run within the label's row, regardless of depth.

    With ``repeats=False`` each text keeps only its minimum rank and is rewritten only from that
    node. Its descendants then have their minimum rank too, and the cost is polynomial even when
    the full tree is exponential.
    """
    label = F.col("label")
    is_character = F.col("kind") == CHARACTER

    def get_distinct_rewrites(texts: Column, is_root: Column) -> Column:
        rewritten = F.transform(
            texts,
            lambda text: _apply_rewrite_rules(text, is_character & is_root, rules),
        )
        return F.array_distinct(F.filter(F.flatten(rewritten), lambda text: text != ""))

    def build_node(rank: Column, text: Column) -> Column:
        alias = F.try_element_at("aliases", text)
        return F.struct(text.alias("text"), rank.alias("rank"), alias.alias("alias"))

    def get_children(nodes: Column, is_root: Column) -> Column:
        def expand_node(parent: Column) -> Column:
            texts = _apply_rewrite_rules(parent["text"], is_character & is_root, rules)
            return F.transform(
                texts, lambda text, i: build_node(F.concat(parent["rank"], i), text)
            )

        parents = F.filter(nodes, lambda parent: parent["alias"].isNull())
        children = F.filter(
            F.flatten(F.transform(parents, expand_node)),
            lambda child: child["text"] != "",
        )
        return children if repeats else _deduplicate_by_min_rank(children)

    texts = F.array_distinct(
        _expand_tree(label, "string", get_distinct_rewrites, F.length(label))
    )
    texts_df = labels_df.select(*_LABEL_KEY, F.explode(texts).alias("text"))
    alias_pairs = F.collect_list(
        F.when(F.col("alias").isNotNull(), F.struct("text", "alias"))
    )
    aliases_by_label = skew_join(texts_df, aliases_df, ["kind", "text"]).groupBy(
        *_LABEL_KEY
    )
    node_type = "struct<text string, rank string, alias string>"
    tree = _expand_tree(
        build_node(F.lit(""), label), node_type, get_children, F.length(label)
    )
    candidates_by_rank = F.create_map(
        "rank", "text", F.concat("rank", F.lit("0")), "alias"
    )
    return (
        aliases_by_label.agg(F.map_from_entries(alias_pairs).alias("aliases"))
        .select(
            *_LABEL_KEY, F.inline(tree if repeats else _deduplicate_by_min_rank(tree))
        )
        .select(*_LABEL_KEY, F.explode(candidates_by_rank).alias("rank", "candidate"))
        .filter(F.col("candidate").isNotNull())
    )


def number_candidates(candidates_df: DataFrame) -> DataFrame:
    """Replace each candidate's rank with a zero-based ``position`` within its label."""
    position = (F.row_number().over(_rank_window()) - 1).cast("bigint")
    return candidates_df.select(*_LABEL_KEY, position.alias("position"), "candidate")


def name_dictionary(messages_df: DataFrame) -> DataFrame:
    """Build a lookup of English place and character names, with ``entry_order`` as tiebreaker."""
    english_df = filter_by_tags(
        messages_df.filter(F.col("lang") == ENGLISH), PLACE_TAG, CHARACTER_TAG
    )
    entries_df = with_tag(get_effective_entries(english_df)).filter(
        F.col("text").isNotNull()
    )
    return entries_df.select(
        F.when(F.col("tag") == PLACE_TAG, PLACE).otherwise(CHARACTER).alias("kind"),
        F.col("id").alias("text_id"),
        "text",
        F.struct("file_name", "entry_no").alias("entry_order"),
    )


def find_best_matches(candidates_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return each label's best match as ``text_id``, ``candidate`` and ``is_exact``, or nulls.

    Prefer the best-ranked matching candidate, then an exact match, then the first dictionary entry.
    The dictionary is deduplicated by spelling first, so common names do not fan out in the join.
    """
    join_keys = ["kind", "is_exact", "spelling"]
    entries_df = dictionary_df.select(
        "kind", _explode_spellings("text"), "text_id", "entry_order"
    )
    lookup_df = first_per_key(entries_df, join_keys, ["entry_order"]).drop(
        "entry_order"
    )
    joined_df = skew_join(
        candidates_df.select("*", _explode_spellings("candidate")), lookup_df, join_keys
    )
    match_order = F.when(
        F.col("text_id").isNotNull(), F.struct("rank", ~F.col("is_exact"))
    )
    best_match = F.min_by(F.struct("text_id", "candidate", "is_exact"), match_order)
    return (
        joined_df.groupBy(*_LABEL_KEY)
        .agg(best_match.alias("best"))
        .select(*_LABEL_KEY, "best.*")
    )


def with_text_ids(bosses: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Add ``map_text_id`` and ``npc_text_id``, resolved from the place and character labels."""
    for kind, text_id_col in ((PLACE, "map_text_id"), (CHARACTER, "npc_text_id")):
        resolved_df = matches_df.filter(F.col("kind") == kind).select(
            F.col("label").alias(f"{kind}_label"), F.col("text_id").alias(text_id_col)
        )
        bosses = skew_join(bosses, resolved_df, f"{kind}_label")
    return bosses


def unresolved_labels(bosses: DataFrame) -> DataFrame:
    """Return labels unresolved by :func:`with_text_ids`; place rows include the character label."""
    is_unresolved = {
        PLACE: (F.col("place_label") != "") & F.col("map_text_id").isNull(),
        CHARACTER: (F.col("character_label") != "") & F.col("npc_text_id").isNull(),
    }
    place_label = F.when(F.col("kind") == PLACE, F.col("place_label"))
    return (
        bosses.withColumn("kind", F.explode(matching_names(is_unresolved)))
        .groupBy("kind", place_label.alias("place_label"), "character_label")
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("boss_rows"))
        .select("kind", "first_row_no", "place_label", "character_label", "boss_rows")
    )


def find_nearest_names(matches_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Find each unresolved label's nearest name within edit distance 2, after normalizing both."""
    unmatched_df = matches_df.filter(F.col("text_id").isNull()).select(
        *_LABEL_KEY, normalize_name("label").alias("typed")
    )
    names_df = first_per_key(
        dictionary_df.withColumn("known", normalize_name("text")),
        ["kind", "known"],
        ["entry_order"],
    )
    fuzzy_matches_df = fuzzy_join(unmatched_df, "typed", names_df, "known", on=["kind"])
    return first_per_key(
        fuzzy_matches_df, _LABEL_KEY, ["distance", "entry_order"]
    ).select(*_LABEL_KEY, "text_id", F.col("text").alias("suggestion"), "distance")


def _rank_window() -> WindowSpec:
    """Return a rank-ordered window over a label's candidates, which all came from a single row."""
    return Window.partitionBy(*_LABEL_KEY).orderBy("rank")


def _explode_spellings(text_col: str) -> Column:
    spellings = map_of({True: text_col, False: normalize_name(text_col)})
    return F.explode(spellings).alias("is_exact", "spelling")


def _apply_rewrite_rules(
    text: Column, is_character: Column, rules: LabelRules
) -> Column:
    """Return the rewrites of a text in rule order, with null where a rule does not apply.

    Character suffixes are stripped only from a full character label; other texts use place rules.
    """
    right_part = text_after(text, rules.separator)
    place_rewrites = F.array(
        F.when(~right_part.isin(*rules.generic_landmarks), right_part),
        text_before(text, rules.separator),
        strip_suffix(text, *rules.place_suffixes),
    )
    character_rewrites = F.array(strip_suffix(text, *rules.character_suffixes))
    return F.when(is_character, character_rewrites).otherwise(place_rewrites)


def _deduplicate_by_min_rank(nodes: Column) -> Column:
    """Deduplicate nodes by ``text``, keeping the one with the minimum ``rank``."""

    def keep_first_per_text(sorted_nodes: Column) -> Column:
        return F.filter(
            sorted_nodes,
            lambda node, i: ~node["text"].eqNullSafe(
                F.get(sorted_nodes, i - 1)["text"]
            ),
        )

    return bind(F.sort_array(nodes), keep_first_per_text)


def _expand_tree(
    root: Column, node_type: str, expand_level: Callable, max_depth: Column
) -> Column:
    """Return all nodes up to ``max_depth``; ``expand_level(level, is_root)`` gives the children."""

    def append_level(levels: Column, depth: Column) -> Column:
        last_level = F.element_at(levels, -1)
        extended_levels = F.array_append(levels, expand_level(last_level, depth == 1))
        return F.when(F.size(last_level) > 0, extended_levels).otherwise(levels)

    initial_levels = F.array(F.array(root)).cast(f"array<array<{node_type}>>")
    return F.flatten(
        F.aggregate(F.sequence(F.lit(1), max_depth), initial_levels, append_level)
    )
