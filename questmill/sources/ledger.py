"""Append-only tables that store each id exactly once, even with duplicate or late delivery."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.operators.common.joins import get_pending_rows, union_all
from questmill.runtime.measured import materialize_and_measure
from questmill.runtime.scratch import materialize
from questmill.sources.outputs import Commit, OutputFolder

_MAX_ID_SEPARATOR = ".upto."
_COPIES, _REPEATED = "_copies", "_repeated"


class Ledger:
    """A set of tables, defined by name and schema, that share a mostly increasing ``id_column``.

    Each commit label ends with its max id. A batch is deduplicated only against commits whose max
    id is at least the batch's min id, so the check is exact and its cost does not grow with the
    ledger.

    Rows can be hundreds of times larger in memory than on disk, and Spark sizes tasks by file size.
    New rows are therefore identified by id alone, and only rows with duplicate ids in a batch are
    sorted.
    """

    def __init__(
        self, output: OutputFolder, id_column: str, schemas: Mapping[str, str]
    ):
        self.output = output
        self._id = id_column
        self._schemas = schemas

    def read(self, table: str, commit: Commit | None = None) -> DataFrame:
        """Return all rows of a table, or only those added by ``commit``."""
        return self.output.read(table, self._schemas[table], commit and [commit])

    def append(self, label: str, **tables: DataFrame) -> Commit:
        """Append rows with new ids. If ``label`` is already committed, just return its commit."""
        for commit in self.output.commits:
            if commit.label.rpartition(_MAX_ID_SEPARATOR)[0] == label:
                return commit
        ids_df = union_all(df.select(self._id) for df in tables.values())
        id_counts_df = materialize(
            ids_df.groupBy(self._id).agg(F.count("*").alias(_COPIES))
        )
        stats_df = id_counts_df.agg(F.min(self._id), F.max(self._id), F.max(_COPIES))
        min_id, max_id, max_copies = stats_df.fillna(0).first()
        to_append = {name: tables[name] for name in self._schemas}
        if (stored_ids_df := self._ids_from(min_id)) is not None:
            seen_ids_df = _with_hash_join_hint(
                id_counts_df.select(self._id).join(stored_ids_df, self._id, "semi")
            )
            to_append = {
                name: get_pending_rows(df, seen_ids_df, [self._id])
                for name, df in to_append.items()
            }
        if max_copies > 1:
            duplicate_ids_df = _with_hash_join_hint(
                id_counts_df.filter(F.col(_COPIES) > 1).select(self._id).toDF(_REPEATED)
            )
            to_append = {
                name: self._once(df, duplicate_ids_df) for name, df in to_append.items()
            }
        return self.output.publish(f"{label}{_MAX_ID_SEPARATOR}{max_id}", **to_append)

    def _ids_from(self, min_id: int) -> DataFrame | None:
        """Return stored ids >= ``min_id``, or None if every commit's max id is lower."""
        commits = [
            c
            for c in self.output.commits
            if int(c.label.rpartition(_MAX_ID_SEPARATOR)[2]) >= min_id
        ]
        id_dfs = (
            self.output.read(name, f"{self._id} bigint", commits)
            for name in self._schemas
        )
        return union_all(id_dfs).filter(F.col(self._id) >= min_id) if commits else None

    def _once(self, df: DataFrame, duplicate_ids_df: DataFrame) -> DataFrame:
        """Deduplicate rows whose id is in ``duplicate_ids_df``, leaving other rows unchanged."""
        is_duplicate = F.col(self._id).eqNullSafe(F.col(_REPEATED))
        deduped_df = df.join(duplicate_ids_df, is_duplicate, "semi").dropDuplicates(
            [self._id]
        )
        return df.join(duplicate_ids_df, is_duplicate, "anti").unionByName(deduped_df)


def _with_hash_join_hint(ids_df: DataFrame) -> DataFrame:
    """Materialize the ids and hint a hash join, so the other side is streamed without a sort."""
    materialized = materialize_and_measure(ids_df)
    return materialized.rows.hint(
        "broadcast" if materialized.is_small() else "shuffle_hash"
    )
