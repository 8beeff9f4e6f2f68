"""Merge-on-read tables that are upserted by appending a higher version of a key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from questmill.operators.common.keyed import last_per_key
from questmill.sources.outputs import OutputFolder

_COMPACTED_LABEL = "compacted"


class VersionedViews:
    """A versioned table with one row per ``key``, plus ``views`` with any number of rows per key.

    Every row has a ``version``, which the writer must ensure increases for each key. An upsert
    therefore reads no stored data, and its cost is independent of the number of stored keys.
    Readers select each key's highest version. A running count is a valid version, so this can be
    the sink of any streaming aggregation.
    """

    def __init__(
        self,
        output: OutputFolder,
        key: str | Sequence[str],
        schema: str,
        views: Mapping[str, str] | None = None,
        version: str = "version",
    ):
        self.output = output
        self._keys = [key] if isinstance(key, str) else list(key)
        self._version = version
        self._schemas = {"rows": schema, **(views or {})}

    def upsert(self, label: str, rows: DataFrame, **views: DataFrame) -> None:
        """Upsert ``rows`` and replace those keys' rows in every view, in a single commit."""
        self.output.publish(label, rows=rows, **views)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return last_per_key(self._stored("rows"), self._keys, [self._version])

    def view(self, name: str) -> DataFrame:
        """Return a view's rows for the latest version of each key."""
        view_df = self._stored(name)
        join_keys = [*self._keys, self._version]
        return view_df.join(self.read(), join_keys, "semi").select(view_df.columns)

    def changes(self) -> DataFrame:
        """Return the full history of upserted rows."""
        upserts = [
            commit for commit in self.output.commits if commit.label != _COMPACTED_LABEL
        ]
        return self.output.read("rows", self._schemas["rows"], upserts)

    def compact(self) -> None:
        """Snapshot the current rows so readers can skip earlier commits. Stop the writer first."""
        if not self.output.commits or self.output.commits[-1].label == _COMPACTED_LABEL:
            return
        views = {name: self.view(name) for name in self._schemas if name != "rows"}
        self.upsert(_COMPACTED_LABEL, self.read(), **views)

    def _stored(self, table: str) -> DataFrame:
        commits = self.output.commits
        start = max(
            (i for i, c in enumerate(commits) if c.label == _COMPACTED_LABEL), default=0
        )
        return self.output.read(table, self._schemas[table], commits[start:])
