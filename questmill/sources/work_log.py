"""Tracks completed units of work, such as packs or folders, so long-running jobs can resume."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.operators.common.joins import get_pending_rows
from questmill.runtime.scratch import materialize
from questmill.sources.outputs import Commit, OutputFolder

UNITS_PER_BATCH = 10_000
MAX_BATCHES = 8

# The partition column of per-unit output; the unit's full name stays in the rows.
UNIT_PARTITION_COLUMN = "unit"
_MAX_NAME_CHARS = 40


class WorkLog:
    """An output folder whose commits also record which ``unit`` values they completed."""

    def __init__(self, output: OutputFolder, unit: str):
        self.output = output
        self.unit = unit

    def pending_shares(self, df: DataFrame, units_per_share: int) -> list[DataFrame]:
        """Split the pending units in ``df`` into batches to be committed sequentially.

        An interruption loses at most one batch. Each batch rescans the input, so their number is
        capped at ``MAX_BATCHES``; beyond that, the batch size grows instead.
        """
        finished = self.output.read("finished", f"{self.unit} string")
        pending = materialize(
            get_pending_rows(df.select(self.unit).distinct(), finished, [self.unit])
        )
        num_batches = min(MAX_BATCHES, math.ceil(pending.count() / units_per_share))
        # Bucket by hash, since a random split would change with the number of executors.
        bucketed = pending.withColumn(
            "share", F.pmod(F.xxhash64(self.unit), F.lit(num_batches))
        )
        return [
            bucketed.filter(F.col("share") == i).drop("share")
            for i in range(num_batches)
        ]

    def rows_of(self, batch: DataFrame, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose unit is in ``batch``."""
        return df.join(batch, self.unit, "left_semi")

    def by_unit(self, df: DataFrame, *order_by: str) -> DataFrame:
        """Repartition and sort for a write partitioned by unit; large units span multiple tasks.

        Names too long for a directory are truncated and suffixed with a hash of the full name.
        """
        name = F.col(self.unit)
        truncated = F.concat_ws(
            "-", F.left(name, F.lit(_MAX_NAME_CHARS)), F.sha2(name, 256)
        )
        partition_value = F.when(F.length(name) > _MAX_NAME_CHARS, truncated).otherwise(
            name
        )
        return (
            df.withColumn(UNIT_PARTITION_COLUMN, partition_value)
            .repartitionByRange(UNIT_PARTITION_COLUMN, *order_by)
            .sortWithinPartitions(UNIT_PARTITION_COLUMN, *order_by)
        )

    @contextmanager
    def finish(self, batch: DataFrame) -> Iterator[Commit]:
        """Commit the ``with`` block's writes and mark ``batch`` as finished in the same commit."""
        with self.output.commit() as commit:
            yield commit
            batch.write.parquet(commit.folder("finished"))
