"""Storage for parsed save files, in the schema shared by all jobs that read saves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questmill.sources.ledger import Ledger
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import SAVES

QUARANTINE_SCHEMA = "upload_id bigint, version bigint, file_size bigint, problem string"


class SaveStore:
    """Stores each parsed file exactly once: in ``saves`` if valid, otherwise in ``quarantine``.

    The output folder can be layered over a data folder to override its ``saves`` table.
    """

    def __init__(self, output: OutputFolder):
        self._ledger = Ledger(
            output, "upload_id", {"saves": SAVES, "quarantine": QUARANTINE_SCHEMA}
        )

    def add(self, label: str, parsed_df: DataFrame) -> None:
        """Append parsed files that are not yet stored. No-op if ``label`` is already committed."""
        is_valid = F.col("problem").isNull()
        self._ledger.append(
            label,
            saves=parsed_df.filter(is_valid).select(StructType.fromDDL(SAVES).names),
            quarantine=parsed_df.filter(~is_valid).select(
                StructType.fromDDL(QUARANTINE_SCHEMA).names
            ),
        )

    def saves(self) -> DataFrame:
        """Return the valid save files, with the same nested structure as uploads."""
        return self._ledger.read("saves")

    def quarantine(self) -> DataFrame:
        """Return the files that failed to parse, with the reason in ``problem``."""
        return self._ledger.read("quarantine")
