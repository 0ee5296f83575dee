"""Message validation, with invalid messages quarantined for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.codec import VERDICT_OK, validate_messages
from postpulse.sources.versions import VersionedTable

_SCHEMA = f"{schemas.MESSAGE}, {schemas.POST}, verdict STRING, outcome STRING"
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


class ValidatedMessages:
    """Writes ``accepted`` and ``quarantined`` outputs in one pass and commits them atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA)

    def add(self, messages: DataFrame, load_number: int) -> None:
        """Validate and store a load unless already committed. Usable with ``foreachBatch``."""
        is_valid = F.col("verdict") == VERDICT_OK
        validated = (
            validate_messages(messages)
            .withColumn("payload", F.when(~is_valid, F.col("payload")))
            .withColumn("outcome", F.when(is_valid, _ACCEPTED).otherwise(_QUARANTINED))
        )
        self._table.write(validated, load_number, partition_by="outcome")

    def add_new(self, messages: DataFrame) -> None:
        """Validate messages whose log positions are not yet stored and add them as the next load."""
        new_messages = messages.join(
            self.verdicts(), schemas.POSITION_COLUMNS, "left_anti"
        )
        self.add(new_messages, self._table.next_version())

    def accepted(self) -> DataFrame:
        """Return the decoded valid messages."""
        return self._outcome(_ACCEPTED).drop("payload", "verdict")

    def quarantined(self) -> DataFrame:
        """Return the invalid messages with their verdict, raw payload and any decoded fields."""
        return self._outcome(_QUARANTINED)

    def verdicts(self) -> DataFrame:
        """Return the log position, ID and verdict of every message in both outputs."""
        return self._table.appended().select(*schemas.POSITION_COLUMNS, "id", "verdict")

    def _outcome(self, outcome: str) -> DataFrame:
        return (
            self._table.appended().filter(F.col("outcome") == outcome).drop("outcome")
        )
