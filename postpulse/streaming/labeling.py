"""Label a stream of decoded messages with a point-in-time lexicon or a trained classifier."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.models.classifier import load_classifier, predict_labels
from postpulse.operators.lexicon_edits import score_as_of
from postpulse.sources.scored import append_to_table, read_stored
from postpulse.sources.triggers import EVERY_MINUTE, Trigger
from postpulse.streaming.live import LiveJob, PublishingJob

_LABELED_SCHEMA = (
    f"{schemas.POSITION}, polarity DOUBLE, sentiment STRING, predicted STRING"
)


class PointInTimeScores(PublishingJob):
    """Scores each message with the lexicon as of its arrival time, accounting for analyst edits.

    ``base_lexicon_df`` is the lexicon before any edits. ``read_edits`` is called for every batch,
    so new edits take effect without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base_lexicon_df: DataFrame,
        read_edits: Callable[[], DataFrame],
    ):
        super().__init__(spark, folder)
        self._words = base_lexicon_df
        self._read_edits = read_edits
        self._scores = self.table(
            "scores", f"{schemas.POSITION}, id STRING, {schemas.SCORES}"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_as_of(
            batch_df, self._words, self._read_edits(), "broker_time"
        )
        self._scores.write(scored_df, batch_id)

    def read(self) -> DataFrame:
        return self._scores.appended()


class ModelLabels(LiveJob):
    """Stores a saved classifier's prediction with the lexicon label for each scored message."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self._model_path = model_path
        self._labels = f"{self.folder}/labels"

    def start(
        self, stream_df: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        labeled_df = predict_labels(stream_df, load_classifier(self._model_path))
        output_df = labeled_df.select(schemas.column_names(_LABELED_SCHEMA))
        return append_to_table(output_df, self._labels, self.checkpoint, trigger)

    def read(self) -> DataFrame:
        return read_stored(self.spark, self._labels, _LABELED_SCHEMA)
