"""Filter fetched posts by keyword and language, and publish the matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.codec import encode_lines, encode_messages, to_posts
from postpulse.operators.search import filter_language, match_keywords
from postpulse.sources.transport import LINE_FOLDER, Destination
from postpulse.sources.triggers import EVERY_MINUTE, Trigger

# Default search filters.
DEFAULT_KEYWORDS = ("#AI", "artificial intelligence")
DEFAULT_LANGUAGE = "en"


@dataclass(frozen=True)
class Producer:
    """Publishes fetched posts that match any of ``keywords`` and, if non-empty, ``language``."""

    destination: Destination
    keywords: Sequence[str] = DEFAULT_KEYWORDS
    language: str | None = DEFAULT_LANGUAGE

    def publish(self, search_results: DataFrame) -> None:
        """Publish a batch of fetched posts."""
        self.destination.send(self._encode(search_results))

    def start(
        self,
        search_results: DataFrame,
        checkpoint: str,
        trigger: Trigger = EVERY_MINUTE,
    ) -> StreamingQuery:
        """Start a streaming query that publishes fetched posts."""
        return self.destination.send_stream(
            self._encode(search_results), checkpoint, trigger
        )

    def _encode(self, search_results: DataFrame) -> DataFrame:
        matches = match_keywords(
            filter_language(search_results, self.language), self.keywords
        )
        encode = (
            encode_lines if self.destination.kind == LINE_FOLDER else encode_messages
        )
        return encode(to_posts(matches))
