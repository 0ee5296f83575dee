"""Synthetic documents in artificial languages, plus edge cases that every operator must handle."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "ka": "ka ki ko ra ri ro ta to mi mo na nu shi yo wa ze".split(),
    "sz": "sz cz prz ów ść ak ie ny ło wy dz ję eg ub ych".split(),
    "th": "th er ing ed wh and ly ion st ou ble ph ck ew ough".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """bands bucket chunk component copies copy count document draw fingerprint group id
    keeper key label outcome position removed results row size stratum tie_break votes weight"""
EXTRA_COLUMNS = [*INTERNAL_COLUMN_NAMES.split(), "dotted.name", "tags"]


class TextGenerator:
    """Generates random text that is deterministic for a given seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, count: int, lang: str = "th") -> list[str]:
        """Return ``count`` random words of two to four syllables."""
        rng = self.random
        return [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
            for _ in range(count)
        ]

    def prose(self, count: int, lang: str = "th") -> str:
        """Return ``count`` random words joined by spaces."""
        return " ".join(self.words(count, lang))

    def reworded(self, text: str, num_changes: int) -> str:
        """Return ``text`` with ``num_changes`` words replaced at random."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_changes):
            words[index] = self.words(1)[0]
        return " ".join(words)


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Return edge cases: nulls in every column, empty, blank and long texts, duplicate rows and IDs."""
    generator = TextGenerator(99)
    duplicate_row = (first_id + 4, generator.prose(30), "th", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "th", "web"),
        (first_id + 2, " \t\r\n ", "th", None),
        (first_id + 3, generator.prose(20_000), None, "books"),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generator.prose(12), "th", "web"),
        (None, generator.prose(25), "th", "web"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a document DataFrame with collision-prone extra columns. Rows may omit trailing fields."""
    extra_columns = {name: F.lit(name) for name in EXTRA_COLUMNS}
    extra_columns["tags"] = F.create_map(F.lit("made up"), F.lit(1))
    return make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns)


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that the extra columns are unchanged in the collected rows."""
    for row in rows:
        assert all(row[name] == name for name in EXTRA_COLUMNS[:-1])
        assert row["tags"] == {"made up": 1}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components of a small undirected graph."""
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    components, visited = [], set()
    for node in nodes:
        component, frontier = set(), {node} - visited
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        visited |= component
        components += [component] * bool(component)
    return components
