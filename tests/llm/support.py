"""Helpers shared by the tests of the corpus operators. All prose here is made up for the tests."""

import random
import re
from collections.abc import Hashable, Iterable
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse import llm
from tallyhouse.plans.statements import load_statements

TEXT_SCHEMA = "doc_id long, text string"
STATEMENTS = load_statements(Path(llm.__file__).parent)

# Matches the physical plan nodes that pass rows to Python.
PYTHON_NODE_PATTERN = re.compile(
    "EvalPython|InArrow|InPandas|AggregatePython|WindowPython|ExistingRDD"
)

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu an el ir om us".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row score key draw size copies copy identity fingerprint digests keys host pool _salt _pieces a.b".split()
VALUES = [
    "'text'",
    "TIMESTAMP '2024-03-10 12:30:00'",
    "1.50",
    "named_struct('x', 7)",
    "CAST(NULL AS double)",
]


def words(seed: object, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: object, count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables))


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-ASCII and very long text, plus a duplicate row and a null ID."""
    texts = [None, "", " \t\r\n", "한글 😀 é \x00", prose("long", 60_000), "x" * 50_000]
    duplicate_row = (first_id + len(texts), prose("repeated", 70))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, prose("nameless", 70)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            expr(value).alias(name)
            for name, value in zip(CONFLICTING_COLUMNS, cycle(VALUES))
        ),
    )


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
