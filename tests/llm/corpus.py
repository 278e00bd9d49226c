"""Small test corpora. All texts, sites and labels are synthetic, including the corrupt ones."""

import math
import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lossbook import sql_definitions

DOCS_SCHEMA = "doc_id bigint, text string"

_TEXT, _ID = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema({"doc_id": _ID, "text": _TEXT, "lang": _TEXT}),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
}

_SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "os ci ón ra ll ez do ue ta mi".split(),
    "east": "sch ung ei ge ü ver be tz ach keit".split(),
}
VOCABULARIES = {
    language: [
        "".join(parts)
        for count in (1, 2, 3)
        for parts in product(syllables, repeat=count)
    ]
    for language, syllables in _SYLLABLES.items()
}
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, 1113)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "ONE",
    "a b c d",
    "É é x ▁ 𠮷😀 \x00 z",
    "12 34 ?!",
    "same line.\nsame line.\n \n \nsame line. \nsame line.\r\n",
    "a a a a b a a a # | <b> $5 & 9%",
    "x" * 30_000,
]


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    """Sample ``count`` words from a synthetic language with Zipf-like frequencies."""
    return rng.choices(VOCABULARIES[language], cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def prose(rng: random.Random, count: int, language: str = "north") -> str:
    """Generate ``count`` words as complete sentences with random line breaks."""
    tokens = words(rng, count, language)
    sentences = (" ".join(tokens[i : i + 9]).capitalize() for i in range(0, count, 9))
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, a link list, symbol spam or a single repeated word."""
    tokens = words(rng, count)
    variants = "!! ".join(tokens).upper(), " | ".join(tokens), "$$$ ".join(tokens)
    return rng.choice([*variants, f"{tokens[0]} " * count])


def insert_words(rng: random.Random, text: str, extra_words: Iterable[str]) -> str:
    """Return ``text`` with ``extra_words`` inserted at random positions."""
    tokens = text.split(" ")
    for word in extra_words:
        tokens.insert(rng.randrange(1, len(tokens)), word)
    return " ".join(tokens)


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as a Parquet corpus and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows as dictionaries, keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {next(iter(row.values())): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_matches_sql_columns(actual: dict, name: str, corpus_dir: str) -> None:
    """Assert that ``actual`` matches the SQL definition ``name`` on every column it returns."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = pa.table(
            connection.sql(sql_definitions.build_statement(name))
        ).to_pylist()
    assert len(actual) == len(expected)
    for row in expected:
        actual_row = actual[next(iter(row.values()))]
        for column, value in row.items():
            is_close = isinstance(value, float) and math.isclose(
                actual_row[column], value, abs_tol=1e-9
            )
            assert is_close or actual_row[column] == value, (
                column,
                actual_row[column],
                row,
            )
