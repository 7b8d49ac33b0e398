"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillpoints.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion wh".split(),
    "de": "sch ung ein ch keit ä ü ge ver pf tz lich".split(),
    "fr": "eau que é è oi ment aux ç elle tre ou ier".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row rows copies count bucket mask root rank serial fingerprint size position target weight
    kept keep_id n_words spans ids score shard slot host wrapper payload _hash _range key home col
    left right is_suspect
    """.split()


def generate_text(seed: int, num_words: int = 60, language: str = "en") -> str:
    """Generate synthetic words from a language's syllables. Short words tend to repeat."""
    rng, syllables = Random(seed), SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_spam_variants(count: int) -> list[str]:
    """Generate spam from one template of 200 random words, replacing three words per variant."""
    rng = Random(0)

    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7))

    template = [generate_word() for _ in range(200)]
    replacement_positions = (rng.sample(range(200), 3) for _ in range(count))
    return [
        " ".join(
            generate_word() if i in positions else word
            for i, word in enumerate(template)
        )
        for positions in replacement_positions
    ]


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \n\t\x0b\x0c\r ", "en", "a"),
    (4, "one", None, "a"),
    (5, "İstanbul ΣΑΣ 中文 😀 no break \x00  ", "en", "é"),
    (6, generate_text(6, 60_000), "en", "b"),
    (7, generate_text(7), "en", "b"),
    (7, generate_text(7), "en", "b"),
    (7, generate_text(8), "en", "b"),
    (None, generate_text(9), "en", None),
    (None, generate_text(9), "en", None),
    (None, generate_text(10), "en", "b"),
    (-11, generate_text(10), "en", "Z"),
]


def build_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows. The last two are optional."""
    padded_rows = [
        (*row, "en", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    return create_literal_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def pages(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (page_id, url, html) rows."""
    return create_literal_df(spark, rows, PAGES_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`, plus one with a dotted name."""
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the layout that the predefined queries expect."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def read_rows_by_id(folder: str | Path, table_name: str) -> dict[int, dict]:
    """Read a table's rows into a dictionary keyed by the first column."""
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}
