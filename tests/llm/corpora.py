"""Small test corpora. All texts are synthetic, including the malformed and adversarial ones."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stormledger.session import create_small_df
from stormledger.sources.tables import table_path

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\v\f",
    "x",
    "Two words",
    "12 345 -- !!",
    "  leading, inner   and trailing  \n",
    "it's we'LL they're 'quoted' ''s",
    "ÉCOLE école E\N{COMBINING ACUTE ACCENT}cole \N{COMBINING ACUTE ACCENT} İstanbul ΟΔΟΣ straße",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE}\n\N{IDEOGRAPHIC SPACE} next\x85 \x1c line\N{LINE SEPARATOR}  end",
    "日本語のテキスト 中文文本 😀😀 𝒜 عربى",
    "zero\0byte \0 and \N{REPLACEMENT CHARACTER}",
    "a<|endoftext|>b  <|endoftext|> \n<|startoftext|><|ENDOFTEXT|>",
    "aaaaaaaaaaaaaaaaaaaaaaa abababababab .........",
]

# Column names that collide with the operators' internal columns or need special quoting.
CLASHING_NAMES = (
    *(
        "row",
        "doc_rank",
        "text_hash",
        "words",
        "lines",
        "kept",
        "removed",
        "n_words",
        "bad",
        "fingerprint",
        "key",
    ),
    *(
        "start",
        "size",
        "bytes",
        "score",
        "count",
        "hash",
        "seed",
        "item_id",
        "serial",
        "task",
        "a.b",
        "x`y",
    ),
)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba ke mi no su tra ven gol dri pus fal ho",
) -> str:
    """Generate random words with enough variety that two texts won't share a long substring by chance."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame from the reversed rows, with an extra column for each of ``CLASHING_NAMES``."""
    df = create_small_df(spark, list(rows)[::-1], "doc_id long, text string").coalesce(
        3
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def sort_distinct_rows(rows: Iterable[Row]) -> list[Row]:
    """Deduplicate rows and sort them by document ID (nulls last), then by text hash."""

    def sort_key(row: Row) -> tuple:
        signed_hash = xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63
        return row[0] is None, row[0] or 0, signed_hash

    return sorted(set(rows), key=sort_key)


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> list[Row]:
    """Assert that a filter preserved the schema and passthrough columns, and return its (ID, text) pairs."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes and all(
        row[2:] == CLASHING_NAMES for row in rows
    )
    return [row[:2] for row in rows]


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the documents table in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
        return conn.sql(sql).fetchall()
