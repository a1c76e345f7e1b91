"""Builders for small test corpora. All text is synthetic, including the malformed and junk text."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_SYLLABLES = "ba be bi do du fa ge ha jo ka li mé na or pu ri sa tü ve zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école \N{KELVIN SIGN}elvin İstanbul",
    "no\N{NO-BREAK SPACE}break\N{IDEOGRAPHIC SPACE}here\x1c and\x85 there",
    "nul\0byte 😀😀 漢字 \N{REPLACEMENT CHARACTER}",
    "a\n\na\n \n \na\r\na",
    "echo " * 300,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    id row size score kept spans matches fingerprint probability n_words n_bytes n_tokens key_id
    whole_row masked ranges epoch target label blocks evidence Advantage a.b
""".split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3], k=words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    )


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by applying one of three noise patterns to prose."""
    tokens = prose(seed, words).split()
    return ["!! ".join(tokens).upper(), " | ".join(tokens), "### ".join(tokens)][
        seed % 3
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of documents, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            ["web"] * len(texts) if sources is None else sources, pa.string()
        ),
        "n_chars": pa.array([text and len(text) or 0 for text in texts], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def benchmark(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of benchmark items, numbered from 0."""
    return documents(spark, texts).selectExpr("doc_id AS item_id", "text")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMN_NAMES`` as map columns, which Spark cannot sort or hash."""
    map_col = create_map(lit("mine"), lit(1))
    return docs_df.select(
        "*", *[map_col.alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by ``doc_id``, as values for one column or tuples for several."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
