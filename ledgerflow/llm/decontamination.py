"""Detect benchmark items in documents using MinHash containment search.

See ``item_sketches`` for the algorithm. Small benchmarks are broadcast as a sketch index to avoid
shuffling documents. Larger ones use ``sketch_join``, which produces the same results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, length, struct

from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.item_sketches import SketchIndex
from ledgerflow.llm.rows import column, to_utf8_bytes
from ledgerflow.llm.sketch_join import join_items

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BROADCAST_BYTES = 32 << 20

# Fixed index overhead per item, in addition to its text.
_ITEM_BYTES = 64

_MATCHES_SCHEMA = "matches array<struct<item_id: long, n_shingles: int, n_shared: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    ``containment`` is ``n_shared / n_shingles``, where ``n_shared`` counts the item's distinct
    shingles found anywhere in the document. Matching ignores case and punctuation. An item shorter
    than a shingle is treated as one shingle; an item under three words must match the whole
    document. Null texts and texts without words never match. Duplicate documents produce duplicate
    matches, items are deduplicated, null IDs are preserved and other columns are ignored.

    Benchmarks up to ``broadcast_bytes`` need one pass over the documents; larger ones need three
    or four.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    matches = _match_benchmark_items(
        texts, benchmark, min_containment, shingle_words, broadcast_bytes
    )
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    return matches.filter("n_shared IS NOT NULL").select(
        col("id").alias(id_col), "item_id", "n_shingles", "n_shared", containment
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, with their columns unchanged."""
    texts = docs.select(struct("*").alias("whole_row"), column(text_col).alias("text"))
    matches = _match_benchmark_items(
        texts, benchmark, min_containment, shingle_words, broadcast_bytes
    )
    return matches.filter("n_shared IS NULL").select("whole_row.*")


def _match_benchmark_items(
    texts: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Left join each row to the items its ``text`` contains, with nulls for unmatched rows."""
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    items = benchmark.select(
        col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).distinct()
    if (
        items.agg(F.sum(length("text") + _ITEM_BYTES)).first()[0] or 0
    ) > broadcast_bytes:
        return join_items(texts, items, threshold, shingle_words)

    collected_items = items.toArrow().to_pydict()
    index = SketchIndex.build(
        collected_items["item_id"], collected_items["text"], threshold, shingle_words
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def match_batch(batch: list[bytes]) -> list[tuple]:
        return [(list(broadcast_index.value.matches(text)),) for text in batch]

    texts_with_matches = map_texts(texts, "text", match_batch, _MATCHES_SCHEMA)
    return texts_with_matches.select(*texts.columns, inline_outer("matches"))
