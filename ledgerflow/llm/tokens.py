"""Per-document token counts for a SentencePiece BPE model."""

from functools import lru_cache

from pyspark.sql import DataFrame

from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.transducer import CountingTransducer
from ledgerflow.llm.words import decode


def count_tokens(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns using the serialized SentencePiece ``model``.

    No BOS or EOS token is added, special tokens are treated as plain text, and nothing is
    truncated. Null or empty texts have zero tokens. Rows are counted independently, without a
    shuffle. Existing columns with these two names are overwritten and all others are preserved.
    """
    _get_transducer(model)

    def count_batch(texts: list[bytes]) -> list[tuple]:
        token_counts = _get_transducer(model).count([decode(text) for text in texts])
        return list(zip(map(len, texts), token_counts))

    return map_texts(docs, text_col, count_batch, "n_bytes long, n_tokens long")


@lru_cache(maxsize=1)
def _get_transducer(model: bytes) -> CountingTransducer:
    """Return a transducer cached per process, so a worker's tasks reuse compiled transitions."""
    return CountingTransducer(model)
