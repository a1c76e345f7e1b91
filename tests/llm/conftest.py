"""Shared fixtures for the corpus tests."""

import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from ledgerflow.llm.queries import TOKENIZER_FILE
from ledgerflow.llm.training import LabelledSample
from ledgerflow.operators import joins
from ledgerflow.session import configured
from tests.llm.corpus import junk, prose


@pytest.fixture(scope="session")
def sample() -> LabelledSample:
    """Labelled sample of 240 high-quality and 60 low-quality texts."""
    labels = np.arange(300) % 5 > 0
    texts = [
        (prose if is_high_quality else junk)(n, 30 + n)
        for n, is_high_quality in enumerate(labels)
    ]
    return LabelledSample([text.encode() for text in texts], labels.astype(int))


@pytest.fixture(scope="session")
def vocabulary() -> bytes:
    """Serialized SentencePiece model."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and treat any frequent key as hot."""
    no_broadcasts = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcasts, mock.patch.object(joins, "MIN_HOT_ROWS", 1):
        yield
