import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ridelake.llm.tables import Workspace
from ridelake.llm.tokens import DEFAULT_TOKENIZER, Encoder


@pytest.fixture
def work(spark: SparkSession) -> Iterator[Workspace]:
    with Workspace(spark, "test") as workspace:
        yield workspace


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder()


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a function that computes reference token ids by tokenizing a whole text directly."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )
