import os
import random

import pytest

#: Texts made up for the tests: odd spacing, scripts, repeats, control characters and empty rows.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "...", "'s's 're x's", "café ÉTÉ  12½", "漢字 漢字\n\U0001f600\U0001f600!",
    "Tab\there\x00null", " non breaking space ", "aaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|> is plain text", "x" * 3000, "one two three",
]


@pytest.fixture(scope="session")
def random_texts():
    """Rows of few distinct words, so that passages, shingles and copies recur, next to the odd texts."""
    pick = random.Random(7)
    words = "the of License general PUBLIC license, cc by-nc all rights reserved. tion d'un été 42 --".split()
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\n"]) for _ in range(pick.randint(1, 60))) for _ in range(150)]
    return [*ODD_TEXTS, *texts, *texts[:20], "long " * 20_000]


@pytest.fixture(scope="session")
def documents(spark, random_texts):
    """The texts with ids in no order, and columns named like those the operators add."""
    rows = [(i * 37 % 1009, t, "n", 0.5) for i, t in enumerate(random_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, score double").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


@pytest.fixture(scope="session")
def repeated(spark):
    """Rows with a null id, a repeated id and a wholly repeated row."""
    rows = [(None, "some words stand here"), (None, None), (5, "x y z"), (5, "x y z"), (5, "another text"), (1, "x y z")]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
