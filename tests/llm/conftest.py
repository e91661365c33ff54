import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, fp int, turn int, line string"


def prose(seed: int, words: int = 60) -> str:
    dice = random.Random(seed)
    made = ["".join(dice.choice("aeioubdklmnrst") for _ in range(dice.randint(3, 8))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 12]) for i in range(0, words, 12))


def frame(spark, rows):
    """Documents of the given ids and texts, with more columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1, 2, "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and very long texts, a null id, exact copies and a repeated row."""
    rows = [(1, prose(1)), (2, prose(1)), (3, None), (4, ""), (5, prose(2, 30_000)), (None, prose(3)), (7, prose(4)),
            (7, prose(4)), (8, " \n\t ")]
    return frame(spark, rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return frame(spark, [(1, "a")]).where("false")
