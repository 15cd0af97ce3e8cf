import random

import pytest
from pyspark.sql import types as T

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, words: int = 80) -> str:
    """Made-up text whose words depend on the seed alone."""
    pick = random.Random(seed).choice
    return " ".join(pick(WORDS) + pick(WORDS) for _ in range(words))


ODD_TEXTS = [
    None, "", " ", "\n\n\n", "one", "two words", "a  b   c\t\n d ", "x" * 5000, "naïve İstanbul ΑΣ 日本語 😀 é",
    "don't we'll <|endoftext|> #tag $5 100%", prose(1), prose(1), prose(2, 3000), "same line\nsame line\nother\n\nsame line",
]

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def make_documents(spark):
    """Builds a ``documents`` table from texts; ids count from 0."""
    def make(texts, lang="en", source="s"):
        rows = [(i, text, lang if i % 7 else None, source if i % 5 else None, len(text or ""))
                for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture()
def save(scratch):
    """Writes frames as the tables of a folder and returns the folder."""
    def write(**tables):
        for name, frame in tables.items():
            frame.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write
