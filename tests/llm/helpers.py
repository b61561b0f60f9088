"""Small texts that the tests of the text operators share; all are made up."""

import os

from pyspark.sql import DataFrame

# Long, empty, blank, null and oddly spaced texts, some repeated.
ODD_TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "", None, "   ", "a  b   c\n \n d\t", "word " * 3000, "x" * 5000,
    "Ünïcode: 日本語 text, ΑΣ and İ", "it's <|endoftext|> here", "The quick brown fox jumps over the lazy dog.", "one",
]


def documents(spark, texts=ODD_TEXTS, extra="") -> DataFrame:
    """A documents table of the texts; ``extra`` adds columns whose names the operators also use."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.selectExpr("*", *(f"'own' as {name}" for name in extra.split() if name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
