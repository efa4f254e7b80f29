"""Small document tables for the tests."""

import os

from pyspark.sql import functions as F

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="a"):
    """A documents table with ids from 0; ``source`` may be a list."""
    sources = source if isinstance(source, list) else [source] * len(texts)
    return spark.createDataFrame(
        [(i, text, "en", own, len(text or "")) for i, (text, own) in enumerate(zip(texts, sources))], DOCUMENT)


def clashing(df):
    """``df`` with extra columns named like those that operators use inside."""
    names = ["id", "row", "found", "part", "length", "rank", "start", "score", "node", "component",
             "fingerprint", "item", "terms", "lines", "doc", "secrets", "conv", "window", "host", "v"]
    return df.withColumns({name: F.lit("x") for name in names if name not in df.columns})
