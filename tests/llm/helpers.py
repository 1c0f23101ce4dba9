"""Small documents with odd rows. All texts, secrets included, are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NAMES_IN_USE = ("row", "words", "kept", "n_words", "slot", "recipe", "label", "doc", "_found")


def random_words(seed: int, n: int, of: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(of)}" for _ in range(n)]


def odd_documents(spark):
    """Null, empty, short, long and repeated texts, a null id, and columns with clashing names."""
    plain = " ".join(random_words(1, 60))
    texts = [None, "", " \n\t", "One two", plain, plain.upper(), plain + " more", "é😀 ß " * 30, "x" * 70_000]
    texts += ["word " * 15_000, "same line here\n" * 30, "\n".join([plain, plain])]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [(4, plain, "en", "web", len(plain)), (None, plain, None, None, None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name in NAMES_IN_USE:
        df = df.selectExpr("*", f"'x' AS {name}")
    return df


def no_documents(spark):
    return odd_documents(spark).where("false")
