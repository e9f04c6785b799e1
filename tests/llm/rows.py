"""Small document tables for the tests; all texts in them are made up."""

import random

from pyspark.sql import Row

SCHEMA = "doc_id long, text string, source string, n_chars long, size long, component_id long, text_key string"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" + r.choice(["", "", ",", ".\n"]) for _ in range(n))


def odd_texts() -> list[str | None]:
    base = prose(1, 300)
    passage = prose(2, 90)
    words = base.split(" ")
    return [
        base, base, base.replace(words[40], "changed", 1), " ".join(words[:250]), prose(3, 200) + passage + prose(4, 150),
        prose(5, 120) + passage, None, "", " \n\t ", "one", "One", "a b c d", "äöü 日本語 ß" * 40, "x" * 5000, "ab" * 900,
        "la la la " * 200, prose(6, 6000), prose(7, 60), passage, "line one is here now\nline one is here now\nother", "\n\n\n",
    ]


def documents(spark, texts=None):
    """With repeated rows, repeated and null ids, and columns whose names the operators use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, ["b", None, "a"][i % 3], None if t is None else len(t), 1, 2, "k") for i, t in enumerate(texts)]
    if rows:
        rows += [rows[0], (3, "another text under a used id", "a", 28, 1, 2, "k"), (None, "a text without an id", "b", 20, 1, 2, "k")]
    return spark.createDataFrame([Row(*r) for r in rows], SCHEMA) if rows else spark.createDataFrame([], SCHEMA)
