"""Small made-up documents with odd rows, shared by the corpus tests."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    """Made-up prose of ``n`` words, a few words to a line."""
    words = ["".join(rng.choice("aeioustrnlmdk") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    return "".join(w + ("\n" if i % 11 == 10 else " ") for i, w in enumerate(words)).strip()


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", None) for i, t in enumerate(texts)], DOC_SCHEMA)


def odd_texts(rng: random.Random) -> list:
    """Null, empty, blank, one word, very long, repeated and non-ASCII texts."""
    same = prose(rng, 40)
    return [None, "", " \n\t ", "word", prose(rng, 30_000), same, same, same, "Größe ÉTÉ — “naïve” 漢字\n" * 3, "a  b   c \n\n"]
