"""Small made-up documents with the odd cases that every text operator must bear."""

import random

# Column names that the operators use themselves, as extra columns of the input.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, document string, tokens string, copies long"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abdeginorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_texts(seed=5):
    rng = random.Random(seed)
    plain = [sentence(rng, n) for n in (1, 3, 12, 13, 14, 60, 200, 400)]
    return [None, "", "   \n\t", "é" * 50, "x" * 200_000, sentence(rng, 30_000), *plain, plain[5], plain[5]]


def documents(spark, texts, repeat=True):
    """One row per text, then a row without any value, and the last document again."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", None if t is None else len(t), "extra", "extra", "extra", 7) for i, t in enumerate(texts)]
    if repeat:
        rows += [(None,) * 9, rows[-1]]
    return spark.createDataFrame(rows, SCHEMA)
