"""Small made-up documents for tests, odd rows included."""

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def frame(spark, texts, **columns):
    """Documents numbered from 0, with extra columns whose names clash with those that operators use inside."""
    rows = [(i, t, "en", f"src{i % 2}", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key long")


def made_up(n=60, seed=5):
    """Random prose with edited copies, repeated rows, and null, empty, blank and short texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeioustrnlÉß", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [None, "", " \n\t ", "One", "one", "Two words"]
    for _ in range(n):
        own = rng.choices(vocabulary, k=rng.randint(3, 150))
        texts.append("\n".join(" ".join(own[i : i + 12]).capitalize() for i in range(0, len(own), 12)))
        for _ in range(rng.randint(0, 3)):
            copy = own[:]
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts
