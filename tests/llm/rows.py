"""Rows that the tests build. All texts, names and credentials are made up for the tests."""

import random

ODD_TEXTS = [None, "", "   \n\t ", "a", "12345", "word " * 30_000, "x" * 50_000, "Ünïcode ß çé\n" * 3, "\x1cspaced out"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tus", "ver", "na", "po"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def documents(spark, texts, **more):
    """Documents with ids 0, 1, ... and columns whose names the operators use themselves."""
    rows = [(i, t, more.get("lang", {}).get(i), f"s{i % 3}" if i % 7 else None, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n bigint, key string")
