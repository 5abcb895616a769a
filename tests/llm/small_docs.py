"""Small documents that the tests build, with odd rows among them. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Columns that other tables may bring along, named like the operators' own.
EXTRA = "n_words long, kept boolean, places string, key string, text_hash long, score double"


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" + draw.choice(("", "", "", ".", ",", "é")) for _ in range(n)]


def texts() -> dict[int, str | None]:
    base, passage = prose(1, 300), prose(2, 90)
    near = list(base)
    near[40], near[200] = "changed", "again"
    far = list(base)
    for i in range(0, 300, 12):
        far[i] = f"other{i}"
    return {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(far), 4: " ".join(base), 5: None, 6: "", 7: " \n\t ", 8: "one two", 9: "one two",
        10: " ".join(prose(3, 60) + passage + prose(4, 40)), 11: " ".join(prose(5, 10) + passage), 12: " ".join(passage[:49]),
        13: " ".join(passage) + "\n" + " ".join(passage), 14: "x " * 400, 15: "é" * 900, 16: " ".join(prose(6, 9000)), 17: "A\nA\nb c\n\nA", 18: "日本語 текст 123",
    }


def documents(spark, rows: dict[int, str | None] | None = None):
    """The texts as documents, with columns whose names clash with results."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(d, t, None, True, "x", "k", 1, 0.5) for d, t in rows.items()], f"doc_id long, text string, {EXTRA}").repartition(3)


def empty(spark):
    return spark.createDataFrame([], f"doc_id long, text string, {EXTRA}")
