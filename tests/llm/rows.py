"""Small tables that the tests build. All texts, keys and passwords in them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, part string, score string"
WORDS = "river stone walks over green hills while seven quiet birds turn towards the old harbour and nobody counts lamps".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", str(rng.randrange(9))]) for _ in range(n))


def texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, shared passages, and one very long text."""
    long, shared = prose(1, 6000), prose(2, 30)
    near = prose(3, 200).split()
    return [None, "", " \n\t ", "one", "one", "a b c", prose(4, 80), prose(4, 80), " ".join(near), " ".join([*near[:190], "changed", *near[191:]]),
            f"{prose(5, 25)}\n{shared}  {prose(6, 10)}", f"{shared} {prose(7, 12)}", long, "word " * 200, "é ü 日本 🎉\x00 x<|endoftext|>y", "x" * 40_000]


def table(spark, rows=None):
    """Documents with columns that clash with names the operators use. By default ``texts``, a repeated row, a repeated id and a null id."""
    if rows is None:
        rows = list(enumerate(texts()))
        rows += [rows[6], (8, "another text of the same id"), (None, prose(9, 60))]
    return spark.createDataFrame([(i, t, "en" if i else None, "web", 0, "a", "b", "c", "d") for i, t in rows], SCHEMA)
