"""Small corpora for the tests. All texts are made up."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren tus ba é vor ña sil dem pra ou ti xo".split()


def sentence(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))
    return text.capitalize() + "."


def corpus(seed: int, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Documents with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = [(i, "\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 8)))) for i in range(n)]
    passage = sentence(rng, 90)
    rows += [(n + i, f"{sentence(rng, 20)} {passage} {sentence(rng, 9)}") for i in range(6)]
    rows += [(n + 10 + i, rows[i][1].upper() if i % 2 else rows[i][1]) for i in range(8)]
    words = rows[1][1].split(" ")
    rows += [(n + 20, " ".join(words[:-1] + ["changed"])), (n + 21, "ab " * 700), (n + 22, "z" * 1500), (n + 23, " ".join([passage] * 30))]
    rows += [(n + 30, None), (n + 31, ""), (n + 32, " \n\t"), (n + 33, "x"), (n + 34, "É" + "é" * 3), (n + 35, "12 34 !?"), (None, "no id"), (3, rows[3][1]), (3, "other text, same id")]
    return rows


def documents(spark, rows):
    """A table with columns that clash with the operators' own."""
    return spark.createDataFrame([(i, t, None, "src", 7, "clash", 1, True) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, key string, row int, kept boolean")
