"""Small corpora made up for the tests: odd texts, copies and shared passages."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n\t", "a" * 3000, "a " * 700, "é", "one\r\ntwo", "x\n\n\nx", "ab cd ef gh"]


def passages(seed: int, count: int = 150) -> list[tuple[int, str | None]]:
    """Documents that share passages of few different words, and the odd texts."""
    rnd = random.Random(seed)
    shared = [" ".join(rnd.choice(["ab", "cd", "ef", "gh"]) for _ in range(rnd.randrange(3, 60))) for _ in range(12)]
    fillers = ["xy", "zé", "\n", "q"]
    texts = [
        " ".join(
            rnd.choice(shared) if rnd.random() < 0.4 else rnd.choice(fillers) + str(rnd.randrange(90))
            for _ in range(rnd.randrange(14))
        )
        for _ in range(count)
    ]
    return list(enumerate(texts + ODD_TEXTS))


def edited_copies(seed: int, count: int = 400) -> list[tuple[int, str | None]]:
    """Near copies of a few texts, some very short, and the odd texts."""
    rnd = random.Random(seed)
    originals = [[rnd.choice("abcdefgh") for _ in range(rnd.randrange(1, 70))] for _ in range(40)]
    texts = []
    for _ in range(count):
        words = list(rnd.choice(originals))
        for _ in range(rnd.randrange(4)):
            words.insert(rnd.randrange(len(words) + 1), rnd.choice("abXz"))
        texts.append(" ".join(words))
    return list(enumerate(texts + ODD_TEXTS))
