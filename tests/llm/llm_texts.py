"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    """Made-up prose: the same seed gives the same words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "sun", "é"], k=rng.randint(1, 4))) for _ in range(words))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = "CHANGED"
    return " ".join(words)
