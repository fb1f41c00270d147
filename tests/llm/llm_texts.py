"""Made-up prose for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    make = random.Random(seed)
    return " ".join("".join(make.choice("aeiou") + make.choice("bdklmnrst") for _ in range(make.randint(1, 3))) for _ in range(words))
