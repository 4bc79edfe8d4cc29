"""Synthetic text generators for the corpus operator tests."""

from __future__ import annotations

import random
import re

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ka lo mi ne su ra ti vo de ba gu fe zé shi pon tar".split()


def words(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> str:
    return " ".join(words(rng, num_words, syllables))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)
