"""Synthetic text data shared across operator tests."""

import random
import string

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` edits, each replacing a random position with zero to two words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + 1] = random_words(rng, rng.randint(0, 2))
    return words


LONG_TEXT = " ".join(random_words(random.Random(1), 30_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "  one \n"),
    (6, "The same row, twice over, with more than five words."),
    (6, "The same row, twice over, with more than five words."),
    (6, "Another text under the same id"),
    (None, "The same row,\ttwice over, with more   than five words."),
    (None, "A text without an id"),
    (
        -7,
        "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u0301a ﬁ 東京 😀\x00\x1f\xa0\u2028\u3000 ▁x <|endoftext|> <s> it's",
    ),
    (8, "1234 5678 !!! ... ###"),
    (9, "x" * 3000),
    (2**62, LONG_TEXT),
]
