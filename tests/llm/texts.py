"""Synthetic text generators and edge cases for tests."""

import random
from itertools import product

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Two words",
    "no break 　 wide  \n gaps\x85 \x1c \x00 end  \n",
    "İSTANBUL Straße ΟΔΟΣ é ́ 日本語 🙂🙂",
    "before <|endoftext|> after it's 'll 1234",
]


def generate_words(letters: str = "bdgklmnprst") -> list[str]:
    return ["".join(chars) for chars in product(letters, "aeioé", letters, "aeiou")]


def generate_text(
    rng: random.Random,
    n_words: int,
    stopwords: tuple[str, ...] = ("the", "of", "and", "in", "to"),
) -> str:
    """Generate random text in which about 25% of the words are stopwords."""
    content_words = generate_words()
    return " ".join(
        rng.choice(stopwords if rng.random() < 0.25 else content_words)
        for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a duplicate row, one id with two texts, and null, large and negative ids."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 100, generate_text(rng, 90))
    edge_case_ids = [first_id + 101, first_id + 101, None, None, 2**62, -5]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *[(doc_id, generate_text(rng, 90)) for doc_id in edge_case_ids],
    ]
