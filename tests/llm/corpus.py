"""Sample texts for the corpus tests. All are synthetic, including the malformed ones."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ("ba", "ko", "ri", "lu", "men", "ta", "so", "vi", "nor", "pe", "é", "di")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, with a newline after some sentences."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).rstrip()


def lowercase_words(text: str | None) -> list[str]:
    """Split the text into words, lowercasing ASCII letters only."""
    return WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "two\twords ",
    "a a a a a a a",
    "ÉCOLE école İstanbul ΟΔΟΣ é ǅ ß",
    "no break   em 　 wide\x1cfile\x85next \x00nul",
    "😀 漢字かな 😀 漢字かな 😀 漢字かな",
    "it's <|endoftext|> we'll  <|startoftext|>x 12,345.6\n\n  indented \n",
    "same line.\nsame line.\n\n\n \nsame line.\r\n \n",
    "x" * 30_000,
    generate_prose(0, 25_000),
    generate_prose(1, 120),
    generate_prose(1, 120),
]
# Each edge-case text with a unique ID, plus a duplicate row, an ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_prose(2, 80)),
    (100, generate_prose(2, 80)),
    (-(2**63), generate_prose(3, 70)),
    (2**63 - 1, generate_prose(4, 70)),
    (2**63 - 1, generate_prose(5, 70)),
    (None, generate_prose(6, 60)),
    (None, generate_prose(1, 120)),
]
