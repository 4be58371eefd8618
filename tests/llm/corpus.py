"""Small test corpora with synthetic words and languages."""

import random
import re
import string

from tests.builders import create_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ra", "ti", "wo"],
    "bb": ["sch", "ung", "ein", "ver", "ö", "pf", "ge", "ti"],
    "cc": ["é", "eau", "oi", "que", "ç", "ment", "ou", "ra"],
}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "identity",
    "chunk",
    "start",
    "spans",
    "found",
    "lot",
    "n_words",
    "count",
)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text, lower=False):
    text = (text or "").translate(_LOWER_ASCII) if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text, seed, n_replacements):
    """Replace ``n_replacements`` randomly chosen words in the text with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 30_000)
EDGE_CASE_ROWS = [
    (900, None),
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "One"),
    (905, " one\n"),
    (906, "É é \U0001f600 \x00 <|endoftext|>  12,5"),
    (907, "x" * 50_000),
    (908, LONG_TEXT),
    (909, generate_text("twice", 30)),
    (909, generate_text("twice", 30)),
    (909, generate_text("same id", 30)),
    (None, generate_text("no id", 30)),
    (None, generate_text("twice", 30)),
    (-5, "again " * 60),
]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    docs = create_df(spark, schema, rows).repartition(3)
    return docs.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    )
