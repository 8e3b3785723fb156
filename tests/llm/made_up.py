"""Synthetic text generators for the tests."""

import random

from pyspark.sql.functions import lit

from tilewright.runtime import create_small_table

_SYLLABLES = "ba co di fu ga he ji ko lu ma né op qui rö sa tu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Ünï cödé 😀 漢字\x1cend",
    "nul\x00byte",
]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(seed, count))


def apply_random_edits(original, n_edits, seed):
    """Return a copy of the words with ``n_edits`` random substitutions, insertions or deletions."""
    rng, edited = random.Random(seed), list(original)
    for index in sorted(rng.sample(range(len(edited)), n_edits), reverse=True):
        new_word = f"new{rng.randrange(10**9)}"
        edited[index : index + 1] = rng.choice(
            [[new_word], [edited[index], new_word], []]
        )
    return edited


def documents(spark, rows, *extra_columns):
    """Create a (doc_id, text) DataFrame, with extra columns to test for column name collisions."""
    df = create_small_table(spark, rows, "doc_id bigint, text string")
    return df.withColumns({name: lit("extra") for name in extra_columns})
