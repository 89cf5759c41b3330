"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from session_signals.schemas import LONG, STRING, schema
from session_signals.sources.lookups import create_local_df

DOCUMENTS = schema(doc_id=LONG, text=STRING)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row chunk ids label score count node root bucket row_key part length lot piece kinds original"
).split()

# Null and duplicate ids, duplicate rows, null, empty and blank texts, and one very long text.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (None, None),
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "the same row twice"),
    (-4, "the same row twice"),
    (-5, "one id"),
    (-5, "two texts"),
    (-6, "naïve İstanbul 東京 🙂 \x00 <|endoftext|>"),
    (2**62, "a very long text, it's true. " * 5_000),
]

# Fragments whose tokenization is most likely to depend on the surrounding context.
EDGE_CASE_FRAGMENTS = [
    *"abeIΣß東🙂07.,!'-<|>",
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\x1c", "\x85"),
    *("'s", "'re", "'ll", "the", "ing", "Hello", "é", "́", "İ", "<|endoftext|>"),
]


def create_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return create_local_df(spark, rows, DOCUMENTS).withColumns(extra_columns)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = "ta ne ri so lu ka mi do ve pa gu sh".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3, 3))))
        for _ in range(count)
    ]


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]
