"""Small test corpora. All texts, insults and chat turns in these tests are synthetic."""

import random
from collections import Counter
from datetime import datetime

from pyspark.sql.functions import lit

from tests.support import to_dicts, make_df

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")

SYLLABLES = {
    "aa": ["the", "ing", "er", "an", "sh", "ly", "ou", "wh"],
    "bb": ["keit", "ung", "sch", "ein", "zu", "pf", "ä", "ß"],
    "cc": ["ción", "ado", "ñ", "que", "os", "ll", "ja", "í"],
}

# Names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "digest",
    "label",
    "copies",
    "_range",
    "fingerprint",
    "a.b",
)


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 4) for _ in range(num_words)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def make_edge_case_rows(first_id=9000):
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    duplicate_row = (first_id + 6, generate_text(-1, 40), "aa", "odd")
    return [
        (first_id, None, "aa", "odd"),
        (first_id + 1, "", None, "odd"),
        (first_id + 2, " \t\n", "bb", None),
        (first_id + 3, "12 + 34 = 46!", "aa", ""),
        (first_id + 4, generate_text(-2, 250_000), "aa", "odd"),
        (first_id + 5, "Ünï\u00a0CÖDE 😀 İ\x00x", "bb", "odd"),
        duplicate_row,
        duplicate_row,
        (first_id + 6, generate_text(-3, 40), "aa", "odd"),
        (first_id + 7, duplicate_row[1], "aa", "odd"),
        (None, generate_text(-4, 40), "aa", "odd"),
        (None, None, None, None),
    ]


def documents(spark, rows):
    """Build a DataFrame of null-padded rows plus ``CONFLICTING_COLUMNS``, in up to 3 partitions."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    docs = make_df(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )
    return docs.coalesce(3).select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def make_near_duplicate_rows(spark):
    """Build rows with the same doc_id, text and source, differing by a microsecond or map value."""
    schema = "doc_id long, text string, source string, seen timestamp_ntz, tags map<string, int>"
    variants = [
        (datetime(2024, 1, 1, microsecond=n % 2), {"visit": n // 2}) for n in range(4)
    ]
    return make_df(
        spark, schema, [(1, "same text", "web", *variant) for variant in variants]
    )


def count_retained_documents(docs):
    """Count occurrences of each document and assert that pass-through columns are unchanged."""
    rows = to_dicts(docs)
    assert docs.columns[: 4 + len(CONFLICTING_COLUMNS)] == [
        *DOCUMENT_COLUMNS,
        *CONFLICTING_COLUMNS,
    ]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return Counter(tuple(row[name] for name in DOCUMENT_COLUMNS) for row in rows)
