"""Small test corpora and vector tables with injected duplicates and edge cases. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from tests.support import create_df

DOCUMENT_SCHEMA = (
    StructType().add("doc_id", "long").add("text", "string").add("source", "string")
)
VECTOR_SCHEMA = (
    StructType()
    .add("vec_id", "long")
    .add("embedding", ArrayType(FloatType()))
    .add("label", "integer")
)

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *"key node root count size rank score kept copies shard slot bucket start length n_removed component_id".split(),
    *"_match_0 _MATCH_1 _key_0 _number_0 _stripe_0 _size_0 _doc_id_0 _label_0".split(),
    "odd.name",
]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)
    )


def vectors(spark, rows):
    return with_conflicting_columns(
        create_df(spark, [(*row, 0)[:3] for row in rows], VECTOR_SCHEMA)
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_other_columns_preserved(result, *replaced_cols):
    other_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMN_NAMES if name not in replaced_cols
    ]
    assert [set(row) for row in result.select(other_cols).distinct().collect()] == [
        {"mine"}
    ]
    assert len(result.columns) == len(set(result.columns))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words):
    """Generate a text of ``n_words`` random words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "ße",
        "é",
        "vor",
        "an",
        "zi",
        "世",
        "Ol",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_replacements):
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(tokens)), n_replacements):
        tokens[pos] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_documents():
    """Return rows with null and blank texts, null and duplicate ids, duplicates, unusual whitespace and a long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "one"),
        (904, "no break or\x1cend\x00 😀 \n\n x"),
        (None, random_text("null id", 120)),
        (None, None),
        (905, random_text("null id", 120)),
        (906, random_text("twice", 120)),
        (906, random_text("twice", 120)),
        (907, random_text("shared id", 90)),
        (907, random_text("shared id", 70) + " and then another end"),
        (-5, random_text("long", 30_000)),
    ]


def find_component_roots(n_nodes, edges):
    """Return the smallest node in each node's connected component."""
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component."""
    roots = find_component_roots(len(ids), edges)
    return [
        min(
            (i for i, r in zip(ids, roots) if r == root and i is not None), default=None
        )
        for root in roots
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]
