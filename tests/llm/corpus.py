"""Small synthetic test corpora, with text generated from random syllables."""

import random
import re

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Possible input column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row_high",
    "document",
    "size",
    "leaf",
    "score",
    "kept",
    "class_id",
    "row_id",
    "taken",
    "odd.name",
)

_SYLLABLES = "th he an er on re ed nd ha at en es ea ti st ou ing ble ly sh wh".split()


def vocabulary(size=3000, seed=0, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return list(
        dict.fromkeys(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)
        )
    )


WORDS = vocabulary()


def generate_text(n_words, seed, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=n_words))


def replace_random_words(text, n_edits, seed):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(WORDS) + "q"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, clashing=False):
    """Build a three-partition DataFrame from texts, (doc_id, text) tuples or (doc_id, text, source) tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    docs_df = frame(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)
    return (
        docs_df.selectExpr(
            "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else docs_df
    )


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
