"""Document helpers shared by all operators: text sanitization, word counts, fold assignment and row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

# The two halves of a 128-bit row hash used as a join key. Unlike an id it is never null,
# and it distinguishes rows that have the same id but different text.
ROW_KEY = ["row_high", "row_low"]
IDENTITY_COLUMNS = ("doc_id", "text")


def sanitized_text(column: str | Column = "text") -> Column:
    """Return the text with invalid UTF-8 replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"{WORD_CHAR_PATTERN}+")).cast("bigint")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key(identity_cols: Sequence[str] = IDENTITY_COLUMNS) -> list[Column]:
    """Return the `ROW_KEY` columns, computed by hashing `identity_cols`."""
    hash_inputs = [*identity_cols, *(isnull(name) for name in identity_cols)]
    return [xxhash64(lit(name), *hash_inputs).alias(name) for name in ROW_KEY]


def min_id_row() -> Column:
    """Return an aggregate that selects the `doc_id` and `ROW_KEY` of the row with the smallest id, nulls last."""
    return F.min(struct(isnull("doc_id").alias("has_no_id"), "doc_id", *ROW_KEY))


def matches_row_key(struct_col: str) -> Column:
    """Check whether the row's `ROW_KEY` equals the one stored in `struct_col`."""
    high_matches, low_matches = (col(struct_col)[name] == col(name) for name in ROW_KEY)
    return high_matches & low_matches


def with_row_key(
    docs: DataFrame, identity_cols: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Add `ROW_KEY` and nest the original columns in a `document` struct to avoid column name collisions."""
    return docs.select(*row_key(identity_cols), struct("*").alias("document"))


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the `document` struct with its text replaced, recomputing `n_chars` (if present) for changed texts."""
    document = col("document").withField("text", text)
    doc_schema = df.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length(text).cast(doc_schema["n_chars"].dataType)
        unchanged = text.eqNullSafe(col("document.text"))
        document = document.withField(
            "n_chars", when(unchanged, col("document.n_chars")).otherwise(length)
        )
    return df.select(document.alias("document")).select("document.*")


def sample_rows(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample the `size` distinct rows with the lowest values of `hash_col`, a 64-bit hash.

    Rows are prefiltered by a hash threshold. Otherwise every partition would send its top rows to a single task.
    """
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(hash_col.cast("double") <= (2 * fraction - 1) * 2**63)
        .distinct()
        .orderBy(hash_col)
        .limit(size)
    )
