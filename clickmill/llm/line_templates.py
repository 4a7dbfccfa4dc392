"""Template-based line deduplication: lines that differ only in their variable fields are treated as duplicates.

Lines are routed through a fixed-depth tree, as in the Drain log parser (He et al., 2017): first by token count,
then by their leading tokens. Tokens containing a digit, email addresses and URLs are masked as variables up front.
The remaining variables are inferred per leaf, where each token gets one vote from every line that has it at the
same position. A line's most frequent tokens are its constants, and the rest become wildcards. Unlike incremental
merging, this is independent of input order, and the votes of a skewed leaf can be aggregated across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickmill.llm.batches import (
    SLICE_BYTES,
    group_bounds,
    map_groups,
    map_values,
    parent_indices,
    split_by_weight,
    split_words,
)
from clickmill.llm.documents import (
    ROW_KEY,
    WORD_CHAR_PATTERN,
    min_id_row,
    matches_row_key,
    with_row_key,
    replace_text,
    row_key,
    sanitized_text,
    word_count,
)
from clickmill.operators.joins import MaterializedTable, materialize_table
from clickmill.storage import checkpoint_frame, checkpoint_with_metrics

WILDCARD = "<*>"
VARIABLE_TOKEN_PATTERN = r"[0-9]|[^@]@[^@]|://"
LEAF_BYTES = 16 << 20

_POSITION_COLUMNS = ["doc_id", *ROW_KEY, "line_no"]
_LINE_COLUMNS = [*_POSITION_COLUMNS, "line_key"]
_VOTE_KEY = ["leaf", "place", "token"]
_MIN_SHARED_DOCS = 2


@dataclass(frozen=True)
class TemplateTree:
    """Settings for template extraction and recurring-line detection.

    A template keeps the first `depth` tokens of a line and at least a `similarity` fraction of the rest.
    It is recurring if it appears in at least `min_docs` documents. With `spare_originals`, the first of those
    documents keeps such lines if they contain more words than would remain in it after deduplication. It is
    then treated as the original of a copied text, which must be preserved.

    Two documents are enough when lines match on at least `passage_words` words, which is unlikely by chance:
    either the template has that many constants, or the lines are that long and identical. Below `min_docs`,
    the first document keeps its copy.
    """

    depth: int = 2
    similarity: float = 0.5
    min_docs: int = 5
    spare_originals: bool = False
    passage_words: int = 8

    def __post_init__(self) -> None:
        if self.depth < 1 or self.min_docs < 2 or not 0 < self.similarity <= 1:
            raise ValueError(
                "depth must be 1 or more, min_docs 2 or more, and similarity above 0 and at most 1"
            )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return each line with a recurring `template`: `doc_id`, `ROW_KEY`, 0-based `line_no`, `n_docs`, `is_first`.

    Texts are split on line feeds, and lines without words have no template. A line made up entirely of variables,
    such as a row of numbers, is its own template. Rows with the same id and text count as one document, and the
    first document is the one with the lowest id, nulls last. Leaves larger than `leaf_bytes` use a skew-handling
    path that produces the same result.
    """
    recurring = _filter_recurring(
        _parse_lines(docs, tree, leaf_bytes, "template"), tree
    )
    return recurring.select(*_POSITION_COLUMNS, "template", "n_docs", "is_first")


def dedup_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Remove recurring lines, returning `doc_id`, `text`, `n_lines` and `dropped_lines` for each row of `docs`.

    Lines are detected as in `find_recurring_lines`. All other lines keep their content and order, regardless of
    text length. A null text stays null and has zero lines. Duplicate rows get identical results. Other columns
    are ignored.
    """
    return _with_dropped_lines(docs, tree, leaf_bytes).select(
        "document.doc_id",
        "text",
        coalesce(size(split("document.text", "\n")), lit(0)).alias("n_lines"),
        coalesce("dropped_lines", array()).alias("dropped_lines"),
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Deduplicate texts as in `dedup_lines`, keeping all columns and dropping documents that lose all their words."""
    rows = _with_dropped_lines(docs, tree, LEAF_BYTES)
    return replace_text(
        rows.filter(isnull("dropped_lines") | col("text").rlike(WORD_CHAR_PATTERN)),
        col("text"),
    )


def _with_dropped_lines(
    docs: DataFrame, tree: TemplateTree, leaf_bytes: int
) -> DataFrame:
    # Omit the template, which is as large as the line. Its hash and word counts are enough to decide what to drop.
    recurring = _filter_recurring(_parse_lines(docs, tree, leaf_bytes), tree)
    recurring = recurring.filter(~col("is_first") | (col("n_docs") >= tree.min_docs))
    recurring = recurring.select(*ROW_KEY, "line_no", "is_first", "n_words").distinct()
    per_document = recurring.groupBy(*ROW_KEY).agg(
        collect_list(when(col("is_first"), col("line_no"))).alias("own"),
        collect_list(when(~col("is_first"), col("line_no"))).alias("borrowed"),
        F.sum("n_words").alias("recurring_words"),
        F.sum(when(col("is_first"), col("n_words"))).alias("own_words"),
    )
    text = col("document.text")
    remaining_words = word_count(text) - col("recurring_words")
    is_original = (
        lit(tree.spare_originals)
        & isnotnull("own_words")
        & (col("own_words") > remaining_words)
    )
    dropped_line_nos = array_sort(
        when(is_original, col("borrowed")).otherwise(concat("own", "borrowed"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), "dropped_lines"
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split text to a lambda argument so that it is evaluated once rather than once per line.
    deduped_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    # Measure the per-document table, not the per-line one, so texts are shuffled only if it is too large to broadcast.
    rows = with_row_key(docs).join(
        materialize_table(per_document).joinable, ROW_KEY, "left"
    )
    rows = rows.withColumn("dropped_lines", dropped_line_nos)
    return rows.withColumn(
        "text", when(isnull("dropped_lines"), text).otherwise(deduped_text)
    )


def _parse_lines(
    docs: DataFrame, tree: TemplateTree, leaf_bytes: int, *extra_columns: str
) -> DataFrame:
    """Return the lines that may recur, checkpointed with `template_key`, `n_words`, `n_constants` and `extra_columns`."""
    lines = docs.select("doc_id", *row_key(), "text")
    lines = lines.select(
        "doc_id",
        *ROW_KEY,
        posexplode(split(sanitized_text(), "\n")).alias("line_no", "line"),
    )
    lines = lines.filter(col("line").rlike(WORD_CHAR_PATTERN)).withColumn(
        "line_key", xxhash64("line")
    )
    lines = lines.withColumn(
        "leaf", xxhash64(map_values(partial(_leaf_paths, tree), "string", col("line")))
    )
    skewed = _find_skewed_leaves(lines, leaf_bytes)
    schema = f"{lines.select(*_LINE_COLUMNS).schema.toDDL()}, template string"
    parsed = map_groups(
        lines.join(skewed.joinable, "leaf", "left_anti"),
        "leaf",
        partial(_parse_leaves, tree),
        schema,
    )
    if skewed.rows:
        parsed = parsed.unionByName(
            _parse_skewed_leaves(lines.join(skewed.joinable, "leaf", "left_semi"), tree)
        )
    tokens = split("template", " ")
    count_columns = {
        "n_words": size(tokens),
        "n_constants": size(array_remove(tokens, WILDCARD)),
    }
    parsed = parsed.withColumns({"template_key": xxhash64("template"), **count_columns})
    # Don't assign this DataFrame to a variable: Spark only cleans up the shuffle of all lines once it is unreferenced.
    return checkpoint_frame(
        parsed.select(*_LINE_COLUMNS, "template_key", *count_columns, *extra_columns)
    )


def _filter_recurring(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Filter parsed lines to the recurring ones, adding `n_docs` and `is_first`."""
    shared = _filter_shared_lines(parsed, "template_key")
    is_recurring = (col("n_docs") >= tree.min_docs) | (
        col("n_constants") >= tree.passage_words
    )
    # Masking variables and infrequent tokens can leave a long line with few constants, so also check for exact matches.
    long_lines = shared.filter(
        ~is_recurring & (col("n_words") >= tree.passage_words)
    ).drop("n_docs", "first")
    recurring = shared.filter(is_recurring).unionByName(
        _filter_shared_lines(long_lines, "line_key")
    )
    return recurring.withColumn("is_first", matches_row_key("first"))


def _filter_shared_lines(lines: DataFrame, key: str) -> DataFrame:
    """Keep lines whose `key` appears in multiple documents, adding the count `n_docs` and the `first` document."""
    docs_by_key = lines.select(key, "doc_id", *ROW_KEY).distinct().groupBy(key)
    doc_counts = docs_by_key.agg(
        count("*").alias("n_docs"), min_id_row().alias("first")
    )
    return lines.join(
        materialize_table(
            doc_counts.filter(col("n_docs") >= _MIN_SHARED_DOCS)
        ).joinable,
        key,
    )


def _find_skewed_leaves(lines: DataFrame, leaf_bytes: int) -> MaterializedTable:
    """Find leaves that are too large for a task's memory or have more lines than an average shuffle partition."""
    leaves = lines.groupBy("leaf").agg(
        count("*").alias("n_lines"), F.sum(octet_length("line")).alias("n_bytes")
    )
    leaves, metrics = checkpoint_with_metrics(leaves, n_lines=F.sum("n_lines"))
    lines_per_partition = (metrics["n_lines"] or 0) / int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_skewed = (col("n_bytes") > leaf_bytes) | (col("n_lines") > lines_per_partition)
    return materialize_table(
        leaves.filter(is_skewed & (col("n_lines") >= _MIN_SHARED_DOCS)).select("leaf")
    )


def _parse_skewed_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer templates for skewed leaves, grouping lines by `shape` (masked tokens) and summing votes with a shuffle."""
    tokens = regexp_extract_all("line", lit(f"{WORD_CHAR_PATTERN}+"), 0)
    masked = transform(
        tokens,
        lambda token: when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )
    lines = lines.withColumn("tokens", masked).withColumn("shape", xxhash64("tokens"))
    literal = when(
        forall("tokens", lambda token: token == WILDCARD), array_join(tokens, " ")
    )
    lines = checkpoint_frame(
        lines.select(
            *_LINE_COLUMNS, "leaf", "shape", "tokens", literal.alias("literal")
        )
    )

    shapes = lines.groupBy("leaf", "shape", "tokens").agg(count("*").alias("n_lines"))
    shape_tokens = shapes.select(
        "leaf", "shape", "n_lines", posexplode("tokens").alias("place", "token")
    )
    votes = shape_tokens.groupBy(*_VOTE_KEY).agg(
        F.sum("n_lines").alias("votes"), count("*").alias("n_shapes")
    )
    # A token found in only one shape has that shape's line count as its votes, so the lookup table can omit it.
    shared_votes = materialize_table(votes.filter("n_shapes > 1").drop("n_shapes"))
    scored = shape_tokens.join(shared_votes.joinable, _VOTE_KEY, "left").withColumn(
        "votes", coalesce("votes", "n_lines")
    )
    sorted_votes = sort_array(
        collect_list(when(col("place") >= tree.depth, col("votes"))), asc=False
    )
    scored = scored.groupBy("leaf", "shape").agg(
        sort_array(collect_list(struct("place", "token", "votes"))).alias("voted"),
        get(
            sorted_votes, ceil(size(sorted_votes) * tree.similarity).cast("int") - 1
        ).alias("least"),
    )
    template_tokens = transform(
        "voted",
        lambda x: when(x["votes"] < col("least"), WILDCARD).otherwise(x["token"]),
    )
    templates = scored.select(
        "leaf", "shape", array_join(template_tokens, " ").alias("template")
    )
    parsed = lines.drop("tokens").join(
        materialize_table(templates).joinable, ["leaf", "shape"]
    )
    return parsed.select(
        *_LINE_COLUMNS, coalesce("literal", "template").alias("template")
    )


def _mask_variables(tokens: pa.Array) -> pa.Array:
    return pc.if_else(
        pc.match_substring_regex(tokens, VARIABLE_TOKEN_PATTERN), WILDCARD, tokens
    )


def _leaf_paths(tree: TemplateTree, lines: pa.Array) -> pa.Array:
    tokens = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(lines.cast(pa.string()))
    )
    prefix = pc.list_slice(tokens, 0, tree.depth)
    path = pc.binary_join(
        pa.ListArray.from_arrays(prefix.offsets, _mask_variables(prefix.values)), " "
    )
    return pc.binary_join_element_wise(
        pc.list_value_length(tokens).cast(pa.string()), path, " "
    )


def _parse_leaves(
    tree: TemplateTree, leaves: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield line templates for a batch of complete leaves, skipping those with too little support to recur."""
    sizes = np.diff(group_bounds(leaves["leaf"].to_numpy()))
    leaves = leaves.filter(np.repeat(sizes >= _MIN_SHARED_DOCS, sizes))
    bounds = group_bounds(leaves["leaf"].to_numpy())
    for chunk in split_by_weight(
        np.add.reduceat(pc.binary_length(leaves["line"]).to_numpy(), bounds[:-1]),
        SLICE_BYTES,
    ):
        lines = leaves[bounds[chunk.start] : bounds[chunk.stop]]
        templates, support = _infer_templates(
            tree, lines["leaf"].to_numpy(), lines["line"].cast(pa.string())
        )
        yield lines.select(_LINE_COLUMNS).append_column("template", templates).filter(
            support >= _MIN_SHARED_DOCS
        )


def _infer_templates(
    tree: TemplateTree, leaf_ids: np.ndarray, lines: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return each line's template and its support, the minimum vote count among its constants."""
    words = split_words(lines)
    wildcard_code = len(words.vocabulary)
    line_idx = parent_indices(words.counts)
    is_variable = pc.equal(_mask_variables(words.vocabulary), WILDCARD).to_numpy(
        zero_copy_only=False
    )[words.codes]
    codes = np.where(is_variable, wildcard_code, words.codes)

    # All lines in a leaf have the same token count, so their positions can be mapped onto those of its first line.
    leaf_bounds = group_bounds(leaf_ids)
    starts = words.bounds[:-1]
    shift = np.repeat(starts[leaf_bounds[:-1]], np.diff(leaf_bounds)) - starts
    vote_keys = pa.array(
        (np.arange(len(codes)) + shift[line_idx]) * (wildcard_code + 1) + codes
    ).dictionary_encode()
    votes = np.bincount(vote_keys.indices)[vote_keys.indices]

    # Prefix tokens get a vote from every line in the leaf, so they always rank highest.
    n_suffix = np.maximum(words.counts - tree.depth, 0)
    n_variable = n_suffix - np.ceil(n_suffix * tree.similarity).astype(np.int64)
    min_votes = np.sort(line_idx << 32 | votes)[starts + n_variable] & 0xFFFFFFFF
    all_variable = np.logical_and.reduceat(is_variable, starts)
    codes = np.where(
        all_variable[line_idx],
        words.codes,
        np.where(votes < min_votes[line_idx], wildcard_code, codes),
    )
    tokens = pa.concat_arrays([words.vocabulary, pa.array([WILDCARD])]).take(codes)
    return (
        pc.binary_join(pa.ListArray.from_arrays(words.bounds, tokens), " "),
        min_votes,
    )
