"""Byte-level BPE encoding and decoding of whole texts using a compiled automaton. Requires no shuffle."""

from __future__ import annotations

import json
import re
import sys
from functools import lru_cache
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from tokenizers import Regex, normalizers

from clickmill.llm.batches import (
    counts_to_offsets,
    map_values,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from clickmill.llm.bpe_automaton import TokenAutomaton, compile_merges
from clickmill.llm.documents import sanitized_text

TOKEN_ID_DTYPE = np.dtype("<u4")

# English contraction suffixes (after the apostrophe) that the byte-level pre-tokenizer splits into separate words.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SLICE_BYTES = 4 << 20


class Tokenizer(NamedTuple):
    """A compiled byte-level BPE tokenizer.

    `labels` holds the bytes of each token, `special` maps special tokens to their IDs, and `kinds` holds
    the character class of each code point.
    """

    automaton: TokenAutomaton
    labels: pa.Array
    special: dict[str, int]
    kinds: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs. Each distinct word is encoded only once."""
        data, text_offsets = pack_binary(texts)
        word_offsets = self._word_bounds(texts.to_pylist(), data)
        words = unpack_binary(data, word_offsets).dictionary_encode()
        tokens, token_offsets = self.automaton.encode(*pack_binary(words.dictionary))
        starts = token_offsets[:-1]
        counts = np.diff(token_offsets)
        for content, token_id in self.special.items():
            if (word_idx := words.dictionary.index(content.encode()).as_py()) >= 0:
                tokens[starts[word_idx]], counts[word_idx] = token_id, 1
        codes = words.indices.to_numpy()
        token_ids = tokens.astype(TOKEN_ID_DTYPE)[
            concat_ranges(starts[codes], counts[codes])
        ]
        return unpack_binary(
            token_ids,
            counts_to_offsets(counts[codes])[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of packed token IDs to text by concatenating the bytes of its tokens."""
        data, offsets = pack_binary(encoded)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("packed token ids take four bytes each")
        text, label_offsets = pack_binary(
            self.labels.take(
                np.minimum(data.view(TOKEN_ID_DTYPE), len(self.labels) - 1)
            )
        )
        texts = unpack_binary(
            text, label_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _word_bounds(self, texts: list[str], data: np.ndarray) -> np.ndarray:
        """Pre-tokenize the texts and return the byte offsets of the word boundaries.

        A word is a run of letters, digits, whitespace or other symbols, including the space that precedes it.
        """
        code_points = np.frombuffer("".join([*texts, "  "]).encode("utf-32-le"), "<u4")
        text_offsets = counts_to_offsets([len(text) for text in texts])
        special_spans = self._special_spans(texts, text_offsets)
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True

        char_classes = self.kinds[code_points]
        is_space = char_classes == _SPACE
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:]
        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(char))
                    & ~is_hard_boundary[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        is_byte_boundary = np.r_[data & 0xC0 != 0x80, True]
        is_byte_boundary[is_byte_boundary.copy()] = is_boundary[:-1]
        return np.flatnonzero(is_byte_boundary)

    def _special_spans(self, texts: list[str], text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self.special:
            pattern = re.compile(
                "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            )
            for text, start in zip(texts, text_offsets):
                spans += [
                    (start + match.start(), start + match.end())
                    for match in pattern.finditer(text)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Load and compile a byte-level BPE tokenizer from a `tokenizers` library JSON file.

    Files that use a normalizer, a prefix space or an end-of-word suffix are rejected. Truncation and padding
    settings are ignored.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    vocabulary = config["model"]["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = _char_to_byte_map()
    # Reserve an extra empty label, which all out-of-range IDs map to.
    labels = [b""] * (max([*vocabulary.values(), *special_tokens.values()]) + 2)
    for token, token_id in (vocabulary | special_tokens).items():
        labels[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    automaton = compile_merges(
        labels, [vocabulary[char] for char in char_to_byte], merges
    )
    return Tokenizer(
        automaton,
        pa.array(labels, pa.large_binary()),
        special_tokens,
        _character_classes(),
    )


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    source: str = "text",
    result: str = "token_ids",
) -> DataFrame:
    """Tokenize each text in full and add the token IDs as `result`, replacing any column of that name.

    IDs are packed as little-endian unsigned 32-bit integers, the format that training data loaders memory-map;
    `unpack_token_ids` unpacks them. A null or empty text yields no tokens. Special tokens are recognized where
    they appear in the text but are never added. All rows are preserved, including duplicates.
    """
    return docs.withColumn(
        result,
        map_values(tokenizer.encode, "binary", sanitized_text(source), _SLICE_BYTES),
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, source: str = "token_ids", result: str = "text"
) -> DataFrame:
    """Decode each row's packed token IDs and add the text as `result`, replacing any column of that name.

    Null decodes to an empty string, unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return df.withColumn(
        result, map_values(tokenizer.decode, "string", coalesce(source, lit(b"")))
    )


def token_count(token_ids: str | Column) -> Column:
    return (octet_length(token_ids) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


def unpack_token_ids(token_ids: str | Column) -> Column:
    """Convert packed token IDs to an array of bigints."""
    big_endian = regexp_replace(F.hex(token_ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = regexp_extract_all(big_endian, lit("(.{8})"))
    return transform(hex_ids, lambda hex_id: conv(hex_id, 16, 10).cast("bigint"))


def _require_plain_byte_level(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE vocabularies can be compiled")


def _char_to_byte_map() -> dict[str, int]:
    """Map the characters used in tokenizer files to the bytes they represent.

    Printable Latin-1 characters other than space represent themselves; other bytes use code points from U+0100 on.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _character_classes() -> np.ndarray:
    """Classify each code point using the Unicode version of the `tokenizers` library, as Python's may differ."""
    all_chars = (
        np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes
