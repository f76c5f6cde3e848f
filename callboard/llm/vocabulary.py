"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from tokenizers import Regex
from tokenizers.normalizers import Replace

from callboard.llm.cutting import Span, merge_spans

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Sentinel rank for pairs with no merge: -1 cast to unsigned, so it exceeds every valid rank.
NO_MERGE = np.iinfo(np.uint32).max

# Byte-level pre-tokenization regex, with placeholders for letters, numbers and whitespace.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# The format maps these bytes to their own code points, and the rest to U+0100 onward.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_ID_BITS = 32
_UNICODE_PLANE_SIZE = 0x10000
_SURROGATES = range(0xD800, 0xE000)


class Vocabulary:
    """The tokens, merges and pre-tokenization rules of a BPE vocabulary.

    ``byte_ids`` maps each byte to its token id, and ``merged_ids`` maps each merge rank to the
    resulting token id.
    """

    def __init__(self, config: dict) -> None:
        _require_plain_byte_level(config)
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        to_latin1 = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
        model = config["model"]
        ids = model["vocab"]
        bytes_to_id = {
            token.translate(to_latin1).encode("latin-1"): ids[token] for token in ids
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            ids[left] << _ID_BITS | ids[right]: ids[left + right]
            for left, right in pairs
        }

        self.byte_ids = np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], "<u4"
        )
        self.merged_ids = np.array(list(merges.values()), "<u4")
        self._pairs = pd.Index(list(merges), np.int64)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        class_ranges = {
            name: _code_point_ranges(char_class)
            for name, char_class in _CHARACTER_CLASSES.items()
        }
        self._basic_words = _word_pattern(class_ranges, _UNICODE_PLANE_SIZE)
        self._all_words = _word_pattern(class_ranges, sys.maxunicode + 1)

        entries = [
            *bytes_to_id.items(),
            *((text.encode(), token_id) for text, token_id in self._added.items()),
        ]
        self._spellings = np.full(
            max(token_id for _, token_id in entries) + 2, b"", object
        )
        for token_bytes, token_id in entries:
            self._spellings[token_id] = token_bytes

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair."""
        pairs = left.astype(np.int64) << _ID_BITS | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def rank(self, left: int, right: int) -> int:
        pair = left << _ID_BITS | right
        return self._pairs.get_loc(pair) if pair in self._pairs else NO_MERGE

    def split(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """Pre-tokenize ``text`` into word lists, each with the next added token's id or None."""
        # Character classes within the Basic Multilingual Plane (BMP) compile to bitmaps, which
        # match several times faster.
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pattern = self._basic_words if is_bmp else self._all_words
        start = 0
        for match in self._added_pattern.finditer(text):
            yield pattern.findall(text, start, match.start()), self._added[match[0]]
            start = match.end()
        yield pattern.findall(text, start), None

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ``ids`` to bytes, skipping unknown ids."""
        return b"".join(self._spellings.take(ids, mode="clip").tolist())


def read_vocabulary(filename: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load a vocabulary from a local file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The vocabulary is serialized with the tasks, so executors do not need the file.
    """
    with open(
        os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], filename), "rb"
    ) as file:
        return Vocabulary(json.load(file))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _word_pattern(
    class_ranges: dict[str, list[Span]], code_point_limit: int
) -> re.Pattern:
    """Compile the pre-tokenization regex for text with all code points below ``code_point_limit``."""
    class_patterns = {
        name: "".join(
            rf"\U{start:08x}-\U{end - 1:08x}"
            for start, end in ranges
            if start < code_point_limit
        )
        for name, ranges in class_ranges.items()
    }
    return re.compile(_WORD_PATTERN_TEMPLATE.format(**class_patterns))


def _code_point_ranges(char_class: str) -> list[Span]:
    """Return a character class's code point ranges, using the ``tokenizers`` Unicode tables.

    Python's tables use different Unicode versions and would split newer scripts differently.
    """
    class_filter = Replace(Regex(f"[^{char_class}]+"), "")
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    chunks = (
        code_points[start : start + _UNICODE_PLANE_SIZE]
        for start in range(0, len(code_points), _UNICODE_PLANE_SIZE)
    )
    matched_chars = "".join(
        class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
        for chunk in chunks
    )
    return merge_spans(
        (code_point, code_point + 1) for code_point in map(ord, matched_chars)
    )
