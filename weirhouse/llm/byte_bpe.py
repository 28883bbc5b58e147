"""Encode text as token ids using a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weirhouse.llm.tables import sanitize_text

Encoder = Callable[[str], np.ndarray]

# The regex that the byte-level pre-tokenizer uses to split text.
_PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary_path(filename: str) -> Path:
    """Return the path to a tokenizer file under ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], filename)


class ByteBpe:
    """A tokenizer loaded from a ``tokenizers`` JSON file on the driver and serialized to executors.

    Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``. Plain byte-level
    vocabularies with ids in merge order use ``tiktoken``, which returns identical ids about five
    times as fast.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text("utf-8")
        definition = json.loads(self._definition)
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._ranks = (
            _ranks(definition, self._special)
            if _is_plain_byte_bpe(definition)
            else None
        )

    def encoder(self) -> Encoder:
        """Build a function that encodes text as uint32 token ids. Call this once per task."""
        if self._ranks is None:
            return self._library_encoder()
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(
                    text, allowed_special="all", disallowed_special=()
                )
            except ValueError:
                # tiktoken's regex engine fails on a run of a million spaces; use tokenizers instead.
                return self._library_encoder()(text)

        return encode

    def count(self, text_column: str = "text") -> Column:
        """Return the token count of each value in ``text_column``, treating null as empty."""

        @F.arrow_udf("long")
        def count_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                yield pa.array(
                    [len(encode(text.as_py())) for text in texts], pa.int64()
                )

        return count_ids(sanitize_text(text_column))

    def _library_encoder(self) -> Encoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check whether the tokenizer is byte-level BPE with no extra options and ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in definition["added_tokens"]
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _ranks(definition: dict, special_tokens: dict[str, int]) -> dict[bytes, int]:
    """Map the raw bytes of each non-special token to its id.

    The tokenizer file encodes unprintable bytes as characters starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = dict(enumerate(unprintable, start=256))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token not in special_tokens
    }
