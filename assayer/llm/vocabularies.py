"""Parse tokenizer files and encode text with the fastest library that gives identical token IDs."""

import json
import os
import re
from functools import partial

import tiktoken
from tokenizers import Tokenizer

from assayer.llm.chunks import ChunkEncoder, can_split_on_whitespace

# The byte-level pre-tokenizer's built-in split pattern.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters outside the Latin blocks, whose character classes may differ between Unicode versions.
_NON_LATIN_PATTERN = "[^\\x00-\\u024f]"
# Longer inputs could overflow the stack of tiktoken's regex engine.
_MAX_WORD_CHARS = 1000


def _byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level vocabularies.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(non_printable)
    }


_CHAR_TO_BYTE = _byte_alphabet()


def raw_bytes(piece: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    is_byte_level = all(char in _CHAR_TO_BYTE for char in piece)
    return (
        bytes(_CHAR_TO_BYTE[char] for char in piece)
        if is_byte_level
        else piece.encode()
    )


def get_merge_pairs(model: dict) -> list[list[str]]:
    """Return the token pair of each BPE merge rule, in rule order."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def to_tiktoken_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Convert a vocabulary to ``tiktoken`` ranks, or return None if the token IDs could differ.

    The IDs match for plain byte-level BPE where IDs follow merge order and every token encodes to
    itself, because two adjacent tokens can then form a token only through its own merge rule.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_byte_level_bpe = (model["type"], pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    )
    if (
        not is_byte_level_bpe
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    vocabulary = model["vocab"]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    merged_ids = [vocabulary[left + right] for left, right in get_merge_pairs(model)]
    is_equivalent = (
        can_split_on_whitespace(config)
        and _CHAR_TO_BYTE.keys() <= vocabulary.keys()
        and merged_ids == sorted(set(merged_ids))
        and all(len(tokenize(piece)) == 1 for piece in vocabulary)
    )
    return (
        {raw_bytes(piece): i for piece, i in vocabulary.items()}
        if is_equivalent
        else None
    )


def build_library_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> ChunkEncoder:
    """Build an encoder that matches ``tokenizers`` without special tokens, truncation or padding.

    Given ``ranks`` from :func:`to_tiktoken_ranks`, Latin-script words use a ``tiktoken`` fast path.
    """
    # Spark already runs one worker per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_token_patterns = (
        re.escape(token["content"]) for token in config["added_tokens"]
    )
    needs_fallback = re.compile(
        "|".join([_NON_LATIN_PATTERN, *added_token_patterns])
    ).search
    tiktoken_encoding = ranks and tiktoken.Encoding(
        "vocabulary",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(chunk: str) -> list[int]:
        if (
            tiktoken_encoding
            and len(chunk) <= _MAX_WORD_CHARS
            and not needs_fallback(chunk)
        ):
            return tiktoken_encoding.encode_ordinary(chunk)
        return tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids

    return ChunkEncoder(partial(map, encode), can_split_on_whitespace(config))
