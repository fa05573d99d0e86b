"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence matches the output of the merge rules if and only if every adjacent pair is
compatible, meaning the rules would leave that pair unchanged (Berglund and van der Merwe, 2023;
van Antwerpen and Neubeck, 2024). Merges therefore need not be replayed. An Aho-Corasick automaton
finds the longest token at each position, and the encoder picks the longest one compatible with the
previous token, backtracking when there is none. Each prefix has only one compatible sequence, so no
position is entered twice and encoding runs in linear time.

Normalisation and pre-tokenisation follow the tokenizer file and are delegated to the ``tokenizers``
library, because the vocabulary was built with its Unicode tables.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from assayer.functions.sql import as_column
from assayer.llm.chunks import ChunkEncoder, can_split_on_whitespace
from assayer.llm.texts import (
    to_bytes_list,
    apply_batch_udf,
    unflatten_binary,
    flatten_binary,
    sizes_to_offsets,
    utf8,
)
from assayer.llm.vocabularies import get_merge_pairs, raw_bytes

_MAX_TABLE_PAIRS = 1 << 19
# End-of-word marker: this offset shifts a word's last character into the private use planes.
_WORD_END_CODE_POINT = 0xF0000


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add or replace the array column ``output_col`` with the token ids of each text.

    No special tokens are added, and there is no truncation or padding. An added token that appears
    in the text maps to its id. Null or empty text yields no ids. Rows are encoded independently.
    """
    json_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _load_validated_definition(tokenizer_path)
    )
    token_ids = apply_batch_udf(
        utf8(text_col), "ARRAY<INT>", lambda: build_text_encoder(json_broadcast.value)
    )
    return docs_df.withColumn(output_col, token_ids)


def decode_ids(
    docs_df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace the column ``output_col`` with the text decoded from each array of token ids.

    Special tokens are kept. If the tokenizer file has no decoder, the vocabulary strings are joined
    with spaces. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    json_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _load_validated_definition(tokenizer_path)
    )
    token_ids = coalesce(as_column(ids_col), array())
    return docs_df.withColumn(
        output_col,
        apply_batch_udf(
            token_ids, "STRING", lambda: OffsetTableDecoder(json_broadcast.value)
        ),
    )


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes binary texts as token ids, given a tokenizer file's JSON."""
    definition = json.loads(tokenizer_json)
    encode_word = BacktrackingEncoder(definition.pop("model")).encode
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    preprocessor = Tokenizer.from_str(json.dumps(definition | empty_model))
    normalize = (
        preprocessor.normalizer.normalize_str if definition["normalizer"] else str
    )
    pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    added_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    split_on_added_tokens = re.compile(f"({added_pattern or '(?!)'})").split

    def encode_chunk(chunk: str) -> list[int]:
        ids = []
        for part in split_on_added_tokens(chunk):
            if part in added_tokens:
                ids.append(added_tokens[part])
            elif part:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += encode_word(word)
        return ids

    return ChunkEncoder(partial(map, encode_chunk), can_split_on_whitespace(definition))


class BacktrackingEncoder:
    """Encodes individual words using the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._marks_ends = bool(suffix)
        self._size = vocab_size = max(vocabulary.values()) + 1
        self._rank = [-1] * vocab_size
        self._parts = [None] * vocab_size
        self._merge_rank: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        id_to_text = {}
        for piece, token in vocabulary.items():
            if piece[1:] in ("", suffix):
                id_to_text[token] = (
                    chr(ord(piece[0]) + _WORD_END_CODE_POINT) if piece[1:] else piece
                )
        for rank, (first, second) in enumerate(get_merge_pairs(model)):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merge rules, whose two tokens can never be adjacent.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                id_to_text[token] = id_to_text[left] + id_to_text[right]
                self._rank[token], self._parts[token] = rank, (left, right)
                self._merge_rank[left * vocab_size + right] = rank

        self._automaton = ahocorasick.Automaton()
        self._length = [0] * vocab_size
        self._shorter = [None] * vocab_size
        text_to_id = {text: token for token, text in id_to_text.items()}
        for text, token in text_to_id.items():
            self._automaton.add_word(text, (token, len(text) - 1))
            prefix = text[:-1]
            while prefix and prefix not in text_to_id:
                prefix = prefix[:-1]
            self._length[token], self._shorter[token] = len(text), text_to_id.get(
                prefix
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the same token ids as applying the merge rules in rank order."""
        if self._marks_ends:
            word = word[:-1] + chr(ord(word[-1]) + _WORD_END_CODE_POINT)
        longest_match = [None] * (len(word) + 1)
        for match_end, (token, end_offset) in self._automaton.iter(word):
            longest_match[match_end - end_offset] = token

        lengths = self._length
        longest_prefix = self._shorter
        vocab_size = self._size
        cache = self._compatible
        tokens = []
        position = 0
        end = len(word)
        token = longest_match[0]
        while position < end:
            if token is None:
                if not tokens:
                    raise ValueError(f"The vocabulary cannot spell {word!r}")
                position -= lengths[tokens[-1]]
                token = longest_prefix[tokens.pop()]
                continue
            is_compatible = (
                cache.get(tokens[-1] * vocab_size + token) if tokens else True
            )
            if is_compatible is None:
                if len(cache) >= _MAX_TABLE_PAIRS:
                    cache.clear()
                is_compatible = cache[tokens[-1] * vocab_size + token] = (
                    self._stay_apart(tokens[-1], token)
                )
            if is_compatible:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = longest_prefix[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes both tokens' merges in reverse rank order, checking that no rule would have applied
        across their boundary first.
        """
        rank = self._rank
        parts = self._parts
        sentinel_rank = 1 << 29
        rank_limit = sentinel_rank
        while (
            self._merge_rank.get(left * self._size + right, sentinel_rank) >= rank_limit
        ):
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], parts[left][1]
            elif rank[right] >= 0:
                # A rule applies left to right, so a merge across the boundary wins a rank tie.
                rank_limit = rank[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


class OffsetTableDecoder:
    """Decodes arrays of token ids by gathering from a single buffer of all token bytes."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        id_to_piece = {
            token: piece for piece, token in definition["model"]["vocab"].items()
        }
        id_to_piece |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        self._separator = b"" if definition["decoder"] else b" "
        to_bytes = raw_bytes if definition["decoder"] else str.encode
        self._unknown = max(id_to_piece) + 1
        entries = [
            (
                to_bytes(id_to_piece[token]) + self._separator
                if token in id_to_piece
                else b""
            )
            for token in range(self._unknown + 1)
        ]
        offsets = sizes_to_offsets(np.array([len(entry) for entry in entries]))
        self._table = unflatten_binary(
            offsets, np.frombuffer(b"".join(entries), np.uint8)
        )

    def __call__(self, id_arrays: pa.ListArray) -> pa.Array:
        ids = id_arrays.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        offsets, data = flatten_binary(self._table.take(ids))
        texts = unflatten_binary(
            offsets[sizes_to_offsets(id_arrays.value_lengths().to_numpy())], data
        )
        trimmed = (text.removesuffix(self._separator) for text in to_bytes_list(texts))
        return pa.array(
            [text.decode(errors="replace") for text in trimmed], pa.string()
        )


def _load_validated_definition(path: str) -> str:
    """Read the tokenizer JSON, rejecting settings that this encoder cannot reproduce exactly."""
    tokenizer_json = Path(path).read_text("utf-8")
    definition = json.loads(tokenizer_json)
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError(f"{path} is no byte-level BPE tokenizer")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(definition["normalizer"]),
    )
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name for name in token_flags if any(token[name] for token in added_tokens)
    ]
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        unsupported.append("its decoder")
    merges = list(enumerate(get_merge_pairs(model)))
    rank_by_piece = {"".join(pair): rank for rank, pair in merges}
    if any(
        rank_by_piece.get(piece, -1) > rank for rank, pair in merges for piece in pair
    ):
        unsupported.append("merges that precede those of their parts")
    if unsupported:
        raise ValueError(f"Not supported in {path}: {', '.join(unsupported)}")
    return tokenizer_json
