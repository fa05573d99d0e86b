"""Tokenise a corpus word by word, caching results so each distinct word is encoded once per task."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from assayer.llm.texts import to_bytes_list, unflatten_binary, flatten_binary

_MAX_CACHE_BYTES = 128 << 20
_ENTRY_OVERHEAD_BYTES = 150
# Split pattern used by word-level vocabularies. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Settings of tokenizer steps that never use context across the start of a whitespace run.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def can_split_on_whitespace(definition: dict) -> bool:
    """Return whether splitting text before whitespace is known to leave the token ids unchanged."""

    def flatten_steps(stage: dict | None) -> list[dict]:
        children = stage and (stage.get("normalizers") or stage.get("pretokenizers"))
        return (
            [s for child in children for s in flatten_steps(child)]
            if children
            else [stage] if stage else []
        )

    def matches_any(step: dict, allowed: Sequence[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in allowed)

    first, *rest = flatten_steps(definition["pre_tokenizer"]) or [{}]
    return (
        matches_any(first, _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in flatten_steps(definition["normalizer"]) + rest
        )
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )


class ChunkEncoder:
    """Encodes binary texts as arrays of token ids, calling ``encode`` only for uncached chunks.

    A chunk is a word with its leading whitespace if ``by_word`` is true, otherwise a whole text.
    """

    def __init__(
        self, encode: Callable[[Iterable[str]], Iterable[list[int]]], by_word: bool
    ):
        self._encode = encode
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        text_offsets, data = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = unflatten_binary(chunk_offsets, data).dictionary_encode()
        id_offsets, ids = flatten_binary(
            self._ids_of(to_bytes_list(chunks.dictionary)).take(chunks.indices)
        )
        offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def _ids_of(self, chunks: list[bytes]) -> pa.Array:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        misses = [chunk for chunk in chunks if chunk not in cache]
        encoded = self._encode(chunk.decode(errors="replace") for chunk in misses)
        cache.update(
            zip(misses, (array("i", ids).tobytes() for ids in encoded), strict=True)
        )
        self._known_bytes += _ENTRY_OVERHEAD_BYTES * len(misses) + 5 * sum(
            map(len, misses)
        )
        return pa.array([cache[chunk] for chunk in chunks], pa.large_binary())


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where ASCII whitespace follows a character known not to be whitespace."""
    space_offsets = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    lag1, lag2, lag3 = (data[np.maximum(space_offsets - lag, 0)] for lag in (1, 2, 3))
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three with E1, E2 or E3.
    return space_offsets[
        (lag1 > 0x20) & (lag2 != 0xC2) & ((lag3 < 0xE1) | (lag3 > 0xE3))
    ]
