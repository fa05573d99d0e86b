"""Dictionary-encode texts into blocks of word codes, and count n-grams keyed by those codes.

Each training word gets a unique code by exact match, and an n-gram key concatenates the codes of
its words. Distinct words or n-grams therefore never collide, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftright,
    substring,
    unhex,
)

from assayer.llm.lookups import (
    CELL_SCHEMA,
    cogroup_by_block,
    decode_cells,
    keys_to_arrow,
    pack_integers,
    encode_cells,
    unpack_integers,
)
from assayer.llm.texts import sizes_to_offsets, slice_by_bytes, split_words, utf8
from assayer.operators.ranking import with_row_number

START, END, UNKNOWN = 1, 2, 3
# Limits on word count and word size that cap the broadcast vocabulary at 22 MB, including codes.
COMMON_WORDS, COMMON_WORD_BYTES = 500_000, 32
BLOCK_BYTES = 8 << 20
TOKENS_PER_PARTITION = 1 << 21
KEY_BITS = 63


@dataclass(frozen=True)
class Spelling:
    """N-gram key encoding: packs ``bits``-bit codes into a long, or into bytes if they don't fit."""

    bits: int
    is_wide: bool

    @classmethod
    def of(cls, vocab_size: int, order: int) -> "Spelling":
        """Create the encoding for n-grams of up to ``order`` words, given the vocabulary size."""
        bits = (vocab_size + UNKNOWN).bit_length()
        return cls(bits, bits * order > KEY_BITS)

    @property
    def code_bytes(self) -> int:
        """The number of bytes per code in a wide (binary) key."""
        return -(-self.bits // 8)

    def keys(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Return the key of the n-gram that ends at each position."""
        if self.is_wide:
            codes = (
                codes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -self.code_bytes :]
            )
        lagged_codes = (np.roll(codes, lag, axis=0) for lag in reversed(range(order)))
        if self.is_wide:
            return (
                np.hstack(list(lagged_codes))
                .view(f"S{order * self.code_bytes}")
                .ravel()
            )
        return reduce(lambda acc, code: acc << self.bits | code, lagged_codes)

    def word_key(self, code: Column) -> Column:
        """Return the unigram key for a word code."""
        return (
            unhex(lpad(F.hex(code), 2 * self.code_bytes, "0")) if self.is_wide else code
        )

    def prefix(self, key: Column, order: int) -> Column:
        """Return the key of an n-gram without its last word."""
        if self.is_wide:
            return substring(key, 1, (order - 1) * self.code_bytes)
        return shiftright(key, self.bits)

    def suffix(self, key: Column, order: int) -> Column:
        """Return the key of an n-gram without its first word."""
        if self.is_wide:
            return substring(key, self.code_bytes + 1, (order - 1) * self.code_bytes)
        return key.bitwiseAND((1 << (order - 1) * self.bits) - 1)


def tokenise_into_blocks(
    docs: DataFrame, key: Column, text: str, is_training: Column
) -> DataFrame:
    """Tokenise whole texts into blocks, each with its distinct ``words`` and training ``counts``.

    For each text in order, ``data`` holds ``START``, the indices of its words in ``words`` (offset
    by ``UNKNOWN``), and ``END``. ASCII letters are lowercased.
    """
    training_flag = coalesce(is_training, lit(False)).alias("learns")
    texts = docs.select(key.alias("key"), utf8(text).alias("text"), training_flag)
    blocks = texts.mapInArrow(
        _tokenise_batches,
        f"""keys ARRAY<{texts.dtypes[0][1]}>, learns ARRAY<BOOLEAN>, size BIGINT, data BINARY,
            words ARRAY<BINARY>, counts ARRAY<BIGINT>""",
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``code``. The empty word denotes ``END``.

    More frequent words get smaller codes, which take fewer bytes in a block.
    """
    end_counts = blocks.selectExpr(
        "X'' AS word", "BIGINT(size(array_remove(learns, false))) AS count"
    )
    block_counts = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    ).union(end_counts)
    word_counts = (
        block_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    ranked = with_row_number(word_counts, [desc("count"), "word"], name="rank")
    return ranked.selectExpr(
        "word", "count", f"if(word = X'', {END}, rank + {UNKNOWN}L) AS code"
    )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Re-encode ``data`` from :func:`tokenise_into_blocks` with :func:`build_vocabulary` codes.

    The most frequent words are broadcast. The rest are resolved by a join, with one row per
    distinct word in each block.
    """
    is_common = (
        f"code <= {COMMON_WORDS + UNKNOWN} AND length(word) <= {COMMON_WORD_BYTES}"
    )
    common_table = vocabulary.filter(is_common).select("word", "code").toArrow()
    common = blocks.sparkSession.sparkContext.broadcast(common_table.combine_chunks())
    rare_words = blocks.select("block", "words").mapInArrow(
        partial(_extract_rare_words, common=common),
        "block BIGINT, place BIGINT, word BINARY",
    )
    rare_codes = rare_words.join(
        vocabulary.filter(f"NOT ({is_common})").hint("merge"), "word"
    )
    output_schema = blocks.drop("words", "counts").schema
    cogrouped = cogroup_by_block(
        blocks.drop("counts"), rare_codes.select("block", "place", "code")
    )
    return cogrouped.applyInArrow(partial(_encode_block, common), output_schema)


def count_ngrams(
    blocks: DataFrame, order: int, encoding: Spelling, num_tokens: int
) -> DataFrame:
    """Return the ``key`` and ``count`` of each n-gram in the training texts of encoded blocks.

    Most n-grams occur once, so map-side aggregation with one row per n-gram would barely reduce the
    shuffle. Instead, each block packs its counts into one row per hash partition. The total token
    count, ``num_tokens``, determines the number of partitions.
    """
    num_partitions = num_tokens // TOKENS_PER_PARTITION + 1

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_training, data in zip(batch["learns"], batch["data"], strict=True):
                codes = unpack_integers(data.as_py())
                is_start = codes == START
                is_counted = is_training.values.to_numpy(zero_copy_only=False)[
                    is_start.cumsum() - 1
                ]
                for lag in range(order - 1):
                    is_counted &= ~np.roll(is_start, lag)
                ngram_keys = encoding.keys(codes, order)[is_counted]
                keys, counts = np.unique(ngram_keys, return_counts=True)
                yield encode_cells(keys, counts[:, None], num_partitions)

    def merge_counts(cells: pa.Table) -> pa.Table:
        keys, counts = decode_cells(cells, encoding.is_wide)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        totals = np.add.reduceat(counts[sort_order, 0], group_starts)
        return pa.table({"key": keys_to_arrow(keys[group_starts]), "count": totals})

    cells = (
        blocks.select("learns", "data")
        .mapInArrow(count_per_block, CELL_SCHEMA)
        .repartitionById(num_partitions, "part")
    )
    key_type = "BINARY" if encoding.is_wide else "BIGINT"
    return cells.groupBy("part").applyInArrow(
        merge_counts, f"key {key_type}, count BIGINT"
    )


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], BLOCK_BYTES):
            yield _tokenise_block(batch[rows])


def _tokenise_block(block: pa.RecordBatch) -> pa.RecordBatch:
    def wrap_in_list(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    distinct_words, indices, words_per_text = split_words(
        block["text"], lower_case=True
    )
    training_indices = indices[
        block["learns"].to_numpy(zero_copy_only=False).repeat(words_per_text)
    ]
    boundaries = sizes_to_offsets(words_per_text).repeat(2)[1:-1]
    local_codes = np.insert(
        indices + np.int64(UNKNOWN), boundaries, np.tile([START, END], len(block))
    )
    size = np.array([len(local_codes)])
    columns = {
        "keys": wrap_in_list(block["key"]),
        "learns": wrap_in_list(block["learns"]),
        "size": size,
        "data": pack_integers(local_codes, size),
        "words": wrap_in_list(distinct_words),
        "counts": wrap_in_list(
            pa.array(np.bincount(training_indices, minlength=len(distinct_words)))
        ),
    }
    return pa.record_batch(columns)


def _lookup_common_codes(words: pa.Array, common: pa.Table) -> np.ndarray:
    indices = pc.index_in(words, value_set=common["word"])
    return common["code"].take(indices).fill_null(UNKNOWN).to_numpy()


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, words in zip(batch["block"], batch["words"], strict=True):
            indices = np.flatnonzero(
                _lookup_common_codes(words.values, common.value) == UNKNOWN
            )
            columns = {
                "block": np.full(len(indices), block_id.as_py()),
                "place": indices,
            }
            yield pa.record_batch(columns | {"word": words.values.take(indices)})


def _encode_block(common: Broadcast, block: pa.Table, found: pa.Table) -> pa.Table:
    codes = np.append(
        np.arange(UNKNOWN), _lookup_common_codes(block["words"][0].values, common.value)
    )
    codes[found["place"].to_numpy() + UNKNOWN] = found["code"].to_numpy()
    data = pack_integers(
        codes[unpack_integers(block["data"][0].as_py())], block["size"].to_numpy()
    )
    return block.drop_columns(["words", "data"]).append_column("data", data)
