"""Predefined jobs over the ``documents``, ``labels``, ``pages`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from assayer.execution import make_unique_path, repartition_if_small
from assayer.llm.bpe import decode_ids, encode_texts
from assayer.llm.chunks import resolve_tokenizer_path
from assayer.llm.classifier import QualityClassifier, fit_quality_classifier
from assayer.llm.frames import repartition_to_all_cores
from assayer.llm.katz import fit_and_score
from assayer.llm.lexical_search import search_documents
from assayer.llm.line_rules import apply_quality_rules
from assayer.llm.packing import PLACEMENT_COLUMNS, tokenise_into_pieces, pack_pieces
from assayer.llm.periodic_runs import find_periodic_runs
from assayer.llm.pii import BASE_KINDS, find_pii
from assayer.llm.sharding import (
    assign_shards,
    add_shard,
    build_uniform_layout,
    shard_for_key,
)
from assayer.llm.simhash import find_near_duplicate_groups
from assayer.llm.substrings import remove_duplicate_spans
from assayer.llm.texts import normalize_whitespace, utf8
from assayer.llm.warc import read_archives, write_archives

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
}
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SEQUENCE_TOKENS, END_ID = 1024, 2
NUM_SHARDS = 8
MIN_REPEAT_WORDS = 35
MATCHES_PER_ITEM = 10


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def is_held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents as held out from training, based only on ``doc_id``."""
    return crc32(utf8(col("doc_id").cast("string"))) % folds == 2


def train_quality_model(docs: DataFrame, tables_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the ``labels`` table, holding out a quarter for evaluation."""
    labels = read_corpus_table(docs.sparkSession, tables_dir, "labels")
    return fit_quality_classifier(docs, labels.filter(~is_held_out(4)))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into byte-level BPE pieces that fit in a sequence, each with a checksum."""
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenise_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of each document and flag those held out from training."""
    model = train_quality_model(
        read_corpus_table(spark, tables_dir, "documents"), tables_dir
    )
    return model.transform(_read_texts(spark, tables_dir), QUALITY_THRESHOLD).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        "predicted",
        size("attention").alias("n_passages"),
        (array_position("attention", array_max("attention")) - 1).alias(
            "decisive_passage"
        ),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, tables_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read back the record metadata."""
    archive_dir = f"{output_dir or make_unique_path(spark, 'pages')}/archives"
    write_archives(read_corpus_table(spark, tables_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return the placement of each piece."""
    pieces = build_training_pieces(_read_texts(spark, tables_dir), tokenizer_dir)
    packed = pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", *PLACEMENT_COLUMNS
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to eight shards and show which would move to a ninth in a new region."""
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id",
        (octet_length(utf8("text")).cast("long") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    layout = build_uniform_layout(NUM_SHARDS)
    return assign_shards(docs, layout).select(
        *docs.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", add_shard(layout)).alias("grown_shard"),
        "region",
        "rack",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a Katz bigram model trained on six sevenths of the corpus."""
    model, scores = fit_and_score(
        _read_texts(spark, tables_dir), ~is_held_out(7), order=2
    )
    return scores.select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the word-level vocabulary and hash both outputs."""
    tokenizer = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded = encode_texts(_read_texts(spark, tables_dir), tokenizer).drop("text")
    return decode_ids(encoded, tokenizer).selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report PII counts and offsets for each document without exposing the matched values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(_read_texts(spark, tables_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what line-level cleaning removes from each document and whether the rest is kept."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(repartition_to_all_cores(docs)).drop(
        "text", "clean_text"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 35 words and hash the remaining text."""
    return remove_duplicate_spans(
        _read_texts(spark, tables_dir), MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("kept_text"), 256).alias("kept_sha256"),
        size("repeats").alias("n_spans"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, to help detect contamination."""
    items = read_corpus_table(spark, tables_dir, "benchmark")
    return search_documents(_read_texts(spark, tables_dir), items, MATCHES_PER_ITEM)


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run and checksums."""
    format_runs_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    # Runs are sorted by start and period, so ties resolve to the first in that order.
    most_repeated_sql = """reduce(runs, get(runs, 0), (best, run) ->
        IF(run.length * best.period > best.length * run.period, run, best))"""
    runs_df = find_periodic_runs(docs).withColumn("strongest", expr(most_repeated_sql))
    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        sha2(array_join(expr(format_runs_sql), ""), 256).alias("runs_sha256"),
        sha2(normalize_whitespace("collapsed_text"), 256).alias("collapsed_sha256"),
    )


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
