"""From raw documents to packed training sequences: filter, clean, deduplicate, redact, pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, whatever their names. Null text is treated as
empty, null and duplicate ids are passed through, and empty input is supported. Text is never
truncated, regardless of length.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from assayer.execution import make_unique_path, repartition_if_small
from assayer.llm import jobs
from assayer.llm.frames import repartition_to_all_cores, materialize_parquet
from assayer.llm.line_rules import apply_quality_rules
from assayer.llm.packing import pack_pieces
from assayer.llm.pii import redact_pii
from assayer.llm.simhash import drop_near_duplicates
from assayer.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    If no documents are labelled, the model cannot be trained and the input is returned unchanged.
    """
    model = jobs.train_quality_model(docs, sf_dir)
    if not model.is_trained:
        return docs
    scored_df = model.transform(
        _pack_row(repartition_if_small(docs)), jobs.QUALITY_THRESHOLD
    )
    return scored_df.filter("predicted = 1").select("row.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    checked_df = apply_quality_rules(_pack_row(repartition_to_all_cores(docs)))
    return _replace_text(checked_df.filter("kept"), col("clean_text"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, without dropping any documents."""
    return _replace_text(redact_pii(_pack_row(docs)), col("redacted_text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each piece's token ids and sequence position."""
    packed_df = pack_pieces(jobs.build_training_pieces(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.selectExpr("* EXCEPT (token_ids)", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet to ``output_dir`` (by default a new directory under
    ``spark.checkpoint.dir``) and read back as the next stage's input.
    """
    base_dir = output_dir or make_unique_path(spark, "pipeline")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so operators cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")


def _replace_text(nested_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct with the new text, recomputing ``n_chars`` where it changed."""
    row = col("row")
    row_schema = nested_df.schema["row"].dataType
    updated_row = row.withField("text", new_text)
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length(new_text).cast(row_schema["n_chars"].dataType)
        )
    output_row = when(new_text != row["text"], updated_row).otherwise(row)
    return nested_df.select(inline(array(output_row)))


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables_dir, args.output_dir)


if __name__ == "__main__":
    main()
