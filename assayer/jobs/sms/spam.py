"""Naive Bayes spam filter: training, evaluation, persistence and streaming inference."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayer.execution import collect_bounded, pinned, run_concurrently
from assayer.jobs.sms.terms import IS_LABELLED, clean_messages, read_stop_words
from assayer.models.text_bayes import TextBayes, fit_text_naive_bayes
from assayer.operators.aggregates import class_proportions
from assayer.operators.metrics import classification_report, confusion_counts
from assayer.operators.sampling import ordered_split
from assayer.outputs import JobOutput
from assayer.sources.literals import from_rows
from assayer.sources.rules import MAX_RULES
from assayer.sources.tables import SCHEMAS, read_table
from assayer.streaming.files import read_file_stream
from assayer.streaming.merge import start_merge

# Fraction of labelled messages used for training, taken from the start in id order.
TRAIN_FRACTION = Fraction(4169, 5559)
VOCABULARY_MIN_COUNT = 5
LAPLACE_VALUES = (0, 1)


class SpamFilter:
    """Holds the labelled messages with their ``split`` and the model fitted on the training set."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        labelled_df = read_table(spark, tables_dir, "sms_messages").filter(IS_LABELLED)
        self.messages, self.stop_words = run_concurrently(
            spark,
            lambda: ordered_split(labelled_df, "message_id", TRAIN_FRACTION),
            lambda: read_stop_words(spark, tables_dir),
        )
        self.model = fit_text_naive_bayes(
            self._cleaned("train"),
            "message_id",
            "msg_type",
            "clean_text",
            VOCABULARY_MIN_COUNT,
        )

    def test_predictions(self) -> DataFrame:
        """Return predictions for the test set, with and without Laplace smoothing."""
        scorer = self.model.scorer(LAPLACE_VALUES)
        scored_df = scorer.transform(
            self._cleaned("test"), ["message_id", "msg_type"], "clean_text"
        )
        return scored_df.selectExpr(
            "laplace", "message_id", "msg_type AS actual", "predicted", "probability"
        )

    def save(self, path: str) -> None:
        """Save the model and stop words to a new directory for :func:`start_spam_scoring`."""
        spark = self.messages.sparkSession
        stop_words_df = from_rows(
            spark, [(word,) for word in self.stop_words], "word STRING"
        )
        run_concurrently(
            spark,
            lambda: self.model.save(path),
            lambda: stop_words_df.write.parquet(f"{path}/stop_words"),
        )

    def _cleaned(self, split: str) -> DataFrame:
        return clean_messages(
            self.messages.filter(f"split = '{split}'"), self.stop_words
        )


def start_spam_scoring(
    spark: SparkSession,
    model_path: str,
    inbox: str,
    output_path: str,
    checkpoint: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Start a streaming query that appends one prediction per incoming message.

    Messages are scored with the saved model, using Laplace smoothing.
    """
    rows = collect_bounded(
        spark.read.parquet(f"{model_path}/stop_words"), MAX_RULES, "stop words"
    )
    stop_words = [row.word for row in rows]
    scorer = TextBayes.load(spark, model_path).scorer([1])

    def score_batch(batch_df: DataFrame) -> DataFrame:
        cleaned_df = clean_messages(batch_df, stop_words)
        return scorer.transform(cleaned_df, ["message_id"], "clean_text").drop(
            "laplace"
        )

    stream_df = read_file_stream(spark, inbox, SCHEMAS["sms_messages"])
    return start_merge(
        stream_df, output_path, "message_id", checkpoint, until_caught_up, score_batch
    )


def sms_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the frequent terms in the training set with their document frequency per class."""
    model = SpamFilter(spark, tables_dir).model
    count_exprs = {
        name: f"documents[{index}]" for index, name in enumerate(model.class_rows)
    }
    return model.vocabulary.selectExpr(
        "term",
        "total",
        *(
            f"{count_exprs.get(name, '0L')} AS {name}_messages"
            for name in ("ham", "spam")
        ),
    )


def sms_spam_filter(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test messages from raw text, with and without Laplace smoothing."""
    spam_filter = SpamFilter(spark, tables_dir)
    predictions_df = pinned(spam_filter.test_predictions())
    with JobOutput(spark, "sms_spam_filter", output_dir) as output:
        output.report(
            class_shares=class_proportions(spam_filter.messages, "msg_type", ["split"]),
            confusion=confusion_counts(
                predictions_df, "actual", "predicted", ["laplace"]
            ),
        )
    return predictions_df


def sms_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with macro and weighted averages."""
    predictions_df = SpamFilter(spark, tables_dir).test_predictions()
    return classification_report(predictions_df, "actual", "predicted", ["laplace"])
