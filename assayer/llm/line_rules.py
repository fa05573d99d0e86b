"""Line-level quality filtering: drop failing lines and reject documents that lose too much text.

Runs as a single projection of built-in functions, with no shuffle and no Python on the executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from assayer.functions.sql import ColumnOrName
from assayer.llm.frames import with_struct_fields
from assayer.llm.texts import null_to_empty

LINE_FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Web page navigation labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases from legal notices, consent banners and placeholders (English, French, German, Spanish).
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "mentions légales",
    "politique de confidentialité",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "aviso legal",
    "política de privacidad",
    "todos los derechos reservados",
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = r"#*$%&|<>"
# Sentence terminators. The first group must be followed by whitespace or the end of the line,
# after any closing quotes and brackets; the second group matches anywhere.
_SENTENCE_END_PATTERN = (
    r"""[.!?…؟۔։][\p{Pe}\p{Pf}\p{Pi}"']*+(?:\s|\z)|[।॥།။።፧។。！？｡]"""
)
# Thai and Lao separate sentences with only a space, so a long unbroken run counts as a sentence.
_UNPUNCTUATED_SENTENCE_PATTERN = r"[\u0E00-\u0EFF]{20}"
_COPYRIGHT_PATTERN = r"(?i)\A\s*+(?:(?:©|\(c\)|copyright)\s*+){1,3}(?:19|20)[0-9]{2}\b"
_MENU_SEPARATOR_PATTERN = r" [|>»›•·] "
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level quality checks.

    A line fails with the first matching reason below. Blank lines never fail.

    - ``navigation``: the line is one of ``navigation_labels``, or a menu of three or more entries
      whose average length is below ``menu_entry_chars``.
    - ``boilerplate``: notices make up more than ``max_notice_share`` of the line. A notice is a
      sentence that contains one of ``boilerplate_phrases`` or starts with a copyright mark and a
      year. This drops banners of any length but keeps paragraphs that only mention a phrase.
    - ``punctuation``: the line has no sentence terminator (unless its script uses none), or it has
      more than three symbols, exclamation marks and question marks, which together make up more
      than ``max_mark_share`` of it.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. It is also rejected if failed
    lines account for more than ``max_lost_share`` of its characters, excluding newlines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_mark_share: float = 0.15
    menu_entry_chars: int = 30
    max_notice_share: float = 0.25
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and pass/fail flags to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: see
      :func:`compute_text_metrics`. ``base_failed`` is derived from these metrics.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: the number of failed
      lines per reason.
    - ``clean_text``: the remaining lines, unchanged.
    - ``lost_share``: the fraction of characters removed.
    - ``kept``: whether the base rules pass and ``lost_share`` is within the limit.

    A null or empty text gets zero counts and is not kept. Long texts are never truncated. Rows are
    evaluated independently, so duplicates get the same result. Input columns with these names are
    overwritten.
    """

    def evaluate_document(metrics: Column, lines: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        valid_lines = F.filter(lines, lambda line: line["fault"].isNull())
        total_chars, valid_chars = (
            F.length(array_join(arr["text"], "")) for arr in (lines, valid_lines)
        )
        removed_ratio = (total_chars - valid_chars) / greatest(total_chars, lit(1))
        columns = {
            **{name: metrics[name] for name in METRIC_COLUMNS},
            "base_failed": failed,
            "kept": ~failed & (removed_ratio <= rules.max_lost_share),
            **{
                f"n_{reason}_lines": _count_equal(lines["fault"], reason)
                for reason in LINE_FAILURE_REASONS
            },
            "lost_share": removed_ratio,
            "clean_text": array_join(valid_lines["text"], "\n"),
        }
        return struct(*(column.alias(name) for name, column in columns.items()))

    labelled_lines = transform(
        split(null_to_empty(text), "\n"),
        lambda line: struct(
            line.alias("text"), line_failure_reason(line, rules).alias("fault")
        ),
    )
    result = _let(
        compute_text_metrics(text),
        lambda metrics: _let(
            labelled_lines, lambda lines: evaluate_document(metrics, lines)
        ),
    )
    return with_struct_fields(docs, result)


def line_failure_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""
    navigation_pattern = (
        rf"(?iU)\A\W*+(?:{_alternation_pattern(rules.navigation_labels)})\W*\z"
    )
    has_sentence = line.rlike(_SENTENCE_END_PATTERN) | line.rlike(
        _UNPUNCTUATED_SENTENCE_PATTERN
    )

    def classify_line(length: Column) -> Column:
        boilerplate_chars = _count_boilerplate_chars(line, rules.boilerplate_phrases)
        n_entries = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1
        is_menu = n_entries > greatest(lit(2), length / rules.menu_entry_chars)
        n_marks = _count_chars(line, f"{_SYMBOLS}!?")
        is_noisy = n_marks > greatest(lit(3), length * rules.max_mark_share)
        return (
            when(~line.rlike(f"[^{_WHITESPACE_CHARS}]"), None)
            .when(line.rlike(navigation_pattern) | is_menu, "navigation")
            .when(boilerplate_chars > length * rules.max_notice_share, "boilerplate")
            .when(~has_sentence | is_noisy, "punctuation")
        )

    return _let(F.length(line), classify_line)


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of metrics computed over the full text.

    - ``n_words``: the number of words.
    - ``word_chars``: the number of code points in those words.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_metrics(words: Column) -> Column:
        counts = (
            size(words),
            F.length(array_join(words, "")),
            _count_chars(text, _SYMBOLS),
            _let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            when(size(words) > _WINDOW_WORDS, _count_repeated_words(words)).otherwise(
                0
            ),
        )
        named_counts = zip(METRIC_COLUMNS, counts, strict=True)
        return struct(*(count.cast("long").alias(name) for name, count in named_counts))

    return _let(array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), ""), build_metrics)


def _count_boilerplate_chars(line: Column, phrases: tuple[str, ...]) -> Column:
    """Count the characters in the line's boilerplate sentences.

    Few lines contain a phrase, so a much cheaper substring search runs before the full regex.
    """
    pattern = rf"{_COPYRIGHT_PATTERN}|(?U)\b(?:{_alternation_pattern(phrases)})\b"
    sentences = split(line, r"(?<=[.!?]\s)")
    boilerplate = array_join(
        F.filter(sentences, lambda sentence: sentence.rlike(pattern)), ""
    )

    def has_phrase(lower_line: Column) -> Column:
        return reduce(
            or_, (lower_line.contains(x.lower()) for x in phrases), lit(False)
        )

    is_candidate = _let(lower(line), has_phrase) | line.rlike(_COPYRIGHT_PATTERN)
    return when(is_candidate, F.length(boilerplate)).otherwise(0)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Duplicates are found by sorting: first by hash as a cheap prefilter, then by exact text.
    """

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + i] for i in range(_WINDOW_WORDS)))
        return shiftleft(ngram_hash.cast("long"), 32) + start

    def to_ngram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram = concat_ws(" ", *(words[start + i] for i in range(_WINDOW_WORDS)))
        return struct(ngram.alias("text"), start.alias("start"))

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _filter_duplicated(
        transform(starts, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    repeated = _filter_duplicated(
        transform(candidates, to_ngram_struct), lambda x: x["text"]
    )
    covered_positions = transform(
        repeated["start"],
        lambda start: array(*(start + i for i in range(_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting items must also sort their keys."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return _let(sort_array(items), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation in lambdas."""
    return transform(array(value), body)[0]


def _count_chars(text: Column, ascii_chars: str) -> Column:
    return octet_length(text) - octet_length(
        regexp_replace(text, f"[{ascii_chars}]+", "")
    )


def _count_equal(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
