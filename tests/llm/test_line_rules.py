from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from assayer.llm.line_rules import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
    line_failure_reason,
)
from tests.llm.corpus import EDGE_CASE_ROWS, WORD_PATTERN, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows


def compute_text_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_line_violation(line, rules=QualityRules()):
    """Return the rule that the line violates, or None, following the documented rules.

    Only supports the writing systems used in the sample documents.
    """
    menu_entries = regex.split(" [|>»›•·] ", line)
    is_menu = (
        len(menu_entries) > 2 and len(line) / len(menu_entries) < rules.menu_entry_chars
    )
    phrases = "|".join(rules.boilerplate_phrases)
    notice_pattern = rf"^\s*((©|\(c\)|copyright)\s*)+(19|20)\d\d\b|\b({phrases})\b"
    sentences = regex.split(r"(?<=[.!?]\s)", line)
    notice_chars = sum(
        len(sentence)
        for sentence in sentences
        if regex.search(notice_pattern, sentence.lower())
    )
    num_marks = sum(char in "#*$%&|<>!?" for char in line)
    has_terminal_punct = any(
        word.rstrip(")]}\"'»«“”’")[-1:] in set(".!?…")
        for word in WORD_PATTERN.findall(line)
    )
    if not WORD_PATTERN.search(line):
        return None
    if is_menu or regex.sub(r"^\W+|\W+$", "", line.lower()) in rules.navigation_labels:
        return "navigation"
    if notice_chars > rules.max_notice_share * len(line):
        return "boilerplate"
    return (
        None
        if has_terminal_punct and num_marks <= max(3, rules.max_mark_share * len(line))
        else "punctuation"
    )


def test_cleaning_and_filtering_match_reference(spark, medium_tables):
    docs_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    expected = []
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        lines, (num_words, *_, num_repeated) = (text or "").split(
            "\n"
        ), compute_text_metrics(text)
        valid_lines = [line for line in lines if not reference_line_violation(line)]
        total_chars, valid_chars = (
            sum(map(len, group)) for group in (lines, valid_lines)
        )
        is_kept = (
            num_words >= 50
            and 2 * num_repeated <= num_words
            and 10 * valid_chars >= 7 * total_chars
        )
        expected.append((doc_id, is_kept, "\n".join(valid_lines)))
    assert_same_rows(
        collect_sorted_rows(
            apply_quality_rules(docs_df), "doc_id", "kept", "clean_text"
        ),
        expected,
    )


def test_metrics_match_reference_on_edge_cases(odd_documents):
    result_df = apply_quality_rules(odd_documents)
    expected = [
        (doc_id, *compute_text_metrics(text), "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS, "`a.b`"), expected
    )
    assert [name for name in result_df.columns if name.lower() == "kept"] == ["kept"]
    assert collect_sorted_rows(
        result_df.filter("text IS NULL"), "kept", "clean_text"
    ) == [(False, "")]


def test_each_rule_removes_only_matching_lines(documents):
    body = generate_prose(7, 300)
    policy_mention = (
        f"{generate_prose(8, 40).replace(chr(10), ' ')} See the privacy policy."
    )
    lines = [
        "Home | News | Sport | Weather",
        "» Skip to content",
        body,
        "",
        "a heading without an end",
        "BUY!!! NOW!!! $$$ cheap.",
        '"A quoted sentence?"',
        "句号结束。",
        policy_mention,
        "© 2020 Some Firm. All Rights Reserved.",
    ]
    (row,) = apply_quality_rules(documents([(1, "\n".join(lines))])).collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.clean_text == "\n".join([body, "", *lines[6:9]])
    char_counts = [len(text.replace("\n", "")) for text in (row.clean_text, row.text)]
    assert row.lost_share == pytest.approx(1 - char_counts[0] / char_counts[1])
    assert row.kept


def test_failure_reasons_for_multilingual_lines_and_notices_of_any_length(documents):
    cookie_banner = (
        "This site uses cookies to make your visit better and to measure its audience. By going on "
        "you agree to that, as set out in our cookie policy. You can change your mind at any time "
        "in the settings, where all of our partners are listed."
    )
    expected_reasons = {
        "Sie sagte: „Das ist gut.“": None,
        "ሰላም ለዓለም ይሁን።": None,
        "วันนี้อากาศดีมากเราจึงออกไปเดินเล่นที่สวน": None,
        "หน้าแรก": "punctuation",
        "Copyright law changed in 1976.": None,
        "Alle Rechte vorbehalten.": "boilerplate",
        "TOUS DROITS RÉSERVÉS.": "boilerplate",
        "Copyright (c) 2020 Example Ltd.": "boilerplate",
        cookie_banner: "boilerplate",
        f"{'>' * 300} Home": "navigation",
    }
    actual_reasons = collect_sorted_rows(
        documents(enumerate(expected_reasons)), "text", line_failure_reason(col("text"))
    )
    assert dict(actual_reasons) == expected_reasons


def test_filtering_at_threshold_boundaries(documents):
    def make_sentence(num_words):
        return " ".join(f"w{i}" for i in range(num_words)) + "."

    valid_text = make_sentence(50)
    repeated_text = " ".join(f"r{i}" for i in range(25))
    expected_flags = {
        make_sentence(49): (True, False),
        valid_text: (False, True),
        f"{repeated_text} {repeated_text} {valid_text}": (False, True),
        f"{repeated_text} {repeated_text} {make_sentence(49)}": (True, False),
        f"{valid_text}\n{'x' * len(valid_text)}": (False, True),
        f"{valid_text}\n{'x' * len(valid_text)}x": (False, False),
    }
    result_df = apply_quality_rules(
        documents(enumerate(expected_flags)), QualityRules(max_lost_share=0.5)
    )
    actual_flags = [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "base_failed", "kept")
    ]
    assert actual_flags == list(expected_flags.values())


def test_plan_has_no_shuffle_or_python_udf(odd_documents, documents, capsys):
    apply_quality_rules(odd_documents).filter("kept").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert apply_quality_rules(documents([])).count() == 0
