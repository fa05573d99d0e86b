"""Prepare text corpora for language-model training: filter, deduplicate, redact, score and pack.

All operators in this package follow these conventions:

- Null text is treated as empty. A word is a run of characters other than ASCII whitespace.
- Texts are never truncated. A task holds a few megabytes of text at a time, or one larger document.
- Null and duplicate ids are passed through like any other, so every input row gets its own result.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite input columns with the same names and preserve all others.
  Operators that return a new table ignore any columns not specified as inputs.
"""
