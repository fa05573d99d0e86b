"""Delimited text I/O: CSV with headers, headerless whitespace-padded text, and prediction files."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from assayer.functions.sql import quoted, quote_identifiers, sql_list, sql_literal
from assayer.functions.strings import regex_quote
from assayer.operators.columns import ValidationResult, derive_columns, validate_rows
from assayer.sources.records import read_records

# Regex a field must match to be parsed as each numeric type, narrowest type first.
_NUMBER_PATTERNS = {
    IntegerType(): r"^-?[0-9]{1,9}\z",
    LongType(): r"^-?[0-9]{1,18}\z",
    DoubleType(): r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z",
}
_PADDING_CHARS = " \t"


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    na_values: Sequence[str] = ("", "NA"),
    schema: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files with a header row, treating any of ``na_values`` as null.

    Quotes are escaped by doubling. Without a ``schema``, an extra scan infers an integer, double or
    string type for each column. With one, a mismatched header or value fails the job. Set
    ``multiline`` if quoted fields may contain line breaks; the files are then read with
    :func:`read_numbered_csv`.
    """
    if multiline:
        numbered_df = read_numbered_csv(
            spark, path, sep, na_values, schema, places=("_file", "_no")
        )
        return numbered_df.drop("_file", "_no")
    reader = spark.read.options(
        header=True, sep=sep, escape='"', mode="FAILFAST", enforceSchema=False
    )
    declared_schema = StructType.fromDDL(schema) if schema else None
    if declared_schema:
        reader = reader.schema(
            ", ".join(
                f"{name} STRING" for name in quote_identifiers(declared_schema.names)
            )
        )
    raw_df = reader.csv(path)
    return _apply_schema(raw_df, raw_df.columns, na_values, declared_schema)


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    na_values: Sequence[str] = ("", "NA"),
    schema: str | None = None,
    piece_bytes: int | None = None,
    places: tuple[str, str] = ("file", "record_no"),
) -> DataFrame:
    """Read multiline CSV like :func:`read_csv`, adding the source file and 1-based record number.

    Even a single file is read in parallel; see :func:`assayer.sources.records.read_records`.
    String values are preserved exactly. A stray quote or wrong field count fails the job with the
    record's location. ``places`` names the two added columns.
    """
    headers, data_records = read_records(spark, path, piece_bytes)
    declared_schema = StructType.fromDDL(schema) if schema else None
    names = declared_schema.names if declared_schema else None
    for (header,) in headers.select("record").distinct().toLocalIterator():
        (header_names,) = csv.reader([header], delimiter=sep)
        names = names or header_names
        if [header_name.lower() for header_name in header_names] != [
            name.lower() for name in names
        ]:
            raise ValueError(
                f"The CSV header {header_names} does not name the columns {names}"
            )
    if not names:
        raise ValueError(f"There is no CSV header under {path}")

    sep_pattern = regex_quote(sep)
    field_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{sep_pattern}]*+)'
    record_pattern = sql_literal(
        rf"^{field_pattern}(?:{sep_pattern}{field_pattern}){{{len(names) - 1}}}+\z"
    )
    extract_expr = f"regexp_extract_all(record || {sql_literal(sep)}, {sql_literal(f'({field_pattern}){sep_pattern}')})"
    unquote_expr = (
        """IF(startswith(x, '"'), replace(substr(x, 2, length(x) - 2), '""', '"'), x)"""
    )
    error_expr = (
        "raise_error(concat('Record ', record_no, ' of ', file, ' is malformed'))"
    )
    fields_expr = f"IF(record RLIKE {record_pattern}, transform({extract_expr}, x -> {unquote_expr}), {error_expr})"
    # The explode() generator stops Spark from re-parsing the record for every output column.
    parsed_df = data_records.selectExpr(
        "file", "record_no", f"explode(array({fields_expr})) AS fields"
    )
    raw_df = parsed_df.selectExpr(
        *(f"fields[{i}]" for i in range(len(names))), "file", "record_no"
    )
    return _apply_schema(
        raw_df.toDF(*names, *places), names, na_values, declared_schema
    )


def infer_types(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that fits each string column. All-null columns remain strings."""
    candidate_types = [IntegerType(), LongType(), DoubleType(), StringType()]
    integer_pattern = sql_literal(r"^-?[0-9]+\z")
    double_pattern = sql_literal(_NUMBER_PATTERNS[DoubleType()])
    type_index_exprs = [
        f"""max(CASE
            WHEN {c} RLIKE {integer_pattern}
                THEN INT(try_cast({c} AS INT) IS NULL) + INT(try_cast({c} AS BIGINT) IS NULL)
            WHEN {c} RLIKE {double_pattern} THEN 2
            WHEN {c} IS NOT NULL THEN 3 END)"""
        for c in quote_identifiers(raw_df.columns)
    ]
    inferred = zip(
        raw_df.columns, raw_df.selectExpr(*type_index_exprs).first(), strict=True
    )
    return StructType(
        [
            StructField(c, candidate_types[-1 if type_index is None else type_index])
            for c, type_index in inferred
        ]
    )


def parse_lines(
    lines: DataFrame,
    text_col: str,
    schema: str,
    sep: str = ",",
    na_values: Sequence[str] = ("", "?", "NA"),
    strict: bool = False,
) -> ValidationResult:
    """Parse the unquoted, whitespace-padded lines in ``text_col`` into the fields of ``schema``.

    A line is valid if its field count matches the schema and every numeric field is a number or
    null. Invalid lines are quarantined unchanged with a reason, or fail the job if ``strict``.
    Other columns of ``lines``, such as a line number, are passed through.
    """
    fields = StructType.fromDDL(schema)
    line_col = quoted(text_col)
    value_exprs = [
        f"IF(get(_pieces, {i}) IN ({sql_list(na_values)}), NULL, get(_pieces, {i})) AS {name}"
        for i, name in enumerate(quote_identifiers(fields.names))
    ]
    pad = _PADDING_CHARS.replace(sep, "")
    # The lookbehind ensures each run of padding is tried only once, regardless of its length.
    sep_pattern = sql_literal(
        f"(?:[{pad}](?<![{pad}]{{2}})[{pad}]*+)?{regex_quote(sep)}[{pad}]*+"
    )
    split_df = lines.selectExpr(
        "*", f"split(btrim({line_col}, '{pad}'), {sep_pattern}) AS _pieces"
    )
    # The inline() generator blocks predicate pushdown, which would re-split the line per filter.
    parsed_df = split_df.selectExpr(
        *quote_identifiers(lines.columns),
        f"inline(array(struct(size(_pieces) AS _count, {', '.join(value_exprs)})))",
    )
    error_conditions = {
        "empty line": f"coalesce({line_col}, '') = ''",
        "too few fields": f"_count < {len(fields)}",
        "too many fields": f"_count > {len(fields)}",
    }
    for field in fields:
        if pattern := _NUMBER_PATTERNS.get(field.dataType):
            reason = f"{field.name} is not a valid {field.dataType.simpleString()}"
            error_conditions[reason] = (
                f"{quoted(field.name)} NOT RLIKE {sql_literal(pattern)}"
            )
    if strict:
        error_conditions = {
            message: f"IF({condition}, raise_error(concat_ws(': ', {sql_literal(message)}, {line_col})), FALSE)"
            for message, condition in error_conditions.items()
        }
    valid_df, quarantined_df = validate_rows(parsed_df, error_conditions)
    passthrough_cols = quote_identifiers(
        name for name in lines.columns if name != text_col
    )
    return ValidationResult(
        valid_df.selectExpr(*passthrough_cols, *map(_cast_sql, fields)),
        quarantined_df.select(*quote_identifiers(lines.columns), "reason"),
    )


def read_headerless(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    na_values: Sequence[str] = ("", "?", "NA"),
) -> DataFrame:
    """Read headerless text with :func:`parse_lines`. Skip blank lines; fail on malformed ones."""
    lines = spark.read.text(path).toDF("_line").filter("trim(_line) <> ''")
    return parse_lines(lines, "_line", schema, sep, na_values, strict=True).valid


def write_predictions(df: DataFrame, path: str, key: str, prediction: str) -> None:
    """Write only the key and prediction columns to a new directory as CSV with a header row."""
    df.select(quoted(key), quoted(prediction)).write.csv(path, header=True, escape='"')


def _apply_schema(
    raw_df: DataFrame,
    names: Sequence[str],
    na_values: Sequence[str],
    declared_schema: StructType | None,
) -> DataFrame:
    """Replace ``na_values`` with null in the leading columns ``names``, then cast those columns."""
    if na_values:
        null_template = "IF({0} IN ({1}), NULL, {0})"
        raw_df = derive_columns(
            raw_df,
            **{x: null_template.format(quoted(x), sql_list(na_values)) for x in names},
        )
    fields = declared_schema or infer_types(raw_df.select(*quote_identifiers(names)))
    return raw_df.selectExpr(
        *map(_cast_sql, fields), *quote_identifiers(raw_df.columns[len(names) :])
    )


def _cast_sql(field: StructField) -> str:
    return f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
