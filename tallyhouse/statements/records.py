"""Parse statement lines into typed records and tag invalid records with a rejection reason.

Line 1 of a file is the header; all other non-empty lines are records. A field either contains no quotes or commas,
or is fully enclosed in double quotes with inner quotes doubled. Whitespace is not trimmed, empty and missing fields
are null, and extra fields are ignored. A record is valid if its quoting is well formed and each non-null field matches
its declared type. Spark's CSV parser is too permissive for financial data (it reads `1,000.00` and `1e3` as amounts
and accepts stray quotes), so the format is validated with built-in expressions instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    length,
    substr,
    substring_index,
    try_to_date,
)

from tallyhouse.functions.money import AMOUNT
from tallyhouse.operators.reuse import cached
from tallyhouse.sources.feeds import read_statement_lines
from tallyhouse.sources.statement_files import file_day

# The declared schema of a statement file, in file order.
FILE_SCHEMA = {
    "row_number": "string",
    "transaction_date": "timestamp_ntz",
    "cod_account_number": "bigint",
    "narration": "string",
    "value_date": "date",
    "cheque_number": "string",
    "drcr_flag": "string",
    "amount": AMOUNT,
    "date_post": "date",
    "running_balance": AMOUNT,
    "urn": "string",
    "bank_reference_number": "string",
}
# Column names for the first four '/'-delimited parts of a narration.
NARRATION_PIECES = ("txns_id", "rrn_num", "mobile_num", "aggent_id")

FIELDS = tuple(name for name in FILE_SCHEMA if name != "row_number")
LOG_COLUMNS = (*FIELDS, *NARRATION_PIECES)
REJECT_COLUMNS = ("file_path", "line_no", "line", "reason")
IS_RECORD = "line_no <> 1 AND line <> ''"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}",
    "date": f"{_DATE_PATTERN}( {_TIME_PATTERN})?",
    "bigint": "[0-9]{1,18}",
    AMOUNT: "-?[0-9]{1,16}([.][0-9]{1,2})?",
}
# Possessive quantifiers keep matching linear-time and non-recursive, regardless of line length.
_CSV_FIELD_PATTERN = '(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_records(
    lines: DataFrame, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse `lines` into one row per record, with the input columns, `file_day`, the log columns and `reason`.

    `reason` is null for valid records; otherwise it is 'quoting' or the name of the first invalid field. `repairs`
    maps a field name to an expression that rewrites its raw text before validation.
    """
    return parse_lines(lines.where(IS_RECORD), repairs)


def parse_lines(
    lines: DataFrame, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse `lines` like `parse_records`, but keep headers and empty lines."""
    raw_fields = _extract_raw_fields(lines)
    if repairs:
        raw_fields = raw_fields.withColumns(dict(repairs))

    cast_cols = [name for name in FIELDS if FILE_SCHEMA[name] in _TYPE_PATTERNS]
    cast_exprs = ", ".join(
        f"{_safe_cast_expr(name)} AS typed_{name}" for name in cast_cols
    )
    error_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND typed_{name} IS NULL THEN '{name}'"
        for name in cast_cols
    )
    # `inline` is an optimizer barrier: without it, parsing is duplicated in every downstream filter on a parsed column.
    typed = raw_fields.selectExpr(
        "*", f"inline(array(struct({cast_exprs}, split(narration, '/', 5) AS pieces)))"
    )
    return typed.selectExpr(
        *lines.columns,
        *(f"typed_{name} AS {name}" if name in cast_cols else name for name in FIELDS),
        *(
            f"get(pieces, {index}) AS {name}"
            for index, name in enumerate(NARRATION_PIECES)
        ),
        f"CASE WHEN NOT is_sound THEN 'quoting' {error_cases} END AS reason",
    ).withColumn("file_day", file_day())


def build_date_format_repairs(date_format: str | None) -> dict[str, Column]:
    """Build repairs that convert dates to ISO format from a pattern without spaces, such as 'dd/MM/yyyy'.

    The pattern must be explicit rather than inferred, because a date such as 06/08/2022 is ambiguous.
    """

    def normalize_date(name: str) -> Column:
        date_text = substring_index(name, " ", 1)
        time_text = substr(name, length(date_text) + 1)
        return coalesce(
            concat(try_to_date(date_text, date_format).cast("string"), time_text), name
        )

    date_cols = [
        name
        for name, data_type in FILE_SCHEMA.items()
        if data_type in ("date", "timestamp_ntz")
    ]
    return {name: normalize_date(name) for name in date_cols} if date_format else {}


def _extract_raw_fields(records: DataFrame) -> DataFrame:
    split_expr = rf"""CASE
        WHEN NOT contains(line, '"') THEN split(line, ',', {len(FILE_SCHEMA) + 1})
        WHEN line RLIKE r'^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z' THEN regexp_extract_all(line || ',', r'({_CSV_FIELD_PATTERN}),', 1)
        END"""
    tokenized = records.selectExpr(
        "*", f"inline(array(struct({split_expr} AS fields)))"
    )
    field_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(FILE_SCHEMA)
    }
    return tokenized.selectExpr(
        *records.columns,
        "fields IS NOT NULL AS is_sound",
        *(f"{_unquote_expr(field_exprs[name])} AS {name}" for name in FIELDS),
    )


def _unquote_expr(field: str) -> str:
    inner = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {inner} ELSE {field} END"""


def _safe_cast_expr(name: str) -> str:
    data_type = FILE_SCHEMA[name]
    return rf"CASE WHEN {name} RLIKE r'^{_TYPE_PATTERNS[data_type]}\z' THEN try_cast({name} AS {data_type}) END"


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.where("reason IS NULL").drop("line", "reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the file path, line number, raw text and rejection reason of each invalid record."""
    return records.where("reason IS NOT NULL").select(*REJECT_COLUMNS)


@contextmanager
def sifted(records: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and rejected records, cached so that writing both parses the input only once."""
    with cached(
        records.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
    ) as parsed:
        yield get_valid_records(parsed), get_rejected_records(parsed)


def good_records(lines: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse `lines` and return the valid records."""
    return get_valid_records(
        parse_records(lines, build_date_format_repairs(date_format))
    )


def narration_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid record's narration into virtual account, reference, payer and retailer."""
    records = good_records(read_statement_lines(spark, data_dir))
    return records.select("file_path", "line_no", "narration", *NARRATION_PIECES)


# DuckDB CTEs that implement the same parsing, shared by the SQL versions of the statement jobs.
FIELD_TEXTS_SQL = """
record_fields AS (
    SELECT *,
        CASE WHEN regexp_matches(file_path, '^[0-9]{4}/[0-9]{2}/[0-9]{2}/') AND file_path NOT LIKE '0000%'
             THEN try_strptime(file_path[1:10], '%Y/%m/%d')::DATE END AS file_day,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_sound,
        [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
         FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM statement_lines WHERE line_no <> 1 AND line <> ''),
field_texts AS (
    SELECT * EXCLUDE (f), f[2] AS time_text, f[3] AS account_text, f[4] AS narration, f[5] AS value_text,
        f[6] AS cheque_number, f[7] AS drcr_flag, f[8] AS amount_text, f[9] AS post_text, f[10] AS balance_text,
        f[11] AS urn, f[12] AS bank_reference_number
    FROM record_fields)"""

TYPED_FIELDS_SQL = """
    CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text AND length(time_text) = 19
              AND time_text NOT LIKE '0000%' THEN try_cast(time_text AS TIMESTAMP) END AS transaction_date,
    CASE WHEN account_text SIMILAR TO '[0-9]{1,18}' THEN try_cast(account_text AS BIGINT) END AS cod_account_number,
    CASE WHEN value_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?'
              AND value_text NOT LIKE '0000%' THEN try_cast(value_text[1:10] AS DATE) END AS value_date,
    CASE WHEN amount_text SIMILAR TO '-?[0-9]{1,16}([.][0-9]{1,2})?'
         THEN try_cast(amount_text AS DECIMAL(18,2)) END AS amount,
    CASE WHEN post_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?'
              AND post_text NOT LIKE '0000%' THEN try_cast(post_text[1:10] AS DATE) END AS date_post,
    CASE WHEN balance_text SIMILAR TO '-?[0-9]{1,16}([.][0-9]{1,2})?'
         THEN try_cast(balance_text AS DECIMAL(18,2)) END AS running_balance,
    CASE WHEN NOT is_sound THEN 'quoting'
         WHEN time_text IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date'
         WHEN account_text IS NOT NULL AND cod_account_number IS NULL THEN 'cod_account_number'
         WHEN value_text IS NOT NULL AND value_date IS NULL THEN 'value_date'
         WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'amount'
         WHEN post_text IS NOT NULL AND date_post IS NULL THEN 'date_post'
         WHEN balance_text IS NOT NULL AND running_balance IS NULL THEN 'running_balance' END AS reason"""

RECORDS_SQL = f"""{FIELD_TEXTS_SQL},
records AS (SELECT *, {TYPED_FIELDS_SQL} FROM field_texts),
good_records AS (
    SELECT *, string_split(narration, '/')[1] AS txns_id, string_split(narration, '/')[2] AS rrn_num,
        string_split(narration, '/')[3] AS mobile_num, string_split(narration, '/')[4] AS aggent_id
    FROM records WHERE reason IS NULL)"""

NARRATION_SPLIT_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_path, line_no, narration, txns_id, rrn_num, mobile_num, aggent_id FROM good_records"""
