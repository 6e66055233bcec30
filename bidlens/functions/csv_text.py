"""Column expressions for parsing and formatting the archive's CSV dialect.

Fields are comma-separated and optionally double-quoted, with embedded quotes escaped by doubling.
Records end in an unquoted CRLF or LF. ``from_csv`` parses only one record per value, and Spark's
CSV writer rewrites line breaks inside fields when records end in CRLF, so neither is used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bidlens.schemas import BOOLEAN, TEXT, TIMESTAMP

# A field counts as quoted only if it has a matching closing quote. Any other quote is a literal,
# so a truncated record cannot consume the records after it.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_records(text: Column) -> Column:
    """Split ``text`` into an array of CSV records. Empty lines become empty records."""
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD), 1)
    ).otherwise(F.split(text, r"\r?\n"))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields, preserving whitespace."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _format_csv_field(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == TEXT:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)
    if field.dataType == BOOLEAN:
        return F.when(value, "True").when(~value, "False")
    if field.dataType == TIMESTAMP:
        return F.substring_index(value.cast("string"), ".", 1)
    return value.cast("string")


def format_csv_record(schema: StructType) -> Column:
    """Format the columns of ``schema`` as one CSV record.

    Nulls become empty fields and timestamps are truncated to whole seconds.
    """
    return F.concat_ws(
        ",", *[F.coalesce(_format_csv_field(field), F.lit("")) for field in schema]
    )
