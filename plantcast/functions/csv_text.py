"""Column expressions for splitting CSV text into records and fields.

Spark's CSV reader maps all files to one header by position and cannot reject an entire file, so exports are parsed
with these expressions instead. A field that starts with a double quote may contain commas, line breaks and doubled
quotes, and any text after its closing quote is appended to it. Other quotes and all backslashes are literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers give linear matching time and constant stack depth, regardless of field length.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
# Records are matched quote to quote, not field by field. A quote only opens a field at record start or after a comma.
_RECORD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^"\r\n]++|(?<=,)"{_QUOTED_CONTENT}"|(?<!,)"|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_RECORD})(?=\r?\n|\z)"
_NEXT_FIELD = rf'\G((?:"{_QUOTED_CONTENT}")?+[^,]*+),'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'


def scan_records(content: Column) -> Column:
    """Split CSV content into raw records, skipping the byte order mark and empty lines.

    The array ends with an empty string if and only if all input was consumed. Only an unclosed quote prevents this.
    """
    return F.regexp_extract_all(content, F.lit(_NEXT_RECORD), 1)


def first_record(content: Column) -> Column:
    """Return the first raw record, or an empty string if there is none."""
    return F.regexp_extract(content, _NEXT_RECORD, 1)


def ends_inside_quotes(lines: Column, starts_inside: bool) -> Column:
    """Check whether a block of complete lines ends inside a quoted field, given whether it starts inside one."""
    text = F.concat(F.lit('"'), lines) if starts_inside else lines
    return ~text.rlike(rf"\A(?:{_FIELD}(?:,|\r?\n))*+\z")


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    prefixed = F.concat(F.lit(","), record)
    stripped = F.when(
        record.contains('"'), F.regexp_replace(prefixed, f',"{_QUOTED_CONTENT}"', ",")
    ).otherwise(prefixed)
    return F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(",")))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    return F.when(
        record.contains('"'), F.transform(_split_raw_fields(record), _unquote)
    ).otherwise(F.split(record, ","))


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD), 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)
