"""Column expressions for parsing TSV.

Fields are tab-delimited, and records end with LF or CRLF. A field that starts with a double quote extends to its
closing quote, with embedded quotes escaped by doubling. Other quotes and backslashes are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack space for fields of any length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^\t\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_CONTENT_PATTERN}'


def records(text: Column) -> Column:
    """Split a file's text into records, dropping the byte order mark and empty lines."""
    record_pattern = (
        rf"(?:\A\x{{feff}})?+({_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
    )
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")


def ends_in_quotes(line: Column) -> Column:
    """Check whether a record, or its first line, ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN}\t)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def continuation_ends_in_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | ends_in_quotes(F.concat(F.lit('"'), line))


def count_separators(line: Column, starts_quoted: bool) -> Column:
    """Count the tabs in a line that are outside quoted fields."""
    prefixed = F.concat(F.lit('\t"' if starts_quoted else "\t"), line)
    unquoted_count = (
        0
        if starts_quoted
        else F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))
    )
    return F.when(
        line.contains('"'), F.regexp_count(prefixed, F.lit(rf"\t{_FIELD_PATTERN}")) - 1
    ).otherwise(unquoted_count)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into its unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(rf"\t({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, "\t")
    )


def detect_parse_error(
    is_utf8: Column, unclosed_quote: Column, too_long: Column
) -> Column:
    """Return the error code if a file cannot be split into records, and null otherwise."""
    return (
        F.when(~is_utf8, "not_utf8")
        .when(unclosed_quote, "unclosed_quote")
        .when(too_long, "record_too_long")
    )


def detect_shape_error(header: Column, max_field_count: Column) -> Column:
    """Return the error code if the header is missing or a record has too many fields, and null otherwise."""
    return F.when(header.isNull(), "no_header").when(
        max_field_count > F.size(header), "too_many_fields"
    )
