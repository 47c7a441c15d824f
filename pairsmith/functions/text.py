"""Whitespace handling, missing-value checks and ID normalization."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. By default, Spark's `trim` removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_missing(value: Column | str) -> Column:
    """Return true for null and '', which are indistinguishable in TSV. 'NA' and whitespace are not missing."""
    return F.coalesce(F.octet_length(value), F.lit(0)) == 0


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return is_missing(F.ltrim(text, F.lit(WHITESPACE)))


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def plain_id(rid: Column | str) -> Column:
    """Normalize an ID by removing spreadsheet and type inference artifacts: ' 7', '007' and '7.0' all become '7'."""
    stripped = strip(rid)
    is_number = stripped.rlike(r"\A[0-9]++(?:\.0)?\z")
    return F.when(
        is_number, F.regexp_replace(stripped, r"\A0+(?=[0-9])|\.0\z", "")
    ).otherwise(stripped)
