"""Strict parsing of individual CSV lines.

Spark's `from_csv` tolerates invalid quoting and silently shifts values into the wrong columns.
These patterns detect such malformed lines. They never backtrack, so matching time is linear
in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+)'


def is_well_formed(
    line: ColumnOrName, max_fields: int | None = None, min_fields: int = 1
) -> Column:
    """Check that every quoted field is properly closed and the field count is within bounds."""
    quantifier = f"{{{min_fields - 1},{'' if max_fields is None else max_fields - 1}}}+"
    return as_column(line).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z"
    )


def ends_in_open_quote(line: ColumnOrName) -> Column:
    """Check whether an otherwise well-formed line ends in an unterminated quoted field."""
    return as_column(line).rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a well-formed line into an array of fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
