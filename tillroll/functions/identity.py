"""Normalized keys and hashes for matching values and rows."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

# The last five digits of a barcode are the manufacturer's item number.
ITEMS_PER_COMPANY = 100_000


def normalize_ascii_name(name: ColumnOrName) -> Column:
    """Remove everything except ASCII letters and digits, and convert to uppercase."""
    return F.upper(F.regexp_replace(name, "[^A-Za-z0-9]+", ""))


def normalize_unicode_name(name: ColumnOrName) -> Column:
    """Normalize a name like `normalize_ascii_name`, but keep all Unicode letters and digits."""
    return F.upper(F.regexp_replace(name, r"[^\p{L}\p{N}]+", ""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_company_prefix(barcode: ColumnOrName = "barcode") -> Column:
    """Extract the leading digits of a barcode, which usually identify the manufacturer."""
    return F.call_function("div", as_column(barcode), F.lit(ITEMS_PER_COMPANY))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns. Unlike plain `xxhash64`, it accounts for which columns are null."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def text_digest(text: ColumnOrName) -> Column:
    """Compute the 16-byte MD5 digest of the text, for use as a fixed-size join or grouping key."""
    return F.unhex(F.md5(text))
