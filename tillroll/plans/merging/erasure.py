"""Filter erased accounts out of raw text data: untyped delivery rows and malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import null_if_missing, trim_whitespace
from tillroll.operators.sizing import with_size_stats
from tillroll.operators.skew import skew_join

_FIELD_BOUNDARY = r'[,"\r\n]'
_ID_LIKE = r"[A-Za-z0-9]{24,}"


def without_accounts(rows: DataFrame, accounts: DataFrame, column: str) -> DataFrame:
    """Drop raw rows whose cleaned `column` value matches a `user_id` in `accounts`."""
    keyed_rows = rows.withColumn("_account", null_if_missing(trim_whitespace(column)))
    erased_ids = accounts.select(F.col("user_id").alias("_account"))
    return skew_join(keyed_rows, erased_ids, "_account", "left_anti").select(
        rows.columns
    )


def without_mentions(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop malformed lines whose `line_text` contains a `user_id` from `accounts`.

    Field positions are unreliable in a malformed line, so an id can match anywhere: as a complete token delimited
    by commas, quotes or line breaks, or as a complete run of 24 or more alphanumeric characters.
    """
    lines = lines.withColumn("_line", F.sha2("line_text", 256))
    fields = F.transform(
        F.split("line_text", _FIELD_BOUNDARY), lambda field: trim_whitespace(field)
    )
    tokens = F.array_union(
        fields, F.regexp_extract_all("line_text", F.lit(_ID_LIKE), 0)
    )
    candidates = lines.select("_line", F.explode(tokens).alias("user_id")).where(
        F.col("user_id") != ""
    )
    matches = skew_join(candidates, accounts.select("user_id"), "user_id", "left_semi")
    return skew_join(
        lines, with_size_stats(matches.select("_line").distinct()), "_line", "left_anti"
    ).drop("_line")
