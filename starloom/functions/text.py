"""String predicates, text normalization and surrogate keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def normalize_text(text: Column) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def composed(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in; only non-ASCII text goes to the UDF."""

    @F.pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.coalesce(normalize_nfc(F.when(has_non_ascii, text)), text)


def concat_as_string(*cols: Column) -> Column:
    """Cast columns to string and concatenate them; null if any input is null."""
    return F.concat(*(col.cast("string") for col in cols))


def surrogate_key(*cols: Column) -> Column:
    """Build a deterministic 32-character key: the MD5 hex digest of the concatenated columns."""
    return F.md5(concat_as_string(*cols))
