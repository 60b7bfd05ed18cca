"""Text repair and normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    is_valid_utf8,
    lit,
    make_valid_utf8,
    pandas_udf,
    regexp_replace,
    replace,
    trim,
    when,
)

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def repair_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with ``^``."""
    text = content.cast("string")
    # Spark replaces invalid bytes with U+FFFD, so temporarily escape any U+FFFD already present.
    escaped = _replace(_replace(text, "^", "^0"), _REPLACEMENT_CHARACTER, "^1")
    sanitised = _replace(make_valid_utf8(escaped), _REPLACEMENT_CHARACTER, "^0")
    repaired = _replace(_replace(sanitised, "^1", _REPLACEMENT_CHARACTER), "^0", "^")
    return when(is_valid_utf8(text), text).otherwise(repaired)


def normalise_name(name: Column | str) -> Column:
    """Normalise a name to Unicode NFC, lowercase and trim it, and collapse repeated spaces.

    Spark has no built-in Unicode normalisation, so that step runs in a pandas UDF.
    Apply it to distinct names rather than to every row.
    """

    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return regexp_replace(trim(to_lowercase_nfc(name)), " {2,}", " ")
