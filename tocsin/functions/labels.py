"""Expressions for categorical labels: location names, group names and attack types."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, pandas_udf, trim

# Placeholders entered for unknown values, matched after trimming and lowercasing.
PLACEHOLDERS = ("", "unknown")


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label."""
    return lower(trim(label))


def is_known_label(label: Column | str) -> Column:
    """Check that a label is neither null nor a placeholder. Never returns null."""
    return coalesce(~normalize_label(label).isin(*PLACEHOLDERS), lit(False))


def normalize_nfc(label: Column) -> Column:
    """Normalize a label to Unicode NFC.

    This uses a UDF because Spark has no built-in equivalent, so apply it to distinct labels.
    """

    @pandas_udf("string")
    def nfc(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFC")

    return nfc(label)
