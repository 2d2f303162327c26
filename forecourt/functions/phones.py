"""Parse and normalize free-form phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, regexp_substr

USA_PREFIX = "+1"


def normalize_phone(column: str = "phone") -> Column:
    """Keep only ASCII digits, dropping any extension that starts with `x` or `X`."""
    return regexp_replace(column, r"(?s)[xX].*|[^0-9]", "")


def dial_code(column: str = "phone") -> Column:
    """Extract a leading `+1`, or `+` and 1-3 digits not followed by a digit; default to `other`."""
    code = regexp_substr(column, lit(r"^\+(?:1|[0-9]{1,3}(?![0-9]))"))
    return coalesce(code, lit("other"))
