"""Column expressions for vertex codes, which are case-sensitive strings matched exactly."""

from __future__ import annotations

import operator
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_codes(*columns: str) -> Column:
    """Return whether all columns are non-null and non-empty. The result is never null."""
    conditions = (F.col(name).isNotNull() & (F.col(name) != "") for name in columns)
    return reduce(operator.and_, conditions)


def normalize_code(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving other letters unchanged."""
    return F.translate(F.trim(column), string.ascii_lowercase, string.ascii_uppercase)
