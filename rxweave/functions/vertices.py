"""Expressions that encode, decode and describe vertex types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxweave.model import DISEASE, DRUG, INTERACTS, TREATS, TYPE_NAMES


def type_name(ordinal_col: str) -> Column:
    """Map a type ordinal to ``Disease`` or ``Drug``. Any other value fails the job."""
    return (
        F.when(F.col(ordinal_col) == DISEASE, TYPE_NAMES[DISEASE])
        .when(F.col(ordinal_col) == DRUG, TYPE_NAMES[DRUG])
        .otherwise(_raise_unknown_type(ordinal_col))
    )


def type_ordinal(name_col: str) -> Column:
    """Map ``Disease`` or ``Drug`` to its type ordinal. Any other value fails the job."""
    return (
        F.when(F.col(name_col) == TYPE_NAMES[DISEASE], DISEASE)
        .when(F.col(name_col) == TYPE_NAMES[DRUG], DRUG)
        .otherwise(_raise_unknown_type(name_col))
    )


def validate_type_ordinal(ordinal_col: str) -> Column:
    """Return the ordinal unchanged, failing the job if it is not a valid vertex type."""
    is_valid = F.col(ordinal_col).isin(*TYPE_NAMES)
    return F.when(is_valid, F.col(ordinal_col)).otherwise(
        _raise_unknown_type(ordinal_col)
    )


def is_type_name(name_col: str) -> Column:
    """Return whether the value is exactly ``Disease`` or ``Drug``. The result is never null."""
    return F.col(name_col).isNotNull() & F.col(name_col).isin(*TYPE_NAMES.values())


def source_type(kind_col: str) -> Column:
    """Return the source vertex type for an edge kind, or null if the kind is unknown."""
    return F.when(F.col(kind_col) == TREATS, DISEASE).when(
        F.col(kind_col) == INTERACTS, DRUG
    )


def kind_matches_endpoints() -> Column:
    """Return whether a triplet's endpoint types are valid for its edge kind."""
    return source_type("kind").eqNullSafe(F.col("src_type")) & (
        F.col("dst_type") == DRUG
    )


def display_label(ordinal_col: str = "type", code_col: str = "code") -> Column:
    """Format a vertex as ``<Type> <code>``, rendering a missing code as ``null``."""
    return F.concat_ws(" ", type_name(ordinal_col), F.coalesce(code_col, F.lit("null")))


def _raise_unknown_type(column: str) -> Column:
    return F.raise_error(
        F.format_string("Unknown vertex type: %s", F.col(column).cast("string"))
    )
