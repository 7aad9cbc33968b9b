"""Column expressions for building and normalising personal names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lower, regexp_replace, trim, when


def full_name(*parts: Column) -> Column:
    """Join the non-null name parts with spaces, or return null if all parts are null."""
    return when(coalesce(*parts).isNotNull(), concat_ws(" ", *parts))


def normalise_name(column: str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(column)), " {2,}", " ")
