"""Column expressions shared by the text operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, translate


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all text operators expect."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def held_out(num_folds: int) -> Column:
    """Flag about one ``doc_id`` in ``num_folds`` as holdout, consistently across tables and runs. False for nulls."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))
