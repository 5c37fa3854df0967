"""Column expressions that treat only A-Z and ASCII white space specially."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r "


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is. Text of ASCII alone takes the faster
    built-in function."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
