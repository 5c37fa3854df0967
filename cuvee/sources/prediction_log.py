"""The prediction log: raw service rows -> clean rows with a real timestamp.

The scoring services stamp rows with local month-first text ('MM/DD/YYYY, HH:MM:SS'), which
does not sort across years, and a write can land twice. Clean rows carry ``scored_at`` as a
UTC timestamp and count each distinct row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuvee.functions import parse_log_time

WINE_LOG_COLUMNS = ["scored_at", "model_name", "model_version", "reading_id", "prediction", "label"]
IRIS_LOG_COLUMNS = ["scored_at", "model_version", "prediction", "label"]


def normalize_log(raw: DataFrame, columns=WINE_LOG_COLUMNS) -> DataFrame:
    """Parse the time text into ``scored_at`` (NULL when it does not match) and remove
    copies: one row per distinct clean row."""
    return raw.withColumn("scored_at", parse_log_time("datetime")).select(*columns).dropDuplicates()
