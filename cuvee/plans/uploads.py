"""Jobs over the lab uploads: CSV parsing and keys for newly parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.keys import dense_row_key
from cuvee.schemas import WINE_MEASURES
from cuvee.sources.tables import read_table
from cuvee.sources.uploads import parse_uploads

SCAN_COLUMNS = ["upload_id", "line_no", "type"] + WINE_MEASURES + ["quality", "malformed"]


def upload_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every uploaded body as a typed row with its line number."""
    return parse_uploads(read_table(spark, data_dir, "lab_uploads")).select(*SCAN_COLUMNS)


def append_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next free keys for the well-formed upload lines, after the keyed raw readings, in
    (upload_id, line_no) order."""
    start = read_table(spark, data_dir, "wine_readings").count()  # their keys are 0..count-1
    new = upload_csv_scan(spark, data_dir).filter(~F.col("malformed")).select("upload_id", "line_no")
    return dense_row_key(new, ["upload_id", "line_no"], start=start).select("upload_id", "line_no", "key")
