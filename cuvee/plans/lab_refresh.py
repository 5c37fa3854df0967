"""New lab files reaching the wine feature table.

The feature table starts as the backfill wrote it. Each refresh parses the uploaded files, refuses
a file with any fault as a whole, and appends the wines that the table doesn't have yet. Added
wines are kept in a table beside the backfill's, unbinned as well as binned, so the next refresh
knows them: a rerun over the same files adds nothing. A new backfill starts a new table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import encode_type
from cuvee.operators.keys import dense_row_key
from cuvee.operators.validation import accepted_rows
from cuvee.plans.wine_backfill import backfill_folder, cuts_by_column, encode_features, load_backfill
from cuvee.schemas import WINE_FEATURES, WINE_MEASURES
from cuvee.session import materialize
from cuvee.sources import store
from cuvee.sources.tables import read_table, rules
from cuvee.sources.uploads import parse_uploads
from cuvee.streaming.ingest import upload_report

SAMPLE = ["type", *WINE_MEASURES, "quality"]
COLUMNS = ["key", "upload_id", "line_no", *WINE_FEATURES, "quality"]
ADDED_SCHEMA = ("key bigint, upload_id bigint, line_no int, quality bigint, "
                + ", ".join(f"{c} bigint" for c in WINE_FEATURES) + ", sample struct<"
                + ", ".join(f"{c}: {'bigint' if c in ('type', 'quality') else 'double'}" for c in SAMPLE) + ">")


def new_samples(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The complete ``lines`` whose sample (type code, measurements and quality, by value) is not
    among the ``known`` ones; of equal samples, the first by upload and line."""
    complete = lines.dropna(subset=[*WINE_MEASURES, "quality"]).withColumn("code", encode_type("type"))
    first = complete.groupBy(F.col("code").alias("type"), *SAMPLE[1:]).agg(F.min(F.struct("upload_id", "line_no")).alias("at"))
    return first.join(known, SAMPLE, "left_anti").select("at.*", *SAMPLE)


def refresh_features(spark: SparkSession, data_dir: str, uploads: DataFrame, suite: DataFrame) -> DataFrame:
    """Append the new wines of ``uploads`` and return the whole feature table; backfilled rows have
    no ``upload_id`` and ``line_no``. Refused files are listed with their reason beside the table."""
    tables, base = load_backfill(spark, data_dir), backfill_folder(spark, data_dir)
    path = os.path.join(base, "lab_additions")
    added = (spark.read.schema(ADDED_SCHEMA).parquet(path) if store.exists(spark, path)
             else spark.createDataFrame([], ADDED_SCHEMA))

    lines = materialize(parse_uploads(uploads))
    report = materialize(upload_report(uploads, lines, suite))
    report.where("not accepted").select("upload_id", "reason").write.mode("overwrite").parquet(os.path.join(base, "refused_uploads"))

    known = tables.features.select("key", "type", "quality").join(tables.samples, "key").select(SAMPLE)
    fresh = new_samples(accepted_rows(lines, report, ["upload_id"]), known.unionByName(added.select("sample.*")))
    last = tables.features.select("key").union(added.select("key")).agg(F.max("key")).collect()[0][0]
    keyed = dense_row_key(fresh.withColumn("sample", F.struct(*SAMPLE)), ["upload_id", "line_no"], start=0 if last is None else last + 1)
    # The type is a code already; the bins come from the saved cuts.
    binned = encode_features(keyed, cuts_by_column(tables.cuts)).withColumn("type", F.col("sample.type"))
    if not keyed.isEmpty():
        binned.select(*COLUMNS, "sample").write.mode("append").parquet(path)
        added = spark.read.schema(ADDED_SCHEMA).parquet(path)
    start = tables.features.withColumns({"upload_id": F.lit(None).cast("bigint"), "line_no": F.lit(None).cast("int")})
    return start.select(COLUMNS).unionByName(added.select(COLUMNS))


def wine_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the wines of all uploaded lab files into the feature table."""
    return refresh_features(spark, data_dir, read_table(spark, data_dir, "lab_uploads"), rules(spark, data_dir, "wine_ranges"))
