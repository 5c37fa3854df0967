"""Streaming ingest: iris deliveries and uploaded lab CSV files, each validated whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import clean_variety
from cuvee.operators.keys import dense_row_key
from cuvee.operators.validation import accepted_rows, batch_report
from cuvee.plans.iris import FLOWER_COLUMNS, read_iris_table, write_iris_batches
from cuvee.schemas import IRIS_MEASURES, IRIS_MEASUREMENTS_SCHEMA, LAB_UPLOADS_SCHEMA, UPLOAD_HEADER, WINE_MEASURES
from cuvee.sources import store
from cuvee.sources.uploads import parse_uploads
from cuvee.streaming.common import file_stream, run_available, write_batch

UPLOAD_ROW_COLUMNS = ["key", "upload_id", "line_no", "type"] + WINE_MEASURES + ["quality"]
UPLOAD_TABLE_SCHEMA = ("key bigint, upload_id bigint, line_no int, type string, "
                       + ", ".join(f"{c} double" for c in WINE_MEASURES) + ", quality bigint, batch_id int")


def run_iris_stream_ingest(spark: SparkSession, source_dir: str, rules: DataFrame, out_dir: str,
                           checkpoint: str) -> DataFrame:
    """Validate each arriving delivery whole against ``rules``; accepted flowers (complete
    measurements, a variety) are upserted into the iris table keyed by their measurements, one
    partition per delivery, and refused deliveries are quarantined by id. A delivery is
    expected to arrive whole in one file. Each micro-batch writes its own partition of the
    table, so a replayed batch replaces exactly what it wrote before."""
    suite = rules.collect()
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        report = batch_report(batch, spark.createDataFrame(suite, rules.schema), ["delivery_id"]).persist()
        write_batch(report.filter(~F.col("accepted")).select("delivery_id", "rows", "failed_values"),
                    quarantine, batch_id)
        ok = accepted_rows(batch, report, ["delivery_id"]).filter(F.col("variety").isNotNull())
        for c in IRIS_MEASURES:
            ok = ok.filter(F.col(c).isNotNull())
        rows = (ok.withColumn("variety", clean_variety("variety"))
                .withColumn("batch", F.lit(f"s{batch_id:09d}")))
        if not rows.isEmpty():
            write_iris_batches(rows, table)
        report.unpersist()
        batch.unpersist()

    run_available(file_stream(spark, source_dir, IRIS_MEASUREMENTS_SCHEMA), on_batch, checkpoint,
                  name="iris_ingest")
    if not store.exists(spark, table):
        return spark.createDataFrame([], "sepal_length double, sepal_width double, petal_length double, "
                                         "petal_width double, variety string, obs_id bigint")
    return read_iris_table(spark, table).select(*FLOWER_COLUMNS)


def upload_report(bodies: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Per upload: accepted, or the reason it is refused (wrong header, malformed lines, or
    values breaking the rules)."""
    first_line = F.regexp_replace(F.element_at(F.split("body", "\n"), 1), "\r$", "")
    header = bodies.select("upload_id", F.coalesce(first_line == F.lit(UPLOAD_HEADER), F.lit(False))
                           .alias("header_ok"))
    bad_lines = lines.groupBy("upload_id").agg(F.count(F.when(F.col("malformed"), 1)).alias("malformed_lines"))
    fails = batch_report(lines, rules, ["upload_id"]).select("upload_id", "failed_values")
    report = (header.join(bad_lines, "upload_id", "left").join(fails, "upload_id", "left")
              .fillna(0, ["malformed_lines", "failed_values"]))
    reason = (F.when(~F.col("header_ok"), F.lit("header differs from the declared columns"))
              .when(F.col("malformed_lines") > 0, F.lit("malformed lines"))
              .when(F.col("failed_values") > 0, F.lit("values outside the range rules")))
    return report.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def run_upload_stream_ingest(spark: SparkSession, source_dir: str, rules: DataFrame, out_dir: str,
                             checkpoint: str) -> DataFrame:
    """Parse each arriving upload, refuse a file whole on a wrong header, a malformed line or a
    value breaking ``rules`` (quarantined with its reason), and append accepted rows with keys
    0, 1, 2, ... in (upload_id, line_no) order. Files must arrive in upload order; a batch's keys
    start after the largest key of earlier batches, so a replayed batch gets the same keys."""
    suite = rules.collect()
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bodies = batch.persist()
        lines = parse_uploads(bodies).persist()
        report = upload_report(bodies, lines, spark.createDataFrame(suite, rules.schema)).persist()
        write_batch(report.filter(~F.col("accepted")).select("upload_id", "reason"), quarantine, batch_id)
        start = 0
        if store.exists(spark, table):
            top = (spark.read.schema(UPLOAD_TABLE_SCHEMA).parquet(table).filter(F.col("batch_id") < batch_id)
                   .agg(F.max("key")).collect()[0][0])
            start = 0 if top is None else top + 1
        good = accepted_rows(lines, report, ["upload_id"])
        keyed = dense_row_key(good, ["upload_id", "line_no"], start=start).select(*UPLOAD_ROW_COLUMNS)
        write_batch(keyed, table, batch_id)
        for df in (report, lines, bodies):
            df.unpersist()

    run_available(file_stream(spark, source_dir, LAB_UPLOADS_SCHEMA), on_batch, checkpoint,
                  name="upload_ingest")
    if not store.exists(spark, table):
        return spark.createDataFrame([], UPLOAD_TABLE_SCHEMA).select(*UPLOAD_ROW_COLUMNS)
    return spark.read.schema(UPLOAD_TABLE_SCHEMA).parquet(table).select(*UPLOAD_ROW_COLUMNS)
