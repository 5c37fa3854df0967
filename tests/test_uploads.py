"""Parsing of uploaded CSV bodies; the bodies are made up for the test."""

from __future__ import annotations

from cuvee.schemas import UPLOAD_HEADER
from cuvee.sources.uploads import parse_uploads

GOOD = "white,7.0,0.27,0.36,20.7,0.045,45.0,170.0,1.001,3.0,0.45,8.8,6"


def test_line_ends_quotes_missing_and_malformed(spark):
    body = "\r\n".join([UPLOAD_HEADER, GOOD, '"red",7.4,0.7,0.0,1.9,0.076,11.0,34.0,0.9978,NA,0.56,9.4,5', "",
                        "white,6.3,0.3", "white,n/a,0.3,0.34,1.6,0.049,14.0,132.0,0.994,3.3,0.49,9.5,6", ""])
    df = spark.createDataFrame([(1, 10, None, "f.csv", body)],
                               "upload_id long, winery_id long, uploaded_at timestamp, file_name string, body string")
    rows = {r["line_no"]: r for r in parse_uploads(df).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["type"] == "white" and rows[1]["quality"] == 6 and not rows[1]["malformed"]
    assert rows[2]["type"] == "red" and rows[2]["ph"] is None and not rows[2]["malformed"]
    assert rows[3]["malformed"] and rows[3]["type"] is None and rows[3]["fixed_acid"] is None
    assert rows[4]["malformed"] and rows[4]["fixed_acid"] is None and rows[4]["volatile_acid"] == 0.3
    assert all(r["header_ok"] for r in rows.values())


def test_wrong_header_is_flagged(spark):
    body = "type;other\n" + GOOD
    df = spark.createDataFrame([(1, 10, None, "f.csv", body)],
                               "upload_id long, winery_id long, uploaded_at timestamp, file_name string, body string")
    assert not parse_uploads(df).collect()[0]["header_ok"]
