import base64
import hashlib

from cuvee.llm.arc_convert import arc_records, convert_archives, read_warc

HTTP = b"HTTP/1.1 200 OK\r\nX-Record-Key: %d\r\n\r\n"


def archive(version, records):
    """A made-up ARC file of (uri, key, payload)."""
    block = b"%d 0 Test\nURL IP-address ...\n" % version
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block) + block
    extra = b" 200 - - 0 t.arc" if version == 2 else b""
    for uri, key, payload in records:
        body = payload if key is None else HTTP % key + payload
        out += b"\n%s 192.0.2.7 20010203040506 text/html%s %d\n" % (uri, extra, len(body)) + body
    return out


def test_header_lines_of_both_versions():
    for version in (1, 2):
        records = list(arc_records(archive(version, [(b"http://a/b c", 1, b"x\n\ny"), (b"http://b", 2, b"")])))
        assert [(r.uri, r.ip, r.date) for r in records] == [
            ("http://a/b c", "192.0.2.7", "2001-02-03T04:05:06Z"), ("http://b", "192.0.2.7", "2001-02-03T04:05:06Z")]
        assert records[0].body == HTTP % 1 + b"x\n\ny"


def test_round_trip_with_revisits(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"
    first = [(b"http://a", 1, b"same"), (b"http://b", 5, b"same"), (b"http://c", 2, binary), (b"http://d", 3, b"")]
    second = [(b"http://e", 4, b""), (b"http://f", None, b"plain"), (b"http://g", 6, b"other")]
    archives = spark.createDataFrame(
        [("one", bytearray(archive(1, first)), 1), ("two", bytearray(archive(2, second)), 1), ("none", None, 1), ("empty", bytearray(), 1)],
        "path string, content binary, date int")
    convert_archives(archives, f"{tmp_path}/warc")
    got = {r["uri"]: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == 7
    for uri, key, payload in first + second:
        r = got[uri.decode()]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r["payload"] is None or bytes(r["payload"]) == payload
        assert bytes(r["http"]) == (b"" if key is None else HTTP % key)
    assert {u: r["record_type"] for u, r in got.items()} == {
        "http://a": "revisit", "http://b": "response", "http://c": "response", "http://d": "revisit",
        "http://e": "response", "http://f": "resource", "http://g": "response"}
    assert got["http://a"]["refers_to"] == got["http://b"]["record_id"]
    assert got["http://d"]["refers_to"] == got["http://e"]["record_id"]


def test_cut_and_damaged_archives():
    whole = archive(1, [(b"http://a", 1, b"text"), (b"http://b", 2, b"more text")])
    assert [r.uri for r in arc_records(whole[:-4])] == ["http://a", "http://b"]
    assert [r.uri for r in arc_records(b"damaged line\n" + whole)] == ["http://a", "http://b"]
