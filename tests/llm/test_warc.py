import base64
import hashlib

import zstandard

from courtline.llm import warc


def expected(rows):
    first = {}
    for page, _, html in rows:
        first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html in rows:
        payload = (html or "").encode()
        refers = first[html or ""] if first[html or ""] != page else None
        out.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_round_trip_random_access_and_plain_decompression(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 500)
    rows = [(1, "http://a.example/", "<p>é</p>\r\n\r\nx"), (2, None, None), (3, "http://b.example/\n", ""),
            (4, "http://c.example/", "<p>é</p>\r\n\r\nx"), (5, "u", "y" * 5000), (5, "u", "y" * 5000), (6, "u", "y" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS refers_to", "2 AS digest")
    index = warc.write_bundles(pages, str(tmp_path))
    back = warc.read_bundles(index).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back), key=str) == expected(rows)
    html = {page: (text or "").encode() for page, _, text in rows}
    for entry in index.collect():
        fields, payload = warc.read_record(entry.bundle, entry.frame, entry.offset)
        assert fields["WARC-Record-ID"] == f"<urn:page:{entry.page_id}>"
        assert payload == (html[entry.page_id] if fields["WARC-Type"] == "response" else b"")
    for path in {e.bundle for e in index.collect()}:
        with open(path, "rb") as raw:
            whole = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
        assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")


def test_different_contents_under_one_id_are_all_kept(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (5, "u", "same"), (5, "u", "own")], "page_id long, url string, html string")
    back = warc.read_bundles(warc.write_bundles(pages, str(tmp_path))).collect()
    assert {(r.page_id, r.record_type, r.refers_to, bytes(r.payload)) for r in back} == {
        (1, "response", None, b"same"), (5, "revisit", 1, b""), (5, "response", None, b"own")}


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_bundles(warc.write_bundles(pages, str(tmp_path))).count() == 0


def test_every_page_is_archived(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()
    got = [tuple(r) for r in warc.archived_pages(spark, sf001).collect()]
    assert sorted(got, key=str) == expected([tuple(p) for p in pages])
