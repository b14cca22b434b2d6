"""Archives read back what was written, record by record."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from contextcast.llm.warc import normalise, read_records, records, write_archives

PAGES = [(1, "http://a/1", "<p>é\r\n\r\nWARC/1.1\n</p>"), (2, "http://a/2 3", None), (3, None, ""), (4, "u", "same\0"), (5, "u", "same\0"),
         (6, "u", "same\0"), (7, "long", "xy\n" * 6_000_000), (8, "u", "\n\n\r")]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    write_archives(pages, f"{scratch}/in")
    normalise(f"{scratch}/in", f"{scratch}/out", spark, archive_bytes=300)
    got = {int(r["record_id"][10:-1]): r for r in read_records(f"{scratch}/out", spark).collect()}
    assert len(got) == len(PAGES)
    for page, _, html in PAGES:
        payload, row = (html or "").encode(), got[page]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_bytes"] == len(payload)
        keeper = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        assert (row["record_type"], row["refers_to"]) == (("response", None) if page == keeper else ("revisit", f"<urn:page:{keeper}>"))
        assert page != keeper or bytes(row["payload"]) == payload
    # Each archive is plain gzip, and each indexed member is one record.
    for folder in Path(scratch, "out").glob("name=*.warc.gz"):
        data = next(folder.glob("part-*")).read_bytes()
        index = next(folder.with_name(folder.name.replace(".warc.gz", ".index")).glob("part-*")).read_text().split("\0")[:-1]
        parts = [json.loads(line) for line in index if line]
        single = [gzip.decompress(data[p["offset"]:p["offset"] + p["length"]]) for p in parts]
        assert gzip.decompress(data) == b"".join(single) and all(r.startswith(b"WARC/1.1\r\n") for r in single)


def test_no_pages_and_damaged_archives(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/in")
    normalise(f"{scratch}/in", f"{scratch}/out", spark)
    assert read_records(f"{scratch}/out", spark).count() == 0
    with pytest.raises(ValueError, match="inside a record"):
        list(records(iter([b"WARC/1.1\r", b"Content-Length: 9\r", b"\r", b"abc"])))
