"""Archives: exact round trips and damaged files. All pages are made up for the tests."""

import hashlib
import io
import random

import pytest

from seamline.llm import warc
from seamline.llm.storage import shared_path


def test_round_trip(spark):
    big, odd = "<p>é😀</p>" * 40, "a\r\n\r\nb\x00" + "z" * 200
    rows = [(9, "http://a/ x\r\nWARC-Type: fake", big, "clash"), (3, "http://b", big, ""), (5, None, big, ""),
            (4, "u", "tiny", ""), (6, "u", "tiny", ""), (7, "u", None, ""), (8, "u", "", ""), (1, "u", odd, ""),
            (2, "u", "q" * 300_000, ""), (None, "u", odd, "")] + [(100 + i, "u", f"<html>page {i} of many</html>" * 9, "")
                                                               for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    path = shared_path(spark, "test-archives")
    warc.write_archives(pages, path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    first = {9: 3, 5: 3, None: 1}
    for i, url, html, _ in rows:
        data, r = (html or "").encode(), got[i]
        assert (r["error"], r["payload_bytes"], r["payload_digest"]) == (None, len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[i]) if i in first else ("response", None))
        assert r["payload"] == (None if i in first else data)
    assert got[3]["url"] == "http://b" and "\n" not in got[9]["url"]


def test_without_pages_and_without_dictionary(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    path = shared_path(spark, "test-archives")
    warc.write_archives(none, path)
    assert warc.read_archives(spark, path).count() == 0


def test_damage_is_reported():
    good = warc.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2025-01-01T00:00:00Z")
    assert warc.parse(good)[0] == 1
    for bad in (good[:-1], good.replace(b"payload\r\n", b"paylord\r\n"), good.replace(b"WARC/1.1", b"WARC/9"),
                good.replace(b"Content-Length: 7", b"Content-Length: 8"), b"", good.replace(b"sha256", b"md5")):
        with pytest.raises(warc.DamagedArchive):
            warc.parse(bad)
    frame = warc.zstandard.ZstdCompressor().compress(good)
    assert list(warc.frames(io.BytesIO(frame + warc.SEPARATOR.encode() + frame))) == [good, good]
    for bad in (frame[:-5], b"12345678", frame + b"123", warc.SEPARATOR.encode()[:4] + b"\xff\x00\x00\x00"):
        with pytest.raises(warc.DamagedArchive):
            list(warc.frames(io.BytesIO(bad)))


def test_archives_are_read_in_pieces():
    """Frames of all sizes, most of which go on over the end of a piece."""
    rng = random.Random(4)
    contents = [rng.randbytes(rng.choice([0, 1, 4000, 5000, 700_000, 2_500_000])) for _ in range(40)]
    archive = b"".join(warc.zstandard.ZstdCompressor().compress(x) + warc.SEPARATOR.encode() for x in contents)

    class Narrow(io.BytesIO):
        def read(self, n):
            assert 0 <= n <= warc.READ_BYTES
            return super().read(n)

    assert list(warc.frames(Narrow(archive))) == contents
