import gzip
import hashlib
import io

import pytest

from vitrina.llm.page_blocks import labelled_pages, page_blocks
from vitrina.llm.page_text import decode, default_chain, extract_text
from vitrina.llm.web_archives import _records, archive_pages, write_archives, normalise_archives, read_records

PAGES = "page_id bigint, url string, html string, text string"


def test_held_out_pages_are_decoded():
    chain, right, total = default_chain(), 0, 0
    for html, labels in labelled_pages(200, seed=99):
        found = decode(chain.evidence(page_blocks(html)), chain.pairs)
        right += sum(a == b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert right > 0.98 * total


def test_page_texts(spark):
    rows = [(1, "u", "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First \n line.<p>Second<br>line.</article><footer>&copy; me</footer>", "x"),
            (2, None, None, None), (3, "u", "", None), (4, "u", "<script>var a='<p>no</p>'</script>", None),
            (5, "u", "<article><p>Whole text here.</p><p>It's cut off <a title=Bob's hre", None)]
    found = {row.page_id: row for row in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[1].text == "A & B\nFirst line.\nSecond line." and found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 4, 5)] == ["", "", "", "Whole text here.\nIt's cut off"]


def test_archives_give_pages_back(spark, tmp_path):
    long = "<p>équal</p>" * 20
    rows = [(3, "http://a/1", long, None), (1, "http://a/ü 2\n", long, None), (7, None, long, None), (4, "http://a", "short", None),
            (5, "http://b", "short", None), (6, "http://c", None, None), (8, "http://d", "WARC/1.1\r\n\r\n" * 30, None)]
    found = {int(row.page_id): row for row in archive_pages(spark.createDataFrame(rows, PAGES), str(tmp_path)).collect()}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[page_id].payload == (None if page_id in (3, 7) else payload)
    assert {i: row.refers_to for i, row in found.items() if row.record_type == "revisit"} == {3: "1", 7: "1"}


def test_a_copy_does_not_hide_another_version_of_its_page(spark, tmp_path):
    copied, own = "<p>copied</p>" * 20, "<p>own</p>" * 40
    rows = [(1, "http://a", copied, None), (2, "http://b", copied, None), (2, "http://b", own, None)]
    found = archive_pages(spark.createDataFrame(rows, PAGES), str(tmp_path)).collect()
    assert sorted((row.page_id, row.refers_to or "", (row.payload or b"").decode()) for row in found) == [("1", "", copied), ("2", "", own), ("2", "1", "")]


def test_each_record_is_a_member(spark, tmp_path):
    rows = spark.createDataFrame([(i, "http://a", f"page {i}".encode(), "0", None) for i in range(5)],
                                 "page_id bigint, url string, payload binary, digest string, refers_to string").coalesce(1)
    index = normalise_archives(write_archives(rows, f"{tmp_path}/whole"), f"{tmp_path}/records")
    lines = index.collect()
    for line in lines:
        with open(line.archive, "rb") as file:
            file.seek(line.offset)
            assert gzip.decompress(file.read(line.length)).startswith(b"WARC/1.1\r\n")
    assert len(lines) == 5 and read_records(index).count() == 5


def test_damaged_archives_are_refused():
    with pytest.raises(ValueError, match="inside a record"):
        list(_records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))
    with pytest.raises(ValueError, match="no WARC record"):
        list(_records(io.BytesIO(b"other\r\n")))


def test_blocks_of_deeply_nested_pages_take_time_in_line_with_size():
    import time
    start = time.monotonic()
    assert [block.text for block in page_blocks("<div>" * 200_000 + "<li>a" + "<b>" * 100_000 + "<li>b")] == ["a", "b"]
    assert time.monotonic() - start < 60
