"""Round trips through token files and web archives."""

import os
from hashlib import sha1
from zlib import crc32

import pytest
import zstandard

from odd_rows import documents, plain
from postlens.llm import files, token_files, web_archive
from postlens.llm.tokens import TextEncoder, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("copies", [1, 40])
def test_token_files(spark, tokenizer, tmp_path, copies):
    docs = documents(spark, [f"text {i} of a few words" for i in range(10 * copies)])
    written = token_files.write_token_files(docs.repartition(4), str(tmp_path), tokenizer)
    encoder, expected, start = TextEncoder(tokenizer), [], 0
    for row in sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        ids = [*encoder.encode(row["text"] or "").tolist(), 2]
        expected.append((row["doc_id"], start, len(ids), crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert plain(token_files.read_token_files(written, str(tmp_path)).collect()) == plain(expected)

    part = written.orderBy("part").first()
    file = token_files.TokenFile(str(tmp_path), part["file"])
    last = len(file.index) - 1
    assert file.ids(last)[-1] == 2 and file.index["key"][last].as_py() is not None
    (tmp_path / f"{file.dictionary_sha256}.dictionary").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        token_files.TokenFile(str(tmp_path), part["file"])


def test_no_documents(spark, tokenizer, tmp_path):
    written = token_files.write_token_files(documents(spark, empty=True), str(tmp_path), tokenizer)
    assert token_files.read_token_files(written, str(tmp_path)).collect() == []


PAGES = [(1, "http://a/", "x" * 1000), (2, "http://b/ \r\nc", "x" * 1000), (3, None, "x" * 999), (4, "u", "x" * 999), (5, "u", None),
         (6, "u", ""), (7, "u", "é" * 500), (8, "u", "é" * 500), (8, "u", "é" * 500), (9, "u", "WARC/1.1\r\n\r\n" * 90_000), (None, "u", "x" * 1000)]


def test_archives(spark, tmp_path):
    pages = spark.createDataFrame([(*page, 0) for page in PAGES], "page_id long, url string, html string, Digest int").repartition(3)
    index = web_archive.write_archives(pages, str(tmp_path), frame_bytes=3000)
    shared = {"x" * 1000: "2", "é" * 500: "8"}
    expected = []
    for key, _, html in PAGES:
        stored, payload = shared.get(html), (html or "").encode()
        revisit = stored is not None and str(key) != stored
        expected.append((None if key is None else str(key), len(payload), sha1(payload).hexdigest(),
                         "revisit" if revisit else "response", stored if revisit else None))
    assert plain(web_archive.read_archives(index, str(tmp_path)).collect()) == plain(expected)
    for row in index.collect():  # single records through the index
        head, _, _ = web_archive.ArchiveFile(str(tmp_path), row["file"]).record(row["frame"], row["offset"])
        assert head["WARC-Record-ID"] == f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>"
    # Any Zstandard tool reads the file as one stream; the seek table is skipped.
    name = index.first()["file"]
    with files.open_file(str(tmp_path), name) as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n")
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), str(tmp_path)), str(tmp_path)).collect() == []
