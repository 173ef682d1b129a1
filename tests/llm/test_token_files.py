"""Token files: round trips through ORC and through flat files without an index."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ovalrank.llm import spans
from ovalrank.llm.separator_scan import count_document_tokens, read_flat_files
from ovalrank.llm.token_orc import _marks, _pieces, find_documents, read_token_files, write_token_files
from tests.llm.odd_rows import documents, made_up_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_orc_files_hold_the_library_ids_in_order(spark, tmp_path):
    with open(PATH, encoding="utf-8") as file:
        content = file.read()
    texts = [*made_up_texts(), "a  b \n c\t d", "x\u00a0 y \u2003 z \u3000w é è", "a<|endoftext|> b <|endoftext|>", " lead", "trail  ", "it's 12 3a!! ?"]
    write_token_files(documents(spark, texts), f"{tmp_path}/ids", content, 2)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    library, start = Tokenizer.from_str(content), 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i * 3] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)[:60]
        start += len(ids)
    assert len(got) == len(texts)


def test_words_are_pieces_without_their_marks():
    with open(PATH, encoding="utf-8") as file:
        content = file.read()
    library, rng, marks = Tokenizer.from_str(content), np.random.default_rng(3), _marks(content)

    def pieces(texts):
        data, offsets = spans.text_bytes(pa.array(texts))
        starts = _pieces(data, offsets, marks)
        return [data[a:b].tobytes().decode() for a, b in zip(starts, [*starts[1:], len(data)])]

    assert pieces(["one two. One two\nfour, é: two"]) == ["one", " two", ".", " One", " two", "\n", "four", ",", " é", ":", " two"]
    # Made-up texts of characters at which tokenizers split.
    signs = ["a", "B", "é", "×", "÷", "7", " ", "  ", "\n", "\n\n", ".", ",", "'s", "!", "\u00a0", "\u2003", "<|endoftext|>", "漢", "\r\n", "\x85", "े"]
    for _ in range(1000):
        texts = ["".join(rng.choice(signs, rng.integers(1, 9))) for _ in range(3)]
        ids = [[i for t in x for i in library.encode(t, add_special_tokens=False).ids] for x in (pieces(texts), texts)]
        assert ids[0] == ids[1], texts


def test_wanted_documents_are_found_by_the_orc_reader(spark, tmp_path):
    with open(PATH, encoding="utf-8") as file:
        content = file.read()
    docs = spark.createDataFrame([(i * 2, f"text {i}") for i in range(3000)], "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/ids", content, 2)
    found = find_documents(spark, f"{tmp_path}/ids", [0, 7, 2468, 5998, 6000])
    library = Tokenizer.from_str(content)
    assert {r.doc_id: r.ids for r in found.collect()} == {i: [*library.encode(f"text {i // 2}", add_special_tokens=False).ids, 2] for i in (0, 2468, 5998)}
    assert "PushedFilters: [In(doc_id" in found._jdf.queryExecution().toString()
    assert find_documents(spark, f"{tmp_path}/ids", [1, -5]).count() == 0


@pytest.mark.parametrize("block", [3, 1000])
def test_scan_joins_documents_across_blocks_and_files(spark, tmp_path, block):
    rng = np.random.default_rng(1)
    ids = rng.choice([2, 5, 6, 7], 400, p=[.1, .3, .3, .3]).astype("<u2")
    ids[30:80] = 9  # a document longer than a file
    for i, part in enumerate(np.split(ids, [0, 40, 60, 300])):
        (tmp_path / f"part-{i}").write_bytes(part.tobytes())
    got = sorted(count_document_tokens(read_flat_files(spark, str(tmp_path)), 2, block_ids=block).collect())
    stops = np.flatnonzero(ids == 2) + 1
    starts = np.concatenate([[0], stops])
    expected = [(i, a, b - a, True) for i, (a, b) in enumerate(zip(starts, stops))]
    if starts[-1] < 400:
        expected.append((len(stops), starts[-1], 400 - starts[-1], False))
    assert [tuple(r) for r in got] == expected


def test_large_files_are_read_in_ranges(spark, tmp_path):
    ids = np.full(3000, 7, "<u2")
    ids[[10, 999, 1000, 2500]] = 2
    (tmp_path / "a b%20.bin").write_bytes(ids.tobytes())
    ranges = read_flat_files(spark, str(tmp_path), range_bytes=2000)
    assert sorted((r.start, r.length) for r in ranges.collect()) == [(0, 2000), (2000, 2000), (4000, 2000)]
    got = sorted(count_document_tokens(ranges, 2, block_ids=300).collect())
    assert [tuple(r) for r in got] == [(0, 0, 11, True), (1, 11, 989, True), (2, 1000, 1, True), (3, 1001, 1500, True), (4, 2501, 499, False)]


def test_a_file_beyond_two_gigabytes(spark, tmp_path):
    with open(tmp_path / "ids", "wb") as file:  # a hole takes no disk
        file.truncate((2 << 30) + 4096)
        file.seek(2 << 30)
        file.write(b"\x02\x00")
    got = sorted(count_document_tokens(read_flat_files(spark, str(tmp_path)), 2).collect())
    assert [tuple(r) for r in got] == [(0, 0, (1 << 30) + 1, True), (1, (1 << 30) + 1, 2047, False)]


def test_scan_of_nothing(spark):
    files = spark.createDataFrame([("a", None), ("b", b"")], "path string, content binary")
    assert count_document_tokens(files, 2).count() == 0
