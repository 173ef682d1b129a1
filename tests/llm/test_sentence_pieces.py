"""The encoder and decoder against the sentencepiece library."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import sentencepiece

from ovalrank.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from tests.llm.odd_rows import documents, made_up_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library():
    model, library = PieceModel.load(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH)
    rng = random.Random(4)
    texts = [*made_up_texts(), "  a  b ", "▁▁x ▁ y", "\x00a", "x" * 3001, "ab" * 999, " " * 77, "\n\n", "日本語 😀 ﬁ", "</s> <0x41>",
             *("".join(rng.choice("abcdeth  \nin") for _ in range(rng.randint(1, 300))) for _ in range(500))]
    ids, first = model.encode(pa.array(texts))
    expected = [library.encode(t or "", add_eos=True) for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected
    assert model.decode(ids, first).to_pylist() == [library.decode(e) for e in expected]


def test_tables(spark):
    model = PieceModel.load(PATH)
    docs = documents(spark, ["a  b", None, "", "é"])
    rows = {r.doc_id: r for r in decode_ids(encode_texts(docs, model), model).collect()}
    assert [rows[i].decoded for i in (0, 3, 6, 9)] == ["a  b", "", "", "é"] and rows[3].ids == [2]
    assert decode_ids(encode_texts(docs.limit(0), model), model).count() == 0


def test_workers_need_no_copy_of_the_package(tmp_path):
    """Python starts in another folder, and only the Spark driver knows where the package is."""
    code = """
import os, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from ovalrank.llm.sentence_pieces import encode_and_decode
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
assert encode_and_decode(docs, os.environ["TOKENIZER_DIR"]).first().n_tokens > 2
"""
    root = str(Path(__file__).resolve().parents[2])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", code, root], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert ran.returncode == 0, ran.stderr[-2000:]
