"""Encode texts with a SentencePiece BPE model, and decode them, in whole-batch numpy steps.

No piece of such a model runs from one word into the next, so each distinct word of a batch
is encoded once. All words merge in rounds: every word finds its best pair, all of them
merge at the same time, and finished words leave.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovalrank.llm import spans
from ovalrank.llm.tables import read_table, shared

_SPACE = "▁"  # stands for a blank within pieces
_NONE = np.int64(1 << 40)

#: Bytes of text encoded at once. The more, the more words are repeats.
SLAB_BYTES = 5 << 20


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every range, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


@dataclass
class PieceModel:
    """Tables of a BPE model with byte fallback, without normalization rules.

    A symbol is the id of a piece, or ``unknown`` + code point for a character that is none.
    """

    pieces: list[str]
    kinds: np.ndarray       # 1 normal, 2 unknown, 3 control, 6 byte
    end_id: int
    pairs: np.ndarray       # left symbol << 32 | right symbol, ascending
    ranks: np.ndarray       # by pair, best first; equal scores have equal ranks
    merged: np.ndarray      # by pair
    characters: np.ndarray  # symbol by code point
    byte_ids: np.ndarray
    output: pa.Array        # bytes by id

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file, which the Spark driver must be able to open."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        pieces, kinds = [p.piece for p in proto.pieces], np.array([p.type for p in proto.pieces])
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or not rules.add_dummy_prefix
                or rules.remove_extra_whitespaces or rules.precompiled_charsmap or not set(kinds.tolist()) <= {1, 2, 3, 6}):
            raise ValueError("only BPE models with byte fallback, a first blank and no normalization are supported")
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("the model has pieces that run from one word into the next")
        ids = {p: i for i, p in enumerate(pieces) if kinds[i] == 1}
        characters = np.arange(0x110000, dtype=np.int64) + len(pieces)
        for piece, i in ids.items():
            if len(piece) == 1:
                characters[ord(piece)] = i
        symbol = lambda part: ids.get(part) if len(part) > 1 else int(characters[ord(part)])
        order = {score: rank for rank, score in enumerate(sorted({proto.pieces[i].score for i in ids.values()}, reverse=True))}
        found = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = (order[proto.pieces[i].score], i)
        pairs = np.array(sorted(found), dtype=np.int64)
        byte_ids = np.array([pieces.index(f"<0x{b:02X}>") for b in range(256)])
        output = [b"" if kind == 3 else b" \xe2\x81\x87 " if kind == 2 else bytes([int(p[3:5], 16)]) if kind == 6
                  else p.replace(_SPACE, " ").encode() for p, kind in zip(pieces, kinds)]
        return cls(pieces, kinds, pieces.index("</s>"), pairs, np.array([found[p][0] for p in pairs.tolist()], dtype=np.int64),
                   np.array([found[p][1] for p in pairs.tolist()], dtype=np.int64), characters, byte_ids, pa.array(output, pa.large_binary()))

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; the rank is ``_NONE`` if they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = self.pairs[at] == key
        return np.where(known, self.ranks[at], _NONE), self.merged[at]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of each word after all merges, one word after another, and their numbers.

        In a round a word merges all places of its best pair from left to right. If one of
        these merges made a pair that is as good or better, only the first one counts.
        """
        done_words, done_sizes, done_symbols = [], [], []
        words = np.flatnonzero(sizes > 0)
        sizes = sizes[words]
        rank, new = self._pairs_of(symbols, sizes)
        while len(words):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank, starts)
            over = best == _NONE
            if over.any():
                done_words.append(words[over])
                done_sizes.append(sizes[over])
                stay = np.repeat(~over, sizes)
                done_symbols.append(symbols[~stay])
                symbols, rank, new = symbols[stay], rank[stay], new[stay]
                words, sizes, best = words[~over], sizes[~over], best[~over]
                if not len(words):
                    break
            word = np.repeat(np.arange(len(words)), sizes)
            hit = np.flatnonzero(rank == best[word])
            chain = np.ones(len(hit), dtype=bool)  # a place right after another one is free only every second time
            chain[1:] = np.diff(hit) != 1
            head = np.maximum.accumulate(np.where(chain, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - head) % 2 == 0]
            of = word[hit]
            first = np.ones(len(hit), dtype=bool)
            first[1:] = of[1:] != of[:-1]
            if not first.all():
                after = np.minimum(hit + 2, len(symbols) - 1)
                right = np.where((hit + 2 < len(symbols)) & (word[after] == of), self._lookup(new[hit], symbols[after])[0], _NONE)
                before = np.maximum(hit - 1, 0)
                joined = np.zeros(len(hit), dtype=bool)
                joined[1:] = np.diff(hit) == 2
                previous = np.where(joined, new[np.maximum(hit - 2, 0)], symbols[before])
                left = np.where((hit > 0) & (word[before] == of), self._lookup(previous, new[hit])[0], _NONE)
                alone = np.zeros(len(words), dtype=bool)
                alone[of[np.minimum(left, right) <= best[of]]] = True
                hit = hit[first | ~alone[of]]
                of = word[hit]
            symbols[hit] = new[hit]
            stay = np.ones(len(symbols), dtype=bool)
            stay[hit + 1] = False
            sizes = sizes - np.bincount(of, minlength=len(words))
            symbols, rank, new, word = symbols[stay], rank[stay], new[stay], word[stay]
            at = hit - np.arange(len(hit))
            touched = np.zeros(len(symbols), dtype=bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(touched)
            following = np.minimum(changed + 1, len(symbols) - 1)
            inside = (changed + 1 < len(symbols)) & (word[following] == word[changed])
            found, new[changed] = self._lookup(symbols[changed], symbols[following])
            rank[changed] = np.where(inside, found, _NONE)
        if not done_words:
            return symbols[:0], np.zeros(0, dtype=np.int64)
        words, sizes, symbols = map(np.concatenate, (done_words, done_sizes, done_symbols))
        order = np.argsort(words)
        return symbols[_ranges((np.cumsum(sizes) - sizes)[order], sizes[order])], sizes[order]

    def _pairs_of(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, new = np.full(len(symbols), _NONE), np.zeros(len(symbols), dtype=np.int64)
        if len(symbols) > 1:
            rank[:-1], new[:-1] = self._lookup(symbols[:-1], symbols[1:])
            rank[np.cumsum(sizes) - 1] = _NONE
        return rank, new

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and where each text's start."""
        texts = texts.cast(pa.large_string()).fill_null("")
        blank = pc.replace_substring(texts, " ", _SPACE)
        full = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", _SPACE).cast(pa.large_string()), blank,
                                           pa.scalar("", pa.large_string()))
        data, offsets = spans.text_bytes(full)
        if not len(data):
            return np.full(len(texts), self.end_id), np.arange(len(texts) + 1)
        mark = np.zeros(len(data) + 3, dtype=bool)  # a space sign starts three bytes on
        mark[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        begins = mark[3:] & ~mark[:-3]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                                 [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
        coded = every.dictionary_encode()
        word_bytes, word_at = spans.text_bytes(coded.dictionary)
        points = np.frombuffer(word_bytes.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        lengths = np.concatenate([[0], np.cumsum((word_bytes & 0xC0) != 0x80)])
        symbols, sizes = self.merge(self.characters[points], np.diff(lengths[word_at]))
        ids, first = self._with_bytes(symbols, sizes)
        index = coded.indices.to_numpy()
        counts = np.diff(first)[index]
        flat = ids.astype(np.int32)[_ranges(first[index], counts)]
        at = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return np.insert(flat, at[1:], self.end_id), at + np.arange(len(at))

    def _with_bytes(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with unknown characters as their bytes, and where each word's start."""
        first = np.concatenate([[0], np.cumsum(sizes)])
        unknown = np.flatnonzero(symbols >= len(self.pieces))
        if not len(unknown):
            return symbols, first
        encoded = [chr(s - len(self.pieces)).encode() for s in symbols[unknown].tolist()]
        width = np.ones(len(symbols), dtype=np.int64)
        width[unknown] = [len(e) for e in encoded]
        at = np.concatenate([[0], np.cumsum(width)])
        ids = np.repeat(symbols, width)
        ids[_ranges(at[unknown], width[unknown])] = self.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        return ids, at[first]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts of the id sequences. The blank before the first word goes; bytes that form no character become U+FFFD."""
        data, at = spans.text_bytes(self.output.take(pa.array(ids)))
        at = at[first]
        shown = np.flatnonzero(self.kinds[ids] != 3)
        lead = np.append(shown, len(ids))[np.searchsorted(shown, first[:-1])]
        has = lead < first[1:]
        space = np.array([p.startswith(_SPACE) for p in self.pieces])
        skip = np.zeros(len(lead), dtype=np.int64)
        skip[has] = space[ids[lead[has]]]
        whole = data.tobytes()
        return pa.array([whole[a:b].decode(errors="replace") for a, b in zip((at[:-1] + skip).tolist(), at[1:].tolist())], pa.string())


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of whole texts, each with an end id; a null or empty text has the end id alone."""
    sent = shared(docs.sparkSession, model)

    def run(batches):
        for batch in spans.slabs(batches, 1, SLAB_BYTES):
            ids, first = sent().encode(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int32))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ids, and digests of both: ``ids_sha256`` and ``decoded_sha256``.

    Ids are hashed as decimal numbers with a blank between. Null ids count as none. Columns of
    these three names are replaced.
    """
    sent = shared(encoded.sparkSession, model)
    added = ["decoded", "ids_sha256", "decoded_sha256"]
    kept = [c for c in encoded.columns if c not in added]
    at = kept.index(ids_col)
    rows = encoded.select(*[F.col(f"`{c}`") for c in kept])
    schema = rows.select("*", *[F.lit("").alias(c) for c in added]).schema

    def run(batches):
        numbers = pa.array([f"{i} ".encode() for i in range(len(sent().pieces))], pa.large_binary())
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                lists = part.column(at)
                first = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                texts = sent().decode(ids, first)
                data, ends = spans.text_bytes(numbers.take(pa.array(ids)))
                data, ends = memoryview(data), ends[first].tolist()
                digests = [hashlib.sha256(data[a:max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
                text_digests = [hashlib.sha256(t.encode()).hexdigest() for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, texts, pa.array(digests), pa.array(text_digests)], [*kept, *added])

    return rows.mapInArrow(run, schema)


def encode_and_decode(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids) of ``docs`` with the model in a tokenizer folder."""
    model = PieceModel.load(os.path.join(folder, "piece_bpe_32k.model"))
    return decode_ids(encode_texts(docs, model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256", "ids")


def encoded_documents(spark, folder: str) -> DataFrame:
    """Each text of ``documents`` in pieces and back: number of ids, and digests of ids and decoded text."""
    return encode_and_decode(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"]).drop("ids")
