"""Byte-level BPE encoding and decoding of text columns.

Token ids follow a public rank file: the split pattern cuts a text into parts
and each part is merged by rank. The merging itself is done by the
``tokenizers`` library; words repeat a lot, so each task remembers the ids of
those it has met. Decoding reverses the byte table of the ranks; a character
that is split over tokens comes back whole because bytes are joined first.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tidewater.llm import textbatch

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Remembered words per task; beyond it, all but the latest are forgotten.
CACHE_WORDS = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of their id."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [found[i] for i in range(len(found))]


class ByteBpe:
    """Encoder and decoder for one list of ranked tokens."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self._ready = False

    def __getstate__(self) -> list[bytes]:
        return self.tokens

    def __setstate__(self, tokens: list[bytes]) -> None:
        self.__init__(tokens)

    def _prepare(self) -> None:
        chars = byte_characters()
        self._shown = {b: c for b, c in enumerate(chars)}
        shown = [t.decode("latin-1").translate(self._shown) for t in self.tokens]
        vocab = {s: i for i, s in enumerate(shown)}
        # Any two tokens that together spell a token merge at that token's rank.
        merges = [(s[:k], s[k:]) for s in shown for k in range(1, len(s))
                  if s[:k] in vocab and s[k:] in vocab]
        self._model = models.BPE(vocab=vocab, merges=merges, ignore_merges=True)
        self._split = regex.compile(PATTERN)
        self._parts: dict[str, bytes] = {}
        self._words: dict[str, bytes | None] = {}
        self._lengths = np.array([len(t) for t in self.tokens], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._ready = True

    def _ids(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers, part by part."""
        out = []
        for part in self._split.findall(text):
            ids = self._parts.get(part)
            if ids is None:
                shown = part.encode("utf-8").decode("latin-1").translate(self._shown)
                ids = np.array([t.id for t in self._model.tokenize(shown)], np.int32).tobytes()
                if len(self._parts) >= CACHE_WORDS:
                    self._parts.clear()
                self._parts[part] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.

        No token reaches from a visible character into a following space, so a
        text may be cut before such spaces. Words that begin with white space
        could belong to a longer run of it; texts with such words go in whole.
        """
        if not self._ready:
            self._prepare()
        first, *rest = text.split(" ")
        known = self._words
        for word in set(rest).difference(known):
            known[word] = None if not word or word[0].isspace() else self._ids(" " + word)
        try:
            ids = self._ids(first) + b"".join([known[w] for w in rest])
        except TypeError:
            ids = self._ids(text)
        if len(known) > CACHE_WORDS:
            known.clear()
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        if not self._ready:
            self._prepare()
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self._starts[ids] - ends + lengths, lengths)
        at += np.arange(len(at))
        return self._bytes[at].tobytes()

    def starts(self, ids: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the character it begins in, and whether it begins inside it."""
        if not len(ids):
            return np.zeros(0, np.int32), np.zeros(0, bool)
        lengths = self._lengths[ids]
        begin = np.cumsum(lengths) - lengths
        head = (data & 0xC0) != 0x80
        return (np.cumsum(head, dtype=np.int32) - 1)[begin], ~head[begin]


def encode_texts(docs: DataFrame, bpe: ByteBpe, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``ids`` and, for each id, ``starts`` and ``n_split``.

    ``starts`` holds the character position at which each token begins and
    ``n_split`` counts tokens that begin inside a character. Null and empty
    texts have no tokens. Special tokens' strings count as ordinary text.
    """
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
                       + ["ids array<int>", "starts array<int>", "n_split bigint"])
    shared = docs.sparkSession.sparkContext.broadcast(bpe)  # the vocabulary, about a megabyte

    def lists(rows: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbatch.slices(batch.column("text")):
                rows = batch.slice(texts.first, len(texts))
                ids = [shared.value.encode(t or "") for t in rows.column("text").to_pylist()]
                spans = [shared.value.starts(i, texts.data[a:b])
                         for i, a, b in zip(ids, texts.offsets, texts.offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in keep), lists(ids), lists([s for s, _ in spans]),
                     pa.array([int(s.sum()) for _, s in spans], pa.int64())],
                    names=[*keep, "ids", "starts", "n_split"])

    return docs.select(*keep, "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, bpe: ByteBpe, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``decoded``, the bytes that column ``ids`` stands for."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*keep).schema]
                       + ["decoded binary"])
    shared = encoded.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                ids = rows.column("ids")
                flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *(ids.value_lengths().to_pylist())])
                decoded = [shared.value.decode(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in keep), pa.array(decoded, pa.binary())],
                    names=[*keep, "decoded"])

    return encoded.select(*dict.fromkeys([*keep, "ids"])).mapInArrow(run, schema)


def encode_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of ids and of decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = ByteBpe(read_ranks(os.path.join(folder, RANK_FILE)))
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), bpe, ["doc_id"])
    listed = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "n_split", "ids")
    digests = ["doc_id", "n_tokens", "ids_sha256", "n_split"]
    return decode_ids(listed, bpe, digests).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "n_split")
