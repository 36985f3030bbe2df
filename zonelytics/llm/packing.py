"""Packing of tokenised documents into fixed windows, related documents together.

A document becomes its token ids and an end mark. Whole windows are cut off
first; the pieces that are left, each shorter than a window, are packed by
lexical retrieval: they are dealt into shards of about ``shard_pieces``, each
with an inverted index of its token ids and BM25 weights. Shards are ranges of
a lexical signature, the two terms with the highest weights in a piece, so
pieces on one subject meet wherever they are in the corpus. A seed piece asks
its shard's index for unused neighbours, and they fill the seed's window in
order of score. The last one is cut to fit, and its rest is the next seed, so
only the last sequence of a shard can have padding.

Document frequencies and the mean length cover all pieces of the corpus; they
have one entry for each token of the vocabulary at most. Null texts count as
empty ones: the end mark alone.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelytics.llm.byte_bpe import SPLIT, parts
from zonelytics.llm.shared import stored

#: The vocabulary's special token, with the id after the last rank.
MARK = "<|endoftext|>"
#: Bytes of a token id; the end mark is id 0.
WIDTH = 4
END = bytes(WIDTH)
K1, B = 1.2, 0.75
#: Pieces whose signatures are gathered for each shard, to set the shards' bounds.
SAMPLES_PER_SHARD = 32


@lru_cache(1)
def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={MARK: len(table)})


def encode(text: str, encoding: tiktoken.Encoding) -> bytes:
    """Token ids of ``text`` as little-endian unsigned 32-bit numbers.

    The vocabulary's mark for the end of a text is one token where a text holds it.
    """
    return b"".join(
        array("I", encoding.encode(part, allowed_special="all") if MARK in part else encoding.encode_ordinary(part)).tobytes()
        for part in parts(text))


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level vocabulary file in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def tokenised_pieces(docs: DataFrame, key: str, text: str, window: int, ranks: bytes) -> DataFrame:
    """(``key``, start, length, doc_tokens, ids): every document cut at multiples of ``window``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches):
        encoding = vocabulary(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                owner, start, length, total, ids = [], [], [], [], []
                for i, whole in enumerate(batch.column(1).slice(at, 256).to_pylist(), at):
                    tokens = encode(whole or "", encoding) + END
                    for a in range(0, len(tokens), WIDTH * window):
                        part = tokens[a:a + WIDTH * window]
                        owner.append(i)
                        start.append(a // WIDTH)
                        length.append(len(part) // WIDTH)
                        total.append(len(tokens) // WIDTH)
                        ids.append(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())], schema.names)

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)]
                          + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens")]
                          + [T.StructField("ids", T.BinaryType())])
    return docs.select(key, text).mapInArrow(cut, schema)


def document_frequencies(pieces: DataFrame) -> pd.DataFrame:
    """(token, n): in how many pieces each token id occurs; at most one row per vocabulary entry."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                seen = np.unique(np.frombuffer(ids, "<u4"))
                if seen[-1] >= len(total):
                    total = np.append(total, np.zeros(int(seen[-1]) + 1 - len(total), np.int64))
                total[seen] += 1
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "n"])

    return pieces.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()


def bm25_weights(idf: np.ndarray, count: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    return idf * count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_length))


def signature(piece: np.ndarray, idf: np.ndarray, mean_length: float) -> int:
    """The two terms with the highest BM25 weights in ``piece``, the first one in the higher bits, and 15 bits left free."""
    term, count = np.unique(piece, return_counts=True)
    weight = bm25_weights(idf[term], count, len(piece), mean_length)
    first = int(weight.argmax())
    weight[first] = -1
    return int(term[first]) << 39 | int(term[weight.argmax()]) << 15


def with_signature(pieces: DataFrame, idf: np.ndarray, mean_length: float) -> DataFrame:
    """``pieces`` (columns row and ids among them) and their ``signature``; the row's hash orders equal ones."""
    shared = pieces.sparkSession.sparkContext.broadcast(idf)

    def sign(batches):
        for batch in batches:
            found = [signature(np.frombuffer(ids, "<u4"), shared.value, mean_length) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("signature", pa.array(found, pa.int64()))

    signed = pieces.mapInArrow(sign, T.StructType([*pieces.schema, T.StructField("signature", T.LongType())]))
    return signed.withColumn("signature", F.col("signature") + F.pmod(F.xxhash64("row"), F.lit(1 << 15)))


class Index:
    """Inverted index of one shard: for each token id the pieces that hold it and their BM25 weight."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, mean_length: float):
        terms, counts = zip(*(np.unique(p, return_counts=True) for p in pieces))
        owner = np.repeat(np.arange(len(pieces)), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts)
        weight = bm25_weights(idf[term], count, np.array([len(p) for p in pieces])[owner], mean_length)
        order = np.argsort(term, kind="stable")
        self.terms, self.size = terms, len(pieces)
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(idf) + 1))

    def keep(self, pieces: np.ndarray) -> None:
        """Forget all entries but those of ``pieces`` (true where kept)."""
        kept = pieces[self.owner]
        self.first = np.concatenate(([0], np.cumsum(kept)))[self.first]
        self.owner, self.weight = self.owner[kept], self.weight[kept]

    def scores(self, piece: int) -> np.ndarray:
        """BM25 score of every piece in the shard for the tokens of ``piece``."""
        begin, end = self.first[self.terms[piece]], self.first[self.terms[piece] + 1]
        size = end - begin
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        return np.bincount(self.owner[at], self.weight[at], self.size)


def fill_windows(pieces: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> list[tuple]:
    """(piece, start in it, length, sequence, offset) for all parts, every window but the last full."""
    index, indexed = Index(pieces, idf, mean_length), len(pieces)
    unused = np.ones(len(pieces), bool)
    rest = None  # a piece that was cut: (number, where its rest starts)
    out, sequence, fresh = [], 0, 0
    while True:
        if rest is None:
            while fresh < len(pieces) and not unused[fresh]:
                fresh += 1
            if fresh == len(pieces):
                return out
            rest, unused[fresh] = (fresh, 0), False
        seed, start = rest
        rest, offset = None, len(pieces[seed]) - start
        out.append((seed, start, offset, sequence, 0))
        left = np.flatnonzero(unused)
        if len(left) < 0.7 * indexed:
            index.keep(unused)
            indexed = len(left)
        if offset < window and len(left):
            for other in left[np.argsort(-index.scores(seed)[left], kind="stable")].tolist():
                length = min(len(pieces[other]), window - offset)
                out.append((other, 0, length, sequence, offset))
                unused[other] = False
                offset += length
                if length < len(pieces[other]):
                    rest = (other, length)
                if offset == window:
                    break
        sequence += 1


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 1024, shard_pieces: int = 1024,
         tokenizer_dir: str | None = None) -> DataFrame:
    """(``key``, start, length, doc_tokens, ids, sequence_id, offset): one row per packed piece.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers,
    ``start`` its place in the document and ``offset`` its place in the sequence.
    """
    pieces = stored(tokenised_pieces(docs, key, text, window, read_ranks(tokenizer_dir)), "token-pieces")
    # Row numbers of a stored table: the same whenever a task is repeated.
    numbered = pieces.withColumn("row", F.monotonically_increasing_id())
    whole = numbered.where(F.col("length") == window).select(
        *pieces.columns, (F.col("row") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = numbered.where(F.col("length") < window)
    n, mean_length = short.agg(F.count("*"), F.avg("length")).first()
    if not n:
        return whole
    seen = document_frequencies(short)
    idf = np.zeros(int(seen["token"].max()) + 1, np.float64)
    idf[seen["token"]] = np.log1p((n - seen["n"] + 0.5) / (seen["n"] + 0.5))
    shards = math.ceil(n / shard_pieces)
    every = max(1, shard_pieces // SAMPLES_PER_SHARD)
    sample = short.where(F.pmod(F.xxhash64("row", F.lit("sample")), F.lit(every)) == 0).select("row", "ids")
    known = np.sort(with_signature(sample, idf, mean_length).select("signature").toPandas()["signature"].to_numpy())
    bounds = known[np.arange(1, shards) * len(known) // shards]

    @F.pandas_udf("long")
    def shard(signatures: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, signatures.to_numpy(), "right"))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        tokens = [np.frombuffer(ids, "<u4") for ids in group["ids"]]
        piece, start, length, sequence, offset = map(np.array, zip(*fill_windows(tokens, idf, mean_length, window)))
        return pd.DataFrame({
            key: group[key].to_numpy()[piece], "start": group["start"].to_numpy()[piece] + start, "length": length,
            "doc_tokens": group["doc_tokens"].to_numpy()[piece],
            "ids": [tokens[p][s:s + n].tobytes() for p, s, n in zip(piece, start, length)],
            "sequence_id": 2 * ((int(group["shard"].iloc[0]) << 32) + sequence), "offset": offset})

    packed = (
        with_signature(short, idf, mean_length).withColumn("shard", shard("signature")).drop("signature")
        .groupBy("shard").applyInPandas(fill, whole.schema)
    )
    return whole.unionByName(packed)
