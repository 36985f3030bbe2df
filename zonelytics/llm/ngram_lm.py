"""Stupid-backoff language-model scores of documents from n-gram counts of the whole corpus.

A token scores the relative frequency of the longest n-gram that ends in it and
occurs at least ``least`` times; each step to a shorter one multiplies by
``backoff``. By default n-grams seen only once are left out: the scored
document alone would vouch for them.

Documents are gathered in blocks of a bounded number of tokens. The n-grams of
a block are exploded and counted there, so that a very frequent one is a single
entry per block, and dealt by ranges of their hash to the partitions of the
count table. Each partition adds up its n-grams and joins the sums back to the
blocks that asked; there every token is scored and summed per document. The
shuffled rows hold many n-grams each, as sorted arrays, which keeps them
several times smaller than one row per n-gram and document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelytics.llm.packing import encode, read_ranks, vocabulary
from zonelytics.llm.shared import stored

#: Larger blocks shuffle fewer n-grams; a block is worked through in slices, which bound the memory for sorting.
BLOCK_TOKENS = 8_000_000
SLICE_TOKENS = 1_000_000
#: Occurrences of n-grams for each partition of the count table, before equal ones are merged.
PART_GRAMS = 8_000_000


def token_blocks(docs: DataFrame, key: str, text: str, order: int, tokenizer_dir: str | None) -> DataFrame:
    """(block, docs, lengths, context, tokens, n_tokens): pieces of documents, one after another.

    Long documents are cut; each further piece repeats the ``context`` tokens
    before it. A null text has no tokens. ``tokens`` is compressed.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    key_type = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(key_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("context", T.ArrayType(T.LongType())),
        T.StructField("tokens", T.BinaryType()), T.StructField("n_tokens", T.LongType())])

    def gather(batches):
        encoding, first = vocabulary(ranks.value), TaskContext.get().partitionId() << 32
        held, size, block, doc_type = [], 0, 0, None

        def row():
            owners, context, tokens = zip(*held)
            lengths = [len(t) for t in tokens]
            return pa.RecordBatch.from_arrays([
                pa.array([first + block], pa.int64()), pa.array([owners], pa.list_(doc_type)),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([context], pa.list_(pa.int64())),
                pa.array([pa.compress(np.concatenate(tokens).tobytes(), "zstd", asbytes=True)], pa.binary()),
                pa.array([sum(lengths) - sum(context)], pa.int64())], schema.names)

        for batch in batches:
            doc_type = batch.column(0).type
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.frombuffer(encode(value.as_py() or "", encoding), "<u4")
                for start in range(0, max(len(tokens), 1), SLICE_TOKENS):
                    context = min(start, order - 1)
                    held.append((doc, context, tokens[start - context:start + SLICE_TOKENS]))
                    size += len(held[-1][2]) + 1
                    if size >= BLOCK_TOKENS:
                        yield row()
                        held, size, block = [], 0, block + 1
        if held:
            yield row()

    return stored(docs.select(key, text).mapInArrow(gather, schema), "lm-tokens")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to a number of its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def explode(tokens: bytes, lengths: np.ndarray, context: np.ndarray, order: int) -> Iterator[tuple]:
    """(pieces, grams, own) for one slice of a block after another.

    ``grams[n - 1]`` holds the hash of the n-gram that ends in each token, 0 where
    the text has too few tokens before it; ``own`` is false for context.
    """
    ends = np.cumsum(lengths)
    begins = ends - lengths
    block = np.frombuffer(pa.decompress(tokens, 4 * int(ends[-1]), "zstd", asbytes=True), "<u4")
    for pieces in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(begins // SLICE_TOKENS)) + 1):
        token = block[begins[pieces[0]]:ends[pieces[-1]]].astype(np.uint64) + np.uint64(1)
        at = np.arange(len(token)) - np.repeat(begins[pieces] - begins[pieces[0]], lengths[pieces])
        grams = np.zeros((order, len(token)), np.uint64)
        gram = grams[0] = _mixed(token)
        for n in range(1, order):
            gram = np.concatenate((gram[:1], _mixed(gram[:-1] + token[1:])))
            grams[n] = np.where(at >= n, gram, 0)
        yield pieces, grams, at >= np.repeat(context[pieces], lengths[pieces])


def block_counts(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """(part, block, grams, counts): the distinct n-grams of every block, by ranges of their hash."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lengths, context, tokens in zip(*batch.columns):
                found = []
                for _, ending, own in explode(tokens.as_py(), lengths.values.to_numpy(), context.values.to_numpy(), order):
                    grams, n = np.unique(ending, return_counts=True)
                    np.subtract.at(n, np.searchsorted(grams, ending[:, ~own].ravel()), 1)  # counted with the piece before
                    found.append((grams, n))
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n for _, n in found]), len(grams))
                n[grams == 0] = 0
                if not len(grams):
                    continue
                part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
                spans = list(zip(cuts, cuts[1:]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[cuts[:-1]]), pa.array([block.as_py()] * len(spans), pa.int64()),
                    pa.array([grams[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([n[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary())], ["part", "block", "grams", "counts"])

    return blocks.select("block", "lengths", "context", "tokens").mapInArrow(
        count, "part long, block long, grams binary, counts binary")


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _to_planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: small numbers shuffle as little more than a byte each."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def finder(grams: np.ndarray):
    """A function from hashes to their places in the sorted array ``grams``, which holds them all."""
    bits = np.uint64(64 - len(grams).bit_length())
    first = np.searchsorted(grams, np.arange(1 << len(grams).bit_length(), dtype=np.uint64) << bits) if len(grams) else None

    def find(hashes: np.ndarray) -> np.ndarray:
        if first is None:
            return np.zeros(0, np.int64)
        at = first[(hashes >> bits).astype(np.int64)]
        off = np.flatnonzero(grams[at] != hashes)
        while len(off):  # a few steps: hashes spread evenly, about one to a place
            at[off] += 1
            off = off[grams[at[off]] != hashes[off]]
        return at

    return find


def corpus_counts(counts: DataFrame) -> DataFrame:
    """(block, part, totals): for the n-grams of every row of ``counts``, how often the whole corpus holds them."""

    def add(rows: pa.Table) -> pa.Table:
        _, place = np.unique(_joined(rows["grams"], "<u8"), return_inverse=True)
        totals = np.bincount(place, _joined(rows["counts"], "<u4"))[place]
        ends = np.cumsum([len(g) // 8 for g in rows["grams"].to_pylist()])
        return pa.table({"block": rows["block"], "part": rows["part"],
                         "totals": pa.array([_to_planes(t) for t in np.split(totals, ends[:-1])], pa.binary())})

    return counts.groupBy("part").applyInArrow(add, "block long, part long, totals binary")


def score(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = 2, backoff: float = 0.4, least: int = 2,
          tokenizer_dir: str | None = None) -> DataFrame:
    """(``key``, n_tokens, log_score, mean_log_score) for every document, by counts over all documents.

    N-grams of two or more tokens count from ``least`` occurrences on; 1 keeps
    all. Rows that share a key are one document. A text without tokens has the
    log score 0 and a null mean.
    """
    blocks = token_blocks(docs, key, text, order, tokenizer_dir)
    total = blocks.agg(F.sum("n_tokens")).first()[0] or 1
    counts = corpus_counts(block_counts(blocks, order, math.ceil(total * order / PART_GRAMS)))

    def judge(block: pa.Table, answers: pa.Table) -> pa.Table:
        owners, lengths, context = (block[c].combine_chunks().flatten() for c in ("docs", "lengths", "context"))
        lengths = lengths.to_numpy()
        slices = lambda: explode(block["tokens"][0].as_py(), lengths, context.to_numpy(), order)
        find = finder(np.unique(np.concatenate([np.unique(grams) for _, grams, _ in slices()])))
        totals = np.concatenate([np.zeros(0, np.int64), *map(_from_planes, answers.sort_by("part")["totals"].to_pylist())])
        n_tokens, log_score = np.zeros(len(lengths), np.int64), np.zeros(len(lengths))
        for pieces, grams, own in slices():
            seen = [totals[find(g)] for g in grams]
            share = seen[0] / total * backoff ** (order - 1)
            for k in range(1, order):
                known = np.flatnonzero(seen[k] >= max(least, 1))
                share[known] = seen[k][known] / seen[k - 1][known - 1] * backoff ** (order - 1 - k)
            owner = np.repeat(np.arange(len(pieces)), lengths[pieces])[own]
            n_tokens[pieces] = np.bincount(owner, minlength=len(pieces))
            log_score[pieces] = np.bincount(owner, np.log(share[own]), len(pieces))
        return pa.table({"doc": owners, "n": n_tokens, "log_score": log_score})

    schema = T.StructType([T.StructField("doc", docs.schema[key].dataType), T.StructField("n", T.LongType()),
                           T.StructField("log_score", T.DoubleType())])
    judged = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(judge, schema)
    return judged.groupBy("doc").agg(F.sum("n").alias("n_tokens"), F.sum("log_score").alias("log_score")).select(
        F.col("doc").alias(key), "n_tokens", "log_score", F.expr("try_divide(log_score, n_tokens)").alias("mean_log_score"))
