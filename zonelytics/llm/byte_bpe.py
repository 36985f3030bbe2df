"""Encoding of texts to byte-level BPE tokens and back, with the place of every token in its text.

The vocabulary is a file of ranks: one line a token, its bytes in base 64 and
its id. Two neighbouring tokens are merged whenever the file has their joined
bytes, lowest id first, so every way to split a token in two that the file
allows becomes a merge rule of the tokenizers library. That library works on
characters; a fixed table gives each of the 256 bytes a character of its own.

The split pattern always cuts before white space that follows other characters,
so the library encodes each word once, with the white space before it, and
texts are put together from their words. Long texts are worked on in parts.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: Splits a text into the stretches that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place where SPLIT always splits.
BREAK = re.compile(r" (?<=\S )(?=\S)")
#: White space as SPLIT has it, and a word with the white space before it.
WHITE, BLACK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD = re.compile(f"{WHITE}*{BLACK}+|{WHITE}+")
#: Characters of text that the library gets at once.
PART = 200_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it can be printed, else one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printed else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges by ``ranks``; it has no special tokens."""
    characters = byte_characters()
    shown = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (shown[token[:i]], shown[token[i:]])
        for token in sorted(ranks, key=ranks.get) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={shown[t]: rank for t, rank in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@lru_cache(1)
def tokenizer_model(ranks_file: str) -> str:
    """The tokenizer of a file of ranks as text, to be sent to the tasks."""
    return build_tokenizer(read_ranks(ranks_file)).to_str()


@lru_cache(1)
def _loaded(model: str) -> tuple[WordIds, list[bytes]]:
    """The encoder, with the words it knows by now, and the bytes of every id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    tokenizer = Tokenizer.from_str(model)
    back = {character: byte for byte, character in enumerate(byte_characters())}
    tokens = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, rank in tokenizer.get_vocab().items():
        tokens[rank] = bytes(map(back.get, token))
    return WordIds(lambda words: (found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False))), tokens


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, which encode as the whole text does."""
    start = 0
    while len(text) - start > size:
        found = BREAK.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, for which each word is encoded once.

    A word comes with the white space before it, where SPLIT always splits.
    ``encode_words`` gives the ids of new words. Words are forgotten when those
    known have ``limit`` characters together.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[Iterable[int]]], limit: int = 5_000_000):
        self.encode_words, self.limit = encode_words, limit
        self.known, self.size = {}, 0

    def _looked_up(self, texts: list[str]) -> Iterator[bytes]:
        split = [WORD.findall(text) for text in texts]
        if self.size > self.limit:
            self.known, self.size = {}, 0
        new = list(set().union(*split) - self.known.keys())
        self.size += sum(map(len, new))
        self.known.update(zip(new, (array("I", ids).tobytes() for ids in self.encode_words(new))))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; words are looked up for about PART characters at a time."""
        waiting, size = [], 0
        for text in texts:
            if size + len(text) > PART:
                yield from self._looked_up(waiting)
                waiting, size = [], 0
            if len(text) > PART:
                yield b"".join(ids for part in parts(text) for ids in self._looked_up([part]))
            else:
                waiting.append(text)
                size += len(text)
        yield from self._looked_up(waiting)


def character_spans(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and the one after the last, for tokens of ``lengths`` bytes that make up ``text``.

    A token that holds a part of a character covers that character.
    """
    ends = np.cumsum(lengths)
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    return character[ends - lengths], character[ends - 1] + 1


def encode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ids, starts, ends): one row per document.

    ``ids`` holds the tokens as little-endian unsigned 32-bit numbers, ``starts``
    and ``ends`` each one's place in the text in characters, the end not
    included. Null texts count as empty ones, which have no tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_model(ranks_file))
    places = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("starts", places), T.StructField("ends", places)])

    def run(batches):
        words, tokens = _loaded(model.value)
        lengths = np.array([len(t) for t in tokens])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                texts = [t or "" for t in piece.column(1).to_pylist()]
                ids = [np.frombuffer(found, "<u4") for found in words.encode(texts)]
                spans = [character_spans(t.encode(), lengths[i]) for t, i in zip(texts, ids)]
                border = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([i.tobytes() for i in ids], pa.binary()),
                     *(pa.ListArray.from_arrays(border, pa.array(np.concatenate(side), pa.int32())) for side in zip(*spans))],
                    schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with a new column ``into``: the bytes that the tokens in ``ids`` stand for, null where they are null.

    Tokens may hold parts of characters, so only the joined bytes are text. Where
    ``ids`` begin or end inside a character, cast the bytes to string and pass
    them to ``make_valid_utf8``.
    """
    model = encoded.sparkSession.sparkContext.broadcast(tokenizer_model(ranks_file))

    def run(batches):
        _, tokens = _loaded(model.value)
        for batch in batches:
            joined = [None if i is None else b"".join(map(tokens.__getitem__, np.frombuffer(i, "<u4").tolist()))
                      for i in batch.column(ids).to_pylist()]
            yield batch.append_column(into, pa.array(joined, pa.binary()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(into, T.BinaryType())]))
