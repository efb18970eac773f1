"""Byte-level BPE encoding and decoding over Arrow batches.

The vocabulary comes from a rank file (one base64 token and its rank a
line).  The driver reads it once and turns it into a ``tokenizers`` model,
whose tokens are strings in which every byte stands as one printable
character; tasks receive the finished model, so executors need no file.

A text is cut by ``SPLIT_PATTERN`` and each piece is encoded by itself.  A
space starts a new piece unless white space stands on both sides of it, so a
word after a space has the same ids wherever it occurs, and a worker encodes
it only once.
Decoding reverses the byte table and joins bytes before it reads characters,
so a character split over several tokens comes back whole.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from courtline.llm.storage import corpus_table, sliced
from courtline.llm.words import to_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_AFTER_SPACE = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
_INNER_SPACE = regex.compile(r"(?<=\s) (?=\s)")
_CACHED = 500_000
_CACHED_CHARACTERS = 64


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is printable in
    Latin-1, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = sorted(ranks, key=ranks.get)
    if list(map(ranks.get, tokens)) != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return tokens


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that are left when all merges of lower rank are done."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = pairs.index(min(pairs))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A ``tokenizers`` model with the vocabulary and merges of the ranks."""
    characters = byte_characters()
    written = lambda token: "".join(characters[b] for b in token)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merges = [tuple(map(written, _last_merge(t, ranks))) for t in tokens if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({written(t): i for t, i in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class WordEncoder:
    """Packed ids of texts; ids of pieces, and of words after a space, stay in
    two bounded caches."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}

    def pack(self, texts: list[str]) -> list[bytes]:
        """Ids of texts, piece by piece."""
        split, ids = list(map(self.split, texts)), self.pieces
        new = list({piece for pieces in split for piece in pieces}.difference(ids))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        ids.update((piece, array("I", f.ids).tobytes()) for piece, f in zip(new, found))
        packed = [b"".join(map(ids.__getitem__, pieces)) for pieces in split]
        _trim(ids, new)
        return packed

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [[text] if _has_inner_space(text) else text.split(" ")
                 for text in (text or "" for text in texts)]
        ids = self.after_space
        new = list({word for words in split for word in words[1:]}.difference(ids))
        ids.update(zip(new, self.pack([" " + word for word in new])))
        packed = [start + b"".join(map(ids.__getitem__, words[1:]))
                  for start, words in zip(self.pack([words[0] for words in split]), split)]
        _trim(ids, new)
        return packed


def _has_inner_space(text: str) -> bool:
    """Whether a space has white space on both sides."""
    return any(pair in text for pair in _AFTER_SPACE) and bool(_INNER_SPACE.search(text))


def _trim(cache: dict[str, bytes], new: list[str]) -> None:
    """Forget long entries, and all new ones once the cache is full."""
    full = len(cache) > _CACHED
    for entry in new:
        if full or len(entry) > _CACHED_CHARACTERS:
            del cache[entry]


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """The worker's encoder, which keeps its caches from task to task."""
    return WordEncoder(model)


def token_offsets(ids: np.ndarray, lengths: np.ndarray, text: bytes) -> np.ndarray:
    """First and one past the last character of each token, one row a token.

    A token that holds only part of a character spans that whole character.
    """
    ends = np.cumsum(lengths[ids])
    starts = ends - lengths[ids]
    lead = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    character = np.cumsum(lead) - 1
    return np.stack([character[starts], character[ends - 1] + 1], 1) if len(ids) \
        else np.zeros((0, 2), np.int64)


def encode(df: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text",
           offsets: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns ``key``, ``n_tokens`` and ``ids``: unsigned 32-bit integers, least
    byte first.  With ``offsets``, ``starts`` and ``ends`` hold each token's
    characters in the text.  A null or empty text has no tokens; strings that
    look like special tokens are ordinary text.  Repeated rows and null keys
    are encoded like any other row.
    """
    tokens = read_ranks(rank_path)
    shared = df.sparkSession.sparkContext.broadcast(
        (build_tokenizer(tokens).to_str(), np.array([len(t) for t in tokens])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model, lengths = shared.value
        encoder = _encoder(model)
        for batch in sliced(batches):
            texts = batch.column(1).to_pylist()
            packed = encoder.encode(texts)
            columns = [batch.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
                       pa.array(packed, pa.binary())]
            if offsets:
                spans = [token_offsets(np.frombuffer(p, "<u4"), lengths, to_bytes(t))
                         for p, t in zip(packed, texts)]
                columns += [pa.array([s[:, i] for s in spans], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spans = ", starts array<long>, ends array<long>" if offsets else ""
    kind = source.schema["key"].dataType.simpleString()
    result = f"`{key}` {kind}, n_tokens long, ids binary{spans}"
    names = [key, "n_tokens", "ids", *["starts", "ends"] * offsets]
    return source.mapInArrow(run, result)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``encode``'s rows.

    ``decoded`` cast to string is the original text.  Null ids stay null.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in sliced(batches):
            texts = [None if ids is None else
                     b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The folder with the rank file is the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode(corpus_table(spark, root, "documents"), path)
    return decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
