"""Token ids of a corpus as compact binary files, and their reader.

A file row is a segment of whole documents in key order.  Its ids lie in blocks
of 1024, each packed by patched frame of reference: subtract the block's
smallest id, pack the rest at a width that most of them fit, and list the few
larger ones as exceptions.  ``block_starts`` indexes the blocks inside the
payload.  Segments are written by Spark's Parquet writer, which commits whole
tasks only, so a lost executor leaves no half-written file.

A packed block has 32 rows of 32 lanes: ids 0 to 31 are row 0, and each lane's
rows follow each other bit by bit in 32-bit words.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawspark.session import new_run_dir

BLOCK, LANES = 1024, 32
FITS = 0.9              # share of a block's ids that its width must hold
SEGMENT_IDS = 1 << 18
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
_CACHED_WORDS = 800_000
_HEADER = struct.Struct("<IHH")  # smallest id, width, exceptions
_SEGMENT = ("part int, start long, n_ids long, block_starts array<int>, payload binary, "
            "keys array<long>, n_tokens array<long>")


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Blocks of one segment and the byte where each starts."""
    n = -(-len(ids) // BLOCK)
    grid = np.pad(ids.astype(np.uint32), (0, n * BLOCK - len(ids)), "edge").reshape(n, BLOCK)
    base = grid.min(axis=1)
    rest = grid - base[:, None]
    fits = np.partition(rest, int(FITS * BLOCK), axis=1)[:, int(FITS * BLOCK)]
    width = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(int)
    large = rest >> np.minimum(width, 31)[:, None].astype(np.uint32) > 0
    large[width == 32] = False
    blocks: list[bytes] = [b""] * n
    for w in np.unique(width).tolist():
        chosen = np.flatnonzero(width == w)
        values = np.where(large[chosen], 0, rest[chosen]).astype(np.uint32).reshape(-1, BLOCK // LANES, LANES)
        words = np.zeros((len(chosen), w, LANES), np.uint32)
        for row in range(BLOCK // LANES if w else 0):
            word, shift = divmod(row * w, 32)
            words[:, word] |= values[:, row] << np.uint32(shift)
            if shift + w > 32:
                words[:, word + 1] |= values[:, row] >> np.uint32(32 - shift)
        for i, packed in zip(chosen.tolist(), words):
            where = np.flatnonzero(large[i])
            blocks[i] = (_HEADER.pack(base[i], w, len(where)) + packed.astype("<u4").tobytes()
                         + where.astype("<u2").tobytes() + rest[i, where].astype("<u4").tobytes())
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join(blocks), starts.tolist()


def unpack(payload: bytes, block_starts: Iterable[int], n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    starts = list(block_starts)
    heads = [_HEADER.unpack_from(payload, s) for s in starts]
    out = np.empty((len(starts), BLOCK), np.uint32)
    for w in {h[1] for h in heads}:
        chosen = [i for i, h in enumerate(heads) if h[1] == w]
        words = np.stack([np.frombuffer(payload, "<u4", w * LANES, starts[i] + _HEADER.size)
                          for i in chosen]).reshape(len(chosen), w, LANES)
        values = np.zeros((len(chosen), BLOCK // LANES, LANES), np.uint32)
        for row in range(BLOCK // LANES if w else 0):
            word, shift = divmod(row * w, 32)
            values[:, row] = words[:, word] >> np.uint32(shift)
            if shift + w > 32:
                values[:, row] |= words[:, word + 1] << np.uint32(32 - shift)
        out[chosen] = values.reshape(-1, BLOCK) & np.uint32((1 << w) - 1)
    for i, (base, w, n) in enumerate(heads):
        if n:
            at = starts[i] + _HEADER.size + 4 * w * LANES
            out[i, np.frombuffer(payload, "<u2", n, at)] = np.frombuffer(payload, "<u4", n, at + 2 * n)
        out[i] += np.uint32(base)
    return out.reshape(-1)[:n_ids]


# Letters of the common scripts.  The word pattern below is that of byte-level vocabularies, for
# texts of these, ASCII and plain white space; other characters are left to the tokenizer.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ϵЀ-ҁҊ-ԯぁ-ゖァ-ヺ一-龥가-힣"
_COMMON = re.compile(rf"[\t\n\r -~{_LETTERS}]*")
_WORD = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class _Pieces(dict):
    """Ids of pieces of text that follow a space, found when first asked for."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer, self.word_ids, words = tokenizer, tokenizer.model.tokenize, tokenizer.pre_tokenizer
        self.byte_level = (tokenizer.normalizer is None and tokenizer.post_processor is None
                           and isinstance(words, ByteLevel) and words.use_regex and not words.add_prefix_space)
        self.letters = _byte_letters()
        self.space = self.letters[32]
        self.marks = {mark: self.encode(mark) for mark in ".,"}

    def encode(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        if self.byte_level and _COMMON.fullmatch(text):
            ids = [token.id for word in _WORD.findall(text)
                   for token in self.word_ids("".join(map(self.letters.__getitem__, word.encode())))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if not self.byte_level:
            found = self.encode(" " + piece)
        elif piece.isascii() and piece.isalpha():
            ids = [token.id for token in self.word_ids(self.space + piece)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif piece[-1] in ".," and piece[-2:-1].isalpha():
            # A letter and a full stop or comma after it never share a word of the pattern.
            found = self[piece[:-1]] + self.marks[piece[-1]]
        else:
            found = self.encode(" " + piece)
        self[piece] = found
        return found


class Encoder:
    """Ids of whole texts, as little-endian 32-bit integers.

    The vocabulary's word pattern always starts a new word at a single space
    between other characters, so texts are cut there and every distinct piece
    is encoded once while it stays in a bounded cache.  Most pieces are one word,
    which the vocabulary's model encodes without the tokenizer's other steps.
    """

    _together = re.compile(r"\s\s")
    _apart = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids = _Pieces(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        # A special token can stand inside a word, so a text with one is encoded whole.
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = text.split(" ")
        if len(pieces) > 1 and (not pieces[0] or not pieces[-1] or self._together.search(text)):
            pieces = self._apart.split(text)  # only single spaces inside the text are cuts
        if len(self.ids) > _CACHED_WORDS:
            self.ids.clear()
        head = self.ids.encode(pieces[0])
        return head + b"".join(map(self.ids.__getitem__, pieces[1:]))


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _segments(batches: Iterator[pd.DataFrame], path: str, end_id: int) -> Iterator[pd.DataFrame]:
    encoder, part, start = _encoder(path), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    keys, held, size = [], [], 0

    def flush() -> pd.DataFrame:
        nonlocal keys, held, size, start
        ids = np.frombuffer(b"".join(held), "<u4")
        payload, blocks = pack(ids)
        row = (part, start, len(ids), blocks, payload, keys, [len(h) // 4 for h in held])
        start += len(ids)
        keys, held, size = [], [], 0
        return pd.DataFrame([row], columns=["part", "start", "n_ids", "block_starts", "payload",
                                            "keys", "n_tokens"])

    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            ids = encoder.encode(text)
            keys.append(None if pd.isna(key) else int(key))
            held.append(ids + end)
            size += len(ids) // 4 + 1
            if size >= SEGMENT_IDS:
                yield flush()
    if keys:
        yield flush()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> None:
    """Encode every document and write token files to ``path`` in ascending key order.

    A NULL text is empty and gives only the end id.  NULL keys come first;
    repeated rows are separate documents; other columns are ignored.
    """
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .orderBy("key", F.xxhash64("text")))
    (ordered.mapInPandas(partial(_segments, path=tokenizer, end_id=end_id), _SEGMENT)
     .write.option("compression", "none").parquet(path))


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.itertuples():
            ids = unpack(r.payload, r.block_starts, r.n_ids).astype("<u4")
            ends = np.cumsum(r.n_tokens)
            begins = ends - r.n_tokens
            yield pd.DataFrame({
                "key": pd.array(list(r.keys), "Int64"), "part": r.part, "at": r.start + begins,
                "n_tokens": r.n_tokens,
                "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)]})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids): each document's ids from the files, and how many came before."""
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written file.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    found = files.mapInPandas(_documents, "key long, part int, at long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), "part").select(
        "key", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids")


def encode_corpus(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared work area and digest what they hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    path = new_run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer)
    return read_tokens(docs.sparkSession, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in the token files."""
    return encode_corpus(spark.read.parquet(f"{root}/documents.parquet"))
