"""Byte-level BPE encoding and decoding as a tree reduction.

A long text is encoded in halves, recursively down to short leaves. Joining
two neighbours re-encodes only a window around their border. The window
grows on both sides until it ends where white space follows a word or a
mark: the split pattern never reaches across such a place, whatever
surrounds it, so all tokens outside the window are final. Decoding joins
the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

#: The pattern whose matches the ranks in .tiktoken files encode one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places that always separate two matches of the pattern.
CERTAIN_BORDER = re.compile(r"(?<=[\w.,;:!?])(?=[ \t\r\n])")
LEAF_CHARS = 16_384
FIRST_WINDOW = 64
#: Texts whose ids are passed on together; as Python numbers ids take many times the memory of their texts.
TEXTS_AT_ONCE = 256

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class BytePairCodec:
    """Encodes and decodes texts of any length by the ranks of a .tiktoken file."""

    def __init__(self, ranks_path: str, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self.encode_span(text, 0, len(text))

    def encode_span(self, text: str, start: int, stop: int) -> list[int]:
        if stop - start <= self.leaf_chars:
            return self.encoding.encode_ordinary(text[start:stop])
        middle = (start + stop) // 2
        left, right = self.encode_span(text, start, middle), self.encode_span(text, middle, stop)
        return self.join(text, start, middle, stop, left, right)

    def join(self, text: str, start: int, middle: int, stop: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of text[start:stop] from those of its two parts."""
        first, last = self.border_before(text, start, middle), self.border_after(text, middle, stop)
        kept = len(left) - self.tokens_in(text[first:middle], reversed(left))
        dropped = self.tokens_in(text[middle:last], right)
        return left[:kept] + self.encoding.encode_ordinary(text[first:last]) + right[dropped:]

    @staticmethod
    def border_before(text: str, start: int, middle: int) -> int:
        """The last certain border within the left part, or its start."""
        window = FIRST_WINDOW
        while True:
            low = max(start, middle - window)
            # A border's neighbours must both lie in the part, as its own encoding saw nothing else.
            found = [m.start() for m in CERTAIN_BORDER.finditer(text, low, middle) if start < m.start() < middle]
            if found or low == start:
                return found[-1] if found else start
            window *= 2

    @staticmethod
    def border_after(text: str, middle: int, stop: int) -> int:
        """The first certain border within the right part, or its end."""
        found = CERTAIN_BORDER.search(text, middle + 1, stop)
        return found.start() if found else stop

    def tokens_in(self, text: str, ids: Iterator[int] | list[int]) -> int:
        """How many of `ids` make up `text`."""
        left, count = len(text.encode()), 0
        for token in ids:
            if left <= 0:
                break
            left, count = left - len(self.token_bytes[token]), count + 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encoder(ranks_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the column `ids` to batches with a column `text`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks_path)
        for batch in small_batches(batches):
            ids = [codec.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return encode


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """`doc_id` and `ids` of every document; a null or empty text has no ids."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoder(ranks_path), "doc_id long, ids array<int>"
    )


def decoder(ranks_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the column `text` to batches with a column `ids`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks_path)
        for batch in small_batches(batches):
            texts = [codec.decode(ids.values.to_pylist()).decode() for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return decode


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`encoded` (`doc_id` and `ids` of whole texts) with the `text` that the ids stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(decoder(ranks_path), "doc_id long, ids array<int>, text string")


def digester(ranks_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks_path)
        numerals = [str(token) for token in range(max(codec.token_bytes) + 1)]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = codec.encode(text.as_py() or "")
                spelled = " ".join(map(numerals.__getitem__, ids)).encode()
                decoded = hashlib.sha256(codec.decode(ids)).hexdigest()
                rows.append((doc_id, len(ids), hashlib.sha256(spelled).hexdigest(), decoded))
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return digest


def default_ranks() -> str:
    """`byte_bpe_50k.tiktoken` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def round_trip_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number and SHA-256 of its ids (in decimal, joined by
    spaces) and the SHA-256 of the bytes they decode to. A null text is empty."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digester(ranks_path), ENCODED)


def encoded_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Every whole document encoded to byte-level BPE ids and decoded again."""
    return round_trip_digests(read_table(spark, folder, "documents"), ranks_path or default_ranks())
