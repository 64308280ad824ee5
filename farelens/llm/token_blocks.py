"""Token ids in compressed binary files, with an index of block starts.

A file holds blocks of 1024 ids. Each block stores its smallest id once and
the differences to it in as many bits as one of a few percentiles needs,
whichever makes the block smallest; larger differences follow as a list of
exceptions (patched frame of reference). The file ends with the start of
every block and the id and first token of every document, so a reader can
go straight to any of them.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.common import fresh_folder, written
from farelens.sources.tables import read_table

MAGIC = b"TOKPFOR1"
BLOCK = 1024
#: Shares of a block's ids that the candidate widths cover.
PERCENTILES = (0.90, 0.95, 0.98, 1.0)
#: Smallest id, bit width, ids, exceptions.
HEAD = struct.Struct("<IBHH")
#: Where the footer starts, its blocks and documents.
TAIL = struct.Struct("<QQQ8s")
EXCEPTION_BYTES = 6
#: A file is closed after so many ids, at the end of a document.
FILE_TOKENS = 1 << 23
BLOCKS_AT_ONCE = 256
#: Encoded words a worker remembers at most.
REMEMBERED_WORDS = 1_000_000
#: Stands between words that are encoded in one text; only texts with it give its id.
SEPARATOR = "|"
WORDS_AT_ONCE = 1000
#: Texts of about so many characters are split and encoded together.
CHARACTERS_AT_ONCE = 1 << 20

FILES = "part long, number long, path string, n_documents long, n_tokens long"


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of the ids, a two-dimensional array with a row per block."""
    low = ids.min(axis=1)
    rest = (ids - low[:, None]).astype(np.uint32)
    size = rest.shape[1]
    ranks = [max(0, int(np.ceil(share * size)) - 1) for share in PERCENTILES]
    tops = np.partition(rest, ranks, axis=1)[:, ranks]
    widths = np.frexp(tops.astype(np.float64))[1]
    costs = np.stack(
        [(widths[:, i] * size + 7) // 8 + EXCEPTION_BYTES * ((rest >> np.minimum(widths[:, i], 31)[:, None]) > 0).sum(axis=1) for i in range(len(ranks))]
    )
    costs[:, :] = np.where((widths.T == 32), size * 4, costs)
    width = widths[np.arange(len(ids)), costs.argmin(axis=0)]
    packed: list[bytes] = [b""] * len(ids)
    for bits in np.unique(width):
        at = np.flatnonzero(width == bits)
        some = rest[at]
        over = some >> np.uint32(bits) > 0 if bits < 32 else np.zeros(some.shape, bool)
        planes = (some[:, :, None] >> np.arange(bits, dtype=np.uint32)) & 1
        body = np.packbits(planes.reshape(len(at), -1).astype(np.uint8), axis=1, bitorder="little")
        for row, block in enumerate(at):
            places = np.flatnonzero(over[row])
            patch = places.astype("<u2").tobytes() + some[row, places].astype("<u4").tobytes()
            packed[block] = HEAD.pack(low[block], bits, size, len(places)) + body[row].tobytes() + patch
    return packed


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of the block that `data` starts with."""
    low, bits, size, exceptions = HEAD.unpack_from(data)
    body = HEAD.size + (size * bits + 7) // 8
    planes = np.unpackbits(np.frombuffer(data[HEAD.size : body], np.uint8), count=size * bits, bitorder="little")
    lanes = np.zeros((size, 32), np.uint8)
    lanes[:, :bits] = planes.reshape(size, bits)
    ids = np.packbits(lanes, axis=1, bitorder="little").view("<u4").ravel()
    if exceptions:
        places = np.frombuffer(data[body : body + 2 * exceptions], "<u2")
        ids[places] = np.frombuffer(data[body + 2 * exceptions : body + 6 * exceptions], "<u4")
    return ids + np.uint32(low)


class TokenFile:
    """Writes documents' ids to one file."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.path, self.stream = path, store.open_output_stream(path, compression=None)
        self.stream.write(MAGIC)
        self.position, self.tokens, self.waiting, self.n_waiting = len(MAGIC), 0, [], 0
        self.starts: list[int] = []
        self.documents: list[tuple[int, int, bool]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, self.tokens, doc_id is None))
        self.tokens += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK * BLOCKS_AT_ONCE:
            self.flush()

    def flush(self, last: bool = False) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        whole = len(ids) // BLOCK * BLOCK
        for start in range(0, whole, BLOCK * BLOCKS_AT_ONCE):
            self.write(pack_blocks(ids[start : min(whole, start + BLOCK * BLOCKS_AT_ONCE)].reshape(-1, BLOCK)))
        ids = ids[whole:]
        if last and len(ids):
            self.write(pack_blocks(ids[None, :]))
            ids = ids[:0]
        self.waiting, self.n_waiting = [ids], len(ids)

    def write(self, blocks: list[bytes]) -> None:
        for block in blocks:
            self.starts.append(self.position)
            self.position += len(block)
        self.stream.write(b"".join(blocks))

    def close(self) -> None:
        self.flush(last=True)
        documents = np.array(self.documents, dtype=[("doc_id", "<i8"), ("start", "<u8"), ("no_id", "?")])
        self.stream.write(np.array(self.starts, "<u8").tobytes() + documents.tobytes())
        self.stream.write(TAIL.pack(self.position, len(self.starts), len(documents), MAGIC))
        self.stream.close()


class WordEncoder:
    """Encodes texts word by word with a `tokenizers` file whose words never
    merge across white space, remembering words already seen."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        [self.separator] = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {"": b""}

    def learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        new = [word for word in words if word not in self.known]
        plain = [word for word in new if SEPARATOR not in word]
        groups = [plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        groups += [[word] for word in new if SEPARATOR in word]
        texts = [f" {SEPARATOR} ".join(group) for group in groups]
        for group, code in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(code.ids, "<u4")
            ends = np.flatnonzero(ids == self.separator).tolist() if len(group) > 1 else []
            data = ids.tobytes()
            for word, start, end in zip(group, [0, *(end + 1 for end in ends)], [*ends, len(ids)], strict=True):
                self.known[word] = data[4 * start : 4 * end]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text. New words of many texts are encoded in one call, as each call has a cost of its own."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "))
            size += len(text)
            if size >= CHARACTERS_AT_ONCE:
                yield from self.encode_words(waiting)
                waiting, size = [], 0
        yield from self.encode_words(waiting)

    def encode_words(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        self.learn(set().union(*texts))
        for words in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, which so share the words it remembers."""
    return WordEncoder(path)


def token_writer(folder: str, tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encodes a partition's documents in order and writes them to files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encoder, end, part = word_encoder(tokenizer), np.array([end_id], "<u4"), TaskContext.get().partitionId()
        file, files = None, []

        def close() -> None:
            file.close()
            files.append((part, len(files), file.path, len(file.documents), file.tokens))

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                file = file or TokenFile(store, f"{root}/{uuid.uuid4().hex}.tokens")
                file.add(doc_id, np.concatenate([ids, end]))
                if file.tokens >= FILE_TOKENS:
                    close()
                    file = None
        if file:
            close()
        if files:
            names = ["part", "number", "path", "n_documents", "n_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*files)], names)

    return write


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode `documents` (`doc_id`, `text`) and write their ids to files in `folder`.

    Documents follow each other in ascending `doc_id` order, nulls first;
    equal ids are ordered by the text's checksum. Each document's ids end
    with `end_id`; a null text has no others. Returns the files in order:
    `part`, `number`, `path`, `n_documents`, `n_tokens`.
    """
    order = [F.col("doc_id"), F.crc32(F.col("text").cast("binary"))]
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    )
    return written(ordered.mapInArrow(token_writer(folder, tokenizer, end_id), FILES), "token-files")


def read_file(store: fs.FileSystem, path: str) -> Iterator[tuple[int | None, int, Iterator[np.ndarray]]]:
    """Each document of a file: its id, its first token's place in the file, and its ids in pieces."""
    with store.open_input_file(path) as source:
        size = source.size()
        source.seek(size - TAIL.size)
        footer, n_blocks, n_documents, magic = TAIL.unpack(source.read(TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        source.seek(footer)
        starts = np.append(np.frombuffer(source.read(8 * n_blocks), "<u8"), footer).astype(np.int64)
        table = np.frombuffer(source.read(17 * n_documents), [("doc_id", "<i8"), ("start", "<u8"), ("no_id", "?")])

        def pieces() -> Iterator[np.ndarray]:
            for first in range(0, n_blocks, BLOCKS_AT_ONCE):
                stop = min(n_blocks, first + BLOCKS_AT_ONCE)
                source.seek(starts[first])
                data = memoryview(source.read(starts[stop] - starts[first]))
                yield np.concatenate([unpack_block(data[at - starts[first] :]) for at in starts[first:stop]])

        blocks, ids, used = pieces(), np.zeros(0, np.uint32), 0
        bounds = table["start"].tolist()

        def take(count: int | None) -> Iterator[np.ndarray]:
            nonlocal ids, used
            while count is None or count > 0:
                if used == len(ids):
                    ids, used = next(blocks, None), 0
                    if ids is None:
                        ids = np.zeros(0, np.uint32)
                        return
                piece = ids[used:] if count is None else ids[used : used + count]
                used += len(piece)
                count = None if count is None else count - len(piece)
                yield piece

        for i, (doc_id, start, no_id) in enumerate(table.tolist()):
            yield (None if no_id else doc_id), start, take(bounds[i + 1] - start if i + 1 < len(bounds) else None)


def digest_reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                rows = []
                for doc_id, start, pieces in read_file(store, path):
                    count = checksum = 0
                    for piece in pieces:
                        count, checksum = count + len(piece), zlib.crc32(piece.astype("<u4").tobytes(), checksum)
                    rows.append((doc_id, before + start, count, checksum))
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    return read


def token_digests(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: its first token's place among all, its ids' number and checksum.

    Only the list of files, one row for about 8 million ids, is put in one order.
    """
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    # A given number of partitions keeps adaptive execution from reading all files in one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks).mapInArrow(
        digest_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """All documents' ids written to token files and read back, as a digest per document.

    `tokenizer` is a `tokenizers` file, by default `word_bpe_49k.json` in the
    folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = fresh_folder(spark, "token-blocks")
    return token_digests(write_tokens(read_table(spark, folder, "documents"), target, tokenizer, end_id), target)
