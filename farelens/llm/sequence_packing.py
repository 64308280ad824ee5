"""Documents' tokens packed into training sequences of equal length.

Tokens are cut into full windows and one rest per document, so all that
matters is how many pieces there are of each length. Combinations of up to
three lengths that fill a window exactly are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the
histogram of lengths. Repeats are rounded. Pieces left over fill windows
greedily, and what fills none is laid end to end and cut where a sequence is full.

Only the histogram and the plan, whose sizes depend on the window alone, are
ever in one place. Each piece finds its sequence by its number among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.byte_pairs import BytePairCodec, default_ranks
from farelens.llm.common import numbered, written
from farelens.sources.tables import read_table

WINDOW = 1024
#: Token ids as stored, for vocabularies of up to 65,536 tokens.
STORED_ID = np.dtype("<u2")
STEPS = 300

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACED = f"{PIECES}, sequence_id long, offset long"


class Plan(NamedTuple):
    """Runs of equally long pieces, sorted by length and `first` number.

    Piece `first` + i goes to sequence `sequence` + i at `offset`, or, in a
    run that is laid `end_to_end`, i lengths further on.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    end_to_end: np.ndarray


def full_combinations(window: int) -> np.ndarray:
    """All combinations of up to three lengths that add up to `window`, zeros for none."""
    short, middle = np.meshgrid(np.arange(window // 3 + 1), np.arange(window // 2 + 1), indexing="ij")
    long = window - short - middle
    kept = (short <= middle) & (middle <= long)
    return np.stack([long[kept], middle[kept], short[kept]], axis=1)


def repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to take each combination, 0 or more, for the least squared
    difference from the histogram: projected gradient steps with momentum."""
    total = histogram.sum()
    wanted = histogram / max(total, 1)
    filled = combinations > 0

    def difference(x: np.ndarray) -> np.ndarray:
        made = np.bincount(combinations.ravel(), (x[:, None] * filled).ravel(), len(histogram))
        made[0] = 0
        return made - wanted

    slope = lambda x: (difference(x)[combinations] * filled).sum(axis=1)
    # The largest eigenvalue is at most the largest row sum times the largest column sum.
    step = 1 / (3 * np.bincount(combinations.ravel(), filled.ravel(), len(histogram)).max())
    x = ahead = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(STEPS):
        moved = np.maximum(ahead - step * slope(ahead), 0)
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        if ((ahead - moved) * (moved - x)).sum() > 0:
            grown = 1.0  # momentum points uphill: start it anew
        ahead, x, momentum = moved + (momentum - 1) / grown * (moved - x), moved, grown
    return x * total


def best_filling(left: np.ndarray, window: int) -> list[int] | None:
    """The combination that fills a window from the pieces `left`, by the longest
    piece that allows one and then by the longest second piece."""
    for long in np.flatnonzero(left)[::-1].tolist():
        if long == window:
            return [long]
        rest = window - long
        middle = np.arange(min(long, rest), (rest - 1) // 2, -1)
        short = rest - middle
        enough = (left[middle] >= 1 + (middle == long)) & ((short == 0) | (left[short] >= 1 + (short == middle) + (short == long)))
        if enough.any():
            at = int(enough.argmax())
            return [n for n in (long, int(middle[at]), int(short[at])) if n]
    return None


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Where the pieces go; `histogram` has the number of pieces of each length, from 0 to the window."""
    window = len(histogram) - 1
    left, runs, sequence = histogram.astype(np.int64), [], 0

    def fill(lengths: list[int], most: int | None = None) -> None:
        """Repeat a combination as often as wanted, or as the pieces left allow."""
        nonlocal sequence
        times = min(int(left[n]) // lengths.count(n) for n in lengths)
        times = times if most is None else min(times, most)
        offset = 0
        for length in lengths if times else []:
            runs.append((length, histogram[length] - left[length], sequence, offset, False))
            left[length] -= times
            offset += length
        sequence += times

    combinations = full_combinations(window)
    combinations = combinations[((combinations == 0) | (histogram[combinations] > 0)).all(axis=1)]
    # Rounding the running total keeps the many small repeats from all becoming 0.
    wanted = np.diff(np.rint(np.cumsum(repeats(combinations, histogram))), prepend=0).astype(np.int64)
    for at in np.flatnonzero(wanted):
        fill([n for n in combinations[at].tolist() if n], int(wanted[at]))
    while lengths := best_filling(left, window):
        fill(lengths)
    position = sequence * window
    for length in np.flatnonzero(left)[::-1].tolist():
        runs.append((length, histogram[length] - left[length], position // window, position % window, True))
        position += int(left[length]) * length
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns[:4], columns[4].astype(bool))


def cutter(ranks_path: str, end_id: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encodes texts and cuts their ids into windows and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks_path)
        if max(*codec.token_bytes, end_id) > np.iinfo(STORED_ID).max:
            raise ValueError(f"{ranks_path} has more tokens than 2 bytes can number")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*codec.encode(text.as_py() or ""), end_id], STORED_ID)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
            if rows:
                types = [pa.int64()] * 4 + [pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return cut


def placer(plan: Plan, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives pieces their sequence and offset; one that crosses the end of a sequence becomes two."""
    # Lengths and numbers in one sorted key.
    run_keys = plan.length << 48 | plan.first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = np.searchsorted(run_keys, length << 48 | number, side="right") - 1
            further, laid = number - plan.first[run], plan.end_to_end[run]
            offset = plan.offset[run] + np.where(laid, further * length, 0)
            sequence = plan.sequence[run] + np.where(laid, offset // window, further)
            offset %= window
            head = np.minimum(length, window - offset)
            cut = np.flatnonzero(head < length)
            row = np.concatenate([np.arange(len(length)), cut])
            skipped = np.concatenate([np.zeros(len(length), np.int64), head[cut]])
            kept = np.concatenate([head, (length - head)[cut]])
            ids = batch.column("ids").to_pylist()
            size = STORED_ID.itemsize
            parts = [ids[r][s * size : (s + k) * size] for r, s, k in zip(row.tolist(), skipped.tolist(), kept.tolist())]
            same = batch.select(["doc_id", "start", "doc_tokens"]).take(pa.array(row))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": same.column("doc_id"),
                    "start": same.column("start").to_numpy() + skipped,
                    "length": kept,
                    "doc_tokens": same.column("doc_tokens"),
                    "ids": pa.array(parts, pa.binary()),
                    "sequence_id": np.concatenate([sequence, sequence[cut] + 1]),
                    "offset": np.concatenate([offset, np.zeros(len(cut), np.int64)]),
                }
            )

    return place


def pack_documents(documents: DataFrame, ranks_path: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """The ids of all `documents` (`doc_id`, `text`) in sequences of `window` ids.

    Each document's byte-level BPE ids, by the ranks of a .tiktoken file, end
    with `end_id`; a null text has no others. Returns a row per piece of a
    document: `doc_id`, `start` in the document, `length`, `doc_tokens`, `ids`
    (two bytes each), `sequence_id` from 0 without gaps, and `offset` in the
    sequence. All sequences are full but the last one.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = written(texts.mapInArrow(cutter(ranks_path, end_id, window), PIECES), "token-pieces")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[length] = count
    placed = numbered(pieces, ["length"], ["doc_id", "start", "ids"], "number")
    return placed.mapInArrow(placer(plan_sequences(histogram), window), PLACED)


def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`ids_crc32`, of the ids as 4 bytes each, in place of `ids`."""
    for batch in batches:
        wide = (np.frombuffer(ids, STORED_ID).astype("<u4").tobytes() for ids in batch.column("ids").to_pylist())
        checksums = pa.array([zlib.crc32(ids) for ids in wide], pa.int64())
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", checksums)


def packed_documents(spark: SparkSession, folder: str, ranks_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 ids, with the checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), ranks_path or default_ranks(), end_id)
    digests = pieces.mapInArrow(add_checksums, PLACED.replace("ids binary", "ids_crc32 long"))
    return digests.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
