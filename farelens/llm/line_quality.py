"""Document quality from the labels of its lines.

A linear-chain conditional random field labels each line as content or
boilerplate, by the line's own looks and its neighbours' labels (Viterbi
decoding). A document stays if enough of its words stand in content lines
and it passes two plain rules on length and repetition.

The field is trained on whole documents marked good or bad: a bounded sample
of them lends its mark to their lines.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.common import WORD_PATTERN
from farelens.llm.labelled import labelled_sample
from farelens.sources.tables import read_table

WORD = re.compile(WORD_PATTERN)
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of a document's words that content lines must hold.
CONTENT_SHARE = 0.5
#: Labelled documents to train on, and from each of them up to so many runs of so many lines.
TRAINING_DOCUMENTS = 2000
TRAINING_RUNS = 4
RUN_LINES = 32
STEPS = 150
SMOOTHING = 1e-3

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double"
)
FEATURES = 12


def line_features(line: str, words: list[str], seen: bool) -> list[float]:
    """How a line looks, each number between 0 and 1 or so. `seen`: it repeats an earlier line."""
    n = len(words)
    chars = max(1, len(line))
    return [
        1.0,
        min(1.0, math.log1p(n) / 5),
        float(n < 4),
        sum(map(str.isupper, words)) / n,
        min(1.0, sum(map(line.count, SYMBOLS)) * 5 / chars),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(words)) / n if n > 20 else 0.0,
        min(1.0, line.count("!") * 2 / n),
        min(1.0, line.count("|") * 2 / n),
        float(line.rstrip()[-1:] in ".!?\"'»”…"),
        float(seen),
        min(1.0, (chars - n) / n / 12),
    ]


def text_lines(text: str) -> tuple[list[int], list[list[float]]]:
    """Word counts and features of the lines that have words."""
    counts, features, seen = [], [], set()
    for line in text.split("\n"):
        if words := WORD.findall(line):
            counts.append(len(words))
            features.append(line_features(line, words, line in seen))
            seen.add(line)
    return counts, features


@dataclass
class LineField:
    """A two-label linear-chain field: the weights of label 1 (content) against
    0, and the score of each label pair of neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: list[list[float]]) -> list[int]:
        """The most likely labels of a document's lines."""
        (bb, bc), (cb, cc) = self.moves.tolist()
        boiler, content, came = 0.0, 0.0, []
        for i, score in enumerate((np.array(features) @ self.weights).tolist()):
            if i:
                from_b, from_c = boiler + bc >= content + cc, boiler + bb >= content + cb
                came.append((0 if from_c else 1, 0 if from_b else 1))
                boiler, content = max(boiler + bb, content + cb), max(boiler + bc, content + cc)
            content += score
        labels = [int(content >= boiler)]
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return labels[::-1]


def fit_field(documents: list[tuple[list[list[float]], int]]) -> LineField:
    """Maximum likelihood by gradient steps over all documents at once; each
    document's lines share its label."""
    longest = max(len(lines) for lines, _ in documents)
    x = np.zeros((longest, len(documents), FEATURES))
    real = np.zeros((longest, len(documents), 1))
    y = np.array([label for _, label in documents])
    for d, (lines, _) in enumerate(documents):
        x[: len(lines), d], real[: len(lines), d] = lines, 1
    balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    state = [np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)]
    for step in range(1, STEPS + 1):
        unary = np.stack([np.zeros(x.shape[:2]), x @ weights], axis=2) * real
        forward, backward = np.zeros_like(unary), np.zeros_like(unary)
        forward[0] = unary[0]
        for i in range(1, longest):
            new = np.logaddexp(*(forward[i - 1][:, k, None] + moves[k] for k in (0, 1))) + unary[i]
            forward[i] = np.where(real[i], new, forward[i - 1])
        for i in range(longest - 2, -1, -1):
            ahead = backward[i + 1] + unary[i + 1]
            backward[i] = np.where(real[i + 1], np.logaddexp(*(moves[:, k] + ahead[:, k, None] for k in (0, 1))), 0)
        total = np.logaddexp(forward[-1][:, 0], forward[-1][:, 1])
        chance = np.exp(forward + backward - total[:, None])[:, :, 1] * real[:, :, 0]
        missing = (y[None, :] * real[:, :, 0] - chance) * balance
        pull = np.zeros((2, 2))
        for a in (0, 1):
            for b in (0, 1):
                pair = np.exp(forward[:-1, :, a] + moves[a, b] + unary[1:, :, b] + backward[1:, :, b] - total) * real[1:, :, 0]
                pull[a, b] = ((((y == a) & (y == b)) * real[1:, :, 0] - pair) * balance).sum()
        slope = np.concatenate([np.einsum("ldf,ld->f", x, missing), pull.ravel()])
        slope -= SMOOTHING * np.concatenate([weights, moves.ravel()])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, moves = weights + move[:FEATURES], moves + move[FEATURES:].reshape(2, 2)
    return LineField(weights, moves)


def training_runs(lines: list) -> list[list]:
    """Runs of neighbouring lines spread over the whole document: all lines of
    up to 128, else 32 from the middle of each quarter."""
    runs = min(TRAINING_RUNS, math.ceil(len(lines) / RUN_LINES))
    bounds = [len(lines) * i // runs for i in range(runs + 1)] if runs else []
    starts = [a + max(0, b - a - RUN_LINES) // 2 for a, b in zip(bounds, bounds[1:])]
    return [lines[start : min(start + RUN_LINES, end)] for start, end in zip(starts, bounds[1:])]


def train_field(documents: DataFrame, labels: DataFrame) -> LineField | None:
    """The field fitted to a sample of about 2000 labelled documents, up to 128
    lines from all over each; None if they don't show both labels."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = zip(*(batch.column(c).to_pylist() for c in ("text", "label")))
            rows = [(run, label) for text, label in marked for run in training_runs(text_lines(text or "")[1])]
            if rows:
                features = pa.array([row[0] for row in rows], pa.list_(pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays([features, pa.array([row[1] for row in rows], pa.int32())], ["lines", "label"])

    sample = labelled_sample(documents, labels, "quality", TRAINING_DOCUMENTS)
    marked = [(row.lines, row.label) for row in sample.mapInArrow(lines, "lines array<array<double>>, label int").toLocalIterator()]
    if len({label for _, label in marked}) < 2:
        return None
    return fit_field(sorted(marked))


def judge(text: str, field: LineField | None) -> tuple:
    """The verdict on one text, in the order of `VERDICT`."""
    words = WORD.findall(text)
    n = len(words)
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        often, upto = Counter(triples), 0
        for i, triple in enumerate(triples):
            if often[triple] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    counts, features = text_lines(text)
    duplicates = sum(int(line[10]) for line in features)
    failed = n < FEWEST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
    share = 1.0 if n else 0.0
    if field is not None and n:
        share = sum(c for c, label in zip(counts, field.decode(features)) if label) / n
    symbols = sum(map(text.count, SYMBOLS))
    return n, len("".join(words)), symbols, duplicates, repeated, failed, not failed and share >= CONTENT_SHARE, share


def judging(field: LineField | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in VERDICT.split(",")]
        for batch in batches:
            verdicts = [judge(text.as_py() or "", field) for text in batch.column("text")]
            added = [pa.array(column) for column in zip(*verdicts)]
            if added:
                yield pa.RecordBatch.from_arrays([batch.column("own"), *added], ["own", *names])

    return run


def judge_documents(documents: DataFrame, field: LineField | None, keep: list[str]) -> DataFrame:
    """A verdict on every whole text beside the columns `keep`.

    Without a trained field only the plain rules decide. A null text has no
    words and fails. Other columns, whatever their names, play no part.
    """
    own = F.struct(*[F.col(f"`{name}`") for name in keep])
    rows = documents.select(own.alias("own"), "text")
    kind = rows.schema["own"].dataType.simpleString()
    return rows.mapInArrow(judging(field), f"own {kind}, {VERDICT}").select("own.*", *[p.split()[0] for p in VERDICT.split(",")])


def good_documents(documents: DataFrame, field: LineField | None) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    rows = documents.select(F.struct("*").alias("own"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [judge(text.as_py() or "", field)[6] for text in batch.column("text")]
            yield batch.select(["own"]).filter(pa.array(passed, pa.bool_()))

    return rows.mapInArrow(run, rows.select("own").schema).select("own.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line-labelling verdict and plain counts for every document."""
    documents = read_table(spark, folder, "documents")
    field = train_field(documents, read_table(spark, folder, "labels"))
    return judge_documents(documents, field, ["doc_id"])
