"""Toxicity scores by weak supervision.

Many weak voters judge each text: one per entry of a lexicon (words and
word beginnings that stand out in texts marked toxic), and a few patterns of
style. A generative label model estimates from all documents how often each
voter fires on toxic and on other texts and how much voters repeat each
other, and turns each document's votes into a chance of being toxic. A
linear classifier trained on those chances scores the texts by how dense
each voter's finds are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.common import written
from farelens.llm.labelled import GRAIN, labelled_sample
from farelens.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that may enter the lexicon beside whole words.
BEGINNINGS = (5, 7)
LEXICON_SIZE = 96
#: Documents that must show a term before it can enter the lexicon.
LEAST_SUPPORT = 5
#: Times as often as in other texts that toxic ones must show it.
LEAST_LIFT = 5
#: A voter fires when its finds make up this share of the words.
FIRING_SHARE = 1 / 300
#: Labelled documents that the lexicon is drawn from, and judged documents that the classifier is fitted to.
LABELLED_DOCUMENTS = 10_000
FITTED_DOCUMENTS = 20_000
LABEL_MODEL_ROUNDS = 3
#: Weight of the labelled documents against all others in the label model, in documents.
ANCHOR = 1000.0
NEWTON_STEPS = 25
RIDGE = 1e-3
#: First guess of how often no lexicon voter fires on other and on toxic texts.
SILENCE = [0.95, 0.05]
#: Density at which a voter's finds count in full.
FULL_DENSITY = 0.02


def terms_of(word: str) -> list[str]:
    """The lexicon entries a word can match: itself (ended by a bar) and its beginnings."""
    return [word + "|", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def style_shares(text: str, words: Counter, total: int) -> list[float]:
    """Shares of exclamation marks, capitals' words and repeated words."""
    return [text.count("!") / total, sum(map(str.isupper, text.split())) / total, 1 - len(words) / total]


STYLES = 3


def term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts each term is dense enough to fire."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "label"))):
                words = Counter(WORD.findall((text or "").lower()))
                finds: Counter = Counter()
                for word, n in words.items():
                    for term in terms_of(word):
                        finds[term] += n
                least = FIRING_SHARE * words.total()
                seen[label].update(term for term, n in finds.items() if n >= least)
            terms = list(seen[0].keys() | seen[1].keys())
            columns = [pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)]
            yield pa.RecordBatch.from_arrays(columns, ["term", "other", "toxic"])

    counted = sample.mapInArrow(count, "term string, other long, toxic long")
    return counted.groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


@dataclass
class Voters:
    """The lexicon and how its voters fire on texts labelled 0 and 1."""

    lexicon: dict[str, int]
    rates: np.ndarray
    prior: float

    @property
    def count(self) -> int:
        return len(self.lexicon) + STYLES + 1


def find_voters(sample: DataFrame) -> Voters | None:
    """The terms that stand out most in toxic texts; None without labels of both kinds."""
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    none, some = sizes[0], sizes[1]
    expected = F.lit(some / (none + some)) * (F.col("other") + F.col("toxic"))
    best = (
        term_counts(sample)
        .where(F.col("other") + F.col("toxic") >= LEAST_SUPPORT)
        .withColumn("excess", (F.col("toxic") - expected) / F.sqrt(expected))
        .where((F.col("excess") > 3) & (F.col("toxic") / some > LEAST_LIFT * F.col("other") / none))
        .orderBy(F.desc("excess"), "term")
        .limit(LEXICON_SIZE)
        .collect()
    )
    rates = [[(row.other + 0.5) / (none + 1), (row.toxic + 0.5) / (some + 1)] for row in best]
    rates += [[0.5, 0.5]] * STYLES  # styles start without an opinion
    rates.append(SILENCE)
    return Voters({row.term: i for i, row in enumerate(best)}, np.array(rates), some / (none + some))


def dense_finds(voters: Voters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text the voters with finds and the finds' share of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        lexicon, styles = voters.lexicon, len(voters.lexicon)
        for batch in batches:
            which, shares = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = Counter(WORD.findall(text.lower()))
                total, found = max(1, words.total()), Counter()
                if len(known) > 500_000:
                    known = {}
                for word, n in words.items():
                    hits = known.get(word)
                    if hits is None:
                        hits = known[word] = [lexicon[t] for t in terms_of(word) if t in lexicon]
                    for hit in hits:
                        found[hit] += n
                pairs = [(i, n / total) for i, n in found.items()]
                pairs += [(styles + i, s) for i, s in enumerate(style_shares(text, words, total)) if s]
                which.append([i for i, _ in pairs])
                shares.append([s for _, s in pairs])
            found = [pa.array(which, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "voters", "shares"])

    return run


def densities(batch: pa.RecordBatch, count: int) -> np.ndarray:
    """A batch's finds as a matrix of documents by voters. The last voter fires
    where no lexicon voter does."""
    matrix = np.zeros((batch.num_rows, count))
    lengths = np.diff(batch.column("voters").offsets.to_numpy())
    rows = np.repeat(np.arange(batch.num_rows), lengths)
    matrix[rows, batch.column("voters").flatten().to_numpy()] = batch.column("shares").flatten().to_numpy()
    matrix[:, -1] = (matrix[:, : -STYLES - 1] < FIRING_SHARE).all(axis=1)
    return matrix


@dataclass
class LabelModel:
    """How often voters fire on other and on toxic texts, what each voter's
    opinion weighs after others' that repeat it, and the share of toxic texts.
    A voter that doesn't fire abstains."""

    rates: np.ndarray
    weights: np.ndarray
    prior: float

    def chance(self, votes: np.ndarray) -> np.ndarray:
        opinions = self.weights * np.log(self.rates[:, 1] / self.rates[:, 0])
        logit = np.log(self.prior / (1 - self.prior)) + votes @ opinions
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_label_model(finds: DataFrame, voters: Voters) -> LabelModel:
    """Expectation maximisation over all documents' votes.

    A round adds up, per pair of voters, how often both fire on texts of
    either kind. That gives the voters' rates and, from how far pairs fire
    together more often than two independent voters would, their weights.
    The labelled documents' rates count as a fixed number of documents, so
    that the two kinds keep their meaning.
    """
    size = voters.count
    model = LabelModel(voters.rates, np.ones(size), voters.prior)

    def totals(model: LabelModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, documents = np.zeros((2, size, size)), np.zeros(2)
            for batch in batches:
                votes = (densities(batch, size) >= FIRING_SHARE).astype(float)
                toxic = model.chance(votes)
                for kind, weight in enumerate((1 - toxic, toxic)):
                    pairs[kind] += votes.T @ (votes * weight[:, None])
                    documents[kind] += weight.sum()
            cells = np.concatenate([pairs.ravel(), documents])
            at = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(cells[at])], ["cell", "total"])

        return run

    for _ in range(LABEL_MODEL_ROUNDS):
        cells = np.zeros(2 * size * size + 2)
        added = finds.mapInArrow(totals(model), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
        for row in added.collect():  # one row per pair of voters
            cells[row.cell] = row.total
        pairs, documents = cells[:-2].reshape(2, size, size), cells[-2:]
        fired = np.stack([np.diag(pairs[kind]) for kind in (0, 1)], axis=1)
        rates = (fired + ANCHOR * voters.rates) / (documents + ANCHOR)
        repeats = np.zeros((size, size))
        for kind in (0, 1):
            rate = fired[:, kind] / max(1.0, documents[kind])
            deviation = np.sqrt(np.maximum(rate * (1 - rate), 0))
            spread = np.outer(deviation, deviation) + 1e-9
            together = (pairs[kind] / max(1.0, documents[kind]) - np.outer(rate, rate)) / spread
            repeats = np.maximum(repeats, np.clip(together, 0, 1))
        np.fill_diagonal(repeats, 1)
        prior = (documents[1] + ANCHOR * voters.prior) / (documents.sum() + ANCHOR)
        model = LabelModel(np.clip(rates, 1e-5, 1 - 1e-5), 1 / np.where(repeats > 0.2, repeats, 0).sum(axis=1), prior)
    return model


def inputs(shares: np.ndarray) -> np.ndarray:
    """The classifier's inputs: each voter's density, all lexicon finds together, and a constant."""
    dense = np.minimum(shares / FULL_DENSITY, 1)
    fullest = dense[:, : -STYLES - 1].max(axis=1, initial=0)
    together = np.minimum(dense[:, : -STYLES - 1].sum(axis=1), 3)
    return np.column_stack([dense, fullest, together, np.ones(len(dense))])


def fit_classifier(finds: DataFrame, model: LabelModel, size: int) -> np.ndarray:
    """Logistic regression on the label model's chances, on about 20,000
    documents at most, chosen by the hash of their finds and id."""
    share = min(1.0, FITTED_DOCUMENTS / max(1, finds.count()))
    chosen = finds.where(F.pmod(F.xxhash64("doc_id", "voters"), F.lit(GRAIN)) < share * GRAIN)
    parts = [densities(batch, size) for batch in chosen.toArrow().to_batches() if batch.num_rows]
    if not parts:
        return np.zeros(size + 3)
    shares = np.concatenate(parts)
    x, y = inputs(shares), model.chance((shares >= FIRING_SHARE).astype(float))
    weights = np.zeros(x.shape[1])
    for _ in range(NEWTON_STEPS):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - chance) / len(x) - RIDGE * weights
        bend = (x * (chance * (1 - chance) / len(x))[:, None]).T @ x + RIDGE * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: F.Column | None = None) -> DataFrame:
    """`doc_id` and `score` (0 to 1) of every document.

    `labels` has `doc_id` and `toxic`; `usable` restricts the ids whose
    labels may be learned from. Without labels of both kinds every score is
    0. Null and empty texts get the score of a text without finds. Repeated
    rows are scored each.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    voters = find_voters(written(labelled_sample(documents, labels, "toxic", LABELLED_DOCUMENTS, usable), "toxicity-sample"))
    if voters is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    finds = written(documents.mapInArrow(dense_finds(voters), "doc_id long, voters array<int>, shares array<float>"), "toxicity-finds")
    weights = fit_classifier(finds, fit_label_model(finds, voters), voters.count)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logit = inputs(densities(batch, voters.count)) @ weights
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-logit)))], ["doc_id", "score"])

    return finds.mapInArrow(score, "doc_id long, score double")


def fold(doc_id: str = "doc_id") -> F.Column:
    """Fold 0 to 4 of a document, from the checksum of its id; fold 0 is held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned without the held-out fold's labels."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), usable=fold() != 0
    )
    return scored.select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
