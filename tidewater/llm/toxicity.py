"""Toxicity of texts by a factorization machine over hashed terms.

Each distinct word of a text, and each word's beginning, is hashed to a bucket
with a weight and a short vector.  The score adds the weights and the products
of all pairs of vectors, so that two terms together can say more than each
alone, such as an insult next to the mention of a group.  The sum over pairs
follows from two sums over terms, so a text costs time in proportion to its
length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.quality import fold_of, training_documents
from tidewater.llm.texts import map_texts
from tidewater.llm.words import LETTERS_DIGITS, WordHasher
from tidewater.session import table_path

# Labelled texts used for training at most.
TRAINING_TEXTS = 10_000
BUCKETS = 1 << 20
FACTORS = 4
# Bytes of a word's beginning, which stands for its inflected forms.
STEM_BYTES = 5
# Terms whose presence goes with the label are learned: those whose
# log-likelihood ratio statistic in the training texts is at least this.
LEAST_ASSOCIATION = 12.0
# Terms that say little alone are learned if they do in pairs: found together in
# at least so many toxic texts that were missed, with at least this share of all
# texts that hold both being toxic.
PAIR_TEXTS = 10
PAIR_TOXIC = 0.8
# Pairs are looked for among terms in at least so many texts, but not in more than
# a quarter of them, and among so many terms at most: those whose count in missed
# texts exceeds their share of all texts most.
TERM_TEXTS = 20
PAIR_TERMS = 1000


class Terms:
    """Distinct term buckets of texts."""

    def __init__(self) -> None:
        self.hasher = WordHasher(LETTERS_DIGITS, fold=True)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all texts in text order, and where each text's begin."""
        words = self.hasher.words(texts)
        owner = np.repeat(np.arange(len(texts)), words.counts)
        terms = np.concatenate([words.hashes, ~words.stems(STEM_BYTES)]) & np.uint64(BUCKETS - 1)
        keys = np.unique(np.concatenate([owner, owner]) * BUCKETS + terms.astype(np.int64))
        return keys % BUCKETS, np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # (BUCKETS,)
    vectors: np.ndarray  # (BUCKETS, FACTORS)

    def scores(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability for each text, given its terms as :class:`Terms` returns them."""
        v = self.vectors[terms]
        each = np.column_stack([self.weights[terms] - (v * v).sum(axis=1) / 2, v])
        sums = np.concatenate([np.zeros((1, FACTORS + 1)), np.cumsum(each, axis=0, dtype=np.float64)])
        total = sums[first[1:]] - sums[first[:-1]]
        logit = self.bias + total[:, 0] + (total[:, 1:] ** 2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def associated(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Flags the buckets whose texts have another share of label 1 than all texts."""
    none = np.zeros(0, dtype=np.int64)
    held = np.bincount(np.concatenate([none, *texts]), minlength=BUCKETS).astype(float)
    held_toxic = np.bincount(np.concatenate([none, *(t for t, y in zip(texts, labels) if y)]), minlength=BUCKETS)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
    own = held_toxic / np.maximum(held, 1)
    gain = held_toxic * np.log(np.maximum(own, 1e-12) / share)
    gain += (held - held_toxic) * np.log(np.maximum(1 - own, 1e-12) / (1 - share))
    return 2 * gain >= LEAST_ASSOCIATION


def telling_pairs(texts: list[np.ndarray], labels: np.ndarray, missed: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Flags the buckets outside ``known`` that go with label 1 in pairs.

    ``missed`` flags the texts of label 1 that are not recognised yet; only
    pairs that occur in these are counted, in blocks of texts."""
    none = np.zeros(0, dtype=np.int64)
    held = np.bincount(np.concatenate([none, *texts]), minlength=BUCKETS)
    in_missed = np.bincount(np.concatenate([none, *(t for t, m in zip(texts, missed) if m)]), minlength=BUCKETS)
    wanted = ~known & (held >= TERM_TEXTS) & (4 * held <= len(texts)) & (in_missed >= PAIR_TEXTS)
    terms = np.flatnonzero(wanted)
    excess = in_missed[terms] - held[terms] * (missed.sum() / max(len(texts), 1))
    terms = np.sort(terms[np.argsort(-excess, kind="stable")[:PAIR_TERMS]])
    place = np.full(BUCKETS, -1)
    place[terms] = np.arange(len(terms))
    together = np.zeros((3, len(terms), len(terms)), dtype=np.float32)  # in all, toxic and missed texts
    for k, chosen in enumerate((np.ones(len(texts), dtype=bool), labels > 0, missed)):
        rows = [place[t][place[t] >= 0] for t, c in zip(texts, chosen) if c]
        for at in range(0, len(rows), 500):
            block = np.zeros((len(rows[at : at + 500]), len(terms)), dtype=np.float32)
            for i, own in enumerate(rows[at : at + 500]):
                block[i, own] = 1
            together[k] += block.T @ block
    every, toxic, unseen = together
    pairs = (unseen >= PAIR_TEXTS) & (toxic > PAIR_TOXIC * every)
    np.fill_diagonal(pairs, False)
    found = np.zeros(BUCKETS, dtype=bool)
    found[terms[pairs.any(axis=1)]] = True
    return found


def train(texts: list[np.ndarray], labels: list[int]) -> FactorizationMachine:
    """Fit a machine to the distinct terms and labels (0 or 1) of texts.

    It learns the terms that go with the label first.  Where toxic texts stay
    unrecognised, it looks for pairs of other terms that give them away, and
    learns again with these."""
    known = associated(texts, np.array(labels))
    machine = descend(texts, labels, known)
    score = lambda t: machine.scores(t, np.array([0, len(t)]))[0]
    missed = np.array([y > 0 and score(t) < 0.5 for t, y in zip(texts, labels)], dtype=bool)
    paired = telling_pairs(texts, np.array(labels), missed, known) if missed.sum() >= PAIR_TEXTS else np.zeros(BUCKETS, dtype=bool)
    return descend(texts, labels, known | paired) if paired.any() else machine


def descend(texts: list[np.ndarray], labels: list[int], seen: np.ndarray, epochs: int = 6, rate: float = 0.1) -> FactorizationMachine:
    """Fit weights and vectors of the terms flagged in ``seen`` by AdaGrad."""
    rng = np.random.default_rng(11)
    w = np.zeros(BUCKETS, dtype=np.float32)
    v = (rng.normal(0, 0.01, (BUCKETS, FACTORS)) * seen[:, None]).astype(np.float32)
    gw, gv = np.full(BUCKETS, 1e-2, dtype=np.float32), np.full((BUCKETS, FACTORS), 1e-2, dtype=np.float32)
    texts = [t[seen[t]] for t in texts]
    share = min(max(float(np.mean(labels or [0.5])), 1e-3), 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            t = texts[i]
            vectors = v[t]
            total = vectors.sum(axis=0)
            logit = bias + w[t].sum() + (total @ total - (vectors * vectors).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[i]
            if abs(error) < 1e-3:
                continue
            step = error * (total - vectors)
            gw[t] += error * error
            gv[t] += step * step
            w[t] -= rate * error / np.sqrt(gw[t])
            v[t] -= rate * step / np.sqrt(gv[t]) / 4
            bias -= 0.01 * error
    return FactorizationMachine(bias, w, v)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label") -> FactorizationMachine:
    """Train on at most TRAINING_TEXTS rows of ``labelled``, picked by a hash of their text.

    Rows without label or text are left out.  Tasks hash the terms, so no texts
    reach the driver."""
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(text, F.col(label).alias("label"))
    sample = rows.orderBy(F.xxhash64(text), "label").limit(TRAINING_TEXTS)

    def make():
        terms = Terms()

        def hashed(_, texts):
            found, first = terms(texts)
            return {"terms": [found[a:b].astype("<i4").tobytes() for a, b in zip(first, first[1:])]}

        return hashed

    found = map_texts(sample, make, "terms binary", ("label",), text).collect()
    return train([np.frombuffer(r["terms"], dtype="<i4") for r in found], [r["label"] for r in found])


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and ``score``, the probability that the text is toxic.

    A null or empty text has no terms and scores as the machine's bias.
    Repeated rows are scored each; null ids are kept; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))

    def make():
        terms, scores = Terms(), FactorizationMachine(**shared.value).scores
        return lambda _, texts: {"score": scores(*terms(texts))}

    return map_texts(docs, make, "score double", text=text)


def document_toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training for measuring accuracy."""
    machine = fit_toxicity(training_documents(spark, tables_dir, "toxic", 4, 2, TRAINING_TEXTS))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_toxicity(docs, machine).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
