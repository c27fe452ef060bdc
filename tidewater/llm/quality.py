"""Text quality by a small convolutional network over bytes.

Learned filters slide over the bytes of the whole text.  Each filter's largest
response is taken in overlapping chunks, a dense layer turns a chunk's maxima
into evidence, and the mean evidence of all chunks gives one probability.  The
network is a few thousand numbers, trained with numpy on a bounded sample of
labelled texts, and is shipped to the tasks that score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import free_name, map_texts
from tidewater.session import table_path

# Labelled texts used for training at most (the rest of the labels is not needed
# for so small a network), and chunks taken from each, spread over its length.
TRAINING_TEXTS = 4000
TRAINING_CHUNKS = 6

HALF = 192  # bytes; a chunk is two halves, so each half lies in two chunks
FILTERS = 24
WIDTH = 6


@dataclass
class ByteNetwork:
    """taps[j][b]: what byte b at place j of the window adds to each filter."""

    taps: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    dense: np.ndarray  # (FILTERS, hidden)
    dense_bias: np.ndarray
    out: np.ndarray  # (hidden,)
    out_bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each window start of ``data`` (padded with zero bytes)."""
        padded = np.concatenate([data, np.zeros(WIDTH - 1, dtype=np.uint8)])
        total = self.taps[0][padded[: len(data)]]
        for j in range(1, WIDTH):
            total += self.taps[j][padded[j : j + len(data)]]
        return total

    def evidence(self, pooled: np.ndarray) -> np.ndarray:
        """Log odds of good quality for each chunk, from its pooled responses."""
        hidden = np.maximum(np.maximum(pooled + self.bias, 0) @ self.dense + self.dense_bias, 0)
        return hidden @ self.out + self.out_bias

    def score(self, text: bytes) -> float:
        """Probability that ``text`` is of good quality, from all of its bytes."""
        data = np.frombuffer(text or b"\0", dtype=np.uint8)
        maxima = []
        for at in range(0, len(data), 256 * HALF):  # bounded memory for long texts
            part = self.responses(data[at : at + 256 * HALF])
            maxima.append(np.maximum.reduceat(part, np.arange(0, len(part), HALF), axis=0))
        halves = np.concatenate(maxima)
        chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        return float(1 / (1 + np.exp(-np.clip(self.evidence(chunks).mean(), -30, 30))))


def training_chunks(text: bytes) -> list[bytes]:
    """Up to TRAINING_CHUNKS chunks spread evenly over a text."""
    last = max(len(text) - 2 * HALF, 0)
    n = min(TRAINING_CHUNKS, 1 + last // HALF)
    return [text[at : at + 2 * HALF] for at in (np.linspace(0, last, n).astype(int) if n > 1 else [0])]


def train(chunks: list[bytes], labels: np.ndarray, epochs: int = 8, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on chunks that carry their text's label (0 or 1).

    Without chunks of both labels the network stays nearly neutral."""
    rng = np.random.default_rng(seed)
    hidden = 16
    net = {
        "taps": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)),
        "bias": np.zeros(FILTERS),
        "dense": rng.normal(0, 0.3, (FILTERS, hidden)),
        "dense_bias": np.zeros(hidden),
        "out": rng.normal(0, 0.1, hidden),
        "out_bias": np.zeros(1),
    }
    net = {k: v.astype(np.float32) for k, v in net.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    data = np.zeros((len(chunks), 2 * HALF + WIDTH - 1), dtype=np.uint8)
    for row, chunk in zip(data, chunks):
        row[: len(chunk)] = np.frombuffer(chunk, dtype=np.uint8)
    lengths = np.array([max(len(c), 1) for c in chunks], dtype=np.int64)
    labels = labels.astype(np.float32)
    share = labels.mean() if len(labels) else 0.5
    if not 0 < share < 1:
        epochs = 0
    weights = np.where(labels == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6)).astype(np.float32)
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(chunks)), max(1, len(chunks) // 64)):
            x, places = data[rows], np.arange(2 * HALF)
            total = sum(net["taps"][j][x[:, j : j + 2 * HALF]] for j in range(WIDTH))
            total[places[None, :] >= lengths[rows][:, None]] = -1e9
            best = total.argmax(axis=1)  # where each filter responds most
            pooled = np.take_along_axis(total, best[:, None, :], axis=1)[:, 0]
            a = np.maximum(pooled + net["bias"], 0)
            h = np.maximum(a @ net["dense"] + net["dense_bias"], 0)
            p = 1 / (1 + np.exp(-np.clip(h @ net["out"] + net["out_bias"], -30, 30)))
            d = (p - labels[rows]) * weights[rows] / len(rows)
            dh = d[:, None] * net["out"] * (h > 0)
            da = (dh @ net["dense"].T) * (a > 0)
            taps = np.zeros_like(net["taps"])
            for j in range(WIDTH):
                np.add.at(taps[j], (np.take_along_axis(x, best + j, axis=1), np.arange(FILTERS)), da)
            grads = {
                "taps": taps,
                "bias": da.sum(0),
                "dense": a.T @ dh,
                "dense_bias": dh.sum(0),
                "out": h.T @ d,
                "out_bias": d.sum(keepdims=True),
            }
            step += 1
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    # Undo the balancing of the classes, so that scores are probabilities.
    prior = float(np.log(share / (1 - share))) if 0 < share < 1 else 0.0
    return ByteNetwork(**{**net, "out_bias": float(net["out_bias"][0]) + prior})


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label") -> ByteNetwork:
    """Train on at most TRAINING_TEXTS rows of ``labelled``, picked by a hash of their text.

    Rows without label or text are left out.  Tasks cut the chunks, so only a
    few kilobytes of each sampled text reach the driver."""
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(text, F.col(label).alias("label"))
    sample = rows.orderBy(F.xxhash64(text), "label").limit(TRAINING_TEXTS)
    cut = map_texts(
        sample, lambda: lambda _, texts: {"chunks": list(map(training_chunks, texts))}, "chunks array<binary>", ("label",), text
    ).collect()
    chunks = [bytes(c) for r in cut for c in r["chunks"]]
    return train(chunks, np.array([r["label"] for r in cut for _ in r["chunks"]], dtype=np.int64))


def _scorer(docs: DataFrame, network: ByteNetwork, name: str):
    """Task-side maker of a function that puts scores into column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(network))

    def make():
        score = ByteNetwork(**shared.value).score
        return lambda _, texts: {name: list(map(score, texts))}

    return make


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and ``score``, the probability of good quality.

    A null or empty text scores as one zero byte.  Repeated rows are scored
    each; null ids are kept; other columns are not read."""
    return map_texts(docs, _scorer(docs, network, "score"), "score double", text=text)


def keep_good_texts(docs: DataFrame, network: ByteNetwork, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    name = free_name(docs, "score")
    scored = map_texts(docs, _scorer(docs, network, name), f"`{name}` double", tuple(docs.columns), text)
    return scored.where(F.col(name) >= threshold).drop(name)


def fold_of(doc_id, folds: int):
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sampled_labels(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts and labels of at most ``most`` labelled documents, picked by a hash of their id.

    The sample is drawn from the labels alone and then sent to the documents, so
    no texts are shuffled; ``most`` bounds what is sent."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")


def training_documents(spark, tables_dir: str, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """A sample of labelled documents outside the held-out fold."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return sampled_labels(docs, labels.where(fold_of(F.col("doc_id"), folds) != held_out), label, most)


def document_quality_scores(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training for measuring accuracy."""
    network = fit_quality(training_documents(spark, tables_dir, "quality", 3, 1, TRAINING_TEXTS))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_quality(docs, network).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
