"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of `STEPS` bytes in both directions and gives every byte of a text a
probability for each language; a document's probabilities are the mean over all its bytes. It is
trained here, in numpy, by backpropagation through time on a bounded sample of labelled documents.

Defined results: a text that is NULL or has no letter gets `und` with score 0; texts of any length
are read whole; equal texts get equal results; without labelled documents everything is `und`;
further columns are ignored or kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

UNKNOWN = "und"
STEPS = 64  # bytes in a window
HIDDEN = 8  # state of each direction
TOGETHER = 2048  # windows that are computed at once
# The training sample: documents of each language, and windows from each document.
DOCUMENTS, WINDOWS = 400, 8
PARTS = 64
MAYBE_LETTER = re.compile(r"[^\W\d_]")  # letters, and numbers such as a half or a raised two


@dataclass
class Model:
    """Per direction: gate inputs by byte, recurrent weights; then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities (steps, languages, windows) of every byte of (windows, steps)."""
        w, steps = self.weights, np.ascontiguousarray(windows.T)
        ahead = _states(w["x_ahead"], w["h_ahead"], steps)[0]
        back = _states(w["x_back"], w["h_back"], steps[::-1])[0][::-1]
        return _softmax(_scores(w["out"], ahead, back))


def _scores(out: np.ndarray, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    scores = out[:, :HIDDEN] @ ahead
    scores += out[:, HIDDEN:-1] @ back
    scores += out[:, -1:]
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _squash(x: np.ndarray) -> None:
    """x / (1 + |x|) in place: bounds to (-1, 1) as tanh does, at a tenth of its cost."""
    size = np.abs(x)
    size += 1
    x /= size


def _states(by_byte: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, keep: bool = False):
    """Run the gated recurrent unit over `steps` (steps, windows). Return all states (steps, units,
    windows) and, for training, what the way back needs. Gates: update, reset, candidate."""
    h = np.zeros((HIDDEN, steps.shape[1]), np.float32)
    states, kept = np.empty((len(steps), *h.shape), np.float32), []
    for t, read in enumerate(steps.astype(np.intp)):
        inputs, inner = np.take(by_byte, read, axis=1, mode="clip"), recurrent @ h
        gates = inputs[:2 * HIDDEN]
        gates += inner[:2 * HIDDEN]
        _squash(gates)
        gates += 1
        gates *= 0.5
        update, reset, candidate = gates[:HIDDEN], gates[HIDDEN:], inputs[2 * HIDDEN:]
        candidate += reset * inner[2 * HIDDEN:]
        _squash(candidate)
        if keep:
            kept.append((h, update, reset, candidate, inner[2 * HIDDEN:]))
        following = np.subtract(h, candidate, out=states[t])
        following *= update
        following += candidate
        h = following
    return states, kept


def _gradients(by_byte, recurrent, steps, kept, d_states) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time for one direction."""
    d_bytes, d_recurrent = np.zeros_like(by_byte.T), np.zeros_like(recurrent)
    d_h = np.zeros_like(d_states[0])
    for t in range(len(steps) - 1, -1, -1):
        h, update, reset, candidate, inner = kept[t]
        d_h = d_h + d_states[t]
        d_candidate = d_h * (1 - update) * (1 - np.abs(candidate)) ** 2
        d_update = d_h * (h - candidate) * 2 * np.minimum(update, 1 - update) ** 2
        d_reset = d_candidate * inner * 2 * np.minimum(reset, 1 - reset) ** 2
        d_inner = np.concatenate([d_update, d_reset, d_candidate * reset])
        np.add.at(d_bytes, steps[t], np.concatenate([d_update, d_reset, d_candidate]).T)
        d_recurrent += d_inner @ h.T
        d_h = d_h * update + recurrent.T @ d_inner
    return d_bytes.T, d_recurrent


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 6, batch: int = 256,
          rate: float = 0.01, seed: int = 7) -> Model:
    """Fit the network with Adam; the label of a window is that of each of its bytes."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    w = {"x_ahead": draw(3 * HIDDEN, 256), "h_ahead": draw(3 * HIDDEN, HIDDEN), "x_back": draw(3 * HIDDEN, 256),
         "h_back": draw(3 * HIDDEN, HIDDEN), "out": draw(len(languages), 2 * HIDDEN + 1)}
    model, mean, square, n = Model(languages, w), {k: 0 for k in w}, {k: 0 for k in w}, 0
    rounds = passes * -(-len(windows) // batch)
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            picked = order[at:at + batch]
            steps = np.ascontiguousarray(windows[picked].T)
            ahead, kept_ahead = _states(w["x_ahead"], w["h_ahead"], steps, keep=True)
            back, kept_back = _states(w["x_back"], w["h_back"], steps[::-1], keep=True)
            back = back[::-1]
            d = _softmax(_scores(w["out"], ahead, back))
            d[:, labels[picked], np.arange(len(picked))] -= 1
            d *= ((steps != 0) / np.float32(max(1, np.count_nonzero(steps))))[:, None]
            d_both = w["out"][:, :-1].T @ d
            both = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], 1)
            grads = {"out": np.einsum("tcb,tib->ci", d, both, optimize=True)}
            grads["x_ahead"], grads["h_ahead"] = _gradients(
                w["x_ahead"], w["h_ahead"], steps, kept_ahead, d_both[:, :HIDDEN])
            grads["x_back"], grads["h_back"] = _gradients(
                w["x_back"], w["h_back"], steps[::-1], kept_back, d_both[::-1, HIDDEN:])
            n += 1
            now = rate * (1 - 0.9 * n / rounds)
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] -= (now * (mean[k] / (1 - 0.9 ** n)) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-8)).astype(np.float32)
    return model


def training_sample(docs: DataFrame, documents: int = DOCUMENTS, windows: int = WINDOWS) -> pd.DataFrame:
    """Up to `windows` short passages from all over each of `documents` texts of every language."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # The first of each part, then the first of all: no task ranks a whole language.
    in_part = Window.partitionBy("lang", F.pmod(F.hash("doc_id"), F.lit(PARTS))).orderBy(*order)
    picked = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(in_part)).where(F.col("n") <= documents)
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .where(F.col("n") <= documents).select(F.col("doc_id").alias("picked_id")))
    start = (F.length("text") * F.col("part") / windows + 1).cast("int")
    return (docs.join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id"))  # at most `documents` a language
            .select("doc_id", "lang", "text", F.explode(F.sequence(F.lit(0), F.lit(windows - 1))).alias("part"))
            .select("doc_id", "part", "lang", F.substr("text", start, F.lit(STEPS)).alias("passage"))
            .where(F.length(F.trim("passage")) > 0).distinct().orderBy("doc_id", "part").toPandas())


def learn(docs: DataFrame, documents: int = DOCUMENTS, windows: int = WINDOWS) -> Model:
    """Train on a bounded sample of the labelled documents in `docs` (doc_id, text, lang)."""
    sample = training_sample(docs, documents, windows)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return Model([], {})
    texts = [passage.encode()[:STEPS] for passage in sample["passage"]]
    return train(to_windows(texts)[0], np.searchsorted(languages, sample["lang"]), languages)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into windows of `STEPS` bytes, filled up with zeros, and each one's text."""
    counts = np.array([-(-len(text) // STEPS) for text in texts], np.int64)
    filled = b"".join(text.ljust(n * STEPS, b"\0") for text, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(filled, np.uint8).reshape(-1, STEPS), np.repeat(np.arange(len(texts)), counts)


def predict_texts(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text and the mean probability that its bytes give it."""
    windows, owners = to_windows([text.encode() for text in texts])
    total, size = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for at in range(0, len(windows), TOGETHER):
        part, own = windows[at:at + TOGETHER], owners[at:at + TOGETHER]
        read = (part != 0).T
        sums = np.einsum("tcw,tw->wc", model.probabilities(part), read.astype(np.float32))
        np.add.at(total, own, sums)
        np.add.at(size, own, read.sum(0))
    pooled = total / np.maximum(size, 1)[:, None]
    return [model.languages[i] for i in pooled.argmax(1)], np.clip(pooled.max(1), 0, 1)


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text or ""))


def name_languages(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text, `und` and 0 where none can be recognised."""
    readable = np.array([bool(model.languages) and has_letter(text) for text in texts], bool)
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if readable.any():
        names[readable], scores[readable] = predict_texts(model, [t for t, r in zip(texts, readable, strict=True) if r])
    return names, scores


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 100 KB

    def batches_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = name_languages(shared.value, batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(batches_of, f"doc_id {kind}, lang_pred string, score double")


def in_held_out(doc_id):
    """A quarter of the documents, by id, that training never reads."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def keep_texts(docs: DataFrame, accept: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of `docs` whose texts `accept` says yes to."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(accept(batch.column("text").to_pylist()), pa.bool_()))
    return docs.mapInArrow(kept, docs.schema)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """`docs` without the documents in which no language can be recognised.

    Only texts that are NULL or have no letter are left out, with or without labelled documents to learn
    from. Texts in a language that was not learned, or of random letters, stay: their scores lie in the
    same range as those of some clean documents, so no least score tells them apart."""
    model = learn(docs.where(~F.coalesce(in_held_out(F.col("doc_id")), F.lit(False))))
    if not model.languages:
        return keep_texts(docs, lambda texts: [has_letter(text) for text in texts])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: (name_languages(shared.value, texts)[0] != UNKNOWN).tolist())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of the whole corpus after training on three quarters of its labels."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", in_held_out(F.col("doc_id")))
    model = learn(docs.where(~F.col("held_out")))
    return predict(docs, model).select("doc_id", in_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
