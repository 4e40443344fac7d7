"""Identify languages with a bidirectional gated recurrent network over bytes.

The network reads bytes in both directions and gives every position a probability for
each language; a document's probabilities are the mean over all its positions. It is small
(``HIDDEN`` units a direction) and written in numpy: trained by backpropagation through
time on a bounded sample of labelled documents, then applied to whole texts inside Spark
tasks. Texts are cut into segments that run side by side, so a long text costs no more than
many short ones.

Defined results for odd input: texts without any letter, null and empty ones get ``und``
with score 0; so does every text when no document is labelled; equal texts get equal
results; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.scratch import ship_package
from shelfstar.llm.texts import chunks

UNDETERMINED = "und"
HIDDEN = 6
SEGMENT = 96
# Documents of each language that training reads at most.
SAMPLE_DOCUMENTS = 200
STEPS = 250
BATCH = 256


def _segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """Cut rows into columns of ``length`` bytes: (bytes, which are real, row of each column)."""
    counts = -(-np.diff(offsets) // length)
    row = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[row] + nth * length
    at = start[None, :] + np.arange(length)[:, None]
    real = at < offsets[row + 1][None, :]
    return np.where(real, data[np.minimum(at, len(data) - 1)], 32).astype(np.uint8), real, row


def initial_weights(languages: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Per direction: input weights of each byte, recurrent weights; and the output layer."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"out": normal(languages, 2 * HIDDEN), "bias": np.zeros((languages, 1), np.float32)}
    for way in ("f", "b"):
        weights |= {f"x{way}": normal(3 * HIDDEN, 256), f"u{way}": normal(2 * HIDDEN, HIDDEN),
                    f"v{way}": normal(HIDDEN, HIDDEN)}
    return weights


def _run(w: dict, way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of one direction, (position, unit, segment). ``keep`` gets what training needs."""
    x, u, v, h2 = w[f"x{way}"], w[f"u{way}"], w[f"v{way}"], 2 * HIDDEN
    h = np.zeros((HIDDEN, data.shape[1]), np.float32)
    states = np.empty((len(data), *h.shape), np.float32)
    for t in range(len(data)) if way == "f" else range(len(data) - 1, -1, -1):
        own = np.take(x, data[t], axis=1)
        gates = own[:h2]
        gates += u @ h
        gates *= 0.5
        np.tanh(gates, out=gates)  # a sigmoid is a shifted, scaled tanh
        gates += 1
        gates *= 0.5
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        gated = reset * h
        new = own[h2:]
        new += v @ gated
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((t, h, update, reset, new))
        h = new + update * (h - new)
        states[t] = h
    return states


def position_probabilities(w: dict, data: np.ndarray) -> np.ndarray:
    """Probability of each language at every position: (position, language, segment)."""
    ahead, back = _run(w, "f", data), _run(w, "b", data)
    scores = w["out"][:, :HIDDEN] @ ahead
    scores += w["out"][:, HIDDEN:] @ back
    scores += w["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def gradients(w: dict, data: np.ndarray, real: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all positions, and its gradients by backpropagation through time."""
    kept = {"f": [], "b": []}
    states = {way: _run(w, way, data, kept[way]) for way in kept}
    joined = np.concatenate((states["f"], states["b"]), axis=1)
    scores = w["out"] @ joined + w["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    p = np.exp(scores)
    p /= p.sum(axis=1, keepdims=True)
    total = max(int(real.sum()), 1)
    column = np.arange(data.shape[1])
    loss = -float((np.log(p[:, label, column] + 1e-9) * real).sum()) / total
    p[:, label, column] -= 1
    p *= real[:, None, :] / np.float32(total)
    grads = {k: np.zeros_like(a) for k, a in w.items()}
    grads["out"] = np.einsum("tlb,thb->lh", p, joined, optimize=True)
    grads["bias"] = p.sum(axis=(0, 2))[:, None]
    into = w["out"].T @ p
    for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
        u, v = w[f"u{way}"], w[f"v{way}"]
        carried = np.zeros((HIDDEN, data.shape[1]), np.float32)
        for t, h, update, reset, new in reversed(kept[way]):
            d = into[t, part] + carried
            d_new = d * (1 - update) * (1 - new**2)
            d_gated = v.T @ d_new
            d_gates = np.concatenate((d * (h - new) * update * (1 - update),
                                      d_gated * h * reset * (1 - reset)))
            carried = d * update + d_gated * reset + u.T @ d_gates
            grads[f"u{way}"] += d_gates @ h.T
            grads[f"v{way}"] += d_new @ (reset * h).T
            step = np.concatenate((d_gates, d_new))
            for unit in range(3 * HIDDEN):
                grads[f"x{way}"][unit] += np.bincount(data[t], step[unit], 256)
    return loss, grads


def train(texts: list[bytes], labels: np.ndarray, languages: int, steps: int = STEPS,
          seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network to labelled texts with Adam; each language is drawn equally often."""
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    data, real, row = _segments(np.frombuffer(b"".join(texts), np.uint8), offsets, SEGMENT)
    label = labels[row]
    groups = [np.flatnonzero(label == i) for i in range(languages)]
    rng, w = np.random.default_rng(seed), initial_weights(languages, seed)
    first = {k: np.zeros_like(a) for k, a in w.items()}
    second = {k: np.zeros_like(a) for k, a in w.items()}
    for step in range(1, steps + 1):
        own = np.concatenate([rng.choice(g, -(-BATCH // languages)) for g in groups])
        _, grads = gradients(w, data[:, own], real[:, own], label[own])
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g / max(1.0, norm)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            w[k] = (w[k] - 0.02 * first[k] / (1 - 0.9**step)
                    / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def _labeller(weights: dict, languages: list[str]):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = np.zeros((len(batch), len(languages)))
            for first, data, offsets in chunks(batch.column(1), 400_000):
                if not len(data):
                    continue
                segments, real, row = _segments(data, offsets, SEGMENT)
                for a in range(0, len(row), 4096):
                    part = slice(a, a + 4096)
                    p = position_probabilities(weights, segments[:, part])
                    sums = np.einsum("tlb,tb->lb", p, real[:, part].astype(np.float32))
                    for i in range(len(languages)):
                        pooled[first:first + len(offsets) - 1, i] += np.bincount(
                            row[part], sums[i], len(offsets) - 1)
            best = pooled.argmax(axis=1)
            share = pooled[np.arange(len(batch)), best] / np.maximum(pooled.sum(axis=1), 1e-9)
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(letters, np.array(languages, object)[best], UNDETERMINED),
                                           pa.string()),
                 pa.array(np.where(letters, np.clip(share, 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])
    return label


def sample_labelled(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> list:
    """(text, lang) of at most ``most`` labelled documents a language, chosen by hash of their id."""
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(place)).where(F.col("place") <= most)
              .select("doc_id").distinct())
    return (docs.where("lang IS NOT NULL AND text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id").select("text", "lang").collect())


def identify_languages(spark: SparkSession, docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict (doc_id, lang_pred, score) for ``docs`` after learning from ``labelled``."""
    ship_package(spark)
    sample = [r for r in sample_labelled(labelled) if r.text]
    has_letter = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", has_letter.alias("letters"))
    if not sample:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    languages = sorted({r.lang for r in sample})
    labels = np.array([languages.index(r.lang) for r in sample])
    weights = train([r.text.encode() for r in sample], labels, len(languages))
    return rows.mapInArrow(_labeller(weights, languages), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
