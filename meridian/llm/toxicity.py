"""Toxicity: a bidirectional gated recurrent network over overlapping windows of words.

Each word enters as a few numbers: how strongly the word itself, and the
character sequences in it, go with toxic training documents.  Two recurrent
passes read a window from both ends, attention picks the words that matter, and
the most toxic window decides the document.  The network is trained in NumPy on
a bounded sample of labelled documents; the labels say which documents are
toxic but not where, so each training pass learns from the windows that the
current network finds most toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import by_size, plain_words

WINDOW, STEP = 32, 16
_BUCKETS = 1 << 20
_GRAMS = (4, 6, 8)  # bytes, counting a mark at each end of the word
_INPUTS, _HIDDEN = 5, 8
_FOLDS = 5


def gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all character sequences of ``words``, the start of each word's run, and a bucket for each word."""
    raw = [b"^" + w.encode("utf-8", "replace") + b"$$$$" for w in words]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw) + bytes(8), np.uint8).astype(np.uint64)
    starts = sizes.cumsum() - sizes
    total = int(sizes.sum())
    # Every position starts one sequence of each length; the padding gives short words some, too.
    value = np.zeros(total, np.uint64)
    runs = []
    for i in range(max(_GRAMS)):
        value = value * np.uint64(0x100000001B3) + data[i : i + total] + np.uint64(1)
        if i + 1 in _GRAMS:
            runs.append((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44))
    inside = np.ones(total, bool)
    for back in range(1, 4):
        inside[starts + sizes - back] = False  # sequences of padding only
    owner = np.repeat(np.arange(len(raw)), sizes)[inside]
    buckets = np.stack([r[inside] for r in runs], axis=1).astype(np.int64)
    spread = data[:total] * (np.arange(total, dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(29)
    whole = np.add.reduceat(spread * np.uint64(0xA0761D6478BD642F), starts) if len(raw) else spread
    return buckets.ravel(), np.searchsorted(owner, np.arange(len(raw))) * len(_GRAMS), (whole >> np.uint64(44)).astype(np.int64)


@dataclass
class Associations:
    """Log-odds that a document with a character sequence, or word, is toxic, relative to all documents."""

    grams: np.ndarray
    words: np.ndarray

    def inputs(self, words: list[str]) -> np.ndarray:
        """Input numbers of each distinct word."""
        if not words:
            return np.zeros((0, _INPUTS), np.float32)
        buckets, starts, whole = gram_buckets(words)
        found = self.grams[buckets]
        count = np.diff(np.append(starts, len(found)))
        return np.stack([self.words[whole], np.maximum.reduceat(found, starts), np.add.reduceat(found, starts) / count,
                         np.add.reduceat(np.maximum(found - 1, 0), starts) / 5, np.full(len(words), 1.0)], axis=1).astype(np.float32)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Shrunk towards the overall share as if four more documents had been seen."""
    p = (toxic + 4 * share) / (toxic + clean + 4)
    return (np.log(p / (1 - p)) - np.log(share / (1 - share))).astype(np.float32)


def windows(inputs: np.ndarray) -> np.ndarray:
    """Overlapping windows (window, place, input) of a document's words; zeros fill the last one."""
    count = max(1, -(-(len(inputs) - WINDOW) // STEP) + 1)
    padded = np.zeros(((count - 1) * STEP + WINDOW, _INPUTS), np.float32)
    padded[: len(inputs)] = inputs
    return padded[np.arange(count)[:, None] * STEP + np.arange(WINDOW)]


class Network:
    """Two gated recurrent passes, attention pooling and a logistic output."""

    def __init__(self, seed: int = 3):
        random, h = np.random.default_rng(seed), _HIDDEN
        scale = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"x0": scale(_INPUTS, 3 * h), "h0": scale(h, 3 * h), "b0": np.zeros(3 * h, np.float32),
                        "x1": scale(_INPUTS, 3 * h), "h1": scale(h, 3 * h), "b1": np.zeros(3 * h, np.float32),
                        "attention": scale(2 * h), "out": scale(2 * h), "bias": np.full(1, -1, np.float32)}

    def forward(self, x: np.ndarray, keep: bool = False):
        """Log-odds of each window (first axis); with ``keep`` also what the backward pass needs."""
        w, h, (n, t, _) = self.weights, _HIDDEN, x.shape
        states = np.empty((t, n, 2 * h), np.float32)
        traces = []
        for side in (0, 1):
            state, trace = np.zeros((n, h), np.float32), []
            fed = x.transpose(1, 0, 2) @ w[f"x{side}"] + w[f"b{side}"]
            for i in range(t) if side == 0 else range(t - 1, -1, -1):
                back = state @ w[f"h{side}"]
                gates = 1 / (1 + np.exp(-(fed[i, :, : 2 * h] + back[:, : 2 * h])))
                z, r = gates[:, :h], gates[:, h:]
                new = np.tanh(fed[i, :, 2 * h :] + r * back[:, 2 * h :])
                if keep:
                    trace.append((i, state, z, r, new, back[:, 2 * h :]))
                state = new + z * (state - new)
                states[i, :, side * h : (side + 1) * h] = state
            traces.append(trace)
        focus = states @ w["attention"]
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        logits = pooled @ w["out"] + w["bias"]
        return (logits, (states, traces, focus, pooled)) if keep else logits

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted logistic loss, back through both passes."""
        w, h, n = self.weights, _HIDDEN, len(x)
        logits, (states, traces, focus, pooled) = self.forward(x, keep=True)
        error = (weight * (1 / (1 + np.exp(-logits)) - y) / n).astype(np.float32)
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        on_pooled = error[:, None] * w["out"]
        on_focus = focus * (np.einsum("nh,tnh->tn", on_pooled, states) - (on_pooled * pooled).sum(1))
        out["attention"] = np.einsum("tn,tnh->h", on_focus, states)
        on_states = focus[:, :, None] * on_pooled + on_focus[:, :, None] * w["attention"]
        for side in (0, 1):
            on_x, on_h = np.zeros_like(w[f"x{side}"]), np.zeros_like(w[f"h{side}"])
            on_b, carried = np.zeros_like(w[f"b{side}"]), np.zeros((n, h), np.float32)
            for i, state, z, r, new, back in reversed(traces[side]):
                on_state = on_states[i, :, side * h : (side + 1) * h] + carried
                on_new = on_state * (1 - z) * (1 - new**2)
                on_gates = np.concatenate((on_state * (state - new) * z * (1 - z), on_new * back * r * (1 - r)), axis=1)
                fed, into = np.concatenate((on_gates, on_new), axis=1), np.concatenate((on_gates, on_new * r), axis=1)
                on_x += x[:, i].T @ fed
                on_b += fed.sum(0)
                on_h += state.T @ into
                carried = on_state * z + into @ w[f"h{side}"].T
            out |= {f"x{side}": on_x, f"h{side}": on_h, f"b{side}": on_b}
        return out


@dataclass
class ToxicityModel:
    associations: Associations
    network: Network
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance that each whole text is toxic: that of its most toxic window."""
        documents = [plain_words(t) for t in texts]
        codes, distinct = pd.factorize(np.array([w for words in documents for w in words], dtype=object))
        inputs, at, parts = self.associations.inputs(list(distinct))[codes], 0, []
        for words in documents:
            parts.append(windows(inputs[at : at + len(words)]))
            at += len(words)
        stacked = np.concatenate(parts)
        logits = np.concatenate([self.network.forward(stacked[i : i + 4096]) for i in range(0, len(stacked), 4096)])
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        return 1 / (1 + np.exp(-(self.slope * np.maximum.reduceat(logits, starts).astype(float) + self.offset)))


def fit_toxicity(texts: list[str | None], labels: np.ndarray, passes: int = 6, steps: int = 250, rate: float = 0.02, batch: int = 128) -> ToxicityModel:
    """Train on whole texts with labels 0 or 1, for at least ``passes`` passes and ``steps`` steps.

    Associations that a training document itself contributed would look better
    than they are, so each fold of documents is read with those of the others.
    """
    random, n = np.random.default_rng(5), len(texts)
    y = np.asarray(labels, float)
    share = (y.sum() + 1) / (n + 2)
    documents = [plain_words(t) for t in texts]
    codes, distinct = pd.factorize(np.array([w for words in documents for w in words], dtype=object))
    distinct, fold = list(distinct), random.permutation(n) % _FOLDS
    buckets, starts, whole = gram_buckets(distinct) if distinct else (np.zeros(0, int),) * 3
    size = np.diff(np.append(starts, len(buckets)))
    grams, words = np.zeros((_FOLDS, 2, _BUCKETS), np.float32), np.zeros((_FOLDS, 2, _BUCKETS), np.float32)
    cuts = np.concatenate(([0], np.cumsum([len(d) for d in documents], dtype=int)))
    for i in range(n):
        own = np.unique(codes[cuts[i] : cuts[i + 1]])
        if len(own):
            at = np.repeat(starts[own] - (size[own].cumsum() - size[own]), size[own]) + np.arange(size[own].sum())
            grams[fold[i], int(y[i]), np.unique(buckets[at])] += 1
            words[fold[i], int(y[i]), np.unique(whole[own])] += 1
    all_grams, all_words = grams.sum(0), words.sum(0)
    parts: list[np.ndarray] = [np.zeros(0)] * n
    for f in range(_FOLDS):
        g, w = all_grams - grams[f], all_words - words[f]
        inputs = Associations(_log_odds(g[1], g[0], share), _log_odds(w[1], w[0], share)).inputs(distinct)
        for i in np.flatnonzero(fold == f):
            parts[i] = windows(inputs[codes[cuts[i] : cuts[i + 1]]])
    network = Network()
    if n:
        x, first = np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts])
        score = x[:, :, 0].max(1) + x[:, :, 1].max(1)  # before training: the strongest associations in the window
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
        step = 0
        for _ in range(max(passes, steps * batch // n)):
            top = np.array([first[i] + score[first[i] : first[i + 1]].argmax() for i in range(n)])
            clean = np.flatnonzero(np.repeat(y, np.diff(first)) == 0)
            more = random.choice(clean, min(len(clean), n // 4))
            chosen, wanted = np.concatenate((top, more)), np.concatenate((y, np.zeros(len(more))))
            order = random.permutation(len(chosen))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                step += 1
                for k, g in network.gradients(x[chosen[own]], wanted[own], np.where(wanted[own] > 0, min(5.0, 0.5 / share), 1.0)).items():
                    mean, square = moments[k]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    network.weights[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
            score = np.concatenate([network.forward(x[i : i + 4096]) for i in range(0, len(x), 4096)])
        slope, offset = _calibrate(np.maximum.reduceat(score, first[:-1]).astype(float), y)
    else:
        slope, offset = 0.0, 0.0
    return ToxicityModel(Associations(_log_odds(all_grams[1], all_grams[0], share), _log_odds(all_words[1], all_words[0], share)), network, slope, offset)


def _calibrate(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the highest window's log-odds into the document's, by Newton steps with a weak pull to 1 and 0."""
    at, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (p - y) + 0.5 * (at - prior)
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), gradient)
    return max(0.05, float(at[0])), float(at[1])


def train_toxicity(labelled: DataFrame, max_rows: int = 4000, max_chars: int = 10_000) -> ToxicityModel:
    """Fit the model on columns ``text`` and ``label`` of at most ``max_rows`` rows.

    Texts of over ``max_chars`` characters are not trained on (all are scored),
    which bounds the sample's size.  Of more rows, a hash of the text picks those
    to train on, however the table is stored.  Rows without a label are ignored.
    """
    rows = (labelled.filter(F.col("label").isNotNull() & (F.coalesce(F.length("text"), F.lit(0)) <= max_chars))
            .select("text", F.col("label").cast("double").alias("label"))
            .orderBy(F.xxhash64("text"), "text", "label").limit(max_rows).toPandas())
    rows = rows.assign(text=rows["text"].fillna("")).sort_values(["text", "label"])
    return fit_toxicity(rows["text"].tolist(), rows["label"].to_numpy())


def toxicity_score(text: Column | str, model: ToxicityModel, spark) -> Column:
    """Column with the chance (0 to 1) that each whole text is toxic; null and empty texts are scored, too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.scores(group) for group in by_size(texts, 4_000_000)] or [np.zeros(0)]))

    return score.asNondeterministic()(text)
