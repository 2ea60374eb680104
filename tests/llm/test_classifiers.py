"""Quality and toxicity models on made-up texts, judged on rows they were not trained on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import quality, toxicity

WORDS = [a + b for a in ("ra", "lo", "mi", "te", "nu", "so") for b in ("ran", "lin", "mer", "tos", "ved", "kin", "pal")]


def _texts(count: int, mark, seed: int) -> tuple[list[str], np.ndarray]:
    random, texts = np.random.default_rng(seed), []
    labels = np.arange(count) % 3 == 0
    for label in labels:
        words = list(random.choice(WORDS, random.integers(20, 150)))
        texts.append(mark(words, random) if label else " ".join(words))
    return texts, labels.astype(float)


def test_quality_tells_junk_from_prose(spark):
    junk = lambda words, random: " ".join(w + "$$$ ###" for w in words)
    texts, labels = _texts(300, junk, 1)
    model = quality.train_quality(spark.createDataFrame(list(zip(texts, labels.tolist())), "text string, label double"))
    fresh, expected = _texts(120, junk, 2)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*fresh, "", None])], "id int, text string")
    found = [r.score for r in rows.withColumn("score", quality.quality_score("text", model)).orderBy("id").collect()]
    assert (np.array(found[:-2]) > 0.5).tolist() == (expected > 0.5).tolist()
    assert found[-1] == found[-2] and 0 <= found[-1] <= 1


def test_trees_survive_one_class_and_no_rows():
    x = np.random.default_rng(0).random((50, 3))
    assert quality.fit_trees(x, np.ones(50)).probability(x).min() > 0.9
    assert quality.fit_trees(x[:0], np.zeros(0)).probability(x) == pytest.approx(0.5)


def test_toxicity_finds_one_word_anywhere():
    """Made-up insults share a stem; half of them are not in the training texts."""
    def insult(endings):
        def mark(words, random):
            words[random.integers(len(words))] = "grobnak" + random.choice(endings)
            return " ".join(words)
        return mark

    texts, labels = _texts(400, insult(["us", "ol"]), 3)
    model = toxicity.fit_toxicity(texts, labels)
    fresh, expected = _texts(150, insult(["us", "ix"]), 4)
    found = model.scores([*fresh, "", None])
    assert ((found[:-2] >= 0.7) == (expected == 1)).mean() > 0.95
    assert found[-1] == found[-2] < 0.5
    long = " ".join(WORDS * 200)
    assert model.scores([long + " grobnakus " + long])[0] > 0.7 > model.scores([long])[0]


def test_network_gradients_match_differences():
    random, network = np.random.default_rng(1), toxicity.Network()
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, y = random.normal(size=(6, toxicity.WINDOW, 5)), np.array([0, 1, 0, 1, 1, 0.0])

    def loss() -> float:
        logits = network.forward(x).astype(float)
        return float(np.mean(np.log1p(np.exp(logits)) - y * logits))

    for name, gradient in network.gradients(x, y, np.ones(6)).items():
        weight = network.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        kept, step = weight[at], 1e-2
        weight[at] = kept + step
        up = loss()
        weight[at] = kept - step
        down = loss()
        weight[at] = kept
        assert (up - down) / (2 * step) == pytest.approx(gradient[at], rel=0.05, abs=1e-4), name
