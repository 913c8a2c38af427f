"""Score the quality of texts with attention over their passages.

A label marks a whole document, though often a few passages decide it. In attention-based
multiple-instance learning every passage is encoded, a gated attention network weighs the
passages, and the document is scored by the weighted sum of their representations. Encoder,
attention and classifier are learned together from the document labels.

Passages are runs of `PASSAGE_WORDS` words. Text written without spaces is cut by characters:
a run of more than `LONGEST_WORD` counts as words of `PIECE` characters. Passages are described by the make-up of their
characters and words, not by their vocabulary, so that the model carries over to unseen
text and languages. The model is fitted on a sample of bounded size, at most about
`sample_size` labelled texts chosen by a hash of their id. A null text counts as empty; an
empty text has one passage without words and gets a score like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 100
LONGEST_WORD, PIECE = 40, 12
HIDDEN, GATES = 24, 12
_SIGNS = b".,;:!?'\"()-/|*#&%$@+=<>[]{}_\\~^`"
_WORD_SHAPE_LENGTHS = 12


def passage_features(words: list[str]) -> np.ndarray:
    """Character shares, word lengths, repetition and capitals of one passage."""
    text = " ".join(words)
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    n = max(1, len(data))
    letters = counts[0x41:0x5B].sum() + counts[0x61:0x7B].sum() + counts[0x80:].sum()
    shares = [counts[0x41:0x5B].sum() / n, counts[0x30:0x3A].sum() / n, counts[0x80:].sum() / n, letters / n]
    lengths = np.bincount(np.minimum([len(w) for w in words] or [0], _WORD_SHAPE_LENGTHS), minlength=_WORD_SHAPE_LENGTHS + 1)
    n_words = max(1, len(words))
    shape = [len(set(words)) / n_words, len(words) / PASSAGE_WORDS, sum(map(str.istitle, words)) / n_words]
    signs = np.log1p(1000 * counts[list(_SIGNS)] / n) / 7
    return np.concatenate([shares, lengths / n_words, shape, signs]).astype(np.float32)


N_FEATURES = 4 + _WORD_SHAPE_LENGTHS + 1 + 3 + len(_SIGNS)


def passages(text: str) -> np.ndarray:
    """The features of every passage of the text, one row each."""
    words = []
    for word in text.split():
        words += [word] if len(word) <= LONGEST_WORD else [word[i : i + PIECE] for i in range(0, len(word), PIECE)]
    return np.array([passage_features(words[i : i + PASSAGE_WORDS]) for i in range(0, max(1, len(words)), PASSAGE_WORDS)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights by name; the passages' mean and spread put features on one scale."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the passages of several texts, each text's passages beginning at one of `starts`."""
        w = self.weights
        x = (features - self.mean) / self.spread
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        gate, content = _sigmoid(hidden @ w["gate"]), np.tanh(hidden @ w["content"])
        logits = (gate * content) @ w["attend"]
        of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        weight = np.exp(logits - np.maximum.reduceat(logits, starts)[of])
        weight /= np.add.reduceat(weight, starts)[of]
        pooled = np.add.reduceat(weight[:, None] * hidden, starts)
        score = _sigmoid(pooled @ w["classify"] + w["classify_bias"])
        return {"x": x, "hidden": hidden, "gate": gate, "content": content, "of": of, "weight": weight, "pooled": pooled, "score": score}

    def gradients(self, layers: dict[str, np.ndarray], labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean weighted logistic loss, by weight name."""
        w, (x, hidden, gate, content, of, weight, pooled, score) = self.weights, layers.values()
        error = importance * (score - labels) / len(labels)
        d_pooled = error[:, None] * w["classify"]
        along = (d_pooled[of] * hidden).sum(axis=1)
        d_logits = weight * (along - (d_pooled * pooled).sum(axis=1)[of])
        d_gated = d_logits[:, None] * w["attend"]
        d_gate, d_content = d_gated * content * gate * (1 - gate), d_gated * gate * (1 - content**2)
        d_hidden = weight[:, None] * d_pooled[of] + d_gate @ w["gate"].T + d_content @ w["content"].T
        d_encoded = d_hidden * (1 - hidden**2)
        return {
            "encode": x.T @ d_encoded,
            "encode_bias": d_encoded.sum(axis=0),
            "gate": hidden.T @ d_gate,
            "content": hidden.T @ d_content,
            "attend": (gate * content).T @ d_logits,
            "classify": pooled.T @ error,
            "classify_bias": error.sum(keepdims=True),
        }


def _initial(seed: int) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    sizes = {"encode": (N_FEATURES, HIDDEN), "gate": (HIDDEN, GATES), "content": (HIDDEN, GATES), "attend": (GATES,), "classify": (HIDDEN,)}
    weights = {name: random.normal(0, size[0] ** -0.5, size) for name, size in sizes.items()}
    return weights | {"encode_bias": np.zeros(HIDDEN), "classify_bias": np.zeros(1)}


def _train(bags: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int = 7) -> QualityModel:
    """Adam over small batches of documents; both labels weigh the same in total."""
    everything = np.concatenate(bags)
    model = QualityModel(_initial(seed), everything.mean(axis=0), everything.std(axis=0) + 1e-3)
    shares = np.bincount(labels, minlength=2) / len(labels)
    importance = 0.5 / np.maximum(shares, 1e-9)[labels]
    random, step = np.random.default_rng(seed), 0
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for batch in np.array_split(order, max(1, len(bags) // 32)):
            step += 1
            chosen = [bags[i] for i in batch]
            starts = np.cumsum([0, *map(len, chosen[:-1])])
            layers = model.forward(np.concatenate(chosen), starts)
            for name, gradient in model.gradients(layers, labels[batch], importance[batch]).items():
                gradient = gradient + 1e-4 * model.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.999 * second[name] + 0.001 * gradient**2
                unbiased = first[name] / (1 - 0.9**step), second[name] / (1 - 0.999**step)
                model.weights[name] = model.weights[name] - 0.005 * unbiased[0] / (np.sqrt(unbiased[1]) + 1e-8)
    return model


def _encoded(text: Column) -> Column:
    """The features of all passages, row after row, as float32 bytes."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([passages(t.as_py() or "").tobytes() for t in texts], pa.binary())

    return encode(text)


def fit(labelled: DataFrame, id_column: str, text_column: str, label_column: str, sample_size: int = 4_000, epochs: int = 12) -> QualityModel:
    """Learn from rows whose label is 0 or 1. Only passage features of the sample reach the driver."""
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.xxhash64(id_column).alias("place"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
    )
    share = min(1.0, sample_size / max(1, rows.count()))
    sample = rows.where((F.col("place") / 2.0**64 + 0.5) < share).select("place", "label", _encoded(F.col("text")).alias("features"))
    found = sorted((r["place"], r["label"], bytes(r["features"])) for r in sample.collect())
    if not found:
        return QualityModel(_initial(0) | {"classify": np.zeros(HIDDEN)}, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    bags = [np.frombuffer(f, np.float32).reshape(-1, N_FEATURES) for _, _, f in found]
    return _train(bags, np.array([label for _, label, _ in found]), epochs)


def quality_score(text: Column, model: QualityModel) -> Column:
    """From 0 to 1: how likely the text is to carry label 1. Without any labels it is 0.5."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(model.forward(passages(t.as_py() or ""), np.zeros(1, int))["score"][0]) for t in texts], pa.float64())

    return score(text)
