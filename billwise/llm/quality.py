"""Quality scores by attention-based multiple-instance learning.

A text is a bag of passages.  Every passage is encoded from how it is written, gated attention weighs the
passages, and the weighted sum is scored.  Only whole texts have labels; the attention learns from them
which passages decide.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.llm.samples import labelled_sample
from billwise.llm.text import carried, map_texts, texts_of

PASSAGE_BYTES = 512
SLICE_BYTES = 1 << 20  # encoding takes about 25 bytes of memory for each byte of text
_SPACE, _LINE, _OTHER, _UPPER, _DIGIT, _SYMBOL, _STOP, _SHOUT, _FOREIGN = range(9)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[list(b" \t\v\f\r")] = _SPACE
_KINDS[list(b"\n")] = _LINE
_KINDS[65:91] = _UPPER
_KINDS[list(b"0123456789")] = _DIGIT
_KINDS[list(b"#*$%&|<>=_~^{}[]\\/@+")] = _SYMBOL
_KINDS[list(b".,;:'\"()-")] = _STOP
_KINDS[list(b"!?")] = _SHOUT
_KINDS[128:] = _FOREIGN
N_MEASURES = 11


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage of ``texts``, and how many passages each text has (one at least)."""
    lengths = np.array([len(t) for t in texts], np.int64)
    passages = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    first = np.cumsum(passages) - passages
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts) + b"   ", np.uint8)
    size = len(data) - 3
    passage = np.repeat(first, lengths) + (np.arange(size) - np.repeat(starts, lengths)) // PASSAGE_BYTES
    total = int(passages.sum())
    kinds = _KINDS[data]
    counts = np.bincount(passage * 9 + kinds[:size], minlength=total * 9).reshape(-1, 9)
    blank = kinds <= _LINE
    begins = np.flatnonzero(~blank[:size] & np.concatenate([[True], blank[:size - 1]])) if size else np.empty(0, int)
    words = np.bincount(passage[begins], minlength=total)
    # Words that begin alike count as the same: enough to tell a text that repeats itself.
    alike = passage[begins] << 32 | sum(data[begins + i].astype(np.int64) << 8 * i for i in range(4))
    distinct = np.bincount(np.unique(alike) >> 32, minlength=total)
    letters = np.maximum(counts[:, _OTHER] + counts[:, _UPPER] + counts[:, _FOREIGN], 1)
    n_words, n_bytes = np.maximum(words, 1), np.maximum(counts.sum(1), 1)
    measures = [counts[:, _UPPER] / letters, counts[:, _FOREIGN] / letters, counts[:, _DIGIT] / n_bytes,
                counts[:, _SYMBOL] / n_words, counts[:, _STOP] / n_words, counts[:, _SHOUT] / n_words, counts[:, _LINE] / n_words,
                letters / n_words / 10, distinct / n_words, np.log1p(counts.sum(1)) / 6,
                np.log1p(np.repeat(lengths, passages)) / 10]
    return np.stack([np.minimum(m, 5) for m in measures], 1), passages


class AttentionScorer:
    """A passage encoder, gated attention and a logistic output."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (N_MEASURES, hidden), "encode_bias": (hidden,), "look": (hidden, hidden), "gate": (hidden, hidden),
                  "attend": (hidden,), "out": (hidden,), "out_bias": (1,)}
        self.weights = {k: draw.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}
        self.centre, self.spread = np.zeros(N_MEASURES), np.ones(N_MEASURES)

    def forward(self, measures: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.weights, {}
        starts = np.cumsum(passages) - passages
        s["x"] = (measures - self.centre) / self.spread
        s["h"] = np.tanh(s["x"] @ w["encode"] + w["encode_bias"])
        s["look"], s["gate"] = np.tanh(s["h"] @ w["look"]), 1 / (1 + np.exp(-s["h"] @ w["gate"]))
        rank = (s["look"] * s["gate"]) @ w["attend"]
        rank = np.exp(rank - np.repeat(np.maximum.reduceat(rank, starts), passages))
        s["attention"] = rank / np.repeat(np.add.reduceat(rank, starts), passages)
        s["text"] = np.add.reduceat(s["attention"][:, None] * s["h"], starts)
        s["score"] = 1 / (1 + np.exp(-(s["text"] @ w["out"] + w["out_bias"])))
        return s

    def gradients(self, measures: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.weights, self.forward(measures, passages)
        starts = np.cumsum(passages) - passages
        error = (s["score"] - labels) / len(labels)
        of_text = np.repeat(error[:, None] * w["out"], passages, axis=0)
        of_attention = (of_text * s["h"]).sum(1)
        mean = np.repeat(np.add.reduceat(s["attention"] * of_attention, starts), passages)
        of_rank = (s["attention"] * (of_attention - mean))[:, None]
        of_look = of_rank * w["attend"] * s["gate"] * (1 - s["look"] ** 2)
        of_gate = of_rank * w["attend"] * s["look"] * s["gate"] * (1 - s["gate"])
        of_h = s["attention"][:, None] * of_text + of_look @ w["look"].T + of_gate @ w["gate"].T
        of_code = of_h * (1 - s["h"] ** 2)
        return {"encode": s["x"].T @ of_code, "encode_bias": of_code.sum(0), "look": s["h"].T @ of_look, "gate": s["h"].T @ of_gate,
                "attend": (s["look"] * s["gate"]).T @ of_rank[:, 0], "out": s["text"].T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 128, rate: float = 0.01,
            seed: int = 6) -> AttentionScorer:
        """Adam on batches of texts, with a small decay of the weights."""
        everything = np.concatenate(bags)
        self.centre, self.spread = everything.mean(0), everything.std(0) + 1e-3
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = draw.integers(0, len(bags), batch)
            grads = self.gradients(np.concatenate([bags[i] for i in own]), np.array([len(bags[i]) for i in own]), labels[own])
            for k, g in grads.items():
                g = g + 1e-4 * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * change
        return self


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, passages: int = 1 << 18) -> AttentionScorer:
    """Fit on at most ``sample`` labelled texts outside the held-out fold, each with all its passages.

    ``passages`` bounds what the driver holds: texts are taken in the order of their ids' hashes until they have so many
    passages together.  Without labels the scorer is untrained and gives 0.5 to everything.
    """
    def make() -> Callable[[pa.RecordBatch], dict]:
        def run(batch: pa.RecordBatch) -> dict:
            measures, counts = encode(texts_of(batch))
            bags = np.split(measures.astype(np.float32), np.cumsum(counts)[:-1])
            return {"doc_id": batch.column("doc_id"), "label": batch.column("label"), "passages": counts,
                    "bag": pa.array([b.tobytes() for b in bags], pa.binary())}
        return run
    encoded = map_texts(labelled_sample(docs, labels, "quality", sample), make, "doc_id long, label int, passages long, bag binary", SLICE_BYTES)
    # Over the encoded sample alone, which is under a tenth of its texts.
    before = F.sum("passages").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "bag").rowsBetween(Window.unboundedPreceding, -1))
    rows = encoded.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < passages).orderBy("doc_id", "bag").collect()
    scorer = AttentionScorer()
    if not rows:
        scorer.weights["out"][:] = 0
        return scorer
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, N_MEASURES).astype(float) for r in rows]
    return scorer.fit(bags, np.array([r["label"] for r in rows], float))


def quality_scores(docs: DataFrame, scorer: AttentionScorer, carry: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Score every whole text from 0 to 1; higher means that the label 1 is likelier.

    Returns one row per row of ``docs``: ``doc_id``, ``score``, ``deciding_passage`` (the number of the
    512-byte passage with most attention) and, if ``carry`` names columns, a struct ``document`` with them.
    NULL and empty texts are one empty passage and are scored as such.  Only the text is looked at.
    """
    # A carried text is sent to the workers once, inside its document.
    place = list(carry).index("text") if "text" in carry else None
    rows = docs.select(F.col("doc_id").cast("bigint"), *(["text"] if place is None else []), *carried(docs, carry))
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def make() -> Callable[[pa.RecordBatch], dict]:
        def run(batch: pa.RecordBatch) -> dict:
            measures, counts = encode(texts_of(batch, place))
            found = scorer.forward(measures, counts)
            deciding = [int(a.argmax()) for a in np.split(found["attention"], np.cumsum(counts)[:-1])]
            return {**{f.name: batch.column(f.name) for f in kept}, "score": found["score"],
                    "deciding_passage": pa.array(deciding, pa.int32())}
        return run
    schema = rows.drop("text").withColumns({"score": F.lit(0.0), "deciding_passage": F.lit(0)}).schema
    return map_texts(rows, make, schema, SLICE_BYTES, place)
