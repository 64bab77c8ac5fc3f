"""Toxicity scores by multiple-instance learning with a noisy-or.

A text is toxic if any of its sentences is.  Words and word beginnings have rates, a sentence with rates that
add up to ``r`` is toxic with probability ``1 - exp(-r)``, and a text is not toxic only if no sentence is.  The
rates are learned from labels of whole texts; the sentences that offend follow from them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.samples import labelled_sample
from billwise.llm.text import map_texts, texts_of

_EDGES = b".,;:!?\"'()[]*_-"
_BEGINNINGS = (4, 5, 6)
_SENTENCE = re.compile(rb"[^.!?\n]+[.!?\n]*")
_REMEMBERED_WORDS = 1 << 20


def parts_of(word: bytes) -> list[bytes]:
    """What a word is known by: itself, and its first letters followed by a hyphen."""
    word = word.strip(_EDGES).lower()
    return [word, *(word[:n] + b"-" for n in _BEGINNINGS if len(word) >= n)] if word else []


class WordRates(dict):
    """Rate of each word, the sum over its parts, remembered."""

    def __init__(self, rates: dict[bytes, float]):
        super().__init__()
        self.rates = rates

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        rate = self[word] = sum(self.rates.get(p, 0.0) for p in parts_of(word))
        return rate


def fit_rates(counts: list[dict[int, int]], labels: np.ndarray, n_parts: int, steps: int = 200, prior: float = 2.0
              ) -> tuple[np.ndarray, float]:
    """Rates of the parts and of the leak (toxic texts that no part explains), by expectation maximisation."""
    text = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    part = np.array([p for c in counts for p in c], np.int64)
    n = np.array([v for c in counts for v in c.values()], float)
    rates, leak = np.full(n_parts, 0.1), 0.01
    cost = np.bincount(part, n, n_parts) + prior
    for _ in range(steps):
        total = leak + np.bincount(text, n * rates[part], len(counts))
        blame = labels / -np.expm1(-total)
        rates *= np.bincount(part, n * blame[text], n_parts) / cost
        leak = max(leak * blame.sum() / (len(counts) + prior), 1e-6)
    return rates, float(leak)


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000, most_parts: int = 20_000) -> tuple[dict[bytes, float], float]:
    """Learn the rates from at most ``sample`` labelled texts outside the held-out fold.

    A part is considered if toxic texts hold it more often than chance allows, given how many parts there are;
    ``most_parts`` bounds the table.  Without labels there are no rates, and every text scores 0.5.
    """
    texts = labelled_sample(docs, labels, "toxic", sample)

    def make_pairs() -> Callable[[pa.RecordBatch], dict]:
        def run(batch: pa.RecordBatch) -> dict:
            toxic, clean = Counter(), Counter()
            for text, label in zip(texts_of(batch), batch.column("label").to_pylist()):
                (toxic if label else clean).update({p for w in set(text.split()) for p in parts_of(w)})
            own = list(toxic | clean)
            return {"part": pa.array(own, pa.binary()), "toxic": pa.array([toxic[p] for p in own], pa.int64()),
                    "clean": pa.array([clean[p] for p in own], pa.int64())}
        return run
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not sizes.get(1):
        return {}, 1e-6 if sizes else math.log(2)
    base = F.lit(sizes[1] / sum(sizes.values()))
    held = map_texts(texts, make_pairs, "part binary, toxic long, clean long").groupBy("part").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # The chance that a part of usual texts is found in so many toxic ones is exp(-evidence) at most.  With this
    # threshold about one of all parts passes by chance.
    chance = math.log(max(held.count(), 1))
    evidence = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    chosen = (held.where(share > base).withColumn("evidence", evidence).where(F.col("evidence") > chance)
              .orderBy(F.desc("evidence"), "part").limit(most_parts).collect())
    place = {bytes(r["part"]): i for i, r in enumerate(chosen)}

    def make_counts() -> Callable[[pa.RecordBatch], dict]:
        def run(batch: pa.RecordBatch) -> dict:
            found = [Counter(place[p] for w in t.split() for p in parts_of(w) if p in place) for t in texts_of(batch)]
            return {"label": batch.column("label"), "found": pa.array([list(c.items()) for c in found], pa.map_(pa.int32(), pa.int32()))}
        return run
    rows = map_texts(texts.orderBy("doc_id"), make_counts, "label int, found map<int, int>").collect()
    rates, leak = fit_rates([r["found"] for r in rows], np.array([r["label"] for r in rows], float), len(place))
    return {p: float(rates[i]) for p, i in place.items() if rates[i] > 1e-3}, leak


def toxicity_scores(docs: DataFrame, rates: dict[bytes, float], leak: float) -> DataFrame:
    """Score every whole text from 0 to 1 and locate the sentences that offend.

    Returns one row per row of ``docs``: ``doc_id``, ``score`` and ``offending``, a list of ``start`` and ``end`` (code
    points, end exclusive) and ``score`` of the sentences likelier toxic than not.  NULL and empty texts have
    the score of a text without a telling word.  Other columns are not looked at.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def make() -> Callable[[pa.RecordBatch], dict]:
        of_word = WordRates(rates)

        def run(batch: pa.RecordBatch) -> dict:
            scores, offending = [], []
            for text in texts_of(batch):
                total, found = sum(map(of_word.__getitem__, text.split())), []
                if total > 0:
                    for m in _SENTENCE.finditer(text):
                        own = -math.expm1(-sum(map(of_word.__getitem__, m[0].split())))
                        if own >= 0.5:
                            start = len(text[:m.start()].decode())
                            found.append({"start": start, "end": start + len(m[0].decode()), "score": own})
                scores.append(-math.expm1(-leak - total))
                offending.append(found)
            return {"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()), "offending": pa.array(offending, span)}
        return run
    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), make,
                     "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>")
