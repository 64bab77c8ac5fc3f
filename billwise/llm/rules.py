"""Quality rules as a ledger: measure each text once, store one failure bit a rule, decide later.

A policy is a set of rule names.  Applying another policy, or asking what each rule of a policy costs,
needs only the stored bits and no second look at the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.text import WordHashes, map_texts, texts_of, window_hashes

SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_ASCII = bytes(range(128))
# Scripts written without spaces between words: those of South-East Asia, Tibetan, Chinese, Japanese and Yi.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\u3000-\u312f\u3190-\ua4cf\ua980-\ua9df"
                       "\uaa60-\uaadf\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff]")

# A rule's bit is its place in this list.  Append new rules at the end, so that stored ledgers stay valid.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "4 * n_symbols > n_words"),
    ("shouting", "n_upper > n_lower + n_uncased"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * (n_words + n_unspaced)"),
    ("short_text", "n_words + n_unspaced < 20"),
]

POLICIES: dict[str, list[str]] = {
    "base-1": ["few_words", "repeated_passages"],
    "prose-1": ["short_text", "repeated_passages", "symbols", "shouting", "repeated_lines", "word_length"],
}

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
             "n_upper", "n_lower", "n_uncased", "n_unspaced"]


def repeated_words(words: np.ndarray, window: int) -> int:
    """Number of words that lie in a window whose word sequence occurs at least twice."""
    seen = window_hashes(words, window)
    ordered = np.sort(seen)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(seen, again))
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def letters(text: bytes) -> tuple[int, int, int, int]:
    """Number of upper-case, lower-case and uncased letters, and of characters of scripts without word spaces."""
    upper, lower = (len(text) - len(text.translate(None, case)) for case in (_UPPER, _LOWER))
    uncased = unspaced = 0
    if not text.isascii():
        for char, n in Counter(text.translate(None, _ASCII).decode()).items():
            if char.isupper():
                upper += n
            elif char.islower():
                lower += n
            elif char.isalpha():
                uncased += n
            if _UNSPACED.match(char):
                unspaced += n
    return upper, lower, uncased, unspaced


def measure(text: bytes, hashes: WordHashes, window: int) -> tuple[int, ...]:
    """The values of ``_MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(hashes.of(words), window),
            *letters(text))


def mask_of(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in set(rules))


def rule_ledger(docs: DataFrame, window: int = 8) -> DataFrame:
    """Measurements of every whole text, and ``failed``: the bits of the rules that it breaks.

    Returns one row per row of ``docs``.  NULL, empty and blank texts measure zero throughout and fail
    ``few_words`` and ``short_text``.  Letters of every script count, and where words are not spaced, each character
    counts as a word for the rules on length.  Rows without a ``doc_id`` and repeated rows are measured like any other.  Other
    columns are not used.
    """
    def make() -> Callable[[pa.RecordBatch], dict]:
        hashes = WordHashes()

        def run(batch: pa.RecordBatch) -> dict:
            rows = np.array([measure(t, hashes, window) for t in texts_of(batch)], np.int64)
            return {"doc_id": batch.column("doc_id"), **{name: rows[:, i] for i, name in enumerate(_MEASURES)}}
        return run
    measured = map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), make,
                         ", ".join(f"{name} long" for name in ["doc_id", *_MEASURES]))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, (_, rule) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def breaks(rules: Iterable[str]) -> Column:
    """Whether a ledger row breaks any of the named rules."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(rules))) != 0


def ablation(ledger: DataFrame, policy: Iterable[str]) -> DataFrame:
    """For each rule of a policy: rows that break it, and rows that only this rule rejects.

    Rows are first counted by their failure bits, so the shuffle carries one row per combination of
    broken rules and task.  An empty ledger gives an empty result.
    """
    policy = list(policy)
    counts = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(policy))).alias("broken"))
              .agg(F.count(F.lit(1)).alias("n")))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).cast("bigint").alias("bit"))
                               for r in policy])).alias("r")
    return (counts.select("broken", "n", rule).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("broken").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_broken"),
                 F.sum(F.when(F.col("broken") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
