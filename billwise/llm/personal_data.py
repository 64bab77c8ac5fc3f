"""Find personal data: generous generators propose spans, boosted trees choose among them.

Four strict detectors (e-mail address, IP address, payment card, international phone number) always count.
Generators propose further spans, which may overlap: numbers written in other ways, and addresses with "at" and
"dot" spelled out.  No table says which proposals are personal data, so the trees learn from the strict
finds.  A strict find is also proposed as people write it elsewhere (without the country code, with other
separators, spelled out), and those are the positive examples.  Negative ones are parts of a find, finds with a wrong
check digit or value range, and a find's digits written as a date, a count or another harmless number.  Each is also
shown next to another number, with the spans that run across both as negative examples.  The trees see
format and context, and thresholds are calibrated on proposals that they did not learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.boosting import BoostedTrees
from billwise.llm.samples import sampled
from billwise.llm.text import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, str, int]  # start, kind, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9][0-9\x20()./-]{5,}[0-9]")
_AT = r"(?:@|[(\[]at[)\]]| at )"
_DOT = r"(?:\.|[(\[]dot[)\]]| dot )"
_SPELLED = re.compile(rf"[A-Za-z0-9._%+-]{{1,64}} ?{_AT} ?[A-Za-z0-9-]{{1,63}}(?: ?{_DOT} ?[A-Za-z0-9-]{{2,63}}){{1,4}}")
_HAS_AT = re.compile(_AT)
_MARKED = re.compile(r"@|[(\[]at[)\]]| dot |[(\[]dot[)\]]")
_DATED = re.compile(r"(?<![0-9])(?:1[6-9]|20)[0-9]{2}(?![0-9])|(?<![0-9])(?:19|20)[0-9]{2}[01][0-9][0-3][0-9](?![0-9])")
_DIGIT = re.compile("[0-9]")
_GROUP = re.compile("[+(]?[0-9]+")
_MOST_DIGITS = 19  # of a payment card; the other kinds have fewer
_SCORED_AT_ONCE = 10_000
_CUES = re.compile(r"(?i)(phone|tel|call|mobile|fax|mail|contact|card|visa|account|ip|host|address)\W{0,3}$")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ signs, so that a long run of letters costs nothing."""
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at - len(text[free:at]) + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            yield start, "email", domain.end()
            free = domain.end()
        at = text.find("@", free)


def strict_finds(text: str) -> list[Span]:
    """Leftmost, non-overlapping finds of each kind, in order of start and kind."""
    found = list(emails(text))
    if _DIGIT.search(text):
        found += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
                  if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), "card", m.end()))
        if "+" in text:
            found += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def proposals(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data; of numbers in a row, every run of groups with few enough digits for one."""
    found = {(m.start(), m.end()) for m in _SPELLED.finditer(text)} if _HAS_AT.search(text) else set()
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            groups = [(g.start(), g.end(), len(g[0].lstrip("+("))) for g in _GROUP.finditer(text, m.start(), m.end())]
            for i, (start, _, _) in enumerate(groups):
                digits = 0
                for _, end, n in groups[i:i + _MOST_DIGITS]:
                    digits += n
                    if digits > _MOST_DIGITS:
                        break
                    if end - start >= 7:
                        found.add((start, end))
    return sorted(found)


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span."""
    span, before, after = text[start:end], text[max(0, start - 16):start], text[end:end + 1]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    return [len(span), len(digits), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
            len(groups[0]) if groups else 0, bool(_HAS_AT.search(span)), len(re.findall("[A-Za-z]", span)),
            bool(_MARKED.search(span)), ". " in span, bool(_DATED.search(span)),
            span.startswith("+"), "(" in span, span.count("-"), span.count("."), span.count(" "), span.count("/"),
            before[-1:] in ("+", "-", ".", "(", "/") or before[-1:].isdigit() or before[-2:-1].isdigit(), after in ("-", "/", "(", ":") or after.isdigit(),
            bool(_CUES.search(before)), 14 <= len(digits) <= 19 and passes_luhn(digits),
            len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)]


def kind_of(text: str, start: int, end: int) -> str:
    span = text[start:end]
    if _HAS_AT.search(span):
        return "email"
    digits = len(_DIGIT.findall(span))
    return "ip" if span.count(".") == 3 and digits <= 12 and " " not in span else "card" if digits >= 14 else "phone"


def in_fours(number: str, mark: str) -> str:
    digits = "".join(_DIGIT.findall(number))
    return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))


def rewritten(span: str, kind: str) -> list[str]:
    """A find as it is written elsewhere."""
    if kind == "email":
        name, domain = span.split("@")
        return [f"{name} at {domain.replace('.', ' dot ')}", f"{name} (at) {domain}", f"{name} @ {domain}",
                f"{name}[at]{domain.replace('.', '[dot]')}"]
    if kind == "phone":
        national = re.sub(r"^\+[0-9]{1,2}[ .-]?", "", span)
        return [national, re.sub(r"[() ]+", "-", national).strip("-")]
    return [in_fours(span, ".")] if kind == "card" else []


def harmless(span: str, kind: str) -> list[str]:
    """Numbers that look like a find and are none: a spoilt one, and its digits as other numbers are written."""
    if kind == "email":
        return []
    digits = "".join(_DIGIT.findall(span))
    n = int(digits)
    if kind == "ip":
        return [f"{span[:span.rindex('.')]}.{256 + n % 700}"]
    year, month, day = 1900 + n % 140, n // 7 % 12 + 1, n // 11 % 28 + 1
    others = [f"{year}-{month:02}-{day:02}", f"{year}-{month:02}-{day:02} {n % 24:02}", f"{day:02}.{month:02}.{year}",
              f"{day}/{month}/{year}", f"{year}-{year + n % 9}", f"{year}{month:02}{day:02}-{n % 10_000:04}",
              f"{n % 90}.{digits[:5 + n % 10]}", f"{10 ** 6 + n % 10 ** (7 + n % 3):,}".replace(",", " "),
              f"978-{digits[0]}-{digits[1:3]}-{digits[3:9]}-{digits[9]}"]
    chosen = [others[n // 13 % len(others)], others[n // 17 % len(others)]]
    if kind == "card":
        spoilt = f"{span[:-1]}{(int(span[-1]) + 1 + n % 9) % 10}"
        chosen += [spoilt, in_fours(spoilt, " .-"[n % 3])]
    return chosen


def beside(span: str, before: str, after: str) -> list[tuple[str, str]]:
    """The surroundings of a find with another number next to it."""
    n = int("".join(_DIGIT.findall(span)) or 0)
    other = str(n % 10 ** (1 + n % 4))
    return [(f"{before}{other} ", after), (before, f"{('. ', ' ', ', ')[n % 3]}{other} {after}")]


def examples(text: str) -> Iterator[tuple[list[float], str, int]]:
    """Features, kind and label of the proposals in a text, and of other spans in the place of its finds."""
    finds = strict_finds(text)
    exact = {(s, e) for s, _, e in finds}
    for start, end in proposals(text):
        yield describe(text, start, end), kind_of(text, start, end), int((start, end) in exact)
    for start, kind, end in finds:
        span = text[start:end]
        for label, others in ((1, rewritten(span, kind)), (0, harmless(span, kind))):
            for other in others:
                before, after = text[max(0, start - 20):start], text[end:end + 5]
                for left, right in ((before, after), *beside(span, before, after)):
                    around, own = left + other + right, (len(left), len(left) + len(other))
                    yield describe(around, *own), kind_of(around, *own), label
                    for s, e in proposals(around):
                        if (s, e) != own and s < own[1] and own[0] < e:
                            yield describe(around, s, e), kind_of(around, s, e), 0


class Redactor:
    """Boosted trees with a calibrated threshold for each kind."""

    def __init__(self) -> None:
        self.trees = BoostedTrees()
        self.thresholds = dict.fromkeys(KINDS, 2.0)  # above any score: nothing is added

    def fit(self, rows: list[tuple[list[float], str, int]], precision: float = 0.98) -> Redactor:
        """Learn from three quarters; on the rest, find each kind's lowest threshold with the precision wanted."""
        x, kinds, y = (np.array([r[i] for r in rows]) for i in range(3))
        test = np.arange(len(rows)) % 4 == 3
        self.trees.fit(x[~test].astype(float), y[~test].astype(float))
        scores = self.trees.predict(x[test].astype(float))
        for kind in KINDS:
            own = kinds[test] == kind
            order = np.argsort(-scores[own], kind="stable")
            right = np.cumsum(y[test][own][order]) / np.arange(1, own.sum() + 1)
            good = np.flatnonzero(right >= precision)
            if len(good) >= 10:
                self.thresholds[kind] = max(0.5, float(scores[own][order][good[-1]]))
        return self

    def add(self, text: str, finds: list[Span]) -> list[Span]:
        """The finds and the best proposals that overlap neither a find nor each other."""
        spans = proposals(text)
        taken = bytearray(len(text))
        for start, _, end in finds:
            taken[start:end] = b"\1" * (end - start)
        spans = [(s, e) for s, e in spans if taken.find(1, s, e) < 0]
        if not spans:
            return finds
        scores = np.concatenate([self.trees.predict(np.array([describe(text, s, e) for s, e in spans[i:i + _SCORED_AT_ONCE]], float))
                                 for i in range(0, len(spans), _SCORED_AT_ONCE)])
        out = list(finds)
        for i in np.argsort(-scores, kind="stable"):
            (start, end), kind = spans[i], kind_of(text, *spans[i])
            if scores[i] >= self.thresholds[kind] and taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                out.append((start, kind, end))
        return sorted(out, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def train(docs: DataFrame, sample: int = 20_000, most_examples: int = 40_000) -> Redactor:
    """Fit on the proposals in at most ``sample`` documents, ``most_examples`` of them at most.

    If these hold too few finds, the redactor keeps to the strict detectors.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def make() -> Callable[[pa.RecordBatch], dict]:
        def run(batch: pa.RecordBatch) -> dict:
            rows = [(i, *r) for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) if t for r in examples(t)]
            return {"doc_id": pa.array([r[0] for r in rows], pa.int64()), "features": pa.array([r[1] for r in rows], pa.list_(pa.float64())),
                    "kind": pa.array([r[2] for r in rows], pa.string()), "label": pa.array([r[3] for r in rows], pa.int32())}
        return run
    rows = (map_texts(sampled(docs, docs.select("doc_id"), sample), make, "doc_id long, features array<double>, kind string, label int")
            .orderBy(F.xxhash64("doc_id", "features"), "doc_id", "features", "kind", "label").limit(most_examples).collect())
    labels = [r["label"] for r in rows]
    return Redactor().fit([(r["features"], r["kind"], r["label"]) for r in rows]) if sum(labels) >= 20 else Redactor()


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, redactor: Redactor) -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the strict finds;
    ``base_spans`` with these and ``spans`` with the added ones too, as ``kind:start:end`` in code points (end exclusive) by
    start, then kind, joined by commas; ``redacted_text``, in which every span is replaced by its kind in angle brackets; and
    ``base_sha256`` of ``base_spans``.  NULL is treated as an empty text.  Other columns are not used.
    """
    def make() -> Callable[[pa.RecordBatch], dict]:
        def run(batch: pa.RecordBatch) -> dict:
            counts, base, spans, redacted = [], [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                finds = strict_finds(text)
                every = redactor.add(text, finds)
                counts.append([sum(k == kind for _, k, _ in finds) for kind in KINDS])
                base.append(as_text(finds))
                spans.append(as_text(every))
                parts, free = [], 0
                for start, kind, end in every:
                    if start >= free:
                        parts += [text[free:start], f"<{kind}>"]
                    free = max(free, end)
                redacted.append("".join(parts) + text[free:])
            counts = np.array(counts, np.int64)
            return {"doc_id": batch.column("doc_id"), **{f"n_{k}": counts[:, i] for i, k in enumerate(KINDS)}, "base_spans": base,
                    "spans": spans, "redacted_text": redacted, "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base]}
        return run
    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), make,
                     "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string, "
                     "redacted_text string, base_sha256 string")
