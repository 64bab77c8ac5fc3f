"""SimHash near-duplicates: fingerprints that differ in few bits, found through a covering code.

The anchors are the words of a perfect code on 64 bits: a Hamming code on the low 63 bits, which
leaves every value within one bit of an anchor, beside the free top bit.  Two fingerprints that
differ in ``t`` bits have a value between them that is at most ``ceil(t / 2)`` bits from both.  The
anchor that covers this value is therefore within the covering radius plus ``ceil(t / 2)`` of both,
so replicating each fingerprint that far loses no link.  An anchor's group is a ball of that
radius: it has at most about 2,000 different fingerprints for two bits, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from billwise.llm.text import carried, map_texts, texts_of
from billwise.operators.components import connected_components
from billwise.session import run_folder
from billwise.sources.scratch import stored

CODE_BITS = 63
_TOP = np.uint64(1 << CODE_BITS)
_HASHES_AT_ONCE = 255  # the most ones that a one-byte counter can hold


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one text: a bit is set if over half of the shingles' hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.dtype("<u8"))
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(bits), _HASHES_AT_ONCE):
        ones += np.add.reduce(bits[i:i + _HASHES_AT_ONCE], axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the 64-bit ``fingerprint`` (as a signed long) of every whole text, and ``document`` if ``carry`` names columns."""
    rows = docs.select(F.col("doc_id").cast("bigint"), "text",
                       *carried(docs, carry))
    kept = [c for c in rows.columns if c != "text"]

    def run(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, shingle_words) for t in texts_of(batch)], np.uint64)
        return {**{c: batch.column(c) for c in kept}, "fingerprint": values.view(np.int64)}
    return map_texts(rows, lambda: run, rows.drop("text").withColumn("fingerprint", F.lit(0).cast("bigint")).schema)


def error_patterns(reach: int) -> list[np.ndarray]:
    """For each syndrome of the Hamming code, the changes that lead to anchors ``reach`` past its radius."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(reach + 2):
        for places in combinations(range(1, CODE_BITS + 1), weight):
            syndrome = change = 0
            for place in places:
                syndrome ^= place
                change |= 1 << (place - 1)
            found[syndrome].append(change)
            if max(weight - 1, 0) < reach:
                found[syndrome].append(change | 1 << CODE_BITS)
    return [np.array(x, np.uint64) for x in found]


def syndromes(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for place in range(1, CODE_BITS + 1):
        out ^= ((values >> np.uint64(place - 1)) & np.uint64(1)).astype(np.int64) * place
    return out


def to_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row (``anchor``, ``fingerprint``) for every anchor that a fingerprint must visit."""
    reach = (max_bits + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = error_patterns(reach)
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            found = syndromes(values)
            for syndrome in np.unique(found):
                own = values[found == syndrome]
                changes = patterns[syndrome]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((own[:, None] ^ changes).ravel().view(np.int64)),
                     pa.array(np.repeat(own, len(changes)).view(np.int64))], names=["anchor", "fingerprint"])
    return prints.mapInArrow(run, "anchor bigint, fingerprint bigint")


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what ``max_bits`` joins within one anchor's group, one fewer than its members at most."""
    links, waiting = [], np.unique(values)
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            value = front.pop()
            near = np.bitwise_count(waiting ^ value) <= max_bits
            if near.any():
                links += [(value, other) for other in waiting[near]]
                front += list(waiting[near])
                waiting = waiting[~near]
    return links


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within ``max_bits`` of each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def compare(anchors: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] - 1)) if len(anchors) else anchors
            ends = np.append(starts[1:], len(anchors))
            links = [x for s, e in zip(starts, ends) if e - s > 1 for x in spanning_links(values[s:e], max_bits)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
                                              names=["src", "dst"])

        for batch in batches:
            anchors = np.append(anchors, batch.column("anchor").to_numpy(zero_copy_only=False))
            values = np.append(values, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64))
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0  # the last group may go on
            yield compare(anchors[:whole], values[:whole])
            anchors, values = anchors[whole:], values[whole:]
        yield compare(anchors, values)

    return (to_anchors(prints, max_bits).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "src bigint, dst bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, carry: Sequence[str] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts are lower-cased (A-Z) and cut into
    shingles of ``shingle_words`` words, repeats included; a shorter text is one shingle.  NULL,
    empty and blank texts have fingerprint zero and are linked like any other.  Rows without a
    ``doc_id`` take part; a group of nothing else has a NULL ``component_id``.  Repeated rows stay.
    Other columns are not used.  If ``carry`` names columns, a struct ``document`` holds them, and ``component`` tells
    groups apart even where ids are missing or shared.  Fingerprints may differ in 0 to 4 bits: up to two bits a
    fingerprint goes to 33 anchors at most, beyond that to about 700.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    folder = run_folder(docs.sparkSession, "near-duplicates")
    prints = stored(fingerprints(docs, shingle_words, carry), f"{folder}/fingerprints")
    # One row per distinct fingerprint, so exact copies are never compared.
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    labels = connected_components(near_links(nodes.select("fingerprint"), max_bits))
    linked = stored(labels.join(nodes, labels["node"] == nodes["fingerprint"])
                    .select("fingerprint", "root", "first_id"), f"{folder}/linked")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    members = linked.join(groups, "root").select("fingerprint", "group_id", "root")
    named = stored(nodes.join(members, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"),
                           *([F.coalesce("root", "fingerprint").alias("component")] if carry else [])),
                   f"{folder}/named")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
                    *(["component", "document"] if carry else [])))
