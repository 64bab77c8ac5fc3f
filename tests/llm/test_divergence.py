"""The divergence audit against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from billwise.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
terms_of = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(rows, least, top):
    groups, documents, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", terms_of(text)
        groups[lang].add(source)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = Counter()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = lambda own, total: {t: 1 + 10 ** 9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}
        own = {s: share(counts[lang, s], sum(counts[lang, s][t] for t in kept)) for s in sources}
        everything = sum((counts[lang, s] for s in sources), Counter())
        base = share(everything, sum(everything[t] for t in kept))
        gap = lambda p, q: (p - q) * (p - q) // (p + q)
        for s in sources:
            pairs = [(-sum(gap(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s]
            tops = [(-gap(own[s][t], base[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > base[t]]
            for part, items in (("pair", sorted(pairs, key=lambda i: (i[0], i[1].encode()))), ("term", sorted(tops, key=lambda i: (i[0], i[1].encode()))[:top])):
                found.update((lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1))
    return found


@pytest.mark.parametrize("block_terms", [2048, 7])
def test_divergence_equals_brute_force(spark, block_terms):
    draw = random.Random(3)
    words = ["the", "The", "THE", "naïve", "Éa", "longerthaneight", "longerthanseven", "longerthan", "a", "中文字中文字", "中文字中文", "x1y", "\x7f", "don't"]
    words += ["".join(draw.choices("abé", k=draw.randrange(1, 20))) for _ in range(60)]
    text = lambda: draw.choice(["", " "]) + draw.choice([" ", "\n", "1"]).join(draw.choices(words, k=draw.randrange(0, 30)))
    rows = [(text(), draw.choice(["en", "de", None, ""]), draw.choice(["s1", "s2", "s3", None])) for _ in range(300)]
    rows += [(None, "en", "empty"), ("", "xx", "a"), ("word", "xx", "b"), *rows[:20]]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "text string, lang string, source string, term int, count string").repartition(3)
    found = divergence.source_divergence(docs, min_documents=5, top_terms=4, block_terms=block_terms).collect()
    assert Counter(map(tuple, found)) == brute_force(rows, 5, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts(spark):
    n, total, terms = 9_999_999_999_999, 77_777_777_777_777, 123_456_789
    found = spark.range(1).selectExpr(f"{n}L n", f"{total}L total", f"{terms}L terms").select(divergence.smoothed("n", "total", "terms")).first()[0]
    assert found == 1 + 10 ** 9 * (n + 2) // (total + 2 * terms)


def test_terms_are_sorted_by_their_bytes():
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "b", "Z", "é", " ", "中"], k=40)) for _ in range(200)] + ["", None, "ab", "a"]
    data, starts, lengths, text = divergence.term_pointers(pa.array(texts, pa.string()).fill_null("").cast(pa.large_binary())[3:])
    order, differs = divergence.sorted_terms(data, starts, lengths)
    found = [data[starts[i]:starts[i] + lengths[i]].tobytes().decode() for i in order]
    assert found == sorted((t for x in texts[3:] for t in terms_of(x)), key=str.encode)
    assert [i for i, t in enumerate(found) if i == 0 or t != found[i - 1]] == np.flatnonzero(differs).tolist()
