"""The operators against brute force and round trips, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from billwise.llm import (boosting, decontamination, jobs, materialisation, mixing, personal_data, quality, rules, sharding,
                          simhash, substrings, toxicity)
from billwise.operators.components import connected_components
from tests.llm.conftest import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
words_of = lambda text: WORD.findall(text or "")
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_fingerprint(text):
    words = words_of(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd_rows):
    got = simhash.near_duplicates(documents(spark, odd_rows)).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{brute_fingerprint(t):016x}") for i, t, _ in odd_rows)
    ids = defaultdict(set)
    for r in got:
        ids[r.component_id].add(r.doc_id)
    assert {200, 201, 202, 203, 204, 3} <= ids[3] and {300, 301, 302} <= ids[300]


def test_one_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a"), "s"), (1, text("b"), "s"), (1, text("b"), "s"), (2, text("b"), "s"), (None, text("a"), "s"),
            (None, text("c"), "s"), (None, text("c"), "t"), (None, text("d"), "s"), (3, text("d"), "s"), (3, text("e"), "s")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, text("a")), (1, text("b")), (None, text("c")), (3, text("d")), (3, text("e"))])


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_lose_no_pair(spark, bits):
    draw = np.random.default_rng(bits)
    centres = draw.integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2)
    values = np.unique([int(c) ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 5))) for c in centres for _ in range(25)]).astype(np.uint64)
    groups = {int(v): int(v) for v in values}
    for a in values:  # label spreading by brute force
        near = [groups[int(b)] for b in values if int(a ^ b).bit_count() <= bits]
        groups = {k: min(near) if g in near else g for k, g in groups.items()}
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(prints, bits)).collect()}
    got = defaultdict(set)
    for v in values:
        own = int(v.view(np.int64))
        got[roots.get(own, own)].add(int(v))
    expected = defaultdict(set)
    for v, g in groups.items():
        expected[g].add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_repeated_spans(spark, odd_rows):
    first = {}
    for i, text, _ in odd_rows:
        words = words_of(text)
        for k in range(len(words) - 12):
            if i is not None:
                first[tuple(words[k:k + 13])] = min(i, first.get(tuple(words[k:k + 13]), i))
    expected = Counter()
    for i, text, _ in odd_rows:
        words = words_of(text)
        gone = {k + j for k in range(len(words) - 12) if i is not None and first[tuple(words[k:k + 13])] < i for j in range(13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[(i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    got = substrings.repeated_spans(documents(spark, odd_rows), block_phrases=500).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_rules_policies_and_ablation(spark, odd_rows):
    ledger = rules.rule_ledger(documents(spark, odd_rows)).collect()
    long = next(r for r in ledger if r.doc_id == 303)
    text = odd_rows[-1][1]
    assert long.n_words == len(words_of(text)) and long.word_chars == sum(map(len, words_of(text)))
    assert long.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    frame = spark.createDataFrame([(0,), (1,), (3,), (3,), (4,)], "failed bigint")
    assert frame.where(rules.breaks(["few_words"])).count() == 3
    cost = {r.rule: (r.n_broken, r.n_only) for r in rules.ablation(frame, ["few_words", "repeated_passages", "symbols"]).collect()}
    assert cost == {"few_words": (3, 1), "repeated_passages": (2, 0), "symbols": (1, 1)}


def test_repeated_words_of_one_text():
    words = "a b c d e f g h x a b c d e f g h".split()
    assert rules.measure(" ".join(words).encode(), rules.WordHashes(), 8)[5] == 16


def test_prose_policy_in_other_scripts(spark):
    russian = "Чтобы подключить принтер {} к компьютеру"
    texts = {1: " ".join(russian.format(f"USB{i}") for i in range(9)), 2: " ".join(f"وصل الطابعة{'' if i else ' USB'} رقم {i}" for i in range(9)),
             3: "".join(chr(0x4E00 + i * 37) for i in range(400)) + "USB", 4: " ".join("การพิมพ์เอกสารด้วยเครื่อง" + chr(0xE01 + i) for i in range(25)),
             5: " ".join(russian.format(i).upper() for i in range(9)), 6: " ".join(f"{i}" + "x" * 30 for i in range(30)), 7: "中文" * 4}
    ledger = rules.rule_ledger(documents(spark, [(i, t, "s") for i, t in texts.items()]))
    assert {r.doc_id for r in ledger.where(~rules.breaks(rules.POLICIES["prose-1"])).collect()} == {1, 2, 3, 4}


def auc(labels, scores):
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(pairs) / len(pairs)


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_the_held_out_fold(spark, data_dir, label):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scores = (quality.quality_scores(docs, quality.train(docs, labels)) if label == "quality"
              else toxicity.toxicity_scores(docs, *toxicity.train(docs, labels)))
    rows = scores.join(labels, "doc_id").where("crc32(cast(doc_id AS string)) % 5 = 0").select(label, "score").collect()
    assert auc([r[0] for r in rows], [r[1] for r in rows]) > 0.93


def test_toxicity_from_balanced_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    clean = labels.where("toxic = 0").orderBy("doc_id").limit(labels.where("toxic = 1").count())
    rates, leak = toxicity.train(docs, labels.where("toxic = 1").union(clean))
    rows = (toxicity.toxicity_scores(docs, rates, leak).join(labels, "doc_id")
            .where("crc32(cast(doc_id AS string)) % 5 = 0").select("toxic", "score").collect())
    assert auc([r.toxic for r in rows], [r.score for r in rows]) > 0.93


def test_classifiers_without_labels_and_with_odd_rows(spark, odd_rows):
    docs, none = documents(spark, odd_rows), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    good = quality.quality_scores(docs, quality.train(docs, none), carry=docs.columns).collect()
    bad = toxicity.toxicity_scores(docs, *toxicity.train(docs, none)).collect()
    assert len(good) == len(bad) == len(odd_rows)
    assert all(abs(r.score - 0.5) < 1e-6 for r in good + bad)
    assert Counter(r.document.text for r in good) == Counter(t for _, t, _ in odd_rows)


def test_offending_sentence_is_located(spark):
    docs = documents(spark, [(1, "Ünd fine. You idiot! All good.", "s")])  # a made-up insult
    row = toxicity.toxicity_scores(docs, {b"idiot": 3.0}, 0.01).first()
    assert [("Ünd fine. You idiot! All good."[s.start:s.end]) for s in row.offending] == [" You idiot!"] and row.score > 0.9


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "é a.b@mail.example.com, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +1 (325) 555-8094 x@y"
    row = personal_data.personal_data(documents(spark, [(1, text, "s"), (None, None, None)]), personal_data.Redactor()).where("doc_id = 1").first()
    found = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row.base_spans.split(","))]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (325) 555-8094")]
    assert "a.b@" not in row.redacted_text and row.redacted_text.endswith("<phone> x@y")


def test_strict_detectors_equal_their_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    digits = lambda found: re.sub("[^0-9]", "", found)
    holds = [lambda f: True, lambda f: all(int(x) <= 255 for x in f.split(".")),
             lambda f: 14 <= len(digits(f)) <= 19 and personal_data.passes_luhn(digits(f)), lambda f: 10 <= len(digits(f)) <= 15]
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices([*"a@.b- +()é%4", "1", "25", "300", "4111 1111 1111 1111"], k=draw.randrange(1, 22)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if holds[k](m[0]))
        assert [(s, personal_data.KINDS.index(k), e) for s, k, e in personal_data.strict_finds(text)] == expected


def test_learned_selection_of_personal_data(spark, data_dir):
    redactor = personal_data.train(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"))
    found = lambda text: [(k, text[s:e]) for s, k, e in redactor.add(text, personal_data.strict_finds(text))]
    # Made-up contacts; the card number is a well-known test number.
    assert found("Call me on (325) 555-8094 tomorrow") == [("phone", "(325) 555-8094")]
    assert found("write to alice.b at example dot com please") == [("email", "alice.b at example dot com")]
    assert found("mail bob (at) example.org now") == [("email", "bob (at) example.org")]
    assert found("card 4111.1111.1111.1111 paid") == [("card", "4111.1111.1111.1111")]
    phone = ("phone", "(325) 555-8094")
    assert found("Call (325) 555-8094. 3 people came") == found("1 2 3 4 5 6 7 (325) 555-8094") == [phone]
    assert found("(325) 555-8094 190.137.223.204") == [phone, ("ip", "190.137.223.204")]
    for text in ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", "Order 20240105-1033 shipped on 2024-01-05 10:20:33", "ISBN 978-3-16-148410-0", "version 10.2.3.400 is out",
                 "pi is 3.14159265358979", "card 4111 1111 1111 1112", "he was at work. dot com bubble", "83 100 000 people, 1999-2004"):
        assert found(text) == []


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(3).integers(0, 5, (2000, 4)).astype(float)
    y = ((x[:, 0] > 2) ^ (x[:, 2] > 1)).astype(float)
    assert ((boosting.BoostedTrees().fit(x, y).predict(x) > 0.5) == y).mean() > 0.97


def test_mix_meets_targets_and_repeats(spark, odd_rows):
    docs = documents(spark, odd_rows + [(1000 + i, "w " * (i % 17), f"s{i % 4}") for i in range(800)])
    rows = mixing.mix_sources(docs, leaf_rows=60).collect()
    assert len(rows) == len(odd_rows) + 800 and max(r.copies for r in rows) <= 3
    taken, target, largest = Counter(), {}, Counter()
    for r in mixing.mix_sources(docs, carry=["source"], leaf_rows=60).collect():
        taken[r.document.source] += r["size"] * r.copies
        target[r.document.source] = r.target
        largest[r.document.source] = max(largest[r.document.source], r["size"])
    assert all(abs(taken[s] - t) <= largest[s] / 2 + 1e-6 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(len(words_of(t)) for _, t, _ in odd_rows) + sum(i % 17 for i in range(800)))
    again = mixing.mix_sources(docs.repartition(7), leaf_rows=60).collect()
    assert Counter((r.doc_id, r.copies) for r in rows) == Counter((r.doc_id, r.copies) for r in again)


def test_targets_stop_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size bigint")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 30, "b": 300, None: 670}


def test_shards_are_even_and_move_little(spark, odd_rows):
    docs = documents(spark, odd_rows + [(5000 + i, "t", "s") for i in range(1500)])
    rows = sharding.shard_rows(docs).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = {r.doc_id: r.shard for r in rows}
    moved = [r.shard != before[r.doc_id] for r in sharding.shard_rows(docs, shards=9).collect() if (r.doc_id or 0) >= 5000]
    assert sum(moved) / len(moved) < 0.35


def test_contained_items(spark, odd_rows):
    item = " ".join(f"shared{i}" for i in range(5, 25))
    items = [(1, item), (2, item.upper() + " a b"), (3, "other words that nobody ever wrote down here"), (4, "x"), (5, None), (6, item)]
    found = decontamination.contained_items(documents(spark, odd_rows), spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=100)
    own = lambda text, n: {tuple(w[i:i + n]) for w in [words_of(lower(text))] for i in range(len(w) - n + 1)}
    expected = Counter((i, k) for i, t, _ in odd_rows for k, q in items for n in [min(5, len(words_of(q)))]
                       if n and len(own(q, n) & own(t, n)) >= 0.8 * len(own(q, n)))
    rows = found.collect()
    assert Counter((r.doc_id, h.item_id) for r in rows for h in r.hits) == expected and len(rows) == len(odd_rows)
    assert {k for _, k in expected} == {1, 2, 4, 6}


def test_token_shards_hold_every_text(spark, odd_rows, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = materialisation.materialise(documents(spark, odd_rows), ranks, str(tmp_path / "out"), length=64, shard_sequences=100).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    tokens = materialisation.read_sequences(str(tmp_path / "out"), 0, len(rows), 64, 100)
    by_slot = sorted(rows, key=lambda r: r.slot)
    tokenizer = materialisation.Tokenizer(open(ranks, "rb").read())
    expected = Counter(x for _, t, _ in odd_rows if t for x in np.frombuffer(tokenizer.encode(t), "<u2").tolist() + [tokenizer.end])
    assert Counter(x for s, r in zip(tokens, by_slot) for x in s[:r.n_tokens].tolist()) == expected
    assert (materialisation.read_sequences(str(tmp_path / "out"), 150, 5, 64, 100) == tokens[150:155]).all()


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1001])
def test_training_slots_are_a_permutation(total):
    assert sorted(materialisation.training_slots(np.arange(total), total, key=9)) == list(range(total))


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    items, labels = spark.createDataFrame([], "item_id bigint, text string"), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for result in (simhash.near_duplicates(docs), substrings.repeated_spans(docs), rules.rule_ledger(docs), mixing.mix_sources(docs, docs.columns),
                   quality.quality_scores(docs, quality.train(docs, labels)), toxicity.toxicity_scores(docs, *toxicity.train(docs, labels)),
                   personal_data.personal_data(docs, personal_data.train(docs)), sharding.shard_rows(docs, carry=docs.columns),
                   decontamination.contained_items(docs, items), materialisation.materialise(docs, ranks, str(tmp_path / "none"))):
        assert result.count() == 0


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    columns = ["doc_id", "text", "source", "shard", "slot", "row_digest", "document", "a.b", "Score"]
    docs = spark.createDataFrame([(i, text(f"w{i}x"), "s", "shard", "slot", "digest", "doc", f"dot{i}", 0.5) for i in range(6)], columns)
    spark.createDataFrame([(i, 1) for i in range(6)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, text("w5x"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    last = corpus_pipeline.shard(spark, docs, str(tmp_path))
    assert last.columns == [*columns, "shard_", "slot_"]
    rows = last.collect()
    assert {r["a.b"] for r in rows} == {f"dot{i}" for i in range(5)}  # the sixth text is a benchmark item
    assert {tuple(r[c] for c in columns[3:7]) for r in rows} == {("shard", "slot", "digest", "doc")}


def test_short_benchmark_items_are_found(spark):
    docs = spark.createDataFrame([(1, "a b C d e f"), (2, "b a c"), (3, ""), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "B c"), (2, "c"), (3, " "), (4, None), (5, "a b c d e")], "item_id long, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert {r.doc_id: sorted(h.item_id for h in r.hits) for r in found} == {1: [1, 2, 5], 2: [2], 3: [], 4: []}


def test_toxicity_from_few_labels(spark):
    """Made-up texts: an invented word marks the toxic ones."""
    draw = random.Random(8)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join([*draw.choices(words, k=30), *(["grumblefoo"] if i % 8 == 0 else [])])) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i, _ in rows[:120]], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, *toxicity.train(docs, labels)).collect()}
    assert min(s for i, s in scores.items() if i % 8 == 0) > max(s for i, s in scores.items() if i % 8)


def test_registered_verdicts_follow_their_rules(spark, odd_rows, tmp_path):
    rows = [*odd_rows, (700, "中" * 400, "s"), (701, "The same good line of plain words.\n" * 12, "s"), (702, "Plain words of a usual text. " * 2, "s")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.rule_verdicts(spark, str(tmp_path)).collect()
    assert not any(r.base_failed and r.kept for r in found)

    def expected(doc_id, text):
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert Counter(tuple(r)[:7] for r in found) == Counter(expected(i, t) for i, t, _ in rows)


def test_very_long_runs_of_white_space_can_be_encoded():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = materialisation.Tokenizer(open(ranks, "rb").read())
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 5000, " " * 4999 + "c\t" * 3000):
        ids = np.frombuffer(tokenizer.encode(text), materialisation.TOKEN_TYPE)
        assert tokenizer.encoding.decode(ids.tolist()) == text
