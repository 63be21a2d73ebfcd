"""Each operator against a brute-force version or a round trip, on rows made up for the test."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lendscope.llm import bpe, chat, classlm, fingerprints, licenses, mixing, neighbours, personal_data, simhash, toxicity

ODD_TEXTS = [None, "", "   ", "a", "don't 12 ½ 日本語", "x" * 5000, "word " * 4000, "same text here", "same text here"]
DOCS = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "t", "en")], DOCS)


def test_bpe_agrees_with_tiktoken_and_decodes(docs):
    ranks = bpe.Vocabulary(open(bpe.default_ranks_path(), "rb").read()).ranks
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.with_tokens(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == known.encode_ordinary(r["text"] or "")


def test_near_fingerprints_are_found_exactly():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2**63, 300, dtype=np.uint64)
    bits = np.unique(np.concatenate([bits, bits ^ np.uint64(5), bits ^ np.uint64(1 << 40), bits ^ np.uint64(7)]))
    want = {(i, j) for i in range(len(bits)) for j in range(i) if int(bits[i] ^ bits[j]).bit_count() <= 2}
    got = {(max(i, j), min(i, j)) for a, b in simhash.near_pairs(bits) for i, j in zip(a.tolist(), b.tolist())}
    assert got == want


def test_simhash_keeps_one_row_of_each_group(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.with_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[7] == groups[8] == 7
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id in (7, 8)").count() == 1 and kept.where("doc_id is null").count() == 1


def test_hot_block_is_cut_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOT_ROWS", 10)
    df = spark.createDataFrame([(i,) for i in range(64)], "bits long")
    groups = simhash.connected_components(simhash.fingerprint_links(df)).collect()
    assert {r["component"] for r in groups} == {0} and len({r["node"] for r in groups}) == 64


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 32))
    x = np.concatenate([base, base + rng.normal(scale=0.2, size=base.shape), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 32), (92, [float("nan")] * 32), (93, [1.0]), (94, [])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i][0] for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert all(got[i] == (0, i) for i in range(90, 95))


def test_personal_data_is_found_and_replaced(spark):
    text = "mail é.x@mail.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +1 (555) 123-4567"  # made up
    df = spark.createDataFrame([(1, text), (2, None), (2, None)], "doc_id long, text string")
    base = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["base"]] for r in personal_data.find_personal_data(df).collect()}
    assert base[1] == [("email", ".x@mail.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    clean = personal_data.without_personal_data(df)
    assert clean.where("doc_id = 1").first()["text"] == "mail é[EMAIL], 10.0.0.256 [IP], [CARD] [PHONE]" and clean.count() == 3


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The base spans by plain regular expressions."""

    def luhn(d: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda hit: re.sub("[^0-9]", "", hit)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(n) <= 255 for n in hit.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda hit: 13 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 9 <= len(digits(hit)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, keep in kinds for m in re.finditer(pattern, text) if keep(m[0])]


def test_base_spans_equal_plain_expressions_wherever_texts_are_cut(spark):
    rng = random.Random(4)
    bits = ["4111 1111 1111 1111", "+1 (555) 123-4567", "10.0.0.25", "1.5", "a@b.org", "+", "-", ".", " ", " ", " ", "  ", "\n", "é", "x", "7", "12", "000000", "@"]  # made up
    mixes = [bits, bits[:9] + [" "] * 9, ["12", "000000", " ", "7", "-"], ["10.0.0.25", "1.5", " ", "+", "2.71"]]
    texts = ["".join(rng.choices(mixes[i % 4], k=rng.randint(0, 90))) for i in range(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for stretch in (3, 40, 1024):
        got = personal_data.find_personal_data(df, stretch=stretch).select("doc_id", "base").collect()
        assert not [texts[r["doc_id"]] for r in got if [(s["kind"], s["start"], s["end"]) for s in r["base"]] != _plain_spans(texts[r["doc_id"]])]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(df.withColumn("text", F.repeat("text", 9))).collect()}
    assert not [t for t in clean.values() if "a@b.org" in t]


def test_personal_data_in_texts_of_megabytes(spark):
    lines = " ".join(f"{i:06d}" for i in range(150_000))
    hosts = " ".join(f"10.{i % 200}.7.{i % 250}" for i in range(80_000))
    log = "\n".join(f"{i} call from +1555{i:07d} took {i % 97} ms" for i in range(40_000))  # made up
    df = spark.createDataFrame(list(enumerate([lines, hosts, log])), "doc_id long, text string")
    got = {r["doc_id"]: len(r["base"]) for r in personal_data.find_personal_data(df).collect()}
    assert got == {0: 0, 1: 80_000, 2: 40_000}
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(df).collect()}
    assert clean[0] == lines and clean[1] == " ".join(["[IP]"] * 80_000) and clean[2].count("[PHONE]") == 40_000


def test_contexts_of_seeds_reveal_other_identifiers(spark):
    texts = [f"please contact agent +1555000{i:04d} today" for i in range(20)]  # made up
    texts += ["please contact agent ZX-4471 today", "chapter number 12 begins"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["more"]] for r in personal_data.find_personal_data(df).collect()}
    assert more[20] == ["ZX-4471"] and more[21] == [] and more[0] == []


def test_entities_of_several_words_or_without_digits_are_seeds(spark):
    texts = [f"please contact agent +1 (555) 123-{i:04d} today" for i in range(20)]  # made up
    texts += [f"you may write to {a}{b}@mail.org today" for a in "abcd" for b in "efghi"]
    texts += ["please contact agent ZX-4471 today", "you may write to QY-12 today"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["more"]] for r in personal_data.find_personal_data(df).collect()}
    assert {i: m for i, m in more.items() if m} == {40: ["ZX-4471"], 41: ["QY-12"]}


def test_identifiers_found_by_one_pattern_support_the_next(spark):
    texts = [f"please contact agent +1555000{i:04d} today" for i in range(100)]  # made up
    texts += [f"please {words} ZX-{i} today" for words in ("contact agent", "badge number") for i in range(9)] + ["please badge number ZX-77 today"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in personal_data.find_personal_data(df).collect() if r["more"]} == set(range(100, 119))


def test_toxicity_learns_from_labels(spark):
    texts = [(i, "calm words about rivers " * 3 + ("awful insult" if i % 4 == 0 else "and hills")) for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1)]
    df, marked = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    assert {r["doc_id"] % 4 for r in toxicity.without_toxic(df, marked).collect()} == {1, 2, 3}


def test_terms_that_tell_only_together_are_learned(spark):
    # made up: "rude" and "folk" are harmless alone; neither is much more frequent in toxic texts than others
    kinds = ["rude folk"] * 40 + ["folk"] * 200 + ["rude"] * 200 + ["awful"] * 200 + ["calm"] * 1760
    texts = [(i, f"{kind} words about rivers") for i, kind in enumerate(kinds)]
    labels = [(i, int(i < 40 or 440 <= i < 640)) for i in range(2400)]
    model = toxicity.fit_on_labels(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    both, *alone = (model.score(f"{w} words about rivers") for w in ("rude folk", "rude", "folk"))
    assert both > 2 * max(alone)


def test_templates_need_their_mandatory_words():
    n, named, matched = licenses.scan("Licensed under the Apache License, Version 2.0. Not the MIT licence.")
    assert (n, named, [m[0] for m in matched]) == (12, [("apache", 3)], ["apache-2.0"])
    assert licenses.scan("Licensed under the old Apache License, Version 2.0")[2] == []
    assert licenses.scan(None) == (0, [], [])


def test_fingerprints_agree_as_often_as_texts_are_alike(spark):
    rng = np.random.default_rng(3)
    # pairs with words of their own, so that each is an independent draw
    texts = [" ".join(f"p{i // 2}w{k}" for k in rng.integers(15 * (i % 2), 60, 200)) for i in range(240)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = {r["doc_id"]: np.array(r["samples"]) for r in fingerprints.fingerprints(df, ["doc_id"]).collect()}
    off = []
    for a in range(0, 240, 2):
        x, y = Counter(texts[a].split()), Counter(texts[a + 1].split())
        off.append((made[a] == made[a + 1]).mean() - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(off)) < 0.03


def test_mix_meets_targets_without_exceeding_three_times(spark):
    rows = [(i, f"s{i % 5}" if i % 11 else None, 20 + i % 90) for i in range(500)] + [(600, "tiny", 3), (601, "none", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    placed, pieces = mixing.mixing_plan(df, mixing.cycled_weights(df), block_words=64)
    taken = placed.join(pieces.groupBy("source_no", "place").agg(F.sum("words").alias("taken")), ["source_no", "place"], "left").na.fill(0, ["taken"]).toPandas()
    assert len(taken) == len(rows) and (taken["taken"] <= 3 * taken["size"]).all()
    by = taken.groupby("source_no").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by["taken"] - by["target"]) <= 1).all()


def test_class_model_beats_single_words_on_texts_it_has_not_seen(spark, docs):
    rng = np.random.default_rng(4)
    kinds = [[f"{c}{i}" for i in range(30)] for c in "abc"]
    texts = [(i, " ".join(rng.choice(kinds[k % 3]) for k in range(60))) for i in range(300)]
    rated = classlm.text_scores(spark.createDataFrame(texts, "doc_id long, text string")).where("held_out").toPandas()
    assert rated["score"].sum() > 0.8 * rated["base_score"].sum() and len(rated) > 20
    assert classlm.text_scores(docs).count() == docs.count()


def test_rare_words_take_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(classlm, "EXCHANGED", 40)
    monkeypatch.setattr(classlm, "HEAD_SHARE", 2.0**-9)  # words below it are joined
    rng = np.random.default_rng(5)
    # made up: every noun follows an article, every verb a noun; most nouns and verbs are rare
    texts = [" ".join(f"{'the' if k % 2 else 'a'} noun{rng.zipf(1.3) % 900} verb{rng.zipf(1.3) % 900}" for k in range(20)) for _ in range(400)]
    texts += ["the noun901 verb901 a noun902 verb902"] * 2
    held, learned = ([i for i in range(2000) if (zlib.crc32(str(i).encode()) % 7 == 2) == kept] for kept in (True, False))
    tried = ["the noun901 verb902 a noun902 verb901", "the verb902 noun901 a verb901 noun902"]
    df = spark.createDataFrame([*zip(learned, texts), *zip(held, tried)], "doc_id long, text string")
    usual, swapped = classlm.text_scores(df).where("held_out").orderBy("doc_id").collect()
    assert usual["base_score"] == pytest.approx(swapped["base_score"]) and usual["n_known"] == usual["n_tokens"] == 7
    assert usual["score"] > swapped["score"] + 2


def test_repair_is_the_cheapest_and_does_not_depend_on_stretches(spark, monkeypatch):
    # made-up chat turns
    rows = [(1, i, r, f"t{i}") for i, r in enumerate(["assistant", "user", "user", "bot", "system", "user", None])]
    rows += [(2, 0, "user", None), (None, None, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = chat.repair_conversations(df).toPandas().sort_values(["conv_id", "place"])
    parts = "".join(whole[whole["conv_id"] == 1]["rendered"])
    roles = re.findall(r"<\|im_start\|>(\w+)", parts)
    assert roles == ["user", "assistant"] * (len(roles) // 2) and len(whole) == len(rows)

    def cost(p):
        return 3 * (p["change"] == "relabel").sum() + (p["change"] == "merge").sum() + 2 * p["empties"].sum()

    monkeypatch.setattr(chat, "STRETCH_TURNS", 2)
    cut = chat.repair_conversations(df).toPandas()
    assert cost(cut) == cost(whole)


def test_empty_tables_keep_their_columns(spark, docs):
    none = docs.limit(0)
    assert bpe.with_tokens(none).count() == simhash.with_groups(none).count() == personal_data.without_personal_data(none).count() == 0
    assert mixing.mixed_documents(none).columns == docs.columns and classlm.text_scores(none).count() == 0
    assert neighbours.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert toxicity.without_toxic(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


def test_new_words_of_a_text_are_looked_up_together(monkeypatch):
    terms = np.unique(np.concatenate([toxicity.text_terms(w) for w in ("some", "known", "words")]))
    model = toxicity.FactorizationMachine(terms)
    lookups, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *args: lookups.append(args) or search(*args))
    model.score("Some known words, and unknown ones")
    assert len(lookups) == 1
    for word, places in model.known.items():
        assert set(places) == set(np.flatnonzero(np.isin(terms, toxicity.text_terms(word))).tolist())
