"""Corpus operators on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import archives, contamination, fingerprints, hosts, jaccard, language, personal, pieces, quality, queries, toxicity
from ledgerlens.llm.components import connected_components

WORDS = [a + b for a in "bcdfglmnprst" for b in ("ala", "eno", "iru", "osti", "ume")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, texts, extra=False):
    rows = [(i, t, None, "s", len(t) if t is not None else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return df.withColumns({"n": F.lit("x"), "score": F.lit("y"), "spans": F.lit("z")}) if extra else df


def edited(rng, text, times):
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "".join(rng.choices("xyzqw", k=6))
    return " ".join(words)


@pytest.mark.parametrize("rule", [jaccard.Similarity(3, 90), jaccard.Similarity(5, 80)])
def test_similar_documents_match_all_pairs(spark, rule):
    rng = random.Random(4)
    base = [prose(rng, 150), prose(rng, 60)]
    texts = [edited(rng, b, k % 9) for b in base for k in range(45)] + base * 3
    texts += [None, "", " \n ", "One two", "one TWO", "one", prose(rng, 3000)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        n = min(rule.width, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    least = list(range(len(texts)))
    pairs = [(i, j) for i, j in itertools.combinations(least, 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= rule.least * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in pairs:
            least[i] = least[j] = min(least[i], least[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(documents(spark, texts, True), rule).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in range(len(texts))}


@pytest.mark.parametrize("rule, words", [(jaccard.Similarity(3, 90), 11), (jaccard.Similarity(5, 80), 8)])
def test_shortest_text_links_with_a_copy_that_has_one_word_more(spark, rule, words):
    text = " ".join(WORDS[:words])
    texts = [text, f"{text} more", " ".join(WORDS[20 : 19 + words]), " ".join(WORDS[20 : 20 + words])]
    got = jaccard.similar_documents(documents(spark, texts), rule).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == [0, 0, 2, 3]


def test_components_of_a_long_path_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 85), (7, 7), (99, 99)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 85: 80, 90: 80, 99: 99}


def test_leaks_are_found_in_long_documents_only_above_the_limit(spark):
    rng = random.Random(1)
    item = prose(rng, 24)
    half = " ".join(item.split()[:12])
    texts = [prose(rng, 5000) + " " + item + ". " + prose(rng, 900), prose(rng, 300), half + " " + prose(rng, 50), None, "", item.upper()]
    items = spark.createDataFrame([(7, item), (8, "two words"), (9, None), (7, item)], "item_id long, text string")
    got = contamination.contained_items(documents(spark, texts, True), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_shingles"], r["containment"]) for r in got) == [(0, 7, 20, 1.0), (5, 7, 20, 1.0)]
    assert contamination.contained_items(documents(spark, texts), items.limit(0)).count() == 0


def test_personal_data_spans_and_redaction(spark):
    # addresses and numbers below are made up
    texts = ["é mail ann.b@mail.example.com or +1 (212) 555-0100.", "ip 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111", None, "", "none here"]
    found = personal.find_personal_data(documents(spark, texts, True)).orderBy("doc_id")
    rows = found.select(personal.described_spans(F.col("strict")).alias("s"), personal.redacted(F.col("text"), F.col("strict")).alias("r")).collect()
    assert [r["s"] for r in rows] == ["email:7:29,phone:33:50", "ip:18:27", "card:5:24", "", "", ""]
    assert [r["r"] for r in rows] == ["é mail <EMAIL> or <PHONE>.", "ip 10.0.0.256 and <IP>", "card <CARD>", None, "", "none here"]


def test_a_number_next_to_another_is_selected_beyond_the_strict_ones(spark):
    texts = ["pay 4111111111111111 now"] * 30 + ["pay 12345678 4111111111111111 now"]
    last = personal.find_personal_data(documents(spark, texts)).where("doc_id = 30").first()
    assert not last["strict"] and [s["value"] for s in last["spans"]] == ["4111111111111111"]


def test_phone_numbers_without_plus_are_selected_where_most_are_written_so(spark):
    # numbers are made up
    texts = [f"call +1 212 555 01{i} now" for i in range(10, 15)] + [f"call 212 555 01{i} now" for i in range(10, 90)]
    found = personal.find_personal_data(documents(spark, texts)).select("doc_id", F.size("spans").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in found} == dict.fromkeys(range(len(texts)), 1)


def test_fingerprint_likeness_equals_exact_digest_overlap(spark):
    rng = random.Random(2)
    texts = ["\n".join(prose(rng, 4) for _ in range(k)) for k in (1, 3, 40, 200)] + [None, ""]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_versions(documents(spark, texts, True)).collect()}
    lines = lambda t: set(filter(None, t.split("\n")))
    for i, t in enumerate(texts):
        t, after = t or "", texts[i - 1] or ""
        half = len(t) // 2
        new = t[: len(t) - half] + after[:half]
        assert rows[i]["n_chars"] == len(t) and rows[i]["edited_sha256"] == hashlib.sha256(new.encode()).hexdigest()
        a, b = lines(t), lines(new)
        assert rows[i]["near_edited"] == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"]


def test_lines_are_cut_at_every_sentence_end(spark):
    text = "one two. three four! Zeta?  été là. 五六。七八\nlast"
    assert spark.range(1).select(F.size(fingerprints.digests(F.lit(text)))).first()[0] == 7


def test_urls_follow_the_longest_rule_then_the_hosts_record(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.example.NET/en/1?x", "http://b.net/", "http://b.net", None, "no scheme"] + ["http://bad.org/"] * 60 + ["http://good.org/"] * 60
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i < 65)) for i in range(5, 125)], "page_id long, bad int")
    got = {r["page_id"]: tuple(r)[1:] for r in hosts.judge_urls(pages, outcomes, rules).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("b.net", "/", "net/", "block") and got[2][2] is None
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert (got[5][3], got[70][3], len(got)) == ("block", "allow", len(urls))


def test_hosts_are_judged_by_the_text_of_their_pages(spark, scratch):
    rng = random.Random(6)
    good = [prose(rng, 60) for _ in range(120)]
    bad = [prose(rng, 60).replace(" ", "#") for _ in range(120)]
    documents(spark, good + bad).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 120), None) for i in range(240)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    # ids of well-labelled documents on the bad host, and the other way round
    rows = [(i, "http://bad.org/" if i < 120 else "http://good.org/", f"<nav>x</nav><p>{t}</p>") for i, t in enumerate(bad + good)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {(r["host"], r["verdict"]) for r in queries.url_verdicts(spark, scratch).collect()}
    assert got == {("bad.org", "block"), ("good.org", "allow")}


def test_archives_keep_every_payload_and_merge_in_order(spark, scratch):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 80
    html = [long, "short", long, None, "", "ends\r\n", "\r\n\r\n", "short"]
    rows = [(i, f"http://h{i % 3}.example.org/{i}", h, "2024-01-01T00:00:00Z") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string")
    archives.write_archives(pages, f"{scratch}/warc")
    read = {r["page_id"]: r["payload"] for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert read == {i: None if i == 0 else h or "" for i, h in enumerate(html)}
    index = archives.archive_pages(pages).collect()
    assert [r["url_key"] for r in index] == sorted(r["url_key"] for r in index) and len(index) == len(html)
    by = {r["page_id"]: r for r in index}
    assert (by[0]["record_type"], by[0]["refers_to"], by[2]["record_type"]) == ("revisit", 2, "response")
    for r in index:
        found = archives.fetch(spark, r["file"], r["record"]).collect()
        assert [(f["page_id"], f["payload"]) for f in found] == [(r["page_id"], read[r["page_id"]])]
    headers = spark.read.option("lineSep", archives.END).text(f"{scratch}/warc").where("value LIKE '%WARC-Type: revisit%'").first()[0]
    assert f"WARC-Profile: {archives.SAME_PAYLOAD}" in headers
    assert by[0]["payload_digest"] == hashlib.sha1(long.encode()).hexdigest() and by[0]["payload_bytes"] == len(long.encode())


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(0)
    for k in range(6):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert list(archives.merge(runs)) == sorted(itertools.chain(*runs))


@pytest.mark.parametrize("common", [pieces.COMMON_WORDS, 3, 0])
def test_pieces_decode_to_the_text(spark, monkeypatch, common):
    monkeypatch.setattr(pieces, "COMMON_WORDS", common)
    table = pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello  world", "", None, "naïve 漢字 \U0001f600\n\tx", "a" * 300, " lead and trail "]
    encoded = pieces.encode(documents(spark, texts, True), table)
    got = {r["doc_id"]: r["text"] for r in pieces.decode(encoded, table).collect()}
    assert got == dict(enumerate(texts))


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": ["lola", "mola", "tola", "kola"], "bb": ["zwirt", "krist", "wrimt", "strig"]}
    rows = [(" ".join(rng.choices(w, k=12)), lang) for lang, w in kinds.items() for _ in range(20)]
    learned = language.learn_prototypes(spark.createDataFrame(rows + [(None, "cc"), ("x", None)], "text string, lang string"))
    got = language.identify(documents(spark, ["tola kola", "strig wrimt", None, "", "12 !?"], True), learned).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["aa", "bb", "und", "und", "und"] and got[2]["score"] == 0
    assert language.identify(documents(spark, ["a"]), {}).first()["lang_pred"] == "und"


def test_factorisation_identity_equals_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, rng.normal(size=5), rng.normal(size=(5, 2)))
    x = rng.normal(size=(4, 5))
    slow = [0.3 + r @ model.linear + sum(model.factors[i] @ model.factors[j] * r[i] * r[j] for i, j in itertools.combinations(range(5), 2)) for r in x]
    assert np.allclose(model.margin(x), slow)


def test_repeated_and_similar_words_keep_their_ngrams():
    ids, _ = toxicity.grams([b"a vexugrol vexugrol vexugrim"])
    assert ids[:, 1:10].any() and (ids[:, 1:10] == ids[:, 10:19]).all() and ids[:, 19:26].all(1).any() and ids[0, 19:26].all()


def test_classifiers_score_every_row(spark):
    rng = random.Random(5)
    rude = lambda: " ".join(prose(rng, 12) + " vexugrol" + rng.choice("aeiou") for _ in range(6))
    sample = documents(spark, [prose(rng, 80) for _ in range(300)] + [rude() for _ in range(300)])
    sample = sample.withColumn("y", (F.col("doc_id") >= 300).cast("double"))
    new = documents(spark, [prose(rng, 80), rude().replace("vexugrol", "vexugroly"), None, ""], True)
    scores = [r["score"] for r in toxicity.score_toxicity(new, toxicity.train(sample)).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 < scores[1] and all(0 <= s <= 1 for s in scores)
    spam = sample.withColumn("text", F.when(F.col("y") == 1, F.translate("text", " ", "#")).otherwise(F.col("text")))
    scores = [r["score"] for r in quality.score_quality(new, quality.train(spam)).orderBy("doc_id").collect()]
    assert scores[0] < 0.5 and len(scores) == 4
    assert [r["score"] for r in quality.score_quality(new, quality.train(sample.limit(0))).collect()] == [0.5] * 4
    assert toxicity.score_toxicity(new, toxicity.train(sample.limit(0))).count() == 4


def test_languages_are_identified_once_when_rows_are_chosen_by_them(spark):
    known = documents(spark, ["una casa", "12", None])
    found = language.identify(known, {"es": next(language.profiles(["una casa"]))[0]}).where("lang_pred <> 'und'")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r["doc_id"], r["lang_pred"]) for r in found.collect()] == [(0, "es")]
