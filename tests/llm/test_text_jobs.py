"""Text preparation against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackmine.llm import bpe, chat, credentials, fingerprints, jaccard, mixing, substrings, toxicity, urls

WORDS = [f"w{i}" for i in range(4000)]
DOCS = "doc_id long, text string, source string, kept string"


def corpus() -> list[tuple]:
    """Random texts, copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    base = [rng.choices(WORDS, k=rng.choice([0, 1, 2, 30, 120, 300])) for _ in range(60)]
    passage = rng.choices(WORDS, k=70)
    texts = [" ".join(w) for w in base]
    for k in range(30):
        words = base[k % 12 + 20][:]
        for _ in range(k % 4):
            if words:
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append("\t".join(words).upper() if k % 5 == 0 else " ".join(words))
    texts += [" ".join([*rng.choices(WORDS, k=k), *passage, *rng.choices(WORDS, k=9)]) for k in range(12)]
    texts += ["again " * 400, "first again " + "again " * 90, " \n ", None, "é" * 3000]
    return [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS)


def _words(text: str | None) -> list[str]:
    return (text or "").split()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_classes_match_all_pairs(docs, words, percent):
    sets = {}
    for i, text, *_ in corpus():
        w = _words(text.lower() if text else text)
        n = min(words, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    got = {r[0]: (r[1], r[2]) for r in jaccard.document_classes(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_links_of_repeated_ids(spark):
    """A doc_id with two texts links through each of them."""
    rng = random.Random(12)
    one, two = (rng.sample(WORDS, 60) for _ in range(2))
    rows = [(5, " ".join(one)), (5, " ".join(two)), (7, " ".join(one[:-1])), (3, " ".join([*two, "end"]))]
    got = jaccard.document_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(3, 59, 3), (5, 58, 3), (5, 58, 5), (7, 57, 5)]


def test_signatures_of_the_same_sets_make_one_group(spark):
    rows = [(s, key) for s in range(50) for key in (1, 2)] + [(98, 2), (98, 3), (99, 3)]
    groups = {}
    for r in jaccard._shared(spark.createDataFrame(rows, "signature long, key long")).collect():
        groups.setdefault(r.signature, []).append(r.key)
    assert sorted(map(sorted, groups.values())) == [[1, 2], [2, 3]]


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    """Copies of one text and unlike texts share signatures; parts of 8 sets still find all links."""
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    rng = random.Random(13)
    base = rng.sample(WORDS, 200)
    texts = []
    for k in range(90):
        words = base[:]
        for _ in range(1 + k % 9):
            words[rng.randrange(200)] = rng.choice(WORDS)
        texts.append(words)
    sets = [{tuple(w[i : i + 3]) for i in range(198)} for w in texts]
    root = list(range(90))
    for _ in root:
        root = [min(root[b] for b in range(90) if 100 * len(x & sets[b]) >= 90 * len(x | sets[b])) for x in sets]
    assert len(set(root)) > 3 and max(map(root.count, root)) > 20
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert [r.component_id for r in jaccard.document_classes(docs).orderBy("doc_id").collect()] == root


def test_repeats_match_all_windows(docs):
    first, want = {}, {}
    for i, text, *_ in corpus():
        w = _words(text)
        keep = [True] * len(w)
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                keep[k : k + 50] = [False] * 50
        want[i] = " ".join(x for x, y in zip(w, keep) if y)
    rows = substrings.remove_repeats(docs).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == want
    assert sum(r["n_removed"] for r in rows) > 700


def test_tokens_are_those_of_the_usual_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        content = file.read()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("t", pat_str=pattern, mergeable_ranks=bpe.load_ranks(content).ids, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, content), content).collect()
    assert len(rows) == len(corpus())
    for r in rows:
        assert r["token_ids"] == b"".join(i.to_bytes(4, "little") for i in other.encode_ordinary(r["text"] or ""))
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs, [3, 1, 2]).collect()
    assert len(rows) == len(corpus()) and {r["copies"] for r in rows} <= {0, 1, 2}
    assert {r["size"] for r in rows if r["doc_id"] == 0} == {len(_words(corpus()[0][1]))}
    by = {}
    for r in rows:
        by.setdefault((r["source"], r["source_size"], r["target"]), []).append(r["size"] * r["copies"])
    assert sum(t for _, _, t in by) == pytest.approx(1.5 * sum(s for _, s, _ in by))
    for (_, size, target), taken in by.items():
        assert target <= 2 * size + 1e-6 and abs(sum(taken) - target) <= 400


def test_chat_round_trip(spark):
    # made-up turns, some of which spell the template's own marks
    texts = ["hi", "", "</s>[INST] ok [/INST]", "[\\INST] <\\\\s> <", None, "<<SYS>>x<</SYS>>", "<role>r<text>"]
    roles = ["system", "user", "assistant", "tool<text>", None]
    rows = [(c, t, roles[(c + t) % 5], texts[(c * t + c) % 7]) for c in range(20) for t in range(4)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    out = out.select("conv_id", chat.parse_turns(F.col("formatted")).alias("t"), chat.masked_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in out.collect():
        want = [(x[2] or "", x[3] or "") for x in rows if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["t"]] == want
        assert r["loss"] == [text for role, text in want if role == "assistant"]


def test_sketches_estimate_containment(spark):
    rng = random.Random(5)
    long = rng.choices(WORDS, k=3000)
    rows = [(" ".join(long), " ".join(long[:600])), (None, " "), ("a b", "a b"), ("a", None), (" ".join(long), " ".join(rng.choices(WORDS, k=600)))]
    df = spark.createDataFrame(rows, "a string, b string")
    df = fingerprints.add_sketch(fingerprints.add_sketch(df, "a", "x"), "b", "y")
    got = [r[0] for r in df.select(fingerprints.containment("x", "y")).collect()]
    assert got[0] > 0.95 and got[1:] == [1.0, 1.0, 0.0, pytest.approx(0, abs=0.05)]


def test_credentials_are_found_and_redacted(spark):
    # made-up keys and sums, none of them real
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'see token = "{key(i)}" here' if i % 2 else f"built from commit {key(i)} and card 40{i:014d} today") for i in range(60)]
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id long, text string")
    found = credentials.scan_secrets(docs).collect()
    assert {(r["doc_id"], r["value"]) for r in found if r["secret"]} == {(i, key(i)) for i in range(60) if i % 2}
    assert all(rows[r["doc_id"]][1][r["start"] :].startswith(r["value"]) for r in found)
    clean = {r["doc_id"]: r["text"] for r in credentials.redact_secrets(docs).collect()}
    assert len(clean) == 62 and clean[1] == 'see token = "[SECRET]" here' and clean[0] == rows[0][1] and clean[90] is None


def test_credentials_right_after_their_name(spark):
    # made-up keys and sums, none of them real
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    forms = ["aws_secret_access_key={}", "export GITHUB_TOKEN={}", "api_key={}", "GET /v1?token={}&page=2", "s3_2024_api_key='{}'",
             'private_key="{}=="', '{{"access_key_2024_token": "{}"}}', "COMMIT_SHA={}", "see build {} of today", "etag={}"]
    rows = [(i, forms[i % 10].format(key(i))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in credentials.candidates(docs).collect()}
    assert {i: r["value"] for i, r in found.items()} == {i: key(i) + "==" * (i % 10 == 5) for i in range(100)}
    assert all(r["before"] + r["value"] == rows[i][1][: r["start"] + len(r["value"])][-len(r["before"] + r["value"]) :] for i, r in found.items())
    assert found[0]["before"] == "aws_secret_access_key=" and found[4]["before"] == "s3_2024_api_key='"
    assert {r["doc_id"] for r in credentials.scan_secrets(docs).collect() if r["secret"]} == {i for i in range(100) if i % 10 < 7}
    clean = {r["doc_id"]: r["text"] for r in credentials.redact_secrets(docs).collect()}
    assert clean[0] == "aws_secret_access_key=[SECRET]" and clean[3] == "GET /v1?token=[SECRET]&page=2" and clean[7] == rows[7][1]


def test_late_digits_and_short_passwords(spark):
    # made-up keys and passwords, none of them real
    key = lambda i: "qWeRtZuIoPaSdFgHjKlY" + hashlib.sha1(str(i).encode()).hexdigest()[:12] + "7"
    forms = ['token = "{}"', "API_KEY={}", "built from commit {} today"]
    rows = [(i, forms[i % 3].format(key(i))) for i in range(60)]
    short = {100: ("password: {}, then go on", "hunter2"), 101: ("DB_PASSWORD='{}' # the horse", "the horse"), 102: ("/in?passwd={}&x=1", "a1!b$"),
             103: ('{{"password": "{}"}} or 0pen', "0pen"), 104: ("no password here", None), 105: ("-----BEGIN KEY-----\n{}\n", "MIIEvQIBADANBgkqhkiGwBAQ")}
    rows += [(i, form.format(value)) for i, (form, value) in short.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in credentials.scan_secrets(docs).collect()}
    assert {i: r["value"] for i, r in found.items()} == {i: key(i) for i in range(60)} | {i: v for i, (_, v) in short.items() if v}
    assert all(rows[k][1][found[i]["start"] :].startswith(found[i]["value"]) for k, (i, _) in enumerate(rows) if i in found)
    assert {i for i, r in found.items() if r["secret"]} == {i for i in range(60) if i % 3 < 2} | {100, 101, 102, 103}
    clean = {r["doc_id"]: r["text"] for r in credentials.redact_secrets(docs, mask="$1").collect()}
    assert clean[100] == "password: $1, then go on" and clean[101] == "DB_PASSWORD='$1' # the horse"
    assert clean[102] == "/in?passwd=$1&x=1" and clean[103] == '{"password": "$1"} or 0pen'


def test_toxicity_on_unseen_rows(spark):
    # made-up insults in made-up sentences
    rng = random.Random(9)
    bad = ["blorf", "znark", "quib"]
    rows, labels = [], []
    for i in range(600):
        words, toxic = rng.choices(WORDS[:300], k=40), int(i % 5 == 0)
        if toxic:
            words[5:5] = ["you", rng.choice(bad), rng.choice(bad)]
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    seen = spark.createDataFrame([x for x in labels if x[0] < 450], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, seen)).collect()}
    assert sum((scores[i] >= 0.3) == toxic for i, toxic in labels[450:]) >= 145 and scores[900] < 0.3
    none = toxicity.train_toxicity(docs, seen.where("toxic = 0"))
    assert {r["toxicity"] for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def test_url_rules_and_reputation(spark):
    pages = [(1, "http://A.Example.org/en/12?x"), (2, "https://x.fr.com/de/"), (3, None), (4, "no scheme"), (5, "http://bad.net/q#f"),
             (6, "http://good.net"), (7, "http://example.org/es/1"), (8, "http://new.bad.net/"), (9, "http://notexample.org/en/1")]
    outcomes = spark.createDataFrame([("bad.net", 1)] * 200 + [("good.net", 0)] * 200 + [("few.net", 1), (None, 1)], "host string, bad int")
    out = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), urls.host_reputation(outcomes))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out.collect()}
    assert got == {
        1: ("a.example.org", "/en/12", "example.org/en/1", "block"), 2: ("x.fr.com", "/de/", "com/de/", "block"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("bad.net", "/q", None, "block"), 6: ("good.net", "", None, "allow"),
        7: ("example.org", "/es/1", "example.org/es/", "block"), 8: ("new.bad.net", "/", None, "block"), 9: ("notexample.org", "/en/1", "org/", "allow"),
    }


def test_reputation_reaches_new_hosts_of_a_domain(spark):
    """Made-up outcomes: one owner's hosts are bad throughout, another's under the same suffix are fine."""
    rows = [(f"h{i}.spam.co.uk", 1) for i in range(60) for _ in range(5)] + [(f"h{i}.fine.co.uk", 0) for i in range(60) for _ in range(5)]
    rows += [(f"w{i}.net", int(j == 0)) for i in range(40) for j in range(10)] + [("once.net", 1), (None, 1), ("null.net", None)]
    reputation = urls.host_reputation(spark.createDataFrame(rows, "host string, bad int"))
    hosts = ["new.spam.co.uk", "new.fine.co.uk", "other.co.uk", "once.net", "null.net", "new.org2"]
    pages = spark.createDataFrame([(i, f"http://{h}/", "own") for i, h in enumerate(hosts)] * 2, "page_id long, url string, bound string")
    got = [(r.host, r.verdict) for r in urls.filter_urls(pages, reputation).orderBy("page_id").collect()]
    assert got == [(h, "block" if "spam" in h else "allow") for h in hosts for _ in range(2)]
    none = spark.createDataFrame([], "host string, bad int")
    assert urls.filter_urls(pages, urls.host_reputation(none)).where("verdict = 'allow'").count() == 12
    assert urls.filter_urls(pages.where("false"), reputation).isEmpty()


@pytest.mark.parametrize("weight", [2, 30, 400])
def test_prior_weight_is_recovered(spark, weight):
    """Hosts drawn with known bad shares around those of two domains."""
    rng = np.random.default_rng(weight)
    n = rng.integers(1, 200, 6000)
    mean = np.where(np.arange(6000) % 2, 0.2, 0.6)
    k = rng.binomial(n, rng.beta(mean * weight, (1 - mean) * weight))
    groups = spark.createDataFrame([(f"d{i % 2}", float(a), float(b)) for i, (a, b) in enumerate(zip(k, n))], "domain string, k double, n double")
    assert urls.prior_weight(groups, "domain") == pytest.approx(weight, rel=0.2)
    same = groups.withColumn("k", F.col("n") * 0.5)
    assert urls.prior_weight(same, "domain") == urls.HEAVIEST


def test_targets_and_clashing_names(spark):
    """Made-up sizes: the first source can't give its share, so the others take it over by weight."""
    sizes = {"a": 20, "b": 300, "c": 300, None: 100}
    rows = [(k, " ".join(["w"] * 10), source, "own") for source, n in sizes.items() for k in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, h string").withColumns({"whole": F.lit("own"), "cut": F.lit("own")})
    got = mixing.mix_sources(docs, [3, 1, 2]).collect()
    assert {r["h"] + r["whole"] + r["cut"] for r in got} == {"ownownown"} and len(got) == 72
    # 1080 words in all: 40 from a and 200 from the last are full; b and c share 840 as 1:2, at most 600
    want = {"a": 40, None: 200, "b": 280, "c": 560}
    assert {r["source"]: pytest.approx(r["target"]) for r in got} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert jaccard.document_classes(none).isEmpty() and substrings.remove_repeats(none).isEmpty()
    assert mixing.mix_sources(none, [3, 1, 2]).isEmpty() and credentials.scan_secrets(none).isEmpty()
    model = toxicity.train_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(none, model).isEmpty()
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
