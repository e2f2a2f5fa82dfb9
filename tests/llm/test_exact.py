"""Corpus operators against brute force, on small texts made up for the test."""

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from wakeline.llm import compact, decontaminate, lm, mixing, pii, rules, simhash, texts, tokens, urls
from wakeline.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(count, seed, size=60, vocabulary="and of the Maß süß zu — ñandú no-one x1 end. *** 9".split()):
    rng = random.Random(seed)
    return ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rng.randrange(size))) for _ in range(count)]


def test_benchmark_windows_are_found_at_their_places(spark):
    rng, plain = random.Random(1), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    vocabulary = [f"w{i}é" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 12, 13, 14, 40, 40, 0])] + [(None, "only here")]
    docs = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randrange(80))
        if i % 2:
            taken = rng.choice(items)[1].split()
            words[5:5] = taken[: rng.randrange(1, 41)]
        docs.append((i, ("%s, " * len(words)) % tuple(w.upper().replace("É", "é") for w in words)))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = plain.findall(text.translate(lower))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item))
    for block in (1 << 20, 300):  # one automaton, and several
        found = decontaminate.contamination(
            spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block
        )
        for row in found.withColumn("n_hit", decontaminate.hit_words()).collect():
            words, hit, ids = plain.findall(row.text.translate(lower)), set(), set()
            for i in range(len(words)):
                for size in {len(w) for w in windows}:
                    if tuple(words[i : i + size]) in windows and i + size <= len(words):
                        hit |= set(range(i, i + size))
                        ids |= windows[tuple(words[i : i + size])]
            assert (row.scan.n_words, row.n_hit, row.scan["items"]) == (len(words), len(hit), sorted(ids - {"None"}))
            shown = [w for h in row.scan.hits for w in plain.findall(row.text[h[2] : h[3]].translate(lower))]
            assert shown == [w for i, w in enumerate(words) if i in hit]


def test_simhash_bits():
    for text in [*made_up(40, 2), "one", "one two", "a b c", ""]:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) == want


def test_near_fingerprints_are_linked_whatever_the_bucket_size(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(600)}
    values = np.array(sorted(prints), np.uint64)
    group = {int(v): int(v) for v in values}
    for _ in range(64):
        for v in values:
            near = values[np.bitwise_count(values ^ v) <= 3]
            group[int(v)] = min(group[int(n)] for n in near)
    want = collections.defaultdict(set)
    for value, first in group.items():
        want[first].add(value)
    docs = spark.createDataFrame([(i, simhash._signed(int(v))) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    for bucket in (8, 4096):
        links = simhash.fingerprint_links(docs.select(F.col("fingerprint").alias("print")), 3, bucket)
        roots = {r.node: r.root for r in components(links).collect()}
        got = collections.defaultdict(set)
        for v in values:
            got[roots.get(simhash._signed(int(v)), simhash._signed(int(v)))].add(int(v))
        assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 450), (7, 7)]
    random.Random(4).shuffle(links)
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {450: 400, 500: 400}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_spans(spark):
    # Contact data made up for the test.
    bits = ["a.b@c-d.example.org", "x@y", "1.2.3.4", "300.1.1.1", "007.0.0.1.9", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-5678", "+1 2", "é𝄞", "a@b.c_d@e.f", " ", ", ", "12", "@", "+", "."]
    rng = random.Random(5)
    docs = [(i, "".join(rng.choices(bits, k=rng.randrange(30)))) for i in range(300)] + [(300, "a@b.cd " * 3000), (301, None)]
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    found = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", pii.personal_data("text"))
    for row in found.withColumn("masked", pii.masked(F.col("text"), F.col("found"))).collect():
        want = sorted((m.start(), i, m.end(), k) for i, (k, p, right) in enumerate(kinds) for m in re.finditer(p, row.text or "") if right(m.group()))
        assert [tuple(s)[:4] for s in row.found if s.rank < 4] == want, row.text
        assert row.text is None or want == [] or row.masked != row.text


def test_account_numbers_need_their_checksum_and_context_lifts_scores(spark):
    # The account numbers are published examples; the others are made up.
    docs = ["account GB82 WEST 1234 5698 7654 32.", "account GB83 WEST 1234 5698 7654 32.", "call 030 1234 5678 now", "item 030 1234 5678 now", "SSN 123-45-6789"]
    found = spark.createDataFrame(enumerate(docs), "i int, text string").select("i", pii.personal_data("text").alias("s")).collect()
    assert {r.i: [s.kind for s in r.s] for r in found} == {0: ["iban"], 1: [], 2: ["national_phone"], 3: [], 4: ["ssn"]}


def test_account_numbers_end_where_their_country_says(spark):
    # The account numbers are published examples; the texts around them are made up.
    plain, spaced, british = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    docs = [(f"{spaced} BIC COBADEFFXXX", [spaced]), (f"{plain} EUR 250", [plain]), (f"{spaced} {british} 7", [spaced, british]), (f"{plain}0", [])]
    found = spark.createDataFrame([(t,) for t, _ in docs], "text string").select("text", pii.personal_data("text").alias("s")).collect()
    assert {r.text: [r.text[s.start : s.end] for s in r.s if s.kind == "iban"] for r in found} == dict(docs)


def test_word_hashes_agree_with_words():
    docs = [*made_up(50, 6), None, "", "a" * 3_000_000, "End A end"]
    seen = {}
    chunks = list(texts.word_chunks(pa.array(docs), texts.word_table()))
    hashes = [h for c in chunks for h in np.split(c.hashes, c.bounds[1:-1])]
    for text, found in zip(docs, hashes, strict=True):
        words = [re.sub("[A-Z]+", lambda m: m.group().lower(), w) for w in WORD.findall(text or "")]
        assert len(words) == len(found)
        for word, value in zip(words, found.tolist(), strict=True):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_plain_language_model_score_is_exact_when_few_words_are_common(spark):
    docs = [(i, t) for i, t in enumerate(made_up(200, 7, vocabulary=[f"W{i * i % 97}" for i in range(60)]))] + [(None, None)]
    words = {i: [w.lower() for w in WORD.findall(t or "")] + [None] for i, t in docs}
    counts = collections.Counter(w for i, ws in words.items() if i is not None and i % 3 for w in ws)
    size = sum(counts.values()) + len(counts) + 1
    for most in (40, 1 << 20):
        for row in lm.language_scores(spark.createDataFrame(docs, "doc_id long, text string"), F.expr("doc_id % 3 != 0"), most).collect():
            own = words[row.doc_id]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), sum(counts.values()))
            assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / size) for w in own), rel_tol=1e-9)
            assert row.score <= 0


def test_language_model_score_follows_from_word_and_pair_counts(spark):
    docs = list(enumerate(made_up(300, 11, vocabulary=[f"w{i}" for i in range(400)])))
    words = {i: [None, *WORD.findall(t), None] for i, t in docs}
    learned = [ws for i, ws in words.items() if i % 3]
    single = collections.Counter(w for ws in learned for w in ws[1:])
    pairs = collections.Counter(p for ws in learned for p in zip(ws, ws[1:]))
    size, wrong = sum(single.values()), 0
    for row in lm.language_scores(spark.createDataFrame(docs, "doc_id long, text string"), F.expr("doc_id % 3 != 0")).collect():
        want = 0
        for before, word in zip(words[row.doc_id], words[row.doc_id][1:]):
            plain = max(single[word], 1) / (size + 1)
            after = pairs[before, word] / max(single[before], 1)
            want += math.log10(lm.PAIR_WEIGHT * after + (1 - lm.PAIR_WEIGHT) * plain if single[before] else plain)
        wrong += not math.isclose(row.score, want, rel_tol=0.01)
    # Counts up to 7 are exact, but a probe of the filter may find a pair that isn't there.
    assert wrong <= 15


def test_ascending_numbers_come_back():
    rng = np.random.default_rng(12)
    for size in (0, 1, 2, 7, 5_000):
        for bits in (1, 13, 40, 64):
            values = np.sort(rng.integers(0, (1 << bits) - 1, size, np.uint64, endpoint=True))
            assert (compact.from_ascending(compact.ascending(values)) == values).all()
            assert (compact.from_planes(compact.planes(values >> np.uint64(1))) == values >> np.uint64(1)).all()
    assert len(compact.ascending(np.arange(0, 1 << 32, 1 << 17, np.uint64))) < 2.6 * (1 << 15)


def test_frequency_filter_keeps_counts_within_a_level():
    grams = texts.mixed(np.arange(1, 20_001, dtype=np.uint64))
    counts = np.arange(20_000) % 5_000 + 1
    stored = lm.FrequencyFilter(grams[:10_000], counts[:10_000])
    ratio = stored.counts(grams[:10_000]) / counts[:10_000]
    assert (ratio > 0.7).all() and (ratio <= 1).mean() > 0.97
    assert (ratio[counts[:10_000] <= 8] == 1).mean() > 0.9
    assert (stored.counts(grams[10_000:]) == 0).mean() > 0.97


def test_rare_words_and_pairs_count_whatever_the_corpus_size(spark):
    docs = [(0, "rare pair"), (1, "pair rare"), (2, "new pair")] + [(3, "common words " * 40_000)]
    docs = spark.createDataFrame([*docs, (4, "rare pair")], "doc_id long, text string")
    for shard_bytes in (1 << 12, 1 << 24):
        score = {r.doc_id: r.score for r in lm.language_scores(docs, F.expr("doc_id in (3, 4)"), shard_bytes).collect()}
        assert score[0] > score[1] + 1 and score[0] > score[2] + 1


def test_rates_meet_the_targets(spark):
    docs = [(i, word * (1 + i % 7), lang) for i in range(300) for word, lang in [[("the of ", "en"), ("der und ", "de"), ("la de ", "fr")][i * i % 3]]]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    rows = mixing.mix(docs, docs.select("text", F.col("lang").alias("label")), {"en": 3.0, "de": 1.0}).collect()
    total = sum(r.rate * r.n_words for r in rows)
    for i, share in enumerate([0.75, 0.25]):
        assert abs(sum(r.rate * r.n_words * r.domains[i] for r in rows) / total - share) < 1e-3
    assert min(r.rate for r in rows) >= 0


def test_targets_out_of_reach_are_reported(spark):
    docs = spark.createDataFrame([(i, "the of") for i in range(50)], "doc_id long, text string")
    labelled = spark.createDataFrame([("the of", "en"), ("the of", "de")], "text string, label string")
    with pytest.warns(UserWarning, match="No rates reach"):
        rows = mixing.mix(docs, labelled, {"en": 3.0, "de": 1.0}).collect()
    # Every document is half of each, so no mix is closer than the corpus itself.
    assert all(abs(r.rate - 1) < 1e-3 for r in rows)


def test_every_trusted_document_counts(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.expr("if(id < 30000, 'good', 'bad')").alias("text"))
    ratio = sorted(rules.trusted_ratio(docs, docs.where("doc_id < 30000").union(docs.limit(10))))
    share = lambda part, whole: math.log((part + 1) / (whole + rules.BUCKETS))
    assert math.isclose(ratio[-1], share(30_000, 30_000) - share(30_000, 60_000))
    assert math.isclose(ratio[0], share(0, 30_000) - share(30_000, 60_000))


def test_text_statistics(spark):
    docs = [*made_up(200, 8), "a b c a b c", "x x x x", "a\na\n\n\na \na", "* # $%&|<>", "", None]
    for row in spark.createDataFrame([(t,) for t in docs], "text string").select("text", rules.text_statistics("text").alias("s")).collect():
        words, covered = WORD.findall(row.text or ""), set()
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            covered |= {i, i + 1, i + 2} if windows[window] > 1 else set()
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert tuple(row.s) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in row.text or ""), len(lines) - len(set(lines)), len(covered))


def test_prefix_counts_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    counter, model = tokens.PrefixCounter(content), SentencePieceProcessor(model_proto=content)
    for text in [*made_up(30, 9), "  a  b \n\n c", "\n", " ", "<s> </s> ▁▁a", "日本 語\r\n𝄞", "▁x", "unbelievablyinternationalisationwithoutanyspacesxxxxxxx" * 3]:
        running = counter.running(text)
        want = [len(model.encode(text[:n])) for n in range(len(text) + 1)]
        assert [counter.count_prefix(text, n, running) for n in range(len(text) + 1)] == want
        assert counter.count(text) == want[-1]
        for limit in (0, 1, 5, 20):
            assert counter.longest_prefix(text, limit, running) == max(n for n, tokens_ in enumerate(want) if tokens_ <= limit)


def test_url_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [
        ("http://A.net/x", link("good.test"), "net/", "block"), ("http://a.net?q=/", None, None, "block"), ("https://w.example.net/en/1#f", link("good.test"), "example.net/en/", "allow"),
        ("https://example.com/de/", None, "example.com/de/", "block"), ("x://myexample.com/de/", None, None, "allow"), ("http://b.org/fr/?a", link("good.test"), "org/fr/", "allow"),
        ("http://good.test", "", None, "allow"), ("http://fan.test/", link("a.net", "example.com"), None, "block"), (None, None, None, "allow"), ("a.net/x", None, None, "allow"),
    ]
    docs = spark.createDataFrame([(i, p[0], p[1]) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rows = urls.judge_urls(docs).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [p[2:] for p in pages]
    assert (rows[0].host, rows[0].path, rows[2].path, rows[8].host, rows[9].path) == ("a.net", "/x", "/en/1", "", "")


def test_a_path_rule_does_not_block_a_mostly_clean_host(spark):
    urls_ = ["https://a.example.com/de/1", *(f"https://a.example.com/en/{i}" for i in range(3)), *(f"https://b.example.com/de/{i}" for i in range(3)), "https://b.example.com/en/1"]
    pages = [(i, url, None) for i, url in enumerate(urls_)] + [(8, "http://fan.test/", '<a href="https://a.example.com/en/1">')]
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block", *["allow"] * 3, *["block"] * 4, "allow"]
