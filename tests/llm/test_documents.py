"""Document operators against plain Python on small made-up rows, with null, empty, repeated and long texts."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from signalforge.llm import class_model, contamination, language, packing, personal_data, resampling, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, row string, key string, spans string"
STORY = "the quick brown fox jumps over the lazy dog while seven grey wolves watch from a hill near the river"
#: Made up for the tests: no real person, card or phone is behind these.
PRIVATE = "mail a.b@ex-ample.org_x@c.de or 10.0.0.255 and 999.1.1.1, pay 4111 1111 1111 1111 or call +1 (201) 555-0100. é 💳 4111111111111111"
TEXTS = [None, "", " \n ", STORY, STORY, STORY.upper() + " today", PRIVATE, "7" * 5000, "!!! ???", "x" * 20000 + "@", "der schnelle braune Fuchs " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "de" if t and "der" in t else "en", "hot", "clash", "clash", "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, STORY, None, None, None, None, None)], SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_strict_spans_equal_plain_regular_expressions(docs):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def luhn(digits):
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def expected(text):
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text or "") if len(text or "") < 10000 else ():
                digits = re.sub(r"\D", "", m[0])
                if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                    yield f"{kind}:{m.start()}:{m.end()}"

    found = personal_data.personal_data(docs).select("doc_id", personal_data.listed(F.col("strict")))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert found.count() == docs.count()
    assert {i: s for i, s in found.collect()} == {i: ",".join(expected(t)) for i, t in texts.items()}


def test_typical_places_reveal_unseen_identifiers(spark):
    seeds = [(k, f"my card number: {n} thanks") for k, n in enumerate(["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "3530111333300000"])]
    docs = spark.createDataFrame([*seeds, (9, "my card number: 4111-XXXX-1112 thanks"), (10, "room 4111-XXXX-1113 is free")], "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.found] for r in personal_data.personal_data(docs).collect()}
    assert found[9] == ["4111-XXXX-1112"] and found[10] == []


def test_typical_places_reveal_numbers_written_in_groups(spark):
    # Made up for the test: no real phones or cards. The last four have no plus sign or a wrong check digit.
    phones = [f"please call +1 201 555 01{k}" for k in range(10, 40)]
    cards = [f"charge card {n}" for n in ["4111 1111 1111 1111", "5500 0055 5555 5559", "3400 0000 0000 009", "3000 0000 0000 04", "6011 0000 0000 0004", "3530 1113 3330 0000"]]
    asked = ["please call 201 555 0100 today", "please call (201) 555-0101.", "charge card 4111 1111 1111 1112", "please call 201.555.0102"]
    docs = spark.createDataFrame(list(enumerate(asked + phones + cards)), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [texts[k] for k in range(4)] == ["please call <PHONE> today", "please call <PHONE>.", "charge card <CARD>", "please call <PHONE>"]


def test_discovery_goes_on_until_nothing_new_is_found(spark):
    # Made up for the test. Each place becomes typical only once the value of the place before it is known.
    values = [(f"user{j}x{k}@site.org", j) for j in range(7) for k in range(6 + (j == 0))] + [(f"AB-{j}-77", j) for j in range(7)] + [(f"AB-{j}-77", j + 1) for j in range(6)]
    docs = spark.createDataFrame([(k, f"note {'abcdefg'[j]}: {v}") for k, (v, j) in enumerate(values)], "doc_id long, text string")
    found = {s.value for r in personal_data.personal_data(docs).collect() for s in r.found}
    assert found == {f"AB-{j}-77" for j in range(7)}


def test_many_matches_in_one_text_are_placed_and_masked(spark):
    # Made up for the test: none of these addresses exists.
    text = " ".join(f"é{k}. u{k}@site{k % 7}.org AB-{k}" for k in range(20000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert personal_data.personal_data(docs).select(personal_data.listed(F.col("strict"))).first()[0] == ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(email, text))
    assert personal_data.mask_personal_data(docs).first().text == re.sub(email, "<EMAIL>", text)


def test_spans_apart_equal_all_pairs(spark):
    some, others = ([(0, a, a + n, "", "") for a, n in zip(range(0, 900, step), itertools.cycle(sizes))] for step, sizes in [(3, (1, 2, 3)), (17, (1, 9, 2, 17))])
    row = spark.createDataFrame([(some, others)], f"some array<{personal_data.SPAN}>, others array<{personal_data.SPAN}>")
    expected = [s[1] for s in some if not any(s[1] < o[2] and o[1] < s[2] for o in others)]
    assert [s.start for s in row.select(personal_data.apart(F.col("some"), F.col("others"))).first()[0]] == expected


def test_identifiers_of_any_shape_are_found_whole(spark):
    # Made up for the test: the cards are no real ones, and the last number has a wrong check digit.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "3530111333300000", "6011111111111117", "5105105105105100", "4012888888881881", "371449635398431"]
    asked = ["charge card " + " ".join("4111111111111112"), "charge card " + "x" * 60 + "7"]
    docs = spark.createDataFrame(list(enumerate(asked + [f"charge card {c}" for c in cards])), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.found] for r in personal_data.personal_data(docs).collect()}
    assert [found[0], found[1]] == [[a[12:]] for a in asked]


def test_masking_keeps_rows_and_other_columns(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[6] == "mail <EMAIL><EMAIL> or <IP> and 999.1.1.1, pay <CARD> or call <PHONE>. é 💳 <CARD>"
    assert texts[3] == STORY and texts[0] is None


@pytest.mark.parametrize("at_once", [1 << 20, 1])
def test_passages_equal_a_scan_of_all_windows(spark, docs, monkeypatch, at_once):
    monkeypatch.setattr(contamination, "ITEM_BYTES_AT_ONCE", at_once)
    items = [(1, "Jumps over the lazy dog, while seven grey wolves watch from afar"), (2, "brown Fuchs"), (3, None), (4, STORY), (5, "Fuchs der")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(0, len(own) - 9) or bool(own)):
            windows[tuple(own[k : k + 10])].add(str(item))
    expected = []
    for row in docs.collect():
        own, hit, named = words(row.text), set(), set()
        for k in range(len(own)):
            for length in {len(w) for w in windows}:
                if ids := windows.get(tuple(own[k : k + length]) if k + length <= len(own) else None):
                    hit |= set(range(k, k + length))
                    named |= ids
        expected.append((row.doc_id, len(own), len(hit), sorted(named)))
    found = contamination.passage_hits(docs, spark.createDataFrame(items, "item_id long, text string"), found="hits")
    hits = found.select("doc_id", "hits.n_words", F.expr("aggregate(hits.spans, 0L, (n, s) -> n + s.end - s.start)"), "hits.items")
    assert rows_of(hits) == sorted(expected, key=str)


def test_near_duplicate_groups_equal_all_pairs(docs):
    def code(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    found = simhash.near_duplicate_groups(docs, "doc_id").select("doc_id", simhash.hex_code(F.col("code")), "component_id").collect()
    codes = [(r.doc_id, code(r.text)) for r in docs.collect()]
    group = {c: {c} for _, c in codes}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[a]:
                    group[c] = group[a]
    least = lambda c: min((i for i, other in codes if i is not None and other in group[c]), default=None)
    assert sorted(map(tuple, found), key=str) == sorted(((i, f"{c:016x}", least(c)) for i, c in codes), key=str)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})


def test_near_codes_in_a_dense_group_are_all_connected():
    import numpy as np

    random = np.random.default_rng(1)
    codes = np.unique(np.concatenate([np.uint64(2**40 + 5) ^ (np.uint64(1) << random.integers(0, 64, 60, dtype=np.uint64)), random.integers(0, 2**63, 3000, dtype=np.uint64)]))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    found = simhash.group_codes(codes, 2)
    assert len(set(found[near.any(axis=1) & (near.sum(axis=1) > 1)])) == 1
    assert (found[:, None] == found)[near].all()


def test_class_model_counts_and_base_score(docs):
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""]
    trains = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    rows = docs.collect()
    counts = Counter(w for r in rows if r.doc_id is not None and r.doc_id % 2 for w in tokens(r.text))
    total = sum(counts.values())
    whole = math.log10(total + 0.5 * (len(counts) + 1))
    found = {r.doc_id: r for r in class_model.log_likelihood(docs, trains).collect()}
    for r in rows:
        got, own = found[r.doc_id], tokens(r.text)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - whole for w in own))
        assert got.score < 0


def test_rare_words_get_the_class_of_their_own_neighbours(spark):
    rows = [(k, f"{('the', 'will')[k % 2]} w{k}ing {('is', 'them')[k % 2]}") for k in range(1000, 3000)]
    asked = [(1, "the w2990ing is"), (2, "the w2991ing is"), (3, "will w2991ing them"), (4, "will w2990ing them")]
    found = class_model.log_likelihood(spark.createDataFrame(rows + asked, "doc_id long, text string"), F.col("doc_id") >= 1000)
    score = {r.doc_id: r.score for r in found.where("doc_id < 1000").collect()}
    assert score[1] > score[2] + 0.5 and score[3] > score[4] + 0.5


def test_packing_round_trip_and_conflicts(docs):
    kept = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    packed = packing.pack(kept.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "even")), capacity=50).collect()
    texts, bins = defaultdict(list), defaultdict(list)
    for p in packed:
        texts[p.doc_id].append((p.piece, p.text))
        bins[p.shard, p.bin].append(p)
    assert {i: "".join(t for _, t in sorted(ps)) for i, ps in texts.items()} == {k: t for k, t in enumerate(TEXTS) if t and t.strip()}
    for own in bins.values():
        assert sum(p.tokens for p in own) <= 50
        assert sum(p.doc_id % 2 == 0 for p in own) <= 1 and len({p.doc_id for p in own} & {3, 4}) < 2


def test_copies_with_changed_words_are_packed_apart(spark):
    words = [f"word{k}" for k in range(200)]
    rows = [(k, " ".join([*words[: 20 * k + 10], f"changed{k}", *words[20 * k + 11 :]]), f"site{k}") for k in range(8)]
    others = [(k, " ".join(f"other{k}x{n}" for n in range(200)), f"site{k}") for k in range(8, 16)]
    packed = packing.pack(spark.createDataFrame(rows + others, "doc_id long, text string, source string")).collect()
    bins = Counter((p.shard, p.bin) for p in packed if p.doc_id < 8)
    assert len(packed) == 16 and max(bins.values()) == 1
    assert len({(p.shard, p.bin) for p in packed}) == 8


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([7, 6, 3, 3], [1, 2, 1, 0], [0, 0, 0, 0], 10) == [0, 1, 1, 0]


def test_language_and_rejection(spark, docs):
    train = spark.createDataFrame([(k, t, lang) for k in range(40) for t, lang in ((f"the dog and the house {k}", "en"), (f"der Hund und das Haus {k}", "de"))], "doc_id long, text string, lang string")
    model = language.fit_language_model(train)
    found = {r.doc_id: r.f for r in docs.select("doc_id", language.detected(F.col("text"), model).alias("f")).collect()}
    assert (found[3].language, found[10].language) == ("en", "de") and found[3].accepted
    assert [(found[k].language, found[k].accepted) for k in (0, 1, 7, 8)] == [("und", False)] * 4
    assert [model.classify(t)[0] for t in ("½ ²³ ①②", "12 + 3", "the ½")] == ["und", "und", "en"]
    assert not language.fit_language_model(train.where("false")).classify("the dog")[2]


def test_a_rare_language_is_learned_from_its_own_rows(spark):
    common = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the dog and the house "), F.col("id")).alias("text"), F.lit("en").alias("lang"))
    rare = spark.range(30_000, 30_012).select(F.col("id").alias("doc_id"), F.concat(F.lit("der Hund und das Haus "), F.col("id")).alias("text"), F.lit("de").alias("lang"))
    sample = language.sample_of_each(common.union(rare), "doc_id", "lang", 100)
    assert {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()} == {"en": 100, "de": 12}
    model = language.fit_language_model(common.union(rare), most=100)
    assert model.classify("der Hund und das Haus")[0] == "de" and model.classify("the dog and the house")[0] == "en"


def test_toxicity_finds_disguised_words_and_spares_exceptions(spark):
    toxic = [(k, f"you are such a clown and number {'abcdefgh'[k % 8] * (k // 8 + 2)}", 1) for k in range(80)]
    clean = [(k, f"you are such a friend and number {'abcdefgh'[k % 8] * (k // 8 + 2)}", 0) for k in range(80, 200)]
    rows = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert min(map(lexicon.score, ["such a clown", "CL0WN!!", "сl0wn"])) > 0.5
    assert max(map(lexicon.score, [None, "", "such a friend", "a clown fish", "!!!"])) < 0.5
    assert toxicity.fit_lexicon(rows.drop("toxic"), rows.where("false")).score("clown") < 0.5


def test_resampling_prefers_text_like_the_target(spark, docs):
    junk = spark.range(100, 300).select(F.col("id").alias("doc_id"), F.lit("zz qq zz qq zz qq zz qq").alias("text"))
    good = spark.range(300, 500).select(F.col("id").alias("doc_id"), F.lit(STORY).alias("text"))
    found = resampling.resample(junk.union(good).union(docs.select("doc_id", "text")), good)
    assert found.count() == 400 + docs.count()
    assert found.where("selected").count() == round((400 + docs.count()) / 2)
    assert found.where("selected and doc_id between 100 and 299").count() < 15
    ranked = found.orderBy(F.desc("priority")).limit(found.where("selected").count())
    assert ranked.where("not selected").count() == 0


def test_empty_tables(docs):
    none = docs.where("false")
    assert personal_data.personal_data(none).count() == simhash.near_duplicate_groups(none, "doc_id").count() == packing.pack(none).count() == 0
    assert class_model.log_likelihood(none, F.lit(True)).count() == resampling.resample(none, none).count() == 0
    assert contamination.passage_hits(none, none, item_id="doc_id").count() == 0


def test_digest_of_no_spans_is_that_of_the_empty_text(docs):
    digest = docs.where("doc_id = 3").select(F.sha2(personal_data.listed(personal_data.strict_spans(F.col("text"))), 256)).first()[0]
    assert digest == hashlib.sha256(b"").hexdigest()


def test_what_a_language_model_learns_from_is_sent_packed():
    shares = language.subword_shares("the dog and the cat")
    packed, back = language.packed_shares(shares), np.zeros(language.BUCKETS, np.float32)
    language.unpack_shares(packed, back)
    assert np.array_equal(back, shares) and len(packed) <= 6 * len("the dog and the cat ")
