"""Tokens, spelling variants and phrases against plain Python on small made-up rows, odd ones included."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from signalforge.llm import phrases, subwords, variants

STORY = "Seven grey wolves watch the river. The grey wolves watch; the River wolfs watch, the grey wolvs sleep é Été"
SPECIAL = "a<|endoftext|>b <|STARTOFTEXT|>'s don't\x1c½\xa0x"
TEXTS = [None, "", " \n\t ", STORY, STORY, STORY.upper(), SPECIAL, "grey wolves watch " * 40, "x" * 5000 + "@", "ab" * 3000, "💳é̈ ΑΣ 'S"]
#: Columns with the names that the operators give their own.
SCHEMA = "text string, lang string, word string, phrase string, n long, signature string, form string, bucket long"


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(t, [None, "en", "fr"][k % 3], "clash", "clash", k, "clash", "clash", k) for k, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.read_vocabulary()


def test_tokens_equal_the_library_and_come_back_as_text(texts, vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], subwords.VOCABULARY_FILE))
    encoded = subwords.with_tokens(texts, vocabulary, back="written")
    assert encoded.columns == [*texts.columns, "ids", "written"]
    found = subwords.with_text(encoded, vocabulary, into="plain").collect()
    expected = {t: library.encode(t or "", add_special_tokens=False).ids for t in TEXTS}
    assert len(found) == len(TEXTS) and all(r.ids == expected[r.text] for r in found)
    assert all(r.written == library.decode(r.ids, skip_special_tokens=False) for r in found)
    story = next(r.plain for r in found if r.text == STORY)
    assert re.sub(r"\W", "", story) == re.sub(r"\W", "", STORY.lower())


def test_tokens_are_final_within_the_lookahead(vocabulary):
    encoder, rng = subwords.Encoder(vocabulary.sent), random.Random(5)
    for letters in ("ab", "inertha", "aah", "thequickbrownfx"):
        symbols = [encoder.ids[rng.choice(letters)] for _ in range(4000)]
        assert list(encoder.merges.stream(iter(symbols))) == encoder.merges.merge(symbols)
    decoder = subwords.Decoder(vocabulary.sent, written=False)
    ids = encoder.encode("💳 né")
    parts = list(decoder.stream(ids))
    assert "".join(parts) == "💳 né " and len(parts) == len(ids) + 1


def test_merges_out_of_order_are_refused():
    ids = {t: k for k, t in enumerate(["a", "b", "c", "ab", "bc", "abc"])}
    assert subwords.MergeList([("b", "c"), ("a", "bc")], ids).merge([0, 1, 2, 0]) == [5, 0]
    with pytest.raises(ValueError):
        subwords.MergeList([("b", "c"), ("a", "bc"), ("a", "b"), ("ab", "c")], ids)


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] or len(a) == len(b) and a[k + 1 :] == b[k + 1 :])


def test_spelling_variants_equal_all_pairs(spark, texts):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice([3, 4, 5, 6, 9]))) for _ in range(400)]
    chain = " ".join(["wolverine"] * 200 + ["wolverin"] * 15 + ["wolvern"])
    more = spark.createDataFrame([(" ".join(words),), (chain,), (chain.upper(),)], "text string")
    found = variants.spelling_variants(texts.select("text").unionByName(more), min_length=3, min_count=1).collect()
    low = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    n = Counter(w for t in [*TEXTS, " ".join(words), chain, chain] for w in re.findall("[a-zÀ-ÿ]{3,}", low(t)))
    near = {w: sorted((o for o in n if one_letter_apart(w, o)), key=lambda o: (-n[o], o)) for w in n}
    form = {w: o[0] for w, o in near.items() if o and n[o[0]] >= 10 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert sorted(map(tuple, found), key=str) == sorted(((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n), key=str)
    assert root("wolvern") == "wolverine" and variants.spelling_variants(texts.limit(0)).count() == 0


def test_near_words_share_a_signature():
    rng = random.Random(9)
    for _ in range(3000):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(3, 15)))
        at = rng.randrange(len(word))
        for other in (word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + rng.choice("abz") + word[at + 1 :]):
            assert len(other) < 3 or set(variants.signatures(word)) & set(variants.signatures(other))


@pytest.mark.parametrize("bytes_at_once", [1 << 24, 1])
def test_phrases_equal_a_count_of_all(texts, monkeypatch, bytes_at_once):
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", bytes_at_once)
    count, total = defaultdict(Counter), Counter()
    for k, text in enumerate(TEXTS):
        lang = ["und", "en", "fr"][k % 3]
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    expected = []
    for lang, n in count.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= 3}
        covered = {p[i : i + size] for p, a in often.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if 100 * a >= 80 * n[p[i : i + size]]}
        rows = []
        for p, a in often.items():
            score, _, left, right = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            rows += [] if p in covered else [(-score, -a, " ".join(p), left, right)]
        expected += [(lang, k + 1, p, -a, left, right, total[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(rows)[:5])]
    found = phrases.collocations(texts, min_count=3, most=5)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert phrases.collocations(texts.limit(0)).count() == 0


def test_a_pair_is_sorted_once_however_many_texts_have_it(spark, monkeypatch):
    sent, count = [], phrases.count_phrases
    monkeypatch.setattr(phrases, "count_phrases", lambda rows, *more: sent.extend(rows.collect()) or count(rows, *more))
    texts = spark.createDataFrame([("Grey wolves.", "en")] * 40, "text string, lang string").repartition(8)
    assert list(map(tuple, phrases.collocations(texts).collect())) == [("en", 1, "grey wolves", 40, 40, 40, 80, 1_000_000)]
    assert [(bytes(row.phrase), row.n) for row in sent] == [(b"grey wolves", 40)]


def test_phrases_of_words_with_the_same_code_are_counted_apart(spark):
    seen, seed = {}, xxhash.xxh32_intdigest("en")
    alike = next((seen[code], word) for word in map(str, range(10**6)) if seen.setdefault(code := xxhash.xxh32_intdigest(word, seed), word) != word)
    assert len(set(phrases.Words("en", [" ".join(alike).encode()]).codes()[2:])) == 1
    one, other = alike
    texts = spark.createDataFrame([(t, "en") for t in [f"{one} wolves"] * 5 + [f"{other} wolves"] * 4 + [f"grey {other}"] * 3 + [f"grey {one}"] * 2], "text string, lang string")
    found = phrases.collocations(texts, min_count=3).collect()
    assert sorted((r.phrase, r.a, r.l, r.r) for r in found) == sorted([(f"{one} wolves", 5, 7, 9), (f"{other} wolves", 4, 7, 9), (f"grey {other}", 3, 5, 7)])
