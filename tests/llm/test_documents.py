"""Toxicity, quality, leaks, secrets and the whole pipeline on small rows that the tests make up."""

import os
import random

import numpy as np
import pytest

from cadence.llm import decontamination, quality, secrets, toxicity

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("aeioulnrst", k=RNG.randint(2, 8))) for _ in range(400)]
BAD = ["grumbo", "snorfle", "blargit"]  # made-up insults
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(words=60):
    return " ".join(RNG.choices(WORDS, k=words))


def table(spark, texts, start=0):
    return spark.createDataFrame([(i, t, "xx", "a/b", len(t or "")) for i, t in enumerate(texts, start)], DOCS)


def test_toxic_texts_are_found_and_others_left(spark):
    texts = [f"{prose()} {RNG.choice(BAD)}{RNG.choice(['', 's', 'ing'])}, {prose(5)}" if i % 4 == 0 else prose() for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(None, 1, 1), (5000, None, None)],
                                   "doc_id long, quality int, toxic int")
    docs = table(spark, [*texts, None, "", "word " * 50_000])
    chain = toxicity.train(docs, labels)
    found = {r.doc_id: r.toxic for r in toxicity.score_documents(docs, chain).collect()}
    assert len(found) == 403
    held_out = [found[i] == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(held_out) > 0.97 and not found[400] and not found[401] and not found[402]
    kept = toxicity.without_toxic(docs, chain)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, t in found.items() if not t}
    assert not any(r.toxic for r in toxicity.score_documents(docs, toxicity.train(docs, labels.limit(0))).collect())


def test_later_models_see_earlier_probabilities():
    documents = [np.unique(np.array(RNG.sample(range(50), 10), "<i4")) for _ in range(200)]
    first = np.array([3 in d for d in documents], float)
    chain = toxicity.fit_chain(documents, {"a": first, "b": first})
    assert [len(link.weights) - len(link.features) for link in chain] == [1, 2] and chain[1].weights[-2] > 0


def test_gibberish_is_less_expected_than_trusted_prose(spark):
    texts = [prose() for _ in range(80)] + ["".join(RNG.choices("QXZ%#&", k=300)) for _ in range(5)] + [None, ""]
    judged = {r.doc_id: r for r in quality.judge(table(spark, texts), spark.range(60).toDF("doc_id")).collect()}
    assert len(judged) == 87 and all(judged[i].keep for i in range(80)) and not any(judged[i].keep for i in range(80, 87))
    assert judged[85].perplexity is None


def test_quality_keeps_rows_that_share_an_id_but_not_a_language(spark):
    rows = [(1, "one text", "en", None, 8), (1, "ein Text", "de", None, 8), (None, "no id", None, None, 5), (None, None, "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = quality.judge(docs, spark.range(3).toDF("doc_id")).collect()
    assert sorted(((r.doc_id, r.lang) for r in found), key=str) == sorted(((r[0], r[2]) for r in rows), key=str)


def test_chunks_of_a_block_give_the_same_perplexities(spark, monkeypatch):
    docs = table(spark, [prose(RNG.randint(0, 80)) for _ in range(60)] + [None, "x" * 5000])
    trusted = spark.range(30).toDF("doc_id")
    whole = sorted(map(tuple, quality.perplexities(docs, trusted).collect()))
    texts = docs.select("text").toArrow().column(0)
    want = [np.concatenate(part) for part in zip(*quality.character_ngrams(texts), strict=True)]
    monkeypatch.setattr(quality, "CHUNK_CHARS", 700)
    parts = list(quality.character_ngrams(texts))
    assert len(parts) > 5 and all(np.array_equal(np.concatenate(p), w) for p, w in zip(zip(*parts, strict=True), want, strict=True))
    assert len(whole) == 62


def test_interpolated_probabilities_sum_to_one(spark):
    text = "abracadabra abacus"
    codes = [0, 0, 0, *map(ord, text)]
    grams = [int.from_bytes(b"".join(c.to_bytes(2, "big") for c in codes[i:i + 4])) for i in range(len(text))]
    contexts, letters = {g >> 16 for g in grams}, {g & 0xFFFF for g in grams} | {ord("z")}
    rows = [((c << 16) | x, grams.count((c << 16) | x)) for c in contexts for x in letters]
    found = quality.probabilities(spark.createDataFrame(rows, "gram long, n long")).collect()
    for context in contexts:
        assert sum(r.p for r in found if r.gram >> 16 == context) == pytest.approx(1)


def plain_alignment(a, b):
    best, score = 0, {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            score[i, j] = max(0, score.get((i - 1, j - 1), 0) + (2 if x == y else -1), score.get((i - 1, j), 0) - 1, score.get((i, j - 1), 0) - 1)
            best = max(best, score[i, j])
    return best


def test_alignment_matches_the_full_table():
    for _ in range(60):
        a, b = (np.array(RNG.choices(range(1, 6), k=RNG.randint(1, 25))) for _ in range(2))
        assert decontamination.align(a, b) == plain_alignment(a.tolist(), b.tolist())


def test_copied_and_edited_items_are_leaks(spark, monkeypatch):
    items = [prose(40) for _ in range(4)]
    edited = items[1].split()
    edited[7:9] = ["new"]
    edited[20], edited[33] = "other", "words"
    texts = [f"{prose()} {items[0].upper()}. {prose()}", f"{prose()} {' '.join(edited)} {prose()}", prose(300), items[2][:40], None, "", items[0]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "the"), (0, items[0])], "item_id long, text string")
    for size in (decontamination.SLICE_CHARS, 500):
        monkeypatch.setattr(decontamination, "SLICE_CHARS", size)
        found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
        assert found == {(0, 0), (1, 1), (6, 0)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(table(spark, texts), benchmark).collect()) == [2, 3, 4, 5]
    assert decontamination.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("whole_copies", [0, 3])
def test_items_with_every_fifth_word_replaced_are_leaks(spark, whole_copies):
    item = prose(60)
    edited = " ".join("replaced" if i % 5 == 4 else word for i, word in enumerate(item.split()))
    texts = [f"{prose()} {edited} {prose()}", prose(300), *[f"{prose()} {item}"] * whole_copies]
    found = decontamination.find_leaks(table(spark, texts), spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {0, *range(2, len(texts))}
    assert next(r.score for r in found if r.doc_id == 0) == pytest.approx(0.7, abs=0.02)


def test_punctuation_between_words_hides_no_item(spark):
    item = " = ".join(prose(20).split())
    found = decontamination.find_leaks(table(spark, [f"{prose()} {item}"]), spark.createDataFrame([(0, item)], "item_id long, text string"))
    assert [r.score for r in found.collect()] == [1]


def test_long_items_are_found_across_passages_and_short_ones_whole(spark):
    long, short = prose(500), "aa bb cc dd ee"
    texts = [f"{prose(80)} {' '.join(long.split()[at:at + 110])} {prose(80)}" for at in (0, 145, 390)]
    texts += [f"{prose()} {short}. {prose()}", f"{prose()} aa bb cc dd {prose()}"]
    benchmark = spark.createDataFrame([(0, long), (1, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 0), (2, 0), (3, 1)}


def made_up_secret():
    """A random string in the form of an access key; it opens nothing."""
    return "AKIA" + "".join(RNG.choices("ABCDEFGHJKLMNPQRSTUVWXYZ234567", k=15)) + "7"


def test_secrets_are_masked_and_other_numbers_kept(spark):
    keys = [made_up_secret() for _ in range(60)]
    cards = ["".join(RNG.choices("0123456789", k=16)) for _ in range(60)]
    texts = [f"{prose(9)} {k} {prose(5)} {c} end" for k, c in zip(keys, cards, strict=True)] + [None, "", "plain"]
    docs = table(spark, texts)
    forest = secrets.default_forest(docs.where("doc_id < 40"))
    assert {(r.doc_id, r.value) for r in secrets.find_secrets(docs, forest).collect()} == set(enumerate(keys))
    clean = {r.doc_id: r for r in secrets.without_secrets(docs, forest).collect()}
    for i, text in enumerate(texts):
        want = text.replace(keys[i], secrets.MASK) if i < 60 else text
        assert clean[i].text == want and clean[i].n_chars == len(want or "")
    assert secrets.find_secrets(docs, secrets.default_forest(docs.limit(0))).count() == 0


#: Made-up credentials that open nothing: the text around them, and the value.
CREDENTIALS = [
    ('password = "{}" ', "Tr0ub4dor&3"), ("password={} ", "letmein"), ("DB_PASS: '{}'\n", "a b, c"), ('{{"api_key": "{}"}}', "q7!"),
    ("db://user:{}@host/base ", "hunter"), ("amqp://u:{}@10.0.0.1 ", "p@ss:w0rd"), ("https://x.org/a?v=1&token={}&b=2 ", "0123456789abcdef"),
    ("Server=s;Password={};User=u ", "x;y&z"), ("secret_key = '{}'", "123456789012"), ('"{{\\"pwd\\": \\"{}\\"}}"', "ab/cd")]


def test_credentials_of_any_form_are_masked(spark):
    texts = [f"{prose(9)} {around.format(value)} {prose(5)}" for around, value in CREDENTIALS]
    docs = table(spark, texts + [f"{prose(9)} {RNG.randrange(10 ** 15, 10 ** 16)} a{i}bcdefghijk@x.org" for i in range(40)])
    found = secrets.find_secrets(docs, secrets.default_forest(docs)).collect()
    assert {(r.doc_id, r.value) for r in found} == {(i, value) for i, (_, value) in enumerate(CREDENTIALS)}


@pytest.mark.parametrize("text", [
    "password = None", "token: str", "secret=${SECRET}", 'auth = os.environ["AUTH"]', "password = read_password()", "http://host:8080/a@b",
    "compass: north", "mail me@x.org", "password: ", "token = '***'"])
def test_what_is_no_value_is_no_candidate(text):
    assert not list(secrets.candidates(text))


def test_different_texts_without_an_id_or_with_the_same_one_stay(spark):
    import corpus_pipeline

    texts = [prose(80) for _ in range(6)]
    rows = [(i, t, "xx", "a/b", len(t), "x") for i, t in zip([None, None, None, 7, 7, 8, 5, None], [*texts, texts[5], texts[0]], strict=True)]
    docs = spark.createDataFrame(rows, f"{DOCS}, row_0 string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.row_0 for r in kept.collect()} == {"x"}
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        zip([None, None, None, 7, 7, 5], texts, strict=True), key=str)


def test_pipeline_stages_keep_the_columns(spark, data_dirs):
    import corpus_pipeline

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{data_dirs}/sf0.001/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_dirs}/sf0.001")
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids < {r.doc_id for r in docs.select("doc_id").collect()} and len(ids) > 0.6 * docs.count()
