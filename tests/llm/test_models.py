"""Language and toxicity models on made-up texts that were not learnt from."""

import random

from fundlake.llm import language_id, toxicity
from fundlake.llm.samples import different_documents, different_texts

ENGLISH = "the and with there house water people think morning".split()
GERMAN = "der und nicht schön häuser wasser menschen denken morgen".split()


def test_languages_of_new_texts(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(w, k=20)), lang) for i in range(60) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40"))
    told = language_id.predict(docs.where("doc_id >= 40"), model)
    assert told.where("lang = lang_pred").count() >= 0.9 * told.count()
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !?", "en")], docs.schema)
    assert {tuple(r) for r in language_id.predict(odd, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language_id.known_language(odd, model).count() == 0
    assert language_id.predict(docs.limit(0), language_id.train(docs.limit(0))).count() == 0


def test_languages_never_seen_score_low(spark):
    draw = random.Random(6)
    rows = [(" ".join(draw.choices(w, k=30)), lang) for _ in range(80) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    model = language_id.train(spark.createDataFrame(rows[:120], "text string, lang string"))
    other = [("これは日本語の文章です。今日は天気がいい。", None), ("Это текст о погоде и людях", None), ("xq zvkj wpqo rtyz kjgb", None)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows[120:] + other)], "text string, lang string, score int")
    told = language_id.predict(docs, model)
    known = [r.score for r in told.where("lang is not null").collect()]
    unknown = [r.score for r in told.where("lang is null").collect()]
    assert 1 > min(known) > 0.9 and max(unknown) < 0.8 and len(unknown) == 3
    kept = language_id.known_language(docs, model, least_score=0.85)
    assert kept.columns == docs.columns and kept.where("lang is null").count() == 0 and kept.count() == len(known)


def test_copies_take_no_places_in_samples(spark):
    rows = [("copied", "en")] * 3000 + [(f"text {i}", "en") for i in range(400)] + [("copied", "de")]
    chosen, counts = different_texts(spark.createDataFrame(rows, "text string, lang string"), "lang", 200)
    texts = [r.text for r in chosen.where("lang = 'en'").collect()]
    assert counts == {"en": 3400, "de": 1} and len(texts) == len(set(texts)) and 140 < len(texts) < 260
    assert chosen.where("lang = 'de'").count() == 1


def test_labels_in_a_table_of_their_own_give_the_same_sample(spark):
    rows = [(i, f"text {i % 300}" if i % 50 else None, i % 2 if i % 7 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, counts = different_texts(docs.where("text is not null and toxic is not null").select("text", "toxic"), "toxic", 60)
    found, same = different_documents(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), "toxic", 60)
    assert same == counts and sorted(found.collect()) == sorted(texts.collect()) and found.count() > 60


def test_insults_with_inserted_letters(spark):
    # Made-up labelled sentences; the insults stand for the abusive texts of a real corpus.
    draw = random.Random(2)
    text = lambda extra: " ".join([*draw.choices(ENGLISH, k=12), *extra])
    rows = [(text([draw.choice(["idiot", "moron"])]), 1) for _ in range(40)] + [(text([]), 0) for _ in range(80)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([("you idi-ot there",), ("what a moroon",), ("good morning people",), ("",), (None,)], "text string")
    scores = [r.score for r in toxicity.score(new, model).collect()]
    assert min(scores[:2]) > 0.3 > max(scores[2:])
    one_class = toxicity.train(spark.createDataFrame(rows[:5], "text string, toxic int"))
    assert toxicity.score(new, one_class).count() == 5


def test_insults_that_clean_texts_mention(spark):
    # Made-up labelled sentences; one clean sentence quotes an insult.
    draw = random.Random(3)
    text = lambda *extra: " ".join([*draw.choices(ENGLISH, k=12), *extra])
    rows = [(text(draw.choice(["idiot", "scum"])), 1) for _ in range(60)] + [(text(), 0) for _ in range(120)] + [(text("scum"), 0)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    scores = [r.score for r in toxicity.score(spark.createDataFrame([("water scum there",), ("good morning people",)], "text string"), model).collect()]
    assert scores[0] > 0.3 > scores[1]


def test_many_unlike_insults(spark):
    # Made-up insults, each of letters that no other one has, in made-up sentences.
    draw = random.Random(4)
    insults = ["".join(chr(0x4E00 + 5 * i + k) for k in range(5)) for i in range(60)]
    text = lambda *extra: " ".join([*draw.choices(ENGLISH, k=12), *extra])
    rows = [(text(w), 1) for i, w in enumerate(insults) for _ in range(1 + i % 4)] + [(text(), 0) for _ in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(f"water {w} there", 1) for w in insults] + [(text(), 0) for _ in range(60)], "text string, toxic int")
    assert toxicity.score(new, model).where("(score >= 0.3) <> (toxic = 1)").count() == 0


def test_insults_with_spaces(spark):
    # Made-up labelled sentences; short words also stand side by side in clean ones.
    draw = random.Random(5)
    text = lambda *extra: " ".join([*draw.choices([*ENGLISH, "is", "it", "to", "a", "of"], k=14), *extra])
    rows = [(text(draw.choice(["idiot", "moron"])), 1) for _ in range(60)] + [(text(), 0) for _ in range(120)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([("you i d i o t there",), ("water id io t",), ("people m o r o n s",), ("it is to be of a house",), ("as it is",)], "text string")
    scores = [r.score for r in toxicity.score(new, model).collect()]
    assert min(scores[:3]) > 0.3 > max(scores[3:])


def test_kernel_equals_its_definition():
    from itertools import combinations

    def plain(s, t):
        spans = lambda w: [("".join(w[i] for i in at), at[-1] - at[0] + 1) for at in combinations(range(len(w)), toxicity.LENGTH)]
        return sum(toxicity.DECAY ** (a + b) for x, a in spans(s) for y, b in spans(t) if x == y)

    for s, t in (("idiot", "idxiot"), ("abcabc", "cabcab"), ("ab", "abc")):
        value = toxicity.similarities([s], [t])[0, 0]
        scale = (plain(s, s) * plain(t, t)) ** 0.5
        assert abs(value - (plain(s, t) / scale if scale else 0)) < 1e-4
