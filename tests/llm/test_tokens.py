"""Token counts, and encoding with its exact round trip."""

import os
import random
import tracemalloc

import numpy as np
from sentencepiece import SentencePieceProcessor

from fundlake.llm.piece_encoding import Encoder, crossings, decode, encode
from fundlake.llm.pieces import LONG_WORD, SPACE, Remembered, ScoreTrie, Vocabulary
from fundlake.llm.token_counts import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello  world\n\tagain", "", None, " ", "日本語 ☃ <s></s>", "a" * 500, "%%% the theory of everything " * 60, "▁ x"]


def test_model_trie_and_plain_search_segment_alike():
    vocabulary, draw = Vocabulary.load(MODEL), random.Random(4)
    model, trie, encoder = SentencePieceProcessor(model_proto=vocabulary.model), ScoreTrie(vocabulary), Encoder(vocabulary)
    mixed = ["".join(draw.choices("aeinrst thon\n日é☃", k=400)) for _ in range(50)]
    for text in [*filter(None, TEXTS), *mixed]:
        escaped = SPACE + text.replace(" ", SPACE)
        by_word = [i for word in vocabulary.units.findall(escaped) for i in trie.segment(word)]
        assert model.encode(text) == encoder.segment(escaped) == by_word


def test_crossings_follow_the_best_path():
    draw = random.Random(1)
    matrices = [np.array([[draw.random() for _ in range(3)] for _ in range(3)]) for _ in range(5)]
    best = max(np.ndindex(*[3] * 4), key=lambda at: sum(m[a, b] for m, a, b in zip(matrices, (0, *at), (*at, 0))))
    assert crossings(matrices) == [0, *best, 0]


def test_round_trip_in_chunks_of_any_size(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "key long, text string, row string")
    counts = {r.doc_id: r.n_tokens for r in token_counts(docs.withColumnRenamed("key", "doc_id"), MODEL).collect()}
    for chunk in (40, 1 << 16):
        rows = decode(encode(docs, MODEL, chunk), MODEL).collect()
        if chunk > 40:
            assert {r.key: len(r.token_ids or []) for r in rows} == counts
        # A text with the space mark itself comes back with a space, as the format has no escape for it.
        assert {r.key: r.decoded for r in rows} == {i: t and t.replace(SPACE, " ") for i, t in enumerate(TEXTS)}
    assert encode(docs.limit(0), MODEL).count() == 0


def test_long_words_are_counted_in_bounded_memory():
    vocabulary, draw = Vocabulary.load(MODEL), random.Random(2)
    trie = ScoreTrie(vocabulary)
    word = "".join(draw.choices("abcdetion日☃", k=3 * LONG_WORD))
    assert trie.count(word) == len(trie.segment(word)) == len(Encoder(vocabulary).segment(word))
    nodes = len(trie.best)
    tracemalloc.start()
    assert trie.count("QUJD" * 250_000) > 100_000
    assert len(trie.best) == nodes and tracemalloc.get_traced_memory()[1] < 10 << 20
    tracemalloc.stop()


def test_what_is_remembered_is_bounded_by_size():
    computed = []
    known = Remembered(lambda word: computed.append(word) or len(word), max_bytes=30_000)
    for i in range(5000):
        assert known[f"word {i % 40}"] == len(f"word {i % 40}") and known[f"rare {i}"] == len(f"rare {i}")
    assert len(known) + len(known.older) < 250 and sum(w.startswith("word") for w in computed) == 40
    assert known["x" * 2000] == 2000 and "x" * 2000 not in known
