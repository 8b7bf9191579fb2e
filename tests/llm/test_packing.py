"""Sequence packing: searches against full enumeration, token ids against the vocabulary's own library."""

import os
import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from fundlake.llm import packing
from fundlake.llm.bin_completion import best_fit, complete_bins, lower_bound, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    size, rest = sizes[0], sizes[1:]
    tried = [fewest_bins(rest, capacity, (*rooms[:i], r - size, *rooms[i + 1 :])) for i, r in enumerate(rooms) if r >= size]
    return min([fewest_bins(rest, capacity, (*rooms, capacity - size)), *tried])


def test_search_finds_the_fewest_bins():
    draw = random.Random(2)
    for _ in range(40):
        sizes = [draw.randrange(1, 21) for _ in range(draw.randrange(1, 8))]
        best = fewest_bins(sizes, 20)
        packed = pack(Counter(sizes), 20)
        assert Counter(s for f in packed.elements() for s in f) == Counter(sizes) and max(map(sum, packed)) <= 20
        assert lower_bound(Counter(sizes), 20) <= best == packed.total()
        assert len(complete_bins(sizes, best, 20)) <= best and complete_bins(sizes, best - 1, 20) is None


def test_completion_beats_best_fit_and_takes_huge_counts():
    draw = random.Random(1)
    counts = Counter(draw.randrange(1, 1025) for _ in range(30_000))
    packed, bound = pack(counts, 1024), lower_bound(counts, 1024)
    assert packed.total() < best_fit(counts, 1024).total() and packed.total() <= 1.002 * bound
    many = pack({size: n * 10**9 for size, n in counts.items()}, 1024)
    assert Counter({s: n for s, n in counts.items()}) == Counter({s: sum(f.count(s) * n for f, n in many.items()) // 10**9 for s in counts})
    assert pack({}, 1024).total() == 0


def test_sequences_hold_every_token_once(spark):
    texts = [None, "", "a", "word " * 70, "É ñ 漢字 🙂 don't\n\n  12345", " " * 5000 + "x", "a" * 3000, "<|endoftext|> ok", "\x00\x1f 　 z", *[f"copy of {i % 3} text" * (i % 9) for i in range(60)]]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    placed = packing.pack_documents(docs, VOCABULARY, capacity=32).cache()
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    expected = Counter((i // 2, (*library.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in enumerate(texts))
    rows = placed.collect()
    whole = Counter()
    for doc in {r.doc_id for r in rows}:
        own = [r for r in rows if r.doc_id == doc]
        for first in (r for r in own if r.piece == 0):
            whole[(doc, len(first.token_ids))] += 1
    assert whole == Counter((doc, (len(ids) - 1) % 32 + 1) for doc, ids in expected.elements())
    assert Counter(i for r in rows for i in r.token_ids) == Counter(i for _, ids in expected.elements() for i in ids)
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.token_ids))
    joined = {}
    for sequence, parts in by_sequence.items():
        joined[sequence] = []
        for offset, ids in sorted(parts):
            assert offset == len(joined[sequence])
            joined[sequence] += ids
        assert len(joined[sequence]) <= 32
    assert {r.sequence_id: r.token_ids for r in packing.sequences(placed).collect()} == joined
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
