"""Near-duplicate groups and repeated passages against brute force."""

import random
import re
from itertools import combinations

from fundlake.llm.repeated_passages import repeated_passages, without_repeats
from fundlake.llm.shingle_join import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, set_id string, n long"


def made_up_texts(seed=3):
    """Invented texts: originals, copies with a few changes, short ones, and odd ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([4, 9, 12, 70, 160]))
        texts.append(" ".join(base))
        for changes in (0, 1, 1, 2, 3):
            other = list(base)
            for _ in range(changes):
                other[draw.randrange(len(other))] = draw.choice(words)
            texts.append("\n ".join(other).upper() if changes == 2 else " ".join(other))
    passage = " ".join(draw.choices(words, k=60))
    texts += [f"{' '.join(draw.choices(words, k=30))} {passage} {' '.join(draw.choices(words, k=30))}" for _ in range(4)]
    return texts + [None, "", " \n", "one", "one", "ONE", "a b c d e", "x " * 300]


def shingles(text):
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(root.copy(), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_groups_of_odd_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "", 1), (1, "a b", "", 1), (None, "a b", "", 1), (None, None, None, None)], DOCS)
    assert sorted(near_duplicates(docs).collect(), key=str) == [(1, 1, 1), (1, 1, 1), (None, 0, None), (None, 1, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_passages_equal_all_windows(spark):
    texts, length = made_up_texts(5), 50
    words = [WORD.findall(t or "") for t in texts]
    places = {}
    for i, w in enumerate(words):
        for at in range(len(w) - length + 1):
            places.setdefault(tuple(w[at : at + length]), []).append((i, at))
    repeated, surplus = {}, {}
    for found in places.values():
        for k, (i, at) in enumerate(found if len(found) > 1 else []):
            repeated.setdefault(i, set()).update(range(at, at + length))
            surplus.setdefault(i, set()).update(range(at, at + length) if k else ())
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    covered = lambda spans: {w for s in spans for w in range(s.first_word, s.first_word + s.n_words)}
    rows = repeated_passages(docs).collect()
    assert {r.doc_id: covered(r.repeated) for r in rows} == repeated
    assert {r.doc_id: covered(r.surplus) for r in rows} == surplus
    left = {r.doc_id: WORD.findall(r.text or "") for r in without_repeats(docs).collect()}
    kept = {i: [x for at, x in enumerate(w) if at not in surplus.get(i, ())] for i, w in enumerate(words)}
    assert left == {i: w for i, w in kept.items() if w or not surplus.get(i)}
    assert repeated_passages(docs.limit(0)).count() == 0
