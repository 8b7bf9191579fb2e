"""Vocabularies of SentencePiece models, with a score for each piece.

A model trained as unigram brings log-probabilities. A model trained by merging pairs
only ranks its pieces; they get the log-probabilities that Zipf's law gives the ranks,
so that both kinds are segmented in the same way: the pieces whose scores add up highest.
Those scores are multiples of ``GRAIN``, which add up exactly in any order and precision.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from dataclasses import dataclass, field

from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
NEVER = -math.inf
LONG_WORD = 1000
GRAIN = 1 / 32


@dataclass(frozen=True)
class Vocabulary:
    """What segmentation needs of a model; small enough (a few MB) to go to every task.

    ``model`` is the model itself, as one that segments by these scores.
    """

    model: bytes = field(repr=False)
    pieces: tuple[str, ...]
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_score: float
    longest: int
    splits_at_spaces: bool
    units: re.Pattern = field(repr=False)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Reads a model with identity normalisation, escaped spaces and a leading space."""
        model = SentencePieceProcessor(model_file=os.fspath(model_file))
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model.serialized_model_proto())
        how = proto.normalizer_spec
        if how.precompiled_charsmap or how.remove_extra_whitespaces or not how.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are can be decoded exactly")
        n = model.get_piece_size()
        pieces = tuple(model.id_to_piece(i) for i in range(n))
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if proto.trainer_spec.model_type == 1:
            scores = {pieces[i]: model.get_score(i) for i in plain}
        else:
            total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
            by_rank = sorted(plain, key=lambda i: -model.get_score(i))
            scores = {pieces[i]: round((-math.log(rank) - total) / GRAIN) * GRAIN for rank, i in enumerate(by_rank, 1)}
            proto.trainer_spec.model_type = 1
            for i in plain:
                proto.pieces[i].score = scores[pieces[i]]
        splits = not any(SPACE in p.lstrip(SPACE) for p in scores)
        breaks = "".join(c for c in "\n\r\t" if not any(c in p for p in scores))
        known = {pieces[i]: i for i in range(n) if model.is_byte(i)}
        return cls(
            proto.SerializeToString(),
            pieces,
            scores,
            {pieces[i]: i for i in plain},
            tuple(known[f"<0x{b:02X}>"] for b in range(256)) if len(known) == 256 else (),
            model.unk_id(),
            min(scores.values()) - UNKNOWN_PENALTY,
            max(map(len, scores)),
            splits,
            re.compile(f"[{breaks}]|{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" if breaks else f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
        )

    def unknown_tokens(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown_id]


def _endings(scores: dict[str, float]) -> dict:
    """Pieces as nested dictionaries from their last character on; scores are under empty keys."""
    root: dict = {}
    for piece, score in scores.items():
        node = root
        for char in reversed(piece):
            node = node.setdefault(char, {})
        node[""] = score
    return root


class ScoreTrie:
    """A trie of words whose nodes hold the best segmentation of the prefix they stand for.

    A node is scored once, from the nodes above it, and serves every word that begins
    with its prefix: ``best`` is the score, ``tokens`` the number of tokens, ``last`` the
    length before the last piece. Beyond ``max_nodes``, of about 250 bytes each, the trie
    starts anew. Words of more than ``LONG_WORD`` characters do not belong in it.
    """

    def __init__(self, vocabulary: Vocabulary, max_nodes: int = 200_000):
        self.vocabulary = vocabulary
        self.max_nodes = max_nodes
        self.endings = _endings(vocabulary.scores)
        self._reset()

    def _reset(self) -> None:
        self.below: dict[int, int] = {}
        self.best = [0.0]
        self.tokens = [0]
        self.last = [0]

    def insert(self, word: str) -> list[int]:
        """The nodes of all prefixes of ``word``, from the root to the word itself."""
        if len(self.best) > self.max_nodes:
            self._reset()
        below, best, tokens, endings, node = self.below, self.best, self.tokens, self.endings, 0
        path = [0]
        for end, char in enumerate(word):
            edge = node << 21 | ord(char)
            node = below.get(edge)
            if node is None:
                high, last, more, start, ending = NEVER, end, 1, end, endings.get(char)
                while ending is not None:
                    if "" in ending:
                        score = ending[""] + best[path[start]]
                        if score >= high:
                            high, last = score, start
                    start -= 1
                    ending = ending.get(word[start]) if start >= 0 else None
                if char not in self.vocabulary.scores:
                    score = best[path[end]] + self.vocabulary.unknown_score
                    if score > high:
                        high, last, more = score, end, len(self.vocabulary.unknown_tokens(char))
                node = below[edge] = len(best)
                best.append(high)
                tokens.append(tokens[path[last]] + more)
                self.last.append(last)
            path.append(node)
        return path

    def count(self, word: str) -> int:
        """Number of tokens of the best segmentation; that of a long word is found without storing its prefixes."""
        if len(word) <= LONG_WORD:
            return self.tokens[self.insert(word)[-1]]
        v = self.vocabulary
        # by how far back a prefix ends: its best score, and the number of tokens
        best, tokens = deque([0.0], v.longest), deque([0], v.longest)
        for end, char in enumerate(word):
            high, more, back, ending = NEVER, 0, 1, self.endings.get(char)
            while ending is not None:
                if "" in ending and ending[""] + best[-back] >= high:
                    high, more = ending[""] + best[-back], tokens[-back] + 1
                back += 1
                ending = ending.get(word[end + 1 - back]) if back <= len(best) else None
            if char not in v.scores and best[-1] + v.unknown_score > high:
                high, more = best[-1] + v.unknown_score, tokens[-1] + len(v.unknown_tokens(char))
            best.append(high)
            tokens.append(more)
        return tokens[-1]

    def segment(self, word: str) -> list[int]:
        """Token ids of the best segmentation."""
        path, ids, end = self.insert(word), [], len(word)
        while end:
            start = self.last[path[end]]
            piece = word[start:end]
            ids += [self.vocabulary.ids[piece]] if piece in self.vocabulary.ids else self.vocabulary.unknown_tokens(piece)[::-1]
            end = start
        return ids[::-1]


class Remembered(dict):
    """Results by word, computed when first asked for; ``max_bytes`` to twice that are kept.

    Words in use pass from one generation to the next, so that rare ones alone are lost.
    Long words are computed each time.
    """

    def __init__(self, compute, max_bytes: int = 24 << 20):
        super().__init__()
        self.compute, self.max_bytes, self.bytes, self.older = compute, max_bytes, 0, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONG_WORD:
            self[word] = value
            # the entry, and the objects for the word and its result
            self.bytes += 250 + 4 * len(word)
            if self.bytes > self.max_bytes:
                self.older, self.bytes = dict(self), 0
                self.clear()
        return value
