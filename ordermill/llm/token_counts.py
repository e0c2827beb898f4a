"""Count tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and a Viterbi pass tracks only
the best score and its token count at each position. No lattice or backtracking is needed.

This reproduces unigram segmentation. BPE treats the scores as merge priorities instead, so it
makes the same pass over the same matches with a different rule for selecting each piece.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters
from typing import Literal

import ahocorasick
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from ordermill.llm.texts import map_texts

# The space marker, and the penalty subtracted from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Maximum size of each per-worker cache: one for short words and one for pairs of pieces.
MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 40

Rule = Literal["unigram", "bpe"]

# (index of the last character, (piece, length, score, token count)). The token count is 0 for an
# unknown character that merges with adjacent unknowns. Matches are ordered by end position, then
# longest first.
Match = tuple[int, tuple[str, int, float, int]]


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their scores, for text with `SPACE_MARK` prepended and substituted for spaces.

    With `byte_fallback`, an out-of-vocabulary character counts as one token per byte. Otherwise,
    consecutive out-of-vocabulary characters count as a single unknown token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model that does not normalise its input."""
        model = SentencePieceProcessor(model_file=path)
        # Any case, width or whitespace normalisation would change this string.
        probe = "A  ﬁ\nＢ "
        if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{path} normalises texts; do that first, and pass its scores"
            )
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in reserved_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)))

    @classmethod
    def from_tokenizer_json(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a `tokenizers` file. The caller handles normalisation."""
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{path} holds a {model['type']} model, which has no piece scores"
            )
        return cls(dict(model["vocab"]), model.get("byte_fallback", False))


def count_tokens(
    text: Column | str, vocabulary: Vocabulary, rules: Sequence[Rule] = ("unigram",)
) -> Column:
    """Return the token counts of each full text as a struct with one field per rule.

    Tie-breaking matches the reference tokenizers: unigram prefers the path with the longest last
    piece, and BPE applies the leftmost of equally scored merges first.
    Null or empty text has zero tokens. Rows are counted independently, without a shuffle.
    """
    schema = ", ".join(f"{rule} long" for rule in rules)
    return map_texts(text, lambda: make_token_counter(vocabulary, rules), schema)


def make_token_counter(
    vocabulary: Vocabulary, rules: Sequence[Rule] = ("unigram",)
) -> Callable[[bytes], tuple[int, ...]]:
    """Return a function that counts the tokens in UTF-8 text under each rule."""
    counter_by_rule = {
        "unigram": _best_path_length,
        "bpe": _make_bpe_counter(vocabulary.scores),
    }
    counters = [counter_by_rule[rule] for rule in rules]
    find_matches = _make_matcher(vocabulary)

    def count_segment(stretch: str) -> tuple[int, ...]:
        return tuple(
            [counter(len(stretch), find_matches(stretch)) for counter in counters]
        )

    pattern = _build_segment_pattern(vocabulary)
    count_cached = _TokenCountCache(count_segment).__getitem__

    def count_text(text: bytes) -> tuple[int, ...]:
        escaped = (
            f" {text.decode(errors='replace')}".replace(" ", SPACE_MARK) if text else ""
        )
        if not pattern:
            return count_segment(escaped)
        counts = list(chain.from_iterable(map(count_cached, pattern.findall(escaped))))
        return tuple(sum(counts[i :: len(rules)]) for i in range(len(rules)))

    return count_text


class _TokenCountCache(dict):
    """Lazily computed token counts, keyed by text segment. The cache is cleared when full."""

    def __init__(self, count_segment: Callable[[str], tuple[int, ...]]) -> None:
        self._count = count_segment

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        counts = self._count(stretch)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(stretch) <= _MAX_CACHED_LENGTH:
            self[stretch] = counts
        return counts


def _build_segment_pattern(vocabulary: Vocabulary) -> re.Pattern | None:
    """Build a regex for segments whose boundaries no piece crosses, so counts can be summed.

    Segments end before a space and at transitions between letters and other characters. Any
    character that shares a piece with a letter is treated as a letter.
    """
    char_sets = [set(piece.lstrip(SPACE_MARK)) for piece in vocabulary.scores]
    if SPACE_MARK not in vocabulary.scores or any(
        SPACE_MARK in chars for chars in char_sets
    ):
        return None
    letters = set(ascii_letters)
    while overlapping := [
        chars for chars in char_sets if chars & letters and chars - letters
    ]:
        letters.update(*overlapping)
    if not (vocabulary.byte_fallback or letters <= vocabulary.scores.keys()):
        # An unknown letter would merge with adjacent unknown characters, so split only at spaces.
        return re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*")
    letter_class = re.escape("".join(sorted(letters)))
    return re.compile(
        f"{SPACE_MARK}*(?:[{letter_class}]+|[^{SPACE_MARK}{letter_class}]*)"
    )


def _make_matcher(vocabulary: Vocabulary) -> Callable[[str], Iterable[Match]]:
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (piece, len(piece), score, 1))
    automaton.make_automaton()
    alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def find_matches(word: str) -> Iterable[Match]:
        if alphabet.issuperset(word):
            return automaton.iter(word)
        unknown_matches = [
            (i, (char, 1, unknown_score, len(char.encode()) * vocabulary.byte_fallback))
            for i, char in enumerate(word)
            if char not in alphabet
        ]
        return sorted(
            [*automaton.iter(word), *unknown_matches], key=lambda match: match[0]
        )

    return find_matches


def _best_path_length(size: int, matches: Iterable[Match]) -> int:
    """Count tokens on the Viterbi path. Longer pieces come first, so `>` favours them in ties."""
    scores = [0.0] + [-math.inf] * size
    counts = [0] * (size + 1)
    unknown_end = None
    for last_idx, (_, length, score, num_tokens) in matches:
        end = last_idx + 1
        start = end - length
        if (path_score := scores[start] + score) > scores[end]:
            if not num_tokens:
                num_tokens = int(start != unknown_end)
                unknown_end = end
            scores[end], counts[end] = path_score, counts[start] + num_tokens
    return counts[-1]


def _make_bpe_counter(
    scores: Mapping[str, float],
) -> Callable[[int, Iterable[Match]], int]:
    """Build a token counter for the unique segmentation whose adjacent pairs are all valid BPE."""
    no_merge = -math.inf

    @lru_cache(MAX_CACHE_ENTRIES)
    def is_valid_pair(left: str, right: str) -> bool:
        symbols = list(left + right)
        merge_scores = [scores.get(a + b, no_merge) for a, b in pairwise(symbols)] + [
            no_merge
        ]
        while (best_score := max(merge_scores)) > no_merge:
            i = merge_scores.index(best_score)
            merged = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = scores.get(symbols[i - 1] + merged, no_merge)
            if i + 1 < len(symbols):
                merge_scores[i] = scores.get(merged + symbols[i + 1], no_merge)
        return symbols in ([left, right], [right])

    def count_bpe_tokens(size: int, matches: Iterable[Match]) -> int:
        pieces = [""] * (size + 1)
        counts = [0] * (size + 1)
        unknown_end = None
        for last_idx, (piece, length, _, num_tokens) in matches:
            end = last_idx + 1
            if not pieces[end] and is_valid_pair(pieces[start := end - length], piece):
                if not num_tokens:
                    num_tokens = int(start != unknown_end)
                    unknown_end = end
                pieces[end], counts[end] = piece, counts[start] + num_tokens
        return counts[-1]

    return count_bpe_tokens
