"""Compile BPE merges into a deterministic finite automaton (Berglund, Martens and van der Merwe, 2024).

Transitions are labeled with tokens, and the automaton accepts exactly the token sequences that BPE
produces. It starts as a single state with a transition for every byte. Each merge ``left + right`` is
then applied in rank order:

- every state with a ``left`` transition gains one for the merged token, with the same target as ``right``;
- the ``left`` transitions are redirected to a copy of their target that has no ``right`` transition.

All transitions with the same label share a target state, so targets are stored in a lookup table. Each
state is represented by its forbidden labels. Labels are assigned so that ``right`` and all later tokens
that start with it form a contiguous range, so each merge adds only one forbidden range.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

_NO_TOKEN = -1


class Automaton(NamedTuple):
    """Lookup tables indexed by token id, plus a byte trie for finding candidate transitions.

    ``targets[token]`` holds the sorted bounds of the label ranges that are forbidden after ``token``.
    ``byte_steps[node << 8 | byte]`` is the child node in the trie, ``longest[node]`` is the longest token
    on the path to a node, and ``shorter[token]`` is the longest token that is a proper prefix of ``token``.
    """

    labels: list[int]
    targets: list[array]
    lengths: list[int]
    byte_steps: dict[int, int]
    longest: list[int]
    shorter: list[int]

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique accepting path for ``word``.

        Uses greedy longest match with backtracking. Every prefix of the word has exactly one valid path,
        so no position is visited twice and the running time is linear in the length of the word.
        """
        labels, targets, lengths, byte_steps, longest, shorter = self
        path, position, word_length = [], 0, len(word)
        while position < word_length:
            node, lookahead = 0, position
            while lookahead < word_length and (
                child := byte_steps.get(node << 8 | word[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            token = longest[node]
            while path and bisect_right(targets[path[-1]], labels[token]) & 1:
                token = shorter[token]
                while token == _NO_TOKEN:
                    position -= lengths[path[-1]]
                    token = shorter[path.pop()]
            path.append(token)
            position += lengths[token]
        return path


def compile_merges(
    token_bytes: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> Automaton:
    """Build the automaton from each token's bytes and the ``(left, right, merged)`` token ids in rank order.

    Every byte must be a token, and every other token must result from exactly one merge of earlier tokens.
    """
    base_tokens = [token for token, value in enumerate(token_bytes) if len(value) == 1]
    _validate_merges(base_tokens, merges)
    labels, range_sizes = _assign_labels(len(token_bytes), base_tokens, merges)
    targets = [array("I")] * len(token_bytes)
    reachable = set(base_tokens)
    for (left, right, merged), range_size in zip(merges, range_sizes):
        if {left, right} <= reachable and not bisect_right(
            targets[left], labels[right]
        ) & 1:
            reachable.add(merged)
            targets[merged] = targets[right]
            targets[left] = _add_range(
                targets[left], labels[right], labels[right] + range_size
            )
    return Automaton(
        labels,
        targets,
        list(map(len, token_bytes)),
        *_build_byte_trie(token_bytes, reachable),
    )


def _validate_merges(
    base_tokens: list[int], merges: Sequence[tuple[int, int, int]]
) -> None:
    if len(base_tokens) != 256:
        raise ValueError(
            "The vocabulary must have one token for each of the 256 bytes."
        )
    known_tokens = set(base_tokens)
    for rank, (left, right, merged) in enumerate(merges):
        if merged in known_tokens or not {left, right} <= known_tokens:
            raise ValueError(
                f"Merge {rank} does not make a new token from earlier ones."
            )
        known_tokens.add(merged)


def _assign_labels(
    n_tokens: int, base_tokens: list[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's label and, for each merge, the size of the forbidden range starting at ``right``.

    Labels are assigned in preorder: a token's children are the tokens merged with it as the left operand,
    visited in reverse rank order.
    """
    subtree_sizes = [1] * n_tokens
    label_offsets = [0] * n_tokens
    range_sizes = []
    for left, right, merged in reversed(merges):
        label_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        range_sizes.append(subtree_sizes[right])
    labels, next_label = [0] * n_tokens, 0
    for token in base_tokens:
        labels[token], next_label = next_label, next_label + subtree_sizes[token]
    for left, _, merged in merges:
        labels[merged] = labels[left] + label_offsets[merged]
    return labels, range_sizes[::-1]


def _add_range(bounds: array, begin: int, end: int) -> array:
    """Return the bounds of the union of ``[begin, end)`` and the half-open ranges in ``bounds``."""
    begin_index = bisect_left(bounds, begin)
    end_index = bisect_right(bounds, end)
    new_bounds = [
        bound
        for bound, index in ((begin, begin_index), (end, end_index))
        if index % 2 == 0
    ]
    return bounds[:begin_index] + array("I", new_bounds) + bounds[end_index:]


def _build_byte_trie(
    token_bytes: Sequence[bytes], tokens: set[int]
) -> tuple[dict[int, int], list[int], list[int]]:
    byte_steps = {}
    longest = [_NO_TOKEN]
    shorter = [_NO_TOKEN] * len(token_bytes)
    for token in sorted(tokens, key=token_bytes.__getitem__):
        node = 0
        for byte in token_bytes[token]:
            if node << 8 | byte not in byte_steps:
                byte_steps[node << 8 | byte] = len(longest)
                longest.append(longest[node])
            node = byte_steps[node << 8 | byte]
        shorter[token], longest[node] = longest[node], token
    return byte_steps, longest, shorter
