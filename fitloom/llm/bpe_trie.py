"""Batch byte-pair encoding using a depth-first traversal of a word trie.

Removing the last token of an encoding yields the encoding of the remaining prefix. A prefix is therefore fully
described by its last token: the unique vocabulary suffix compatible with the last token of the preceding text
(Berglund and van der Merwe, 2023). That token is computed once per trie node and reused for all words in its subtree.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

MAX_CACHED_PAIRS = 170_000
UNMERGED = -1


class Merge(NamedTuple):
    """The rank and input token ids of the merge that produces a token."""

    rank: int
    left: int
    right: int


class WordTrie:
    """A path-compressed trie stored in depth-first order.

    Inserting words in sorted order only adds branches to the rightmost path, so each branch is stored as the depth
    at which it diverges from that path and the word it ends in.
    """

    def __init__(self, words: Iterable[str]):
        self.branches: list[tuple[int, str]] = []
        prev_word = ""
        for word in sorted(set(words)):
            depth = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                depth += 1
            self.branches.append((depth, word))
            prev_word = word


class TrieEncoder:
    """BPE encoder for words in the vocabulary's alphabet, equivalent to applying `merges` in rank order."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self.tokens = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self.origins = {
            token_id: Merge(UNMERGED, token_id, token_id)
            for token_id in self.tokens.values()
        }
        self.stride = max(vocabulary.values()) + 1
        self.ranks: dict[int, int] = {}
        self.neighbours: dict[int, bool] = {}
        self.n_merges = len(merges)

        defined = set(self.tokens)
        for rank, (first, second) in enumerate(merges):
            if (
                first not in defined
                or second not in defined
                or first + second in defined
            ):
                raise ValueError(
                    f"Merge {rank} must join two earlier tokens into a new one: {first!r} {second!r}."
                )
            defined.add(first + second)
            left = self.tokens.get(first)
            right = self.tokens.get(second)
            # Skip unreachable merges, whose input tokens can never be adjacent.
            if (
                left is not None
                and right is not None
                and self._stay_apart(left, right, until=rank)
            ):
                token_id = self.tokens[first + second] = vocabulary[first + second]
                self.origins[token_id] = Merge(rank, left, right)
                self.ranks[left * self.stride + right] = rank

    def encode(self, words: Sequence[str]) -> list[tuple[int, ...]]:
        """Return the token ids for each word."""
        encodings = {}
        # (last token id, token start depth) for each node on the path from the root.
        path = [(0, 0)]
        for branch_depth, word in WordTrie(words).branches:
            del path[branch_depth + 1 :]
            for depth in range(branch_depth + 1, len(word) + 1):
                path.append(self._last_token(word, depth, path))
            reversed_ids, depth = [], len(word)
            while depth:
                token_id, depth = path[depth]
                reversed_ids.append(token_id)
            encodings[word] = tuple(reversed_ids[::-1])
        return [encodings[word] for word in words]

    def _last_token(
        self, word: str, depth: int, path: list[tuple[int, int]]
    ) -> tuple[int, int]:
        """Return the id and start depth of the last token of `word[:depth]`, using the ancestor states in `path`."""
        for start in range(depth - 1, 0, -1):
            token_id = self.tokens.get(word[start:depth])
            if token_id is not None:
                prev_id = path[start][0]
                is_compatible = self.neighbours.get(
                    pair_key := prev_id * self.stride + token_id
                )
                if is_compatible is None:
                    if len(self.neighbours) >= MAX_CACHED_PAIRS:
                        self.neighbours.clear()
                    is_compatible = self.neighbours[pair_key] = self._stay_apart(
                        prev_id, token_id, until=self.n_merges
                    )
                if is_compatible:
                    return token_id, start
        return self.tokens[word[:depth]], 0

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return True if no merge ranked below `until` crosses the boundary between two tokens as they are built.

        Undoing their merges in reverse order visits every pair that was adjacent at the boundary, and for which ranks.
        """
        while self.ranks.get(left * self.stride + right, until) >= until:
            left_merge = self.origins[left]
            right_merge = self.origins[right]
            if left_merge.rank > right_merge.rank:
                left, until = left_merge.right, left_merge.rank
            elif right_merge.rank != UNMERGED:
                # Equal-rank merges apply left to right, so the merge across the boundary takes precedence.
                right = right_merge.left
                until = right_merge.rank + 1
            else:
                return True
        return False
