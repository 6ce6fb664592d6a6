"""Build the segmentation lattice for a batch of texts and sample its paths without replacement.

Adding independent Gumbel noise to every segmentation's log probability and taking the top k samples
k of them without replacement (Kool, van Hoof and Welling, "Stochastic Beams and Where to Find
Them", 2019). The noise can be drawn lazily: the maximum perturbed score of any set of paths is
itself Gumbel distributed around the set's log probability. An A* search with that score as its
priority (Maddison, Tarlow and Minka, "A* Sampling", 2014) splits only the sets that reach the top
of its priority queue, and so yields segmentations in descending order of perturbed score.
"""

import heapq
import math
from bisect import bisect_right
from functools import reduce
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from marginbook.llm import arrays
from marginbook.llm.vocabulary import Vocabulary
from marginbook.llm.words import SPACE

END = -1
NO_EDGES = np.empty(0, np.int32)
# Each step is vectorized across words until at most this many remain, when plain loops become faster.
FEW_WORDS = 8


class Lattice:
    """A graph of all possible segmentations of the texts into vocabulary pieces.

    A word here ends at any boundary that no piece can span, so a text's lattice is the concatenation
    of its word lattices, even in a script without spaces, and each distinct word is built once. Text
    ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``, and word ``w`` starts at node
    ``entry[w]``. Node ``n`` has the outgoing edges ``first[n]`` to ``first[n + 1]``. Each edge has a
    ``piece``, a ``target`` node or ``END``, and a transition log probability ``log_prob``.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, sharpness: float):
        data, offsets = arrays.to_bytes_and_offsets(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_word_start = ~vocabulary.adjacent[np.roll(data, 1), data]
        is_word_start[offsets[:-1][non_empty]] = True
        starts = np.flatnonzero(is_word_start)
        self.bounds = np.searchsorted(starts, offsets)

        words = arrays.to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        data, offsets = arrays.to_bytes_and_offsets(words.dictionary)
        self.entry = offsets[words.indices.to_numpy()]
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        self._connect(data, remaining, vocabulary)
        self._weigh(remaining, vocabulary.scores[self.piece] * sharpness)

    def _connect(
        self, data: np.ndarray, remaining: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        """Build edges by traversing the trie from every byte at once, with byte fallback for unknown characters."""
        branches = pd.Index(vocabulary.branches)
        character_bytes = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], data, "right")
        unknown = np.ones(len(data), bool)
        matches = []
        node, state = np.arange(len(data)), np.zeros(len(data), np.int64)
        while len(node):
            length = len(matches) + 1
            state = branches.get_indexer(state * 256 + data[node + length - 1]) + 1
            piece = vocabulary.piece_at[state]
            matched = node[piece >= 0]
            matches.append((matched, piece[piece >= 0], length))
            unknown[matched[character_bytes[matched] == length]] = False
            active = np.flatnonzero((state > 0) & (remaining[node] > length))
            node, state = node[active], state[active]
        matches.insert(
            0, (np.flatnonzero(unknown), vocabulary.byte_pieces[data[unknown]], 1)
        )

        self.first = arrays.lengths_to_offsets(
            np.bincount(np.concatenate([node for node, _, _ in matches]))
        )
        self.piece, self.target = np.empty((2, self.first[-1]), np.int32)
        next_slot = self.first[:-1].copy()
        for node, piece, length in reversed(matches):
            edge = next_slot[node]
            self.piece[edge], next_slot[node] = piece, edge + 1
            self.target[edge] = np.where(remaining[node] == length, END, node + length)

    def _weigh(self, remaining: np.ndarray, scores: np.ndarray) -> None:
        """Run the backward algorithm from each word's end and normalize edge scores into transition probabilities."""
        degree = np.diff(self.first)
        log_beta = np.zeros(len(remaining) + 1)
        by_distance = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        level_sizes = np.bincount(remaining)[1:]
        *levels, scalar_nodes = np.split(
            by_distance, np.cumsum(level_sizes[level_sizes > FEW_WORDS])
        )
        for node in levels:
            edge = arrays.concat_ranges(self.first[node], degree[node])
            path_scores = scores[edge] + log_beta[self.target[edge]]
            log_beta[node] = np.logaddexp.reduceat(
                path_scores, arrays.lengths_to_offsets(degree[node])[:-1]
            )
        first, target, score, log_beta_view = map(
            memoryview, (self.first, self.target, scores.astype(np.float64), log_beta)
        )
        for node in scalar_nodes.tolist():
            log_terms = (
                score[edge] + log_beta_view[target[edge]]
                for edge in range(first[node], first[node + 1])
            )
            log_beta_view[node] = reduce(_logaddexp, log_terms)
        self.log_prob = (
            scores + log_beta[self.target] - np.repeat(log_beta[:-1], degree)
        )

        self.cumulative = np.exp(self.log_prob)
        for offset in range(1, degree.max(initial=0) - 1):
            edge = self.first[:-1][degree > offset + 1] + offset
            self.cumulative[edge] += self.cumulative[edge - 1]
        self.cumulative[self.first[1:] - 1] = np.inf

    def draw_words(self, text_seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per word and return the concatenated edges and each word's offset into them."""
        counts = np.diff(self.bounds)
        word = np.arange(len(self.entry))
        state = arrays.mix64(
            np.repeat(text_seeds - self.bounds[:-1].view(np.uint64), counts)
            + word.view(np.uint64)
        )
        node, steps, lengths = self.entry, [], np.zeros(len(word), np.int64)
        while len(word) > FEW_WORDS:
            state = arrays.mix64(state)
            uniform = (state >> 11).view(np.int64) * 2.0**-53
            edge = self.first[node]
            pending = np.flatnonzero(uniform >= self.cumulative[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[uniform[pending] >= self.cumulative[edge[pending]]]
            steps.append((word, edge))
            lengths[word], node = len(steps), self.target[edge]
            active = np.flatnonzero(node != END)
            word, node, state = word[active], node[active], state[active]

        suffixes = [self._walk(*start) for start in zip(node.tolist(), state.tolist())]
        lengths[word] += np.array(list(map(len, suffixes)), np.int64)
        offsets = arrays.lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int32)
        for word_index, suffix in zip(word, suffixes):
            path[offsets[word_index] + len(steps) : offsets[word_index + 1]] = suffix
        for step, (word, edge) in enumerate(steps):
            path[offsets[word] + step] = edge
        return path, offsets

    def _walk(self, node: int, state: int) -> list[int]:
        """Sample the rest of one word's path using the same random sequence as ``draw_words``."""
        first, target, cumulative = map(
            memoryview, (self.first, self.target, self.cumulative)
        )
        edges = []
        while node != END:
            state = arrays.mix64_scalar(state)
            edges.append(
                bisect_right(
                    cumulative, (state >> 11) * 2.0**-53, first[node], first[node + 1]
                )
            )
            node = target[edges[-1]]
        return edges


def _logaddexp(one: float, other: float) -> float:
    """Compute ``numpy.logaddexp`` for two finite scalars."""
    return max(one, other) + math.log1p(math.exp(-abs(one - other)))


class SampledPath(NamedTuple):
    """A sampled path with its log probability and Gumbel-perturbed score."""

    edges: np.ndarray
    log_prob: float
    perturbed: float


class _PathSet(NamedTuple):
    """The set of paths that start with ``prefix`` followed by ``turn``, reaching ``node`` of ``word``.

    ``log_prob`` is the log probability of those shared edges. If ``taken`` is set, that path has been
    emitted and is excluded; ``tails`` then holds the log probability of each of its suffixes.
    """

    prefix: np.ndarray
    turn: tuple[int, ...]
    word: int
    node: int
    log_prob: float
    taken: np.ndarray | None = None
    tails: np.ndarray | None = None

    def log_mass(self) -> float:
        if self.taken is None:
            return self.log_prob
        remaining_mass = -math.expm1(self.tails[len(self.prefix)])
        return (
            self.log_prob + math.log(remaining_mass)
            if remaining_mass > 0
            else -math.inf
        )


class PerturbedSearch:
    """A* sampling over the paths of a single text.

    A set's best path inherits the set's perturbed score and is distributed as an ordinary sample from
    the set. Once popped from the queue it would be followed to the end of the text, so the search
    reads those steps from ``draws``: independent precomputed results of ``draw_words``, one per sample.
    """

    def __init__(
        self,
        lattice: Lattice,
        text: int,
        draws: list[tuple[np.ndarray, np.ndarray]],
        seed: int,
    ):
        self.lattice = lattice
        self.draws = draws
        self.random = Random(seed)
        self.end_word = int(lattice.bounds[text + 1])
        self.agenda, self.arrivals = [], count()
        self._push(
            _PathSet(
                NO_EDGES, (), *self._place(int(lattice.bounds[text]) - 1, END), 0.0
            ),
            math.inf,
        )

    def run(self) -> tuple[list[SampledPath], float]:
        """Return one distinct path per draw (all paths if there are fewer) and the best remaining perturbed score."""
        samples = []
        while self.agenda and len(samples) < len(self.draws):
            priority, _, paths = heapq.heappop(self.agenda)
            if paths.taken is None:
                samples.append(self._emit(paths, -priority, *self.draws[len(samples)]))
            else:
                self._split(paths, -priority)
        return samples, -self.agenda[0][0] if self.agenda else -math.inf

    def _emit(
        self,
        paths: _PathSet,
        score: float,
        sampled_edges: np.ndarray,
        offsets: np.ndarray,
    ) -> SampledPath:
        """Complete the current word, append the presampled later words, and requeue the set's other paths."""
        lattice = self.lattice
        node = paths.node
        completion = list(paths.turn)
        while node != END:
            cdf = lattice.cumulative[lattice.first[node] : lattice.first[node + 1]]
            completion.append(
                lattice.first[node] + cdf.searchsorted(self.random.random(), "right")
            )
            node = lattice.target[completion[-1]]
        later_words = sampled_edges[
            offsets[min(paths.word + 1, self.end_word)] : offsets[self.end_word]
        ]
        path = np.concatenate(
            [paths.prefix, np.array(completion, np.int32), later_words]
        )
        suffix_log_probs = np.append(lattice.log_prob[path], 0.0)[::-1].cumsum()[::-1]
        shared_prefix = path[: len(paths.prefix) + len(paths.turn)]
        self._push(
            paths._replace(
                prefix=shared_prefix, turn=(), taken=path, tails=suffix_log_probs
            ),
            score,
        )
        return SampledPath(path, float(suffix_log_probs[0]), score)

    def _split(self, paths: _PathSet, score: float) -> None:
        """Partition a set by its next edge. One subset, sampled by probability mass, inherits the score."""
        lattice = self.lattice
        step = len(paths.prefix)
        subsets = []
        for edge in range(lattice.first[paths.node], lattice.first[paths.node + 1]):
            next_state = (
                *self._place(paths.word, lattice.target[edge]),
                paths.log_prob + lattice.log_prob[edge],
            )
            if edge == paths.taken[step]:
                subsets.append(
                    _PathSet(
                        paths.taken[: step + 1],
                        (),
                        *next_state,
                        paths.taken,
                        paths.tails,
                    )
                )
            else:
                subsets.append(_PathSet(paths.prefix, (edge,), *next_state))
        (selected,) = self.random.choices(
            subsets,
            [math.exp(subset.log_mass() - paths.log_prob) for subset in subsets],
        )
        for subset in subsets:
            self._push(subset, score, inherits=subset is selected)

    def _place(self, word: int, node: int) -> tuple[int, int]:
        """Return the ``(word, node)`` position, advancing to the start of the next word at ``END``."""
        if node != END:
            return word, node
        return word + 1, (
            self.lattice.entry[word + 1] if word + 1 < self.end_word else END
        )

    def _push(
        self, paths: _PathSet, upper_bound: float, inherits: bool = False
    ) -> None:
        """Enqueue a set if it is non-empty, with its Gumbel score truncated at ``upper_bound``."""
        if (log_mass := paths.log_mass()) > -math.inf:
            noise = -math.log(self.random.expovariate(1) or math.ulp(0))
            priority = (
                -upper_bound
                if inherits
                else float(np.logaddexp(-upper_bound, -log_mass - noise))
            )
            heapq.heappush(self.agenda, (priority, next(self.arrivals), paths))
