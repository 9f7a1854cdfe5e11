"""Build a word-level suffix automaton pruned to repeated sequences, and compute matching statistics against it.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985),
generalized to multiple texts. Each state represents the word sequences that share a set of end positions. Its suffix
link points to the state of their longest suffix with a larger set of end positions.
"""

import pickle
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import zstandard


def _build_automaton(
    passages: Iterable[tuple[Sequence[int], int]],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link, maximum length and count of passage prefixes ending there."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    prefix_counts = [0]

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``symbol``, cloning if necessary."""
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        prefix_counts.append(0)
        links[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone

    for symbols, count in passages:
        last = 0
        for symbol in symbols:
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
                prefix_counts[last] += count
                continue
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            prefix_counts.append(count)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, symbol)
    return transitions, links, lengths, prefix_counts


def serialize_repeat_automaton(passages: Iterable[tuple[bytes, int]]) -> bytes:
    """Build and serialize an automaton of word sequences that occur at least twice across ``(text, count)`` pairs."""
    word_to_id = {}
    encoded = (
        ([word_to_id.setdefault(word, len(word_to_id)) for word in text.split()], n)
        for text, n in passages
    )
    transitions, links, lengths, prefix_counts = _build_automaton(encoded)

    # A suffix link's target has more end positions than its source, so it occurs at least twice. Every substring of
    # a repeated sequence also repeats, so the repeated states form a self-contained automaton.
    links = np.array(links)
    is_repeated = np.array(prefix_counts) > 1
    is_repeated[links[1:]] = is_repeated[0] = True
    repeated_states = np.flatnonzero(is_repeated)
    new_ids = np.cumsum(is_repeated) - 1
    transitions = [transitions[state] for state in repeated_states.tolist()]
    sources = np.repeat(np.arange(len(repeated_states)), list(map(len, transitions)))
    symbols = np.fromiter(chain.from_iterable(transitions), np.int64, len(sources))
    targets = np.fromiter(
        chain.from_iterable(map(dict.values, transitions)), np.int64, len(sources)
    )
    sources, symbols, targets = (
        column[is_repeated[targets]] for column in (sources, symbols, targets)
    )
    used_symbols, symbols = np.unique(symbols, return_inverse=True)

    # Most transitions lead to the next state, so delta encoding compresses much better than raw state ids.
    columns = [
        np.diff(sources, prepend=0),
        symbols,
        new_ids[targets] - sources,
        new_ids[links[repeated_states]],
    ]
    columns.append(np.diff(np.array(lengths)[repeated_states], prepend=0))
    words = list(word_to_id)
    vocabulary = b" ".join(words[symbol] for symbol in used_symbols.tolist())
    return zstandard.compress(
        pickle.dumps((vocabulary, [column.astype(np.int32) for column in columns])), 1
    )


class RepeatAutomaton:
    """Streaming matcher for repeated sequences, loaded from the output of ``serialize_repeat_automaton``."""

    def __init__(self, data: bytes):
        vocabulary, (source_deltas, symbols, offsets, links, length_deltas) = (
            pickle.loads(zstandard.decompress(data))
        )
        self.symbol_of = {
            word: symbol for symbol, word in enumerate(vocabulary.split())
        }
        sources = np.cumsum(source_deltas)
        self.moves = dict(
            zip(
                (sources * len(self.symbol_of) + symbols).tolist(),
                (sources + offsets).tolist(),
            )
        )
        self.links = links.tolist()
        self.lengths = np.cumsum(length_deltas).tolist()

    def matching_statistics(self, words: Sequence[bytes]) -> list[int]:
        """Return the length of the longest repeated sequence ending at each word."""
        get_transition = self.moves.get
        links = self.links
        lengths = self.lengths
        vocab_size = len(self.symbol_of)
        match_lengths, state, length = [], 0, 0
        for symbol in map(self.symbol_of.get, words):
            if symbol is None:
                state = length = 0
            else:
                # The root state has a transition for every known word, so this loop always terminates.
                while (target := get_transition(state * vocab_size + symbol)) is None:
                    state = links[state]
                    length = lengths[state]
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths

    def repeated_spans(
        self, words: Sequence[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal ``(start, end)`` spans covered by repeated sequences of at least ``min_words`` words."""
        spans = []
        for end, length in enumerate(self.matching_statistics(words), 1):
            if length >= min_words:
                start = (
                    spans.pop()[0]
                    if spans and end - length <= spans[-1][1]
                    else end - length
                )
                spans.append((start, end))
        return spans
