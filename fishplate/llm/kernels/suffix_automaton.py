"""Word-level suffix automaton for finding repeated sequences in a collection of passages.

Based on Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognizes word sequences that occur at least twice in the input, given as ``(passage, n_copies)`` pairs."""

    def __init__(self, passages: Iterable[tuple[bytes, int]]):
        self.moves: list[dict] = [{}]
        self.links, self.lengths = [-1], [0]
        last_state, duplicate_passage_states = 0, []
        for passage_index, (passage, n_copies) in enumerate(passages):
            # The index is a unique terminator: it equals no word and never recurs, so no match can span passages.
            for word in (*passage.split(), passage_index):
                last_state = self._extend(last_state, word)
                if n_copies > 1:
                    duplicate_passage_states.append(last_state)
        # The target of a suffix link is repeated: it occurs wherever the source state does, and at least once more.
        self.is_repeated = bytearray(len(self.moves))
        for state in (*self.links[1:], *duplicate_passage_states):
            self.is_repeated[state] = True

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest repeated sequence ending at each word."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        is_repeated = self.is_repeated
        state = length = 0
        for word in words:
            while not (
                (target := transitions[state].get(word)) and is_repeated[target]
            ):
                if not state:
                    break
                state = suffix_links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            yield length

    def repeated_spans(self, passage: bytes, min_words: int) -> list[tuple[int, int]]:
        """Return the maximal half-open word spans covered by repeats of at least ``min_words`` words."""
        starts, ends = [], []
        for end, length in enumerate(self.matching_statistics(passage.split()), 1):
            if length >= min_words:
                if ends and end - length <= ends[-1]:
                    ends[-1] = end
                else:
                    starts.append(end - length)
                    ends.append(end)
        return list(zip(starts, ends))

    def _extend(self, state: int, word: bytes | int) -> int:
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        new_state = len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while (
            state >= 0
            and (target := transitions[state].setdefault(word, new_state)) == new_state
        ):
            state = suffix_links[state]
        if state >= 0 and lengths[target] == lengths[state] + 1:
            suffix_links[new_state] = target
        elif state >= 0:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
            suffix_links[new_state] = suffix_links[target] = clone
        return new_state
