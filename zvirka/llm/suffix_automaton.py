"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each passage."""

from collections.abc import Iterable, Iterator

from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Per state: transitions, suffix link, length of the longest passage, and id of the first document containing it.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]

# Sentinel that terminates each passage. It never equals a word.
_SEPARATOR = b" "


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> Automaton:
    """Build a suffix automaton from ``(doc_id, text)`` pairs, which must be sorted by ascending id."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_doc_ids = [0]
    last = 0
    for doc_id, text in passages:
        for word in (*text.split(), _SEPARATOR):
            state, last, link = last, len(transitions), 0
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state >= 0 and lengths[target] == lengths[state] + 1:
                link = target
            elif state >= 0:
                link = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                suffix_links[target] = link
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = link
                    state = suffix_links[state]
            suffix_links[last] = link
    return transitions, suffix_links, lengths, first_doc_ids


def find_matching_spans(
    automaton: Automaton, text: bytes, doc_id: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the maximal word ranges of ``text`` whose ``min_words`` windows all occur in documents before ``doc_id``.

    ``match_length`` is the matching statistic: the length of the longest such match ending at the current word.
    """
    transitions, suffix_links, lengths, first_doc_ids = automaton
    state = match_length = start = end = 0
    for position, word in enumerate(text.split(), 1):
        while not (
            (target := transitions[state].get(word)) and first_doc_ids[target] < doc_id
        ):
            if not state:
                match_length = 0
                break
            state = suffix_links[state]
            match_length = lengths[state]
        else:
            state, match_length = target, match_length + 1
        if match_length >= min_words:
            if not end or position > end + 1:
                if end:
                    yield start, end
                start = position - match_length
            end = position
    if end:
        yield start, end
