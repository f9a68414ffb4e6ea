"""Finding lexicon terms in text, misspelled ones included.

A trie holds the lexicon and a Levenshtein automaton says which words lie within a few
edits of a term.  Their intersection is computed once per lexicon and made deterministic:
a state is a set of (trie node, edits so far), a transition reads one letter of the text.
Scanning then walks all words of many texts at the same time with array look-ups, and
nearly every word is dismissed after its first letters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

NOT_A_WORD, OTHER = 0, 1  # letter classes; the lexicon's own letters follow
DEAD, ROOT = 0, 1


def allowed_edits(term: str) -> int:
    """Short words are close to many others, so only longer terms tolerate an edit."""
    return int(len(term) >= 5)


class TermFinder:
    """Finds words within ``allowed_edits`` of a term; terms are lower-case words."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        letters = sorted(set("".join(terms)))
        classes = {letter: OTHER + 1 + i for i, letter in enumerate(letters)}
        self.classes = word_characters().copy()
        for letter, number in classes.items():
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.classes[ord(form)] = number

        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        budget = [0]  # the most edits that any term below a node allows
        for number, term in enumerate(terms):
            node = 0
            budget[0] = max(budget[0], allowed_edits(term))
            for letter in term:
                if classes[letter] not in children[node]:
                    children[node][classes[letter]] = len(children)
                    children.append({})
                    budget.append(0)
                node = children[node][classes[letter]]
                budget[node] = max(budget[node], allowed_edits(term))
            ends[node] = number

        def closed(pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With what leaving out letters of the term reaches; only the fewest edits per node."""
            least: dict[int, int] = {}
            stack = list(pairs)
            while stack:
                node, edits = stack.pop()
                if edits <= budget[node] and edits < least.get(node, edits + 1):
                    least[node] = edits
                    stack += [(child, edits + 1) for child in children[node].values()]
            return frozenset(least.items())

        start = closed({(0, 0)})
        numbers = {frozenset(): DEAD, start: ROOT}
        waiting = [start]
        steps = [np.zeros(OTHER + 1 + len(letters), np.int32) for _ in range(2)]
        found = [(-1, 0), (-1, 0)]
        while waiting:
            state = waiting.pop()
            row = steps[numbers[state]]
            # A letter that no node of the state expects leads where OTHER does.
            for letter in sorted({OTHER}.union(*(children[node] for node, _ in state))):
                reached = set()
                for node, edits in state:
                    reached.add((node, edits + 1))  # a letter too many
                    for expected, child in children[node].items():
                        reached.add((child, edits + (expected != letter)))
                target = closed(reached)
                if target not in numbers:
                    numbers[target] = len(steps)
                    steps.append(np.zeros_like(row))
                    waiting.append(target)
                    hits = [(e, ends[n]) for n, e in target if n in ends and e <= allowed_edits(terms[ends[n]])]
                    edits, term = min(hits, default=(0, -1))
                    found.append((term, edits))
                if letter == OTHER:
                    row[OTHER:] = numbers[target]
                row[letter] = numbers[target]
        self.steps = np.stack(steps)
        self.term_of, self.edits_of = np.array(found).T

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, term number and edits of each hit, and the start of every word."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = np.append(self.classes[codes], NOT_A_WORD)
        inside = classes != NOT_A_WORD
        words = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        begin, at, state = words, words, np.full(len(words), ROOT, np.int32)
        hits = []
        while len(at):
            letter = classes[at]
            ended = letter == NOT_A_WORD
            done = ended & (self.term_of[state] >= 0)
            if done.any():
                hits.append(np.stack([begin[done], at[done], self.term_of[state[done]], self.edits_of[state[done]]]))
            state = np.where(ended, DEAD, self.steps[state, letter])
            alive = state != DEAD
            begin, at, state = begin[alive], at[alive] + 1, state[alive]
        start, end, term, edits = np.concatenate(hits, axis=1) if hits else np.empty((4, 0), np.int64)
        order = np.argsort(start, kind="stable")
        return start[order], end[order], term[order], edits[order], words


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For each code point, whether it is part of words: letters and digits."""
    return np.array([OTHER if chr(c).isalnum() else NOT_A_WORD for c in range(0x110000)], np.uint8)


@lru_cache(maxsize=1)
def term_finder(terms: tuple[str, ...]) -> TermFinder:
    """The finder of a lexicon, built once in each Python worker."""
    return TermFinder(list(terms))
