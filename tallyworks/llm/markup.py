"""Compile licence templates written in SPDX-style markup into word-level automata.

    <<beginOptional>> text <<endOptional>>       optional region; can be nested
    <<var;name=holder;words=1-12>>               named capture of any words, within the given word count range

All other text is mandatory. Matching ignores case (A-Z), ASCII punctuation and whitespace.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from tallyworks.llm.words import ASCII_FOLDING

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE = re.compile(r"var;name=(\w+);words=(\d+)-(\d+)")

Captures = tuple[tuple[str, bytes], ...]


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(ASCII_FOLDING).split()


@dataclass(frozen=True)
class Match:
    """A template match spanning words `start:end`, with the values captured by its replaceable regions."""

    start: int
    end: int
    values: dict[str, str]


@dataclass(frozen=True)
class Automaton:
    """A word-level NFA in which state i consumes a word matching `steps[i]` and transitions to state i + 1.

    A `bytes` step matches a literal word; a `str` step matches any word and captures it under that name.
    `reachable[i]` is the epsilon closure of state i, starting with i itself. The accepting state is `len(steps)`.
    """

    steps: tuple[bytes | str, ...]
    reachable: tuple[tuple[int, ...], ...]
    mandatory: frozenset[bytes]

    @classmethod
    def compile(cls, template: str) -> "Automaton":
        steps: list[bytes | str] = []
        epsilon_edges: list[tuple[int, int]] = []
        open_regions: list[int] = []
        mandatory: set[bytes] = set()
        for index, part in enumerate(_TAG.split(template)):
            if index % 2 == 0:
                words = split_words(part.encode())
                steps += words
                mandatory.update(() if open_regions else words)
            elif part == "beginOptional":
                open_regions.append(len(steps))
            elif part == "endOptional" and open_regions:
                epsilon_edges.append((open_regions.pop(), len(steps)))
            elif (variable := _VARIABLE.fullmatch(part)) and int(variable[2]) <= int(
                variable[3]
            ):
                min_end, max_end = len(steps) + int(variable[2]), len(steps) + int(
                    variable[3]
                )
                epsilon_edges += [(state, max_end) for state in range(min_end, max_end)]
                steps += [variable[1]] * int(variable[3])
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if open_regions or not mandatory:
            raise ValueError(
                "a template must close its optional regions and have some mandatory wording"
            )

        reachable = [{state} for state in range(len(steps) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            reachable[source] |= reachable[target]
        return cls(
            tuple(steps),
            tuple(tuple(sorted(states)) for states in reachable),
            frozenset(mandatory),
        )

    def matches(self, words: list[bytes]) -> Iterator[Match]:
        """Yield non-overlapping, leftmost-longest matches."""
        initial_steps = {self.steps[state] for state in self.reachable[0]}
        starts_with_wildcard = any(isinstance(step, str) for step in initial_steps)
        end = 0
        for start in [
            position
            for position, word in enumerate(words)
            if starts_with_wildcard or word in initial_steps
        ]:
            if start >= end and (match := self._longest_from(words, start)):
                end = match.end
                yield match

    def _longest_from(self, words: list[bytes], start: int) -> Match | None:
        """Return the longest match at `start`, or None. Tracks all active states at once to avoid backtracking."""
        active: dict[int, Captures] = dict.fromkeys(self.reachable[0], ())
        position, longest_match = start, None
        while active and position < len(words):
            word, next_active = words[position], {}
            # Visit later states first, so a literal takes precedence over a wildcard that could match the same word.
            for state in sorted(active, reverse=True):
                step, captures = self.steps[state], active[state]
                if isinstance(step, str):
                    captures = (*captures, (step, word))
                elif step != word:
                    continue
                for target in self.reachable[state + 1]:
                    next_active.setdefault(target, captures)
            active, position = next_active, position + 1
            if len(self.steps) in active:
                longest_match = Match(
                    start, position, _decode_captures(active.pop(len(self.steps)))
                )
        return longest_match


def _decode_captures(captures: Captures) -> dict[str, str]:
    names = dict.fromkeys(name for name, _ in captures)
    return {
        name: b" ".join(word for region, word in captures if region == name).decode()
        for name in names
    }
