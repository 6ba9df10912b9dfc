"""Estimate the guesses needed to crack a password, based on Wheeler, "Low-Budget Password Strength Estimation" (2016).

The attacker is assumed to concatenate words, dates, repeats, keyboard walks and brute-force segments. Guess counts
multiply, so their logarithms add, and a password's cost is that of its minimum-cost segmentation.
All costs are base-10 logarithms of guess counts.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from math import inf, log10
from typing import NamedTuple

# Words commonly used in passwords, in roughly descending order of frequency.
COMMON_WORDS = """
password admin qwerty letmein welcome secret login pass test changeme default root user guest iloveyou dragon monkey
master hello love football baseball sunshine princess shadow superman batman starwars freedom whatever trustno
computer internet access example sample dummy demo token key your my the new old temp none null true false here
summer winter spring autumn january february march april may june july august september october november december
monday friday sunday michael jennifer jordan thomas daniel jessica charlie robert andrew ashley maria anna soccer
hockey tiger hunter ranger killer ninja angel flower cookie cheese coffee pepper orange purple silver golden black
blue green red money happy magic family correct horse battery staple server database system manager service company
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above it.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("013457@$!", "oieastasi")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19[3-9][0-9]|20[0-2][0-9])"
# Date formats, each paired with its number of possible values over 100 years.
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), 100)] + [
    (re.compile(f"(?=({separator.join(order)}))"), 36_500 * n_separators)
    for year in (_YEAR, "[0-9]{2}")
    for order in ((_DAY, _MONTH, year), (_MONTH, _DAY, year), (year, _MONTH, _DAY))
    for separator, n_separators in (("", 1), ("[-./_]", 4))
]
_REPEAT_PATTERNS = [re.compile(r"(.)\1{2,}+", re.DOTALL)] + [
    re.compile(rf"(.{{{period}}})\1++", re.DOTALL) for period in range(2, 17)
]
_MIN_WALK_LENGTH = 3

# At each segment boundary, the attacker must also guess which pattern comes next.
SEGMENT_BOUNDARY_COST = log10(6)


class Segment(NamedTuple):
    """A span of a password, with the pattern it matches and the cost of guessing it."""

    start: int
    end: int
    pattern: str
    cost: float


def character_cost(character: str) -> float:
    """Return the cost of brute-forcing one character."""
    if character in string.digits:
        return 1.0
    return log10(26) if character in string.ascii_letters else log10(33)


def total_cost(segments: list[Segment]) -> float:
    """Sum the costs of the segments and the boundaries between them."""
    return sum(segment.cost for segment in segments) + SEGMENT_BOUNDARY_COST * max(
        len(segments) - 1, 0
    )


class GuessEstimator:
    """Guess cost estimator for a dictionary attack that tries ``ranked_words`` in order."""

    def __init__(self, ranked_words: Iterable[str] = COMMON_WORDS) -> None:
        words = dict.fromkeys(word.translate(_LOWER_CASE) for word in ranked_words)
        self._ranks = {word: rank for rank, word in enumerate(words, 1)}
        self._word_beginnings = {
            word[:length] for word in words for length in range(1, len(word) + 1)
        }

    def cheapest(self, password: str) -> list[Segment]:
        """Find the minimum-cost segmentation, in time linear in the password length."""
        matches_by_end = defaultdict(list)
        for match in self.matches(password):
            matches_by_end[match.end].append(match)

        # Of the brute-force segments ending at a position, only the one on the minimum-cost path needs to be tracked.
        min_costs, last_segments = [0.0], [None]
        brute_force = Segment(0, 0, "brute_force", inf)
        for i, character in enumerate(password):
            if min_costs[i] < min_costs[brute_force.start] + brute_force.cost:
                brute_force = Segment(i, i, "brute_force", 0.0)
            brute_force = Segment(
                brute_force.start,
                i + 1,
                "brute_force",
                brute_force.cost + character_cost(character),
            )
            best = min(
                [brute_force, *matches_by_end.pop(i + 1, ())],
                key=lambda seg: min_costs[seg.start] + seg.cost,
            )
            min_costs.append(min_costs[best.start] + best.cost + SEGMENT_BOUNDARY_COST)
            last_segments.append(best)

        segments, end = [], len(password)
        while end:
            segments.append(last_segments[end])
            end = segments[-1].start
        return segments[::-1]

    def matches(self, password: str) -> Iterator[Segment]:
        """Yield every segment that matches a pattern other than brute force. Segments may overlap."""
        yield from self._words(password)
        yield from self._repeats(password)
        yield from _match_dates(password)
        yield from _match_walks(
            password,
            "keyboard_walk",
            _key_step,
            len(_KEY_POSITIONS),
            len(_ADJACENT_KEY_OFFSETS),
        )
        yield from _match_walks(password, "sequence", _alphabet_step, 26, 2)

    def _words(self, password: str) -> Iterator[Segment]:
        lowercased = password.translate(_LOWER_CASE)
        for variant in dict.fromkeys(
            [lowercased, lowercased.translate(LEET_SUBSTITUTIONS)]
        ):
            for start in range(len(variant)):
                end = start + 1
                while (
                    end <= len(variant)
                    and (word := variant[start:end]) in self._word_beginnings
                ):
                    if word in self._ranks:
                        cost = log10(self._ranks[word] + 1) + _variation_cost(
                            password[start:end], word
                        )
                        yield Segment(start, end, "word", cost)
                    end += 1

    def _repeats(self, password: str) -> Iterator[Segment]:
        for regex in _REPEAT_PATTERNS:
            for match in regex.finditer(password):
                unit = match[1]
                n_repeats = len(match[0]) // len(match[1])
                yield Segment(
                    *match.span(),
                    "repeat",
                    total_cost(self.cheapest(unit)) + log10(n_repeats),
                )


def _variation_cost(token: str, word: str) -> float:
    """Return the cost of uppercase and leetspeak substitutions. Each doubles the guesses; all caps counts as one."""
    n_changes = sum(
        actual != expected for actual, expected in zip(token, word, strict=True)
    )
    return log10(2) * (min(n_changes, 1) if token == word.upper() else n_changes)


def _match_dates(password: str) -> Iterator[Segment]:
    for regex, n_values in _DATE_PATTERNS:
        for match in regex.finditer(password):
            yield Segment(*match.span(1), "date", log10(n_values))


def _key_step(key: str, next_key: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[key],
        _KEY_POSITIONS[next_key],
    )
    step = (next_row - row, next_column - column)
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(character: str, next_character: str) -> int | None:
    step = ord(next_character) - ord(character)
    return step if abs(step) == 1 else None


def _match_walks(
    password: str, pattern: str, step_fn: Callable, n_starts: int, n_directions: int
) -> Iterator[Segment]:
    """Yield the prefixes and suffixes of each maximal walk. Each turn adds the cost of choosing a direction."""
    offset = 0
    for is_walk, run in groupby(
        (step_fn(*pair) for pair in pairwise(password)), key=bool
    ):
        steps = list(run)
        if is_walk:
            turns = list(
                accumulate((prev != curr for prev, curr in pairwise(steps)), initial=0)
            )
            length = len(steps) + 1
            prefixes = [(0, end) for end in range(_MIN_WALK_LENGTH, length + 1)]
            for start, end in prefixes + [
                (start, length) for start in range(1, length - _MIN_WALK_LENGTH + 1)
            ]:
                n_choices = 1 + turns[end - 2] - turns[start]
                cost = log10(n_starts * (end - start)) + n_choices * log10(n_directions)
                yield Segment(offset + start, offset + end, pattern, cost)
        offset += len(steps)
