"""A semi-Markov conditional random field over spans of personal data.

A stretch of text is cut into atoms: words, blanks and single signs. The model
scores whole candidate spans, whose features see the complete span at once: its
shape, its number of digits, its check sum, what stands around it. Dynamic
programming over spans of limited length then picks borders and kinds together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

ATOM = re.compile(r"[^\W_]+|\s+|.", re.DOTALL)
MAX_ATOMS = 26
AT = frozenset(("@", "at"))
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


class Candidates:
    """The spans of a text that might be personal data, with their features."""

    def __init__(self, text: str):
        atoms = [m.span() for m in ATOM.finditer(text)]
        self.size = len(atoms)
        self.spans: list[tuple[int, int]] = []
        self.offsets: list[tuple[int, int]] = []
        self.features: list[list[str]] = []
        words = [text[a:b] for a, b in atoms]
        for i, first in enumerate(words):
            if not (first[0].isalnum() or first in "+("):
                continue
            shape, digits, at = [], "", False
            for j in range(i, min(i + MAX_ATOMS, self.size)):
                word = words[j]
                figures = word.isascii() and word.isdigit()
                shape.append(str(len(word)) if figures else "a" if word[0].isalnum() and word not in ("at", "dot") else word[:3])
                digits += word if figures else ""
                at |= word in AT
                if word[0].isalnum() and (at and j > i + 1 or len(digits) >= 7):
                    self.spans.append((i, j + 1))
                    self.offsets.append((atoms[i][0], atoms[j][1]))
                    self.features.append(self._describe(words, i, j, shape, digits, at))

    def _describe(self, words: list[str], i: int, j: int, shape: list[str], digits: str, at: bool) -> list[str]:
        before, after = words[i - 1] if i else " ", words[j + 1] if j + 1 < self.size else " "
        further = words[j + 2][0] if j + 2 < self.size else " "
        found = [
            "any",
            "shape " + "".join(shape),
            f"digits {len(digits)}",
            f"at {at}, letters {'a' in shape}",
            f"open brackets {shape.count('(') - shape.count(')')}",
            f"glued before {not before.isspace()}",
            f"goes on {after in '-.@/:' and further.isalnum()}",
        ]
        return found + ([f"checked {luhn(digits)}"] if 13 <= len(digits) <= 19 else [])


class SpanModel:
    """Weights of span features for each kind."""

    def __init__(self, kinds: Iterable[str]):
        self.kinds = list(kinds)
        self.weights: dict[str, np.ndarray] = {}

    def _scores(self, found: Candidates) -> np.ndarray:
        nothing = np.zeros(len(self.kinds))
        return np.array([sum((self.weights.get(f, nothing) for f in names), nothing) for names in found.features])

    def _chances(self, found: Candidates) -> tuple[np.ndarray, np.ndarray]:
        """The scores, and the probability of every span and kind among all segmentations."""
        scores = self._scores(found)
        ending, starting = defaultdict(list), defaultdict(list)
        for k, (i, j) in enumerate(found.spans):
            ending[j].append(k)
            starting[i].append(k)
        forward, backward = np.zeros(found.size + 1), np.zeros(found.size + 1)
        for j in range(1, found.size + 1):
            terms = [forward[j - 1], *(forward[found.spans[k][0]] + s for k in ending[j] for s in scores[k])]
            forward[j] = np.logaddexp.reduce(terms)
        for i in range(found.size - 1, -1, -1):
            terms = [backward[i + 1], *(backward[found.spans[k][1]] + s for k in starting[i] for s in scores[k])]
            backward[i] = np.logaddexp.reduce(terms)
        i, j = np.array(found.spans).T
        return scores, np.exp(forward[i][:, None] + scores + backward[j][:, None] - forward[-1])

    def fit(self, examples: list[tuple[str, list[Span]]], passes: int = 5, step: float = 0.5) -> SpanModel:
        """Raise the likelihood of the labelled spans by adaptive gradient steps."""
        prepared = [(Candidates(text), {(a, b): self.kinds.index(k) for a, b, k in spans}) for text, spans in examples]
        squares: dict[str, np.ndarray] = {}
        for _ in range(passes):
            for found, labels in prepared:
                if not found.spans:
                    continue
                errors = -self._chances(found)[1]
                for k, offsets in enumerate(found.offsets):
                    if offsets in labels:
                        errors[k, labels[offsets]] += 1
                slopes: dict[str, np.ndarray] = {}
                for k in np.flatnonzero(np.abs(errors).max(axis=1) > 1e-3).tolist():
                    for name in found.features[k]:
                        slopes[name] = slopes.get(name, 0) + errors[k]
                for name, slope in slopes.items():
                    squares[name] = squares.get(name, 1e-6) + slope**2
                    self.weights[name] = self.weights.get(name, 0) + step * slope / np.sqrt(squares[name])
        return self

    def find(self, text: str, certainty: float = 0.75) -> list[Span]:
        """The spans of the best segmentation that have at least this probability."""
        found = Candidates(text)
        if not found.spans or not self.weights:
            return []
        scores, chances = self._chances(found)
        ending = defaultdict(list)
        for k, (_, j) in enumerate(found.spans):
            ending[j].append(k)
        best, choice = np.zeros(found.size + 1), [None] * (found.size + 1)
        for j in range(1, found.size + 1):
            best[j] = best[j - 1]
            for k in ending[j]:
                if (total := best[found.spans[k][0]] + scores[k].max()) > best[j]:
                    best[j], choice[j] = total, k
        spans, j = [], found.size
        while j:
            k = choice[j]
            if k is None:
                j -= 1
                continue
            kind = int(scores[k].argmax())
            if chances[k, kind] >= certainty:
                spans.append((*found.offsets[k], self.kinds[kind]))
            j = found.spans[k][0]
        return spans[::-1]
