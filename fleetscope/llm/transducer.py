"""A minimal acyclic transducer that numbers the words of a sorted list.

Words share states from the front and from the back, so that a large vocabulary takes
little more room than its distinct beginnings and endings. Every arc carries the number
of words that come before those behind it; the sum along a word's arcs is the word's
place in the list. Building it reads the list once, in order.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    labels: np.ndarray  # 256 * state + byte for each arc, ascending
    targets: np.ndarray  # the state each arc leads to
    outputs: np.ndarray  # how many words come before those behind the arc
    accepts: np.ndarray  # for each state, whether a word ends there; the last one is the start

    @classmethod
    def of(cls, words: Iterable[bytes]) -> Transducer:
        """The transducer of `words`, which are distinct and ascend by their bytes."""
        states: dict[tuple, int] = {}
        behind: list[int] = []  # how many words each state leads to
        last, ends, arcs = b"", [False], [[]]  # the last word, and the open states along it

        def close(depth: int) -> int:
            for k in range(len(last), depth - 1, -1):
                state = (ends.pop(), tuple(arcs.pop()))
                if (number := states.get(state)) is None:
                    number = states[state] = len(states)
                    behind.append(state[0] + sum(behind[target] for _, target in state[1]))
                if k:
                    arcs[-1].append((last[k - 1], number))
            return number

        for word in words:
            same = next((k for k, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
            if same < len(last):
                close(same + 1)
            ends += [False] * (len(word) - same)
            arcs += [[] for _ in range(len(word) - same)]
            ends[-1], last = True, word
        close(0)  # the start has the longest ways, so no other state equals it

        labels, targets, outputs = [], [], []
        for number, (accepts, out) in enumerate(states):
            before = int(accepts)
            for byte, target in out:
                labels.append(number << 8 | byte)
                targets.append(target)
                outputs.append(before)
                before += behind[target]
        return cls(*(np.array(x, np.int64) for x in (labels, targets, outputs)), np.array([state[0] for state in states]))

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each data[start:end], its place in the list from 0, or -1 if it isn't there. All advance together."""
        place = np.zeros(len(starts), np.int64)
        state = np.full(len(starts), len(self.accepts) - 1)
        alive, at = np.arange(len(starts)), starts.copy()
        while len(alive):
            going = at < ends[alive]
            done = alive[~going]
            place[done[~self.accepts[state[done]]]] = -1
            alive, at = alive[going], at[going]
            label = state[alive] << 8 | data[at]
            arc = np.searchsorted(self.labels, label)
            found = arc < len(self.labels)
            found[found] = self.labels[arc[found]] == label[found]
            place[alive[~found]] = -1
            alive, at, arc = alive[found], at[found] + 1, arc[found]
            place[alive] += self.outputs[arc]
            state[alive] = self.targets[arc]
        return place
