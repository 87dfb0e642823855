"""What many weak voters say about a yes-or-no label, judged by a generative model of how they vote."""

import numpy as np


class LabelModel:
    """Each voter votes or stays silent; how often depends on the true label and on one other voter, its parent.

    The parents form a tree that follows the strongest correlations left once the label is known, so voters that
    repeat each other do not count as independent witnesses.  Expectation maximisation fits the rates.
    """

    def __init__(self, votes: np.ndarray, unknown: np.ndarray, no: np.ndarray, yes: np.ndarray, rounds: int = 60):
        """``votes`` holds the distinct patterns of votes, the other arguments how many documents without a known label, and
        with each label, show a pattern.  Known labels weigh as much as all unknown ones together."""
        known = max(no.sum() + yes.sum(), 1)
        weight = max(1.0, unknown.sum() / known)
        self.posterior = np.where(votes.sum(axis=1) >= 2, 0.9, 0.05)
        if yes.sum() and no.sum():
            self.posterior = (yes + 0.1) / (yes + no + 1)
        for _ in range(rounds):
            for_yes, for_no = unknown * self.posterior + weight * yes, unknown * (1 - self.posterior) + weight * no
            self.fit(votes, np.stack([for_no, for_yes]))
            self.posterior = self.judge(votes)

    def fit(self, votes: np.ndarray, mass: np.ndarray) -> None:
        """Rates and tree from patterns whose mass is split between no (0) and yes (1)."""
        m = votes.shape[1]
        total = mass.sum(axis=1) + 2
        self.prior = total / total.sum()
        v = votes.astype(float)
        one = (mass @ v + 1) / total[:, None]
        both = np.stack([(v.T * w) @ v for w in mass]) + 0.25
        both /= total[:, None, None]
        gain = np.zeros((m, m))
        for y in (0, 1):
            a, b = one[y][:, None], one[y][None, :]
            for joint, x, z in ((both[y], a, b), (a - both[y], a, 1 - b), (b - both[y], 1 - a, b), (1 - a - b + both[y], 1 - a, 1 - b)):
                joint = np.maximum(joint, 1e-12)
                gain += self.prior[y] * joint * np.log(joint / (x * z))
        self.parent, inside = np.full(m, -1), [0]
        while len(inside) < m:
            outside = [j for j in range(m) if j not in inside]
            at, to = np.unravel_index(gain[np.ix_(inside, outside)].argmax(), (len(inside), len(outside)))
            self.parent[outside[to]] = inside[at]
            inside.append(outside[to])
        # rate[y, parent's vote, j]: how often voter j votes.
        child, parent = np.arange(m), np.maximum(self.parent, 0)
        with_parent = both[:, child, parent] / one[:, parent]
        without = np.maximum(one - both[:, child, parent], 0.25 / total[:, None]) / (1 - one[:, parent])
        root = self.parent < 0
        self.rate = np.clip(np.stack([np.where(root, one, without), np.where(root, one, with_parent)], axis=1), 1e-6, 1 - 1e-6)

    def judge(self, votes: np.ndarray) -> np.ndarray:
        """The probability of yes for each pattern of votes."""
        led = votes[:, np.maximum(self.parent, 0)].astype(int)
        rate = self.rate[:, led, np.arange(votes.shape[1])]
        told = np.log(np.where(votes, rate, 1 - rate)).sum(axis=2) + np.log(self.prior)[:, None]
        return 1 / (1 + np.exp(np.clip(told[0] - told[1], -500, 500)))
