"""Linear-chain conditional random fields over many sequences at once."""

from __future__ import annotations

import numpy as np

#: Steps of a training sequence; longer ones are cut, and every part is learned from.
TRAINING_STEPS = 64
#: Gradient steps of full size; later ones shrink in proportion to their number.
FULL_STEPS = 80
#: Steps of a part of a long sequence that is decoded side by side with the others.
BLOCK_STEPS = 128


class ChainCrf:
    """Scores of tags given features, and of each tag after another (from a start and to an end)."""

    def __init__(self, features: int, tags: int):
        self.tags = tags
        self.emission = np.zeros((features, tags))
        self.transition = np.zeros((tags, tags))
        self._turn = 0
        self._moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.emission, self.transition)]

    def weights(self) -> np.ndarray:
        """All scores in one array."""
        return np.concatenate([self.emission.ravel(), self.transition.ravel()])

    def set_weights(self, weights: np.ndarray) -> "ChainCrf":
        self.emission, self.transition = (part.reshape(old.shape) for part, old in zip(
            np.split(weights, [self.emission.size]), (self.emission, self.transition)))
        return self

    def fit(self, features: np.ndarray, tags: np.ndarray, first: np.ndarray, rounds: int = 80, penalty: float = 1e-3):
        """Maximise the likelihood of the tags by gradient steps over all sequences; ``first`` says where each begins.

        Further calls go on from there with other sequences, in ever smaller steps.
        """
        cuts = [np.arange(a, b, TRAINING_STEPS) for a, b in zip(first[:-1], first[1:]) if b > a]
        if not cuts:
            return self
        begin = np.concatenate(cuts)
        length = np.diff(np.append(begin, len(features)))
        steps = int(length.max())
        at = begin[:, None] + np.arange(steps)
        real = np.arange(steps) < length[:, None]
        at = np.where(real, at, 0)
        x, truth = features[at] * real[..., None], np.eye(self.tags)[tags[at]] * real[..., None]
        both_true = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])
        parameters = [self.emission, self.transition]
        for turn in range(self._turn + 1, self._turn + rounds + 1):
            size = 0.2 * min(1, FULL_STEPS / turn)
            single, both = self._expected((x @ self.emission.astype(x.dtype)).astype(float), real)
            missing = (truth - single).reshape(-1, self.tags).astype(x.dtype)
            gradients = [x.reshape(len(missing), -1).T @ missing, both_true - both]
            for p, g, m in zip(parameters, gradients, self._moments):
                g = g / len(features) - penalty * p
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g * g
                p += size * (m[0] / (1 - 0.9**turn)) / (np.sqrt(m[1] / (1 - 0.99**turn)) + 1e-8)
        self._turn += rounds
        return self

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag at each step, and expected number of each pair of tags.

        Ways to and from a step are added up as products, scaled to a sum of 1 at each step.
        """
        scores, real = scores.transpose(1, 0, 2), real.T[..., None]
        own = np.where(real, np.exp(scores - scores.max(axis=2, keepdims=True)), 1)
        follow = np.exp(self.transition - self.transition.max())
        ahead, behind = np.ones((2, *own.shape))
        ahead[0] = own[0]
        for t in range(1, len(own)):
            step = ahead[t - 1] @ follow * own[t]
            ahead[t] = np.where(real[t], step / (step @ np.ones((self.tags, 1))), ahead[t - 1])
        for t in range(len(own) - 2, -1, -1):
            step = (own[t + 1] * behind[t + 1]) @ follow.T
            behind[t] = np.where(real[t + 1], step / (step @ np.ones((self.tags, 1))), 1)
        single = ahead * behind
        single *= real / single.sum(axis=2, keepdims=True)
        before, after = ahead[:-1], (own * behind)[1:]
        before = before * (real[1:] / ((before @ follow) * after).sum(axis=2, keepdims=True))
        pairs = follow * (before.reshape(-1, self.tags).T @ after.reshape(-1, self.tags))
        return single.transpose(1, 0, 2), pairs

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Best tags of each sequence by Viterbi, all sequences side by side, the longest first."""
        scores = features @ self.emission
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, length = first[:-1][order], length[order]
        begin, length = begin[length > 0], length[length > 0]
        back = np.zeros(scores.shape, np.int8)
        tags = np.zeros(len(features), np.int64)
        if not len(begin):
            return tags
        best = scores[begin]
        running = [len(begin)]
        for t in range(1, int(length[0])):
            running.append(int(np.searchsorted(-length, -t)))
            ways = best[:running[t], :, None] + self.transition
            back[begin[:running[t]] + t] = ways.argmax(axis=1)
            best[:running[t]] = ways.max(axis=1) + scores[begin[:running[t]] + t]
        tag = best.argmax(axis=1)
        for t in range(int(length[0]) - 1, -1, -1):
            now = begin[:running[t]] + t
            tags[now] = tag[:running[t]]
            tag[:running[t]] = back[now, tag[:running[t]]]
        return tags

    def decode_long(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Best tags of each sequence by Viterbi, given the scores of each step's tags.

        Sequences are cut into blocks. All blocks are solved side by side, once for every tag
        that may stand at their first step; then the best way through each sequence's blocks is chosen.
        The result is that of one pass over each whole sequence.
        """
        tags, n = self.tags, np.diff(first)
        blocks = -(-n // BLOCK_STEPS)
        of = np.repeat(np.arange(len(n)), blocks)
        number = np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = first[:-1][of] + number * BLOCK_STEPS
        length = np.minimum(BLOCK_STEPS, first[1:][of] - begin)
        result = np.zeros(len(scores), np.int64)
        if not len(begin):
            return result
        order = np.argsort(-length, kind="stable")
        at, running = begin[order], np.searchsorted(-length[order], -np.arange(length.max()))
        best = np.where(np.eye(tags, dtype=bool), scores[at][:, None, :], -np.inf)
        back = np.zeros((len(scores), tags, tags), np.int8)
        for t in range(1, int(length.max())):
            now = at[:running[t]] + t
            ways = best[:running[t], :, :, None] + self.transition
            back[now] = ways.argmax(axis=2)
            best[:running[t]] = ways.max(axis=2) + scores[now][:, None, :]
        inside = np.empty_like(best)
        inside[order] = best
        enter, leave = self._join_blocks(inside, blocks)
        enter, tag = enter[order], leave[order]
        for t in range(int(length.max()) - 1, -1, -1):
            now = at[:running[t]] + t
            result[now] = tag[:running[t]]
            tag[:running[t]] = back[now, enter[:running[t]], tag[:running[t]]]
        return result

    def _join_blocks(self, inside: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last tag of each block on the best way; ``inside`` has the best score between any two."""
        start = np.cumsum(blocks) - blocks
        order = np.argsort(-blocks, kind="stable")
        start, blocks = start[order], blocks[order]
        running = np.searchsorted(-blocks, -np.arange(blocks[0]))
        chosen, before = np.zeros((2, len(inside), self.tags), np.int64)
        enter, leave = np.zeros((2, len(inside)), np.int64)
        total = np.zeros((running[0], self.tags))
        for k in range(int(blocks[0])):
            now = start[:running[k]] + k
            come = np.zeros((running[k], self.tags))
            if k:
                ways = total[:running[k], :, None] + self.transition
                before[now], come = ways.argmax(axis=1), ways.max(axis=1)
            ways = come[:, :, None] + inside[now]
            chosen[now], total[:running[k]] = ways.argmax(axis=1), ways.max(axis=1)
        tag = total.argmax(axis=1)
        for k in range(int(blocks[0]) - 1, -1, -1):
            now = start[:running[k]] + k
            leave[now] = tag[:running[k]]
            enter[now] = chosen[now, leave[now]]
            tag[:running[k]] = before[now, enter[now]]
        return enter, leave
