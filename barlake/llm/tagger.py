"""A character-level bidirectional LSTM with conditional-random-field transitions, in numpy.

It reads windows of character ids and gives each character a tag.  Tag 0 is
outside any span; span kind ``k`` begins with tag ``1 + 2 k`` and goes on with
tag ``2 + 2 k``.
"""

from __future__ import annotations

import numpy as np

HIDDEN, EMBEDDED = 20, 12
Weights = dict[str, np.ndarray]


def new_weights(characters: int, kinds: int, seed: int = 3) -> Weights:
    rng, tags = np.random.default_rng(seed), 1 + 2 * kinds
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    weights = {"embed": draw(characters, EMBEDDED) * 3, "out": draw(2 * HIDDEN, tags),
               "out_bias": np.zeros(tags, np.float32), "steps": np.zeros((tags, tags), np.float32)}
    for side in ("left", "right"):
        weights[f"{side}_in"] = draw(EMBEDDED, 4 * HIDDEN)
        weights[f"{side}_own"] = draw(HIDDEN, 4 * HIDDEN)
        weights[f"{side}_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, weights: Weights, side: str) -> tuple[np.ndarray, list]:
    """Hidden states for ``x`` (time, window, embedding), and what the way back needs."""
    gates = x @ weights[f"{side}_in"] + weights[f"{side}_bias"]
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = gates[t] + h @ weights[f"{side}_own"]
        s, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        write, keep, show = s[:, :HIDDEN], s[:, HIDDEN: 2 * HIDDEN], s[:, 2 * HIDDEN:]
        before, h_before = c, h
        c = keep * before + write * new
        seen = np.tanh(c)
        h = out[t] = show * seen
        kept.append((write, keep, show, new, before, seen, h_before))
    return out, kept


def _unread(x: np.ndarray, kept: list, slope: np.ndarray, weights: Weights, side: str, grads: Weights) -> np.ndarray:
    """Gradient for ``x``, given that for the hidden states; adds the weights' gradients."""
    dh = dc = np.zeros_like(slope[0])
    dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    own = weights[f"{side}_own"]
    grads[f"{side}_own"] = np.zeros_like(own)
    for t in reversed(range(len(x))):
        write, keep, show, new, before, seen, h_before = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * show * (1 - seen**2)
        dz[t] = np.concatenate([dc * new * write * (1 - write), dc * before * keep * (1 - keep),
                                dh * seen * show * (1 - show), dc * write * (1 - new**2)], 1)
        grads[f"{side}_own"] += h_before.T @ dz[t]
        dh, dc = dz[t] @ own.T, dc * keep
    flat = dz.reshape(-1, 4 * HIDDEN)
    grads[f"{side}_in"] = x.reshape(-1, x.shape[2]).T @ flat
    grads[f"{side}_bias"] = flat.sum(0)
    return dz @ weights[f"{side}_in"].T


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def loss_and_gradients(weights: Weights, ids: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of ``tags`` for the windows ``ids``, both (window, time)."""
    ids, tags = ids.T, tags.T
    time, count = ids.shape
    x, grads = weights["embed"][ids], {}
    left, left_kept = _read(x, weights, "left")
    right, right_kept = _read(x[::-1], weights, "right")
    both = np.concatenate([left, right[::-1]], 2)
    scores, steps = both @ weights["out"] + weights["out_bias"], weights["steps"]
    ahead, back = [scores[0]], [np.zeros_like(scores[0])]
    for t in range(1, time):
        ahead.append(_log_sum(ahead[-1][:, :, None] + steps, 1) + scores[t])
        back.append(_log_sum(steps + (scores[-t] + back[-1])[:, None, :], 2))
    back.reverse()
    total = _log_sum(ahead[-1], 1)
    rows = np.arange(count)
    truth = sum(scores[t, rows, tags[t]] for t in range(time)) + steps[tags[:-1], tags[1:]].sum(0)
    slope = np.exp(np.stack(ahead) + np.stack(back) - total[:, None])
    pairs = np.exp(np.stack(ahead[:-1])[..., None] + steps + (scores[1:] + np.stack(back[1:]))[:, :, None, :]
                   - total[:, None, None]).sum((0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    slope[np.arange(time)[:, None], rows, tags] -= 1
    slope = (slope / count).astype(np.float32)
    grads["steps"] = (pairs / count).astype(np.float32)
    grads["out"] = both.reshape(-1, 2 * HIDDEN).T @ slope.reshape(-1, slope.shape[2])
    grads["out_bias"] = slope.sum((0, 1))
    down = slope @ weights["out"].T
    dx = _unread(x, left_kept, down[..., :HIDDEN], weights, "left", grads)
    dx = dx + _unread(x[::-1], right_kept, down[::-1, :, HIDDEN:], weights, "right", grads)[::-1]
    grads["embed"] = np.zeros_like(weights["embed"])
    np.add.at(grads["embed"], ids, dx)
    return float((total - truth).mean()), grads


def train(ids: np.ndarray, tags: np.ndarray, characters: int, kinds: int, epochs: int = 6, batch: int = 64,
          rate: float = 0.02, seed: int = 3) -> Weights:
    """Fit with Adam and a falling rate.  The same input gives the same weights."""
    weights, rng = new_weights(characters, kinds, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    done, steps = 0, epochs * -(-len(ids) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for start in range(0, len(ids), batch):
            part = order[start: start + batch]
            _, grads = loss_and_gradients(weights, ids[part], tags[part])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            done += 1
            speed = rate * (1 - 0.9 * done / steps)
            for k, g in grads.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                weights[k] -= speed * (mean[k] / (1 - 0.9**done)) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-8)
    return weights


def best_tags(weights: Weights, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most likely tags of each window, and how far each character's tag score is above "outside"."""
    x = weights["embed"][ids.T]
    both = np.concatenate([_read(x, weights, "left")[0], _read(x[::-1], weights, "right")[0][::-1]], 2)
    scores, steps = both @ weights["out"] + weights["out_bias"], weights["steps"]
    best, came = scores[0], []
    for t in range(1, len(scores)):
        ways = best[:, :, None] + steps
        came.append(ways.argmax(1))
        best = ways.max(1) + scores[t]
    rows, tag = np.arange(len(ids)), best.argmax(1)
    tags = [tag]
    for back in reversed(came):
        tag = back[rows, tag]
        tags.append(tag)
    tags = np.stack(tags[::-1], 1)
    margin = np.take_along_axis(scores.transpose(1, 0, 2), tags[..., None], 2)[..., 0] - scores[..., 0].T
    return tags, margin
