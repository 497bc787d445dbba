"""A small causal self-attention model over subword ids, in numpy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Outputs are chosen in two steps, first one of SIDE groups and then one of its SIDE members.
SIDE = 32
IDS = SIDE * SIDE
# The last id ends a text, and stands before its first piece.
END = IDS - 1
WIDTH = 32
# Tokens that a window scores; it starts as many tokens earlier.
STRIDE = 16

Parameters = dict[str, np.ndarray]


def new_parameters(seed: int = 1) -> Parameters:
    """Untrained parameters: outputs start at zero, so the prior alone speaks."""
    rng = np.random.default_rng(seed)
    some = lambda *shape: rng.normal(0, WIDTH**-0.5, shape).astype(np.float32)
    return {
        "token": some(IDS, WIDTH), "place": some(2 * STRIDE, WIDTH) * np.float32(0.3),
        "query": some(WIDTH, WIDTH), "key": some(WIDTH, WIDTH), "value": some(WIDTH, WIDTH),
        "own": some(WIDTH, WIDTH), "seen": some(WIDTH, WIDTH),
        "group": np.zeros((WIDTH, SIDE), np.float32), "member": np.zeros((SIDE, WIDTH, SIDE), np.float32),
    }


def pair_prior(pairs: np.ndarray, weight: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the next id after each id, from counts ``pairs[before, next]``: of its group, and within it."""
    single = pairs.sum(axis=0) + 0.5
    chance = (pairs + weight * single / single.sum()) / (pairs.sum(axis=1, keepdims=True) + weight)
    chance = chance.reshape(IDS, SIDE, SIDE)
    group = chance.sum(axis=2)
    return np.log(group).astype(np.float32), np.log(chance / group[:, :, None]).astype(np.float32)


def windows_of(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts that lie one after another in ``ids``, ``sizes[k]`` ids each.

    Returns each window's text, its number there, its inputs (two strides) and
    its targets (one stride, -1 beyond the end).  Every id is a target once.
    """
    counts = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (np.cumsum(sizes) - sizes)[text]
    at = number[:, None] * STRIDE + np.arange(-STRIDE, STRIDE)
    before = ids[np.clip(start[:, None] + at - 1, 0, len(ids) - 1)]
    inputs = np.where((at > 0) & (at < sizes[text, None]), before, END)
    at = at[:, STRIDE:]
    targets = np.where(at < sizes[text, None], ids[np.minimum(start[:, None] + at, len(ids) - 1)], -1)
    return text, number, inputs, targets


# A token sees itself and what stands before it; the first window of a text has nothing before its stride.
_FUTURE = np.where(np.arange(2 * STRIDE) > np.arange(STRIDE)[:, None] + STRIDE, -1e9, 0).astype(np.float32)
_NOTHING = np.where(np.arange(2 * STRIDE) < STRIDE, -1e9, 0).astype(np.float32)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` as one large product instead of one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _exp(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``exp(x)``, in place, and its sums over the last axis; sums of short rows are faster as a product."""
    np.exp(np.minimum(x, np.float32(60), out=x), out=x)
    return x, _times(x, np.ones((x.shape[-1], 1), np.float32)) + np.float32(1e-30)


def _sums_by_id(ids: np.ndarray, parts: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Sum of the rows of each id, for every array in ``parts``; numbers are added in twos, as complex ones."""
    ids = ids.ravel().astype(np.uint16)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    sums = []
    for part in parts:
        sums.append(np.zeros((IDS, WIDTH), np.float32))
        rows = part.reshape(-1, WIDTH).take(order, axis=0).view(np.complex64)
        sums[-1][ids[firsts]] = np.add.reduceat(rows, firsts, axis=0).view(np.float32)
    return sums


def run_windows(p: Parameters, prior: tuple[np.ndarray, np.ndarray], number: np.ndarray, inputs: np.ndarray, targets: np.ndarray, learn: bool = False):
    """Log probability of every target (0 beyond the end); with ``learn``, also the gradient of their mean, negated."""
    # A product with a token's and its place's vector is worked out once for each id and place, not at every token.
    late, all_places = (inputs[:, STRIDE:], slice(STRIDE, None)), (inputs, slice(None))
    part = lambda name, ids, at: (p["token"] @ p[name]).take(ids, axis=0) + p["place"][at] @ p[name]
    q, own, k, v = part("query", *late), part("own", *late), part("key", *all_places), part("value", *all_places)
    q *= np.float32(WIDTH**-0.5)
    scores = q @ k.transpose(0, 2, 1)
    scores += _FUTURE
    scores[number == 0] += _NOTHING
    seen, total = _exp(scores)
    seen /= total
    context = seen @ v
    hidden = np.tanh(own + _times(context, p["seen"]))

    real = np.flatnonzero(targets.ravel() >= 0)
    # Targets in order of their group, so that each group's members take one product.
    real = real[np.argsort(targets.ravel()[real] // SIDE, kind="stable")]
    h, last, target = hidden.reshape(-1, WIDTH).take(real, axis=0), inputs[:, STRIDE:].ravel()[real], targets.ravel()[real]
    group, member, rows = target // SIDE, target % SIDE, np.arange(len(real))
    bounds = np.searchsorted(group, np.arange(SIDE + 1))
    spans = [(g, slice(bounds[g], bounds[g + 1])) for g in range(SIDE) if bounds[g] < bounds[g + 1]]
    to_group = prior[0].take(last, axis=0)
    to_group += h @ p["group"]
    to_member = prior[1].reshape(-1, SIDE).take(last * SIDE + group, axis=0)
    for g, part in spans:
        to_member[part] += h[part] @ p["member"][g]
    (to_group, groups), (to_member, members) = _exp(to_group), _exp(to_member)
    logs = np.zeros(targets.size, np.float32)
    chance = to_group[rows, group] / groups[:, 0] * (to_member[rows, member] / members[:, 0])
    logs[real] = np.log(np.maximum(chance, np.float32(1e-37)))
    if not learn:
        return logs.reshape(targets.shape)

    to_group /= groups
    to_member /= members
    to_group[rows, group] -= 1
    to_member[rows, member] -= 1
    scale = np.float32(1 / max(len(real), 1))
    to_group *= scale
    to_member *= scale
    g = {"group": h.T @ to_group, "member": np.zeros_like(p["member"])}
    back = to_group @ p["group"].T
    for c, part in spans:
        g["member"][c] = h[part].T @ to_member[part]
        back[part] += to_member[part] @ p["member"][c].T
    into = np.zeros((targets.size, WIDTH), np.float32)
    into[real] = back * (1 - h * h)
    into = into.reshape(hidden.shape)
    g["seen"] = context.reshape(-1, WIDTH).T @ into.reshape(-1, WIDTH)
    to_context = _times(into, p["seen"].T)
    to_seen = to_context @ v.transpose(0, 2, 1)
    to_scores = seen * (to_seen - _times(to_seen * seen, np.ones((2 * STRIDE, 1), np.float32)))
    to_q = to_scores @ k * np.float32(WIDTH**-0.5)
    to_late = {"query": to_q, "own": into}
    to_all = {"key": to_scores.transpose(0, 2, 1) @ q, "value": seen.transpose(0, 2, 1) @ to_context}
    g["token"], g["place"] = np.zeros_like(p["token"]), np.zeros_like(p["place"])
    for (ids, at), parts in ((late, to_late), (all_places, to_all)):
        for (name, rows), sums in zip(parts.items(), _sums_by_id(ids, parts.values())):
            places = rows.sum(axis=0)
            g[name] = p["token"].T @ sums + p["place"][at].T @ places
            g["token"] += sums @ p[name].T
            g["place"][at] += places @ p[name].T
    return logs.reshape(targets.shape), g


def descend(p: Parameters, moments: dict, gradient: Parameters, step: int, rate: float) -> None:
    """One Adam step, in place."""
    for name, g in gradient.items():
        first, second = moments.setdefault(name, (np.zeros_like(g), np.zeros_like(g)))
        first += np.float32(0.1) * (g - first)
        second += np.float32(0.01) * (g * g - second)
        p[name] -= np.float32(rate) * (first / np.float32(1 - 0.9**step)) / (np.sqrt(second / np.float32(1 - 0.99**step)) + np.float32(1e-8))
