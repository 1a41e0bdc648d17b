"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It scores windows of words. A word enters as the sum of a word vector and the
mean of the vectors of its character runs, both looked up by hash, so new words
built from known parts are still recognised. A long word, or text written without
spaces, takes several steps, so that all its character runs are read.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from contrail.llm.words import BYTE_VALUE, Block, powers_of_step, mix

WORD_ROWS, RUN_ROWS = 1 << 13, 1 << 15
#: Character runs: their length in bytes, and how many of them one step reads.
RUN_BYTES, RUNS = 4, 8
#: Words in a window, and words from one window's start to the next's.
WINDOW, STRIDE = 48, 36
UNITS, INPUTS = 8, 12


@dataclass
class Network:
    """Parameters; ``*_f`` and ``*_b`` belong to the forward and the backward pass."""

    words: np.ndarray
    runs: np.ndarray
    in_f: np.ndarray
    rec_f: np.ndarray
    bias_f: np.ndarray
    in_b: np.ndarray
    rec_b: np.ndarray
    bias_b: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    base: np.ndarray

    def items(self) -> list[tuple[str, np.ndarray]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def fresh_network(rng: np.random.Generator, word_scores: np.ndarray, run_scores: np.ndarray, base: float) -> Network:
    """Small random weights; the first input of each word and run is its given score."""
    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3 / np.sqrt(shape[0]), shape).astype(np.float32)

    words, runs = small(WORD_ROWS, INPUTS), small(RUN_ROWS, INPUTS)
    words[:, 0], runs[:, 0] = word_scores, run_scores
    parts = [m for _ in range(2) for m in (small(INPUTS, 3 * UNITS) * 3, small(UNITS, 3 * UNITS) * 3,
                                           np.zeros(3 * UNITS, np.float32))]
    return Network(words, runs, *parts, small(2 * UNITS) * 3, small(2 * UNITS) * 3, np.array([base], np.float32))


def word_parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's steps begin, which distinct one each step is, their word rows, and their run rows (-1: none).

    A step is a word, or ``RUNS`` character runs of a word that has more. The
    first step of such a word stands for the whole of it, later ones for themselves.
    """
    many = np.maximum(-(-(block.ends - block.starts - RUN_BYTES + 1) // RUNS), 1)
    edges = np.concatenate([[0], np.cumsum(many)])
    word = np.repeat(np.arange(len(many)), many)
    part = np.arange(len(word)) - edges[word]
    begins = block.starts[word] + part * RUNS
    ends = np.minimum(begins + RUNS + RUN_BYTES - 1, block.ends[word])
    forward, back = powers_of_step(len(block.data) + 1)
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[block.data] * forward[: len(block.data)], out=sums[1:])
    later = mix((sums[ends] - sums[begins]) * back[begins] + np.uint64(2))
    distinct, at, which = np.unique(np.where(part > 0, later, block.hashes[word]), return_index=True, return_inverse=True)
    starts, lengths, leads = begins[at], ends[at] - begins[at], part[at] == 0
    runs = np.full((len(distinct), RUNS), -1, np.int32)
    for j in range(RUNS):
        some = np.flatnonzero(lengths >= (j + RUN_BYTES if j else 1))
        low = starts[some] + j
        high = np.minimum(low + RUN_BYTES, starts[some] + lengths[some])
        hashed = mix((sums[high] - sums[low]) * back[low] + (leads[some] & (j == 0)).astype(np.uint64))
        runs[some, j] = (hashed % np.uint64(RUN_ROWS)).astype(np.int32)
    return edges[block.ptr], which, (distinct % np.uint64(WORD_ROWS)).astype(np.int32), runs


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``counts`` words: their text, first word and length."""
    many = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), many)
    k = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    first = np.minimum(k * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    return text, first, np.minimum(counts[text], WINDOW)


def word_vectors(net: Network, word_rows: np.ndarray, run_rows: np.ndarray) -> np.ndarray:
    """Inputs of each distinct word; the second one is the highest score among its character runs."""
    total = net.runs[run_rows[:, 0]]
    most = total[:, 0].copy()
    for j in range(1, RUNS):
        some = np.flatnonzero(run_rows[:, j] >= 0)
        run = net.runs[run_rows[some, j]]
        total[some] += run
        most[some] = np.maximum(most[some], run[:, 0])
    vectors = net.words[word_rows] + total / np.maximum((run_rows >= 0).sum(axis=1, keepdims=True), 1)
    vectors[:, 1] = most
    return vectors


def _pass(inputs: np.ndarray, live: np.ndarray, recur: np.ndarray, steps: range, tape: list | None) -> np.ndarray:
    """States of one direction; ``inputs`` are (step, window, 3 * UNITS), already weighted."""
    state = np.zeros((inputs.shape[1], UNITS), np.float32)
    states = np.empty((inputs.shape[0], inputs.shape[1], UNITS), np.float32)
    for t in steps:
        fed = state @ recur
        gates = 1 / (1 + np.exp(-(inputs[t, :, : 2 * UNITS] + fed[:, : 2 * UNITS])))
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(inputs[t, :, 2 * UNITS:] + reset * fed[:, 2 * UNITS:])
        after = state + live[t][:, None] * (1 - keep) * (new - state)
        if tape is not None:
            tape.append((t, state, keep, reset, new, fed[:, 2 * UNITS:]))
        state = states[t] = after
    return states


def score_windows(net: Network, vectors: np.ndarray, at: np.ndarray, live: np.ndarray) -> np.ndarray:
    """Log-odds of each window; ``at`` (step, window) are rows of ``vectors``."""
    states = np.concatenate([
        _pass((vectors @ net.in_f + net.bias_f)[at], live, net.rec_f, range(WINDOW), None),
        _pass((vectors @ net.in_b + net.bias_b)[at], live, net.rec_b, range(WINDOW - 1, -1, -1), None)], axis=2)
    return _pool(net, states, live)[0]


def _pool(net: Network, states: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weight = np.exp(np.where(live > 0, np.clip(states @ net.attend, -30, 30), -np.inf))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", weight, states)
    return pooled @ net.out + net.base[0], weight, pooled


def gradients(net: Network, word_rows: np.ndarray, run_rows: np.ndarray, at: np.ndarray, live: np.ndarray,
              wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean log loss of windows against ``wanted`` and its gradient by parameter."""
    vectors = word_vectors(net, word_rows, run_rows)
    tapes: tuple[list, list] = ([], [])
    states = np.concatenate([
        _pass((vectors @ net.in_f + net.bias_f)[at], live, net.rec_f, range(WINDOW), tapes[0]),
        _pass((vectors @ net.in_b + net.bias_b)[at], live, net.rec_b, range(WINDOW - 1, -1, -1), tapes[1])], axis=2)
    logit, weight, pooled = _pool(net, states, live)
    chance = 1 / (1 + np.exp(-logit))
    loss = float(np.mean(np.logaddexp(0, logit) - wanted * logit))
    d_logit = ((chance - wanted) / len(wanted)).astype(np.float32)
    grads = {"out": pooled.T @ d_logit, "base": np.array([d_logit.sum()])}
    d_pooled = d_logit[:, None] * net.out
    d_weight = np.einsum("tnk,nk->tn", states, d_pooled)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grads["attend"] = np.einsum("tn,tnk->k", d_score, states)
    d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * net.attend
    d_vectors = np.zeros_like(vectors)
    for side, tape, part in (("f", tapes[0], slice(0, UNITS)), ("b", tapes[1], slice(UNITS, 2 * UNITS))):
        recur = getattr(net, f"rec_{side}")
        d_inputs = np.empty((WINDOW, at.shape[1], 3 * UNITS), np.float32)
        d_recur, carry = np.zeros_like(recur), np.zeros((at.shape[1], UNITS), np.float32)
        for t, state, keep, reset, new, fed in reversed(tape):
            whole = d_states[t, :, part] + carry
            d = live[t][:, None] * whole
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep = d * (state - new) * keep * (1 - keep)
            d_reset = d_new * fed * reset * (1 - reset)
            d_inputs[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_fed = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_recur += state.T @ d_fed
            carry = whole - d * (1 - keep) + d_fed @ recur.T
        flat = d_inputs.reshape(-1, 3 * UNITS)
        by_word = np.zeros((len(vectors), 3 * UNITS), np.float32)
        np.add.at(by_word, at.ravel(), flat)
        grads |= {f"rec_{side}": d_recur, f"bias_{side}": flat.sum(axis=0), f"in_{side}": vectors.T @ by_word}
        d_vectors += by_word @ getattr(net, f"in_{side}").T
    d_vectors[:, 1] = 0
    grads["words"], grads["runs"] = np.zeros_like(net.words), np.zeros_like(net.runs)
    np.add.at(grads["words"], word_rows, d_vectors)
    shares = d_vectors / np.maximum((run_rows >= 0).sum(axis=1, keepdims=True), 1)
    for j in range(RUNS):
        some = np.flatnonzero(run_rows[:, j] >= 0)
        np.add.at(grads["runs"], run_rows[some, j], shares[some])
    return loss, grads
