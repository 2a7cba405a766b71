"""Minimal acyclic transducers: sorted strings as one automaton that tells each string's place among them.

Strings with common beginnings share their first states, and equal remainders share
their last ones, so a vocabulary takes little room. Every arc carries the number of
strings that come before those which pass through it; their sum along a path is the
string's ordinal in byte order.

States are found without a loop over strings: the prefixes of each length are nodes
of a tree, and each node gets a fingerprint of everything that can follow it, from the
longest prefixes up. Nodes with equal fingerprints (64 bits) are one state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from barlake.llm.words import mix

FINAL = np.uint64(0x5851F42D4C957F2D)
LABEL = np.uint64(0x9E3779B97F4A7C15)


class Transducer(NamedTuple):
    keys: np.ndarray  # of arcs: 256 times the state they leave, plus their byte; ascending
    targets: np.ndarray  # the state that each arc leads to
    adds: np.ndarray  # strings before those through this arc
    final: np.ndarray  # whether a string ends at each state
    start: int


def _shared(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first bytes each string has in common with the one before it."""
    lengths = np.diff(offsets)
    out = np.zeros(len(lengths), np.int64)
    same, depth = np.arange(1, len(lengths)), 0
    while len(same):
        same = same[(lengths[same] > depth) & (lengths[same - 1] > depth)]
        same = same[data[offsets[same] + depth] == data[offsets[same - 1] + depth]]
        depth += 1
        out[same] = depth
    return out


def build_transducer(data: np.ndarray, offsets: np.ndarray) -> Transducer:
    """The transducer of different strings in ascending order, given as their bytes and where each begins and the last ends."""
    lengths, shared = np.diff(offsets), _shared(data, offsets)
    #: Nodes by depth, each known by the first string that passes through it.
    owners, alive = [np.zeros(1, np.int64)], np.arange(len(lengths))
    while len(alive := alive[lengths[alive] >= len(owners)]):
        owners.append(alive[shared[alive] < len(owners)])
    ends = np.zeros(1, bool) if not len(lengths) or lengths[0] else np.ones(1, bool)
    below = None  # fingerprints and counts of the nodes one deeper, their bytes and their parents
    levels = []
    for depth in range(len(owners) - 1, -1, -1):
        own = owners[depth]
        last = lengths[own] == depth if depth else ends
        marks, counts = np.where(last, FINAL, np.uint64(0)), last.astype(np.int64)
        if below is not None:
            prints, sizes, labels, parents = below
            firsts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            marks[parents[firsts]] += np.add.reduceat(mix(prints + labels.astype(np.uint64) * LABEL), firsts)
            before = np.cumsum(sizes) - sizes
            adds = before - np.repeat(before[firsts], np.diff(np.append(firsts, len(parents)))) + last[parents]
            counts[parents[firsts]] += np.add.reduceat(sizes, firsts)
            levels[-1] += (adds,)
        prints = mix(marks + np.uint64(1))
        if depth:
            labels = data[offsets[own] + depth - 1]
            parents = np.searchsorted(owners[depth - 1], own, "right") - 1
            below = prints, counts, labels, parents
            levels.append((prints, last, labels, parents))
    levels.reverse()
    every = np.concatenate([prints, *(x[0] for x in levels)])
    states, firsts, state = np.unique(every, return_index=True, return_inverse=True)
    final = np.concatenate([ends, *(x[1] for x in levels)])[firsts]
    chosen = np.zeros(len(every), bool)
    chosen[firsts] = True
    if not levels:
        return Transducer(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), final, 0)
    #: Places of the nodes of each depth in the row of all nodes.
    begins = np.cumsum([0, 1, *(len(x[0]) for x in levels)])
    parents = np.concatenate([x[3] + begins[k] for k, x in enumerate(levels)])
    labels, adds = (np.concatenate([x[k] for x in levels]) for k in (2, 4))
    arcs = np.flatnonzero(chosen[parents])
    keys = state[parents[arcs]].astype(np.int64) * 256 + labels[arcs]
    order = np.argsort(keys)
    return Transducer(keys[order], state[1:][arcs][order].astype(np.int32), adds[arcs][order], final, int(state[0]))


def follow(
    machine: Transducer, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, states: np.ndarray | None = None, ordinals: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Send many strings through the transducer together: the state that each reaches, or -1, and the sum along its path."""
    states = np.full(len(begins), machine.start, np.int64) if states is None else states.astype(np.int64)
    ordinals = np.zeros(len(begins), np.int64) if ordinals is None else ordinals.copy()
    if not len(machine.keys):
        return np.where(ends > begins, -1, states), ordinals
    at, alive = begins.copy(), np.flatnonzero(states >= 0)
    while len(alive := alive[at[alive] < ends[alive]]):
        keys = states[alive] * 256 + data[at[alive]]
        arcs = np.minimum(np.searchsorted(machine.keys, keys), len(machine.keys) - 1)
        there = machine.keys[arcs] == keys
        states[alive[~there]] = -1
        alive, arcs = alive[there], arcs[there]
        states[alive] = machine.targets[arcs]
        ordinals[alive] += machine.adds[arcs]
        at[alive] += 1
    return states, ordinals
