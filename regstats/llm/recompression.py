"""Names for token runs and pairs that agree wherever the same words stand.

Texts are rewritten in rounds. A round that names runs turns every maximal run of
one symbol into a single symbol; a round that names pairs splits all symbols by a
keyed bit into left and right ones and turns every left-right pair into a single
symbol. A name is a 64-bit hash of what it stands for and of the round, so all
tasks give a run or pair the same name without exchanging a dictionary.

Which symbols merge depends on those symbols alone. Inside a window of words, only
the outermost symbols of a round can depend on what lies around the window, so a
window sets them aside and goes on with its interior. Equal windows set aside the
same symbols and keep the same interior, wherever they stand. Of the high-level
symbols in its interior, the neighbours with the smallest hash are the window's
*anchor*; the symbols set aside and the interior, in order, are its *key*.
Neighbouring windows mostly share their anchor, so there are far fewer anchors than
windows: anchors reveal where repeats may be, keys verify them.
"""

from __future__ import annotations

import numpy as np

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_ODD_3 = np.uint64(0x165667B19E3779F9)
_HALF = np.uint64(32)

#: Symbols next to each other that make an anchor.
ANCHOR_SYMBOLS = 3
#: Low bits of a hash that give way to a position, to find the first smallest.
_PLACE = np.uint64((1 << 20) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits; one-to-one."""
    x = (x ^ (x >> _HALF)) * _ODD_1
    x = (x ^ (x >> np.uint64(29))) * _ODD_2
    return x ^ (x >> _HALF)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _run_round(symbols, label):
    """Start of each run and its name (a single symbol keeps its own)."""
    starts = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
    lengths = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
    names = symbols[starts]
    long = lengths > 1
    names[long] = mix(names[long] * _ODD_3 + lengths[long] * _ODD_1 + label)
    return starts, names


def _pair_round(symbols, right, label):
    """Start of each left-right pair or single symbol, and its name."""
    joined = np.append(~right[:-1] & right[1:], False)
    starts = np.flatnonzero(~np.concatenate(([False], joined[:-1])))
    names = symbols[starts]
    pair = joined[starts]
    heads = starts[pair]
    names[pair] = mix(symbols[heads] * _ODD_1 + mix(symbols[heads + 1] + label))
    return starts, names


def window_names(words: np.ndarray, starts: np.ndarray, width: int, rounds: str = "rpp"):
    """Anchor, place of the anchor and key (two 64-bit halves) of the windows at ``starts``.

    ``words`` are 64-bit word hashes of one or more texts in a row; windows may not
    cross texts. ``rounds`` has an ``r`` for each round that names runs and a ``p``
    for each that names pairs.
    """
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 4
    symbols = words
    lo = starts.astype(np.int64)
    hi = lo + width  # exclusive
    keys = [np.zeros(len(starts), np.uint64), np.full(len(starts), _ODD_2)]

    def set_aside(taken):
        keys[0] = mix(keys[0] * _ODD_3 + taken)
        keys[1] = mix(keys[1] * _ODD_1 + (taken ^ _ODD_3) * _ODD_2)

    for level, kind in enumerate(rounds):
        label = np.full(1, 2 * level + 1, np.uint64)
        last = np.maximum(hi - 1, 0)
        if kind == "r":
            begins, names = _run_round(symbols, label)
            index = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(symbols))))
            ends = np.append(begins[1:], len(symbols))
            inside = hi > lo
            # The outer runs may go on outside: what the window sees of them is set aside.
            head = np.where(inside, np.minimum(ends[index[lo]], hi) - lo, 0)
            tail = np.where(inside, hi - np.maximum(begins[index[last]], lo), 0)
            set_aside(np.where(inside, symbols[lo] + head.astype(np.uint64) * _ODD_2, label))
            set_aside(np.where(inside, symbols[last] + tail.astype(np.uint64) * _ODD_1, label))
            new_lo, new_hi = index[lo] + 1, index[last]
        else:
            right = mix(symbols ^ (label * _ODD_2)) >> np.uint64(63) == 1
            begins, names = _pair_round(symbols, right, label)
            index = np.cumsum(np.bincount(begins, minlength=len(symbols))) - 1
            # A right symbol may end a pair that begins outside; a left one may begin one.
            first = (hi > lo) & right[lo]
            set_aside(np.where(first, symbols[lo], label))
            inner = lo + first
            final = (hi > inner) & ~right[last]
            set_aside(np.where(final, symbols[last], label + _ODD_1))
            inner_hi = hi - final
            new_lo = index[np.minimum(inner, len(symbols) - 1)]
            new_hi = np.where(inner_hi > inner, index[np.maximum(inner_hi - 1, 0)] + 1, new_lo)
        symbols = names
        lo = np.minimum(new_lo, len(symbols) - 1)
        hi = np.maximum(np.minimum(new_hi, len(symbols)), lo)

    # The interior, in order: a difference of running sums, freed of its offset.
    for k, odd in enumerate((_ODD_1, _ODD_3)):
        power, inverse = (_powers(x, len(symbols)) for x in (int(odd), pow(int(odd), -1, 1 << 64)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(symbols + odd) * power[:-1])))
        keys[k] = mix(keys[k] + (sums[hi] - sums[lo]) * inverse[lo])

    groups = symbols.copy()
    for d in range(1, ANCHOR_SYMBOLS):
        groups[:-d] = mix(groups[:-d] * _ODD_1 + symbols[d:])
    order = (mix(groups) & ~_PLACE) | (np.arange(len(groups), dtype=np.uint64) & _PLACE)
    count = hi - lo - (ANCHOR_SYMBOLS - 1)
    smallest = np.full(len(starts), np.iinfo(np.uint64).max, np.uint64)
    span, least = 1, order  # least[i]: the smallest of order[i : i + span]
    while span <= max(int(count.max()), 1):
        now = (count >= span) & (count < 2 * span)
        smallest[now] = np.minimum(least[lo[now]], least[lo[now] + count[now] - span])
        least = np.minimum(least, np.append(least[span:], np.full(min(span, len(least)), least[-1])))
        span *= 2
    place = lo + (((smallest & _PLACE) - lo.astype(np.uint64)) & _PLACE).astype(np.int64)
    found = count >= 1
    # A window whose interior is too short for an anchor is its own.
    anchor = np.where(found, groups[np.where(found, place, 0)], keys[0])
    return anchor, np.where(found, place, -1 - np.arange(len(starts))), keys[0], keys[1]
