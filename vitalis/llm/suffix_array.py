"""Suffix arrays by linear grouping, and the repeated strings that they show."""

from __future__ import annotations

import numpy as np

# Longest token, in bytes; see ``token_starts``.
TOKEN_BYTES = 24


def suffix_order(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in lexicographic order.

    Suffixes are first grouped by their longest Lyndon prefix.  Groups are taken in
    descending order; every suffix of a group points to the nearest suffix before it
    that lies in a smaller group, and the ones pointed at move, by how often that
    happens, into new groups right behind their own.  The second phase then walks
    along the same pointers and puts each group's suffixes into their final order.
    No part of the text is ever renamed or sorted again.  Time is linear in the
    number of symbols but for the search of the pointers, which jumps over groups
    already taken.
    """
    end = len(symbols)
    if not end:
        return []
    # A closing symbol below all others ends every comparison.
    firsts = np.array([*symbols, min(symbols) - 1])
    places = np.argsort(firsts, kind="stable")
    ordered = firsts[places]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    widths = np.diff(np.append(heads, end + 1))
    group_ = np.empty(end + 1, np.int64)
    group_[places] = np.repeat(heads, widths)
    where_ = np.empty(end + 1, np.int64)
    where_[places] = np.arange(end + 1)
    # Groups are ranges of ``held`` and are known by their first place there.
    held, group, where = places.tolist(), group_.tolist(), where_.tolist()
    size = [0] * (end + 1)
    for head, width in zip(heads.tolist(), widths.tolist(), strict=True):
        size[head] = width
    smaller = list(range(-1, end))

    last = end
    while last >= 0:
        head = group[held[last]]
        pointed: dict[int, int] = {}
        for suffix in held[head : last + 1]:
            before = suffix - 1
            while before >= 0 and group[before] >= head:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        last = head - 1
        if len(pointed) == 1:  # by far the most frequent case
            home = group[before := next(iter(pointed))]
            if size[home] > 1:
                size[home] -= 1
                place, old = home + size[home], where[before]
                other = held[place]
                held[old], where[other], held[place], where[before] = other, old, before, place
                size[place], group[before] = 1, place
            continue
        for count in sorted(set(pointed.values()), reverse=True):
            moved: dict[int, list[int]] = {}
            for suffix, often in pointed.items():
                if often == count:
                    moved.setdefault(group[suffix], []).append(suffix)
            for home, suffixes in moved.items():
                rest = size[home] - len(suffixes)
                if not rest:
                    continue
                size[home], target = rest, home + rest
                size[target] = len(suffixes)
                for place, suffix in enumerate(suffixes, target):
                    other, old = held[place], where[suffix]
                    held[old], where[other] = other, old
                    held[place], where[suffix] = suffix, place
                    group[suffix] = target

    order, free, placed = [-1] * (end + 1), list(range(end + 1)), bytearray(end + 1)
    order[0], placed[end] = end, 1
    for k in range(end + 1):
        suffix = order[k] - 1
        while suffix >= 0 and not placed[suffix]:
            home = group[suffix]
            order[free[home]] = suffix
            free[home] += 1
            placed[suffix] = 1
            suffix = smaller[suffix]
    return order[1:]


def token_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens start, and for each byte the next start that lies after it.

    A token starts after a blank or line feed, and after any ``TOKEN_BYTES`` bytes
    without one.  Whether it does is told by those bytes alone, so equal strings have
    equal starts from the first blank, or the first ``TOKEN_BYTES`` bytes, on.
    """
    blank = (data == 32) | (data == 10)
    last = np.maximum.accumulate(np.where(blank, np.arange(len(data)), -1))
    starts = np.flatnonzero((last == np.arange(len(data))) | (np.arange(len(data)) - last >= TOKEN_BYTES)) + 1
    ahead = np.minimum.accumulate(np.where(blank, np.arange(len(data)), len(data) + TOKEN_BYTES)[::-1])[::-1]
    return np.concatenate([[0], starts]), np.minimum(ahead + 1, np.arange(len(data)) + TOKEN_BYTES)


def repeated_windows(texts: list[bytes], owners: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text, which strings of ``window`` bytes also start in a text of a smaller owner.

    The suffixes that start at tokens are sorted.  A string lies in the same range
    of that order as its equals, by what follows its first sure token start; inside
    the range the few bytes before that start tell them apart, by 64-bit hash.
    ``window`` must be over twice ``TOKEN_BYTES``.
    """
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths + 1) - 1
    joined = b" ".join([*texts, b" " * (window + 8)])
    data = np.frombuffer(joined, np.uint8)
    starts, ahead = token_starts(data)
    starts = starts[starts <= ends[-1]]
    cuts = [*starts.tolist(), int(ends[-1]) + 1]
    tokens = [joined[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    rank = {token: k for k, token in enumerate(sorted(set(tokens)))}
    order = starts[np.array(suffix_order([rank[token] for token in tokens]))]
    # Bytes that each suffix has in common with the one before it, found eight at a time.
    eights = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    common, open_ = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for offset in range(0, window, 8):
        unlike = eights[order[open_] + offset] ^ eights[order[open_ - 1] + offset]
        differs = unlike != 0
        unlike = unlike[differs]
        lowest = unlike & (~unlike + np.uint64(1))
        common[open_[differs]] = offset + np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        open_ = open_[~differs]
    common[open_] = window
    place = np.zeros(len(data) + 1, np.int64)
    place[order] = np.arange(len(order))

    text = np.repeat(np.arange(len(texts)), np.maximum(lengths - window + 1, 0))
    firsts = np.concatenate([[0], np.cumsum(np.maximum(lengths - window + 1, 0))])
    at = np.arange(len(text)) - firsts[text] + (ends - lengths)[text]
    found, owner, lead = np.zeros(len(at), bool), owners[text], ahead[at] - at
    for size in np.unique(lead):
        own = np.flatnonzero(lead == size)
        key = np.cumsum(common < window - size)[place[at[own] + size]].astype(np.uint64)
        for offset in range(0, size, 8):
            part = eights[at[own] + offset] & np.uint64((1 << (8 * min(8, size - offset))) - 1)
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + part * np.uint64(0x9E3779B97F4A7C15)
        by_key = np.argsort(key)
        changed = np.concatenate([[True], key[by_key][1:] != key[by_key][:-1]])
        least = np.minimum.reduceat(owner[own][by_key], np.flatnonzero(changed))[np.cumsum(changed) - 1]
        found[own[by_key]] = least < owner[own][by_key]
    return np.split(found, firsts[1:-1])
