"""Packs item lengths into as few bins as possible, by bin completion.

The input is a histogram, so its size depends on the capacity and never on the number
of items. A result maps each filling (the lengths in one bin, largest first) to its
number of bins.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter

Filling = tuple[int, ...]


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Bins that any packing needs: for the sum of lengths, and for those that fit with no other large one."""
    bound = -(-sum(size * n for size, n in counts.items()) // capacity)
    for small in range(1, capacity // 2 + 1):
        alone = sum(n for size, n in counts.items() if size > capacity - small)
        halves = {size: n for size, n in counts.items() if capacity // 2 < size <= capacity - small}
        room = sum((capacity - size) * n for size, n in halves.items())
        rest = sum(size * n for size, n in counts.items() if small <= size <= capacity // 2)
        bound = max(bound, alone + sum(halves.values()) + max(0, -(-(rest - room) // capacity)))
    return bound


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Best-fit decreasing: each length goes, largest first, where it leaves the least room."""
    by_room: dict[int, Counter[Filling]] = {capacity: Counter({(): sum(counts.values())})}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min(r for r in by_room if r >= size)
            filling, bins = next(iter(by_room[room].items()))
            fits = min(room // size, left)
            used = min(bins, left // fits)
            by_room[room][filling] -= used
            if not by_room[room][filling]:
                del by_room[room][filling]
            if not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - size * fits, Counter())[filling + (size,) * fits] += used
            left -= used * fits
    return Counter({f: n for group in by_room.values() for f, n in group.items() if f})


def _first_completion(counts: dict[int, int], room: int) -> Filling:
    """Up to three available lengths that leave the least of ``room``; the fewest, then the largest ones first."""
    for total in range(room, 0, -1):
        if total in counts:
            return (total,)
        for a in range(total - 1, (total - 1) // 2, -1):
            if a in counts and total - a in counts and (2 * a > total or counts[a] > 1):
                return (a, total - a)
        for a in range(total - 2, total // 3, -1):
            if a in counts:
                pair = total - a
                for b in range(min(a, pair - 1), (pair - 1) // 2, -1):
                    if b in counts and pair - b in counts and all(counts[x] >= n for x, n in Counter((a, b, pair - b)).items()):
                        return (a, b, pair - b)
    return ()


def first_descent(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Completes a bin around the largest length left, for as many bins as the lengths last, until none is left."""
    left, packed = dict(counts), Counter()

    def take(size: int, n: int) -> None:
        left[size] -= n
        if not left[size]:
            del left[size]

    while left:
        largest = max(left)
        take(largest, 1)
        filling = (largest, *_first_completion(left, capacity - largest))
        left[largest] = left.get(largest, 0) + 1
        bins = min(left[size] // filling.count(size) for size in filling)
        packed[filling] += bins
        for size in filling:
            take(size, bins)
    return packed


def _completions(sizes: list[int], room: int, waste: int, most: int = 400) -> list[tuple[int, Filling]]:
    """Choices of ``sizes`` (largest first) that leave at most ``waste`` of ``room``, least waste first."""
    after = [0] * (len(sizes) + 1)
    for i in range(len(sizes) - 1, -1, -1):
        after[i] = after[i + 1] + sizes[i]
    found: list[tuple[int, Filling]] = []

    def extend(i: int, room: int, chosen: Filling) -> None:
        if room <= waste:
            found.append((room, chosen))
        while i < len(sizes) and room - after[i] <= waste and len(found) < most:
            size = sizes[i]
            if size <= room:
                extend(i + 1, room - size, (*chosen, size))
            while i < len(sizes) and sizes[i] == size:
                i += 1

    extend(0, room, ())
    return sorted(found, key=lambda f: (f[0], len(f[1])))


def _dominated(waste: int, chosen: Filling, unused: list[int]) -> bool:
    """Whether one unused length can take the place of some chosen ones (or of none) and fill the bin better."""
    sums = {0: 0}
    for size in chosen:
        for total, n in list(sums.items()):
            sums[total + size] = max(sums.get(total + size, 0), n + 1)
    for total, n in sums.items():
        at = bisect_right(unused, total + waste) - 1
        if at >= 0 and (unused[at] > total or (unused[at] == total and n > 1)):
            return True
    return False


def complete_bins(sizes: list[int], bins: int, capacity: int, steps: int = 300) -> list[Filling] | None:
    """Branch and bound: packs ``sizes`` into ``bins`` bins, or gives None if none was found in ``steps`` steps.

    Each branch is an undominated filling around the largest size left. A branch ends
    once its bins waste more than ``bins`` full ones could.
    """
    left_steps = steps

    def search(sizes: list[int], bins: int, waste: int) -> list[Filling] | None:
        nonlocal left_steps
        if not sizes:
            return []
        if not bins:
            return None
        for wasted, chosen in _completions(sizes[1:], capacity - sizes[0], waste):
            left_steps -= 1
            if left_steps < 0:
                return None
            unused = sizes[1:]
            for size in chosen:
                unused.remove(size)
            if _dominated(wasted, chosen, unused[::-1]):
                continue
            rest = search(unused, bins - 1, waste - wasted)
            if rest is not None:
                return [(sizes[0], *chosen), *rest]
        return None

    waste = bins * capacity - sum(sizes)
    return search(sorted(sizes, reverse=True), bins, waste) if waste >= 0 else None


def pack(counts: dict[int, int], capacity: int, rounds: int = 3000, seed: int = 7) -> Counter[Filling]:
    """A packing of all lengths, never with more bins than best-fit decreasing.

    The first descent leaves most of its waste in few bins. Groups of such bins, with a
    few full ones, are then packed anew into one bin less, for all copies of a group at
    once, until the lower bound is met or ``rounds`` groups were tried.
    """
    counts = {size: n for size, n in counts.items() if n}
    incumbent, packed = best_fit(counts, capacity), first_descent(counts, capacity)
    bound, draw, failed = lower_bound(counts, capacity), random.Random(seed), False
    slack = capacity * bound - sum(size * n for size, n in counts.items())
    for _ in range(rounds):
        if packed.total() <= bound:
            break
        wanted = capacity + min(slack, draw.choice((0, 30, 100, 250)))
        wasteful = sorted((f for f in packed if sum(f) < capacity), key=sum)
        if failed:
            draw.shuffle(wasteful)
        group, waste = Counter(), 0
        for filling in wasteful:
            if waste >= wanted:
                break
            bins = min(packed[filling], -(-(wanted - waste) // (capacity - sum(filling))))
            group[filling] = bins
            waste += bins * (capacity - sum(filling))
        fillings = list(packed)
        for _ in range(draw.randrange(1, 8)):
            full = max(draw.sample(fillings, min(3, len(fillings))), key=len)
            if group[full] < packed[full]:
                group[full] += 1
        group = +group
        sizes = [size for filling in group.elements() for size in filling]
        better = complete_bins(sizes, group.total() - 1, capacity) if waste >= capacity and len(sizes) <= 60 else None
        failed = better is None
        if better is not None:
            copies = min(packed[f] // n for f, n in group.items())
            packed -= Counter({f: n * copies for f, n in group.items()})
            packed += Counter({f: n * copies for f, n in Counter(better).items()})
    return min(packed, incumbent, key=Counter.total)
