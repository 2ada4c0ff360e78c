"""Packing of a few pieces against the best packing there is."""

import random

from ordgrove.llm.packing import best_fit

LENGTHS, OVERHEAD = [8, 16, 32], 1


def least_cost(pieces, bins=()):
    """Cost of the cheapest way to place all pieces, found by trying every one."""
    if not pieces:
        return sum(next(x for x in LENGTHS if x >= b) + OVERHEAD for b in bins)
    first, *rest = pieces
    tried = [bins[:i] + (b + first,) + bins[i + 1 :] for i, b in enumerate(bins) if b + first <= LENGTHS[-1]]
    return min(least_cost(rest, b) for b in [*tried, (*bins, first)])


def test_small_packings_are_near_the_best():
    rng, ratios = random.Random(3), []
    for _ in range(150):
        pieces = [rng.randint(0, 32) for _ in range(rng.randint(1, 7))]
        packed = best_fit(pieces, LENGTHS, OVERHEAD)
        assert sorted(x for _, contents in packed for x in contents) == sorted(pieces)
        assert all(sum(contents) <= length for length, contents in packed)
        ratios.append(sum(length + OVERHEAD for length, _ in packed) / least_cost(pieces))
    assert min(ratios) >= 1 and max(ratios) < 1.5 and sum(ratios) / len(ratios) < 1.05


def test_lengths_are_mixed_where_that_is_cheapest():
    packed = best_fit([20, 12, 9, 7, 8], LENGTHS, OVERHEAD)
    assert sorted(length for length, _ in packed) == [8, 16, 32]
