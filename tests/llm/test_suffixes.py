"""The suffix order equals a plain sort, also for very repetitive sequences."""

import random

from civicflow.llm.suffixes import common_prefixes, sort_suffixes


def test_order_and_shared_prefixes_equal_a_plain_sort():
    rng = random.Random(5)
    cases = [[], [1], [1] * 9, [1, 2] * 8, [2, 1] * 8]
    cases += [[rng.randrange(rng.choice((1, 2, 3, 20))) for _ in range(rng.randrange(40))] for _ in range(3000)]
    for s in cases:
        order = sort_suffixes(s)
        assert order == sorted(range(len(s)), key=lambda i: s[i:]), s
        for at, shared in enumerate(common_prefixes(s, order)):
            a, b = s[order[at]:], s[order[at - 1]:] if at else []
            assert shared == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
