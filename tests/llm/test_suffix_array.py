import random

import numpy as np

from custodia.llm.suffix_array import long_common_prefixes, suffix_array


def test_order_and_common_prefixes_of_small_strings():
    rng = random.Random(20)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))] + [0]
        order = suffix_array(np.array(text)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        for least in (1, 3, 20):
            long_ = long_common_prefixes(np.array(text), np.array(order), least)
            for a, b in zip(order, order[1:]):
                assert long_[b] == (text[a : a + least] == text[b : b + least] and len(text) - max(a, b) >= least)
