import numpy as np
import pytest

from ingestkit.llm.suffix_arrays import common_prefixes, suffix_array


@pytest.mark.parametrize("symbols", [1, 2, 3, 20, 1000])
def test_equals_sorted_suffixes(symbols):
    draw = np.random.default_rng(symbols)
    for n in (0, 1, 2, 3, 10, 50, 300):
        text = [*draw.integers(1, symbols + 1, n).tolist(), 0]
        text = (text[:-1] * 2 + [0]) if n % 3 == 0 else text
        order = sorted(range(len(text)), key=lambda i: text[i:])
        found = suffix_array(np.array(text))
        assert found.tolist() == order
        shared = common_prefixes(np.array(text), found)
        for a, b in zip(order, order[1:]):
            assert shared[b] == next(k for k in range(len(text)) if text[a + k] != text[b + k])
        assert shared[-1] == 0
