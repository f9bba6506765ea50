import numpy as np
import pyarrow as pa

from feedbackforge.llm import repeats


def test_blocks_of_a_large_batch_are_compared_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_SYMBOLS", 100)
    seen = []

    def matcher(symbols, places, length):
        seen.append(len(symbols))
        return np.zeros(len(places), dtype=bool)

    n = 60
    numbers = pa.array(np.arange(n) // 2)
    batch = pa.RecordBatch.from_arrays(
        [numbers, pa.array(np.zeros(n, np.int32)), pa.array(np.ones(n, np.int32)), pa.array([False] * n), pa.array(np.arange(n)), pa.array(np.zeros(n, np.int32)), pa.array(np.ones(n, np.int32)), pa.array([b"0123456789"] * n, pa.binary())],
        names=["anchor", "part", "parts", "copied", "key", "start", "windows", "bytes"],
    )
    list(repeats._blocks(iter([batch]), repeats.Repeats(by_word=False, length=10, gram=5, matcher=matcher)))
    assert sum(seen) == 10 * n and max(seen) <= 120
