"""A task may hand on its counts of contexts at any time."""

import numpy as np
import pyarrow as pa

from cardwatch.llm import lm_scoring


def test_counts_handed_on_early_add_up_to_the_same(monkeypatch):
    # Texts made up for the test, each larger than a block, so that every one is counted alone.
    monkeypatch.setattr(lm_scoring, "COUNTED", 16)
    texts = pa.RecordBatch.from_arrays([pa.array(["a card was used twice", "the card was lost", None] * 5)], ["text"])
    code = lm_scoring.PrefixCode(np.ones(256, np.int64))

    def counts() -> tuple[int, dict[int, np.ndarray]]:
        rows, sums = 0, {}
        for piece in lm_scoring._count_bits(code, np.empty(0, np.uint64), 12)([texts]):
            number = piece.column("piece")[0].as_py()
            sums[number] = sums.get(number, 0) + np.frombuffer(piece.column("counts")[0].as_buffer(), np.int64)
            rows += 1
        return rows, sums

    rows, whole = counts()
    monkeypatch.setattr(lm_scoring, "MOST_COUNTED", 300)
    more, parts = counts()
    assert more > rows
    assert whole.keys() == parts.keys()
    assert all((whole[k] == parts[k]).all() for k in whole)
