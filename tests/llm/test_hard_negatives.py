"""Hard negatives against a search of every row, and the Hilbert curve's steps."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import hard_negatives


def brute_force(rows, asked, positives, negatives, percent):
    found = []
    rows = [(i, label, np.array(v, object)) for i, label, v in rows]
    for anchor, label, x in rows:
        if not asked(anchor):
            continue
        scored = sorted((-int((v * x).sum()), i, other) for i, other, v in rows
                        if i != anchor and len(v) == len(x))
        for p, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and -percent * p <= -100 * r[0] <= -100 * p]
            found += [(anchor, positive, rank + 1, i, -p, -s)
                      for rank, (s, i, _) in enumerate(fits[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("bits, dimensions", [(1, 3), (3, 2), (2, 4)])
def test_hilbert_curve_moves_one_cell_at_a_time(bits, dimensions):
    grid = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1).T
    index = hard_negatives.hilbert_index(grid, bits)
    assert sorted(index) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("scale, percent", [(40, 80), (40, 100), (1 << 26, 60)])
def test_mined_negatives(spark, monkeypatch, scale, percent):
    """Many small blocks, groups and tasks; clusters, ties, copies and odd rows."""
    for name, value in (("GROUP_ANCHORS", 20), ("TASK_BLOCKS", 3), ("TASK_ZONES", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(9, 5)) * 3
    vectors = ((centres[dice.integers(0, 9, 900)] + dice.normal(size=(900, 5))) * scale).astype(int)
    vectors[100:160] = vectors[100]
    rows = [(i, int(label), v) for i, label, v in
            zip(range(-50, 850), dice.integers(0, 4, 900), vectors.tolist())]
    rows += [(900, 1, [3, 4]), (903, 1, [3, 3]), (906, 2, [3, 3]), (909, 1, [])]
    odd = [(None, 1, [1] * 5), (910, None, [1] * 5), (911, 1, None), (912, 1, [1, None, 1, 1, 1]),
           rows[7], (rows[8][0], 9, [99] * 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                  "id long, label int, vector array<long>, width string")
    got = hard_negatives.mine_negatives(table, "id % 3 = 0", 4, 3, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 3 == 0, 4, 3, percent)
    assert len(got) > (100 if percent < 100 else 0)


def test_distant_blocks_are_passed_over():
    """Two clusters far apart: the zone maps rule out the one that can't hold a near row."""
    import pyarrow as pa
    asked = pa.table({"vector": [[100, 0]], "label": [1], "least": [[8000]], "most": [[10000]]})
    zones = pa.table({"low": [[90, -5], [-100, -5], [90, -5]], "high": [[95, 5], [-90, 5], [95, 5]],
                      "label": [2, 2, 1], "rows": [50, 50, 50]})
    assert hard_negatives._needed(asked, zones, False, 5).tolist() == [[True, False, False]]


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1, 2]), (2, 1, [1, 2])],
                                  "id long, label int, vector array<long>")
    assert hard_negatives.mine_negatives(table.limit(0), "id % 2 = 0").collect() == []
    assert hard_negatives.mine_negatives(table, "id > 5").collect() == []
