"""Labels that were dealt to the wrong messages come out on top."""

from __future__ import annotations

import os
import random

import pytest

from quarry.plans.messages.etl import label_names, read_categories, read_messages
from quarry.plans.messages.suspects import labelled_texts, suspicions
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_shuffled_labels_are_suspect(spark, folder):
    """Two in a hundred messages get each other's label strings."""
    folder = os.path.join(data_root(), folder)
    categories = read_categories(spark, folder)
    labels = label_names(categories)
    rows = labelled_texts(read_messages(spark, folder), categories, labels).collect()
    dice = random.Random(2)
    picked = dice.sample(range(len(rows)), len(rows) // 50)
    values = {i: rows[j]["values"] for i, j in zip(picked, dice.sample(picked, len(picked)))}
    changed = {rows[i].id for i, v in values.items() if v != rows[i]["values"]}
    table = spark.createDataFrame(
        [(r.id, r.message, values.get(i, r["values"])) for i, r in enumerate(rows)],
        "id long, message string, values array<int>")
    found = suspicions(table, labels).collect()
    assert len(found) == len(rows) == len({r.id for r in found})
    given = {r.id: dict(zip(labels, values.get(i, r["values"]))) for i, r in enumerate(rows)}
    assert all(0 <= r.suspicion <= 1 and given[r.id][r.suspect_label] == r.recorded_value
               for r in found)
    top = sorted(found, key=lambda r: -r.suspicion)[:len(found) // 20]
    assert 2 * len(changed & {r.id for r in top}) >= len(changed)
