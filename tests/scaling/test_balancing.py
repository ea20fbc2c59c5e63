"""Test that balancing runs on numeric columns and only attaches names at the end."""

import random
from pathlib import Path

from musterbook.plans.staffing import queries
from musterbook.scratch import CHECKPOINT_SETTING
from tests.compare import values
from tests.samples import shift, signup


def test_names_are_not_written_to_every_checkpoint(spark, tables_of):
    # Use long, random synthetic names so that they dominate the checkpoint size.
    names = [random.Random(n).randbytes(50_000).hex() for n in range(4)]
    signups = [signup(f"P{n}", who=name) for n, name in enumerate(names)]
    input_dir = tables_of(shifts=[shift(3)], signups=signups)
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_files = set(checkpoint_dir.rglob("part-*"))

    roster_df = queries.balanced_roster(spark, input_dir)
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert sorted(values(roster_df, "slot_no", "who")) == list(enumerate(names[:3], 1))
    assert bytes_written < 3 * sum(map(len, names))
