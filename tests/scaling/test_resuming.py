"""Test that a run interrupted early defers slot assignment to the resumed run."""

from datetime import datetime
from unittest.mock import Mock, patch

import pytest

from musterbook.operators import reports
from musterbook.publishing import run
from musterbook.sources.tables import Tables
from tests.compare import values
from tests.samples import shift, signup


def test_resume_after_first_report_assigns_slots_only_once(spark, tables_of, tmp_path):
    tables = Tables(
        spark, tables_of(shifts=[shift(1)], signups=[signup("Amy"), signup("Bo")])
    )
    settings = run.RunSettings("Games", datetime(2030, 1, 2), resume=True, writers=1)
    publish_args = tables.export, tables.shifts, tables.rules, str(tmp_path), settings
    with patch.object(
        reports, "settle_queue", wraps=reports.settle_queue
    ) as settle_queue_spy:
        with pytest.raises(InterruptedError):
            run.publish(*publish_args, Mock(side_effect=[None, None, InterruptedError]))
        run.publish(*publish_args)
    assert settle_queue_spy.call_count == 1
    unmatched_df = run.open_report_store(spark, str(tmp_path)).read("unmatched_signups")
    assert values(unmatched_df, "first_name") == [("Bo",)]
