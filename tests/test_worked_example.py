"""Check the reports for six shifts and eight signups against hand-calculated results."""

import pytest

from musterbook.plans import EVENT, RUN_TIME
from musterbook.publishing import run
from musterbook.sources.tables import Tables
from tests import samples
from tests.compare import values

# The people and addresses are synthetic test data.
SHIFTS_CSV = """\
Task,Job Location,Date,Start Time,End Time,Spots,Duration,website updated
Gate (North Fields),north fields,2030/06/01,9:00 AM,11:15 AM,3,2:15:00,x
Gate (North Fields),North Fields,2030/06/01,1:00 PM,3:00 PM,1,9:59:00,x
Scorer (Arena),Arena,2030/06/01,12:00 PM,2:00 PM,1,2:00:00,x
Scorer (Arena),Arena,2030/06/01,12:00 PM,3:00 PM,1,3:00:00,x
Desk (Hotel),Hotel,2030/06/02,10:00 PM,2:00 AM,1,4:00:00,x
Runner (Arena),Arena,2030/06/02,8:00 AM,9:00 AM,0,1:00:00,x
"""
SIGNUPS_CSV = """\
Task,Date,Start Time,End Time,Hours tracking,Who,Email,First Name,Last Name,\
Spots/Items,Comment,Shirt size,Signup Time (GMT)
Gate (North Fields),2030/06/01,1:00 PM,3:00 PM,2,Zed Orr,zed@example.com,Zed,Orr,\
1,late is fine,L,2030/05/01 08:00:00
Gate (North Fields),2030/06/01,1:00 PM,3:00 PM,2,Amy Poe,amy@example.com,Amy,Poe,\
1,shade please,S,2030/05/03 07:00:00
GATE (North Fields),2030/06/01,09:00 AM,11:30 AM,2.5,Amy Poe,amy@example.com,Amy,Poe,\
1,arrives by bus,M,2030/05/02 18:00:00
Gate (North Fields),2030/06/01,9:00 AM,11:15 AM,,Bo,,Bo,,2,,M,2030/05/04 09:00:00
Gate (North Fields),2030/06/01,9:00 AM,11:15 AM,,,,,,,,,
Scorer (Arena),2030/06/01,12:00 PM,2:00 PM,2,Cy Ray,,Cy,Ray,,,,2030/05/05 10:00:00
Scorer (Arena),2030/06/01,12:00 PM,2:00 PM,2,Amy Poe,amy2@example.com,Amy,Poe,\
1,,S,2030/05/06 11:00:00
Runner (Arena),2030/06/02,8:00 AM,9:00 AM,1,Di Orr,zed@example.com,Di,Orr,\
1,,L,2030/05/07 12:00:00
"""


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Publish CSV reports from CSV inputs in strict mode and return a dataset reader."""
    work_dir = tmp_path_factory.mktemp("example")
    (work_dir / "signups.csv").write_text(SIGNUPS_CSV)
    (work_dir / "shifts.csv").write_text(SHIFTS_CSV.replace("\n", "\r\r\n"), newline="")
    rules = Tables(spark, samples.write_tables(work_dir)).rules
    settings = run.RunSettings(EVENT, RUN_TIME, file_format="csv")
    input_paths = (f"{work_dir}/signups.csv", f"{work_dir}/shifts.csv")
    outcome = run.publish_from_csv(
        spark, *input_paths, rules, f"{work_dir}/out", settings
    )
    assert outcome == run.RunOutcome(fatal_findings=0, warnings=4, published=True)
    return run.open_report_store(spark, f"{work_dir}/out").read


def test_checkin_roster(report):
    roster_df = report("checkin_roster").orderBy("position")
    columns = (
        "start_time",
        "location",
        "task",
        "signup_ord",
        "duration_hours",
        "website_updated",
    )
    assert values(roster_df, *columns) == [
        ("09:00 AM", "North Fields", "GATE (North Fields)", 3, 2.5, None),
        ("09:00 AM", "North Fields", "Gate (North Fields)", 4, 2.25, None),
        ("09:00 AM", "North Fields", "Gate (North Fields)", None, 2.25, "x"),
        ("12:00 PM", "Arena", "Scorer (Arena)", 7, 2.0, None),
        ("12:00 PM", "Arena", "Scorer (Arena)", 6, 2.0, None),
        ("01:00 PM", "North Fields", "Gate (North Fields)", 2, 2.0, None),
        ("10:00 PM", "Hotel", "Desk (Hotel)", None, 20.0, "x"),
    ]


def test_workload_includes_unseated_signups(report):
    workload_df = report("workload_report").orderBy("position")
    assert values(workload_df.drop("position", "first_ord")) == [
        ("Amy", "Poe", 4.5, 2, "shade please\narrives by bus"),
        ("Zed", "Orr", 2.0, 1, "late is fine"),
        ("Cy", "Ray", 2.0, 1, ""),
        ("Amy", "Poe", 2.0, 1, ""),
        ("Di", "Orr", 1.0, 1, ""),
        ("Bo", " ", 0.0, 0, ""),
    ]
    assert values(report("workload_averages")) == [
        (6, 11.5 / 6, 1.0, "2027/01/01 12:00:00")
    ]


def test_shirt_counts_signup_log_and_contact_list(report):
    assert sorted(values(report("shirt_counts"))) == [("L", 2), ("M", 2), ("S", 2)]
    log_rows = values(report("signup_log").orderBy("position"), "src_ord")
    assert [src_ord for (src_ord,) in log_rows] == [1, 3, 2, 4, 6, 7, 8]
    assert values(
        report("contact_list").orderBy("position"), "first_name", "email"
    ) == [
        ("Zed", "zed@example.com"),
        ("Amy", "amy@example.com"),
        ("Bo", "NONE"),
        ("Amy", "amy2@example.com"),
    ]
