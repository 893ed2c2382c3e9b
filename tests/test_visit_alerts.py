"""The alerts stream withdraws, changes and adds alerts, and a restart or replay changes nothing. Visits are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from armwise.plans.reference_sql import reference_sql
from armwise.streaming.visit_alerts import VISITS_SCHEMA, current_alerts, start_visit_alerts
from tests.oracle import compare, duck_connection

TREATED, CONTROL = "Arm 1: Intervention Group", "Arm 2: Waitlist Control"
SCHEDULE = [(arm, event, time) for arm in (TREATED, CONTROL) for event, time in (("first", 0.0), ("middle", 0.5), ("last", 1.0))]


def visit(number, subject, event, day, state):
    return (number, subject, event, dt.datetime(2024, 3, 1) + dt.timedelta(days=day), state, *[None] * 6)


def test_alerts_follow_the_latest_visits(spark):
    run = tempfile.mkdtemp(prefix="visit-alerts-test-")
    rosters = spark.createDataFrame([(1, TREATED), (2, CONTROL), (3, TREATED), (3, CONTROL), (4, CONTROL)],
                                    "subject_id long, arm_label string")
    schedule = spark.createDataFrame(SCHEDULE, "arm_label string, event_name string, time double")

    def land(*rows):
        spark.createDataFrame(rows, VISITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        query = start_visit_alerts(spark, f"{run}/landing", rosters, schedule, f"{run}/alerts", max_files_per_trigger=1)
        query.awaitTermination()
        return {(r.subject_id, r.time): (r.arm, r.visit_id, r.baseline, r.value, r.rise)
                for r in current_alerts(spark, f"{run}/alerts").collect()}

    # Subject 2 has no baseline yet, 3 has two arms, 4 rises by less than 7 and has a misspelled event.
    first = land(visit(1, 1, "first", 0, 40.0), visit(2, 1, "middle", 5, 47.0), visit(3, 2, "last", 9, 60.0),
                 visit(4, 3, "first", 0, 30.0), visit(5, 3, "last", 9, 60.0), visit(6, 4, "first", 0, 40.0),
                 visit(7, 4, "middle", 5, 46.9), visit(8, 4, "Last", 9, 70.0))
    assert first == {(1, 0.5): ("treated", 2, 40.0, 47.0, 7.0)}
    # A late baseline raises an alert; a re-entered visit withdraws one; an older copy changes nothing.
    second = land(visit(9, 2, "first", 0, 50.0), visit(10, 1, "middle", 6, 41.0), visit(11, 2, "last", 8, 10.0))
    assert second == {(2, 1.0): ("control", 3, 50.0, 60.0, 10.0)}

    commits = f"{run}/alerts/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as after a crash before the commit: the batch is replayed
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    third = land(visit(12, 2, "last", 9, None))  # a tie in time goes to the larger visit_id, whose score is missing
    assert third == {}


def test_alerts_on_odd_tables_equal_the_sql(spark, odd_root):
    run = tempfile.mkdtemp(prefix="visit-alerts-test-")
    tables = {n: spark.read.parquet(f"{odd_root}/{n}.parquet") for n in ("visits", "rosters", "visit_schedule")}
    tables["visits"].repartition(3).write.parquet(f"{run}/landing")
    start_visit_alerts(spark, f"{run}/landing", tables["rosters"], tables["visit_schedule"], f"{run}/alerts",
                       max_files_per_trigger=1).awaitTermination()
    assert compare(current_alerts(spark, f"{run}/alerts"), duck_connection(odd_root),
                   reference_sql("deterioration_alerts")) == []
