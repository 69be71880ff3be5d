"""The as-of lookup against a brute-force search, and the readmission and bed turnover rules on hand-built stays."""

from __future__ import annotations

import datetime as dt
import random

from wardline.operators.asof import first_after
from wardline.plans import activity

T0 = dt.datetime(2024, 3, 1, 8, 0)


def _brute_first_after(left, right):
    out = []
    for row_id, key, time in left:
        later = [t for k, t in right if k is not None and t is not None and k == key and time is not None and t > time]
        out.append((row_id, min(later) if later else None))
    return sorted(out)


def test_first_after_matches_brute_force(spark):
    rnd = random.Random(7)
    # a hot key (1) holds most rows; events bunch on few days and share exact times
    times = [T0 + dt.timedelta(days=rnd.randrange(6), hours=rnd.choice([0, 0, 3, 9, 15])) for _ in range(400)]
    keys = [1] * 230 + [None] * 20 + [rnd.randrange(2, 9) for _ in range(140)] + [None] * 10
    left = [(i, keys[i], None if i % 37 == 0 else times[i]) for i in range(300)]
    right = [(keys[300 + i % 100], times[rnd.randrange(400)]) for i in range(200)]
    right += [(None, T0), (1, None), (3, None)]
    ldf = spark.createDataFrame(left, "row_id long, k long, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k long, e timestamp_ntz")
    got = sorted((r.row_id, r.next_e) for r in first_after(ldf, rdf, "k", "t", "e", "next_e").collect())
    assert got == _brute_first_after(left, right)


def test_first_after_is_strict_and_crosses_days(spark):
    left = spark.createDataFrame(
        [(1, 5, T0), (2, 5, T0 + dt.timedelta(hours=1)), (3, 5, T0 + dt.timedelta(days=9)), (4, None, T0)],
        "row_id long, k long, t timestamp_ntz",
    )
    right = spark.createDataFrame(
        [(5, T0), (5, T0 + dt.timedelta(hours=1)), (5, T0 + dt.timedelta(days=4, hours=2)), (6, T0 + dt.timedelta(hours=2))],
        "k long, e timestamp_ntz",
    )
    got = {r.row_id: r.nxt for r in first_after(left, right, "k", "t", "e", "nxt").collect()}
    assert got == {
        1: T0 + dt.timedelta(hours=1),  # the event at exactly T0 is not after T0
        2: T0 + dt.timedelta(days=4, hours=2),  # nothing later that day, so the next day with events
        3: None,
        4: None,  # NULL key
    }


def _stay(patient, status, admitted, discharged):
    return (patient, status, admitted, discharged)


def test_readmission_rules(spark):
    d = dt.datetime
    stays = [
        # patient 1: discharged 2024-03-01 10:00, back on day 30 (counted), then day 31 after that (not counted)
        _stay(1, 5, d(2024, 2, 20, 9), d(2024, 3, 1, 10)),
        _stay(1, 5, d(2024, 3, 31, 12), d(2024, 4, 2, 9)),
        _stay(1, 5, d(2024, 5, 3, 9), d(2024, 5, 4, 9)),
        # patient 2: canceled stays never count, a stay admitted at exactly the discharge time is not after it,
        # and the same-day return an hour later counts with a gap of 0 days
        _stay(2, 5, d(2024, 3, 10, 8), d(2024, 3, 12, 8)),
        _stay(2, 6, d(2024, 3, 12, 8, 30), None),
        _stay(2, 1, d(2024, 3, 12, 8), None),
        _stay(2, 1, d(2024, 3, 12, 9), None),
        # patient 3: discharge before admission is not an index stay; a stay still open is not either
        _stay(3, 5, d(2024, 3, 5, 8), d(2024, 3, 4, 8)),
        _stay(3, 1, d(2024, 3, 20, 8), None),
        # unknown patient: ignored on both sides
        _stay(None, 5, d(2024, 3, 1, 8), d(2024, 3, 2, 8)),
        _stay(None, 5, d(2024, 3, 3, 8), d(2024, 3, 4, 8)),
    ]
    facts = spark.createDataFrame(
        stays, "patient_id long, status int, admission_date timestamp_ntz, discharge_date timestamp_ntz"
    )
    got = {
        r.month: (r.index_stays, r.readmissions, r.average_days_to_readmission, r.follow_up_complete)
        for r in activity.readmissions_by_month(facts, 30, "2024-05-01").collect()
    }
    # March: patient 1 back after 30 days and patient 2 back the same day; April: patient 1 back after 31 days
    assert got == {
        dt.date(2024, 3, 1): (2, 2, 15.0, True),
        dt.date(2024, 4, 1): (1, 0, None, False),
        dt.date(2024, 5, 1): (1, 0, None, False),
    }


def test_bed_turnover_rules(spark):
    from wardline.sources.schemas import SCHEMAS

    d = dt.datetime
    stays = [
        # bed 1 (class 2): released 10:00, a canceled booking at 11:00 is skipped, taken again 15:00 the same day,
        # released again and taken three days later
        (1, 5, d(2024, 3, 1, 8), d(2024, 3, 4, 10)),
        (1, 6, d(2024, 3, 4, 11), None),
        (1, 5, d(2024, 3, 4, 15), d(2024, 3, 6, 9)),
        (1, 1, d(2024, 3, 9, 9), None),
        # bed 2 (class 2): released and never taken again
        (2, 5, d(2024, 3, 2, 8), d(2024, 3, 3, 8)),
        # bed 9 is not in the beds table: its class is NULL; a stay with no bed is ignored
        (9, 5, d(2024, 4, 1, 8), d(2024, 4, 2, 8)),
        (9, 5, d(2024, 4, 3, 8), None),
        (None, 5, d(2024, 3, 1, 8), d(2024, 3, 2, 8)),
    ]
    facts = spark.createDataFrame(
        stays, "bed_id long, status int, admission_date timestamp_ntz, discharge_date timestamp_ntz"
    )
    def rows(name, dicts):
        return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in dicts], SCHEMAS[name])

    beds = rows("beds", [{"id": 1, "class_id": 2, "status": 1}, {"id": 2, "class_id": 2, "status": 1}])
    lookups = rows("lookups", [{"lookup_id": 1, "group_code": "CLASS", "code": 2, "title": "Ward", "is_active": True}])
    got = {
        (r.class_id, r.class_title, r.month): (r.discharges, r.reoccupied, r.same_day, r.average_idle_days)
        for r in activity.bed_turnover_by_class(facts, beds, lookups).collect()
    }
    assert got == {
        (2, "Ward", dt.date(2024, 3, 1)): (3, 2, 1, 1.5),
        (None, None, dt.date(2024, 4, 1)): (1, 1, 0, 1.0),
    }
