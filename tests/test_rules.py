"""Hand-worked edge cases of the business rules, on rows built by each test.

The reporting date of these cases is 2024-03-15.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.plans import collections, views
from wardline.sources.schemas import SCHEMAS

AS_OF = dt.date(2024, 3, 15)


def table(spark, name, rows):
    """A table of the extract from partial rows; missing columns are NULL."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize(
    "status, admitted, discharged, days",
    [
        (6, "2024-03-01", "2024-03-05", 0),
        (5, "2024-03-01T08:00", "2024-03-01T17:00", 1),
        (5, "2024-03-01T23:00", "2024-03-03T01:00", 2),
        (5, "2024-03-05", "2024-03-01", 1),
        (1, "2024-03-15", None, 1),
        (1, "2024-03-10", None, 5),
        (5, "2024-03-10", None, 5),
        (1, "2024-03-17", None, -2),
        (5, None, "2024-03-01", None),
        (None, "2024-03-10", "2024-03-12", 2),
    ],
)
def test_length_of_stay(spark, status, admitted, discharged, days):
    rows = [{"id": 1, "patient_id": 1, "status": status,
             "admission_date": ts(admitted) if admitted else None,
             "discharge_date": ts(discharged) if discharged else None}]
    got = views.admission_facts(table(spark, "admissions", rows), AS_OF).first()
    assert got.length_of_stay == days


@pytest.mark.parametrize(
    "status, when, label",
    [
        (1, "2024-03-14T23:59", "No Show"),
        (2, "2024-03-14T23:59", "No Show"),
        (1, "2024-03-15T00:00", "Booked"),
        (2, "2024-03-16T00:00", "Confirmed"),
        (3, "2023-01-01T00:00", "Completed"),
        (6, "2025-01-01T00:00", "Completed"),
        (4, "2024-01-01T00:00", "Cancelled"),
        (5, "2024-06-01T00:00", "No Show"),
        (7, "2024-01-01T00:00", None),
    ],
)
def test_appointment_status(spark, status, when, label):
    rows = [{"id": 1, "patient_id": None, "resource_id": 3, "status": status, "date": ts(when)}]
    got = views.appointment_facts(table(spark, "appointments", rows), AS_OF).first()
    assert got.appointment_status == label
    assert got.patient_id == -1  # a missing patient is reported as -1


@pytest.mark.parametrize(
    "birth, age, group",
    [
        ("2007-01-01", 17, "0 - 17"),
        ("2006-12-31", 18, "18 - 34"),
        ("1989-12-31", 35, "35 - 49"),
        ("1974-12-31", 50, "50 - 64"),
        ("1960-01-01", 64, "50 - 64"),
        ("1959-12-31", 65, "65+"),
        (None, None, "65+"),
    ],
)
def test_age_band(spark, birth, age, group):
    patients = table(
        spark,
        "patients",
        [{"id": 1, "birth_date": dt.date.fromisoformat(birth) if birth else None, "created_date": ts("2020-01-01")}],
    )
    lookups = table(spark, "lookups", [{"lookup_id": 1, "group_code": "COUNTRY", "code": 5, "title": "X", "is_active": True}])
    got = views.patient_profiles(patients, lookups, dt.date(2024, 3, 15)).first()
    assert (got.age, got.age_group) == (age, group)


def test_revenue_classification_and_receivables(spark):
    """Revenue type and receivable status of the hand-worked line cases."""
    # (line id, payer, encounter dealing type or None for a missing encounter, statement status,
    #  patient type, issue date present, net, action present, line status) -> expected
    cases = [
        (1, 3, 1, 3, 2, True, "100.00", True, 1, "Credit", False),
        (2, None, 1, 3, 2, True, "100.00", True, 1, "Copayment", True),
        (3, None, 2, 3, 2, True, "100.00", True, 1, "Cash", True),
        (4, 3, 2, 3, 2, True, "100.00", True, 1, "Credit", False),
        (5, 0, 1, 3, 2, True, "100.00", True, 1, "Copayment", False),
        (6, None, None, 3, 2, True, "100.00", True, 1, "Cash", True),
        (7, None, 2, 3, 2, True, "0.00", True, 1, "Cash", True),
        (8, None, 2, 3, 2, False, "100.00", True, 1, "Cash", True),
        (9, None, 2, 1, 2, False, "100.00", True, 1, None, True),
        (10, None, 2, 4, 2, True, "100.00", True, 1, None, False),
        (11, None, 2, 3, 2, True, "-5.00", True, 1, None, False),
        (12, None, 2, 3, 2, True, "100.00", False, 1, None, False),
        (13, None, 2, 3, 2, True, "100.00", True, 2, None, False),
    ]
    lines, stmts, visits = [], [], []
    for lid, payer, dealing, st_status, ptype, issued, net, action, line_status, _, _ in cases:
        lines.append({
            "id": lid, "statement_id": 100 + lid, "encounter_id": 200 + lid, "patient_id": 9,
            "action_id": 7 if action else None, "payer_id": payer, "net_amount": D(net),
            "discount_amt": D("0.00"), "status": line_status, "created_date": ts("2024-01-02"),
            "updated_at": ts("2024-01-02"),
        })
        stmts.append({
            "id": 100 + lid, "patient_id": 9, "patient_type_id": ptype, "encounter_id": 200 + lid,
            "status": st_status, "issue_date": ts("2024-02-01") if issued else None,
            "created_date": ts("2024-01-01"),
        })
        if dealing is not None:
            visits.append({"id": 200 + lid, "patient_id": 9, "dealing_type": dealing})
    # an inpatient statement whose admission is missing while an insured visit shares the id
    lines.append({"id": 14, "statement_id": 114, "encounter_id": 214, "patient_id": 9, "action_id": 7,
                  "payer_id": None, "net_amount": D("100.00"), "discount_amt": D("0.00"), "status": 1,
                  "created_date": ts("2024-01-02"), "updated_at": ts("2024-01-02")})
    stmts.append({"id": 114, "patient_id": 9, "patient_type_id": 1, "encounter_id": 214, "status": 3,
                  "issue_date": ts("2024-02-01"), "created_date": ts("2024-01-01")})
    visits.append({"id": 214, "patient_id": 9, "dealing_type": 1})
    # a line whose statement is missing
    lines.append({"id": 15, "statement_id": 999, "encounter_id": 1, "patient_id": 9, "action_id": 7,
                  "payer_id": None, "net_amount": D("100.00"), "discount_amt": D("0.00"), "status": 1,
                  "created_date": ts("2024-01-02"), "updated_at": ts("2024-01-02")})
    bl, st = table(spark, "bill_lines", lines), table(spark, "statements", stmts)
    vi, ad = table(spark, "visits", visits), table(spark, "admissions", [])
    revenue = {r.id: r for r in views.revenue_lines(bl, st, vi, ad).collect()}
    expected = {c[0]: c[9] for c in cases if c[9] is not None}
    expected[14] = "Cash"
    assert {k: v.revenue_type for k, v in revenue.items()} == expected
    assert revenue[8].billing_date == dt.date(2024, 1, 1)  # issued without an issue date: created date
    assert revenue[14].patient_type_label == "IPD"
    receivable_ids = {c[0] for c in cases if c[10]} | {14}
    owed = views.patient_receivables(bl, st)
    assert owed.count() == len(receivable_ids)
    dates = sorted(r.date_key for r in owed.collect())
    assert dates.count(dt.date(2024, 1, 1)) == 2  # open statement and missing issue date


def test_current_version_decides_billability(spark):
    """A line voided by a later version is not revenue; re-sent copies count once."""
    base = {"statement_id": 1, "encounter_id": 1, "patient_id": 1, "action_id": 5, "payer_id": None,
            "discount_amt": D("0.00"), "created_date": ts("2024-01-01")}
    rows = [
        {**base, "id": 1, "net_amount": D("50.00"), "status": 1, "updated_at": ts("2024-01-01")},
        {**base, "id": 1, "net_amount": D("50.00"), "status": 2, "updated_at": ts("2024-01-05")},
        {**base, "id": 2, "net_amount": D("80.00"), "status": 1, "updated_at": ts("2024-01-01")},
        {**base, "id": 2, "net_amount": D("90.00"), "status": 1, "updated_at": ts("2024-01-03")},
        {**base, "id": 2, "net_amount": D("90.00"), "status": 1, "updated_at": ts("2024-01-03")},
    ]
    st = table(spark, "statements", [{"id": 1, "patient_id": 1, "patient_type_id": 2, "encounter_id": 1,
                                      "status": 3, "created_date": ts("2024-01-01")}])
    out = views.revenue_lines(table(spark, "bill_lines", rows), st, table(spark, "visits", []),
                              table(spark, "admissions", [])).collect()
    assert [(r.id, r.net_amount, r.gross_amount) for r in out] == [(2, D("90.00"), D("90.00"))]


def test_collections_rules_and_fanout(spark):
    """Payment 100, down payment 50 and refund 20: the view sums 170, net collected is 130."""
    receipts = table(spark, "receipts", [
        {"id": 1, "statement_id": 1, "amount": D("100.00"), "payment_code": 1, "payment_type": 1, "fund_id": 1,
         "cashier_id": 1, "status": 1, "created_date": ts("2024-01-01T09:00")},
        {"id": 2, "statement_id": 1, "amount": D("50.00"), "payment_code": 4, "payment_type": 1, "fund_id": 1,
         "cashier_id": 1, "status": 1, "created_date": ts("2024-01-01T10:00")},
        {"id": 3, "statement_id": 1, "amount": D("20.00"), "payment_code": 2, "payment_type": 1, "fund_id": 1,
         "cashier_id": 1, "status": 1, "created_date": ts("2024-01-01T11:00")},
        {"id": 3, "statement_id": 1, "amount": D("20.00"), "payment_code": 2, "payment_type": 1, "fund_id": 1,
         "cashier_id": 1, "status": 1, "created_date": ts("2024-01-01T11:00")},
        {"id": 4, "statement_id": 1, "amount": D("999.00"), "payment_code": 3, "payment_type": 1, "fund_id": 1,
         "cashier_id": 1, "status": 1, "created_date": ts("2024-01-01T11:00")},
        {"id": 5, "statement_id": 1, "amount": D("999.00"), "payment_code": 1, "payment_type": 1, "fund_id": 1,
         "cashier_id": 1, "status": 2, "created_date": ts("2024-01-01T11:00")},
        {"id": 6, "statement_id": 42, "amount": D("5.00"), "payment_code": 1, "payment_type": 9, "fund_id": 1,
         "cashier_id": 2, "status": 1, "created_date": ts("2024-01-02T11:00")},
    ])
    lookups = table(spark, "lookups", [
        {"lookup_id": 1, "group_code": "fund ", "code": 1, "title": "Main", "is_active": True},
        {"lookup_id": 2, "group_code": "FUND", "code": 1, "title": "Later", "is_active": True},
    ])
    cf = table(spark, "cashier_funds", [{"id": 1, "fund_id": 1, "staff_id": 1001},
                                        {"id": 2, "fund_id": 1, "staff_id": 1002}])
    staff = table(spark, "staff", [{"id": 1001, "full_name": "A"}, {"id": 1002, "full_name": "B"}])
    st = table(spark, "statements", [{"id": 1, "patient_id": 7, "patient_type_id": 2, "encounter_id": 1,
                                      "status": 1, "created_date": ts("2024-01-01")}])
    lines = views.collection_lines(receipts, lookups, cf, staff, st)
    rows = {r.id: r for r in lines.collect()}
    assert sorted(rows) == [1, 2, 3, 6]
    assert sum(r.amount for r in rows.values() if r.statement_id == 1) == D("170.00")
    assert rows[1].fund_name == "Main" and rows[1].cashier_name == "A"
    assert rows[6].patient_id is None and rows[6].patient_type_label == "Other"
    assert rows[6].payment_method_label is None
    totals = collections.collections_by_patient_type(lines).collect()
    opd = [t for t in totals if t.patient_type_label == "OPD"][0]
    assert opd.net_collected == D("130.00")
    fanout = collections.detect_cashier_fund_fanout(receipts, cf).collect()
    assert [(f.fund_id, f.matches, f.receipts, f.extra_rows, f.inflated_amount) for f in fanout] == [
        (1, 2, 4, 4, D("175.00"))
    ]
    top1 = collections.collection_lines_top1_cashier(receipts, cf, staff).collect()
    assert len(top1) == 4 and {r.cashier_fund_id for r in top1} == {1}


def test_labels_fall_back(spark):
    """Inactive or unknown acquisition sources and unknown countries read 'Not Specified'."""
    patients = table(spark, "patients", [
        {"id": 1, "nationality_id": 1, "hear_us": 7, "gender_id": 9, "created_date": ts("2020-01-01")},
        {"id": 2, "nationality_id": 77, "hear_us": 1, "gender_id": 2, "created_date": ts("2020-01-01")},
        {"id": 3, "nationality_id": None, "hear_us": None, "gender_id": None, "created_date": ts("2020-01-01")},
    ])
    lookups = table(spark, "lookups", [
        {"lookup_id": 1, "group_code": "COUNTRY", "code": 1, "title": "Home", "is_active": True},
        {"lookup_id": 2, "group_code": "hear_us", "code": 1, "title": "Radio", "is_active": True},
        {"lookup_id": 3, "group_code": "HEAR_US ", "code": 7, "title": "Old", "is_active": False},
        {"lookup_id": 4, "group_code": "COUNTRY", "code": 7, "title": "Other", "is_active": True},
    ])
    got = {r.id: r for r in views.patient_profiles(patients, lookups, AS_OF).collect()}
    assert (got[1].nationality_label, got[1].source_label, got[1].gender) == ("Home", "Not Specified", "-")
    assert (got[2].nationality_label, got[2].source_label, got[2].gender) == ("Not Specified", "Radio", "Female")
    assert (got[3].nationality_label, got[3].source_label) == ("Not Specified", "Not Specified")


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 2)], "a int, b int")
    got = [r.r for r in df.select(R.ratio(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [None, 0.5]


def test_conform_fills_defaults_not_explicit_nulls(spark):
    from wardline.sources.tables import conform

    df = spark.createDataFrame([(1, 5, None)], "id long, statement_id int, payer_id long")
    row = conform(df, "bill_lines").first()
    assert row.discount_amt == D("0.00") and row.status == 1  # omitted: defaults
    assert row.payer_id is None and row.note is None  # explicit NULL and no default
    def shape(schema):
        return [(f.name, f.dataType) for f in schema.fields]

    assert shape(conform(df, "bill_lines").schema) == shape(table(spark, "bill_lines", []).schema)


def test_claim_aging_bands(spark):
    from wardline.plans import revenue

    billed = [("2024-12-02", 3), ("2024-12-01", 3), ("2024-11-01", 3), ("2024-10-02", 3), ("2024-07-04", 3),
              ("2024-07-03", 3), ("2025-01-20", 3), ("2024-12-15", 4)]
    rows = spark.createDataFrame(
        [(dt.date.fromisoformat(d), p, "Credit", D("10.00")) for d, p in billed]
        + [(dt.date(2024, 12, 20), None, "Cash", D("99.00"))],
        "billing_date date, payer_id long, revenue_type string, net_amount decimal(12,2)",
    )
    lookups = table(spark, "lookups", [{"lookup_id": 1, "group_code": "PAYER", "code": 3, "title": "Mutual", "is_active": True}])
    got = {(r.payer_id, r.age_band): (r.lines, r.oldest_days) for r in revenue.payer_claim_aging(rows, lookups).collect()}
    # days to 2025-01-01: 30, 31, 61, 91, 181, 182, -19 (billed after the reporting date), 17
    assert got == {
        (3, "0-30"): (2, 30),
        (3, "31-60"): (1, 31),
        (3, "61-90"): (1, 61),
        (3, "91-180"): (1, 91),
        (3, "181+"): (2, 182),
        (4, "0-30"): (1, 17),
    }



def test_statement_turnaround_bands(spark):
    from wardline.plans import revenue

    created = dt.datetime(2024, 3, 1, 23, 30)
    # issued 0, 1, 7, 8, 14, 15 and 29 days after creation, once 45 minutes later across midnight (1 day),
    # once the day before creation, once for an outpatient; then four rows that are not issued statements
    rows = [(3, 1, created + dt.timedelta(days=n), created) for n in (0, 1, 7, 8, 14, 15, 29)]
    rows += [(3, 1, created + dt.timedelta(minutes=45), created), (3, 1, created - dt.timedelta(days=1), created)]
    rows += [(3, 2, created, created)]
    rows += [(1, 1, None, created), (4, 1, created, created), (3, 1, None, created), (3, 1, created, None)]
    statements = spark.createDataFrame(
        rows, "status int, patient_type_id int, issue_date timestamp_ntz, created_date timestamp_ntz"
    )
    got = {(r.issue_month, r.patient_type): tuple(r)[3:] for r in revenue.statement_turnaround_by_month(statements).collect()}
    # (statements, average, max, issued before created, same day, 1-7, 8-14, 15+)
    assert got == {
        (dt.date(2024, 3, 1), "IPD"): (8, 75 / 8, 29, 0, 1, 3, 2, 2),
        (dt.date(2024, 2, 1), "IPD"): (1, None, None, 1, 0, 0, 0, 0),
        (dt.date(2024, 3, 1), "OPD"): (1, 0.0, 0, 0, 1, 0, 0, 0),
    }


def test_open_statement_aging(spark):
    from wardline.plans import revenue

    def line(i, statement, net, status=1, action=5, updated="2024-03-01"):
        return {"id": i, "statement_id": statement, "encounter_id": 1, "patient_id": 1, "action_id": action,
                "net_amount": D(net), "discount_amt": D("0.00"), "status": status,
                "created_date": ts("2024-03-01"), "updated_at": ts(updated)}

    lines = [
        line(1, 10, "40.00"), line(1, 10, "45.00", updated="2024-03-02"),  # a later version replaces the first
        line(2, 10, "5.00", status=2),  # voided: not billable
        line(3, 10, "7.00", action=None),  # no service code: not billable
        line(4, 11, "20.00"), line(5, 12, "30.00"), line(6, 13, "99.00"),
    ]
    statements = [
        {"id": 10, "patient_type_id": 1, "status": 1, "created_date": ts("2024-03-08T23:00")},  # 7 days
        {"id": 11, "patient_type_id": 1, "status": 1, "created_date": ts("2024-03-07")},  # 8 days
        {"id": 12, "patient_type_id": 2, "status": 1, "created_date": ts("2023-12-16")},  # 90 days
        {"id": 13, "patient_type_id": 2, "status": 3, "created_date": ts("2023-12-01")},  # issued: not open
        {"id": 14, "patient_type_id": 2, "status": 1, "created_date": ts("2023-12-15")},  # 91 days, no lines
        {"id": 15, "patient_type_id": 2, "status": 1, "created_date": ts("2024-04-01")},  # created after as-of
        {"id": 16, "patient_type_id": 2, "status": 1, "created_date": None},
    ]
    out = revenue.open_statement_aging(table(spark, "bill_lines", lines), table(spark, "statements", statements), AS_OF)
    got = {(r.patient_type, r.age_band): (r.statements, r.lines, r.net, r.oldest_days) for r in out.collect()}
    assert got == {
        ("IPD", "0-7"): (1, 1, D("45.00"), 7),
        ("IPD", "8-30"): (1, 1, D("20.00"), 8),
        ("OPD", "31-90"): (1, 1, D("30.00"), 90),
        ("OPD", "91+"): (1, 0, D("0.00"), 91),
        ("OPD", "0-7"): (1, 0, D("0.00"), -17),
        ("OPD", None): (1, 0, D("0.00"), None),
    }
