"""Row visibility: an unprivileged viewer sees only owned rows; without an id the job is refused."""

import pytest

from ledgerflow.functions.scope import Viewer
from ledgerflow.plans import dashboard, leads, reports
from ledgerflow.sources.tables import Tables, conform, schema
from tests.compare import assert_same_rows, duck_rows, spark_rows

EMPLOYEE = Viewer("employee", 5)


@pytest.fixture(scope="module")
def t(spark, root):
    return Tables(spark, root)


def test_sales_by_item_for_an_employee(t, duck):
    got = spark_rows(reports.sales_by_item(t.invoices, EMPLOYEE))
    want = duck_rows(duck, """
        SELECT item, qty, amount, paid, pending, CAST(floor(amount::DECIMAL(38,6) / qty + 0.5) AS BIGINT) FROM (
          SELECT COALESCE(NULLIF(trim(service_type, ' '), ''), 'Other') AS item, COUNT(*) AS qty,
            COALESCE(SUM(total_amount), 0)::DECIMAL(22,2) AS amount, COALESCE(SUM(paid_amount), 0)::DECIMAL(22,2) AS paid,
            COALESCE(SUM(balance_amount), 0)::DECIMAL(22,2) AS pending
          FROM invoices WHERE created_by = 5 GROUP BY 1)""")
    assert_same_rows(got, want)


def test_salesperson_report_shows_only_the_viewer(t):
    rows = reports.sales_by_salesperson(t.invoices, t.users, EMPLOYEE).collect()
    assert [r.user_id for r in rows] == [5]


def test_dashboard_for_an_employee(t, duck):
    got = spark_rows(dashboard.dashboard_kpis(t.customers, t.invoices, EMPLOYEE))
    want = duck_rows(duck, """
        SELECT (SELECT COUNT(*) FROM customers WHERE created_by = 5),
               (SELECT COUNT(*) FROM invoices WHERE created_by = 5),
               (SELECT COALESCE(SUM(paid_amount), 0) FROM invoices WHERE status = 'Approved' AND created_by = 5)::DECIMAL(22,2),
               (SELECT COALESCE(SUM(balance_amount) FILTER (WHERE balance_amount > 0), 0) FROM (
                  SELECT balance_amount, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn
                  FROM invoices WHERE status = 'Approved' AND created_by = 5) WHERE rn = 1)::DECIMAL(22,2)""")
    assert_same_rows(got, want)


def test_leads_created_or_held(t, duck):
    got = spark_rows(leads.lead_search(t.leads, EMPLOYEE, keyword="A").select("id"))
    want = duck_rows(duck, """SELECT id FROM leads WHERE (created_by = 5 OR assigned_to = 5)
        AND (contains(lower(lead_name), 'a') OR contains(lower(email), 'a') OR contains(lower(contact_number), 'a'))""")
    assert_same_rows(got, want)


def test_viewer_without_an_id_is_refused(t):
    with pytest.raises(ValueError):
        reports.sales_by_item(t.invoices, Viewer("employee", None))


def test_conform_upgrades_an_older_extract(spark, t):
    old = t.lead_notes.drop("dismissed", "add_to_reminder", "reminder_time")
    new = conform(old, "lead_notes")
    assert [(f.name, f.dataType) for f in new.schema] == [(f.name, f.dataType) for f in schema("lead_notes")]
    row = new.filter("id is not null").first()
    assert row.dismissed is False and row.add_to_reminder is False and row.reminder_time is None
