"""Every ledgerflow job bound to its input tables: ``<job>(spark, root) -> DataFrame``.

``root`` is a folder holding one ``<table>.parquet`` per domain table. Each function opens only the
tables its job reads and returns the job's lazy result; nothing is collected to the driver.
Parameters take their documented defaults: billing as of 2026-07-01, lead work as of
2026-06-30 12:00, and the chairman as the viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import session
from ledgerflow.plans import (
    billing, cash, dashboard, expenses, leads, ledger, merging, monitoring, people, recurring, registers, replay, reports, routing, shifts,
    statements, timesheets)
from ledgerflow.sources import outbox, requests
from ledgerflow.sources.tables import Tables
from ledgerflow.streaming import balances, intake, router, sla


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Reports ---------------------------------------------------------------------------------------

def ar_aging(spark: SparkSession, root: str) -> DataFrame:
    return reports.ar_aging(_t(spark, root).sales_invoices)


def sales_by_item(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_item(_t(spark, root).invoices)


def sales_by_salesperson(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.sales_by_salesperson(t.invoices, t.users)


def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_customer(_t(spark, root).invoices)


def invoice_details(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_details(_t(spark, root).invoices)


def quote_details(spark: SparkSession, root: str) -> DataFrame:
    return reports.quote_details(_t(spark, root).quotes)


def customer_balances(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_balances(_t(spark, root).customers)


def recent_invoices(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_invoices(_t(spark, root).invoices)


def payments_received(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.payments_received(t.payments, t.customers)


# Dashboard and statistics ----------------------------------------------------------------------

def most_sold_service(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.most_sold_service(_t(spark, root).invoices)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dashboard.dashboard_kpis(t.customers, t.invoices)


def monthly_overview(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.monthly_overview(_t(spark, root).invoices)


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.yearly_totals(_t(spark, root).invoices)


def customer_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dashboard.customer_stats(t.customers, t.invoices)


def invoice_stats(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.invoice_stats(_t(spark, root).invoices)


def customer_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dashboard.customer_ledger(t.customers, t.invoices)


def latest_invoice(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_invoice(_t(spark, root).invoices)


# Registers -------------------------------------------------------------------------------------

def invoice_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.invoice_register(_t(spark, root).invoices)


def approval_queue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registers.approval_queue(t.invoices, t.users)


def rejected_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registers.rejected_invoices(t.invoices, t.users)


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    return registers.employee_directory(_t(spark, root).users)


def customer_search(spark: SparkSession, root: str) -> DataFrame:
    return registers.customer_search_rows(_t(spark, root).customers)


def customer_page(spark: SparkSession, root: str) -> DataFrame:
    return registers.customer_page(_t(spark, root).customers)


def quote_page(spark: SparkSession, root: str) -> DataFrame:
    return registers.quote_page(_t(spark, root).quotes)


def payment_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.payment_register(_t(spark, root).payments)


def lookup_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registers.lookup_invoices(t.invoices, registers.invoice_numbers_in_payments(t.payments))


# Billing runs ----------------------------------------------------------------------------------

def quote_lines(spark: SparkSession, root: str) -> DataFrame:
    return billing.quote_lines(_t(spark, root).quotes)


def quote_totals(spark: SparkSession, root: str) -> DataFrame:
    return billing.quote_totals(_t(spark, root).quotes)


def invoice_tax(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_tax(_t(spark, root).invoices)


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_lines(_t(spark, root).invoices)


def invoice_bill_to(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.invoice_bill_to(t.invoices, t.customers)


def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.invoice_documents(t.invoices, t.customers)


def approval_notices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.approval_notices(t.invoices, t.users)


def quote_recipients(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.quote_recipients(t.quotes, t.customers)


def quote_notices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.quote_notices(t.quotes, t.customers)


# Landing and ledger transitions ----------------------------------------------------------------

def land_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.land_requests(_t(spark, root).api_requests)


def invoice_approval_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.invoice_approval_run(t.api_requests, t.invoices, t.customers).result


def payment_settlement_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.payment_settlement_run(t.api_requests, t.payments, t.invoices).result


def reminder_notices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.reminder_notices(t.api_requests, t.payments)


def submit_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.submit_invoices(t.api_requests, t.invoices).result


def open_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.open_payments(t.api_requests, t.payments).result


def log_reminders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.log_reminders(t.api_requests, t.payments).result


def post_sales_status(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.post_sales_status(t.api_requests, t.sales_invoices).result


def void_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.void_payments(t.api_requests, t.payments).result


def update_lead_status(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.update_lead_status(t.api_requests, t.leads).result


def dismiss_reminders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.dismiss_reminders(t.api_requests, t.lead_notes).result


def delete_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.delete_payments(t.api_requests, t.payments).result


def register_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return people.register_customers(t.api_requests, t.customers).result


def update_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return people.update_customers(t.api_requests, t.customers).result


def patch_employees(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return people.patch_employees(t.api_requests, t.users).result


def number_employees(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return people.number_employees(t.api_requests, t.users).result


def seed_departments(spark: SparkSession, root: str) -> DataFrame:
    return people.seed_departments(_t(spark, root).departments)


# Leads -----------------------------------------------------------------------------------------

def lead_ad_events(spark: SparkSession, root: str) -> DataFrame:
    return leads.lead_ad_events(_t(spark, root).api_requests)


def leads_from_forms(spark: SparkSession, root: str) -> DataFrame:
    return leads.leads_from_forms(_t(spark, root).api_requests)


def classify_leads(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.classify_leads(t.leads, t.departments)


def validate_leads(spark: SparkSession, root: str) -> DataFrame:
    return leads.validate_leads(_t(spark, root).leads)


def lead_search(spark: SparkSession, root: str) -> DataFrame:
    return leads.lead_search(_t(spark, root).leads).select(
        "id", "lead_name", "status", "source", "branch", "created_at")


def lead_list(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.lead_list(t.leads, t.lead_notes, t.users)


def lead_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.lead_profiles(t.leads, t.lead_notes, t.users)


def due_reminders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.due_reminders(t.lead_notes, t.leads)


def unassigned_social_leads(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.unassigned_social_leads(t.leads, t.departments)


def sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.sla_breaches(t.leads, t.lead_notes)


def department_roster(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.department_roster(t.departments, t.department_staff, t.users)


def red_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return leads.red_flag_counts(_t(spark, root).agent_red_flags)


def next_agent(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.next_agent(t.department_staff, t.agent_red_flags)


def department_backlog(spark: SparkSession, root: str) -> DataFrame:
    return leads.department_backlog(_t(spark, root).leads)


def assignments_on_day(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.assignments_on_day(t.leads, t.users)


def lead_intake_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.lead_intake_run(t.api_requests, t.departments)


# Routing ---------------------------------------------------------------------------------------

def assign_round_robin(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routing.assign_round_robin(t.leads, t.department_staff, t.agent_red_flags).result


def apply_presence(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routing.apply_presence(t.api_requests, t.users, t.department_staff).result


def drain_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routing.drain_backlog(t.leads, t.department_staff, t.agent_red_flags).result


def manual_assignment_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routing.manual_assignment_run(t.api_requests, t.leads, t.department_staff, t.agent_red_flags).result


def sla_sweep_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routing.sla_sweep(t.leads, t.lead_notes, t.department_staff, t.agent_red_flags).result


def presence_drain_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routing.presence_drain(t.api_requests, t.users, t.department_staff, t.leads, t.agent_red_flags).result


# Monitoring and account reviews ----------------------------------------------------------------

def lead_response_times(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.lead_response_times(t.leads, t.lead_notes)


def agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.agent_scorecard(t.leads, t.lead_notes, t.agent_red_flags, t.department_staff)


def collections_worklist(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.collections_worklist(t.payments, t.customers)


def customer_balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.customer_balance_reconciliation(t.customers, t.invoices)


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.duplicate_customer_emails(_t(spark, root).customers)


def payment_invoice_match(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.payment_invoice_match(t.payments, t.invoices, t.customers)


def lead_source_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.lead_source_funnel(t.leads, t.lead_notes)


def approx_distinct_contacts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_distinct_contacts(_t(spark, root).leads)


def approx_invoice_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_invoice_quantiles(_t(spark, root).invoices)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.customer_activity(t.customers, t.invoices, t.payments, t.quotes)


# Streams (each replays the tables as streams to completion and returns what its sink holds) -----

def stream_lead_intake(spark: SparkSession, root: str) -> DataFrame:
    return intake.stream_lead_intake(spark, root)


def stream_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    return sla.stream_sla_breaches(spark, root)


def stream_customer_balances(spark: SparkSession, root: str) -> DataFrame:
    return balances.stream_customer_balances(spark, root)


def stream_lead_router(spark: SparkSession, root: str) -> DataFrame:
    return router.stream_lead_router(spark, root)


# Sales ledger and record checks ----------------------------------------------------------------

def sales_invoice_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.sales_invoice_register(_t(spark, root).sales_invoices)


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    return people.validate_users(_t(spark, root).users)


def validate_notes(spark: SparkSession, root: str) -> DataFrame:
    return people.validate_notes(_t(spark, root).lead_notes)


def quote_pipeline(spark: SparkSession, root: str) -> DataFrame:
    return reports.quote_pipeline(_t(spark, root).quotes)


def consultant_aging(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.consultant_aging(t.invoices, t.users)


def sync_memberships(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return people.sync_memberships(t.users, t.departments, t.department_staff).result


# Projects, expenses and notices ------------------------------------------------------------------

def sales_by_item_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_item_lines(_t(spark, root).invoices)


def monthly_expenses(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.monthly_expenses(_t(spark, root).expenses)


def new_assignments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leads.new_assignments(t.lead_assignment_history, t.leads).result


def project_list(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return timesheets.project_list(t.projects, t.customers)


def time_log_list(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return timesheets.time_log_list(t.projects, t.customers)


def time_stats(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.time_stats(_t(spark, root).projects)


def time_log_billing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return timesheets.time_log_billing(t.projects, t.customers, t.invoices).result


def expense_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return expenses.expense_lifecycle(_t(spark, root).expenses).result


def recurring_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return recurring.recurring_lifecycle(_t(spark, root).recurring_invoices).result


def recurring_invoice_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return recurring.recurring_invoice_run(t.recurring_invoices, t.sales_invoices).result


# Accounts and agents' work -----------------------------------------------------------------------

def customer_statement(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return statements.customer_statement(t.customers, t.invoices, t.payments)


def invoice_families(spark: SparkSession, root: str) -> DataFrame:
    return statements.invoice_families(_t(spark, root).invoices)


def agent_shifts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return shifts.agent_shifts(t.api_requests, t.users, t.lead_assignment_history)


def lead_assignment_trail(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return shifts.lead_assignment_trail(t.lead_assignment_history, t.lead_notes, t.users)


def gst_return(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return statements.gst_return(t.invoices, t.customers)


def cash_application_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cash.cash_application_run(t.payments, t.invoices, t.customers)


def cash_forecast(spark: SparkSession, root: str) -> DataFrame:
    return cash.cash_forecast(_t(spark, root).payments)


def customer_merge_run(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return merging.customer_merge_run(t.customers, t.invoices, t.payments, t.quotes, t.projects).result


def ledger_replay(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return replay.ledger_replay(t.api_requests, t.invoices, t.payments, t.customers).result


def post_notices(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Posts all approval, quote and reminder notices that the outbox in ``folder`` (by default one in the shared
    folder) doesn't hold yet; returns the outbox."""
    box = outbox.Outbox(spark, folder or session.shared_dir(spark, "outbox"))
    box.append("approval", approval_notices(spark, root), "invoice_id")
    box.append("quote", quote_notices(spark, root), "id")
    box.append("reminder", reminder_notices(spark, root), "request_id")
    return box.read()
