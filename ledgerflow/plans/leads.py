"""Lead intake and lead queries: ad events, form answers, classification, searches and SLA checks.

Form answers are arrays inside each request; names, phones and emails are picked with
higher-order functions (``filter``, ``transform``, ``get``) on the JVM, so intake never leaves
the executors' code-generated path. The keyword rules are one array value, computed once as a
scalar subquery and attached to every lead, so no join is needed to apply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import LEAD_AS_OF, LEAD_DAY, day, ts
from ledgerflow.functions.scope import CHAIRMAN, Viewer, owned_by
from ledgerflow.operators.ranking import rank_within, time_bucket
from ledgerflow.plans.registers import keyword_match
from ledgerflow.plans.ledger import Run
from ledgerflow.sources.requests import PAYLOAD, checked_requests

SAMPLE_LEADGEN_ID = "444444444444"
SOCIAL_SOURCES = ("Facebook", "Instagram")
SLA_MINUTES = 30

# Keyword rules for ad leads, in priority order: department id and the keywords that route to it.
KEYWORD_RULES: tuple[tuple[int, tuple[str, ...]], ...] = (
    (1, ("study", "student visa", "student", "university", "course", "intake", "ielts")),
    (2, ("immigration", "pr ", " pr", "permanent residency", "opp card", "opportunity card",
         "job seeker", "work visa", "skilled worker")),
    (3, ("visitor", "tourism", "tourist", "travel")),
    (4, ("air ticket", "flight", "airfare")),
    (5, ("forex", "currency", "exchange")),
)

ANSWER_FIELDS = "array<struct<name:string,values:array<string>>>"


def _parsed(api_requests: DataFrame, route: str, accepted_only: bool) -> DataFrame:
    rows = checked_requests(api_requests, [route])
    if accepted_only:
        return rows.filter(F.col("accepted"))
    return rows.filter(F.col(PAYLOAD).isNotNull())


def ad_events(api_requests: DataFrame, accepted_only: bool = False) -> DataFrame:
    """Lead-generation events: first change of the first entry, field 'leadgen', not the sample id."""
    rows = _parsed(api_requests, "leads/webhook", accepted_only)
    first = "$.entry[0].changes[0]"
    field = F.expr(f"try_variant_get({PAYLOAD}, '{first}.field', 'string')")
    leadgen_id = F.expr(f"try_variant_get({PAYLOAD}, '{first}.value.leadgen_id', 'string')")
    form_id = F.expr(f"try_variant_get({PAYLOAD}, '{first}.value.form_id', 'string')")
    return (rows.select("request_id", "received_at", field.alias("_field"), leadgen_id.alias("leadgen_id"),
                        form_id.alias("form_id"))
            .filter((F.col("_field") == "leadgen") & F.col("leadgen_id").isNotNull()
                    & (F.col("leadgen_id") != SAMPLE_LEADGEN_ID))
            .drop("_field"))


def lead_ad_events(api_requests: DataFrame) -> DataFrame:
    return ad_events(api_requests)


LEAD_AD_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = 'leads/webhook' AND json_valid(body))
SELECT request_id, received_at, json_extract_string(body, '$.entry[0].changes[0].value.leadgen_id') AS leadgen_id,
  json_extract_string(body, '$.entry[0].changes[0].value.form_id') AS form_id
FROM r WHERE json_extract_string(body, '$.entry[0].changes[0].field') = 'leadgen'
  AND json_extract_string(body, '$.entry[0].changes[0].value.leadgen_id') <> '444444444444'
"""


def _first_index(indexed: Column, needles: Sequence[str]) -> Column:
    """Index of the first field whose lower-cased name contains any of ``needles``."""
    def hit(x):
        cond = None
        for n in needles:
            term = F.lower(x["name"]).contains(n)
            cond = term if cond is None else (cond | term)
        return F.coalesce(cond, F.lit(False))
    return F.get(F.filter(indexed, hit), 0)["i"]


def _value_at(indexed: Column, idx: Column) -> Column:
    return F.get(F.get(indexed, idx)["values"], 0)


def form_lead_fields(field_data: Column, platform: Column) -> dict[str, Column]:
    """Lead fields from form answers scanned in payload order (a field's value is its first value)."""
    indexed = F.transform(field_data, lambda f, i: F.struct(i.alias("i"), f["name"].alias("name"),
                                                            f["values"].alias("values")))
    name_i = _first_index(indexed, ["name"])
    phone_i = _first_index(indexed, ["phone", "mobile"])
    email_i = _first_index(indexed, ["email"])

    def used(x):
        return (F.coalesce(x["i"] == name_i, F.lit(False)) | F.coalesce(x["i"] == phone_i, F.lit(False))
                | F.coalesce(x["i"] == email_i, F.lit(False)))

    others = F.filter(indexed, lambda x: ~used(x))
    remark = F.array_join(F.transform(others, lambda x: F.concat(
        F.coalesce(x["name"], F.lit("")), F.lit(" - "), F.coalesce(F.get(x["values"], 0), F.lit("")))), ", ")
    return {
        "lead_name": F.substring(F.coalesce(_value_at(indexed, name_i), F.lit("Facebook Lead")), 1, 150),
        "contact_number": F.substring(F.coalesce(_value_at(indexed, phone_i), F.lit("")), 1, 20),
        "email": _value_at(indexed, email_i),
        "last_remark": F.coalesce(remark, F.lit("")),
        "source": F.when(platform.eqNullSafe(F.lit("ig")), F.lit("Instagram")).otherwise(F.lit("Facebook")),
    }


def form_answers(api_requests: DataFrame, accepted_only: bool = False) -> DataFrame:
    """The latest answers per leadgen id: leadgen_id, form_id, form_name, platform, field_data."""
    rows = _parsed(api_requests, "leads/answers", accepted_only).select(
        "request_id",
        F.expr(f"try_variant_get({PAYLOAD}, '$.leadgen_id', 'string')").alias("leadgen_id"),
        F.expr(f"try_variant_get({PAYLOAD}, '$.form_id', 'string')").alias("form_id"),
        F.expr(f"try_variant_get({PAYLOAD}, '$.form_name', 'string')").alias("form_name"),
        F.expr(f"try_variant_get({PAYLOAD}, '$.platform', 'string')").alias("platform"),
        F.coalesce(F.expr(f"try_variant_get({PAYLOAD}, '$.field_data', '{ANSWER_FIELDS}')"),
                   F.array().cast(ANSWER_FIELDS)).alias("field_data"))
    rows = rows.filter(F.col("leadgen_id").isNotNull())
    top = rows.groupBy("leadgen_id").agg(F.max("request_id").alias("request_id"))
    return rows.join(top, ["leadgen_id", "request_id"], "left_semi")


def leads_from_forms(api_requests: DataFrame, accepted_only: bool = False) -> DataFrame:
    answers = form_answers(api_requests, accepted_only)
    f = form_lead_fields(F.col("field_data"), F.col("platform"))
    return answers.select("leadgen_id", *[c.alias(n) for n, c in f.items()], "form_name")


def rules_frame(departments: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    """One row holding the keyword rules whose department exists, in priority order."""
    spark = departments.sparkSession
    r = spark.createDataFrame([(order, dep, list(words)) for order, (dep, words) in enumerate(rules)],
                              "ord int, department_id bigint, keywords array<string>")
    existing = r.join(departments.select(F.col("id").alias("department_id")), "department_id", "left_semi")
    return existing.agg(F.sort_array(F.collect_list(F.struct("ord", "department_id", "keywords"))).alias("_rules"))


def keyword_department(text: Column) -> Column:
    """Department of the first rule (in ``_rules``) with a keyword inside ``text``."""
    matching = F.filter("_rules", lambda r: F.exists(r["keywords"], lambda k: text.contains(k)))
    return F.get(matching, 0)["department_id"]


def classify(rows: DataFrame, departments: DataFrame, source: Column, service_type: Column,
             remark: Column, rules=KEYWORD_RULES) -> DataFrame:
    """Add ``department_id``: keyword rules for ad leads, exact department name for the others."""
    text = F.concat(F.lower(F.coalesce(service_type, F.lit(""))), F.lit(" "),
                    F.lower(F.coalesce(remark, F.lit(""))))
    # Departments that share a name count as the one with the lowest id.
    by_name = departments.groupBy(F.col("name").alias("_dep_name")).agg(F.min("id").alias("_dep_by_name"))
    j = (rows.withColumn("_rules", rules_frame(departments, rules).select("_rules").scalar())
         .join(F.broadcast(by_name), service_type == F.col("_dep_name"), "left"))
    dep = F.when(source.isin(*SOCIAL_SOURCES), keyword_department(text)).otherwise(F.col("_dep_by_name"))
    return j.withColumn("department_id", dep).drop("_rules", "_dep_name", "_dep_by_name")


def classify_leads(leads: DataFrame, departments: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    rows = leads.select(F.col("id").alias("lead_id"), "source", "service_type", "last_remark")
    return classify(rows, departments, F.col("source"), F.col("service_type"), F.col("last_remark"),
                    rules).select("lead_id", "department_id")


def validate_leads(leads: DataFrame) -> DataFrame:
    """Accepted when name, phone and source are all present and not blank; reasons otherwise."""
    def blank(c):
        return F.col(c).isNull() | F.col(c).rlike(r"(?U)^\s*$")
    reasons = F.array_compact(F.array(
        F.when(blank("lead_name"), F.lit("lead_name required")),
        F.when(blank("contact_number"), F.lit("contact_number required")),
        F.when(blank("source"), F.lit("source required"))))
    return leads.select(F.col("id").alias("lead_id"), reasons.alias("reasons")).select(
        "lead_id", (F.size("reasons") == 0).alias("accepted"), "reasons")


def lead_search(leads: DataFrame, viewer: Viewer = CHAIRMAN, status: str | None = None,
                source: str | None = None, branch: str | None = None, keyword: str | None = None,
                date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Leads the viewer created or holds (all for privileged roles), with optional filters."""
    rows = leads
    scope = owned_by(viewer, "created_by", "assigned_to")
    conds = [scope,
             F.col("status") == status if status is not None else None,
             F.col("source") == source if source is not None else None,
             F.col("branch") == branch if branch is not None else None,
             keyword_match(keyword, ("lead_name", "email", "contact_number"))]
    if date_from is not None and date_to is not None:
        conds.append(F.to_date("created_at").between(day(date_from), day(date_to)))
    for c in conds:
        if c is not None:
            rows = rows.filter(c)
    return rows


LEAD_SEARCH_SQL = "SELECT id, lead_name, status, source, branch, created_at FROM leads"


def _names(users: DataFrame, alias: str) -> DataFrame:
    return users.select(F.col("id").alias(f"_{alias}_id"), F.col("name").alias(alias))


def with_people_names(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add the names of the creator, assigner and assignee (NULL when unknown)."""
    for key, alias in (("created_by", "created_by_name"), ("assigned_by", "assigned_by_name"),
                       ("assigned_to", "assigned_to_name")):
        n = _names(users, alias)
        rows = rows.join(n, rows[key] == n[f"_{alias}_id"], "left").drop(f"_{alias}_id")
    return rows


def lead_list(leads: DataFrame, lead_notes: DataFrame, users: DataFrame, viewer: Viewer = CHAIRMAN,
              **filters) -> DataFrame:
    """Searched leads with their note count and people's names, newest first.

    Notes are counted per lead before the join, so a busy lead adds one row, not one per note.
    """
    found = lead_search(leads, viewer, **filters).select(
        "id", "lead_name", "status", "created_by", "assigned_by", "assigned_to", "created_at")
    counts = lead_notes.groupBy(F.col("lead_id").alias("_lid")).agg(F.count(F.lit(1)).alias("_n"))
    j = found.join(counts, found["id"] == counts["_lid"], "left")
    j = with_people_names(j, users)
    return (j.select("id", "lead_name", "status", F.coalesce("_n", F.lit(0)).cast("bigint").alias("notes_count"),
                     "created_by_name", "assigned_by_name", "assigned_to_name", "created_at")
            .orderBy(F.desc("created_at"), F.desc("id")).drop("created_at"))


LEAD_LIST_SQL = """
SELECT l.id, l.lead_name, l.status, COALESCE(n.c, 0)::BIGINT AS notes_count,
  cb.name AS created_by_name, ab.name AS assigned_by_name, tu.name AS assigned_to_name
FROM leads l LEFT JOIN (SELECT lead_id, COUNT(*) AS c FROM lead_notes GROUP BY 1) n ON n.lead_id = l.id
LEFT JOIN users cb ON cb.id = l.created_by LEFT JOIN users ab ON ab.id = l.assigned_by
LEFT JOIN users tu ON tu.id = l.assigned_to
ORDER BY l.created_at DESC, l.id DESC
"""

NOTE = "struct<id:bigint,remark:string,author:string,created_at:timestamp_ntz>"


def lead_profiles(leads: DataFrame, lead_notes: DataFrame, users: DataFrame) -> DataFrame:
    """Per lead: people's names and every note with its author, newest first.

    Notes are gathered per lead before joining the leads, so the row count stays one per lead.
    """
    authors = users.select(F.col("id").alias("_aid"), F.col("name").alias("author"))
    notes = lead_notes.join(authors, lead_notes["commented_by"] == authors["_aid"], "left")
    per = (notes.groupBy(F.col("lead_id").alias("_lid"))
           .agg(F.sort_array(F.collect_list(F.struct("created_at", "id", "remark", "author")), asc=False)
                .alias("_notes")))
    base = leads.select("id", "created_by", "assigned_by", "assigned_to")
    j = with_people_names(base.join(per, base["id"] == per["_lid"], "left"), users)
    ordered = F.transform(F.coalesce("_notes", F.array()), lambda n: F.struct(
        n["id"].alias("id"), n["remark"].alias("remark"), n["author"].alias("author"),
        n["created_at"].alias("created_at")))
    return j.select("id", "created_by_name", "assigned_by_name", "assigned_to_name",
                    F.coalesce(ordered, F.array().cast(f"array<{NOTE}>")).alias("notes"))


def due_reminders(lead_notes: DataFrame, leads: DataFrame, as_of: str = LEAD_AS_OF) -> DataFrame:
    """Undismissed reminder notes due by ``as_of`` (midnight when no time), with the lead's name."""
    when = F.try_to_timestamp(F.concat_ws(" ", F.col("reminder_date").cast("string"),
                                          F.coalesce(F.col("reminder_time"), F.lit("00:00:00"))),
                              F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    notes = lead_notes.filter(F.col("add_to_reminder").eqNullSafe(F.lit(True))
                              & ~F.coalesce(F.col("dismissed"), F.lit(False))
                              & F.col("reminder_date").isNotNull()
                              & (when <= ts(as_of)))
    names = leads.select(F.col("id").alias("_lid"), "lead_name")
    j = notes.join(names, notes["lead_id"] == names["_lid"], "inner")
    return (j.select("id", "commented_by", "lead_id", "lead_name", "reminder_date", "reminder_time", "remark")
            .orderBy(F.asc_nulls_first("commented_by"), F.asc_nulls_first("reminder_date"),
                     F.asc_nulls_last("reminder_time"), F.asc("id")))


DUE_REMINDERS_SQL = """
SELECT n.id, n.commented_by, n.lead_id, l.lead_name, n.reminder_date, n.reminder_time, n.remark
FROM lead_notes n JOIN leads l ON l.id = n.lead_id
WHERE n.add_to_reminder IS NOT DISTINCT FROM true AND NOT COALESCE(n.dismissed, false)
  AND n.reminder_date IS NOT NULL
  AND TRY_STRPTIME(CAST(n.reminder_date AS VARCHAR) || ' ' || COALESCE(n.reminder_time, '00:00:00'), '%Y-%m-%d %H:%M:%S')
      <= TIMESTAMP '2026-06-30 12:00:00'
ORDER BY n.commented_by NULLS FIRST, n.reminder_date NULLS FIRST, n.reminder_time NULLS LAST, n.id
"""


def unassigned_social_leads(leads: DataFrame, departments: DataFrame) -> DataFrame:
    """Unassigned Facebook and Instagram leads with their department's name, newest first."""
    rows = leads.filter(F.col("assigned_to").isNull() & F.col("source").isin(*SOCIAL_SOURCES))
    deps = departments.select(F.col("id").alias("_did"), F.col("name").alias("department_name"))
    j = rows.join(F.broadcast(deps), rows["department_id"] == deps["_did"], "left")
    return (j.select("id", "lead_name", "source", "department_id", "department_name", "created_at")
            .orderBy(F.desc("created_at"), F.desc("id")))


UNASSIGNED_SOCIAL_LEADS_SQL = """
SELECT l.id, l.lead_name, l.source, l.department_id, d.name AS department_name, l.created_at
FROM leads l LEFT JOIN departments d ON d.id = l.department_id
WHERE l.assigned_to IS NULL AND l.source IN ('Facebook', 'Instagram')
ORDER BY l.created_at DESC, l.id DESC
"""


def sla_breaches(leads: DataFrame, lead_notes: DataFrame, as_of: str = LEAD_AS_OF) -> DataFrame:
    """Assigned New leads past their deadline with no note by the assignee after assignment.

    An anti join on (lead, author) with the time condition attached: notes never fan out.
    """
    cand = leads.filter((F.col("sla_deadline") < ts(as_of)) & F.col("red_flag_triggered").eqNullSafe(F.lit(False))
                        & F.col("assigned_to").isNotNull() & (F.col("status") == "New")).select(
        "id", "assigned_to", "department_id", "assigned_at", "sla_deadline")
    notes = lead_notes.select(F.col("lead_id").alias("_nl"), F.col("commented_by").alias("_nc"),
                              F.col("created_at").alias("_nt"))
    cond = ((cand["id"] == notes["_nl"]) & (cand["assigned_to"] == notes["_nc"])
            & (notes["_nt"] > cand["assigned_at"]))
    return cand.join(notes, cond, "left_anti")


SLA_BREACHES_SQL = """
SELECT l.id, l.assigned_to, l.department_id, l.assigned_at, l.sla_deadline FROM leads l
WHERE l.sla_deadline < TIMESTAMP '2026-06-30 12:00:00' AND l.red_flag_triggered IS NOT DISTINCT FROM false
  AND l.assigned_to IS NOT NULL AND l.status = 'New'
  AND NOT EXISTS (SELECT 1 FROM lead_notes n WHERE n.lead_id = l.id AND n.commented_by = l.assigned_to
                  AND n.created_at > l.assigned_at)
"""


def department_roster(departments: DataFrame, department_staff: DataFrame, users: DataFrame) -> DataFrame:
    """Each department with its members' ids and names sorted by staff id; [] when it has none."""
    names = users.select(F.col("id").alias("_uid"), F.col("name").alias("_uname"))
    members = department_staff.join(names, department_staff["staff_id"] == names["_uid"], "left")
    per = (members.groupBy(F.col("department_id").alias("_did"))
           .agg(F.sort_array(F.collect_list(F.struct(F.col("staff_id").alias("staff_id"),
                                                     F.col("_uname").alias("name")))).alias("_m")))
    j = departments.join(per, departments["id"] == per["_did"], "left")
    empty = F.array().cast("array<struct<staff_id:bigint,name:string>>")
    return j.select("id", "name", F.coalesce("_m", empty).alias("members")).orderBy("id")


def red_flag_counts(agent_red_flags: DataFrame, on_day: str = LEAD_DAY, threshold: int = 3) -> DataFrame:
    """Flags per agent dated ``on_day``; ``threshold`` or more make the agent absent that day."""
    return (agent_red_flags.filter(F.col("flag_date") == day(on_day))
            .groupBy("staff_id").agg(F.count(F.lit(1)).alias("flags"))
            .withColumn("absent", F.col("flags") >= threshold))


RED_FLAG_COUNTS_SQL = """
SELECT staff_id, COUNT(*) AS flags, COUNT(*) >= 3 AS absent FROM agent_red_flags
WHERE flag_date = DATE '2026-06-30' GROUP BY staff_id
"""


def eligible_agents(department_staff: DataFrame, agent_red_flags: DataFrame, on_day: Column | str,
                    exclude_staff_id: int | None = None, threshold: int = 3) -> DataFrame:
    """Online memberships whose agent is not excluded and has fewer than ``threshold`` flags on the day."""
    d = day(on_day) if isinstance(on_day, str) else on_day
    absent = (agent_red_flags.filter(F.col("flag_date") == d).groupBy("staff_id")
              .agg(F.count(F.lit(1)).alias("_f")).filter(F.col("_f") >= threshold).select("staff_id"))
    rows = department_staff.filter(F.col("is_online").eqNullSafe(F.lit(True)))
    if exclude_staff_id is not None:
        rows = rows.filter(F.col("staff_id") != exclude_staff_id)
    return rows.join(absent, "staff_id", "left_anti")


def next_agent(department_staff: DataFrame, agent_red_flags: DataFrame, on_day: str = LEAD_DAY,
               exclude_staff_id: int | None = None) -> DataFrame:
    """Per department, the eligible member assigned longest ago (never assigned first, then lowest id)."""
    rows = eligible_agents(department_staff, agent_red_flags, on_day, exclude_staff_id)
    best = F.min(F.struct(F.col("last_assigned_at").isNotNull().alias("_assigned"),
                          F.col("last_assigned_at").alias("last_assigned_at"), F.col("staff_id").alias("staff_id")))
    return (rows.groupBy("department_id").agg(best.alias("_b"))
            .select("department_id", F.col("_b.staff_id").alias("staff_id"),
                    F.col("_b.last_assigned_at").alias("last_assigned_at")))


NEXT_AGENT_SQL = """
WITH a AS (SELECT staff_id FROM agent_red_flags WHERE flag_date = DATE '2026-06-30' GROUP BY 1 HAVING COUNT(*) >= 3),
e AS (SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY last_assigned_at ASC NULLS FIRST, staff_id) AS rn
      FROM department_staff WHERE is_online IS NOT DISTINCT FROM true AND staff_id NOT IN (SELECT staff_id FROM a))
SELECT department_id, staff_id, last_assigned_at FROM e WHERE rn = 1
"""


def department_backlog(leads: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Unassigned leads per department, ranked oldest first (by created_at, then id)."""
    rows = leads.filter(F.col("assigned_to").isNull() & F.col("department_id").isNotNull()).select(
        "department_id", "id", "created_at")
    return rank_within(rows, ["department_id"], [F.asc_nulls_first("created_at"), F.asc("id")],
                       time_bucket("created_at", bucket_seconds), "pos")


DEPARTMENT_BACKLOG_SQL = """
SELECT department_id, id, created_at,
  row_number() OVER (PARTITION BY department_id ORDER BY created_at NULLS FIRST, id) AS pos
FROM leads WHERE assigned_to IS NULL AND department_id IS NOT NULL
"""


def assignments_on_day(leads: DataFrame, users: DataFrame, on_day: str = LEAD_DAY) -> DataFrame:
    """Leads whose current assignment was made on ``on_day``, with the assignee's name, newest first."""
    start = day(on_day).cast("timestamp_ntz")
    rows = leads.filter((F.col("assigned_at") >= start)
                        & (F.col("assigned_at") < start + F.expr("INTERVAL 1 DAY")))
    names = users.select(F.col("id").alias("_uid"), F.col("name").alias("assignee_name"))
    j = rows.join(names, rows["assigned_to"] == names["_uid"], "left")
    return (j.select("id", "lead_name", "assigned_to", "assignee_name", "assigned_at")
            .orderBy(F.desc("assigned_at"), F.desc("id")))


ASSIGNMENTS_ON_DAY_SQL = """
SELECT l.id, l.lead_name, l.assigned_to, u.name AS assignee_name, l.assigned_at
FROM leads l LEFT JOIN users u ON u.id = l.assigned_to
WHERE l.assigned_at >= TIMESTAMP '2026-06-30 00:00:00' AND l.assigned_at < TIMESTAMP '2026-07-01 00:00:00'
ORDER BY l.assigned_at DESC, l.id DESC
"""


def lead_intake_run(api_requests: DataFrame, departments: DataFrame, rules=KEYWORD_RULES) -> DataFrame:
    """New leads from accepted webhook events that have form answers, each classified to a department.

    A leadgen id delivered several times yields one lead. Classification uses the form name and
    the remark, as ad leads do.
    """
    events = ad_events(api_requests, accepted_only=True).select("leadgen_id").distinct()
    answers = form_answers(api_requests, accepted_only=True)
    j = answers.join(events, "leadgen_id", "left_semi")
    f = form_lead_fields(F.col("field_data"), F.col("platform"))
    leads = j.select("leadgen_id", *[c.alias(n) for n, c in f.items()], "form_name")
    classified = classify(leads, departments, F.col("source"), F.col("form_name"), F.col("last_remark"), rules)
    return classified.select("leadgen_id", "lead_name", "contact_number", "email", "last_remark", "source",
                             F.lit("New").alias("status"), "department_id")


def new_assignments(history: DataFrame, leads: DataFrame) -> Run:
    """Hand-overs whose notice the agent has not confirmed, after applying the confirmations received.

    Only the agent a lead was handed to can confirm. The next ``lead_assignment_history`` has the confirmed
    notices marked and their receipts cleared.
    """
    confirmed = F.exists("receipts", lambda r: r["actor_id"] == F.col("assigned_to"))
    after = history.withColumn("notified", F.coalesce("notified", F.lit(False)) | F.coalesce(confirmed, F.lit(False)))
    names = leads.select(F.col("id").alias("_lead"), "lead_name")
    rows = (after.filter(~F.col("notified")).join(names, F.col("lead_id") == F.col("_lead"))
            .select(F.col("id").alias("history_id"), F.col("assigned_to").alias("staff_id"), "lead_id", "lead_name",
                    "reason", "assigned_date")
            .orderBy("staff_id", "assigned_date", "history_id"))
    cleared = F.array().cast(history.schema["receipts"].dataType)
    return Run(rows, {"lead_assignment_history": after.withColumn("receipts", cleared)})


NEW_ASSIGNMENTS_SQL = """
SELECT h.id AS history_id, h.assigned_to AS staff_id, h.lead_id, l.lead_name, h.reason, h.assigned_date
FROM lead_assignment_history h JOIN leads l ON l.id = h.lead_id
WHERE NOT COALESCE(h.notified, false)
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(h.receipts) AS r) WHERE r.actor_id = h.assigned_to)
ORDER BY staff_id, h.assigned_date, history_id
"""
