"""Customer and staff records: registration, updates, partial patches, employee numbers, departments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY
from ledgerflow.operators.numbering import next_ids, number_new_rows, seed_numbers
from ledgerflow.operators.ranking import id_bucket, rank_within
from ledgerflow.plans.ledger import Run
from ledgerflow.sources.requests import commands, has_key

CUSTOMER_EDITABLE = ("name", "email", "phone", "company", "type", "status", "address", "city", "state",
                     "pincode", "gstin", "notes")
EMPLOYEE_PATCHABLE = ("location", "department", "status")
# Departments created when absent, in this order.
SEED_DEPARTMENTS = ("Study Visas", "Immigration / PR", "Visitor Visas / Tourism Packages",
                    "Air Tickets Enquiries", "Forex Enquiries")


def register_customers(api_requests: DataFrame, customers: DataFrame) -> Run:
    """Create customers from requests, refusing emails already known (ignoring case) and numbering CUS.

    An email is refused when a stored customer or an earlier request in the batch has it; NULL and
    empty emails never match. Only created requests consume numbers.
    """
    req = commands(api_requests, "customers/create")
    key = F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.lower(F.col("email")))
    req = req.withColumn("_email_key", key)
    stored = (customers.select(F.lower(F.col("email")).alias("_email_key"))
              .filter(F.col("_email_key").isNotNull() & (F.col("_email_key") != "")).distinct()
              .withColumn("_stored", F.lit(True)))
    first = (req.filter(F.col("_email_key").isNotNull()).groupBy("_email_key")
             .agg(F.min("request_id").alias("_first")))
    j = req.join(stored, "_email_key", "left").join(first, "_email_key", "left")
    dup = F.col("_stored").isNotNull() | (F.col("_first").isNotNull() & (F.col("request_id") != F.col("_first")))
    j = j.withColumn("outcome", F.when(dup, F.lit("duplicate email")).otherwise(F.lit("created")))
    created = j.filter(F.col("outcome") == "created")
    seeds = seed_numbers(customers, "customer_id", "CUS")
    numbered_rows = number_new_rows(created, seeds, "CUS", 3, "customer_code")
    codes = numbered_rows.select(F.col("request_id").alias("_rid"), "customer_code")
    result = (j.join(codes, j["request_id"] == codes["_rid"], "left")
              .select("request_id", "outcome", "customer_code"))
    with_ids = next_ids(numbered_rows, customers)
    fields = {"name", "email", "phone", "company", "type", "status", "city"}
    new_rows = with_ids.select(*[
        F.col("id") if c == "id" else F.col("customer_code").alias(c) if c == "customer_id"
        else F.col(c) if c in fields
        else F.col("actor_id").alias(c) if c == "created_by"
        else F.col("received_at").alias(c) if c in ("created_at", "updated_at")
        else F.lit(0).cast(MONEY).alias(c) if c in ("outstanding", "total_payments")
        else F.lit(None).cast(customers.schema[c].dataType).alias(c)
        for c in customers.columns])
    return Run(result=result, snapshots={"customers": customers.unionByName(new_rows)})


def latest_per_key(rows: DataFrame, key: str, order: str = "request_id") -> DataFrame:
    """The row with the highest ``order`` per ``key``: a grouped max, then a join back on both."""
    top = rows.groupBy(key).agg(F.max(order).alias(order))
    return rows.join(top, [key, order], "left_semi")


def update_customers(api_requests: DataFrame, customers: DataFrame) -> Run:
    """The latest update per customer overwrites every editable field; absent fields become NULL."""
    req = commands(api_requests, "customers/update")
    win = latest_per_key(req, "id").select("id", *CUSTOMER_EDITABLE, F.col("received_at").alias("updated_at"))
    w = win.select(F.col("id").alias("_uid"), *[F.col(c).alias(f"_new_{c}") for c in CUSTOMER_EDITABLE],
                   F.col("updated_at").alias("_new_updated_at"))
    j = customers.join(w, customers["id"] == w["_uid"], "left")
    hit = F.col("_uid").isNotNull()
    result = j.filter(hit).select("id", *[F.col(f"_new_{c}").alias(c) for c in CUSTOMER_EDITABLE],
                                  F.col("_new_updated_at").alias("updated_at"))
    changed = set(CUSTOMER_EDITABLE) | {"updated_at"}
    nxt = j.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(customers[c]).alias(c) if c in changed
                     else customers[c] for c in customers.columns])
    return Run(result=result, snapshots={"customers": nxt})


def patch_employees(api_requests: DataFrame, users: DataFrame) -> Run:
    """Partial employee updates: a field changes only when a request carries it, null included.

    Per field the latest request carrying the key wins. A request with no key besides ``id`` is
    refused and reported.
    """
    req = commands(api_requests, "employees/patch", keep_payload=True)
    req = req.withColumn("_keys", F.size(F.json_object_keys("body")))
    refused = req.filter(F.col("_keys") <= 1).select("request_id", "id", F.lit("empty patch").alias("reason"))
    ok = req.filter(F.col("_keys") > 1)
    aggs = []
    for c in EMPLOYEE_PATCHABLE:
        carried = F.when(has_key(c), F.col("request_id"))
        aggs += [F.max(carried).alias(f"_has_{c}"), F.max_by(F.col(c), carried).alias(f"_v_{c}")]
    per = ok.groupBy(F.col("id").alias("_uid")).agg(*aggs)
    j = users.join(per, users["id"] == per["_uid"], "left")
    hit = F.col("_uid").isNotNull()

    def patched(c: str):
        return F.when(F.col(f"_has_{c}").isNotNull(), F.col(f"_v_{c}")).otherwise(users[c])

    result = j.filter(hit).select("id", *[patched(c).alias(c) for c in EMPLOYEE_PATCHABLE])
    nxt = j.select(*[patched(c).alias(c) if c in EMPLOYEE_PATCHABLE else users[c] for c in users.columns])
    return Run(result=result, snapshots={"users": nxt}, extras={"refused": refused})


def number_employees(api_requests: DataFrame, users: DataFrame, org: str = "ORG") -> Run:
    """Employee numbers ``org-SITE-YEAR-NNN`` for new hires, counted per site and year.

    Site is HYD when the location is empty or starts with 'Hyderabad', else BLR. Each (site, year)
    continues from the numeric maximum already issued, so 1000 follows 999.
    """
    req = commands(api_requests, "employees/create")
    loc = F.col("location")
    site = F.when(loc.isNull() | (loc == "") | loc.startswith("Hyderabad"), F.lit("HYD")).otherwise(F.lit("BLR"))
    req = req.withColumn("site", site).withColumn("year", F.year("received_at").cast("string"))
    prefix = org + "-"
    emp = F.col("employee_id")
    rest = F.substring(emp, len(prefix) + 1, 1 << 30)
    parts = F.split(rest, "-", -1)
    existing = (users.filter(emp.startswith(prefix) & (F.size(F.split(rest, "-", -1)) >= 3))
                .select(parts.getItem(0).alias("site"), parts.getItem(1).alias("year"),
                        F.substring_index(emp, "-", -1).try_cast("bigint").alias("_n"))
                .groupBy("site", "year").agg(F.max("_n").alias("_seed")))
    ranked = rank_within(req, ["site", "year"], [F.col("request_id").asc()], id_bucket("request_id"), "_rank")
    j = ranked.join(existing, ["site", "year"], "left")
    n = F.coalesce(F.col("_seed"), F.lit(0)) + F.col("_rank")
    j = j.withColumn("employee_id", F.concat_ws("-", F.lit(org), F.col("site"), F.col("year"),
                                                F.format_string("%03d", n)))
    result = j.select("request_id", "site", "employee_id")
    with_ids = next_ids(j, users)
    new_rows = with_ids.select(*[
        F.col(c) if c in ("id", "name", "email", "employee_id", "date_of_joining") else
        F.coalesce(F.col("role"), F.lit("employee")).alias(c) if c == "role" else
        F.coalesce(F.col("location"), F.lit("Hyderabad")).alias(c) if c == "location" else
        F.lit(0).cast(MONEY).alias(c) if c == "salary" else
        F.lit(12).alias(c) if c == "paid_leaves" else
        F.lit("active").alias(c) if c == "status" else
        F.lit("{}").alias(c) if c == "permissions" else
        F.col("received_at").alias(c) if c == "created_at" else
        F.lit(None).cast(users.schema[c].dataType).alias(c)
        for c in users.columns])
    return Run(result=result, snapshots={"users": users.unionByName(new_rows)})


def seed_departments(departments: DataFrame, names: Sequence[str] = SEED_DEPARTMENTS) -> DataFrame:
    """Existing departments plus each listed name not yet present, ids continuing after the highest.

    The list is a parameter of a handful of names; the department table is read whole and kept.
    """
    spark = departments.sparkSession
    wanted_names = list(dict.fromkeys(names))
    wanted = spark.createDataFrame([(i, n) for i, n in enumerate(wanted_names)], "ord int, name string")
    missing = wanted.join(departments.select("name"), "name", "left_anti")
    top = departments.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = (missing.withColumn("id", top + F.row_number().over(Window.orderBy("ord")))
             .select("id", "name"))
    return departments.select("id", "name").unionByName(added).orderBy("id")


def _with(sql: str) -> str:
    from ledgerflow.sources.requests import CHECKED_REQUESTS_CTE
    return "WITH " + CHECKED_REQUESTS_CTE + ", " + sql


REGISTER_CUSTOMERS_SQL = _with("""
r AS (SELECT request_id, CASE WHEN json_extract_string(body, '$.email') <> '' THEN lower(json_extract_string(body, '$.email')) END AS k
      FROM accepted WHERE route = 'customers/create'),
o AS (SELECT request_id, CASE WHEN k IS NOT NULL AND (k IN (SELECT lower(email) FROM customers WHERE email IS NOT NULL)
                                  OR request_id > MIN(request_id) OVER (PARTITION BY k)) THEN 'duplicate email'
                             ELSE 'created' END AS outcome FROM r),
seed AS (SELECT COALESCE(TRY_CAST(NULLIF(regexp_extract(arg_max_null(customer_id, id), '^CUS(\\d+)', 1), '') AS BIGINT), 0) AS n FROM customers),
c AS (SELECT request_id, row_number() OVER (ORDER BY request_id) AS k FROM o WHERE outcome = 'created')
SELECT o.request_id, o.outcome,
  CASE WHEN c.k IS NOT NULL THEN 'CUS' || printf('%03d', seed.n + c.k) END AS customer_code
FROM o LEFT JOIN c USING (request_id), seed
""")

UPDATE_CUSTOMERS_SQL = _with("""
r AS (SELECT *, json_extract_string(body, '$.id')::BIGINT AS cid,
        row_number() OVER (PARTITION BY json_extract_string(body, '$.id')::BIGINT ORDER BY request_id DESC) AS rn
      FROM accepted WHERE route = 'customers/update')
SELECT c.id, json_extract_string(r.body, '$.name') AS name, json_extract_string(r.body, '$.email') AS email,
  json_extract_string(r.body, '$.phone') AS phone, json_extract_string(r.body, '$.company') AS company,
  json_extract_string(r.body, '$.type') AS type, json_extract_string(r.body, '$.status') AS status,
  json_extract_string(r.body, '$.address') AS address, json_extract_string(r.body, '$.city') AS city,
  json_extract_string(r.body, '$.state') AS state, json_extract_string(r.body, '$.pincode') AS pincode,
  json_extract_string(r.body, '$.gstin') AS gstin, json_extract_string(r.body, '$.notes') AS notes,
  r.received_at AS updated_at
FROM r JOIN customers c ON c.id = r.cid WHERE r.rn = 1
""")

PATCH_EMPLOYEES_SQL = _with("""
r AS (SELECT request_id, json_extract_string(body, '$.id')::BIGINT AS uid, body FROM accepted
      WHERE route = 'employees/patch' AND len(json_keys(body)) > 1),
g AS (SELECT uid,
        MAX(request_id) FILTER (WHERE json_exists(body, '$.location')) AS has_location,
        arg_max_null(json_extract_string(body, '$.location'), request_id) FILTER (WHERE json_exists(body, '$.location')) AS v_location,
        MAX(request_id) FILTER (WHERE json_exists(body, '$.department')) AS has_department,
        arg_max_null(json_extract_string(body, '$.department'), request_id) FILTER (WHERE json_exists(body, '$.department')) AS v_department,
        MAX(request_id) FILTER (WHERE json_exists(body, '$.status')) AS has_status,
        arg_max_null(json_extract_string(body, '$.status'), request_id) FILTER (WHERE json_exists(body, '$.status')) AS v_status
      FROM r GROUP BY uid)
SELECT u.id, CASE WHEN has_location IS NOT NULL THEN v_location ELSE u.location END AS location,
  CASE WHEN has_department IS NOT NULL THEN v_department ELSE u.department END AS department,
  CASE WHEN has_status IS NOT NULL THEN v_status ELSE u.status END AS status
FROM g JOIN users u ON u.id = g.uid
""")

NUMBER_EMPLOYEES_SQL = _with("""
r AS (SELECT request_id, year(received_at)::VARCHAR AS yr,
        CASE WHEN json_extract_string(body, '$.location') IS NULL OR json_extract_string(body, '$.location') = ''
               OR starts_with(json_extract_string(body, '$.location'), 'Hyderabad') THEN 'HYD' ELSE 'BLR' END AS site
      FROM accepted WHERE route = 'employees/create'),
k AS (SELECT *, row_number() OVER (PARTITION BY site, yr ORDER BY request_id) AS k FROM r),
seed AS (SELECT k.site, k.yr, MAX(TRY_CAST(split_part(u.employee_id, '-', -1) AS BIGINT)) AS n
         FROM (SELECT DISTINCT site, yr FROM k) k JOIN users u ON starts_with(u.employee_id, 'ORG-' || k.site || '-' || k.yr || '-')
         GROUP BY 1, 2)
SELECT request_id, k.site, 'ORG-' || k.site || '-' || k.yr || '-' ||
  printf('%03d', COALESCE(seed.n, 0) + k) AS employee_id
FROM k LEFT JOIN seed ON seed.site = k.site AND seed.yr = k.yr
""")

SEED_DEPARTMENTS_SQL = """
WITH w(ord, name) AS (VALUES (0, 'Study Visas'), (1, 'Immigration / PR'), (2, 'Visitor Visas / Tourism Packages'),
                             (3, 'Air Tickets Enquiries'), (4, 'Forex Enquiries')),
m AS (SELECT * FROM w WHERE name NOT IN (SELECT name FROM departments))
SELECT id, name FROM departments
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM departments) + row_number() OVER (ORDER BY ord), name FROM m
"""


def _required(columns: Sequence[str]):
    """Reasons array for the listed text columns that are NULL or blank (white space only)."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNull() | F.col(c).rlike(r"(?U)^\s*$"), F.lit(f"{c} required")) for c in columns]))


def validate_users(users: DataFrame) -> DataFrame:
    """Staff records split into accepted and rejected: a name and an email are required."""
    return users.select("id", _required(("name", "email")).alias("reasons")).select(
        "id", (F.size("reasons") == 0).alias("accepted"), "reasons")


def validate_notes(lead_notes: DataFrame) -> DataFrame:
    """Lead notes split into accepted and rejected: a non-blank remark is required."""
    return lead_notes.select("id", _required(("remark",)).alias("reasons")).select(
        "id", (F.size("reasons") == 0).alias("accepted"), "reasons")


VALIDATE_USERS_SQL = """
SELECT id, len(r) = 0 AS accepted, r AS reasons FROM (
  SELECT id, list_filter([CASE WHEN name IS NULL OR regexp_matches(name, '^\\s*$') THEN 'name required' END,
                          CASE WHEN email IS NULL OR regexp_matches(email, '^\\s*$') THEN 'email required' END],
                         lambda x: x IS NOT NULL) AS r FROM users)
"""

VALIDATE_NOTES_SQL = """
SELECT id, len(r) = 0 AS accepted, r AS reasons FROM (
  SELECT id, list_filter([CASE WHEN remark IS NULL OR regexp_matches(remark, '^\\s*$') THEN 'remark required' END],
                         lambda x: x IS NOT NULL) AS r FROM lead_notes)
"""


def sync_memberships(users: DataFrame, departments: DataFrame, department_staff: DataFrame) -> Run:
    """Give every staff member a membership in the department their record names, if absent.

    An idempotent insert on the unique (department_id, staff_id): existing memberships are kept as
    they are, new ones start offline and never assigned, with ids after the highest existing one.
    Running it again on its own output adds nothing.
    """
    wanted = (users.filter(F.col("department").isNotNull())
              .join(departments.select(F.col("id").alias("department_id"), F.col("name").alias("department")),
                    "department")
              .select("department_id", F.col("id").alias("staff_id")).distinct())
    new = wanted.join(department_staff.select("department_id", "staff_id"), ["department_id", "staff_id"],
                      "left_anti")
    ranked = rank_within(new, [], [F.asc("department_id"), F.asc("staff_id")], id_bucket("department_id", 1),
                         "_rank")
    top = department_staff.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = ranked.select((top + F.col("_rank")).alias("id"), "department_id", "staff_id",
                          F.lit(None).cast("timestamp_ntz").alias("last_assigned_at"),
                          F.lit(False).alias("is_online"))
    return Run(result=added.select("id", "department_id", "staff_id"),
               snapshots={"department_staff": department_staff.unionByName(added)})


SYNC_MEMBERSHIPS_SQL = """
WITH w AS (SELECT DISTINCT d.id AS department_id, u.id AS staff_id FROM users u JOIN departments d ON d.name = u.department),
n AS (SELECT * FROM w WHERE (department_id, staff_id) NOT IN (SELECT (department_id, staff_id) FROM department_staff))
SELECT (SELECT COALESCE(MAX(id), 0) FROM department_staff) + row_number() OVER (ORDER BY department_id, staff_id) AS id,
  department_id, staff_id FROM n
"""
