"""Landing of the raw API request log: once per request id, checked, typed per route.

Each body is parsed once into a VARIANT on the JVM (``try_parse_json``: a truncated body becomes
NULL instead of failing the job). A request is accepted when its body is a JSON object whose
route's key fields are present, non-null and of the right JSON type; the type is read from the
VARIANT itself, so the text "12" never passes for the number 12. Accepted requests become one
typed command table per route; the rest go to a quarantine with the raw body and a reason.

Redelivered copies share their ``request_id`` and are dropped before anything else. Filtering by
route happens first, so the filter reaches the Parquet scan and only that route's rows shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import INVOICE_LINE

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Key fields each route must carry, with the JSON type they must have. Create routes only need a
# JSON object. Any route not listed here is rejected.
ROUTE_RULES: dict[str, tuple[tuple[str, str], ...]] = {
    "leads/webhook": (("entry", "array"),),
    "leads/answers": (("leadgen_id", "text"),),
    "invoices/approve": (("invoice_id", "integer"),),
    "invoices/reject": (("invoice_id", "integer"),),
    "invoices/create": (),
    "payments/create": (),
    "payments/record": (("payment_id", "integer"), ("amount_received", "decimal_text")),
    "payments/remind": (("payment_id", "integer"),),
    "payments/void": (("payment_id", "integer"),),
    "payments/delete": (("payment_id", "integer"),),
    "sales_invoices/status": (("invoice_id", "integer"), ("status", "text")),
    "staff/presence": (("email", "text"), ("is_online", "boolean")),
    "leads/assign": (("lead_ids", "integer_array"), ("staff_id", "integer")),
    "leads/status": (("lead_id", "integer"),),
    "notes/dismiss": (("note_id", "integer"),),
    "customers/create": (),
    "customers/update": (("id", "integer"),),
    "employees/create": (),
    "employees/patch": (("id", "integer"),),
}

# Typed fields of each route's command table, read from the body.
COMMAND_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "leads/webhook": (("entry", "array<struct<id:string,time:bigint,changes:array<struct<field:string,"
                                "value:struct<leadgen_id:string,form_id:string>>>>>"),),
    "leads/answers": (("leadgen_id", "string"), ("form_id", "string"), ("form_name", "string"),
                      ("created_time", "bigint"), ("platform", "string"),
                      ("field_data", "array<struct<name:string,values:array<string>>>")),
    "invoices/approve": (("invoice_id", "bigint"),),
    "invoices/reject": (("invoice_id", "bigint"),),
    "invoices/create": (("customer_id", "string"), ("customer_name", "string"),
                        ("items", f"array<{INVOICE_LINE}>"), ("pax", "array<struct<name:string>>"),
                        ("invoice_date", "date"), ("due_date", "date"), ("subtotal", "decimal(12,2)"),
                        ("tax_percent", "decimal(5,2)"), ("tax_type", "string"),
                        ("tax_amount", "decimal(12,2)"), ("total_amount", "decimal(12,2)"),
                        ("grand_total", "decimal(12,2)"), ("paid_amount", "decimal(12,2)"),
                        ("balance_amount", "decimal(12,2)"), ("service_type", "string"),
                        ("currency", "string"), ("status", "string")),
    "payments/create": (("invoice_id", "string"), ("customer_id", "string"),
                        ("customer_name", "string"), ("email", "string"), ("due_date", "date"),
                        ("payment_type", "string"), ("amount_due", "decimal(12,2)"),
                        ("amount_received", "decimal(12,2)"), ("payment_method", "string"),
                        ("txn_ref", "string")),
    "payments/record": (("payment_id", "bigint"), ("amount_received", "decimal(12,2)"),
                        ("payment_method", "string"), ("txn_ref", "string"), ("paid_date", "string"),
                        ("notes", "string")),
    "payments/remind": (("payment_id", "bigint"), ("stage", "string"), ("method", "string"),
                        ("note", "string")),
    "payments/void": (("payment_id", "bigint"),),
    "payments/delete": (("payment_id", "bigint"),),
    "sales_invoices/status": (("invoice_id", "bigint"), ("status", "string"),
                              ("paid_amount", "decimal(12,2)")),
    "staff/presence": (("email", "string"), ("is_online", "boolean")),
    "leads/assign": (("lead_ids", "array<bigint>"), ("branch", "string"), ("staff_id", "bigint")),
    "leads/status": (("lead_id", "bigint"), ("status", "string")),
    "notes/dismiss": (("note_id", "bigint"),),
    "customers/create": (("name", "string"), ("email", "string"), ("phone", "string"),
                         ("company", "string"), ("type", "string"), ("status", "string"),
                         ("city", "string")),
    "customers/update": (("id", "bigint"), ("name", "string"), ("email", "string"),
                         ("phone", "string"), ("company", "string"), ("type", "string"),
                         ("status", "string"), ("address", "string"), ("city", "string"),
                         ("state", "string"), ("pincode", "string"), ("gstin", "string"),
                         ("notes", "string")),
    "employees/create": (("name", "string"), ("email", "string"), ("location", "string"),
                         ("date_of_joining", "string"), ("role", "string")),
    "employees/patch": (("id", "bigint"), ("location", "string"), ("department", "string"),
                        ("status", "string")),
}

PAYLOAD = "payload"


def json_type(field: str) -> Column:
    """The JSON type of a top-level field of the payload: BIGINT, STRING, ARRAY<...>, VOID, or NULL."""
    return F.expr(f"schema_of_variant(try_variant_get({PAYLOAD}, '$.{field}', 'variant'))")


def field_value(field: str, dtype: str) -> Column:
    """A top-level field read as ``dtype``; NULL when absent, null or not convertible."""
    return F.expr(f"try_variant_get({PAYLOAD}, '$.{field}', '{dtype}')")


def has_key(field: str) -> Column:
    """True when the body carries ``field``, even with a null value."""
    return json_type(field).isNotNull()


def _check(field: str, kind: str) -> Column:
    t = json_type(field)
    if kind == "integer":
        return t.isin(*INTEGER_TYPES)
    if kind == "text":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "array":
        return t.startswith("ARRAY")
    if kind == "integer_array":
        return t.isin(*[f"ARRAY<{x}>" for x in INTEGER_TYPES], "ARRAY<VOID>")
    if kind == "decimal_text":
        return (t == "STRING") & field_value(field, "string").try_cast("decimal(12,2)").isNotNull()
    raise ValueError(kind)


def rejection_reason(route_col: Column, routes: Iterable[str] | None = None) -> Column:
    """NULL when the request passes its route's rules, else why it does not.

    With ``routes`` only those routes' rules are built, for inputs already limited to them.
    """
    is_object = F.col(PAYLOAD).isNotNull() & F.schema_of_variant(PAYLOAD).startswith("OBJECT")
    reason = F.when(~is_object, F.lit("body is not a JSON object"))
    by_route = None
    wanted = ROUTE_RULES if routes is None else {r: ROUTE_RULES[r] for r in routes if r in ROUTE_RULES}
    if not wanted:
        return reason.otherwise(F.lit("unknown route"))
    for route, rules in wanted.items():
        failure = F.lit(None).cast("string")
        for field, kind in reversed(rules):
            failure = F.when(~_check(field, kind), F.lit(f"{field} missing or not {kind}")).otherwise(failure)
        by_route = (F.when(route_col == route, failure) if by_route is None
                    else by_route.when(route_col == route, failure))
    by_route = by_route.otherwise(F.lit("unknown route"))
    return reason.otherwise(by_route)


def distinct_requests(api_requests: DataFrame, routes: Iterable[str] | None = None) -> DataFrame:
    """Requests once each, optionally limited to some routes.

    Redelivered copies are identical rows, so a plain ``distinct`` removes them; it is a hash
    aggregate with no buffers, combined map-side, unlike a keyed ``dropDuplicates``, which keeps the
    first of each column and falls back to sorting.
    """
    rows = api_requests
    if routes is not None:
        rows = rows.filter(F.col("route").isin(*list(routes)))
    return rows.distinct()


def checked_requests(api_requests: DataFrame, routes: Iterable[str] | None = None) -> DataFrame:
    """Distinct requests with the parsed ``payload``, ``accepted`` and ``reason``."""
    routes = list(routes) if routes is not None else None
    rows = distinct_requests(api_requests, routes).withColumn(PAYLOAD, F.expr("try_parse_json(body)"))
    rows = rows.withColumn("reason", rejection_reason(F.col("route"), routes))
    return rows.withColumn("accepted", F.col("reason").isNull())


def land_requests(api_requests: DataFrame) -> DataFrame:
    """One row per distinct request: route and arrival as given, whether accepted, and why not."""
    return checked_requests(api_requests).select("request_id", "route", "received_at", "accepted", "reason")


# DuckDB statement of the same acceptance rules, as a CTE named ``accepted`` (one row per accepted
# request, body kept) for statements that check the jobs built on landed requests.
CHECKED_REQUESTS_CTE = """
checked_src AS (SELECT DISTINCT ON (request_id) request_id, received_at, route, actor_id, body,
    json_valid(body) AND starts_with(ltrim(body), '{') AS obj FROM api_requests),
checked AS (SELECT *,
  CASE WHEN NOT obj THEN false
    WHEN route = 'leads/webhook' THEN json_type(body, '$.entry') = 'ARRAY'
    WHEN route = 'leads/answers' THEN json_type(body, '$.leadgen_id') = 'VARCHAR'
    WHEN route IN ('invoices/approve', 'invoices/reject') THEN json_type(body, '$.invoice_id') IN ('BIGINT', 'UBIGINT')
    WHEN route = 'payments/record' THEN json_type(body, '$.payment_id') IN ('BIGINT', 'UBIGINT')
         AND json_type(body, '$.amount_received') = 'VARCHAR'
         AND TRY_CAST(json_extract_string(body, '$.amount_received') AS DECIMAL(12,2)) IS NOT NULL
    WHEN route IN ('payments/remind', 'payments/void', 'payments/delete') THEN json_type(body, '$.payment_id') IN ('BIGINT', 'UBIGINT')
    WHEN route = 'sales_invoices/status' THEN json_type(body, '$.invoice_id') IN ('BIGINT', 'UBIGINT')
         AND json_type(body, '$.status') = 'VARCHAR'
    WHEN route = 'staff/presence' THEN json_type(body, '$.email') = 'VARCHAR' AND json_type(body, '$.is_online') = 'BOOLEAN'
    WHEN route = 'leads/assign' THEN json_type(body, '$.lead_ids') = 'ARRAY' AND json_type(body, '$.staff_id') IN ('BIGINT', 'UBIGINT')
         AND COALESCE(list_bool_and(list_transform(json_type(body, '$.lead_ids[*]'), lambda x: x IN ('BIGINT', 'UBIGINT', 'NULL'))), true)
    WHEN route = 'leads/status' THEN json_type(body, '$.lead_id') IN ('BIGINT', 'UBIGINT')
    WHEN route = 'notes/dismiss' THEN json_type(body, '$.note_id') IN ('BIGINT', 'UBIGINT')
    WHEN route IN ('customers/update', 'employees/patch') THEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
    WHEN route IN ('invoices/create', 'payments/create', 'customers/create', 'employees/create') THEN true
    ELSE false END AS accepted
  FROM checked_src),
accepted AS (SELECT request_id, received_at, route, actor_id, body FROM checked WHERE accepted)
"""

LAND_REQUESTS_SQL = "WITH " + CHECKED_REQUESTS_CTE + """
SELECT request_id, route, received_at, accepted FROM checked
"""


class Landed:
    """Command tables already landed by ``write_landing`` under one folder.

    Jobs that take the request log accept this in its place, so a deployment parses each request
    once and every job reads narrow typed columns of the routes it needs.
    """

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def commands(self, route: str) -> DataFrame:
        path = f"{self.folder}/commands/{route.replace('/', '_')}"
        schema = ", ".join(["request_id bigint", "received_at timestamp_ntz", "actor_id bigint"]
                           + [f"{n} {t}" for n, t in COMMAND_FIELDS[route]])
        return self.spark.read.schema(schema).parquet(path)

    def checked(self, route: str) -> DataFrame:
        """Landed requests of one route with acceptance, reason, body and parsed payload."""
        rows = self.spark.read.parquet(f"{self.folder}/checked").filter(F.col("route") == route)
        return rows.withColumn(PAYLOAD, F.expr("try_parse_json(payload_json)"))


def commands(api_requests, route: str, keep_payload: bool = False) -> DataFrame:
    """Accepted requests of one route as a typed table.

    ``api_requests`` is the raw request log or a ``Landed`` folder. Columns: ``request_id``,
    ``received_at``, ``actor_id`` and the route's fields (``COMMAND_FIELDS``); ``payload`` and
    ``body`` too when asked, for key-presence checks.
    """
    if isinstance(api_requests, Landed):
        if not keep_payload:
            return api_requests.commands(route)
        rows = api_requests.checked(route).filter(F.col("accepted"))
    else:
        rows = checked_requests(api_requests, [route]).filter(F.col("accepted"))
    fields = [field_value(name, dtype).alias(name) for name, dtype in COMMAND_FIELDS[route]]
    extra = [F.col(PAYLOAD), F.col("body")] if keep_payload else []
    return rows.select("request_id", "received_at", "actor_id", *fields, *extra)


def quarantine(api_requests: DataFrame) -> DataFrame:
    """Rejected requests with their raw body and the reason."""
    return (checked_requests(api_requests).filter(~F.col("accepted"))
            .select("request_id", "received_at", "route", "actor_id", "body", "reason"))


def command_tables(api_requests: DataFrame) -> dict[str, DataFrame]:
    """Every route's typed command table."""
    return {route: commands(api_requests, route) for route in COMMAND_FIELDS}


def write_landing(api_requests: DataFrame, out: str) -> None:
    """Land the request log: one typed Parquet table per route under ``out/commands/<route>`` and
    the rejected requests with raw body and reason under ``out/quarantine``.

    The checked requests are written once, partitioned by route, and each command table is read
    back from that single pass, so the raw log is parsed only once.
    """
    checked = checked_requests(api_requests).withColumn("payload_json", F.to_json(PAYLOAD)).drop(PAYLOAD)
    staged = out.rstrip("/") + "/checked"
    checked.write.mode("overwrite").partitionBy("route").parquet(staged)
    spark = api_requests.sparkSession
    landed = spark.read.parquet(staged)
    (landed.filter(~F.col("accepted")).select("request_id", "received_at", "route", "actor_id", "body", "reason")
     .write.mode("overwrite").parquet(out.rstrip("/") + "/quarantine"))
    for route in COMMAND_FIELDS:
        rows = (landed.filter((F.col("route") == route) & F.col("accepted"))
                .withColumn(PAYLOAD, F.expr("try_parse_json(payload_json)")))
        fields = [field_value(name, dtype).alias(name) for name, dtype in COMMAND_FIELDS[route]]
        (rows.select("request_id", "received_at", "actor_id", *fields)
         .write.mode("overwrite").parquet(f"{out.rstrip('/')}/commands/{route.replace('/', '_')}"))
