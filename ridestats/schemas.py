"""Table schemas and JSON document schemas.

Tables carry ``user_id`` on every row so one job serves any number of
accounts. Document schemas are the narrow shapes the loader decodes; every
other field of a response is ignored, which also lets Catalyst skip it.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

USERS = "user_id bigint, user_reference string, first_name string, last_name string, email string"
RESERVATIONS = "user_id bigint, plate string, start_s bigint, end_s bigint"
INVOICES = "user_id bigint, billed_at timestamp, amount_minor decimal(18,2)"
BILLS = "user_id bigint, billed_at timestamp, amount decimal(20,4)"
VOUCHERS = "user_id bigint, granted_at timestamp, value decimal(20,4)"
API_PAGES = (
    "user_id bigint, feed string, page_cursor int, status int, body string, fetched_at timestamp"
)
CACHE_FILES = "user_id bigint, file_name string, doc string, modified_at timestamp"

TABLES = {
    "users": USERS,
    "reservations": RESERVATIONS,
    "invoices": INVOICES,
    "bills": BILLS,
    "vouchers": VOUCHERS,
    "api_pages": API_PAGES,
    "cache_files": CACHE_FILES,
}

# The ten usage metrics, in report order, with their output types.
REPORT_COLUMNS = (
    ("total_reservations", "bigint"),
    ("unique_cars", "bigint"),
    ("trip_minutes", "bigint"),
    ("payg_minutes", "bigint"),
    ("minutes_per_year", "array<struct<year:int,minutes:bigint>>"),
    ("total_invoices", "bigint"),
    ("total_vouchers", "bigint"),
    ("total_spent", "decimal(38,2)"),
    ("free_minutes", "decimal(38,4)"),
    ("bought_minutes", "decimal(38,4)"),
)

# Item shapes inside landed responses and cached documents. Integers are
# bigint so that text or fractions fail to decode; money and voucher minutes
# are variants, which keep every digit and tell numbers from text; instants stay text until they
# pass the RFC 3339 check.
RESERVATION_ITEM = (
    "struct<licencePlate:string,openCallSuccessfulTime:bigint,closeCallSuccessfulTime:bigint>"
)
INVOICE_ITEM = "struct<date:string,total:struct<amount:variant>>"
VOUCHER_NODE = "struct<value:variant,grantedAt:string>"
BILL_ITEM = "struct<date:string,amount:variant>"

USER_DOC = "struct<userId:bigint,userReference:string,firstName:string,lastName:string,email:string>"
RESERVATIONS_DOC = f"array<{RESERVATION_ITEM}>"
INVOICES_DOC = f"struct<data:struct<viewer:struct<invoices:array<{INVOICE_ITEM}>>>,errors:string>"
VOUCHERS_DOC = (
    "struct<data:struct<viewer:struct<creditVouchers:struct<edges:array<"
    f"struct<node:{VOUCHER_NODE}>>>>>,errors:string>"
)
FINANCIALS_DOC = f"struct<bills:array<{BILL_ITEM}>,vouchers:array<{VOUCHER_NODE}>>"

# Field names each document may carry in another letter case.
USER_KEYS = ("userId", "userReference", "firstName", "lastName", "email")
RESERVATION_KEYS = ("licencePlate", "openCallSuccessfulTime", "closeCallSuccessfulTime")
INVOICE_KEYS = ("data", "viewer", "invoices", "date", "total", "amount", "errors")
VOUCHER_KEYS = ("data", "viewer", "creditVouchers", "edges", "node", "value", "grantedAt", "errors")
FINANCIAL_KEYS = ("bills", "vouchers", "date", "amount", "value", "grantedAt")


def struct_type(ddl: str) -> StructType:
    """The StructType of a table DDL string."""
    return StructType.fromDDL(ddl)
