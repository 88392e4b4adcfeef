"""Jobs over the typed tables: the usage report, its parts and views.

Each job has a DuckDB SQL statement beside it that states the same result
over the same tables (registered as views under their names); the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestats.operators import metrics as M
from ridestats.operators import quality as Q
from ridestats.operators import reports as R
from ridestats.operators import transforms as T
from ridestats.sources.tables import read_table

COPENHAGEN = "Europe/Copenhagen"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Reservations with the decoder's zero values and signed whole minutes.
_R = """r AS (
  SELECT user_id, coalesce(plate, '') AS plate, coalesce(start_s, 0) AS start_s,
         coalesce(end_s, 0) AS end_s,
         CAST((coalesce(end_s, 0) - coalesce(start_s, 0)) // 60 AS BIGINT) AS minutes
  FROM reservations)"""
_YEAR_UTC = "CAST(year(make_timestamp(start_s * 1000000)) AS INTEGER)"


def fill_zero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fill_zero_values(_t(spark, data_dir, "reservations"))


FILL_ZERO_VALUES_SQL = f"WITH {_R} SELECT user_id, plate, start_s, end_s FROM r"


def reservation_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.with_minutes(_t(spark, data_dir, "reservations"))


RESERVATION_MINUTES_SQL = f"WITH {_R} SELECT user_id, plate, start_s, end_s, minutes FROM r"


def nonzero_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.nonzero_reservations(_t(spark, data_dir, "reservations"))


NONZERO_RESERVATIONS_SQL = (
    f"WITH {_R} SELECT user_id, plate, start_s, end_s, minutes FROM r WHERE minutes <> 0"
)


def reservation_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.with_start_year(_t(spark, data_dir, "reservations"))


RESERVATION_START_YEAR_SQL = (
    f"WITH {_R} SELECT user_id, plate, start_s, end_s, {_YEAR_UTC} AS year FROM r"
)


def reservation_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.with_tariff(_t(spark, data_dir, "reservations"))


RESERVATION_TARIFF_SQL = f"""WITH {_R}
SELECT user_id, plate, start_s, end_s, minutes,
       CASE WHEN minutes > 120 THEN 'trip' ELSE 'payg' END AS tariff
FROM r"""


def invoices_to_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.invoices_to_bills(_t(spark, data_dir, "invoices"))


INVOICES_TO_BILLS_SQL = """
SELECT user_id, coalesce(billed_at, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS billed_at,
       CAST(coalesce(amount_minor, 0) * 0.01 AS DECIMAL(20,4)) AS amount
FROM invoices"""


def voucher_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.with_voucher_kind(_t(spark, data_dir, "vouchers"))


VOUCHER_KIND_SQL = """
SELECT user_id, coalesce(granted_at, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS granted_at,
       CAST(coalesce(value, 0) AS DECIMAL(20,4)) AS value,
       CASE WHEN coalesce(value, 0) > 40 THEN 'bought' ELSE 'free' END AS kind
FROM vouchers"""


def total_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.total_reservations(_t(spark, data_dir, "reservations"))


TOTAL_RESERVATIONS_SQL = (
    "SELECT user_id, CAST(count(*) AS BIGINT) AS total_reservations FROM reservations GROUP BY user_id"
)


def unique_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unique_cars(_t(spark, data_dir, "reservations"))


UNIQUE_CARS_SQL = f"WITH {_R} SELECT user_id, CAST(count(DISTINCT plate) AS BIGINT) AS unique_cars FROM r GROUP BY user_id"


def approx_unique_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_unique_cars(_t(spark, data_dir, "reservations"))


def approx_fleet_unique_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_unique_cars(_t(spark, data_dir, "reservations"), by=())


def fleet_unique_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unique_cars(_t(spark, data_dir, "reservations"), by=())


FLEET_UNIQUE_CARS_SQL = f"WITH {_R} SELECT CAST(count(DISTINCT plate) AS BIGINT) AS unique_cars FROM r"


def minutes_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.minutes_by_tariff(_t(spark, data_dir, "reservations"))


MINUTES_BY_TARIFF_SQL = f"""WITH {_R}
SELECT user_id,
       CAST(sum(CASE WHEN minutes > 120 THEN minutes ELSE 0 END) AS BIGINT) AS trip_minutes,
       CAST(sum(CASE WHEN minutes > 120 THEN 0 ELSE minutes END) AS BIGINT) AS payg_minutes
FROM r GROUP BY user_id"""


def minutes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.minutes_per_year(_t(spark, data_dir, "reservations"))


MINUTES_PER_YEAR_SQL = f"""WITH {_R}
SELECT user_id, {_YEAR_UTC} AS year, CAST(sum(minutes) AS BIGINT) AS minutes
FROM r WHERE minutes <> 0 GROUP BY ALL"""


def minutes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.minutes_per_month(_t(spark, data_dir, "reservations"))


MINUTES_PER_MONTH_SQL = f"""WITH {_R}
SELECT user_id, {_YEAR_UTC} AS year,
       CAST(month(make_timestamp(start_s * 1000000)) AS INTEGER) AS month,
       CAST(sum(minutes) AS BIGINT) AS minutes
FROM r WHERE minutes <> 0 GROUP BY ALL"""


def fleet_minutes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.minutes_per_year(_t(spark, data_dir, "reservations"), by=())


FLEET_MINUTES_PER_YEAR_SQL = f"""WITH {_R}
SELECT {_YEAR_UTC} AS year, CAST(sum(minutes) AS BIGINT) AS minutes
FROM r WHERE minutes <> 0 GROUP BY ALL"""


def year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.year_series(M.minutes_per_year(_t(spark, data_dir, "reservations")))


_SERIES = """list({'year': year, 'minutes': minutes} ORDER BY year)"""

YEAR_SERIES_SQL = f"""WITH {_R}, py AS (
  SELECT user_id, {_YEAR_UTC} AS year, CAST(sum(minutes) AS BIGINT) AS minutes
  FROM r WHERE minutes <> 0 GROUP BY ALL)
SELECT user_id, {_SERIES} AS minutes_per_year FROM py GROUP BY user_id"""


def total_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.total_invoices(_t(spark, data_dir, "invoices"))


TOTAL_INVOICES_SQL = "SELECT user_id, CAST(count(*) AS BIGINT) AS total_invoices FROM invoices GROUP BY user_id"


def total_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.total_vouchers(_t(spark, data_dir, "vouchers"))


TOTAL_VOUCHERS_SQL = "SELECT user_id, CAST(count(*) AS BIGINT) AS total_vouchers FROM vouchers GROUP BY user_id"


def total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.total_spent_from_invoices(_t(spark, data_dir, "invoices"))


TOTAL_SPENT_SQL = """
SELECT user_id, CAST(round_even(sum(coalesce(amount_minor, 0)) * 0.01, 2) AS DECIMAL(38,2)) AS total_spent
FROM invoices GROUP BY user_id"""


def voucher_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.voucher_minutes(_t(spark, data_dir, "vouchers"))


_VOUCHER_SUMS = """
CAST(sum(CASE WHEN coalesce(value, 0) > 40 THEN 0 ELSE coalesce(value, 0) END) AS DECIMAL(38,4)) AS free_minutes,
CAST(sum(CASE WHEN coalesce(value, 0) > 40 THEN value ELSE 0 END) AS DECIMAL(38,4)) AS bought_minutes"""

VOUCHER_MINUTES_SQL = f"SELECT user_id, {_VOUCHER_SUMS} FROM vouchers GROUP BY user_id"


def reservation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reservation_summary(_t(spark, data_dir, "reservations"))


def _reservation_parts(year_expr: str) -> str:
    return f"""{_R},
res AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS total_reservations,
         CAST(count(DISTINCT plate) AS BIGINT) AS unique_cars,
         CAST(sum(CASE WHEN minutes > 120 THEN minutes ELSE 0 END) AS BIGINT) AS trip_minutes,
         CAST(sum(CASE WHEN minutes > 120 THEN 0 ELSE minutes END) AS BIGINT) AS payg_minutes
  FROM r GROUP BY user_id),
py AS (
  SELECT user_id, {year_expr} AS year, CAST(sum(minutes) AS BIGINT) AS minutes
  FROM r WHERE minutes <> 0 GROUP BY ALL),
ser AS (SELECT user_id, {_SERIES} AS minutes_per_year FROM py GROUP BY user_id)"""


_EMPTY_SERIES = "CAST([] AS STRUCT(year INTEGER, minutes BIGINT)[])"

RESERVATION_SUMMARY_SQL = f"""WITH {_reservation_parts(_YEAR_UTC)}
SELECT res.user_id, total_reservations, unique_cars, trip_minutes, payg_minutes,
       coalesce(ser.minutes_per_year, {_EMPTY_SERIES}) AS minutes_per_year
FROM res LEFT JOIN ser USING (user_id)"""


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    bills = T.invoices_to_bills(_t(spark, data_dir, "invoices"))
    return R.financial_summary(bills, _t(spark, data_dir, "vouchers"))


_FIN_PARTS = f"""inv AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS total_invoices,
         sum(coalesce(amount_minor, 0)) AS minor
  FROM invoices GROUP BY user_id),
vou AS (SELECT user_id, CAST(count(*) AS BIGINT) AS total_vouchers, {_VOUCHER_SUMS}
  FROM vouchers GROUP BY user_id)"""

_FIN_COLUMNS = """coalesce(inv.total_invoices, 0) AS total_invoices,
       coalesce(vou.total_vouchers, 0) AS total_vouchers,
       CAST(round_even(coalesce(inv.minor, 0) * 0.01, 2) AS DECIMAL(38,2)) AS total_spent,
       coalesce(vou.free_minutes, 0) AS free_minutes,
       coalesce(vou.bought_minutes, 0) AS bought_minutes"""

FINANCIAL_SUMMARY_SQL = f"""WITH {_FIN_PARTS}
SELECT coalesce(inv.user_id, vou.user_id) AS user_id,
       {_FIN_COLUMNS}
FROM inv FULL OUTER JOIN vou ON inv.user_id = vou.user_id"""


def _usage_report(spark: SparkSession, data_dir: str, tz: str) -> DataFrame:
    return R.usage_report_from_invoices(
        _t(spark, data_dir, "users"),
        _t(spark, data_dir, "reservations"),
        _t(spark, data_dir, "invoices"),
        _t(spark, data_dir, "vouchers"),
        tz=tz,
    )


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: ten usage metrics for every account in users."""
    return _usage_report(spark, data_dir, "UTC")


def usage_report_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage report with start years taken in Copenhagen local time."""
    return _usage_report(spark, data_dir, COPENHAGEN)


def _usage_report_sql(year_expr: str) -> str:
    return f"""WITH {_reservation_parts(year_expr)}, {_FIN_PARTS}
SELECT u.user_id,
       coalesce(res.total_reservations, 0) AS total_reservations,
       coalesce(res.unique_cars, 0) AS unique_cars,
       coalesce(res.trip_minutes, 0) AS trip_minutes,
       coalesce(res.payg_minutes, 0) AS payg_minutes,
       coalesce(ser.minutes_per_year, {_EMPTY_SERIES}) AS minutes_per_year,
       {_FIN_COLUMNS}
FROM users u
LEFT JOIN res ON res.user_id = u.user_id
LEFT JOIN ser ON ser.user_id = u.user_id
LEFT JOIN inv ON inv.user_id = u.user_id
LEFT JOIN vou ON vou.user_id = u.user_id"""


USAGE_REPORT_SQL = _usage_report_sql(_YEAR_UTC)
USAGE_REPORT_LOCAL_TIME_SQL = _usage_report_sql(
    "CAST(year(timezone('Europe/Copenhagen', to_timestamp(start_s))) AS INTEGER)"
)


def fleet_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten metrics over every row of the fleet as one group."""
    return R.usage_report(
        None,
        _t(spark, data_dir, "reservations"),
        T.invoices_to_bills(_t(spark, data_dir, "invoices")),
        _t(spark, data_dir, "vouchers"),
        by=(),
    )


FLEET_USAGE_REPORT_SQL = f"""WITH {_R},
py AS (SELECT {_YEAR_UTC} AS year, CAST(sum(minutes) AS BIGINT) AS minutes
       FROM r WHERE minutes <> 0 GROUP BY ALL)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM r) AS total_reservations,
  (SELECT CAST(count(DISTINCT plate) AS BIGINT) FROM r) AS unique_cars,
  (SELECT CAST(coalesce(sum(CASE WHEN minutes > 120 THEN minutes ELSE 0 END), 0) AS BIGINT) FROM r) AS trip_minutes,
  (SELECT CAST(coalesce(sum(CASE WHEN minutes > 120 THEN 0 ELSE minutes END), 0) AS BIGINT) FROM r) AS payg_minutes,
  coalesce((SELECT {_SERIES} FROM py), {_EMPTY_SERIES}) AS minutes_per_year,
  (SELECT CAST(count(*) AS BIGINT) FROM invoices) AS total_invoices,
  (SELECT CAST(count(*) AS BIGINT) FROM vouchers) AS total_vouchers,
  (SELECT CAST(round_even(coalesce(sum(coalesce(amount_minor, 0)), 0) * 0.01, 2) AS DECIMAL(38,2)) FROM invoices) AS total_spent,
  (SELECT CAST(coalesce(sum(CASE WHEN coalesce(value, 0) > 40 THEN 0 ELSE coalesce(value, 0) END), 0) AS DECIMAL(38,4)) FROM vouchers) AS free_minutes,
  (SELECT CAST(coalesce(sum(CASE WHEN coalesce(value, 0) > 40 THEN value ELSE 0 END), 0) AS DECIMAL(38,4)) FROM vouchers) AS bought_minutes"""


def account_year_tariff_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.account_year_tariff_minutes(_t(spark, data_dir, "reservations"))


ACCOUNT_YEAR_TARIFF_MINUTES_SQL = f"""WITH {_R}
SELECT user_id, {_YEAR_UTC} AS year, CASE WHEN minutes > 120 THEN 'trip' ELSE 'payg' END AS tariff,
       CAST(count(*) AS BIGINT) AS reservations, CAST(sum(minutes) AS BIGINT) AS minutes
FROM r WHERE minutes <> 0 GROUP BY ALL"""


def spend_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.spend_per_year(_t(spark, data_dir, "invoices"))


SPEND_PER_YEAR_SQL = """
SELECT user_id, CAST(coalesce(year(timezone('UTC', billed_at)), 1) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(round_even(sum(coalesce(amount_minor, 0)) * 0.01, 2) AS DECIMAL(38,2)) AS total_spent
FROM invoices GROUP BY ALL"""


def cost_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cost_per_minute(_t(spark, data_dir, "reservations"), _t(spark, data_dir, "invoices"))


COST_PER_MINUTE_SQL = f"""WITH {_R},
driven AS (
  SELECT user_id, {_YEAR_UTC} AS year, sum(minutes) AS minutes
  FROM r WHERE start_s <> 0 AND end_s <> 0 AND minutes > 0 GROUP BY ALL),
spent AS ({SPEND_PER_YEAR_SQL})
SELECT user_id, year, CAST(coalesce(minutes, 0) AS BIGINT) AS minutes,
       CAST(coalesce(total_spent, 0) AS DECIMAL(38,2)) AS total_spent,
       CAST(coalesce(total_spent, 0) AS DOUBLE) / minutes AS cost_per_minute
FROM driven FULL JOIN spent USING (user_id, year)"""


def voucher_minutes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.voucher_minutes_per_year(_t(spark, data_dir, "vouchers"))


VOUCHER_MINUTES_PER_YEAR_SQL = f"""
SELECT user_id, CAST(coalesce(year(timezone('UTC', granted_at)), 1) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS vouchers, {_VOUCHER_SUMS}
FROM vouchers GROUP BY ALL"""


def reservation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reservation_quality(_t(spark, data_dir, "reservations"))


RESERVATION_QUALITY_SQL = """
WITH q AS (SELECT *, (end_s - start_s) // 60 AS m FROM reservations),
d AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT user_id, plate, start_s, end_s FROM reservations) GROUP BY user_id)
SELECT q.user_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE start_s IS NULL) AS BIGINT) AS missing_start,
       CAST(count(*) FILTER (WHERE end_s IS NULL) AS BIGINT) AS missing_end,
       CAST(count(*) FILTER (WHERE plate IS NULL OR plate = '') AS BIGINT) AS empty_plate,
       CAST(count(*) FILTER (WHERE m = 0) AS BIGINT) AS zero_minutes,
       CAST(count(*) FILTER (WHERE m < 0) AS BIGINT) AS negative_minutes,
       CAST(count(*) FILTER (WHERE m > 1440) AS BIGINT) AS over_day,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated
FROM q JOIN d ON d.user_id = q.user_id GROUP BY q.user_id"""


def car_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.car_usage(_t(spark, data_dir, "reservations"))


CAR_USAGE_SQL = f"""WITH {_R}
SELECT plate, CAST(count(*) AS BIGINT) AS total_reservations,
       CAST(count(DISTINCT user_id) AS BIGINT) AS accounts,
       CAST(sum(CASE WHEN minutes > 120 THEN minutes ELSE 0 END) AS BIGINT) AS trip_minutes,
       CAST(sum(CASE WHEN minutes > 120 THEN 0 ELSE minutes END) AS BIGINT) AS payg_minutes
FROM r GROUP BY plate"""


ORPHAN_SOURCES = ("reservations", "invoices", "vouchers", "api_pages", "cache_files")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: _t(spark, data_dir, name) for name in ORPHAN_SOURCES}
    return Q.orphan_rows(_t(spark, data_dir, "users"), tables)


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source, user_id, CAST(count(*) AS BIGINT) AS rows FROM {name}
WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id"""
    for name in ORPHAN_SOURCES
)
