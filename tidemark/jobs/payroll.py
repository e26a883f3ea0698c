"""Payroll jobs: unnesting employment lists, quarantine, and per-shop salary figures.

Entries are ordered by ``payroll_id`` and then their 1-based ``position`` in
the list. A null ``shop_id`` is one shop; a shop listed twice in one payroll
counts twice. Salary sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import rolling
from tidemark.operators.aggregates import keyed_best, keyed_int_average
from tidemark.operators.transforms import flatten_records
from tidemark.sources import sinks, tables

def _payrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.payrolls(spark, data_dir)


def employment_entries(payrolls: DataFrame) -> DataFrame:
    """``payroll_id, position, shop_id, salary, one``: one row per list entry."""
    return flatten_records(payrolls, "employments", ["payroll_id"], position="position", one="one")


def payroll_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_entries(_payrolls(spark, data_dir))


_ENTRIES_CTE = """
WITH e AS (SELECT payroll_id, CAST(generate_subscripts(employments, 1) AS INTEGER) AS position,
                  unnest(employments) AS item FROM payrolls),
entries AS (SELECT payroll_id, position, item.shop_id AS shop_id, item.salary AS salary FROM e)
"""

PAYROLL_FLATTEN_SQL = _ENTRIES_CTE + "SELECT payroll_id, position, shop_id, salary, 1 AS one FROM entries"


def shop_salary_table(entries: DataFrame) -> DataFrame:
    """Per shop: salaried entries, 64-bit total and mean truncated toward zero (null when none)."""
    return keyed_int_average(entries, ["shop_id"], "salary", count_as="employees",
                             total_as="total_salary", avg_as="avg_salary")


def shop_average_salary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.written_table(shop_salary_table(employment_entries(_payrolls(spark, data_dir))), "shop-salary")


SHOP_AVERAGE_SALARY_JOB_SQL = _ENTRIES_CTE + """
SELECT shop_id, count(salary) AS employees, CAST(sum(salary) AS BIGINT) AS total_salary,
       CAST(trunc(sum(salary) / count(salary)) AS BIGINT) AS avg_salary
FROM entries GROUP BY shop_id
"""


def run_shop_average_salary(spark: SparkSession, input_path: str, output_path: str,
                            checkpoint_path: str) -> DataFrame:
    """Read payrolls with the declared schema, flatten them, write the per-shop table.

    The flattened entries are written once under ``checkpoint_path`` and the
    aggregate reads them back, so the lineage is cut there; a rerun after a
    failure finds the finished entries table and does not flatten again, unless
    the input's files have changed.
    """
    entries_path = f"{checkpoint_path.rstrip('/')}/entries-{sinks.input_state(spark, input_path)}"
    if not sinks.is_complete(spark, entries_path):
        payrolls = tables.read_table(spark, input_path, tables.schemas.PAYROLLS)
        sinks.write_table(employment_entries(payrolls), entries_path)
    sinks.write_table(shop_salary_table(spark.read.parquet(entries_path)), output_path)
    return spark.read.parquet(output_path)


def shop_rolling_average_salary(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """For every entry, its shop's running mean salary so far, truncated toward zero."""
    entries = employment_entries(_payrolls(spark, data_dir))
    avg = rolling.rolling_int_average(entries, ["shop_id"], ["payroll_id", "position"], "salary",
                                      out="running_avg", **plan)
    return avg.select("payroll_id", "position", "shop_id", "running_avg")


SHOP_ROLLING_AVERAGE_SALARY_SQL = _ENTRIES_CTE + """
SELECT payroll_id, position, shop_id,
       CAST(trunc(sum(salary) OVER w / count(salary) OVER w) AS BIGINT) AS running_avg
FROM entries WINDOW w AS (PARTITION BY shop_id ORDER BY payroll_id, position ROWS UNBOUNDED PRECEDING)
"""


def shop_top_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, the entry with the highest salary; earliest (payroll_id, position) wins ties."""
    entries = employment_entries(_payrolls(spark, data_dir)).filter(F.col("salary").isNotNull())
    return keyed_best(entries, ["shop_id"], "salary", ["payroll_id", "position"],
                      ["payroll_id", "position", "salary"])


SHOP_TOP_SALARY_SQL = _ENTRIES_CTE + """
SELECT shop_id, payroll_id, position, salary FROM entries WHERE salary IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY salary DESC, payroll_id, position) = 1
"""


def payroll_faults(payrolls: DataFrame) -> DataFrame:
    """Null lists, and entries missing a shop (``null_shop``) or else a salary (``null_salary``)."""
    entries = payrolls.select("payroll_id", F.col("employments").isNull().alias("no_list"),
                              F.posexplode_outer("employments").alias("at", "entry"))
    reason = (F.when(F.col("no_list"), F.lit("null_list"))
               .when(F.col("at").isNull(), F.lit(None))
               .when(F.col("entry.shop_id").isNull(), F.lit("null_shop"))
               .when(F.col("entry.salary").isNull(), F.lit("null_salary")))
    return entries.select("payroll_id", (F.col("at") + 1).cast("int").alias("position"), "entry.shop_id", "entry.salary",
                          reason.alias("reason")).where(F.col("reason").isNotNull())


def payroll_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.written_table(payroll_faults(_payrolls(spark, data_dir)), "payroll-quarantine")


PAYROLL_QUARANTINE_SQL = _ENTRIES_CTE + """
SELECT payroll_id, NULL::INTEGER AS position, NULL::INTEGER AS shop_id, NULL::INTEGER AS salary,
       'null_list' AS reason FROM payrolls WHERE employments IS NULL
UNION ALL
SELECT payroll_id, position, shop_id, salary,
       CASE WHEN shop_id IS NULL THEN 'null_shop' ELSE 'null_salary' END
FROM entries WHERE shop_id IS NULL OR salary IS NULL
"""


def run_payroll_quarantine(spark: SparkSession, input_path: str, quarantine_path: str) -> DataFrame:
    payrolls = tables.read_table(spark, input_path, tables.schemas.PAYROLLS)
    sinks.write_table(payroll_faults(payrolls), quarantine_path)
    return spark.read.parquet(quarantine_path)
