"""Which kinds of tickets take long to resolve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import strip_ws
from ticketlens.operators.versions import latest_versions
from ticketlens.session import new_run_dir
from ticketlens.sources import tables

FACTORS = ("priority", "business_priority", "blocked_status", "request_status", "store_number")
RESOLVED = ("done", "closed")
MISSING = ("n/a", "na", "null")
MICROS_PER_HOUR = 3_600_000_000


def label_value(name: str) -> Column:
    """A label without outer white space and case; missing ones are ``''``, and stores lose ``.0`` and leading zeros."""
    value = F.lower(F.coalesce(strip_ws(name), F.lit("")))
    value = F.when(value.isin(*MISSING), "").otherwise(value)
    if name == "store_number":
        value = F.regexp_replace(value, r"\A0*([0-9]+?)(\.0)?\z", "$1")
    return value


def mean_and_median(rows: DataFrame, groups: Sequence[str], value: str, step: int) -> DataFrame:
    """Count, mean and exact median of a whole-number column for each group: ``n``, ``mean`` and ``median``.

    No task sees a whole group.  Equal values become one row with their count.
    These counts are added up over steps of ``step``, which shows in which step
    the middle lies, and only the values of that step are put in order.  Nulls
    in ``value`` must have been dropped; a null group is a group.
    """
    groups = list(groups)
    out_dir = new_run_dir(rows.sparkSession, "value-counts")
    rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.col(value) / step)).write.parquet(out_dir)
    counts = rows.sparkSession.read.parquet(out_dir)
    running = lambda keys, order: F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    steps = counts.groupBy(*groups, "step").agg(F.sum("n").alias("n"), F.sum(F.col(value).cast("double") * F.col("n")).alias("total"))
    whole = Window.partitionBy(*groups)
    steps = steps.select(*groups, "step", (running(groups, "step") - F.col("n")).alias("before"), "n", F.sum("n").over(whole).alias("size"), F.sum("total").over(whole).alias("total"))
    # The middle two places, counted from 0; they are one place in a group of odd size.
    low, high = F.expr("(size - 1) div 2"), F.expr("size div 2")
    holds = lambda place: (F.col("before") <= place) & (place < F.col("before") + F.col("n"))
    middle = steps.where(holds(low) | holds(high)).select(*(F.col(g).alias(f"_{g}") for g in groups), F.col("step").alias("_step"), "before", "size", "total")
    same = F.col("step") == F.col("_step")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    near = counts.join(middle, same).withColumn("before", F.col("before") + running([*groups, "step"], value) - F.col("n"))
    times = F.when(holds(low), 1).otherwise(0) + F.when(holds(high), 1).otherwise(0)
    return near.groupBy(*groups).agg(
        F.first("size").alias("n"), F.first(F.col("total") / F.col("size")).alias("mean"), (F.sum(F.col(value).cast("double") * times) / 2).alias("median"))


def resolution_time_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, mean and median hours to resolve for every value of each priority, block, request state and store."""
    tickets = latest_versions(tables.tickets(spark, tables_dir).select("ticket_key", "row_id", "status", *FACTORS, "created_at", "updated_at"))
    resolved = tickets.where(F.lower(strip_ws("status")).isin(*RESOLVED) & (F.col("created_at") <= F.col("updated_at")))
    # Both times are local; a conversion to instants would shift some of them by a summer-time hour.
    passed = F.col("updated_at") - F.col("created_at")
    seconds = sum((F.extract(F.lit(unit), passed) * size for unit, size in (("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))), F.extract(F.lit("DAY"), passed).cast("long") * 86_400)
    micros = (seconds * 1_000_000).cast("long")
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), label_value(name).alias("value")) for name in FACTORS)))
    rows = resolved.select(micros.alias("micros"), values.alias("label")).select("label.*", "micros")
    hours = lambda name: (F.col(name) / MICROS_PER_HOUR).alias(f"{name}_hours")
    return mean_and_median(rows, ["factor", "value"], "micros", MICROS_PER_HOUR).select(
        "factor", "value", F.col("n").alias("tickets"), hours("mean"), hours("median"))


# Reference SQL (DuckDB dialect) stating what the job returns.
RESOLUTION_TIME_DRIVERS_SQL = r"""
WITH newest AS (
  SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_key ORDER BY updated_at DESC, row_id DESC) = 1
), resolved AS (
  SELECT *, (epoch_us(updated_at) - epoch_us(created_at)) / 3.6e9 AS hours FROM newest
  WHERE lower(regexp_replace(status, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed') AND created_at <= updated_at
), labels AS (
  UNPIVOT (SELECT hours, coalesce(priority, '') AS priority, coalesce(business_priority, '') AS business_priority, coalesce(blocked_status, '') AS blocked_status,
                  coalesce(request_status, '') AS request_status, coalesce(store_number, '') AS store_number FROM resolved)
  ON priority, business_priority, blocked_status, request_status, store_number INTO NAME factor VALUE label
), stripped AS (
  SELECT factor, hours, lower(regexp_replace(label, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) AS label FROM labels
), named AS (
  SELECT factor, hours, CASE WHEN label IN ('n/a', 'na', 'null') THEN ''
    WHEN factor = 'store_number' AND regexp_full_match(label, '[0-9]+(\.0)?') THEN CAST(CAST(regexp_replace(label, '\.0$', '') AS HUGEINT) AS VARCHAR)
    ELSE label END AS value
  FROM stripped
)
SELECT factor, value, count(*) AS tickets, avg(hours) AS mean_hours, median(hours) AS median_hours FROM named GROUP BY factor, value
"""
