"""Analysis on top of the facts: product reports, summary statistics, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasket.operators.lookup import bounded, growing
from gasket.operators.warehouse import SALES_KEYS

QUARTILES = [0.25, 0.5, 0.75]


def sales_with_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales facts with their product's type and category (inner join on id)."""
    dim = bounded(products.select("productid", "producttype", "productcategory"))
    return sales.join(dim, "productid").select(*sales.columns, "producttype", "productcategory")


def mean_by(df: DataFrame, key: str, value: str, out: str = "avg_revenue") -> DataFrame:
    """Mean of ``value`` per non-NULL ``key``, smallest mean first (key breaks ties)."""
    means = (df.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.avg(F.col(value).cast("double")).alias(out)))
    return means.orderBy(F.col(out).asc_nulls_last(), F.col(key).asc())


def revenue_by_date(sales: DataFrame) -> DataFrame:
    """Total revenue per ``dateid``, newest day first."""
    totals = sales.groupBy("dateid").agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return totals.orderBy(F.col("dateid").desc())


def preview(df: DataFrame, order: list[str] = SALES_KEYS, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float] = QUARTILES,
                    n: int | None = None) -> list[float | None]:
    """Exact quantiles by linear interpolation (the pandas default).

    Rows are counted per distinct value before anything is sorted, so a value
    that most rows share is one row.  The distinct values are then sorted
    across the cluster and their counts added up in order; only the values at
    the two ranks around each ``p * (n - 1)`` are fetched.
    """
    from gasket.session import reliable_checkpoint
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count() if n is None else n
    if n == 0:
        return [None for _ in probabilities]
    wanted = {p: (int(p * (n - 1)), min(int(p * (n - 1)) + 1, n - 1), p * (n - 1) % 1) for p in probabilities}
    ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("rows")).repartitionByRange("v")
    counted = reliable_checkpoint(counted).withColumn("part", F.spark_partition_id())
    parts = counted.groupBy("part").agg(F.sum("rows").alias("total"))  # one row per partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("part").orderBy("v"))
    spans = counted.join(F.broadcast(before), "part").select("v", (upto - F.col("rows")).alias("low"), upto.alias("high"))
    hits = spans.where(F.exists(F.array(*map(F.lit, ranks)), lambda r: (r >= F.col("low")) & (r < F.col("high")))).collect()
    found = {r: next(h["v"] for h in hits if h["low"] <= r < h["high"]) for r in ranks}
    return [found[lo] + (found[hi] - found[lo]) * frac for lo, hi, frac in wanted.values()]


def describe(frames: list[tuple[DataFrame, list[str]]], exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per measure.

    Count, mean, deviation and extremes come from one global aggregation per
    DataFrame (partial per partition, merged at the end).  Exact quartiles
    interpolate linearly between neighbours, as pandas does, from a
    distributed sort (:func:`exact_quantiles`); with ``exact=False`` they
    come from a mergeable sketch whose rank error is about ``1/accuracy`` of
    the count.
    """
    from gasket.session import reliable_checkpoint
    rows = []
    for df, measures in frames:
        if exact:
            # Materialise the measures once; each quartile sort then reads them.
            df = reliable_checkpoint(df.select(*measures))
        aggs = []
        for m in measures:
            v = F.col(m).cast("double")
            aggs += [F.count(v).alias(f"{m}__count"), F.avg(v).alias(f"{m}__mean"),
                     F.stddev_samp(v).alias(f"{m}__std"), F.min(v).alias(f"{m}__min"),
                     F.max(v).alias(f"{m}__max")]
            if not exact:
                aggs.append(F.percentile_approx(v, QUARTILES, accuracy).alias(f"{m}__q"))
        summary = df.agg(*aggs)
        counts = summary.first() if exact else None
        per_measure = []
        for m in measures:
            if exact:
                qs = [F.lit(q).cast("double") for q in exact_quantiles(df, m, n=counts[f"{m}__count"])]
            else:
                qs = [F.col(f"{m}__q")[i].cast("double") for i in range(3)]
            per_measure.append(F.struct(
                F.lit(m).alias("measure"), F.col(f"{m}__count").alias("count"),
                F.col(f"{m}__mean").alias("mean"),
                F.col(f"{m}__std").alias("std"), F.col(f"{m}__min").alias("min"),
                qs[0].alias("q25"), qs[1].alias("q50"), qs[2].alias("q75"), F.col(f"{m}__max").alias("max")))
        rows.append(summary.select(F.inline(F.array(*per_measure))))  # the one summary row becomes a row per measure
    return reduce(lambda a, b: a.unionByName(b), rows)


def branch_monthly_sales(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Lines and revenue per branch and month (``yyyyMM``), from the sales fact."""
    br = bounded(branches.select("branchid", "branchname"))
    monthly = (sales.groupBy((F.col("dateid") / 100).cast("int").alias("month"), "branchid")
               .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
    return (monthly.join(br, "branchid", "left")
            .select("month", "branchid", "branchname", "quantity", "revenue")
            .orderBy("month", "branchid"))


def driver_turnaround(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver and delivery month: deliveries, returns, deliveries not yet picked up, and mean days out.

    Days out run from delivery to pickup for returned cylinders; a pickup
    dated before its delivery counts with its negative days, as recorded.
    """
    drv = bounded(drivers.select("driverid", "drivername"))
    trips = deliveries.where(F.col("driverid").isNotNull() & F.col("deliverydate").isNotNull())
    back = F.col("pickupdate").isNotNull()
    monthly = (trips.groupBy((F.year("deliverydate") * 100 + F.month("deliverydate")).alias("month"), "driverid")
               .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(back).alias("returned"),
                    F.count_if(~back).alias("open_deliveries"),
                    F.avg(F.when(back, F.datediff("pickupdate", "deliverydate"))).cast("double").alias("avg_days_out")))
    return (monthly.join(drv, "driverid", "left")
            .select("month", "driverid", "drivername", "delivered", "returned", "open_deliveries", "avg_days_out")
            .orderBy("month", "driverid"))


def overdue_cylinders(order_lines: DataFrame, orders: DataFrame, deliveries: DataFrame, accounts: DataFrame,
                      as_of, days: int = 30) -> DataFrame:
    """Per customer: cylinders delivered at least ``days`` days before ``as_of``
    and not yet picked up, with the oldest such delivery, most first."""
    from gasket.functions.dates import as_date
    day = as_date(as_of)
    out = deliveries.where(F.col("deliverydate").isNotNull() & F.col("pickupdate").isNull()
                           & (F.col("deliverydate") <= F.date_sub(F.lit(day), days)))
    lines = (order_lines.select("orderid", "serialno")
             .join(orders.select("orderid", "customerid", "logisticsid"), "orderid")
             .join(out.select("logisticsid", "deliverydate"), "logisticsid"))
    per = (lines.groupBy("customerid")
           .agg(F.count_distinct("serialno").alias("open_cylinders"),F.min("deliverydate").alias("oldest_delivery")))
    per = per.withColumn("max_days_out", F.datediff(F.lit(day), F.col("oldest_delivery")))
    cust = growing(accounts.select("customerid", "customername"))
    return (per.join(cust, "customerid", "left")
            .select("customerid", "customername", "open_cylinders", "oldest_delivery", "max_days_out")
            .orderBy(F.col("open_cylinders").desc(), F.col("customerid")))
