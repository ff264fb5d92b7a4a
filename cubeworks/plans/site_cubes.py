"""Count cubes built from each site's own records, and merged over all sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks import SENTINEL
from cubeworks.operators.cube import count_subjects, levels_of

ORDER_DIMS = ["priority", "return_flag", "line_status", "ship_month"]

ORDER_CUBES_SQL = """
WITH records AS (
  SELECT r_name AS site, o_orderkey, coalesce(o_orderpriority, '<none>') AS priority,
         coalesce(l_returnflag, '<none>') AS return_flag, coalesce(l_linestatus, '<none>') AS line_status,
         coalesce(strftime(l_shipdate, '%Y-%m-01'), '<none>') AS ship_month
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
  JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
  WHERE r_name IS NOT NULL
)
SELECT site, count(DISTINCT o_orderkey) AS cnt, priority, return_flag, line_status, ship_month
FROM records GROUP BY site, CUBE (priority, return_flag, line_status, ship_month)
UNION ALL
SELECT NULL, count(DISTINCT o_orderkey), priority, return_flag, line_status, ship_month
FROM records GROUP BY CUBE (priority, return_flag, line_status, ship_month)
"""


def site_cubes(records: DataFrame, subject: str, dims: Sequence[str]) -> DataFrame:
    """Distinct subjects at every level for each ``site`` of ``records``, and for all (null).

    A subject belongs to one site, so the sites' counts add up.
    """
    filled = records.withColumns({d: F.coalesce(F.col(d).cast("string"), F.lit(SENTINEL)) for d in dims})
    sites = count_subjects(filled, subject, dims, levels_of(dims), by=["site"])
    whole = sites.groupBy(*dims).agg(F.sum("cnt").alias("cnt")).withColumn("site", F.lit(None).cast("string"))
    return sites.unionByName(whole).select("site", "cnt", *dims)


def build_site_cubes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cubes of the order database: orders by region and by what their lines say.

    A region is a site and an order a subject; it counts once in every cell that one of its
    lines falls into. Lines without an order, customer, nation or region are left out.
    """
    def table(name: str, *columns: str) -> DataFrame:
        return spark.read.parquet(f"{base_dir}/{name}.parquet").select(*columns)

    customers = (table("customer", "c_custkey", "c_nationkey")
                 .join(table("nation", "n_nationkey", "n_regionkey"), F.col("c_nationkey") == F.col("n_nationkey"))
                 .join(table("region", "r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey")))
    orders = (table("orders", "o_orderkey", "o_custkey", "o_orderpriority")
              .join(customers, F.col("o_custkey") == F.col("c_custkey")).where("r_name is not null"))
    # Rolling up costs more time than the size of the rows suggests, by which adaptive execution
    # would pack them into a few long tasks. A given number of partitions is left as it is.
    lines = (table("lineitem", "l_orderkey", "l_returnflag", "l_linestatus", "l_shipdate")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "l_orderkey"))
    records = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return site_cubes(records.select(
        F.col("r_name").alias("site"), "o_orderkey", F.col("o_orderpriority").alias("priority"),
        F.col("l_returnflag").alias("return_flag"), F.col("l_linestatus").alias("line_status"),
        F.date_format("l_shipdate", "yyyy-MM-01").alias("ship_month")), "o_orderkey", ORDER_DIMS)
