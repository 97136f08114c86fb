"""Charge and tenure distributions by churn class, as tables behind box, violin and pair plots.

Rows whose TotalCharges is not a number are dropped first where a job says so;
repeated rows are kept throughout, since every copy is a billed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import coerce_number
from churnwise.operators import distributions as D
from churnwise.sources.tables import subscribers

VARIABLES = ["tenure", "MonthlyCharges", "TotalCharges"]


def _numeric_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with TotalCharges as a number; rows where it is not are dropped."""
    df = subscribers(spark, data_dir)
    return (df.withColumn("TotalCharges", coerce_number("TotalCharges"))
              .where(F.col("TotalCharges").isNotNull()))


def tenure_histogram_by_churn(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30 equal-width tenure bins over each class's own range, for Churn 'No' and 'Yes'."""
    df = subscribers(spark, data_dir).where(F.col("Churn").isin("No", "Yes")).select("Churn", "tenure")
    return D.histogram(df, "tenure", "Churn", bins)


def monthly_charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of MonthlyCharges per churn class."""
    df = _numeric_total(spark, data_dir).where(F.col("Churn").isNotNull())
    return D.box_stats(df.select("Churn", "MonthlyCharges"), "MonthlyCharges", "Churn")


def monthly_charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers whose MonthlyCharges lie outside their class's box-plot fences."""
    df = _numeric_total(spark, data_dir).select("customerID", "Churn", "MonthlyCharges")
    return D.box_outliers(df, "MonthlyCharges", "Churn", ["customerID", "Churn", "MonthlyCharges"])


def total_charge_violin_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Kernel density of numeric TotalCharges on a 100-point grid per class, with quartiles."""
    df = _numeric_total(spark, data_dir).where(F.col("Churn").isNotNull()).select("Churn", "TotalCharges")
    dens = D.kernel_density(df, "TotalCharges", ["Churn"], points=points, cut=2.0)
    q = D.quartiles(df, "TotalCharges", ["Churn"]).select("Churn", "q1", "median", "q3")
    return dens.join(F.broadcast(q), "Churn").select("Churn", "point", "x", "density", "q1", "median", "q3")


def binned_charge_density(spark: SparkSession, data_dir: str, points: int = 100,
                          rel_error: float = 0.001) -> DataFrame:
    """Violin density from linearly binned totals, within ``rel_error`` of each class's peak."""
    df = _numeric_total(spark, data_dir).where(F.col("Churn").isNotNull()).select("Churn", "TotalCharges")
    return D.binned_density(df, "TotalCharges", ["Churn"], points=points, cut=2.0, rel_error=rel_error)


def _stacked_variables(df: DataFrame) -> DataFrame:
    return df.select("Churn", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in VARIABLES
    ])).alias("_s")).select("_s.variable", "Churn", "_s.value")


def class_densities(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Per-variable class densities scaled by class share, so a variable's curves integrate to 1."""
    df = _numeric_total(spark, data_dir).where(F.col("Churn").isNotNull())
    stacked = _stacked_variables(df).where(F.col("value").isNotNull())
    dens = D.kernel_density(stacked, "value", ["variable", "Churn"], points=points, cut=3.0)
    nc = stacked.groupBy("variable", "Churn").agg(F.count(F.lit(1)).alias("_nc"))
    big_n = stacked.groupBy("variable").agg(F.count(F.lit(1)).alias("_N"))
    share = nc.join(big_n, "variable").select("variable", "Churn", (F.col("_nc") / F.col("_N")).alias("_share"))
    return (dens.join(F.broadcast(share), ["variable", "Churn"])
                .select("variable", "Churn", "point", "x", (F.col("density") * F.col("_share")).alias("density")))


def pair_grid_counts(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """2-D binned counts of each ordered pair of tenure, MonthlyCharges and TotalCharges per class."""
    df = (_numeric_total(spark, data_dir)
          .where(F.col("Churn").isNotNull() & F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull())
          .select("Churn", *VARIABLES))
    return D.pair_grid_counts(df, VARIABLES, "Churn", bins)


def charge_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All charge distribution tables in one long table.

    Columns: section ('box', 'violin', 'class_density', 'pair_grid'), variable, Churn,
    item (statistic name, grid point or 'x_bin,y_bin'), x (grid position or bin of the
    second variable for pair cells), value.
    """
    box = monthly_charge_box_stats(spark, data_dir)
    stats = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
    box_long = box.select(F.lit("box").alias("section"), F.lit("MonthlyCharges").alias("variable"), "Churn",
                          F.explode(F.array(*[F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("value"))
                                              for s in stats])).alias("_s")) \
                  .select("section", "variable", "Churn", "_s.item", F.lit(None).cast("double").alias("x"),
                          "_s.value")
    violin = total_charge_violin_density(spark, data_dir).select(
        F.lit("violin").alias("section"), F.lit("TotalCharges").alias("variable"), "Churn",
        F.col("point").cast("string").alias("item"), "x", F.col("density").alias("value"))
    dens = class_densities(spark, data_dir).select(
        F.lit("class_density").alias("section"), "variable", "Churn",
        F.col("point").cast("string").alias("item"), "x", F.col("density").alias("value"))
    grid = pair_grid_counts(spark, data_dir).select(
        F.lit("pair_grid").alias("section"), F.concat_ws("|", "x_var", "y_var").alias("variable"), "Churn",
        F.concat_ws(",", F.col("x_bin").cast("string"), F.col("y_bin").cast("string")).alias("item"),
        F.col("y_bin").cast("double").alias("x"), F.col("customers").cast("double").alias("value"))
    return box_long.unionByName(violin).unionByName(dens).unionByName(grid)
