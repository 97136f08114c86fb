"""Reports over the subscriber snapshot: churn shares, counts, quality and value.

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/subscribers.parquet`` and
returns a DataFrame. Values are compared as stored unless a job says otherwise, so
spelling variants such as 'YES' or ' Yes' stay separate levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import coerce_number, is_number, label_lenient, label_strict
from churnwise.functions import TENURE_LABELS, tenure_band, tenure_band_ordinal
from churnwise.operators import aggregates as A
from churnwise.operators import cleaning as C
from churnwise.operators import quality as Q
from churnwise.operators import value as V
from churnwise.operators.cleaning import fill_category, impute_median_number, with_number
from churnwise.operators.quantiles import approx_quantiles, exact_quantiles
from churnwise.session import fresh_dir
from churnwise.sources.tables import subscribers


def _usable_for_value(df: DataFrame) -> DataFrame:
    """Rows whose TotalCharges is a number, with total_charges and the strict ChurnFlag."""
    return (with_number(df).where(F.col("total_charges").isNotNull())
            .withColumn("ChurnFlag", label_strict("Churn")))


# --- churn shares and counts -------------------------------------------------------

def churn_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of subscribers per stored Churn value (nulls left out)."""
    return A.value_shares(subscribers(spark, data_dir).select("Churn"), "Churn")


def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and rank of each level of gender, Partner, Dependents and Churn."""
    cols = ["gender", "Partner", "Dependents", "Churn"]
    return A.value_counts(subscribers(spark, data_dir).select(*cols), cols)


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn shares within each contract type, as row percentages."""
    return A.crosstab_percent(subscribers(spark, data_dir).select("Contract", "Churn"), "Contract", "Churn")


def churn_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn shares within each payment method, as row percentages."""
    return A.crosstab_percent(subscribers(spark, data_dir).select("PaymentMethod", "Churn"),
                              "PaymentMethod", "Churn")


def service_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of every level of each service and billing option (labels Yes/No only)."""
    df = subscribers(spark, data_dir).where(F.col("Churn").isin("Yes", "No"))
    return A.level_rates(df, S.SERVICE_COLUMNS, label_strict("Churn"))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among tenure, charges, SeniorCitizen and the churn flag."""
    df = (subscribers(spark, data_dir)
          .select("tenure", "MonthlyCharges", "SeniorCitizen",
                  coerce_number("TotalCharges").alias("TotalCharges"),
                  label_strict("Churn").alias("ChurnFlag"))
          .dropna(subset=["tenure", "MonthlyCharges", "SeniorCitizen", "TotalCharges", "ChurnFlag"]))
    return A.pearson_pairs(df, ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen", "ChurnFlag"])


# --- quantiles -----------------------------------------------------------------------

def _charge_values(df: DataFrame) -> DataFrame:
    """(column_name, value) rows for tenure, MonthlyCharges and numeric TotalCharges."""
    return df.select(F.explode(F.array(
        F.struct(F.lit("tenure").alias("column_name"), F.col("tenure").cast("double").alias("v")),
        F.struct(F.lit("MonthlyCharges").alias("column_name"), F.col("MonthlyCharges").cast("double").alias("v")),
        F.struct(F.lit("TotalCharges").alias("column_name"), coerce_number("TotalCharges").alias("v")),
    )).alias("s")).select("s.column_name", "s.v")


def _per_variable(spark: SparkSession, res: DataFrame, qs) -> DataFrame:
    grid = spark.createDataFrame([(c, float(q)) for c in ("tenure", "MonthlyCharges", "TotalCharges") for q in qs],
                                 "column_name string, q double")
    return grid.join(res.select("column_name", "q", "value"), ["column_name", "q"], "left")


def charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of tenure, MonthlyCharges and numeric TotalCharges."""
    qs = [0.25, 0.5, 0.75]
    res = exact_quantiles(_charge_values(subscribers(spark, data_dir)), "v", qs, by=["column_name"])
    return _per_variable(spark, res, qs)


def approx_charge_quantiles(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Sketch-based quantiles (rank error at most ``rank_error`` * n) for very large tables."""
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    res = approx_quantiles(_charge_values(subscribers(spark, data_dir)), "v", qs, by=["column_name"],
                           rank_error=rank_error)
    return _per_variable(spark, res, qs)


# --- quality -------------------------------------------------------------------------

def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, name, type and non-null count."""
    return Q.profile_columns(subscribers(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts."""
    return Q.table_shape(subscribers(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, before and after TotalCharges becomes a number."""
    return Q.missing_counts(subscribers(spark, data_dir), {"TotalCharges": coerce_number("TotalCharges")})


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies over all 21 columns."""
    return Q.duplicate_count(subscribers(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each fully repeated row."""
    return C.drop_duplicate_rows(subscribers(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by customerID, then the other columns (nulls first).

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each partition keeps its
    own n best rows and only those are merged.
    """
    df = subscribers(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in S.SUBSCRIBER_COLUMNS]
    top = df.orderBy(*order).limit(n)
    w = Window.partitionBy().orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), *S.SUBSCRIBER_COLUMNS)


def validate_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns present and Yes/No labels among rows with a numeric total."""
    df = subscribers(spark, data_dir)
    row_filter = is_number("TotalCharges") if "TotalCharges" in df.columns else None
    return Q.validate_table(df, ["Churn", "TotalCharges", "MonthlyCharges"], "Churn", ("Yes", "No"), row_filter)


def quarantine_reason(total_ok, label_ok):
    return (F.when(~total_ok & ~label_ok, F.lit("both"))
             .when(~total_ok, F.lit("total_charges"))
             .when(~label_ok, F.lit("label")))


def split_quarantine(spark: SparkSession, df: DataFrame, reason, out_dir: str | None = None,
                     prepared: dict | None = None):
    """Write clean and quarantined rows and reconcile their counts.

    Each is a Parquet table of its own under the shared work folder, so that rows are
    written as they are read: one write for both would first sort them. Clean rows are
    stored with the columns of ``prepared``, which later steps then need not compute again.
    Returns ``(clean, quarantine)`` read back from what was written.
    """
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    tagged = df.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason").withColumns(prepared or {})
    for name, rows in (("clean", clean),
                       ("quarantine", tagged.where(F.col("reason").isNotNull()))):
        rows.write.mode("error").parquet(f"{out_dir}/{name}")
    clean, quarantine = (spark.read.parquet(f"{out_dir}/{name}") for name in ("clean", "quarantine"))
    n_in = df.count()
    n_out = clean.count() + quarantine.count()
    if n_in != n_out:
        raise RuntimeError(f"quarantine split lost rows: {n_in} in, {n_out} written")
    return clean, quarantine


def quarantine_invalid_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows unusable for scoring (non-numeric total or a label other than Yes/No), with reason."""
    df = subscribers(spark, data_dir)
    reason = quarantine_reason(is_number("TotalCharges"), F.coalesce(F.col("Churn").isin("Yes", "No"), F.lit(False)))
    _, quarantine = split_quarantine(spark, df, reason)
    return quarantine.select(*S.SUBSCRIBER_COLUMNS, "reason")


# --- row-level transforms ------------------------------------------------------------

def coerce_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """TotalCharges text next to its numeric value (null when not a plain decimal)."""
    return subscribers(spark, data_dir).select("customerID", "TotalCharges",
                                               coerce_number("TotalCharges").alias("total_charges"))


def impute_median_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric TotalCharges with nulls filled by the exact median."""
    df = subscribers(spark, data_dir).select("customerID", "TotalCharges")
    return impute_median_number(df, "TotalCharges", "total_charges")


def normalize_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict (exact Yes/No, else null) and lenient (lower-cased 'yes' or 0) churn labels."""
    return subscribers(spark, data_dir).select("customerID", "Churn",
                                               label_strict("Churn").alias("churn_strict"),
                                               label_lenient("Churn").alias("churn_lenient"))


def fill_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model's categorical columns with null as an explicit 'Unknown' level."""
    df = subscribers(spark, data_dir).select("customerID", *S.TUNED_CATEGORICAL)
    return fill_category(df, S.TUNED_CATEGORICAL, "Unknown")


def tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure band label and ordinal; 72 months or more, negative or null gets none."""
    return subscribers(spark, data_dir).select("customerID", "tenure",
                                               tenure_band("tenure").alias("tenure_group"),
                                               tenure_band_ordinal("tenure").alias("band_ordinal"))


# --- value -----------------------------------------------------------------------------

def overall_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide ARPU, churn rate and LTV index over rows with a numeric total."""
    return V.overall_ltv(_usable_for_value(subscribers(spark, data_dir)))


def segment_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn rate, ARPU and LTV per stored contract type."""
    return V.segment_ltv(_usable_for_value(subscribers(spark, data_dir)), "Contract")


def subscriber_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers still there after each month of tenure, per contract (Kaplan-Meier).

    A subscriber who has not left counts as at risk up to their tenure. Rows are counted
    per contract and tenure first; the windows only run over those counts.
    """
    counts = (subscribers(spark, data_dir).where("tenure is not null and Contract is not null and Churn in ('Yes', 'No')")
              .groupBy("Contract", "tenure")
              .agg(F.count("*").alias("n"), F.count_if(F.col("Churn") == "Yes").alias("churned")))
    by_tenure = Window.partitionBy("Contract").orderBy("tenure")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(
        by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing)).cast("bigint"))
    return at_risk.select("Contract", "tenure", "at_risk", "churned",
                          F.product(1 - F.col("churned") / F.col("at_risk")).over(by_tenure).alias("survival"))


def attach_segment_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row with the LTV of its contract segment."""
    kept = _usable_for_value(subscribers(spark, data_dir))
    stats = V.segment_ltv(kept, "Contract")
    out = V.attach_segment_value(kept, stats, "Contract", "ltv_estimated", "segment_LTV")
    return out.select("customerID", "Contract", "total_charges", "segment_LTV")


def high_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a numeric total flagged when in the top quartile (>= exact 0.75 quantile)."""
    kept = with_number(subscribers(spark, data_dir).select("customerID", "TotalCharges")).where(
        F.col("total_charges").isNotNull())
    flagged = V.with_threshold_flag(kept, "total_charges", 0.75, "is_high_value", threshold_col="threshold")
    return flagged.select("customerID", "total_charges", "threshold", "is_high_value")


# --- added segment views ---------------------------------------------------------------

def segment_ltv_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churn rate, ARPU and LTV per stored payment method (same rules as by contract)."""
    return V.segment_ltv(_usable_for_value(subscribers(spark, data_dir)), "PaymentMethod")


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure band over rows labelled exactly Yes or No; all four bands shown."""
    df = subscribers(spark, data_dir).where(F.col("Churn").isin("Yes", "No"))
    banded = df.select(tenure_band("tenure").alias("TenureGroup"), label_strict("Churn").alias("_y"))
    counts = (banded.where(F.col("TenureGroup").isNotNull()).groupBy("TenureGroup")
                    .agg(F.count(F.lit(1)).alias("customers"), F.sum("_y").alias("churned")))
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(TENURE_LABELS)], "TenureGroup string, band_ordinal int")
    return (bands.join(counts, "TenureGroup", "left")
                 .select("TenureGroup", "band_ordinal",
                         F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
                         F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned"),
                         F.try_divide(F.col("churned").cast("double"), F.col("customers").cast("double"))
                         .alias("churn_rate")))
