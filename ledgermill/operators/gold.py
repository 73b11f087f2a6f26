"""The six gold models, computed from the ledger. Each uses partial aggregation before it shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    expr,
    lag,
)

from ledgermill.functions.amounts import percentage, relative_change, total
from ledgermill.operators.outliers import exceeds_limit, outlier_limit
from ledgermill.rules import OUTLIER_STDDEVS
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    BUSINESS_AREA,
    COMPANY,
    COST_CENTER,
    SOURCE_FILE,
    MONTH,
    NO_COST_CENTER,
    PHASE,
    PROFIT_CENTER,
)


def budget_summary(ledger: DataFrame) -> DataFrame:
    """Compute the row count, total and mean amount by month, company, business area and phase."""
    aggregated = ledger.groupBy(MONTH, COMPANY, BUSINESS_AREA, PHASE).agg(
        count("*").alias("nb_lignes"), total(AMOUNT).alias("total_indicator_value")
    )
    return aggregated.withColumn(
        "avg_indicator_value", expr("total_indicator_value / nb_lignes")
    )


def compute_monthly_area_totals(ledger: DataFrame) -> DataFrame:
    """Compute ``total_value`` across all phases by month, company and business area."""
    return ledger.groupBy(MONTH, COMPANY, BUSINESS_AREA).agg(
        total(AMOUNT).alias("total_value")
    )


def with_variance(monthly_totals: DataFrame) -> DataFrame:
    """Add each monthly total's variance from the previous row for the same company and business area."""
    month_window = Window.partitionBy(COMPANY, BUSINESS_AREA).orderBy(MONTH)
    return monthly_totals.withColumn(
        "previous_month_value", lag("total_value").over(month_window)
    ).withColumns(
        {
            "variance_amount": expr("total_value - previous_month_value"),
            "variance_pct": relative_change("total_value", "previous_month_value"),
        }
    )


def month_over_month_variance(ledger: DataFrame) -> DataFrame:
    """Compute the change in each business area's monthly total since its previous month with data.

    ``variance_pct`` is a ratio: 0.25 means a 25% increase.
    """
    return with_variance(compute_monthly_area_totals(ledger))


def compute_account_totals(ledger: DataFrame) -> DataFrame:
    """Compute the signed total, absolute total and row count by account and company."""
    return ledger.groupBy(ACCOUNT, COMPANY).agg(
        total(AMOUNT).alias("total_value"),
        total(F.abs(AMOUNT)).alias("total_absolute_value"),
        count("*").alias("nb_lignes"),
    )


def top_accounts(ledger: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` account and company pairs by absolute total, including ties at the cutoff.

    The rank filter lets each task keep only its local top pairs, so the final ranking receives
    about ``top`` rows per task.
    """
    rank = F.rank().over(Window.orderBy(desc("total_absolute_value")))
    ranked = (
        compute_account_totals(ledger)
        .withColumn("rang", rank)
        .filter(col("rang") <= top)
    )
    return ranked.withColumn("rang", col("rang").cast("bigint"))


def profit_center_breakdown(ledger: DataFrame) -> DataFrame:
    """Compute each profit centre's monthly total and the percentage of its rows without a cost centre."""
    aggregated = ledger.groupBy(MONTH, COMPANY, PROFIT_CENTER).agg(
        count("*").alias("nb_lignes"),
        total(AMOUNT).alias("total_value"),
        count_if(col(COST_CENTER) == NO_COST_CENTER).alias("nb_lignes_ncc"),
    )
    return aggregated.withColumn(
        "pct_ncc", percentage("nb_lignes_ncc", "nb_lignes", decimals=1)
    )


def quality_kpi(bronze: DataFrame, ledger: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return a single row with each layer's row count, the reject rate and the deduplication rate.

    The deduplication rate is the share of bronze rows missing from the ledger for any reason.
    """
    row_counts = bronze.agg(count("*").alias("total_bronze")).withColumns(
        {
            "total_silver_valide": ledger.agg(count("*")).scalar(),
            "total_rejets": rejects.agg(count("*")).scalar(),
        }
    )
    return row_counts.withColumns(
        {
            "taux_rejet_pct": percentage("total_rejets", "total_bronze", decimals=2),
            "taux_deduplication_pct": percentage(
                expr("total_bronze - total_silver_valide"), "total_bronze", decimals=2
            ),
            "_computed_at": current_timestamp(),
        }
    )


def anomalies(ledger: DataFrame, deviations: float = OUTLIER_STDDEVS) -> DataFrame:
    """Return rows above the ledger's own outlier limit, which larger outliers masked at load time."""
    outliers = ledger.filter(exceeds_limit(outlier_limit(ledger, deviations)))
    return outliers.select(
        MONTH, COMPANY, COST_CENTER, PROFIT_CENTER, ACCOUNT, AMOUNT, SOURCE_FILE
    )
