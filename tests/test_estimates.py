"""Validate sketches against exact counts, models against held-out rows, and masked amounts against the originals."""

import itertools
import json
import math
import re
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, make_date, when

from ledgermill.analysis import sketches
from ledgermill.analysis.extracts import mask_amounts, sample_monetary_units
from ledgermill.analysis.similar_files import find_similar_files
from ledgermill.learning.anomalies import score_anomalies
from ledgermill.learning.expected_amount import predict_amounts
from ledgermill.learning.phasing import cluster_phasing
from ledgermill.learning.revision_risk import score_revision_risk
from ledgermill.learning.trend import backtest_forecast
from ledgermill.queries import estimates, reports
from ledgermill.queries import sql_parts as sql
from ledgermill.queries.common import read_ledger, read_staged
from ledgermill.schema import (
    ACCOUNT,
    AMOUNT,
    BUDGET_LINE,
    BUSINESS_AREA,
    COMPANY,
    LEDGER_KEY,
    INGESTED_AT,
    MONTH,
    YEAR,
)
from ledgermill.sources.tables import AppendTable
from tests.builders import (
    bronze_row,
    day,
    make_ledger_df,
    make_ledger_row,
    make_baseline_rows,
    make_staged_df,
)
from tests.comparison import assert_same_rows, collect_records, run_sql, values


def _to_pandas(df):
    return df.toArrow().to_pandas()


def _run_exact_query(statement, data_dir):
    return run_sql(statement, data_dir).to_pandas()


def _perturb_amounts(df, condition):
    """Change the amounts of rows matching the condition, then repartition to change the row order."""
    perturbed_amount = when(expr(condition), col(AMOUNT) * 3 + 1).otherwise(col(AMOUNT))
    return df.withColumn(AMOUNT, perturbed_amount).repartition(5)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dirs, tables
):
    statement = """
        SELECT raw_company, list_sort(list(abs(raw_value))) AS sizes FROM budget_bronze
        WHERE raw_company IS NOT NULL AND isfinite(raw_value) GROUP BY ALL"""
    abs_amounts = (
        _run_exact_query(statement, data_dirs[tables]).set_index("raw_company").sizes
    )
    approx_pdf = _to_pandas(estimates.approx_amount_quantiles(spark, data_dirs[tables]))
    assert len(approx_pdf) == 4 * len(abs_amounts)
    for company, per_mille, row_count, quantile in approx_pdf.itertuples(index=False):
        min_rank = (per_mille - 1) * row_count // 1000
        max_rank = math.ceil((per_mille + 1) * row_count / 1000)
        assert (
            row_count == len(abs_amounts[company])
            and quantile in abs_amounts[company][max(min_rank - 1, 0) : max_rank]
        )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approx_distinct_key_counts_are_within_five_percent(spark, data_dirs, tables):
    statement = f"""
        SELECT t, count(*) FILTER (_ingested_at = t) AS nb_lignes,
               count(DISTINCT key) FILTER (_ingested_at = t) AS load_keys, count(DISTINCT key) AS cumulative_keys
        FROM (SELECT DISTINCT _ingested_at AS t FROM budget_bronze)
        LEFT JOIN (SELECT _ingested_at, ({sql.KEY}) AS key FROM {sql.COMPLETE_KEY_ROWS}) ON _ingested_at <= t
        GROUP BY t ORDER BY t"""
    exact_pdf = _run_exact_query(statement, data_dirs[tables])
    approx_pdf = _to_pandas(
        estimates.approx_distinct_keys(spark, data_dirs[tables]).orderBy(INGESTED_AT)
    )
    assert list(approx_pdf.nb_lignes) == list(exact_pdf.nb_lignes)
    for column in ("load_keys", "cumulative_keys"):
        assert list(approx_pdf[column]) == pytest.approx(
            list(exact_pdf[column]), rel=0.05
        )


def test_incremental_key_counts_need_only_sketches_of_earlier_loads(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/sketches", sketches.KEY_SKETCH_SCHEMA)
    sketches.sketch_new_loads(
        make_staged_df(spark, make_baseline_rows(30, load=1)), table
    )
    sketches_df = sketches.sketch_new_loads(
        make_staged_df(spark, [*make_baseline_rows(20, load=2), bronze_row(load=2)]),
        table,
    )
    growth = values(
        sketches.estimate_key_growth(sketches_df),
        INGESTED_AT,
        "load_keys",
        "cumulative_keys",
    )
    assert growth == [(day(1), 30, 30), (day(2), 21, 31)]


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_similar_files_match_exact_pairwise_jaccard_similarity(
    spark, data_dirs, tables
):
    files_pdf = _run_exact_query(
        f"SELECT _source_file, list(hash({sql.KEY})) FROM {sql.COMPLETE_KEY_ROWS} GROUP BY ALL",
        data_dirs[tables],
    )
    keys = {name: set(hashes) for name, hashes in files_pdf.itertuples(index=False)}
    pairs = itertools.combinations(sorted(keys), 2)
    jaccard = {
        (a, b): len(keys[a] & keys[b]) / len(keys[a] | keys[b]) for a, b in pairs
    }

    actual = values(
        estimates.approx_similar_files(spark, data_dirs[tables]),
        "file_a",
        "file_b",
        "overlap",
    )

    assert {pair for pair in jaccard if jaccard[pair] >= 0.9} <= {
        (a, b) for a, b, _ in actual
    }
    assert len({(a, b) for a, b, _ in actual}) == len(actual)
    assert all(
        jaccard[a, b] >= 0.7 and abs(jaccard[a, b] - overlap) <= 0.05
        for a, b, overlap in actual
    )


def test_similarity_is_accurate_for_files_exceeding_sketch_capacity(spark):
    account_ranges = {
        "a": range(9000),
        "copy": range(9000),
        "near": range(300, 9300),
        "far": range(4000, 13000),
    }
    rows = [
        bronze_row(None, file=name, account=str(i))
        for name in account_ranges
        for i in account_ranges[name]
    ]
    expected_overlap = pytest.approx(8700 / 9300, abs=0.03)
    actual = values(
        find_similar_files(make_staged_df(spark, rows)), "file_a", "file_b", "overlap"
    )
    assert actual == [
        ("a", "copy", 1.0),
        ("a", "near", expected_overlap),
        ("copy", "near", expected_overlap),
    ]


def test_forecast_beats_training_mean_without_data_leakage(spark, medium_dir):
    ledger_df = read_ledger(spark, medium_dir)
    series_key = [COMPANY, BUSINESS_AREA]
    statement = f"""
        SELECT {COMPANY}, {BUSINESS_AREA}, {MONTH}, sum({AMOUNT}) AS actual,
               avg(actual) FILTER (NOT held_out) OVER series AS training_mean
        FROM (SELECT *, {MONTH} > max({MONTH}) OVER () - INTERVAL 6 MONTHS AS held_out FROM budget_ledger)
        GROUP BY 1, 2, 3, held_out WINDOW series AS (PARTITION BY {COMPANY}, {BUSINESS_AREA})
        QUALIFY held_out AND count(*) FILTER (NOT held_out) OVER series >= 18"""
    exact_pdf = _run_exact_query(statement, medium_dir)
    forecast_df = backtest_forecast(ledger_df)
    joined_pdf = exact_pdf.merge(
        _to_pandas(forecast_df), "outer", on=[*series_key, MONTH]
    )

    assert len(joined_pdf) == len(exact_pdf) > 100 and np.allclose(
        joined_pdf.actual, joined_pdf.total_value
    )
    assert (joined_pdf.forecast_value - joined_pdf.actual).abs().median() <= 0.8 * (
        joined_pdf.training_mean - joined_pdf.actual
    ).abs().median()
    perturbed_df = backtest_forecast(
        _perturb_amounts(ledger_df, f"{MONTH} >= '{exact_pdf[MONTH].min()}'")
    )
    assert_same_rows(perturbed_df.drop("total_value"), forecast_df.drop("total_value"))


def test_forecast_is_robust_to_single_outlier_month(spark):
    months = [
        date(year, month, 1) for year in (2024, 2025, 2026) for month in range(1, 13)
    ]
    amounts = {month: 100.0 * month.month + 7 * month.year for month in months} | {
        date(2026, 4, 1): 1e12
    }
    forecast_df = backtest_forecast(
        make_ledger_df(
            spark, [make_ledger_row(amounts[month], month=month) for month in months]
        )
    )
    assert values(forecast_df, MONTH, "forecast_value") == [
        (month, amounts[month]) for month in months[-6:]
    ]


def test_predicted_amounts_beat_account_median_without_data_leakage(spark, medium_dir):
    ledger_df = read_ledger(spark, medium_dir)
    ledger_pdf = _run_exact_query(
        f"SELECT *, year({MONTH}) AS year FROM budget_ledger", medium_dir
    )
    latest_year = ledger_pdf.year.max()
    predictions_df = predict_amounts(ledger_df)
    predictions_pdf = _to_pandas(predictions_df)
    baseline = (
        predictions_pdf[ACCOUNT]
        .map(
            ledger_pdf[ledger_pdf.year < latest_year].groupby(ACCOUNT)[AMOUNT].median()
        )
        .fillna(0)
    )

    assert_same_rows(
        predictions_df.drop("expected_value"),
        ledger_df.where(F.year(MONTH) == latest_year).select(*LEDGER_KEY, AMOUNT),
    )
    assert (
        predictions_pdf.expected_value - predictions_pdf[AMOUNT]
    ).abs().median() <= 0.6 * (baseline - predictions_pdf[AMOUNT]).abs().median()
    perturbed_df = predict_amounts(
        _perturb_amounts(ledger_df, f"year({MONTH}) = {latest_year}")
    )
    assert_same_rows(perturbed_df.drop(AMOUNT), predictions_df.drop(AMOUNT))


def test_model_learns_yearly_doubling_despite_outlier_and_long_gap(spark):
    rows = [
        make_ledger_row(2.0 ** (year - 2015), month=date(year, month, 1))
        for year in range(2018, 2027)
        for month in range(1, 13)
        if month > 1 or year in (2018, 2026)
    ]
    rows[20][AMOUNT] *= 1000
    assert values(
        predict_amounts(make_ledger_df(spark, rows)), "expected_value"
    ) == pytest.approx([2048.0] * 12)


def test_prediction_for_new_budget_line_is_finite_with_large_negative_amount(spark):
    rows = [
        make_ledger_row(-1e12, month=date(2025, 1, 1)),
        make_ledger_row(cost_center="new"),
    ]
    (estimate,) = values(predict_amounts(make_ledger_df(spark, rows)), "expected_value")
    assert -1e12 <= estimate < 0


def test_revision_risk_beats_base_rate_without_data_leakage(spark, medium_dir):
    staged_df = read_staged(spark, medium_dir)
    cutoff = datetime(2026, 9, 1, tzinfo=UTC)
    statement = f"""
        SELECT {sql.KEY}, {INGESTED_AT}, {AMOUNT} <> lag({AMOUNT}) OVER (PARTITION BY {sql.KEY} ORDER BY {INGESTED_AT}) AS revised
        FROM {sql.deduplicate_per_load_sql(sql.VALID_ROWS)} QUALIFY revised IS NOT NULL"""
    base_rate = _run_exact_query(
        f"FROM ({statement}) WHERE {INGESTED_AT} < '{cutoff}'", medium_dir
    ).revised.mean()
    scored_df = score_revision_risk(staged_df, cutoff)
    scored_pdf = _to_pandas(scored_df)

    assert_same_rows(
        scored_df.drop("risk"),
        run_sql(f"FROM ({statement}) WHERE {INGESTED_AT} >= '{cutoff}'", medium_dir),
    )
    assert ((scored_pdf.risk - scored_pdf.revised) ** 2).mean() <= 0.95 * (
        (base_rate - scored_pdf.revised) ** 2
    ).mean()
    perturbed_df = score_revision_risk(
        _perturb_amounts(
            staged_df, f"{INGESTED_AT} = '{scored_pdf[INGESTED_AT].max()}'"
        ),
        cutoff,
    )
    assert_same_rows(perturbed_df.drop("revised"), scored_df.drop("revised"))


@pytest.mark.parametrize(
    "query, estimate",
    [
        (estimates.revision_risk_model, "risk"),
        (estimates.expected_amount_model, "expected_value"),
        (estimates.phasing_profile_clusters, "distance"),
        (estimates.learned_anomaly_scores, "anomaly_score"),
    ],
)
def test_models_return_finite_estimates_on_edge_case_data(
    spark, awkward_dir, query, estimate
):
    actual = _to_pandas(query(spark, awkward_dir))[estimate]
    assert len(actual) > 0 and np.isfinite(actual).all()


def test_clusters_are_converged_compact_and_deterministic(spark, medium_dir):
    ledger_df = read_ledger(spark, medium_dir)
    statement = f"""
        SELECT {sql.LINE}, year({MONTH}) AS {YEAR}, list(abs({AMOUNT}) ORDER BY {MONTH}) AS sizes
        FROM budget_ledger GROUP BY ALL HAVING count(*) = 12 AND max(abs({AMOUNT})) > 0"""
    exact_pdf = _run_exact_query(statement, medium_dir)
    clustered_df = cluster_phasing(ledger_df)
    joined_pdf = exact_pdf.merge(
        _to_pandas(clustered_df), "outer", on=[*BUDGET_LINE, YEAR]
    )
    profiles = np.stack(
        [abs_amounts / abs_amounts.sum() for abs_amounts in joined_pdf.sizes]
    )
    labels, assignments = np.unique(joined_pdf.cluster_id, return_inverse=True)
    centroids = np.stack(
        [profiles[joined_pdf.cluster_id == label].mean(axis=0) for label in labels]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert len(joined_pdf) == len(exact_pdf) and set(labels) <= set(range(6))
    assert np.allclose(
        joined_pdf.distance, distances[np.arange(len(joined_pdf)), assignments]
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (joined_pdf.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(cluster_phasing(ledger_df.repartition(5)), clustered_df)


def test_rare_phasing_profile_forms_separate_cluster(spark):
    line_id = expr("id div 12")
    month = expr("int(id % 12 + 1)")
    ledger_df = spark.range(41_004 * 12).select(
        make_date(lit(2026), month, lit(1)).alias(MONTH),
        *[line_id.cast("string").alias(name) for name in BUDGET_LINE],
        when((line_id < 4) & (month < 12), 0.0).otherwise(line_id + 0.1).alias(AMOUNT),
    )
    clusters_df = (
        cluster_phasing(ledger_df)
        .groupBy("cluster_id")
        .agg(count("*").alias("rows"), F.max("distance"))
    )
    assert values(clusters_df.where("`max(distance)` < 1e-9"), "rows") == [4, 41_000]


def test_each_injected_anomaly_scores_highest_for_its_type(spark):
    def make_year_rows(cost_center, factor=1.0, june_factor=1.0, **codes):
        amounts = {
            month: factor * month * (june_factor if month == 6 else 1.0)
            for month in range(1, 13)
        }
        return [
            make_ledger_row(
                amounts[month],
                month=date(2026, month, 1),
                cost_center=cost_center,
                **codes,
            )
            for month in amounts
        ]

    rows = [row for i in range(80) for row in make_year_rows(f"usual{i}", 1 + i / 100)]
    rows += (
        make_year_rows("codes", company="stray")
        + make_year_rows("amount", 1e4)
        + make_year_rows("season", june_factor=30.0)
    )
    rows += make_year_rows("revision") + make_year_rows("idle", 0.0)
    staged_df = make_staged_df(
        spark,
        [
            bronze_row(900.0, cost_center="revision"),
            bronze_row(math.nan, cost_center="idle"),
        ],
    )

    scored_rows = collect_records(
        score_anomalies(make_ledger_df(spark, rows), staged_df)
    )

    assert len(scored_rows) == len(rows)
    for anomaly_type in ("codes", "amount", "season", "revision"):
        top_row = max(scored_rows, key=lambda row: row[f"{anomaly_type}_score"])
        assert top_row["cost_center_key"] == top_row["main_reason"] == anomaly_type


def test_masking_factors_are_uniform_and_depend_only_on_key_and_secret(
    spark, medium_dir, configure
):
    ledger_df = read_ledger(spark, medium_dir)
    # These secrets are dummy test values.
    configure(reports.MASKING_SECRET_SETTING, "one")
    masked_df = reports.masked_ledger_copy(spark, medium_dir)
    joined_pdf = _to_pandas(
        ledger_df.join(masked_df, list(LEDGER_KEY)).select(AMOUNT, "masked_value")
    )
    factors = (joined_pdf.masked_value / joined_pdf[AMOUNT]).dropna()
    bin_counts = np.histogram(factors, bins=5, range=(0.95, 1.05))[0]

    assert AMOUNT not in masked_df.columns and len(joined_pdf) == ledger_df.count()
    assert (joined_pdf.masked_value[joined_pdf[AMOUNT] == 0] == 0).all()
    assert bin_counts.sum() == len(factors) and list(
        bin_counts / len(factors)
    ) == pytest.approx([0.2] * 5, abs=0.02)
    is_january = f"month({MONTH}) = 1"
    assert_same_rows(
        mask_amounts(ledger_df.where(is_january), "one"), masked_df.where(is_january)
    )
    assert (
        mask_amounts(ledger_df, "other")
        .where("masked_value <> 0")
        .intersect(masked_df)
        .count()
        == 0
    )


def test_default_masking_secret_is_persisted_and_not_exposed_in_query_plans(
    spark, awkward_dir, capsys
):
    first_df, second_df = (
        reports.masked_ledger_copy(spark, awkward_dir) for _ in range(2)
    )
    assert_same_rows(first_df, second_df)
    secret_dir = Path(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"), "_ledgermill"
    )
    secret = json.loads((secret_dir / "masking_secret.json").read_text())
    assert len(secret) == 64 and secret_dir.stat().st_mode & 0o077 == 0

    masked_df = mask_amounts(read_ledger(spark, awkward_dir), secret)
    assert_same_rows(masked_df, first_df)
    for mode in ("extended", "formatted", "codegen"):
        masked_df.explain(mode)
    assert not re.search("[0-9a-f]{32}", capsys.readouterr().out)


def test_monetary_unit_sampling_is_exact_beyond_bigint_range(spark):
    rows = [
        make_ledger_row(amount, account=name)
        for name, amount in (("a", 1e20), ("b", 0.5), ("c", -1e20), ("d", 0.0))
    ]
    assert values(
        sample_monetary_units(make_ledger_df(spark, rows)), ACCOUNT, "hits"
    ) == [("a", 12), ("b", 1), ("c", 12)]
