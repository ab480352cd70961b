"""Each report equals an independent DuckDB statement of it, on regular and dirty tables."""

import os

import pytest

from compare import assert_same
from spendscope import jobs
from spendscope.plans import cashback, quality, reports, rfm, spend

CASES = [
    (jobs.trailing_spend, spend.TRAILING_SPEND_SQL),
    (jobs.spend_category, spend.SPEND_CATEGORY_SQL),
    (jobs.baseline_spend, cashback.BASELINE_SPEND_SQL),
    (jobs.rfm_metrics, rfm.RFM_METRICS_SQL),
    (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    (jobs.value_segments, rfm.VALUE_SEGMENTS_SQL),
    (jobs.heavy_spenders, rfm.HEAVY_SPENDERS_SQL),
    (jobs.cashback_cannibalization, cashback.CASHBACK_CANNIBALIZATION_SQL),
    (jobs.cashback_rate_scenarios, cashback.CASHBACK_RATE_SCENARIOS_SQL),
    (jobs.spend_distribution, cashback.SPEND_DISTRIBUTION_SQL),
    (jobs.portfolio_by_product, cashback.PORTFOLIO_BY_PRODUCT_SQL),
    (jobs.account_activity_by_cohort, reports.ACCOUNT_ACTIVITY_BY_COHORT_SQL),
    (jobs.account_history_lookup, reports.ACCOUNT_HISTORY_LOOKUP_SQL),
    (jobs.account_spend_trend, reports.ACCOUNT_SPEND_TREND_SQL),
    (jobs.age_band_spend, reports.AGE_BAND_SPEND_SQL),
    (jobs.lapsed_customers, reports.LAPSED_CUSTOMERS_SQL),
    (jobs.product_mix_by_segment, reports.PRODUCT_MIX_BY_SEGMENT_SQL),
    (jobs.credit_utilization, reports.CREDIT_UTILIZATION_SQL),
    (jobs.spend_deciles, reports.SPEND_DECILES_SQL),
    (jobs.multi_account_customers, reports.MULTI_ACCOUNT_CUSTOMERS_SQL),
    (jobs.chargeback_exposure, reports.CHARGEBACK_EXPOSURE_SQL),
    (jobs.resent_transactions, reports.RESENT_TRANSACTIONS_SQL),
    (jobs.geo_segments, reports.GEO_SEGMENTS_SQL),
    (jobs.rfm_segment_matrix, reports.RFM_SEGMENT_MATRIX_SQL),
    (jobs.monthly_category_spend, reports.MONTHLY_CATEGORY_SPEND_SQL),
    (jobs.merchant_status_mix, reports.MERCHANT_STATUS_MIX_SQL),
    (jobs.revenue_proxy_by_month, reports.REVENUE_PROXY_BY_MONTH_SQL),
    (jobs.top_customers_by_spend, reports.TOP_CUSTOMERS_BY_SPEND_SQL),
    (jobs.top_merchants_by_state, reports.TOP_MERCHANTS_BY_STATE_SQL),
    (jobs.customer_spend_profile, reports.CUSTOMER_SPEND_PROFILE_SQL),
    (jobs.location_region_spend, reports.LOCATION_REGION_SPEND_SQL),
    (jobs.product_code_drift, reports.PRODUCT_CODE_DRIFT_SQL),
    (jobs.timestamp_date_mismatch, reports.TIMESTAMP_DATE_MISMATCH_SQL),
    (jobs.txn_outside_account_life, reports.TXN_OUTSIDE_ACCOUNT_LIFE_SQL),
    (jobs.key_violations, quality.KEY_VIOLATIONS_SQL),
    (jobs.orphan_rows, quality.ORPHAN_ROWS_SQL),
    (jobs.validate_star_schema, quality.VALIDATE_STAR_SCHEMA_SQL),
    (jobs.quarantine_bad_transactions, quality.QUARANTINE_BAD_TRANSACTIONS_SQL),
    (jobs.dedupe_transactions, quality.DEDUPE_TRANSACTIONS_SQL),
    (jobs.reconcile_row_counts, quality.RECONCILE_ROW_COUNTS_SQL),
    (jobs.seed_products, quality.SEED_PRODUCTS_SQL),
    (jobs.merge_product_updates, quality.MERGE_PRODUCT_UPDATES_SQL),
    (jobs.account_row_number, quality.ACCOUNT_ROW_NUMBER_SQL),
    (jobs.newest_cycle_violations, quality.NEWEST_CYCLE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), path, sql)
