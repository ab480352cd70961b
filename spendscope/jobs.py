"""Entry points: each job reads the star from a folder of Parquet tables and returns a DataFrame.

Every function takes ``(spark, folder)`` plus keyword parameters with the
documented defaults. Jobs that write (layouts, CSV, loads) write under a fresh
folder inside the session's shared checkpoint folder and return what they read
back, so the caller can check the written data itself.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans import (
    cashback,
    cleaning,
    cycles,
    deliveries,
    dimensions,
    fraud,
    generate,
    intervals,
    lapse,
    load,
    masking,
    models,
    offers,
    portfolio,
    quality,
    reports,
    rfm,
    sketches,
    warehouse,
)
from spendscope.plans.spend import Spend, spend_category_labels
from spendscope.plans.spend import trailing_spend as _trailing_spend
from spendscope.operators import layout
from spendscope.operators.joins import frequent_keys
from spendscope.schema import ACCOUNTS, CUSTOMERS, DEFAULT_AS_OF, DEFAULT_RATE, FACT, SEED_PRODUCTS, TEXT_LENGTHS
from spendscope.session import materialize, run_dir
from spendscope.sources import csv_io
from spendscope.sources.csv_lines import parse_lines, sorted_by_file
from spendscope.sources.tables import Star, products_from_rows, read_table, table_path


def _spend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, months: int = 12) -> Spend:
    star = Star.read(spark, folder)
    return Spend(star.fact, star.accounts, star.customers, as_of=as_of, months=months)


# --- spend base and RFM ---------------------------------------------------------------


def trailing_spend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Approved spend rows of the trailing window, tied to account and customer."""
    return _trailing_spend(_spend(spark, folder, as_of, months))


def spend_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct transaction labelled shopping, travel or other."""
    return spend_category_labels(Star.read(spark, folder).fact)


def baseline_spend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Baseline spend, transactions and customers of shopping and travel."""
    return cashback.baseline_spend(_spend(spark, folder, as_of))


def rfm_metrics(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with spend."""
    spend = _spend(spark, folder, as_of)
    m = rfm.rfm_metrics(rfm.account_category_base(spend), as_of)
    return m.select("customer_id", "last_trnx_date", "recency_days", "frequency", "monetary")


def rfm_scores(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """1-5 scores on recency, frequency and monetary value, ties sharing a score."""
    spend = _spend(spark, folder, as_of)
    s = rfm.rfm_scores(rfm.rfm_metrics(rfm.account_category_base(spend), as_of))
    return s.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def value_segments(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every customer labelled high, low or inactive."""
    spend = _spend(spark, folder, as_of)
    s = rfm.rfm_scores(rfm.rfm_metrics(rfm.account_category_base(spend), as_of))
    return rfm.value_segments(spend.customers, s)


def heavy_spenders(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers with eligible spend, flagged when in the top fifth."""
    spend = _spend(spark, folder, as_of)
    return rfm.heavy_spenders(rfm.eligible_by_customer(rfm.account_category_base(spend)))


def cashback_cannibalization(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, rate: str = DEFAULT_RATE
) -> DataFrame:
    """The flagship report: baseline, cost and cannibalized revenue per segment and category."""
    return cashback.cannibalization(cashback.Portfolio(_spend(spark, folder, as_of)), rate)


def cashback_rate_scenarios(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The cannibalization at rates 1, 2, 3 and 5 percent per eligible category."""
    return cashback.rate_scenarios(cashback.Portfolio(_spend(spark, folder, as_of)))


def spend_distribution(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How each category's spend splits between value segments."""
    return cashback.spend_distribution(cashback.Portfolio(_spend(spark, folder, as_of)))


def portfolio_by_product(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, rate: str = DEFAULT_RATE
) -> DataFrame:
    """Per card product: eligible spend, rewards paid, cannibalized amount and revenue share."""
    star = Star.read(spark, folder)
    spend = Spend(star.fact, star.accounts, star.customers, as_of=as_of)
    return cashback.portfolio_by_product(cashback.Portfolio(spend), star.products, rate)


def cannibalization_intervals(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, rate: str = DEFAULT_RATE, seed: str = "intervals"
) -> DataFrame:
    """The amounts of the cannibalization report, each with a 95% interval."""
    return intervals.cannibalization_intervals(cashback.Portfolio(_spend(spark, folder, as_of)), rate, seed)


# --- planning an offer, screening for fraud ---------------------------------------------


def merchant_affinity(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merchant codes that the same customers buy from, and how much more often than by chance."""
    return offers.merchant_affinity(_spend(spark, folder, as_of))


def offer_test_groups(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, seed: str = "offer") -> DataFrame:
    """All customers split at random into an offer and a control group of equal value."""
    spend = _spend(spark, folder, as_of)
    base = rfm.account_category_base(spend)
    segments = rfm.value_segments(spend.customers, rfm.rfm_scores(rfm.rfm_metrics(base, as_of)))
    return offers.offer_test_groups(segments, rfm.heavy_spenders(rfm.eligible_by_customer(base)), seed)


def spend_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's spend grew with every load cycle that brought rows for it."""
    return offers.spend_restatements(_spend(spark, folder))


def card_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions to review: location jumps, repeated charges and rapid series."""
    return fraud.card_fraud_alerts(Star.read(spark, folder).fact)


# --- portfolio reports -----------------------------------------------------------------


def _portfolio(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> cashback.Portfolio:
    return cashback.Portfolio(_spend(spark, folder, as_of))


def account_activity_by_cohort(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active share of each account-opening cohort per month of the window."""
    return reports.account_activity_by_cohort(_spend(spark, folder, as_of))


def account_history_lookup(spark: SparkSession, folder: str, account_id: str | None = None) -> DataFrame:
    """One account's history with a running amount (default: the busiest account)."""
    return reports.account_history(Star.read(spark, folder).fact, account_id)


def account_spend_trend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly spend per account with change and running total."""
    return reports.account_spend_trend(_spend(spark, folder, as_of))


def age_band_spend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, active customers and spend by age band and marital status."""
    return reports.age_band_spend(_spend(spark, folder, as_of))


def lapsed_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, gap_days: int = 90) -> DataFrame:
    """Customers without spend in the last ``gap_days`` days."""
    return reports.lapsed_customers(_spend(spark, folder, as_of), gap_days)


def product_mix_by_segment(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, accounts and spend per value segment and product."""
    return reports.product_mix_by_segment(_portfolio(spark, folder, as_of))


def credit_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Latest balance of each account against its product's credit line."""
    star = Star.read(spark, folder)
    return reports.credit_utilization(star.fact, star.accounts, star.products)


def spend_deciles(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers and spend share per monetary decile."""
    return reports.spend_deciles(_portfolio(spark, folder, as_of))


def multi_account_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers with two or more accounts, product variety and spend."""
    return reports.multi_account_customers(_spend(spark, folder, as_of))


def chargeback_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Chargebacks against approved spend per product and month."""
    return reports.chargeback_exposure(_spend(spark, folder))


def segment_migration(
    spark: SparkSession, folder: str, before: str = "2025-07-24", after: str = DEFAULT_AS_OF
) -> DataFrame:
    """Customer moves between value segments from one half-year to the next."""
    return reports.segment_migration(_spend(spark, folder, after), before)


def resent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids that arrive under several row ids."""
    return reports.resent_transactions(Star.read(spark, folder).fact)


def geo_segments(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers and spend per segment by country, state and city with subtotals."""
    return reports.geo_segments(_portfolio(spark, folder, as_of))


def rfm_segment_matrix(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers and spend per (R, F, M) score cell."""
    return reports.rfm_segment_matrix(_portfolio(spark, folder, as_of))


def monthly_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Approved spend per calendar month and category over the whole date span."""
    return reports.monthly_category_spend(_spend(spark, folder))


def merchant_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, amounts and shares per merchant code and status."""
    return reports.merchant_status_mix(Star.read(spark, folder).fact)


def revenue_proxy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fee and interest revenue proxy with credits."""
    return reports.revenue_proxy_by_month(_spend(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, n: int = 100) -> DataFrame:
    """The n customers with the largest window spend."""
    return reports.top_customers_by_spend(_portfolio(spark, folder, as_of), n)


def top_merchants_by_state(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """The top k merchant codes by spend in each customer state."""
    return reports.top_merchants_by_state(_spend(spark, folder, as_of), k)


def customer_spend_profile(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One profile row per customer."""
    return reports.customer_spend_profile(_portfolio(spark, folder, as_of))


def location_region_spend(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Window spend by transaction ZIP region and category."""
    return reports.location_region_spend(_spend(spark, folder, as_of))


def product_code_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How often a transaction's product code disagrees with its account's."""
    star = Star.read(spark, folder)
    return reports.product_code_drift(star.fact, star.accounts)


def timestamp_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose timestamp lies on another day than their date."""
    return reports.timestamp_date_mismatch(Star.read(spark, folder).fact)


def txn_outside_account_life(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions dated outside their account's open period."""
    star = Star.read(spark, folder)
    return reports.txn_outside_account_life(star.fact, star.accounts)


# --- integrity, quality and merges ------------------------------------------------------


def _tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


STAR = ("dim_products", "dim_customers", "dim_accounts", "fact_transactions")
ALL_TABLES = ("dim_products", "product_updates", "dim_customers", "dim_accounts", "fact_transactions", "fact_csv_lines")


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values breaking the primary keys or the unique account number."""
    return quality.star_key_violations(_tables(spark, folder, STAR))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose foreign key has no parent, for the star's four foreign keys."""
    return quality.star_orphan_rows(_tables(spark, folder, STAR))


def newest_cycle_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key faults of the newest load cycle, its ids compared with all earlier cycles through a key index."""
    star = _tables(spark, folder, STAR)
    return quality.newest_cycle_violations(star["fact_transactions"], star["dim_accounts"], star["dim_products"])


def validate_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts per check and table; failing rows go to a quarantine table."""
    out = run_dir(spark, "validate_star_schema")
    return quality.validate_star_schema(spark, _tables(spark, folder, STAR), f"{out}/quarantine")


def quarantine_bad_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Split the fact into clean and quarantined rows; return the quarantined ids and reasons."""
    star = Star.read(spark, folder)
    out = run_dir(spark, "quarantine_bad_transactions")
    return quality.quarantine_bad_transactions(star.fact, star.accounts, star.products, f"{out}/fact_checked")


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact with one row per id and return it."""
    out = run_dir(spark, "dedupe_transactions")
    return quality.dedupe_transactions(read_table(spark, folder, "fact_transactions"), f"{out}/fact_transactions")


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and distinct first-column values of every table."""
    return quality.reconcile_row_counts(_tables(spark, folder, ALL_TABLES))


def create_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the star as typed tables in a fresh namespace and append the given tables
    to them by column name, parents first; per table, rows appended, held back and stored."""
    out = run_dir(spark, "create_star_schema")
    namespace = "spendscope_" + out.rsplit("-", 1)[-1]
    return warehouse.load_star(spark, _tables(spark, folder, STAR), namespace, out)


def _staged_products(spark: SparkSession, folder: str, out: str) -> str:
    target = f"{out}/dim_products"
    read_table(spark, folder, "dim_products").write.parquet(target)
    return target


def seed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the four literal card products where their codes are absent (reruns are safe)."""
    out = run_dir(spark, "seed_products")
    target = _staged_products(spark, folder, out)
    seeds = products_from_rows(spark, SEED_PRODUCTS)
    return quality.merge_products(spark, target, seeds, None, f"{out}/staging")


def merge_product_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the product update batch into the product table: new codes only."""
    out = run_dir(spark, "merge_product_updates")
    target = _staged_products(spark, folder, out)
    batch = read_table(spark, folder, "product_updates")
    return quality.merge_products(
        spark, target, batch, "update_seq", f"{out}/staging", rejected=f"{out}/rejected_updates"
    )


def account_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Every account numbered 1..N in account id order."""
    return quality.account_row_number(read_table(spark, folder, "dim_accounts"))


# --- CSV chunk load ---------------------------------------------------------------------


def conform_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and first failing rule of every received CSV data line; rejects are quarantined."""
    out = run_dir(spark, "conform_csv_lines")
    checked = load.conform_csv_lines(read_table(spark, folder, "fact_csv_lines"))
    checked.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return checked


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New ids for valid loaded lines without one, continuing the fact's sequence."""
    return load.assign_surrogate_ids(
        read_table(spark, folder, "fact_csv_lines"), read_table(spark, folder, "fact_transactions")
    )


def _loaded_fact(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, str]:
    """Copy the fact into a fresh target, load the CSV lines into it; return (report, target)."""
    out = run_dir(spark, job)
    fact = read_table(spark, folder, "fact_transactions")
    target = f"{out}/fact_transactions"
    fact.write.parquet(target)
    report = load.bulk_load(
        spark,
        read_table(spark, folder, "fact_csv_lines"),
        fact,
        target,
        staging=f"{out}/load_plan",
        quarantine=f"{out}/quarantine",
    )
    return report, target


def bulk_load_csv_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the received CSV chunks into a copy of the fact; per-file counts."""
    report, _ = _loaded_fact(spark, folder, "bulk_load_csv_chunks")
    return report


def upsert_loaded_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the CSV load: given rows plus each new loaded row once."""
    _, target = _loaded_fact(spark, folder, "upsert_loaded_transactions")
    return spark.read.schema(FACT).parquet(target)


def load_into_named_table(spark: SparkSession, folder: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Load every received CSV file as a delivery of its own into the fact table ``table``; the load log.

    The table starts from the given fact and lasts: repeat the call with the same name and only new files are
    loaded. ``location`` is where its loads are written. Without a name, a table of its own is made for this run.
    """
    location = location or run_dir(spark, "load_into_named_table")
    table = table or "fact_transactions_" + location.rsplit("-", 1)[-1]
    fact = deliveries.fact_table(spark, table, location, table_path(folder, "fact_transactions"))
    lines = sorted_by_file(read_table(spark, folder, "fact_csv_lines"))
    parsed = materialize(parse_lines(lines))
    for name in sorted(r.file_name for r in lines.select("file_name").distinct().collect()):
        one = F.col("file_name") == name
        deliveries.load_files(fact, lines.where(one), parsed.where(one))
    deliveries.load_files(fact, lines, parsed)
    return deliveries.load_log(fact)


# --- CSV export and layouts -------------------------------------------------------------


def export_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole fact as a headed CSV directory and return it read back."""
    out = run_dir(spark, "export_fact_csv")
    csv_io.write_csv(read_table(spark, folder, "fact_transactions"), f"{out}/fact_csv")
    return csv_io.read_csv(spark, f"{out}/fact_csv", FACT)


def split_fact_csv(spark: SparkSession, folder: str, max_rows: int = csv_io.CHUNK_ROWS) -> DataFrame:
    """Rewrite the fact as headed CSV files of at most ``max_rows`` rows; per-file summary."""
    out = run_dir(spark, "split_fact_csv")
    csv_io.write_csv(read_table(spark, folder, "fact_transactions"), f"{out}/chunks", max_rows=max_rows)
    return csv_io.file_summary(spark, f"{out}/chunks", FACT)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write customers as headed CSV and read them back with the declared schema."""
    out = run_dir(spark, "csv_round_trip")
    csv_io.write_csv(read_table(spark, folder, "dim_customers"), f"{out}/customers_csv")
    return csv_io.read_csv(spark, f"{out}/customers_csv", CUSTOMERS)


def reload_exported_fact(spark: SparkSession, folder: str, max_rows: int = csv_io.CHUNK_ROWS) -> DataFrame:
    """Export the fact as headed CSV chunks, load them back into a typed fact table and
    reconcile: row counts, rows held back, and whether the export read back exactly."""
    out = run_dir(spark, "reload_exported_fact")
    fact = read_table(spark, folder, "fact_transactions")
    csv_io.write_csv(fact, f"{out}/fact_csv", max_rows=max_rows)
    names = warehouse.create_star_tables(spark, "spendscope_" + out.rsplit("-", 1)[-1], f"{out}/warehouse")
    target = names["fact_transactions"]
    lengths = TEXT_LENGTHS["fact_transactions"]
    staged = warehouse.append_by_name(spark, csv_io.read_csv(spark, f"{out}/fact_csv", FACT), target, lengths, f"{out}/staging")
    return warehouse.reconcile_reload(fact, staged, spark.table(target))


def layout_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by month; rows per written partition."""
    out = run_dir(spark, "layout_by_month")
    layout.write_by_month(read_table(spark, folder, "fact_transactions"), f"{out}/fact_by_month")
    written = spark.read.parquet(f"{out}/fact_by_month")
    return written.groupBy("trnx_month").agg(F.count(F.lit(1)).alias("row_count"))


def layout_bucketed(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Bucket fact and accounts by account; count distinct ids per account through a
    join that moves no data, with the most frequent accounts counted on all tasks."""
    out = run_dir(spark, "layout_bucketed")
    fact_t = layout.write_bucketed(
        read_table(spark, folder, "fact_transactions"), f"{out}/fact", "account_id", buckets, ["account_id", "trnx_date"]
    )
    acct_t = layout.write_bucketed(read_table(spark, folder, "dim_accounts"), f"{out}/accounts", "account_id", buckets)
    fact = spark.table(fact_t)
    # Accounts with more than a task's share of the rows (fewer than there are tasks) are
    # counted outside the bucketed join so that no bucket task carries a hot account.
    hot = [r.account_id for r in frequent_keys(fact.select("account_id"), "account_id").collect()]
    return reports.transactions_per_account(fact, spark.table(acct_t), hot=hot, spread=spark.read.parquet(f"{out}/fact"))


def layout_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the fact by product and ZIP and customers by geography; rows per product."""
    out = run_dir(spark, "layout_clustered")
    layout.write_clustered(
        read_table(spark, folder, "fact_transactions"), f"{out}/fact", ["product_code", "location_zipcode"], "id"
    )
    layout.write_clustered(
        read_table(spark, folder, "dim_customers"), f"{out}/customers", ["country", "state", "city"], "customer_id"
    )
    written = spark.read.parquet(f"{out}/fact")
    return written.groupBy("product_code").agg(F.count(F.lit(1)).alias("row_count"))


def layout_interleaved(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact so that a filter on product alone or on ZIP alone skips most files; the value ranges of each file."""
    out = run_dir(spark, "layout_interleaved")
    cols = ["product_code", "location_zipcode"]
    layout.write_interleaved(read_table(spark, folder, "fact_transactions"), f"{out}/fact", cols, "id")
    return layout.file_ranges(spark.read.parquet(f"{out}/fact"), cols)


# --- generation ---------------------------------------------------------------------------


def generate_transactions_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 1: 5 to 15 synthetic transactions per account with burst-clustered dates."""
    star = Star.read(spark, folder)
    return generate.transactions_per_account(star.accounts, star.customers)


def generate_transactions_fixed(spark: SparkSession, folder: str, rows: int = 800_000, stride: int = 17) -> DataFrame:
    """Pass 2: exactly ``rows`` synthetic transactions dealt over all accounts by a stride key."""
    star = Star.read(spark, folder)
    return generate.transactions_fixed(star.accounts, star.customers, rows, stride)


def populate_fact_transactions(spark: SparkSession, folder: str, rows: int = 800_000) -> DataFrame:
    """Both passes with ids, checks and the month layout, written to a fresh fact table."""
    star = Star.read(spark, folder)
    out = run_dir(spark, "populate_fact_transactions")
    return generate.populate_fact(
        spark, star.accounts, star.customers, star.products, f"{out}/fact_transactions", f"{out}/quarantine", rows=rows
    )


def generate_portfolio(
    spark: SparkSession,
    folder: str,
    customers: int = 30_000,
    rows: int = 800_000,
    seed: str = generate.SEED,
    now: str = "2026-01-24 00:00:00",
    target: str | None = None,
) -> DataFrame:
    """A complete synthetic portfolio in a chosen size, its four tables published together; one row per account."""
    target = target or run_dir(spark, "generate_portfolio")
    made = portfolio.write_portfolio(spark, read_table(spark, folder, "dim_products"), target, customers, rows, seed, now)
    return portfolio.portfolio_accounts(spark, made, rows)


# --- load cycles ---------------------------------------------------------------------------


def publish_load_cycles(spark: SparkSession, folder: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Check each load cycle against what is already published and publish it whole or not at all; one row per cycle.

    With the same ``table`` and ``location``, a later call handles new cycles only.
    """
    star = Star.read(spark, folder)
    location = location or run_dir(spark, "publish_load_cycles")
    table = table or "published_" + location.rsplit("-", 1)[-1]
    return cycles.publish_cycles(spark, table, location, star.fact, star.accounts, star.products)


def refresh_baseline_spend(spark: SparkSession, folder: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """The baseline spend report after every load cycle, each edition from the new rows and kept sums.

    With the same ``table`` and ``location``, a later call handles new cycles only.
    """
    star = Star.read(spark, folder)
    location = location or run_dir(spark, "refresh_baseline_spend")
    table = table or "baseline_" + location.rsplit("-", 1)[-1]
    return cycles.refresh_baseline(spark, table, location, star.fact, star.accounts, star.customers)


# --- sharing ---------------------------------------------------------------------------------


def share_masked_portfolio(spark: SparkSession, folder: str, key: str | None = None, target: str | None = None) -> DataFrame:
    """Write masked copies of all four tables; one row per transaction of the copy, joined to its owner by token.

    Tokens depend on the secret ``key``, which is written nowhere. Without one, this run makes its own and forgets it.
    """
    star, key = Star.read(spark, folder), key or secrets.token_hex(32)
    target = target or run_dir(spark, "share_masked_portfolio")
    for name, table in (("dim_products", star.products), ("dim_customers", star.customers), ("dim_accounts", star.accounts), ("fact_transactions", star.fact)):
        masking.masked(table, key).write.parquet(table_path(target, name))
    return masking.fact_with_owners(Star.read(spark, target))


# --- customers ---------------------------------------------------------------------------


def clean_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customers with one spelling per label and only valid values; writes them and the dropped values."""
    out = run_dir(spark, "clean_customers")
    cleaned = cleaning.clean_customers(read_table(spark, folder, "dim_customers"), as_of)
    cleaned.write.parquet(f"{out}/with_given")
    cleaned = spark.read.parquet(f"{out}/with_given")
    cleaning.dropped_values(cleaned).write.parquet(f"{out}/dropped_values")
    cleaned.select(*CUSTOMERS.fieldNames()).write.parquet(f"{out}/dim_customers")
    return cleaned.drop("given")


def lapse_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each active customer is to stop buying in the next 90 days, now and on a past date."""
    return lapse.lapse_prediction(_spend(spark, folder))


# --- sketches and models -----------------------------------------------------------------


def approx_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct card numbers per card product, with exact transaction counts."""
    star = Star.read(spark, folder)
    return sketches.approx_distinct_cards(star.fact, star.accounts)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of approved amounts per category."""
    return sketches.approx_amount_quantiles(read_table(spark, folder, "fact_transactions"))


def approx_merchant_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers and exact transactions per merchant code and month."""
    return sketches.approx_merchant_reach(_spend(spark, folder))


def rfm_kmeans_clusters(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Customers clustered by k-means on recency, frequency and monetary value."""
    out, _ = models.rfm_kmeans(_portfolio(spark, folder, as_of), k=k)
    return out.drop("features")


def rfm_kmeans_profile(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Per k-means cluster: size, mean recency, frequency and monetary value, and its
    high-value customers by score segment, to set the clusters beside the segments."""
    portfolio = _portfolio(spark, folder, as_of)
    assigned, _ = models.rfm_kmeans(portfolio, k=k)
    return models.cluster_profile(assigned, portfolio.segments)


def baseline_spend_forecast(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Next-12-month eligible spend of heavy customers without the offer, and its cashback."""
    return models.baseline_spend_forecast(_spend(spark, folder, as_of))


# --- dimension generation -------------------------------------------------------------------


def _generated_dimensions(spark: SparkSession, folder: str, job: str) -> str:
    """Generate as many customers (one account each) as the given customer table holds."""
    n = read_table(spark, folder, "dim_customers").count()
    out = run_dir(spark, job)
    rows = dimensions.customer_account_rows(spark, n)
    dimensions.write_dimensions(rows, f"{out}/dim_customers", f"{out}/dim_accounts")
    return out


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic customer table the size of the given one (written with its accounts)."""
    out = _generated_dimensions(spark, folder, "generate_customers")
    return spark.read.schema(CUSTOMERS).parquet(f"{out}/dim_customers")


def generate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """One synthetic account per generated customer (written after the customers)."""
    out = _generated_dimensions(spark, folder, "generate_accounts")
    return spark.read.schema(ACCOUNTS).parquet(f"{out}/dim_accounts")
