"""Declared schemas of the card-portfolio star and the values the job logic depends on.

The star has three dimensions (products, customers, accounts), one fact
(card transactions) and two landing tables (a product update batch and the raw
text of received transaction CSV chunks). Only primary keys are guaranteed
non-null; everything else may be missing or dirty, so every job states how it
treats nulls, padding and case.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
BALANCE = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)

PRODUCTS = T.StructType(
    [
        T.StructField("product_code", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("credit_line", T.DecimalType(12, 2)),
        T.StructField("apr", T.DecimalType(5, 2)),
        T.StructField("cashback_pct", T.DecimalType(5, 2)),
    ]
)

PRODUCT_UPDATES = T.StructType(
    [T.StructField("update_seq", T.IntegerType())]
    + list(PRODUCTS.fields)
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_age", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("customer_contact_no", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_birthdate", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_code", T.IntegerType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_start_date", T.DateType()),
        T.StructField("account_end_date", T.DateType()),
    ]
)

# The 18 transaction columns in declared order; this is also the CSV column order.
FACT_CORE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("product_code", T.IntegerType()),
        T.StructField("merchant_code", T.StringType()),
        T.StructField("merchant_code_description", T.StringType()),
        T.StructField("credit_card_number", T.StringType()),
        T.StructField("trnx_id", T.StringType()),
        T.StructField("trnx_amt", MONEY),
        T.StructField("trnx_date", T.DateType()),
        T.StructField("trx_timestamp", T.TimestampNTZType()),
        T.StructField("location_zipcode", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("credit_line", T.StringType()),
        T.StructField("fees", MONEY),
        T.StructField("interest", MONEY),
        T.StructField("credits", MONEY),
        T.StructField("previous_balance", BALANCE),
        T.StructField("status", T.StringType()),
    ]
)

# The stored fact also records the load cycle that delivered each row.
FACT = T.StructType(list(FACT_CORE.fields) + [T.StructField("batch_no", T.IntegerType())])

CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "dim_products": PRODUCTS,
    "product_updates": PRODUCT_UPDATES,
    "dim_customers": CUSTOMERS,
    "dim_accounts": ACCOUNTS,
    "fact_transactions": FACT,
    "fact_csv_lines": CSV_LINES,
}

# Declared maximum text lengths (in characters) of the star's text columns.
DIMENSION_TEXT_LENGTHS = {
    "dim_products": {"product_name": 100},
    "dim_customers": {
        "marital_status": 20,
        "customer_contact_no": 20,
        "customer_email": 100,
        "state": 50,
        "city": 50,
        "country": 50,
        "zipcode": 10,
    },
    "dim_accounts": {"account_number": 20, "account_type": 20},
}

# Fact text columns and their declared lengths; account_id and trnx_id are UUIDs (36 chars).
FACT_TEXT_LENGTHS = {
    "account_id": 36,
    "merchant_code": 50,
    "merchant_code_description": 175,
    "credit_card_number": 15,
    "trnx_id": 36,
    "location_zipcode": 50,
    "ip_address": 45,
    "credit_line": 50,
    "status": 50,
}

TEXT_LENGTHS = dict(DIMENSION_TEXT_LENGTHS, fact_transactions=FACT_TEXT_LENGTHS)

# Primary keys, the unique account number and the four foreign keys of the star.
PRIMARY_KEYS = {
    "dim_products": "product_code",
    "dim_customers": "customer_id",
    "dim_accounts": "account_id",
    "fact_transactions": "id",
}
UNIQUE_KEYS = {"dim_accounts": "account_number"}
FOREIGN_KEYS = [
    ("dim_accounts", "customer_id", "dim_customers", "customer_id"),
    ("dim_accounts", "product_code", "dim_products", "product_code"),
    ("fact_transactions", "account_id", "dim_accounts", "account_id"),
    ("fact_transactions", "product_code", "dim_products", "product_code"),
]

# Processing statuses a transaction may carry.
STATUSES = ("APPROVED", "DECLINED", "CHARGEBACK_PROCESSED", "DUPLICATE_BATCH")

# Merchant codes of the two categories eligible for the cashback offer:
# shopping is the "Merchandise & Supplies" group, travel the "Transportation" group.
SHOPPING_CODES = ("9135", "9136", "9139", "9140", "9142", "9150")
TRAVEL_CODES = ("9145", "9146", "9148")
ELIGIBLE_CATEGORIES = ("shopping", "travel")

# Merchant code 9135 + k (k = 0..15) and its description, in code order.
MERCHANT_DESCRIPTIONS = (
    "Merchandise & Supplies - Groceries",
    "Merchandise & Supplies - Department Stores",
    "Other - Charities",
    "Other - Religious Food Stores",
    "Merchandise & Supplies - Clothing Stores",
    "Merchandise & Supplies - Wholesale - Stores(Target)",
    "Fees & Adjustments - fees & Adjustments (rewards/refund)",
    "Merchandise & Supplies - Hardware Supplies",
    "Business Services - Contracting Services",
    "Restaurant - Restaurant",
    "Transportation - Rail Services",
    "Transportation - Parking Charges",
    "Restaurant - Bar & Cafe",
    "Transportation - Airlines Services",
    "Entertainment - Movies",
    "Merchandise & Supplies - Medical Services",
)

# The four card products seeded into dim_products:
# (product_code, product_name, credit_line, apr, cashback_pct).
SEED_PRODUCTS = (
    (101, "everyday", "5000.00", "19.99", "3.00"),
    (102, "preferred", "10000.00", "24.99", "6.00"),
    (103, "platinum", "25000.00", "0.00", "8.00"),
    (104, "gold", "15000.00", "0.00", "4.00"),
)

# Account product assignment by n % 100: below 40 -> 101, below 65 -> 102,
# below 87 -> 104, otherwise 103 (about 40/25/22/13 percent).
PRODUCT_WEIGHTS = ((40, 101), (65, 102), (87, 104), (100, 103))

# Generated customers: marital status by n % 3, and state with its city by n % 5.
MARITAL_STATUSES = ("Single", "Married", "Divorced")
STATE_CITIES = (
    ("New York", "New York City"),
    ("California", "Los Angeles"),
    ("Texas", "Houston"),
    ("Florida", "Miami"),
    ("Illinois", "Chicago"),
)

# Transaction location ZIP ranges by region (first five characters, inclusive).
ZIP_REGIONS = (
    ("NY", 10001, 10483),
    ("NC", 27001, 27800),
    ("TX", 75001, 75999),
    ("MA", 1001, 2200),
    ("AZ", 85001, 85500),
)

DEFAULT_AS_OF = "2026-01-24"
DEFAULT_RATE = "0.03"
