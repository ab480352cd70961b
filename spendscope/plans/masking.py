"""A copy of the star that may leave the company: people, accounts and cards masked, joins and reports intact."""

from __future__ import annotations

import base64
import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.joins import split_hot_join
from spendscope.sources.tables import Star

#: Characters in the token for each masked column, six bits each.
TOKENS = {"customer_id": 36, "account_id": 36, "account_number": 20, "credit_card_number": 15, "trnx_id": 36}

#: Columns that become null.
REMOVED = ("customer_contact_no", "customer_email", "ip_address")


def token(key: str, column: str) -> Column:
    """Text that stands for the value of ``column`` and can't be worked out without ``key``; null stays null.

    The key travels to the tasks inside the function. As a literal in an expression, it would show in query plans and logs.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def mask(values: pd.Series) -> pd.Series:
        start = hmac.new(secret, column.encode() + b"\0", hashlib.sha256)

        def sign(value: str) -> str:
            signed = start.copy()
            signed.update(value.encode())
            return base64.urlsafe_b64encode(signed.digest()).decode()[: TOKENS[column]]

        made = {v: sign(v) for v in values.dropna().unique()}
        return values.map(made).astype(object).where(values.notna(), None)

    return mask(F.col(column).cast("string"))


def masked(table: DataFrame, key: str) -> DataFrame:
    """``table`` with tokens for keys and numbers, without contacts, and with coarse birth dates and home ZIPs."""
    changes = {c: token(key, c) for c in TOKENS if c in table.columns}
    changes |= {c: F.lit(None).cast("string") for c in REMOVED if c in table.columns}
    if "customer_birthdate" in table.columns:
        changes["customer_birthdate"] = F.trunc("customer_birthdate", "year")
        changes["zipcode"] = F.substring("zipcode", 1, 3)
    return table.withColumns(changes)


def fact_with_owners(star: Star) -> DataFrame:
    """One row per transaction id with its account's number and owner, and the owner's birth date and ZIP."""
    people = star.customers.select("customer_id", "customer_birthdate", "zipcode")
    owners = star.accounts.select("account_id", "account_number", "customer_id").join(people, "customer_id", "left")
    rows = star.fact.select("id", "account_id", "credit_card_number", "trnx_id").dropDuplicates(["id"])
    return split_hot_join(rows, owners, "account_id", "left").select(
        "id", "account_id", "credit_card_number", "trnx_id", "account_number", "customer_id", "customer_birthdate", "zipcode"
    )
