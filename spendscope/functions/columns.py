"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.schema import SHOPPING_CODES, TOTAL, TRAVEL_CODES, ZIP_REGIONS


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_norm(c: str | Column = "status") -> Column:
    """Status compared trimmed and ignoring case."""
    return F.upper(F.trim(col_(c)))


def is_approved(c: str | Column = "status") -> Column:
    return F.coalesce(status_norm(c) == F.lit("APPROVED"), F.lit(False))


def not_duplicate_batch(c: str | Column = "status") -> Column:
    """Any status except DUPLICATE_BATCH; a null status counts."""
    return status_norm(c).isNull() | (status_norm(c) != F.lit("DUPLICATE_BATCH"))


def merchant_trim(c: str | Column = "merchant_code") -> Column:
    return F.trim(col_(c))


def spend_category(merchant: str | Column) -> Column:
    """'shopping', 'travel' or 'other' from a trimmed merchant code (null is 'other')."""
    m = col_(merchant)
    return (
        F.when(m.isin(*SHOPPING_CODES), F.lit("shopping"))
        .when(m.isin(*TRAVEL_CODES), F.lit("travel"))
        .otherwise(F.lit("other"))
    )


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def cents(c: str | Column) -> Column:
    """Round a decimal to cents, halves away from zero, as decimal(18,2)."""
    return F.round(col_(c), 2).cast(TOTAL)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum as decimal(18,2); 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(TOTAL)


def ratio6(num: str | Column, den: str | Column) -> Column:
    """num / den as a double rounded to 6 places; null when den is 0 or null."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(F.round(n / d, 6))


def label_norm(c: str | Column) -> Column:
    """Trimmed, Unicode NFC-normalized, upper-cased label; null stays null."""
    from spendscope.functions.text import nfc

    return F.upper(nfc(F.trim(col_(c))))


def zip_region(c: str | Column = "location_zipcode") -> Column:
    """Region of a transaction ZIP from its first five characters read as a number."""
    head = F.substring(col_(c), 1, 5)
    num = F.when(head.rlike("^[0-9]{5}$"), head.cast("int"))
    out = None
    for name, lo, hi in ZIP_REGIONS:
        cond = num.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("other"))


def tile_score(rank: str | Column, n: str | Column, tiles: int) -> Column:
    """1 + (tiles * (rank - 1)) div n: equal ranks share a tile."""
    return (F.lit(1) + F.floor(F.lit(tiles) * (col_(rank) - 1) / col_(n))).cast("int")
