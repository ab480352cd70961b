"""One clean row per customer, so that every report groups alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import tidy
from spendscope.operators.joins import split_hot_join
from spendscope.schema import CUSTOMERS, DEFAULT_AS_OF, TEXT_LENGTHS
from spendscope.session import materialize

#: Columns in which values that differ only in case are one label.
LABELS = ("marital_status", "state", "city", "country")
YOUNGEST, OLDEST = 21, 120

#: Most labels that are sent to every task; more are joined by a shuffle.
BROADCAST_LABELS = 200_000


def completed_years(birth: Column, as_of: str) -> Column:
    """Birthdays from ``birth`` to ``as_of``; one on 29 February is on 1 March in other years."""
    day = F.lit(as_of).cast("date")
    later = F.month(birth) * 100 + F.dayofmonth(birth) > F.month(day) * 100 + F.dayofmonth(day)
    return F.year(day) - F.year(birth) - later.cast("int")


def _one_spelling(rows: DataFrame, label: str) -> DataFrame:
    """Replace ``label`` by its most frequent spelling among those equal but for case; of equal ones by the first."""
    rows = rows.withColumn("key", F.lower(label))
    spellings = rows.where(F.col(label).isNotNull()).groupBy("key", label).agg(F.count("*").alias("n"))
    best = spellings.groupBy("key").agg(
        F.min(F.struct((-F.col("n")).alias("minus"), F.col(label).alias("label"))).alias("best"), F.count("*").alias("spellings")
    )
    mixed = materialize(best.where("spellings > 1").select("key", "best.label"))
    if mixed.count() <= BROADCAST_LABELS:
        found = rows.join(F.broadcast(mixed), "key", "left")
    else:
        found = split_hot_join(rows, mixed, "key", "left")
    return found.withColumn(label, F.coalesce("label", label)).drop("key", "label")


def clean_customers(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customer rows with clean values, and ``dropped``, the columns whose given value became null.

    Text is in composed Unicode form without surrounding white space; it becomes null if nothing is left or if it is
    longer than declared. Marital status, state, city and country take the most frequent of the spellings that
    differ only in case. E-mails are in lower case. ZIPs are five digits, from five or nine. Birth dates that
    give no age from 21 to 120 become null. Ages follow the birth date; without one, the given age stays if it is in
    that range. Cleaning the result again changes nothing, but then nothing is dropped.
    """
    limits = TEXT_LENGTHS["dim_customers"]
    tidied = {c: tidy(F.lower(c) if c == "customer_email" else F.col(c)) for c in limits}
    rows = materialize(customers.select(F.struct("*").alias("given"), "customer_id", "customer_age", "customer_birthdate", *[v.alias(c) for c, v in tidied.items()]))
    rows = rows.withColumns({c: F.when(F.length(c) <= n, F.col(c)) for c, n in limits.items()})
    for label in LABELS:
        rows = _one_spelling(rows, label)
    years = completed_years(F.col("customer_birthdate"), as_of)
    adult = lambda age: age.between(YOUNGEST, OLDEST)
    clean = rows.withColumns(
        {
            "zipcode": F.when(F.col("zipcode").rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.left("zipcode", F.lit(5))),
            "customer_age": F.when(adult(years), years).when(adult(F.col("customer_age")), F.col("customer_age")),
            "customer_birthdate": F.when(adult(years), F.col("customer_birthdate")),
        }
    )
    names = [f.name for f in CUSTOMERS.fields]
    gone = F.concat_ws(",", *[F.when(F.col(f"given.{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in names])
    return clean.select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMERS.fields], F.nullif(gone, F.lit("")).alias("dropped"), "given")


def dropped_values(cleaned: DataFrame) -> DataFrame:
    """``customer_id``, ``column_name`` and ``value`` for every given value that cleaning dropped."""
    values = F.create_map(*[x for f in CUSTOMERS.fields for x in (F.lit(f.name), F.col(f"given.{f.name}").cast("string"))])
    each = cleaned.select("customer_id", values.alias("values"), F.explode(F.split("dropped", ",")).alias("column_name"))
    return each.select("customer_id", "column_name", F.col("values")[F.col("column_name")].alias("value"))
