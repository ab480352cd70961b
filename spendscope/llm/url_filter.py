"""URL filter: explicit rules first, a pair of character language models for the rest.

The rules decide the URLs that they fit. Those decisions also teach the models:
one learns how accepted URLs are spelled, the other rejected ones. Both predict
each character from the five before it, falling back smoothly to fewer
where a context was rarely seen. So they learn whole host names and parts of paths, more of them the
more URLs there are. A URL that no rule fits is judged by the
average difference of its characters' log-likelihoods, so length doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.joins import split_hot_join, tasks
from spendscope.session import materialize

#: Characters that the models tell apart. Digits count as 0 and all others as ~; ^ stands before the first.
LETTERS = "^abcdefghijklmnopqrstuvwxyz0./-_?=&%#:~"
K = len(LETTERS)

#: Characters before the one that the models predict.
CONTEXT = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rest(url: str) -> Column:
    """What follows the first ``://``; null without one."""
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))


def _rule_of(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def _codes() -> Column:
    """For each character of ``rest``, the number of the stretch that ends with it: its context and itself."""
    plain = F.regexp_replace(F.regexp_replace(F.translate("rest", UPPER, LOWER), "[0-9]", "0"), r"[^a-z0./_?=&%#:\-]", "~")
    letters = F.transform(F.split(F.concat(F.lit("^" * CONTEXT), plain), ""), lambda c: (F.instr(F.lit(LETTERS), c) - 1).cast("long"))
    stretches = F.arrays_zip(*[F.slice(letters, i + 1, F.length("rest")).alias(f"c{i}") for i in range(CONTEXT + 1)])
    return F.transform(stretches, lambda t: sum((t[f"c{i}"] * K ** (CONTEXT - i) for i in range(CONTEXT)), t[f"c{CONTEXT}"]))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """For every stretch: how much likelier the accepted model finds its last character.

    ``counts`` has one row for each stretch, with how often it was seen in accepted and rejected
    URLs. Each context mixes its own counts with those of the next shorter one, trusting its own
    the more, the fewer different characters followed it (Witten and Bell's weights); the
    shortest, of one character, falls back to equal chances.
    """
    known = None
    for size in range(2, CONTEXT + 2):
        # A context is followed by K different characters at most, so no window holds more rows.
        by = Window.partitionBy(F.floor(F.col("code") / K))
        level = counts.groupBy((F.col("code") % K**size).alias("code")).agg(*[F.sum(n).alias(n) for n in ("allow", "block")])
        for n in ("allow", "block"):
            kinds = F.greatest(F.count(F.when(F.col(n) > 0, 1)).over(by), F.lit(1))
            level = level.withColumn(f"{n}_kinds", kinds).withColumn(f"{n}_all", F.sum(n).over(by))
        if known is None:
            level = level.withColumns({f"{n}_short": F.lit(1 / K) for n in ("allow", "block")})
        else:
            shorter = known.select(F.col("code").alias("end"), *[F.col(f"{n}_chance").alias(f"{n}_short") for n in ("allow", "block")])
            level = level.withColumn("end", F.col("code") % K ** (size - 1)).join(shorter, "end")
        chances = [
            ((F.col(n) + F.col(f"{n}_kinds") * F.col(f"{n}_short")) / (F.col(f"{n}_all") + F.col(f"{n}_kinds"))).alias(f"{n}_chance")
            for n in ("allow", "block")
        ]
        known = level.select("code", *chances)
    return known.select("code", (F.log("allow_chance") - F.log("block_chance")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge every URL of ``pages`` (needs ``page_id`` and ``url``; other columns are ignored).

    ``rules`` are pairs of ``allow`` or ``block`` and a host with the start of a path, such as
    ``example.org/en/``. A rule fits its host and all subdomains if the URL's path starts with the
    rule's path; the longest fitting rule decides. All other URLs get the verdict of the models
    that the decided ones taught: ``block`` if their score lies below the threshold between
    accepted and rejected URLs that were kept out of the counts.

    One row per input row: ``page_id``, ``host`` (after the first ``://``, A-Z in lower case),
    ``path`` (up to ``?`` or ``#``), ``rule`` or null, ``verdict``, ``score`` (null for a URL without
    characters). A null URL, or one without ``://``, has an empty host and path; it is allowed, as is
    every URL when the rules decide only one way. An empty table gives no rows.
    """
    parsed = pages.select("page_id", F.coalesce(_rest("url"), F.lit("")).alias("rest")).select(
        "page_id",
        "rest",
        F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    rule, verdict = _rule_of(rules)
    judged = parsed.select("*", rule.alias("rule"), verdict.alias("ruled"), (F.pmod(F.hash("rest"), F.lit(5)) == 0).alias("held_out"))
    rows = materialize(judged.withColumn("row", F.monotonically_increasing_id()))
    codes = rows.select("row", "ruled", "held_out", F.explode(_codes()).alias("code"))
    taught = {v: F.count(F.when((F.col("ruled") == v) & ~F.col("held_out"), 1)).alias(v) for v in ("allow", "block")}
    counts = materialize(codes.groupBy("code").agg(F.count("*").alias("n"), *taught.values()))

    # Stretches of a common host are in very many URLs.
    share = counts.select(F.sum("n") / tasks(counts)).scalar()
    ratios = split_hot_join(codes.select("row", "code"), _log_ratios(counts), "code", hot=counts.where(F.col("n") > share).select("code"))
    # Decimals have the same sum in any order.
    scores = ratios.groupBy("row").agg(F.avg(F.col("ratio").cast("decimal(18,12)")).cast("double").alias("score"))
    scored = materialize(rows.join(scores, "row", "left").drop("row", "rest"))
    known = scored.where("held_out and score is not null and ruled is not null").groupBy("ruled")
    fit = {r["ruled"]: r for r in known.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    threshold = float("-inf")
    if len(fit) == 2:
        (m, s), (n, t) = ((fit[v]["mean"], fit[v]["spread"] + 1e-9) for v in ("allow", "block"))
        threshold = (m * t + n * s) / (s + t)
    guess = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"), "score")
