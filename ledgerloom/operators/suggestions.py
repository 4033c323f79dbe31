"""Suggesting ledger accounts for charge codes that the mapping lacks.

Lease codes are text.  Each unmapped code is compared with every mapped text (lease keys, their
account names and texts, and pass-on charge descriptions) by the Jaccard similarity of their
character trigrams, case-insensitively; the best-scoring mapped row gives the suggestion.  Codes
only meet mapped texts that share a trigram with them (an equi-join on trigrams against the
broadcast mapping), never all pairs.

Pass-on codes are numbers grouped in blocks of ten (110 parking, 111 parking fines, ...); an
unmapped pass-on code gets the account of the nearest mapped code of its block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_or_zero
from ledgerloom.functions.text import code_text, strip_code
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.rules import DEFAULT_RULES, PostingRules

SUGGESTION_FIELDS = ["account", "account_name", "process", "process_name", "account_text"]


def trigrams(text) -> F.Column:
    """Distinct character trigrams of the lower-cased text, padded with a space at both ends so
    that short codes still have grams."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))), lambda i: F.substring(padded, i, 3))
    return F.array_distinct(grams)


def mapped_texts(lease_accounts: DataFrame, pass_on_accounts: DataFrame) -> DataFrame:
    """Every text a mapping row is known by, with the row's account fields."""
    lease = lease_accounts.select(strip_code("charge_code").alias("key"), *SUGGESTION_FIELDS)
    texts = [
        lease.select(F.col("key").alias("text"), *SUGGESTION_FIELDS),
        lease.select(F.col("account_name").alias("text"), *SUGGESTION_FIELDS),
        lease.select(F.col("account_text").alias("text"), *SUGGESTION_FIELDS),
        pass_on_accounts.select(F.col("charge_desc").alias("text"), *SUGGESTION_FIELDS),
    ]
    out = texts[0]
    for t in texts[1:]:
        out = out.unionByName(t)
    complete = F.lit(True)
    for c in SUGGESTION_FIELDS:
        complete = complete & F.col(c).isNotNull()
    return out.where(F.col("text").isNotNull() & (F.length(F.trim("text")) > 0) & complete).distinct()


def suggest_for_texts(
    codes: DataFrame,
    lease_accounts: DataFrame,
    pass_on_accounts: DataFrame,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Best mapped row for each text ``code`` (ties: higher score, then account, then text).

    The trigrams of the mapped texts are counted first (a job over the two mapping tables) and
    broadcast only within ``rules.max_broadcast_rows``; beyond it the join is shuffled."""
    known = mapped_texts(lease_accounts, pass_on_accounts).withColumn("_grams", trigrams(F.col("text")))
    known_grams = known.select(
        "text", *SUGGESTION_FIELDS, F.size("_grams").alias("_n_known"), F.explode("_grams").alias("gram")
    )
    known_grams = bounded_broadcast(known_grams, known_grams.count(), rules)
    c = codes.where(F.col("code").isNotNull()).withColumn("_grams", trigrams(F.col("code")))
    code_grams = c.select("code", F.size("_grams").alias("_n_code"), F.explode("_grams").alias("gram"))
    shared = (
        code_grams.join(known_grams, "gram")
        .groupBy("code", "_n_code", "text", "_n_known", *SUGGESTION_FIELDS)
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    scored = shared.withColumn(
        "score",
        F.round(F.col("_shared") / (F.col("_n_code") + F.col("_n_known") - F.col("_shared")), 4),
    )
    w = Window.partitionBy("code").orderBy(F.col("score").desc(), "account", "text")
    best = scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select("code", F.col("text").alias("matched_text"), *SUGGESTION_FIELDS, "score")


def suggest_for_numbers(
    codes: DataFrame,
    pass_on_accounts: DataFrame,
    accounts_row_bound: int | None = None,
    block: int = 10,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Nearest mapped pass-on code in the same block of ``block`` codes (ties: lower code)."""
    known = pass_on_accounts.where(F.col("charge_code").isNotNull()).select(
        F.col("charge_code").alias("_known"), F.col("charge_desc").alias("matched_text"), *SUGGESTION_FIELDS
    )
    known = known.withColumn("_block", F.floor(F.col("_known") / block))
    c = codes.where(F.col("code").isNotNull()).withColumn("_num", F.col("code").cast("bigint"))
    c = c.withColumn("_block", F.floor(F.col("_num") / block))
    j = c.join(bounded_broadcast(known, accounts_row_bound, rules), "_block")
    dist = F.abs(F.col("_num") - F.col("_known"))
    w = Window.partitionBy("code").orderBy(dist, F.col("_known"), "account")
    best = j.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select(
        "code",
        "matched_text",
        *SUGGESTION_FIELDS,
        F.round(F.lit(1.0) / (F.lit(1.0) + dist), 4).alias("score"),
    )


def charge_account_suggestions(
    lease_lines: DataFrame,
    pass_on_lines: DataFrame,
    lease_accounts: DataFrame,
    pass_on_accounts: DataFrame,
    lease_bound: int | None = None,
    pass_on_bound: int | None = None,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Unmapped codes of both feeds with their use (lines, kroner) and a suggested account."""
    from ledgerloom.operators.checks import unmapped_lease_lines, unmapped_pass_on_lines

    lease_unmapped = (
        unmapped_lease_lines(lease_lines, lease_accounts, lease_bound, rules)
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"))
    )
    pass_unmapped = (
        unmapped_pass_on_lines(pass_on_lines, pass_on_accounts, pass_on_bound, rules)
        .groupBy(code_text("charge_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("amount").alias("amount"))
    )
    lease_s = suggest_for_texts(lease_unmapped.select("code"), lease_accounts, pass_on_accounts, rules)
    pass_s = suggest_for_numbers(pass_unmapped.select("code"), pass_on_accounts, pass_on_bound, rules=rules)
    lease_out = lease_unmapped.join(lease_s, "code", "left").withColumn("feed", F.lit(LEASE))
    pass_out = pass_unmapped.join(pass_s, "code", "left").withColumn("feed", F.lit(PASS_ON))
    cols = ["feed", "code", "lines", "amount", "matched_text", *SUGGESTION_FIELDS, "score"]
    return lease_out.select(*cols).unionByName(pass_out.select(*cols))
