"""Account registry operations: sign-ups, login audit and name collisions.

Names are compared exactly (case, blanks and Unicode as typed); digests are
opaque strings made upstream and are only compared for equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import join_splitting_hot
from cadenza.sources.tables import stored


def signup_decisions(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Insert-if-absent by exact username: ``signup_id, username, accepted, reason``.

    ``invalid`` (null or empty name, or null digest) comes first, then
    ``exists`` (the registry already has the name), then ``duplicate`` (an
    earlier valid form asked for the same name); the earliest remaining form
    per name is accepted.
    """
    taken = users.select("username").distinct().withColumn("_taken", F.lit(True))
    forms = signups.join(taken, "username", "left")
    invalid = (F.col("username").isNull() | (F.col("username") == "") | F.col("password_digest").isNull())
    candidate = ~invalid & F.col("_taken").isNull()
    # The earliest candidate form per name, as an aggregate (combined inside each
    # task) rather than a window, so one much-requested name is not one big sort.
    firsts = (forms.filter(candidate).groupBy("username").agg(F.min("signup_id").alias("_first")))
    forms = forms.join(firsts, "username", "left")
    reason = (F.when(invalid, F.lit("invalid"))
              .when(F.col("_taken").isNotNull(), F.lit("exists"))
              .when(F.col("signup_id") != F.col("_first"), F.lit("duplicate")))
    return (forms.withColumn("reason", reason)
            .select("signup_id", "username", F.col("reason").isNull().alias("accepted"), "reason",
                    "password_digest", "submitted_at"))


def new_accounts(decisions: DataFrame) -> DataFrame:
    """Registry rows for accepted forms; the id is derived from the form id, so a
    rerun creates the same account ids."""
    accepted = decisions.filter(F.col("accepted"))
    oid = F.substring(F.md5(F.concat(F.lit("signup:"), F.col("signup_id").cast("string"))), 1, 24)
    return accepted.select(oid.alias("user_oid"), "username", "password_digest",
                           F.col("submitted_at").alias("created_at"))


def register_signups(signups: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions per form, and the accounts to append to the registry.

    Existing registry rows are never written again, even where they already
    repeat a name. The forms are decided once and stored.
    """
    decisions = stored(signup_decisions(signups, users), "signup-decisions")
    return decisions.select("signup_id", "username", "accepted", "reason"), new_accounts(decisions)


def audit_login_attempts(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct attempt labelled by an exact (username, digest) match.

    Accounts are first reduced to one row per (username, digest) with the
    smallest account id, so each attempt matches at most one row.
    """
    accounts = (users.filter(F.col("username").isNotNull() & F.col("password_digest").isNotNull())
                .groupBy("username", "password_digest").agg(F.min("user_oid").alias("user_oid")))
    # Rows logged twice are identical, so a distinct over the used columns removes them.
    # They are stored because the join below reads them several times.
    distinct = stored(attempts.select("attempt_id", "username", "password_digest", "attempted_at").distinct(), "attempts")
    # A few accounts draw most attempts: their keys are joined apart against a broadcast.
    return (join_splitting_hot(distinct, accounts, ["username", "password_digest"], "left")
            .select("attempt_id", "username", "attempted_at",
                    F.col("user_oid").isNotNull().alias("success"), "user_oid"))


def login_failures_by_user(audited: DataFrame, users: DataFrame) -> DataFrame:
    """Attempts, failures, last failure time and whether the name exists, per typed name."""
    known = users.select("username").distinct().withColumn("known", F.lit(True))
    per_name = (audited.filter(F.col("username").isNotNull())
                .groupBy("username")
                .agg(F.count(F.lit(1)).alias("n_attempts"),
                     F.count_if(~F.col("success")).alias("n_failures"),
                     F.max(F.when(~F.col("success"), F.col("attempted_at"))).alias("last_failure_at")))
    return (per_name.join(known, "username", "left")
            .select("username", "n_attempts", "n_failures",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known"), "last_failure_at"))


def fold_name(c: str = "username"):
    """Username without outer white space (Unicode-aware), lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Folded names held by two or more accounts, with spellings and the first account."""
    return (users.withColumn("folded_name", fold_name())
            .groupBy("folded_name")
            .agg(F.count(F.lit(1)).alias("n_accounts"),
                 F.count_distinct("username").alias("n_spellings"),
                 F.min(F.struct("created_at", "user_oid")).alias("f"))
            .filter(F.col("n_accounts") >= 2)
            .select("folded_name", "n_accounts", "n_spellings", F.col("f.user_oid").alias("first_user_oid")))
