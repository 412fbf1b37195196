"""Account queries over a data folder: sign-up registration and login audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import accounts as A
from cadenza.plans.workspace import run_folder, write_table
from cadenza.sources.tables import read_table


def register_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every sign-up form and write the accepted accounts, in the form of registry rows.

    The registry's own files stay as they are; readers take both folders together.
    """
    decisions, added = A.register_signups(read_table(spark, data_dir, "signup_forms"), read_table(spark, data_dir, "app_users"))
    write_table(added, f"{run_folder(spark, 'accounts')}/app_users_added")
    return decisions


def audit_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct login attempt labelled success or failure with the matched account."""
    return A.audit_login_attempts(read_table(spark, data_dir, "login_attempts"),
                                  read_table(spark, data_dir, "app_users"))


def login_failures_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and failures per typed username."""
    users = read_table(spark, data_dir, "app_users")
    audited = A.audit_login_attempts(read_table(spark, data_dir, "login_attempts"), users)
    return A.login_failures_by_user(audited, users)


def duplicate_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account names shared by several accounts up to case and outer blanks."""
    return A.duplicate_usernames(read_table(spark, data_dir, "app_users"))
