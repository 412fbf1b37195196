"""Sign-up registration and login audit."""

from __future__ import annotations

import datetime as dt

from cadenza.operators import accounts as A

T0 = dt.datetime(2025, 1, 1)


def users(spark):
    # made-up accounts and digests for the test
    return spark.createDataFrame([("oid1", "u1", "d1", T0), ("oid0", "u1", "d1", T0), ("oid3", " Bob", "d3", T0),
                                  ("oid4", "bob", "d4", T0 + dt.timedelta(days=1))],
                                 "user_oid string, username string, password_digest string, created_at timestamp")


def test_signups_first_wins_and_names_are_case_sensitive(spark):
    forms = spark.createDataFrame(
        [(1, "u1", "x", T0), (2, "u2", "x", T0), (3, "u2", "y", T0), (4, "U2", "z", T0), (5, "", "x", T0),
         (6, None, "x", T0), (7, "u9", None, T0)],
        "signup_id long, username string, password_digest string, submitted_at timestamp")
    decisions, added = A.register_signups(forms, users(spark))
    got = {r["signup_id"]: (r["accepted"], r["reason"]) for r in decisions.collect()}
    assert got == {1: (False, "exists"), 2: (True, None), 3: (False, "duplicate"), 4: (True, None),
                   5: (False, "invalid"), 6: (False, "invalid"), 7: (False, "invalid")}
    assert sorted(r["username"] for r in added.collect()) == ["U2", "u2"]
    assert added.columns == users(spark).columns


def test_login_needs_both_fields_and_takes_smallest_account(spark):
    attempts = spark.createDataFrame(
        [(1, "u1", "d1", T0), (1, "u1", "d1", T0), (2, "u1", "bad", T0), (3, "U1", "d1", T0), (4, None, "d1", T0),
         (5, "u1", None, T0)],
        "attempt_id long, username string, password_digest string, attempted_at timestamp")
    got = {r["attempt_id"]: (r["success"], r["user_oid"]) for r in A.audit_login_attempts(attempts, users(spark)).collect()}
    assert got == {1: (True, "oid0"), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_duplicate_usernames_fold_case_and_blanks(spark):
    got = [tuple(r) for r in A.duplicate_usernames(users(spark)).collect()]
    assert sorted(got) == [("bob", 2, 2, "oid3"), ("u1", 2, 1, "oid0")]
