"""Keyed pseudonyms for personal data, in the format of the original.

Card, phone and social security numbers, IP addresses, dates, e-mail names and secrets are
found by pattern and validated. Each is then permuted within its own format by
a Feistel network: the characters fall into two halves, and in each round one
half is shifted by a keyed hash of the other. This is a bijection, so equal
values get equal pseudonyms in every document, different ones stay different,
and the owner of the key can undo it. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table

ROUNDS = 6

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
SECRET = r"(?i:\b(?:token|password|passwd|secret|api[_-]?key|access[_-]?key)\b\s*[=:]\s*[\"']?)[A-Za-z0-9+/_-]{8,}"
KEY_ID = r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)"
# With a country code; then North American, French and German numbers as written at home.
PHONE = (r"(?<![\d+])\+1[ .-]?\(?[2-9]\d\d\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
         r"|(?<![\d+])\+[2-9](?:[ ./()-]{0,2}\d){7,14}(?!\d)"
         r"|(?<![\d+.-])(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[.-]\d{4}(?![\d-])"
         r"|(?<![\d+.,-])0[1-9](?:[ .-]\d\d){4}(?![\d-])"
         r"|(?<![\d+.,-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?|[ -]))\d{5,8}(?![\d-])")
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"(?<![\d-])(?:3[47]\d\d[ -]?\d{6}[ -]?\d{5}|[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\d-])"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
DATE = r"(?<![\d-])(?:1[789]|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
DAY_FIRST = r"(?<![\d.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:1[789]|20)\d\d(?!\d|\.\d)"
MONTH_FIRST = r"(?<![\d/])(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])/(?:1[789]|20)\d\d(?![\d/])"
DATES = {DATE: "yyyy-MM-dd", DAY_FIRST: "dd.MM.yyyy", MONTH_FIRST: "MM/dd/yyyy"}
FOUND = "|".join(f"(?:{p})" for p in (EMAIL, SECRET, KEY_ID, IP, CARD, SOCIAL, *DATES, PHONE))
# Texts without any of these cannot hold a match.
HINT = r"@|[0-9]{2}|[0-9][.][0-9]|AKIA|ASIA|(?i:token|password|passwd|secret|key)"

# Days in 400 years, after which the calendar repeats, as a product of the sizes of two halves.
CALENDAR_START, CALENDAR_HALVES = "1700-01-01", (189, 773)


def _let(value: Column, body) -> Column:
    """Bind a value to a name, so that it is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _number(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2**52."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def permute_characters(value: Column, key: str) -> Column:
    """Permute a string so that digits, small and capital letters stay what they are, in their places."""
    def shifted(half: Column, other: Column, step: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            code = F.ascii(c)
            moved = lambda first, size: F.char(
                F.lit(first) + (code - first + _number(key, step, i, other)) % size)
            return (F.when(c.rlike("^[0-9]$"), moved(48, 10)).when(c.rlike("^[a-z]$"), moved(97, 26))
                    .when(c.rlike("^[A-Z]$"), moved(65, 26)).otherwise(c))
        return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), one), "")

    def round_(halves: Column, step: Column) -> Column:
        return F.struct(halves["b"].alias("a"), shifted(halves["a"], halves["b"], step).alias("b"))

    cut = (F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), cut).alias("a"), F.substr(value, cut + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, lambda h: F.concat(h["a"], h["b"]))


def permute_number(value: Column, halves: tuple[int, int], key: str) -> Column:
    """Permute the numbers below the product of ``halves``."""
    left, right = halves

    def round_(h: Column, step: Column) -> Column:
        a = (h["a"] + _number(key, step, F.lit("a"), h["b"])) % left
        return _let(a, lambda a: F.struct(a.alias("a"), ((h["b"] + _number(key, step, F.lit("b"), a)) % right).alias("b")))

    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, lambda h: h["a"] * right + h["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _with_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, one after the other."""
    characters = F.filter(F.split(form, ""), lambda c: c != "")
    before = lambda i: F.length(_digits(F.substr(form, F.lit(1), i + 1)))
    return F.array_join(F.transform(characters, lambda c, i: F.when(
        c.rlike("^[0-9]$"), F.substr(digits, before(i), F.lit(1))).otherwise(c)), "")


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` valid under the Luhn rule."""
    digits = F.transform(F.filter(F.split(F.reverse(payload), ""), lambda c: c != ""), lambda c: c.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10).cast("string")


def _email(value: Column, key: str) -> Column:
    at = F.instr(value, "@")
    return F.concat(permute_characters(F.substr(value, F.lit(1), at - 1), key), F.substr(value, at))


def _secret(value: Column, key: str) -> Column:
    secret = F.regexp_extract(value, "[A-Za-z0-9+/_-]{8,}$", 0)
    return F.concat(F.substr(value, F.lit(1), F.length(value) - F.length(secret)), permute_characters(secret, key))


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, "[.]")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    return _let(permute_number(number, (65536, 65536), key), lambda n: F.concat_ws(
        ".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))


def _phone(value: Column, key: str) -> Column:
    """The country code or leading zero and the digit after it stay, as numbering plans restrict them."""
    digits = _digits(value)
    stay = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0)) + 1).when(digits.startswith("0"), 2).otherwise(1)
    return _let(F.struct(digits.alias("digits"), stay.alias("stay")), lambda x: _with_digits(value, F.concat(
        F.substr(x["digits"], F.lit(1), x["stay"]), permute_characters(F.substr(x["digits"], x["stay"] + 1), key))))


def _social(value: Column, key: str) -> Column:
    """Permute the valid numbers: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.get(F.split(value, "-"), F.lit(i)).cast("long") for i in range(3))
    number = ((area - 1 - F.when(area > 666, 1).otherwise(0)) * 99 + group - 1) * 9999 + serial - 1
    first = lambda n: F.floor(n / (99 * 9999)) + 1
    return _let(permute_number(number, (898 * 99, 9999), key), lambda n: F.concat_ws(
        "-", F.lpad((first(n) + F.when(first(n) >= 666, 1).otherwise(0)).cast("string"), 3, "0"),
        F.lpad((F.floor(n / 9999) % 99 + 1).cast("string"), 2, "0"), F.lpad((n % 9999 + 1).cast("string"), 4, "0")))


def _card(value: Column, key: str) -> Column:
    """The first digit, which names the network, stays; the check digit follows the new number."""
    return _let(_digits(value), lambda digits: F.when(
        (F.length(digits) <= 19) & (F.right(digits, F.lit(1)) == _check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1))),
        _let(F.concat(F.substring(digits, 1, 1), permute_characters(F.substr(digits, F.lit(2), F.length(digits) - 2), key)),
             lambda new: _with_digits(value, F.concat(new, _check_digit(new))))).otherwise(value))


def _date(value: Column, form: str, key: str) -> Column:
    start = F.to_date(F.lit(CALENDAR_START))
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), start).cast("long")
    new = F.date_add(start, permute_number(day, CALENDAR_HALVES, key).cast("int"))
    return F.coalesce(F.date_format(new, form), value)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, by its kind; a value that fails validation stays."""
    is_ = lambda pattern: found.rlike(f"^(?:{pattern})$")
    out = (F.when(is_(EMAIL), _email(found, key)).when(is_(SECRET), _secret(found, key))
           .when(is_(KEY_ID), F.concat(F.substring(found, 1, 4), permute_characters(F.substr(found, F.lit(5)), key)))
           .when(is_(IP), _ip(found, key)).when(is_(CARD), _card(found, key)).when(is_(SOCIAL), _social(found, key)))
    for pattern, form in DATES.items():
        out = out.when(is_(pattern), _date(found, form, key))
    return out.when(is_(PHONE), _phone(found, key)).otherwise(found)


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced, all other text and columns unchanged.

    ``key`` is the secret that links pseudonyms: use one key for all tables
    that must stay linked, and keep it out of the output. Null and empty texts
    stay as they are, and no row is dropped. Equal rows stay equal. ``n_chars``,
    where present, follows the new text, as an IP address may change length.
    """
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))
    between = F.split(text, FOUND, -1)
    joined = F.array_join(F.zip_with(
        between, F.transform(matches, lambda m: pseudonym(m, key)),
        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    out = documents.withColumn("text", F.when(text.rlike(HINT), F.when(text.rlike(FOUND), joined).otherwise(text)).otherwise(text))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(documents.schema["n_chars"].dataType), F.col("n_chars")))
    return out


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str = "trial key") -> DataFrame:
    """All documents with pseudonyms in place of personal data. Pass a secret ``key`` outside of trials."""
    return with_pseudonyms(read_table(spark, data_dir, "documents"), key)
