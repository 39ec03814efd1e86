"""Keyed pseudonyms for personal data in text, of the same format.

Card numbers, phone numbers, social security numbers, network addresses and
dates are permuted within their format by a keyed Feistel network, so equal
values get equal pseudonyms in all documents and different values different
ones. E-mail addresses and secret keys, which have no fixed set of values,
are replaced by keyed digests. All of it is SQL expressions; no Python runs
on the executors.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting with the key; without it each call draws a new one.
KEY_SETTING = "spark.meterline.pseudonymKey"
ROUNDS = 10

# The host is one run of letters: a repeated group would take a stack frame per label.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?![A-Za-z0-9-]*+\.\.)[A-Za-z0-9-][A-Za-z0-9.-]*(?<=[A-Za-z0-9-])\.[A-Za-z]{2,}"
SECRET = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})(?![./-]?[0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])"
PHONE = (
    r"(?<![0-9A-Za-z+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4})(?![0-9])"
)
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
ANY = "|".join([EMAIL, SECRET, ADDRESS, DATE, SOCIAL, PHONE, CARD])

# Days from 1900 to 2099: 17 * 4297.
_DATE_PATTERNS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")
_FIRST_DAY, _DAY_HIGH, _DAY_LOW = "1900-01-01", 17, 4297
#: Permutations after which a date that can only be read month first is surely one again.
_MOST_TURNS = 64
_SOCIAL_HIGH, _SOCIAL_LOW = 898, 99 * 9999


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _digest(key: str, *parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts)), 512)


def permuted(value: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``.

    The number is split into a high and a low part. In turn, one part is
    moved round its range by a keyed function of the other; each round can be
    undone, so no two numbers meet.
    """
    high, low = high.cast("long"), low.cast("long")

    def turn(state: Column, i: Column) -> Column:
        def moved(part: str, other: str, size: Column) -> Column:
            by = F.conv(F.substring(_digest(key, kind, i, high * low, state[other]), 1, 15), 16, 10).cast("long")
            return (state[part] + by % size) % size

        even = i % 2 == 0
        return F.struct(
            F.when(even, moved("a", "b", high)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(moved("b", "a", low)).alias("b"),
        )

    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda end: end["a"] * low + end["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Up to 18 digits, permuted among those of the same length."""
    size = F.length(digits)
    low = F.floor(size / 2).cast("int")
    return F.lpad(permuted(digits.cast("long"), _power(size - low), _power(low), key, kind).cast("string"), size, "0")


def _in_format(found: Column, digits: Column) -> Column:
    """The found text with its digits replaced, in order."""
    def replaced(digits: Column) -> Column:
        def letter(at: Column) -> Column:
            own = F.substr(found, at, F.lit(1))
            place = F.length(_digits(F.substr(found, F.lit(1), at)))
            return F.when(own.between("0", "9"), F.substr(digits, place, F.lit(1))).otherwise(own)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), letter), "")

    return _let(digits, replaced)


def _luhn_sum(digits: Column) -> Column:
    """The check sum of a card number: every second digit from the end
    counts double, less nine if that exceeds nine."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(at % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(found: Column, key: str) -> Column:
    def checked(body: Column) -> Column:
        return F.concat(body, ((10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))

    digits = _digits(found)
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.when(_luhn_sum(digits) % 10 == 0, _in_format(found, _let(body, checked)))


def _phone(found: Column, key: str) -> Column:
    digits = _digits(found)
    country = F.greatest(F.length(digits) - 10, F.lit(0))  # its digits stay
    own = F.substr(digits, country + 1, F.length(digits))
    return _in_format(found, F.concat(F.substr(digits, F.lit(1), country), permuted_digits(own, key, "phone")))


def _social(found: Column, key: str) -> Column:
    """Valid numbers are permuted among themselves: areas 001 to 899 without
    666, groups 01 to 99 and serials 0001 to 9999."""
    area, group, serial = (part.cast("long") for part in (F.substr(found, F.lit(1), F.lit(3)), F.substr(found, F.lit(5), F.lit(2)), F.substr(found, F.lit(8), F.lit(4))))
    place = (area - 1 - (area > 666).cast("int")) * _SOCIAL_LOW + (group - 1) * 9999 + serial - 1

    def written(new: Column) -> Column:
        area = F.floor(new / _SOCIAL_LOW) + 1
        low = new % _SOCIAL_LOW
        parts = (area + (area > 665).cast("int"), 3), (F.floor(low / 9999) + 1, 2), (low % 9999 + 1, 4)
        return F.concat_ws("-", *(F.lpad(part.cast("string"), size, "0") for part, size in parts))

    valid = ~found.rlike("^(000|666|9)|-00-|-0000$")
    return F.when(valid, _let(permuted(place, F.lit(_SOCIAL_HIGH), F.lit(_SOCIAL_LOW), key, "social"), written))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, "[.]"), lambda part: part.cast("int"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    def dotted(new: Column) -> Column:
        return F.concat_ws(".", *(F.shiftright(new, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)))

    new = permuted(number, F.lit(65536), F.lit(65536), key, "address")
    return F.when(F.array_max(parts) < 256, _let(new, dotted))


def _date(found: Column, key: str) -> Column:
    def read(pattern: str) -> Column:
        day = F.date_diff(F.try_to_date(found, pattern), F.lit(_FIRST_DAY).cast("date"))
        return F.when(day.between(0, _DAY_HIGH * _DAY_LOW - 1), F.struct(day.cast("long").alias("day"), F.lit(pattern).alias("pattern")))

    def as_date(day: Column) -> Column:
        return F.date_add(F.lit(_FIRST_DAY).cast("date"), day.cast("int"))

    def moved(date: Column) -> Column:
        # A date is read month first only if it has no other reading. So must its
        # pseudonym be, or it could equal that of a day written first.
        month_first = date["pattern"] == "MM/dd/yyyy"

        def turn(day: Column, at: Column) -> Column:
            settled = (at > 0) & (~month_first | (F.dayofmonth(as_date(day)) > 12))
            return F.when(settled, day).otherwise(permuted(day, F.lit(_DAY_HIGH), F.lit(_DAY_LOW), key, "date"))

        turns = F.sequence(F.lit(0), F.when(month_first, _MOST_TURNS).otherwise(0))
        return _let(as_date(F.aggregate(turns, date["day"], turn)), lambda day: F.coalesce(*(
            F.when(date["pattern"] == pattern, F.date_format(day, pattern)) for pattern in _DATE_PATTERNS
        )))

    return _let(F.coalesce(*map(read, _DATE_PATTERNS)), moved)


def _email(found: Column, key: str) -> Column:
    return F.concat(F.substr(_digest(key, "email", F.lower(found)), F.lit(1), F.lit(16)), F.lit("@example.invalid"))


def _secret(found: Column, key: str) -> Column:
    new = F.substr(_digest(key, "secret", F.lower(found)), F.lit(1), F.length(found))
    return F.when(found == F.lower(found), new).otherwise(F.upper(new))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it is not
    valid: a card number with a wrong check digit, a day that does not exist."""
    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    new = (
        F.when(found.contains("@"), _email(found, key))
        .when(whole(ADDRESS), _address(found, key))
        .when(whole(DATE), _date(found, key))
        .when(whole(SOCIAL), _social(found, key))
        .when(whole(PHONE), _phone(found, key))
        .when(whole(CARD), _card(found, key))
        .otherwise(_secret(found, key))
    )
    return F.coalesce(new, found)


def pseudonymise(docs: DataFrame, key: str | None = None, text_column: str = "text") -> DataFrame:
    """The documents with all personal data in ``text_column`` replaced.

    The other columns, null and empty texts and texts without personal data
    stay as they are. ``key`` decides the pseudonyms: the same key links
    values between runs, and whoever has it can undo the permutations. It is
    part of the query plan, so keep plans and event logs as safe as the key.
    Without one, the session setting ``spark.meterline.pseudonymKey`` counts,
    or else a new key is drawn that nobody learns.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    text = docs[text_column]
    between = F.split(text, ANY, -1)
    new = F.concat(F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda found: pseudonym(found, key)), F.array(F.lit("")))
    rebuilt = F.array_join(F.zip_with(between, new, lambda before, value: F.concat(before, value)), "")
    return docs.withColumn(text_column, F.when(text.rlike("[0-9@]") & text.rlike(ANY), rebuilt).otherwise(text))


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the personal data in all documents."""
    return pseudonymise(spark.read.parquet(f"{tables_dir}/documents.parquet"))
