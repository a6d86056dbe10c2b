"""Replace personal numbers, dates and addresses by format-preserving pseudonyms, in SQL functions.

Numbers and dates are checked first (check digits, octets, calendar), so that figures which only look
like them stay. Each is then permuted by a keyed Feistel network within the values of its format: a
card number becomes another valid card number, a date another date, written the same way. Equal
values get equal pseudonyms in all documents, different values different ones, and nobody can invert
them without the key.

========  ==========================================================  =================================
kind      form                                                        what stays
========  ==========================================================  =================================
card      13 to 19 digits, in groups or not, with a right check digit  length, groups, a right check digit
phone     (234) 567-8901, 234-567-8901, 234.567.8901, each with a      country code, form
          country code or not; +44 20 7946 0958
account   GB82 WEST 1234 5698 7654 32 (IBAN) with right check digits   country, bank's letters, right check digits
national  123-45-6789                                                 form
address   four octets                                                 being an address
date      2024-06-30, 2024/06/30, 30/06/2024, 30.06.2024 of 1800 to    form; whether the day is beyond the 12th
          2199; 06/30/2024 where no day/month is valid
e-mail    name@domain                                                 being an address (at example.com)
========  ==========================================================  =================================

Cards are looked for in rows of numbers too. A card's first group has four digits or more, the others but
the last have three, as they are printed; shorter groups are rows of small figures. Ten digits in one piece are
left alone, because nothing tells a phone number from any other.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import stable_path
from reelcast.sources.tables import publish, published

ROUNDS = 10
# Possessive quantifiers and the characters barred before each form keep matching linear in long runs.
EMAIL = r"(?<![\w.+%-])[\w.+%-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}+"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d)"
PHONE = (r"(?:(?<![\w+])\+\d{1,3}[ .-])?(?<![\d.])(?:(?:\(\d{3}\) |\d{3}-)\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?!\.?\d)"
         r"|(?<![\w+])\+\d{1,3}(?:[ .-]\d{2,5}){2,5}(?![ .-]?\d)")
ACCOUNT = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
NATIONAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
OTHERS = "|".join((EMAIL, ADDRESS, DATE, PHONE, ACCOUNT, NATIONAL))
# Numbers in a row, 13 digits or more, none of which starts another form: cards can be anywhere among them.
NUMBERS = rf"(?<!\d)(?=(?:\d[ -]?+){{13}})\d++(?:[ -](?!{OTHERS})\d++)*+"
PRIVATE = f"{OTHERS}|{NUMBERS}"
CARD = r"^(?:\d{13,19}|\d{4,12}(?:[ -]\d{3,})*[ -]\d+)$"
CARD_GROUPS = 6
# Numbers in a row whose text is put together at once, so that long rows take time in proportion.
ROW_PIECE = 40
# Days from 1800-01-01 to 2199-12-31, as a product of the sizes of a date's two halves.
DAYS = (773, 189)
# Two in five days are among the first twelve of a month, so that this many turns always find another.
TURNS = 60


def _digest(size: Column, *parts: Column) -> Column:
    """A keyed number from 0 to size - 1."""
    code = F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
    return F.pmod(F.conv(F.substring(code, 1, 15), 16, 10).cast("long"), size)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: Column, kind: str) -> Column:
    """Permute the pairs of two halves: a struct of ``left`` below sizes[0] and ``right`` below sizes[1]."""
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    def turn(pair: Column, i: Column) -> Column:
        a, b, odd = pair["left"], pair["right"], i % 2 == 1
        return F.struct(
            F.when(odd, (a + _digest(sizes[0], key, F.lit(kind), i, b)) % sizes[0]).otherwise(a).alias("left"),
            F.when(odd, b).otherwise((b + _digest(sizes[1], key, F.lit(kind), i, a)) % sizes[1]).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits (2 to 18)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    rest = n - half
    sizes = tuple(F.rpad(F.lit("1"), k + 1, "0").cast("long") for k in (half, rest))
    both = feistel(F.left(digits, half), F.right(digits, rest), sizes, key, kind)
    return F.transform(F.array(both), lambda p: F.concat(
        F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), rest, "0")))[0]


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, which is a multiple of ten for valid numbers."""
    each = F.split(F.reverse(digits), "")
    values = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _refilled(form: Column, digits: Column) -> Column:
    """The form with its digits replaced in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    filled = F.aggregate(F.split(form, ""), start, lambda done, c: F.when(c.rlike("[0-9]"), F.struct(
        F.concat(done["text"], F.substring(digits, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at"))))
    return filled["text"]


def _card(found: Column, key: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = permuted_digits(F.left(digits, F.length(digits) - 1), key, "card")

    def with_check(new: Column) -> Column:
        check = F.pmod(-check_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")
        return _refilled(found, F.concat(new, check))

    return F.transform(F.array(body), with_check)[0]


def _is_card(form: Column) -> Column:
    digits = F.regexp_replace(form, "[^0-9]", "")
    return F.when(form.rlike(CARD) & F.length(digits).between(13, 19), check_sum(digits) % 10 == 0).otherwise(False)


def _cards(found: Column, key: Column) -> Column:
    """Numbers in a row with the cards among them replaced, and how many were: at each number the longest card."""
    def replaced(groups: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            forms = F.transform(F.sequence(F.least(F.lit(CARD_GROUPS), F.size(groups) - i + 1), F.lit(1)), lambda k: F.struct(
                k.alias("k"), F.regexp_replace(F.array_join(F.slice(groups, i, k), ""), "[ -]$", "").alias("form")))
            cards = F.filter(forms, lambda f: _is_card(f["form"]))

            def added(card: Column) -> Column:
                end = F.right(F.element_at(groups, (i + card["k"] - 1).cast("int")), F.lit(1))
                return F.struct(
                    F.concat(done["text"], _card(card["form"], key), F.when(end.rlike("[ -]"), end).otherwise("")).alias("text"),
                    (done["n"] + 1).alias("n"), (i + card["k"]).alias("next"))

            kept = F.struct(F.concat(done["text"], F.element_at(groups, i)).alias("text"), done["n"].alias("n"), (i + 1).alias("next"))
            chosen = F.transform(F.slice(cards, 1, 1), added)
            return F.when(i < done["next"], done).otherwise(F.coalesce(F.get(chosen, F.lit(0)), kept))

        def piece(done: Column, first: Column) -> Column:
            start = F.struct(F.lit("").alias("text"), done["n"].alias("n"), done["next"].alias("next"))
            own = F.aggregate(F.sequence(first, F.least(first + ROW_PIECE - 1, F.size(groups))), start, step)
            return F.transform(F.array(own), lambda new: F.struct(
                F.concat(done["texts"], F.array(new["text"])).alias("texts"), new["n"].alias("n"), new["next"].alias("next")))[0]

        start = F.struct(F.array().cast("array<string>").alias("texts"), F.lit(0).alias("n"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups), F.lit(ROW_PIECE)), start, piece,
                           lambda done: F.struct(F.array_join(done["texts"], "").alias("text"), done["n"].alias("n")))

    return F.transform(F.array(F.regexp_extract_all(found, F.lit("[0-9]+[ -]?"), F.lit(0))), replaced)[0]


def _phone(found: Column, key: Column) -> Column:
    """The last ten digits change, or those after a country code where they are fewer."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    own = F.least(F.lit(10), F.length(digits) - F.when(~found.startswith("+"), 0).when(found.rlike("^[+][17][ .-]"), 1).otherwise(2))
    return _refilled(found, F.concat(F.left(digits, F.length(digits) - own), permuted_digits(F.right(digits, own), key, "phone")))


def _remainder(account: Column) -> Column:
    """What an account number leaves when divided by 97, its first four characters last and letters as 10 to 35."""
    each = F.split(F.concat(F.substring(account, F.lit(5), F.length(account)), F.left(account, F.lit(4))), "")
    return F.aggregate(each, F.lit(0), lambda sum_, c: F.when(c.rlike("[0-9]"), (sum_ * 10 + c.try_cast("int")) % 97).otherwise(
        (sum_ * 100 + F.ascii(c) - 55) % 97))


def _account(found: Column, key: Column) -> Column:
    """A valid account number with up to 16 of its last digits changed; null for others."""
    plain = F.replace(found, F.lit(" "))
    digits = F.regexp_replace(F.substring(plain, F.lit(5), F.length(plain)), "[^0-9]", "")
    own = F.least(F.lit(16), F.length(digits))
    body = F.concat(F.left(digits, F.length(digits) - own), permuted_digits(F.right(digits, own), key, "account"))

    def with_check(new: Column) -> Column:
        zeroed = _refilled(found, F.concat(F.lit("00"), new))
        check = F.lpad((98 - _remainder(F.replace(zeroed, F.lit(" ")))).cast("string"), 2, "0")
        return _refilled(found, F.concat(check, new))

    return F.when((_remainder(plain) == 1) & (F.length(digits) > 1), F.transform(F.array(body), with_check)[0])


def _address(found: Column, key: Column) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    size = F.lit(1 << 16).cast("long")
    pair = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (size, size), key, "address")
    new = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.floor(p["left"] / 256), p["left"] % 256, F.floor(p["right"] / 256), p["right"] % 256))[0]
    return F.when(F.forall(octets, lambda o: o < 256), new)


def _date(found: Column, key: Column) -> Column:
    first, sizes = F.to_date(F.lit("1800-01-01")), tuple(F.lit(n).cast("long") for n in DAYS)

    def another(day: Column) -> Column:
        pair = feistel(F.floor(day / DAYS[1]), day % DAYS[1], sizes, key, "date")
        return F.transform(F.array(pair), lambda p: F.date_add(first, (p["left"] * DAYS[1] + p["right"]).cast("int")))[0]

    def moved(form: str) -> Column:
        day = F.try_to_timestamp(found, F.lit(form)).cast("date")
        # Days beyond the 12th stay so: they alone can be written month first, and are then still read that way.
        new = F.transform(F.array(day), lambda old: F.aggregate(
            F.sequence(F.lit(1), F.lit(TURNS)), another(F.datediff(old, first)),
            lambda d, _: F.when((F.dayofmonth(d) > 12) == (F.dayofmonth(old) > 12), d).otherwise(another(F.datediff(d, first)))))[0]
        n = F.datediff(day, first)
        return F.when((n >= 0) & (n < DAYS[0] * DAYS[1]), F.date_format(new, form))

    return (F.when(found.contains("-"), moved("yyyy-MM-dd")).when(found.rlike("^[0-9]{4}/"), moved("yyyy/MM/dd"))
            .when(found.contains("/"), F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))).otherwise(moved("dd.MM.yyyy")))


def _email(found: Column, key: Column) -> Column:
    return F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws("|", key, F.lit("e-mail"), F.lower(found)), 256), 1, 16),
                    F.lit("@example.com"))


def pseudonym(found: Column, key: Column) -> Column:
    """One match of ``PRIVATE`` as ``text`` with its valid values replaced, and their number ``n``."""
    def is_a(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    def one(new: Column) -> Column:
        return F.transform(F.array(new), lambda v: F.struct(
            F.coalesce(v, found).alias("text"), F.when(v.isNull(), 0).otherwise(1).alias("n")))[0]

    return (F.when(found.contains("@"), one(_email(found, key))).when(is_a(ADDRESS), one(_address(found, key)))
            .when(is_a(DATE), one(_date(found, key))).when(is_a(PHONE), one(_phone(found, key)))
            .when(is_a(ACCOUNT), one(_account(found, key)))
            .when(is_a(NATIONAL), one(_refilled(found, permuted_digits(F.regexp_replace(found, "-", ""), key, "national"))))
            .otherwise(_cards(found, key)))


def with_pseudonyms(df: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal values of each whole text; a null text stays null.

    ``key`` is the secret that ties pseudonyms to values; plans do not show it. ``count`` names a column to add
    with the number of replaced values, in place of one of that name. Other columns and rows stay as they are.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    value, secret = F.col(f"`{text}`"), F.col("__key")
    found, new = "__found", "__new"
    marked = df.withColumn("__key", df.sparkSession.createDataFrame([(key,)], "key string").scalar()).withColumn(found, F.when(value.rlike("[0-9@]"), F.regexp_extract_all(value, F.lit(PRIVATE), F.lit(0))))
    marked = marked.withColumn(new, F.transform(found, lambda f: pseudonym(f, secret)))
    pieces = F.split(value, PRIVATE, -1)
    values = F.col(f"{new}.text")
    joined = F.array_join(F.flatten(F.zip_with(pieces, F.concat(values, F.array(F.lit(""))), lambda p, v: F.array(p, v))), "")
    done = marked.withColumn(text, F.when(F.size(found) > 0, joined).otherwise(value))
    if count:
        done = done.withColumn(count, F.coalesce(F.aggregate(new, F.lit(0), lambda total, v: total + v["n"]), F.lit(0)))
    return done.drop(found, new, "__key")


def stored_key(spark: SparkSession) -> str:
    """The secret in the environment variable PSEUDONYM_KEY or, without it, a random one.

    The random key is made once and kept in the shared folder, so that later jobs give equal pseudonyms. Who can
    read that folder can read the key.
    """
    if own := os.environ.get("PSEUDONYM_KEY"):
        return own
    folder = stable_path(spark, "pseudonym-key")
    if published(spark, folder) is None:
        publish(spark, folder, secrets.token_hex(32))
    return published(spark, folder)
