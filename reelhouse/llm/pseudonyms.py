"""Replace personal data in texts with pseudonyms of the same format.

Phone numbers, payment cards, bank accounts (IBAN), IPv4 addresses, social security numbers and dates are
validated (check digits, ranges, the calendar) and permuted within their format by a keyed
Feistel network: every value maps to one other valid value and no two to the same, so equal
values stay linked across documents. The local part and the host of an e-mail address have
no such format; they become a keyed digest. Values that fail validation are left alone.

Everything is built of SQL expressions. A null text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

# A number doesn't continue on either side. Quantifiers are bounded or possessive, so that
# very long runs of one kind of character are passed over in one go.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
CARD = r"(?<![\d])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\d)"
SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
# Country codes of one or two digits are listed; all others have three. "(0)" is left out when dialling from abroad.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
DIGIT = r"(?:[ \u00A0\u202F./()-]{0,3}\d)"
# Where the length is known, a number that follows is not taken in. Others have 8 to 15 digits in all.
LENGTHS = rf"(?:(?<=\+1){DIGIT}{{10}}|(?<=\+3[34]|\+3[34].?\(0\)){DIGIT}{{9}}|(?<=\+44|\+44.?\(0\)){DIGIT}{{10}}|(?<=\+49|\+49.?\(0\)){DIGIT}{{6,11}}|{DIGIT}{{5,12}})"
INTERNATIONAL = rf"(?=\+{DIGIT}{{8}}){COUNTRY}{LENGTHS}"
# Digits without any grouping could as well be an ISBN or another number, so they are left alone.
NATIONAL = "|".join((
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",  # (643) 555-5742
    r"0[1-9](?:[ \u00A0\u202F.-]\d{2}){4}",  # 01 23 45 67 89
    r"[6-9]\d{2}(?:(?:[ \u00A0-]\d{3}){2}|(?:[ \u00A0.-]\d{2}){3})|[89]\d[ \u00A0.-]\d{3}(?:[ \u00A0.-]\d{2}){2}",  # 612 345 678, 91 123 45 67
    # 030 1234567, (030) 12345-67, 0171/1234567, 020 7946 0958
    rf"(?={DIGIT}{{9}})(?:\(0[1-9]\d{{1,3}}\)|0[1-9]\d{{1,4}})(?: ?[/-] ?| ?)(?<!\d)(?:\d{{5,8}}(?:-\d{{1,4}})?|\d{{2,4}}(?:[ -]\d{{2,4}}){{1,3}})",
))
PHONE = rf"(?<!\d)(?:{INTERNATIONAL}|{NATIONAL})(?!\d)"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!\d)"
# Characters in an account number (IBAN) by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}
ACCOUNT = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in ACCOUNT_LENGTHS.items()
)
# The look-aheads dismiss most characters of a text at once.
NUMBER = (
    rf"(?:(?=[\d(+])(?:{'|'.join((ADDRESS, CARD, SECURITY, PHONE, DATE))})"
    rf"|(?=[A-Z]{{2}}\d\d)(?<![A-Za-z0-9])(?:{ACCOUNT})(?![A-Za-z0-9]))"
)

FIRST_DAY, N_DAYS = "1900-01-01", 73_049  # up to the end of 2099; 73,049 is 4297 x 17
DATE_STEPS = 128


def permuted(high: Column, low: Column, n_high: Column | int, n_low: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (high, low) under (n_high, n_low), as struct<high, low>.

    Each round adds a keyed digest of one half to the other, in turn.
    """

    def digest(half: Column, step: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def mixed(pair: Column, step: Column) -> Column:
        even = step % 2 == 0
        return F.struct(
            F.when(even, (pair["high"] + digest(pair["low"], step)) % n_high).otherwise(pair["high"]).alias("high"),
            F.when(even, pair["low"]).otherwise((pair["low"] + digest(pair["high"], step)) % n_low).alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed)


def _digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another run of as many digits, for 2 to 36 of them."""
    n_low = F.floor(F.length(digits) / 2).cast("int")
    n_high = F.length(digits) - n_low

    def power_of_ten(exponent: Column) -> Column:
        return F.rpad(F.lit("1"), exponent + 1, F.lit("0")).cast("long")

    pair = permuted(
        F.left(digits, n_high), F.right(digits, n_low), power_of_ten(n_high), power_of_ten(n_low), key, kind
    )
    padded = F.transform(
        F.array(pair), lambda p: F.concat(F.lpad(p["high"].cast("string"), n_high, F.lit("0")), F.lpad(p["low"].cast("string"), n_low, F.lit("0")))
    )
    return padded[0]


def _refilled(shape: Column, digits: Column) -> Column:
    """`shape` with its digits replaced by these, in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def step(state: Column, character: Column) -> Column:
        is_digit = character.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, digits.substr(state["used"] + 1, F.lit(1))).otherwise(character)).alias("text"),
            (state["used"] + is_digit.cast("int")).alias("used"),
        )

    return F.aggregate(F.split(shape, ""), start, step, lambda state: state["text"])


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key, "address")
    octets = F.transform(
        F.array(pair), lambda p: F.concat_ws(".", F.floor(p["high"] / 256), p["high"] % 256, F.floor(p["low"] / 256), p["low"] % 256)
    )
    return F.when(~F.exists(parts, lambda part: part > 255), octets[0])


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit that belongs behind these digits."""

    def weighed(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.floor(value / 10).cast("int") + value % 10

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda total, d: total + d)
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    """All digits but the check digit are permuted; the new check digit fits them."""
    digits = _digits_of(value)
    body = F.left(digits, F.length(digits) - 1)
    renewed = F.transform(F.array(_permuted_digits(body, key, "card")), lambda new: F.concat(new, _check_digit(new)))
    return F.when(F.right(digits, F.lit(1)) == _check_digit(body), _refilled(value, renewed[0]))


def _account_remainder(account: Column, country: Column, check: Column) -> Column:
    """What is left of account, country and check digits modulo 97, with letters read as 10 to 35."""

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    characters = F.split(F.concat(F.replace(account, F.lit(" "), F.lit("")), country, check), "")
    return F.aggregate(characters, F.lit(0), step)


def _account(value: Column, key: str) -> Column:
    """Country, letters and spaces stay; digits are permuted and get the check digits that fit them."""
    country, check, account = F.left(value, F.lit(2)), value.substr(3, 2), value.substr(F.lit(5), F.length(value))
    digits = _digits_of(account)
    valid = check.between("02", "98") & (F.length(digits) > 1) & (_account_remainder(account, country, check) == 1)

    def written(new: Column) -> Column:
        return F.concat(country, F.lpad((98 - _account_remainder(new, country, F.lit("00"))).cast("string"), 2, "0"), new)

    return F.when(valid, F.transform(F.array(_refilled(account, _permuted_digits(digits, key, "account"))), written)[0])


def _security_number(value: Column, key: str) -> Column:
    """Area 001-899 but 666, group 01-99, serial 0001-9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    place = area - F.when(area > 666, 2).otherwise(1)
    pair = permuted(place * 99 + group - 1, serial - 1, 898 * 99, 9999, key, "security number")

    def written(p: Column) -> Column:
        new_area = F.floor(p["high"] / 99) + 1
        new_area = new_area + F.when(new_area > 665, 1).otherwise(0)
        return F.format_string("%03d-%02d-%04d", new_area, p["high"] % 99 + 1, p["low"] + 1)

    return F.when(valid, F.transform(F.array(pair), written)[0])


def _american_number(digits: Column, key: str) -> Column:
    """Another area code, exchange and line; a code from 200 on becomes one from 200 on."""
    area, exchange, line = digits.substr(1, 3).cast("long"), digits.substr(4, 3).cast("long"), digits.substr(7, 4).cast("long")

    def first(code: Column) -> Column:
        return F.when(code < 200, 0).otherwise(200)

    def size(code: Column) -> Column:
        return F.when(code < 200, 200).otherwise(800)

    codes = (area - first(area)) * size(exchange) + exchange - first(exchange)
    pair = permuted(codes, line, size(area) * size(exchange), 10_000, key, "american phone")

    def written(p: Column) -> Column:
        new_area = F.floor(p["high"] / size(exchange)) + first(area)
        return F.format_string("%03d%03d%04d", new_area, p["high"] % size(exchange) + first(exchange), p["low"])

    return F.transform(F.array(pair), written)[0]


def _phone(value: Column, key: str) -> Column:
    """The country code or the leading zero stays; the digits after it are permuted.

    So a number is replaced alike with either of them. In North America neither the area code nor
    the exchange starts with 0 or 1; where that holds before, it holds afterwards.
    """
    prefix = F.regexp_extract(value, rf"^(?:{COUNTRY}|\(?0)", 0)
    number = value.substr(F.length(prefix) + 1, F.length(value))
    digits = _digits_of(number)
    american = prefix.isin("", "+1") & (F.length(digits) == 10)
    return F.concat(prefix, _refilled(number, F.when(american, _american_number(digits, key)).otherwise(_permuted_digits(digits, key, "phone"))))


def _date(value: Column, key: str) -> Column:
    """A calendar date from 1900 to 2099 becomes another one, written the same way.

    With slashes the month comes first, unless only the other order gives a date. For such dates
    to keep their order, days after the 12th are permuted among themselves, and so are the others:
    the permutation of all dates is repeated until it comes to one of the same kind. `DATE_STEPS`
    is far beyond the longest way there; one date in 10^28 would need more.
    """

    def late(day: Column) -> Column:
        return F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))) > 12

    def another(day: Column) -> Column:
        pair = permuted(F.floor(day / 17), day % 17, N_DAYS // 17, 17, key, "date")
        return F.transform(F.array(pair), lambda p: p["high"] * 17 + p["low"])[0]

    def renewed(form: str) -> Column:
        day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date")).cast("long")
        new = F.aggregate(
            F.sequence(F.lit(1), F.lit(DATE_STEPS)), another(day), lambda new, _: F.when(late(new) == late(day), new).otherwise(another(new))
        )
        return F.when((day >= 0) & (day < N_DAYS), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")), form))

    return (
        F.when(value.contains("-"), renewed("yyyy-MM-dd"))
        .when(value.contains("."), renewed("dd.MM.yyyy"))
        .otherwise(F.coalesce(renewed("MM/dd/yyyy"), renewed("dd/MM/yyyy")))
    )


def _email(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256)
    letters = F.translate(F.left(digest, F.lit(20)), "0123456789", "ghijklmnop")
    return F.concat(letters, F.lit("@mail.invalid"))


def _number(value: Column, key: str) -> Column:
    """What stands for a value that `NUMBER` matched; null if the value is not valid."""
    return (
        F.when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), _security_number(value, key))
        .when(value.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})$"), _date(value, key))
        .when(value.rlike(r"^(\d{13,}|\d{4}([ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})$"), _card(value, key))
        .when(value.rlike("^[A-Z]"), _account(value, key))
        .otherwise(_phone(value, key))
    )


def _replaced(text: Column, pattern: str, renew) -> Column:
    """The text with `renew` applied to every match, where it gives a value."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def joined(before: Column, value: Column) -> Column:
        return F.when(value.isNull(), before).otherwise(F.concat(before, F.coalesce(renew(value), value)))

    return F.array_join(F.zip_with(between, found, joined), "")


def pseudonymized(text: Column, key: str) -> Column:
    """The text with every valid personal value replaced under this key."""
    without_emails = F.when(text.contains("@"), _replaced(text, EMAIL, lambda v: _email(v, key))).otherwise(text)
    # As an array's element, the text is computed once for all its uses.
    return F.transform(
        F.array(without_emails),
        lambda t: F.when(t.rlike(NUMBER), _replaced(t, NUMBER, lambda v: _number(v, key))).otherwise(t),
    )[0]
