"""Replaces personal data by pseudonyms of the same format.

Valid card numbers, phone numbers, addresses and dates are permuted by a Feistel network
under a secret key: each stays valid, equal values get equal pseudonyms in all documents,
and who has the key can turn them back. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.spans import between, matches, replaced

ROUNDS = 8
# The Gregorian calendar repeats after 146,097 days, which is 189 * 773.
FIRST_DAY, DAY_HALVES = "1800-01-01", (189, 773)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_YEAR, _MONTH, _DAY = r"(?:1[89]|2[01])\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
_ISO_DATE = rf"(?<![\d-]){_YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
_DAY_MONTH_YEAR = "|".join(rf"(?:{_DAY}{s}{_MONTH}|{_MONTH}{s}{_DAY}){s}{_YEAR}" for s in (r"\.", "/", "-"))
_DATE = rf"{_ISO_DATE}|(?<![\d./-])(?:{_DAY_MONTH_YEAR})(?![\d/-]|\.\d)"
# What stands between groups of a phone number; a date after it is no further group.
_GAP = rf"(?: ?[/-] ?|[ .])(?!{_DATE})"
_ALONE = r"(?<![\w.,+/-])(?<!\d )"
_GROUPED_PHONE = r"[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
# Cards in their usual groups, wherever these start in a row of digits, and rows in any groups.
_USUAL_CARD = r"(?<!\d)(?=(\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d))"
_ANY_CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
# Java's matcher calls itself for each repeat of a group, and long texts would end its stack, unless
# the group always has the same length or the repeat is possessive.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@(?!\.)(?:(?!\.\.)[A-Za-z0-9.-])*\.[A-Za-z]{2,}",
    "phone": rf"\+\d{{1,3}}{_GROUPED_PHONE}(?!\d)",
    "international": rf"\+[1-9](?:(?:[ ./-]?\(|\)[ ./-]?|{_GAP}(?=\d\d|\d[ ./-]\d\d))?\d){{6,14}}(?!\d)",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": _DATE,
    # With a leading zero, as in Germany, France and Britain; then as in America and in Spain.
    "trunk": rf"{_ALONE}\(?0[1-9](?:(?:\){_GAP}|\)|{_GAP}(?=\d\d))?\d){{7,10}}(?!\d)",
    "american": rf"{_ALONE}(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{{3}}[ .-]\d{{4}}(?!\d|[ -]\d{{3}})",
    "spanish": rf"{_ALONE}(?:[6-9]\d\d(?: \d\d){{3}}|9\d \d{{3}} \d\d \d\d|[6-9]\d\d-\d{{3}}-\d{{3}})(?![ -]?\d)",
    # Cards are looked for inside.
    "card": rf"(?<![\d.])\d(?:(?:[ -](?!{_DATE}))?\d){{12,}}+",
}
# All but mail addresses start with one of a few signs, which is quick to see.
ANY = rf"{PATTERNS['email']}|(?=[+(\d])(?:{'|'.join(p for kind, p in PATTERNS.items() if kind != 'email')})"


def permute(high: Column, low: Column, a: Column, b: Column, key: str, kind: str, back: bool = False) -> Column:
    """A keyed permutation of the numbers ``high * b + low`` with ``high < a`` and ``low < b``."""
    sign = -1 if back else 1

    def noise(turn: Column, value: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), a.cast("string"), value.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def turn(done: Column, k: Column) -> Column:
        new_high = F.pmod(done["high"] + sign * F.pmod(noise(k, done["low"]), a), a)
        new_low = F.pmod(done["low"] + sign * F.pmod(noise(k, done["high"]), b), b)
        odd = k % 2 == 1
        return F.struct(F.when(odd, new_high).otherwise(done["high"]).alias("high"), F.when(odd, done["low"]).otherwise(new_low).alias("low"))

    turns = range(ROUNDS, 0, -1) if back else range(1, ROUNDS + 1)
    start = F.struct(high.cast("bigint").alias("high"), low.cast("bigint").alias("low"))
    return F.aggregate(F.array(*[F.lit(k) for k in turns]), start, turn, lambda done: done["high"] * b + done["low"])


def characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by those of ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(done: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        new = F.when(is_digit, F.substr(digits, done["at"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(done["out"], new).alias("out"), (done["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(characters(value), start, put, lambda done: done["out"])


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid when it follows ``digits`` (Luhn's rule)."""
    def worth(c: Column, i: Column) -> Column:
        n = c.cast("int")
        return F.when(i % 2 == 1, n).when(n > 4, 2 * n - 9).otherwise(2 * n)

    total = F.aggregate(F.transform(characters(F.reverse(digits)), worth), F.lit(0), lambda n, x: n + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def permute_digits(digits: Column, key: str, kind: str, back: bool) -> Column:
    """Permute numbers of up to 18 digits among those with as many digits."""
    n = F.length(digits)
    n_low = F.floor(n / 2).cast("int")
    n_high = n - n_low
    ten_to = lambda k: F.rpad(F.lit("1"), k + 1, F.lit("0")).cast("bigint")
    high, low = F.substr(digits, F.lit(1), n_high), F.substr(digits, n_high + 1, n_low)
    return F.lpad(permute(high, low, ten_to(n_high), ten_to(n_low), key, kind, back).cast("string"), n, F.lit("0"))


def walk(start: Column, fits: Callable[[Column], Column], step: Callable[[Column], Column], most: int) -> Column:
    """``start`` after as many steps as it takes to fit. If ``step`` is a permutation, so is
    this among the values that fit."""
    return F.aggregate(F.array_repeat(F.lit(0), most), start, lambda x, _: F.when(fits(x), x).otherwise(step(x)))


def hide_cards(value: Column, key: str, back: bool) -> Column:
    """A row of digits with the valid cards in it permuted, those in usual groups first."""
    body = lambda card: F.substr(digits_of(card), F.lit(1), F.length(digits_of(card)) - 1)
    is_valid = lambda card: check_digit(body(card)) == F.right(card, F.lit(1))
    usual = lambda row: F.regexp_extract_all(row, F.lit(_USUAL_CARD), F.lit(1))

    def permuted(card: Column) -> Column:
        new = F.transform(F.array(permute_digits(body(card), key, "card", back)), lambda b: F.concat(b, check_digit(b)))
        return refill(card, F.get(new, F.lit(0)))

    def hidden(card: Column) -> Column:
        # A card in unusual groups must not come to hold a valid one in usual groups.
        fits = lambda x: ~F.exists(usual(x), lambda part: (part != x) & is_valid(part))
        return walk(permuted(card), fits, permuted, 12)

    cards = F.filter(F.concat(usual(value), F.regexp_extract_all(value, F.lit(_ANY_CARD), F.lit(0))), is_valid)
    return F.aggregate(F.array_distinct(cards), value, lambda done, card: F.when(F.contains(done, card), F.replace(done, card, hidden(card))).otherwise(done))


def hide_phone(value: Column, key: str, back: bool) -> Column:
    """A phone number with its digits permuted after the country or trunk prefix. But for
    numbers in groups of 3, 3 and 4 after a country, the next digit stays too, as it tells
    valid area codes."""
    grouped = F.regexp_extract(value, rf"^\+\d{{1,3}}?(?={_GROUPED_PHONE}$)", 0)
    countries = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
    prefix = F.regexp_extract(value, rf"^(?:\+(?:{countries})(?:[ ./-]?\(0\))?\D*\d|\(?0\d|1[ .-]\(?\d|\(?\d)", 0)
    kept = F.when(grouped != "", grouped).otherwise(prefix)
    local = F.substr(value, F.length(kept) + 1)
    return F.concat(kept, refill(local, permute_digits(digits_of(local), key, "phone", back)))


def move_day(date: Column, key: str, back: bool) -> Column:
    """A keyed permutation of the dates from 1800 to 2199."""
    a, b = (F.lit(x).cast("bigint") for x in DAY_HALVES)
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(date, first)
    return F.date_add(first, permute(F.floor(day / DAY_HALVES[1]), F.pmod(day, F.lit(DAY_HALVES[1])), a, b, key, "date", back).cast("int"))


def hide_date(value: Column, key: str, back: bool) -> Column:
    """The pseudonym of a date with the year last; null if there is no such date.

    Days up to 12 stay so, and fields of one digit too: then the order of day and month and
    the form can be read from the pseudonym as from the date.
    """
    field = lambda k: F.get(F.split(value, "[./-]"), F.lit(k))
    month_first = field(1).cast("int") > 12
    day, month = F.when(month_first, field(1)).otherwise(field(0)), F.when(month_first, field(0)).otherwise(field(1))
    date = F.try_to_date(F.concat_ws("-", field(2), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")

    def fits(x: Column) -> Column:
        short = lambda text, n: (F.length(text) == 2) | (n < 10)
        return ((F.day(x) > 12) == (day.cast("int") > 12)) & short(day, F.day(x)) & short(month, F.month(x))

    def written(x: Column) -> Column:
        two = lambda n, text: F.lpad(n.cast("string"), F.length(text), F.lit("0"))
        new_day, new_month = two(F.day(x), day), two(F.month(x), month)
        return refill(value, F.concat(F.when(month_first, F.concat(new_month, new_day)).otherwise(F.concat(new_day, new_month)), F.year(x).cast("string")))

    new = walk(move_day(date, key, back), fits, lambda x: move_day(x, key, back), 96)
    return F.when(date.isNotNull(), F.get(F.transform(F.array(new), written), F.lit(0)))


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of a match of ``ANY``, or the value of one with ``back``.

    Numbers that aren't valid cards or dates stay. Mail addresses get a keyed digest under a
    reserved domain, which can't be turned back.
    """

    octet = lambda k: F.get(F.split(value, r"\."), F.lit(k)).cast("bigint")
    half = F.lit(65536).cast("bigint")
    address = permute(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), half, half, key, "ip", back)
    ip = F.concat_ws(".", *[F.pmod(F.shiftright(address, k), F.lit(256)).cast("string") for k in (24, 16, 8, 0)])

    iso_date = move_day(F.try_to_date(value, "yyyy-MM-dd"), key, back).cast("string")
    mail = value if back else F.concat(F.lit("p"), F.substring(F.sha2(F.concat(F.lit(key + "|"), value), 256), 1, 16), F.lit("@pseudonym.invalid"))
    return (
        F.when(F.contains(value, F.lit("@")), mail).when(value.startswith("+"), hide_phone(value, key, back))
        .when(value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), ip).when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.coalesce(iso_date, value))
        .when(value.rlike(r"^\d\d?([./-])\d\d?\1\d{4}$"), F.coalesce(hide_date(value, key, back), value))
        .when(F.length(digits_of(value)) > 12, hide_cards(value, key, back)).otherwise(hide_phone(value, key, back))
    )


def pseudonymise(docs: DataFrame, key: str, back: bool = False, text_col: str = "text") -> DataFrame:
    """Replace the personal data in every text by pseudonyms under ``key``.

    Found are mail addresses, IPv4 addresses, phone numbers (international, and national as
    written in America, Britain, France, Germany and Spain), dates in digits from 1800 to
    2199 (ISO, or with the year last) and card numbers with a right check digit, also among
    other digits; other numbers stay. The same value in the same form gets the same pseudonym
    wherever it stands. With ``back`` all but mail addresses are turned back, except that a
    card right after another group of four digits may be mistaken by one group. Anyone with
    the key can do that, so keep it secret.

    Returns the documents with the text column changed and ``n_private``, the number of
    values replaced; a column of that name is replaced. Null texts stay null with a count of
    zero, and all other columns stay.
    """
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(matches(F.col(text_col), ANY), F.array().cast("array<string>")).alias("found"))
    changed = found.withColumn("new", F.transform("found", lambda v: pseudonym(v, key, back)))
    text = F.col("doc")[text_col]
    new_text = F.when(F.size("found") == 0, text).otherwise(replaced(between(text, ANY), F.col("new")))
    n_private = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x)).cast("bigint")
    columns = [new_text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_private"]
    return changed.select(*columns, n_private.alias("n_private"))
