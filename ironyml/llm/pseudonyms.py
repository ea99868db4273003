"""Replace personal numbers, dates and mail names by keyed pseudonyms.

A Feistel network permutes each value within its own format: cards stay valid
cards, dates valid dates, and punctuation stays. Equal values get equal
pseudonyms in every document, and different ones never meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
# Days from 1900-01-01 to 2099-12-31: 17 * 4297.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)
WALK_STEPS = 64
# Characters of a mail name permuted together; 36^11 still fits a long.
NAME_CHUNK = 11
# Groups of any length repeat possessively (++, *+): others take a stack frame for each repeat.
_BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MAIL = r"(?<![\w.+%-])[A-Za-z0-9][\w.+%-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = rf"(?<![\d.])(?:{_BYTE}\.){{3}}{_BYTE}(?![\d]|\.\d)"
DATE = r"(?<![\d/.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)(?![\d]|[/.-]\d)"
# Digit groups in a row, among which a card may stand beside other numbers.
DIGIT_RUN = r"(?<![\d.-])(?=\d(?:[ -]?\d){12})\d++(?!\.\d)(?:[ -]\d++(?!\.\d))*+"
CARD = r"\d(?:[ -]?\d){12,18}"
# Digits of a card within a run, the commonest first.
CARD_SIZES = (16, 15, 14, 19, 18, 17, 13)
PHONE = r"(?<![\d.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d]|[.-]\d)"
SOCIAL = r"(?<![\d.-])\d{3}-\d{2}-\d{4}(?![\d]|[.-]\d)"
BEFORE_CARDS, AFTER_CARDS = "|".join([MAIL, ADDRESS, DATE]), "|".join([PHONE, SOCIAL])


def permute(value: Column, high: Column, low: Column, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``.

    Rounds add a keyed digest of one half to the other, modulo that half's
    range, so the result is always in range and no two values share one.
    """

    def digest(half: Column, i: Column, radix: Column) -> Column:
        text = F.concat_ws(":", F.lit(key), high.cast("string"), low.cast("string"), i.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long") % radix

    def halves(a: Column, b: Column) -> Column:
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    def step(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(i % 2 == 0, halves((a + digest(b, i, high)) % high, b)).otherwise(
            halves(a, (b + digest(a, i, low)) % low)
        )

    start = halves(F.call_function("div", value, low), value % low)
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["a"] * low + s["b"])


def _permute_text(characters: Column, base: int, key: str) -> Column:
    """Permute a string of up to 18 digits (or 11 letters and digits) among those of its length."""
    size = F.length(characters)
    half = F.call_function("div", size, F.lit(2))
    radices = [F.pow(F.lit(float(base)), n).cast("long") for n in (half, size - half)]
    number = F.conv(characters, base, 10).cast("long")
    return F.lower(F.lpad(F.conv(permute(number, *radices, key).cast("string"), 10, base), size, "0"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is worked out a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _refill(pattern: str, value: Column, characters: Column) -> Column:
    """``value`` with its characters that match ``pattern`` replaced in order."""
    gaps = F.split(value, pattern, -1)
    filled = _once(F.split(characters, ""), lambda new: F.zip_with(gaps, new, lambda gap, c: F.concat(gap, F.coalesce(c, F.lit("")))))
    return F.array_join(filled, "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _is_card(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value)) & value.rlike(f"^{CARD}$")


def _cards(run: Column) -> Column:
    """The parts of a digit run that are cards: all of it, or whole groups with a right check digit."""
    sizes = [rf"(?<!\d)(?=(\d(?:[ -]?\d){{{size - 1}}})(?!\d))" for size in CARD_SIZES]

    def step(state: Column, pattern: Column) -> Column:
        found = F.filter(F.regexp_extract_all(state["rest"], pattern, F.lit(1)), _is_card)
        rest = F.when(F.size(found) > 0, F.regexp_replace(state["rest"], _any_of(found), F.lit("#"))).otherwise(state["rest"])
        return F.struct(rest.alias("rest"), F.concat(state["cards"], found).alias("cards"))

    start = F.struct(run.alias("rest"), F.array().cast("array<string>").alias("cards"))
    parts = F.aggregate(F.array(*map(F.lit, sizes)), start, step, lambda state: state["cards"])
    return F.when(_is_card(run), F.array(run)).otherwise(parts)


def _any_of(cards: Column) -> Column:
    """A pattern for these cards, which hold digits, spaces and hyphens alone."""
    return F.concat(F.lit(r"(?<![\d.])(?:"), F.array_join(F.array_distinct(cards), "|"), F.lit(r")(?!\d|\.\d)"))


def _pattern(text: Column) -> Column:
    """What to replace in a text: its own cards, and all else by form."""
    cards = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(DIGIT_RUN), F.lit(0)), _cards))
    with_cards = F.concat(F.lit(BEFORE_CARDS + "|"), _any_of(cards), F.lit("|" + AFTER_CARDS))
    return F.when(F.size(cards) > 0, with_cards).otherwise(f"{BEFORE_CARDS}|{AFTER_CARDS}")


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which is the check digit that fits."""
    digits = _digits(value)
    body = _permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), 10, key)
    checks = F.array(*[F.lit(str(d)) for d in range(10)])
    fitting = F.filter(checks, lambda d: F.call_function("luhn_check", F.concat(body, d)))
    return _refill(r"\d", value, F.concat(body, fitting[0]))


def _phone(value: Column, key: str) -> Column:
    """Permute the last ten digits; a country code stays."""
    digits = _digits(value)
    code = F.substring(digits, F.lit(1), F.length(digits) - 10)
    return _refill(r"\d", value, F.concat(code, _permute_text(F.right(digits, F.lit(10)), 10, key)))


def _address(value: Column, key: str) -> Column:
    """Permute an IPv4 address among all of them."""
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda sum_, part: sum_ * 256 + part.cast("long"))
    moved = permute(number, F.lit(1 << 16), F.lit(1 << 16), key)
    return F.concat_ws(".", *[F.shiftright(moved, 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in (3, 2, 1, 0)])


def _day(value: Column, form: str) -> Column:
    """The number of a day from 1900 to 2099; null if there is no such day."""
    return F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(form))), F.lit(FIRST_DAY).cast("date")).cast("long")


def _shown_day(day: Column, form: str) -> Column:
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int")), form)


def _date(value: Column, form: str, key: str) -> Column:
    """Permute a day among those from 1900 to 2099; null if there is no such day."""
    return _shown_day(permute(_day(value, form), *map(F.lit, DAY_RADICES), key), form)


def _month_first_date(value: Column, key: str) -> Column:
    """Permute a date that can only be read month first among its like: days after the 12th.

    The permutation is applied until it gives such a day, which keeps it
    one-to-one. Three days in five are, so 64 steps suffice for all but one in 10^25.
    """

    def step(day: Column, _: Column) -> Column:
        late = F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))) > 12
        return F.when(late, day).otherwise(permute(day, *map(F.lit, DAY_RADICES), key))

    day = _day(value, "MM/dd/yyyy")
    moved = permute(day, *map(F.lit, DAY_RADICES), key)
    return _shown_day(F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), moved, step), "MM/dd/yyyy")


def _mail(value: Column, key: str) -> Column:
    """Permute the letters and digits before the @ as lower-case text; the domain stays."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    characters = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
    chunks = F.transform(F.regexp_extract_all(characters, F.lit(f".{{1,{NAME_CHUNK}}}"), F.lit(0)), lambda chunk: _permute_text(chunk, 36, key))
    return F.concat(_refill("[A-Za-z0-9]", name, F.array_join(chunks, "")), F.lit("@"), domain)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself if it proves invalid."""
    slashed = F.coalesce(_date(value, "dd/MM/yyyy", key), _month_first_date(value, key))
    return F.coalesce(
        F.when(value.contains("@"), _mail(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), slashed)
        .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
        .when(value.rlike(f"^(?:{SOCIAL})$"), _refill(r"\d", value, _permute_text(_digits(value), 10, key)))
        .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
        .when(_is_card(value), _card(value, key)),
        value,
    )


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal values in ``column`` and count them in ``n_pseudonyms``.

    Covered are mail names, IPv4 addresses, dates from 1900 to 2099, payment
    cards with a right check digit (also beside other numbers), ten-digit phone numbers and social
    security numbers. ``key`` is secret: it decides all pseudonyms. Texts
    keep their length; a null text stays null and counts 0. A column already
    named ``n_pseudonyms`` is replaced.
    """
    text = F.col(column)
    found = docs.drop("n_pseudonyms").withColumn("_pattern", F.when(text.rlike("[0-9@]"), _pattern(text)))
    found = found.withColumn("_found", F.regexp_extract_all(text, F.col("_pattern"), F.lit(0)))
    found = found.withColumn("_replaced", F.transform("_found", lambda value: pseudonym(value, key)))
    replaced = F.col("_replaced")
    gaps = F.split(text, F.col("_pattern"), -1)
    woven = F.array_join(F.zip_with(gaps, replaced, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("_found", replaced.alias("r")), lambda x: x["_found"] != x["r"]))
    return found.withColumns(
        {column: F.when(F.size("_found") > 0, woven).otherwise(text), "n_pseudonyms": F.when(F.size("_found") > 0, changed).otherwise(0)}
    ).drop("_found", "_pattern", "_replaced")
