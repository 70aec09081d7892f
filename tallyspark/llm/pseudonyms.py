"""Format-preserving pseudonyms for personal numbers and dates, with Spark's built-in functions only.

A Feistel network permutes the values of a format under a key: the value is split in two halves, and each
in turn gets a keyed function of the other added to it. So a card number becomes another valid card
number and a date another date; equal values get equal pseudonyms in every document, different values
different ones, and who has the key can undo it.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import read_texts

#: Session setting with the key. Without it each run draws its own, and its pseudonyms link values within that run only.
KEY_SETTING = "spark.tallyspark.pseudonymKey"
ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
#: International codes of countries: the shorter ones, and else three digits. A zero in brackets is not dialled from abroad.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})(?:[ .-]?\(0\))?"
PHONE = (rf"{COUNTRY}[ .-]?(?:\(?[0-9]{{2,4}}\)?[ .-]?[0-9]{{3,4}}[ .-]?[0-9]{{3,4}}|[0-9](?:[ .-]?[0-9]{{2}}){{4}})(?![0-9])")
DATE = (r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![0-9/])(?:19|20)[0-9]{2}/[0-9]{2}/[0-9]{2}(?![0-9/])|"
        r"(?<![0-9.])[0-9]{2}\.[0-9]{2}\.(?:19|20)[0-9]{2}(?![0-9]|\.[0-9])")
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy")
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
#: Bank accounts: a country, two check digits, and groups of four, up to the next date or address. What follows may look like a group too.
ACCOUNT = (rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?: ?(?!{DATE}|{ADDRESS})[A-Z0-9]{{4}}){{2,7}}(?: ?(?!{DATE}|{ADDRESS})[A-Z0-9]{{1,3}})?"
           rf"(?:[ -](?!{DATE}|{ADDRESS})[0-9]+)*+(?![A-Za-z0-9])")
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
#: How the digits of cards are grouped, with the separator that may follow.
CARD_GROUPS = (r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})[ -]?$")
#: All digits up to the next date or address: a card may stand among other numbers, as its expiry date or code.
DIGITS = rf"(?<![0-9])(?:[0-9](?:[ -](?=[0-9])(?!{DATE}|{ADDRESS}))?){{13,}}+"
PERSONAL = "|".join((EMAIL, PHONE, ACCOUNT, DATE, ADDRESS, DIGITS))


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A struct (l, r): the pair moved to another pair with ``l < left_size`` and ``r < right_size``."""
    def noise(turn: Column, side: str, half: Column) -> Column:
        parts = F.concat_ws("|", F.lit(key), F.lit(kind), left_size.cast("string"), right_size.cast("string"), turn.cast("string"),
                            F.lit(side), half.cast("string"))
        return F.conv(F.substring(F.sha2(parts, 256), 1, 15), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        moved = F.struct(((pair["l"] + noise(i, "l", pair["r"]) % left_size) % left_size).alias("l"), pair["r"].alias("r"))
        return F.transform(F.array(moved), lambda p: F.struct(
            p["l"].alias("l"), ((p["r"] + noise(i, "r", p["l"]) % right_size) % right_size).alias("r")))[0]

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def with_value(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, 2 to 30."""
    size = F.length(digits)
    half = (size / 2).cast("int")
    ten = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size - half), ten(half), ten(size - half), key, kind)
    return with_value(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"),
                                               F.lpad(p["r"].cast("string"), size - half, "0")))


def in_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced by others, in order, and all else kept."""
    return F.array_join(F.zip_with(F.split(found, "[0-9]"), F.split(digits, "(?<=.)(?=.)"),
                                   lambda kept, digit: F.concat(kept, F.coalesce(digit, F.lit("")))), "")


def card(found: Column, key: str) -> Column:
    """A number that passes the check-digit test, as another that does. Others are no cards and stay."""
    def passes(number: Column) -> Column:
        return F.call_function("luhn_check", number)

    digits = F.regexp_replace(found, "[^0-9]", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    checked = with_value(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))),
                                                  passes)[0])
    return F.when(passes(digits), in_format(found, checked)).otherwise(found)


def replaced(text: Column, found: Column, new: Column, pattern: str) -> Column:
    """A struct (text, n): ``text`` with what ``pattern`` found in it replaced, and how many of the values changed."""
    joined = F.array_join(F.zip_with(F.split(text, pattern), new, lambda kept, value: F.concat(kept, F.coalesce(value, F.lit("")))), "")
    return F.struct(joined.alias("text"), F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x)).alias("n"))


def cards(found: Column, key: str) -> Column:
    """A struct (text, n): digits with each card among them replaced, and the number of cards.

    A card is looked for from each separator on, the longest first. Digits with none that is grouped like a card are
    cut into numbers as long as they can be, and these are tested.
    """
    def step(groups: Column, done: Column, i: Column) -> Column:
        parts = F.transform(F.array(*map(F.lit, (5, 4, 3, 1))), lambda n: F.struct(
            F.array_join(F.slice(groups, i, n), "").alias("old"), n.alias("size")))
        valid = F.filter(parts, lambda x: x["old"].rlike(CARD_GROUPS) & F.call_function(
            "luhn_check", F.regexp_replace(x["old"], "[^0-9]", "")))
        return with_value(F.get(valid, F.lit(0)), lambda x: F.struct(
            F.concat(done["text"], F.coalesce(card(x["old"], key), F.element_at(groups, i))).alias("text"),
            (done["n"] + F.when(x.isNull(), 0).otherwise(1)).alias("n"), (i + F.coalesce(x["size"], F.lit(1))).alias("next")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"), F.lit(1).alias("next"))
    grouped = with_value(F.split(found, "(?<=[ -])"), lambda groups: F.aggregate(
        F.sequence(F.lit(1), F.size(groups)), start, lambda done, i: F.when(i < done["next"], done).otherwise(step(groups, done, i))))
    numbers = F.regexp_extract_all(found, F.lit(CARD), F.lit(0))
    other = with_value(F.transform(numbers, lambda x: card(x, key)), lambda new: replaced(found, numbers, new, CARD))
    return with_value(grouped, lambda x: F.when(x["n"] > 0, F.struct(x["text"].alias("text"), x["n"].alias("n"))).otherwise(other))


def phone(found: Column, key: str) -> Column:
    """A number in the same country, alike for every way to write the old one."""
    country = F.regexp_extract(found, f"^{COUNTRY}", 0)
    rest = F.substring(found, F.length(country) + 1, F.length(found))
    return F.concat(country, in_format(rest, permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def remainder(account: Column) -> Column:
    """An account number modulo 97, with its first four characters moved to the end and letters as 10 to 35; 1 if it is valid."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), lambda rest, x: F.when(
        x.rlike("[0-9]"), (rest * 10 + F.ascii(x) - 48) % 97).otherwise((rest * 100 + F.ascii(x) - 55) % 97))


def account_length(found: Column) -> Column:
    """How many characters of ``found`` are a valid account number: the most groups that pass; 0 if none do."""
    groups = F.split(found, "(?=[ -])")
    starts = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, F.lit(1), n), ""))
    form = "^(?=....(?:.*[0-9]){2})[A-Z0-9](?: ?[A-Z0-9]){14,33}$"
    valid = F.filter(starts, lambda x: x.rlike(form) & (remainder(F.replace(x, F.lit(" "))) == 1))
    return F.coalesce(F.length(F.get(valid, F.lit(0))), F.lit(0))


def account(found: Column, key: str) -> Column:
    """A valid account number as another of the same country and bank letters, with its own check digits."""
    own = F.substring(found, F.lit(5), F.length(found))
    moved = in_format(own, permuted_digits(F.regexp_replace(own, "[^0-9]", ""), key, "account"))
    country = F.substring(found, 1, 2)
    return with_value(moved, lambda x: F.concat(
        country, F.lpad((98 - remainder(F.concat(country, F.lit("00"), F.replace(x, F.lit(" "))))).cast("string"), 2, "0"), x))


def address(found: Column, key: str) -> Column:
    """An IPv4 address as another; a dotted number with a part above 255 is none."""
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    half = F.lit(1 << 16)
    pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], half, half, key, "address")
    moved = with_value(pair, lambda p: F.concat_ws(".", *(F.expr("0") + F.floor(p[s] / d) % 256 for s in "lr" for d in (256, 1))))
    return F.when(F.forall(parts, lambda x: x <= 255), moved).otherwise(found)


def date(found: Column, key: str) -> Column:
    """A day from 1900 to 2099 as another, alike in every format; what is no day of the calendar stays.

    Years and days of the year are the halves. The 366th day of leap years moves among their 49.
    """
    day = F.coalesce(*(F.try_to_date(found, pattern) for pattern in DATE_FORMATS))
    pair = feistel(F.year(day) - 1900, F.dayofyear(day) - 1, F.lit(200), F.lit(365), key, "date")
    last = feistel(F.floor((F.year(day) - 1904) / 4 / 7), F.floor((F.year(day) - 1904) / 4) % 7, F.lit(7), F.lit(7), key, "leap")
    moved = F.when(F.dayofyear(day) <= 365, with_value(pair, lambda p: F.date_add(
        F.make_date((p["l"] + 1900).cast("int"), F.lit(1), F.lit(1)), p["r"].cast("int"))))
    leap = with_value(last, lambda p: F.make_date((1904 + 4 * (p["l"] * 7 + p["r"])).cast("int"), F.lit(12), F.lit(31)))
    new = F.coalesce(moved, F.when(day.isNotNull(), leap))
    return F.coalesce(with_value(new, lambda x: F.when(found.contains("-"), F.date_format(x, DATE_FORMATS[0]))
                                 .when(found.contains("/"), F.date_format(x, DATE_FORMATS[1])).otherwise(F.date_format(x, DATE_FORMATS[2]))), found)


def email(found: Column, key: str) -> Column:
    """Not a number: the name before the @ becomes 16 letters made from it and the key."""
    name = F.translate(F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(found)), 256), 1, 16), "0123456789", "ghijklmnop")
    return F.concat(name, F.regexp_extract(found, "@.*", 0))


def pseudonym(found: Column, key: str) -> Column:
    """A struct (text, n): one match of ``PERSONAL`` with pseudonyms, and how many values that changed."""
    single = (F.when(found.contains("@"), email(found, key)).when(found.startswith("+"), phone(found, key))
              .when(found.rlike(f"^(?:{DATE})$"), date(found, key)).when(found.contains("."), address(found, key)))

    def numbers(size: Column) -> Column:
        """An account number of this size, if any, and the cards in what follows."""
        rest = with_value(F.substring(found, size + 1, F.length(found)), lambda x: cards(x, key))
        start = F.when(size > 0, account(F.substring(found, F.lit(1), size), key)).otherwise("")
        return with_value(rest, lambda x: F.struct(F.concat(start, x["text"]).alias("text"), (x["n"] + (size > 0).cast("int")).alias("n")))

    size = F.when(found.rlike("^[A-Z]"), account_length(found)).otherwise(0)
    return with_value(single, lambda new: F.when(new.isNull(), with_value(size, numbers)).otherwise(
        F.struct(new.alias("text"), (new != found).cast("int").alias("n"))))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_replaced): each text with its personal values replaced; a null text stays null.

    Every row is treated by itself, so repeated rows give equal results.
    """
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda x: pseudonym(x, key)))
    joined = replaced(F.col("text"), F.col("found"), F.col("new.text"), PERSONAL)["text"]
    return new.select(
        "doc_id", F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.aggregate("new.n", F.lit(0), lambda a, b: a + b), F.lit(0)).alias("n_replaced"))


def pseudonyms_job(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms for the personal values in it."""
    return pseudonymised(read_texts(spark, source_dir, "documents"), key or spark.conf.get(KEY_SETTING, None) or token_hex(32))
