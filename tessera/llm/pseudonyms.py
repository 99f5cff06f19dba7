"""Format-preserving pseudonyms for personal data.

Card, phone, social-security and IP numbers and calendar dates are found by pattern, validated
(check digit, ranges, real calendar days) and permuted with a keyed Feistel network over exactly
the values of their format: the result is again a valid number or date of the same shape, and
equal values get equal pseudonyms in every document. Mail addresses and credentials, which have
no numeric format, get keyed codes of the same kind. Other text stays as it is.

Everything is a column expression. A NULL text stays NULL; texts without a finding are returned
untouched after one pattern search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load_table

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d]|[/.-]\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
ABROAD = r"(?<![\w+])\+\d{1,3}[ .-]\d{2,5}[ .-]\d{7,8}(?!\w)"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"
CREDENTIAL = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])|(?<=(?i:password=|token = \"|token=|secret=))[0-9A-Fa-f]{16,64}(?![0-9A-Za-z])"
# After a telling name, any word of letters and digits is a credential.
SECRET = r"(?<=(?i:password|passwd|token|secret|api[_-]?key) ?[=:] ?[\"']?)(?=[\w+/-]{0,63}\d)(?=[\w+/-]{0,63}[A-Za-z])[A-Za-z0-9_+/-]{8,64}(?![\w+/-])"
FINDINGS = "|".join([EMAIL, ADDRESS, DATE, SOCIAL, PHONE, ABROAD, CARD, CREDENTIAL, SECRET])

#: Whoever holds the key can undo the pseudonyms. Use a secret one, and another for each release.
KEY = "change me"
ROUNDS = 8
#: Ways to write a date; of two with the same mark the later one is tried first.
DATE_FORMATS = ["MM/dd/yyyy", "dd/MM/yyyy", "yyyy-MM-dd", "dd.MM.yyyy"]


def code(key: str, *parts: Column | str) -> Column:
    """A keyed hash of some values as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def permuted(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str,
             kind: str | Column) -> Column:
    """Permutes the pairs ``(left, right)`` below the two sizes; a Feistel network.

    Each round adds a keyed hash of one half to the other, modulo the size of that half. This can
    be undone for any sizes, so no two values share a pseudonym.
    """
    sizes = [F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (left_size, right_size)]
    kind = F.lit(kind) if isinstance(kind, str) else kind

    def moved(half: Column, other: Column, size: Column, step: Column) -> Column:
        number = F.conv(F.substring(code(key, kind, sizes[0], sizes[1], step, other), 1, 13), 16, 10).cast("long")
        return F.pmod(half + number, size)

    def step(state: Column, i: Column) -> Column:
        first = F.struct(moved(state["a"], state["b"], sizes[0], i).alias("a"), state["b"].alias("b"))
        return F.transform(F.array(first), lambda s: F.struct(
            s["a"].alias("a"), moved(s["b"], s["a"], sizes[1], -i).alias("b")))[0]

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, step)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once for an expression that uses it several times."""
    return F.transform(F.array(value), then)[0]


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permutes the strings of as many decimal digits (2 to 20)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    mixed = permuted(F.substr(digits, F.lit(1), half).cast("long"), F.substr(digits, half + 1, n - half).cast("long"),
                     power(half), power(n - half), key, kind)
    return let(mixed, lambda m: F.concat(F.lpad(m["a"].cast("string"), half, "0"),
                                         F.lpad(m["b"].cast("string"), n - half, "0")))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; a multiple of ten for a valid one."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by others, one after the other."""
    def add(state: Column, i: Column) -> Column:
        char = F.substr(shape, i, F.lit(1))
        is_digit = char.between("0", "9")
        return F.struct(F.concat(state["s"], F.when(is_digit, F.substr(digits, state["k"], F.lit(1))).otherwise(char)).alias("s"),
                        (state["k"] + is_digit.cast("int")).alias("k"))
    return F.aggregate(F.sequence(F.lit(1), F.length(shape)), F.struct(F.lit("").alias("s"), F.lit(1).alias("k")), add)["s"]


def card_pseudonym(found: Column, key: str) -> Column:
    def valid(d: Column) -> Column:
        body = permuted_digits(F.substr(d, F.lit(1), F.length(d) - 1), key, "card")
        return let(body, lambda b: refilled(found, F.concat(
            b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))))
    return let(F.regexp_replace(found, r"\D", ""), lambda d: F.when(luhn_sum(d) % 10 == 0, valid(d)).otherwise(found))


def phone_pseudonym(found: Column, key: str) -> Column:
    """The country code stays, so a number keeps its pseudonym when written without it."""
    return let(F.regexp_replace(found, r"\D", ""), lambda d: refilled(found, F.concat(
        F.substr(d, F.lit(1), F.length(d) - 10), permuted_digits(F.right(d, F.lit(10)), key, "phone"))))


def social_pseudonym(found: Column, key: str) -> Column:
    valid = ~found.rlike(r"^(?:000|666|9..)-|-00-|-0000$")
    return F.when(valid, refilled(found, permuted_digits(F.regexp_replace(found, "-", ""), key, "social"))).otherwise(found)


def address_pseudonym(found: Column, key: str) -> Column:
    def valid(p: Column) -> Column:
        mixed = permuted(p[0] * 256 + p[1], p[2] * 256 + p[3], 65536, 65536, key, "address")
        return let(mixed, lambda m: F.concat_ws(".", *(x.cast("string") for h in ("a", "b") for x in (
            F.floor(m[h] / 256), m[h] % 256))))
    return let(F.transform(F.split(found, r"\."), lambda x: x.cast("int")),
               lambda p: F.when(F.forall(p, lambda x: x < 256), valid(p)).otherwise(found))


def date_pseudonym(found: Column, key: str) -> Column:
    """Another day of the same century, written in the same way."""
    result = found
    for form in DATE_FORMATS:
        def valid(day: Column, form: str = form) -> Column:
            # 36524 = 92 * 397 days, or 36525 = 75 * 487 in a century that starts with a leap year
            century = F.floor(F.year(day) / 100) * 100
            start = F.make_date(century.cast("int"), F.lit(1), F.lit(1))
            leap = century % 400 == 0
            size = F.when(leap, 487).otherwise(397)
            offset = F.datediff(day, start)
            mixed = permuted(F.floor(offset / size), offset % size, F.when(leap, 75).otherwise(92), size, key, "date")
            return F.date_format(F.date_add(start, let(mixed, lambda m: (m["a"] * size + m["b"]).cast("int"))), form)
        day = F.try_to_timestamp(found, F.lit(form)).cast("date")
        # a real day reads back as the same text
        mark = form.strip("yMd")[0]
        result = F.when(found.contains(mark), let(day, lambda d: F.when(
            F.date_format(d, form) == found, valid(d)).otherwise(result))).otherwise(result)
    return result


def email_pseudonym(found: Column, key: str) -> Column:
    return let(code(key, F.lit("mail"), F.lower(found)), lambda c: F.concat(
        F.substring(c, 1, 12), F.lit("@"), F.substring(c, 13, 8), F.lit(".example")))


def credential_pseudonym(found: Column, key: str) -> Column:
    """Hexadecimal digits get the same ones in either case, written in capitals if they were."""
    access = found.startswith("AKIA")
    return let(code(key, F.lit("credential"), F.when(access, found).otherwise(F.lower(found))), lambda c: F.when(
        access, F.concat(F.lit("AKIA"), F.upper(F.substring(c, 1, 16)))
    ).when(found.rlike("[A-F]"), F.upper(F.substr(c, F.lit(1), F.length(found)))
    ).otherwise(F.substr(c, F.lit(1), F.length(found))))


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one finding; findings that fail validation stay."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), email_pseudonym(found, key))
            .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), address_pseudonym(found, key))
            .when(whole(DATE), date_pseudonym(found, key))
            .when(whole(SOCIAL), social_pseudonym(found, key))
            .when(whole(f"{PHONE}|{ABROAD}"), phone_pseudonym(found, key))
            .when(whole(r"\d(?:[ -]?\d){12,18}") & (F.length(F.regexp_replace(found, r"\D", "")) <= 19), card_pseudonym(found, key))
            .when(whole(r"AKIA[A-Z0-9]{16}|[0-9A-Fa-f]{16,64}|(?=.*\d)(?=.*[A-Za-z])[A-Za-z0-9_+/-]{8,64}"), credential_pseudonym(found, key))
            .otherwise(found))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every finding replaced."""
    between = F.split(text, FINDINGS, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(FINDINGS), F.lit(0)), lambda m: pseudonym(m, key))
    pieces = F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    # a plain search for characters that every finding has spares most texts the long pattern
    possible = text.rlike("[0-9@]") | text.contains("AKIA") | text.contains("=")
    return F.when(possible & text.rlike(FINDINGS), F.array_join(pieces, "")).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str, name: str) -> DataFrame:
    """Adds the column ``name``: the text with its personal data replaced.

    The value comes out of a generator, so that later uses of it do not compute it again.
    """
    return docs.select("*", F.explode(F.array(pseudonymised(F.col("text"), key))).alias(name))


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = KEY) -> DataFrame:
    """Every document with its personal data replaced, and whether anything was."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, key, "new").select(
        "doc_id", F.col("new").alias("text"), (~F.col("text").eqNullSafe(F.col("new"))).alias("changed"))
