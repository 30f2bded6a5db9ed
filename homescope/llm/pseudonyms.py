"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's check are replaced by others of the
same format. The replacement is a keyed permutation (a Feistel network over all
values of the format), so equal values get equal pseudonyms in every document,
different values stay different, and the key's owner can reverse it. Every
pseudonym is as long as the value it replaces.

Other numbers or capitals may stand right beside a value. So the search tries
every format at every place, an IBAN or phone number ends at its country's
length, and cards in their usual groups are found between other digits. Digits
in any other grouping are a card only if their whole run is one: tables of small
numbers hold runs that pass the Luhn check by chance. Phone numbers of countries
without a fixed length take in a number that follows. Text can be turned back
unless groups of four digits stand right before a card in such groups, where a
pseudonym may pass the check together with them.

===========  ======================================  ==========================
kind         check                                   what stays
===========  ======================================  ==========================
card         13 to 19 digits, Luhn check digit       separators, valid check digit
iban         length and mod-97 check                 country, valid check digits
ssn          area, group and serial in use           separators
phone        8 to 15 digits with a ``+`` or area     separators, country code
ip           four numbers up to 255                  digits of each number
date         a day of the calendar, 1900 to 2099     order and separators
email        address syntax                          domain, letter case
token        16 or more hex digits, some of each     letter case
access_key   ``AKIA`` or ``ASIA`` and 16 characters  the first four
===========  ======================================  ==========================
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.common import read_corpus

KEY_SETTING = "spark.homescope.pseudonyms.key"
ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
FORMATS = {
    # Letters of all alphabets, and accents written as characters of their own.
    "email": r"""(?<![\w%+\u0300-\u036f-])(?<![\w%+\u0300-\u036f-]\.)[\w%+\u0300-\u036f-]+
        (?:\.[\w%+\u0300-\u036f-]+)*@(?:[\w\u0300-\u036f-]+\.)+[^\W\d_]{2,}""",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "date": r"""\b(?:[0-9]{4}(?P<a>[-/.])[0-9]{2}(?P=a)[0-9]{2}
        |[0-9]{2}(?P<b>[-/.])[0-9]{2}(?P=b)[0-9]{4})\b(?![-/.][0-9])""",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])",
    "ssn": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "phone": r"""(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}\b
        |(?<![\w+])\([0-9]{3}\)[ ]?[0-9]{3}[ .-][0-9]{4}\b|(?<![\w.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}\b""",
    # Groups that start like a year are left to CARD_RUN, as rows of years would match.
    "card": r"""(?:(?<![\w-])|(?<=[0-9]-))(?:[0-9]{13,19}|(?![01]|2[01])[0-9]{4}
        (?:(?P<c>[ -])[0-9]{4}(?P=c)[0-9]{4}(?P=c)[0-9]{4}|(?P<d>[ -])[0-9]{6}(?P=d)[0-9]{4,5}))\b""",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "token": r"\b[0-9A-Fa-f]{16,}\b",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{form})" for kind, form in FORMATS.items()), re.VERBOSE)
KINDS = {kind: re.compile(form, re.VERBOSE) for kind, form in FORMATS.items()}
CARD_RUN = re.compile(r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}\b")
IBAN_LENGTHS = {country: int(length) for length, countries in (row.split(":") for row in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK",
    "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL",
    "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM",
    "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC",
    "32:LC", "33:RU")) for country in countries.split()}
COUNTRY_CODE = re.compile(
    r"\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}|[0-9]{1,2})")
# Digits behind the country code, where all numbers of a country have as many.
PHONE_DIGITS = {"1": 10, "7": 10, "27": 9, "30": 10, "31": 9, "33": 9, "34": 9, "40": 9, "41": 9,
                "44": 10, "45": 8, "47": 8, "48": 9, "52": 10, "57": 10, "61": 9, "65": 8, "90": 10,
                "91": 10, "351": 9, "420": 9, "421": 9}
SIGN = re.compile("[0-9@]")


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits`` to a valid card number."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    number = int("".join(str(int(c, 36)) for c in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def lowered(c: str) -> str:
    """The lower case of a character, or the character if that could not be turned back."""
    lower = c.lower()
    return lower if len(lower) == 1 and lower.upper() == c else c


@functools.cache
def alphabet(c: str) -> str:
    """The characters that may replace ``c``: for others than ASCII, those like it nearby."""
    if c.isascii():
        return DIGITS if c.isdigit() else LETTERS

    def kind(c: str) -> tuple[bool, bool, bool]:
        return c.isalnum() and lowered(c) == c, c.isalpha(), lowered(c.upper()[:1]) == c != c.upper()

    first = ord(c) & ~127
    return "".join(d for d in map(chr, range(first, first + 128)) if kind(d) == kind(c))


def refill(form: str, characters: str) -> str:
    """``form`` with its letters and digits replaced in order, each letter's case kept."""
    new = iter(characters)
    return "".join((next(new).upper() if lowered(c) != c else next(new)) if c.isalnum() else c
                   for c in form)


def join_digits(digits: list[int], bases: list[int]) -> tuple[int, tuple]:
    """The number that ``digits`` spell, each in its own base, and the tree of their bases.

    Halves are joined, so that long values take little more time per digit than short ones.
    A node of the tree is (product of the bases, left half, right half).
    """
    if len(digits) <= 32:
        number, size = 0, 1
        for digit, base in zip(digits, bases):
            number, size = number * base + digit, size * base
        return number, (size, bases)
    middle = len(digits) // 2
    left, high = join_digits(digits[:middle], bases[:middle])
    right, low = join_digits(digits[middle:], bases[middle:])
    return left * low[0] + right, (high[0] * low[0], high, low)


def split_digits(number: int, sizes: tuple) -> list[int]:
    """The digits of ``number`` in the bases that ``join_digits`` returned."""
    if len(sizes) == 3:
        left, right = divmod(number, sizes[2][0])
        return split_digits(left, sizes[1]) + split_digits(right, sizes[2])
    digits = []
    for base in reversed(sizes[1]):
        number, digit = divmod(number, base)
        digits.append(digit)
    return digits[::-1]


class Pseudonyms:
    """Replaces personal data under a key; ``reverse`` turns pseudonyms back."""

    def __init__(self, key: str, reverse: bool = False):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.rounds = range(ROUNDS)[::-1] if reverse else range(ROUNDS)
        self.reverse = reverse

    def permute(self, number: int, size: int, kind: str) -> int:
        """The image of ``number`` in a keyed permutation of ``range(size)``."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = number >> half, number & mask
            for i in self.rounds:
                if self.reverse:
                    left, right = right ^ self._mix(i, left, size, kind, half) & mask, left
                else:
                    left, right = right, left ^ self._mix(i, right, size, kind, half) & mask
            number = left << half | right
            if number < size:
                return number

    def _mix(self, i: int, number: int, size: int, kind: str, bits: int) -> int:
        """At least ``bits`` keyed random bits for half a value, however long it is."""
        length = bits // 8 + 1
        text = b"%b %b %d " % (self.key, kind.encode(), i) + size.to_bytes(2 * length + 1, "big")
        return int.from_bytes(hashlib.shake_256(text + number.to_bytes(length, "big")).digest(length), "big")

    def spell(self, text: str, kind: str, letters: str = "") -> str:
        """Another string with a digit for each digit and a letter for each letter."""
        sets = [letters or alphabet(c) for c in text]
        number, sizes = join_digits([k.index(c) for c, k in zip(text, sets)], [len(k) for k in sets])
        digits = split_digits(self.permute(number, sizes[0], kind), sizes)
        return "".join(known[i] for known, i in zip(sets, digits))

    def values(self, line: str) -> Iterator[tuple[int, str]]:
        """Start and pseudonym of each value in ``line`` that passes its format's check.

        A format's method may return the pseudonym of the first part of what it is given.
        """
        at = 0
        while found := PATTERN.search(line, at):
            at = found.start()
            for kind, form in KINDS.items():
                match = form.match(line, at)
                if match and (new := getattr(self, kind)(match[0])):
                    yield at, new
                    at += len(new)
                    break
            else:
                at += 1

    def email(self, value: str) -> str:
        name, domain = value.split("@")
        plain = "".join(lowered(c) for c in name if c.isalnum())
        return f"{refill(name, self.spell(plain, 'email'))}@{domain}"

    def card(self, value: str) -> str | None:
        digits = re.sub("[ -]", "", value)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None

        def found_as(digits: str) -> tuple[bool, bool]:
            return (digits[0] in "01" or digits[:2] in ("20", "21"),
                    len(digits) > 16 and luhn_digit(digits[:15]) == digits[15])

        new = digits
        while True:
            new = self.spell(new[:-1], "card")
            new += luhn_digit(new)
            # The pseudonym must be found in the same way, to be turned back.
            if found_as(new) == found_as(digits):
                return refill(value, new)

    def iban(self, value: str) -> str | None:
        ends = [m.end() for m in re.finditer(r"[A-Z0-9](?![A-Z0-9])", value)][::-1]
        length = IBAN_LENGTHS.get(value[:2])
        ends.sort(key=lambda end: len(value[:end].replace(" ", "")) != length)
        for end in ends:
            plain = value[:end].replace(" ", "")
            country, check, account = plain[:2], plain[2:4], plain[4:]
            if len(account) >= 8 and iban_check(country, account) == check:
                new = refill(account, self.spell(account.lower(), "iban"))
                return refill(value[:end], country + iban_check(country, new) + new)
        return None

    def ssn(self, value: str) -> str | None:
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        number, serial = divmod(self.permute(number, 898 * 99 * 9999, "ssn"), 9999)
        area, group = divmod(number, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def phone(self, value: str) -> str | None:
        code = COUNTRY_CODE.match(value)
        # A zero in brackets is only dialled within the country.
        kept = len(code[1]) + ("(0)" in value) if code else 0
        most = PHONE_DIGITS.get(code[1], 0) if code else 0
        ends = {len(re.sub("[^0-9]", "", value[:m.end()])): m.end()
                for m in re.finditer("[0-9]+", value)}
        length = kept + most if kept + most in ends else max((n for n in ends if n <= 15), default=0)
        if length < 8:
            return None
        value = value[:ends[length]]
        digits = re.sub("[^0-9]", "", value)
        return refill(value, digits[:kept] + self.spell(digits[kept:], "phone"))

    def ip(self, value: str) -> str | None:
        parts = value.split(".")
        if any(int(p) > 255 or p != str(int(p)) for p in parts):
            return None
        first = [(0, 10, 100)[len(p) - 1] for p in parts]
        sizes = [(10, 90, 156)[len(p) - 1] for p in parts]
        number, size = 0, 1
        for part, low, n in zip(parts, first, sizes):
            number, size = number * n + int(part) - low, size * n
        number = self.permute(number, size, "ip")
        new = []
        for low, n in zip(reversed(first), reversed(sizes)):
            number, i = divmod(number, n)
            new.append(str(low + i))
        return ".".join(reversed(new))

    def date(self, value: str) -> str | None:
        separator = re.search("[^0-9]", value)[0]
        orders = ["%Y{0}%m{0}%d"] if value[4] == separator else ["%d{0}%m{0}%Y", "%m{0}%d{0}%Y"]
        for month_first, order in enumerate(orders):
            order = order.format(separator)
            try:
                day = datetime.datetime.strptime(value, order).toordinal() - FIRST_DAY
            except ValueError:
                continue
            if not 0 <= day < DAYS:
                return None
            while True:
                day = self.permute(day, DAYS, "date")
                new = datetime.date.fromordinal(FIRST_DAY + day)
                # A date that only reads month first must not turn into one that also reads
                # day first.
                if not month_first or new.day > 12:
                    return new.strftime(order)
        return None

    def token(self, value: str) -> str | None:
        if value.isdigit() or value.isalpha():
            return None
        new = value.lower()
        while True:
            new = self.spell(new, "token", HEX)
            if not (new.isdigit() or new.isalpha()):
                return new.upper() if value.isupper() else new

    def access_key(self, value: str) -> str:
        return value[:4] + self.spell(value[4:].lower(), "access_key").upper()

    def rewrite(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced.

        No value spans lines or lacks both digits and ``@``, so other lines are not searched.
        """
        replaced = 0

        def swap(found: re.Match) -> str:
            nonlocal replaced
            value = self.card(found[0]) or found[0]
            replaced += value != found[0]
            return value

        def rewritten(line: str) -> str:
            nonlocal replaced
            parts, end = [], 0
            for start, value in self.values(line):
                parts += CARD_RUN.sub(swap, line[end:start]), value
                end = start + len(value)
                replaced += value != line[start:end]
            return "".join(parts) + CARD_RUN.sub(swap, line[end:])

        lines = [rewritten(line) if SIGN.search(line) else line for line in text.split("\n")]
        return "\n".join(lines), replaced


def pseudonymised(text: Column, key: str, reverse: bool = False) -> Column:
    """Struct of the new ``text`` and ``n_replaced``, the number of values replaced in it."""

    @F.arrow_udf("text string, n_replaced long")
    def replace(texts: pa.Array) -> pa.Array:
        names = Pseudonyms(key, reverse)
        new = [(None, 0) if t is None else names.rewrite(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([n[0] for n in new], pa.string()), pa.array([n[1] for n in new], pa.int64())],
            names=["text", "n_replaced"])

    return replace(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns stay.

    Null texts stay null. Equal texts stay equal.
    """
    return docs.withColumn("text", pseudonymised(F.col("text"), key)["text"])


def session_key(spark: SparkSession) -> str:
    """The secret key that the setting ``spark.homescope.pseudonyms.key`` holds.

    Without it a random key is drawn for this session: equal values stay linked
    within its jobs, but nobody can turn the pseudonyms back later.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def documents_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data."""
    new = pseudonymised(F.col("text"), session_key(spark))
    return (read_corpus(spark, source_dir, "documents").select("doc_id", new.alias("new"))
            .select("doc_id", "new.*"))
