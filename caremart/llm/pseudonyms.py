"""Replace personal numbers and dates in text by pseudonyms of the same format.

Each value is permuted with a secret key by a Feistel network over its own digits, so the result is
again a valid value of the same format, equal values stay equal across documents, and only the key
can undo it. Candidates are validated first, so other numbers stay as they are:

* ``card``: 13 to 19 digits, alone or in groups, that pass the Luhn check; the result passes it too. Among other
  numbers, a card is what starts like one and has groups of three digits or more, the first of four or more
* ``iban``: account numbers of their country's length whose ISO 7064 check digits hold; country and length stay,
  check digits are renewed
* ``ssn``: US social security numbers in ranges that are issued
* ``phone``: international numbers, whose country code stays, and ``local`` numbers in the usual formats of North
  America, Brazil and countries that dial 0 first. One number in several spellings stays linked. National numbers
  without any separator look like other numbers and stay
* ``ip``: IPv4 addresses with four parts up to 255, and ``ipv6`` addresses, linked across their spellings
* ``date``: dates of the years 1900 to 2099 that exist, as ``2001-12-31``, ``31.12.2001``, ``31-12-2001`` or
  ``12/31/2001``, with or without leading zeros, and ``written`` ones such as ``31 December 2001`` in English, German,
  French and Spanish. With slashes, the month comes first if it can: ``05/06/2001`` is the sixth of May. Equal dates
  stay linked across layouts
* ``email``: the digits and letters before the ``@`` of an address

Null texts stay null.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.texts import free_name, per_text, with_fields

ROUNDS = 10
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2099, 12, 31).toordinal() - FIRST_DAY + 1

# The months in English, German, French and Spanish, and the short English ones.
MONTHS = [
    names.split()
    for names in (
        "january february march april may june july august september october november december",
        "januar februar märz april mai juni juli august september oktober november dezember",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
        "jan feb mar apr may jun jul aug sep oct nov dec",
    )
]
MONTH = "|".join(sorted({name for names in MONTHS for name in names}, key=len, reverse=True))
WRITTEN = re.compile(r"(?i)(?P<day>\b\d\d?)(?P<th>st|nd|rd|th)?\b|(?P<month>MONTH)|(?P<year>\b\d{4})".replace("MONTH", MONTH))
VALUES = re.compile(
    r"""(?<![\w+])(?ai:
      # The name in an address is read once, from its first character on.
      (?<![a-z0-9._%+-])[._%+-]*+(?P<email>[a-z0-9][a-z0-9._%+-]*+)(?=@[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,})
    | (?<![.-])(?:
      (?P<date>(?:19|20)\d\d-\d\d-\d\d|\d\d?(?P<mark>[/.-])\d\d?(?P=mark)(?:19|20)\d\d)(?!\w|[-/.]\d)
    | (?P<written>\d\d?(?:\.|st|nd|rd|th|er)?\x20(?:de\x20|of\x20)?(?:MONTH)\.?,?\x20(?:de\x20)?(?:19|20)\d\d
        | (?=[a-z]{3,9}\.?\x20\d)(?:MONTH)\.?\x20\d\d?(?:st|nd|rd|th)?,?\x20(?:19|20)\d\d)(?!\w)
    | (?<!:)(?P<ipv6>[0-9a-f]{1,4}:[0-9a-f:]{3,34}(?<!\w:))(?![\w:])
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)
    | (?P<ssn>\d{3}-\d\d-\d{4})(?!\w|-\d)
    | (?P<local>(?:1[\x20.-])?(?:\([2-9]\d\d\)\x20?|[2-9]\d\d[\x20.-])[2-9]\d\d[\x20.-]\d{4}(?!\w|-\d)
        | \([1-9]\d\)\x20?9?\d{4}-\d{4}(?!\w|-\d)
        | 0[1-9](?:[\x20.-]\d\d){4}(?!\w|[.-]\d)
        | (?:\(0[1-9]\d{0,3}\)\x20?|0[1-9]\d{1,3}(?:[\x20/-]|\x20[/-]\x20))\d{3,8}(?:[\x20-]\d{2,5}){0,3}(?!\w))
    )
    | (?P<phone>(?:\+|(?<![.-])00(?=[1-9]\d{0,2}[\x20.-]))\d(?:(?:[\x20./-]|\x20[/-]\x20)?\(?\d\)?){6,17})
    | (?P<iban>[A-Z]{2}\d\d(?:[\x20-]?[A-Z0-9]){11,30})
    | (?<!\d\.)(?P<card>\d(?:[\x20-]?\d){12,18})
    )""".replace("MONTH", MONTH),
    re.VERBOSE,
)
GROUP = re.compile(r"(?a:[ -]?(\d++)(?!\w))")
BEFORE_RUN = re.compile(r"(?a:[.-]|\d )$")
AFTER_RUN = re.compile(r"(?a:\w|[ -]\d)")
# The first digits of cards, and how many digits they have, the usual lengths first.
ISSUERS = re.compile(r"[3-6]|2[2-7]|9792")
CARD_LENGTHS = (16, 15, 14, 19, 18, 17, 13)
# What stays of a phone number: the country code, and zeros that are dialled first.
PHONE_START = re.compile(
    r"(?:(?:\+|00)(?P<country>1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1(?=[ .-]))?[^1-9]*"
)
AMERICAN = re.compile(r"([2-9]\d\d)([2-9]\d\d)(\d{4})")
# The most digits that follow the country code and zeros; where a country is not listed, all its numbers together have up to 15.
PHONE_LENGTHS = {
    country: length
    for length, countries in {
        7: "354 423",
        8: "45 47 65 216 356 357 370 371 372 373 374 386 389 852 853 965 968 973 974 975 976 993",
        9: "27 31 32 33 34 36 40 41 48 51 56 61 66 84 93 94 212 213 218 351 353 355 359 375 376 377 380 385 387 420 421 855 "
        "886 961 962 963 966 967 971 972 992 994 995 996 998",
        10: "1 7 20 30 39 44 46 52 57 58 60 63 64 81 82 90 91 92 95 98 234 254 381 880 964 977",
        11: "49 54 55 86",
        12: "62 358",
    }.items()
    for country in countries.split()
}
LOCAL_LENGTH = 10
# Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}


class Permutation:
    """A keyed permutation of 0 .. size - 1: a Feistel network with cycle walking."""

    def __init__(self, key: bytes, size: int, tweak: str):
        self.size = size
        self.half = math.isqrt(size - 1) + 1
        self.hasher = hashlib.blake2b(f"{tweak}:{size}".encode(), key=key, digest_size=16)

    def mix(self, number: int, value: int) -> int:
        hasher = self.hasher.copy()
        hasher.update(f"{number}:{value}".encode())
        return int.from_bytes(hasher.digest()) % self.half

    def __call__(self, value: int) -> int:
        while True:
            left, right = divmod(value, self.half)
            for number in range(ROUNDS):
                left, right = right, (left + self.mix(number, right)) % self.half
            value = left * self.half + right
            if value < self.size:
                return value

    def undo(self, value: int) -> int:
        while True:
            left, right = divmod(value, self.half)
            for number in reversed(range(ROUNDS)):
                left, right = (right - self.mix(number, left)) % self.half, left
            value = left * self.half + right
            if value < self.size:
                return value


# Which part of a date is the year, the month and the day, by its first separator; the first order that gives a date counts.
DATE_ORDERS = {"-": ((0, 1, 2), (2, 1, 0)), ".": ((2, 1, 0),), "/": ((2, 0, 1), (2, 1, 0))}
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
ALPHABET_OF = {char: alphabet for alphabet in ALPHABETS for char in alphabet}
SSN_AREAS = [area for area in range(1, 900) if area != 666]


def luhn_digit(digits: str) -> str:
    """The digit that completes ``digits`` to a number that passes the Luhn check."""
    total = sum(sum(divmod(int(digit) * 2, 10)) for digit in digits[::-2]) + sum(map(int, digits[-2::-2]))
    return str(-total % 10)


def is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return luhn_digit(digits[:-1]) == digits[-1]


def card_end(text: str, start: int) -> int | None:
    """Where the card ends that starts at a place, whatever numbers stand around it."""
    ends, at, digits = {}, start, 0
    while digits < max(CARD_LENGTHS) and (group := GROUP.match(text, at)):
        if len(group[1]) < (3 if ends else 4) or ends and not ISSUERS.match(text, start):
            break
        at, digits = group.end(), digits + len(group[1])
        ends[digits] = at
    return next((ends[n] for n in CARD_LENGTHS if n in ends and is_card(text[start : ends[n]])), None)


def find_card(match: re.Match) -> int | None:
    """Where the card at the start of a run of digits ends; a run in other groups counts only as a whole."""
    text, (start, end) = match.string, match.span()
    if found := card_end(text, start):
        return found
    if BEFORE_RUN.search(text, max(start - 2, 0), start) or AFTER_RUN.match(text, end) or not is_card(match[0]):
        return None
    later = (group.start() for group in re.finditer(r"(?<=[ -])\d", match[0]))
    return None if any(card_end(text, start + at) for at in later) else end


def find_iban(match: re.Match) -> int | None:
    """Where an account number of its country's length ends."""
    places = [at for at, char in enumerate(match[0], match.start() + 1) if char.isalnum()]
    length = IBAN_LENGTHS.get(match[0][:2].upper(), len(places) + 1)
    if length > len(places) or re.compile(r"(?a:\w)").match(match.string, places[length - 1]):
        return None
    return places[length - 1]


def find_phone(match: re.Match) -> int | None:
    """Where a phone number ends: after the last group of digits that its country's numbers have room for."""
    start = PHONE_START.match(match[0])
    country = start["country"]
    most = PHONE_LENGTHS.get(country, 15 - len(country)) if country else LOCAL_LENGTH + (match[0][0] == "(")
    ends, digits = [], 0
    for group in re.compile(r"(?a:\d+)").finditer(match.string, match.start() + start.end(), match.end()):
        digits += len(group[0])
        if digits + len(country or "") >= 7 and not re.compile(r"(?a:\w)").match(match.string, group.end()):
            if ends and digits > most:
                break
            ends.append(group.end())
    return ends[-1] if ends else None


FINDERS = {"card": find_card, "iban": find_iban, "phone": find_phone, "local": find_phone}


def iban_remainder(country: str, check: str, account: str) -> int:
    return int("".join(str(int(char, 36)) for char in account + country + check)) % 97


class Pseudonymizer:
    """Replaces values with one secret key of up to 64 bytes."""

    def __init__(self, key: bytes):
        self.key = key
        self.permutations: dict[tuple, Permutation] = {}

    def permute(self, value: int, size: int, kind: str) -> int:
        if (size, kind) not in self.permutations:
            self.permutations[size, kind] = Permutation(self.key, size, kind)
        return self.permutations[size, kind](value)

    def shuffle(self, text: str, kind: str) -> str:
        """Permute all digits and ASCII letters of a text, each within its own alphabet."""
        value, size = 0, 1
        for char in text:
            if alphabet := ALPHABET_OF.get(char):
                value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
        value, out = self.permute(value, size, kind), []
        for char in reversed(text):
            if alphabet := ALPHABET_OF.get(char):
                value, place = divmod(value, len(alphabet))
                char = alphabet[place]
            out.append(char)
        return "".join(reversed(out))

    def card(self, text: str) -> str | None:
        if not is_card(text):
            return None
        digits = re.sub(r"\D", "", text)
        new = digits[0] + self.shuffle(digits[1:-1], "card")
        return refill(text, new + luhn_digit(new))

    def iban(self, text: str) -> str | None:
        plain = re.sub(r"[ -]", "", text).upper()
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if iban_remainder(country, check, account) != 1:
            return None
        account = self.shuffle(account, "iban")
        return refill(text, f"{country}{98 - iban_remainder(country, '00', account):02}{account}")

    def ssn(self, text: str) -> str | None:
        area, group, serial = map(int, text.split("-"))
        if area not in SSN_AREAS or not group or not serial:
            return None
        value = (SSN_AREAS.index(area) * 99 + group - 1) * 9999 + serial - 1
        value, serial = divmod(self.permute(value, len(SSN_AREAS) * 99 * 9999, "ssn"), 9999)
        area, group = divmod(value, 99)
        return f"{SSN_AREAS[area]:03}-{group + 1:02}-{serial + 1:04}"

    def phone(self, text: str) -> str | None:
        start = PHONE_START.match(text).end()
        digits = re.sub(r"\D", "", text[start:])
        if american := AMERICAN.fullmatch(digits):
            area, exchange, line = map(int, american.groups())
            value = self.permute(((area - 200) * 800 + exchange - 200) * 10_000 + line, 800 * 800 * 10_000, "phone")
            value, line = divmod(value, 10_000)
            area, exchange = divmod(value, 800)
            return text[:start] + refill(text[start:], f"{area + 200}{exchange + 200}{line:04}")
        least = 10 ** (len(digits) - 1)  # the first digit is no zero, before and after
        while True:
            digits = str(least + self.permute(int(digits) - least, 9 * least, "phone"))
            if not AMERICAN.fullmatch(digits):
                return text[:start] + refill(text[start:], digits)

    local = phone

    def ip(self, text: str) -> str | None:
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(parts), 1 << 32, "ip").to_bytes(4)))

    def ipv6(self, text: str) -> str | None:
        try:
            address = ipaddress.IPv6Address(text)
        except ValueError:
            return None
        if not re.search(r"\d", text):
            return None  # rather a name in a program
        return str(ipaddress.IPv6Address(self.permute(int(address), 1 << 128, "ipv6")))

    def day(self, year: int, month: int, day: int) -> tuple[int, int, int] | None:
        """The day that stands for a day, if there is such a day."""
        try:
            number = dt.date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            return None
        new = dt.date.fromordinal(FIRST_DAY + self.permute(number, DAYS, "date")) if 0 <= number < DAYS else None
        return new and (new.year, new.month, new.day)

    def date(self, text: str) -> str | None:
        mark = re.search(r"\D", text)[0]
        parts = text.split(mark)
        for order in DATE_ORDERS[mark]:
            if new := self.day(*(int(parts[place]) for place in order)):
                for place, value in zip(order, new, strict=True):
                    parts[place] = f"{value:0{len(parts[place])}}"
                return mark.join(parts)
        return None

    def written(self, text: str) -> str | None:
        """A date with the name of its month; the new name is in the same language and case."""
        old = {name: match[name] for match in WRITTEN.finditer(text) for name in ("day", "month", "year") if match[name]}
        month = old["month"].lower()
        names = next(names for names in (MONTHS[1:] if f"{old['day']}." in text else MONTHS) + MONTHS if month in names)
        if not (new := self.day(int(old["year"]), names.index(month) + 1, int(old["day"]))):
            return None

        def part(match: re.Match) -> str:
            if match["month"]:
                name = names[new[1] - 1]
                return name if month == match["month"] else name.upper() if match["month"].isupper() else name.capitalize()
            if match["year"]:
                return str(new[0])
            ending = "th" if 10 < new[2] < 14 else {1: "st", 2: "nd", 3: "rd"}.get(new[2] % 10, "th")
            return f"{new[2]}{ending if match['th'] else ''}"

        return WRITTEN.sub(part, text)

    def email(self, text: str) -> str | None:
        return self.shuffle(text, "email")

    def replace(self, text: str) -> dict:
        """The text with all values replaced, and how many there were."""
        parts, count, done, at = [], 0, 0, 0
        while match := VALUES.search(text, at):
            kind = match.lastgroup
            start = match.start(kind)
            end = FINDERS[kind](match) if kind in FINDERS else match.end()
            new = getattr(self, kind)(text[start:end]) if end else None
            if new is None:
                at = start + 1  # another value may start inside the match
                continue
            parts += text[done:start], new
            done = at = end
            count += 1
        return {"text": "".join(parts) + text[done:], "n": count}


def refill(text: str, chars: str) -> str:
    """``text`` with its letters and digits replaced by ``chars`` in order."""
    rest = iter(chars)
    return "".join(next(rest) if char.isalnum() else char for char in text)


def pseudonymize(df: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """Replace personal values in the text column and add how many were replaced."""
    pseudonymizer = Pseudonymizer(key)
    replaced = per_text(pseudonymizer.replace, pa.struct([("text", pa.string()), ("n", pa.int64())]))
    missing = free_name(df, "_missing")
    out = with_fields(
        df.withColumn(missing, F.col(text_col).isNull()), replaced(F.col(text_col)), {text_col: "text", count_col: "n"}
    )
    return out.withColumn(text_col, F.when(~F.col(missing), F.col(text_col))).drop(missing)
