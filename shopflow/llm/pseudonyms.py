"""Replacing personal data by pseudonyms of the same format.

Mail addresses, phone, card, account and social security numbers, network addresses, dates
and access tokens are found and checked, and then replaced by a keyed Feistel permutation
of all values of their format. A card number with a right check digit becomes another such
number, a date another date. Equal values get equal pseudonyms in all documents, in whatever
notation they stand, so records stay linked; whoever has the key can restore them.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopflow.llm.flat import add_column
from shopflow.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 365 * 200
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "".join(chr(c) for c in range(0xE0, 0x100) if c != 0xF7), "".join(chr(c) for c in range(0xC0, 0xDF) if c != 0xD7))
PATTERN = re.compile(r"""
    (?P<mail>(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+)
  | (?P<token>(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z]))
  | (?P<iban>(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}|(?:[ ][0-9A-Z]{4}){2,7}(?:[ ](?=[A-Z]*\d)[0-9A-Z]{1,3})?)(?![0-9A-Za-z]))
  | (?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d/-]))
  | (?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<phone>(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)
      | (?<![\w+(.-])(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]))
  | (?P<social>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
  | (?P<card>(?<![\d])\d(?:[ -]?\d){12,18}(?!\d))
""", re.VERBOSE)
#: country calling codes: one digit, two digits, and three digits for all others
CALLING_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: setting that holds the secret from which runs derive their key
SECRET = "shopflow.pseudonyms.secret"


class Feistel:
    """A keyed permutation of 0..size-1 for each kind of value; ``back`` inverts it."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key, back

    def __call__(self, value: int, size: int, kind: str) -> int:
        if size < 2:
            return value
        low = 1
        while low * low < size:
            low += low
        high = -(-size // low)
        while True:  # walk on until the value is in range again
            value = self._once(value, high, low, f"{kind} {size}")
            if value < size:
                return value

    def _once(self, value: int, high: int, low: int, kind: str) -> int:
        a, b = divmod(value, low)
        for i in reversed(range(ROUNDS)) if self.back else range(ROUNDS):
            # even rounds move the high part by the low one, odd rounds the other way
            given, size = (b, high) if i % 2 == 0 else (a, low)
            move = int.from_bytes(blake2b(f"{kind} {i} {given}".encode(), key=self.key, digest_size=32).digest()) % size
            move = -move if self.back else move
            a, b = ((a + move) % high, b) if i % 2 == 0 else (a, (b + move) % low)
        return a * low + b


def _characters(text: str, permute: Feistel, kind: str) -> str:
    """Permute all digits together, and all letters of one alphabet together; other characters stay."""
    out = list(text)
    for alphabet in ALPHABETS:
        at = [i for i, c in enumerate(text) if c in alphabet]
        value = 0
        for i in at:
            value = value * len(alphabet) + alphabet.index(text[i])
        value = permute(value, len(alphabet) ** len(at), f"{kind} {alphabet[0]}")
        for i in reversed(at):
            value, digit = divmod(value, len(alphabet))
            out[i] = alphabet[digit]
    return "".join(out)


def _lay_over(text: str, new: str) -> str:
    """The characters of ``new`` in place of the letters and digits of ``text``; what stands between them stays."""
    left = iter(new)
    return "".join(next(left) if c.isalnum() else c for c in text)


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number right."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _card(text: str, permute: Feistel) -> str:
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) == digits[-1]:
        new = _characters(digits[:-1], permute, "card")
        new += _check_digit(new)
    else:
        # walk on until the number is wrong as a card number again, so that it can be restored
        new = _characters(digits, permute, "number")
        while _check_digit(new[:-1]) == new[-1]:
            new = _characters(new, permute, "number")
    return _lay_over(text, new)


def _iban(spaced: str, permute: Feistel) -> str | None:
    text = spaced.replace(" ", "")
    check = lambda x: int("".join(str(int(c, 36)) for c in x))
    if check(text[4:] + text[:4]) % 97 != 1:
        return None
    new = _characters(text[4:], permute, "account")
    return _lay_over(spaced, f"{text[:2]}{98 - check(new + text[:2] + '00') % 97:02}{new}")


def _date(text: str, permute: Feistel) -> str | None:
    """Days after the twelfth stay after it: they show that a date has its month first, also when it is restored."""
    parts = re.split(r"\D", text)
    year, month, day = parts if len(parts[0]) == 4 else reversed(parts)
    swapped = int(month) > 12  # month before day
    try:
        days = date(int(year), *((int(day), int(month)) if swapped else (int(month), int(day)))).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= days < DAYS:
        return None
    late = date.fromordinal(days + FIRST_DAY).day > 12
    while True:
        days = permute(days, DAYS, "date")
        new = date.fromordinal(days + FIRST_DAY)
        if (new.day > 12) == late:
            break
    if len(parts[0]) == 4:
        return f"{new:%Y-%m-%d}" if not swapped else f"{new:%Y-%d-%m}"
    mark = text[2]
    return f"{new:%m}{mark}{new:%d}{mark}{new:%Y}" if swapped else f"{new:%d}{mark}{new:%m}{mark}{new:%Y}"


def _address(text: str, permute: Feistel) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))


def _phone(text: str, permute: Feistel) -> str:
    """The country code stays, and so does a zero in brackets, which is dialled only within the country."""
    code = CALLING_CODE.match(text)
    kept = code[0] if code else ""
    rest = text[len(kept):]
    zero = rest.find("(0)") + 3 if "(0)" in rest else 0
    return kept + rest[:zero] + _characters(rest[zero:], permute, "phone")


def _mail(text: str, permute: Feistel) -> str:
    """The domain stays."""
    name, _, domain = text.partition("@")
    return f"{_characters(name, permute, 'mail')}@{domain}"


def _token(text: str, permute: Feistel) -> str:
    return format(permute(int(text, 16), 16 ** len(text), "token"), f"0{len(text)}{'X' if text.isupper() else 'x'}")


REPLACE: dict[str, Callable[[str, Feistel], str | None]] = {
    "mail": _mail, "token": _token, "iban": _iban, "date": _date, "address": _address, "phone": _phone,
    "social": lambda text, permute: _characters(text, permute, "social"), "card": _card,
}


def replace_values(text: str, permute: Feistel) -> tuple[str, list[dict]]:
    """The text with all values replaced, and kind, start and end of each in the new text."""
    out, found, last, size, at = [], [], 0, 0, 0
    while match := PATTERN.search(text, at):
        old, kind = match[0], match.lastgroup
        new = REPLACE[kind](old, permute)
        while new is None and kind == "iban" and " " in old:
            # the last group may be the next word
            old = old.rpartition(" ")[0]
            new = REPLACE[kind](old, permute)
        at = match.start() + len(old)
        if new is None:
            continue
        out += [text[last:match.start()], new]
        size += match.start() - last + len(new)
        found.append({"kind": kind, "start": size - len(new), "end": size})
        last = at
    return "".join([*out, text[last:]]), found


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``private``: the new ``text`` and ``found``, the values replaced in it.

    ``restore`` turns pseudonyms made with the same key back. Null texts stay null. A date or
    number that is not valid in its format stays as it is, but for long digit sequences.
    """
    kind = StructType.fromDDL("text string, found array<struct<kind:string,start:int,end:int>>")
    arrow = pa.struct([("text", pa.string()), ("found", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def compute(texts: pa.Array) -> pa.Array:
        permute = Feistel(key, restore)
        rows = [replace_values(t, permute) if t is not None else (None, []) for t in texts.to_pylist()]
        return pa.array([{"text": t, "found": f} for t, f in rows], arrow)

    return add_column(docs, "private", kind, compute, text_col, keep)


def run_pseudonymize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    Runs with the same secret in the session's setting ``SECRET`` give a value the same
    pseudonym. Without one, the key is of this run alone and nobody keeps it.
    """
    docs = read_table(spark, tables_dir, "documents")
    secret = spark.conf.get(SECRET, None)
    key = blake2b(secret.encode(), digest_size=32).digest() if secret else secrets.token_bytes(32)
    found = pseudonymize(docs, key, keep=["doc_id"])
    return found.select("doc_id", "private.text", "private.found")
