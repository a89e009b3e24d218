"""Personal data replaced by keyed pseudonyms of the same format.

Values are recognised by pattern and check (check digits, ranges, calendar).
A Feistel network permutes each within the values of its format, walking on
until the result passes the same check. The permutation depends on the key
and the kind alone, so a value gets one pseudonym in every document, different
values get different ones, and the key's holder can undo it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # up to 2099-12-31
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """The image of ``value`` under a keyed permutation of 0 .. size - 1, or with ``back`` its origin."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    width, mask = (half + 7) // 8, (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            known = left if back else right
            mixed = hashlib.blake2b(known.to_bytes(width, "big") + bytes([turn]), key=key, digest_size=width).digest()
            if back:
                left, right = right ^ int.from_bytes(mixed, "big") & mask, left
            else:
                left, right = right, left ^ int.from_bytes(mixed, "big") & mask
        value = left << half | right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, back: bool = False, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """``text`` with its digits and letters permuted together, each within its own alphabet."""
    slots = [next((a for a in alphabets if c in a), None) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, slots):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, back), []
    for c, alphabet in zip(reversed(text), reversed(slots)):
        if alphabet:
            value, place = divmod(value, len(alphabet))
            c = alphabet[place]
        out.append(c)
    return "".join(reversed(out))


def luhn(text: str) -> bool:
    """Whether the digits end in their check digit, as payment card numbers do."""
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def iban(text: str) -> bool:
    """Whether the check digits of a bank account number are right."""
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _day(text: str) -> tuple[date, str] | None:
    """The calendar day that a text means and its format; None if there is none.

    The month comes first only where it cannot be the day.
    """
    sign = re.search(r"\D", text)[0]
    for order in (["%Y", "%m", "%d"],) if text[4] == sign else (["%d", "%m", "%Y"], ["%m", "%d", "%Y"]):
        parts = dict(zip(order, map(int, text.split(sign))))
        try:
            day = date(parts["%Y"], parts["%m"], parts["%d"])
        except ValueError:
            continue
        return (day, sign.join(order)) if 0 <= (day - FIRST_DAY).days < DAYS else None
    return None


def permute_day(text: str, key: bytes, back: bool = False) -> str:
    """Another day in the same format.

    Days up to the 12th and later days are permuted among themselves, so that
    a date can be read the same way again and is linked across formats.
    """
    day, form = _day(text)
    moved = None
    while moved is None or (moved.day > 12) != (day.day > 12):
        moved = FIRST_DAY + timedelta(permute(((moved or day) - FIRST_DAY).days, DAYS, key, back))
    return moved.strftime(form).rjust(len(text), "0")


def permute_address(text: str, key: bytes, back: bool = False) -> str:
    value = permute(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key, back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def permute_mailbox(text: str, key: bytes, back: bool = False) -> str:
    mailbox, domain = text.rsplit("@", 1)
    return f"{permute_characters(mailbox, key, back)}@{domain}"


def permute_after(head: str) -> Callable[..., str]:
    """Permutes the characters behind what the pattern ``head`` matches."""

    def permuted(text: str, key: bytes, back: bool = False) -> str:
        kept = re.match(head, text)[0]
        return kept + permute_characters(text[len(kept) :], key, back)

    return permuted


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its check, and how values of its format are permuted."""

    name: str
    pattern: str
    valid: Callable[[str], bool] = lambda text: True
    permuted: Callable[..., str] = permute_characters

    def pseudonym(self, text: str, key: bytes, back: bool = False) -> str:
        own = hashlib.blake2b(self.name.encode(), key=key, digest_size=32).digest()
        while True:
            text = self.permuted(text, own, back)
            if self.valid(text):
                return text


ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
AREA = r"(?:\(\d{2,4}\) ?|\d{2,4}[ -])"
# Every layout has its own number of groups, so that a phone ends before a number that follows it.
LAYOUTS = (
    r"\+[17][ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d\d[ -]?\d\d",
    r"\+\d{1,3}[ -]?\d{8,12}",
    r"\+(?:4[57]|65|\d{3})[ -]\d{4}[ -]\d{4}",
    r"\+\d{1,3}[ -]\d{4,5}[ -]\d{5,8}",
    rf"\+\d{{1,3}}[ -]?{AREA}\d{{6,9}}",
    rf"\+\d{{1,3}}[ -]?{AREA}\d{{2,3}}[ -]\d\d[ -]\d\d",
    rf"\+\d{{1,3}}[ -]?{AREA}\d{{2,5}}[ -](?!{ADDRESS})\d{{2,5}}",
)
# Groups joined on by a hyphen, and layouts of no known plan, are taken as far as they go.
NATIONAL = r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}(?!-)|\d{3}\.\d{3}\.\d{4}(?!\.)"
OTHER = rf"\+\d{{1,3}}[ -]?\(?\d{{2,4}}\)?(?:[ -]?(?!{ADDRESS})\d{{2,4}}){{2,3}}|{NATIONAL}"
PHONE = f"(?:{'|'.join(LAYOUTS)})(?!-?\\d)|(?:{OTHER})(?!\\d)"
# Country codes have one or two digits where listed here, else three.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

KINDS = (
    Kind("email", r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", permuted=permute_mailbox),
    Kind("ip_address", ADDRESS, lambda t: all(int(x) < 256 and str(int(x)) == x for x in t.split(".")), permute_address),
    Kind("date", r"\d{4}(?P<a>[-/.])\d\d(?P=a)\d\d(?!\d)|\d\d(?P<b>[-/.])\d\d(?P=b)\d{4}(?!\d)", lambda t: _day(t) is not None, permute_day),
    Kind("social_security", r"\d{3}-\d\d-\d{4}(?![-\d])", social_security),
    Kind("phone", PHONE, permuted=permute_after(f"(?:{COUNTRY})?")),
    # Twelve digits in one run are an account, whatever number follows.
    Kind("card", r"(?:(?!\d{12}[ -])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)", luhn),
    Kind("account", r"\d{12,19}(?!\d)", lambda t: len(t) == 12 or not luhn(t)),
    Kind("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", iban, permute_after("..")),
)

_ANY = re.compile(r"(?<!\w)(?<!\d[.-])(?:" + "|".join(f"(?:{kind.pattern})" for kind in KINDS) + ")")
_EXACT = [(kind, re.compile(kind.pattern)) for kind in KINDS]
_POSSIBLE = re.compile(r"[@\d]")


def value_at(text: str, start: int) -> tuple[Kind, str] | None:
    """The first kind with a value at ``start`` that passes its check, and that value."""
    for kind, pattern in _EXACT:
        match = pattern.match(text, start)
        value = match[0] if match else ""
        while value:
            if kind.valid(value):
                return kind, value
            # A spaced account may have run into the words or numbers behind it.
            value = value.rpartition(" ")[0] if kind.name == "iban" else ""
    return None


def kind_of(text: str) -> Kind | None:
    """The kind of personal data that ``text`` is, if it passes that kind's check."""
    found = value_at(text, 0)
    return found[0] if found and found[1] == text else None


def pseudonymize(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and the kind and place (in the new text) of each."""
    if not _POSSIBLE.search(text):
        return text, []
    parts, found, done, size = [], [], 0, 0
    match = _ANY.search(text)
    while match:
        start = match.start()
        value = value_at(text, start)
        if value:
            kind, old = value
            pseudonym = kind.pseudonym(old, key)
            parts += [text[done:start], pseudonym]
            size += start - done
            found.append({"kind": kind.name, "start": size, "length": len(pseudonym)})
            size, done = size + len(pseudonym), start + len(old)
        match = _ANY.search(text, done if value else start + 1)
    return "".join([*parts, text[done:]]), found


def pseudonyms(text: Column, key: bytes) -> Column:
    """A struct of the text with pseudonyms and what was replaced; a null text stays null."""
    place = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())])

    @F.arrow_udf("struct<text:string,found:array<struct<kind:string,start:int,length:int>>>")
    def replace(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t is None else pseudonymize(t, key) for t in texts.to_pylist()]
        new, found = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(found, pa.list_(place))], ["text", "found"])

    return replace(text)


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, text with pseudonyms, found.

    ``key`` has 1 to 64 bytes; the same key gives the same pseudonyms. A null
    text stays null with nothing found, repeated rows give equal rows, an empty
    table gives an empty result, and other columns are ignored.
    """
    return docs.select(F.col(id).alias("id"), pseudonyms(F.col(text), key).alias("new")).select("id", "new.text", "new.found")
