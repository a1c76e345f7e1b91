"""Find candidate PII spans in a text and validate their format."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "birth_date", "address", "name")


class Candidate(NamedTuple):
    """A span in code point offsets, with its format validity and whether that is conclusive."""

    kind: str
    start: int
    end: int
    is_well_formed: bool | None
    is_definite: bool

    @property
    def is_base(self) -> bool:
        """Whether the span is treated as PII regardless of the classifier's score."""
        return self.is_definite and self.is_well_formed


class _PatternMatcher(NamedTuple):
    kind: str
    pattern: re.Pattern | regex.Pattern
    needs_one_of: str
    check: Callable[[str], bool | None] = lambda span: None
    is_definite: bool = False


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each pattern, in linear time."""
    for kind, pattern, prefilter_chars, validate, is_definite in _FINDERS:
        if prefilter_chars and not any(char in text for char in prefilter_chars):
            continue
        for match in pattern.finditer(text):
            # Patterns that use a lookahead to allow overlaps capture the rest of the span in a group.
            start = match.start()
            end = match.end(match.lastindex or 0)
            yield Candidate(kind, start, end, validate(text[start:end]), is_definite)


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _passes_luhn(span: str, fewest: int = 16, most: int = 19) -> bool:
    digits = _extract_digits(span)
    if not fewest <= len(digits) <= most:
        return False
    weighted_digits = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _is_ip(span: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in span.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(span: str) -> bool:
    """Validate an IPv6 address, rejecting valid short forms like ``a::b`` that are usually code."""
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return len(span.replace(":", " ").split()) >= 3 and len(_extract_digits(span)) >= 4


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(span: str) -> bool:
    iban = span.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _may_be_secret(span: str) -> bool | None:
    """Return False or None: hash digests look like keys, so format alone can only reject a span."""
    return (
        None
        if len(set(span)) >= 10 and 2 <= len(_extract_digits(span)) <= len(span) - 2
        else False
    )


_DIGITS = "0123456789"
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"

# In the first two patterns, (*SKIP) and the lookbehind only prevent rescanning of long runs.
_EMAIL = regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+"
)
_IPV6 = regex.compile(r"[0-9A-Fa-f]++(*SKIP)(?:::?[0-9A-Fa-f]++){2,}")
_CARD_AMONG_DIGITS = re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])")
_SHORT_CARD = re.compile(r"(?<![0-9])[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{3,5}(?![0-9])")
_LOCAL_PHONE = re.compile(
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
)
_SSN = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?")
_KEY = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}")
_PASSWORD = regex.compile(r"""(?i:passw(?:or)?d)["']? ?[:=] ?["']?\K[^\s"',;&]{6,}""")
_DATE = re.compile(r"[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}")
_ADDRESS = re.compile(rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}")
_NAME = re.compile(rf"{_CAPITALISED}(?=( {_CAPITALISED}))")

_FINDERS = (
    _PatternMatcher("email", _EMAIL, "@", lambda span: True, is_definite=True),
    _PatternMatcher("ip", _IP, _DIGITS, _is_ip, is_definite=True),
    _PatternMatcher("card", _CARD, _DIGITS, _passes_luhn, is_definite=True),
    _PatternMatcher(
        "phone",
        _PHONE,
        "+",
        lambda span: 8 <= len(_extract_digits(span)) <= 15,
        is_definite=True,
    ),
    _PatternMatcher("email", _SPELLED_EMAIL, "[(", lambda span: True),
    _PatternMatcher("ip", _IPV6, ":", _is_ipv6),
    _PatternMatcher("card", _CARD_AMONG_DIGITS, _DIGITS, _passes_luhn),
    _PatternMatcher(
        "card", _SHORT_CARD, _DIGITS, lambda span: _passes_luhn(span, 13, 15) and None
    ),
    _PatternMatcher("phone", _LOCAL_PHONE, _DIGITS, lambda span: True),
    _PatternMatcher("ssn", _SSN, _DIGITS, _is_ssn),
    _PatternMatcher("iban", _IBAN, _DIGITS, _is_iban),
    _PatternMatcher("secret", _KEY, _DIGITS, _may_be_secret),
    _PatternMatcher(
        "secret", _PASSWORD, ":=", lambda span: bool(_extract_digits(span))
    ),
    _PatternMatcher("birth_date", _DATE, _DIGITS),
    _PatternMatcher("address", _ADDRESS, _DIGITS),
    _PatternMatcher("name", _NAME, ""),
)
