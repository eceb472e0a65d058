"""Detect PII in standard formats and validate it with length, range and checksum rules."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A text span with code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


# Standard PII formats. Emails are matched from the `@` and numbers only from their first digit,
# which gives the leftmost matches without rescanning a long run from each of its characters.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter for IP addresses and card numbers, so one scan of the text finds candidates for both.
_NUMERIC = re.compile(r"[0-9][ .0-9-]{6,}")

_NUMBER = re.compile(r"\d+")
_WORD_OR_SYMBOL = re.compile(r"[^\W_]+|\S")
# A long value assigned to a name such as `token` or `api_key`.
_CREDENTIAL = re.compile(
    r"(?:token|secret|key|password)[\"']? ?[=:] ?[\"']?([A-Za-z0-9][\w-]{14,}[A-Za-z0-9])",
    re.IGNORECASE | re.ASCII,
)


def _digits(text: str) -> str:
    return "".join(_NUMBER.findall(text))


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(d) << (i & 1), 10)) for i, d in enumerate(reversed(digits))
    )


def _has_valid_octets(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in _NUMBER.findall(text))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _has_phone_length(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return text.count(":") > 2


def _find_email_spans(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        search_start = max(search_start, text.rfind("@", search_start, domain.start()))
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def find_standard_pii_spans(text: str) -> list[Span]:
    """Find PII in standard formats, returning each kind's leftmost matches that pass validation.

    IP octets must be at most 255, cards need 13 to 19 digits and a valid Luhn checksum, and phone
    numbers need 9 to 15 digits. Spans of different kinds may overlap. Runs in linear time.
    """
    spans = list(_find_email_spans(text))
    for candidate in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _has_valid_octets),
            ("card", _CARD, _is_card),
        ):
            matches = pattern.finditer(text, *candidate.span())
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    phones = (match for match in _PHONE.finditer(text) if _has_phone_length(match[0]))
    return spans + [Span("phone", *match.span()) for match in phones]


def find_credential_spans(text: str) -> list[Span]:
    """Return `secret` spans for obvious credentials. These are used only as labels."""
    return [Span("secret", *match.span(1)) for match in _CREDENTIAL.finditer(text)]


def is_valid_identifier(kind: str, text: str) -> bool:
    """Check `text` against the length, range and checksum rules for `kind`, in any format.

    The tagger can't do this, as it maps all digits to one symbol and counts unreliably. An email
    address needs a local part, a host, a domain and separators. Kinds without rules always pass.
    """
    if kind == "email":
        return (
            len(tokens := _WORD_OR_SYMBOL.findall(text.lower())) >= 5
            and len(set(tokens)) >= 4
        )
    if kind == "ip":
        return (
            len(_NUMBER.findall(text)) == 4
            and _has_valid_octets(text)
            or _is_ipv6(text)
        )
    validators = {"card": _is_card, "phone": _has_phone_length}
    return kind not in validators or validators[kind](text)
