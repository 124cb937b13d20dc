"""Regex rules and validators for email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "name")
# Digit sum of 2 * d for each digit d.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


class Rule(NamedTuple):
    """A regex that runs only on texts matching `trigger`, and a validator for its matches."""

    trigger: str
    pattern: str
    check: Callable[[re.Match], bool]


def passes_luhn(digits: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLES[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    return 14 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


# The email and IP patterns also match their leading run on its own. An incomplete match is then consumed in one step
# instead of being retried from each character, which would take quadratic time.
RULES = {
    "email": Rule(
        "@",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?",
        lambda match: bool(match[1]),
    ),
    "ip": Rule("[0-9]", r"[0-9]+(?:(?:\.[0-9]++){3})?", _is_ip_address),
    "card": Rule("[0-9]", r"[0-9](?:[\x20-]?[0-9])+", _is_card),
    "phone": Rule(
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in `PII_KINDS` order."""
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def find_by_rules(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    matched_triggers = {
        trigger
        for trigger in {rule.trigger for rule in RULES.values()}
        if re.search(trigger, text)
    }
    return sort_spans(
        Span(kind, *match.span(), by_rule=True)
        for kind, rule in RULES.items()
        if rule.trigger in matched_triggers
        for match in re.finditer(rule.pattern, text)
        if rule.check(match)
    )
