"""Generates training examples for an unlabelled corpus by inserting synthetic PII into its texts.

A person is introduced once and otherwise mentioned without context. Places and order numbers also appear without
context, so only the skip edge to the introduction distinguishes them. This teaches the CRF to rely on skip edges.
"""

import random
import string
from collections.abc import Iterator, Sequence

from fitloom.llm.pii.rules import Span, find_by_rules, passes_luhn

Example = tuple[str, list[Span]]

TITLES = (
    "Mr.",
    "Mr",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Dr",
    "Prof.",
    "Herr",
    "Frau",
    "Mme",
    "Monsieur",
    "Señor",
    "Sra.",
)
NAME_TEMPLATES = (
    "{title} {last}",
    "{title} {last}",
    "{title} {full}",
    "{title} {full}",
    "my name is {full}",
    "Name: {full}",
    "Dear {first},",
    "Regards, {full}",
    "signed by {full}",
    "{full} <{email}>",
)
# Each entry lists phrases that are inserted at different positions in the same text.
DETAIL_TEMPLATES = (
    ("{email}",),
    ("{masked_email}",),
    ("{ip}",),
    ("{phone}",),
    ("{phone}", "{phone_tail}"),
    ("{national_phone}",),
    ("call {national_phone}",),
    ("phone: {phone_tail}",),
    ("{card}",),
    ("{card}", "ending in {card_tail}"),
    ("card number {mistyped_card}",),
)
HARD_NEGATIVE_TEMPLATES = (
    "{place} {thing}",
    "{thing} {thing} {thing} {thing} {thing} {thing}",
    "{thing}. {thing}. {thing}, {thing}, {thing}",
    "{order}",
    "{order}",
    "{year}",
    "in {year},",
    "({year})",
    "{serial}",
    "version {version}",
    "{date}",
    "{office_email}",
    "call",
    "name",
    "number {year}",
)
# Maps template fields to their PII kind.
FIELD_KINDS = {
    **dict.fromkeys(["first", "last", "full"], "name"),
    **dict.fromkeys(["email", "masked_email", "office_email"], "email"),
    **dict.fromkeys(["phone", "phone_tail", "national_phone"], "phone"),
    **dict.fromkeys(["card", "card_tail", "mistyped_card"], "card"),
    "ip": "ip",
}
# Frequent English words used to generate filler text.
COMMON_WORDS = "the of and to in is was for on that with as by at from it we they this then later said has not".split()
# Possible numbers of times a person, place or brand is mentioned without context.
MENTION_COUNTS = (0, 1, 2, 3, 5, 12)
FILLER_FRACTION = 0.25
UNMODIFIED_FRACTION = 0.15


def make_examples(
    base_texts: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield texts with their PII spans. The base texts are assumed to contain no PII other than rule matches."""
    rng = random.Random(seed)
    for i in range(count):
        use_filler = not base_texts or rng.random() < FILLER_FRACTION
        words = (
            _generate_filler_text(rng)
            if use_filler
            else base_texts[i % len(base_texts)]
        ).split(" ")
        phrases = [] if rng.random() < UNMODIFIED_FRACTION else _sample_phrases(rng)
        yield _insert_phrases(words, phrases, _fields(rng, rng.choice(words)), rng)


def _sample_phrases(rng: random.Random) -> list[str]:
    phrases = [
        *rng.choice(DETAIL_TEMPLATES),
        *rng.choices(HARD_NEGATIVE_TEMPLATES, k=rng.randint(2, 8)),
    ]
    phrases += ["{place}"] * rng.choice(MENTION_COUNTS) + ["{brand}"] * rng.choice(
        MENTION_COUNTS
    )
    if rng.random() < 0.8:
        introduction = rng.choice(NAME_TEMPLATES)
        name_fields = [
            field for field in ("{first}", "{last}") if field in introduction
        ] or ["{first}", "{last}", "{full}"]
        phrases += [
            introduction,
            *rng.choices(name_fields, k=rng.choice(MENTION_COUNTS)),
        ]
    return phrases


def _insert_phrases(
    words: list[str], phrases: list[str], fields: dict[str, str], rng: random.Random
) -> Example:
    segments = [[(word, None)] for word in words]
    for phrase in phrases:
        phrase = (
            rng.choice(["", "", f"{_generate_word(rng)}. "])
            + phrase
            + rng.choice(["", "", "", ".", ","])
        )
        parts = [
            (literal, field)
            for literal, field, _, _ in string.Formatter().parse(phrase)
        ]
        segments.insert(
            (
                rng.choice([0, len(segments)])
                if rng.random() < 0.1
                else rng.randint(0, len(segments))
            ),
            parts,
        )
    text, spans = "", []
    for segment in segments:
        for literal, field in segment:
            text += literal + fields.get(field, "")
            if field in FIELD_KINDS:
                spans.append(
                    Span(FIELD_KINDS[field], len(text) - len(fields[field]), len(text))
                )
        text += " "
    return text, [*spans, *find_by_rules(text)]


def _fields(rng: random.Random, base_word: str) -> dict[str, str]:
    """Generate template values for one synthetic person, plus hard negatives that resemble PII."""

    def fill_digits(pattern: str) -> str:
        return "".join(
            rng.choice(string.digits) if char == "#" else char for char in pattern
        )

    first, last, place, brand, noun = (
        _generate_word(rng).capitalize() for _ in range(5)
    )
    area_code, local_number, card_prefix = (
        fill_digits("###"),
        fill_digits("###-####"),
        fill_digits("4" + 14 * "#"),
    )
    mistyped_card, *_, card = sorted(
        (card_prefix + check_digit for check_digit in string.digits), key=passes_luhn
    )
    at, dot = rng.choice([(" [at] ", " [dot] "), ("(at)", "."), ("[at]", ".")])
    mailbox = "".join(filter(string.ascii_lowercase.__contains__, base_word.lower()))
    return {
        "title": rng.choice(TITLES),
        "first": first,
        "last": last,
        "full": f"{first} {last}",
        "email": f"{first}.{last}@{_generate_word(rng)}.example".lower(),
        "masked_email": f"{last.lower()}{at}{_generate_word(rng)}{dot}{rng.choice(['com', 'org', 'net'])}",
        "office_email": f"{mailbox}.{fill_digits('##')}@{_generate_word(rng)}.example",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "phone": rng.choice(
            [f"+1 ({area_code}) {local_number}", f"+44 {area_code} {local_number}"]
        ),
        "phone_tail": local_number,
        "national_phone": rng.choice(
            [f"({area_code}) {local_number}", f"{area_code}-{local_number}"]
        ),
        "card": rng.choice([" ", "-", ""]).join(
            card[start : start + 4] for start in range(0, 16, 4)
        ),
        "card_tail": card[-4:],
        "mistyped_card": mistyped_card,
        "place": place,
        "brand": brand,
        "thing": noun,
        "order": fill_digits("###-####"),
        "year": fill_digits("19##"),
        "serial": fill_digits("#" * rng.choice([3, 8, 12, 16, 16])),
        "version": fill_digits(rng.choice(["#", "#.#", "#.##.#"])),
        "date": fill_digits("20##-0#-1#"),
    }


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _generate_filler_text(rng: random.Random) -> str:
    def generate_sentence() -> str:
        words = [
            rng.choice(COMMON_WORDS) if rng.random() < 0.6 else _generate_word(rng)
            for _ in range(rng.randint(3, 12))
        ]
        return " ".join(words).capitalize() + rng.choice(
            [". ", ". ", ".\n", "? ", "! ", "\n"]
        )

    return "".join(generate_sentence() for _ in range(rng.randint(1, 15)))
