"""Synthetic annotated sentences for training the PII tagger when no labelled data is available.

All names, numbers and credentials are randomly generated, not taken from real people.
"""

import string
from random import Random

from plantcast.llm.pii_patterns import Span, extract_digits, iban_remainder, passes_luhn

# Entity type -> (context phrases, standalone formats, formats that only count as PII within a context phrase).
# Format placeholders are `{class:length}` or `{class:min-max}`.
_ENTITY_TEMPLATES = {
    "email": (
        ["email {}", "e-mail: {}", "write to {}", "<{}>", "mailto:{}"],
        [
            "{w}@{w}.{tld}",
            "{w}.{w}@{w}.{tld}",
            "{w}{d:1-4}@{w}.{tld}",
            "{w}_{w}@{w}-{w}.{tld}",
            "{w}+{w}@{w}.{w}.{tld}",
            "{w}.{d:1-4}@{w}{d:1}.{w}.{tld}",
            "{W}.{W}@{w}.{tld}",
            "{w} at {w} dot {tld}",
            "{w} [at] {w} [dot] {tld}",
            "{w} dot {w} at {w} dot {tld}",
            "{w}.{w} (at) {w} (dot) {tld}",
        ],
        [],
    ),
    "ip": (
        ["from {}", "host {}", "ip={}", "[{}]"],
        [
            "{n:0-255}.{n:0-255}.{n:0-255}.{n:0-255}",
            "{n:1-223}.{n:0-255}.{n:0-20}.{n:0-99}",
            "2{h:3}:{h:1-4}:{h:4}:{h:1-4}:{h:4}:{h:1-4}:{h:4}:{h:4}",
            "2{h:3}:{h:3-4}::{h:1-4}:{h:1-4}",
        ],
        [],
    ),
    "card": (
        ["card {}", "card number: {}", "visa {}", "paid with {}"],
        [
            "{d:16}",
            "{d:16-19}",
            "{d:4} {d:4} {d:4} {d:4}",
            "{d:4}-{d:4}-{d:4}-{d:4}",
            "3{d:3} {d:6} {d:5}",
            "3{d:14}",
        ],
        [],
    ),
    "phone": (
        [
            "call {}",
            "phone: {}",
            "tel. {}",
            "fax {}",
            "mobile {}",
            "Telefon {}",
            "call me at {}",
        ],
        [
            "+1 ({d:3}) {d:3}-{d:4}",
            "({d:3}) {d:3}-{d:4}",
            "{d:3}-{d:3}-{d:4}",
            "{d:3}.{d:3}.{d:4}",
            "+{d:10-13}",
            "+{d:1-2} {d:2-3} {d:3-4} {d:4}",
            "1-{d:3}-{d:3}-{d:4}",
            "+{d:1-2}-{d:3}-{d:3}-{d:4}",
        ],
        [
            "{d:10}",
            "0{d:2-4} {d:6-8}",
            "{d:3}-{d:4}",
            "0{d:1} {d:2} {d:2} {d:2} {d:2}",
            "{d:3} {d:3} {d:3-4}",
        ],
    ),
    "secret": (
        [
            "password={}",
            "password: {}",
            "my password is {}",
            'token = "{}"',
            "api_key={}",
            '"secret": "{}"',
            "pwd={}",
            "Bearer {}",
            "access_token={}",
            "API key: {}",
            "Passwort: {}",
            "secret = '{}'",
            "passwd {}",
        ],
        [
            "AKIA{U:16}",
            "ghp_{x:36}",
            "sk-{x:32-48}",
            "sk_live_{x:24}",
            "xoxb-{d:11}-{x:24}",
            "eyJ{x:17}.eyJ{x:40}.{x:43}",
        ],
        [
            "{h:16-64}",
            "{h:32-40}",
            "{x:8-40}",
            "{W}{d:2-4}",
            "{w}{d:1-3}",
            "{h:8}-{h:4}-{h:4}-{h:4}-{h:12}",
        ],
    ),
    "national_id": (
        ["SSN {}", "ssn: {}", "social security number {}"],
        ["{d:3}-{d:2}-{d:4}"],
        ["{d:3} {d:2} {d:4}"],
    ),
    "iban": (
        ["IBAN {}", "account: {}", "transfer to {}"],
        [
            "{A:2}00{d:16-22}",
            "{A:2}00 {d:4} {d:4} {d:4} {d:4} {d:2-4}",
            "{A:2}00 {A:4} {d:4} {d:4} {d:4} {d:2}",
        ],
        [],
    ),
    "name": (
        [
            "Mr. {}",
            "Mrs. {}",
            "Ms {}",
            "Dr. {}",
            "Prof. {}",
            "Herr {}",
            "Frau {}",
            "Mme {}",
            "Sr. {}",
            "Sra. {}",
            "my name is {}",
            "Name: {}",
        ],
        [],
        ["{W} {W}", "{W}", "{W} {W}-{W}", "{W} {A:1}. {W}"],
    ),
    "address": (
        ["lives at {}", "address: {}", "ship to {}"],
        ["{d:1-4} {W} {street}", "{d:1-4} {W} {W} {street}"],
        [],
    ),
}
ENTITY_TYPES = tuple(_ENTITY_TEMPLATES)

# Hard negatives: values that resemble PII but are not.
_HARD_NEGATIVE_TEMPLATES = [
    "{d:1-12}",
    "{d:1-4}",
    "{d:1-4} {W}",
    "{d:1-4} {W} {W}",
    "{W} {d:1-4}",
    "{d:1-3}.{d:1-4}",
    "${d:1-3},{d:3}.{d:2}",
    "{d:1-2}%",
    "{d:1-3},{d:3},{d:3}",
    "{d:1-3} {d:3} {d:3}",
    "{d:2} {d:2} {d:2} {d:2} {d:2}",
    "{d:1-4} {d:1-4} {d:1-4} {d:1-4}",
    "20{d:2}-{d:2}-{d:2}",
    "{d:1-2}/{d:1-2}/{d:4}",
    "{d:2}.{d:2}.{d:4}",
    "{d:2}:{d:2}:{d:2}",
    "{d:1-2}:{d:2}",
    "{d:4}-{d:4}",
    "20{d:2}-{d:2}-{d:2}T{d:2}:{d:2}:{d:2}",
    "({d:4})",
    "pp. {d:1-3}-{d:3}",
    "Version {d:1}.{d:1}",
    "version {d:1}",
    "v{d:1}.{d:1-2}.{d:1-2}",
    "{d:1}.{d:1-2}.{d:1-3}",
    "{n:256-999}.{n:0-999}.{n:0-255}.{n:0-255}",
    "{d:1-2}.{d:1}.{d:4}.{d:2}",
    "{A:2} {A:2}-{A:2} {d:1}.{d:1}",
    "{A:2-5}-{d:1-5}",
    "ISBN 978-{d:1}-{d:3}-{d:5}-{d:1}",
    "order {d:10}",
    "commit {h:7-40}",
    "sha256 {h:64}",
    "id {h:8}-{h:4}-{h:4}-{h:4}-{h:12}",
    "{w}{d:1-3}",
    "{A:1-3}{d:1-4}",
    "{d:1-3}{w}",
    "{w}={d:1-4}",
    "https://{w}.{tld}/{w}/{d:1-8}",
    "{w}_{d:1-4}.{w}",
    "@{w}",
    "{d:1} @ {d:1-2}.{d:2}",
    "+{d:1-3}",
    "{d:1-3} + {d:1-3}",
    "the dot {w}",
    "{w} dot {w}",
    "password {w}",
    "password is {w}",
    "secret {w}",
    "token {w}",
    "key {w}",
    "name {w}",
    "name. {W}",
    "key. {W}",
    "name of {W}",
    "secret. {W}",
    "password. {W}",
    "{d:1-3} ms {w}",
    "key {d:1-2}",
    "Frau {w}",
    "{A:12-26}",
    "dr {w}",
    "sr {w}",
]
_COMMON_WORDS = "the of and to in is a at for on with my me or from by it de la le en der die und el que".split()
_CHOICES = {
    "tld": "com org net edu de fr es io".split(),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court".split(),
}
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "A": string.ascii_uppercase,
    "U": string.ascii_uppercase + "234567",
    "x": string.ascii_letters + string.digits,
}


def example(seed: int) -> tuple[str, list[Span]]:
    """Generate a short text with entities and hard negatives, plus its entity spans. Deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    text, spans = generator.filler(), []
    for _ in range(generator.random.randint(1, 2)):
        kind, phrase, value = (
            generator.entity() if generator.random.random() < 0.6 else generator.decoy()
        )
        prefix, suffix = phrase.split("{}")
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += prefix + value + suffix + generator.word_end() + generator.filler()
    use_uppercase = generator.random.random() < 0.08 and not any(
        span.kind in ("name", "address") for span in spans
    )
    return text.upper() if use_uppercase else text, spans


class _ExampleGenerator(string.Formatter):
    def __init__(self, seed: int):
        self.random = Random(seed)

    def entity(self) -> tuple[str, str, str]:
        kind = self.random.choice([*ENTITY_TYPES, "secret", "phone", "email"])
        phrases, standalone, contextual = _ENTITY_TEMPLATES[kind]
        template = self.random.choice(standalone + contextual)
        phrase = (
            "{}"
            if template in standalone and self.random.random() < 0.6
            else self.random.choice(phrases)
        )
        value = (
            self._card(template, valid=True)
            if kind == "card"
            else self.format(template)
        )
        if kind == "iban":
            value = f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        return kind, phrase, value

    def decoy(self) -> tuple[None, str, str]:
        if self.random.random() < 0.1:
            return (
                None,
                "{}",
                self._card(
                    self.random.choice(_ENTITY_TEMPLATES["card"][1]), valid=False
                ),
            )
        return None, "{}", self.format(self.random.choice(_HARD_NEGATIVE_TEMPLATES))

    def filler(self) -> str:
        templates = self.random.choices(
            ["{w}", "{W}", *self.random.sample(_COMMON_WORDS, 2)],
            k=self.random.randint(0, 4),
        )
        return "".join(
            self.format(template) + self.word_end() for template in templates
        )

    def word_end(self) -> str:
        noise = self.random.choice(string.punctuation) * self.random.randint(1, 3) + " "
        return self.random.choices(
            [" ", ". ", ", ", ".\n", " | ", noise], [30, 4, 3, 1, 1, 2]
        )[0]

    def get_value(self, key: str, args: tuple, kwargs: dict) -> str:
        return key

    def format_field(self, field: str, format_spec: str) -> str:
        if field in _CHOICES:
            return self.random.choice(_CHOICES[field])
        if field in "wW":
            word = "".join(
                self.random.choices(
                    string.ascii_lowercase + "aeioué", k=self.random.randint(2, 11)
                )
            )
            return word.title() if field == "W" else word
        low, _, high = format_spec.partition("-")
        size = self.random.randint(int(low), int(high or low))
        return (
            str(size)
            if field == "n"
            else "".join(self.random.choices(_ALPHABETS[field], k=size))
        )

    def _card(self, template: str, valid: bool) -> str:
        while passes_luhn(extract_digits(value := self.format(template))) != valid:
            pass
        return value
