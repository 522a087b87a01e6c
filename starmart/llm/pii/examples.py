"""Synthetic training data for the default tagger, covering common PII formats and context cues."""

import random
import re
import string
from collections.abc import Iterator

from starmart.llm.pii.crf import Example

# Common given names, and filler words for the text between templates.
GIVEN_NAMES = """
    Ahmed Barbara Carlos David Elizabeth Fatima François James Jennifer John José Jürgen Laura Maria Mary Michael
    Mohammed Patricia Pierre Priya Richard Robert Sarah Sophie Susan Thomas William Wolfgang
""".split()
COMMON_WORDS = "a and are as at be by for from in is it me my no of on or that the this to us was with".split()

# Templates that introduce PII, keyed by the placeholder used for repeat mentions of the same value.
PII_TEMPLATES = {
    "{surname}": [
        "Mr. {surname}",
        "Mrs. {surname}",
        "Ms. {given} {surname}",
        "Dr. {surname}",
        "Dr {given} {surname}",
        "Prof. {surname}",
        "Herr {surname}",
        "Frau {surname}",
        "Madame {surname}",
        "Monsieur {surname}",
        "Señor {surname}",
        "Señora {surname}",
        "Dear {given} {surname},",
        "my name is {given} {surname}",
        "Name: {given} {surname}",
        "patient {given} {surname}",
        "signed {given} {surname}",
        "Regards, {given} {surname}",
        *["{common} {surname}"] * 8,
    ],
    "{secret}": [
        'token = "{secret}"',
        "token: {secret}",
        "api_key={secret}",
        "secret = '{secret}'",
        "Bearer {secret}",
        "access key {secret}",
        "password: {password}",
        "password is {password}",
        "passwd={password}",
    ],
    "{account}": [
        "account {account}",
        "account number {account}",
        "passport {account}",
        "SSN {account}",
        "IBAN {iban}",
        "customer id {account}",
        "card {long}",
        "{long}",
        "{long}",
    ],
    "{phone}": [
        "call {phone}",
        "call me at {phone}",
        "phone: {phone}",
        "Tel. {phone}",
        "mobile {phone}",
        "fax {phone}",
    ],
}

# Hard negatives: phrases that resemble PII but should not be tagged.
NEGATIVE_TEMPLATES = [
    "the {Thing} {Thing} {Thing}",
    "in {Place}",
    "{Place}",
    "{Place} {Thing}",
    "version {small}.{small}",
    "in {year}",
    "{year}-{small}-{small}",
    "{small} {small}",
    "page {small}",
    "{amount}",
    "total {amount}",
    "{year}-{year}",
    "commit {checksum}",
    "sha256 {checksum}",
    "{THING} {THING}-{THING} {small}.{small}",
    "{thing}{small}",
    "https://{thing}.org/{thing}/{amount}",
    "{thing}.{small}@{thing}{small}.example.com",
    "{thing}-{thing}",
    "{small}.{small}.{small}.{small}",
    "dear",
    "name is",
    "password is",
    "token",
    "account",
    "call",
    "patient",
    *(separator.join(["{Place}"] * 5) for separator in (" ", ", ", ". ")),
    *(separator.join(["{THING}"] * 5) for separator in (" ", "! ")),
    *(" ".join([word] * 25) for word in ("{Thing}", "{Place}")),
]
FIELD_TO_KIND = {
    **dict.fromkeys(["given", "common", "surname"], "name"),
    **dict.fromkeys(["secret", "password"], "secret"),
    **dict.fromkeys(["account", "iban", "long"], "account"),
    "phone": "local_phone",
}
PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")


def generate_synthetic_examples(n_examples: int, seed: int = 0) -> list[Example]:
    """Generate short annotated texts. Some contain no PII, and some repeat a PII value without its context cue."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(n_examples)]


def _generate_example(rng: random.Random) -> Example:
    phrases = [
        *rng.choices(NEGATIVE_TEMPLATES, k=rng.randint(1, 3)),
        "{Thing}",
        *["{Place}"] * rng.choice([0, 0, 0, 2]),
    ]
    for placeholder in rng.choices(
        list(PII_TEMPLATES), weights=[5, 2, 2, 2], k=rng.randint(0, 3)
    ):
        phrases += [rng.choice(PII_TEMPLATES[placeholder])]
        phrases += [placeholder] * (
            rng.randint(0, 3) if placeholder in phrases[-1] else 0
        )
    rng.shuffle(phrases)

    text = b""
    spans = []
    field_values = {}
    is_uppercase = rng.random() < 0.06
    for i, segment in enumerate(
        PLACEHOLDER_PATTERN.split("".join(_embed_in_sentences(phrases, rng)))
    ):
        kind = None
        if i % 2:
            kind = FIELD_TO_KIND.get(segment)
            value = _random_field_value(segment, rng)
            segment = (
                field_values.setdefault(segment, value)
                if kind or segment == "Place"
                else value
            )
        encoded = (segment.upper() if is_uppercase else segment).encode()
        spans += [(kind, len(text), len(text) + len(encoded))] if kind else []
        text += encoded
    return text, spans


def _embed_in_sentences(phrases: list[str], rng: random.Random) -> Iterator[str]:
    """Yield the phrases mixed with random filler words and punctuation to form sentences."""
    separator = "\n"
    for phrase in phrases:
        filler = [
            rng.choice(COMMON_WORDS) if rng.random() < 0.4 else _random_word(rng)
            for _ in range(rng.randint(1, 5))
        ]
        filler.insert(rng.randrange(len(filler)), phrase)
        for part in filler:
            yield part[0].upper() + part[1:] if separator[0] in ".!\n" else part
            separator = rng.choices(
                [" ", ", ", ". ", ".\n", "! ", " | "], weights=[30, 3, 3, 1, 0.5, 0.5]
            )[0]
            yield separator


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            "aaeeiioouéübcdfghklmnprstvw",
            k=rng.choice([3, 4, 5, 6, 7, 8, 9, 12, 16, 22]),
        )
    )


def _random_field_value(field: str, rng: random.Random) -> str:
    def random_digits(*formats: str) -> str:
        return "".join(
            rng.choice(string.digits) if char == "9" else char
            for char in rng.choice(formats)
        )

    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    match field:
        case "common":
            return rng.choice(GIVEN_NAMES)
        case "given" | "surname" | "Thing" | "Place":
            return _random_word(rng).capitalize()
        case "THING":
            return _random_word(rng).upper()
        case "secret":
            return random_string(
                rng.choice(
                    [string.hexdigits[:16], string.ascii_letters + string.digits]
                ),
                24,
                32,
                40,
                64,
            )
        case "checksum":
            return random_string(string.hexdigits[:16], 8, 40, 64)
        case "password":
            return random_string(
                string.ascii_letters[: rng.choice([26, 52])], 5, 7, 10
            ) + random_digits("9", "999")
        case "account":
            return random_digits("99999999", "9999999999", "999-99-9999", "X99999999")
        case "iban":
            return random_string(string.ascii_uppercase, 2) + random_digits("9" * 20)
        case "long":
            return random_digits("9" * 15, "9" * 16, "9999-9999-9999-9999")
        case "phone":
            return random_digits(
                "999-999-9999",
                "999.999.9999",
                "0999 9999999",
                "09 99 99 99 99",
                "999-9999",
            )
        case "year":
            return str(rng.randint(1900, 2030))
        case "small":
            return random_digits("9", "99", "999")
        case "amount":
            return random_digits(
                "9999", "99999", "999999", "9999999", "99.99", "9,999,999"
            )
    return _random_word(rng)
