"""Synthetic training data for the PII tagger, for use when no annotated corpus is available.

Each text consists of filler and a cue phrase that introduces a random name, secret or identifier,
which may then recur without a cue. None of the values are real personal data.
"""

import random
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

# Phrases that introduce personal data in English, German, French and Spanish; {} is the value.
_CUE_TEMPLATES = {
    "name": (
        "Mr. {}|Mrs. {}|Ms. {}|Mr {}|Dr. {}|Dr {}|Prof. {}|Dear {},|my name is {}|Name: {}|"
        "Contact {} at|Regards,\n{}\n|Sincerely,\n{}\n|signed by {}|written by {}|Author: {}|"
        "patient {}|{} said|{} wrote:|Herr {}|Frau {}|ich heiße {}|Monsieur {}|Madame {}|Mme {}|"
        "je m'appelle {}|Señor {}|Señora {}|Sr. {}|Sra. {}|me llamo {}"
    ),
    "secret": (
        'token = "{}"|token: {}|token={}|api_key = "{}"|api_key={}|API key: {}|secret = "{}"|'
        "secret: {}|password: {}|password = '{}'|password is {}|Bearer {}|Passwort: {}|"
        "mot de passe : {}|contraseña: {}"
    ),
    "identifier": (
        "username: {}|login: {}|passport number {}|passport {}|account number {}|SSN {}|SSN: {}|"
        "IBAN {}|IBAN: {}|customer ID {}|Kundennummer {}|passeport {}|DNI {}"
    ),
}

# Phrases that resemble cues but contain no PII.
_HARD_NEGATIVES = (
    "Dear Sir,|Dear Madam,|Dear All,|Dear Customer,|Contact Us|Contact us at|He said|She said|"
    "They said|It said|I wrote:|the name is too long|the password is wrong|the token expires|"
    "a secret place|the patient was|written by hand|the account number is missing|page number 12|"
    "the name of France|written in English|signed in March"
)

# The most frequent words in the four languages.
_FILLER_WORDS = (
    "the of and to in is it that for on with as was by at from this be are a an or my we "
    "der die das und ist von mit ich den nicht le la les de et est un une je que qui "
    "el los en es y por con para me no se"
)

_PUNCTUATION = ".,.,.,:;!?\"'=()|#*"


def generate_synthetic_examples(
    n_examples: int = 2000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with the ``(kind, start, end)`` span of every PII mention."""
    rng = random.Random(seed)
    cues = [
        (kind, cue)
        for kind, phrases in _CUE_TEMPLATES.items()
        for cue in phrases.split("|")
    ]
    filler = _FILLER_WORDS.split()
    hard_negatives = _HARD_NEGATIVES.split("|")
    for i in range(n_examples):
        segments = [
            [(None, _random_non_pii_token(rng, filler))]
            for _ in range(rng.randint(3, 12))
        ]
        negative = (
            rng.choice(hard_negatives)
            if rng.random() < 0.12
            else _random_headline(rng, filler)
        )
        segments.insert(rng.randint(0, len(segments)), [(None, negative)])

        kind, cue = cues[i % len(cues)]
        value = _random_pii_value(rng, kind)
        position = rng.randrange(len(segments))
        prefix, suffix = cue.split("{}")
        segments.insert(
            position,
            [(None, prefix), (kind, value), (None, suffix or rng.choice("  .,"))],
        )
        for _ in range(rng.randrange(3)):
            mention = [
                (kind, rng.choice(value.split())),
                (None, rng.choice(("", "", ",", "."))),
            ]
            segments.insert(rng.randint(position + 2, len(segments)), mention)

        text = ""
        spans = []
        is_uppercase = rng.random() < 0.08
        for segment in segments:
            for label, words in segment:
                start = len(text)
                text = text + (words.upper() if is_uppercase else words)
                if label:
                    spans.append((label, start, len(text)))
            text += "\n" if rng.random() < 0.1 else " "
        yield text, spans


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_rare_word(rng: random.Random) -> str:
    return _random_string(rng, string.ascii_lowercase, 1, rng.choice((8, 8, 12, 24)))


def _random_non_pii_token(rng: random.Random, filler: list[str]) -> str:
    """Return a common word, a rare word or, occasionally, a non-PII number or checksum."""
    roll = rng.random()
    if roll < 0.08:
        word = _random_string(
            rng, rng.choice((string.digits, string.hexdigits[:16])), 1, 24
        )
    else:
        word = rng.choice(filler) if roll < 0.5 else _random_rare_word(rng)
        word = word.capitalize() if rng.random() < 0.35 else word
    return word + rng.choice(_PUNCTUATION) * rng.choice((0, 0, 0, 0, 0, 1, 1, 2))


def _random_headline(rng: random.Random, filler: list[str]) -> str:
    """Return a title-case phrase that is not a name."""
    length = rng.randint(2, 8)
    words = (
        rng.choice((rng.choice(filler), _random_rare_word(rng))) for _ in range(length)
    )
    return " ".join(words).title()


def _random_pii_value(rng: random.Random, kind: str) -> str:
    if kind == "name":
        parts = (
            _random_string(rng, string.ascii_lowercase, 3, 10)
            for _ in range(rng.randint(1, 2))
        )
        return " ".join(parts).title()
    if kind == "secret":
        alphabet = rng.choice(
            (string.hexdigits[:16], string.ascii_letters + string.digits)
        )
        return _random_string(rng, alphabet, 6, 40) + rng.choice(string.digits)
    alphabet = rng.choice(
        (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    )
    return _random_string(rng, alphabet, 2, 6) + _random_string(
        rng, string.digits, 2, 16
    )
