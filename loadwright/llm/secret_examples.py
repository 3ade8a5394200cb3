"""Generate synthetic labelled examples for the secret tagger.

Real credentials must not be collected for training. Instead, random strings in public credential
formats are inserted into corpus passages and config files alongside hard negatives. Keywords like
`key` also appear in code and with placeholders, so the model cannot rely on keywords alone.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from random import Random

from loadwright.llm.secret_tokens import HARMLESS_WORDS, KEY_PREFIXES, SECRET_WORDS

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_WORDS = "access admin app client data home mail main server service shop site test the web".split()
_CODE_WORDS = "cache char copy current file get index item list load name next read string".split()
_ASSIGNMENT_TEMPLATES = (
    '{} = "',
    "{} = '",
    "{} = ",
    "{}=",
    '{}="',
    "{}: ",
    '"{}": "',
    "{} is ",
)

Example = tuple[str, list[tuple[int, int]]]


def generate_training_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` texts, each with the [start, end) code point spans of its secrets."""
    rng = Random(seed)
    passages = passages or [" ".join(_WORDS)]
    examples = []
    for i in range(count):
        if i % 4:
            passage = passages[i % len(passages)]
            segments = [(word, "", "") for word in passage.split(" ")]
            separator = " "
            segments.insert(
                rng.randint(0, len(segments)), (rng.choice(SECRET_WORDS), "", "")
            )
        else:
            segments = [_generate_item(rng, False, True) for _ in range(2)]
            separator = "\n"
        for is_secret in (False, False, rng.random() < 0.7):
            item = _generate_item(
                rng, is_secret, separator == "\n" or rng.random() < 0.4
            )
            segments.insert(rng.randint(0, len(segments)), item)
        segments.insert(
            rng.randint(0, len(segments)), (_generate_code_line(rng), "", "")
        )

        text, spans = "", []
        for prefix, secret, suffix in segments:
            text += prefix
            spans += [(len(text), len(text) + len(secret))] if secret else []
            text += secret + suffix + separator
        examples.append((text, spans))
    return examples


def _generate_item(
    rng: Random, is_secret: bool, is_assigned: bool
) -> tuple[str, str, str]:
    """Generate a value, optionally in an assignment, as a (prefix, secret, suffix) tuple."""
    prefix = suffix = ""
    if is_assigned:
        name = rng.choice(SECRET_WORDS if is_secret else HARMLESS_WORDS + _WORDS)
        name = rng.choice((name, name, f"{rng.choice(_WORDS)}_{name}"))
        prefix = rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice((name, name.upper()))
        )
        suffix = prefix[-1] if prefix[-1] in "'\"" else ""
    elif is_secret and rng.random() < 0.1:
        is_assigned, (user, host) = True, rng.sample(_WORDS, 2)
        prefix = f"{rng.choice(('https', 'mysql'))}://{user}:"
        suffix = f"@{host}.example.com"
    suffix += rng.choice(("", "", "", ",", ".", ";", ")", "!"))
    if is_secret:
        return prefix, _generate_credential(rng, is_assigned), suffix
    return prefix + _generate_hard_negative(rng) + suffix, "", ""


def _generate_code_line(rng: Random) -> str:
    """Generate a code or template snippet that contains a secret keyword but no credential."""

    def make_identifier() -> str:
        words = rng.sample(_CODE_WORDS + _WORDS, rng.choice((1, 2, 2, 2, 3, 5)))
        camel = "".join(map(str.title, words))
        return rng.choice(
            ("".join(words), "".join(words), "_".join(words), camel, f"to{camel}")
        )

    name = rng.choice(SECRET_WORDS)
    id1 = make_identifier()
    id2 = make_identifier()
    name = rng.choice((name, name, name.upper(), f"self.{name}", f"{id2}[{name}]"))
    value = rng.choice(
        (id1, id1, f"{id1}({id2})", f"{id1}.{id2}", f"{id1}[0]", f"{id1}, {id2}")
    )
    placeholder = rng.choice((f"${{{id1.upper()}}}", f"<{id1}>", f"{id1} {id2}"))
    return rng.choice(
        (
            name + rng.choice(("=", ": ", " += ", " == ")) + value,
            f"{name} = {value}",
            f"{id2}({name}={value})",
            f"def {id2}({name}):\n    {make_identifier()} = {value}",
            f'{name}: "{placeholder}"',
        )
    )


def _generate_credential(rng: Random, has_context: bool) -> str:
    def rand_str(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    url_safe = _ALPHANUMERIC + "-_"
    prefix = rng.choice(KEY_PREFIXES) + rng.choice(("_", "-", "_live_", "-1234567890-"))
    candidates = [
        rand_str(_HEX, 32, 64),
        rand_str(_ALPHANUMERIC, 20, 48),
        rand_str(_ALPHANUMERIC + "+/", 30, 60)
        + rand_str(_ALPHANUMERIC, 1, 1)
        + rand_str("=", 0, 2),
        rng.choice(("AKIA", "ASIA"))
        + rand_str(string.ascii_uppercase + string.digits, 16, 16),
        prefix + rand_str(_ALPHANUMERIC, 20, 40),
        "AIza" + rand_str(url_safe, 34, 34) + rand_str(_ALPHANUMERIC, 1, 1),
        f"eyJ{rand_str(url_safe, 15, 30)}.eyJ{rand_str(url_safe, 20, 50)}.{rand_str(_ALPHANUMERIC, 30, 43)}",
    ]
    if has_context:
        weak_password = "".join(rng.sample(_WORDS, 2)) + rand_str(string.digits, 2, 4)
        candidates += [
            rand_str(_ALPHANUMERIC, 8, 16),
            rand_str(_ALPHANUMERIC, 8, 16).lower(),
        ] * 2
        candidates += [weak_password, weak_password.title()]
    return rng.choice(candidates)


def _generate_hard_negative(rng: Random) -> str:
    def digits(count: int, alphabet: str = string.digits) -> str:
        return "".join(rng.choices(alphabet, k=count))

    word1, word2, word3 = rng.sample(_WORDS, 3)
    return rng.choice(
        (
            f"{word1}{word2}.{digits(2)}@{word3}{digits(1)}.example.com",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}",
            digits(rng.randint(1, 19)),
            "-".join(digits(count, _HEX) for count in (8, 4, 4, 4, 12)),
            f"20{digits(2)}-0{digits(1)}-1{digits(1)}T1{digits(1)}:{digits(2)}:{digits(2)}Z",
            f"https://{word1}.example.org/{word2}/{digits(4)}.html?page={digits(1)}",
            f"/usr/{word1}{digits(1)}/{word2}_{word3}.txt",
            f"v{digits(1)}.{digits(2)}.{digits(1)}-rc{digits(1)}",
            f"get{word1.title()}{word2.title()}{word3.title()}",
            f"{word1}_{word2}_{word3}".upper(),
            f"{word1}{word2}{word3}{word1}".upper(),
            f"{word1}{digits(2)}",
            f"{word1[:2].upper()}{word2[:1]}{digits(rng.randint(1, 3))}{word3.title()}",
            f"{word1.title()}{digits(2)}{word2[:2].upper()}",
            f"{word1.title()}/_{word2}/{word3.title()}_{word1.upper()}{digits(1)}.h",
            f"{word1[: rng.randint(1, 4)]}{digits(rng.randint(1, 2))}{word2}",
            f"0x{digits(8, _HEX).upper()}",
            f"0x{digits(rng.choice((2, 4, 8)), rng.choice((_HEX, string.digits)))}",
            rng.choice("==-_*#") * rng.randint(2, 12),
            word1,
        )
    )
