"""Generate synthetic training data for the PII entity model when a corpus has no annotations.

Synthetic names, numbers and secrets are inserted into corpus passages. Each appears once with a
context cue and may recur without one. Similar values with no cue are inserted as hard negatives,
so the model learns to rely on context and repetition rather than capitalization and digits.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from random import Random

from tonemill.llm.pii_patterns import Span

# Key-value assignment syntax used in source code and config files.
_ASSIGNMENT_FORMATS = (
    "{}: {{}}",
    "{}={{}}",
    '{} = "{{}}"',
    "{}='{{}}'",
    '"{}": "{{}}"',
)


def _build_assignment_templates(names: str) -> str:
    return "|".join(
        fmt.format(name) for name in names.split() for fmt in _ASSIGNMENT_FORMATS
    )


# Context templates for each entity kind, in English, German, French and Spanish.
_PII_TEMPLATES = {
    "name": (
        "Mr. {}|Mr {}|Mrs. {}|Mrs {}|Ms. {}|Ms {}|Dr. {}|Dr {}|Prof. {}|Dear {},|my name is {}|"
        "My name is {}|Name: {}|signed by {}|written by {}|Sincerely, {}|Sincerely,\n{}|"
        "Regards, {}|regards,\n{}|Herr {}|Frau {}|mein Name ist {}|Monsieur {}|Madame {}|"
        "je m'appelle {}|Señor {}|Señora {}|me llamo {}"
    ),
    "number": (
        "account number {}|Account no. {}|passport number {}|Passport: {}|SSN {}|SSN: {}|"
        "customer number {}|my number is {}|Phone: {}|Tel. {}|call me at {}|Kontonummer {}|"
        "téléphone {}|teléfono {}"
    ),
    "secret": (
        "my password is {}|API key: {}|Bearer {}|Passwort: {}|mot de passe: {}|contraseña: {}|"
        + _build_assignment_templates("password pwd token api_key secret")
    ),
}
# Hard-negative templates, in which values with the same formats are not PII.
_NON_PII_TEMPLATES = {
    "name": (
        "{}|{}|{}|in {}|the {}|near {}|made by {}|Step By {}|this is {}|das ist {}|Title: {}|"
        "file name: {}|Well, {}|Done. {}"
    ),
    "number": "{}|{}|version {}|page {}|about {}|Total: {}|model number {}|it is {}|stands at {}",
    "secret": "{}|{}|{}|commit {}|the model is {}|"
    + _build_assignment_templates("checksum build color"),
}
# Name formats and their sampling weights.
_NAME_FORMAT_WEIGHTS = {
    "{}": 5,
    "{} {}": 8,
    "{} {} {}": 2,
    "{} {}-{}": 1,
    "{:.1}'{}": 1,
    "{} {:.1}. {}": 1,
    "{:.1}. {}": 1,
    "{:.1}. {:.1}. {}": 1,
}
# Number formats. The distinctive formats count as PII even without a context cue.
_DISTINCTIVE_NUMBER_FORMATS = (
    "+# (###) ###-####",
    "(###) ###-####",
    "###-###-####",
    "###-##-####",
)
_GENERIC_NUMBER_FORMATS = (
    "####",
    "######",
    "#########",
    "############",
    "### ####",
    "####-####",
)
_UNLIKELY_PII_NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "#.#",
    "####-##-##",
    "###.##.###.#",
    "#" * 16,
)
_SECRET_ALPHABETS = ("0123456789abcdef", string.ascii_letters + string.digits)
# Access key formats of common services, as (prefix, alphabet, length). These need no context cue.
_PREFIXED_SECRET_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", string.ascii_letters + string.digits, 35),
    ("ghp_", string.ascii_letters + string.digits, 36),
    ("sk_live_", string.ascii_letters + string.digits, 24),
)


def _generate_number(rng: Random, formats: Sequence[str]) -> str:
    return "".join(
        rng.choice(string.digits) if c == "#" else c for c in rng.choice(formats)
    )


def _generate_word(rng: Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in syllables
    )


def _generate_entity(rng: Random, kind: str) -> str:
    if kind == "name":
        fmt = rng.choices(
            list(_NAME_FORMAT_WEIGHTS), list(_NAME_FORMAT_WEIGHTS.values())
        )[0]
        return fmt.format(*(_generate_word(rng).title() for _ in range(3)))
    if kind == "number":
        return _generate_number(rng, _GENERIC_NUMBER_FORMATS)
    chars = rng.choices(rng.choice(_SECRET_ALPHABETS), k=rng.choice((5, 8, 14, 30, 38)))
    return "".join([*chars, rng.choice("abcdef"), rng.choice(string.digits)])


def _generate_mentions(
    rng: Random, passage: list[str]
) -> Iterator[tuple[str, str, str | None]]:
    """Yield (template, value, label) mentions to insert into a passage. Non-PII is labeled None."""
    for is_pii in (True, False, False):
        kind = rng.choice(("name", "name", "number", "secret"))
        value, label = _generate_entity(rng, kind), kind if is_pii else None
        yield rng.choice(
            (_PII_TEMPLATES if is_pii else _NON_PII_TEMPLATES)[kind].split("|")
        ), value, label
        for _ in range(rng.choice((0, 0, 0, 1, 1, 2, 4, 9))):
            parts = [part for part in value.split() if not part.endswith(".")]
            mention = rng.choice([value, *parts]) if kind == "name" else value
            yield "{}", mention.upper() if rng.random() < 0.1 else mention, label
    if rng.random() < 0.2:
        template = rng.choice(
            ("{}", "{} " + _generate_number(rng, _UNLIKELY_PII_NUMBER_FORMATS))
        )
        yield template, _generate_number(rng, _DISTINCTIVE_NUMBER_FORMATS), "number"
    if rng.random() < 0.1:
        prefix, alphabet, length = rng.choice(_PREFIXED_SECRET_FORMATS)
        yield "{}", prefix + "".join(rng.choices(alphabet, k=length)), "secret"
        yield "{}", "".join(rng.choices(alphabet, k=len(prefix) + length)), None
    if rng.random() < 0.5:
        yield "{}", _generate_number(rng, _UNLIKELY_PII_NUMBER_FORMATS), None
    if rng.random() < 0.6:
        # Hard negatives: list markers and sentence-final letters look like initials.
        letters = rng.choices(string.ascii_uppercase, k=rng.choice((1, 1, 2)))
        yield rng.choice(("{}", "done. {}")), ". ".join(
            [*letters, _generate_word(rng).title()]
        ), None
    if rng.random() < 0.3:
        words = rng.choices(rng.sample(passage, rng.choice((1, 9))), k=5)
        heading = rng.choice((" ", " ", ", ", ". ", "! ")).join(words)
        yield "{}", rng.choice((heading.title(), heading.upper())), None


def _annotate(rng: Random, words: list[str]) -> tuple[str, list[Span]]:
    parts: list[tuple[str, str, str | None]] = [("{}", word, None) for word in words]
    for template, value, label in _generate_mentions(rng, words):
        parts.insert(rng.randint(0, len(parts)), (template, value, label))
    text, spans = "", []
    for (template, value, label), next_part in zip(
        parts, [*parts[1:], ("{}", "", None)], strict=True
    ):
        prefix, suffix = template.split("{}")
        if label:
            spans.append(Span(label, len(text + prefix), len(text + prefix + value)))
            # In real text, a capital or digit right after an entity is almost always part of it.
            if not suffix and not next_part[0].format(next_part[1])[:1].islower():
                suffix = rng.choice(",.")
        text += f"{prefix}{value}{suffix} "
    return text, spans


def generate_synthetic_examples(
    passages: Sequence[str], count: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` annotated examples deterministically from the passages.

    Words containing a digit are dropped because they may be real PII. Short passages are padded.
    """
    rng = Random(0)
    examples = []
    for passage in islice(cycle(sorted(passages) or [""]), count):
        words = [
            word
            for word in passage.split(" ")
            if word and not any(map(str.isdigit, word))
        ]
        examples.append(
            _annotate(
                rng, words + [_generate_word(rng) for _ in range(40 - len(words))]
            )
        )
    return examples
