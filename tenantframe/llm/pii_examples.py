"""Generates labelled training examples by injecting synthetic PII and hard negatives into unlabelled corpus text."""

import random
import re
import string
from collections.abc import Iterator, Sequence

from tenantframe.llm.pii_patterns import Span

# Square brackets delimit the labelled span, and {d3-5} expands to three to five characters from ALPHABETS["d"].
PII_TEMPLATES = {
    "mailbox": (
        "[{l2-9}.{d1-3}@{l3-8}{d0-1}.{l4-8}.{l2-3}]",
        "[{l3-9}.{l3-9}@{l4-9}.{l2-3}]",
        "[{l3-9}{d0-3}@{l4-9}.{l2-3}]",
        "[{l3-9}(at){l4-9}.{l2-3}]",
        "[{l3-9} (at) {l4-9} (dot) {l2-3}]",
        "[{l3-9}@{l4-9}(dot){l2-3}]",
    ),
    "host": (
        "[{d1-3}.{d1-3}.{d1-3}.{d1-3}]",
        "[{d2-3}.{d2-3}.{d2-3}.{d2-3}]",
        "[{h4}:{h3-4}::{h2-4}:{h1-4}:{h2-4}]",
        "[{h4}:{h3-4}:{h1-4}:{h1-4}:{h1-4}:{h4}:{h3-4}:{h4}]",
        "[{h4}::{h1-4}]",
        "[fe80::{h1-4}]",
        "[{h4}:{h1-4}::{h1-4}]",
        "[::{d1}]",
    ),
    "account": (
        "[{d16}]",
        "[{d15-16}]",
        "[{d4} {d4} {d4} {d4}]",
        "[{d4}-{d4}-{d4}-{d4}]",
        "[{d4} {d6} {d5}]",
    ),
    "telephone": (
        "[+{d1} ({d3}) {d3}-{d4}]",
        "[+{d2} {d2-3} {d3-4} {d4}]",
        "[({d3}) {d3}-{d4}]",
        "[{d3}-{d3}-{d4}]",
    ),
    "iban": ("[{u2}{d18-22}]", "[{u2}{d2} {d4} {d4} {d4} {d4} {d2-4}]"),
    "secret": (
        "password=[{h12-24}]",
        "password=[{m10-20}]",
        "password: [{m10-20}]",
        'token = "[{h32-40}]"',
        "token=[{h32}]",
        "api_key=[{m20-36}]",
        'secret = "[{m20-36}]"',
        "[AKIA{k16}]",
        "[AKIA{k16}]",
        "[AKIA{u16}]",
        "Bearer [{m24-40}]",
        "password=[{m3-9}]",
        "password=[{m6-9}]",
        "password=[{h6-11}]",
        "password: [{m3-9}]",
        "token=[{m6-19}]",
        "api_key=[{m6-19}]",
        'secret = "[{m3-19}]"',
    ),
}
# Numbers, codes and symbols that resemble PII but must not be tagged.
HARD_NEGATIVE_TEMPLATES = (
    "{d1-4}",
    "{d1-8}",
    "{d1}.{d1}.",
    "{d1}.",
    "{d1-2}.{d1-2}.{d1-2}",
    "v{d1}.{d1-2}",
    "{d4}-{d2}-{d2}",
    "{d2}.{d2}.{d4}",
    "{d1-2}/{d1-2}/{d4}",
    "{d2}:{d2}",
    "{d4}-{d2}-{d2} {d2}:{d2}:{d2}",
    "${d1-3},{d3}.{d2}",
    "{d1-3},{d3},{d3}",
    "{d1-3}.{d1-6}",
    "{d1-2}%",
    "({d4})",
    "{d4}-{d4}",
    "{d1-3}-{d1-3}",
    "+{d1-2}",
    "#{d1-6}",
    "{d1-3} {d1-3} {d1-3}",
    "{u2} {u2}-{u2} {d1}.{d1}.",
    "{u2-5}",
    "{u1-3}{d1-3}",
    "{l2-8}{d1-4}",
    "{d1-3}{l1-2}",
    "{l1-8}={d1-3}",
    "{l2-8}={l3-9}",
    '{l3-8} = "{l3-12}"',
    "@{l3-9}",
    "{l3-9}.{l2-4}",
    "{l3-9}_{l3-9}",
    "({l2-9})",
    "https://www.{l4-9}.{l2-3}/{l2-9}/{d0-5}",
    "{l3-9}: {l3-12}",
    '"{l3-9}"',
    "{l2-8}-{l2-8}",
    "{l2-8}'s",
    "{p1-4}",
    "{l2-9}{p1-3}",
    "{l3-8}{u1}{l3-8}",
    "{l12-30}",
    "{u1}{l2-9} {u1}{l2-9}",
    "password",
    "token",
    "at",
    "{u1}{l2-8}: {u1}{l2-9}",
    "{l3-9}: {u1}{l2-9}",
    "{u1}{l2-8}: {d1-4}",
    "{u1}{l2-8}: {u2-5}",
    "{l2-6}={u1}{l2-8}",
    "{l3-8}::{l3-8}",
    "{x3-8}",
    "{x3-8}.",
    "{x3-8}:",
)
ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "k": string.ascii_uppercase + "234567",
    "l": string.ascii_lowercase,
    "m": string.ascii_letters + string.digits,
    "p": string.punctuation + "–“”…€",
    "u": string.ascii_uppercase,
    "x": "abcdef",
}
# Mixed into the corpus text so that the model sees ordinary words even when the corpus is tiny.
FILLER_WORDS = """The committee met on Tuesday, and after a long discussion about international responsibilities it
agreed that everyone should write or call the office before the end of next month. Please keep your questions
short! We have just published five new chapters with background information; is anything missing from them?""".split()

_PLACEHOLDER = re.compile(r"\{(\w)(\d+)(?:-(\d+))?\}")
_POSSIBLE_PII = re.compile(r"[0-9@=]|[A-Z]{20}")
_INSERTS_PER_EXAMPLE = 4


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``num_examples`` passages sampled from ``texts``, each with the spans of its injected PII.

    Words that might be real PII are filtered out first, so that they are never labelled as negatives.
    """
    rng = random.Random(seed)
    words = [
        word
        for text in texts
        for word in text.split()
        if len(word) < 60 and not _POSSIBLE_PII.search(word)
    ]
    vocabulary = sorted({*words, *FILLER_WORDS})

    def fill_template(template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            length = rng.randint(int(match[2]), int(match[3] or match[2]))
            return "".join(rng.choices(ALPHABETS[match[1]], k=length))

        return _PLACEHOLDER.sub(expand_placeholder, template)

    def sample_passage() -> list[str]:
        source = words if words and rng.random() < 0.8 else FILLER_WORDS
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randint(0, 7)]
        if rng.random() < 0.4:
            # Rare words are hard negatives for short passwords: only the preceding context distinguishes them.
            passage += rng.choices(vocabulary, k=rng.randint(1, 4))
        if rng.random() < 0.15:
            # Long uppercase words are hard negatives for access keys.
            passage = [
                word.upper()
                for word in (*passage, max(rng.choices(source, k=40), key=len))
            ]
        if rng.random() < 0.05:
            passage += [
                rng.choice(
                    [
                        source[start],
                        fill_template("{l1-2}"),
                        fill_template("{u1}{l0-1}"),
                    ]
                )
            ] * rng.randint(2, 12)
        if rng.random() < 0.6:
            passage.insert(
                rng.randint(0, len(passage)),
                fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES)),
            )
        return passage

    for _ in range(num_examples):
        text, spans = "", []
        for kind in rng.choices(
            list(PII_TEMPLATES),
            [len(templates) for templates in PII_TEMPLATES.values()],
            k=_INSERTS_PER_EXAMPLE,
        ):
            prefix, value, suffix = map(
                fill_template, re.split(r"[][]", rng.choice(PII_TEMPLATES[kind]))
            )
            text += " ".join([*sample_passage(), prefix])
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice([" ", " ", " ", ". ", ", "])
        yield (text + " ".join(sample_passage())).rstrip(), spans
