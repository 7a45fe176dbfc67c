"""Cheap, noisy labelling functions (voters) for toxicity, whose votes are combined by the label model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenantframe.llm.words import Words

# Common abusive words, by theme or language.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool idiot idiotic idiots imbecile moron morons stupid".split(),
    "contempt": "clown coward creep freak jerk loser losers pathetic useless worthless".split(),
    "disgust": "disgusting filth garbage parasite repulsive scum scumbag trash vermin vile".split(),
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker shit wanker".split(),
    "german": "abschaum arschloch dummkopf hurensohn mistkerl trottel versager vollidiot wichser".split(),
    "french": "abruti connard connasse crétin enfoiré imbécile ordure salaud salope".split(),
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil malparido pendejo".split(),
}
# Common abusive phrases, in RE2 syntax.
PATTERNS = {
    "threat": r"(?i)\b(i|we)('ll| will|('m| am|'re| are) going to) (kill|hurt|beat|stab|shoot|destroy) you\b",
    "incitement": r"(?i)\b(kill yourself|go die|drop dead|hope you die|rot in hell)\b",
    "name_calling": r"(?i)\byou('re| are) (such an?|nothing but an?|a waste of|a piece of|the worst)\b",
    "dismissal": r"(?i)\b(shut up|get lost|screw you|go to hell|nobody (likes|wants) you|i hate you)\b",
    "masked_profanity": r"(?i)\b(f[*#@]+ck|f[*#@]{2}k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|idi0t)",
}
COURTESY_PATTERN = r"(?i)\b(thank you|thanks|please|kind regards|danke|merci|gracias)\b"

_ABUSE_DENSITY_THRESHOLD = 0.01


@dataclass(frozen=True)
class Voters:
    """One voter per lexicon of lowercase words and per pattern, plus four document-level heuristics."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        return [
            *self.lexicons,
            *self.patterns,
            "repeated_abuse",
            "dense_abuse",
            "no_abuse",
            "courtesy",
        ]

    @property
    def says(self) -> np.ndarray:
        """The label that each voter assigns when it fires: 1 for toxic, 0 for clean."""
        return np.array([1] * (len(self.names) - 2) + [0, 0])

    @property
    def vocabulary(self) -> pa.Array:
        """The sorted union of all lexicons."""
        return pa.array(sorted(set().union(*self.lexicons.values())), pa.string())

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a string per text with one digit per voter: 1 if it fires and 0 if it abstains."""
        words = Words.of(texts)
        vocabulary = self.vocabulary
        rows, indices = words.find(vocabulary)
        matched_words = vocabulary.take(indices)
        fired = []
        for lexicon in self.lexicons.values():
            in_lexicon = pc.is_in(
                matched_words, pa.array(lexicon, pa.string())
            ).to_numpy(zero_copy_only=False)
            fired.append(np.bincount(rows[in_lexicon], minlength=len(texts)) > 0)
        fired += self.match_patterns(texts)
        hits = np.bincount(rows, minlength=len(texts))
        no_abuse = sum(fired, hits) == 0
        fired += [
            hits > 1,
            hits > _ABUSE_DENSITY_THRESHOLD * words.counts,
            no_abuse,
            _matches(texts, COURTESY_PATTERN),
        ]
        digits = np.column_stack(fired).astype(np.uint8) + ord("0")
        return pa.array(digits.view(f"S{len(fired)}").ravel()).cast(pa.string())

    def match_patterns(self, texts: pa.Array) -> list[np.ndarray]:
        return [_matches(texts, pattern) for pattern in self.patterns.values()]

    def parse(self, votes: pa.Array) -> np.ndarray:
        """Parse the strings returned by ``vote`` into a matrix with one row per text and one column per voter."""
        digits = np.frombuffer("".join(votes.to_pylist()).encode(), np.uint8)
        return digits.reshape(-1, len(self.names)).astype(int) - ord("0")


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
