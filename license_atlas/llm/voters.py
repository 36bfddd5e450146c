"""Weak supervision voters for toxicity. They may be noisy; the label model learns their accuracy.

A vote is 0 if the voter has no matches in a text, 1 for one match and 2 for multiple matches.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from license_atlas.llm.terms import Examples, Terms, count_pattern_matches

NUM_VOTE_VALUES = 3

# Common abusive words by category and language. Some are often harmless in context.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin fool jerk loser losers clown dumbass",
    "contempt": "stupid dumb pathetic worthless useless disgusting repulsive brainless idiotic",
    "degrading": "scum scumbag trash garbage filth vermin parasite parasites subhuman",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole cunt dickhead",
    "german": "idiot vollidiot trottel depp dummkopf arschloch abschaum wichser scheiße",
    "french": "abruti crétin imbécile connard connasse salaud salope ordure merde",
    "spanish": "idiota imbécil estúpido gilipollas pendejo cabrón escoria mierda",
}

# RE2 patterns for abusive language that does not rely on a specific insult.
PATTERNS = {
    "personal_attack": r"(?i)\b(you(['’]re| are) (such )?an? |shut up\b|nobody likes you)",
    "threat": r"(?i)\b(kill|hurt|beat|destroy) (you|yourself|them all)\b|\bgo (die|to hell)\b",
    "masked_word": r"\b[A-Za-z]{1,3}[*$#!]{1,4}[a-z]{1,4}\b",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}\b|[!?]{3}",
}

_HIGH_PRECISION_THRESHOLD = 0.9


def parse_lexicons(lexicons: Mapping[str, str]) -> dict[str, list[str]]:
    """Parse lexicons of space-separated lowercase words into lists of terms."""
    return {
        name: [f"{word} " for word in words.split()] for name, words in lexicons.items()
    }


def mine_lexicons(examples: Examples) -> dict[str, list[str]]:
    """Build two lexicons from labeled examples: high-precision terms and all predictive terms."""
    positives, totals = examples.support()
    high_precision = examples.terms.filter(
        positives >= _HIGH_PRECISION_THRESHOLD * totals
    )
    return {
        "mined_sure": high_precision.to_pylist(),
        "mined": examples.terms.to_pylist(),
    }


class VoterEnsemble:
    """An ordered ensemble of lexicon voters followed by regex pattern voters."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, *patterns]
        self.patterns = list(patterns.values())
        self.terms = pa.array(
            sorted(set().union(*lexicons.values())), pa.large_string()
        )
        lexicon_arrays = (
            pa.array(terms, pa.large_string()) for terms in lexicons.values()
        )
        self._members = [
            np.asarray(pc.is_in(self.terms, terms)) for terms in lexicon_arrays
        ]

    def vote(self, batch: pa.Array) -> np.ndarray:
        """Return a vote matrix with one row per text and one column per voter."""
        text_ids, positions, term_ids = Terms(batch).find(self.terms)
        counts = []
        for mask in self._members:
            # Deduplicate by position so a word matching both in full and by stem counts once.
            _, unique_idx = np.unique(positions[mask[term_ids]], return_index=True)
            counts.append(
                np.bincount(text_ids[mask[term_ids]][unique_idx], minlength=len(batch))
            )
        counts.append(count_pattern_matches(batch, self.patterns))
        return np.minimum(np.column_stack(counts), NUM_VOTE_VALUES - 1).astype(np.uint8)
