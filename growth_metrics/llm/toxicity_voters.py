"""Lexicon and regex voters (labelling functions) for toxicity, and classifier features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growth_metrics.llm.label_model import ABSTAIN, NEGATIVE, POSITIVE
from growth_metrics.llm.words import split_terms

# Common abusive English terms, by category. An entry that ends in * is a stem of 4 or 6 letters.
SEED_LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron moronic "
    "morons nitwit stupid",
    "contempt": "clown coward creep hypocrite jerk loser losers lowlife pathetic scumbag worthless",
    "disgust": "disgusting filth filthy repulsive revolting scum subhuman trash vermin vile",
    "profanity": "arsehole asshole bastard bitch bullshit dickhead fuck* shit*",
}
# Patterns for English personal attacks, threats and obfuscated profanity, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:\w+ )?"
    r"(?:idiot|moron|loser|fool|disgrace|waste of \w+)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) (?:kill|hurt|destroy) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|hope you die|rot in hell|go to hell)\b",
    "silencing": r"(?i)\b(?:shut (?:the \w+ )?up|shut your (?:mouth|face)|nobody likes you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}

STEM_LENGTHS = (6, 4)
# Minimum fraction of a text's words that must match a lexicon for it to vote.
VOTING_DENSITY = 0.002
# Half-saturation constant: the density at which the density features reach half their limit.
HALF_DENSITY = 0.01
POOLED_VOTERS = ("several_listed_words", "many_listed_words")


@dataclass(frozen=True)
class VoterStats:
    """Statistics for a batch of texts: ``counts`` of each lexicon word, and per-voter totals.

    ``density`` and ``distinct`` have one column per lexicon, plus a final column for their union.
    ``matches`` has one column per pattern.
    """

    rows: np.ndarray
    entries: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray
    density: np.ndarray
    distinct: np.ndarray
    matches: np.ndarray


def candidate_lexicon_entries(terms: pa.Array) -> list[pa.Array]:
    """Return lookup keys, most specific first: each term, then its stems (null if too short)."""
    lengths = pc.utf8_length(terms)

    def build_stems(stem_length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, stem_length), "*", ""
        )
        return pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)

    return [terms, *map(build_stems, STEM_LENGTHS)]


class VoterEnsemble:
    """A set of voters: one per lexicon, one per pattern, and two pooled across all lexicons."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self.voters = [*lexicons, *patterns, *POOLED_VOTERS]
        self.entries = pa.array(sorted(set().union(*lexicons.values())), pa.string())
        term_lists = [
            *(pa.array(terms, pa.string()) for terms in lexicons.values()),
            self.entries,
        ]
        self._listed = np.array(
            [np.asarray(pc.is_in(self.entries, terms)) for terms in term_lists]
        )
        self.n_features = len(self.entries) + 3 * len(term_lists) + len(patterns)

    def read(self, texts: pa.Array) -> VoterStats:
        """Compute match statistics per text. Each word counts towards its most specific entry."""
        words, n_texts = split_terms(texts), len(texts)
        candidate_ids = (
            pc.index_in(keys, self.entries)
            for keys in candidate_lexicon_entries(words.vocabulary)
        )
        word_to_entry = pc.coalesce(*candidate_ids).fill_null(-1).to_numpy()
        hits = np.flatnonzero((word_to_entry >= 0)[words.ids])
        hit_rows = np.searchsorted(words.offsets, hits, side="right") - 1
        packed_keys, counts = np.unique(
            hit_rows << 32 | words.ids[hits], return_counts=True
        )
        rows = packed_keys >> 32
        entries = word_to_entry[packed_keys & 0xFFFFFFFF]

        n_words = np.diff(words.offsets).clip(min=1)
        lexicon_masks = self._listed[:, entries]
        distinct = np.array(
            [np.bincount(rows, mask, n_texts) for mask in lexicon_masks]
        )
        totals = np.array(
            [np.bincount(rows, mask * counts, n_texts) for mask in lexicon_masks]
        )
        matches = [
            np.asarray(pc.match_substring_regex(texts, p))
            for p in self.patterns.values()
        ]
        matches = np.array(matches, bool).reshape(-1, n_texts)
        return VoterStats(
            rows, entries, counts, n_words, (totals / n_words).T, distinct.T, matches.T
        )

    def votes(self, stats: VoterStats) -> np.ndarray:
        """Return the vote matrix, with one row per text and columns in ``voters`` order."""
        is_dense = stats.density >= VOTING_DENSITY
        has_several_words = is_dense[:, -1] & (stats.distinct[:, -1] >= 2)
        has_many_words = stats.density[:, -1] >= HALF_DENSITY
        fired = np.column_stack(
            [is_dense[:, :-1], stats.matches, has_several_words, has_many_words]
        )
        votes = np.where(fired, POSITIVE, ABSTAIN).astype(np.uint8)
        votes[~is_dense[:, -1], -1] = NEGATIVE
        return votes

    def features(self, stats: VoterStats) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as COO (rows, columns, values), in row-major order.

        Each entry contributes its saturated density. Each lexicon contributes its saturated
        density, its word diversity and their product.
        """
        saturation = stats.density / (stats.density + HALF_DENSITY)
        diversity = 1 - 1 / stats.distinct.clip(min=1)
        pooled = np.hstack(
            [saturation, diversity, saturation * diversity, stats.matches]
        )
        rows, columns = np.nonzero(pooled)
        entry_values = stats.counts / (
            stats.counts + HALF_DENSITY * stats.n_words[stats.rows]
        )

        flat_indices = np.append(stats.rows, rows) * self.n_features
        flat_indices += np.append(stats.entries, len(self.entries) + columns)
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(inverse, np.append(entry_values, pooled[rows, columns]))
        return *np.divmod(flat_indices, self.n_features), values
