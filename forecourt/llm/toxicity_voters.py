"""Cheap, noisy labeling functions for toxicity, based on word lists, lexicons mined from labels, and patterns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.words import KeySet, TokenizedTexts, concat_text_bytes, mix

# Common abusive English words, by category.
WORD_LISTS = {
    "insult": "buffoon clown clowns cretin dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile jerk "
    "loser losers moron moronic morons nitwit stupid",
    "contempt": "degenerate despicable disgusting filth filthy garbage lowlife pathetic repulsive scum scumbag "
    "subhuman trash vermin vile worthless",
    "profanity": "arsehole asshole bastard bitch bullshit crap dickhead fuck fucker fucking prick shit wanker",
    "threat": "behead choke kill lynch murder shoot slaughter stab strangle torture",
}
# Words that address the reader in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = "you your yourself tu toi vous dich dir dein tú eres usted"

MINED_LEXICONS = ("mined_word", "mined_stem")
LEXICONS = (*WORD_LISTS, *MINED_LEXICONS)
LABELING_FUNCTION_NAMES = (
    *LEXICONS,
    "repeated",
    "varied",
    "dense",
    "addressed",
    "masked",
    "shouting",
    "exclaiming",
)
# A stem is a prefix of a longer word, with one of these lengths in bytes.
STEM_BYTE_LENGTHS = range(4, 9)


def hash_words(words: str) -> np.ndarray:
    return TokenizedTexts.normalised(pa.array([words])).hashes() & ~np.uint64(1)


class HashedTerms:
    """Tokenized texts with the hashes of their words, followed by those of their stems. The lowest bit is 1 for stems."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.words = TokenizedTexts.normalised(texts)
        word_lengths = self.words.ends - self.words.starts
        hashes = [self.words.hashes() & ~np.uint64(1)]
        word_indices = [np.arange(len(word_lengths))]
        for stem_length in STEM_BYTE_LENGTHS:
            word_indices.append(np.flatnonzero(word_lengths > stem_length))
            hashes.append(
                mix(self.words.packed(self.words.starts[word_indices[-1]], stem_length))
                | 1
            )
        self.hashes = np.concatenate(hashes)
        self.places = np.concatenate(word_indices)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.firsts, word_indices, "right") - 1

    def uses(self) -> tuple[np.ndarray, ...]:
        """Return the distinct term hashes, then the text index, term index and count of each (text, term) pair."""
        encoded = pa.array(self.hashes).dictionary_encode()
        text_indices = self.words.owners()[self.places]
        return encoded.dictionary.to_numpy(), *_count_distinct_pairs(
            text_indices, encoded.indices.to_numpy()
        )

    def among(self, vocabulary: KeySet) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and ``vocabulary`` indices of all matching terms, sorted and deduplicated."""
        vocab_indices = vocabulary.find(self.hashes)
        hits = np.flatnonzero(vocab_indices >= 0)
        return _count_distinct_pairs(
            self.text_of(self.places[hits]), vocab_indices[hits]
        )[:2]


def _count_distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique_counts(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass
class LabelingFunctions:
    """The labeling functions in ``LABELING_FUNCTION_NAMES``.

    ``mined`` holds the hashes of mined words and stems, and ``harmless`` those of words to exclude from ``WORD_LISTS``.
    """

    mined: Sequence[int] = ()
    harmless: Sequence[int] = ()

    def __post_init__(self) -> None:
        mined = np.array(self.mined, np.uint64)
        harmless = np.array(self.harmless, np.uint64)
        lexicons = [
            np.setdiff1d(hash_words(words), harmless) for words in WORD_LISTS.values()
        ]
        lexicons += [mined[mined & 1 == stem_bit] for stem_bit in (0, 1)]
        self.abusive, self.pronouns = KeySet(np.concatenate(lexicons)), hash_words(
            SECOND_PERSON_PRONOUNS
        )
        self.membership = np.array(
            [np.isin(self.abusive.keys, lexicon) for lexicon in lexicons]
        )

    def vote(self, terms: HashedTerms) -> np.ndarray:
        """Return a binary matrix with a row per text and a column per labeling function, set to 1 where it fires."""
        words, num_texts = terms.words, len(terms.texts)

        def count_per_text(text_indices: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, minlength=num_texts)

        def count_bytes_per_text(byte_offsets: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(byte_offsets, words.origins))

        vocab_indices = self.abusive.find(terms.hashes)
        hits, vocab_indices = (
            terms.places[vocab_indices >= 0],
            vocab_indices[vocab_indices >= 0],
        )
        lexicon_votes = (
            count_per_text(terms.text_of(hits[in_lexicon[vocab_indices]])) > 0
            for in_lexicon in self.membership
        )
        votes = dict(zip(LEXICONS, lexicon_votes))

        hits = np.unique(hits)
        text_indices = terms.text_of(hits)
        preceding_words = np.maximum(
            hits[:, None] - np.arange(1, 4), words.firsts[text_indices, None]
        )
        asterisks = np.flatnonzero(words.data == ord("*"))
        is_inside_word = (words.data[asterisks - 1] - ord("a") < 26) & (
            words.data[asterisks + 1] - ord("a") < 26
        )
        raw_bytes, text_offsets = concat_text_bytes(terms.texts)
        uppercase_counts = np.diff(
            np.searchsorted(np.flatnonzero(raw_bytes - ord("A") < 26), text_offsets)
        )
        # Mined terms also have harmless uses, so they only count when a text has too many hits to be chance.
        has_frequent_hits = count_per_text(text_indices) > 1 + words.counts() / 300
        word_ids = np.unique(terms.hashes[hits], return_inverse=True)[1]
        votes |= {
            **{name: votes[name] & has_frequent_hits for name in MINED_LEXICONS},
            "repeated": count_per_text(text_indices) > 1,
            "varied": has_frequent_hits
            & (count_per_text(_count_distinct_pairs(text_indices, word_ids)[0]) > 1),
            "dense": count_per_text(text_indices) > np.maximum(words.counts() / 100, 1),
            "addressed": count_per_text(
                text_indices[
                    np.isin(terms.hashes[preceding_words], self.pronouns).any(axis=1)
                ]
            )
            > 0,
            "masked": count_bytes_per_text(asterisks[is_inside_word]) > 0,
            "shouting": uppercase_counts > np.diff(text_offsets) / 3 + 4,
            "exclaiming": count_bytes_per_text(np.flatnonzero(words.data == ord("!")))
            > words.counts() / 10 + 2,
        }
        return np.column_stack(
            [votes[name] for name in LABELING_FUNCTION_NAMES]
        ).astype(int)
