"""Toxicity lexicons: short built-in word lists, and lexicon learning from labelled texts in any language.

A term is either a whole word or a stem with a trailing asterisk, which matches any longer word with that prefix.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.words import WordBatch

# Common English insults, profanity and threat words.
INSULTS = """
    bastard bastards clown clowns coward cowards creep cretin cretins disgusting dumb dumbass filth filthy fool fools
    freak freaks idiot idiot* imbecil* jerk jerks loser losers moron moron* pathetic scum scumbag stupid stupid* trash
    ugly vermin worthless
    """.split()
PROFANITY = """
    arse ass asshol* bitch bitch* bullshit crap crappy damn damned dickhead fuck fuck* motherfuck* piss pissed shit
    shitty wanker
    """.split()
THREATS = (
    "choke destroy hurt kill lynch murder punch shoot slaughter stab strangle".split()
)

# Second-person pronouns in English, German, French and Spanish, excluding any that are common words in another of
# these languages.
SECOND_PERSON = """
    you your youre yours yourself yourselves u ur dich dir dein deine euch tu toi vous votre usted ustedes tus
    """.split()

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_STEM_LENGTHS = range(3, 8)
_PUNCTUATION = "".join(
    char
    for char in map(chr, range(0x21, 0x2070))
    if char.isprintable() and not char.isalnum()
)

# A term is learned only if at least this fraction of the texts containing it are toxic.
_MIN_PRECISION = 0.75
# A toxic text's weight is multiplied by this factor each time a selected term covers it.
_DISCOUNT = 0.3
_MIN_GAIN = 1.9


def normalise_spellings(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase each word, strip surrounding punctuation and undo obfuscation.

    Return the normalised words and a mask of those that were obfuscated, meaning they had digits or symbols among
    their letters, as in ``l0ser`` and ``l.o.s.e.r``.
    """
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    is_mixed = pc.and_not(pc.utf8_is_lower(words), pc.utf8_is_alpha(words))
    mixed_words = words.filter(is_mixed)
    deobfuscated = [
        "".join(filter(str.isalpha, word.translate(_LEETSPEAK_TABLE)))
        for word in np.asarray(mixed_words)
    ]
    is_obfuscated = np.zeros(len(words), bool)
    is_obfuscated[np.asarray(is_mixed)] = ~np.asarray(
        pc.match_substring_regex(mixed_words, r"^\pL+(['’]\pL+|(-\pL\pL+)+)$")
    )
    return (
        pc.replace_with_mask(words, is_mixed, pa.array(deobfuscated, words.type)),
        is_obfuscated,
    )


def match_lexicons(spellings: pa.Array, *lexicons: Sequence[str]) -> np.ndarray:
    """Return one boolean mask per lexicon, marking the ``spellings`` that match any of its terms."""
    terms = pa.array(
        [term for lexicon in lexicons for term in lexicon], spellings.type
    ).dictionary_encode()
    in_lexicon = np.zeros((len(lexicons), len(terms.dictionary)), bool)
    in_lexicon[
        lengths_to_parent_indices([len(lexicon) for lexicon in lexicons]),
        terms.indices.to_numpy(),
    ] = True
    spelling_idx, term_idx = match_terms(spellings, terms.dictionary)
    lexicon_idx, match_idx = np.nonzero(in_lexicon[:, term_idx])
    is_match = np.zeros((len(lexicons), len(spellings)), bool)
    is_match[lexicon_idx, spelling_idx[match_idx]] = True
    return is_match


def generate_terms(spellings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Generate the whole-word and stem terms for ``spellings``, as parallel arrays of spelling indices and terms."""
    lengths = pc.utf8_length(spellings).to_numpy()
    indices = [
        np.flatnonzero(lengths > 0),
        *(np.flatnonzero(lengths > length) for length in _STEM_LENGTHS),
    ]
    stems = [
        pc.utf8_replace_slice(spellings.take(idx), length, 2**31, "*")
        for idx, length in zip(indices[1:], _STEM_LENGTHS)
    ]
    return np.concatenate(indices), pa.concat_arrays(
        [spellings.take(indices[0]), *stems]
    )


def match_terms(
    spellings: pa.Array, terms: Sequence[str] | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling index and term index of every match, as parallel arrays."""
    terms = pa.array(terms, spellings.type)
    min_stem_length = _STEM_LENGTHS[0]
    prefixes = pc.utf8_slice_codeunits(terms, 0, min_stem_length)
    candidates = np.flatnonzero(
        pc.is_in(pc.utf8_slice_codeunits(spellings, 0, min_stem_length), prefixes)
    )
    candidate_idx, candidate_terms = generate_terms(spellings.take(candidates))
    term_idx = pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()
    return candidates[candidate_idx[term_idx >= 0]], term_idx[term_idx >= 0]


def get_text_term_pairs(
    words: WordBatch, vocab_idx: np.ndarray, term_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, term) index pairs, given the (``vocab_idx``, ``term_idx``) matches."""
    terms_per_word = np.bincount(vocab_idx, minlength=len(words.vocabulary))
    counts = terms_per_word[words.codes]
    matched_terms = term_idx[np.argsort(vocab_idx, kind="stable")][
        concat_ranges(lengths_to_offsets(terms_per_word)[words.codes], counts)
    ]
    pairs = np.sort(np.repeat(words.owners, counts) << 32 | matched_terms)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)


def learn_lexicons(
    candidates: Sequence[str],
    text_idx: np.ndarray,
    term_idx: np.ndarray,
    labels: np.ndarray,
) -> tuple[list[str], list[str]]:
    """Learn a core and a broad lexicon from (text, term) index pairs, where ``term_idx`` indexes ``candidates``.

    The broad lexicon has every term that occurs mostly in toxic texts, including rare but harmless words from
    frequently duplicated toxic texts. The core lexicon excludes those through greedy selection: each step picks the
    term that covers the most toxic texts, discounting those already covered.
    """
    is_toxic = labels[text_idx] == 1
    n_toxic, n_clean = (
        np.bincount(term_idx[mask], minlength=len(candidates))
        for mask in (is_toxic, ~is_toxic)
    )
    is_eligible = (n_toxic >= 2) & (n_toxic >= _MIN_PRECISION * (n_toxic + n_clean))
    broad = [candidates[idx] for idx in np.flatnonzero(is_eligible & (n_toxic >= 3))]

    text_idx, term_idx = (
        text_idx[is_toxic & is_eligible[term_idx]],
        term_idx[is_toxic & is_eligible[term_idx]],
    )
    prefixes = np.array(
        [term.rstrip("*") for term in candidates], np.dtypes.StringDType()
    )
    core, text_weights = [], np.ones(len(labels))
    while is_eligible.any():
        gains = np.where(
            is_eligible,
            np.bincount(term_idx, text_weights[text_idx], len(candidates))
            - 2 * n_clean,
            0,
        )
        best_idx = gains.argmax()
        if gains[best_idx] < _MIN_GAIN:
            break
        core.append(candidates[best_idx])
        text_weights[text_idx[term_idx == best_idx]] *= _DISCOUNT
        # Exclude stems and longer forms of the selected term, which would only cover the same words again.
        best_prefix = prefixes[[best_idx]]
        is_eligible &= ~(
            np.strings.startswith(prefixes, best_prefix)
            | np.strings.startswith(best_prefix, prefixes)
        )
    return core, broad
