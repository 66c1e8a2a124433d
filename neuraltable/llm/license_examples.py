"""Build the n-gram vocabulary, training examples and templates for a set of licence families.

Everything is derived from the notices alone, so its size is independent of the corpus.
"""

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise, product
from typing import NamedTuple

from neuraltable.llm import license_notices as notices
from neuraltable.llm.license_notices import LicenseFamily

# Pattern for version numbers and years, and the placeholder token that replaces them.
NUMBER, ANY_NUMBER = r"v?[1-9][0-9.]*", "1"
START, END = "^", "$"

# Number of augmented copies per grant and their word dropout rate. Some copies are also truncated.
COPIES, LOST_WORDS = 30, 0.08

# Number of examples made by concatenating two others. Twice as many state two licence names.
N_COMBINED = 600

# Every nth phrasing and family is held out for calibration.
HOLDOUT_INTERVAL = 4


class Example(NamedTuple):
    """A paragraph, the indices of the licence families it declares, and a holdout flag."""

    text: str
    labels: list[int]
    held: bool


class Vocabulary(NamedTuple):
    """All n-grams, starting with those weighted per family, then those with shared weights.

    The remaining n-grams link a licence name to its cue. They are used only for template matching,
    because the classifier would overfit on them.
    """

    ngrams: list[str]
    n_own: int
    n_shared: int


class _Template(NamedTuple):
    """A template's n-gram offsets, required n-grams, and constraints on the matching paragraph."""

    offsets: dict[str, int]
    required: set[str]
    is_weak: bool = False
    is_heading: bool = False


def is_held(number: int) -> bool:
    """Return whether the phrasing or family at this index is in the holdout set."""
    return number % HOLDOUT_INTERVAL == HOLDOUT_INTERVAL - 1


def tokens(text: str) -> list[str]:
    """Tokenize a notice the same way the corpus scan tokenizes a paragraph."""
    normalized = re.sub(
        NUMBER, f" {ANY_NUMBER} ", text.lower().replace("licenc", "licens")
    )
    return re.findall(r"[^\W_]+", normalized)


def vocabulary(families: Sequence[LicenseFamily]) -> Vocabulary:
    """Build a vocabulary of the informative unigrams and bigrams in the notices."""

    def extract_ngrams(texts: Iterable[str]) -> set[str]:
        phrases = (tokens(phrase) for text in texts for phrase in text.split("{}"))
        grams = (
            " ".join(gram)
            for words in phrases
            for gram in chain(zip(words), pairwise(words))
        )
        return set(filter(_is_informative, grams))

    license_ngrams = extract_ngrams(chain(*chain(*families, *notices.OTHER_FAMILIES)))
    phrasings = (
        notices.STATEMENTS
        + notices.HEADINGS
        + notices.MENTIONS
        + notices.HARD_NEGATIVES
    )
    phrasing_ngrams = extract_ngrams(phrasings) - license_ngrams
    template_ngrams = set().union(*map(_template_terms, families))
    groups = (
        license_ngrams,
        phrasing_ngrams,
        template_ngrams - license_ngrams - phrasing_ngrams,
    )
    n_own = len(license_ngrams)
    n_shared = len(license_ngrams | phrasing_ngrams)
    return Vocabulary(list(chain(*map(sorted, groups))), n_own, n_shared)


def build_training_examples(families: Sequence[LicenseFamily]) -> list[Example]:
    """Generate synthetic training examples for the licence classifier.

    Covers every name in every phrasing, noisy grants, notices followed by a distractor sentence,
    and dual licences.
    """
    rng = random.Random(0)
    examples = list(_generate_base_examples(families))
    for label, family in enumerate([*families, *notices.OTHER_FAMILIES]):
        for grant, copy_index in product(family.grants, range(COPIES)):
            words = [word for word in grant.split() if rng.random() >= LOST_WORDS]
            words = words[
                : len(words) - copy_index % 2 * rng.randint(0, len(words) // 2)
            ]
            text = " ".join([notices.COPYRIGHT_LINE] * (copy_index % 3 == 0) + words)
            examples.append(
                Example(text, [label] * (label < len(families)), is_held(label))
            )
    by_label = [
        [ex for ex in examples if ex.labels == [i]] for i in range(len(families))
    ]
    distractors = [
        Example(text.format(""), [], False)
        for text in notices.HARD_NEGATIVES + notices.MENTIONS
    ]
    named_families = [
        (label, family.names) for label, family in enumerate(families) if family.names
    ]
    for sample_index in range(N_COMBINED):
        first, second = (rng.choice(rng.choice(by_label)) for _ in range(2))
        second = rng.choice(distractors) if sample_index % 2 else second
        text = f"{first.text} {second.text}"
        examples.append(
            Example(text, first.labels + second.labels, first.held or second.held)
        )
    for sample_index in range(2 * N_COMBINED if named_families else 0):
        labels, names = zip(*rng.choices(named_families, k=2))
        statement_index = sample_index % len(notices.STATEMENTS)
        joined_names = rng.choice(notices.CONJUNCTIONS).join(map(rng.choice, names))
        is_holdout = any(map(is_held, (statement_index, *labels)))
        examples.append(
            Example(
                notices.STATEMENTS[statement_index].format(joined_names),
                list(labels),
                is_holdout,
            )
        )
    return examples


def build_template_ngrams(
    families: Sequence[LicenseFamily], feature_ids: Mapping[str, int]
) -> list[dict]:
    """Return one row per n-gram of each template. A template is a grant, or a name with a cue.

    An n-gram's ``weight`` is inversely proportional to the number of families that use it,
    normalized within the template. It is ``required`` if it is part of the licence name or a cue.
    """
    family_freq = Counter(
        chain(*map(_template_terms, (*families, *notices.OTHER_FAMILIES)))
    )
    labelled_templates = (
        (label, tmpl)
        for label, family in enumerate(families)
        for tmpl in _generate_templates(family)
    )
    return [
        {
            "label": label,
            "feature": feature_ids[gram],
            "template": template_id,
            "offset": offset,
            "weight": round(
                1
                / family_freq[gram]
                / sum(1 / family_freq[term] for term in template.offsets),
                9,
            ),
            "required": gram in template.required,
            "n_required": len(template.required),
            "is_weak": template.is_weak,
            "is_heading": template.is_heading,
        }
        for template_id, (label, template) in enumerate(labelled_templates)
        for gram, offset in template.offsets.items()
    ]


def _generate_base_examples(families: Sequence[LicenseFamily]) -> Iterator[Example]:
    for label, family in enumerate([*families, *notices.OTHER_FAMILIES]):
        labels = [label] * (label < len(families))
        yield from (Example(grant, labels, is_held(label)) for grant in family.grants)
        for name in family.names:
            headings = notices.HEADINGS if _can_stand_alone(name) else ()
            groups = (
                (notices.STATEMENTS, labels),
                (headings, labels),
                (notices.MENTIONS, []),
            )
            for phrasings, group_labels in groups:
                for i, phrasing in enumerate(phrasings):
                    yield Example(
                        phrasing.format(name),
                        group_labels,
                        is_held(label) or is_held(i),
                    )
    yield from (
        Example(text, [], is_held(i)) for i, text in enumerate(notices.HARD_NEGATIVES)
    )


def _generate_templates(family: LicenseFamily) -> Iterator[_Template]:
    for grant in family.grants:
        name_ngrams = (
            _get_ngram_offsets(name) for name in family.names if name in grant
        )
        yield _Template(
            offsets := _get_ngram_offsets(grant),
            offsets.keys() & set().union(*name_ngrams),
        )
    for name in family.names:
        headings = notices.HEADING_CUES if _can_stand_alone(name) else ()
        for cue in notices.CUES + notices.WEAK_CUES + headings:
            offsets = _get_ngram_offsets(cue.format(name))
            yield _Template(
                offsets, set(offsets), cue not in notices.CUES, cue in headings
            )


def _template_terms(family: LicenseFamily) -> set[str]:
    return {
        gram for template in _generate_templates(family) for gram in template.offsets
    }


def _get_ngram_offsets(template: str) -> dict[str, int]:
    """Return the offset of each informative bigram that occurs exactly once in the template.

    A single-word phrase contributes a unigram instead.
    """
    occurrences, offset = [], 0
    for phrase in template.split("..."):
        words = [START] * phrase.startswith(START) + tokens(phrase)
        occurrences += enumerate(
            [" ".join(pair) for pair in pairwise(words)] or words, offset
        )
        offset += len(words)
    counts = Counter(gram for _, gram in occurrences)
    return {
        gram: pos
        for pos, gram in occurrences
        if counts[gram] == 1 and _is_informative(gram)
    }


def _can_stand_alone(name: str) -> bool:
    return len(tokens(name)) > 1


def _is_informative(ngram: str) -> bool:
    """Return False for n-grams made up entirely of stop words or entirely of numbers.

    A mix of the two is kept: a number after "by" distinguishes CC BY 4.0 from other CC licences.
    """
    words = set(ngram.split()) - {START, END}
    return not (words <= notices.STOP_WORDS or words == {ANY_NUMBER})
