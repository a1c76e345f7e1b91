"""Noisy labeling functions for weak supervision. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from typing import NamedTuple

from ledgerflow.llm.pii import lexicon
from ledgerflow.llm.pii.candidates import Candidate

_CONTEXT_CHARACTERS = 60
_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W_]+")


class Evidence(NamedTuple):
    """The complete model input for a candidate. It has a finite number of possible values."""

    kind: str
    votes: tuple[int, ...]
    traits: tuple[bool, ...]


class _CandidateContext(NamedTuple):
    """A lowercased candidate span and its surrounding text."""

    kind: str
    is_well_formed: bool | None
    is_definite: bool
    span: str
    before: str
    after: str
    words_before: list[str]


def collect_evidence(text: str, candidate: Candidate) -> Evidence:
    """Compute a candidate's labeler votes and the features used only by the classifier."""
    kind, start, end, *format_flags = candidate
    text_before = text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
    words_before = _WORD.findall(text_before)[-_CONTEXT_WORDS:]
    view = _CandidateContext(
        kind,
        *format_flags,
        text[start:end].lower(),
        text_before,
        text[end : end + 2],
        words_before,
    )
    votes = tuple(labeler(view) for labeler in LABELERS.values())
    return Evidence(
        kind, votes, tuple(extractor(view) for extractor in FEATURE_EXTRACTORS.values())
    )


def _vote_format(view: _CandidateContext) -> int:
    return {True: 1, False: -1, None: 0}[view.is_well_formed]


def _vote_partial_token(view: _CandidateContext) -> int:
    is_partial_token = re.search(r"[^\W_]-?\Z", view.before[-2:]) or re.match(
        r"[^\W_]|-[0-9]", view.after
    )
    return -1 if is_partial_token else 0


def _vote_known_prefix(view: _CandidateContext) -> int:
    match view.kind:
        case "card" if view.is_well_formed is not False:
            return 1 if view.span.startswith(lexicon.CARD_PREFIXES) else -1
        case "iban" if view.is_well_formed:
            return int(view.span[:2] in lexicon.IBAN_COUNTRIES)
        case "secret":
            return int(view.span.startswith(lexicon.KEY_PREFIXES))
    return 0


def _vote_known_suffix(view: _CandidateContext) -> int:
    last_word = _WORD.findall(view.span)[-1:]
    match view.kind:
        case "email":
            return int(not lexicon.TOP_LEVEL_DOMAINS.isdisjoint(last_word))
        case "address":
            return -1 if lexicon.STREET_TYPES.isdisjoint(last_word) else 1
    return 0


def _vote_given_name(view: _CandidateContext) -> int:
    return int(view.kind == "name" and view.span.split()[0] in lexicon.GIVEN_NAMES)


def _vote_surname(view: _CandidateContext) -> int:
    return int(view.kind == "name" and view.span.split()[-1] in lexicon.SURNAMES)


def _vote_context_cue(view: _CandidateContext) -> int:
    context_words = view.words_before[-2:] if view.kind == "name" else view.words_before
    return int(not lexicon.CUES[view.kind].isdisjoint(context_words))


def _vote_missing_cue(view: _CandidateContext) -> int:
    # Most dates and most pairs of capitalised words are not PII.
    return (
        -1 if view.kind in ("birth_date", "name") and not _vote_context_cue(view) else 0
    )


def _vote_impersonal_cue(view: _CandidateContext) -> int:
    return 0 if lexicon.IMPERSONAL_CUES.isdisjoint(view.words_before[-2:]) else -1


# Each labeler has one reliability estimate. The name gazetteers often conflict with the missing-cue
# labeler, so they are kept separate from the labelers for keys, cards and addresses.
LABELERS = {
    "regex_strict": lambda view: _vote_format(view) if view.is_definite else 0,
    "regex_loose": lambda view: 0 if view.is_definite else _vote_format(view),
    "regex_boundary": _vote_partial_token,
    "gazetteer_beginning": _vote_known_prefix,
    "gazetteer_ending": _vote_known_suffix,
    "gazetteer_given_name": _vote_given_name,
    "gazetteer_surname": _vote_surname,
    "context_cue": _vote_context_cue,
    "context_no_cue": _vote_missing_cue,
    "context_impersonal": _vote_impersonal_cue,
}

FEATURE_EXTRACTORS = {
    "follows_a_label": lambda view: view.before.rstrip(" \"'").endswith((":", "=")),
    "is_quoted": lambda view: view.before.endswith(("'", '"')),
    "opens_a_sentence": lambda view: view.before.rstrip(" ")[-1:] in ".!?\n",
    "has_separators": lambda view: not view.span.isalnum(),
    "is_long": lambda view: len(view.span) > 24,
}
