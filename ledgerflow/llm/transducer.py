"""A SentencePiece BPE vocabulary compiled into a deterministic transducer that counts tokens.

A state is the pending text since the last token boundary that further input cannot change. A
transition consumes one character and emits the number of tokens it finalizes. The full transducer
is far too large to build, so transitions are compiled lazily on first use.

Texts are split into chunks, which are processed in lockstep. This gives each chunk a map from entry
state to exit state and token count, and a prefix scan composes the maps of each text.
"""

import math
from itertools import accumulate, pairwise

import numpy as np
import sentencepiece

from ledgerflow.llm.words import GOLDEN_RATIO_64

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# A prime, so that the chunks of a periodic text do not all begin in the same phase.
CHUNK_CHARACTERS = 127

_START = 0
_END_OF_TEXT = 0x110000
_SYMBOL_BITS = 21
_COUNT_BITS = 16
_STATE_BITS = 32
_TABLE_BITS = 21

# The transition cache is cleared between batches once it reaches about 100 MB.
_MAX_TRANSITIONS = 400_000


class CountingTransducer:
    """Counts the tokens SentencePiece's ``encode`` would produce, without materializing them."""

    def __init__(self, model: bytes) -> None:
        """Raises ValueError unless the model is BPE with byte fallback and no normalization."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._scores = {
            processor.id_to_piece(piece_id).replace(
                SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.vocab_size())
            if not any(is_special(piece_id) for is_special in special_token_checks)
        }
        self._unfinished = {
            piece[:end] for piece in self._scores for end in range(len(piece))
        }
        self._forget()
        probes = ["  Two\tspaces \n", "\N{LATIN SMALL LIGATURE FI}\U0010fffd", "<s>"]
        probes.append("".join(list(self._scores)[::97]))
        if self.count(probes) != [len(processor.encode(probe)) for probe in probes]:
            raise ValueError(
                "The model must be BPE with byte fallback and no normalisation"
            )

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()
        lengths = np.array([len(text) for text in texts])
        text_ends = np.cumsum(lengths + 1)
        text_starts = text_ends - lengths - 1
        symbols = np.frombuffer(
            "\0".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).copy()
        symbols[text_ends - 1] = _END_OF_TEXT

        chunk_bounds = np.union1d(
            _chunk_starts(symbols), np.append(text_starts, len(symbols))
        )
        entries, successors, counts = self._state_maps(symbols, chunk_bounds)
        totals = _accumulate_chunk_counts(successors, counts)
        first_entries = entries.searchsorted(
            chunk_bounds.searchsorted(text_starts) << _STATE_BITS | _START
        )
        return np.where(lengths > 0, totals[first_entries], 0).tolist()

    def _state_maps(
        self, symbols: np.ndarray, chunk_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted *entries* (packed chunk and state), their successors and token counts.

        A chunk's map covers only its possible entry states: the start state and every exit state
        of the previous chunk. Entries for the last chunk of a text have successor -1.
        """
        is_last_chunk = symbols[chunk_bounds[1:] - 1] == _END_OF_TEXT
        entries = next_entries = counts = np.zeros(0, np.int64)
        frontier = np.arange(len(is_last_chunk)) << _STATE_BITS | _START
        while len(frontier):
            chunks, states = np.divmod(frontier, 1 << _STATE_BITS)
            exit_states, chunk_counts = self._run(
                symbols, chunk_bounds[chunks], chunk_bounds[chunks + 1], states
            )
            targets = np.where(
                is_last_chunk[chunks], -1, (chunks + 1) << _STATE_BITS | exit_states
            )
            entries = np.append(entries, frontier)
            next_entries = np.append(next_entries, targets)
            counts = np.append(counts, chunk_counts)
            frontier = np.setdiff1d(
                targets[(targets >= 0) & (exit_states != _START)], entries
            )
        order = entries.argsort(kind="stable")
        entries = entries[order]
        next_entries = next_entries[order]
        return (
            entries,
            np.where(next_entries < 0, -1, entries.searchsorted(next_entries)),
            counts[order],
        )

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their entry states and return exit states and counts."""
        longest_first = np.argsort(starts - ends, kind="stable")
        lengths = (ends - starts)[longest_first]
        starts = starts[longest_first]
        states = states[longest_first]
        counts = np.zeros(len(starts), np.int64)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            input_symbols = symbols[step:].take(starts[:num_active])
            transitions = self._look_up(
                states[:num_active] << _SYMBOL_BITS | input_symbols
            )
            states[:num_active] = transitions >> _COUNT_BITS
            counts[:num_active] += transitions & ((1 << _COUNT_BITS) - 1)
        inverse_order = longest_first.argsort()
        return states[inverse_order], counts[inverse_order]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up the next state and count for each (state, symbol) key via a direct-mapped cache."""
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        cached_keys, transitions = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            get_compiled = self._transitions.get
            transitions[misses] = [
                get_compiled(key) or self._compile(key) for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = np.column_stack(
                (keys[misses], transitions[misses])
            )
        return transitions

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        text = self._pending[state]
        if symbol == _END_OF_TEXT:
            finalized_mask, remainder = self._boundaries(text), self._pending[_START]
        else:
            text += chr(symbol).replace(SPACE_MARK, " ")
            # The token containing the next character must start at a suffix that is a proper prefix
            # of a piece, and the text before a token is tokenized independently. Only boundaries
            # shared by every such start are final.
            finalized_mask = -1
            for start in range(len(text) + 1):
                if text[start:] in self._unfinished:
                    finalized_mask &= self._boundaries(text[:start])
            remainder = text[finalized_mask.bit_length() - 1 :]
        boundaries = [pos for pos in range(len(text) + 1) if finalized_mask >> pos & 1]
        tokens = [text[start:end] for start, end in pairwise(boundaries)]
        count = sum(
            1 if token in self._scores else len(token.encode()) for token in tokens
        )

        next_state = self._states.setdefault(remainder, len(self._pending))
        if next_state == len(self._pending):
            self._pending.append(remainder)
        return self._transitions.setdefault(key, next_state << _COUNT_BITS | count)

    def _boundaries(self, text: str) -> int:
        """Return a bitmask of token boundaries after BPE merges (highest score, then leftmost)."""
        if text not in self._splits:
            pieces, get_score = list(text), self._scores.get
            merge_scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(pieces)
            ]
            while (best_score := max(merge_scores, default=-math.inf)) > -math.inf:
                idx = merge_scores.index(best_score)
                pieces[idx : idx + 2] = [pieces[idx] + pieces[idx + 1]]
                del merge_scores[idx]
                for neighbor in range(max(idx - 1, 0), min(idx + 1, len(merge_scores))):
                    merge_scores[neighbor] = get_score(
                        pieces[neighbor] + pieces[neighbor + 1], -math.inf
                    )
            self._splits[text] = sum(
                1 << end for end in accumulate(map(len, pieces), initial=0)
            )
        return self._splits[text]

    def _forget(self) -> None:
        # SentencePiece prepends a space to every text.
        self._pending, self._states = [" "], {" ": _START}
        self._transitions: dict[int, int] = {}
        self._splits: dict[str, int] = {}
        self._table = np.full((1 << _TABLE_BITS, 2), -1, np.int64)


def _chunk_starts(symbols: np.ndarray) -> np.ndarray:
    """Return evenly spaced chunk offsets, each aligned to the next word start if one is nearby.

    The transducer is usually in the start state after a space.
    """
    offsets = np.arange(0, len(symbols), CHUNK_CHARACTERS)
    word_starts = np.append(np.flatnonzero(symbols == ord(" ")) + 1, len(symbols))
    aligned_offsets = word_starts[word_starts.searchsorted(offsets)]
    return np.where(
        aligned_offsets - offsets < CHUNK_CHARACTERS, aligned_offsets, offsets
    )


def _accumulate_chunk_counts(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum token counts from each entry to the end of its text, using pointer jumping."""
    successors = np.append(successors, -1)
    counts = np.append(counts, 0)
    while (successors >= 0).any():
        successors, counts = successors[successors], counts + counts[successors]
    return counts
