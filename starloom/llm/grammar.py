"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces many
pairs. Where two occurrences overlap, the more frequent pair takes priority, as it would if pairs
were replaced one at a time in order of frequency.

Passes continue until no pair is frequent enough for a rule. Replacing symbols never makes the pair
spanning a rare one more frequent, so a symbol between two rare pairs is final and is excluded from
later passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, take_lists

# A rule is stored as two symbols and a length, so it only saves space with four or more uses.
MIN_PAIR_FREQUENCY = 4

_SLOT_BITS = 20
_SLOT_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``len(terminals)`` map to token ids, the rest to rules."""

    terminals: np.ndarray
    # One row of two earlier symbols per rule, and the number of ids that the rule expands to.
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def decode(self) -> np.ndarray:
        """Decode all token ids. Each symbol in use is expanded once and then copied."""
        lengths = self._symbol_lengths()
        lengths[np.bincount(self.symbols, minlength=len(lengths)) == 0] = 0
        expansions = self._expand(np.flatnonzero(lengths))
        return take_lists(expansions, lengths_to_offsets(lengths), self.symbols)[0]

    def decode_range(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        offsets = lengths_to_offsets(self._symbol_lengths()[self.symbols])
        first = np.searchsorted(offsets, start, side="right") - 1
        ids = self._expand(self.symbols[first : np.searchsorted(offsets, stop)])
        return ids[start - offsets[first] : stop - offsets[first]]

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        first_rule = len(self.terminals)
        symbols = symbols.astype(np.int64)
        while (is_rule := symbols >= first_rule).any():
            pairs = self.rules[symbols[is_rule] - first_rule]
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[np.repeat(is_rule, 1 + is_rule)] = pairs.ravel()
        return self.terminals[symbols]


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the distinct pairs that reach ``MIN_PAIR_FREQUENCY``, by ascending frequency."""
    sorted_pairs = np.sort(pairs)
    is_first = np.concatenate([[True], sorted_pairs[1:] != sorted_pairs[:-1]])
    meets_threshold = (
        sorted_pairs[MIN_PAIR_FREQUENCY - 1 :] == sorted_pairs[: 1 - MIN_PAIR_FREQUENCY]
    )
    starts = np.flatnonzero(is_first[: 1 - MIN_PAIR_FREQUENCY] & meets_threshold)
    frequent = sorted_pairs[starts]
    counts = np.searchsorted(sorted_pairs, frequent, side="right") - starts
    return frequent[np.argsort(counts, kind="stable")]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    slots = pairs.astype(np.uint32, copy=False) * _SLOT_HASH_MULTIPLIER
    slots >>= np.uint32(32 - _SLOT_BITS)
    return slots


def _rank_pairs(
    pairs: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's one-based rank in ``frequent`` (or 0), and whether it may be frequent.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    table = np.zeros(1 << _SLOT_BITS, np.min_scalar_type(len(frequent)))
    np.maximum.at(
        table,
        _hash_to_slots(frequent),
        np.arange(1, len(frequent) + 1, dtype=table.dtype),
    )
    ranks = table.take(_hash_to_slots(pairs))
    return ranks * (np.insert(frequent, 0, 0).take(ranks) == pairs), ranks > 0


def _non_overlapping_pairs(pairs: np.ndarray, is_mergeable: np.ndarray) -> np.ndarray:
    """Return a mask of mergeable pairs, skipping every other pair in a run to avoid overlaps."""
    repeats = (
        np.flatnonzero((pairs[1:] == pairs[:-1]) & is_mergeable[1:] & is_mergeable[:-1])
        + 1
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    is_candidate = is_mergeable.copy()
    is_candidate[repeats[(repeats - run_starts) % 2 == 0]] = False
    return is_candidate


def _select_merge_positions(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of the pairs that outrank both overlapping neighbours."""
    padded = np.pad(ranks, 1)
    return np.flatnonzero((ranks > padded[:-2]) & (ranks > padded[2:]))


def _replace_pairs(
    symbols: np.ndarray, is_mergeable: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one in-place replacement pass and return a mask of symbols to keep and the new rules.

    Input symbols are below ``vocab_size``. ``is_mergeable`` marks the symbols that can still be
    merged with the next one.
    """
    pairs = symbols[:-1].astype(np.uint32 if vocab_size <= 1 << 16 else np.uint64)
    pairs *= vocab_size
    pairs += symbols[1:]
    is_candidate = _non_overlapping_pairs(pairs, is_mergeable[:-1])
    frequent = _find_frequent_pairs(pairs.compress(is_candidate))
    ranks, may_be_frequent = _rank_pairs(pairs, frequent)
    positions = _select_merge_positions(ranks * is_candidate)
    pair_indices = ranks[positions].astype(np.int64) - 1
    meets_threshold = (
        np.bincount(pair_indices, minlength=len(frequent)) >= MIN_PAIR_FREQUENCY
    )
    is_replaced = meets_threshold[pair_indices]
    positions = positions[is_replaced]
    symbols[positions] = (vocab_size - 1 + np.cumsum(meets_threshold)).astype(
        symbols.dtype
    )[pair_indices[is_replaced]]
    is_mergeable[:-1] &= may_be_frequent
    is_mergeable[positions] = is_mergeable[positions + 1]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[1:][positions] = False
    return keep_mask, np.column_stack(np.divmod(frequent[meets_threshold], vocab_size))


def compress(ids: np.ndarray) -> Grammar:
    """Compress a possibly empty sequence of token ids into a grammar."""
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype(np.uint32)
    symbols = (np.cumsum(is_present) - 1).astype(np.uint32).take(ids)
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(len(terminals), np.uint32)
    # A symbol's position is that of its first token id in the input.
    positions = np.arange(len(ids))
    output = np.full(len(ids), -1)
    is_mergeable = positions < len(ids) - 1
    while len(symbols):
        keep_mask, new_rules = _replace_pairs(symbols, is_mergeable, len(lengths))
        rules = np.concatenate([rules, new_rules.astype(np.uint32)])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        is_active = is_mergeable | np.roll(is_mergeable, 1)
        finished = np.flatnonzero(keep_mask & ~is_active)
        active = np.flatnonzero(keep_mask & is_active)
        output[positions[finished]] = symbols[finished]
        symbols = symbols[active]
        positions = positions[active]
        is_mergeable = is_mergeable[active]
    return Grammar(
        terminals,
        rules,
        lengths[len(terminals) :],
        output[output >= 0].astype(np.uint32),
    )
