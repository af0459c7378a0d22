"""Canonical text templates, in which numbers, names and units are replaced by typed slots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from lakeladder.llm.arrays import splitmix64, offsets, parent_indices, sums
from lakeladder.llm.characters import DIGIT, SYMBOL, CharBuffer

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English words by template role. The common words under WORD are never classified as names.
_LEXICON = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen""",
    UNIT: """$ € £ ¥ % ° percent dollar dollars cent cents euro euros pound pounds pence yen usd eur
        mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
        millimetre millimetres centimetre centimetres metre metres kilometre kilometres inch inches
        ft foot feet yard yards mi mile miles acre acres hectare hectares mg g kg gram grams
        kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs ml l liter liters litre
        litres cup cups pint pints quart quarts gallon gallons ms sec second seconds min minute
        minutes h hr hour hours day days week weeks month months year years mph kph degree degrees
        celsius fahrenheit kelvin joule joules watt watts volt volts calorie calories kb mb gb""",
    PRONOUN: "he she him her his hers himself herself",
    WORD: """a an the this that these those i you we they it there what which who whom whose when
        where why how if and or but so then not of in on at to for from by with as after before is
        are was were do does did can each every all some find calculate compute solve given let
        suppose""",
}
_UNIT_SIGNS = [ord(word) for word in _LEXICON[UNIT].split() if not word.isalpha()]


@dataclass(frozen=True)
class Templates:
    """Flattened tokens for a batch of texts. ``values`` holds hashes of the lowercased tokens."""

    values: np.ndarray
    roles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Templates]) -> Templates:
        columns = ((part.values, part.roles, np.diff(part.bounds)) for part in parts)
        values, roles, sizes = map(np.concatenate, zip(*columns))
        return cls(values, roles, offsets(sizes))

    def of_text(self, text_idx: int) -> Templates:
        start, end = self.bounds[text_idx : text_idx + 2]
        return Templates(
            self.values[start:end], self.roles[start:end], np.array([0, end - start])
        )

    @property
    def canonical(self) -> np.ndarray:
        """Token values with each slot replaced by a placeholder for its role."""
        return np.where(self.roles == WORD, self.values, self.roles)


def canonicalise_texts(
    texts: Sequence[str],
) -> tuple[Templates, np.ndarray, np.ndarray]:
    """Return the templates and each token's start and end character offsets within its text.

    Punctuation is dropped. A name is a word outside the lexicon that starts in upper case and ends
    in lower case, or a single capital letter. Adjacent tokens with the same role, as in 1,250.50
    or Mary Ann, are merged into one slot.
    """
    chars = CharBuffer.of(texts)
    kinds = chars.kinds.copy()
    symbols = np.flatnonzero(kinds == SYMBOL)
    kinds[symbols[~np.isin(chars.points[symbols], _UNIT_SIGNS)]] = 0
    tokens = chars.runs(kinds)
    starts, ends = tokens.starts, tokens.ends
    values = chars.lower.hashes(starts, ends)

    capitalised = chars.is_upper(starts) & (
        ~chars.is_upper(ends - 1) | (ends - starts == 1)
    )
    roles = np.where(kinds[starts] == DIGIT, NUMBER, capitalised * NAME).astype(
        np.uint8
    )
    lexicon_index, lexicon_roles, lexicon_values = _build_lexicon_index()
    entries = lexicon_index.get_indexer(values)
    hits = np.flatnonzero(entries >= 0)
    roles[hits], values[hits] = (
        lexicon_roles[entries[hits]],
        lexicon_values[entries[hits]],
    )

    to_merge = np.flatnonzero((roles[1:] == roles[:-1]) & (roles[1:] != WORD)) + 1
    to_merge = to_merge[tokens.owner[to_merge] == tokens.owner[to_merge - 1]]
    to_merge = to_merge[
        _continues_previous_token(
            chars, ends[to_merge - 1], starts[to_merge], ends[to_merge]
        )
    ]
    slot_bounds = np.delete(np.arange(len(values) + 1), to_merge)
    first = slot_bounds[:-1]
    last = slot_bounds[1:] - 1
    pos_in_slot = to_merge - first[np.searchsorted(first, to_merge) - 1]
    values[to_merge] = splitmix64(values[to_merge] + pos_in_slot.astype(np.uint64))

    bounds = np.searchsorted(slot_bounds, tokens.bounds)
    text_offsets = chars.bounds[parent_indices(bounds)]
    templates = Templates(sums(values, slot_bounds, np.uint64), roles[first], bounds)
    return templates, starts[first] - text_offsets, ends[last] - text_offsets


def is_consistent_substitution(
    roles: np.ndarray, original: np.ndarray, candidate: np.ndarray
) -> bool:
    """Check that each value always has the same replacement and distinct names stay distinct."""
    is_variable = np.isin(roles, [NUMBER, NAME, UNIT])
    pairs = set(zip(original[is_variable].tolist(), candidate[is_variable].tolist()))
    name_pairs = set(
        zip(original[roles == NAME].tolist(), candidate[roles == NAME].tolist())
    )
    return len(dict(pairs)) == len(pairs) and len(
        {new for _, new in name_pairs}
    ) == len(name_pairs)


def _continues_previous_token(
    chars: CharBuffer, prev_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that continue the previous token.

    At most one character may separate them, and digits must be a decimal part or thousands group.
    """
    separator = chars.points[prev_ends]
    same_number = (separator == ord(".")) | (separator == ord(",")) & (
        ends - starts == 3
    )
    return (starts - prev_ends <= 1) & (same_number | (chars.kinds[starts] != DIGIT))


@cache
def _build_lexicon_index() -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return each lexicon word's hash, role and value. Plural units share the singular's value."""
    roles = {word: role for role, words in _LEXICON.items() for word in words.split()}
    singulars = {
        f"{word}s": word for word, role in roles.items() if role == UNIT and word != "m"
    }
    singulars |= {"inches": "inch", "feet": "foot"}
    chars = CharBuffer.of([*roles, *(singulars.get(word, word) for word in roles)])
    word_hashes, values = chars.hashes(chars.bounds[:-1], chars.bounds[1:] - 1).reshape(
        2, -1
    )
    return pd.Index(word_hashes), np.array(list(roles.values()), np.uint8), values
