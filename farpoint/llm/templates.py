"""Normalise texts into templates: lowercased tokens with numbers, names and units replaced by typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from farpoint.llm.texts import Words, window_hashes

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()

# Units of length, mass, volume, time and currency. Those in the first list also match with a plural "s".
_COUNTED_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
milligram gram kilogram kilo ton tonne ounce pound lb milliliter millilitre liter litre cup pint quart gallon
second minute hour day week month year cent dollar euro peso rupee degree""".split()
_OTHER_UNITS = "mm cm km ft inch inches foot feet mg kg oz ml sec min hr hrs mph kph usd eur gbp yen percent".split()
_UNITS = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]

# Words that are capitalised because they start a sentence or question. They are never classified as names.
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute did do does each every find for from
given he her his how i if in is it let of on she so suppose that the their then there these they this to we what when
where which while who why with you""".split()

# Numbers, and individual characters of scripts written without spaces, become separate tokens.
_STANDALONE_TOKEN_PATTERN = r"\pN+|[\p{Han}\p{Hiragana}\p{Katakana}]"


def _is_in(words: pa.Array, values: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(values, words.type)))


@dataclass(frozen=True)
class Templates:
    """A batch of tokenised texts, with each distinct word's token type and the hash of its lowercased form."""

    words: Words
    kinds: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Build templates, ignoring punctuation and symbols even within numbers. Other capitalised words count as names."""
        raw_tokens = Words.between_spaces(texts)
        normalised = pc.replace_substring_regex(
            raw_tokens.distinct, r"\b[.,:/](\d)", r"\1"
        )
        padded = pc.replace_substring_regex(
            normalised, _STANDALONE_TOKEN_PATTERN, r" \0 "
        )
        words = raw_tokens.replaced_by(pc.split_pattern_regex(padded, r"[^\pL\pM\pN]+"))
        lowercased = pc.utf8_lower(words.distinct)
        is_number = np.asarray(pc.utf8_is_numeric(lowercased)) | _is_in(
            lowercased, _NUMBER_WORDS
        )
        is_name = np.asarray(
            pc.match_substring_regex(words.distinct, r"^\p{Lu}\p{Ll}")
        ) & ~_is_in(lowercased, _SENTENCE_STARTERS)
        kinds = np.select(
            [is_number, _is_in(lowercased, _UNITS), is_name], [NUMBER, UNIT, NAME], WORD
        )
        return cls(
            words,
            kinds,
            pd.util.hash_array(
                lowercased.to_numpy(zero_copy_only=False), categorize=False
            ),
        )

    def without_names(self) -> "Templates":
        """Return templates that treat names as plain words, which makes matching case-insensitive."""
        return Templates(
            self.words, np.where(self.kinds == NAME, WORD, self.kinds), self.values
        )

    def hashes(self, window_size: int) -> np.ndarray:
        """Hash the template of each sliding window of `window_size` words, including windows that span texts."""
        token_hashes = np.where(
            self.kinds == WORD, self.values, pd.util.hash_array(self.kinds)
        )
        return window_hashes(token_hashes[self.words.index], window_size)

    def windows(
        self, starts: np.ndarray, hashes: np.ndarray, window_size: int
    ) -> pa.RecordBatch:
        """Return `row`, `position`, `window` and `slots` for each window at `starts` that fits within a single text.

        `row` is the text's index. `slots` holds the hashed value of each placeholder, and 0 for each plain word.
        """
        rows = np.searchsorted(self.words.offsets, starts, "right") - 1
        in_bounds = starts + window_size <= self.words.offsets[rows + 1]
        rows, starts = rows[in_bounds], starts[in_bounds]
        word_ids = self.words.index[(starts[:, None] + np.arange(window_size)).ravel()]
        slots = np.where(
            self.kinds[word_ids] == WORD, 0, self.values[word_ids].view(np.int64)
        )
        return pa.record_batch(
            {
                "row": rows,
                "position": starts - self.words.offsets[rows],
                "window": hashes[starts].view(np.int64),
                "slots": pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1) * window_size, slots
                ),
            }
        )
