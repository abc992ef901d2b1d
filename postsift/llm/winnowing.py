"""Document fingerprints by winnowing, in Spark expressions only.

A text's words give hashes of every run of ``GRAM`` words.  Each window of
``WINDOW`` successive hashes selects its smallest one, the rightmost if there
are several.  Two texts that share a run of GRAM + WINDOW - 1 words always
share a selected hash, and its positions tell where.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .frames import bind

GRAM = 4
WINDOW = 6

# From Thai to Myanmar, Khmer, and from kana to Han: scripts without spaces between words. There each character is one.
_UNSPACED = r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]"
_LAST = (1 << 31) - 1


def words(text: Column) -> Column:
    """The lower-case words of a text between white space."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"\s+"), "")


def _gram_hashes(found: Column, gram: int) -> Column:
    """For each run of ``gram`` words its 32-bit hash in the upper half and its place, counted down, in the lower."""
    def packed(i: Column) -> Column:
        hashed = F.hash(*(F.get(found, i + k) for k in range(gram)))
        return hashed.cast("long") * F.lit(1 << 32) + (F.lit(_LAST) - i)

    return F.when(F.size(found) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(found) - gram, F.lit(0))), packed))


def _selected(grams: Column, window: int) -> Column:
    """The smallest value of each window, once each, in order; counting places down lets the rightmost of equals win."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(grams) - (window - 1), F.lit(1)))
    return F.when(F.size(grams) == 0, grams).otherwise(
        F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(grams, i, window)))))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The selected hashes of a text with their places, as array<bigint>; see ``hashes`` and ``positions``.

    A text shorter than ``gram`` words has one hash of all its words.  A null,
    empty or blank text has none.
    """
    known = F.coalesce(text, F.lit(""))
    return bind(words(known), lambda w: bind(_gram_hashes(w, gram), lambda g: _selected(g, window)))


def hashes(selected: Column) -> Column:
    """The distinct hashes of a fingerprint, in the order of their first place."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, 32).cast("int")))


def positions(selected: Column) -> Column:
    """The number of words before each selected hash."""
    return F.transform(selected, lambda x: (F.lit(_LAST) - x.bitwiseAND(F.lit((1 << 32) - 1))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two ``hashes`` arrays over all of them; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    return bind(common, lambda c: F.when(F.size(a) + F.size(b) == 0, 1.0)
                .otherwise(c / (F.size(a) + F.size(b) - c)))


def as_text(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit((1 << 32) - 1))), 8, "0")), "")
