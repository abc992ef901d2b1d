"""Text cleaning as native Spark column expressions.

Every function here maps a string Column to a string Column and is built from
built-in Spark SQL functions (``regexp_replace``, ``translate``, ``split``,
``regexp_extract_all``, higher-order ``transform``/``zip_with``), so the whole
cleaning chain runs inside the JVM with no Python worker.  NULL input gives
NULL output throughout.

Regular expressions are Java regular expressions (what Spark evaluates).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters, Unicode decimal digits and the underscore.
WORD_CLASS = r"\p{L}\p{Nd}_"

# Whitespace characters: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Letters come before the look-behind, so that it is tried only where they stand.
RETWEET_PATTERN = rf"RT(?<![{WORD_CLASS}]RT)(?![{WORD_CLASS}])"
ATTRIBUTION_PATTERN = rf"@[{WORD_CLASS}]++:"
URL_PATTERN = rf"http[^{WHITESPACE_CLASS}]+|www\.(?<![{WORD_CLASS}]www\.)[^{WHITESPACE_CLASS}]+"
# Whitespace that isn't already a single space.
WIDE_SPACE_PATTERN = f" [{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}&&[^ ]][{WHITESPACE_CLASS}]*"
URL_TOKEN = "[URL]"
MENTION_PATTERN = rf"@[{WORD_CLASS}]+"
MENTION_MASK = "@USER"
NON_ASCII_PATTERN = r"[^\x{00}-\x{7F}]"


def _cp(ch: str) -> str:
    """Java regex escape of one code point."""
    return "\\x{%X}" % ord(ch)


def _quote(text: str) -> str:
    return "".join(_cp(ch) for ch in text)


def _char_class(chars: Sequence[str]) -> str:
    return "[" + "".join(_cp(ch) for ch in sorted(set(chars))) + "]"


def _interleave(text: Column, pattern: str, rewrite) -> Column:
    """Replace each left-to-right, non-overlapping match of ``pattern`` by ``rewrite(match)``.

    Spark has no regexp_replace with a callback, so the text is cut into the
    pieces between matches (``split``) and the matches themselves
    (``regexp_extract_all``); both walk the text with the same Java matcher, so
    piece i precedes match i.  The rewritten matches are zipped back in; the
    last piece has no match after it.  Each list is named once, since Spark
    computes an expression anew wherever it stands.
    """
    pieces = F.split(text, pattern, -1)
    rewritten = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), rewrite)
    return F.array_join(F.zip_with(pieces, rewritten, lambda p, r: F.concat(p, F.coalesce(r, F.lit("")))), "")


# --------------------------------------------------------------------------- repair

def cp1252_specials() -> dict[int, str]:
    """The characters that cp1252 places at bytes 0x80-0x9F (27 of the 32 are defined)."""
    out = {}
    for b in range(0x80, 0xA0):
        try:
            out[b] = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
    return out


def _byte_chars(lo: int, hi: int) -> list[str]:
    """Characters that stand for a byte in [lo, hi] when UTF-8 was misread as cp1252/Latin-1."""
    chars = [chr(b) for b in range(lo, hi + 1)]
    chars += [ch for b, ch in cp1252_specials().items() if lo <= b <= hi]
    return chars


def utf8_mojibake_pattern() -> str:
    """Regex for one well-formed UTF-8 multi-byte sequence written as byte characters."""
    cont = _char_class(_byte_chars(0x80, 0xBF))

    def rng(lo, hi):
        return _char_class(_byte_chars(lo, hi))

    forms = [
        rng(0xC2, 0xDF) + cont,
        rng(0xE0, 0xE0) + rng(0xA0, 0xBF) + cont,
        rng(0xE1, 0xEC) + cont + cont,
        rng(0xED, 0xED) + rng(0x80, 0x9F) + cont,
        rng(0xEE, 0xEF) + cont + cont,
        rng(0xF0, 0xF0) + rng(0x90, 0xBF) + cont + cont,
        rng(0xF1, 0xF3) + cont + cont + cont,
        rng(0xF4, 0xF4) + rng(0x80, 0x8F) + cont + cont,
    ]
    return "(?:" + "|".join(forms) + ")"


def repair_encoding(text: Column) -> Column:
    """Undo UTF-8 text that was decoded as cp1252 or Latin-1, one damaged sequence at a time.

    Each character is read as the byte it would have been (U+0000-00FF as
    itself, cp1252 specials as their byte).  Every substring whose bytes form
    one well-formed UTF-8 multi-byte sequence is replaced by the character it
    encodes.  Leftover C1 controls U+0080-009F become the cp1252 character of
    that byte (a stray U+0092 becomes a right single quote).
    """
    specials = cp1252_specials()
    special_chars = "".join(specials[b] for b in sorted(specials))
    c1_chars = "".join(chr(b) for b in sorted(specials))
    pattern = utf8_mojibake_pattern()

    def decode(m: Column) -> Column:
        raw = F.encode(F.translate(m, special_chars, c1_chars), "ISO-8859-1")
        return F.decode(raw, "UTF-8")

    repaired = F.when(text.rlike(r"[\x{C2}-\x{F4}]"), _interleave(text, pattern, decode)).otherwise(text)
    return F.when(text.rlike(NON_ASCII_PATTERN), F.translate(repaired, c1_chars, special_chars)).otherwise(text)


# --------------------------------------------------------------------------- emoji

def emoji_pattern(sequences: Sequence[str]) -> str:
    """Alternation of emoji sequences, longest first, behind a first-character look-ahead."""
    if not sequences:
        raise ValueError("emoji table is empty")
    ordered = sorted(set(sequences), key=lambda s: (-len(s), s))
    first = _char_class([s[0] for s in ordered])
    return "(?=" + first + ")(?:" + "|".join(_quote(s) for s in ordered) + ")"


def emoji_to_names(text: Column, sequences: Sequence[str], names: Sequence[str],
                   left: str = "", right: str = "") -> Column:
    """Replace emoji by ``left + name + right``; at each position the longest listed sequence wins."""
    if len(sequences) != len(names):
        raise ValueError("sequences and names differ in length")
    pattern = emoji_pattern(sequences)
    first = _char_class([s[0] for s in sequences])
    lookup = F.create_map(*[x for s, n in zip(sequences, names) for x in (F.lit(s), F.lit(left + n + right))])
    named = _interleave(text, pattern, lambda m: F.element_at(lookup, m))
    return F.when(text.rlike(first), named).otherwise(text)


# --------------------------------------------------------------------------- folding

def ascii_fold(text: Column, sources: Sequence[str], targets: Sequence[str]) -> Column:
    """Replace every listed character by its ASCII target in one pass; other characters stay.

    One-to-one and deleting entries go through a single ``translate``; entries
    whose target is longer than one character are ``replace``d.  Targets must not
    contain listed characters, which is what makes the chained replacements
    equal to one pass over the text.
    """
    if len(sources) != len(targets):
        raise ValueError("sources and targets differ in length")
    listed = set(sources)
    for s, t in zip(sources, targets):
        if len(s) != 1:
            raise ValueError(f"fold source {s!r} is not one character")
        if listed.intersection(t):
            raise ValueError(f"fold target {t!r} contains a folded character")
    one_src = "".join(s for s, t in zip(sources, targets) if len(t) == 1)
    one_tgt = "".join(t for s, t in zip(sources, targets) if len(t) == 1)
    gone = "".join(s for s, t in zip(sources, targets) if len(t) == 0)
    out = F.translate(text, one_src + gone, one_tgt)
    for s, t in zip(sources, targets):
        if len(t) > 1:
            out = F.replace(out, F.lit(s), F.lit(t))
    return F.when(text.rlike(NON_ASCII_PATTERN), out).otherwise(text)


# --------------------------------------------------------------------------- markers

def strip_retweet(text: Column) -> Column:
    """Delete the two letters RT where they stand as a whole word (case-sensitive)."""
    return F.regexp_replace(text, RETWEET_PATTERN, "")


def strip_attribution(text: Column) -> Column:
    """Delete a handle directly followed by a colon (``@name:``)."""
    return F.regexp_replace(text, ATTRIBUTION_PATTERN, "")


def strip_urls(text: Column, pattern: str = URL_PATTERN) -> Column:
    """Delete links: ``http`` or a word-initial ``www.`` up to the next whitespace."""
    return F.regexp_replace(text, pattern, "")


def strip_url_token(text: Column) -> Column:
    """Delete the literal placeholder ``[URL]``."""
    return F.replace(text, F.lit(URL_TOKEN), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Turn each whitespace run into one space and trim both ends."""
    return F.btrim(F.regexp_replace(text, WIDE_SPACE_PATTERN, " "), F.lit(" "))


def mask_mentions(text: Column) -> Column:
    """Replace every ``@handle`` by ``@USER`` (this also hits e-mail domains)."""
    return F.regexp_replace(text, MENTION_PATTERN, MENTION_MASK)


def strip_hash(text: Column) -> Column:
    """Delete every ``#``, keeping the hashtag word."""
    return F.replace(text, F.lit("#"), F.lit(""))


def cleaning_steps(fold_sources: Sequence[str], fold_targets: Sequence[str], emoji_sequences: Sequence[str],
                   emoji_names: Sequence[str], url_pattern: str = URL_PATTERN):
    """The cleaning chain as an ordered list of Column -> Column steps.

    Order: repair encoding, name emoji (padded by spaces), fold to ASCII, strip
    RT, attributions, links and ``[URL]``, collapse whitespace, mask handles,
    drop ``#``.  Emoji are named before folding so that folding cannot hide
    them; the padding keeps a name from gluing onto a neighbouring word.
    """
    return [
        repair_encoding,
        lambda c: emoji_to_names(c, emoji_sequences, emoji_names, " ", " "),
        lambda c: ascii_fold(c, fold_sources, fold_targets),
        strip_retweet,
        strip_attribution,
        lambda c: strip_urls(c, url_pattern),
        strip_url_token,
        collapse_whitespace,
        mask_mentions,
        strip_hash,
    ]


def normalize_text(text: Column, fold_sources: Sequence[str], fold_targets: Sequence[str],
                   emoji_sequences: Sequence[str], emoji_names: Sequence[str],
                   url_pattern: str = URL_PATTERN) -> Column:
    """The whole cleaning chain as one Column expression.

    The guarded steps refer to their input several times, so as one
    expression the chain repeats earlier steps; ``normalize_column`` applies
    the same steps as successive projections, which Spark evaluates once each.
    """
    out = text
    for step in cleaning_steps(fold_sources, fold_targets, emoji_sequences, emoji_names, url_pattern):
        out = step(out)
    return out


def normalize_column(df, input_col: str, output_col: str, fold_sources: Sequence[str], fold_targets: Sequence[str],
                     emoji_sequences: Sequence[str], emoji_names: Sequence[str], url_pattern: str = URL_PATTERN):
    """``df`` with ``output_col`` = the cleaned ``input_col``, one projection per step.

    Catalyst does not merge a projection into the next one when that would
    copy a costly expression, so every step's result is computed once and
    then read by the next step.
    """
    work = "__postsift_text"
    out = df.withColumn(work, F.col(input_col))
    for step in cleaning_steps(fold_sources, fold_targets, emoji_sequences, emoji_names, url_pattern):
        out = out.withColumn(work, step(F.col(work)))
    return out.withColumn(output_col, F.col(work)).drop(work)
