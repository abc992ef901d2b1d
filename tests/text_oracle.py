"""Independent, row-at-a-time Python versions of the cleaning rules, used only as test oracles."""

from __future__ import annotations

import regex

WORD = r"\p{L}\p{Nd}_"
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
     "    　"
WS_CLASS = "[" + regex.escape(WS) + "]"
NON_WS = "[^" + regex.escape(WS) + "]"

CP1252 = {}
for b in range(0x80, 0xA0):
    try:
        CP1252[b] = bytes([b]).decode("cp1252")
    except UnicodeDecodeError:
        pass
BYTE_OF = {ch: b for b, ch in CP1252.items()}


def _byte(ch):
    o = ord(ch)
    if o <= 0xFF:
        return o
    return BYTE_OF.get(ch)


def _seq_len(bs, i):
    """Length of a well-formed UTF-8 multi-byte sequence starting at bs[i], else 0."""
    b0 = bs[i]
    if b0 is None:
        return 0

    def ok(j, lo=0x80, hi=0xBF):
        return j < len(bs) and bs[j] is not None and lo <= bs[j] <= hi

    if 0xC2 <= b0 <= 0xDF:
        return 2 if ok(i + 1) else 0
    if b0 == 0xE0:
        return 3 if ok(i + 1, 0xA0) and ok(i + 2) else 0
    if 0xE1 <= b0 <= 0xEC or 0xEE <= b0 <= 0xEF:
        return 3 if ok(i + 1) and ok(i + 2) else 0
    if b0 == 0xED:
        return 3 if ok(i + 1, 0x80, 0x9F) and ok(i + 2) else 0
    if b0 == 0xF0:
        return 4 if ok(i + 1, 0x90) and ok(i + 2) and ok(i + 3) else 0
    if 0xF1 <= b0 <= 0xF3:
        return 4 if ok(i + 1) and ok(i + 2) and ok(i + 3) else 0
    if b0 == 0xF4:
        return 4 if ok(i + 1, 0x80, 0x8F) and ok(i + 2) and ok(i + 3) else 0
    return 0


def repair(s):
    if s is None:
        return None
    bs = [_byte(c) for c in s]
    out, i = [], 0
    while i < len(s):
        n = _seq_len(bs, i)
        if n:
            out.append(bytes(bs[i:i + n]).decode("utf-8"))
            i += n
        else:
            out.append(s[i])
            i += 1
    text = "".join(out)
    return "".join(CP1252.get(ord(c), c) if 0x80 <= ord(c) <= 0x9F else c for c in text)


def emoji(s, table, left="", right=""):
    if s is None:
        return None
    by_len = sorted(table.items(), key=lambda kv: -len(kv[0]))
    out, i = [], 0
    while i < len(s):
        for seq, name in by_len:
            if s.startswith(seq, i):
                out.append(left + name + right)
                i += len(seq)
                break
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def fold(s, table):
    if s is None:
        return None
    return "".join(table.get(c, c) for c in s)


def strip_retweet(s):
    return None if s is None else regex.sub(rf"(?<![{WORD}])RT(?![{WORD}])", "", s)


def strip_attribution(s):
    return None if s is None else regex.sub(rf"@[{WORD}]++:", "", s)


def strip_urls(s):
    return None if s is None else regex.sub(rf"http{NON_WS}+|(?<![{WORD}])www\.{NON_WS}+", "", s)


def strip_url_token(s):
    return None if s is None else s.replace("[URL]", "")


def collapse(s):
    if s is None:
        return None
    t = regex.sub(WS_CLASS + "+", " ", s)
    if t.startswith(" "):
        t = t[1:]
    if t.endswith(" "):
        t = t[:-1]
    return t


def mask(s):
    return None if s is None else regex.sub(rf"@[{WORD}]+", "@USER", s)


def strip_hash(s):
    return None if s is None else s.replace("#", "")


def normalize(s, folds, emojis):
    s = repair(s)
    s = emoji(s, emojis, " ", " ")
    s = fold(s, folds)
    for f in (strip_retweet, strip_attribution, strip_urls, strip_url_token, collapse, mask, strip_hash):
        s = f(s)
    return s
