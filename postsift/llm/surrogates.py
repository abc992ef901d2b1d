"""Personal data and secrets replaced by surrogates of the same kind and form, in Spark expressions only.

Found are e-mail and IP addresses, phone, card, account and social security
numbers, access keys, values after words such as ``password=``, and names after a title.
An entity is what is left of a match without its punctuation and letter case,
so a number written in two ways stays one number.  Its surrogate depends on a
key and the entity alone: the same entity gets the same surrogate everywhere,
and different entities get different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .frames import bind, packed_rows, unpacked

_SECRET_WORDS = r"(?i:password|passwd|pwd|token|secret|api[_-]?key)"
_MALE = r"Mr\.?|Herrn?|Monsieur|Señor|Господин"
_FEMALE = r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|Госпожа"
_ANYONE = r"Dr\.?|Prof\.?|Professor|Doctor"
#: A name may have several capitals (McKay, O'Neil, Lee-Ray) and small words before it.
_NAME = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|zu|bin|al) ){0,3}\p{Lu}(?:\p{Ll}+|['’]\p{Lu}\p{Ll}+)(?:['’-]?\p{Lu}\p{Ll}+)*"
_HEX = "[0-9A-Fa-f]{1,4}"

#: Forms of phone numbers.  Ten digits in a row are one if they start like a national number: not with 1, as times in seconds do,
#: nor with a round count's zeros after the third digit.
_PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}",
    r"(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d|0[1-9])(?:[ .-]\d{2}){4}",
    r"\+[1-9](?:\d{8,14}|\d{0,2}[ .-]\d{6,12})",
    r"(?<!\d[.,-])(?:0[1-9]\d{8}|[2-9]\d{2}[1-9]\d{6})(?![.,-]\d)",
]
#: Country codes, none of which starts another.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Kinds of entities in the order in which they are tried, each with a pattern.
PATTERNS = {
    "secret": _SECRET_WORDS + r"""\s{0,3}[=:]\s{0,3}["']?[^\s"']{6,}""",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}",
    "key": r"\b(?:AKIA|ASIA|ghp_|sk-)[A-Za-z0-9]{16,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ip6": rf"(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[\w:]*\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}\b",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": rf"(?<![\w+])(?:{'|'.join(_PHONES)})(?!\w)",
    "man": rf"\b(?:{_MALE}) {_NAME}(?: {_NAME})?",
    "woman": rf"\b(?:{_FEMALE}) {_NAME}(?: {_NAME})?",
    "person": rf"\b(?:{_ANYONE}) {_NAME}(?: {_NAME})?",
}
#: Kinds that consist of a given name, which says no more than the kind, and a surname.
_PEOPLE = ["man", "woman", "person"]
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Texts that hold none of these aren't searched: a character of most entities, a title, or the start of a key.
_HINT = r"[\d@=:]"
_STARTS = ["Mr", "Ms", "Miss", "Herr", "Frau", "Madame", "Monsieur", "Señor", "Госпо", "Dr", "Prof", "Doctor", "AKIA", "ASIA", "ghp_", "sk-"]
#: The part of a match that stays: the word before a secret, a key's prefix, a title, the country code of a phone.
_FIXED = rf"""^(?:{_SECRET_WORDS}\s*[=:]\s*["']?|AKIA|ASIA|ghp_|sk-|(?:{_MALE}|{_FEMALE}|{_ANYONE}) |\+\d{{1,3}}(?=[ .(-])|\+{_COUNTRY}(?=\d{{6}}))"""

_SYLLABLES = ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "ze", "lu", "ru"]
_LATIN = "abdefgiklmnoprstuvz"
_CYRILLIC = "абдефгиклмнопрстувз"
_GREEK = "αβδεφγικλμνοπρστυχζ"
#: Secrets without letters and digits are known by these instead of their signs.
_SIGNS = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
_SIGN_NAMES = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅ"
#: So often a surrogate is drawn in the length of its entity; each later draw has one character more than the one before.
SAME_LENGTH_DRAWS = 4


def _kind(match: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(match.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def _slots(match: Column) -> Column:
    """What identifies an entity: letters and digits after the fixed part, in lower case, or its signs if it has no others."""
    body = F.regexp_replace(match, _FIXED, "")
    return F.when(body.rlike(r"[\p{L}\p{N}]"), F.lower(F.regexp_replace(body, r"[^\p{L}\p{N}]", ""))).otherwise(F.translate(body, _SIGNS, _SIGN_NAMES))


def _stream(key: str, kind: Column, value: Column, attempt: int) -> Column:
    """Hexadecimal digits that depend on a secret key and an entity, as many as the entity has characters and 64 more."""
    seed = F.concat_ws("|", F.lit(key), F.lit(str(attempt)), kind, value)
    blocks = F.sequence(F.lit(0), F.floor(F.length(value) / 64).cast("int") + 1)
    return F.array_join(F.transform(blocks, lambda b: F.sha2(F.concat_ws("|", seed, b.cast("string")), 256)), "")


def _surrogate(kind: Column, value: Column, stream: Column, attempt: int) -> Column:
    """New letters and digits for an entity: digits for digits, letters for letters of the same script.

    Names get a syllable more with each attempt, and other entities a character after some, so that free ones never run out.
    """
    def other(i: Column) -> Column:
        old = F.substring(value, F.least(i, F.length(value)), F.lit(1))
        new = F.substring(stream, i, F.lit(1))
        hexadecimal = value.rlike("^[0-9a-f]+$") & kind.isin("secret", "key", "ip6")
        letter = F.translate(new, "0123456789abcdef", "bcdfghjkmnpqrstw")
        return (F.when(hexadecimal, new).when(old.rlike(r"\d"), F.translate(new, "abcdef", "258147"))
                .when(old.rlike(r"\p{IsCyrillic}"), F.translate(letter, "bcdfghjkmnpqrstw", "бвгджзклмнпрстфх"))
                .when(old.rlike(r"\p{IsGreek}"), F.translate(letter, "bcdfghjkmnpqrstw", "βγδζθκλμνξπρστφχ")).otherwise(letter))

    poured = F.array_join(F.transform(F.sequence(F.lit(1), F.length(value) + max(0, attempt + 1 - SAME_LENGTH_DRAWS)), other), "")
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda i: F.lpad(
        (F.conv(F.substring(stream, i, F.lit(2)), 16, 10).cast("int") % 254 + 1).cast("string"), 3, "0")), "")
    syllables = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4 + attempt)), lambda i: F.get(
        F.array(*map(F.lit, _SYLLABLES)), F.conv(F.substring(stream, i, F.lit(1)), 16, 10).cast("int"))), "")
    name = F.concat(syllables, F.when(kind == "woman", "na").when(kind == "man", "n").otherwise("r"))
    name = F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(name, _LATIN, _CYRILLIC)).when(
        value.rlike(r"\p{IsGreek}"), F.translate(name, _LATIN, _GREEK)).otherwise(name)
    return F.when(kind == "ip", octets).when(kind.isin(*_PEOPLE, "surname"), name).otherwise(poured)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each distinct (kind, value), unlike every other surrogate and every entity of its kind.

    Where several entities draw the same surrogate, or one draws an existing
    entity, one at most keeps it and the others draw again.
    """
    known = materialize(entities.distinct(), "entities")
    settled = None
    left, attempt = known, 0
    while not left.isEmpty():
        drawn = left.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), _stream(key, F.col("kind"), F.col("value"), attempt), attempt))
        free = drawn.join(known.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if settled is not None:
            free = free.join(settled.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = materialize(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate"),
                          "surrogates")
        settled = won if settled is None else settled.unionByName(won)
        left = materialize(left.join(won, ["kind", "value"], "left_anti"), "entities")
        attempt += 1
    return settled if settled is not None else known.withColumn("surrogate", F.lit(None).cast("string"))


def _refilled(match: Column, kind: Column, surrogate: Column) -> Column:
    """A match with its letters and digits replaced one by one, in the letter case and punctuation of the old ones."""
    fixed = F.regexp_extract(match, f"({_FIXED})", 1)
    body = F.substring(match, F.length(fixed) + 1, F.length(match))
    gaps = F.split(body, r"[\p{L}\p{N}]", -1)
    upper = F.regexp_extract_all(body, F.lit(r"[\p{L}\p{N}]"), F.lit(0))
    fill = F.zip_with(upper, F.split(surrogate, ""), lambda old, new: F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new))
    poured = F.concat(F.array_join(F.zip_with(F.slice(gaps, 1, F.size(upper)), fill, lambda gap, new: F.concat(
        F.coalesce(gap, F.when(F.size(upper) > 0, "")), new)), ""), F.element_at(gaps, -1))  # a longer surrogate goes on after the last place
    domain = F.regexp_replace(F.substring_index(poured, "@", -1), r"[^\p{L}\p{N}]", "")
    address = F.concat(F.substring_index(poured, "@", 1), F.lit("@"), domain, F.lit(".example"))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(10), F.lit(3)),
                                      lambda i: F.substring(surrogate, i, F.lit(3)).cast("int").cast("string")), ".")
    return (F.when(~body.rlike(r"[\p{L}\p{N}]"), F.concat(fixed, surrogate)).when(kind == "email", address).when(kind == "ip", octets)
            .when(kind.isin(*_PEOPLE), F.concat(fixed, surrogate)).otherwise(F.concat(fixed, poured)))


def _parts(match: Column) -> Column:
    """A match as the entities it is made of: given name and surname apart, anything else as one."""
    def named(kind: Column) -> Column:
        names = F.split(F.regexp_replace(match, _FIXED, ""), " ")
        surname = F.struct(F.lit("surname").alias("kind"), F.lower(F.element_at(names, -1)).alias("value"))
        given = F.struct(kind.alias("kind"), F.lower(F.element_at(names, 1)).alias("value"))
        return F.when(F.size(names) > 1, F.array(given, surname)).otherwise(F.array(surname))

    return bind(_kind(match), lambda kind: F.when(kind.isin(*_PEOPLE), named(kind)).otherwise(
        F.array(F.struct(kind.alias("kind"), _slots(match).alias("value")))))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                          replaced_col: str | None = None) -> DataFrame:
    """Replace every personal entity in every text by its surrogate under the secret ``key``.

    Returns all rows and columns of ``docs`` with the new text, and the number
    of replaced matches as ``replaced_col`` if one is named.  Texts without
    entities, null and empty ones among them, are not touched or moved.  Rows
    that repeat both id and text are treated alike.  E-mail addresses get a
    domain that can't exist; gender, script, letter case, length and punctuation
    follow the original.
    """
    rows = packed_rows(docs, id=id_col, text=text_col)
    hinted = F.col("text").rlike(_HINT)
    for start in _STARTS:
        hinted = hinted | F.contains(F.col("text"), F.lit(start))
    found = F.when(hinted, F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
    rows = rows.withColumn("matches", F.coalesce(found, F.array().cast("array<string>")))
    count = [F.size("matches").alias(replaced_col)] if replaced_col else []
    clean = unpacked(rows.where(F.size("matches") == 0), docs.columns, count)

    rows = rows.where(F.size("matches") > 0).withColumn("version", F.xxhash64("text"))
    places = rows.select("id", "version", F.posexplode("matches").alias("place", "match")).distinct()
    places = places.select("id", "version", "place", "match", F.posexplode(_parts(F.col("match"))).alias("part", "entity"))
    places = materialize(places.select("id", "version", "place", "match", "part", "entity.*"), "places")
    table = surrogate_table(places.select("kind", "value"), key)

    part = F.struct("place", "part", F.when(F.col("kind").isin(*_PEOPLE, "surname"), F.initcap("surrogate")).otherwise(
        _refilled(F.col("match"), F.col("kind"), F.col("surrogate"))).alias("new"),
        F.when(F.col("kind").isin(*_PEOPLE, "surname"), F.regexp_extract("match", f"({_FIXED})", 1)).otherwise("").alias("title"))
    filled = (places.join(table, ["kind", "value"]).groupBy(F.col("id").alias("new_id"), F.col("version").alias("new_version"), "place")
              .agg(F.sort_array(F.collect_list(part)).alias("parts")))
    new = F.concat(F.col("parts")[0]["title"], F.array_join(F.col("parts")["new"], " "))
    filled = (filled.groupBy("new_id", "new_version")
              .agg(F.sort_array(F.collect_list(F.struct("place", new.alias("new"))))["new"].alias("new")))
    joined = rows.join(filled, F.col("id").eqNullSafe(F.col("new_id")) & (F.col("version") == F.col("new_version")))
    text = bind(F.split("text", _ANY, -1), lambda gaps: F.concat(
        F.array_join(F.zip_with(F.slice(gaps, 1, F.size("new")), F.col("new"), lambda gap, new: F.concat(gap, new)), ""), F.element_at(gaps, -1)))
    return clean.unionByName(unpacked(joined, docs.columns, count, **{text_col: text}))
