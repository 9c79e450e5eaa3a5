"""Replace personal data by surrogates of the same type and form.

E-mail and IP addresses, card and phone numbers, and names after a form of
address are found by patterns.  Each distinct entity gets a surrogate derived
from it and a secret key: digits stay digits and letters stay letters, names
keep their gender and script, and separators stay where they are.  The same
entity gets the same surrogate everywhere.  Surrogates that coincide with one
another or with a real entity of the corpus are drawn anew until all differ.

All of it is built-in DataFrame functions.  Whole texts are searched; null
and empty texts stay as they are, and so do all other columns but ``n_replaced``,
which is added or replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import checkpoint_dir

FEMALE = "Mrs|Ms|Miss|Mme|Mlle|Madame|Mademoiselle|Frau|Señora|Señorita|Sra|Srta|Doña|Госпожа|госпожа|г-жа"
MALE = "Mr|Sir|Monsieur|Herr|Señor|Sr|Господин|господин|г-н"
EITHER = "Mx|Dr|Prof|Professor|Doctor|Доктор|Профессор"
# One or more forms of address, as in "Prof. Dr.".
TITLES = rf"(?:(?:{FEMALE}|{MALE}|{EITHER})\.? )++"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
CARD = (
    r"(?=\d)(?<![\d-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}"
    r"|3\d{3}[ -]\d{6}[ -]\d{4,5})(?!\d)"
)
PHONE = (
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
    r"|(?<![\w(])\(\d{3}\)[ -]?\d{3}[ .-]\d{4}(?!\d)"
    r"|(?=\d)(?<![\w+(]|\d[ .-])(?:"
    r"(?:1[ .-])?[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| [2-9]\d\d )\d{4}"
    r"|0[1-9]\d{1,3}[ /-]\d{6,8}|0[1-9]\d{1,3} \d{3,4} \d{3,4}|0[1-9](?:[ .]\d\d){4}"
    r")(?![.-]?\d|\w)"
)
# Names go on over inner capitals, hyphens and apostrophes, but not over the "'s" of a possessive.
NAME = (
    r"\p{Lu}(?=[\p{L}\p{M}]|['’]\p{Lu})[\p{L}\p{M}]*+"
    r"(?:(?:['’](?=\p{Lu}|\p{Ll}{3})|-(?=\p{Lu}))[\p{L}\p{M}]++)*+"
)
BEFORE = r"(?:\p{Lu}\. ?|(?:von|van|der|den|zu|de|del|la|di|da) )*+"  # initials and particles
PERSON = rf"(?=[MSFHDPГгДП])(?<!\p{{L}}){TITLES}{BEFORE}{NAME}(?: {BEFORE}{NAME})?"
KINDS = {"email": EMAIL, "ip": ADDRESS, "card": CARD, "phone": PHONE, "person": PERSON}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())

# Syllables of made-up names, by script.
LATIN = "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split()
CYRILLIC = "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split()


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 out of a hexadecimal digest, for the ``at``-th use of it."""
    place = (F.lit(at) if isinstance(at, int) else at) % 61 + 1
    return F.conv(F.substring(digest, place, F.lit(4)), 16, 10).cast("int")


def _redrawn(value: Column, digest: Column) -> Column:
    """Other digits for digits and other letters for letters, in the same case."""

    def draw(char: Column, number: Column) -> Column:
        letter = F.char(number % 26 + F.when(char.rlike("[A-Z]"), 65).otherwise(97))
        return (
            F.when(char.rlike("[0-9]"), (number % 10).cast("string"))
            .when(char.rlike("[A-Za-z]"), letter).otherwise(char)
        )

    def redraw(known: Column) -> Column:
        return F.array_join(F.transform(F.split(value, ""), lambda char, at: draw(char, _number(known, at))), "")

    # As a lambda's variable the digest is computed once, not for every character.
    return F.get(F.transform(F.array(digest), redraw), 0)


def _name(digest: Column, cyrillic: Column, syllables: int, ending: Column | None = None) -> Column:
    """A made-up name in the script asked for."""
    known = F.when(cyrillic, F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN)))
    parts = [F.get(known, _number(digest, 5 * k) % len(LATIN)) for k in range(syllables)]
    return F.initcap(F.concat(*parts, *([] if ending is None else [ending])))


def _digest(key: str, kind: Column | str, of: Column, attempt: int = 0) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.sha2(F.concat_ws("|", F.lit(key), kind, of, F.lit(attempt)), 256)


def _names(value: Column) -> Column:
    """The names of a person, without forms of address."""
    return F.split(F.regexp_replace(value, f"^{TITLES}", ""), r" |(?<=\.)(?=\p{Lu})")


# A form is crowded when so many draws were taken; after as many more it gets longer again.
CROWDED = 3


def family_surrogate(value: Column, key: str, attempt: int) -> Column:
    """The surrogate of a family name; a higher attempt gives another one."""
    return _name(_digest(key, "family", value, attempt), value.rlike(r"\p{IsCyrillic}"), 4 + attempt // CROWDED)


def surrogate(value: Column, kind: Column, family: Column, key: str, attempt: int) -> Column:
    """The surrogate of an entity; ``family`` is that of a person's family name."""
    own, longer = _digest(key, kind, value, attempt), attempt // CROWDED
    local, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    host, top = F.regexp_extract(domain, r"^(.*)(\.[^.]+)$", 1), F.regexp_extract(domain, r"(\.[^.]+)$", 1)
    local = F.concat(local, F.lit("x" * longer))
    email = F.concat(_redrawn(local, own), F.lit("@"), _redrawn(host, _digest(key, kind, domain)), top)
    address = F.concat_ws(".", _number(own, 0) % 100 + 11, *(_number(own, 9 * k) % 254 + 1 for k in (1, 2, 3)))
    country = F.regexp_extract(value, r"^(\+\d{1,3}|0)", 1)
    number = F.concat(F.regexp_replace(value, r"^(?:\+\d{1,3}|0)", ""), F.lit("0" * longer))
    card = F.concat(F.substring(value, 1, 1), _redrawn(F.expr("substring(value, 2)"), own))

    names = _names(value)
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    female = value.rlike(f"^(?:{FEMALE})\\b")
    ending = F.when(cyrillic, F.when(female, "на").otherwise("н")).otherwise(F.when(female, "na").otherwise("n"))
    given = _name(_digest(key, kind, F.array_join(names, " "), attempt), cyrillic, 4 + longer, ending)
    person = F.concat(
        F.regexp_extract(value, f"^({TITLES})", 1),
        F.when(F.size(names) > 1, F.concat(given, F.lit(" "))).otherwise(""), family,
    )
    return (
        F.when(kind == "email", email).when(kind == "ip", address).when(kind == "card", card)
        .when(kind == "phone", F.concat(country, _redrawn(number, own))).otherwise(person)
    )


def kind_of(value: Column) -> Column:
    kinds = None
    for kind, pattern in KINDS.items():
        matches = value.rlike(f"^(?:{pattern})$")
        kinds = F.when(matches, kind) if kinds is None else kinds.when(matches, kind)
    return kinds


def _all_different(entities: DataFrame, draw: Callable[[int], Column], most_attempts: int = 50) -> DataFrame:
    """``value, surrogate`` of distinct ``value``s, no two surrogates alike and none a value.

    ``draw`` gives the surrogate's column for the number of an attempt.
    """
    settled = None
    open_ones = entities
    for attempt in range(most_attempts):
        drawn = open_ones.withColumn("surrogate", draw(attempt))
        # Of equal surrogates the first value keeps its own.
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("value")) == 1
        drawn = drawn.withColumn("first", first)
        taken = entities.select(F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("surrogate"))
        drawn = drawn.join(taken.distinct().withColumn("taken", F.lit(True)), "surrogate", "left")
        drawn = drawn.withColumn("good", F.col("first") & F.col("taken").isNull()).checkpoint()
        good = drawn.where("good").select("value", "surrogate")
        settled = good if settled is None else settled.unionByName(good)
        open_ones = drawn.where("not good").select(entities.columns)
        if open_ones.isEmpty():
            return settled
    raise ValueError("too many entities of one form to give each a surrogate of its own")


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` of distinct ``value``s, no two alike and none a real entity.

    Family names are settled first, each with a surrogate of its own, so that persons
    who share one still do and others don't.
    """
    checkpoint_dir(entities.sparkSession)
    value = F.col("value")
    kind = kind_of(value)
    name = F.when(F.col("kind") == "person", F.element_at(_names(value), -1))
    entities = entities.select("value").distinct().withColumn("kind", kind).withColumn("name", name).checkpoint()
    names = entities.where("name is not null").select(F.col("name").alias("value")).distinct().checkpoint()
    families = _all_different(names, lambda attempt: family_surrogate(value, key, attempt))
    named = entities.join(families.select(value.alias("name"), F.col("surrogate").alias("family")), "name", "left")
    return _all_different(
        named.select("value", "kind", "family").checkpoint(),
        lambda attempt: surrogate(value, F.col("kind"), F.col("family"), key, attempt),
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replacements in ``n_replaced``."""
    text = F.col("text")
    has_any = F.coalesce(text.rlike(ANY), F.lit(False))
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    # Two hashes stand for a text, so that rows without a usable id are served too.
    hashes = {"_hash": F.xxhash64(text), "_hash2": F.xxhash64(F.lit(1), text)}
    mentions = (
        docs.where(has_any).select(*(h.alias(n) for n, h in hashes.items()), F.explode(found).alias("value"))
        .distinct()
    )
    chosen = distinct_surrogates(mentions.select("value"), key)
    by_text = (
        mentions.join(chosen, "value").groupBy(*hashes)
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_surrogates"))
    )
    pieces = F.zip_with(
        F.split(text, ANY, -1), found,
        lambda gap, match: F.concat(gap, F.coalesce(F.element_at("_surrogates", match), F.lit(""))),
    )
    replaced = (
        docs.where(has_any).withColumns(hashes).join(by_text, [*hashes])
        .withColumn("n_replaced", F.size(found)).withColumn("text", F.array_join(pieces, ""))
    )
    untouched = docs.where(~has_any).withColumn("n_replaced", F.lit(0))
    return untouched.unionByName(replaced.select(*untouched.columns))
