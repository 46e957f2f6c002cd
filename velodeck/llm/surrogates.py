"""Personal data replaced by made-up data of the same kind, format, gender and script.

Everything runs as built-in SQL expressions. The surrogate of an entity follows from the
entity and a secret key alone, so an entity gets the same one in every document. Numbers
(phones, cards, addresses) go through a keyed permutation of all numbers of their length, in
which different ones can't meet. Mail addresses and names get letters from a keyed hash; a
check over the corpus finds any two that meet, and then longer surrogates are drawn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodeck.llm.scratch import Scratch

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)"
_PAIRS = r"(?:[ .-]?\d{2})"
PHONE = "|".join([
    r"(?<![\p{L}\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    # Groups of two digits, as in +33 1 23 45 67 89, +34 612 34 56 78 and +41 44 123 45 67.
    rf"(?<![\p{{L}}\d+])\+\d{{2,3}}[ .-]?(?:\(0\) ?)?(?:\d{_PAIRS}{{4}}|\(?\d{{2}}\)?{_PAIRS}{{3,4}}|\d{{3,4}}{_PAIRS}{{3}}|\(?\d{{1,3}}\)?[ .-]?\d{{3,4}}{_PAIRS}{{2}}|\(?\d{{2,4}}\)?[ .-]?\d{{4,8}})(?!\d)",
    r"(?<![\p{L}\d(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    r"(?<![\p{L}\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
])
#: Numbers without a country code as written in France, Germany and Spain.
NATIONAL_PHONE = r"(?<![\p{L}\d.,+-])(?:" + "|".join([
    r"0[1-9](?:[ .-]?\d{2}){4}",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))(?:\d{3,4}(?:[ -]\d{2,5}){1,2}|\d{2}(?: \d{2}){2,3}|\d{5,8})",
    r"01[5-7]\d{8,9}",
    r"[6-9]\d{2}(?:[ .-]\d{2}){3}|[89]\d[ .-]\d{3}(?:[ .-]\d{2}){2}|[6-9]\d{2}([ -]?)\d{3}\2\d{3}",
]) + r")(?![\p{L}\d]|[.,-]\d)"
SOCIAL = r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\p{L}\d-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\p{L}\d-])"

#: Titles that show a person's gender in English, German, French, Spanish, Russian and Greek.
MALE_TITLES = ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Don", "Господин", "Κύριος"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mademoiselle", "Señora", "Señorita", "Doña", "Госпожа", "Κυρία"]
_TITLES = MALE_TITLES + FEMALE_TITLES
_TITLE = rf"(?=[{''.join(sorted({t[0] for t in _TITLES}))}])(?<!\p{{L}})(?:{'|'.join(_TITLES)})\.? \p{{Lu}}"
NAME = rf"{_TITLE}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+)*"

#: First names by script and gender, and syllables that surnames are made of.
FIRST_NAMES = {
    ("Latin", True): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("Latin", False): ["Anna", "Clara", "Diana", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sara", "Vera"],
    ("Cyrillic", True): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Павел"],
    ("Cyrillic", False): ["Анна", "Вера", "Дарья", "Елена", "Мария", "Ольга"],
    ("Greek", True): ["Ανδρέας", "Γιώργος", "Δημήτρης", "Νίκος", "Πέτρος", "Σπύρος"],
    ("Greek", False): ["Άννα", "Ελένη", "Ειρήνη", "Κατερίνα", "Μαρία", "Σοφία"],
}
SYLLABLES = {
    "Latin": "ba be bo da de do fa fe la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo za ze zo".split(),
    "Cyrillic": "ба бе бо да де до ва ве ла ле ло ма ме мо на не но ра ре ро са се со та те то за зе зо ка ко га".split(),
    "Greek": "βα βε βο δα δε δο κα κε λα λε λο μα με μο να νε νο ρα ρε ρο σα σε σο τα τε το ζα ζε ζο φα φε φο".split(),
}

#: The patterns of cards and of national phones have the only groups, numbered 1 and 2.
ENTITY = "|".join([MAIL, NAME, ADDRESS, PHONE, SOCIAL, CARD, NATIONAL_PHONE])
#: What every text with an entity holds; most texts don't, and need no closer look.
_HINT = rf"[0-9@]|{_TITLE}"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _digest(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("/", key, *parts), 256)


def _number(digest: Column) -> Column:
    """48 bits of a digest as a number."""
    return F.conv(F.left(digest, F.lit(12)), 16, 10).cast("bigint")


def _letters(digest: Column, n: int) -> Column:
    return F.translate(F.left(digest, F.lit(n)), "0123456789abcdef", "abcdefghiklmnopr")


def _permuted(high: Column, low: Column, high_size: Column, low_size: Column, key: Column) -> Column:
    """A keyed one-to-one map of number pairs below two sizes: each is shifted by the other's hash."""

    def step(pair: Column, i: Column) -> Column:
        odd = i % 2 == 1
        shift = _number(_digest(key, i.cast("string"), F.when(odd, pair.low).otherwise(pair.high).cast("string")))
        return F.struct(
            F.when(odd, (pair.high + shift) % high_size).otherwise(pair.high).alias("high"),
            F.when(odd, pair.low).otherwise((pair.low + shift) % low_size).alias("low"),
        )

    start = F.struct(high.cast("bigint").alias("high"), low.cast("bigint").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, step)


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("bigint")


def _new_digits(digits: Column, key: Column) -> Column:
    """As many other digits; at most 36 are supported."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    right = n - left
    pair = _permuted(F.left(digits, left), F.right(digits, right), _power_of_ten(left), _power_of_ten(right), F.concat_ws("/", key, n.cast("string")))
    return _let(pair, lambda p: F.concat(F.lpad(p.high.cast("string"), left, F.lit("0")), F.lpad(p.low.cast("string"), right, F.lit("0"))))


def _check_sum(digits: Column) -> Column:
    """The sum that ends in 0 for a valid card: every second digit from the right counts double."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + digit(i) - F.when(digit(i) > 9, 9).otherwise(0))


def _in_format(entity: Column, digits: Column) -> Column:
    """The entity with its digits replaced in order and all else in place."""
    marks = F.split(F.regexp_replace(entity, "[0-9]", "#"), "")
    before = lambda i: F.length(F.regexp_replace(F.left(entity, i), "[^0-9]", ""))
    return F.array_join(F.transform(marks, lambda c, i: F.when(c == "#", F.substring(digits, before(i + 1), F.lit(1))).otherwise(c)), "")


def _mail(entity: Column, key: Column, longer: int) -> Column:
    whole = F.lower(entity)
    user, host = _digest(key, F.lit("user"), whole), _digest(key, F.lit("host"), F.substring_index(whole, "@", -1))
    return F.concat(_letters(user, 12 + longer), F.lit("@"), _letters(host, 8), F.lit(".example.org"))


def _syllables(script: str, digest: Column, n: int) -> Column:
    """A word of ``n`` syllables drawn from a digest, which is prolonged as needed."""
    known = F.array(*[F.lit(x) for x in SYLLABLES[script]])
    more = [_digest(digest, F.lit(str(i))) for i in range(1, -(-3 * n // 64))]
    picks = _let(
        F.concat(digest, *more),
        lambda drawn: F.transform(
            F.sequence(F.lit(1), F.lit(n)),
            lambda i: F.element_at(known, F.conv(F.substring(drawn, 3 * i - 2, F.lit(3)), 16, 10).cast("int") % len(SYLLABLES[script]) + 1),
        ),
    )
    return F.array_join(picks, "")


def _given_name(word: Column, male: Column, script: str, key: Column, longer: int) -> Column:
    """A first name that follows from the one it replaces, the same for all who bear it."""
    names = F.when(male, F.array(*[F.lit(x) for x in FIRST_NAMES[script, True]])).otherwise(F.array(*[F.lit(x) for x in FIRST_NAMES[script, False]]))
    pick = (_number(_digest(key, F.lit("given"), word)) % len(FIRST_NAMES[script, True]) + 1).cast("int")
    more = _syllables(script, _digest(key, F.lit("more"), word), longer) if longer else F.lit("")
    return F.concat(F.element_at(names, pick), more)


def _name(entity: Column, key: Column, longer: int) -> Column:
    """Title, one surrogate for each given name, and one for the family name."""
    words = F.split(entity, "[ -]")
    title, given, family = F.element_at(words, 1), F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(0))), F.element_at(words, -1)
    male = F.regexp_replace(title, "[.]", "").isin(MALE_TITLES)

    def drawn(script: str) -> Column:
        first = F.transform(given, lambda word: _given_name(word, male, script, key, longer))
        return F.concat_ws(" ", title, first, F.initcap(_syllables(script, _digest(key, F.lit("family"), family), 6 + longer)))

    return F.when(family.rlike(r"\p{IsCyrillic}"), drawn("Cyrillic")).when(family.rlike(r"\p{IsGreek}"), drawn("Greek")).otherwise(drawn("Latin"))


def _address(entity: Column, key: Column) -> Column:
    part = [F.element_at(F.split(entity, "[.]"), i).cast("int") for i in (1, 2, 3, 4)]
    half = F.lit(1 << 16)
    pair = _permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], half, half, F.concat_ws("/", key, F.lit("address")))
    return _let(
        pair,
        lambda p: F.concat_ws(".", *[x.cast("string") for x in (F.floor(p.high / 256), p.high % 256, F.floor(p.low / 256), p.low % 256)]),
    )


def _card(entity: Column, key: Column) -> Column:
    """The first digit (the card's brand) and the validity of the check digit stay."""

    def drawn(digits: Column) -> Column:
        brand = F.left(digits, F.lit(1))
        middle = _let(F.substring(digits, F.lit(2), F.length(digits) - 2), lambda m: _new_digits(m, F.concat_ws("/", key, F.lit("card"), brand)))
        return _let(
            F.concat(brand, middle),
            lambda new: F.concat(new, F.pmod(_check_sum(digits) - _check_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")),
        )

    return _let(_let(F.regexp_replace(entity, "[^0-9]", ""), drawn), lambda digits: _in_format(entity, digits))


def _phone(entity: Column, key: Column) -> Column:
    """The country code stays, or the 0 in its place."""

    def after(country: Column) -> Column:
        def drawn(rest: Column) -> Column:
            digits = _let(F.regexp_replace(rest, "[^0-9]", ""), lambda d: _new_digits(d, F.concat_ws("/", key, F.lit("phone"), F.translate(country, "(", ""))))
            return _let(digits, lambda d: _in_format(rest, d))

        return F.concat(country, _let(F.substring(entity, F.length(country) + 1, F.length(entity)), drawn))

    return _let(F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[ .(-])|^\(?0", 0), after)


def surrogate(entity: Column, key: Column, longer: int = 0) -> Column:
    """The replacement of one entity that ``ENTITY`` matches."""
    return (
        F.when(entity.contains("@"), _mail(entity, key, longer))
        .when(entity.rlike(r"^\p{L}"), _name(entity, key, longer))
        .when(entity.rlike(rf"^{ADDRESS}$"), _address(entity, key))
        .when(entity.rlike(rf"^(?:{CARD})$"), _card(entity, key))
        .otherwise(_phone(entity, key))
    )


def _mentions(name: Column, new: Column) -> Column:
    """What a person can be called without the title, each with its part of the surrogate."""
    words, drawn = F.split(name, "[ -]"), F.split(new, " ")
    pair = lambda mention, part: F.struct(mention.alias("mention"), part.alias("surrogate"))
    whole = pair(F.regexp_replace(name, "^[^ ]+ ", ""), F.regexp_replace(new, "^[^ ]+ ", ""))
    given = F.transform(F.slice(words, F.lit(2), F.size(words) - 2), lambda word, i: pair(word, F.element_at(drawn, i + 2)))
    return F.concat(F.array(whole, pair(F.element_at(words, -1), F.element_at(drawn, -1))), given)


def _drawn_length(docs: DataFrame, text: str, key: Column) -> int:
    """How much longer hashed surrogates must be for different entities never to share one.

    Compares the different mail addresses and names of the corpus, and the parts of names that
    can stand alone, with their surrogates. Every part has a surrogate that follows from it alone
    and gets more letters in each round, so the search ends.
    """
    hashed = rf"{MAIL}|{NAME}"
    docs = docs.where(F.col(text).rlike(f"@|{_TITLE}"))
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(hashed), F.lit(0))).alias("entity"))
    found = found.select(F.when(F.col("entity").contains("@"), F.lower("entity")).otherwise(F.col("entity")).alias("entity")).distinct()
    with Scratch(docs.sparkSession, "surrogates") as scratch:
        found, longer = scratch.keep(found), 0
        while True:
            drawn = found.withColumn("surrogate", surrogate(F.col("entity"), key, longer))
            whole = F.array(F.struct(F.col("entity").alias("mention"), "surrogate"))
            parts = F.when(F.col("entity").contains("@"), whole).otherwise(F.concat(whole, _mentions(F.col("entity"), F.col("surrogate"))))
            shared = drawn.select(F.inline(parts)).groupBy("surrogate").agg(F.min("mention").alias("a"), F.max("mention").alias("b")).where("a != b")
            if shared.isEmpty():
                return longer
            longer = 2 * longer + 2


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in its texts, and ``n_replaced``, their number.

    Replaced are mail addresses, IP addresses, phone, social security and card numbers, and names
    that follow a title, also where they or parts of them stand without it in the same text. Format, country code, card brand, title, gender and script stay. Equal
    entities get equal surrogates under one ``key``, different ones get different ones; whoever
    lacks the key can't undo it. All other text stays as it is. A null text stays null with 0
    replaced. Other columns and repeated rows stay; a column named ``n_replaced`` is replaced.
    """
    secret = F.lit(key)
    longer = _drawn_length(docs, text, secret)
    names = F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(NAME), F.lit(0)))
    called = F.flatten(F.transform(names, lambda name: _mentions(name, surrogate(name, secret, longer))))
    held = docs.withColumns({"_text": F.col(text), "_called": F.when(F.col(text).rlike(_TITLE), called)})
    # In descending order a longer name comes before its beginning.
    alone = F.array_join(F.sort_array(F.array_distinct(F.transform("_called", lambda x: x.mention)), asc=False), "|")
    pattern = F.when(F.size("_called") > 0, F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})(?:"), alone, F.lit(r")(?!\p{L})"))).otherwise(ENTITY)
    held = held.withColumn("_pattern", pattern)
    held = held.withColumn("_found", F.when(F.col("_text").rlike(_HINT), F.regexp_extract_all("_text", F.col("_pattern"), F.lit(0))))

    def new(entity: Column) -> Column:
        return F.coalesce(F.get(F.filter("_called", lambda x: x.mention == entity), F.lit(0)).surrogate, surrogate(entity, secret, longer))

    between = F.split("_text", F.col("_pattern"), -1)
    filled = F.zip_with(between, "_found", lambda gap, entity: F.concat(gap, F.coalesce(new(entity), F.lit(""))))
    changed = F.when(F.array_size("_found") > 0, F.array_join(filled, "")).otherwise(F.col("_text"))
    held = held.withColumns({text: changed, "n_replaced": F.coalesce(F.array_size("_found"), F.lit(0)).cast("bigint")})
    return held.drop("_text", "_called", "_pattern", "_found")
