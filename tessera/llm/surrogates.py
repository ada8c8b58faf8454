"""Personal data replaced by keyed surrogates of the same kind, format and script."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import attach_group_values, stored_rows
from tessera.session import stored

# Forms of address that tell a person's gender, and neutral ones.
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
NEUTRAL_TITLES = "Dr|Prof"
# Given names to draw from, by gender and script.
MALE_NAMES = ["Adam", "Bruno", "Colin", "David", "Emil", "Felix", "Henri", "Leon", "Martin", "Oscar", "Peter", "Simon"]
FEMALE_NAMES = ["Alma", "Bianca", "Clara", "Diana", "Emma", "Flora", "Helen", "Julia", "Laura", "Maria", "Nora", "Sofia"]
MALE_CYRILLIC = ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Лев", "Павел"]
FEMALE_CYRILLIC = ["Алла", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина"]
# Lower-case letters a letter of the same script may become.
ALPHABETS = {
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[ß-öø-ÿ]": "àáâäçèéêëíîïñóôöùúûü",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшыэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
}

# Longer parts than mail and domain names may have, or a person's name has, are not followed to their end.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,126}+"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
# International numbers of 8 to 15 digits, eleven after +1; then national ones in the groups that are usual for
# them, which dates, versions and amounts do not have.
PHONE = "|".join((
    r"\+1(?:[ ().-]{0,2}\d){10}(?!\d)",
    r"\+\d(?:[ ().-]{0,2}\d){7,14}(?!\d)",
    r"(?<![\d+])\(?(?:\d{3}|0\d{1,4})\)(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\d+])(?<!\d[./-])(?:(?:1[ .-])?[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}|0[1-9]\d{0,3}[ .-]\d{3,4}[ .-]\d{3,4}"
    r"|0[1-9]\d{1,3}[ /-]\d{5,8}|0[1-9]\d \d{3} \d{2} \d{2}|0[1-9](?<gap>[ .-])\d{2}(?:\k<gap>\d{2}){3})(?![./-]?\d)",
))
CARD = r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d.]*\d)"
SECRET = r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])"
# A capitalised word, without a possessive ending.
NAME = r"\p{Lu}(?:\p{L}|-(?=\p{L})|'(?!s(?!\p{L}))(?=\p{L}))++"
TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}|{NEUTRAL_TITLES})(?!\p{{L}})"
# All names and initials after the last of a person's forms of address; the last one is a name.
PERSON = rf"(?<!\p{{L}}){TITLE}\.?(?: (?:\p{{Lu}}\.? ){{0,8}}+(?!{TITLE}){NAME}){{1,8}}+"
ENTITY = "|".join((EMAIL, ADDRESS, SECRET, PHONE, CARD, PERSON))
ROUNDS = 60


def _kind(mention: Column) -> Column:
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(rf"^(?:{ADDRESS})$"), "address")
        .when(mention.rlike(rf"^(?:{CARD})$"), "card")
        .when(mention.rlike(rf"^(?:{SECRET})$"), "secret")
        .when(mention.rlike(r"^[+(\d]"), "phone")
        .otherwise("person")
    )


def _identity(kind: Column, mention: Column) -> Column:
    """What all mentions of one entity share: digits without separators, a surname, otherwise lower case."""
    country = F.regexp_extract(mention, r"^\+(\d{1,3})(?=\D)", 1)
    local = F.regexp_replace(F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)", ""), r"\D", "")
    return (
        F.when(kind == "phone", F.concat(country, F.lit("|"), local))
        .when(kind == "card", F.regexp_replace(mention, r"\D", ""))
        .when(kind == "person", F.lower(F.substring_index(mention, " ", -1)))
        .otherwise(F.lower(mention))
    )


def _number(seed: Column, at: Column) -> Column:
    """A pseudo-random number below 2^31 for position ``at``."""
    return F.shiftrightunsigned(F.xxhash64(seed, at), 33)


def _luhn(digits: Column) -> Column:
    """The check sum of a card number: every second digit from the right counts double, less nine above nine."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, at: F.when(at % 2 == 0, d.cast("int")).when(d.cast("int") < 5, d.cast("int") * 2).otherwise(d.cast("int") * 2 - 9),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10


def _letters(seed: Column, text: Column) -> Column:
    """``text`` with every letter and digit drawn anew from its own alphabet."""

    def draw(char: Column, at: Column) -> Column:
        number = _number(seed, at)
        pick = F.when(char.rlike(r"^\d$"), (number % 10).cast("string"))
        for pattern, letters in ALPHABETS.items():
            pick = pick.when(char.rlike(f"^{pattern}$"), F.substr(F.lit(letters), (number % len(letters) + 1).cast("int"), F.lit(1)))
        latin = F.substr(F.lit(ALPHABETS["[a-z]"]), (number % 26 + 1).cast("int"), F.lit(1))
        return pick.when(char.rlike(r"^\p{L}$"), latin).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), draw), "")


def _surrogate(kind: Column, identity: Column, attempt: Column, secret: str) -> Column:
    """The surrogate identity for an entity; another ``attempt`` gives another one.

    Phones keep their country code and a leading zero, cards their check sum, mail addresses their last domain label and
    hexadecimal secrets their digits. Later attempts lengthen names and mail addresses, whose numbers
    of possible surrogates are otherwise bounded by the length.
    """
    seed = F.xxhash64(F.sha2(F.concat_ws("\n", F.lit(secret), kind, identity, attempt.cast("string")), 256))
    more = F.repeat(F.lit("a"), (attempt / 4).cast("int"))
    domain_end = F.substring_index(identity, ".", -1)
    mail = F.concat(_letters(seed, F.concat(more, F.substr(identity, F.lit(1), F.char_length(identity) - F.char_length(domain_end)))), domain_end)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda at: (_number(seed, at) % 254 + 1).cast("string")), ".")
    local = F.substring_index(identity, "|", -1)
    trunk = F.regexp_extract(local, "^0", 0)
    phone = F.concat(F.substring_index(identity, "|", 1), F.lit("|"), trunk, _letters(seed, F.substr(local, F.char_length(trunk) + 1)))
    card = _letters(seed, F.substr(identity, F.lit(1), F.char_length(identity) - 1))
    check = F.pmod(_luhn(identity) - _luhn(F.concat(card, F.lit("0"))), F.lit(10))
    hexadecimal = F.substr(F.repeat(F.sha2(seed.cast("string"), 256), 2), F.lit(1), F.char_length(identity))
    return (
        F.when(kind == "email", mail)
        .when(kind == "address", octets)
        .when(kind == "phone", phone)
        .when(kind == "card", F.concat(card, check.cast("string")))
        .when(kind == "secret", hexadecimal)
        .otherwise(_letters(seed, F.concat(identity, more)))
    )


def _like(mention: Column, identity: Column) -> Column:
    """``identity`` in the format of ``mention``: its separators and its capital letters."""
    digits = F.aggregate(
        F.split(mention, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda acc, c: F.when(
            c.rlike(r"^\d$"),
            F.struct(F.concat(acc["out"], F.substr(identity, acc["at"], F.lit(1))).alias("out"), (acc["at"] + 1).alias("at")),
        ).otherwise(F.struct(F.concat(acc["out"], c).alias("out"), acc["at"].alias("at"))),
        lambda acc: acc["out"],
    )
    return F.when(mention.rlike(r"\d") & ~mention.rlike(r"\p{L}"), digits).otherwise(_cased(mention, identity))


def _cased(mention: Column, identity: Column) -> Column:
    capital = mention.rlike(r"^\p{Lu}") & mention.rlike(r"\p{Ll}")
    return (
        F.when(~mention.rlike(r"\p{Ll}") & mention.rlike(r"\p{Lu}"), F.upper(identity))
        .when(capital, F.initcap(identity))
        .otherwise(identity)
    )


def _given(kind: Column, mention: Column) -> Column:
    """The names and initials between a person's form of address and surname, in lower case; empty if there are none."""
    words = F.split(mention, " ")
    return F.when(kind == "person", F.lower(F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0))), " "))).otherwise("")


def _given_surrogate(rank: Column, seed: Column, female: Column, cyrillic: Column) -> Column:
    """Given names for the person number ``rank`` (from 0) of a surname: those of different numbers differ.

    The number is written in digits that each stand for a name of the right gender and script.
    """

    def spelled(names: list[str]) -> Column:
        shift = F.pmod(seed, F.lit(len(names)))
        digits = F.reverse(F.split(F.conv(rank.cast("string"), 10, len(names)), ""))
        pick = F.transform(digits, lambda d: F.element_at(F.array(*map(F.lit, names)), ((F.conv(d, len(names), 10).cast("int") + shift) % len(names) + 1).cast("int")))
        return F.array_join(pick, " ")

    latin = F.when(female, spelled(FEMALE_NAMES)).otherwise(spelled(MALE_NAMES))
    return F.when(cyrillic, F.when(female, spelled(FEMALE_CYRILLIC)).otherwise(spelled(MALE_CYRILLIC))).otherwise(latin)


def name_people(people: DataFrame, secret: str) -> DataFrame:
    """``people`` (kind, identity, given, surrogate, male, female) with ``given_new``: distinct given names for namesakes.

    A person's gender comes from any of their forms of address, otherwise it is drawn.
    """
    seed = F.xxhash64(F.lit(secret), "identity")
    order = Window.partitionBy("kind", "identity").orderBy(F.xxhash64(F.lit(secret), "given"), "given")
    female = F.col("female") | (~F.col("male") & (F.xxhash64(F.lit(secret), "identity", "given") % 2 == 0))
    named = people.filter(F.col("given") != "").withColumn("rank", F.row_number().over(order) - 1)
    named = named.withColumn("given_new", _given_surrogate(F.col("rank"), seed, female, F.col("identity").rlike(r"\p{IsCyrillic}"))).drop("rank")
    return named.unionByName(people.filter(F.col("given") == "").withColumn("given_new", F.lit("")))


def _rewrite(kind: Column, mention: Column, surrogate: Column, given: Column) -> Column:
    """The text that takes the place of one mention."""
    prefix = F.regexp_extract(mention, r"^\+\d{1,3}(?=\D)", 0)
    phone = F.concat(prefix, _like(F.substr(mention, F.char_length(prefix) + 1), F.substring_index(surrogate, "|", -1)))
    surname = _cased(F.substring_index(mention, " ", -1), surrogate)
    person = F.concat(F.substring_index(mention, " ", 1), F.lit(" "), F.when(given != "", F.concat(given, F.lit(" "))).otherwise(""), surname)
    return (
        F.when(kind == "phone", phone)
        .when(kind == "card", _like(mention, surrogate))
        .when(kind == "person", person)
        .when(kind == "address", surrogate)
        .otherwise(_cased(mention, surrogate))
    )


def _names(kind: Column, identity: Column, given: Column, surrogate: Column, given_new: Column) -> Column:
    """Each name of a person, in lower case, with the name that takes its place."""
    surname = F.array(F.struct(identity.alias("old"), surrogate.alias("new")))
    others = F.transform(F.split(given, " "), lambda w: F.struct(w.alias("old"), given_new.alias("new")))
    return F.when(kind == "person", F.when(given != "", F.concat(surname, others)).otherwise(surname))


def _without_names(gap: Column, names: Column) -> Column:
    """``(text, replaced)``: the text between mentions with the ``names`` (old, new) found in it replaced."""

    def piece(part: Column) -> Column:
        word = F.regexp_extract(part, rf"^{NAME}", 0)
        new = F.get(names["new"], (F.array_position(names["old"], F.lower(word)) - 1).cast("int"))
        text = F.concat(_cased(word, F.lower(new)), F.substr(part, F.char_length(word) + 1))
        return F.struct(F.coalesce(text, part).alias("text"), new.isNotNull().cast("int").alias("replaced"))

    return F.transform(F.split(gap, r"(?<![\p{L}'-])(?=\p{Lu})", -1), piece)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``entities`` (kind, identity, mentions) with a ``surrogate`` that no other entity of the corpus has or is.

    Candidates are checked against each other and against all real identities; whoever loses a
    clash draws again, until there are none.
    """
    rows = stored(entities.withColumn("attempt", F.lit(0)), "entities")
    real = rows.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
    settled = None
    for _ in range(ROUNDS):
        drawn = rows.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), secret))
        taken = real if settled is None else real.unionByName(settled.select("kind", "surrogate", F.lit(True).alias("real")))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("winner"))
        checked = drawn.join(first, ["kind", "surrogate"]).join(taken.distinct(), ["kind", "surrogate"], "left")
        free = F.col("real").isNull() & (F.col("identity") == F.col("winner"))
        checked = stored(checked.withColumn("free", free).select(*drawn.columns, "free"), "surrogates")
        done = checked.filter("free").drop("free")
        settled = done if settled is None else settled.unionByName(done)
        rows = checked.filter(~F.col("free")).select("kind", "identity", "mentions", (F.col("attempt") + 1).alias("attempt"))
        if rows.isEmpty():
            return settled
    raise ValueError("some personal data have too few possible surrogates of their format")


def replace_personal_data(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``replaced``: the number of mentions in it.

    Mail and network addresses, phone and card numbers, long hexadecimal secrets and names after a
    form of address are found, and those names wherever else they stand in the same text. Equal
    entities get equal surrogates in all documents, different ones different surrogates; people of one surname
    keep one surname and are told apart by their given names. ``secret`` is the key. A null text stays null.
    A column named ``replaced`` is overwritten; no other column matters.
    """
    docs = docs.drop("replaced")
    mentions = F.coalesce(F.regexp_extract_all(text_col, F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>"))
    rows = stored_rows(docs.select(F.struct(*docs.columns).alias("doc"), mentions.alias("found")), "mentions")
    mention = rows.select("_row", F.posexplode("found").alias("at", "mention")).withColumn("kind", _kind(F.col("mention")))
    mention = mention.withColumn("identity", _identity(F.col("kind"), F.col("mention"))).withColumn("given", _given(F.col("kind"), F.col("mention")))
    mention = mention.withColumn("person", F.concat_ws("\n", "kind", "identity", "given"))
    people = stored(
        mention.groupBy("person", "kind", "identity", "given").agg(
            F.count(F.lit(1)).alias("mentions"),
            F.bool_or(F.col("mention").rlike(rf"^(?:{MALE_TITLES})\b")).alias("male"),
            F.bool_or(F.col("mention").rlike(rf"^(?:{FEMALE_TITLES})\b")).alias("female"),
        ),
        "people",
    )
    surrogates = assign_surrogates(people.groupBy("kind", "identity").agg(F.sum("mentions").alias("mentions")), secret)
    named = name_people(people.join(surrogates.select("kind", "identity", "surrogate"), ["kind", "identity"]), secret)
    named = stored(named.select("person", "surrogate", "given_new", "mentions"), "people-surrogates")
    known = attach_group_values(mention, named, "person", "mentions")
    kind, given = F.col("kind"), F.col("given_new")
    rewritten = F.struct(
        "at",
        _rewrite(kind, F.col("mention"), F.col("surrogate"), given).alias("new"),
        _names(kind, F.col("identity"), F.col("given"), F.col("surrogate"), given).alias("names"),
    )
    replacements = known.groupBy("_row").agg(F.array_sort(F.collect_list(rewritten)).alias("news"))
    changed = rows.filter(F.size("found") > 0).join(replacements, "_row")
    changed = changed.withColumn("names", F.array_distinct(F.flatten(F.filter("news.names", lambda n: n.isNotNull()))))
    changed = changed.withColumn("gaps", F.split(F.col("doc")[text_col], ENTITY, -1))
    plain = F.transform("gaps", lambda gap: F.array(F.struct(gap.alias("text"), F.lit(0).alias("replaced"))))
    bare = F.transform("gaps", lambda gap: _without_names(gap, F.col("names")))
    changed = changed.withColumn("parts", F.when(F.size("names") > 0, bare).otherwise(plain))
    whole = F.transform("parts", lambda part, at: F.concat(F.array_join(part["text"], ""), F.coalesce(F.get("news.new", at), F.lit(""))))
    again = F.aggregate(F.flatten("parts"), F.lit(0), lambda total, part: total + part["replaced"])
    text = F.array_join(whole, "")
    columns = [(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns]
    rest = rows.filter(F.size("found") == 0).select("doc.*", F.lit(0).alias("replaced"))
    return changed.select(*columns, (F.size("news") + again).alias("replaced")).unionByName(rest)


def surrogate_key(spark: SparkSession) -> str:
    """The secret key in the setting ``tessera.surrogates.key``; if there is none, one is drawn for this session.

    With a key of their own, surrogates stay the same from one session to the next.
    """
    key = spark.conf.get("tessera.surrogates.key", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("tessera.surrogates.key", key)
    return key


def protected_documents(docs: DataFrame, secret: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    return replace_personal_data(docs.select("doc_id", "text"), secret)
