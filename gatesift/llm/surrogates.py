"""Replaces personal data and secrets by surrogates.

Each detected value gives way to an invented one of the same type and format:
an address for an address, a valid card number for a card number, a woman's
name in the same script for a woman's name.  Surrogates come from a keyed
hash, so the same value gets the same surrogate in every document, and only
the key's holder can repeat the assignment.  Values whose surrogates clash
with each other or with a real value draw again until all are distinct.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesift.llm.columns import read_documents, whole_text
from gatesift.session import cut_lineage

MALE = "Mr|Herr|Señor|Sr|Monsieur|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|госпожа"

#: One class for the whole domain: a repeated group would take stack space for each of its labels.
EMAIL = r"[\p{L}\p{N}_.%+\-]{1,64}+@(?!\.)[\p{L}\p{N}.\-]*\.\p{L}{2,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
CARD = r"(?<![\d\-])\d(?:[ \-]?\d){12,18}(?![\d\-])"
PHONE = r"(?<![\d\w])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\)[ .\-]?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?!\d)|(?<![\w])\+\d{1,3}(?:[ .\-]?\d{2,4}){3,4}(?!\d)"
ACCESS_KEY = r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
#: The key word may end a longer name (DB_PASSWORD, access_token) and stand in quotes.
SECRET = r"""(?<=[=:\s"'])(?<=(?i:password|passwd|pwd|token|secret|api_key)["']?\s{0,2}[=:]\s{0,2}["']?)[^\s"']{8,}"""
#: A name follows a form of address, with at most one other name between.
NAME = rf"\p{{Lu}}(?<=\b(?:{MALE}|{FEMALE})\.?\s(?:\p{{Lu}}\p{{Ll}}{{1,30}}\s)?\p{{Lu}})\p{{Ll}}+"
PRIVATE = "|".join(f"(?:{p})" for p in (EMAIL, ADDRESS, CARD, PHONE, ACCESS_KEY, SECRET, NAME))
#: Quick to test; texts without it have no private data.
HINT = rf"@|\d[\d .()\-]{{6}}|AKIA|ASIA|[=:]|\b(?:{MALE}|{FEMALE})\b"

GIVEN_NAMES = {
    ("male", "latin"): "Adam Bruno Carl David Erik Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul",
    ("female", "latin"): "Anna Berta Clara Diana Emma Flora Greta Helena Ida Julia Klara Laura Maria Nora Olga Paula",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Тимур",
    ("female", "cyrillic"): "Алла Белла Вера Галина Дарья Ева Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Тамара",
}
#: One syllable for each hexadecimal digit.
SYLLABLES = {
    "latin": "bar den fol gin har kel lin mar nor pel ran sel tor van wes zim",
    "cyrillic": "бар вол гор дан жел зим кол лен мар нов пет ран сол тар фом чер",
}


def _luhn_sum(digits: Column) -> Column:
    """Sum of digits with every second one doubled, counted from the right."""
    backwards = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    weighted = F.transform(
        backwards,
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + d)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def private_values(text: Column) -> Column:
    """The matches of ``PRIVATE`` in order: ``value``, its ``kind`` and ``canon``, the form all its spellings share.

    ``kind`` is null for a long number that fails the check digit of card numbers.
    """
    around = F.split(text, PRIVATE, -1)
    values = F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0))

    def describe(value: Column, i: Column) -> Column:
        before, after = F.get(around, i), F.get(around, i + 1)
        digits = _digits(value)
        is_name = F.regexp_like(value, F.lit(r"^\p{Lu}\p{Ll}+$"))
        kind = (
            F.when(F.contains(value, F.lit("@")), "email")
            .when(F.regexp_like(value, F.lit(f"^(?:{ADDRESS})$")), "address")
            .when(F.regexp_like(value, F.lit(r"^\d[\d \-]{12,}$")) & (F.length(digits) >= 13), F.when(_luhn_sum(digits) % 10 == 0, "card"))
            .when(F.regexp_like(value, F.lit(r"^[+(\d][\d .()\-]+$")), "phone")
            .when(is_name & (after == " ") & F.regexp_like(before, F.lit(rf"\b(?:{MALE})\.?\s$")), "male")
            .when(is_name & (after == " ") & F.regexp_like(before, F.lit(rf"\b(?:{FEMALE})\.?\s$")), "female")
            .when(is_name, "surname")
            .otherwise("secret")
        )
        canon = (
            F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind == "card", digits)
            .when(kind.isin("email", "male", "female", "surname"), F.lower(value)).otherwise(value)
        )
        return F.struct(value.alias("value"), kind.alias("kind"), canon.alias("canon"))

    return F.transform(values, describe)


def _draw(key: str) -> Column:
    """A surrogate for ``canon`` of type ``kind``; another one for each ``attempt``."""
    canon, kind, attempt = F.col("canon"), F.col("kind"), F.col("attempt")
    bits = F.sha2(F.concat_ws("|", F.lit(key), kind, canon, attempt.cast("string")), 256)
    many = F.repeat(bits, (F.length(canon) / 64 + 1).cast("int"))
    numbers = F.translate(many, "abcdef", "234567")
    letters = F.translate(many, "0123456789abcdef", "bcdfghklmnprstvz")

    def alike(value: Column) -> Column:
        def drawn(signs: Column) -> Column:
            return F.split(F.substr(signs, F.lit(1), F.length(value)), "")

        def one(c: Column, new: Column) -> Column:
            return (
                F.when(c.rlike("^[0-9]$"), new["digit"])
                .when(c.rlike(r"^\p{Lu}$"), F.upper(new["letter"])).when(c.rlike(r"^\p{L}$"), new["letter"]).otherwise(c)
            )

        # Arguments of zip_with are computed once, not for each character.
        new = F.zip_with(drawn(letters), drawn(numbers), lambda a, b: F.struct(a.alias("letter"), b.alias("digit")))
        return F.array_join(F.zip_with(F.split(value, ""), new, one), "")

    octet = [F.pmod(F.conv(F.substring(bits, 1 + 4 * i, 4), 16, 10).cast("int"), F.lit(223)) + 1 for i in range(4)]
    phone = F.substr(numbers, F.lit(1), F.length(canon))
    for place in (1, 4):  # area and exchange codes don't start with 0 or 1
        phone = F.overlay(phone, F.translate(F.substring(phone, place, 1), "01", "23"), F.lit(place))
    body = F.concat(F.substring(canon, 1, 1), F.substr(numbers, F.lit(1), F.length(canon) - 2))
    card = F.concat(body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    cyrillic = canon.rlike(r"\p{IsCyrillic}")

    def pick(words: str, n: Column, glue: str) -> Column:
        table = F.array(*[F.lit(w.lower()) for w in words.split()])
        chosen = F.transform(F.sequence(F.lit(1), n), lambda i: F.get(table, F.conv(F.substr(bits, i, F.lit(1)), 16, 10).cast("int")))
        return F.array_join(chosen, glue)

    # Drawing again makes names longer, so there are always enough of them.
    def given(gender: str) -> Column:
        parts = F.least(F.lit(1) + F.floor(attempt / 2), F.lit(64)).cast("int")
        return F.when(cyrillic, pick(GIVEN_NAMES[gender, "cyrillic"], parts, "-")).otherwise(pick(GIVEN_NAMES[gender, "latin"], parts, "-"))

    syllables = F.least(F.lit(3) + F.floor(attempt / 2), F.lit(64)).cast("int")
    ending = F.regexp_extract(canon, r"\.[^.]*$", 0)
    hexadecimal = canon.rlike("^[0-9a-f]+$")
    return (
        F.when(kind == "email", F.concat(alike(F.substr(canon, F.lit(1), F.length(canon) - F.length(ending))), ending))
        .when(kind == "address", F.concat_ws(".", *octet)).when(kind == "phone", phone).when(kind == "card", card)
        .when(kind == "male", given("male")).when(kind == "female", given("female"))
        .when(kind == "surname", F.when(cyrillic, pick(SYLLABLES["cyrillic"], syllables, "")).otherwise(pick(SYLLABLES["latin"], syllables, "")))
        .when(hexadecimal, F.substr(many, F.lit(1), F.length(canon)))
        .otherwise(F.concat(F.regexp_extract(canon, "^(?:AKIA|ASIA)?", 0), alike(F.regexp_replace(canon, "^(?:AKIA|ASIA)", ""))))
    )


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct (``kind``, ``canon``), none of them a real value."""
    real = cut_lineage(values.select("kind", "canon").distinct())
    done = None
    waiting = real.withColumn("attempt", F.lit(0))
    while True:
        drawn = cut_lineage(waiting.withColumn("surrogate", _draw(key)))
        taken = real.select("kind", F.col("canon").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("canon").alias("canon"))
        free = cut_lineage(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "canon", "surrogate"))
        done = free if done is None else done.unionByName(free)
        waiting = drawn.join(free, ["kind", "canon"], "left_anti").select("kind", "canon", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return done


def _in_format(value: Column, kind: Column, surrogate: Column) -> Column:
    """Writes the surrogate as the value was written: same separators, same capitals."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    shift = F.length(_digits(value)) - F.length(surrogate)  # a country code stays

    def next_char(done: Column, c: Column) -> Column:
        digit = c.rlike("^[0-9]$")
        own = F.when(digit & (done["used"] >= shift), F.substr(surrogate, done["used"] - shift + 1, F.lit(1))).otherwise(c)
        return F.struct(F.concat(done["text"], own).alias("text"), (done["used"] + digit.cast("int")).alias("used"))

    numbers = F.aggregate(F.split(value, ""), start, next_char)["text"]
    letters = F.array_join(
        F.zip_with(
            F.split(surrogate, ""), F.split(value, ""),
            lambda c, old: F.when(F.coalesce(old, F.lit("")).rlike(r"^\p{Lu}$"), F.upper(c)).otherwise(c),
        ), ""
    )
    return (
        F.when(kind.isin("phone", "card"), numbers).when(kind == "email", letters)
        .when(kind.isin("male", "female", "surname"), F.translate(F.initcap(F.translate(surrogate, "-", " ")), " ", "-"))
        .otherwise(surrogate)
    )


def _with_mentions(parts: DataFrame) -> DataFrame:
    """Replaces the detected ``names`` where they stand alone in ``around``, and adds ``n_mentions``.

    A name left beside its surrogate would give it away.  If a name has two
    surrogates in a text (as a given name and as a surname), the first one is taken.
    """
    known = F.transform("names", lambda c: c["name"])
    whole_word = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?:"), F.array_join(known, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    parts = parts.withColumn("whole_word", F.when(F.size("names") > 0, whole_word)).withColumn("known", known)

    def replaced(piece: Column) -> Column:
        found = F.regexp_extract_all(piece, F.col("whole_word"), F.lit(0))
        new = F.transform(found, lambda name: F.get("names", (F.array_position(F.col("known"), name) - 1).cast("int"))["new"])
        glued = F.zip_with(F.split(piece, F.col("whole_word"), -1), new, lambda before, name: F.concat(before, F.coalesce(name, F.lit(""))))
        return F.array_join(glued, "")

    def counted(total: Column, piece: Column) -> Column:
        return total + F.size(F.regexp_extract_all(piece, F.col("whole_word"), F.lit(0)))

    named = F.col("whole_word").isNotNull()
    return parts.withColumn("n_mentions", F.when(named, F.aggregate("around", F.lit(0), counted)).otherwise(0)).withColumn(
        "around", F.when(named, F.transform("around", replaced)).otherwise(F.col("around"))
    )


def replace_private_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replaces e-mail and network addresses, phone and card numbers, keys, passwords and names after a form of address.

    Returns the columns of ``docs`` with the text changed, and ``n_replaced``.
    The same value, however it is written, has the same surrogate everywhere.
    A name found once in a text is replaced wherever else it stands in it as a whole word.

    A null text stays null.  Long numbers without a valid check digit stay.
    An empty table gives an empty result.  An empty ``key`` is an error, as anyone could repeat the assignment.
    """
    if not key:
        raise ValueError("surrogates need a key")
    columns = [c for c in docs.columns if c != "n_replaced"]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(text).cast("string").alias("text"))
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    plain = packed.filter(~hinted).select("row", "text", F.lit(0).alias("n_replaced"))

    marked = packed.filter(hinted).withColumn("digest", F.md5("text"))
    values = cut_lineage(
        marked.select("digest", F.posexplode(private_values(F.col("text"))).alias("place", "found"))
        .select("digest", "place", "found.*").filter(F.col("kind").isNotNull())
    )
    named = values.join(surrogate_table(values, key), ["kind", "canon"]).select(
        "digest",
        F.struct(
            F.col("place"), _in_format(F.col("value"), F.col("kind"), F.col("surrogate")).alias("new"),
            F.when(F.col("kind").isin("male", "female", "surname"), F.col("value")).alias("name"),
        ).alias("change"),
    )
    changes = named.groupBy("digest").agg(F.collect_set("change").alias("changes"))  # once per distinct text
    joined = marked.join(changes, "digest", "left")
    by_place = F.map_from_entries(F.transform("changes", lambda c: F.struct(c["place"], c["new"])))
    names = F.array_sort(F.filter("changes", lambda c: c["name"].isNotNull()))
    around, matches = F.split("text", PRIVATE, -1), F.regexp_extract_all(F.col("text"), F.lit(PRIVATE), F.lit(0))
    parts = joined.select("row", "text", "changes", by_place.alias("new"), names.alias("names"), around.alias("around"), matches.alias("matches"))
    parts = _with_mentions(parts)
    rebuilt = F.array_join(
        F.zip_with(
            "around", F.transform("matches", lambda value, i: F.coalesce(F.element_at("new", i), value)),
            lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))),
        ), ""
    )
    changed = parts.select(
        "row", F.when(F.col("changes").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        (F.greatest(F.coalesce(F.size("changes"), F.lit(0)), F.lit(0)) + F.col("n_mentions")).alias("n_replaced"),
    )
    result = plain.unionByName(changed)
    return result.select(*[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns], "n_replaced")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` with personal data and secrets replaced.

    The setting ``spark.gatesift.surrogateKey`` gives the same surrogates in every run;
    without it, each run draws a key that nobody keeps.
    """
    key = spark.conf.get("spark.gatesift.surrogateKey", None) or secrets.token_hex(32)
    return replace_private_data(read_documents(spark, folder).select("doc_id", "text"), key)
