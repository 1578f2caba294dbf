"""Surrogates for personal data: keyed, of the same kind and format, the same for every mention.

Everything here is built-in column functions.  E-mail addresses, telephone,
card and account numbers, IP addresses and names behind a title are found by
pattern, and such names also where the same document has them without a title.
A keyed hash gives each distinct entity its replacement.  Before any
is used, replacements are checked against each other and against all real
entities; those that collide are drawn again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|госпожа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин|господин"
TITLE = rf"(?:{FEMALE}|{MALE}|Dr|Prof)"
PARTICLE = "(?:van|von|vom|der|den|de|del|della|di|da|do|dos|du|la|le|ter|ten|zu|zum|al|el|bin|ibn|bint|af|av|y)"
WORD = r"(?:\p{L}['’])?\p{Lu}[\p{L}\p{M}]+"
#: A word of a name with the initials and particles before it.
PART = rf"(?:\p{{Lu}}\. ?){{0,9}}+(?:{PARTICLE}[ -]){{0,9}}+(?!{TITLE}(?!\p{{L}})){WORD}"
#: Country calling codes have one, two or three digits.
COUNTRY = r"^(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Repeated groups are possessive: others take a stack frame for each repetition, too many in odd texts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,126}+",  # a host has 127 labels at most
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "phone": r"(?<![\w+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
             r"|(?:\+|00)[1-9](?:[ ./-]?[0-9]|[ ]?\([0-9]{1,4}\)){6,14})(?![0-9])",
    "number": r"(?<![\w-])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4}"
              r"|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7}|[0-9]{13,19})(?![\w-])",
    "name": rf"(?<!\w){TITLE}\.? {PART}(?:[ -]{PART}){{0,9}}+",  # more than ten words are no name
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A name's word that stands alone.
PLAIN = rf"(?<![\p{{L}}\p{{M}}0-9_]){WORD}"
CAPITALS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"]
LATIN = ["ba", "da", "fe", "ga", "ka", "li", "ma", "ne", "po", "ra", "si", "to", "va", "wi", "ze", "lo"]
CYRILLIC = ["ба", "да", "фе", "га", "ка", "ли", "ма", "не", "по", "ра", "си", "то", "ва", "ви", "зе", "ло"]


def untitled(mention: Column) -> Column:
    return F.regexp_replace(mention, r"^\p{L}+\.? ", "")


def entities(mention: Column) -> Column:
    """The entities in a mention, as kind and normal form: each word of a name, else the whole."""
    one = lambda kind, form: F.array(F.struct(F.lit(kind).alias("kind"), form.alias("form")))
    national = F.regexp_replace(F.regexp_replace(mention, COUNTRY, ""), "[^0-9]", "")
    gender = F.when(mention.rlike(f"^(?:{FEMALE})[. ]"), "female").when(mention.rlike(f"^(?:{MALE})[. ]"), "male").otherwise("person")
    words = F.regexp_extract_all(untitled(mention), F.lit(WORD), F.lit(0))
    return (F.when(mention.contains("@"), one("email", F.lower(mention)))
            .when(mention.rlike(f"^(?:{PATTERNS['ip']})$"), one("ip", mention))
            .when(mention.rlike(f"^(?:{PATTERNS['phone']})$"), one("phone", national))
            .when(mention.rlike(r"^\p{L}+\.? \p{L}"), F.transform(
                words,
                # only the first of several names tells the gender, so a family keeps one name
                lambda w, k: F.struct(F.when((k == 0) & (F.size(words) > 1), gender).otherwise("family").alias("kind"),
                                      F.lower(w).alias("form"))))
            .otherwise(one("number", F.lower(F.regexp_replace(mention, "[ -]", "")))))


def drawn(key: str, kind: Column, form: Column, draw: Column) -> Column:
    """The replacement of an entity's normal form, in the draw-th attempt."""
    random = F.sha2(F.concat_ws("|", F.lit(key), kind, form, draw), 512)
    at = lambda k, n: F.conv(F.substring(random, (k * 2) % 126 + 1, F.lit(2)), 16, 10).cast("int") % n
    letters = F.lit("abcdefghijklmnopqrstuvwxyz")
    last = F.when(kind == "email", F.length(form) - F.length(F.substring_index(form, ".", -1))).otherwise(F.length(form))
    alike = F.array_join(F.transform(F.split(form, ""), lambda c, k: F.when(
        (k < last) & c.between("0", "9"), at(k, 10).cast("string")).when(
        (k < last) & c.between("a", "z"), F.substring(letters, at(k, 26) + 1, F.lit(1))).otherwise(c)), "")
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (at(k, 254) + 1).cast("string")), ".")
    parts = F.when(form.rlike(r"\p{IsCyrillic}"), F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN)))
    # every further draw makes the name longer, so that free names never run out
    name = F.array_join(F.transform(F.sequence(F.lit(0), 2 + draw), lambda k: F.element_at(parts, at(k, 16) + 1)), "")
    cyrillic = form.rlike(r"\p{IsCyrillic}")
    ending = F.when(kind == "female", F.when(cyrillic, "на").otherwise("na")).when(
        kind == "male", F.when(cyrillic, "н").otherwise("n")).when(cyrillic, "в").otherwise("r")
    return F.when(kind == "ip", octets).when(kind.isin("email", "phone", "number"), alike).otherwise(F.concat(name, ending))


def assign(found: DataFrame, key: str) -> DataFrame:
    """One replacement for each distinct ``kind, form``: ``kind, form, surrogate``.

    No two entities of a kind get the same one, and none gets a real entity.
    """
    real = store_table(found.distinct(), "entities")
    taken, waiting, draw = [], real, 0
    while True:
        tried = waiting.withColumn("surrogate", drawn(key, F.col("kind"), F.col("form"), F.lit(draw)))
        used = reduce(DataFrame.unionByName, [t.select("kind", "surrogate") for t in taken],
                      real.select("kind", F.col("form").alias("surrogate")))
        first = tried.groupBy("kind", "surrogate").agg(F.min("form").alias("form")).join(
            used, ["kind", "surrogate"], "left_anti")
        taken.append(store_table(first, "surrogates"))
        waiting = store_table(waiting.join(taken[-1], ["kind", "form"], "left_anti"), "colliding")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, taken)
        draw += 1


def rendered(mention: Column, surrogates: Column, key: str) -> Column:
    """A mention with the letters and digits of its surrogates in its own format; initials change by the key."""
    stream = F.regexp_replace(F.array_join(surrogates, ""), r"[^\p{L}0-9]", "")
    signs = F.split(mention, "")
    count = F.length(F.regexp_replace(mention, r"[^\p{L}0-9]", ""))
    begin = F.struct(F.lit("").alias("out"), (F.length(stream) - count + 1).alias("at"))

    def step(state: Column, sign: Column) -> Column:
        new = F.when(state["at"] < 1, sign).otherwise(F.substring(stream, state["at"], F.lit(1)))
        new = F.when(sign == F.lower(sign), new).otherwise(F.upper(new))
        swap = sign.rlike(r"[\p{L}0-9]")
        return F.struct(F.concat(state["out"], F.when(swap, new).otherwise(sign)).alias("out"),
                        (state["at"] + swap.cast("int")).alias("at"))

    shift = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), surrogates), 256), 1, 6), 16, 10).cast("int") % 25 + 2
    others = F.concat(*(F.substring(F.lit(c + c), shift, F.lit(len(c))) for c in CAPITALS))
    name = F.array_join(F.flatten(F.transform(F.split(untitled(mention), WORD, -1), lambda gap, k: F.array(
        F.call_function("translate", gap, F.lit("".join(CAPITALS)), others),
        F.coalesce(F.initcap(F.get(surrogates, k)), F.lit(""))))), "")
    return (F.when(mention.rlike(r"^\p{L}+\.? \p{L}"), F.concat(
                F.substring_index(mention, " ", 1), F.lit(" "), name))
            .when(mention.rlike(f"^(?:{PATTERNS['ip']})$"), surrogates[0])
            .otherwise(F.aggregate(signs, begin, step, lambda s: s["out"])))


def without_names(gap: Column, forms: Column, surrogates: Column) -> Column:
    """Pieces ``text, replaced`` of a text between mentions, with surrogates for the names of the document."""
    piece = lambda text, replaced: F.struct(text.alias("text"), replaced.alias("replaced"))

    def swapped(before: Column, word: Column) -> Column:
        at = F.array_position(forms, F.lower(word))
        return F.array(piece(before, F.lit(False)), piece(
            F.when(at > 0, F.initcap(F.get(surrogates, (at - 1).cast("int")))).otherwise(F.coalesce(word, F.lit(""))),
            F.coalesce(at > 0, F.lit(False))))

    words = F.regexp_extract_all(gap, F.lit(PLAIN), F.lit(0))
    return F.when(F.size(forms) > 0, F.flatten(F.zip_with(F.split(gap, PLAIN, -1), words, swapped))).otherwise(
        F.array(piece(gap, F.lit(False))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced``: every text with surrogates for the personal data in it.

    The same key gives the same replacements.  Mentions that differ only in
    case or spacing are one entity.  Null texts stay null; repeated rows and
    null doc_ids stay; other columns are ignored.  Only texts with a mention
    are shuffled.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(ANY), F.lit(False)).alias("marked"))
    clean = rows.where(~F.col("marked")).select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced"))
    marked = store_table(rows.where("marked").select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("mentions"),
        F.monotonically_increasing_id().alias("row")), "texts-with-personal-data")

    mentions = marked.select("row", F.posexplode("mentions").alias("at", "mention"))
    parts = mentions.select("mention").distinct().select("mention", F.posexplode(entities(F.col("mention"))).alias("k", "e"))
    parts = parts.select("mention", "k", "e.kind", "e.form")
    new = parts.join(assign(parts.select("kind", "form"), key), ["kind", "form"]).groupBy("mention").agg(
        F.sort_array(F.collect_list(F.struct("k", "kind", "form", "surrogate"))).alias("parts"))
    names = F.transform(F.filter("parts", lambda p: p["kind"].isin("family", "female", "male", "person")),
                        lambda p: F.struct(p["kind"].alias("kind"), p["form"].alias("form"), p["surrogate"].alias("surrogate")))
    new = new.select("mention", rendered(F.col("mention"), F.col("parts.surrogate"), key).alias("new"), names.alias("names"))
    by_row = mentions.join(new, "mention").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "new")))["new"].alias("new"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names")).select(
        "row", "new", F.col("names.form").alias("forms"), F.col("names.surrogate").alias("surrogates"))
    piece = lambda k: F.struct(F.coalesce(F.get("new", k), F.lit("")).alias("text"), (k < F.size("new")).alias("replaced"))
    pieces = F.flatten(F.transform(F.split("text", ANY, -1), lambda gap, k: F.concat(
        without_names(gap, F.col("forms"), F.col("surrogates")), F.array(piece(k)))))
    replaced = marked.join(by_row, "row").select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.array_join("pieces.text", "").alias("text"),
        F.size(F.filter("pieces", lambda p: p["replaced"])).cast("long").alias("n_replaced"))
    return clean.unionByName(replaced)
