"""Personal data replaced by surrogates that keep type, format, script and gender.

Each detected value gets a replacement drawn from a keyed digest, so the same
value reads the same wherever it occurs and nobody without the key can undo it.
A table of all distinct values makes sure that two values never share a
surrogate and that no surrogate is another person's real value. Formats with
too few surrogates for their values get longer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import read_table, saved

MALE = "Mr|Sir|Herr|Monsieur|Señor|Don|г-н"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Doña|г-жа"

#: What may stand between two digits of an international number.
GAP = r"[ .()/-]{0,3}"
#: Phone numbers: groups of three and four digits; +1, +33 and +34 with the length they have there, so that a number
#: after them is left alone; other international ones; national ones with groups of two digits or an undivided end.
PHONES = (r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d-])",
          rf"(?:\+|00 ?)(?:1(?:{GAP}\d){{10}}|3[34](?:{GAP}\(0\))?(?:{GAP}\d){{9}})(?!\d)",
          rf"(?:\+|00 ?(?=4[49]))\d(?:{GAP}\d){{7,14}}(?!\d)",
          r"(?:0\d(?:[ .-]\d\d){4}|0\d{2,4}(?:[ ./-]\d\d){3,4}|[6-9](?:\d\d[ .-]\d\d|\d[ .-]\d{3})(?:[ .-]\d\d){2})(?![.-]?\d)",
          r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3} ?[ /-] ?)\d{6,8}(?![.-]?\d)")
#: The country code of an international number.
COUNTRY = r"^(?:\+|00 ?)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Kinds in order of precedence. Look-behinds let a match start only where a run of its characters starts,
#: which keeps the search linear on very long words.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,128}+(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d)",
    "phone": rf"(?<![\p{{L}}\d+])(?:{'|'.join(PHONES)})",
    "account": r"(?<![\p{L}\d])(?:[A-Z]{2})?\d(?:[ -]?\d){12,21}(?!\d)",
    "insurance": r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\p{{L}})(?:{MALE}|{FEMALE})\.? \p{{Lu}}[\p{{L}}'-]++(?: \p{{Lu}}[\p{{L}}'-]++)?",
}
ANY = "|".join(KINDS.values())
#: Every value holds one of these: a quick test that spares most texts the full search.
HINT = rf"[@\d]|(?=[{''.join(sorted({x[0] for x in f'{MALE}|{FEMALE}'.split('|')}))}])(?:{MALE}|{FEMALE})\.? \p{{Lu}}"

SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he jo ka ke la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa se so ta te to va ve vo",
    "cyrillic": "ба бе бо ва ве во га го да де до жа ка ке ла ле ли ло ма ме ми мо на не ни но па пе ра ре ри ро са се со та те то ша ше шо",
}
#: Endings of family names, male and female given names.
ENDINGS = {"latin": ("son", "n", "ra"), "cyrillic": ("ко", "н", "на")}
#: Draws that keep a value's exact format; each later one adds a character or syllable, so there is always room.
EXACT = 4
ALPHABETS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "hex": "abcdef"}


def kind_of(value: Column) -> Column:
    return F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in KINDS.items()], F.lit("account"))


def identity(kind: Column, value: Column) -> Column:
    """What makes two spellings the same value: the digits of a number, else the lower-cased text.

    A phone number counts without country code and the zero dialled inside the country.
    """
    digits = F.regexp_replace(value, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, COUNTRY, ""), r"\D", ""), "^0", "")
    return F.when(kind == "phone", national).when(kind.isin("account", "insurance"), digits).otherwise(F.lower(value))


def surrogate(kind: Column, value: Column, who: Column, attempt: Column, key: str) -> Column:
    """The replacement of ``value``; another ``attempt`` draws another one, from ``EXACT`` on a longer one.

    The numbers of a longer IP address may have any length instead.
    """
    wide = F.greatest(attempt - (EXACT - 1), F.lit(0))
    draw = lambda *more: F.sha2(F.concat_ws(":", F.lit(key), kind, attempt.cast("string"), *more), 512)
    code = lambda digest, i: F.conv(F.substring(digest, (i * 2) % 126 + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda letters, n: F.substring(F.lit(letters), n % len(letters) + 1, F.lit(1))
    at = F.sequence(F.lit(1), F.length(value))
    digest = draw(who)

    def more(signs: str) -> Column:
        """As many of 16 ``signs`` as the surrogate is longer than the value."""
        drawn = F.translate(draw(who, F.lit("more")), "0123456789abcdef", signs)
        return F.when(wide > 0, F.substring(drawn, F.lit(1), wide)).otherwise("")

    def letter(i: Column) -> Column:
        old = F.substring(value, i, F.lit(1))
        new = F.when(old.rlike(r"\d"), (code(digest, i) % 10).cast("string")) \
            .when(kind == "secret", pick(ALPHABETS["hex"], code(digest, i))) \
            .when(old.rlike(r"\p{IsCyrillic}"), pick(ALPHABETS["cyrillic"], code(digest, i))) \
            .when(old.rlike(r"\p{L}"), pick(ALPHABETS["latin"], code(digest, i))).otherwise(old)
        kept = (kind == "email") & (i > F.length(value) - F.length(F.substring_index(value, ".", -1)))
        return F.when(kept, old).when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    def digit(i: Column) -> Column:
        old = F.substring(value, i, F.lit(1))
        from_right = F.length(F.regexp_replace(F.substring(value, i, F.length(value)), r"\D", ""))
        kept, n = ~old.rlike(r"\d") | (from_right > F.length(who)), code(digest, from_right)
        return F.when(kept, old).when((kind == "phone") & (from_right == F.length(who)), (1 + n % 9).cast("string")).otherwise((n % 10).cast("string"))

    def octet(part: Column, i: Column) -> Column:
        n = code(digest, i)
        return F.when(wide > 0, n).when(F.length(part) == 3, 100 + n % 156).when(F.length(part) == 2, 10 + n % 90).otherwise(1 + n % 9).cast("string")

    words = F.split(value, " ")

    def named(word: Column, i: Column) -> Column:
        family = i == F.size(words) - 1
        female = value.rlike(f"^(?:{FEMALE})\\b")
        own = draw(F.lower(word), F.when(family, "family").when(female, "female").otherwise("male"))

        def built(script: str) -> Column:
            parts = F.array(*[F.lit(x) for x in SYLLABLES[script].split()])
            last, male, other = (F.lit(x) for x in ENDINGS[script])
            ending = F.when(family, last).when(female, other).otherwise(male)
            drawn = F.transform(F.sequence(F.lit(0), wide + 2), lambda k: F.get(parts, code(own, k) % len(SYLLABLES[script].split())))
            return F.initcap(F.concat(F.array_join(drawn, ""), ending))

        return F.when(i == 0, word).when(word.rlike(r"\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))

    longer = F.when(kind == "secret", more("0123456789abcdef")) \
        .when(value.rlike(r"^\p{IsCyrillic}"), more(ALPHABETS["cyrillic"][:16])).otherwise(more(ALPHABETS["latin"][:16]))
    return F.when(kind == "ip", F.array_join(F.transform(F.split(value, r"\."), octet), ".")) \
        .when(kind.isin("phone", "account", "insurance"), F.concat(F.array_join(F.transform(at, digit), ""), more("0123456789012345"))) \
        .when(kind == "name", F.array_join(F.transform(words, named), " ")) \
        .otherwise(F.concat(longer, F.array_join(F.transform(at, letter), "")))


def attempts(values: DataFrame, key: str) -> DataFrame:
    """(kind, who, attempt) such that surrogates differ from each other and from all real values."""
    rows = saved(values.groupBy("kind", "who").agg(F.min("value").alias("value")).withColumn("attempt", F.lit(0)), "values")
    real = rows.select("kind", F.col("who").alias("drawn"), F.lit(True).alias("taken"))
    while True:
        new = rows.withColumn("new", surrogate(F.col("kind"), F.col("value"), F.col("who"), F.col("attempt"), key)) \
            .withColumn("drawn", identity(F.col("kind"), F.col("new"))).join(real, ["kind", "drawn"], "left")
        first = F.row_number().over(Window.partitionBy("kind", "drawn").orderBy("attempt", "who"))
        checked = saved(new.withColumn("again", F.col("taken").isNotNull() | (first > 1))
                        .select("kind", "who", "value", "attempt", "again"), "values")
        if checked.where("again").isEmpty():
            return rows.select("kind", "who", "attempt")
        rows = checked.withColumn("attempt", F.col("attempt") + F.col("again").cast("int")).drop("again")


def replace_personal(docs: DataFrame, key: str = "surrogates") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``_replaced``, the number of replacements.

    Null and empty texts stay as they are, like all other columns. Only rows
    with a detected value are shuffled. Values are matched to texts through the
    text's digest, so rows without id and repeated rows are treated alike.
    """
    text, value = F.col("text"), F.col("value")
    hit = F.coalesce(F.when(text.rlike(HINT), text.rlike(ANY)), F.lit(False))
    rest = docs.where(~hit).withColumn("_replaced", F.lit(0).cast("long"))
    touched = saved(docs.where(hit).withColumn("_digest", F.sha2(text.cast("binary"), 256)), "touched")
    found = touched.select("_digest", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))).alias("value")) \
        .distinct().withColumn("kind", kind_of(value)).withColumn("who", identity(F.col("kind"), value))
    found = saved(found, "found")
    new = surrogate(F.col("kind"), value, F.col("who"), F.col("attempt"), key)
    maps = found.join(attempts(found, key), ["kind", "who"]).select("_digest", F.struct("value", new).alias("pair")) \
        .groupBy("_digest").agg(F.map_from_entries(F.collect_list("pair")).alias("_map"))
    maps = saved(maps, "maps")
    between, values = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = F.array_join(F.zip_with(between, F.transform(values, lambda v: F.col("_map")[v]),
                                     lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    done = touched.join(maps, "_digest").withColumn("_replaced", F.size(values).cast("long")).withColumn("text", joined)
    return done.select(rest.columns).union(rest)


def hide_personal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_personal(docs).select("doc_id", "text", F.col("_replaced").alias("n_replaced"))


def without_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their own columns and personal data replaced; ``n_chars`` follows the new text."""
    done = replace_personal(docs)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.when(F.col("_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return done.select(docs.columns)
