"""Personal data replaced by keyed surrogates of the same type.

Emails, phone numbers, IP addresses, card and account numbers and titled names
are found in whole texts.  Each is replaced by a made-up value of its type that
depends only on the value and a secret key, so the same person keeps the same
surrogate everywhere, however a number is grouped or a title is written.
Digits stay digits in the same layout, capitals stay capitals, and names keep
their title's gender and their script (Latin, Cyrillic, Greek or Armenian).
Given names and surnames have surrogates of their own, so "Mr. John Smith" and
"Mrs. Smith" still share a surname.  A name without a title isn't found.

Two values never share a surrogate, and no surrogate is a value that occurs in
the texts: all values are gathered, clashing surrogates are drawn again until
none is left, and only those redrawn are looked up when texts are rewritten.
Names grow with each draw, so there are always enough of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Госпожа", "г-жа", "Κυρία"),
    "m": ("Mr", "Mister", "Herr", "Monsieur", "Sr", "Señor", "Господин", "г-н", "Κύριος"),
}
# Made-up names are syllables, of given names with an ending for the gender.
_SYLLABLES = {
    "Latin": ("ba", "do", "fe", "gi", "ka", "lo", "me", "ni", "pa", "ro", "se", "ti", "va", "wo", "zu", "he"),
    "Cyrillic": ("ба", "до", "фе", "ги", "ка", "ло", "ме", "ни", "па", "ро", "се", "ти", "ва", "во", "зу", "хе"),
    "Greek": ("βα", "δο", "φε", "γι", "κα", "λο", "με", "νι", "πα", "ρο", "σε", "τι", "θα", "ξο", "ζυ", "χε"),
    "Armenian": ("բա", "դո", "ֆե", "գի", "կա", "լո", "մե", "նի", "պա", "րո", "սե", "տի", "վա", "շո", "զի", "հե"),
}
_ENDINGS = {
    "Latin": {"f": ("lina", "rella", "netta", "rissa"), "m": ("nus", "bard", "dolf", "rwin")},
    "Cyrillic": {"f": ("лина", "мила", "нетта", "рина"), "m": ("слав", "мир", "дольф", "нтин")},
    "Greek": {"f": ("λινα", "δωρα", "νεττα", "ρινη"), "m": ("δωρος", "κλης", "νικος", "στος")},
    "Armenian": {"f": ("նուշ", "լինա", "մինե", "րուհի"), "m": ("րամ", "գեն", "տակ", "վարդ")},
}

_COUNTRY = r"^\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_NAME = r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?"
_GAP = r"(?:[ ./-]|\)[ .-]?|[ .-]?\()?"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "account": r"(?<!\w)[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "phone": rf"(?<![\w+])\+(?:1(?:{_GAP}\d){{10}}|\d(?:{_GAP}\d){{6,14}})(?!\w)|"
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\w)",
    "name_f": rf"(?<!\p{{L}})(?:{'|'.join(_TITLES['f'])})\.? {_NAME}",
    "name_m": rf"(?<!\p{{L}})(?:{'|'.join(_TITLES['m'])})\.? {_NAME}",
}
_ANY = "|".join(PATTERNS.values())
_MARK, _NUL = "\x00\x01", "\x00\x02"
_NAME_PART = "^(?:given [fm]|family) "
MAX_REDRAWS = 64
VALUES_TO_BROADCAST = 100_000


def _may_hold(text: Column) -> Column:
    """False only for texts without personal data; far cheaper than the full search."""
    titles = "|".join(t for titles in _TITLES.values() for t in titles)
    return text.rlike("[@0-9]") | text.rlike(rf"(?:{titles})\.? \p{{Lu}}")


def _pieces(text: Column) -> Column:
    """The text cut around each find: every second element is personal data.

    A NUL of the text becomes ``_NUL``, so that no text can hold the mark.
    """
    text = F.replace(text, F.lit("\x00"), F.lit(_NUL))
    cut = F.split(F.regexp_replace(text, F.lit(f"({_ANY})"), F.lit(f"{_MARK}$1{_MARK}")), _MARK)
    return F.when(_may_hold(text), cut).otherwise(F.array(text))


def _kind(value: Column) -> Column:
    kind = F.lit("card")
    for name in ("phone", "ip", "account", "email"):
        kind = F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return F.when(value.rlike(_NAME_PART), "name").otherwise(kind)


def _same(value: Column) -> Column:
    """What makes two written forms one value.

    Of emails, the letters in lower case; of account numbers, all but blanks;
    of phone and card numbers, the digits and a leading plus.
    """
    return (
        F.when(value.contains("@"), F.lower(value))
        .when(value.rlike(_NAME_PART), value)
        .when(value.rlike("^[A-Z]"), F.replace(value, F.lit(" "), F.lit("")))
        .when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), value)
        .otherwise(F.regexp_replace(value, "[^+0-9]", ""))
    )


def _titled(value: Column) -> Column:
    return value.rlike(rf"^(?:{'|'.join(t for titles in _TITLES.values() for t in titles)})\.? ")


def _name_parts(value: Column) -> Column:
    """Of a titled name, ``given f eva`` or ``given m john`` if it has two words, and ``family smith``."""
    words = F.slice(F.split(F.lower(value), " "), 2, 2)
    sex = F.when(value.rlike(rf"^(?:{'|'.join(_TITLES['f'])})\.? "), "given f ").otherwise("given m ")
    return F.transform(words, lambda word, i: F.concat(F.when(i < F.size(words) - 1, sex).otherwise("family "), word))


def _values(found: Column) -> Column:
    """The (same, value) that need a surrogate for one find: of names, each part."""
    pair = lambda same, value: F.struct(same.alias("same"), value.alias("value"))
    return F.when(_titled(found), F.transform(_name_parts(found), lambda part: pair(part, part))).otherwise(F.array(pair(_same(found), found)))


def _nibbles(*parts: Column) -> Column:
    """128 numbers from 0 to 15 that depend on all parts."""
    text = F.concat_ws("\x1f", *parts)
    digits = F.split(F.concat(F.sha2(text, 256), F.sha2(F.concat(text, F.lit("\x1f")), 256)), "")
    return F.transform(digits, lambda d: F.instr(F.lit("0123456789abcdef"), d) - 1)


def _shaped(value: Column, noise: Column) -> Column:
    """Each digit and letter replaced by another of its kind; the rest of the layout stays."""

    def other(c: Column, i: Column) -> Column:
        n = 16 * F.get(noise, (2 * i) % 128) + F.get(noise, (2 * i + 1) % 128)
        pick = lambda letters: F.substring(F.lit(letters), n % len(letters) + 1, F.lit(1))
        return (
            F.when(c.rlike("[0-9]"), pick("0123456789"))
            .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
            .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _renumbered(value: Column, noise: Column, kept: Column) -> Column:
    """All digits but the first ``kept`` replaced, by their place among the digits, so alike in every layout."""

    def other(part: Column, i: Column) -> Column:
        n = 16 * F.get(noise, (2 * i) % 128) + F.get(noise, (2 * i + 1) % 128)
        digit = F.substring(F.lit("0123456789"), n % 10 + 1, F.lit(1))
        return F.when((i >= kept) & part.rlike("[0-9]$"), F.concat(F.substring(part, F.lit(1), F.length(part) - 1), digit)).otherwise(part)

    return F.array_join(F.transform(F.split(value, "(?<=[0-9])"), other), "")


def surrogate(value: Column, key: str, redraw: Column) -> Column:
    """A made-up value of the same type, from the value, the key and how often it was drawn again.

    The value's type and noise stand in an array of one element, so that Spark
    works them out once per value and not at each use.
    """
    known = F.struct(_kind(value).alias("kind"), _nibbles(F.lit(key), _same(value), redraw.cast("string")).alias("noise"))
    return F.get(F.transform(F.array(known), lambda k: _made_up(value, k["kind"], k["noise"], redraw)), 0)


def _made_up_part(part: Column, noise: Column, redraw: Column) -> Column:
    """Another part of a name of the same kind and script; a syllable longer after each draw."""
    by_script = lambda of: F.coalesce(*(F.when(part.rlike(rf"\p{{Is{script}}}$"), of(script)) for script in ("Cyrillic", "Greek", "Armenian")), of("Latin"))
    listed = lambda words: F.array(*map(F.lit, words))
    syllables = by_script(lambda script: listed(_SYLLABLES[script]))
    ending = lambda sex: F.get(by_script(lambda script: listed(_ENDINGS[script][sex])), F.get(noise, F.lit(127)) % 4)
    word = lambda n: F.array_join(F.transform(F.slice(noise, F.lit(1), redraw + n), lambda i: F.get(syllables, i)), "")
    return (
        F.when(part.startswith("given f"), F.concat(F.lit("given f "), word(2), ending("f")))
        .when(part.startswith("given m"), F.concat(F.lit("given m "), word(2), ending("m")))
        .otherwise(F.concat(F.lit("family "), word(5)))
    )


def _made_up(value: Column, kind: Column, noise: Column, redraw: Column) -> Column:
    at = lambda i: F.get(noise, F.lit(i))

    host = F.concat(F.lit("mail"), F.array_join(F.slice(noise, 40, 4), ""), F.lit(".example.net"))
    email = F.concat(_shaped(F.lower(F.substring_index(value, "@", 1)), noise), F.lit("."), F.array_join(F.slice(noise, 30, 6), ""), F.lit("@"), host)
    email = F.when(value == F.upper(value), F.upper(email)).otherwise(email)

    octet = lambda i: ((16 * at(i) + at(i + 1)) % 254 + 1).cast("string")
    ip = F.concat_ws(".", octet(0), octet(2), octet(4), octet(6))

    country = F.regexp_extract(F.regexp_replace(value, "[^+0-9]", ""), _COUNTRY, 1)

    return (
        F.when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "phone", _renumbered(value, noise, F.length(country)))
        .when(kind == "name", _made_up_part(value, noise, redraw))
        .otherwise(_renumbered(value, noise, F.lit(0)))
    )


def _written(found: Column, key: str, draws) -> Column:
    """What stands in the text in place of a find; ``draws`` tells how often a value was drawn again."""
    words = F.split(found, " ")

    def name(part: Column, i: Column) -> Column:
        made = F.regexp_replace(surrogate(part, key, draws(part)), _NAME_PART, "")
        return F.when(F.get(words, i + 1) == F.upper(F.get(words, i + 1)), F.upper(made)).otherwise(F.initcap(made))

    names = F.concat(F.slice(words, 1, 1), F.transform(_name_parts(found), name))
    return F.when(_titled(found), F.array_join(names, " ")).otherwise(surrogate(found, key, draws(_same(found))))


def _redrawn(values: DataFrame, key: str) -> DataFrame:
    """(same, redraw) of the values whose first surrogate clashes with another's or with a real value."""
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def draw(rows: DataFrame) -> DataFrame:
        made = rows.withColumn("made", surrogate(F.col("value"), key, F.col("redraw")))
        return made.withColumn("taken", _same(F.col("made"))).drop("made").checkpoint()

    made = draw(values.select("same", "value", F.lit(0).alias("redraw")).repartition(tasks, "same"))
    real = made.select(F.col("same").alias("taken"))
    for _ in range(MAX_REDRAWS):
        first = made.groupBy("taken").agg(F.min(F.struct("redraw", "same")).alias("keeps"), F.count("*").alias("n")).filter("n > 1")
        clash = made.join(first, "taken").filter(F.struct("redraw", "same") != F.col("keeps")).select("same")
        again = clash.union(made.join(real, "taken", "left_semi").select("same")).distinct().checkpoint()
        if again.isEmpty():
            return made.filter("redraw > 0").select("same", "redraw")
        redrawn = made.join(again, "same", "left_semi").select("same", "value", (F.col("redraw") + 1).alias("redraw"))
        made = made.join(again, "same", "left_anti").unionByName(draw(redrawn)).checkpoint()
    raise ValueError(f"surrogates still clash after {MAX_REDRAWS} draws; the texts hold more values than a type has surrogates")


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with personal data in column ``text`` replaced, and its number of finds as ``n_replaced``.

    Needs a column doc_id, which may repeat or be null.  Null and empty texts
    stay as they are, with 0 finds.  A column ``n_replaced`` of the input is
    replaced.
    """
    own = [c for c in documents.columns if c != "n_replaced"]
    found = F.filter(_pieces(F.col(text)), lambda _, i: i % 2 == 1)
    holders = documents.filter(_may_hold(F.col(text)))
    values = F.array_distinct(F.flatten(F.transform(found, _values)))
    spoken = holders.select("doc_id", F.explode(values).alias("found")).select("doc_id", "found.same", "found.value")
    redrawn = _redrawn(spoken.groupBy("same").agg(F.min("value").alias("value")), key).checkpoint()
    rows = documents.select(*own, _pieces(F.col(text)).alias("_pieces"))
    again = F.lit(None).cast("map<string,int>")
    if not redrawn.isEmpty():
        per_document = spoken.join(redrawn, "same").select("doc_id", "same", "redraw").distinct()
        lookup = per_document.groupBy(F.col("doc_id").alias("_doc")).agg(
            F.map_from_entries(F.collect_list(F.struct("same", "redraw"))).alias("_redrawn")
        ).checkpoint()
        if lookup.agg(F.sum(F.size("_redrawn"))).first()[0] <= VALUES_TO_BROADCAST:
            lookup = F.broadcast(lookup)
        rows = rows.join(lookup, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
        again = F.col("_redrawn")
    draws = lambda same: F.coalesce(F.element_at(again, same), F.lit(0))
    written = F.transform("_pieces", lambda p, i: F.when(i % 2 == 1, _written(p, key, draws)).otherwise(p))
    whole = F.replace(F.array_join(written, ""), F.lit(_NUL), F.lit("\x00"))
    return rows.select(
        *(F.when(F.col(text).isNotNull(), whole).alias(c) if c == text else F.col(c) for c in own),
        F.coalesce(F.floor(F.size("_pieces") / 2), F.lit(0)).cast("long").alias("n_replaced"),
    )
