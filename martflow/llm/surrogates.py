"""Personal data replaced by surrogates of the same kind and form.

Mail addresses, telephone and card numbers, network addresses, access tokens and
names after a form of address give way to invented ones.  A surrogate follows
from a secret key and the original, so an entity has the same one wherever it
occurs, and nobody without the key can repeat the step.  It keeps the original's
length, punctuation and case; names also keep gender and script.  Surrogates
that meet each other, or an original of the corpus, are drawn again until all
differ, and get longer where their form has too few.  Of names, surnames are
drawn alone.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import text_key, whole_texts
from martflow.plans.staging import stage

#: Forms of address by gender and script; the names after them are replaced.
TITLES = {
    ("female", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"),
    ("male", "latin"): ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr"),
    ("female", "cyrillic"): ("Госпожа", "госпожа", "г-жа"),
    ("male", "cyrillic"): ("Господин", "господин", "г-н"),
}
FIRST_NAMES = {
    ("female", "latin"): ("Anna", "Clara", "Elena", "Emma", "Eva", "Julia", "Laura", "Lena", "Lucia", "Maria", "Marta", "Nina", "Nora", "Paula", "Rosa", "Sara"),
    ("male", "latin"): ("Adam", "Alexander", "Bruno", "Daniel", "David", "Felix", "Hugo", "Jonas", "Leo", "Lucas", "Martin", "Oscar", "Paul", "Samuel", "Thomas", "Victor"),
    ("female", "cyrillic"): ("Алина", "Анна", "Вера", "Дарья", "Елена", "Зоя", "Инна", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Римма", "София", "Юлия"),
    ("male", "cyrillic"): ("Антон", "Борис", "Вадим", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Олег", "Павел", "Роман", "Семён", "Тимур"),
}
#: Sixteen syllables make surnames, one for each hexadecimal digit.
SYLLABLES = {
    "latin": ("ba", "den", "fer", "gor", "hal", "ker", "lin", "mar", "nel", "por", "ran", "sel", "tor", "val", "win", "zan"),
    "cyrillic": ("ба", "вер", "гор", "дан", "жар", "зим", "кор", "лес", "мир", "нов", "пол", "рог", "сав", "тер", "фед", "чер"),
}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
ENTITY = r"(?<![\w+%-])(?:" + "|".join((
    r"[\w.+%-]++@[\w-]++(?:\.[\w-]++)+",  # mail address
    r"(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",  # network address
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)",  # telephone number with its country
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)",  # telephone number with its area
    r"\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",  # the same without brackets
    r"\d{3}-\d{2}-\d{4}(?![\w-])",  # social security number
    r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",  # card or account number
    r"(?=[A-Fa-f]*+\d)[0-9A-Fa-f]{32,128}(?!\w)",  # access token
    rf"(?:{_TITLE})\.? \p{{Lu}}\p{{L}}++(?: \p{{Lu}}\p{{L}}++)?",  # name after a form of address
)) + ")"
#: Tests of a value that tell its kind.
_MAIL, _NET, _NAME = "@", r"^(\d{1,3}\.){3}\d{1,3}$", rf"^({_TITLE})\.? "


def entities(text: Column) -> Column:
    """Personal data in order.  The patterns only run on texts with a digit, an at sign or a form of address."""
    titled = F.lit(False)
    for title in (t for titles in TITLES.values() for t in titles):
        titled = titled | text.contains(title)
    return F.when(text.rlike("[0-9@]") | titled, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _cased(char: Column, like: Column) -> Column:
    return F.when(like == F.lower(like), char).otherwise(F.upper(char))


def _digest(key: str, part: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), part), 512)


def _form(value: Column) -> Column:
    """Gender and script of a name's form of address."""
    bare, out = F.regexp_extract(value, _NAME, 1), F.lit(None).cast("string")
    for (gender, script), titles in TITLES.items():
        out = F.when(bare.isin(*titles), f"{gender} {script}").otherwise(out)
    return out


def parts(value: Column) -> Column:
    """What a surrogate of ``value`` follows from, without case: the surname and the full name of a person, else the value.

    So a surname has one surrogate whatever stands before it.
    """
    names, form = F.split(F.lower(F.regexp_replace(value, _NAME, "")), " "), _form(value)
    surname = F.concat_ws(" ", F.substring_index(form, " ", -1), F.element_at(names, -1))
    person = F.when(F.size(names) > 1, F.array(surname, F.concat_ws(" ", form, F.array_join(names, " ")))).otherwise(F.array(surname))
    return F.when(value.rlike(_NAME), person).otherwise(F.array(F.lower(value)))


def _drawn(options: dict, form: Column, digits: Column, n: Column, between: str) -> Column:
    """``n`` of the options that go with ``form``, one for each hexadecimal digit."""
    out = F.lit(None).cast("string")
    for name, words in options.items():
        chosen = F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at(F.array(*map(F.lit, words)), F.conv(F.substr(digits, i, F.lit(1)), 16, 10).cast("int") + 1))
        out = F.when(form == name, F.array_join(chosen, between)).otherwise(out)
    return out


def _more(attempt: Column) -> Column:
    """How much longer than usual a surrogate gets, so that there are always enough."""
    return F.least(F.floor(attempt / 4), F.lit(60)).cast("int")


def _surname(value: Column, key: str, attempt: Column) -> Column:
    return F.initcap(_drawn(SYLLABLES, F.substring_index(_form(value), " ", -1), _digest(key, parts(value)[0], attempt), 4 + _more(attempt), ""))


def _first_name(value: Column, key: str, attempt: Column) -> Column:
    return _drawn({" ".join(form): names for form, names in FIRST_NAMES.items()}, _form(value), _digest(key, parts(value)[1], attempt), 1 + _more(attempt), "-")


def _formed(value: Column, key: str, attempt: Column) -> Column:
    """Other letters for letters and digits for digits."""
    own = _digest(key, F.lower(value), attempt)
    room = F.repeat(F.lit("0"), _more(attempt))
    value = F.when(value.contains(_MAIL), F.concat(F.substring_index(value, _MAIL, 1), F.translate(room, "0", "x"), F.lit(_MAIL), F.substring_index(value, _MAIL, -1))).otherwise(F.concat(value, room))
    digits, letters = F.translate(own, "abcdef", "275094"), F.translate(own, "0123456789abcdef", "etaoinshrdlucmpb")
    fixed = F.when(value.contains(_MAIL), F.length(value) - F.length(F.substring_index(value, ".", -1))).otherwise(F.length(value))  # the top-level domain stays
    country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))  # and so does the country's number
    hexadecimal = value.rlike("^[0-9A-Fa-f]{32,}$")

    def swap(char: Column, i: Column) -> Column:
        at = i % 128 + 1
        same = (i < country) | (i >= fixed)
        new = F.when(hexadecimal, _cased(F.substr(own, at, F.lit(1)), value)).when(char.rlike("[0-9]"), F.substr(digits, at, F.lit(1))).when(char.rlike(r"\p{L}"), _cased(F.substr(letters, at, F.lit(1)), char)).otherwise(char)
        return F.when(same, char).otherwise(new)

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _address(value: Column, key: str, attempt: Column) -> Column:
    own = _digest(key, F.lower(value), attempt)
    return F.concat_ws(".", *(F.conv(F.substring(own, 2 * i + 1, 2), 16, 10) for i in range(4)))


def surrogate(value: Column, key: str, redrawn: Column | None = None) -> Column:
    """Surrogate of an entity; upper and lower case of one entity lead to the same one.

    ``redrawn`` maps those of its ``parts`` whose first surrogate was taken to the attempt that gave a free one.
    """
    attempt = lambda part: F.lit(0) if redrawn is None else F.coalesce(F.try_element_at(redrawn, part), F.lit(0))
    own = parts(value)
    first = F.when(F.size(own) > 1, F.concat(_first_name(value, key, attempt(F.get(own, F.lit(1)))), F.lit(" "))).otherwise("")
    name = F.concat(F.regexp_extract(value, _NAME, 0), first, _surname(value, key, attempt(own[0])))
    return F.when(value.rlike(_NET), _address(value, key, attempt(own[0]))).when(value.rlike(_NAME), name).otherwise(_formed(value, key, attempt(own[0])))


def _redrawn(found: DataFrame, key: str) -> DataFrame:
    """Parts of entities whose first surrogate was taken, with the attempt that gave a free one: ``original, attempt``.

    ``found`` has the entities in ``value``.  Of parts that share a surrogate the one
    drawn first keeps it.  A first name only has to differ from those that go with the same surname.
    """
    spark = found.sparkSession
    value, attempt = F.col("value"), F.col("attempt")
    own = parts(value)
    surname = F.concat_ws(" ", F.substring_index(_form(value), " ", -1), _surname(value, key, attempt))
    whole = F.when(value.rlike(_NAME), surname).when(value.rlike(_NET), _address(value, key, attempt)).otherwise(_formed(value, key, attempt))
    first = F.concat_ws("\n", own[0], _first_name(value, key, attempt))
    draw = lambda df: df.select("original", "place", "value", "attempt", F.lower(F.when(F.col("place") == 0, whole).otherwise(first)).alias("new"))
    entities = found.select("value", F.posexplode(own).alias("place", "original")).groupBy("original", "place").agg(F.min("value").alias("value"))
    named = stage(spark, draw(entities.withColumn("attempt", F.lit(0))), "surrogates")
    while True:
        owner = named.groupBy("new").agg(F.min(F.struct("attempt", "original")).alias("owner"), F.count("*").alias("n")).where("n > 1").select("new", "owner.original")
        shared = named.join(owner.withColumnRenamed("original", "owner"), "new").where("original != owner").select("original")
        real = named.join(named.select(F.col("original").alias("new")), "new", "left_semi").select("original")
        lost = stage(spark, shared.union(real).distinct().withColumn("lost", F.lit(1)), "surrogates-taken")
        if lost.isEmpty():
            return named.where("attempt > 0").select("original", "attempt")
        named = stage(spark, draw(named.join(lost, "original", "left").select("original", "place", "value", (F.col("attempt") + F.coalesce("lost", F.lit(0))).alias("attempt"))), "surrogates")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All rows and columns, with surrogates in ``text``, and ``n_replaced``, how many there are.

    Texts without personal data, null ones included, stay as they are.  Rows that
    repeat each other stay equal.  A column ``n_replaced`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    texts = whole_texts(docs, doc_id, text).withColumn("text_key", F.xxhash64("text"))
    found = texts.select("doc_id", "text_key", F.explode(F.array_distinct(entities(F.col("text")))).alias("value"))
    found = stage(spark, found, "personal-data")
    again = stage(spark, _redrawn(found, key), "redrawn-surrogates")

    rows = docs.select(F.struct("*").alias("row"), docs[text].cast("string").alias("text"), docs[doc_id].cast("long").alias("id"), text_key(docs[text]).alias("key"))
    redrawn = F.create_map().cast("map<string,int>")
    if not again.isEmpty():
        own = found.withColumn("original", F.explode(parts(F.col("value")))).join(again, "original").groupBy("doc_id", "text_key").agg(F.map_from_entries(F.collect_set(F.struct("original", "attempt"))).alias("redrawn"))
        own = stage(spark, own, "documents-with-redrawn-surrogates")
        rows = rows.join(own, (rows["key"] == own["text_key"]) & rows["id"].eqNullSafe(own["doc_id"]), "left")
        redrawn = F.coalesce("redrawn", redrawn)
    rows = rows.select("row", "text", redrawn.alias("redrawn"), entities(F.col("text")).alias("values"))
    new = F.transform("values", lambda v: surrogate(v, key, F.col("redrawn")))
    between = F.split("text", ENTITY, -1)
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.when(F.size("values") > 0, joined).otherwise(F.col("text"))
    columns = [changed.alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return rows.select(*columns, F.greatest(F.size("values"), F.lit(0)).alias("n_replaced"))

