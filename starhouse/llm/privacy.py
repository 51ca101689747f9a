"""Replaces personal data and secrets in texts by keyed surrogates of the same kind and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.shared import broadcast_below, free_name, stored

_MALE = "Mr|Sir|Herr|Herrn|Monsieur|Señor|Sr|Don|господин|г-н"
_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Mlle|Señora|Sra|Doña|госпожа|г-жа"
#: Given names that surrogates draw from, by gender and script.
GIVEN_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl", "Leon"],
    ("female", "latin"): ["Ada", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Irma", "Julia", "Klara", "Lena"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим"],
    ("female", "cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Кира", "Лидия", "Мария"],
}
#: Syllables that family names are built from, by script.
SYLLABLES = {
    "latin": ["bar", "den", "fal", "gor", "hol", "kem", "lin", "mar", "nor", "pel", "ros", "sel", "tan", "vor", "wen", "zim"],
    "cyrillic": ["бар", "вол", "гор", "дем", "зор", "кар", "лин", "мар", "нов", "пол", "рем", "сав", "тар", "фед", "хар", "чер"],
}
#: How tokens of common services begin.
_TOKEN_PREFIX = r"gh[pousr]_|github_pat_|glpat-|xox[abeoprs]-|[rs]k_(?:live|test)_|sk-|npm_|hf_|AIza"
_PHONES = [
    # With a country code, in groups of any length or none.
    r"(?<![\w+])\+(?:1(?:[ .()/-]{0,3}\d){10}|[2-9](?:[ .()/-]{0,3}\d){7,14})",
    r"(?<!\w)(?:\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
    # With a leading zero: in pairs, as area code and number, or without separators.
    r"(?<![\w.,+-])0(?:\d(?:[ .-]\d\d){4}|\d{1,4}[ /-]\d{5,8}|[1-9]\d{8,9})",
    r"(?<![\w.,+-])\(0\d{1,4}\) ?\d{5,8}",
    # Other digits only count behind a word that announces a phone number.
    r"(?<=\b(?i:phone|tel|mobile|cell|fax|call)[ .:]{1,3})\d(?:[ .-]?\d){6,11}",
]
_NATIONAL_IDS = [
    r"(?!000|666|9)\d{3}-\d\d-\d{4}", r"\d{3}-\d{3}-\d{3} \d\d", r"\d{8}-?[A-HJ-NP-TV-Z]",
    r"[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z] ?\d\d ?\d\d ?\d\d ?[A-D]",
]
#: What counts as an entity, tried in this order at every place of a text. Java regular expressions.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?i:\b(?:token|password|secret|api_?key)\s*[=:]\s*[\"']?)[\w+/-]{8,}+",
    "access_key": r"\bA[KS]IA[0-9A-Z]{16}\b",
    "token": rf"(?<![\w-])(?:{_TOKEN_PREFIX})(?=[\w-]*\d)[\w-]{{16,}}+",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "national_id": rf"(?<![\w-])(?:{'|'.join(_NATIONAL_IDS)})(?![\w-])",
    "phone": rf"(?:{'|'.join(_PHONES)})(?!\w)",
    "name": rf"(?U)\b(?:{_MALE}|{_FEMALE})\b\.?(?: \p{{Lu}}[\p{{L}}'-]+){{1,3}}",
}
# None starts inside a word; to test that first spares most places the rest.
_ENTITY = rf"(?<!\w)(?:{'|'.join(f'(?:{p})' for p in PATTERNS.values())})"
_MAX_ATTEMPTS = 50


def _kind(entity: Column) -> Column:
    """The first pattern that the whole entity matches."""
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("secret"))


def _draw(digest: Column, i: Column, values: list[str]) -> Column:
    """One of `values`, by the digest and a position."""
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64(digest, i), F.lit(len(values))) + 1).cast("int"))


def _same_shape(text: Column, digest: Column) -> Column:
    """Digits become digits, hexadecimal letters stay hexadecimal, letters keep their case; all else stays."""
    hexadecimal = text.rlike("^[0-9a-f]+$")

    def char(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), _draw(digest, i, list("0123456789")))
                .when(hexadecimal, _draw(digest, i, list("abcdef")))
                .when(c.rlike("[A-Z]"), _draw(digest, i, list("ABCDEFGHIJKLMNOPQRSTUVWXYZ")))
                .when(c.rlike(r"\p{L}"), _draw(digest, i, list("abcdefghijklmnopqrstuvwxyz"))).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), char), "")


def _title(entity: Column) -> Column:
    return F.regexp_extract(entity, rf"^(?:{_MALE}|{_FEMALE})\b\.?", 0)


def _parts(entity: Column) -> Column:
    """What gets a surrogate of its own: every word of a name, behind its role and a line break, or else the whole entity."""
    title = _title(entity)
    names = F.split(F.substr(entity, F.length(title) + 2), " ")
    given = F.when(title.rlike(rf"^(?:{_FEMALE})\b"), F.lit("female\n")).otherwise(F.lit("male\n"))
    return F.when(_kind(entity) == "name", F.transform(
        names, lambda word, i: F.concat(F.when(i < F.size(names) - 1, given).otherwise(F.lit("family\n")), word))).otherwise(F.array(entity))


def _name(part: Column, digest: Column, attempt: Column) -> Column:
    """The replacement of one word of a name. Every attempt adds a syllable, so there are names for any number of people."""
    role, word = F.substring_index(part, "\n", 1), F.substring_index(part, "\n", -1)

    def drawn(script: str) -> Column:
        def built(first: int) -> Column:
            return F.initcap(F.array_join(F.transform(
                F.sequence(F.lit(first), attempt + 3), lambda n: _draw(digest, n, SYLLABLES[script])), ""))
        given = F.when(role == "female", _draw(digest, F.lit(0), GIVEN_NAMES["female", script])).otherwise(
            _draw(digest, F.lit(0), GIVEN_NAMES["male", script]))
        return F.when(role == "family", built(0)).when(attempt == 0, given).otherwise(F.concat(given, F.lit("-"), built(3)))

    return F.concat(role, F.lit("\n"), F.when(word.rlike(r"\p{IsCyrillic}"), drawn("cyrillic")).otherwise(drawn("latin")))


def _part_surrogate(part: Column, key: str, attempt: Column) -> Column:
    """The replacement of a part: the same for the same key and attempt wherever it occurs."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), part, attempt.cast("string")), 256)
    kind = _kind(part)
    octets = F.concat_ws(".", *[(F.pmod(F.xxhash64(digest, F.lit(n)), F.lit(254)) + 1).cast("string") for n in range(4)])
    prefix = F.regexp_extract(part, rf"^(?:(?i:\w+\s*[=:]\s*[\"']?)|{_TOKEN_PREFIX}|A[KS]IA)", 0)
    return (
        F.when(part.rlike(r"^(?:family|female|male)\n"), _name(part, digest, attempt))
        .when(kind == "email", F.concat(_same_shape(F.substring_index(part, "@", 1), digest), F.lit("@mail"),
                                        F.pmod(F.xxhash64(digest), F.lit(10_000)).cast("string"), F.lit(".example.org")))
        .when(kind == "address", octets)
        .when(kind.isin("access_key", "token", "secret"), F.concat(prefix, _same_shape(F.substr(part, F.length(prefix) + 1), digest)))
        .otherwise(_same_shape(part, digest))
    )


def surrogate(entity: Column, key: str, attempts: Column) -> Column:
    """The replacement of an entity, whose parts are at the given `attempts`, by default at 0.

    A title stays. Every name is replaced by itself, so that a person named in full and by family name stays one person.
    """
    new = F.transform(_parts(entity), lambda p: _part_surrogate(p, key, F.coalesce(F.try_element_at(attempts, p), F.lit(0))))
    return F.when(_kind(entity) == "name", F.concat_ws(
        " ", _title(entity), F.array_join(F.transform(new, lambda p: F.substring_index(p, "\n", -1)), " "))).otherwise(new[0])


def _attempts(parts: DataFrame, key: str) -> DataFrame:
    """The distinct `part` values whose first surrogate is taken, with the attempt that is free.

    A surrogate is taken if another part has it or if it is itself a part of
    the corpus; given names may be those of others, as the family name differs.
    Those that must give way try again, until all differ.
    """
    now = stored(parts.select("part", F.lit(0).alias("attempt")), "entities")
    real = parts.where(~F.col("part").rlike(r"^(?:female|male)\n")).select(F.col("part").alias("surrogate"), F.lit(True).alias("real"))
    for _ in range(_MAX_ATTEMPTS):
        tried = stored(now.select("part", "attempt", _part_surrogate(F.col("part"), key, F.col("attempt")).alias("surrogate")), "surrogates")
        first = Window.partitionBy("surrogate").orderBy(F.desc("attempt"), "part")
        clash = tried.withColumn("turn", F.row_number().over(first)).join(real, "surrogate", "left").withColumn(
            "again", F.when((F.col("turn") > 1) | F.col("real") | (F.col("surrogate") == F.col("part")), 1).otherwise(0))
        now = stored(clash.select("part", (F.col("attempt") + F.col("again")).alias("attempt"), "again"), "entities")
        if now.where("again = 1").isEmpty():
            return now.where("attempt > 0").select("part", "attempt")
    raise RuntimeError("too few surrogates for the number of entities")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with surrogates in `text` for all personal data and secrets, and n_replaced, their number.

    E-mail and network addresses, phone, card and national id numbers, access
    keys, passwords and tokens, and names behind a title are found by PATTERNS. The
    same entity gets the same surrogate everywhere, and different entities get
    different ones. Without `key` surrogates cannot be traced back. Names keep
    gender and script, everything else its format. Null texts stay null and
    texts without entities unchanged. A column named n_replaced is replaced.
    """
    entities, text_hash = F.regexp_extract_all("text", F.lit(_ENTITY), F.lit(0)), F.xxhash64("text")
    found = stored(docs.select("doc_id", text_hash.alias("text_hash"), entities.alias("entities")).where("size(entities) > 0"), "documents-entities")
    each = found.select("doc_id", "text_hash", F.explode("entities").alias("entity")).distinct()
    each = each.select("doc_id", "text_hash", F.explode(_parts(F.col("entity"))).alias("part"))
    again = _attempts(stored(each.select("part").distinct(), "distinct-entities"), key)
    per_doc = stored(
        each.distinct().join(again, "part").groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "attempt"))).alias("attempts")), "surrogate-attempts")
    docs = docs.drop("n_replaced")
    doc, hashed, attempts, entities = (free_name(docs, name) for name in ("doc", "hash", "attempts", "entities"))
    joined = docs.join(broadcast_below(per_doc.toDF(doc, hashed, attempts)), docs["doc_id"].eqNullSafe(F.col(doc)) & (F.xxhash64(docs["text"]) == F.col(hashed)), "left")
    new = F.transform(entities, lambda e: surrogate(e, key, F.col(attempts)))
    between = F.split(docs["text"], _ENTITY, -1)
    text = F.when(F.size(entities) > 0, F.array_join(
        F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")).otherwise(docs["text"])
    return joined.withColumn(entities, F.regexp_extract_all(docs["text"], F.lit(_ENTITY), F.lit(0))).select(
        *[text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns],
        F.coalesce(F.size(entities), F.lit(0)).alias("n_replaced"))
