"""Personal data, and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern and
protected. A word can still reveal a protected value when the corpus mentions
the two together: the pointwise mutual information of word and value, divided
by the information in the value itself, is 1 for a word that only ever appears
with it and 0 for an unrelated one. Words beyond `DISCLOSURE` are hidden in
the documents that hold the value. Everything is counted over the whole corpus
with SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import SPANS, in_order, matches, overlaps, replaced, written
from touchline.llm.tables import stored

# Possessive forms of the patterns; (?:\G|(?<!...)) starts a match where the one before ended or a run begins.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:(?![\x20-](?![0-9]))[0-9\x20-])*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"

_IP_PARTS = r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)){3}$"

KINDS = ("email", "ip", "card", "phone")

#: Share of a value's information that a word may disclose.
DISCLOSURE = 0.8

#: Different lines that must mention word and value together, so that copies of one line prove nothing.
LEAST_LINES = 3


def protected(text: Column) -> Column:
    """A struct of the spans of each kind in a whole text: `email`, `ip`, `card` and `phone`."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    return F.struct(
        matches(text, EMAIL, lambda x: F.lit(True)).alias("email"),
        matches(text, IP, lambda x: F.rlike(x, F.lit(_IP_PARTS))).alias("ip"),
        matches(text, CARD, lambda x: F.length(digits(x)).between(14, 19) & F.call_function("luhn_check", digits(x))).alias("card"),
        matches(text, PHONE, lambda x: F.length(digits(x)).between(10, 15)).alias("phone"),
    )


def _values(found: Column) -> Column:
    return F.array_distinct(F.concat(*[F.transform(found[kind], lambda x: x["value"]) for kind in KINDS]))


def _words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def revealing_words(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """`value` and `word` for the words that disclose too much of a protected value.

    `holders` are the texts of `docs` with protected values. Words count where
    they share a line with the value. Words, values and both together are all
    counted in different lines of the corpus, so copies of lines and documents
    change nothing.
    """
    lines = holders.select(F.explode(F.split("text", "\n")).alias("line")).select("line", _values(protected(F.col("line"))).alias("values"))
    lines = lines.where(F.size("values") > 0).groupBy(F.xxhash64("line").alias("mention")).agg(F.first("line").alias("line"), F.first("values").alias("values"))
    lines = stored(lines, "mentions")
    often = lines.select(F.explode("values").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n_value")).where(f"n_value >= {LEAST_LINES}")
    mentioned = lines.select("line", F.explode("values").alias("value")).join(often, "value")
    together = mentioned.select("value", "n_value", F.explode(_words(F.regexp_replace("line", F.lit(EMAIL), F.lit(" ")))).alias("word"))
    together = together.groupBy("value", "n_value", "word").agg(F.count(F.lit(1)).alias("n_both")).where(f"n_both >= {LEAST_LINES}")
    together = stored(together, "together")

    if together.isEmpty():
        return together.select("value", "word")
    corpus = docs.where("text IS NOT NULL").select(F.explode(F.split("text", "\n")).alias("line"))
    corpus = corpus.select("line", F.xxhash64("line").alias("mention"))
    total = corpus.select("mention").distinct().count()
    information = F.log(F.lit(total) / F.col("n_value"))
    mutual = F.log(F.col("n_both") * F.lit(total) / (F.greatest("n_word", "n_both") * F.col("n_value")))
    reveals = (information > 0) & (mutual >= DISCLOSURE * information)

    # The lines with values are a part of the corpus: a word too common among them is so in the whole, and needs no count there.
    least = lines.select(F.explode(_words(F.col("line"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    together = stored(together.join(least, "word", "left").where(reveals).drop("n_word"), "candidates")
    words = corpus.select("mention", F.explode(_words(F.col("line"))).alias("word")).join(together.select("word").distinct(), "word", "left_semi")
    counts = words.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    return together.join(counts, "word").where(reveals).select("value", "word")


def find_personal(docs: DataFrame, name: str = "personal") -> DataFrame:
    """`docs` with a struct column `name` of the personal data in each whole text.

    Its fields are the spans `email`, `ip` (parts up to 255), `card` (14 to 19
    digits with a valid check digit), `phone` (10 to 15 digits after a plus)
    and `term`, words that reveal a value found in the same document and lie
    outside the others. Null and empty texts have none; missing ids, repeated
    rows and other columns do not matter.

    Documents with protected values are stored once found. Only these can hold
    revealing words, so all others stay where they are read. `docs` is read
    more than once and must give the same rows each time.
    """
    none = F.array().cast(SPANS)
    found = docs.withColumn(name, protected(F.col("text")))
    held = F.size(_values(F.col(name))) > 0
    holders = stored(found.where(held), "holders")
    revealing = stored(revealing_words(docs, holders).groupBy("value").agg(F.collect_set("word").alias("words")), "revealing")
    if revealing.isEmpty():
        return found.withColumn(name, F.col(name).withField("term", none))
    identity = F.xxhash64("text")
    terms = holders.select(identity.alias("_text"), F.explode(_values(F.col(name))).alias("value")).distinct()
    terms = terms.join(revealing, "value").groupBy("_text").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("_words"))
    holders = holders.join(terms, identity == F.col("_text"), "left")
    told = matches(F.when(F.col("_words").isNotNull(), F.col("text")), WORD, lambda x: F.array_contains("_words", F.lower(x)))
    known = F.concat(*[F.col(name)[kind] for kind in KINDS])
    holders = holders.withColumn(name, F.col(name).withField("term", F.filter(told, lambda x: ~overlaps(known, x)))).drop("_text", "_words")
    others = found.where(~held).withColumn(name, F.struct(*[none.alias(kind) for kind in (*KINDS, "term")]))
    return others.union(holders)


def personal_spans(found: Column, *kinds: str) -> Column:
    """The spans of the given kinds, or of all, in the order of the text."""
    return in_order({kind: found[kind] for kind in kinds or (*KINDS, "term")})


def without_personal(docs: DataFrame) -> DataFrame:
    """All documents with protected values generalised to their kind, such as `<email>`, and revealing words removed."""
    found = find_personal(docs, "_personal").withColumn("_spans", personal_spans(F.col("_personal")))
    mark = lambda kind: F.when(kind == "term", "").otherwise(F.concat(F.lit("<"), kind, F.lit(">")))
    return found.withColumn("text", replaced(F.col("text"), F.col("_spans"), mark)).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    found = find_personal(docs)
    counts = [F.size(F.col("personal")[kind]).cast("bigint").alias(f"n_{kind}") for kind in (*KINDS, "term")]
    base = F.sha2(written(personal_spans(F.col("personal"), *KINDS)), 256)
    return found.select("doc_id", *counts[:4], base.alias("base_sha256"), written(personal_spans(F.col("personal"))).alias("spans"), counts[4])
