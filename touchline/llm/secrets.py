"""Secrets in texts: known forms, and strings that look random to a character model.

Passwords and keys with a known form are found by pattern. Other long strings
are judged by two first-order Markov models of characters, one trained on
random strings and one on ordinary identifiers: a string is reported when the
random model explains it better by a clear margin. Training counts character
pairs in labelled samples and training and search use SQL functions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import in_order, let, matches, overlaps, replaced, written
from touchline.llm.tables import stored

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"

#: Strings that the character models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"

#: Whole strings of those characters, the plain words among them, which are shorter than any candidate, and long names.
_STRING = r"[A-Za-z0-9+/_=-]{3,}+"
_PLAIN = r"^[A-Za-z]?[a-z]{2,14}$"
_NAME = r"[A-Za-z][A-Za-z0-9_-]{11,}+"

#: Log-likelihood ratio (natural) from which a string counts as random: odds of a million to one.
MARGIN = 14.0

#: Character pairs are looked up by the codes of two ASCII characters.
_CODES = 128


def _codes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), F.ascii)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training strings from a corpus, each once however often it occurs: `value` and `random`.

    Random strings are digests of every document's text in base 64 and in
    hexadecimal. Ordinary ones are names built from the corpus's plain words,
    which are too short to be secrets themselves, and the corpus's own long
    words and names. Of these, known forms are left out and so is what a
    first model of digests and built names finds random, so that no secret
    teaches the models that its characters are usual.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    random = docs.select(digest.alias("digest")).distinct()
    random = random.select(F.explode(F.array(F.base64(F.unhex("digest")), F.col("digest"))).alias("value"), F.lit(True).alias("random"))
    rest = F.regexp_replace("text", f"{ACCESS_KEY}|{HEX}|{ASSIGNMENT}", " ")
    strings = docs.select(F.explode(F.regexp_extract_all(rest, F.lit(_STRING), F.lit(0))).alias("string")).distinct()
    strings = stored(strings, "strings")

    words = strings.where(F.rlike("string", F.lit(_PLAIN))).select(F.lower("string").alias("word")).distinct()
    built = words.select(_name_of(F.col("word")).alias("value"), F.lit(False).alias("random"))
    known = stored(random.union(built), "samples")
    first = character_model(known)
    names = strings.select(F.explode(F.regexp_extract_all("string", F.lit(_NAME), F.lit(0))).alias("value")).distinct()
    return known.union(names.where(randomness(F.col("value"), first) < 0).select("value", F.lit(False).alias("random")))


def _name_of(word: Column) -> Column:
    """A lower-case word as names are written, each in one way: `wordWord`, `word_word`, `word-word`, `WORD_WORD` or with a number."""
    upper, number = F.upper(word), F.pmod(F.xxhash64(word), F.lit(10_000))
    way = F.pmod(F.xxhash64(word, F.lit("way")), F.lit(5))
    return (
        F.when(way == 0, F.concat(word, F.initcap(word)))
        .when(way == 1, F.concat(word, F.lit("_"), word))
        .when(way == 2, F.concat(word, F.lit("-"), word))
        .when(way == 3, F.concat(upper, F.lit("_"), upper))
        .otherwise(F.concat(word, number.cast("string")))
    )


def character_model(samples: DataFrame) -> Column:
    """Log-likelihood ratio of every pair of characters, random over ordinary, as one array column.

    `samples` has `value` and `random`; null values are ignored. Pairs are
    smoothed by how often their second character occurs at all, and that by
    one, so empty samples are neutral. The model has 128 x 128 entries whatever the size of the samples.
    """
    codes = let(_codes(F.col("value")), lambda c: F.transform(F.sequence(F.lit(1), F.size(c) - 1), lambda k: F.get(c, k - 1) * _CODES + F.get(c, k)))
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(codes).alias("pair"))
    counts = {(r.random, r.pair): r.n for r in pairs.where(f"pair < {_CODES * _CODES}").groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    logs = {}
    for random in (True, False):
        rows = [[counts.get((random, first * _CODES + k), 0) for k in range(_CODES)] for first in range(_CODES)]
        single = [sum(column) + 1 for column in zip(*rows)]
        usual = [n / sum(single) for n in single]
        for first, row in enumerate(rows):
            total = sum(row) + _CODES
            logs.update({(random, first * _CODES + k): math.log((n + _CODES * usual[k]) / total) for k, n in enumerate(row)})
    ratios = ",".join(f"{logs[True, k] - logs[False, k]:.4f}" for k in range(_CODES * _CODES))
    return F.split(F.lit(ratios), ",").cast("array<double>")


def randomness(value: Column, model: Column) -> Column:
    """Log-likelihood ratio of an ASCII string under the two models."""
    def score(codes: Column) -> Column:
        pair = lambda k: F.get(model, F.get(codes, k - 1) * _CODES + F.get(codes, k))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0), lambda total, k: total + pair(k))

    return let(_codes(value), score)


def find_secrets(docs: DataFrame, model: Column, name: str = "secrets") -> DataFrame:
    """`docs` with a struct column `name` of the secrets in each whole text.

    Its fields are the spans `assign` (a password, secret, token or API key
    given a value of 12 characters or more), `access` (access key ids of 18
    characters or more), `hex` (16 hexadecimal digits or more) and `random`
    (strings of 16 characters or more that the models find random and that
    overlap none of the others). Null and empty texts have none; other
    columns, repeated rows and missing ids do not matter.
    """
    text = F.col("text")
    value = lambda x: F.regexp_extract(x, ASSIGNMENT, 2)
    base = docs.withColumn(
        name,
        F.struct(
            matches(text, ASSIGNMENT, lambda x: F.length(value(x)) >= 12).alias("assign"),
            matches(text, ACCESS_KEY, lambda x: F.lit(True)).alias("access"),
            matches(text, HEX, lambda x: F.lit(True)).alias("hex"),
            matches(text, CANDIDATE, lambda x: randomness(x, model) >= MARGIN).alias("random"),
        ),
    )
    known = F.concat(*[F.col(name)[k] for k in ("assign", "access", "hex")])
    return base.withColumn(name, F.col(name).withField("random", F.filter(F.col(name)["random"], lambda x: ~overlaps(known, x))))


def secret_spans(secrets: Column, *kinds: str) -> Column:
    """The spans of the given kinds, or of all, in the order of the text."""
    return in_order({kind: secrets[kind] for kind in kinds or ("assign", "access", "hex", "random")})


def without_secrets(docs: DataFrame, model: Column) -> DataFrame:
    """All documents, with every secret in `text` replaced by `<secret>` and `n_chars` counted anew."""
    found = find_secrets(docs, model, "_secrets").withColumn("_spans", secret_spans(F.col("_secrets")))
    text = replaced(F.col("text"), F.col("_spans"), lambda kind: F.lit("<secret>"))
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        count = F.when(F.size("_spans") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", count)
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, character_model(labelled_samples(docs)))
    secrets = F.col("secrets")
    counts = [F.size(secrets[k]).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex", "random")]
    base = F.sha2(written(secret_spans(secrets, "assign", "access", "hex")), 256)
    return found.select("doc_id", *counts[:3], base.alias("base_sha256"), written(secret_spans(secrets)).alias("spans"), counts[3])
