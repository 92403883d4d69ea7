"""Fill-in-the-middle texts, from which a model learns to write what lies between two parts.

A text is a run of units, words with the white space before them. One match of
the whole text against repeated units keeps the end of every repetition, so it
gives the number of units and the places of both cuts at once. The cuts, and
whether and how a text is rearranged, are drawn from a hash of its id, so a
rerun or a repeated task gives the same training text.

Rearranged texts are written suffix first (`spm`) or prefix first (`psm`), each
part behind its mark and the middle last. A text that holds a mark itself stays
as it is, so marks always separate parts and every text can be put together
again.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

#: Words with the white space before them, and white space at the end of the text.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


def cuts(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of units of a text, and where two cuts drawn from any whole numbers fall."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


def _cut(text: Column, first: Column, second: Column) -> Column:
    ship_to_workers()
    kind = pa.struct([("n_units", pa.int64()), ("low", pa.int32()), ("high", pa.int32())])

    def run(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        drawn = zip(firsts.to_pylist(), seconds.to_pylist())
        rows = (cuts(text.as_py(), *own) for text, own in zip(texts, drawn))
        return pa.array([dict(zip(("n_units", "low", "high"), row)) for row in rows], type=kind)

    run.__annotations__ = {"texts": pa.Array, "firsts": pa.Array, "seconds": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<n_units:bigint,low:int,high:int>")(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 42, rearranged: int = 50, suffix_first: int = 80) -> DataFrame:
    """`doc_id`, `text`, `n_units`, `form`, `prefix_chars`, `middle_chars` and `output` for every row.

    `rearranged` is the percentage of texts that are rearranged, and
    `suffix_first` that of the latter with the suffix in front. The form of
    all others is `plain`: their output is the text and both lengths (code
    points) are null. `docs` has `doc_id` and `text`; other columns are
    ignored. A null text is empty, and an empty one stays plain. Rows that
    repeat an id are drawn alike; rows without an id are drawn as if they
    shared one. An empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (drawn[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(drawn[3] % 100 < suffix_first, "spm").otherwise("psm")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", "text", form.alias("form"), _cut(text, drawn[0], drawn[1]).alias("cut"))

    low, high = F.col("cut.low"), F.col("cut.high")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, high + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, low + 1, high - low))
    output = F.when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(text)
    cut_up = F.col("form") != "plain"
    return docs.select(
        "doc_id",
        "text",
        "cut.n_units",
        "form",
        F.when(cut_up, low.cast("bigint")).alias("prefix_chars"),
        F.when(cut_up, (high - low).cast("bigint")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text behind an output of `fill_in_middle`, from the output and its form alone."""
    part = lambda k: F.get(F.split(output, "<[PSM]>", -1), F.lit(k))
    return F.when(form == "spm", F.concat(part(2), part(3), part(1))).when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(output)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and of the text put together again."""
    texts = fill_in_middle(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
    return texts.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
