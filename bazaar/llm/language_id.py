"""Language identification by Bayesian evidence fusion.

Three kinds of evidence are multiplied for each language: how likely the text is under its
letter statistics, how often pages in it declare the language that this page declares, and how
often they have this address suffix. The prior is the mix of languages on the page's host,
smoothed towards that of its domain, which is smoothed towards that of the whole corpus. Host,
domain, suffix and declaration counts come from grouped aggregation over all rows.

A text may also be in none of the languages: it is then less likely under all of their letter
statistics than if every letter group were equally common.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import map_batches, materialise, read_documents, row_key, rows_by_key, utf8_values

LANGUAGES = ("de", "en", "es", "fr")
# Three-letter codes of languages that also have one of two letters.
SHORT_CODES = {"deu": "de", "eng": "en", "fra": "fr", "fre": "fr", "ger": "de", "ita": "it", "nld": "nl", "por": "pt", "rus": "ru", "spa": "es"}
TRAINING_ROWS = 4_000  # about so many labelled rows, chosen by hash, give the letter statistics
GRAM_BUCKETS = 1 << 14
TEXT_WEIGHT = 0.2  # neighbouring letter groups overlap, so a group counts for less than independent evidence
HOST_STRENGTH = 5.0  # rows that the level above counts for
MIN_PROBABILITY = 0.5
OTHER_SHARE = 0.01  # rows expected in other languages; the address and declaration count as for the language named


def gram_counts(text: bytes) -> np.ndarray:
    """Hashed counts of three neighbouring bytes; A-Z count as a-z and what is no letter as a space."""
    data = np.frombuffer(b" " + text.lower() + b" ", dtype=np.uint8).astype(np.int64)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32)
    grams = data[:-2] * 7919 + data[1:-1] * 263 + data[2:]
    letters = (data[:-2] != 32) | (data[1:-1] != 32)
    return np.bincount(grams[letters] * 40503 >> 4 & (GRAM_BUCKETS - 1), minlength=GRAM_BUCKETS)


def fit_text_model(rows: DataFrame, languages: Sequence[str] = LANGUAGES, sample: int = TRAINING_ROWS) -> np.ndarray:
    """Log-likelihood of each letter group by language, from rows with `id`, `text` and `declared`.

    The table brought to the driver has len(languages) * GRAM_BUCKETS rows at most.
    """
    labelled = rows.filter(F.col("declared").isin(*languages))
    share = max(1, labelled.count() // sample)

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        totals = {language: np.zeros(GRAM_BUCKETS, dtype=np.int64) for language in languages}
        for language, text in zip(batch.column("declared").to_pylist(), utf8_values(batch)):
            totals[language] += gram_counts(text)
        return {"language": [x for x in languages for _ in range(GRAM_BUCKETS)], "gram": np.tile(np.arange(GRAM_BUCKETS), len(languages)),
                "n": np.concatenate([totals[x] for x in languages])}

    chosen = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("declared", "text")
    counted = map_batches(chosen, "language string, gram int, n long", count).groupBy("language", "gram").agg(F.sum("n").alias("n")).filter("n > 0")
    table = np.full((len(languages), GRAM_BUCKETS), 0.5)
    for row in counted.collect():
        table[languages.index(row["language"]), row["gram"]] += row["n"]
    return np.log(table / table.sum(axis=1, keepdims=True))


def _scored(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace the text by its log-likelihood under each language and under none, and whether it has letters."""
    def score(batch: pa.RecordBatch) -> dict[str, object]:
        likelihoods, unlisted, letters = [], [], []
        for text in utf8_values(batch):
            counts = gram_counts(text)
            used = np.flatnonzero(counts)
            likelihoods.append((model[:, used] @ counts[used]).tolist())
            unlisted.append(-float(np.log(GRAM_BUCKETS) * counts.sum()))
            letters.append(len(used) > 0)
        return {**{name: batch.column(name) for name in ("id", "declared", "host")}, "likelihoods": likelihoods, "unlisted": unlisted, "letters": letters}
    return map_batches(rows.select("id", "declared", "host", "text"), "id long, declared string, host string, likelihoods array<double>, unlisted double, letters boolean", score)


def _shares(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Rows per language for each value of `key`, as an array `<key>_counts`."""
    return rows.groupBy(F.col(key).alias(f"of_{key}")).agg(F.array(*[F.count(F.when(F.col("best") == i, 1)) for i in range(n)]).alias(f"{key}_counts"))


def _language_code(declared: Column) -> Column:
    """The first part of a language tag in lower case ('en-GB' gives 'en'), three-letter codes as two letters where these exist."""
    code = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]*)", 1))
    short = F.create_map(*[F.lit(x) for pair in SHORT_CODES.items() for x in pair])
    return F.when(declared.isNotNull(), F.coalesce(short[code], code))


def identify_languages(rows: DataFrame, languages: Sequence[str] = LANGUAGES, sample: int = TRAINING_ROWS, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """id, language, probability and accepted for rows with id, text, declared and host.

    `declared` is the language that the markup or the source states, if any. A row is accepted if its
    text has letters and the most likely language reaches `min_probability`. Texts without letters, null
    and empty ones included, get language 'und', and so do texts that are more likely in none of the
    languages. One that is spelled much like a listed language can still pass for it. Missing declarations and hosts are values of their own.
    Each input row gives one row, ties go to the first language, and an empty table gives no rows.
    """
    n = len(languages)
    rows = rows.select("id", "text", _language_code(F.col("declared")).alias("declared"), F.lower("host").alias("host"))
    model = fit_text_model(rows, languages, sample)
    parts = F.split(F.coalesce("host", F.lit("")), r"\.")
    scored = materialise(_scored(rows, model).select(
        "*", F.coalesce("declared", F.lit("")).alias("said"), F.coalesce("host", F.lit("")).alias("site"),
        F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), ".").alias("domain"), F.element_at(parts, -1).alias("suffix"),
        (F.array_position("likelihoods", F.array_max("likelihoods")) - 1).cast("int").alias("best")), "language-evidence")
    listed = F.col("letters") & (F.array_max("likelihoods") >= F.col("unlisted"))  # other languages say nothing about a host's mix of these
    whole = [F.count(F.when(listed & (F.col("best") == i), 1)).alias(str(i)) for i in range(n)]
    totals = [float(x) for x in scored.agg(*whole).first()]
    overall = [(x + 1) / (sum(totals) + n) for x in totals]
    joined = scored
    for key in ("site", "domain", "suffix", "said"):
        counts = materialise(_shares(scored.filter(listed), key, n), f"language-by-{key}")
        joined = joined.join(counts, joined[key] == counts[f"of_{key}"], "left")

    def counted(key: str, i: int) -> Column:
        return F.coalesce(F.col(f"{key}_counts")[i], F.lit(0)).cast("double")

    def smoothed(key: str, i: int, above: Column) -> Column:
        return (counted(key, i) + HOST_STRENGTH * above) / (sum(counted(key, j) for j in range(n)) + HOST_STRENGTH)

    logs = [F.col("likelihoods")[i] * TEXT_WEIGHT + F.log(smoothed("site", i, smoothed("domain", i, F.lit(overall[i]))))
            + F.log((counted("suffix", i) + 1) / (totals[i] + n)) + F.log((counted("said", i) + 1) / (totals[i] + n)) for i in range(n)]
    fused = joined.select("id", "letters", "likelihoods", "unlisted", F.array(*logs).alias("logs")).withColumn("top", F.array_max("logs"))
    first = F.array_position("logs", F.col("top")).cast("int")
    other = OTHER_SHARE * F.exp(TEXT_WEIGHT * (F.col("unlisted") - F.element_at("likelihoods", first)))
    probability = 1 / (F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top"))) + other)
    named = F.element_at(F.array(*map(F.lit, languages)), first)
    return fused.select("id", F.when(F.col("letters") & (other <= 1), named).otherwise("und").alias("language"), F.when(F.col("letters"), probability).otherwise(0.0).alias("probability"),
                        (F.col("letters") & (probability >= min_probability)).alias("accepted"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """id, text, declared and host of web pages with page_id, url and html."""
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), r"<[^>]*+>|&\w++;", " ")
    return pages.select(F.col("page_id").alias("id"), visible.alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*?\blang=[\"']?([\w-]+)", 1).alias("declared"),
                        F.regexp_extract("url", r"(?i)^[a-z]+://([^/:?#]+)", 1).alias("host"))


def identified_rows(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` (doc_id, text, lang, source) whose language is identified; `lang` counts as declared, `source` as host.

    Rows are judged by their own text, also where they share a doc_id; of rows equal in both, all go if one
    does. Null and empty texts go. Other columns come back as they were.
    """
    rows = docs.select(row_key(docs).alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return rows_by_key(docs, identify_languages(rows, **options).filter("not accepted").select("id"))


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of the `pages` table, from its text, markup and address."""
    return identify_languages(page_evidence(read_documents(spark, root, "pages"))).withColumnRenamed("id", "page_id")
