"""Find benchmark questions in documents, also when they were given other numbers, names or units.

Texts become templates: numbers, units after a number and names inside a sentence turn into typed
placeholders, and what is left is lower-cased without punctuation. A capital at the start of a
sentence doesn't tell a name from another word, so each text is read both ways. Windows of the
templates are joined by hash. Questions that are too short for that, or mostly values, are looked
for word by word. Within a matched window, names must map one to one between question and document,
as a name stands for the same person or place throughout. Numbers and units are free: two
quantities may be equal in one text and differ in the other. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import materialise, read_documents, row_key, rows_by_key

WINDOW_WORDS = 8
MIN_PLAIN_WORDS = 4  # words of a window that aren't placeholders
MIN_COVERAGE = 0.5
# How a text is read: with a sentence's first word as it is or as a name, or without any placeholders.
PLAIN_OPENERS, NAMED_OPENERS, EXACT = 0, 1, 2
ITEM = ["item_id", "item_text"]  # an identifier may have several texts, each a question of its own
UNITS = ("km", "m", "cm", "mm", "miles?", "feet", "ft", "inch(?:es)?", "kg", "g", "mg", "pounds?", "lbs?", "tons?", "litres?", "liters?", "ml", "l",
         "hours?", "minutes?", "seconds?", "days?", "weeks?", "months?", "years?", "dollars?", "euros?", "cents?", "percent", "%", "°C", "°F")


def _words(text: Column) -> Column:
    """Lower-case words without punctuation; a value is followed by U+0002 and its type.

    Types: p for a name inside a sentence, o for any other word with a capital, n for a number, u for its unit.
    """
    clean = F.translate(F.coalesce(text, F.lit("")), "\u0001\u0002", "  ")
    unit = rf"(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])"
    # Patterns look at the character itself before what stands ahead of it: most positions fail at once.
    names = F.regexp_replace(clean, r"(?=\p{Lu})(?<=[\p{L}\p{N},;:]\s)(\p{Lu}\p{L}*+)", "$1\u0002p")
    openers = F.regexp_replace(names, r"(?=\p{Lu})(?<![\p{L}\p{N}°])(\p{Lu}\p{L}*+)(?!\u0002)", "$1\u0002o")
    numbers = F.regexp_replace(openers, rf"(?=[0-9])(?<![\p{{L}}\p{{N}}.,])([0-9]++(?:[.,][0-9]++)*+)(?:(?!\p{{L}})|(?={unit}))", " $1\u0002n ")
    units = F.regexp_replace(numbers, rf"(\u0002n\s{{1,3}})({unit})", "$1$2\u0002u ")
    return F.split(F.trim(F.regexp_replace(F.lower(units), r"[^\p{L}\p{N}\u0002%°]++", " ")), " ")


def _is_value(word: Column, reading: Column | int) -> Column:
    """Whether a placeholder stands for the word in this reading."""
    return F.contains(word, F.lit("\u0002")) & ((F.lit(reading) == NAMED_OPENERS) | (F.lit(reading) == PLAIN_OPENERS) & ~F.endswith(word, F.lit("\u0002o")))


def _hashes(words: Column, reading: int) -> Column:
    """Every word's hash, or that of its placeholder, so that the windows over a word hash a number instead of its text again."""
    kind = lambda w: F.translate(F.substring_index(w, "\u0002", -1), "o", "p")
    plain = lambda w: F.xxhash64(F.substring_index(w, "\u0002", 1))
    return F.transform(words, lambda w: F.when(~F.contains(w, F.lit("\u0002")), F.xxhash64(w))
                       .when(_is_value(w, reading), F.xxhash64(F.concat(F.lit("\u0002"), kind(w)))).otherwise(plain(w)))


def _windows(texts: DataFrame, readings: list[tuple[int, int]]) -> DataFrame:
    """Replace the column `words` by (reading, length, at, window): the hash of every window of each (reading, length); none if the text is shorter."""
    keys = [name for name in texts.columns if name != "words"]
    read = F.array(*[F.struct(F.lit(reading).alias("reading"), F.lit(length).alias("length"), _hashes(F.col("words"), reading).alias("hashes")) for reading, length in readings])
    # Rows first, then one hash for each: inside a lambda, Spark would interpret it instead of compiling it.
    placed = texts.select(*keys, F.inline(read)).select("*", F.posexplode("hashes").alias("at", "first")).filter(F.col("at") + F.col("length") <= F.size("hashes"))
    others = [F.when(F.col("length") > k, F.get("hashes", F.col("at") + k)) for k in range(1, max(length for _, length in readings))]
    return placed.select(*keys, "reading", "length", "at", F.xxhash64("reading", "first", *others).alias("window"))


def benchmark_windows(questions: DataFrame, size: int) -> DataFrame:
    """(window, item_id, item_text, reading, length, item_at, item_windows) of all questions (item_id, item_text, item_words).

    Windows that are mostly placeholders are left out. A question that has no others when all its capitals
    count as names gets exact windows, as long as the question if it is shorter than `size`.
    """
    items = questions.filter(F.get("item_words", F.lit(0)) != "").select("item_id", "item_text", F.col("item_words").alias("words"), F.col("item_words").alias("own"))
    plain = F.size(F.filter(F.slice("own", F.col("at") + 1, size), lambda w: ~_is_value(w, F.col("reading"))))
    templates = _windows(items, [(PLAIN_OPENERS, size), (NAMED_OPENERS, size)]).filter(plain >= min(MIN_PLAIN_WORDS, size))
    others = items.join(templates.filter(F.col("reading") == NAMED_OPENERS).select(*ITEM).distinct(), ITEM, "left_anti")
    exact = _windows(others, [(EXACT, length) for length in range(1, size + 1)]).filter(F.col("length") == F.least(F.size("own"), F.lit(size)))
    kept = templates.unionByName(exact).select("window", *ITEM, "reading", "length", F.col("at").alias("item_at"))
    return kept.join(kept.groupBy(*ITEM, "reading").agg(F.count(F.lit(1)).alias("item_windows")), [*ITEM, "reading"])


def contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that contain benchmark questions: doc_id, item_id, `coverage` and `reparameterised`.

    `docs` has doc_id and text, `benchmark` item_id and text. `coverage` is the share of the question's
    windows found with consistent values, in the reading that finds more. `reparameterised` says that some
    value differs. Questions that are shorter than a window or mostly values are found as exact copies only,
    whatever their case and punctuation. Null and empty texts match nothing. Documents or questions that occur several times under one id count once. Empty tables give no rows.
    """
    texts = benchmark.select("item_id", "text").distinct()
    questions = materialise(texts.select("item_id", F.xxhash64("text").alias("item_text"), _words(F.col("text")).alias("item_words")), "benchmark-questions")
    items = materialise(benchmark_windows(questions, window_words), "benchmark-windows")
    source = docs.select("doc_id", "text")
    exact = [(EXACT, row["length"]) for row in items.filter(F.col("reading") == EXACT).select("length").distinct().collect()]  # one for each length up to a window's
    readings = [(PLAIN_OPENERS, window_words), (NAMED_OPENERS, window_words), *exact]
    found = _windows(source.select("doc_id", _words(F.col("text")).alias("words")), readings).drop("length").withColumnRenamed("at", "doc_at")
    hits = materialise(found.join(items, ["window", "reading"]).drop("window"), "benchmark-hits")
    # The values behind the placeholders of both texts, window by window.
    # Written first: in one plan with the join below, a text's words would be worked out again for each of its windows.
    # The identifiers get files of their own, by whose size Spark can tell whether they are few enough to broadcast.
    touched = materialise(hits.select("doc_id").distinct(), "benchmark-hit-ids")
    found_in = source.join(touched, "doc_id").select("doc_id", _words(F.col("text")).alias("doc_words"))
    documents = materialise(found_in, "benchmark-hit-documents")
    within = lambda words, at: F.slice(words, F.col(at) + 1, F.col("length"))
    value = lambda word: F.substring_index(word, "\u0002", 1)
    slots = F.filter(F.arrays_zip(within("item_words", "item_at").alias("item"), within("doc_words", "doc_at").alias("doc")),
                     lambda pair: _is_value(pair["item"], F.col("reading")))
    # Sorted on both sides: Spark judges a table by its size in files, and these repeat so much that they grow a hundredfold in memory.
    matched = hits.hint("merge").join(documents, "doc_id").join(questions, ITEM).select("doc_id", *ITEM, "reading", "item_at", "item_windows", slots.alias("slots"))
    names = F.transform(F.filter("slots", lambda pair: pair["item"].rlike("\u0002[po]$")),
                        lambda pair: F.struct(value(pair["item"]).alias("item"), value(pair["doc"]).alias("doc")))
    different = lambda values: F.size(F.array_distinct(values))
    one_to_one = ((different(names) == different(F.transform(names, lambda pair: pair["item"])))
                  & (different(names) == different(F.transform(names, lambda pair: pair["doc"]))))
    consistent = matched.filter(one_to_one).withColumn("changed", F.exists("slots", lambda pair: value(pair["item"]) != value(pair["doc"])))
    return (consistent.groupBy("doc_id", *ITEM, "reading")
            .agg((F.countDistinct("item_at") / F.max("item_windows")).alias("coverage"), F.max("changed").alias("changed"))
            .filter(F.col("coverage") >= min_coverage)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("changed").alias("reparameterised")))


def without_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of `docs` in which no benchmark question was found.

    Rows are judged by their own text, also where they share a doc_id. Null texts stay, repeated rows
    stay or go together, and other columns come back as they were.
    """
    found = contaminated(docs.select(row_key(docs).alias("doc_id"), "text"), benchmark, **options)
    return rows_by_key(docs, found.select("doc_id"))


def contaminated_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark questions found in the whole `documents` table."""
    return contaminated(read_documents(spark, root), read_documents(spark, root, "benchmark"))
