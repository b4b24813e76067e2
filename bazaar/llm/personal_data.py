"""Find personal data and secrets: exact patterns, plus candidates chosen by boosted trees.

Four patterns (e-mail, IP address, payment card, phone) give the spans that always count. Three
broad generators propose further, overlapping spans: long runs of digits and separators, anything
around an @ or a spelled-out "at", and long codes that mix letters and digits. Gradient-boosted
trees judge them by format and context. They learn from the exact spans, and from made-up
examples set among the words of sampled texts: secrets, disguised addresses and numbers in other
notations, beside harmless look-alikes such as dates, file names and amounts. For each generator,
a threshold calibrated on held-out candidates selects the spans to add. Finding and scoring are
DataFrame expressions; training uses Spark ML on a bounded sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_documents, temporary_tables, text_column

TRAINING_DOCUMENTS = 20_000  # about so many documents, chosen by hash, give the candidates to learn from
EXAMPLES = 4  # made-up examples set among the words of each of these documents
MIN_PRECISION = 0.9
KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its characters starts or where the last match ended. Possessive
# quantifiers keep long runs linear; a card's digits are counted by the pattern itself.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"(?<![0-9])[0-9](?:[ ().-]{0,3}+[0-9]){5,30}+",
    "handle": r"(?<!\S)[^\s@()\[\]]{1,64}+(?:@| ?[(\[]at[)\]] ?| at (?=[^\s()\[\]]{1,64}+ ?[(\[]?dot\b))[^\s@()\[\]]{1,64}+(?: ?[(\[]dot[)\]] ?[a-z]{2,10}| dot [a-z]{2,10})?",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{12,}+",
}
# Examples to learn from: the generator that should find them, and text before | the example | text after.
SECRET_NAMES = ("token", "api_key", "secret", "password", "auth")
PERSONAL = (
    ("secret", '{name} = "|{hex}|"'), ("secret", "{name}: |{mixed}|"), ("secret", "{name}=|{word}{mixed}|"), ("secret", "Bearer |{mixed}|"), ("secret", "|{hex}|"),
    ("handle", "|{word} at {other} dot com|"), ("handle", "|{word}## (at) {other} (dot) org|"), ("handle", "|{word}[at]{other}[dot]net|"),
    ("handle", "|{word}.{other}@{word} dot com|"), ("number", "|(###) 555-####|"), ("number", "|###-555-####|"), ("number", "|###-##-####|"),
    ("number", "|4### #### #### ####|"), ("number", "|################|"))
HARMLESS = (
    ("secret", "|{word}-{other}-{word}-20##|"), ("secret", "|IMG_20##1#2#_######|.jpg"), ("secret", "|docs/{word}/{other}/page##|.html"),
    ("secret", "|20##-1#-2#T##|:30"), ("secret", "|{word}-{other}-chapter-#|"), ("secret", "|{word}{other}{word}{other}#|"), ("handle", "|@{word}{other}|"),
    ("handle", "|# @ ##|"), ("handle", "|{word}@#|"), ("number", "|20##-1#-2#|"), ("number", "|2#.1#.20##|"), ("number", "|## 000 000|"),
    ("number", "|#.#########|"), ("number", "|#######|"), ("number", "|20## - 20##|"), ("number", "|## ## ## ## ##|"),
    ("number", "|1#.30 - 1#.45|"))
# What a text must hold for a pattern to be tried at all.
NEEDS = {"email": "@", "phone": r"\+[0-9]", "handle": r"@|[(\[]at[)\]]| dot "}


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """(start, stop, rank, kind, value) of each match, in code points; stop is exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    rank = [*KINDS, *GENERATORS].index(kind)
    pairs = F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("value")), F.lit(1), F.size(found))
    spans = F.aggregate(
        pairs, F.expr("named_struct('at', 0L, 'out', cast(array() as array<struct<start:bigint,stop:bigint,rank:int,kind:string,value:string>>))"),
        lambda state, pair: F.struct(
            (state["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("at"),
            F.concat(state["out"], F.array(F.struct((state["at"] + F.length(pair["gap"])).alias("start"),
                                                    (state["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("stop"),
                                                    F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), pair["value"].alias("value")))).alias("out")),
        lambda state: state["out"])
    none = F.expr("cast(array() as array<struct<start:bigint,stop:bigint,rank:int,kind:string,value:string>>)")
    return F.when(F.rlike(text, F.lit(NEEDS.get(kind, "[0-9]"))), spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Sum of the digits, every second one from the right doubled, is a multiple of ten."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.rlike(part, F.lit(r"^0*+(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])?$"))),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _exact(text: Column, kind: str) -> Column:
    return F.filter(_spans(text, kind, PATTERNS[kind]), lambda span: _VALID[kind](span["value"]))


def _base(text: Column) -> Column:
    return F.concat(*[_exact(text, kind) for kind in KINDS])


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _context(span: Column, text: Column) -> Column:
    """The span with the 24 characters before it and the one after it."""
    start = F.greatest(span["start"] - 24, F.lit(0))
    return span.withField("before", F.substring(text, (start + 1).cast("int"), (span["start"] - start).cast("int"))) \
        .withField("after", F.substring(text, (span["stop"] + 1).cast("int"), F.lit(1)))


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    value = span["value"]
    count = lambda characters: (F.length(value) - F.length(F.regexp_replace(value, characters, ""))).cast("double")
    before = lambda pattern: F.rlike(span["before"], F.lit(pattern)).cast("double")
    return [span["rank"].cast("double"), F.length(value).cast("double"), count("[0-9]"), count(r"\."), count(" "), count("-"), count("[()\\[\\]]"), count("@"),
            count(r"\p{L}"), count("[_/+=]"), count("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"), F.size(F.array_distinct(F.split(value, ""))).cast("double"),
            before(r"[\p{L}=\"':/]$"), before(r"\+$"), before(r"[=:]\s*[\"']?$"), before(r"(?i)(?:token|key|secret|pass\w*|pwd|auth\w*|bearer)\W{1,5}$"),
            F.rlike(span["after"], F.lit(r"[\p{L}\"'/%]")).cast("double"), F.length(F.regexp_extract(value, r"^[^ .-]*", 0)).cast("double")]


def _fill(pattern: Column, seed: Column, word: Column, other: Column) -> Column:
    """A made-up text: each # becomes a digit, and names in braces become codes or words."""
    code = F.sha2(seed, 256)
    digits = F.rpad(F.regexp_replace(code, "[a-f]", ""), 64, "3604718295")
    parts = {"{hex}": F.substring(code, 1, 40), "{mixed}": F.substring(F.base64(F.unhex(code)), 1, 32), "{word}": word, "{other}": other,
             "{name}": F.element_at(F.array(*map(F.lit, SECRET_NAMES)), (F.pmod(F.xxhash64(seed), F.lit(len(SECRET_NAMES))) + 1).cast("int"))}
    text = F.array_join(F.transform(F.split(pattern, ""), lambda c, i: F.when(c == "#", F.substring(digits, i + 1, F.lit(1))).otherwise(c)), "")
    return reduce(lambda filled, part: F.replace(filled, F.lit(part), parts[part]), parts, text)


def _examples(docs: DataFrame) -> DataFrame:
    """Candidates found in made-up examples that stand between a dozen words of a document: doc_id, span and label."""
    words = docs.select("doc_id", F.split("text", " ").alias("words"), F.explode(F.sequence(F.lit(1), F.lit(EXAMPLES))).alias("n"))
    seed = F.concat_ws(":", F.col("doc_id").cast("string"), F.col("n").cast("string"))
    placed = words.withColumn("at", (F.pmod(F.xxhash64(seed), F.size("words")) + 1).cast("int")) \
        .select("doc_id", seed.alias("seed"), F.slice("words", F.col("at"), F.lit(6)).alias("left"), F.slice("words", F.col("at") + 6, F.lit(6)).alias("right"))
    plain = lambda n: F.coalesce(F.nullif(F.lower(F.regexp_replace(F.try_element_at("left", F.lit(n)), r"[^A-Za-z]", "")), F.lit("")), F.lit("notes"))
    ranks = [*KINDS, *GENERATORS]
    patterns = F.array(*[F.struct(F.lit(ranks.index(kind)).alias("rank"), F.lit(label).alias("label"), F.lit(pattern).alias("pattern"))
                         for label, listed in ((1.0, PERSONAL), (0.0, HARMLESS)) for kind, pattern in listed])
    made = placed.withColumn("made", F.element_at(patterns, (F.pmod(F.xxhash64("seed", F.lit(1)), F.size(patterns)) + 1).cast("int")))
    made = made.withColumn("parts", F.split(_fill(F.col("made.pattern"), F.col("seed"), plain(1), plain(2)), r"\|"))
    lead, value, tail = (F.col("parts")[i] for i in range(3))
    text = F.concat(F.concat_ws(" ", "left"), F.lit(" "), lead, value, tail, F.lit(" "), F.concat_ws(" ", "right"))
    made = made.withColumn("start", F.length(F.concat_ws(" ", "left")) + 1 + F.length(lead)).withColumn("stop", F.col("start") + F.length(value)).withColumn("text", text)
    spans = made.select("doc_id", "made", "start", "stop", "text", F.explode(F.concat(*[_spans(F.col("text"), k, p) for k, p in GENERATORS.items()])).alias("span"))
    same = (F.col("span.rank") == F.col("made.rank")) & (F.col("span.start") < F.col("stop")) & (F.col("start") < F.col("span.stop"))
    return spans.filter(same).select("doc_id", _context(F.col("span"), F.col("text")).alias("span"), F.col("made.label").alias("label"))


def _proposed(docs: DataFrame) -> DataFrame:
    """Per document its exact spans `base`, and `candidates` with their context."""
    found = docs.withColumn("base", _base(F.col("text"))).withColumn("proposed", F.concat(*[_spans(F.col("text"), k, p) for k, p in GENERATORS.items()]))
    return found.withColumn("candidates", F.transform("proposed", lambda span: _context(span, F.col("text")))).drop("proposed", "text")


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["stop"]) & (span["start"] < other["stop"]))


def _tree(node, features: list[Column]) -> Column:
    """A fitted tree as an expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= F.lit(float(split.threshold())), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def _score(model: GBTClassificationModel, features: Column) -> Column:
    """Probability that a candidate with these features is personal data."""
    numbers = [features[i] for i in range(model.numFeatures)]
    margin = reduce(lambda a, b: a + b, [_tree(tree._java_obj.rootNode(), numbers) * F.lit(float(weight)) for tree, weight in zip(model.trees, model.treeWeights)])
    return 1 / (1 + F.exp(-2 * margin))


def train(docs: DataFrame, sample: int = TRAINING_DOCUMENTS, min_precision: float = MIN_PRECISION) -> tuple[GBTClassificationModel, dict[str, float], dict[str, float]] | None:
    """Boosted trees, each generator's threshold and its recall on held-out candidates; None where the sample has only one kind of candidate.

    A candidate is personal data if it overlaps an exact span or a made-up personal example, and harmless
    if it overlaps a made-up harmless one. The texts' other candidates teach nothing, as nobody labelled
    them. Three quarters of the documents train the trees; on the rest, a threshold is the lowest score,
    at least one half, from which on `min_precision` holds.
    """
    share = max(1, docs.count() // sample)
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("doc_id", text_column(docs))
    found = _proposed(chosen).select("doc_id", "base", F.explode("candidates").alias("span"))
    labelled = found.filter(_overlaps(F.col("span"), F.col("base"))).select("doc_id", "span", F.lit(1.0).alias("label")).unionByName(_examples(chosen))
    numbers = [f.alias(f"f{i}") for i, f in enumerate(_features(F.col("span")))]
    with temporary_tables(docs.sparkSession) as keep:
        table = keep(labelled.select((F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("held_out"), F.col("span.kind").alias("kind"), "label", *numbers),
                     "personal-data-candidates")
        if table.filter("not held_out").select("label").distinct().count() < 2:
            return None
        assembled = VectorAssembler(inputCols=[f"f{i}" for i in range(len(numbers))], outputCol="features").transform(table)
        model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(assembled.filter("not held_out"))
        scored = model.transform(assembled.filter("held_out")).select("kind", F.floor(vector_to_array("probability")[1] * 100).alias("bin"), "label")
        bins = scored.groupBy("kind", "bin").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("bin")).collect()  # at most 101 rows a generator
    thresholds, recalls = {}, {}
    for kind in GENERATORS:
        rows, right, n = [row for row in bins if row["kind"] == kind], 0.0, 0
        thresholds[kind], recalls[kind] = 1.01, 0.0
        for row in rows:
            right, n = right + row["right"], n + row["n"]
            if row["bin"] >= 50 and right and right >= min_precision * n:
                thresholds[kind], recalls[kind] = row["bin"] / 100, right / sum(r["right"] for r in rows)
    return model, thresholds, recalls


def _listed(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """doc_id, `base` (exact spans) and `added` (candidates that the trees select and no exact span covers).

    Each span has start and stop in code points (stop exclusive), kind and value. Options are those of
    `train`. Null and empty texts have no spans; each input row gives one row; an empty table gives none.
    """
    trained = train(docs, **options)
    found = _proposed(docs.select("doc_id", text_column(docs)))
    if trained is None:
        return found.select("doc_id", "base", F.filter("base", lambda span: F.lit(False)).alias("added"))
    model, thresholds, _ = trained
    fresh = F.transform(F.filter("candidates", lambda span: ~_overlaps(span, F.col("base"))), lambda span: span.withField("features", F.array(*_features(span))))
    needed = lambda span: reduce(lambda rest, kind: F.when(span["kind"] == kind, thresholds[kind]).otherwise(rest), thresholds, F.lit(1.01))
    return found.withColumn("fresh", fresh).select("doc_id", "base", F.filter("fresh", lambda span: _score(model, span["features"]) >= needed(span)).alias("added"))


def personal_data_digests(docs: DataFrame, **options) -> DataFrame:
    """Counts of exact spans by kind, the digest of their list, the list of all spans, and how many the trees added."""
    found = find_personal_data(docs, **options)
    counts = [_count("base", kind).alias(f"n_{kind}") for kind in KINDS]
    added = F.transform("added", lambda s: s.dropFields("before", "after", "features"))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", added)).alias("spans"),
                        F.size("added").cast("long").alias("n_added"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole `documents` table."""
    return personal_data_digests(read_documents(spark, root))
