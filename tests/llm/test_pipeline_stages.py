"""Pipeline stages on made-up rows: repeated doc_ids, equal rows, nulls, an empty table and an extra column."""

import pytest

from bazaar.llm import decontamination, language_id, simhash, token_files, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string"
WORDS = "the morning train carries many people from the small town to the harbour where ships wait for the tide and gulls cry over the water"
OTHER = "a careful baker mixes flour with salt and yeast before dawn and sells warm bread to everyone who passes the corner shop"
QUESTION = "How many apples does the farmer have left after he gives twelve of them to the children next door today"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, WORDS), (1, WORDS), (1, OTHER), (2, WORDS), (3, WORDS + " again"), (4, None), (5, ""), (6, QUESTION), (6, "Nothing of the kind stands in this text about rivers and hills"), (7, "12 34")]
    return spark.createDataFrame([(i, text, "eng", "site", None, "kept") for i, text in rows], SCHEMA).repartition(3)


def texts(df):
    assert {row._row for row in df.select("_row").distinct().collect()} <= {"kept"}
    return sorted((row.doc_id, row.text or "") for row in df.collect())


def test_near_copies(docs):
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    found = [text for _, text in texts(kept)]
    assert len(found) == len(set(found)) and OTHER in found and sum(text.startswith(WORDS) for text in found) in (1, 2) and found.count("") == 1
    assert texts(simhash.without_near_copies(docs.filter("doc_id = 1"))) == sorted([(1, WORDS), (1, OTHER)])


def test_contaminated_rows_go_alone(spark, docs):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert texts(decontamination.without_contamination(docs, benchmark)) == [row for row in texts(docs) if row[1] != QUESTION]


def test_rows_without_letters_go_alone(docs):
    kept = texts(language_id.identified_rows(docs))
    assert kept == [row for row in texts(docs) if row[1] not in ("", "12 34")]


def test_empty_table(spark, docs):
    none, benchmark = docs.limit(0), spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    for out in (language_id.identified_rows(none), simhash.without_near_copies(none), decontamination.without_contamination(none, benchmark)):
        assert out.columns == docs.columns and out.count() == 0
    assert token_files.token_file_digests(none, vocabulary.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_language_codes(spark):
    codes = {"en-GB": "en", "ENG": "en", "est": "est", " de_AT": "de", "": "", None: None}
    rows = spark.createDataFrame([(code,) for code in codes], "declared string")
    assert {row.declared: row.code for row in rows.select("declared", language_id._language_code(rows.declared).alias("code")).collect()} == codes


def test_benchmark_hits_are_not_broadcast(spark):
    """Rows are told apart by hashes here, and a long text may hold thousands of hits."""
    texts = spark.createDataFrame([(1, QUESTION)], "id long, text string")
    plan = decontamination.without_contamination(texts.toDF("doc_id", "text"), texts.toDF("item_id", "text"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [doc_id" in plan and "BroadcastHashJoin [doc_id" not in plan
