"""The corpus operators against brute force and exact round trips, on small tables made up for the tests."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest

from bazaar.llm import (components, decontamination, exact_dedup, language_id, mixing, personal_data, range_coder, repeated_passages,
                        simhash, token_counts, token_files, tool_calls, vocabulary)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
PASSAGE = " ".join(f"word{i}" for i in range(60))
# Made-up texts: null, empty and blank ones, copies, spacing variants, special strings, one very long text.
TEXTS = [None, "", "  ", "One  two three.", "One two\tthree.", "one", PASSAGE, "Before it. " + PASSAGE + " and after", PASSAGE.upper(),
         "don't\n\n stop  <|endoftext|> now é 日本 😀", "x" * 3000, PASSAGE + " " + "long text " * 30_000, "One two three."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, text, "en", None if i % 5 == 0 else f"s{i % 3}", None, "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row[0]: row for row in df.collect()}


def plain(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_exact_duplicates(docs, nothing):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in plain(docs).items()}
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    for i, row in by_id(exact_dedup.exact_duplicates(docs)).items():
        same = groups[texts[i]]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), i == min(same))
        assert row.text_sha256 == hashlib.sha256(texts[i].encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_texts_that_share_a_fingerprint_stay_apart(docs, monkeypatch):
    want = sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()))
    real = exact_dedup.map_batches

    def colliding(df, schema, convert):
        return real(df, schema, lambda batch: {**(out := convert(batch)), "print": [7] * batch.num_rows, "n_bytes": [1] * batch.num_rows})
    monkeypatch.setattr(exact_dedup, "map_batches", colliding)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want


def test_fingerprints_combine():
    data = bytes(range(256)) * 700
    for cut in (0, 1, 65_536, 100_000):
        pair = lambda x: (exact_dedup.fingerprint(x) >> 31, exact_dedup.fingerprint(x) & exact_dedup.PRIME)
        assert exact_dedup.combine(pair(data[:cut]), pair(data[cut:]), len(data) - cut) == pair(data)


def test_mix_meets_targets(spark, nothing):
    rows = [(i, "w " * (i % 40), None, None if i % 3 == 0 else ("big" if i % 3 == 1 else f"s{i % 7}"), None, None) for i in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_documents(table).join(table.select("doc_id", "source"), "doc_id").collect()
    taken, target = collections.Counter(), {}
    for row in out:
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row["size"] == row.doc_id % 40 and row.taken <= 3 * row["size"]
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r[0] % 40 for r in rows))
    assert mixing.mixed_rows(table).columns == table.columns
    assert mixing.mix_documents(nothing).count() == 0


def test_simhash_components(docs, nothing):
    found = by_id(simhash.simhash_components(docs))
    values = {i: int(row.fingerprint, 16) for i, row in found.items()}
    reach = {i: i for i in values}
    for _ in values:
        for i in values:
            reach[i] = min(reach[j] for j in values if (values[i] ^ values[j]).bit_count() <= 3)
    assert {i: row.component_id for i, row in found.items()} == reach
    assert found[1].fingerprint == "0" * 16
    assert simhash.simhash_components(nothing).count() == 0


def test_golay_keys_find_every_pair_within_three_bits(spark):
    random = np.random.default_rng(5)
    start = random.integers(-2**63, 2**63 - 1, 300)
    moved = [int(x) ^ sum(1 << int(b) for b in random.choice(62, int(random.integers(1, 4)), replace=False)) for x in start]
    pairs = simhash.near_pairs(spark.createDataFrame([(int(x),) for x in {*map(int, start), *moved}], "fingerprint long"))
    assert {(min(a, b), max(a, b)) for a, b in zip(map(int, start), moved)} <= {tuple(row) for row in pairs.collect()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101)], "a long, b long")
    assert {row.node: row.component for row in components.connected_components(links, "a", "b").collect()} == {
        **dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}


def test_repeated_passages(docs, nothing):
    texts = {i: t.encode() for i, t in plain(docs).items()}
    starts = collections.Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    for i, row in by_id(repeated_passages.remove_repeated_passages(docs)).items():
        gone = np.zeros(len(texts[i]), dtype=bool)
        for k in range(len(texts[i]) - 199):
            if starts[texts[i][k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert row.n_removed == gone.sum()
        assert bytes(row.kept_text) == np.frombuffer(texts[i], dtype=np.uint8)[~gone].tobytes()
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_token_counts_at_every_prefix(docs, nothing):
    path = vocabulary.tokenizer_path("byte_bpe_50k.json")
    tokenizer = vocabulary.load_tokenizer(path)
    texts = plain(docs)
    for i, row in by_id(token_counts.token_counts(docs, path, keep_steps=True)).items():
        assert row.n_tokens == len(tokenizer.encode(texts[i], add_special_tokens=False).ids)
        for end in range(0, min(len(texts[i]), 120) + 1):
            want = len(tokenizer.encode(texts[i][:end], add_special_tokens=False).ids)
            assert token_counts.tokens_in_prefix(bytes(row.steps), len(texts[i][:end].encode())) == want
    assert token_counts.token_counts(nothing, path).count() == 0


def test_token_files_round_trip(docs, nothing):
    path = vocabulary.tokenizer_path("byte_bpe_50k.json")
    found, start = by_id(token_files.token_file_digests(docs, path)), 0
    for i, text in sorted(plain(docs).items()):
        ids = [*vocabulary.load_tokenizer(path).encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(found[i])[1:] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert token_files.token_file_digests(nothing, path).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2047, 2048, 2049, 9000])
def test_range_coder_round_trip_and_damage(size):
    ids = (np.random.default_rng(size).zipf(1.4, size) % 20_000).astype(np.uint32)
    frame = range_coder.encode(ids)
    assert (range_coder.decode(frame) == ids).all()
    if size > 2000:
        damaged = bytearray(frame)
        damaged[-size // 2] ^= 255
        with pytest.raises(ValueError):
            range_coder.decode(bytes(damaged))


def test_contaminated_documents(spark, docs):
    question = "A train leaves Paris with 40 people and 12 km later it stops for 5 minutes near the old Bridge to wait"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    rows = [(1, "Intro text. " + question + " End."), (2, question.replace("40", "73").replace("12", "9").replace("Paris", "Berlin")),
            (3, "A train leaves the town and nobody knows when it will be back again"), (4, None)]
    found = {row.doc_id: row for row in decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert set(found) == {1, 2} and not found[1].reparameterised and found[2].reparameterised
    assert decontamination.without_contamination(docs, benchmark).count() == docs.count()


def test_hits_are_not_broadcast(spark):
    """A document may hold thousands of them, which fill few bytes in files and many in memory."""
    texts = spark.createDataFrame([(1, "A train leaves the old station at noon and nobody is there to see it")], "id long, text string")
    plan = decontamination.contaminated(texts.toDF("doc_id", "text"), texts.toDF("item_id", "text"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [doc_id" in plan and "BroadcastHashJoin [doc_id" not in plan


def test_a_full_word_table_keeps_the_words_of_the_texts_at_hand(monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHED_WORDS", 3)
    asked = []
    table = vocabulary.WordTable(lambda words: asked.extend(words) or [word.encode() for word in words])
    for texts in (["a b b c d", "e  b f "], ["", "g b c h", " e"]):
        assert table.results(texts) == [text.encode() for text in texts]
    assert asked.count(" b") == asked.count(" c") == 1


def test_words_beside_line_breaks_are_looked_up_once():
    asked = []
    table = vocabulary.WordTable(lambda words: asked.extend(words) or [word.encode() for word in words])
    texts = ["a one\ntwo", "b one\n\ntwo one", "c one\r\ntwo", "\nd one\n"]
    assert table.results(texts) == [text.encode() for text in texts]
    assert asked.count(" one") == 1 and {"\ntwo", "\n\ntwo", " one\r\ntwo", "\nd", "\n"} < set(asked)


def test_tokens_around_white_space_and_marks():
    """Texts made up for the test, with every mix of words, marks and white space."""
    path = vocabulary.tokenizer_path("byte_bpe_50k.json")
    tokenizer, rng = vocabulary.load_tokenizer(path), np.random.default_rng(5)
    parts = ["\n", "\n", "\n\n", " ", " ", " ", "\t", "\r\n", "\u00a0", "\u2028", "The", "Über", "end.", "don't", "x,\"", "été?!", "12", "да", "日本", "..."]
    texts = ["".join(rng.choice(parts, rng.integers(0, 9))) for _ in range(3000)]
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in vocabulary.token_ids(path).encode(texts)] == want
    counts = token_counts.prefix_counts(path)
    for text, steps in zip(texts[:600], counts.steps(texts[:600])):
        for end in range(len(text) + 1):
            assert token_counts.tokens_in_prefix(steps, len(text[:end].encode())) == len(tokenizer.encode(text[:end], add_special_tokens=False).ids)


@pytest.mark.parametrize("different", [50_000, 200_000])
def test_one_document_may_hold_a_whole_vocabulary(different):
    ids = np.random.default_rng(1).permutation(np.arange(different, dtype=np.uint32).repeat(2))
    (_, _, n, frame), = token_files._frames([1], [ids.astype("<u4").tobytes()])
    assert n == len(ids) and (range_coder.decode(frame) == ids).all()


def questions_found(spark, questions, texts):
    """(text number, question number) pairs, both from 0."""
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(questions)), "item_id long, text string"))
    return {(row.doc_id, row.item_id) for row in found.collect()}


def test_changed_numbers_may_coincide(spark):
    # Made-up questions.
    question = "In the shop there were {} pens and {} books on the shelf, and then the owner put {} more of them there before lunch"
    assert questions_found(spark, [question.format(4, 6, 3)], [question.format(5, 5, 3), question.format(7, 8, 9)]) == {(0, 0), (1, 0)}
    assert questions_found(spark, [question.format(5, 5, 3)], [question.format(4, 6, 3)]) == {(0, 0)}


def test_names_that_open_sentences_and_attached_units(spark):
    # Made-up questions.
    apples = "Tom has 5 apples. Tom buys 7 more apples at the market. Tom eats 3 apples. How many apples are left?"
    weights = "One box of 12kg and another of 5kg stand on a scale that holds 90kg before it breaks in two"
    texts = [apples.replace("Tom", "Anna"), weights.replace("12", "14").replace("5", "6").replace("90", "80"), apples.lower(), weights.replace("kg", " kg")]
    assert questions_found(spark, [apples, weights], texts) == {(0, 0), (1, 1), (2, 0), (3, 1)}


def test_short_questions_and_those_made_of_values(spark):
    # Made-up questions.
    questions = ["What is 12 times 7?", "What is 12 + 34 + 56 + 78 + 90 + 11?", "Which Large River Flows Through The Old Town Of Paris?", "", None]
    texts = [f"Here is one more: {question} Think well." for question in questions[:3]] + ["What is 13 times 7?", "", None]
    assert questions_found(spark, questions, texts) == {(0, 0), (1, 1), (2, 2)}


def test_repeated_benchmark_rows_count_once(spark):
    # Made-up questions; the second text of item 1 is much longer than the first.
    short, long = "A farmer counts the hens in the yard before the sun goes down", " ".join(f"other{i}" for i in "abcdefghijklmnopqrstuvwxyz")
    benchmark = spark.createDataFrame([(1, short), (1, short), (1, short), (1, long)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame([(5, short)], "doc_id long, text string"), benchmark).collect()
    assert [(row.doc_id, row.item_id, row.coverage) for row in found] == [(5, 1, 1.0)]


def test_personal_data(spark, nothing):
    # Made-up addresses and numbers; every seventh card number has a wrong digit.
    rows = [(i, f"Write to a.b{i}@mail.example.com or pay 4539 1488 0343 646{'8' if i % 7 == 0 else '7'} on day 12-{i}-20 1 2 3 from 10.0.0.{i} é +1 (555) 010-0{i:03}")
            for i in range(300)] + [(900, None), (901, "@ " * 50 + "1" * 5000)]
    found = by_id(personal_data.personal_data_digests(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows[:300]:
        row, at = found[i], text.index("a.b")
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, int(i < 256), int(i % 7 != 0), 1)
        assert row.spans.startswith(f"email:{at}:{text.index(' or')}")
    assert found[900].spans == "" and found[901].n_card == 0
    assert personal_data.personal_data_digests(nothing).count() == 0


def test_secrets_and_disguised_addresses(spark):
    # Made-up secrets and addresses, beside look-alikes that are harmless.
    words = "the committee wrote down what every farmer said about the early harvest before anyone left".split()
    carriers = [(i, " ".join(words[(i + j) % len(words)] for j in range(30))) for i in range(1500)]
    texts = {2001: ('Set password = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" first', "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"),
             2002: ("Ask jane at example dot com about it", "jane at example dot com"), 2003: ("Call (482) 555-7163 today", "482) 555-7163"),
             2004: ("It began on 2021-12-24 and ended", None), 2005: ("See early-harvest-report-2021 for more", None)}
    docs = spark.createDataFrame(carriers + [(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    _, thresholds, recalls = personal_data.train(docs)
    assert min(recalls.values()) >= 0.9 and min(thresholds.values()) >= 0.5
    found = by_id(personal_data.find_personal_data(docs))
    for i, (text, wanted) in texts.items():
        assert [text[span.start:span.stop] for span in found[i].added] == ([wanted] if wanted else [])
    assert not any(found[i].added for i, _ in carriers)


def test_language_on_held_out_rows(spark, data_root, nothing):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    hidden = table.selectExpr("doc_id id", "text", "if(doc_id % 5 = 0, null, lang) declared", "source host")
    found = language_id.identify_languages(hidden).join(table.selectExpr("doc_id id", "lang"), "id").filter("id % 5 = 0").collect()
    assert sum(row.language == row.lang for row in found) >= 0.97 * len(found)
    assert language_id.identified_rows(nothing).count() == 0


def test_texts_in_other_languages_are_rejected(spark, data_root):
    # Made-up sentences in Greek, Russian and Italian.
    others = ["Ο γάτος κάθεται στο παράθυρο και κοιτάζει τα πουλιά που πετούν πάνω από τη θάλασσα.",
              "Кошка сидит на окне и смотрит на птиц, которые летают над морем.",
              "Il gatto siede alla finestra e guarda gli uccelli che volano sopra il mare ogni mattina."]
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id id", "text", "lang declared", "source host")
    rows = table.unionByName(spark.createDataFrame([(-1 - i, text, None, None) for i, text in enumerate(others)], "id long, text string, declared string, host string"))
    found = language_id.identify_languages(rows).collect()
    assert {(row.id, row.language) for row in found if not row.accepted} == {(-1, "und"), (-2, "und"), (-3, "und")}


def test_tool_calls(spark):
    # Made-up conversations: a chain, a cycle, a wrong type, a call without result and a result without call.
    calls = spark.createDataFrame([("c", "1", 1, "find", '{"n": 2, "q": "x"}', None), ("c", "2", 3, "find", '{"q":"y","n":"z"}', "1"), ("c", "3", 5, "find", '{"q":"y"}', "2"),
                                   ("d", "1", 1, "find", "{}", "2"), ("d", "2", 2, "none", None, "1"), ("c", "3", 6, "find", "no json", None)],
                                  "conv_id string, call_id string, turn int, tool string, arguments string, parent_id string")
    results = spark.createDataFrame([("c", "1", 2, "r"), ("c", "2", 4, None), ("e", "9", 1, "lost")], "conv_id string, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "number", False)], "tool string, field string, type string, required boolean")
    rows = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert [(row.conv_id, row.call_id, row.turn) for row in rows if row.status == "repeated_id"] == [("c", "3", 6)]
    found = {(row.conv_id, row.call_id): row for row in rows if row.status != "repeated_id"}
    assert {key: (row.status, row.level) for key, row in found.items()} == {
        ("c", "1"): ("ok", 0), ("c", "2"): ("invalid", 1), ("c", "3"): ("no_result", 2), ("d", "1"): ("cycle", None), ("d", "2"): ("cycle", None), ("e", "9"): ("no_call", None)}
    assert found["c", "1"].record == '{"arguments":{"n":2,"q":"x"},"id":"1","result":"r","tool":"find"}'
    assert found["c", "2"].errors == ["wrong type of n"]


def test_repeated_call_identifiers_are_kept(spark):
    # Made-up calls and results: identifier 1 is called three times, twice alike, and answered twice.
    calls = spark.createDataFrame([("c", "1", 1, "find", "{}", None), ("c", "1", 3, "find", "{}", None), ("c", "1", 3, "find", "{}", None), ("c", "2", 5, "find", "{}", "1")],
                                  "conv_id string, call_id string, turn int, tool string, arguments string, parent_id string")
    results = spark.createDataFrame([("c", "1", 2, "r"), ("c", "1", 4, "s"), ("c", "2", 6, "t")], "conv_id string, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("find", "q", "string", False)], "tool string, field string, type string, required boolean")
    found = sorted((row.turn, row.call_id, row.status, row.level) for row in tool_calls.link_tool_calls(calls, results, schemas).collect())
    assert found == [(1, "1", "ok", 0), (3, "1", "repeated_id", None), (3, "1", "repeated_id", None), (4, "1", "repeated_id", None), (5, "2", "ok", 1)]
