"""Small, made-up tables with odd rows, against brute force, round trips and known answers."""

import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from wardstat.llm import contamination, extraction, fingerprints, language, lines, passages, quotes, similarity, tokens, urls
from wardstat.llm.arrays import Words, text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Random texts, near and exact copies, shared lines, a repeated id and row, NULLs and a text without words."""
    rng = random.Random(7)
    words = [f"w{k}" for k in range(300)] + ["Été", "ß", "漢字"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, shared = text(120), text(60)
    rows = [(k, text(40) + "\n" + text(12)) for k in range(10, 20)]
    rows += [(20, base), (21, base.replace("w1 ", "W1 ")), (22, base + " one more"), (23, base), (24, base[:200])]
    rows += [(30, text(30) + " " + shared + " " + text(5)), (31, shared + "\n" + text(70)), (5, text(3) + "\t" + shared)]
    rows += [(40, None), (41, ""), (42, " \n\t\n"), (43, "two words"), (44, "Two\nwords"), (None, base), (None, None), (20, base), (10, "another text with a repeated id")]
    return spark.createDataFrame(rows, DDL), rows


def shingles(text, n=5):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


def test_near_groups_match_brute_force(odd_documents):
    df, rows = odd_documents
    sets = [(doc, shingles(text)) for doc, text in rows]
    group = list(range(len(rows)))
    for i, (a, x) in enumerate(sets):
        for j, (b, y) in enumerate(sets[:i]):
            if None not in (a, b) and x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted(((doc, len(s), None if doc is None else min(d for (d, _), g in zip(sets, group) if g == group[k])) for k, (doc, s) in enumerate(sets)), key=repr)
    assert sorted(map(tuple, similarity.near_groups(df).collect()), key=repr) == want


def test_regions_link_like_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 40, 60).astype(np.uint64)
    sets = [np.unique(np.r_[rng.choice(base, rng.integers(44, 60), replace=False), rng.integers(0, 1 << 40, rng.integers(0, 9)).astype(np.uint64)]) for _ in range(60)]
    found = similarity._link_region(np.array([len(s) for s in sets]), np.concatenate(sets), 75)
    want = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(x, sets[j]))
            if 100 * both >= 75 * (len(x) + len(sets[j]) - both):
                want = [want[j] if g == want[i] else g for g in want]
    assert [[g == h for h in want] for g in want] == (found[:, None] == found[None]).tolist()


def test_a_region_of_distant_points_takes_memory_in_proportion():
    own = np.arange(1, 27_001, dtype=np.uint64).reshape(3000, 9)
    sets = np.c_[np.zeros(3000, np.uint64), own]  # one shingle in all of them, nine in one only
    tracemalloc.start()
    found = similarity._link_region(np.full(3000, 10), sets.ravel(), 75)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(found.tolist())) == 3000 and peak < 40 * sets.nbytes


def test_passages_match_brute_force(odd_documents):
    df, rows = odd_documents
    first = {}
    for doc, text in rows:
        found = WORD.findall(text or "")
        for k in range(len(found) - 49):
            if doc is not None:
                key = tuple(found[k : k + 50])
                first[key] = min(doc, first.get(key, doc))
    want = []
    for doc, text in rows:
        found = WORD.findall(text or "")
        gone = {k + i for k in range(len(found) - 49) if doc is not None and first[tuple(found[k : k + 50])] < doc for i in range(50)}
        want.append((doc, " ".join(w for k, w in enumerate(found) if k not in gone), len(found), len(gone)))
    assert sorted(map(tuple, passages.drop_repeated_passages(df).collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("batches", [1, 6])
def test_lines_match_brute_force(odd_documents, batches):
    df, rows = odd_documents
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                first[key(line)] = min(doc, first.get(key(line), doc))
    want = []
    for doc, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if doc is None or len(key(x)) < 10 or first[key(x)] >= doc]
        want.append((doc, "\n".join(kept), len(own), len(own) - len(kept)))
    assert sorted(map(tuple, lines.drop_repeated_lines(df, batches).collect()), key=repr) == sorted(want, key=repr)


def test_tokens_equal_tiktoken_and_decode_back(spark, odd_documents):
    vocabulary = tokens.load_vocabulary(tokens.vocabulary_path())
    known = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng, letters = random.Random(1), "aeiout nshrdl  ABC\n\t.,!'s1230éü漢🙂‍<|endoftext|>\x00"
    texts = [text for _, text in odd_documents[1]] + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(800)] + [None, "", "the" * 500]
    encoded = tokens.encode_documents(spark.createDataFrame(list(enumerate(texts)), DDL), vocabulary)
    for row in tokens.decode_documents(encoded, vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text), text
        assert (bytes(row.bytes), row.n_tokens) == (text.encode(), len(row.ids) // 4)


def test_edited_piece_is_encoded_like_a_new_one():
    vocabulary = tokens.load_vocabulary(tokens.vocabulary_path())
    piece = tokens.PrefixEncoding(vocabulary, b"internationalisation")
    piece.replace(5, 8, b"xyz")
    piece.append(b"ally")
    assert piece.ids() == tokens.PrefixEncoding(vocabulary, piece.data).ids() and piece.data == b"interxyzionalisationally"


def test_fingerprints_tell_copies_from_other_texts(odd_documents):
    df, rows = odd_documents
    marked = fingerprints.fingerprint_documents(df)
    pairs = fingerprints.with_next(marked, ["text", "fingerprint"]).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r.doc_id, r.text, r.next_text) for r in sorted(pairs, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text))] == [
        (doc, text or "", order[(k + 1) % len(order)][1] or "") for k, (doc, text) in enumerate(order)]
    a = marked.selectExpr("text AS a", "fingerprint AS x").distinct()
    b = marked.selectExpr("text AS b", "fingerprint AS y").distinct()
    for r in a.join(b, F.lit(True)).withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        x, y = shingles(r.a) if r.a == r.a.lower() else None, shingles(r.b)
        if r.a == r.b:
            assert r.x == r.y and r.near == 1
        elif x and y and r.b == r.b.lower():
            assert abs(r.near - len(x & y) / len(x | y)) < 0.25


def test_url_rules_and_model(spark):
    model = urls.train_url_model(urls.shipped_labels(spark))
    given = ["http://A.Example.com/en/1", "https://www.example.com/en/2?x", "http://b.net/fr/", "http://b.net#x", "https://casino-bets.example.org/en/5",
             "https://m.thorn.example.org/en/5", "no scheme", "", None, None]
    df = spark.createDataFrame([(u, "mine") for u in given], "url string, host string")
    got = {r.url: tuple(r)[1:5] for r in urls.judge_urls(df, model, ["com/", "www.example.com/en/"], ["example.com/en/", "net/fr/"]).collect()}
    assert got["http://A.Example.com/en/1"] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got["https://www.example.com/en/2?x"] == ("www.example.com", "/en/2", "www.example.com/en/", "allow")
    assert got["http://b.net/fr/"][2:] == ("net/fr/", "block") and got["http://b.net#x"][:3] == ("b.net", "", None)
    assert got["https://casino-bets.example.org/en/5"][3] == "block" and got["https://m.thorn.example.org/en/5"][3] == "allow"
    assert got["no scheme"][:3] == got[None][:3] == ("", "", None)


def test_languages_held_out(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    model = language.train_language_model(documents.where("doc_id % 4 <> 2"), per_language=60)
    tried = documents.where("doc_id % 4 = 2 AND length(text) > 60").withColumnRenamed("source", "score")
    rows = language.predict_language(tried, model).where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0 and all(0 <= r.score <= 1 for r in rows)
    none = language.predict_language(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "x")], DDL), model).collect()
    assert [r.lang_pred == "und" for r in sorted(none)] == [True, True, True, False]


def test_unsure_documents_stay_in_the_corpus(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    short = spark.createDataFrame([(-1, "a"), (-2, "12 !?"), (-3, None)], DDL)
    kept = corpus_pipeline.identify_language(spark, documents.unionByName(short, allowMissingColumns=True), "")
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-1]


def test_main_text_of_unseen_layouts():
    model = extraction.train_page_model(extraction.shipped_training_pages())
    page = """<title>No</title><script>var a = "<p>no</p>";</script><nav><a href=x>Menu</a></nav><article><h1>Title &amp; more</h1>
    <p>First <b>bold</b>
    line here.<br>Same block.<p>Second &lt;one&gt;, long enough to be a sentence.</p><div class="ads">Buy this now, it is cheap.</div>
    <section class="comments"><p>I liked this text very much.</p></section></article><footer><p>All rights reserved.</p></footer>"""
    want = "Title & more\n\nFirst bold line here. Same block.\n\nSecond <one>, long enough to be a sentence."
    assert extraction.main_text(page, model) == want
    assert [extraction.main_text(p, model) for p in (None, "", "<!-- open", "<script>x")] == [""] * 4


@pytest.mark.parametrize("markup", ['<svg class="icon"/>', "<math/>", "<svg>", "<object data=x>", "<noscript>", "<iframe src=x>", "<template>", "<svg><title>no</title></svg>", "<svg-icon>"])
def test_markup_inside_an_article_hides_no_text(markup):
    page = f"<article><p>One {markup}two.</p><p>Three.</p><svg><path/></svg><p>Four.</p></article>"
    assert " ".join(block.text for block in extraction.leaf_blocks(page)) == "One two. Three. Four."


def test_formulas_stay_in_their_sentence():
    page = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><script>if (a</b>c) {}</script><style>p {}"
    assert [block.text for block in extraction.leaf_blocks(page)] == ["So x=2 holds."]


def test_contamination_survives_replaced_words(spark, odd_documents):
    rng = random.Random(5)
    item = [f"q{k}" for k in range(30)]
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    clean = [f"q{rng.randrange(30)}" for _ in range(200)]
    docs = odd_documents[0].unionAll(spark.createDataFrame([(100, "a b " + " ".join(item).upper()), (101, " ".join(changed)), (102, " ".join(clean)), (103, " ".join(item[:9]))], DDL))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (None, "x"), (3, ""), (4, "too short")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert set(got) == {(100, 1), (101, 1)} and (got[100, 1].start_word, got[100, 1].n_matched) == (2, 30)


def test_contamination_finds_every_passage_that_counts():
    # Made-up items; "other" stands for a replaced word.
    def search(size, edits):
        item = [f"q{k}" for k in range(size)]
        block = contamination.Benchmark.of([1], [" ".join(item)], 13, 0.75)
        texts = [" ".join(["a", "b", *("other" if k in gone else w for k, w in enumerate(item)), "c"]) for gone in edits]
        data, offsets = next(text_chunks(pa.array(texts)))[2:]
        return list(block.passages(Words(data, offsets, fold_case=True)))

    def found(size, gone):
        return [tuple(x[2:]) for x in search(size, [gone])]

    assert found(19, {2, 9, 16}) == [(2, 19, 16)]
    assert found(30, set(range(12, 18))) == [(2, 30, 24)]
    assert found(30, set(range(8, 25))) == [] and found(3, {1}) == []
    assert found(1, ()) == [(2, 1, 1)] and found(3, ()) == [(2, 3, 3)]
    for size in range(5, 18):
        most = size - min(13, -(-3 * size // 4))
        every = list(itertools.combinations(range(size), most))
        assert {text for text, *_ in search(size, every)} == set(range(len(every))), size


def test_contamination_by_a_common_opening_needs_little_memory():
    """Made-up questions that all begin with the same words, and a document that repeats these: six million pairs of equal seeds."""
    opening = "which of the following is"
    items = [f"{opening} " + " ".join(f"q{k}x{n}" for n in range(15)) for k in range(4000)]
    block = contamination.Benchmark.of(list(range(4000)), items, 13, 0.75)
    text = " ".join(f"{opening} word{k}" for k in range(1500)) + " " + items[1234]
    data, offsets = next(text_chunks(pa.array([text])))[2:]
    words = Words(data, offsets, fold_case=True)
    tracemalloc.start()
    found = set(block.passages(words))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(0, 1234, 9000, 20, 20)} and peak < 300e6


def test_best_stretch_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(200):
        same = rng.random(rng.integers(1, 30)) < 0.7
        most = max((int(same[a:b].sum()) for a in range(len(same)) for b in range(a + 1, len(same) + 1) if 4 * same[a:b].sum() >= 3 * (b - a)), default=0)
        first, last, matched = contamination.best_stretch(same, 0.75)
        assert matched == most == same[first:last].sum() and 4 * matched >= 3 * (last - first)


def test_conversations_from_quotes(spark):
    # Made-up messages; two threads begin with the same words.
    rows = [(1, "user", "Where is the key?"), (2, "bot", "> Where is the key?\nUnder the mat."), (5, "user", "Where is the key?"),
            (6, "bot", "> where is  the key?\n\nIn the shed."), (7, "user", "> > Where is the key?\n> In the shed.\nThanks!"), (8, "user", None), (9, "user", "> never said\nHm."), (None, "user", "x")]
    got = quotes.build_conversations(spark.createDataFrame(rows, "message_id bigint, role string, text string")).collect()
    assert sorted((r.conversation_id, r.turn, r.message_id, r.reply_to, r.text) for r in got) == [
        (1, 0, 1, None, "Where is the key?"), (1, 1, 2, 1, "Under the mat."), (5, 0, 5, None, "Where is the key?"),
        (5, 1, 6, 5, "In the shed."), (5, 2, 7, 6, "Thanks!"), (8, 0, 8, None, ""), (9, 0, 9, None, "Hm.")]


def test_whole_passages_decide_who_is_answered(spark):
    # Made-up messages: later ones repeat single lines of the first.
    rows = [(1, "Hello all,\nthe pump is broken.\nRegards"), (2, "Hello all,\nlunch is ready."), (3, "It rains.\nRegards"), (4, "the pump is broken."),
            (5, "> Hello all,\n> the pump is broken.\n> Regards\nI'll fix it."), (6, "> Hello all,\nHi!\n> the pump is broken.\nAgain?\n> Regards\nBye"),
            (7, "> the pump is broken.\n> Regards\nStill?"), (8, "> lunch is ready.\n> Bring a friend.\nYes"), (9, "> > Hello all,\n> > lunch is ready.\n> unknown\nNo")]
    got = quotes.link_replies(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {5: 1, 6: 1, 7: 1, 8: 2, 9: 2}


def test_quotes_of_many_lengths_beside_a_long_message(spark):
    """Made-up messages: one of 10,000 lines, replies that quote 1 to 300 of them, and a few that quote lines out of order."""
    line = lambda k: f"made-up line {k}"
    rows = [(1, "\n".join(map(line, range(10_000))))]
    rows += [(k + 1, "\n".join(f"> {line(n)}" for n in range(7 * k, 8 * k)) + "\nSeen.") for k in range(1, 301)]
    rows += [(1000, f"> {line(5)}\n> {line(4)}\n> unknown\nWhat?"), (1001, "> unknown\n> lines\nNo.")]
    got = quotes.link_replies(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {k: 1 for k in [*range(2, 302), 1000]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    vocabulary = tokens.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for result in (similarity.near_groups(none), passages.drop_repeated_passages(none), lines.drop_repeated_lines(none), tokens.encode_documents(none, vocabulary),
                   fingerprints.with_next(none, ["text"]), contamination.find_contamination(none, spark.createDataFrame([], "item_id bigint, text string")),
                   quotes.build_conversations(spark.createDataFrame([], "message_id bigint, role string, text string"))):
        assert result.count() == 0


def test_repeated_lines_take_time_in_proportion(spark):
    """Two copies of a text of 200,000 lines; a search per line through all dropped ones would take hours."""
    text = "\n".join(f"a made-up line {k}" for k in range(200_000))
    got = lines.drop_repeated_lines(spark.createDataFrame([(1, text), (2, text)], DDL)).select("doc_id", "n_lines", "n_dropped", F.length("text")).collect()
    assert sorted(map(tuple, got)) == [(1, 200_000, 0, len(text)), (2, 200_000, 200_000, 0)]


def test_url_filter_works_after_observed_metrics(spark):
    from pyspark.sql import Observation

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    model = urls.train_url_model(urls.shipped_labels(spark))
    judged = urls.judge_urls(spark.createDataFrame([("http://a.example.org/x",), (None,)], "url string"), model)
    assert seen.get["n"] == 3 and judged.repartition(2).count() == 2 and {r.verdict for r in judged.collect()} <= {"allow", "block"}


def test_pipeline_keeps_documents_that_only_share_a_short_item(spark, tmp_path):
    """Made-up benchmark items: one word, which occurs anywhere, and a sentence."""
    item = "which of the seven rivers in this invented land runs north before it meets the sea"
    spark.createDataFrame([(1, "Yes"), (2, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = spark.createDataFrame([(1, "Yes we walked to the river"), (2, f"He asked {item} and left"), (3, None)], DDL)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path)).collect()) == [1, 3]


def test_stray_quotes_in_tags_hide_no_text():
    page = """<p>One <a title='it's'>two</a> three.</p><p class="a"">Four don't stop.</p><p data-x="a > b">Five.</p>"""
    assert [block.text for block in extraction.leaf_blocks(page)] == ["One two three.", "Four don't stop.", "Five."]
