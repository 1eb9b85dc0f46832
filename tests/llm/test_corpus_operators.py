"""The text, page and vector operators on small hand-made tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_root
from stratus.llm import (bpe, fertility, html_text, jaccard, jobs, licences, neighbours, packing, toxicity, url_templates,
                         warc)
from stratus.session import new_work_dir


WORDS = """river house green small table window garden street paper light music story winter summer morning evening bread
water stone bridge market letter number answer question teacher student doctor village mountain forest ocean island train
station ticket travel weather cloud yellow orange purple silver golden simple gentle quiet early early later always often
seldom almost nearly walk carry bring follow build listen write read open close begin finish learn teach""".split()


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def documents(spark, texts: list[str | None]):
    """Documents numbered from 0, with a column whose name clashes with one of the results."""
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int")


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body class="nav-open">
<header>Site name</header><nav><a href=/>Home</a></nav><div id="content" class="has-sidebar content"><h1>Big  news</h1>
<p>First &amp; <b>last</b> words<br>go here.</p><div class="ad">Buy now</div><p>Second part of the text.</p></div>
<section class="comments"><p>First! I disagree with all of this text.</p></section><footer>&copy; Us</footer>"""


def test_main_text_leaves_out_side_matter():
    expected = "Big news\nFirst & last words go here.\nSecond part of the text."
    assert html_text.main_text(PAGE, {}) == expected
    assert html_text.main_text(None, {}) == html_text.main_text("", {}) == html_text.main_text("<nav>a b</nav>", {}) == ""
    assert html_text.main_text("<p>" + "word " * 50_000, {}).count("word") == 50_000


@pytest.mark.parametrize("between", [
    "<nav>" + "<li><a>Part</a></li>" * 40 + "</nav>", "<div class=ad>" + "<p><b>Buy</b></p>" * 100 + "</div>",
    "<form>" + "<label><i>Name</i></label>" * 100 + "</form>", "<ul>" + "<li><a>Part</a></li>" * 100 + "</ul>",
    "<table>" + "<tr><td>1</td><td></td></tr>" * 100 + "</table>",
    "<ul><li>" + "long " * 90 + "</li>" + "<li><a>Part</a></li>" * 200 + "</ul>"])
def test_long_elements_within_an_article_do_not_cut_it(between):
    page = f"<main><ul>{'<li><a>Link</a></li>' * 50}</ul></main><article><p>{'before ' * 60}</p>{between}<p>{'after ' * 60}</p></article>"
    text = html_text.main_text(page, {"li": -1.0, "p": -0.02})
    assert text.count("before") == text.count("after") == 60 and "Link" not in text


@pytest.mark.parametrize("attribute", ['style="overflow:hidden"', 'aria-hidden="false"', 'data-id="ad-12"', 'title="a < b > ad"', ""])
def test_articles_keep_their_first_and_last_lists(attribute):
    end = "<ul>" + "<li>one</li>" * 20 + "</ul><table>" + "<tr><td>1</td></tr>" * 30 + "</table><div><div>Caption</div></div>"
    page = f"<ul><li>Link</li></ul><div {attribute}><article><ul><li>Part</li></ul><h1>Head</h1><p>{'word ' * 60}</p>{end}</article></div>"
    lines = html_text.main_text(page, {"li": -1.0, "p": -0.02}).split("\n")
    assert lines == ["Part", "Head", " ".join(["word"] * 60), *["one"] * 20, *["1"] * 30, "Caption"]


@pytest.mark.parametrize("markup", ["<div>", "<a ", '<a "', "<title ", "<b '", "<div></x>", "<!--", "<p><li>"])
def test_broken_markup_takes_linear_time(markup):
    began = time.process_time()
    html_text.main_text("<p>some words</p>" + markup * (1_000_000 // len(markup)), {})
    assert time.process_time() - began < 5


def test_tag_weights_come_from_labelled_pages(spark):
    page = "<ul><li>a</li></ul><article><p>one two</p><p>three</p></article>"
    weights = html_text.learn_weights(spark.createDataFrame([(page,), (None,)], "html string"))
    assert weights["li"] < weights["p"] < 0
    assert html_text.learn_weights(spark.createDataFrame([], "html string")) == {}


def test_copies_of_one_page_do_not_set_the_tag_weights(spark):
    hot = "<ul><li>a</li></ul><article><h2>one</h2></article>"
    others = [f"<h2>{i}</h2><h2>b</h2><article><p>one</p></article>" for i in range(30)]
    pages = spark.createDataFrame([(page,) for page in [hot] * 300 + others], "html string")
    assert html_text.learn_weights(pages, labelled_pages=100)["h2"] < -0.5


def test_search_finds_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).astype("float32") * rng.uniform(0.5, 2, size=(1500, 1)).astype("float32")
    vectors[100:160] = vectors[100]  # equal vectors: ties go to the smallest ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    index = neighbours.build_index(table, k=10, shard_rows=500)
    found = neighbours.search(index, table.where("vec_id % 20 = 0"), k=10, block_queries=40).collect()
    assert len(found) == 75 * 10
    hits = 0
    for query in range(0, 1500, 20):
        score = vectors.astype("float64") @ vectors[query].astype("float64")
        score[query] = -np.inf
        exact = np.lexsort((np.arange(1500), -np.round(score, 9)))[:10]
        mine = [row.vec_id for row in sorted(found, key=lambda r: r["rank"]) if row.query_id == query]
        hits += len(set(mine) & set(exact.tolist()))
    assert hits / 750 >= 0.95


def test_small_and_empty_vector_tables(spark):
    kind = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], kind)
    found = neighbours.search(neighbours.build_index(few, k=5), few, k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (1, 2), (1, 0), (2, 1), (2, 0)]
    none = spark.createDataFrame([], kind)
    assert neighbours.search(neighbours.build_index(none, k=5), none, k=5).count() == 0


def test_quality_measures_and_verdicts(spark):
    prose = [" ".join(random.Random(i).choices(WORDS, k=100)) for i in range(60)]
    noise = " ".join("%x" % random.Random(i).getrandbits(64) for i in range(80))
    docs = documents(spark, prose + [noise, None, "", "a\n\na\nb\nb c", "x y z x y z"])
    measure = fertility.measure([tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_multi_50k.tiktoken")])
    measured = docs.select("doc_id", measure("text").alias("m")).cache()
    rows = {r.doc_id: r for r in fertility.judge(measured, fertility.fit_bands(measured, F.col("m.script")), F.col("m.script")).collect()}
    assert all(rows[i].kept for i in range(60))
    assert not rows[60].kept and rows[60].m.n_words == 80
    assert rows[61].m.n_words == rows[62].m.n_words == 0 and not rows[61].kept
    assert (rows[63].m.n_dup_lines, rows[63].m.word_chars) == (1, 5)
    assert rows[64].m.n_repeat_words == 6
    none = measured.limit(0)
    assert fertility.judge(none, fertility.fit_bands(none, F.col("m.script")), F.col("m.script")).count() == 0


def test_words_are_split_as_by_the_full_pattern():
    encoding, _ = fertility.vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    full = packing.tokenizer(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in ["", " it's 42 words, (really) %%% über 東京 x2", " " + "a" * 100_000, " <|endoftext|> \0 \U0001f600"]:
        assert encoding.encode_ordinary(text) == full.encode_ordinary(text)


def test_relative_entropy_matches_counts_of_each_run():
    def plain(run: list[int]) -> float:
        shares = [run.count(i) / len(run) for i in set(run)]
        return -sum(p * math.log(p) for p in shares) / math.log(len(run))

    for size in (2, 5, 63, 64, 65, 128, 300):
        ids = random.Random(size).choices(range(20), k=size)
        runs = [ids[at:at + 64] if at + 64 <= size else ids[-64:] for at in range(0, size, 64)]
        assert fertility.relative_entropy(np.array(ids)) == pytest.approx(sum(map(plain, runs)) / len(runs))
    assert fertility.relative_entropy(np.array([], int)) == fertility.relative_entropy(np.array([3])) == 0
    assert fertility.relative_entropy(np.zeros(200, int)) == pytest.approx(0)


def test_band_widths_reject_bad_rows_and_spare_good_ones():
    good = np.column_stack([np.linspace(-3, 3, 50), np.linspace(3, -3, 50)])
    bad = np.array([[9.0, -9.0], [7.0, 0.0], [0.0, 1.0]])  # the last lies among the good ones
    widths = fertility.fit_widths(np.vstack([good, bad]), np.arange(53) >= 50)
    assert widths == [5.0, fertility.WIDEST]
    assert fertility.fit_widths(good, np.zeros(50, bool)) == fertility.fit_widths(good[:0], np.zeros(0, bool)) == [fertility.WIDEST] * 2


def test_quality_verdicts_agree_with_labels_that_were_not_learned(spark):
    tokenizer_file("byte_bpe_multi_50k.tiktoken")
    folder = os.path.join(data_root(), "sf0.1")
    labels = jobs.table(spark, folder, "labels").where(toxicity.held_out(F.col("doc_id")))
    rows = (jobs.document_quality(spark, folder).where("not base_failed").join(labels, "doc_id")
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect())
    kept = {r.quality: r.kept for r in rows}
    assert kept[0] < 0.05 and kept[1] > 0.99


def test_corpus_stages_judge_rows_without_or_with_repeated_ids(spark, sf_small):
    tokenizer_file("byte_bpe_multi_50k.tiktoken")
    prose = [" ".join(random.Random(i).choices(WORDS, k=100)) for i in range(40)]
    rows = [(None, prose[0]), (None, prose[1]), (-7, prose[2]), (-7, "too short"), (-6, prose[3]), (-6, prose[3]), (None, prose[3]),
            (-5, prose[3] + " end")] + [(-100 - i, text) for i, text in enumerate(prose[4:])]  # ids without labels
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id long, text string, lang string")
    good = corpus_pipeline.drop_low_quality(spark, docs, sf_small)
    assert sorted(r.text for r in good.collect()) == sorted(text for _, text in rows if text != "too short")
    left = corpus_pipeline.drop_near_copies(spark, docs, sf_small).collect()
    assert sorted(r.text for r in left) == sorted([*prose, "too short"])
    assert [r.doc_id for r in left if r.text == prose[3]] == [-6]


def test_corpus_stages_hand_on_all_columns(spark, sf_small):
    """Nulls, empty texts, and columns named like those that the stages use themselves."""
    tokenizer_file("byte_bpe_multi_50k.tiktoken")
    names = ["doc_id", "text", "lang", "source", "n_chars", "m", "kept", "row", "row_key", "component_id", "band_group"]
    texts = [" ".join(random.Random(i).choices(WORDS, k=100)) for i in range(20)] + [None, ""]
    docs = spark.createDataFrame([(-1 - i, t, None, None, 3, *"abcdef") for i, t in enumerate(texts)],
                                 ", ".join(f"{n} {k}" for n, k in zip(names, ["long", "string", "string", "string", "long"] + ["string"] * 6)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf_small)
        assert left.columns == names and {tuple(r)[5:] for r in left.collect()} == {tuple("abcdef")}, name
        assert left.count() == (20 if name == "quality" else 22)
        assert stage(spark, docs.limit(0), sf_small).count() == 0
    packed = corpus_pipeline.pack(spark, docs, sf_small)
    assert {r.doc_id for r in packed.collect()} == {-1 - i for i in range(22)}
    assert corpus_pipeline.pack(spark, docs.limit(0), sf_small).count() == 0


def test_bpe_matches_tiktoken_and_decodes(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    letters = random.Random(3)
    texts = ["It's  a\ttest\n\n of héllo wörld 12345!?", "a" * 30_000, "".join(letters.choice("abcé") for _ in range(20_000)),
             "", None, "<|endoftext|>", "漢字 \U0001f600"]
    ids = F.col("ids")
    rows = documents(spark, texts).select("doc_id", bpe.encode(path)("text").alias("ids")).select(
        "doc_id", "ids", bpe.decode(path)(ids).alias("back")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert bytes(row.back).decode() == (text or "")


def test_both_tokenizer_libraries_give_the_same_ids(spark, sf_small):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    known.encode_special_tokens = True
    own = packing.tokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = ["<|endoftext|> a", "  x\u3000y \x85\x1c", "१२३ Ⅷ ½", "\r\n\r\n  \t x", "'S 'LL 's", "a\x00\ufeffb", "\U0001f468\u200d\U0001f469"]
    texts += [r.text or "" for r in jobs.table(spark, sf_small, "documents").select("text").collect()]
    assert [own.encode_ordinary(t) for t in texts] == [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]


def test_packing_keeps_every_token_and_fills_sequences(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = [" word" * random.Random(i).randrange(0, 900) for i in range(60)] + [None, "", " long" * 5000]
    rows = packing.pack_documents(documents(spark, texts).coalesce(1), path, capacity=256, window_tokens=4000).collect()
    known = packing.tokenizer(path)
    for doc, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [p.start for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces[:-1]]))
        assert np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist() == known.encode_ordinary(text or "") + [0]
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append(row)
    totals = []
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces[:-1]]))
        totals.append(sum(p.length for p in pieces))
    assert max(totals) == 256 and sum(t < 256 for t in totals) <= 1
    assert packing.pack_documents(documents(spark, texts).limit(0), path).count() == 0


@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_archives_read_back_in_any_ranges(spark, range_bytes):
    long = "x y " * 400 + "é"
    pages = [(1, "http://a/ b\n", long), (2, None, "short"), (3, "http://c", long), (4, "http://d", None), (5, "e", "short"),
             (6, "http://f", "\x1f\x08 <p>" + "".join(random.Random(5).choices("abcdefgh", k=4000)))]
    folder = new_work_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{folder}/archives", range_bytes).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert [rows[i].record_type for i in range(1, 7)] == ["revisit"] + ["response"] * 5
    assert rows[1].refers_to == 3 and rows[1].payload_digest == rows[3].payload_digest
    assert rows[1].payload_bytes == len(long.encode()) and bytes(rows[3].payload).decode() == long
    assert rows[4].payload_bytes == 0 and rows[2].url is None and bytes(rows[6].payload).decode() == pages[5][2]


def test_licence_scan(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "Code. ALL RIGHTS RESERVED. all rights reserved", "Apache helicopter license",
             "Licensed under the Apache License, Version 2.0", None, "cc by cc by"]
    rows = documents(spark, texts).select("doc_id", licences.scan()("text").alias("f")).select("doc_id", "f.*").orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["cc-by,cc-by-nc", "reserved", "", "apache-2.0", "", "cc-by"]
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 1, 4)
    assert (rows[5].n_base, rows[4].n_words, rows[4].first_word) == (2, 0, None)


def test_licence_scan_of_a_long_text_full_of_matches(spark):
    began = time.process_time()
    one = spark.createDataFrame([("cc by nc " * 600_000,)], "text string").select(licences.scan()("text").alias("f")).first().f
    assert (one.n_base, one.last_word, one.labels) == (600_000, 1_799_997, "cc-by,cc-by-nc") and time.process_time() - began < 60


def test_archives_of_pages_without_or_with_repeated_ids(spark):
    long = "x y " * 400
    pages = [(None, "a", long), (1, "b", long), (1, "c", "other " * 300), (2, "d", long), (2, "e", long), (None, None, None)]
    folder = new_work_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = warc.read_archives(spark, f"{folder}/archives").collect()
    assert sorted((str(r.url), r.page_id, r.record_type, r.refers_to) for r in rows) == [
        ("None", None, "response", None), ("a", None, "response", None), ("b", 1, "revisit", 2), ("c", 1, "response", None),
        ("d", 2, "response", None), ("e", 2, "response", None)]
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder + "/none")
    assert warc.read_archives(spark, f"{folder}/none/archives").count() == 0


@pytest.mark.parametrize(("percent", "exact", "tile"), [(90, True, 1 << 20), (80, True, 300), (80, False, 300)])
def test_link_components_match_brute_force(spark, percent, exact, tile):
    rng = random.Random(percent)
    texts: list[str | None] = [None, "", "one", "One", "two words", "a b c", "A b  c\n"]
    for _ in range(12):
        base = [str(rng.randrange(500)) for _ in range(rng.randrange(20, 120))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "changed%d" % rng.randrange(99)
            texts.append(" ".join(copy))

    def shingles(text: str | None) -> set:
        words = (text or "").lower().split()
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = jaccard.similar_components(documents(spark, texts), 3, percent, exact, tile).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == component
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]


def test_no_links_in_an_empty_table(spark):
    assert jaccard.similar_components(documents(spark, []).where("false")).count() == 0


def test_link_groups_send_no_table_through_the_driver(spark):
    groups = jaccard.similar_components(documents(spark, ["a b c d e f"] * 3 + ["x y z", None]), 3, 90)
    assert sorted((r.doc_id, r.component_id) for r in groups.collect()) == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4)]
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_toxicity_learns_insults_and_clauses(spark):
    rng = random.Random(8)
    def text(toxic: bool) -> str:
        words = rng.choices([*WORDS, "you"], k=30)
        if toxic:  # made-up insults
            words[rng.randrange(30)] = "you " + rng.choice(["blorfhead", "snargle"])
        return " ".join(words)

    rows = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    insults, weights = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"blorfhead", "snargle"} <= set(insults) and "river" not in insults
    texts = ["What a day, you snargle!", "A green river.", None, "", "SNARGLE"]
    scores = [r.s for r in documents(spark, texts).select("doc_id", toxicity.score(insults, weights)("text").alias("s"))
              .orderBy("doc_id").collect()]
    assert scores[0] > 0.5 and scores[4] > 0.5 and max(scores[1:4]) < 0.5
    found = toxicity.matches("he said you snargle. not a snargle. you snargle", toxicity.Lexicon({"snargle": 1.0}))
    assert found == {"reported insult": 1, "negated insult": 1, "aimed insult": 1}


def test_toxicity_without_labels(spark):
    insults, weights = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    assert insults == {} and documents(spark, ["a"]).select(toxicity.score(insults, weights)("text").alias("s")).first().s < 0.5


def test_url_rules_and_templates(spark):
    urls = [("http://A.Example.ORG/es/1?q", "example.org/es/", "block"), ("https://example.org/en/12", "example.org/en/1", "block"),
            ("https://notexample.org/es/1", "org/", "allow"), ("http://x.com/de/1#f", "com/de/", "block"), ("http://x.com", None, "allow"),
            (None, None, "allow"), ("no scheme/de/", None, "allow"), ("http://x.net/de/1", None, "allow")]
    rows = url_templates.judge(spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")).collect()
    assert [(r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)] == [u[1:] for u in urls]
    first, last = (next(r for r in rows if r.page_id == i) for i in (0, 5))
    assert (first.host, first.path, last.host, last.path) == ("a.example.org", "/es/1", "", "")


def test_templates_with_mostly_blocked_urls_are_rejected(spark):
    rules = {"shop.test/buy/1": "block", "shop.test/help/": "allow"}
    paths = [f"buy/{i}" for i in range(100, 300)] + [f"help/{i}" for i in range(100)]
    pages = spark.createDataFrame([(i, f"http://shop.test/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    verdicts = {r.path: r.verdict for r in url_templates.judge(pages, rules).collect()}
    assert verdicts["/buy/250"] == "block" and verdicts["/help/7"] == "allow"


@pytest.mark.parametrize("new", [4, 5, 50])
def test_branches_without_labels_are_judged_like_their_host(spark, new):
    rules = {"bad.test/a/": "block", "bad.test/b/": "block", "good.test/a/": "allow"}
    urls = [f"http://{host}.test/{branch}/{i}" for host in ("bad", "good") for branch in "ab" for i in range(30)]
    urls += [f"http://{host}.test/new/{i}" for host in ("bad", "good") for i in range(new)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.host, r.verdict) for r in url_templates.judge(pages, rules).collect()}
    assert verdicts == {("bad.test", "block"), ("good.test", "allow")}


def test_templates_differ_in_deep_segments(spark):
    rules = {"deep.test/a/b/c/d/buy/1": "block", "deep.test/a/b/c/d/help/": "allow"}
    paths = [f"a/b/c/d/buy/{i}" for i in range(100, 300)] + [f"a/b/c/d/help/{i}" for i in range(100)]
    pages = spark.createDataFrame([(i, f"http://deep.test/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    verdicts = {r.path: r.verdict for r in url_templates.judge(pages, rules).collect()}
    assert verdicts["/a/b/c/d/buy/250"] == "block" and verdicts["/a/b/c/d/help/7"] == "allow"


def test_long_paths_are_judged_in_few_steps(spark):
    deep = "/".join(["trap"] * 500)
    rules = {f"deep.test/{deep}/buy/": "block", f"deep.test/{deep}/help/": "allow"}
    paths = [f"{deep}/{kind}/{i}" for kind in ("buy", "help") for i in range(40)] + ["/".join(["trap"] * n) for n in range(1, 400, 7)]
    pages = spark.createDataFrame([(i, f"http://deep.test/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    began = time.time()
    verdicts = url_templates.judge(pages, rules).collect()
    assert {r.verdict for r in verdicts if "/buy/" in r.path} == {"block"} and time.time() - began < 60
    assert {r.verdict for r in verdicts if "/buy/" not in r.path} == {"allow"}
    assert url_templates.judge(pages.limit(0)).count() == 0
