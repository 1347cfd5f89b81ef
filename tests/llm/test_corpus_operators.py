"""Corpus operators on small tables against brute force, round trips and held-out rows.

All texts here are made up for the tests, deliberately odd ones included.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ward_analytics.llm import chosen_path, line_winnowing, page_text, piece_viterbi, quality_votes, spaced_seeds, syncmers, tool_calls, wavelet_shards

rng = random.Random(7)
WORDS = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, row string"


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(autouse=True)
def own_numbers():
    """Every test draws the same numbers, whichever ran before it."""
    rng.seed(11)


@pytest.fixture(scope="module")
def docs(spark):
    rng.seed(12)
    base = prose(200)
    near = base.split()
    near[50] = "changed"
    texts = [prose(rng.randint(1, 300)) for _ in range(30)] + [base, base, " ".join(near), None, "", "\n", "é漢字 😀", "x" * 5000, "one <|endoftext|> two", "a\x00b  c"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(0, texts[0], "extra")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_votes_tell_noise_from_prose(spark):
    rows = [(i, prose(60) if i % 2 else " ".join(w + "%%%" for w in prose(60).split()), i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    voters = quality_votes.learn_voters(table.drop("quality"), table.where("doc_id < 80").select("doc_id", "quality"))
    scored = quality_votes.score_quality(table.select("doc_id", "text"), voters).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.doc_id >= 80)
    odd = spark.createDataFrame([(None, None, "a"), (1, "", "b")], SCHEMA)
    assert all(0 <= r.score <= 1 for r in quality_votes.score_quality(odd, voters).collect())
    assert quality_votes.keep_good(odd, voters).columns == odd.columns
    with pytest.raises(ValueError, match="no labelled"):
        quality_votes.learn_voters(table, table.where("false").select("doc_id", "quality"))


def brute_groups(texts: dict[int, str]) -> tuple[dict, dict]:
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = {i: [j for j in sets if j != i and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0)] for i in sets}
    group = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            if (k := todo.pop()) not in group:
                group[k] = i
                todo += links[k]
    return {i: len(v) for i, v in links.items()}, group


@pytest.mark.parametrize("crowded, block", [(2000, 1000), (2, 2)])
def test_similar_groups_match_all_pairs(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(chosen_path, "CROWDED", crowded)
    monkeypatch.setattr(chosen_path, "BLOCK", block)
    texts = []
    for _ in range(6):
        words = prose(150).split()
        for _ in range(6):
            words[rng.randrange(150)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += [texts[0], None, "", "two words", "Two  words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    links, group = brute_groups(dict(enumerate(texts)))
    found = {r.doc_id: r for r in chosen_path.similar_groups(table).collect()}
    assert {i: found[i].n_links for i in found} == links
    assert {i: found[i].class_id for i in found} == group
    assert chosen_path.drop_similar(table).count() == len(set(group.values()))


def test_similar_texts_meet_in_a_crowd_of_unlike_ones(spark):
    # Made-up samples: any two texts agree in half of them, the two texts of a pair in 51 of 64.
    random_bits = np.random.default_rng(3)
    first = random_bits.integers(0, 2, (1500, chosen_path.SAMPLES), np.uint32)
    changed = random_bits.permuted(np.tile(np.arange(chosen_path.SAMPLES) < 13, (1500, 1)), axis=1)
    rows = [(2 * i + k, bytes(s)) for k, half in enumerate((first, first ^ changed)) for i, s in enumerate(half)]
    nodes = chosen_path.paths(spark.createDataFrame(rows, "row long, sample binary"), crowded=8)
    met = nodes.groupBy("node", F.floor(F.col("row") / 2).alias("pair")).count().where("count = 2").select("pair").distinct().count()
    assert met >= 1495


def jobs_of(spark, name, work):
    """The result of ``work`` and the number of Spark jobs it took."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_crowd_of_near_copies_takes_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "CROWDED", 20)
    # Made-up texts: each differs from the others in one word of its own.
    texts = [" ".join(f"other{k}" if i == k else f"w{i}" for i in range(150)) for k in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, jobs = jobs_of(spark, "crowd", lambda: chosen_path.similar_groups(table).collect())
    links, _ = brute_groups(dict(enumerate(texts)))
    assert {r.doc_id: r.n_links for r in found} == links
    assert len({r.class_id for r in found}) == 1
    assert jobs <= 70


def test_components_join_chains_and_hubs(spark):
    names = rng.sample(range(1000), 1000)
    chain = list(zip(names[:60], names[1:61], strict=False))
    hub = [(names[100], n) for n in names[101:900]]
    edges = spark.createDataFrame([*chain, *hub, (names[950], names[950]), chain[0]], "a long, b long")
    root = {r.node: r.root for r in chosen_path.components(edges).collect()}
    for group in (names[:61], names[100:900]):
        assert {root.get(n, n) for n in group} == {min(group)}
    star = spark.createDataFrame([(n, 0) for n in range(1, 1000)], "a long, b long")
    found, jobs = jobs_of(spark, "star", lambda: chosen_path.components(star).count())
    assert found == 999
    assert jobs <= 15


def test_repeated_passages_go_and_short_repeats_stay(spark, docs):
    passage = [prose(20), prose(25), prose(12)]
    rows = [
        (1, "\n".join(["Hello", *passage, prose(9)]), "a"),
        (2, "\n".join([prose(9), *passage, "Hello"]), "b"),
        (3, "\n".join([passage[0], "own line"]), "c"),
        (None, "\n".join(passage), "d"),
        (5, None, "e"),
    ]
    out = {r.row: r for r in line_winnowing.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out["a"].text == rows[0][1] and out["c"].text == rows[2][1] and out["d"].text == rows[3][1] and out["e"].text is None
    assert out["b"].text.split("\n") == [rows[1][1].split("\n")[0], "Hello"] and out["b"].n_lines_dropped == 3
    assert line_winnowing.drop_repeated_lines(docs).count() == docs.count()


def test_benchmark_passages_are_found_with_replaced_words(spark, docs):
    items = [prose(30) for _ in range(5)]
    replaced = items[1].split()
    replaced[8] = replaced[20] = "other"
    rows = [(1, f"{prose(40)} {items[0].upper()}, {prose(10)}", "a"), (2, " ".join(replaced), "b"), (3, prose(80), "c"), (4, None, "d")]
    table, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in spaced_seeds.find_passages(table, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1)}
    assert found[1, 0].first_word == 40 and found[1, 0].n_equal == 30 and found[2, 1].n_equal == 28
    assert {r.doc_id for r in spaced_seeds.drop_leaked(table, benchmark).collect()} == {3, 4}
    assert spaced_seeds.drop_leaked(docs, benchmark.where("false")).count() == docs.count()


def test_fingerprints_follow_shared_content(spark):
    texts = {1: prose(200), 2: prose(150), 3: "", 4: None, 9: "short"}
    out = {r.doc_id: r for r in syncmers.compare_with_next(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        edited = syncmers.edit_to_next(texts[i] or "", texts[after] or "")
        assert out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert 0.3 < out[1].near_edited < 0.8 and out[2].near_next < 0.1 and out[3].fingerprint == out[4].fingerprint
    text = prose(300)
    at, hashes = syncmers.anchors(text)
    moved_at, moved = syncmers.anchors("Some words before. " + text)
    assert set(zip(at + 19, hashes)) <= set(zip(moved_at, moved))


def test_page_text_keeps_the_article_only():
    # A made-up page with everything that should go.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        '<div class="cookie-notice">We use cookies</div><div id="sidebar">Popular</div><article><h1>A &amp; B</h1>'
        f"<p>{prose(60)}</p><p>Short  one<br>here</p><script>x='</p>'</script><div class='ad'>Buy</div><p>{prose(40)}</p></article>"
        '<form><label>Name</label></form><section id="comments"><p>Nice text, I liked it</p></section><footer>&copy;</footer></body></html>'
    )
    lines = page_text.content_lines(page)
    assert len(lines) == 4 and lines[0] == "A & B" and lines[2] == "Short one here"
    assert page_text.content_lines("") == [] and page_text.content_lines("<p>unclosed <b>text") == ["unclosed text"]


def test_page_text_keeps_what_an_article_is_about():
    # A made-up article whose ids and lists look like those of menus and notices.
    text = "Enough words to make this paragraph read like the text of an article, and a few more. " * 2
    page = f"""<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{text}</p>
        <h2 id="privacy">Privacy</h2><p>{text}</p><section id="search-methods"><h3 id=social-impact>Methods</h3><p>{text}</p></section>
        <p class=notice>We use cookies<p>{text}<ul><li class=ad>Buy now<li><a href=1>First reference</a><li><a href=2>Second reference</a><li><a href=3>Third reference</a></ul>
        <section id=comments><p>{text}</p></section></article><footer>Imprint</footer></body>"""
    own = text.strip()
    assert page_text.content_lines(page) == [
        "Title", own, "Privacy", own, "Methods", own, own, "First reference", "Second reference", "Third reference"
    ]


def test_page_text_of_odd_tables(spark):
    long = "<article>" + "<p>" + "A long page of many words. " * 20_000 + "</p></article>"
    rows = [(1, None, None, "x"), (1, "u", "", "x"), (None, "u", long, "x"), (None, "u", long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in page_text.extract_text(pages).collect()) == [0, 0, 539_999, 539_999]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_page_text_keeps_nested_parts_of_an_article():
    # Made-up pages: a heading beside the text's own element, and a long section beside a short one.
    menu = "<div><a href=/a>Home</a></div><div><a href=/b>News</a></div><div><a href=/c>Contact</a></div>" * 3
    heading = f"<body>{menu}<article><h1>Heading</h1><div><p>{prose(80)}</p><p>{prose(90)}</p></div></article>{menu}</body>"
    assert len(lines := page_text.content_lines(heading)) == 3 and lines[0] == "Heading"
    long = "".join(f"<p>{prose(100)}</p>" for _ in range(12))
    for element, words in (("article", 10), ("div", 100)):
        sections = f"<body>{menu}<{element}><section>{long}</section><section><p>{prose(words)}</p></section></{element}>{menu}</body>"
        assert len(page_text.content_lines(sections)) == 13


def test_pieces_match_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = piece_viterbi.model_path()
    library = SentencePieceProcessor(model_file=path)
    rows = piece_viterbi.encode_pieces(docs, piece_viterbi.PieceModel.load(path)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count() and all(r.round_trip and r.ids == library.encode(texts[r.doc_id]) for r in rows)


def test_wavelet_files_answer_like_the_ids():
    ids = (np.random.default_rng(1).zipf(1.3, 70_000) % 50_257).astype(np.uint32)
    file = wavelet_shards.WaveletFile(wavelet_shards.WaveletFile.pack([1, None], [ids[:5], ids[5:]]))
    places = np.flatnonzero(ids == 3)
    assert (file.all_ids() == ids).all() and file.doc_ids == [1, None] and file.starts.tolist() == [0, 5, 70_000]
    assert [file.access(i) for i in (0, 32_768, 69_999)] == ids[[0, 32_768, 69_999]].tolist()
    assert file.count(3, 40_000) == (ids[:40_000] == 3).sum() and file.locate(3, 50) == places[50] and file.count(60_000) == 0


def test_token_shards_hold_every_document_in_order(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    unique = docs.dropDuplicates(["doc_id"])
    out = wavelet_shards.read_shards(wavelet_shards.write_shards(unique, path)).orderBy("doc_id").collect()
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row, doc in zip(out, unique.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_tool_calls_stand_with_their_results(spark):
    # A made-up conversation; the second call builds on the first, which comes later.
    call = "struct<id:string,name:string,arguments:string,after:string>"
    rows = [
        (1, 0, "user", "How warm is it?", None, None),
        (1, 1, "assistant", None, [("b", "add", '{"y": 2, "x": 1}', "a"), ("c", "add", '{"x": "1"}', None)], None),
        (1, 2, "assistant", None, [("a", "add", '{"x":1,"y":1}', None), ("d", "add", "{bad", "d")], None),
        (1, 3, "tool", "3", None, "b"), (1, 4, "tool", "2", None, "a"), (1, 5, "tool", "?", None, "nobody"), (None, 0, "user", "lost", None, None),
    ]
    table = spark.createDataFrame(rows, f"conv_id long, turn int, role string, text string, tool_calls array<{call}>, tool_call_id string")
    tools = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"], "additionalProperties": False}}
    out = tool_calls.link_tool_calls(table, tools).orderBy("ready", "depth", "turn", "slot").collect()
    by_id = {r.call_id: r for r in out}
    assert [r.call_id for r in out if r.status == "ok"] == [None, "a", "b"]
    assert by_id["b"].record == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"3","role":"tool_call"}'
    assert by_id["c"].errors == ["x: not of type integer", "y: missing"] and by_id["d"].status == "cyclic" and by_id["nobody"].status == "orphan"


def test_calls_may_use_an_id_again(spark):
    # A made-up conversation that numbers its calls anew in every turn; the second call was never answered.
    call = "struct<id:string,name:string,arguments:string,after:string>"
    rows = [(1, 0, None, [("0", "f", "{}", None)], None), (1, 1, "first", None, "0"), (1, 2, None, [("0", "f", "{}", "0")], None)]
    rows += [(1, 3, None, [("0", "f", "{}", "0"), ("0", "f", "{}", None)], None), *((1, t, text, None, "0") for t, text in ((4, "third"), (5, "fourth"), (6, "more")))]
    table = spark.createDataFrame(rows, f"conv_id long, turn int, text string, tool_calls array<{call}>, tool_call_id string").withColumn("role", F.lit("tool"))
    out = tool_calls.link_tool_calls(table, {"f": {}}).select("turn", "slot", "depth", "status", F.get_json_object("record", "$.result")).orderBy("turn", "slot").collect()
    assert [tuple(r) for r in out] == [(0, 1, 0, "ok", "first"), (2, 1, 1, "no result", None), (3, 1, 2, "ok", "third"), (3, 2, 0, "ok", "fourth"), (6, 1, 0, "surplus", "more")]


def test_runs_of_blanks_get_the_ids_of_the_library():
    from sentencepiece import SentencePieceProcessor

    path = piece_viterbi.model_path()
    texts = [" " * n for n in (1, 2, 3, 17, 18, 40, 100_000)] + ["a   b" + " " * 33 + "c  ", "  x"]
    model, library = piece_viterbi.PieceModel.load(path), SentencePieceProcessor(model_file=path)
    assert [ids.tolist() for ids in model.encode(texts)] == library.encode(texts)


def test_repeated_rows_and_own_columns(spark, docs):
    doubled = docs.unionByName(docs)
    assert syncmers.compare_with_next(doubled.repartition(8)).count() == doubled.count()
    once = line_winnowing.drop_repeated_lines(docs)
    assert line_winnowing.drop_repeated_lines(once).columns == once.columns


def test_arguments_may_have_several_types_and_fixed_values(spark):
    schema = {"properties": {"x": {"type": ["integer", "null"]}, "unit": {"type": "string", "enum": ["m", "km"]}}}
    given = ['{"x": null, "unit": "km"}', '{"x": 1}', '{"x": "1", "unit": "mile"}']
    table = spark.createDataFrame([(i, a) for i, a in enumerate(given)], "i int, a string")
    errors = table.select("i", tool_calls.argument_errors(F.lit("go"), F.col("a"), {"go": schema}).alias("e")).orderBy("i").collect()
    assert [r.e for r in errors] == [[], [], ["unit: not one of the allowed values", "x: not of type integer or null"]]


def test_words_of_every_16_bit_character_get_the_ids_of_the_library():
    from tokenizers import Tokenizer

    from ward_analytics.llm.word_encoder import WordEncoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    characters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x10000)]]
    # Made up: each character alone, between letters, and next to others of its block, with contractions and blanks.
    texts = [f"it's a{''.join(characters[i : i + 40])} {' b'.join(characters[i : i + 40])}  we'll\n" for i in range(0, len(characters), 40)]
    library = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in WordEncoder(path).encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
