"""Operators on text, pages and vectors against brute force, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftcraft.llm import bpe, line_frequency, mixing, near_duplicates, nearest_vectors, page_text, rule_ensemble, sharding, spans, storage, token_counts

SCHEMA = "doc_id long, text string, source string, copies int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ner", "tu", "sel") for b in ("ra", "den", "fo", "mis", "ta", "gul", "po", "")]


def prose(rng, n):
    """Made-up words in sentences of eight."""
    words = [rng.choice(WORDS) for _ in range(n)]
    return " ".join(w + ("." if i % 8 == 7 else "") for i, w in enumerate(words))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(12)]
    near = [re.sub(r"^\w+", f"edit{i}", base[0]) for i in range(6)]
    texts = base + near + [base[1]] * 4 + [None, "", " \n\t", "one", "two words", "a b \x1c c", prose(rng, 30_000), "x" * 40_000]
    return [(i, t, [None, "a", "b", "é"][i % 4], 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets, group = [shingles(t) for _, t, _, _ in rows], list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_links_between_sets_apart_from_the_hub(spark):
    """A chain of copies: each is near the next only, so the first links few of them."""
    rng = random.Random(3)
    words, texts = [f"w{rng.random()}" for _ in range(300)], []
    for k in range(12):
        texts.append(" ".join(words))
        words[20 * k:20 * k + 10] = [f"n{rng.random()}" for _ in range(10)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(10)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(None, a, 1), (None, b, 2), (7, b, 3), (5, b, 4), (8, c, 5), (8, c, 5), (None, None, 6), (None, "", 7)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert kept.columns == ["doc_id", "text", "n"] and sorted(r.n for r in kept.collect()) == [1, 4, 5, 6, 7]


def test_encoding_equals_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in bpe.encode_decode(docs, tokenizer("byte_bpe_50k.json")).collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == plain.decode(ids, skip_special_tokens=False)


def test_joined_parts_equal_the_whole():
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n\n", "'ll", "'", "é", "漢字", "123", "!?", "<|endoftext|>", "<|end", "word", "́"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 900)))
        assert bpe.encode_texts(plain, [text], leaf=40)[0] == plain.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = sorted((r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert sorted(map(tuple, token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")).collect())) == want
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"))


def test_mix_meets_targets(docs):
    sized = docs.withColumn("size", F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long"))
    targets = mixing.source_targets(sized, "source", "size")
    mixed = mixing.mix_sources(sized, targets, "doc_id", "source", "size").toPandas()
    assert len(mixed) == docs.count() and mixed.copies.between(0, 2).all()
    for _, g in mixed.groupby("source", dropna=False):
        assert abs((g.copies * g["size"]).sum() - g.target.iloc[0]) <= g["size"].max()
    assert mixing.capped_targets([100, 10], [1, 1], 90) == [70.0, 20.0]


def test_shards_move_only_into_the_new_one(spark):
    keys = spark.range(5000).withColumnRenamed("id", "k")
    placed = sharding.with_slots(sharding.with_shards(keys, "k", 9), 9).toPandas()
    moved = placed[placed.shard != placed.grown_shard]
    assert set(moved.grown_shard) == {9} and 350 < len(moved) < 650
    again = sharding.with_shards(keys, "k", 10).toPandas().set_index("k").shard
    assert (again[placed.k].to_numpy() == placed.grown_shard.to_numpy()).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))


def test_lines_of_a_host_are_removed_but_copies_are_kept(spark):
    rng = random.Random(2)
    notice = "subscribe " + prose(rng, 90)
    pages = [notice + "\n" + prose(rng, 60) for _ in range(30)]       # mostly boilerplate
    articles = [notice + "\n" + prose(rng, 200) for _ in range(5)]
    copied = [prose(rng, 100)] * 40
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(pages + articles + copied + [None])], "doc_id long, text string, source string")
    kept = {r.doc_id for r in line_frequency.judge_documents(docs).filter("kept").collect()}
    assert kept == set(range(30, 75))
    cleaned = {r.doc_id: r.text for r in line_frequency.clean_documents(docs).collect()}
    assert set(cleaned) == kept and not any("subscribe" in t for t in cleaned.values()) and cleaned[40] == copied[0]


def test_pages_of_one_template_are_rejected(spark):
    rng = random.Random(7)
    template = "\n".join(prose(rng, 8) for _ in range(10))
    docs = spark.createDataFrame([(i, template + "\n" + prose(rng, 12), "host") for i in range(100)], "doc_id long, text string, source string")
    assert {(r.removed_words, r.base_failed, r.kept) for r in line_frequency.judge_documents(docs).collect()} == {(80, False, False)}


def test_lines_of_short_pages_count(spark):
    rng = random.Random(9)
    notice = prose(rng, 10)
    texts = [notice + "\n" + prose(rng, 12) for _ in range(30)] + [notice + "\n" + prose(rng, 100) for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_frequency.clean_documents(docs).collect()} == {i: texts[i].split("\n")[1] for i in (30, 31, 32)}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage = prose(rng, 72)
    texts = [prose(rng, 80) + " " + passage + " " + prose(rng, 80) for _ in range(6)] + [None, "", "short text."]
    cut = spans.without_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert cut[0].text == texts[0] and [r.text for r in cut[6:]] == texts[6:]
    assert all(passage not in r.text and 60 <= r.removed_words <= 80 for r in cut[1:6])


def test_repeated_short_lines_stay_once(spark):
    """Made-up lists, and text without spaces: no three sentences hold twelve words."""
    rng = random.Random(8)
    word = lambda: f"w{rng.random()}"
    items = "\n".join([f"{word()} {word()} {word()} {word()}." for _ in range(5)] + [word() for _ in range(20)] + [f"{word()} {word()}" for _ in range(4)])
    unspaced = "".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(40)) + "。" for _ in range(6))
    for passage in (items, unspaced):
        own = [prose(rng, 40) for _ in range(4)]
        texts = [own[0] + "\n" + passage + "\n" + own[1], own[2] + "\n" + passage + "\n" + own[3]]
        cut = spans.without_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
        assert [r.text for r in cut] == [texts[0], own[2] + "\n" + own[3]]


def test_article_of_a_page():
    page = """<html><head><title>T</title></head><body><header>Site</header><div class="menu"><a>Home</a></div>
    <div id="post"><h1>Title</h1><p>First <b>bo</b>ld, long enough sentence &amp; more.<p>Second one, with commas, too.</div>
    <div class="comments"><p>Nice, really nice, article.</p></div><form><p>Mail</p></form><footer>End</footer></body></html>"""
    assert page_text.main_text(page) == "Title First bold, long enough sentence & more. Second one, with commas, too."
    assert page_text.main_text(None) == page_text.main_text("<nav>a</nav>") == ""


def test_article_without_an_article_element():
    lead, text, item = "A lead, with a comma, and more.", "A paragraph, long enough, that ends here.", "An item, somewhat long, of the list; it goes on, and on."
    page = f"""<html><body><div><p>{lead}</p></div><div><h2>Part</h2><p>{text}</p><p>{text}</p><ul>{f'<li>{item}</li>' * 6}</ul><p>Short</p></div>
    <section><h2>Next</h2><p>{text}</p></section><div class="related"><p>{text}</p></div></body></html>"""
    assert page_text.main_text(page) == " ".join([lead, "Part", text, text, *[item] * 6, "Short", "Next", text])


@pytest.mark.parametrize("name", ["site has-sidebar", "no-sidebar", "menu-open", "comments-open"])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_layout_names_do_not_hide_the_article(name, tag):
    page = f"""<html><body><a class="skip-link">Skip</a><div class="{name}"><{tag}><h1>Title</h1><p>First, long enough, sentence.</p><p>Second, with more.</p></{tag}>
    <div class="sidebar"><p>Buy, now.</p></div><div id="comments"><article class="comment"><p>Nice, really nice, article.</p></article></div></div></body></html>"""
    assert page_text.main_text(page) == "Title First, long enough, sentence. Second, with more."


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    table = rng.normal(size=(400, 16)).round(3)
    table[50:90] = table[7]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 5).toPandas()
    unit, hits = table / np.linalg.norm(table, axis=1, keepdims=True), 0
    for q in range(0, 400, 20):
        score = (unit @ unit[q]).round(9)
        score[q] = -9
        hits += len(set(np.lexsort((np.arange(400), -score))[:5]) & set(got[got.query_id == q].vec_id))
    assert hits >= 95 and len(got) == 100
    assert got[got.query_id == 60].vec_id.tolist() == [7, 50, 51, 52, 53]


def test_vectors_of_odd_length_do_not_displace_the_others(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    order = spark.createDataFrame(rows, "vec_id long, embedding array<double>").orderBy(F.xxhash64("vec_id")).first().vec_id
    rows[order] = (order, [1.0, 2.0, 3.0])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_neighbours(vectors, vectors, 3).collect()
    assert len(got) == 59 * 3 and order not in {r.query_id for r in got} | {r.vec_id for r in got}


def test_rules_separate_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 60) if i % 3 else " ".join([rng.choice(WORDS) + "###"] * 60), int(i % 3 > 0)) for i in range(240)]
    docs = rule_ensemble.with_statistics(spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, label int")).cache()
    weights = rule_ensemble.fit_rules(docs.filter("doc_id % 2 = 0"), "label", "doc_id")
    scored = docs.withColumn("score", rule_ensemble.compiled(*weights)).toPandas()
    held = scored[scored.doc_id % 2 == 1]
    assert ((held.score >= 0.5) == (held.label == 1))[held.label.notna()].mean() > 0.95 and scored.score.between(0, 1).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    sized = docs.withColumn("size", F.lit(1).cast("long"))
    for made in (near_duplicates.near_duplicate_groups(docs), line_frequency.judge_documents(docs), spans.without_repeated_spans(docs),
                 token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")), bpe.encode_decode(docs, tokenizer("byte_bpe_50k.json")),
                 mixing.mix_sources(sized, mixing.source_targets(sized, "source", "size"), "doc_id", "source", "size"),
                 nearest_vectors.nearest_neighbours(vectors, vectors), sharding.with_slots(sharding.with_shards(docs, "doc_id", 4), 4)):
        assert made.count() == 0


def test_quality_counts_match_plain_python(spark):
    """The five counts of every text by loops over lines and words, on made-up text with odd blanks and symbols."""
    rng = random.Random(12)
    texts = ["\n".join(rng.choice(["", "  ", "a b c", "A b c", "x\x1cy é", "#1 | $2 <b>", prose(rng, rng.randint(1, 9))]) for _ in range(rng.randint(0, 30)))
             for _ in range(150)] + [None, "", "\n\n", "w " * 60, "one\r\none\r\n", "ö" * 3000]
    docs = spark.createDataFrame([(i, t, "s", "kept") for i, t in enumerate(texts)], "doc_id long, text string, source string, removed_lines string")
    got = {r.doc_id: r for r in line_frequency.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        split = lambda s: re.findall(r"[^\x20\x09-\x0D]+", s)
        words, lines = split(text or ""), [line for line in (text or "").split("\n") if split(line)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + d for k, run in enumerate(runs) if runs.count(run) > 1 for d in range(3)}
        assert [got[i][c] for c in line_frequency.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)]
    assert line_frequency.clean_documents(docs).columns == docs.columns


def test_lines_are_cut_where_the_texts_are(spark):
    """Whole texts go to Python once, to be measured. What is left keeps its own case, blanks and empty lines."""
    rng = random.Random(11)
    notice = prose(rng, 10)
    bodies = [prose(rng, 100).title() for _ in range(25)]
    docs = spark.createDataFrame([(i, f"{notice}\n\n  {b}  \n{notice.upper()}\n", "host") for i, b in enumerate(bodies)],
                                 "doc_id long, text string, source string")
    cleaned = line_frequency.clean_documents(docs)
    assert "Python" not in cleaned._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: f"\n  {b}  \n" for i, b in enumerate(bodies)}


def test_tokens_of_many_blocks(spark, monkeypatch):
    """Small blocks and slices; equal words in several blocks, and one text longer than a block."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 300)
    monkeypatch.setattr(token_counts, "SLICE", 32)
    rng, path = random.Random(13), tokenizer("word_bpe_49k.json")
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(60)] + [prose(rng, 900), None, ""]
    plain = Tokenizer.from_file(path)
    plain.no_truncation()
    want = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, token_counts.count_tokens(docs, path).collect())) == want


@pytest.mark.parametrize("page", [
    '<body><div class="flex hidden lg:block" data-title="The hidden valley"><article>{}</article></div></body>',
    '<body><form action="/page.aspx" method="post"><div>{}</div><input name="state"></form></body>',
    '<body><form><input name="q"><label>Search this site, please.</label></form><main>{}</main></body>',
    '<body><article>{}<section><h2>2 Comments</h2><p>Nice, thanks for this.</p><p>No, I do not agree.</p></section></article></body>',
    '<body><article>{}<h3>Kommentare (2)</h3><p>Sehr gut, danke.</p></article></body>',
    '<body><article>{}<p hidden>Not shown, ever.</p><div HIDDEN="until-found">Nor this, yet.</div></article></body>'])
def test_articles_in_the_markup_of_real_sites(page):
    text = ["The first paragraph, which is long enough to count.", "Comments are welcome, says the second, at some length."]
    assert page_text.main_text(page.format("".join(f"<p>{t}</p>" for t in text))) == " ".join(text)


def test_texts_reach_python_in_small_batches(spark):
    setting = storage.ARROW_ROWS
    before = spark.conf.get(setting)
    sizes = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids), pa.int64()), "long")
    kept = storage.stored(spark.range(0, 5_000, 1, 1).select(sizes("id").alias("n")))
    assert kept.agg(F.max("n")).first()[0] == storage.BATCH_ROWS
    assert spark.conf.get(setting) == before
