"""Text operators against brute force and round trips on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (
    bpe, languages, main_text, mixing, near_duplicates, personal_data,
    quality, repeated_passages, token_counts, vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n string, id string, score string"


def documents(spark, texts, lang=None):
    """Rows with columns whose names clash with those that operators add."""
    rows = [(i, t, lang and lang[i], "s", None, "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty, short, very long, repeated and nearly repeated texts."""
    base = prose(1, 120).split()
    edited = [*base[:50], "new", *base[51:]]
    shared = prose(2, 60)
    return [
        None, "", " \n ", "one", "One", " ".join(base), " ".join(edited), " ".join(base).upper(),
        prose(3, 30) + " " + shared, prose(4, 40) + " " + shared, shared, prose(5, 20000), "é" * 70, "é" * 80,
        None, "a b c d", "a b c d",
    ]


def test_repeated_passages_match_brute_force(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ROWS_AT_ONCE", 5)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, odd_texts)).collect()}
    seen = set()
    for i, text in enumerate(odd_texts):
        raw = (text or "").encode()
        windows = [raw[a : a + 50] for a in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for a, window in enumerate(windows):
            if window in seen:
                gone[a : a + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(found[i])[1:] == (len(raw), sum(gone), spans, kept), i


def test_packed_strings_come_back_with_their_grams():
    texts = [(7, 0, prose(10, 300).encode()), (-2, 5, ("é" * 60).encode()), (2**40, 0, b"x" * 50)]
    expected = set()
    for doc, offset, text in texts:
        for gram, start, count, lead in zip(*(c.tolist() for c in repeated_passages.cut_pieces(text, offset)), strict=True):
            expected.add((gram, doc, start, lead, text[start - offset : start - offset + count + 49]))
    blocks = repeated_passages.pack(texts, 3).to_pylist()
    rows = [r for b in blocks for r in repeated_passages.unpack(b["block"], b["n"], b["size"]).to_pylist()]
    assert {tuple(r.values()) for r in rows} == expected and len(rows) == len(expected)
    assert sorted({b["part"] for b in blocks}) == [b["part"] for b in blocks]


def test_passages_of_one_gram_are_compared_over_several_turns():
    """Many strings around one gram: the earlier ones stay for later turns."""
    text = (prose(9, 40).encode())[:92]
    gram, start, count, lead = repeated_passages.cut_pieces(text)
    rows = {"gram": [], "doc": [], "start": [], "lead": [], "piece": []}
    for doc in range(12):
        for values in zip(rows, (int(gram[0]), doc, int(start[0]), int(lead[0]), text[start[0] : start[0] + count[0] + 49])):
            rows[values[0]].append(values[1])
    schema = pa.schema([("gram", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("lead", pa.int32()), ("piece", pa.binary())])
    batch = pa.record_batch(rows, schema)
    whole = repeated_passages.ROWS_AT_ONCE
    try:
        repeated_passages.ROWS_AT_ONCE = 4
        parts = list(repeated_passages._repeats(batch.slice(i, 4) for i in range(0, 12, 4)))
    finally:
        repeated_passages.ROWS_AT_ONCE = whole
    assert sorted(d for p in parts for d in p["doc"].to_pylist()) == list(range(1, 12))


def test_bpe_equals_the_tokenizers_library(spark, odd_texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts, "it's  <|endoftext|>　x\x85\n\n 12ab!'re", " " * 300, "ab" * 500, "I'll don't 'sx ''s"]
    vocabulary = bpe.read_vocabulary()
    docs = bpe.encode_documents(documents(spark, texts), vocabulary).select("doc_id", "token_ids", "n_tokens")
    for row in bpe.decode_documents(docs, vocabulary).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert (row.n_tokens, row.text) == (len(ids), text)


def test_sections_share_out_all_tokens(spark, odd_texts):
    vocabulary = bpe.read_vocabulary()
    docs = documents(spark, [*odd_texts, "title\nbody text\nmore"])
    whole = {r.doc_id: r.n_tokens for r in bpe.encode_documents(docs, vocabulary).select("doc_id", "n_tokens").collect()}
    for rule in token_counts.RULES:
        rows = token_counts.count_section_tokens(docs, vocabulary, rule=rule).groupBy("doc_id").sum("n_tokens").collect()
        assert {r[0]: r[1] for r in rows} == whole


def test_boundary_tokens_follow_the_rule():
    ends, edges = np.array([4, 8, 12]), np.array([[0, 5], [5, 12]])
    assert token_counts.attribute(ends, edges, "most").tolist() == [1, 2]
    assert token_counts.attribute(ends, edges, "first").tolist() == [2, 1]
    assert token_counts.attribute(np.array([4]), np.array([[0, 2], [2, 4]]), "most").tolist() == [1, 0]


def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    r = np.random.default_rng(0)
    vectors = r.normal(size=(400, 6)).round(1)
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumn("components", vector_search.scaled_components(F.col("embedding")))
    found = vector_search.top_inner_products(df, df.where("vec_id % 20 = 0"), k=7).collect()
    whole = np.vstack([np.floor(64 * vectors), np.zeros(6)]).astype(int)
    ids = np.array([*range(400), 403])
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]
        got = sorted((x["rank"], x.vec_id, x.score) for x in found if x.query_id == q)
        assert got == [(n + 1, ids[i], scores[i]) for n, i in enumerate(best)]
    assert not vector_search.top_inner_products(df.limit(0), df.limit(0)).collect()


@pytest.mark.parametrize("shard_rows", [4, 100])
def test_vector_search_of_large_components_and_repeated_queries(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    vectors = {0: [2**30, 5], 1: [-(2**30), 1], 2: [2**30 + 1, 0], 3: [1, 1], 4: [-(2**31), -7], 5: [2**30, 5], 6: [0, 0], 7: [3, 2**31]}
    df = spark.createDataFrame([*vectors.items(), (5, vectors[5])], "vec_id long, components array<long>")
    found = vector_search.top_inner_products(df, df.where("vec_id in (0, 5)"), k=9).collect()
    for query in (0, 5):
        scores = [(-sum(a * b for a, b in zip(v, vectors[query], strict=True)), i) for i, v in vectors.items() if i != query]
        if query != 5:
            scores += [s for s in scores if s[1] == 5]  # a repeated row is a separate answer
        got = sorted((x["rank"], x.vec_id, x.score) for x in found if x.query_id == query)
        assert got == [(n, i, -s) for n, (s, i) in enumerate(sorted(scores), 1)]


def test_vector_search_ranks_no_more_than_a_leaf_at_once(monkeypatch):
    """Many equal vectors over several leaves: the smaller ids win, without ranking a whole shard for each query."""
    widths, partition = [], np.partition
    monkeypatch.setattr(np, "partition", lambda a, *args, **kw: widths.append(a.shape[-1]) or partition(a, *args, **kw))
    r = np.random.default_rng(4)
    vectors, ids = r.integers(-30, 30, (3000, 8)).astype(float), r.permutation(3000)
    vectors[::2] = vectors[0]
    queries, own = vectors[:40], ids[:40]
    found = vector_search.search_shard(vectors, ids, queries, own, np.full(40, vector_search.LOWEST), 20)
    for q in range(40):
        scores = vectors @ queries[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != own[q]][:20]
        assert {(i, s) for n, i, s in zip(*found, strict=True) if n == q} == {(ids[i], scores[i]) for i in best}
    assert max(widths) <= vector_search.LEAF_ROWS


def test_vector_search_over_many_partitions(spark, monkeypatch):
    """Vectors and queries of a shard meet, however many partitions the keys are dealt to."""
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    vectors = np.random.default_rng(2).integers(-99, 99, (300, 5))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, components array<long>")
    kept = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "31")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = vector_search.top_inner_products(df, df.where("vec_id % 10 = 0"), k=4).collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        assert sorted((x["rank"], x.vec_id, x.score) for x in found if x.query_id == q) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]


def test_personal_data_is_confirmed_and_hidden(spark):
    # All of these are made up for the test.
    texts = [
        "mail a.b@c.de_d@e.fg or +49 (30) 123-4567; ip 10.0.0.1 256.1.1.1 é 4111 1111 1111 1111",
        "card 4111 1111 1111 1112, iban GB82 WEST 1234 5698 7654 32", None, "", "call 030 1234 5678", "030 1234 5678",
        "x" * 50000 + "1." * 3000,
    ]
    found = personal_data.find_personal_data(documents(spark, texts))
    kinds = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.personal_data] for r in found.collect()}
    assert kinds[0] == [
        ("email", "a.b@c.de"), ("email", "_d@e.fg"), ("phone", "+49 (30) 123-4567"),
        ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
    ]
    assert kinds[1] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert kinds[4] == [("local_phone", "030 1234 5678")]
    assert not any(kinds[i] for i in (2, 3, 5))
    hidden = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert hidden[1] == "card 4111 1111 1111 1112, iban [IBAN]" and hidden[2] is None


def test_context_of_personal_data_lies_on_both_sides(spark):
    # All of these are made up for the test.
    texts = ["call 030 1234 5678 or 030 1234 5679", "030 1234 5678 (phone)", "é 030 1234 5678 " + "x" * 50 + " phone"]
    found = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[texts[r.doc_id][s.start : s.end] for s in r.personal_data] for r in found] == [
        ["030 1234 5678", "030 1234 5679"], ["030 1234 5678"], [],
    ]


def test_words_after_account_numbers_stay_out_of_them(spark):
    # All of these are made up for the test.
    texts = [
        "BE68 5390 0754 7034 BIC X", "AT61 1904 3002 3457 3201 SWIFT", "BE68539007547034 AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332 BIC", "BE68 5390 0754 7035 BIC",
    ]
    found = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[texts[r.doc_id][s.start : s.end] for s in r.personal_data] for r in found] == [
        ["BE68 5390 0754 7034"], ["AT61 1904 3002 3457 3201"], ["BE68539007547034", "AT611904300234573201"],
        ["ES91 2100 0418 4502 0005 1332"], [],
    ]


def test_languages_are_told_apart_on_held_out_texts(spark):
    r = random.Random(3)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "ung", "ä"], "cc": ["tion", "eau", "é"]}
    rows = [("".join(r.choice(parts[k]) + r.choice(["", " "]) for _ in range(60)), k) for k in parts for _ in range(40)]
    rows += [(None, "aa"), ("", "bb"), ("12 %% 3", "cc"), ("balo", None)]
    docs = documents(spark, [t for t, _ in rows], [k for _, k in rows])
    model = languages.train_language_model(docs.where("doc_id % 4 != 2"))
    found = {x.doc_id: x for x in languages.identify_languages(docs, model).collect()}
    held = [i for i in range(120) if i % 4 == 2]
    assert sum(found[i].lang_pred == rows[i][1] for i in held) >= 0.95 * len(held)
    assert [(found[i].lang_pred, found[i].score) for i in (120, 121, 122)] == [("und", 0.0)] * 3
    nothing = languages.train_language_model(docs.limit(0))
    assert {x.lang_pred for x in languages.identify_languages(docs, nothing).collect()} == {"und"}


def test_raked_weights_meet_their_targets(spark):
    rows = [(i, "x" * 400, "en" if i % 3 else None, "big" if i % 5 else "small") for i in range(300)]
    rows += [(300, None, "en", "big"), (301, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(docs, {"source": {}, "lang": {"en": 0.5}}).toPandas()
    total = (mixed.n_tokens * mixed.weight).sum()
    assert len(mixed) == 302 and total == pytest.approx(mixed.n_tokens.sum())
    for column, value in (("source", "small"), ("lang", "en")):
        own = mixed[mixed[column] == value]
        assert (own.n_tokens * own.weight).sum() / total == pytest.approx(0.5, abs=1e-3)
    assert not mixed[mixed.n_tokens == 0].sampled.any()


@pytest.mark.parametrize("keep", [0.5, 1.0])
def test_sampled_rows_meet_the_targets(spark, keep):
    rows = [(i, "x" * 400, "en" if i % 4 == 0 else "de", "big" if i % 5 else "small") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(docs, {"source": {}, "lang": {"en": 0.5}}, keep=keep).toPandas()
    sample = mixed[mixed.sampled]
    assert (sample.source == "small").mean() == pytest.approx(0.5, abs=0.03)
    assert (sample.lang == "en").mean() == pytest.approx(0.5, abs=0.03)
    assert mixed.probability.max() == pytest.approx(min(1.0, keep * mixed.weight.max()))


def test_sources_of_one_document_leave_the_sample_as_it_is(spark):
    rows = [(i, "x" * 400, "en", f"s{i % 5}") for i in range(5000)]
    few = [(5000 + i, "x" * 400, "en", f"tiny{i}") for i in range(3)]
    schema = "doc_id long, text string, lang string, source string"
    targets = {"source": {}, "lang": {"en": 0.5}}
    kept = [
        mixing.mix(spark.createDataFrame(x, schema), targets, keep=1.0).where("sampled").count() for x in (rows, rows + few)
    ]
    assert kept[0] > 4900 and abs(kept[1] - kept[0]) < 0.01 * kept[0]


def test_reached_shares_of_a_scarce_source(spark):
    # 1 % of the tokens can't become half of a sample; the sample stays a tenth of all at least.
    rows = [(i, "x" * 400, "en", "small" if i % 100 == 0 else "big") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(docs, {"source": {}}, keep=1.0)
    shares = {(r["column"], r["value"]): r for r in mixing.reached_shares(mixed, {"source": {}}).collect()}
    assert mixed.where("sampled").count() >= 0.09 * len(rows)
    assert shares["source", "small"].share == pytest.approx(0.01)
    assert 0.08 < shares["source", "small"].sampled_share < 0.25


def test_quality_counts_and_shared_lines(spark):
    run = "a b c d e f g h"
    notice = "this notice stands on every page of this host and says nothing at all to anyone who reads it here or there"
    texts = [None, "", f"{run} x\ny {run} a b", "l\nl\n \n \nl", *[f"{notice}\nown {i}" for i in range(8)], prose(7, 50)]
    judged = quality.text_statistics(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_repeat_words for r in judged[:4]] == [0, 0, 16, 0]
    assert judged[3].n_dup_lines == 2 and judged[2].n_words == 20
    shared = quality.recurring_lines(documents(spark, texts), "doc_id", "source", least_documents=5)
    assert {r.doc_id for r in shared.collect()} == set(range(4, 12))


def test_recurring_lines_are_removed_but_not_the_text_of_copies(spark):
    notice = "All rights reserved by this made-up host"
    pages = [f"{prose(100 + i, 40)}\n {notice.upper()} \n{prose(200 + i, 5)}" for i in range(8)]
    thin = f"{prose(300, 15)}\n{notice}"
    first, second = prose(301, 40), prose(302, 60).split()
    copies = [f"{first}\n{' '.join(second)}"] * 20
    near = [f"{first}\n{' '.join([*second[:i], 'edited', *second[i + 1:]])}" for i in range(60)]
    texts = [*pages, thin, *copies, *near]
    judged = quality.judge_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.own_text for r in judged[:8]] == ["\n".join(p.split("\n")[::2]) for p in pages]
    assert all(r.kept for r in judged[:8])
    assert judged[8].own_text == thin.split("\n")[0] and not judged[8].base_failed and not judged[8].kept
    assert all(r.kept and r.own_text == texts[r.doc_id] for r in judged[9:])


def test_every_notice_of_a_host_is_removed(spark):
    notices = [" ".join(["Made-up notice", prose(400 + i, 40)]) for i in range(3)]
    own = [f"{prose(500 + i, 12)}\n{prose(700 + i, 14)}" for i in range(40)]
    pages = ["\n".join([notices[0], text, *notices[1:]]) for text in own]
    copied = [pages[0]] * 30  # one page that was crawled again and again
    judged = quality.judge_quality(documents(spark, pages + copied)).orderBy("doc_id").collect()
    assert [r.own_text for r in judged] == own + [own[0]] * 30
    assert all(r.kept == (r.n_words <= 26 / 0.2) for r in judged)


def test_near_duplicates_match_brute_force(spark, odd_texts):
    texts = odd_texts + [" ".join([*prose(1, 120).split()[:100 + i], *prose(50 + i, 8).split()]) for i in range(20)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [
        (len(s), label[i]) for i, s in enumerate(sets)
    ]


def test_repeated_keys_link_nothing_that_is_apart(spark):
    base = prose(21, 100).split()
    half = [*base[:50], *prose(22, 50).split()]
    near = [*base[:99], "edited"]
    rows = [(1, base)] * 3 + [(2, half)] * 3 + [(3, near), (3, prose(23, 60).split()), (1, prose(24, 60).split())]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1)] * 4 + [(2, 2)] * 3 + [(3, 1), (3, 3)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted((i, " ".join(rows[n][1])) for i, n in ((1, 0), (1, 8), (2, 3), (3, 7)))


def test_main_text_leaves_page_furniture_out(spark):
    pages = [
        '<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now</div>'
        "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n text.<p>Second&nbsp;one.<script>x='</p>'</script>"
        '<div class="comments"><p>I disagree with all of this.</p></div></article><footer>&copy; me</footer>',
        None, "", "<p>", "a < b",
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(df).collect()}
    assert rows[0] == ("A & B\nFirst bold text.\nSecond one.", 34)
    assert rows[1] == rows[2] == rows[3] == ("", 0)


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article><h1>{0}</h1><p>{1}</article><div class="sidebar"><p>{2}</div></div>',
    '<article class="post category-social"><h1>{0}</h1><p>{1}</article><div class="related"><article>{2}</article></div>',
    '<div class="content has-sidebar"><h1>{0}</h1><p>{1}</p></div><div id="comments"><p>{2}</div>',
    '<div class="header-page"><main class="social"><h1>{0}</h1><p>{1}<div class="share"><p>{2}</div></main></div>',
])
def test_names_of_wrappers_keep_the_article(page):
    title, body, other = prose(31, 6), prose(32, 80), prose(33, 12)
    tree = main_text.labelled_tree()
    assert main_text.page_text(page.format(title, body, other), tree) == f"{title}\n{body}"


def test_article_text_stays_whatever_its_names(spark):
    words = "plain words of a story that goes on for a while " * 3
    html = (
        f'<article><h1>Title</h1><p class="search">{words}</p><section id="comment-on-law"><p>{words}</p></section>'
        f'<p>Before<svg/> and after.</p><p hidden>secret</p><div class="reader-comments"><p>{words} No!</p></div></article>'
    )
    found = main_text.page_text(html, main_text.labelled_tree())
    assert found == "\n".join(["Title", words.strip(), words.strip(), "Before and after."])


def test_neighbours_decide_where_a_page_marks_no_article():
    def used(tree):
        return set() if isinstance(tree, float) else {main_text.FEATURES[tree[0]]} | used(tree[2]) | used(tree[3])

    tree = main_text.labelled_tree()
    assert used(tree) & {"words_before", "links_before", "words_after", "links_after"}
    story, links = "<p>" + "plain words of a story " * 12 + "</p>", '<div><a href="/">One</a> <a href="/">Two</a></div>'
    line = "<div>Eight words stand here between two other blocks</div>"
    assert line[5:-6] in main_text.page_text(story + line + story, tree)
    assert line[5:-6] not in main_text.page_text(story + links + line + links, tree)
