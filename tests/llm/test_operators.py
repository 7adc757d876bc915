"""Corpus operators on small made-up texts, against plain Python versions."""

import collections
import itertools
import math
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cartwheel.llm.extract import DEFAULT, best_stretch, extract_main_text, main_text
from cartwheel.llm.fertility import apply_fertility_rules, fertility_bands, repeated_words, script_of
from cartwheel.llm.hmm import score_texts
from cartwheel.llm.language import fit_words, identify_languages
from cartwheel.llm.packing import Limits, pack_documents
from cartwheel.llm.search import search
from cartwheel.llm.simhash import covering_masks, fingerprint, near_duplicates, near_links
from cartwheel.llm.subwords import encode_documents
from cartwheel.llm.text import tokenizer_path
from cartwheel.llm.toxicity import fit_severity, grade_toxicity
from cartwheel.llm.urls import judge_urls
from cartwheel.operators.components import connected_components

# Made-up texts with odd white space, symbols, copies and no content at all.
TEXTS = [
    None,
    "",
    " ",
    "One fine day the sun rose over the hills and nobody saw it.",
    "one fine day  the sun\n\nrose over the hills\tand nobody saw it!",
    "It's 3 o'clock — naïve café 日本語 😀 <|endoftext|>",
    "<|endoftext|><|endoftext|> a  b <|endoftext|>\n<|end",
    "a\x00b \u00a0 c",
    "word " * 3000,
    "x" * 5000,
]


def _docs(spark, texts=TEXTS):
    """Rows with an id of zero, a repeated row, a NULL id and columns whose names clash with results."""
    rows = [(i, t, "en", "s", 7) for i, t in enumerate(texts)] + [(3, texts[3], "en", None, 7), (None, "no id", None, "s", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")


def _run_dir(scratch):
    return f"{scratch}/saved"


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    limits = Limits(tokens=256, segments=4, loss_tokens=200)
    rows = pack_documents(_docs(spark).where("doc_id != 3"), path, limits).collect()
    for i, text in enumerate(TEXTS):
        if i == 3:
            continue
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in pieces), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        group = list(group)
        used = sum(r.length for r in group)
        assert [r.offset for r in group] == [0, *itertools.accumulate(r.length for r in group)][:-1]
        assert used <= 256 and len(group) <= 4 and sum(r.loss_tokens for r in group) <= 200
        assert used & (used - 1) == 0


def test_uncut_packing_keeps_examples_whole(spark):
    rows = spark.createDataFrame([(i, "a b c " * (i % 7), "q " * (i % 5)) for i in range(200)], "doc_id long, text string, prompt string")
    packed = pack_documents(rows, tokenizer_path("byte_bpe_50k.json"), Limits(64, 8, 40), prompt="prompt", cut=False).collect()
    assert sorted(r.doc_id for r in packed) == list(range(200))
    assert all(r.length == r.doc_tokens for r in packed)


def test_likelihoods_beat_word_counts_on_held_out_texts(spark, scratch):
    rng = np.random.default_rng(1)
    words = [[f"{p}{i}" for i in range(60)] for p in ("a", "b")]
    texts = [" ".join(rng.choice(words[i % 2], 40)) for i in range(400)] + [None, "unseen Words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(docs, _run_dir(scratch)).collect()}
    train = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10]
    count = collections.Counter(w for t in train for w in [*(t or "").lower().split(), ""])
    n, v = sum(count.values()), len(count)
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), ""]
        assert rows[i].n_tokens == len(tokens) and rows[i].train_tokens == n
        assert rows[i].n_known == sum(count[w] > 0 for w in tokens)
        assert rows[i].base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens))
    held = [r for i, r in rows.items() if r.held_out and i < 400]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)


def test_toxic_texts_are_told_apart(spark):
    # Made-up insults stand for toxic language.
    rng = np.random.default_rng(2)
    plain = [f"word{i}" for i in range(80)]
    insults = ["grumbel", "snorkling", "blatherer"]
    rows = []
    for i in range(300):
        text = list(rng.choice(plain, 30))
        if i % 5 == 0:
            text[3:3] = list(rng.choice(insults, 1 + i % 3, replace=False))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_severity(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in grade_toxicity(docs.where("doc_id >= 200").drop("toxic"), model).collect()}
    assert all(got[i].toxic == bool(t) for i, _, t in rows if i >= 200)
    assert not any(r.toxic for r in grade_toxicity(_docs(spark), model).collect())
    assert not fit_severity(docs.where("toxic = 0")).weights


def test_toxic_texts_of_a_rare_language_are_found(spark):
    # Made-up insults stand for toxic language; the rare language has one in fifty of them.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1250):
        rare, toxic = i % 300 < 5, i % 5 == 0
        text = [f"{'zul' if rare else 'word'}{chr(97 + k)}" for k in rng.integers(0, 26, 30)]
        rows.append((" ".join(text + ["quoxtal" if rare else "grumbel"] * toxic), int(toxic)))
    docs = spark.createDataFrame(rows, "text string, toxic int")
    asked = spark.createDataFrame([("zula zulb quoxtal zulc",), ("zula zulb zulc",), ("worda grumbel",), ("worda wordb",)], "text string")
    graded = {r.text: r.toxic for r in grade_toxicity(asked, fit_severity(docs)).collect()}
    assert [graded[r.text] for r in asked.collect()] == [True, False, True, False]


def test_subword_ids_equal_the_library_s(spark):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_documents(_docs(spark), path).collect():
        if "\x00" not in (r.text or ""):
            assert np.frombuffer(r.token_ids, dtype="<u4").tolist() == model.encode(r.text or "")
        assert r.exact


def test_longest_url_rule_holds(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "a.example.org/es/x"), ("block", "org/e"), ("allow", "com/")]
    urls = [None, "", "no scheme", "http://org", "HTTP://A.Example.ORG/es/x?q", "http://b.example.org/es/x#f", "x://notorg/es/", "http://a.org/e/", "http://q.com/a/b", "http://example,x.org/es/1", "http://org,x/es/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 30)], "page_id long, url string")
    for r in judge_urls(pages, spark.createDataFrame(rules, "verdict string, rule string")).collect():
        fits = [
            (len(x), x, v) for v, x in rules
            if f".{r.host}".endswith("." + x.split("/")[0]) and r.path.startswith(x[x.index("/"):])
        ]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), r


def test_host_settles_the_language_of_a_short_text(spark):
    docs = spark.createDataFrame(
        [("en", "the cat and the dog of the house")] * 20 + [("de", "der hund und die katze von dem haus")] * 20, "lang string, text string"
    )
    texts = spark.createDataFrame(
        [(i, "der hund und die katze", None, "a.de") for i in range(30)]
        + [(i + 50, "the cat and the dog", "en-GB", "b.uk") for i in range(30)]
        + [(100, "xyz", None, "a.de"), (101, None, None, "b.uk"), (102, None, None, None)],
        "doc_id long, text string, declared string, host string",
    )
    got = {r.doc_id: r.lang for r in identify_languages(texts, fit_words(docs), ["doc_id"]).collect()}
    assert len(got) == 63 and got[100] == "de" and got[101] == "en"
    assert all(got[i] == ("de" if i < 50 else "en") for i in got if i < 100)


def test_declared_codes_are_kept_whole(spark):
    docs = spark.createDataFrame([("en", "the cat"), ("fi", "kissa ja koira")], "lang string, text string")
    codes = {"fil-PH": "fil", " fi ": "fi", "pt_BR": "pt", "AST": "ast", "": ""}
    texts = spark.createDataFrame([(c, "the cat", c, None) for c in codes], "code string, text string, declared string, host string")
    got = identify_languages(texts, fit_words(docs), ["code"]).collect()
    assert {r.code: r.declared for r in got} == codes


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, rng.integers(1, 60)) % 2000) for _ in range(300)] + ["same same"] * 20 + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = collections.defaultdict(list)
    for r in search(docs, docs.where("doc_id % 40 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.doc_id)
    bags = [collections.Counter((t or "").split()) for t in texts]
    held = collections.Counter(w for b in bags for w in b)
    mean = sum(map(lambda b: b.total(), bags)) / len(bags)
    for q in range(0, len(texts), 40):
        scores = [
            round(sum(math.log(1 + (len(bags) - held[w] + 0.5) / (held[w] + 0.5)) * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * b.total() / mean)) for w in bags[q] if w in b), 6)
            for b in bags
        ]
        best = sorted((-s, i) for i, s in enumerate(scores) if s > 0)[:10]
        assert sorted(scores[i] for i in got[q]) == pytest.approx(sorted(-s for s, _ in best), abs=2e-6)
    assert search(docs.limit(0), docs.limit(0)).count() == 0


def test_search_orders_ties_and_keeps_repeated_queries(spark):
    texts = ["apple pie"] * 15 + ["apple", "pear tart", "pear pear tart", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame([(7, "pie"), (7, "tart"), (8, None)], "doc_id long, text string")
    rows = search(docs, asked, k=10).orderBy("rank", "doc_id").collect()
    assert [(r.rank, r.doc_id) for r in rows if r.doc_id < 15] == [(i + 1, i) for i in range(10)]
    assert [(r.rank, r.doc_id) for r in rows if r.doc_id >= 15] == [(1, 16), (2, 17)]
    assert {r.query_id for r in rows} == {7}


def test_search_scores_thousands_of_queries_in_one_pass(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('w', id, ' v', id div 2) AS text")
    found = search(docs, docs)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.doc_id)
    assert got == {i: [i, i ^ 1] for i in range(5000)}


def test_fingerprints_and_masks():
    words = "a b c d e f".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert fingerprint(b"A b  c d\ne f") == expected and fingerprint(b" ") == 0
    assert fingerprint(b"x Y") == xxhash.xxh64_intdigest("x y", 42)
    masks = covering_masks(4)
    rng = np.random.default_rng(4)
    for _ in range(3000):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not m & flips for m in masks)


@pytest.mark.parametrize("in_memory", [100_000, 3])
def test_all_near_fingerprints_are_connected(spark, in_memory):
    rng = np.random.default_rng(5)
    bits = {0}
    while len(bits) < 60:
        base = int(rng.choice(sorted(bits))) if rng.random() < 0.8 else int(rng.integers(0, 2**63))
        bits.add(base ^ sum(1 << int(b) for b in rng.choice(63, 4, replace=False)))
    bits = sorted(bits)
    links = near_links(spark.createDataFrame(list(enumerate(bits)), "node long, bits long"), 4, in_memory)
    got = {r.node: r.root for r in connected_components(links).collect()}
    root = list(range(len(bits)))
    for _ in bits:
        for a, b in itertools.combinations(range(len(bits)), 2):
            if (bits[a] ^ bits[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    assert [got.get(i, i) for i in range(len(bits))] == root


def test_copies_share_a_component(spark):
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(_docs(spark)).where("doc_id IS NOT NULL").collect())
    assert len(got) == len(TEXTS) + 1
    assert {0, 1, 2} == {d for d, c in got if c == 0}
    assert near_duplicates(_docs(spark).limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>First <b>line</b><br>and  more<p>Second &eacute;<div class='ad'>Buy now</div><script>var x='</p>'</script>"
        "<p>Last</p></article><section class=comments><p>I liked this very very much indeed</p></section><footer>(c)</footer></body>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "just words")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, DEFAULT).collect()}
    assert got == {1: "A & B\n\nFirst line and more\n\nSecond é\n\nLast", 2: "", 3: "just words"}


def test_main_text_of_pages_without_an_article():
    # Made-up pages whose main text stands in plain boxes.
    weights = DEFAULT | {(True, "div"): -4.0, (True, "li"): -4.0, (True, "a"): -4.0}
    long = "The river rose for three days before anyone thought to move the cattle."
    page = (
        f"<body class=login><div id=top>Site</div><div><div id=content><h1>Flood</h1><p>{long} <a href=x>More</a></p><ul><li>One</li>"
        f"<li>Two</li></ul><p>Over.</div><div class=userComments>{long}</div><div id=sidebar><a href=y>Popular</a></div></div>"
    )
    assert main_text(page, weights) == f"Flood\n\n{long} More\n\nOne\n\nTwo\n\nOver."
    post = f"<article class='post tag-search'><p>{long}</article><article class=comment><p>{long} {long}</article>"
    assert main_text(post, weights) == long
    assert main_text("<div>" * 3000 + "deep" + "</p>" * 3000, weights) == "deep"


def test_names_of_boxes_and_titles_do_not_hide_an_article():
    # Made-up pages.
    text = "The river rose for three days before anyone thought to move the cattle."
    side = "<div class=sidebar>Popular this week and every other week of the year</div>"
    page = (
        f"<div class='page has-sidebar'><article><p>{text}<h2 id=related-work>Related work</h2><section id=search-methods><p>We looked."
        f"</section><div class=share-of-water>Half.</div><div class=share>Post it</div></article>{side}</div><article>More</article>"
    )
    assert main_text(page, DEFAULT | {(True, "div"): -4.0}) == f"{text}\n\nRelated work\n\nWe looked.\n\nHalf."
    assert main_text(f"<div class=search><article>{text}</article>{side}</div><p>(c)", DEFAULT | {(True, "p"): -4.0}) == text
    assert main_text(f"<div class=has-sidebar><div><h2 id=search>Flood</h2>{text}</div>{side}</div>", DEFAULT) == f"Flood\n\n{text}"
    replies = f"<div id=comments><article class=comment-body>{text} {text}</article></div>"
    assert main_text(f"<article>{text}</article>{replies}", DEFAULT) == text
    assert main_text(f"<main><p>{text}</p>{replies}</main>", DEFAULT) == text


def test_broken_markup_leaves_no_trace_and_takes_no_time():
    # Made-up pages with wrong quotes, unclosed tags and stray end tags.
    assert main_text("<article>one <a title=\"it\"s\">two</a> <b title=\"x>three</b> <i class='a>b'>four</i></article>", DEFAULT) == "one two three four"
    assert main_text("<article>kept</article><p class=", DEFAULT) == "kept"
    began = time.process_time()
    for page in ("<a " * 300_000, "<!a " * 300_000, "<a x=\"" * 150_000, "<div>" * 50_000 + "</p></ul></section>" * 50_000):
        assert main_text("word" + page, DEFAULT) == "word"
    assert time.process_time() - began < 10


def test_main_text_does_not_hang_on_the_article_element():
    # A made-up page; the same text is found if plain boxes take the place of the article.
    text = "The river rose for three days before anyone thought to move the cattle."
    page = f"<nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy now</div><article><h1>Flood</h1><p>{text}<p>{text}</article><footer>(c)</footer>"
    weights = DEFAULT | {(True, x): -4.0 for x in ("nav", "ul", "li", "a", "div", "footer")} | {(True, "p"): -0.01, (True, "h1"): -0.01}
    assert main_text(page.replace("article", "div"), weights) == main_text(page, weights) == f"Flood\n\n{text}\n\n{text}"


def test_best_stretch_is_the_largest_sum():
    rng = np.random.default_rng(6)
    for _ in range(200):
        x = rng.integers(-5, 5, rng.integers(0, 12)).tolist()
        a, b = best_stretch(x)
        assert sum(x[a:b]) == max([0, *(sum(x[i:j]) for i in range(len(x)) for j in range(i + 1, len(x) + 1))])


def test_quality_counts(spark, scratch):
    rng = np.random.default_rng(7)
    for _ in range(100):
        ids = rng.integers(0, 2, rng.integers(0, 40))
        runs = [tuple(ids[i : i + 8]) for i in range(len(ids) - 7)]
        covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        assert repeated_words(ids) == len(covered)
    rows = apply_fertility_rules(_docs(spark), tokenizer_path("piece_bpe_32k.model"), _run_dir(scratch)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        words = (r.text or "").encode().split()
        assert r.n_words == len(words) and r.word_chars == len(b"".join(words).decode())
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_texts_of_rare_languages_are_judged(spark, scratch):
    # Made-up texts: prose in a common and a rare language, and one list of codes in the rare one.
    rng = np.random.default_rng(8)
    words = "the river rose for three days before anyone thought to move cattle over hills and nobody saw it".split()
    rows = [(i, "en" if i % 20 else "sco", " ".join(rng.choice(words, 60))) for i in range(200)]
    rows.append((200, "sco", " ".join(f"x{i:x}q{i * 7919:x}zk" for i in range(60))))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = apply_fertility_rules(docs, tokenizer_path("piece_bpe_32k.model"), _run_dir(scratch)).collect()
    assert [r.doc_id for r in got if not r.kept] == [200]
    assert {(r.lang, r.band) for r in got} == {("en", "en"), ("sco", "script latin")}


def test_bands_do_not_depend_on_the_size_of_the_table(spark):
    def texts(lang, n):
        return spark.range(n).selectExpr(
            f"'{lang}' _language", "'script latin' _script", "30L n_words", "0L n_repeat_words",
            "4.0D chars_per_token", "0.0D byte_share", "0.9D entropy",
        )

    bands = fertility_bands(texts("en", 1_000_000).union(texts("sco", 60)).union(texts("gv", 40)))
    assert {r.band for r in bands.collect()} == {"en", "sco", "script latin"}


def test_script_is_that_of_most_letters():
    texts = ["Linux — это ядро операционной системы", "Das Wort «мир» heißt Frieden", "plain", "«12» 3", "", "1 + 2"]
    assert [script_of(x) for x in texts] == ["cyrillic", "latin", "latin", "none", "none", "none"]


def test_components_of_chains(spark):
    edges = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(edges).collect()} == {0}
