"""Text operators against the tokenizers library, brute force and round trips,
on small rows that include nulls, empty and long texts, repeats and extra columns."""

import hashlib
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerflow.llm import chat, encoding, exact_dedup, html_text, language, near_dedup, neighbours, packing, pseudo_likelihood, toxicity

# Invented texts, made up for these tests.
WORDS = "river stone bridge lamp garden window paper cloud winter summer market engine".split()
ODD = [None, "", "  \n\t ", "a", "it's we'll  \n\n'd <|endoftext|> x", "é中😀 123 !?", "word " * 5000]


def documents(spark, texts, **more):
    rows = [(k, text, "x", "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, label string")


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def test_encoding_equals_the_library_and_decodes_back(spark):
    docs = documents(spark, ODD)
    path = encoding.tokenizer_path()
    encoded = encoding.encode(docs, path)
    expected = [Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids for text in ODD]
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == expected
    assert [r.text for r in encoding.decode(encoded, path).orderBy("doc_id").collect()] == [text or "" for text in ODD]
    digest = encoding.encoding_digests(docs, path).orderBy("doc_id").collect()
    assert [r.ids_sha256 for r in digest] == [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in expected]
    assert encoding.encoding_digests(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(tokens=64, segments=3, loss_tokens=40, pool=8)])
def test_packing_places_every_id_once_within_all_limits(spark, limits):
    texts = ODD + [prose(k, 5 + 9 * k) for k in range(40)]
    pieces = packing.pack_documents(documents(spark, texts), encoding.tokenizer_path(), limits).collect()
    tokenizer = Tokenizer.from_file(encoding.tokenizer_path())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for k, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for piece in sorted(by_doc[k], key=lambda x: x.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[at : at + piece.length], "<u4").tobytes())
            at += piece.length
        assert at == len(ids)
    for sequence in by_sequence.values():
        sequence.sort(key=lambda x: x.offset)
        assert [x.offset for x in sequence] == [sum(y.length for y in sequence[:k]) for k in range(len(sequence))]
        assert sum(x.length for x in sequence) <= limits.tokens and len(sequence) <= limits.segments
        assert sum(x.loss_tokens for x in sequence) <= limits.loss_tokens


@pytest.mark.parametrize("digest", [None, "length(text) % 2"])
def test_exact_groups_compare_whole_texts(spark, digest):
    texts = [*ODD, "a", "b", "a", None]
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[text or ""].append(k)
    found = {r.doc_id: r for r in exact_dedup.exact_groups(documents(spark, texts), digest and F.expr(digest)).collect()}
    for ids in groups.values():
        for k in ids:
            assert (found[k].keep_id, found[k].group_size, found[k].kept) == (max(ids), len(ids), k == max(ids))


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    # The last texts hold the same words in mirrored order.
    texts = [None, "", "one", "One", "two words", "a b b a", "b a a b", "a b c b a", "b a c a b"]
    for k in range(12):
        words = prose(k, 80).split()
        texts.append(" ".join(words))
        for j in range(k):
            words[7 * j % 80] = f"edit{j}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = near_dedup.near_duplicates(documents(spark, texts), near_dedup.Forest(words=size)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == label
    assert [r.n_shingles for r in found] == [len(x) for x in sets]
    assert near_dedup.near_duplicates(documents(spark, texts[:2])).where("kept").count() == 2


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 60, 5_000):
        x = rng.integers(0, 2**63, size).astype(np.uint64)
        for changed in (0, size // 10, size):
            y = np.append(x[changed:], rng.integers(0, 2**63, changed).astype(np.uint64))
            bits = np.bitwise_xor(near_dedup.parities(x, 2048), near_dedup.parities(y, 2048))
            assert sum(int(b).bit_count() for b in bits.view(np.uint64)) <= len(np.setxor1d(x, y))


def test_toxicity_finds_insults_in_unseen_texts(spark):
    texts = [prose(k) + (" you blorgface " if k % 4 == 0 else " ") + prose(k + 900) for k in range(400)]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(301, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(docs, toxicity.train(toxicity.training_rows(docs, labels))).orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [int(k % 4 == 0) for k in range(400)] + [0, 0]
    untrained = toxicity.train(toxicity.training_rows(docs, labels.limit(0)))
    assert toxicity.toxicity_scores(docs, untrained).where("predicted = 1").count() == 0


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    made = lambda syllables: " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(40))
    kinds = {"aa": ["the", "ing", "ou"], "bb": ["sch", "ung", "ö"], "cc": ["eau", "que", "é"]}
    rows = [(k, made(kinds[lang]), lang if k < 60 else None) for k, lang in enumerate(sorted(kinds) * 30)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "123 !", "aa"), (92, "", None)], "doc_id long, text string, lang string")
    found = language.predicted_languages(docs, language.learn(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == sorted(kinds) * 30 + ["und"] * 3
    assert language.predicted_languages(docs, language.learn(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_likelihood_ranks_natural_order_above_shuffled_words(spark):
    rng = random.Random(2)
    texts = [" ".join(["red green blue gold"] * 50) for _ in range(60)]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    docs = documents(spark, [*texts, " ".join(shuffled), None, ""])
    found = pseudo_likelihood.pseudo_likelihood(docs).orderBy("doc_id").collect()
    assert found[0].score > found[60].score + 0.5
    assert [(r.n_words, r.log_likelihood, r.score) for r in found[61:]] == [(0, 0.0, None)] * 2


@pytest.mark.parametrize("common", [pseudo_likelihood.Settings.common, 2.0])
def test_likelihood_tells_rare_words_apart_by_their_neighbours(spark, common):
    rng = random.Random(3)
    words = [f"word{k}" for k in range(400)]
    shuffled = rng.sample(words, len(words))
    docs = documents(spark, [" ".join(words)] * 600 + [" ".join(shuffled)])
    found = pseudo_likelihood.pseudo_likelihood(docs, pseudo_likelihood.Settings(common=common)).orderBy("doc_id").collect()
    assert found[0].score > -np.log(400) + 3 > found[600].score + 3


def test_likelihood_without_context_is_the_share_of_a_word(spark):
    texts = ["a"] * 5 + ["b"] * 3 + ["c"] * 2
    docs = documents(spark, texts)
    found = pseudo_likelihood.pseudo_likelihood(docs, pseudo_likelihood.Settings(rate=0.0)).collect()
    assert all(abs(r.score - np.log(texts.count(texts[r.doc_id]) / 10)) < 1e-3 for r in found)


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [x.tolist() for x in rng.normal(size=(600, 16)).astype(np.float32)]
    vectors[5] = vectors[7] = vectors[3]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame([*enumerate(vectors), *enumerate(bad, 600)], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    points, hits = np.array(vectors), 0
    for k in range(0, 600, 20):
        score = (points * points[k]).sum(axis=1)
        score[k] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -score))[:20].tolist()) & set(found[k]))
    assert sorted(found) == list(range(0, 600, 20)) and all(len(x) == 20 for x in found.values())
    assert hits >= 0.9 * 600
    assert neighbours.nearest_neighbours(table.where("vec_id >= 600"), F.lit(True)).count() == 0


def test_main_text_without_templates(spark):
    site = "<html><body><nav>Menu</nav><div>Our site, since 1999</div>{}<div class='comments'><p>First!</p></div><footer>x</footer></body></html>"
    bodies = [f"<div><p>Text {k} &amp;\n more<p>End {k}</div>" for k in range(10)] + ["<article><h1>T</h1><p>a<br>b</article><p>aside"]
    pages = [(k, "http://h.example/1", site.format(body), "x") for k, body in enumerate(bodies)] + [(11, None, None, "x"), (12, "u", "", "x"), (13, "u", "<p>open <b", "x")]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Text {k} & more\n\nEnd {k}" for k in range(10)] + ["T\n\na b", "", "", "open <b"]
    assert all(r.n_chars == len(r.text) for r in found)


def texts_of(spark, sources, **settings):
    pages = [(k, "http://h.example/", source) for k, source in enumerate(sources)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"), html_text.Settings(**settings))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_names_of_elements_delete_no_text_that_does_not_recur(spark):
    bodies = ["<div class='layout has-sidebar'><article><p>One</p></article></div>", "<article class='post category-social'><p>Two</p></article>",
              "<article><h2 id='social-history'>Three</h2></article>", "<form><p>Four</p></form>", "<div class='hidden md:block'><p>Five</p></div>"]
    assert texts_of(spark, bodies) == ["One", "Two", "Three", "Four", "Five"]


def test_recurring_paragraphs_of_articles_are_templates(spark):
    bodies = [f"<article><h2>Summary</h2><p>Text {k}</p><p>Write to us if you like this page.</p></article>" for k in range(6)]
    assert texts_of(spark, bodies) == [f"Summary\n\nText {k}" for k in range(6)]


def test_articles_keep_what_others_quote(spark):
    quote = "<h2>What the council decided in May</h2><p>The same sentence stands in several articles.</p>"
    bodies = [f"<article><p>Text {k}</p>{quote if k < 6 else ''}</article>" for k in range(20)]
    quoted = "\n\nWhat the council decided in May\n\nThe same sentence stands in several articles."
    assert texts_of(spark, bodies) == [f"Text {k}{quoted if k < 6 else ''}" for k in range(20)]


def test_a_teaser_is_not_the_main_text(spark):
    story = "<div><p>A long story that is told outside of any article.</p><p>It goes on.</p></div><div><article><p>Read this</p></article></div>"
    assert texts_of(spark, [story]) == ["A long story that is told outside of any article.\n\nIt goes on.\n\nRead this"]


@pytest.mark.parametrize("broken", ["<a ", "<a 'x\" ", "<!-- <a ", "< "])
def test_broken_pages_take_no_longer_than_others(broken):
    started = time.process_time()
    html_text.main_text(html_text.parse((broken * (1_000_000 // len(broken))).encode()))
    assert time.process_time() - started < 5


@pytest.mark.parametrize("sent", [0, 1000])
def test_a_section_of_a_large_host_has_templates_of_its_own(spark, sent):
    bodies = [f"<div>Page {k}</div><div>Box of section {k // 6}</div>" for k in range(60)]
    assert texts_of(spark, bodies, sent=sent) == [f"Page {k}" for k in range(60)]


def test_chat_examples_hold_every_turn_and_train_each_reply_once(spark):
    # Made-up turns; some look like the template's own marks.
    turns = [(1, 0, "user", "<|assistant|>hi<|end|>\n"), (1, 1, "assistant", "a\\b <\\| |>"), (1, 2, "user", None), (1, 3, "assistant", "é😀"), (1, 4, "user", "bye"), (2, None, None, None)]
    examples = chat.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.where("conv_id = 1").orderBy("example").collect()
    assert [re.sub(r"\\(.)", r"\1", r.text[r.loss_start : r.loss_start + r.loss_chars]) for r in rows] == ["a\\b <\\| |>", "é😀", ""]
    assert all(b.text.startswith(a.text) for a, b in zip(rows, rows[1:]))
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    told = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == 1)
    assert (found[1].n_turns, found[1].turns_sha256) == (5, hashlib.sha256(told.encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)
