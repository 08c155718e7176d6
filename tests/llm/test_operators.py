"""Operators against plain Python versions of their rules."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hoardline.llm import (decontamination, languages, mixing, pages, queries, secrets, sharding, tokens, topk, toxicity)
from hoardline.session import work_dir
from tests.llm.data import documents, words


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(spark, axes, bits):
    cells = list(itertools.product(range(1 << bits), repeat=axes))
    table = spark.createDataFrame(cells, [f"c{i}" for i in range(axes)])
    path = table.withColumn("at", sharding.hilbert_index([F.col(f"c{i}") for i in range(axes)], bits)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(len(cells)))
    assert all(sum(abs(x - y) for x, y in zip(a[:axes], b[:axes])) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("same").alias("source"))
    found = sharding.shard_rows(rows, "doc_id", ["source"], 8).groupBy("shard").agg(
        F.count("*").alias("n"), F.min("slot").alias("first"), F.max("slot").alias("last"), F.countDistinct("slot").alias("d")).collect()
    assert sorted(r["n"] for r in found) == [125] * 5 + [126] * 3
    assert all((r["first"], r["last"], r["d"]) == (0, r["n"] - 1, r["n"]) for r in found)


def test_runs_prune_on_every_dimension(spark, tmp_path):
    rng = random.Random(1)
    rows = spark.createDataFrame([(i, rng.random(), rng.random()) for i in range(8000)], "doc_id bigint, x double, y double")
    sharding.write_runs(rows, str(tmp_path / "runs"), "doc_id", ["x", "y"], 64)
    boxes = spark.read.parquet(str(tmp_path / "runs")).groupBy(F.input_file_name()).agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")).collect()
    for low, high in ((1, 2), (3, 4)):
        assert sum(b[low] <= 0.5 <= b[high] for b in boxes) < len(boxes) / 2


def test_remembered_words_encode_like_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "MEMORY_WORDS", 4)
    tokens.word_encoder.cache_clear()
    encoder, tokenizer = tokens.word_encoder(queries.tokenizer_path()), Tokenizer.from_file(queries.tokenizer_path())
    texts = ["Word, word. WORD... don't dogs' x_y a.b", "\u0130. I\u0307. \u00c9t\u00e9. \u03a3\u0391\u03a3! b\u2260", "", "word, again (word)",
             "<|endoftext|> end<|endoftext|> end<|", "\x01 a\x01. b", "one two three four five six. Word, one",
             " ".join(f"{chr(c)} x{chr(c)}Y. {chr(c)}\u0301!" for c in range(0xA0, 0x180)), "STRASSE straße. ÀÉÎÕÜ,"]
    for text in texts + texts[::-1]:
        assert encoder(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_keep_their_own_ids():
    from tokenizers import Tokenizer

    encoder, tokenizer = tokens.word_encoder(queries.tokenizer_path()), Tokenizer.from_file(queries.tokenizer_path())
    texts = pa.array(["skip", "Été, été! (ÉTÉ)", "", "àß...\nÀß don't", " ", "x" * 50, "été <|endoftext|>."])
    assert encoder.encode(texts[1:]).to_pylist() == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts[1:].to_pylist()]


def test_workers_give_back_the_memory_of_encoded_words(spark):
    path, tokenizer = work_dir(spark, "test-tokens"), queries.tokenizer_path()
    tokens.write_token_files(documents(spark, [words(random.Random(i), 50) for i in range(40)]), path, tokenizer, 2)

    def remembered(batches):
        for batch in batches:
            yield batch.assign(id=tokens.word_encoder(tokenizer).remembered())

    assert {r["id"] for r in spark.range(0, 40, 1, 4).mapInPandas(remembered, "id bigint").collect()} == {0}


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [words(rng, 30), "", None, "Él  said:\tO'Neill's ½ price… \x01 x\x01y ΟΔΟΣ", words(rng, 400), "a b c  "]
    path = work_dir(spark, "test-tokens")
    tokens.write_token_files(documents(spark, texts).repartition(3), path, queries.tokenizer_path(), 2)
    found = tokens.with_checksum(tokens.read_token_files(spark, path)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_path()), 0
    for text, row in zip(texts, found):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert spark.read.orc(path).where("doc_id = 4").count() == 1


# Made-up page and credentials.
PAGE = """<html><head><title>T</title><script>x="<p>no</p>"</script></head><body class="home"><header><a href=/>Site</a></header>
<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<main><article><h1>Head&amp;line</h1><p>First <b>bold</b>&nbsp;text,
 on two lines.<p>Short.<div class="share">Tell others</div><form><input value=x>Sign up</form><p>Last <a href=/c>linked</a> words.</p>
<section id="comments"><p>I disagree with all of this and say so at length.</p></section></article></main>
<aside>Most read</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page(spark):
    table = spark.createDataFrame([(1, PAGE), (2, None), (3, "<nav>x</nav>"), (4, "<div>" + "word " * 40 + "</div>")], "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(table).collect()}
    assert found == {1: "Head&line\nFirst bold text, on two lines.\nShort.\nLast linked words.", 2: "", 3: "",
                     4: " ".join(["word"] * 40)}


def test_secrets_and_linked_parts(spark):
    access, key = "AKIA" + "Z9" * 8, "aB3" + "xY7+" * 9 + "q"
    texts = [f"é😀 token: secret=abcdefgh {access} then {key} at https://store.example/x", f"only {key} and https://store.example/x",
             "password = 'hunter22' 0123456789abcdef01234567", "PassWD:abc", None, f"{access} {'.' * 400} {key}"]
    found = secrets.scan_secrets(documents(spark, texts)).select("doc_id", secrets.written("base"), secrets.written("spans")).collect()
    got = {r[0]: (r[1], r[2]) for r in found}
    at = texts[0].index
    assert f"access:{at(access)}:{at(access) + 20}" in got[0][0]
    assert f"key:{at(key)}:{at(key) + 40}" in got[0][1] and "endpoint" in got[0][1]
    assert got[1] == ("", "") and got[3] == ("", "") and got[4] == ("", "")
    assert got[2][0] == "assign:0:20,hex:22:46"
    assert got[5] == ("access:0:20", "access:0:20")


# Made-up pages; each holds the same story.
STORY = "<h1>Bridge reopens</h1><p>" + "The old bridge carries traffic again after a year of work. " * 4 + "</p>"
ASIDE = '<div class="sidebar"><p>Most read this week in the region and beyond.</p></div>'
REPLIES = '<div id="comments"><article class="comment"><p>' + "I never liked that bridge and say so. " * 12 + "</p></article></div>"


@pytest.mark.parametrize("page", [
    f'<body><form id="all" action="/"><nav><a href="/">Home</a></nav><article>{STORY}</article>{ASIDE}{REPLIES}</form></body>',
    f'<body><form id="all" action="/"><nav><a href="/">Home</a></nav><div id="content">{STORY}</div>{ASIDE}</form><p></p></body>',
    f'<body><div class="content-sidebar-wrap"><main class="content"><article>{STORY}</article>{REPLIES}</main>{ASIDE}</div></body>',
    f'<body><div class="content-sidebar-wrap"><div id="content">{STORY}</div>{ASIDE}</div></body>',
    f'<html><head><meta charset=utf-8><title>Bridge</title><script>x="<p>no</p>"</script><body><article>{STORY}</article>{ASIDE}</body>',
    f'<head><link rel=icon href=i><style>p {{}}</style><article>{STORY}</article>{ASIDE}',
    f'<body><article>{STORY}</article>{ASIDE}{REPLIES}</body>',
    f'<body><div class="post">{STORY}</div>{ASIDE}{REPLIES}</body>'])
def test_the_story_is_found_in_any_wrapper(page):
    found = pages.main_text(page, pages.trained_tree())
    assert found.split("\n") == ["Bridge reopens", " ".join(["The old bridge carries traffic again after a year of work."] * 4)]


def test_furniture_alone_gives_no_text():
    for page in ("<form>Search the site <button>Go</button></form>", REPLIES, ASIDE, "<nav>x</nav><footer>y</footer>"):
        assert pages.main_text(page, pages.trained_tree()) == ""


def test_both_halves_of_an_env_file_pair_are_found(spark):
    # Made-up credentials.
    access, key = "AKIA" + "Z9" * 8, "aB3" + "xY7+" * 9 + "q"
    text = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"
    found = secrets.scan_secrets(documents(spark, [text])).select(secrets.written("spans")).first()[0]
    assert found == f"access:18:38,key:{text.index(key)}:{text.index(key) + 40}"


def test_links_match_all_pairs_of_spans(spark):
    rng = random.Random(11)

    def spans(kinds, lengths):
        return [(row, rng.choice(kinds), at, at + rng.choice(lengths)) for row in range(150) for at in [rng.randrange(2500)]]

    weak, strong = spans(["key", "endpoint"], [8, 40, 900]), spans(["access", "assign", "hex"], [20, 700, 1500])
    weak += [(900, "key", 900, 940), (901, "endpoint", 710, 730)]
    strong += [(900, "access", 585, 605), (901, "assign", 0, 706)]
    beside = {p.kind: p.beside for p in secrets.WEAK}
    want = {w for w in weak for s in strong if w[0] == s[0] and s[1] in beside[w[1]] and s[2] <= w[3] + 300 and s[3] >= w[2] - 300}
    schema = "_row bigint, kind string, start bigint, end bigint"
    found = secrets.linked_parts(spark.createDataFrame(weak, schema), spark.createDataFrame(strong, schema)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 30


def test_secrets_match_a_plain_scan(spark):
    rng = random.Random(8)
    bits = ["token", "secret", "API_key", "=", ":", " ", "'", '"', "abc", "AKIA", "Q7" * 9, "0a" * 13, "beef", "é", "\n", "=="]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(300)]
    kinds = [("assign", re.compile(secrets.ASSIGN.pattern, re.A), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
             ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    for row in secrets.scan_secrets(documents(spark, texts)).select("doc_id", secrets.written("base").alias("base")).collect():
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, group, least) in enumerate(kinds)
                       for m in p.finditer(texts[row["doc_id"]]) if len(m[group]) >= least)
        assert row["base"] == ",".join(s[2] for s in spans)


def test_toxic_words_are_found_in_disguise(spark):
    rng = random.Random(6)
    texts = [words(rng, 40, "v") + (" idiot " if i % 4 == 0 else " ") + words(rng, 40, "v") for i in range(600)]
    labelled = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.fit_toxicity(labelled, exceptions=("idiot proof",))
    assert toxicity.fold("idiot") in model.words
    disguised = ["such an 1D10T you are", "id​iоt!", "idiotic", "it is idiot proof", "", None]
    scores = [r["score"] for r in toxicity.score_toxicity(documents(spark, disguised), model).orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.5 and max(scores[2:]) < 0.3


def test_codewords_are_far_apart():
    for n in (2, 4, 5, 9, 30):
        codes = languages.codewords(n)
        apart = [(a != b).sum() for a, b in itertools.combinations(codes, 2)]
        assert min(apart) >= {2: 1, 4: 4, 5: 8}.get(n, 8)


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out").join(queries.read_table(spark, sf001, "documents"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_quotas_share_out_what_capped_sources_leave():
    assert mixing.quotas([100, 100, 1000], [3, 1, 2], 1.0, 2) == [200.0, 200.0, 800.0]
    assert sum(mixing.quotas([10, 0, 30], [1, 1, 1], 1.5, 2)) == pytest.approx(60)


def test_flow_prefers_fewer_repeats():
    # The second set can only serve source 1, so the shared set serves source 0.
    assert mixing.route([((0, 1), 100), ((1,), 100)], [100, 100], 2) == [100, 100]
    assert mixing.route([((0,), 100), ((0, 1), 100)], [200, 100], 2) in ([100, 200], [200, 100])


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(9)
    texts = [words(rng, rng.randrange(1, 80)) for _ in range(900)]
    docs = documents(spark, texts, source=[("a", "b", None)[min(2, i % 7)] for i in range(900)])
    found = queries.mixed_documents(docs).withColumn("taken", F.col("copies") * F.col("size"))
    sums = found.groupBy("sources").agg(F.sum("taken").alias("taken"), F.first("targets")[0].alias("target")).collect()
    assert all(abs(r["taken"] - r["target"]) < 80 for r in sums)
    assert found.agg(F.max("copies")).first()[0] <= 2
    again = queries.mixed_documents(docs.repartition(7))
    assert {(r["doc_id"], r["copies"]) for r in found.collect()} == {(r["doc_id"], r["copies"]) for r in again.collect()}


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (3000, 12))
    vectors[5] = vectors[6] = vectors[7]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1, None]), (9002, [])],
                                  "vec_id bigint, vector array<bigint>")
    found = topk.top_k(table, table.where("vec_id % 100 = 5"), 4).collect()
    want = set()
    for q in range(5, 3000, 100):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:4]
        want |= {(q, n + 1, int(i), int(score[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found} == want
    few = table.where("vec_id < 3")
    assert topk.top_k(few, few, 5).count() == 6
    assert topk.top_k(few.limit(0), few, 5).count() == 0


def test_leaks_are_found_reworded_and_whole(spark):
    rng = random.Random(12)
    items = [words(rng, n, "q") for n in (12, 30, 60, 25)]
    reworded = items[1].split()
    reworded[4:4], reworded[11] = ["indeed"], "other"
    texts = [words(rng, 300) for _ in range(60)]
    for place, leak in ((3, items[0]), (17, " ".join(reworded)), (40, items[2].upper().replace(" ", ", "))):
        w = texts[place].split()
        texts[place] = " ".join(w[:137] + [leak] + w[137:])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(3, 0), (17, 1), (40, 2)}


def test_short_and_reworded_leaks_are_found_in_many_texts(spark):
    rng = random.Random(14)
    texts = [words(rng, 80) for _ in range(4000)]
    lengths, items, planted = (5, 8, 15, 40), [], {}
    for i in range(120):
        length = lengths[i % 4]
        question, answer = words(rng, length), words(rng, 2)
        items.append((i, question, answer))
        for kept in (0.6, 0.8, 1.0):
            w, leak, doc = texts[len(planted)].split(), question.split(), len(planted)
            for place in rng.sample(range(length), int(length * (1 - kept) + 1e-9)):
                leak[place] = words(rng, 1)
            at = rng.randrange(len(w))
            texts[doc] = " ".join(w[:at] + leak + answer.split() + w[at:])
            planted[doc, i] = length
    benchmark = spark.createDataFrame(items, "item_id bigint, text string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in
             decontamination.find_leaks(documents(spark, texts).repartition(4), benchmark, answer="answer").collect()}
    for length in lengths:
        leaks = {pair for pair, n in planted.items() if n == length}
        assert len(leaks & found) >= 0.9 * len(leaks), length


def test_the_space_is_fitted_without_narrowing_the_scan(spark, tmp_path):
    def noted(batches):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        yield from batches

    texts = documents(spark, [words(random.Random(i), 40) for i in range(64)]).selectExpr("text as _text").repartition(9)
    decontamination.fit_space(texts.mapInPandas(noted, "_text string"), [], np.ones(decontamination.TERMS))
    assert len(list(tmp_path.iterdir())) == 9


def test_the_space_is_fitted_on_all_texts(spark, monkeypatch):
    fit, fitted = decontamination.fit_space, []
    monkeypatch.setattr(decontamination, "fit_space", lambda texts, *more: fitted.append(texts.count()) or fit(texts, *more))
    texts = documents(spark, [words(random.Random(i), 12) for i in range(5000)])
    benchmark = spark.createDataFrame([(1, words(random.Random(7), 12))], "item_id bigint, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(texts, benchmark).collect()] == [7]
    assert fitted == [5000]


def test_texts_are_dropped_by_a_space_fitted_on_all_of_them(spark, monkeypatch):
    fit, fitted = decontamination.fit_space, []
    monkeypatch.setattr(decontamination, "fit_space", lambda texts, *more: fitted.append(texts.count()) or fit(texts, *more))
    texts = documents(spark, [words(random.Random(i), 12) for i in range(3000)])
    benchmark = spark.createDataFrame([(1, words(random.Random(7), 12))], "item_id bigint, text string")
    kept = decontamination.drop_leaks(texts, benchmark)
    assert kept.columns == texts.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == set(range(3000)) - {7}
    assert fitted == [3000]


def test_common_words_in_order_match_the_table():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for j, y in enumerate(b):
                row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
        assert decontamination.common_in_order(np.array(a), np.array(b)) == row[-1]
