"""Each operator against a plain computation of the same result, on small odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import (
    bpe,
    components,
    exact_dedup,
    language,
    near_dedup,
    packing,
    pii,
    quality,
    secrets,
    spans,
    topk,
    urls,
)

DOCS = "doc_id long, text string, lang string, score double"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, None, 1.5) for i, t in texts], schema)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up texts for the tests: white space, scripts, special tokens, long runs.
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "a\n\n b\t c", "ΑΣ ΣΑΣ İstanbul ﬁ é", "<|endoftext|>Hi there's we'll",
    "日本語 テスト 🙂 12345", "x" * 3000, "no break\x1c\x1dq", "DON'T 'S stop.", "same same " * 400, "a" * 40 + "!" * 40,
]


def test_components_match_a_search(spark):
    random.seed(4)
    edges = [(random.randrange(60), random.randrange(60)) for _ in range(45)]
    edges += [(100 + i, 101 + i) for i in range(25)] + [(7, 7), (None, 3), (3, None), (500, 501), (501, 500)]
    near = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    want = set()
    for node in near:
        seen, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        want.add((node, min(seen)))
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_that_hang_on_one_node_take_one_pass(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "written", lambda df, name: steps.append(name) or df.localCheckpoint())
    got = components.connected_components(spark.createDataFrame([(0, i) for i in range(1, 40)], "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(40)}
    assert steps == ["links", "least", "forest"]


def test_top_k_matches_all_products(spark):
    random.seed(1)
    vectors = [(i, [random.uniform(-1, 1) for _ in range(6)]) for i in range(80)]
    vectors += [(100 + i, [0.5] * 6) for i in range(12)]  # ties
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd + vectors[:3]], "vec_id long, embedding array<double>, score int")
    scaled = topk.scaled(frame, "vec_id", "embedding")
    got = topk.top_k(scaled.where("vec_id % 10 = 0"), scaled, 5, tile=3)
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert rows(got) == sorted(want, key=repr)


def test_top_k_of_few_huge_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1e30]), (1, [1e30]), (2, [-1e30]), (3, [1.0, 2.0])], "vec_id long, v array<double>")
    scaled = topk.scaled(frame, "vec_id", "v")
    got = rows(topk.top_k(scaled.where("vec_id = 0"), scaled))
    assert got == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
    assert topk.top_k(scaled.where("vec_id < 0"), scaled).count() == 0
    assert topk.top_k(scaled, scaled.where("vec_id < 0")).count() == 0


RULES = [urls.Rule("allow", "com", "/"), urls.Rule("block", "shop.com", "/en/"), urls.Rule("block", "net", "/es/")]


def test_urls_take_rules_and_the_decisions_of_aliases(spark):
    link, refresh = '<link rel="canonical" href="%s">', '<META http-equiv="refresh" content="0; URL=%s">'
    pages = [
        (1, "http://WWW.Shop.com/en/a?x=1#f", None), (2, "https://other.com/en/", ""), (3, None, "x"), (4, "shop.com/en/", None),
        (5, "http://a.net/es/1", None), (6, "http://b.org/1", link % "http://a.net/es/1"), (7, "http://c.org", refresh % "http://b.org/1"),
        (8, "https://b.org/1/#top", None), (9, "http://d.org/x", link % "/y"), (10, "http://d.org/y", None),
        (11, "http://e.org/", link % "http://a.net/es/9"), (12, "http://e.org", link % "http://ok.com/"), (13, "http://xshop.com/en/", None),
        (13, "http://xshop.com/en/", None),
    ]
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()}
    assert got[1] == ("www.shop.com", "/en/a", "shop.com/en/", "block")
    assert got[2] == ("other.com", "/en/", "com/", "allow")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert [got[i][3] for i in (5, 6, 7, 8)] == ["block"] * 4
    assert got[9][3] == got[10][3] == "allow"
    assert got[11][3] == "allow", "an explicit allow among aliases goes before a block"
    assert got[13][2] == "com/"
    assert urls.judge(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


def plain_spans(pattern, kind, text, fits=lambda m: True):
    return [spans.Span(kind, *m.span()) for m in re.finditer(pattern, text) if fits(m)]


def secrets_by_regex(text):
    assign = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = plain_spans(assign, "assign", text, lambda m: len(m[1]) >= 6)
    found += plain_spans(r"AKIA[A-Z0-9]+", "access", text, lambda m: len(m[0]) >= 20)
    return spans.ordered(found + plain_spans(r"[0-9a-f]+", "hex", text, lambda m: len(m[0]) >= 24), secrets.KINDS)


# All credentials below are made up for the tests.
def checked_token(prefix, body):
    digits, value = "", zlib.crc32(body.encode())
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = chr(secrets._BASE62[d]) + digits
    return prefix + body + digits


def test_secrets_match_plain_patterns():
    random.seed(2)
    parts = ["token", "PassWord", "api_key", "apikey", "secret", "=", ": ", '"', "'", " ", "é", "İ", "abcdef0123", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef01234567", "K", "ſecret", "=x", "passwd", "\n", "token=secret=abcdefg"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randrange(12)))
        assert secrets.find_secrets(text.encode()) == secrets_by_regex(text), text


def test_tokens_count_only_with_their_checksum(spark):
    good = checked_token("ghp_", "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5")
    bad = good[:-1] + ("A" if good[-1] != "A" else "B")
    docs = table(spark, [(1, f"é {good}."), (2, bad), (3, None), (4, "")])
    got = {r[0]: [tuple(s) for s in r[1]] for r in docs.select("doc_id", secrets.secrets(docs.text)).collect()}
    assert got == {1: [("checked", 2, 42)], 2: [], 3: [], 4: []}


def identifiers_by_regex(text):
    def luhn(m):
        d = [int(c) for c in m[0] if c.isdigit()]
        return 14 <= len(d) <= 19 and sum(sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(d[::-1])) % 10 == 0

    found = plain_spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "email", text)
    found += plain_spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "ip", text, lambda m: all(int(p) < 256 for p in m[0].split(".")))
    found += plain_spans(r"[0-9]([\x20-]?[0-9])+", "card", text, luhn)
    digits = lambda m: 10 <= sum(c.isdigit() for c in m[0]) <= 15
    return spans.ordered(found + plain_spans(r"\+[0-9][\x20().0-9-]+[0-9]", "phone", text, digits), pii.KINDS)


def test_identifiers_match_plain_patterns():
    random.seed(3)
    parts = ["@", ".", "a.b", "mail", "é", " ", "-", "1", "255", "300", "0007", "10.0.0.1", "+1 (555) 010-9999", "4111 1111 1111 1111",
             "+", "(", "4111111111111111", "com", "\n", "x@y.z@q.w", "0000255"]
    for _ in range(4000):
        text = "".join(random.choices(parts, k=random.randrange(12)))
        got = spans.in_code_points(text.encode(), pii.find_identifiers(text.encode()))
        assert got == identifiers_by_regex(text), text


def test_revealing_terms_are_masked_with_the_identifiers(spark):
    # Made-up people: one nickname stands only beside one address.
    texts = [f"note {chr(97 + i) * 4} from zanzibarbara at zb@mail.example today" for i in range(6)]
    texts += ["plain text of today with nothing in it", "write to other@mail.example today", None, ""] + ["note from me to you, today"] * 5
    docs = table(spark, [*enumerate(texts), (7, texts[7])])
    clean = {(r["doc_id"], r["text"]) for r in pii.sanitised(docs).collect()}
    assert (0, "note aaaa from  at [EMAIL] today") in clean
    assert (7, "write to [EMAIL] today") in clean
    assert {(6, texts[6]), (8, None), (9, "")} <= clean
    assert pii.sanitised(docs).columns == docs.columns and pii.sanitised(docs).count() == docs.count()
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    # Made-up people: the nickname also stands far from the address, and in texts without it.
    far = "plain words go on and on " * 20
    texts = [f"note {chr(97 + i) * 4} from zanzibarbara at zb@mail.example today. {far}Zanzibarbara left" for i in range(6)]
    texts += ["we met ZANZIBARBARA there", "zanzibarbara@mail.example"] + [f"note from me to you, today. {far}we met and left there"] * 200
    clean = {r["doc_id"]: r["text"] for r in pii.sanitised(table(spark, [*enumerate(texts), (6, texts[6])])).collect()}
    assert clean[0] == f"note aaaa from [TERM] at [EMAIL] today. {far}[TERM] left"
    assert clean[6] == "we met [TERM] there"
    assert clean[7] == "[EMAIL]"
    assert clean[8] == texts[8]


def test_terms_are_judged_over_all_identifiers(spark):
    # Made-up people: every address stands in one text only.
    texts = [f"{w} zanzibarbara at zb{i}@mail.example" for i, w in enumerate(["ask", "call", "meet"])]
    texts += [f"mailbox of {chr(97 + i % 26) * 3}{chr(97 + i // 26) * 3} is p{i}@mail.example" for i in range(100)]
    copied = "rarissima has one@mail.example and +1 (555) 010-9999"
    docs = table(spark, [*enumerate([*texts, copied, copied] + ["plain text"] * 700)])
    clean = {r["doc_id"]: r["text"] for r in pii.sanitised(docs).collect()}
    assert clean[0] == "ask [TERM] at [EMAIL]"
    assert clean[3] == "mailbox of aaaaaa is [EMAIL]", "a word beside many addresses names none"
    assert clean[103] == clean[104] == "rarissima has [EMAIL] and [PHONE]", "copies prove nothing"


def test_exact_copies_match_a_dictionary(spark):
    random.seed(5)
    texts = [random.choice(["a b", "a  b", "a\tb", " a b", "é", None, "", "A b", "a b"]) for _ in range(200)]
    docs = [*enumerate(texts), (3, texts[3]), (None, "alone"), (None, "a b")]
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in docs:
        groups[norm(t)].append(i)
    want = []
    for i, t in docs:
        group = groups[norm(t)]
        keep = min((g for g in group if g is not None), default=None)
        want.append((i, keep, len(group), i == keep, hashlib.sha256(norm(t).encode()).hexdigest()))
    assert rows(exact_dedup.copies(table(spark, docs), salts=3)) == sorted(want, key=repr)
    left = exact_dedup.without_copies(table(spark, docs)).collect()
    assert sorted((norm(r["text"]), r["doc_id"]) for r in left) == sorted((t, min(i for i in g if i is not None) if t != "alone" else None) for t, g in groups.items())


def family(base, n, changes):
    words = base.split()
    for _ in range(n):
        copy = list(words)
        for _ in range(changes):
            copy[random.randrange(len(copy))] = f"w{random.randrange(10**6)}"
        yield " ".join(copy)


def near_by_comparison(docs, percent=85):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


@pytest.fixture(scope="module")
def similar_texts():
    random.seed(6)
    texts = [None, "", " \n", "one two", "One  two", "one two three", "Kelvin K", "kelvin k"]
    for size in (8, 30, 120, 400):
        for _ in range(3):
            base = " ".join(f"v{random.randrange(3000)}" for _ in range(size))
            texts += [base, base.upper(), *family(base, 9, max(1, size // 70)), *family(base, 3, size // 5)]
    random.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicates_match_all_comparisons(spark, similar_texts):
    got = sorted(map(tuple, near_dedup.near_duplicates(table(spark, similar_texts)).collect()))
    want = near_by_comparison(similar_texts)
    assert got == want
    left = near_dedup.without_near_duplicates(table(spark, similar_texts)).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in left) == [i for i, _, _, kept in want if kept]


def test_near_duplicates_in_crowded_nodes(spark, similar_texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 4)
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    got = sorted(map(tuple, near_dedup.near_duplicates(table(spark, similar_texts)).collect()))
    assert got == near_by_comparison(similar_texts)


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0
    got = near_dedup.near_duplicates(table(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (None, None)]))
    assert rows(got) == sorted([(1, 1, 1, True)] * 2 + [(None, 1, None, True), (None, 0, None, True)], key=repr)


def test_shortest_pack_first_places_every_piece():
    random.seed(7)
    for _ in range(50):
        histogram = {random.randint(1, 64): random.randint(1, 30) for _ in range(random.randrange(40))}
        placed = defaultdict(int)
        for lengths, packs in packing.shortest_pack_first(histogram, 64):
            assert sum(lengths) <= 64 and packs > 0
            for size in lengths:
                placed[size] += packs
        assert placed == histogram


def test_packing_keeps_every_token(spark):
    docs = [*enumerate(ODD_TEXTS), (3, "a"), (None, "no id"), *((100 + i, "many copies") for i in range(70))]
    got = packing.pack(table(spark, docs), BYTE_BPE, 64).collect()
    reference = Tokenizer.from_file(BYTE_BPE)
    want, sequences = defaultdict(int), defaultdict(list)
    for i, t in docs:
        ids = [*reference.encode(t or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            part = ids[start : start + 64]
            want[i, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), len(ids)] += 1
    have = defaultdict(int)
    for r in got:
        have[r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]] += 1
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert have == want
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= 64
    assert packing.pack(table(spark, []), BYTE_BPE).count() == 0


def test_word_encoding_equals_the_public_tokenizer(spark):
    docs = table(spark, [*enumerate(ODD_TEXTS), (3, "a")])
    got = docs.select("doc_id", bpe.encode(docs.text, WORD_BPE).alias("ids")).withColumn("text", bpe.decode("ids", WORD_BPE))
    reference = Tokenizer.from_file(WORD_BPE)
    for r in got.collect():
        ids = reference.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["text"] == reference.decode(ids, skip_special_tokens=False)


LANGUAGES = {"aa": ["tharo", "wingath", "thesh", "owther"], "bb": ["lopia", "mirado", "cosala", "pidoro"]}


def test_language_model_learns_made_up_languages(spark):
    random.seed(8)
    said = lambda lang: " ".join(random.choice(LANGUAGES[lang]) + random.choice(["", "n", "s"]) for _ in range(12))
    known = spark.createDataFrame([(said(lang), lang) for lang in LANGUAGES for _ in range(60)] + [(None, "aa"), ("123", "bb"), ("x", None)], "text string, lang string")
    model = language.learn(known, epochs=40)
    asked = [("aa", said("aa")), ("bb", said("bb").upper()), ("und", None), ("und", " 12 !"), ("bb", "cosala " * 5000), ("aa", "wingath" * 3000)]
    docs = table(spark, list(enumerate(t for _, t in asked)))
    got = docs.select("doc_id", language.language(docs.text, model).alias("r")).collect()
    assert [r["r"]["lang"] for r in sorted(got)] == [lang for lang, _ in asked]
    assert all(0 <= r["r"]["score"] <= 1 for r in got)
    assert language.learn(known.limit(0)) is None
    assert docs.select(language.language(docs.text, None)["lang"]).distinct().collect() == [("und",)]


def test_rare_languages_are_learnt(spark):
    random.seed(10)
    said = lambda lang: " ".join(random.choice(LANGUAGES[lang]) + random.choice("nstrkl") for _ in range(12))
    known = spark.createDataFrame([(said("aa"), "aa") for _ in range(3000)] + [(said("bb"), "bb") for _ in range(3)], "text string, lang string")
    model = language.learn(known, documents=20, words=15, epochs=60)
    assert model.languages == ["aa", "bb"]
    docs = table(spark, [(1, said("aa")), (2, said("bb"))])
    assert rows(docs.select("doc_id", language.language(docs.text, model)["lang"])) == [(1, "aa"), (2, "bb")]


def test_recurrent_gradients_match_differences():
    model = language.LanguageModel.new(["a", "b"], 4)
    codes, inside = language.padded([b"abc", b"de"])
    labels = np.array([0, 1])

    def loss():
        _, p = model._positions(codes, inside)
        return -(np.log(p[:, np.arange(2), labels]) * inside).sum() / inside.sum()

    kept = ([], [])
    _, error = model._positions(codes, inside, kept)
    error[:, np.arange(2), labels] -= 1
    above = (error * inside[:, :, None] / inside.sum()) @ model.out["w"].T
    grads = model.ahead.backward(codes, inside, kept[0], above[:, :, :4])
    for name, at in (("new", (1, 2)), ("gates", (2, 1)), ("bytes", (97, 9)), ("bytes", (98, 3))):
        weights = model.ahead.weights[name]
        before = weights[at]
        weights[at] = before + 0.01
        high = loss()
        weights[at] = before - 0.01
        assert abs((high - loss()) / 0.02 - grads[name][at]) < 1e-4
        weights[at] = before


def test_quality_is_learnt_without_negatives(spark):
    random.seed(9)
    good = lambda: " ".join(random.choice(["river", "stone", "walks", "green", "under", "light"]) + random.choice(["", ".", ","]) for _ in range(60))
    bad = lambda: " ".join(random.choice(["BUY!!", "NOW$$", "CLICK##"]) for _ in range(60))
    docs = table(spark, [(i, good() if i % 4 else bad()) for i in range(600)])
    trusted = spark.createDataFrame([(i, 1) for i in range(600) if i % 4 and i % 3 == 0], "doc_id long, quality int")
    model = quality.learn(docs, trusted)
    asked = table(spark, [(1, good()), (2, bad()), (3, None), (4, "")])
    got = {r[0]: r[1] for r in asked.select("doc_id", quality.quality(asked.text, model)).collect()}
    assert got[1] > 0.6 and got[2] < 0.3 and got[3] == got[4] and 0 <= got[3] <= 1
    assert quality.learn(docs, trusted.limit(0)) is None
    assert asked.select(quality.quality(asked.text, None)).distinct().collect() == [(0.5,)]


def test_prior_is_near_the_true_share():
    numbers = np.random.default_rng(1)
    good, bad = numbers.normal(2, 1, (3000, 4)), numbers.normal(-2, 1, (1000, 4))
    assert abs(quality.estimated_prior(good[:1500], np.concatenate([good[1500:], bad])) - 0.6) < 0.06


def test_similar_sets_share_a_listed_token():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 5, 64)
    met = 0
    for _ in range(4000):
        common, a, b = (rng.integers(0, most) for most in (60, 8, 8))
        tokens = rng.permutation(10_000)[: common + a + b] - 5_000
        small, large = sorted((tokens[: common + a], np.r_[tokens[:common], tokens[common + a:]]), key=len)
        if common and 100 * common >= 85 * (common + a + b):
            early = {t["token"] for t in near_dedup.rarest(small, counts, 85) if t["early"]}
            assert early & {t["token"] for t in near_dedup.rarest(large, counts, 85)}
            met += 1
    assert met > 500


def test_pages_of_one_template_are_not_all_compared(spark):
    """Made-up pages that share most of a template, none of them similar enough for a link."""
    template = [f"w{i}" for i in range(300)]
    pages = [template[:-40] + [f"own{page}x{i}" for i in range(40)] for page in range(30)]
    tokens = [(page, str(page), [hash(t) for t in zip(words, words[1:])]) for page, words in enumerate(pages)]
    near = lambda rows: {r.id for r in near_dedup._near_other_parts(spark.createDataFrame(rows, "id long, part string, tokens array<long>"), 85).collect()}
    assert near(tokens) == set()
    assert near([*tokens, (99, "99", tokens[7][2][:-5])]) == {7, 99}
