"""Fill-in-middle, sentence pieces and phrases against plain computations, on odd texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import collocations, infill, language, near_dedup, packing, queries, sentencepieces, topk, urls

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, Form int, length string"

ODD_TEXTS = [
    None, "", " ", "a", "\n", "  two  spaces ", "a\n\n b\t c", "ΑΣ ΣΑΣ İstanbul ﬁ é", "<s>Hi</s> <0x41> <unk>", "日本語 テスト 🙂 12345",
    "x" * 3000, "▁▁ a▁b▁ ", "a\0b", " " * 70 + "x", "𒀀𒀁​", "keep <P> as it is", "half <P", ">half", "same same " * 400, "DON'T stop.",
]


def docs(spark):
    random.seed(6)
    made = ["".join(random.choice("aab  e▁é🙂\nthe<PS>") for _ in range(random.randrange(60))) for _ in range(300)]
    texts = [*ODD_TEXTS, *made, made[0]]
    return spark.createDataFrame([(i if i != 7 else None, t, None, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_are_cut_and_can_be_rebuilt(spark, tmp_path):
    table = docs(spark).where("doc_id is not null")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.infilled_documents(spark, str(tmp_path)).collect()}
    forms = set()
    for r in table.collect():
        text = r["text"] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        parts = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = (len(units), "plain", None, None, sha(text), sha(text))
        else:
            form = "spm" if h[3] % 100 < 20 else "psm"
            out = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}" if form == "spm" else f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
            want = (len(units), form, len(parts[0]), len(parts[1]), sha(out), sha(text))
        forms.add(want[1])
        assert got[r["doc_id"]] == want, text
    assert forms == {"plain", "psm", "spm"}
    cut = docs(spark).select("text", infill.fill_in_middle(F.col("text"), F.col("doc_id"), plain=0).alias("c"))
    rebuilt = cut.where(~infill.restored(F.col("c.output"), F.col("c.form")).eqNullSafe(F.coalesce("text", F.lit(""))))
    assert rebuilt.count() == 0, "a null key cuts as well"


def test_pieces_are_those_of_the_library_and_know_their_bytes(spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    model = sentencepieces.read_model(PIECES)
    docs(spark).write.parquet(f"{tmp_path}/documents.parquet")
    digests = {(r["doc_id"], r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in queries.sentence_pieces(spark, str(tmp_path)).collect()}
    encoded = docs(spark).select("doc_id", "text", sentencepieces.encode(F.col("text"), model).alias("p"))
    for r in encoded.withColumn("decoded", sentencepieces.decode(F.col("p.ids"), model)).collect():
        text = r["text"] or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert r["p"]["ids"] == ids, text
        assert r["decoded"] == library.decode(ids)
        places = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(r["p"]["starts"], r["p"]["ends"], strict=True))[1:-1] == places
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r["doc_id"], len(ids), hashlib.sha256(raw).hexdigest(), sha(library.decode(ids))) in digests


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_character_maps_replace_like_the_library_and_keep_places(rules):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rules)
    spec = sentencepieces.proto.ModelProto()
    spec.ParseFromString(library.serialized_model_proto())
    pieces = sentencepieces.PieceEncoder(sentencepieces.read_model(PIECES))
    pieces.rules, pieces.map = spec.normalizer_spec, sentencepieces.CharacterMap(spec.normalizer_spec.precompiled_charsmap)
    for text in [t for t in ODD_TEXTS if t] + ["ＡＢ ①  カﾞ é  ", "é̂ ﬃ 　 x", "▁", "e▁  "]:
        want, places = library.normalize(text, with_offsets=True)
        normal, source = pieces.normalised(text)
        assert normal.replace(" ", "▁") == want
        at = [len(normal[:i].encode()) for i in range(len(normal) + 1)]
        assert [int(source[i]) for i in at] == [len(text[:i].encode()) for i in places]


def plain_phrases(rows, least, share, top):
    """Every phrase counted where it stands."""
    found, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {k: v for k, v in found.items() if v >= least}
    dropped = {
        (k[0], *k[i : i + n]) for k, v in found.items() for n in range(2, len(k) - 1) for i in range(1, len(k) - n + 1)
        if 100 * v >= share * found[(k[0], *k[i : i + n])]
    }
    out = []
    for lang in total:
        scored = []
        for key, a in found.items():
            if key[0] == lang and len(key) > 2 and key not in dropped:
                cuts = [(found[key[:k]], found[(lang, *key[k:])]) for k in range(2, len(key))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(key[1:]).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


def test_phrases_match_a_count_of_every_one(spark):
    random.seed(9)
    words = ["new", "York", "CITY", "hall", "of", "the", "é", "日本", "a\x1cb", "x-y", "of,", "the.", "\n", "\t", "end!", "  "]
    passage = "it was the best of times and the worst of times said nobody in the new york city hall of records today " * 2
    rows = [(" ".join(random.choices(words, range(16, 0, -1), k=random.randrange(80))), random.choice(["en", "en", None])) for _ in range(150)]
    rows += [(passage, "en")] * 9 + [(f"{i} {passage} {i}", "en") for i in range(9)] + [(None, "en"), ("", None), (". ,", "de"), ("the " * 5000, "fr")]
    table = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, lang string, phrase string").repartition(5)
    for least, share, top in ((5, 80, 2000), (9, 50, 20)):
        got = sorted(map(tuple, collocations.collocations(table, least, share, top).collect()))
        assert got == sorted(plain_phrases(rows, least, share, top))
    assert collocations.collocations(table.limit(0)).count() == 0


def test_repeated_passages_are_one_chunk():
    passage = " ".join(f"word{i}" for i in range(400))
    batch = collocations.parse([f"one {passage} two", f"Three, four. {passage}"], ["en", "en"])
    times = Counter(batch["chunk"].to_pylist())
    assert sum(n == 2 for n in times.values()) >= 0.7 * len(times)
    assert sum(batch["own"].to_pylist()) == 2 * 400 + 4


def test_word_ids_are_those_of_the_library(spark, tmp_path):
    library = Tokenizer.from_file(WORDS)
    docs(spark).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r)[1:] for r in queries.encoded_documents(spark, str(tmp_path)).collect())
    encoded = [library.encode(r["text"] or "", add_special_tokens=False).ids for r in docs(spark).collect()]
    assert got == sorted((len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))) for ids in encoded)


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    random.seed(2)
    words = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    first, other = words(60), words(60)
    rows = [(3, " ".join(first)), (5, " ".join([*first[:-1], "end"])), (5, " ".join(other)), (5, " ".join(other)), (9, " ".join(["new", *other]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in near_dedup.near_duplicates(table).select("doc_id", "component_id", "kept").collect())
    assert found == [(3, 3, True), (5, 3, False), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert {r["text"] for r in near_dedup.without_near_duplicates(table).collect()} == {rows[0][1], rows[2][1]}

    frame = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (2, [3.0]), (2, [3.0]), (4, [-1.0])], "vec_id long, v array<double>")
    vectors = topk.scaled(frame, "vec_id", "v", 1)
    got = sorted(tuple(r) for r in topk.top_k(vectors, vectors, 2).collect())
    assert got == [(1, 1, 2, 3), (1, 2, 2, 2), (2, 1, 1, 2), (2, 1, 1, 3), (2, 2, 4, -3), (2, 2, 4, -2), (4, 1, 1, -1), (4, 2, 2, -2)]


def test_very_long_white_space_is_packed(spark):
    long = "a" + " " * 700_000 + "b" + "\n" * 20_000
    table = spark.createDataFrame([(1, long)], "doc_id long, text string")
    pieces = sorted(tuple(r) for r in packing.pack(table, BYTES, 1024).select("start", "length", "ids_crc32").collect())
    ids = [*Tokenizer.from_file(BYTES).encode(long, add_special_tokens=False).ids, 0]
    parts = [ids[i : i + 1024] for i in range(0, len(ids), 1024)]
    assert pieces == [(1024 * i, len(p), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p))) for i, p in enumerate(parts)]


def test_signs_that_are_no_letters_have_no_language(spark):
    table = spark.createDataFrame([(f"{w} wort", "aa") for w in "das ist ein satz".split()] + [("une phrase", "bb")], "text string, lang string")
    odd = spark.createDataFrame([("½ ²³ Ⅷ",), ("½ das",)], "text string")
    got = [r[0] for r in odd.select(language.language(F.col("text"), language.learn(table))["lang"]).collect()]
    assert got[0] == "und" and got[1] != "und"


def test_links_lead_where_a_browser_would_go(spark):
    link = '<link rel="canonical" href="%s">'
    blocked = "http://b.net/es/1"
    pages = [
        (1, "http://a.org/x", link % f"/out?u={blocked}"), (2, "http://a.org/list/all?page=1", link % "?page=2"), (3, "http://a.org/list/all?page=2", link % blocked),
        (4, "http://a.org/d/e/f", link % "../../g/./h"), (5, "http://a.org/g/h/", link % blocked), (6, "http://a.org/s", link % "#top"),
        (7, "http://a.org", link % "k"), (8, "http://a.org/k", link % blocked),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "net", "/es/"), ("allow", "a.b.net", "/es")], "verdict string, host string, path string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge(table, rules).collect()}
    assert got == {1: "allow", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "block", 8: "block"}
