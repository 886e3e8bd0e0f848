"""Resampling, tokens and fill-in-the-middle examples against plain versions, whole tables at once."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from sentencepiece.sentencepiece_pb2 import SentencePieceText

from creatorlake.llm.infilling import PositionSet, fill_in_middle, infilling_examples, original_text
from creatorlake.llm.resampling import benchmark_like_documents, drawn_documents, importance_sample
from creatorlake.llm.sentencepieces import MODEL_FILE, PieceEncoder, document_pieces
from tests.llm.corpus import documents, odd_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}
TEXTS = odd_texts(5) + ["ends in blanks \n ", "a <S> b", "▁ a▁  b ▁▁", "日本 語😀 ñandú", "x"] + [f"{'wort ' * 30}{k}" for k in range(40)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", TEXTS[6]), ("b", None), ("c", "wort Wort 17")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(table):
    return {r.doc_id: tuple(r)[1:] for r in table.collect()}


def features(text, longest=1):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def plain_sample(texts, target, percent, longest=1):
    corpus, wanted = np.zeros(10_000, int), np.zeros(10_000, int)
    for counts, table in ((corpus, texts), (wanted, target)):
        for text in table:
            np.add.at(counts, features(text, longest), 1)
    s_all, t_all = int(corpus.sum()), int(wanted.sum())
    found = {}
    for i, text in enumerate(texts):
        own = features(text, longest)
        weight = sum(math.floor(1000 * math.log((int(wanted[b]) + 1) * (s_all + 10_000) / ((int(corpus[b]) + 1) * (t_all + 10_000)))) for b in own)
        h = int(sha(f"2024:{i}")[:8], 16)
        found[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, t in enumerate(texts) if len(features(t)) >= 20), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        found[i][3] = rank
    return {i: tuple(x) for i, x in found.items()}


def test_sample_matches_a_plain_version(spark, folder):
    target = [TEXTS[6], None, "wort Wort 17"]
    assert rows(benchmark_like_documents(spark, folder)) == plain_sample(TEXTS, target, 10)
    docs, benchmark = documents(spark, TEXTS), spark.read.parquet(f"{folder}/benchmark.parquet")
    sample = importance_sample(docs, benchmark, percent=40, longest=3)
    want = plain_sample(TEXTS, target, 40, longest=3)
    assert rows(sample) == want
    drawn = drawn_documents(docs, sample)
    assert set(drawn.columns) == set(docs.columns) and {r.doc_id for r in drawn.collect()} == {i for i, x in want.items() if x[3]}


def test_sample_of_repeated_and_missing_rows(spark, folder):
    docs, benchmark = documents(spark, TEXTS), spark.read.parquet(f"{folder}/benchmark.parquet")
    ranks = sorted(r["rank"] for r in importance_sample(docs.unionAll(docs).selectExpr("nullif(doc_id, 45) doc_id", "text"), benchmark, 100).collect() if r["rank"])
    assert ranks == list(range(1, 1 + 2 * sum(len(features(t)) >= 20 for t in TEXTS)))
    assert importance_sample(docs.where("false"), benchmark).collect() == []
    assert {r.weight < 0 for r in importance_sample(docs, benchmark.where("false")).where("n_features > 40").collect()} == {True}


def test_tokens_match_the_library(spark, folder):
    library, want = sentencepiece.SentencePieceProcessor(model_file=MODEL), {}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        want[i] = len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))
    assert rows(document_pieces(spark, folder)) == want


@pytest.mark.parametrize("rules", [None, "nmt_nfkc"])
@pytest.mark.parametrize("collapse", [False, True])
def test_pieces_keep_their_places(rules, collapse):
    with open(MODEL, "rb") as f:
        model = ModelProto.FromString(f.read())
    if rules:
        made = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(made).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = collapse
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), PieceEncoder(model.SerializeToString())
    for text in ["", "  ", "ｱﾞ ① ﬁx \r\n\t ä ́ x½  ", "﷽ ＡＢ　c¨ ᄀ각", *(t for t in TEXTS if t and len(t) < 1_000)]:
        pieces = SentencePieceText.FromString(library.encode(text, out_type="serialized_proto")).pieces
        assert list(zip(*(x.tolist() for x in encoder.encode(text.encode())))) == [(p.id, p.begin, p.end) for p in pieces]


def plain_example(i, text):
    text = text or ""
    units = UNIT.findall(text)
    h = [int(sha(f"42:{i}")[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), output


def test_examples_match_a_plain_version(spark, folder):
    want = {i: plain_example(i, t) for i, t in enumerate(TEXTS)}
    assert {x[1] for x in want.values()} == {"plain", "spm", "psm"}
    assert rows(infilling_examples(spark, folder)) == {i: (*x[:4], sha(x[4]), sha(TEXTS[i] or "")) for i, x in want.items()}


def test_examples_cut_between_characters(spark):
    docs = documents(spark, TEXTS)
    made = fill_in_middle(docs.unionAll(docs), cut_percent=100, units="characters")
    found = made.select("doc_id", "n", "prefix_chars", original_text(made.output, made.form).alias("text")).collect()
    assert len(found) == 2 * len(TEXTS) and {(r.doc_id, r.n, r.text) for r in found} == {(i, len(t or ""), t or "") for i, t in enumerate(TEXTS)}
    assert all((r.prefix_chars or 0) <= r.n for r in found) and fill_in_middle(docs.where("false")).collect() == []


def test_positions_are_found_in_every_kind_of_chunk():
    rng = np.random.default_rng(3)
    few, many = rng.choice(65_536, 50, replace=False), rng.choice(65_536, 30_000, replace=False) + 65_536
    positions = np.sort(np.concatenate([few, many, np.arange(5 * 65_536 + 9, 7 * 65_536 + 3)]))
    found = PositionSet(positions)
    assert [type(c).__name__ for c in found.chunks] == ["SortedValues", "Bitmap", "Runs", "Runs", "Runs"]
    ranks = rng.integers(0, len(found), 5_000)
    assert (found.select(ranks) == positions[ranks]).all() and len(PositionSet(positions[:0])) == 0
