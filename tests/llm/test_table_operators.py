"""Operators that relate documents to each other, and the pipeline."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rosterflow.llm import hilbert, id_store, jaccard_join
from rosterflow.llm.words import normalize, run_hashes
from rosterflow.session import new_run_folder
from tests.llm.conftest import prose


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 4), (4, 2), (3, 1)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    index = hilbert.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def _check_shards(rows, shards):
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_ten_billion_rows(spark):
    total, shards = 10_000_000_003, 40
    starts = [-(-s * total // shards) for s in range(shards)]
    ranks = [(r,) for start in starts for r in (start, start + 1)] + [(total - 1,)]
    shard, slot = hilbert.shard_and_slot(total, shards)
    rows = spark.createDataFrame(ranks, "_rank long").select("_rank", shard.alias("shard"), slot.alias("slot")).collect()
    assert [(r["shard"], r["slot"]) for r in rows[:-1]] == [(s, k) for s in range(shards) for k in (0, 1)]
    assert (rows[-1]["shard"], rows[-1]["slot"]) == (39, total - 1 - starts[39])


def test_every_row_counts_for_the_ranges(spark):
    docs = spark.range(100_000).selectExpr("format_string('site%05d', id) AS source", "id * id AS size",
                                           "CASE id % 4 WHEN 0 THEN 'en' WHEN 1 THEN 'de' WHEN 2 THEN 'en' END AS lang")
    last = [25_000 * i - 1 for i in (1, 2, 3)]
    assert hilbert.range_bounds(docs, ["source", "size", "lang"], 4) == {
        "source": [f"site{i:05}" for i in last], "size": [i * i for i in last], "lang": ["de", "en", "en"]}


def test_an_odd_value_leaves_shards_narrow(spark):
    rows = [(i, "word", "en", f"https://site{i % 16:02}.org") for i in range(4000)] + [(4000, "word", "en", "arxiv")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert hilbert.shard_documents(docs).where("source = 'https://site07.org'").select("shard").distinct().count() <= 4


def test_shards_are_even_and_narrow(spark, odd_documents, no_documents, tmp_path):
    rows = [(i, prose(i, 5 + i % 90), f"l{i % 4}", f"http://s{i % 16}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sharded = hilbert.shard_documents(docs, carry=["text"])
    _check_shards(sharded.collect(), 40)
    # A filter on one or two columns opens some of the 40 shards; in any other order it opens all.
    for rule, most in (("lang = 'l2'", 20), ("source = 'http://s6'", 20), ("lang = 'l2' and source = 'http://s6'", 10)):
        assert sharded.where(rule).select("shard").distinct().count() <= most, rule
    hilbert.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 2000
    got = hilbert.shard_documents(odd_documents.drop("size")).collect()
    assert len(got) == odd_documents.count()
    _check_shards(got, 40)
    assert {r["text_crc32"] for r in got if r["size"] == 16} == {0}
    assert hilbert.shard_documents(no_documents).count() == 0


def test_elias_fano_selects_what_it_holds():
    pick = np.random.default_rng(3)
    for n in (1, 2, 63, 64, 65, 500):
        for steps in ([0, 1], [0, 5, 9000], [7]):
            values = pick.choice(steps, n).cumsum()
            code = id_store.EliasFano.of(values)
            assert code.values().tolist() == values.tolist() == [code.select(i) for i in range(n)]
    even = id_store.EliasFano.of(np.arange(1, 10_001) * 1000)
    assert len(even.low) + len(even.high) + even.samples.nbytes < 10_000 * 13 / 8


def test_token_ids_survive_the_files(spark, odd_documents, no_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    folder = new_run_folder(spark, "test-ids")
    id_store.write_ids(odd_documents, path, folder)
    got = sorted(id_store.read_documents(spark, folder).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got]).tolist()][:-1]
    want = []
    for row in odd_documents.collect():
        tokens = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((row["doc_id"], len(tokens), zlib.crc32(tokens.tobytes())))
    assert sorted(want, key=repr) == sorted(((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got), key=repr)
    empty = new_run_folder(spark, "test-ids")
    id_store.write_ids(no_documents, path, empty)
    assert id_store.read_documents(spark, empty).count() == 0


def test_ids_of_odd_words_equal_the_library():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    library, own = Tokenizer.from_buffer(definition), id_store.WordTokenizer(definition)
    library.encode_special_tokens = True
    texts = ["İstanbul İ, İ.", "ΑΣ ΑΣ, ΑΣ.Σ", "H̱ello H̱, Å.", "don't, it's. I'LL", "...,, a.b,c. ., .", "x² ½ ٣ abc123, 12.", "ǅungla ŉ ß, ẞ.",
             "日本語, テキスト。", "á, b́.", "<|endoftext|>, x", " ", "", None, " a\u2003b, c", "The the THE the. The, " * 300]
    for group in (texts, *[[text] for text in texts], texts[::-1]):
        ids, counts = own.encode(pa.array(group, pa.string()), 1)
        want = [[*library.encode(text or "", add_special_tokens=False).ids, 1] for text in group]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == list(itertools.chain(*want))


def _near(text: str, changes: int) -> str:
    words = text.split()
    for i in range(changes):
        words[(i + 1) * len(words) // (changes + 2)] = f"changed{i}"
    return " ".join(words)


def _expected(rows):
    """Classes and links by comparing all pairs."""
    sets = [set(run_hashes(normalize(t), 5).tolist()) for _, t in rows]
    forest, links = jaccard_join.Forest(len(rows)), [0] * len(rows)
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9:
            links[i], links[j] = links[i] + 1, links[j] + 1
            forest.join(i, np.array([j]))
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least.setdefault(forest.root(i), []).append(doc_id)
    return sorted((d, min(x for x in least[forest.root(i)]), links[i]) for i, (d, _) in enumerate(rows))


@pytest.mark.parametrize("block", [(1024, 500_000), (5, 2_000)])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", block[0])
    monkeypatch.setattr(jaccard_join, "BLOCK_RUNS", block[1])
    texts = [_near(prose(i % 12, 200), i % 7) for i in range(80)] + [prose(3, 200).upper()] * 4
    texts += [prose(50, 60) + " " + prose(100 + i, 200) for i in range(20)] + [None, "", "", "word", "word", "a b c d e"]
    rows = list(enumerate(texts))
    got = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_pruning_keeps_pairs_at_the_threshold():
    pick = np.random.default_rng(1)
    lost = 0
    for _ in range(20_000):
        matches = (pick.random(jaccard_join.VALUES) < jaccard_join.THRESHOLD).cumsum()[jaccard_join.STEP - 1::jaccard_join.STEP]
        lost += (matches < jaccard_join.least_matches()).any()
    assert lost / 20_000 < 0.005


def test_one_document_of_each_class_stays(spark, odd_documents, no_documents):
    kept = jaccard_join.keep_one_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 1
    assert jaccard_join.keep_one_each(no_documents).count() == 0


def test_pipeline_stages_take_effect(spark, tmp_path):
    leaked, twin = prose(900, 50), prose(901, 90)
    texts = [prose(i, 90) for i in range(30)]
    # The token is made up.
    texts += [prose(31, 90) + " " + leaked, twin, _near(twin, 1), "short", prose(32, 90) + ' token = "abcdefgh12345678"']
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    stage_docs = docs
    for name, stage in corpus_pipeline.STAGES:
        stage_docs = stage(spark, stage_docs, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert stage_docs.columns == docs.columns
        kept[name] = {r["doc_id"] for r in stage_docs.collect()}
    rest = set(range(len(texts)))
    assert kept["quality rules"] == rest - {33}
    assert kept["near copies"] == rest - {33, 32}
    assert kept["benchmark decontamination"] == kept["secrets"] == kept["token ids"] == rest - {30, 32, 33}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept["token ids"]
