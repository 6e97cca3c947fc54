"""Token files, hash trees and collocations on small made-up tables, against plain versions of the same rules."""

import glob
import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstat.llm import manifest, phrases, queries, token_files

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, extra string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 texts from few words, many of one source, with NULLs, odd spaces and special names."""
    rng = random.Random(5)
    words = ["Sun", "moon", "star", "sea", "Été", "漢字", "wind,", "rain.", "it's", "1,5"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(290)]
    texts += [None, "", " ", "a  b \n c", "<|endoftext|> x", "   b", "one", texts[0], texts[0], "x\ty " * 50]
    rows = [(k * 11 % 301, text, rng.choice(["en", "de", None]), rng.choice(["hot", "hot", "hot", "s1", "Ä", None]), len(text or ""), "x") for k, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, DDL).write.parquet(f"{path}/documents.parquet")
    return path, sorted(rows)


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 24, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1003 * bits // 8) and (token_files.unpack_ids(packed, bits, 1003) == ids).all()


def test_any_stretch_of_a_file_can_be_read():
    ids, out = np.random.default_rng(1).integers(0, 50257, 200_000).astype(np.uint32), io.BytesIO()
    writer = token_files.TokenFileWriter(out, 17)
    for start in range(0, len(ids), 30_000):
        part = ids[start : start + 30_000]
        writer.add(np.array([start, token_files.NO_ID]), np.array([len(part), 0]), part)
    writer.close()
    file = token_files.TokenFile(pa.PythonFile(io.BytesIO(out.getvalue()), "r"))
    assert (file.document(4) == ids[60_000:90_000]).all() and len(file.document(5)) == 0
    for start, stop in ((0, 1), (65_535, 65_537), (131_000, 200_000), (199_999, 300_000), (5, 5)):
        assert (file.ids(start, stop) == ids[start:stop]).all()


def test_archive_equals_the_library(spark, folder):
    path, rows = folder
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want, start = [], 0
    for doc, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_archive(spark, path).collect())) == want


def test_words_with_marks_are_not_split_by_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.LibraryEncoder(file.read())
    library, split, calls = encoder.tokenizer, encoder._pieces, []
    encoder._pieces = lambda text: calls.append(text) or split(text)
    words = [a + b for a in ("sun", "Été", "œuvre", "it") for b in ("moon", "ñandú", "sea", "İx", "ǆ")]
    encode = lambda text: np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    text = " ".join(word + mark for word in words for mark in ("", ".", ",", "'s", "...\nThen", "-12", "?!"))
    assert encoder.encode(text) == encode(text) and len(calls) <= 10
    for text in ("", " ", " a", "a ", "sunя sun漢. sun\u0301 sun×2 sun\xa0x", "sun \n moon  sea", "sun\x1c x\x85 y \x1cz", "İ ǅ. ɏ ɐ. ª º.", "we'll we'LL 'sun ''s"):
        assert encoder.encode(text) == encode(text), text


def plain_tree(nodes):
    """(root, path of each node) with 16 nodes below each one."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            paths[k].append((run[: place % 16], run[place % 16 + 1 :]))
            places[k] //= 16
        nodes = [sha(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_manifest_equals_plain_trees(spark, folder):
    path, rows = folder
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(value, (r[0], r[3], r[2], r[4], text)))
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf(r, r[1]) for r in groups[name]]) for name in names]
    root, tops = plain_tree([tree[0] for tree in trees])
    want = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for row, below in zip(groups[name], paths):
            steps, own = below + top, leaf(row, row[1])
            folded = leaf(row, row[1] and row[1].translate(LOWER)) if zlib.crc32(str(row[0]).encode()) % 5 == 0 else own
            for before, after in steps:
                folded = sha(*before, folded, *after)
            want.append((row[0], own, subroot, root, sha(*(x for before, after in steps for x in before + after)), folded, folded == root))
    assert sorted(map(tuple, queries.dataset_manifest(spark, path).collect())) == sorted(want)


def test_manifest_nodes_cover_their_leaves(spark):
    rows = spark.range(300).select(F.lit("a").alias("source"), F.col("id").alias("doc_id"), manifest.leaf_hash(F.col("id")).alias("leaf"))
    built = manifest.build_manifest(rows, "source", "doc_id")
    own = {(r.level, r.low, r.high) for r in built.nodes().where("tree IS NOT NULL").collect()}
    assert own == {(1, k, min(k + 15, 299)) for k in range(0, 300, 16)} | {(2, 0, 255), (2, 256, 299), (3, 0, 299)}
    assert built.proofs().where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


def test_collocations_equal_plain_counts(spark, folder):
    path, rows = folder
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    want = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= 8}
        inside = {p[i : i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if frequent[p[i : i + size]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        want += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:50], 1)]
    got = phrases.collocations(spark.read.parquet(f"{path}/documents.parquet"), least=8, most=50)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_each_shard_is_stored_in_a_row_group_of_its_own(spark, folder, root):
    phrases.collocations(spark.read.parquet(f"{folder[0]}/documents.parquet"), least=8, most=50).collect()
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{root}/scratch/word-shards-*/*.parquet")]
    groups = [file.row_group(k).num_rows for file in files for k in range(file.num_row_groups)]
    assert len(groups) >= 3 and set(groups) == {1}


def test_counts_of_equal_keys_leave_a_task_once():
    records = np.array([(7, 1), (9, 2), (7, 3), (7, 4)], phrases._COUNT)
    places, sums = phrases._summed(np.array([1, 0, 1, 0], np.int32), records)
    assert [*zip(places.tolist(), sums.tolist())] == [(0, (7, 4)), (0, (9, 2)), (1, (7, 4))]


def test_a_task_sends_each_phrase_once_and_compressed(spark, folder, monkeypatch):
    shards = phrases.index_shards(spark.read.parquet(f"{folder[0]}/documents.parquet").repartition(8), 5).coalesce(1).cache()
    sent, plain = [], type(shards).mapInArrow
    monkeypatch.setattr(type(shards), "mapInArrow", lambda df, *args: sent.append(plain(df, *args)) or sent[-1])
    found = sorted((row.lang, row.phrase, row.a) for row in phrases.count_phrases(shards, 5, 8).collect())
    assert shards.count() > 16
    listed = []
    for row in sent[-1].collect():
        table = phrases._listed(row.phrases, row.counts)
        listed += [(row.lang, *pair) for pair in zip(table["phrase"].to_pylist(), table["a"].to_pylist())]
    assert len({item[:2] for item in listed}) == len(listed)
    assert sorted(item for item in listed if item[2] >= 8) == found


def test_sorted_keys_take_few_bytes():
    rng = np.random.default_rng(3)
    records = np.empty(50_000, phrases._COUNT)
    records["key"], records["count"] = np.sort(rng.choice(1 << phrases.KEY_BITS, 50_000, replace=False)), rng.geometric(0.7, 50_000)
    payload = phrases._steps(records)
    assert (phrases._records(payload) == records).all() and len(payload) < records.nbytes / 3


def test_small_shards_count_the_same(spark, folder):
    documents = spark.read.parquet(f"{folder[0]}/documents.parquet")
    found = [sorted(map(tuple, phrases.count_phrases(phrases.index_shards(documents, 5, size), 5, 8).collect())) for size in (200, 10**6)]
    assert found[0] == found[1] and len(found[0]) > 50


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DDL).write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.token_archive, queries.dataset_manifest, queries.phrase_collocations, queries.languages):
        assert query(spark, str(tmp_path)).collect() == []
