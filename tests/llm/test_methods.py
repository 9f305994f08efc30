"""Each method against a brute-force version, a round trip or held-out rows."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash

from tests.conftest import data_dir
from topupflow.llm import (byte_bpe, common, decontamination, language_id, pseudo_likelihood, quality_rules, sharding,
                           simhash_dedup, suffix_dedup, toxicity, training_order)
from topupflow.llm.components import component_roots


def test_repeated_passages_match_brute_force(spark):
    size, rng = 14, random.Random(5)
    passages = ["".join(rng.choices("abcd ", k=n)) for n in (30, 15, 14, 60)]
    texts = []
    for _ in range(120):
        text = "".join(rng.choices("abc é", k=rng.randrange(80)))
        for _ in range(rng.randrange(3)):
            text += rng.choice(passages)[rng.randrange(5):] + rng.choice("xyz")
        texts.append(text)
    texts += ["a" * 100, "ab" * 40, "", texts[3], "a" * 9]
    data = [t.encode() for t in texts]
    seen = Counter(d[p:p + size] for d in data for p in range(len(d) - size + 1))
    expected = []
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for p in range(len(d) - size + 1):
            if seen[d[p:p + size]] > 1:
                gone[p:p + size] = b"\1" * size
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((k, len(d), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, suffix_dedup.removal_report(documents, size, 12).collect())) == expected


def test_passages_of_many_short_words_are_cut(spark):
    rng = random.Random(9)
    words = [[f"{a}{rng.randrange(10**5)}" for _ in range(n)] for a, n in (("p", 51), ("q", 50), ("r", 80), ("s", 80))]
    passage, shorter, before, after = (" ".join(w) for w in words)
    assert len(passage) < suffix_dedup.MIN_BYTES
    wrapped = passage.replace(" ", "\n", 20)
    texts = [f"{before} {passage} one", f"two {wrapped} {after}", f"three {shorter} four", f"five {shorter} six"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [r["text"] for r in suffix_dedup.drop_repeated_passages(documents).sort("doc_id").collect()]
    assert kept == [f"{before}  one", f"two  {after}", *texts[2:]]


def test_repeated_words_match_brute_force(spark):
    size, rng = 9, random.Random(7)
    passages = [rng.choices(["a", "b", "été", "cd"], k=n) for n in (9, 12, 30)]
    texts = []
    for k in range(120):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20))]
        for _ in range(rng.randrange(3)):
            words += rng.choice(passages)[rng.randrange(4):] + [f"x{k}"]
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in words))
    texts += ["a " * 50, " b a" * 20, "", texts[3], " \n "]
    places = [[m.span() for m in re.finditer("[^ \t\n]+", t)] for t in texts]
    strings = [[tuple(t[a:b] for a, b in p[k:k + size]) for k in range(len(p) - size + 1)] for t, p in zip(texts, places)]
    seen = Counter(w for found in strings for w in found)
    expected = []
    for text, place, found in zip(texts, places, strings):
        gone = {c for k, w in enumerate(found) if seen[w] > 1 for c in range(place[k][0], place[k + size - 1][1])}
        expected.append("".join(c for k, c in enumerate(text) if k not in gone))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for bucket in (3, 7):
        kept = suffix_dedup.drop_repeated_passages(documents, min_words=size, bucket_words=bucket).sort("doc_id")
        assert [r["text"] for r in kept.collect()] == expected


def _roots(codes, bits, same=0):
    near = (np.bitwise_count(codes[:, None] ^ codes) <= bits) & ((codes[:, None] ^ codes) & np.uint64(same) == 0)
    root = np.arange(len(codes))
    while (root != (least := np.array([root[row].min() for row in near]))).any():
        root = least
    return root


@pytest.mark.parametrize("bits", [8, 14, 40])
def test_gray_index_links_what_brute_force_links(bits):
    rng = np.random.default_rng(bits)
    codes = rng.integers(0, 1 << bits, 300, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:40] ^ np.uint64(5), codes[:40] ^ np.uint64(1 << 33)]))
    for same in (0, 0xFFFF):
        found, expected = simhash_dedup.linked_groups(codes, 3, same), _roots(codes, 3, same)
        assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_large_nodes_are_cut_and_every_link_is_found(spark):
    rng = np.random.default_rng(8)
    # All codes share their lower half, so two blocks hold every code in one node.
    codes = np.unique(rng.integers(0, 1 << 32, 40, np.uint64) << np.uint64(32))
    near = codes[rng.integers(0, len(codes), 400)]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(32, 64, 400, np.uint64))
    codes = np.unique(np.concatenate([codes, near]))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fp long")
    sizes = simhash_dedup.upper_nodes(table, 3, 16).groupBy("mask", "pattern").count()
    assert sizes.agg({"count": "max"}).first()[0] <= 16
    roots = {r["node"]: r["root"] for r in component_roots(
        simhash_dedup.fingerprint_links(table, 3, node_codes=16, search_codes=50)).collect()}
    found = [roots.get(c, c) for c in codes.view(np.int64).tolist()]
    expected = _roots(codes, 3, 0)
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected)) > 1


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(6)
    texts = [" ".join(f"word{rng.randrange(300)}" for _ in range(200)) for _ in range(40)]
    for text in rng.choices(texts, k=80):
        words = text.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    texts += [None, "", "one", "ONE"]
    documents = spark.createDataFrame([(5 * k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    prints = [simhash_dedup.fingerprint((t or "").encode()) for t in texts]
    first = list(range(len(texts)))
    changed = True
    while changed:
        least = [min(first[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        changed, first = least != first, least
    assert 4 < len(set(first)) < len(texts) - 10
    rows = simhash_dedup.near_duplicate_groups(documents).collect()
    assert sorted(map(tuple, rows)) == [(5 * k, f"{p:016x}", 5 * c) for k, (p, c) in enumerate(zip(prints, first))]


def test_fingerprint_follows_its_definition():
    words = b"One two three two three".lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert simhash_dedup.fingerprint(b" One two\nthree TWO three") == expected
    assert simhash_dedup.fingerprint(b" \n") == 0


def test_components_of_chains_stars_and_pairs(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(3, 3), (50, 49), (49, 50), (None, 1)]
    roots = dict(map(tuple, component_roots(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {**{k: 100 for k in range(101, 141)}, **{k: 7 for k in range(8, 30)}, 50: 49}


def test_tokens_equal_the_reference_tokeniser():
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    coder, rng = byte_bpe.ByteBpe(ranks), random.Random(1)
    texts = ["".join(rng.choices("abc the éß日本🙂 \n\t'12.,!", k=rng.randrange(40))) for _ in range(3000)]
    texts += ["a" * 20_000, "the" * 5000 + "日本" * 3000, "".join(rng.choices("abcdefghij", k=30_000))]
    for text in texts:
        packed = coder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text)
        assert "".join(coder.decode_stream(packed[k:k + 4] for k in range(0, len(packed), 4))) == text


def test_benchmark_items_are_found_and_near_misses_are_not(spark):
    question, answer = "Which bird of the north sings at night?", "The small grey warbler near cold lakes."
    filler = "some words that stand here only to fill the page " * 30
    texts = [f"{filler}{question} {answer} {filler}", f"{filler}{question.upper()}\n{answer}", f"{filler}{question}",
             f"{answer} {filler}", filler]
    items = spark.createDataFrame([(5, question, answer), (6, "What fills a page?", "Only words.")],
                                  "item_id long, question string, answer string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.leaked_items(documents, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 5), (1, 5)]


def one_by_one(sizes, capacity):
    """Best fit as it is defined: every group by itself, into the first of the tightest bins that hold it."""
    rooms, bins = [], []
    for size in sizes:
        fitting = [(room, k) for k, room in enumerate(rooms) if room >= size]
        if not fitting:
            fitting = [(capacity, len(rooms))]
            rooms.append(capacity)
        bins.append(min(fitting)[1])
        rooms[bins[-1]] -= size
    return bins


def expanded(runs):
    return [to for _, number, to in runs for _ in range(number)]


@pytest.mark.parametrize("largest", [3, 40, 500])
def test_runs_of_equal_groups_are_packed_like_single_ones(largest):
    rng = random.Random(largest)
    for capacity in (500, 777, 5000):
        sizes = sorted((rng.randrange(1, largest) for _ in range(1000)), reverse=True)
        counted = sorted(Counter(sizes).items(), reverse=True)
        assert expanded(sharding.best_fit(counted, capacity)) == one_by_one(sizes, capacity)


def test_bins_are_even_beside_an_oversized_group():
    assert sharding.best_fit([(7, 1), (6, 1), (3, 2), (1, 1)], 10) == [(7, 1, 0), (6, 1, 1), (3, 1, 0), (3, 1, 1), (1, 1, 1)]
    assert sharding.best_fit([(7, 3)], 10, 2) is None
    rng = random.Random(2)
    sizes = [10 ** 6, *sorted((rng.randrange(1, 500) for _ in range(2000)), reverse=True)]
    runs = sharding.even_bins(sorted(Counter(sizes).items(), reverse=True), 8)
    filled = np.bincount(expanded(runs), sizes)
    assert filled[0] == 10 ** 6 and filled[1:].max() - filled[1:].min() <= 10


def test_every_group_of_equal_texts_is_packed_by_best_fit(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(600)]
    texts += rng.choices(texts, k=300) + [None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(documents, 5).collect()
    groups, shard_of = Counter(), {}
    for row in rows:
        text = texts[row["doc_id"]] or ""
        groups[text] += len(text) + 1
        assert shard_of.setdefault(text, row["shard"]) == row["shard"]
    sizes = sorted(groups.values(), reverse=True)
    capacity = -(-sum(sizes) // 5)
    while max(bins := one_by_one(sizes, capacity)) >= 5:
        capacity += 1
    # Groups of one size may swap places.
    assert Counter((groups[t], s) for t, s in shard_of.items()) == Counter(zip(sizes, bins))


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    documents = spark.createDataFrame([(k, f"text {k % 40}" * (k % 7)) for k in range(400)], "doc_id long, text string")
    rows = sharding.shard_documents(documents, 4).collect()
    assert len({(r["text_crc32"], r["shard"]) for r in rows}) == len({r["text_crc32"] for r in rows})
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("count", [1, 2, 5, 1000, 4097])
def test_training_order_is_a_permutation(count):
    slots = training_order.feistel_slots(np.arange(count), count)
    assert sorted(slots) == list(range(count))
    assert count < 1000 or np.abs(np.diff(slots)).mean() > count / 5


def test_records_of_a_shard_lie_at_their_offset(spark, tmp_path):
    documents = spark.createDataFrame([(k, f"line {k}\n" * (k % 50)) for k in range(200)], "doc_id long, text string")
    ordered = training_order.in_training_order(documents, length=16, per_shard=50)
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    for row in ordered.collect():
        [name] = glob.glob(str(tmp_path / "shards" / f"shard={row['shard']}" / "part-*"))
        with open(name, "rb") as shard:
            shard.seek(row["byte_offset"])
            assert shard.read(32) == bytes(row["tokens"])


def test_statistics_of_a_text():
    text = "one two three\n# one two three\nsame line\nsame line\n\n".encode()
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text)))
    assert (counts["n_words"], counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == (11, 1, 1, 6)


def test_trees_respect_directions():
    rng = np.random.default_rng(0)
    rows = rng.random((2000, 2))
    good = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + 0.2 * rng.standard_normal(2000) < 0.5).astype(float)
    trees = quality_rules.train_trees(rows, good, [-1, 0])
    assert ((trees.score(rows) > 0.5) == good).mean() > 0.8
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_classifiers_hold_on_rows_kept_from_training(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    toxic = toxicity.document_toxicity(spark, base).join(labels, "doc_id").filter("held_out")
    hits = {(r["toxic"], r["predicted"]): r["count"] for r in toxic.groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] > 0.8 * (hits[1, 1] + hits.get((1, 0), 0)) and hits.get((0, 1), 0) < 0.02 * hits[0, 0]
    documents = spark.read.parquet(os.path.join(base, "documents.parquet")).select("doc_id", "lang")
    languages = language_id.document_languages(spark, base).join(documents, "doc_id").filter("held_out")
    assert languages.filter("lang = lang_pred").count() > 0.97 * languages.count()


def test_shuffled_words_are_less_likely(spark):
    rng = random.Random(4)
    orderly = [" ".join(f"{rng.choice('ab')} {rng.choice('cd')} {rng.choice('ef')}" for _ in range(40)) for _ in range(60)]
    mixed = [" ".join(rng.sample(text.split(), 120)) for text in orderly[:10]]
    documents = spark.createDataFrame(list(enumerate(orderly + mixed)), "doc_id long, text string")
    rows = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_documents(documents).collect()}
    assert max(rows[60 + k] for k in range(10)) < min(rows[k] for k in range(60))


def test_rare_words_are_scored_by_their_own_count(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "VOCABULARY", 2)
    texts = ["a often b", "a once b", *["a often b"] * 30]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_documents(documents).collect()}
    assert rows[0] > rows[1] + 1


def test_words_are_predicted_from_the_words_beside_them(spark):
    rng = random.Random(6)
    orders = [rng.sample(range(150), 150) for _ in range(60)]
    texts = [" ".join(f"left{k:03} right{k:03}" for k in order) for order in orders]
    texts.append(" ".join(f"left{k:03} right{k ^ 1:03}" for k in orders[0]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_documents(documents).collect()}
    assert min(rows[k] for k in range(60)) > rows[60] + 0.5


def test_chances_of_all_words_add_up_to_one():
    network = pseudo_likelihood.Network(np.array([50, 20, 20, 7, 3, 1]))
    network.weights += np.random.default_rng(1).standard_normal(network.weights.shape).astype(np.float32)
    own = np.arange(6)
    chances = network.log_chances(np.full(6, 2), own, np.full(6, network.edge))
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)


def test_digest_of_decoded_text_comes_from_the_stream(monkeypatch):
    monkeypatch.setattr(byte_bpe, "DECODE_BYTES", 8)
    coder = byte_bpe.ByteBpe({bytes([b]): b for b in range(256)})
    text = "naïve 日本語 🙂 text"
    assert byte_bpe.decoded_digest(coder, coder.encode(text)) == hashlib.sha256(text.encode()).hexdigest()


def test_items_score_the_same_in_parts_as_in_one_index(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"word{k}" for k in range(60)]
    items = [(k, " ".join(rng.choices(words, k=rng.randrange(6, 20))), " ".join(rng.choices(words, k=8))) for k in range(12)]
    texts = [f"{question} {' '.join(answer.split()[:6])} other end" for _, question, answer in items]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = []
    for size in (1000, 3):
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", size)
        rows = decontamination.leaked_items(documents, benchmark).collect()
        found.append({(r["doc_id"], r["item_id"]): r["score"] for r in rows})
    assert len(found[0]) >= 12 and found[1] == pytest.approx(found[0])


def test_returned_paths_hold_the_records(spark):
    documents = spark.createDataFrame([(k, f"line {k}\n" * (k % 50)) for k in range(200)], "doc_id long, text string")
    rows = training_order.with_shard_files(training_order.in_training_order(documents, length=16, per_shard=50)).collect()
    assert len({r["path"] for r in rows}) == len({r["shard"] for r in rows}) > 1
    for row in rows:
        with open(row["path"].removeprefix("file:"), "rb") as shard:
            shard.seek(row["byte_offset"])
            assert shard.read(32) == bytes(row["tokens"])


def test_encoder_holds_little_beside_the_vocabulary():
    ranks, rng = byte_bpe.read_ranks(byte_bpe.default_rank_file()), random.Random(1)
    # Made-up words, which the vocabulary does not have.
    words = [" " + "".join(rng.choices("abcdefghij", k=9)) for _ in range(5000)]
    tracemalloc.start()
    try:
        coder = byte_bpe.ByteBpe(ranks)
        for word in words:
            coder.encode(word)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 12_000_000


def test_encoder_reads_few_prefixes_of_a_piece(monkeypatch):
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    transducer, asked = coder.transducer, []
    apart = transducer._stay_apart
    monkeypatch.setattr(transducer, "_stay_apart", lambda *pair: asked.append(pair) or apart(*pair))
    # Made-up words of 38 bytes, each of a few tokens.
    for word in ("internationalisationcommunicationworks", "understandingrepresentationgovernments"):
        transducer.encode(word.encode())
    assert len(asked) < 38


def test_waiting_sequences_are_stored_compressed(spark):
    texts = [" ".join(f"made up line {k * n % 97}" for n in range(400)) for k in range(50)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = training_order.placed_sequences(documents)
    files = placed.select("tokens").inputFiles()
    codecs = {pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(0).column(3).compression for f in files}
    assert codecs == {"ZSTD"}


def test_averaged_changes_count_only_copies_that_changed_a_weight():
    changes = np.zeros((3, pseudo_likelihood.VALUES + 1))
    # The first row was changed by two copies, the second by one, the third by none.
    changes[0], changes[1] = 6, 5
    changes[:, -1] = 2, 1, 0
    assert pseudo_likelihood._mean_change(changes.ravel())[:, 0].tolist() == [3, 5, 0]


def test_memory_is_released_after_a_task(monkeypatch):
    calls = []
    monkeypatch.setattr(common, "release_memory", lambda: calls.append("released"))
    work = common.with_memory_released(lambda batches: (calls.append(b) or b for b in batches))
    assert list(work(iter([1, 2]))) == [1, 2] and calls == [1, 2, "released"]
