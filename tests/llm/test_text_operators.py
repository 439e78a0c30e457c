"""Text operators against brute force and the tokenizer libraries, on small invented rows."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import fingerprints, language, licenses, mixing, near_text, pieces, repeats, tokens, toxicity
from pitwall.llm.superminhash import signatures

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


OPERATORS = {
    "near": near_text.near_duplicates, "repeats": repeats.remove_repeats, "licenses": licenses.scan_licenses,
    "fingerprints": fingerprints.fingerprint_documents, "pieces": lambda d: pieces.encode_pieces(d, pieces.read_model()),
    "tokens": lambda d: tokens.read_tokens(tokens.write_tokens(d, pieces.read_model(name=tokens.MODEL_FILE).decode())),
    "mixing": lambda d: mixing.mix_sources(d, [5, 2, 1], 1.5), "language": lambda d: language.predict_language(d, None),
    "toxicity": lambda d: toxicity.score_toxicity(d, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(no_documents, name):
    assert OPERATORS[name](no_documents).count() == 0


def test_near_duplicates_equal_brute_force(odd_documents):
    sets = {}
    for i, text in rows_of(odd_documents):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = by_id(near_text.near_duplicates(odd_documents))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert got[3].component_id == 1 and got[5].kept


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    both, a, b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (300, 50, 50))
    one, two = signatures(np.concatenate([both, a, both, b]), np.array([0, 350, 700]), 256)
    assert abs((one == two).mean() - 0.75) < 0.1


@pytest.mark.parametrize("width", [3, 35])
def test_repeats_equal_brute_force(odd_documents, width):
    texts = [(i, WORD.findall(t)) for i, t in rows_of(odd_documents)]
    count = Counter(tuple(w[k:k + width]) for _, w in texts for k in range(len(w) - width + 1))
    want = []
    for i, words in texts:
        gone = {j for k in range(len(words) - width + 1) if count[tuple(words[k:k + width])] > 1 for j in range(k, k + width)}
        want.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(odd_documents, width=width).collect()]
    assert sorted(got) == sorted(want)


def test_groups_and_blocks_follow_the_text(spark, odd_documents, monkeypatch):
    """One shuffle partition still gives many small groups, and the same result."""
    rows = lambda: sorted(tuple(r) for r in repeats.remove_repeats(odd_documents).collect())
    want, sizes, cut = rows(), [], repeats.task_sizes
    monkeypatch.setattr(repeats, "GROUP_BYTES", 4096)
    monkeypatch.setattr(repeats, "task_sizes", lambda *a: sizes.append(cut(*a)) or sizes[-1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes[0][0] > 80 and sizes[0][1] >= 6
    # At 100 TB no task needs more than at 1 GB.
    monkeypatch.undo()
    groups, bits = cut(100 << 40, 200)
    assert (100 << 40) / groups <= repeats.GROUP_BYTES and (100 << 40) / (1 << bits) <= repeats.GROUP_BYTES


@pytest.mark.parametrize("count", [1, 32, 33, 5000, 30_000])
def test_packed_phrases_come_back_whole(count):
    width = repeats.SENT_BYTES + repeats.SENT_CHECK_BYTES
    rows = np.random.default_rng(count).integers(0, 256, (count, width), np.uint8)
    rows[count // 2:] = rows[0]  # also equal phrases, and the largest value
    rows[-1] = 255
    rows = rows[np.lexsort(rows.T[::-1])]
    sent = repeats.pack_phrases(rows)
    assert (repeats.unpack_phrases(sent, count) == rows).all()
    assert count < 30_000 or len(sent) < 0.85 * rows.size


def test_phrases_with_nearly_equal_hashes_are_not_repeats(monkeypatch):
    # Invented word hashes that differ in one low bit after they are mixed.
    undo, half = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64)), np.uint64(32)
    words = np.array([0x123456789ABCDEF0, 0x123456789ABCDEF1], np.uint64)
    for _ in range(2):
        words = (words ^ (words >> half)) * undo
    words = words ^ (words >> half)
    assert repeats.window_hashes(words, 1).tolist() == [0x123456789ABCDEF0, 0x123456789ABCDEF1]
    none = np.zeros(1, np.int64)
    monkeypatch.setattr(repeats, "word_blocks", lambda text, _: [repeats.Block(0, np.array([0, 1]), none, none, words[[int(text[0].as_py())]], none)])
    sent = [repeats._send(1, 3)(repeats.pa.table({"id": [i], "text": [str(i)], "part": [i]})) for i in (0, 1)]
    assert repeats._look_up(repeats.pa.concat_tables(sent))["found"].to_pylist() == [b"\0", b"\0"]
    assert repeats._look_up(repeats.pa.concat_tables(sent[:1] * 2))["found"].to_pylist() == [b"\x80", b"\x80"]


def test_pieces_equal_the_library_and_spans_cover_the_text(odd_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, pieces.MODEL_FILE))
    texts = dict(rows_of(odd_documents))
    for r in pieces.encode_pieces(odd_documents, pieces.read_model()).collect():
        ids, raw = library.encode(texts[r.doc_id]), texts[r.doc_id].encode()
        assert r.ids == ids and r.decoded == library.decode(ids)
        assert b"".join(raw[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == raw


def test_compiled_map_normalises_like_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = pieces.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    known = pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    text = "ﬁne Ｈello ½ カ゛".encode()
    normal, starts, ends = known.normalise(text)
    assert normal.decode() == library.normalize(text.decode()).replace("▁", " ")[1:]
    assert text[starts[1]:ends[1]].decode() == "ﬁ" and ends[-1] == len(text)


def test_segments_round_trip():
    rng = np.random.default_rng(1)
    for n, top in itertools.product((0, 1, 127, 128, 129, 1000), (1, 300, 2**32 - 1)):
        ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
        segment = tokens.pack(ids)
        assert (tokens.unpack(segment) == ids).all() and (tokens.unpack(segment, 130, 200) == ids[130:200]).all()


def test_tokens_equal_the_library(odd_documents):
    library = Tokenizer.from_file(os.path.join(FOLDER, tokens.MODEL_FILE))
    documents = odd_documents.dropDuplicates(["doc_id"])
    got = by_id(OPERATORS["tokens"](documents))
    start = 0
    for i, text in sorted(rows_of(documents)):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_mix_reaches_its_targets(spark):
    documents = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                         F.when(F.col("id") % 3 == 0, "x").when(F.col("id") % 3 == 1, "y").alias("source"))
    mix = mixing.mix_sources(documents, [5, 2, 1], 1.5)
    got = {r.target: r.taken / r.target for r in mix.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert sorted(got) == [5000.0, 10000.0, 12000.0] and all(abs(v - 1) < 0.05 for v in got.values())
    assert mix.agg(F.max("copies")).first()[0] == 2 and mixing.repeat_documents(documents, mix).columns == documents.columns


def test_license_phrases_and_changed_notices(spark):
    texts = ["all RIGHTS reserved; all rights reserved", "cc-by", "Licensed under the new Apache License, Version 2.0.", "rights reserved"]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(s.label, s.first_word) for s in sorted(got[0].spans, key=lambda s: s.first_word)] == [("reserved", 0), ("reserved", 3)]
    assert [s.label for s in got[1].spans] == ["cc-by"] and [s.label for s in got[2].spans] == ["apache-2.0"] and not got[3].spans


def test_notices_that_go_on_or_repeat(spark):
    """A notice is found whatever follows it: parts of itself again, or the whole notice once more."""
    apache = "Licensed under the Apache License, Version 2.0"
    texts = [apache + " 2 0" * 3, apache + " 2 0" * 500, f"{apache}. {apache}.", "2 0 " * 50 + apache, "version 2 0 " * 40, None, ""]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    starts = [sorted((s.label, s.first_word) for s in got[i].spans) for i in range(len(texts))]
    assert starts == [[("apache-2.0", 0)], [("apache-2.0", 0)], [("apache-2.0", 0), ("apache-2.0", 8)], [("apache-2.0", 100)], [], [], []]


def test_fingerprints_follow_edits(odd_documents):
    documents = odd_documents.dropDuplicates(["doc_id"])
    got, texts = by_id(fingerprints.fingerprint_documents(documents)), sorted(rows_of(documents), reverse=True)
    for (i, text), (_, other) in zip(texts, texts[1:] + texts[:1], strict=True):
        third = len(text) // 3
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - third] + other[:third]).encode()).hexdigest()
    assert got[1].fingerprint == got[2].fingerprint and got[8].near_next > 0.95 and got[7].near_next == 0


def test_language_of_held_out_texts():
    # Invented texts: each language has syllables of its own.
    rng = np.random.default_rng(5)
    make = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(40))
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "pf", "tz"], "cc": ["eau", "oi", "que", "lle"]}
    texts = [(make(p), name) for name, p in sounds.items() for _ in range(30)]
    model = language.fit_language(*map(list, zip(*texts[::2], strict=True)))
    offsets, data = language.text_buffers(language.pa.array([t.upper() for t, _ in texts[1::2]]))
    assert [model.classes[i] for i in model.scores(offsets, data).argmax(axis=1)] == [name for _, name in texts[1::2]]


def test_toxic_held_out_texts():
    # Invented texts: "blarg" and its forms stand for insults.
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tu", "re", "so"], 3))
    make = lambda bad: " ".join(f"blarg{word()}" if bad and i % 40 == 7 else word() for i in range(200))
    texts = [(make(i % 2), i % 2) for i in range(160)]
    model = toxicity.fit_toxicity(*map(list, zip(*texts[:100], strict=True)))
    scores = np.concatenate([model.scores(b) for b in toxicity.word_blocks(toxicity.pa.array([t for t, _ in texts[100:]]), toxicity.WORDS)])
    assert ((scores >= toxicity.REJECT) == [y for _, y in texts[100:]]).mean() > 0.95


def test_gradients_of_the_network():
    rng = np.random.default_rng(2)
    weights = toxicity._start(rng)
    inputs, real = rng.normal(size=(5, 3, toxicity.INPUTS)), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], bool)
    error = rng.normal(size=3)
    grads = toxicity.backward(weights, inputs, real, toxicity.forward(weights, inputs, real, learn=True)[1], error)
    for name, value in weights.items():
        at = tuple(0 for _ in value.shape)
        moved = {k: v.copy() for k, v in weights.items()}
        moved[name][at] += 1e-5
        rise = (toxicity.forward(moved, inputs, real)[0] - toxicity.forward(weights, inputs, real)[0]) @ error / 1e-5
        assert rise == pytest.approx(grads[name][at], rel=1e-3, abs=1e-6)


def near_groups(texts):
    """Brute force: the smallest id that links lead to, for every text."""
    sets = {}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("block", [64, 2])
def test_loosely_similar_texts_equal_brute_force(spark, monkeypatch, block):
    """Invented texts that share from half to nearly all of their words, as chains and as copies of one text."""
    monkeypatch.setattr(near_text, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(near_text, "STAR_DOCUMENTS", block)
    rng = np.random.default_rng(11)
    texts = [" ".join(f"c{step}w{i}" for i in range(k * step, k * step + 100)) for step in (9, 14, 20) for k in range(25)]
    base = [f"b{i}" for i in range(120)]
    for changes in (1, 2, 4, 6) * 12:
        words = list(base)
        for at in rng.integers(0, 120, changes):
            words[at] = f"x{rng.integers(1 << 40)}"
        texts.append(" ".join(words))
    texts = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]
    want = near_groups(texts)
    assert 20 < len(set(want.values())) < 100
    got = near_text.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_a_chain_is_compared_link_by_link(spark):
    """10,000 candidates, each sharing a key with the next: nobody meets more than its neighbours."""
    ids = spark.range(10_000)
    chain = ids.select("id", F.greatest(F.col("id") - 1, F.lit(0)).alias("first"), F.lit(100).alias("n_shingles"),
                       F.array(F.col("id"), F.col("id") + 1).alias("keys"))
    assert near_text.star_groups(chain).count() == 2 * 9_999
    nothing = spark.createDataFrame([], "node long, component long")
    assert near_text.open_groups(chain, nothing).count() == 0
    far = chain.withColumn("first", F.lit(0).cast("long"))
    sizes = near_text.open_groups(far, nothing).groupBy("group").count()
    assert sizes.agg(F.max("count"), F.sum("count")).first()[:] == (2, 2 * 9_998)


def test_joined_documents_are_not_compared_again(spark):
    """One key with 5,000 documents, all but one joined: each meets only that one."""
    rows = spark.range(5_000).select("id", F.lit(0).cast("long").alias("first"), F.lit(100).alias("n_shingles"), F.array(F.lit(7)).alias("keys"))
    joined = spark.range(1, 4_999).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    groups = near_text.open_groups(rows, joined)
    assert groups.where("id < 4999").count() == 4_999 and groups.where("id = 4999").count() == groups.select("group").distinct().count() < 100


def test_small_sources_come_near_their_targets(spark):
    """Sources of 40 texts of very different length, odd rows among them; sizes and targets equal a plain computation."""
    rng = np.random.default_rng(4)
    names = [None, "", "a", "é", "z"]
    texts = [(i, " \t".join(["w"] * int(rng.integers(5, 400))), names[i % 5]) for i in range(200)] + [(500, None, "a"), (501, " \n", None), (7, "x y", "empty")]
    mix = mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"), [5, 2, 1], 1.5)
    sizes = Counter()
    for _, text, source in texts:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        unit = left / sum(weight[s] for s in order if s not in target)
        above = [s for s in order if s not in target and weight[s] * unit > 2 * sizes[s]]
        if not above:
            break
        target.update({s: 2.0 * sizes[s] for s in above})
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    target.update({s: weight[s] * unit for s in order if s not in target})
    rows = mix.collect()
    source_of = {(i, len(WORD.findall(t or ""))): s for i, t, s in texts}
    taken = Counter()
    for r in rows:
        source = source_of[r.doc_id, r.size]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source]) and 0 <= r.copies <= 2
        taken[source] += r.size * r.copies
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in order)
    assert sorted(rows) == sorted(mix.collect())


def test_sample_takes_the_smallest_hashes_of_each_class(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("name"))
    want = {r.id for name in ("big", "small") for r in rows.where(F.col("name") == name).orderBy(F.xxhash64("id"), "id").limit(350).collect()}
    got = language.sample_by_class(rows, "id", "name", 350).collect()
    assert {r.id for r in got} == want and len(got) == 350 + 300


def test_language_of_odd_rows(spark, odd_documents):
    """Texts without a letter are undetermined; equal texts agree; every row is answered."""
    labelled = odd_documents.withColumn("lang", F.when(F.col("doc_id") == 11, "ja").when(F.col("doc_id") < 4, "en"))
    got = language.predict_language(odd_documents, language.train_language(labelled)).collect()
    names = {r.doc_id: r.lang_pred for r in got}
    assert len(got) == odd_documents.count() and [names[i] for i in (4, 5, 6)] == ["und"] * 3
    assert names[1] == names[2] == names[3] == "en" and names[11] == "ja" and all(0 <= r.score <= 1 for r in got)


def test_license_phrases_equal_brute_force(odd_documents, spark):
    """Every place of the fixed phrases, found word by word, on odd rows and on texts made of the phrases' own words."""
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rng = np.random.default_rng(9)
    parts = ["cc", "BY", "general", "public", "license", "all", "rights", "reserved", "x"]
    texts = [(100 + i, "-".join(rng.choice(parts, 200))) for i in range(20)]
    rows = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    got = by_id(licenses.scan_licenses(rows))
    for i, text in rows_of(rows):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = {(label, k) for phrase, label in phrases.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()}
        assert want == {(s.label, s.first_word) for s in got[i].spans or [] if s.label in phrases.values()} and got[i].n_words == len(words)


def test_toxicity_learns_although_most_labels_are_of_other_documents(spark, odd_documents):
    # Invented texts: "blarg" stands for insults.
    texts = [(1000 + i, " ".join(f"{'blarg' if i % 2 else 'fine'}{k}" for k in range(30))) for i in range(60)]
    labels = spark.range(3000).select((F.col("id") - 900).alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.train_toxicity(documents, labels, per_class=30)
    got = by_id(toxicity.score_toxicity(documents, model))
    assert all((got[i].score >= toxicity.REJECT) == bool(i % 2) for i, _ in texts)
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if r.doc_id in (4, 5, 6)} == {0.0} and len({r.score for r in odd if r.doc_id in (1, 2)}) == 1
