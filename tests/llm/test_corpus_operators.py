"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests. ODD holds the rows that tables in the wild have: nulls,
empty and repeated rows, a long text and ties.
"""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixflat.llm import decontaminate, fingerprints, language, line_dedup, near_dedup, packing, quality, repeats, token_counts, token_files
from pixflat.llm.pieces import read_tokenizer
from pixflat.llm.staging import materialize
from pixflat.session import scratch_path

SCHEMA = "doc_id long, text string, score double"  # a column that an operator's result also has
ODD = [(None, "no name here at all", 1.0), (7, None, None), (8, "", 0.5), (9, " \n\n ", 0.5), (5, "same row", 0.1), (5, "same row", 0.1)]
random.seed(11)
WORDS = ["".join(random.choices("abcdeé", k=random.randint(2, 7))) for _ in range(300)]


def _prose(n):
    return "\n".join(" ".join(random.choices(WORDS, k=12)) for _ in range(n // 12 + 1))


@pytest.fixture(scope="module")
def rows():
    made = [(i, _prose(random.randint(5, 150)), 0.0) for i in range(20, 50)]
    made += [(100 + i, made[i][1], 0.0) for i in range(4)]  # exact copies
    made += [(200 + i, made[i + 4][1].replace(" ", "  ", 1) + " end", 0.0) for i in range(8)]  # near copies
    made += [(300, _prose(9000), 0.0), (301, "ab " * 400, 0.0), (302, made[9][1][:400] + made[8][1][50:500], 0.0)]
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(tokenizer, text):
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, "<u4")


def test_near_duplicates_equal_brute_force(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    named = sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0])
    sets = {i: shingles(t) for i, t in named}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = [r for r in near_dedup.near_duplicates(docs, 3, 85).collect() if r["doc_id"] is not None]
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    kept = near_dedup.drop_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_blocks_of_a_large_cluster_meet(docs, monkeypatch):
    whole = {tuple(r) for r in near_dedup.near_duplicates(docs, 3, 85).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 50)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs, 3, 85).collect()} == whole


def test_wavelet_matrix():
    ids = np.array([random.choice([0, 1, 5, 700, 40_000]) for _ in range(3000)], np.uint16)
    matrix = token_files.WaveletMatrix(token_files.WaveletMatrix.planes_of(ids), len(ids))
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 5, 40_000, 3, 70_000):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token) == len(places) and matrix.rank(token, 1234) == (places < 1234).sum()
        assert [matrix.select(token, k) for k in range(0, len(places), 50)] == places[::50].tolist()
    with pytest.raises(IndexError):
        matrix.select(3, 0)


def test_token_files_round_trip(spark, docs, rows, tokenizer):
    path = scratch_path(spark, "shards")
    token_files.write_shards(docs, tokenizer, 1, path)
    at, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.append(_ids(tokenizer, text), np.uint32(1)).astype("<u4")
        want.append((doc_id, at, ids.tobytes()))
        at += len(ids)
    found = token_files.read_shards(spark, path).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], bytes(r["ids"])) for r in found] == want


def test_token_counts(docs, rows, tokenizer):
    want = sorted((str(i), len((t or "").encode()), len(_ids(tokenizer, t))) for i, t, _ in rows)
    found = token_counts.count_tokens(docs, tokenizer, 100).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in found) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in found)


def test_packing_places_every_id_once(docs, rows, tokenizer):
    pieces = materialize(packing.cut_documents(docs, tokenizer, 0, 64), "pieces")
    sequences, total = defaultdict(list), 0
    for r in packing.pack(pieces, 64).collect():
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        total += r["length"]
    assert total == sum(len(_ids(tokenizer, t)) + 1 for _, t, _ in rows)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64


def test_language_and_quality_on_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.classify_languages(texts, language.learn_dictionaries(texts.where(~held_out)))
    judged = found.join(texts.select("doc_id", "lang"), "doc_id").where(held_out)
    assert judged.where("lang = lang_pred").count() >= 0.93 * judged.count()

    labels = spark.read.parquet(f"{folder}/labels.parquet")
    statistics = quality.add_statistics(texts).join(labels.select("doc_id", "quality"), "doc_id")
    scored = quality.score(statistics, quality.fit(statistics.where(~held_out), "quality")).join(labels, "doc_id").where(held_out)
    assert scored.where("predicted = quality").count() >= 0.93 * scored.count()


def test_long_texts_in_no_language_are_rejected(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learned = language.learn_dictionaries(texts)
    letters = random.Random(4)  # random words, made up for the test
    made = [(i, " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=letters.randint(2, 10))) for _ in range(150))) for i in range(50)]
    assert language.drop_rejected(spark.createDataFrame(made, "doc_id long, text string"), learned).count() <= 3
    long = texts.where("n_chars > 1000")
    assert language.drop_rejected(long, learned).count() >= 0.99 * long.count()


def test_short_texts_follow_the_same_rule(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learned = language.learn_dictionaries(texts)
    letters = random.Random(6)  # random words, made up for the test
    made = [(i, " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=letters.randint(2, 9))) for _ in range(i % 20 + 1))) for i in range(400)]
    assert language.drop_rejected(spark.createDataFrame(made, "doc_id long, text string"), learned).count() <= 40
    short = texts.where("n_chars between 40 and 300")
    assert language.drop_rejected(short, learned).count() >= 0.97 * short.count()


def test_signs_that_are_no_letters_have_no_language(spark):
    sizes = language.LanguageSizes({"xx": b"abc bcd cde", "yy": b"efg fgh ghi"})
    assert [sizes.classify(t)[0] for t in ("½ ² ①", "12 _ ٣", "!", "")] == ["und"] * 4
    assert sizes.classify("² efg fgh")[0] == "yy"


def test_samples_are_learned_whole(spark):
    texts = spark.createDataFrame([(1, "begin " * 5000 + "finally", "xx")], "doc_id long, text string, lang string")
    assert language.learn_dictionaries(texts) == {"xx": b"begin finally"}


def test_language_and_quality_of_odd_rows(docs, spark):
    learned = {"xx": b"abc bcd cde", "yy": b"efg fgh ghi"}
    found = {r["doc_id"]: r for r in language.classify_languages(docs, learned).collect()}
    assert [found[i]["lang_pred"] for i in (7, 8, 9)] == ["und"] * 3
    assert language.drop_rejected(docs, learned).columns == docs.columns
    assert language.classify_languages(docs.limit(0), language.learn_dictionaries(docs.limit(0).withColumn("lang", F.lit("xx")))).count() == 0
    statistics = quality.add_statistics(docs)
    nothing = quality.fit(statistics.withColumn("label", F.lit(None).cast("int")), "label")
    assert quality.score(statistics, nothing).where("score between 0 and 1").count() == docs.count()


def test_benchmark_passages(spark, docs):
    passages = [_prose(30).replace("\n", " ") for _ in range(6)]
    items = spark.createDataFrame([*enumerate(passages), (90, None), (91, "")], "item_id long, text string")
    edges = [(500 + i, _prose(60) + " " + p.upper() + " " + _prose(40), 0.0) for i, p in enumerate(passages[:3])]
    mixed = docs.union(spark.createDataFrame(edges, SCHEMA))
    found = decontaminate.find_passages(mixed, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(500, 0), (501, 1), (502, 2)}
    clean = decontaminate.drop_contaminated(mixed, items)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontaminate.find_passages(mixed, items.limit(0)).count() == 0


def test_short_items_inside_long_documents(spark):
    docs = spark.createDataFrame([(1, _prose(300) + " Forty Two! whales " + _prose(300)), (2, "forty whales two"), (3, "whales")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty-two whales"), (2, "two forty"), (3, "whales")], "item_id long, text string")
    found = decontaminate.find_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["n_words"]) for r in found} == {(1, 1, 3), (1, 3, 1), (2, 3, 1), (3, 3, 1)}


def test_block_index_misses_nothing_and_meets_few():
    draw = np.random.default_rng(2)
    items = draw.integers(0, 256, (500, 16), np.uint8)
    index = decontaminate.BlockIndex(items)
    unrelated = draw.integers(0, 256, (400, 16), np.uint8)
    assert len(index.meeting(unrelated)[0]) < 0.1 * 400 * 500
    bits = np.unpackbits(items, axis=1)
    for row in bits:  # as far as the radius allows
        row[draw.choice(128, decontaminate.RADIUS, replace=False)] ^= 1
    near = set(index.within_radius(np.packbits(bits, axis=1)))
    assert {(i, i) for i in range(500)} <= near


def test_passages_equal_exhaustive_comparison(spark):
    """Passages with more and more words changed, against the similarity of every window."""
    draw = random.Random(12)
    items = [(i, " ".join(draw.choices(WORDS, k=60))) for i in range(12)]
    texts = []
    for i, text in items:
        words = text.split()
        for at in draw.sample(range(60), i // 3):
            words[at] = "changed"
        texts.append((i, " ".join(draw.choices(WORDS, k=80) + words + draw.choices(WORDS, k=80))))

    def runs(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    want = set()
    for doc_id, text in texts:
        for item_id, item in items:
            shingles, size = runs(text.split()), len(runs(item.split()))
            pairs = [(set(shingles[i : i + size]), set(runs(item.split()))) for i in range(len(shingles) - size + 1)]
            if max(len(a & b) / len(a | b) for a, b in pairs) >= 0.8:
                want.add((doc_id, item_id))
    tables = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id"))]
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(*tables).collect()}
    assert found == want and 3 <= len(want) < 12


@pytest.mark.parametrize("edits", [1, 2])
def test_near_lines(spark, edits):
    lines = [" ".join(random.choices(WORDS, k=8)) for _ in range(40)]
    for line in lines[:30]:
        at = random.randrange(len(line))
        lines.append(random.choice([line[:at] + line[at + 1 :], line[:at] + "x" + line[at:], line[:at] + "x" + line[at + 1 :], line[1:-1]]))
    texts = [(i, "\n".join(random.choices(lines, k=4) + ["short", "---", ""])) for i in range(40)]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    seen, want = set(), {}
    for i, text in texts:
        kept = []
        for line in text.split("\n"):
            near = len(line) >= 20 and any(abs(len(line) - len(s)) <= edits and distance(line, s) <= edits for s in seen)
            words = any(c.isalnum() for c in line)
            kept += [] if words and (line in seen or near) else [line]
            seen.add(line)
        want[i] = "\n".join(kept)
    found = line_dedup.dedup_lines(spark.createDataFrame(texts, "doc_id long, text string"), edits).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want


def test_longer_lines_may_differ_by_more_edits(spark):
    made = random.Random(5)
    texts, want = [], {}
    for i, size in enumerate([20, 39, 40, 59, 60, 79, 80, 100, 101, 125, 200, 399, 400, 1000, 3000] * 4):
        line = (" " * (i % 2)).join(made.choices(WORDS, k=size))[:size]
        for j, changes in enumerate((0, size // 20, size // 20 + 1)):  # spread evenly, which leaves the shortest common segments
            places = {(n + 1) * size // (changes + 1) - (n + 1 == changes + 1) for n in range(changes)}
            changed = "".join("#" if at in places else c for at, c in enumerate(line))
            texts += [(10 * i + j, changed)] if j < 2 else [(10_000 + i, changed.replace("#", "%"))]
        want |= {10 * i: line, 10 * i + 1: "", 10_000 + i: texts[-1][1]}
    found = line_dedup.dedup_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want


def test_columns_with_any_name_stay(spark):
    names = ["row", "removed", "alone", "own", "doc", "_row", "_removed", "_alone", "h", "pos", "line", "place", "near"]
    docs = spark.createDataFrame([(i, f"a line of some length\nand line {i}") for i in (1, 2)], "doc_id long, text string")
    docs = docs.withColumns({n: F.lit(n) for n in names})
    for result, n in ((line_dedup.dedup_lines(docs), 2), (near_dedup.drop_near_duplicates(docs, words=5, percent=50), 1)):
        rows = result.collect()
        assert result.columns == docs.columns and len(rows) == n
        assert all(r[name] == name for r in rows for name in names)


def test_lines_of_odd_rows(docs):
    found = line_dedup.dedup_lines(docs, counts=("n_lines", "n_removed"))
    assert found.count() == docs.count()
    assert [r["text"] for r in found.where("doc_id in (7, 8)").orderBy("doc_id").collect()] == [None, ""]


def test_fingerprints(docs, rows):
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = []
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (after or "")[:half]
        want.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = fingerprints.compare_with_next(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in found) == sorted(want)
    long = next(r for r in found if r["doc_id"] == 300)
    # half of it is kept, and its short successor adds next to nothing
    assert 0.45 < long["near_edited"] < 0.55 and long["near_next"] < 0.1


def test_fingerprints_of_very_long_texts(spark):
    long = _prose(65_000)
    assert len(long) > 300_000
    found = fingerprints.compare_with_next(spark.createDataFrame([(1, long), (2, "short")], "doc_id long, text string"))
    assert 0.45 < found.where("doc_id = 1").first()["near_edited"] < 0.55
    copies = spark.createDataFrame([(long[: (1 << 18) - 50], long[: (1 << 18) + 50])], "x string, y string")
    digests = [fingerprints.paragraph_digests(F.col(c)).alias(c) for c in ("x", "y")]
    assert copies.select(*digests).select(fingerprints.likeness(F.col("x"), F.col("y"))).first()[0] > 0.99


def test_paragraphs_fall_in_step_after_an_insertion(spark):
    draw = random.Random(9)
    unbroken = {
        "prose": " ".join(draw.choices([w.replace("c", "w") for w in WORDS], k=2500)),
        "code": "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=12_000)),
        "ideographs": "".join(chr(draw.randint(0x4E00, 0x5FFF)) for _ in range(12_000)),
    }
    pairs = spark.createDataFrame([(name, text, "#" + text) for name, text in unbroken.items()], "name string, x string, y string")
    digests = [fingerprints.paragraph_digests(F.col(c)).alias(c) for c in ("x", "y")]
    alike = pairs.select("name", *digests).select("name", fingerprints.likeness(F.col("x"), F.col("y")))
    assert all(near > 0.9 for _, near in alike.collect()), alike.collect()


def test_stored_fingerprints_tell_small_changes(spark):
    """The likeness follows from the fingerprints' text alone where few paragraphs differ."""
    text = _prose(600)
    docs = spark.createDataFrame([(1, text), (2, text[: len(text) // 2] + "!" + text[len(text) // 2 :])], "doc_id long, text string")
    rows = fingerprints.compare_with_next(docs).orderBy("doc_id").collect()
    sizes, cells = zip(*(r["fingerprint"].split(":") for r in rows))
    tables = [[int(c, 16) - (int(c, 16) >> 63 << 64) for c in text.split(".")] for text in cells]
    pair = spark.createDataFrame([tables], "x array<bigint>, y array<bigint>")
    changed = len(pair.select(fingerprints.differing_digests(F.col("x"), F.col("y"), fingerprints.CELLS)).first()[0])
    total = sum(map(int, sizes))
    assert 0 < changed < 8
    assert rows[0]["near_next"] == pytest.approx((total - changed) / (total + changed))


def test_differing_digests(spark):
    pair = spark.createDataFrame([("a" * 400 + "b" * 400, "a" * 400 + "c" * 400)], "x string, y string")
    pair = pair.select(fingerprints.paragraph_digests(F.col("x")).alias("x"), fingerprints.paragraph_digests(F.col("y")).alias("y"))
    recovered = fingerprints.differing_digests(fingerprints.sketch(F.col("x"), 16), fingerprints.sketch(F.col("y"), 16), 16)
    row = pair.select("x", "y", recovered.alias("d")).first()
    assert set(row["d"]) == set(row["x"]) ^ set(row["y"])


def test_likeness_equals_that_of_the_sets(spark):
    sizes = [(0, 0, 0), (0, 1, 0), (3, 3, 3), (5, 9, 2), (400, 300, 150)]
    lists = [([f"{n}-{i}" for i in range(a)], [f"{n}-{i}" for i in range(a - both, a - both + b)]) for n, (a, b, both) in enumerate(sizes)]
    pairs = spark.createDataFrame(lists, "x array<string>, y array<string>")
    digests = [F.flatten(F.transform(c, lambda s: fingerprints.paragraph_digests(s))).alias(c) for c in ("x", "y")]
    found = pairs.select(F.col("x").alias("names"), F.col("y").alias("others"), *digests)
    for row in found.select("names", "others", fingerprints.likeness(F.col("x"), F.col("y")).alias("likeness")).collect():
        names, others = set(row["names"]), set(row["others"])
        assert row["likeness"] == pytest.approx(len(names & others) / len(names | others) if names | others else 1.0)


@pytest.mark.parametrize("group_contexts", [repeats.GROUP_CONTEXTS, 1])
def test_repeated_passages_equal_brute_force(docs, rows, group_contexts):
    seen, want = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = text.encode()
        cover = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                cover[i : i + 100] = True
            seen.add(raw[i : i + 100])
        want[doc_id] = zlib.crc32(np.frombuffer(raw, np.uint8)[~cover].tobytes())
    found = repeats.remove_repeats(docs, group_contexts).collect()
    assert {r["doc_id"]: zlib.crc32(bytes(r["kept"])) for r in found} == want


def test_repeated_rows_of_one_batch_keep_their_text(spark):
    text = _prose(60)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").coalesce(1)
    found = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [bytes(r["kept"]).decode() for r in found] == [text, text, ""]


def test_near_copies_meet_behind_unrelated_leaders(spark):
    """Node 1 leads every bucket of 2 and 3, which are near copies of each other but not of it."""
    n = 2 * near_dedup.PERMUTATIONS
    bands = list(range(near_dedup.BANDS))
    own = [[i % 5 for i in range(n)], [5 + i % 7 for i in range(n)], [5 + i % 7 if i % 10 else 20 for i in range(n)]]
    alone = [(4, [0, 100], [50] * n)]  # shares one bucket with the others
    nodes = spark.createDataFrame([(i + 1, bands, m) for i, m in enumerate(own)] + alone, "node long, bands array<long>, marks array<tinyint>")
    found = {frozenset((r["src"], r["dst"])) for r in near_dedup._candidate_links(nodes, 85).collect()}
    assert found == {frozenset((2, 3))}
