"""Text operators against brute force, round trips and hand-made odd rows (all texts are made up)."""

import hashlib
import zlib
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from calltone.llm import (bpe_tables, exact_duplicates, language_model, linking, near_duplicates, packing, quality,
                          spot_signatures, token_counts, tokens, url_rules, web_archive)

WORDS = [f"w{i}" for i in range(400)]


def text_of(seed, n=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def changed(text, *places):
    words = text.split()
    for i in places:
        words[i] = f"new{i}"
    return " ".join(words)


BASE = text_of(1)
ODD = [(1, None), (2, ""), (3, "one"), (4, "one"), (5, BASE), (6, BASE), (7, changed(BASE, 5)), (8, text_of(2)),
       (9, "the " * 3000), (10, "a" * 5000), (11, " \n\t"), (12, "Ünï 漢字 🙂 <|endoftext|>")]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, very long and repeated texts, with columns named like results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in ODD],
                                 "doc_id bigint, text string, kept string, n long").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_groups_keep_the_largest_id(odd):
    got = by_id(exact_duplicates.exact_groups(odd))
    for i, text in ODD:
        same = [j for j, other in ODD if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
    kept = exact_duplicates.drop_exact_duplicates(odd.unionByName(odd))
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in got if got[i].kept)
    assert exact_duplicates.exact_groups(odd.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd):
    near = [(100 + i, changed(text_of(7, 200), *range(i % 5, 200, 97 - i))) for i in range(12)]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id bigint, text string"))
    texts = dict(ODD + near)
    label = {i: i for i in texts}
    partners = {i: set() for i in texts}
    for a, b in combinations(sorted(texts), 2):
        sets = [near_duplicates.ngram_hashes(texts[i]) for i in (a, b)]
        if near_duplicates.jaccard(*sets) >= 0.8:
            if (texts[a] or "").split() != (texts[b] or "").split():
                partners[a].add(texts[b])
                partners[b].add(texts[a])
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    classes, _ = near_duplicates.near_duplicate_classes(docs)
    got = by_id(classes)
    assert {i: r.class_id for i, r in got.items()} == label
    assert {i: r.n_links for i, r in got.items()} == {i: len(own) for i, own in partners.items()}
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == set(label.values())


def test_links_count_all_similar_texts_of_a_large_class(spark):
    docs = spark.createDataFrame([(i, changed(text_of(7, 200), 4 * i + 5)) for i in range(40)], "doc_id bigint, text string")
    classes, _ = near_duplicates.near_duplicate_classes(docs)
    assert {(r.class_id, r.n_links) for r in classes.collect()} == {(0, 39)}


def test_one_crowded_bucket_loses_no_similar_pair(spark):
    # 120 made-up sets alike at 0.78; of the first eight, ids 2k and 2k + 1 share more and are alike at 0.80
    extra = lambda i: i // 2 if i < 8 else i
    rows = [(i, [*range(160), *range(1000 + 3 * extra(i), 1003 + 3 * extra(i)), *range(10_000 + 20 * i, 10_020 + 20 * i)])
            for i in range(120)]
    sets = spark.createDataFrame(rows, "id bigint, items array<bigint>")
    banded = sets.select(F.lit(7).alias("bucket"), F.lit(0).alias("band"), "id", F.size("items").alias("size"))

    def verified(pairs):
        known = {i: np.array(items) for i, items in rows}
        found = [(r.a, r.b, near_duplicates.jaccard(known[r.a], known[r.b])) for r in pairs.collect()]
        return spark.createDataFrame([f for f in found if f[2] >= 0.8], "a bigint, b bigint, similarity double")

    _, labels = linking.link_through_buckets(banded, verified, lambda ids: sets, 0.8)
    assert {r.id: r.label for r in labels.collect()} == {i: i - i % 2 for i in range(8)}


def test_quality_separates_held_out_texts(spark):
    rows = [(i, text_of(i, 60) if i % 3 else text_of(i, 60).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(table.filter("doc_id < 200"), table.filter("doc_id < 200"))
    scored = table.filter("doc_id >= 200").withColumn("p", quality.quality_score(model, F.col("text"))).collect()
    assert np.mean([(r.p > 0.5) == r.quality for r in scored]) > 0.95
    constant = quality.fit_quality_model(table, table.limit(0))
    assert table.limit(2).select(quality.quality_score(constant, F.lit(None).cast("string"))).first()[0] == 0.5


def test_packing_fits_all_pieces_and_meets_its_bound(odd):
    path = tokens.tokenizer_file("byte_bpe_50k.tiktoken")
    rows = packing.packed_texts(odd, path).collect()
    encoding = tiktoken.Encoding("t", pat_str=tokens.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=tokens.parse_ranks(open(path, "rb").read()))
    places = {}
    for i, text in ODD:
        ids = np.array(encoding.encode_ordinary(text or "") + [2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 1024
    lengths = np.array([600, 600, 600, 400, 400, 400])
    assert packing.best_fit_decreasing(lengths)[2] == packing.lower_bound(lengths) == 3
    assert packing.lower_bound(np.array([513] * 4)) == 4


def test_url_rules(spark):
    cases = {"https://a.EXAMPLE.net/en/x?q": ("a.example.net", "allow", "example.net/en/"), "http://x.net/": ("x.net", "block", "net/"),
             "http://x.net": ("x.net", "allow", None), "http://notexample.com/de/": ("notexample.com", "allow", None),
             "http://example.com/de/a#b": ("example.com", "block", "example.com/de/"), None: ("", "allow", None), "nothing": ("", "allow", None)}
    urls = spark.createDataFrame([(u, "extra") for u in cases], "url string, rule string")
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "verdict string, host string, path string")
    got = by_id(url_rules.judge_urls(urls, rules, rows_per_range=2), "url")
    assert {u: (r.host, r.verdict, r.rule) for u, r in got.items()} == cases


def test_signatures_follow_anchors(spark, odd):
    got = by_id(odd.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")))
    assert got[5].s == got[6].s and not got[1].s and len(got[3].s) == 1
    two = spark.range(1).select(spot_signatures.signatures(F.lit("x the a1 of b1 c1 d1")).alias("s"),
                                spot_signatures.signatures(F.lit("X; the a1 b1 c1")).alias("t")).first()
    assert len(two.s) == 2 + 7 and len(set(two.s) & set(two.t)) == 1  # anchors and words; the chain after "the"
    classes = by_id(spot_signatures.similar_texts(odd))
    assert classes[5].class_id == classes[6].class_id != classes[8].class_id


def test_signatures_cover_texts_without_anchors(spark):
    heading = "name price stock"  # made-up tables with one heading
    texts = [f"{heading} {text_of(seed)}" for seed in (1, 2)]
    texts += [changed(texts[0], 60), "the " + texts[0], "the " + texts[1]]
    a, b, edited, c, d = (F.array(*(spot_signatures.signatures(F.lit(t)) for t in texts))[i] for i in range(5))
    near = spark.range(1).select(spot_signatures.likeness(a, b), spot_signatures.likeness(a, edited),
                                 spot_signatures.likeness(c, d)).first()
    assert near[0] < 0.1 and 0.9 < near[1] < 1 and near[2] < 0.1


def test_archives_read_back(spark, scratch_dir):
    big = "é<p>\r\n\r\n" * 9000
    pages = {1: big, 2: big, 3: None, 4: "small", 5: "small", 6: "WARC/1.1\r\nWARC-Type: x\r\n\r\n" * 50}
    df = spark.createDataFrame([(i, f"http://x/{i}\r\ny", t) for i, t in pages.items()], "page_id long, url string, html string")
    archive = web_archive.write_archives(df, f"{scratch_dir}/warc", segment_chars=10_000)
    got = by_id(web_archive.read_records(spark, f"{scratch_dir}/warc", archive), "record")
    for i, text in pages.items():
        data = (text or "").encode()
        r = got[str(i)]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.kind, r.refers_to or "") == (("revisit", "2") if i == 1 else ("response", ""))


def test_language_model_counts_and_probabilities(spark, odd):
    rows = by_id(language_model.score_texts(odd, F.col("doc_id") != 8))
    words = {i: (t or "").encode().lower().split() + [b""] for i, t in ODD}
    training = [w for i in words if i != 8 for w in words[i]]
    for i, own in words.items():
        base = sum(np.log10((training.count(w) + 0.1) / (len(training) + 0.1 * (len(set(training)) + 1))) for w in set(own) for _ in range(own.count(w)))
        assert rows[i].n_tokens == len(own) and rows[i].n_known == sum(w in set(training) for w in own)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert rows[6].score > rows[6].base_score


def test_bpe_equals_tiktoken_and_decodes(spark, odd):
    content = open(tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read()
    encoding = tiktoken.Encoding("t", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.parse_ranks(content), special_tokens={})
    got = by_id(bpe_tables.encode_texts(odd, spark.sparkContext.broadcast(content)))
    for i, text in ODD:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_token_totals_are_additive_and_idempotent(spark, scratch_dir):
    schema = "op string, source string, lang string, tokenizer string, tokens long, old_tokens long"
    first = spark.createDataFrame([("insert", "a", None, "v1", 5, None), ("insert", "a", None, "v1", 7, None), ("insert", "b", "en", "v1", 1, None)], schema)
    second = spark.createDataFrame([("delete", "a", None, "v1", None, 5), ("revise", "a", None, "v1", 9, 7), ("delete", "b", "en", "v1", None, 1), (None, "a", "x", "v1", 3, 3)], schema)
    assert token_counts.totals(spark, scratch_dir).count() == 0
    assert [token_counts.commit_batch(df, scratch_dir, name) for df, name in ((first, "1"), (second, "2"), (second, "2"))] == [True, True, False]
    assert [tuple(r) for r in token_counts.totals(spark, scratch_dir).collect()] == [("a", None, "v1", 1, 9)]
