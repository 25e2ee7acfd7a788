"""The corpus operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import itertools
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm import (embeddings, language, mixing, packing, quality, simhash, token_files, toxicity, url_rules,
                          warc)
from matchday.llm.components import components
from matchday.llm.tokens import WordEncoder, tokenizer_path

WORDS = "the of and a to lorem ipsum dolor sit amet river stone cloud window paper green".split()
# Odd texts, invented for these tests.
ODD = [None, "", "   ", "one", "two words", "ÀÉ ß 日本語 😀 e\u0301", "a\n\n \nb  c\t d ", "x" * 5000, "<|endoftext|> it's 12,5%",
       "same line\nsame line\nsame line", "\u00a0 \u3000a \u00a0b"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, part int, length int, key int"


def text(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd texts, copies, a null id and a repeated row; further columns have names that operators use."""
    texts = ODD + [text(k, 20 + 37 * k) for k in range(40)] + [text(3, 131)] * 3
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 4}", 0, 1, 2, 3) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, 0, 1, 2, 3), rows[-1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_as_in_the_whole_text(name):
    encoder, plain = WordEncoder(tokenizer_path(name), max_words=50), Tokenizer.from_file(tokenizer_path(name))
    marks = ["a <|endoftext|> b", "<|ENDOFTEXT|><|startoftext|>", " <|end of text|> "]
    for one, other in itertools.product([*(t or "" for t in ODD), *marks], [" ", "\n", "", "  \n ", "Word, next.\nThen "]):
        joined = one + other + one
        assert encoder.encode(joined).tolist() == plain.encode(joined, add_special_tokens=False).ids


def test_words_of_a_large_vocabulary_are_learned_once(monkeypatch):
    encoder, learned = WordEncoder(tokenizer_path("byte_bpe_50k.json")), []
    monkeypatch.setattr(encoder._inner, "_learn", lambda word: learned.append(word) or b"")
    texts = [" ".join(map(str, range(k, k + 1000))) for k in range(0, 300_000, 1000)]
    for own in texts * 2:
        encoder.encode(own)
    assert len(learned) == len(set(learned))
    encoder.encode("one line.\nAnother")
    assert "line.\nAnother" in learned and "line.\nAnother" not in encoder._inner


def test_packing_fills_sequences_without_gaps(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(docs, path, capacity=64).collect()
    encoder = WordEncoder(path)
    expected = []
    for row in docs.collect():
        ids = np.append(encoder.encode(row.text or ""), 0).astype("<u4")
        expected += [(row.doc_id, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64])) for k in range(0, len(ids), 64)]
    order = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in rows), key=order) == sorted(expected, key=order)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    room = []  # first fit, longest pieces first
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((k for k, left in enumerate(room) if left >= length), None)
        if at is None:
            room.append(64 - length)
        else:
            room[at] -= length
    assert len(ends) <= len(room)
    assert packing.pack(empty, path).count() == 0


def test_fullest_fill_finds_the_best_sum():
    draw = np.random.default_rng(1)
    for _ in range(100):
        lengths, room = draw.integers(1, 30, 6).tolist(), int(draw.integers(1, 70))
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fullest_fill(room, counts)
        sums = {sum(c) for k in range(7) for c in itertools.combinations(lengths, k)}
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(c <= counts[n] for n, c in chosen.items())


def test_token_files_give_back_every_text(spark, docs, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"file://{tmp_path}/a", path, files=3)
    rows = token_files.read_token_files(spark, f"file://{tmp_path}/a").collect()
    encoder, start = WordEncoder(path), 0
    texts = sorted(((r.doc_id if r.doc_id is not None else -1), r.text or "") for r in docs.collect())
    for row, (doc_id, own) in zip(sorted(rows, key=lambda r: r.start), texts, strict=True):
        ids = [*encoder.encode(own).tolist(), 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (None if doc_id < 0 else doc_id, start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(empty, f"file://{tmp_path}/b", path)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/b").count() == 0


def test_toxicity_finds_held_out_and_disguised_insults(spark):
    # "zorgle", "wumpit" and "blinkard" are invented insults.
    def toxic_text(k):
        own = text(k, 30).split()
        own[7], own[20] = ("zorgle", "wumpit", "blinkard")[k % 3], ("wumpit", "blinkard", "zorgle")[k % 3]
        return " ".join(own)

    rows = [(k, toxic_text(k) if k % 4 == 0 else text(k, 30), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame([*rows, (None, None, None), (900, None, 0), rows[0]], "doc_id bigint, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    tests = [toxic_text(1000), "the zor-gle of wummpit and paper", text(2000, 3000), "", None, "é" * 300,
             *(text(k, 400) + " " + insult for k, insult in enumerate(["zorgle", "Wumpit!", "b.linkard"], 50))]  # one insult each
    found = toxicity.score_texts(spark.createDataFrame(list(enumerate(tests)), "doc_id bigint, text string"), model)
    assert [r.score >= 0.7 for r in found.orderBy("doc_id").collect()] == [True, True, False, False, False, False, True, True, True]
    none = toxicity.fit(labelled, labelled.where("false"))
    assert none.scores(["anything"])[0] < 0.5


def test_string_kernel_matches_a_plain_one():
    def plain(one, other):
        def weights(string):
            own, found = f"_{string}_", {}
            for i, j, k in itertools.combinations(range(len(own)), 3):
                if k - i < toxicity.SPAN:
                    key = own[i] + own[j] + own[k]
                    found[key] = found.get(key, 0) + toxicity.DECAY ** (k - i + 1)
            return found, len(own)
        (a, _), (b, size) = weights(one), weights(other)
        landmark = sum(v * v for v in a.values()) ** 0.5
        norm = sum(w * w for *_, w in toxicity.subsequences(size)) ** 0.5
        value = sum(v * b.get(key, 0) for key, v in a.items()) / landmark / norm
        return min(value, 1) ** toxicity.POWER if value >= toxicity.LEAST else 0

    names, others = ["zorgle", "wumpit", "paper"], ["zorgle", "zorxgle", "wumpt", "paperx", "wumpitzo", "cloud"]
    found = toxicity.Landmarks(names).kernel(others)
    assert np.allclose(found, [[plain(a, b) for a in names] for b in others], atol=1e-5) and (found > 0).sum() >= 5


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 32))
    near = [base[k % 12] + draw.normal(size=32) * 0.1 for k in range(90)]
    rows = [v.astype(np.float32).tolist() for v in [*base, *near, base[0], base[0], 2 * base[1]]]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 0.0]]
    frame = spark.createDataFrame(list(enumerate([*rows, *odd])), "vec_id bigint, embedding array<float>")
    unit = np.array(rows) / np.linalg.norm(np.array(rows), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[[k, *np.flatnonzero(linked[k])]].min() for k in range(len(rows))])
    found = embeddings.near_duplicates(frame).orderBy("vec_id").collect()
    assert [tuple(r) for r in found[len(rows):]] == [(k, 0, k, True) for k in range(len(rows), len(rows) + len(odd))]
    links = np.array([r.n_links for r in found[:len(rows)]])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.9 * linked.sum()
    assert np.mean([r.component_id == g for r, g in zip(found, group)]) >= 0.9
    assert embeddings.near_duplicates(frame.where("false")).count() == 0


@pytest.mark.parametrize("size", [8, 64, 300])
@pytest.mark.parametrize("count", [2, 20_000, 1_000_000, 10_000_000])
def test_near_vectors_share_filters_in_tables_of_any_size(size, count):
    draw = np.random.default_rng(1)
    one, way = draw.normal(size=(2, 1000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    way -= (way * one).sum(axis=1, keepdims=True) * one
    two = 0.95 * one + (1 - 0.95 ** 2) ** 0.5 * way / np.linalg.norm(way, axis=1, keepdims=True)
    code = embeddings.cap(count, size, 0.95)
    pairs = list(zip(embeddings.filters_of(one, *code), embeddings.filters_of(two, *code)))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in pairs]) >= 0.97
    assert np.mean([len(a) for a, _ in pairs]) < 30


def test_embedding_blocks_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 7)
    draw = np.random.default_rng(6)
    rows = (np.ones(16) + draw.normal(size=(40, 16)) * 0.02).tolist()
    found = embeddings.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(39, 0)}


def test_mix_meets_every_target(docs, empty):
    rows = mixing.mix(docs).collect()
    sizes = {}
    for row in docs.collect():
        sizes[row.source] = sizes.get(row.source, 0) + len(re.findall(mixing.WORD, row.text or ""))
    taken, target = {}, {r.source: r.target for r in rows}
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        taken[row.source] = taken.get(row.source, 0) + row.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    names = sorted(s for s in sizes if s is not None) + [None]
    free = {target[s] / (3, 1, 2)[k % 3] for k, s in enumerate(names) if target[s] < 2 * sizes[s] - 1e-6}
    assert max(free) - min(free) < 1e-6
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_mixed_rows_meet_targets_where_ids_repeat_or_are_missing(spark):
    # Made-up texts: a third of the rows has no id, the others share each id among three sources.
    rows = [(None if k % 3 == 0 else k // 9, text(k, 20 + k % 50), "abc"[k // 3 % 3]) for k in range(900)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    target = {r.source: r.target for r in mixing.mix(frame).collect()}
    taken, copies = dict.fromkeys(target, 0), {}
    for row in mixing.mixed_documents(frame).collect():
        taken[row.source] += len(row.text.split())
        copies[row.text] = copies.get(row.text, 0) + 1
    assert all(abs(taken[s] - target[s]) <= 35 + 1 for s in target)  # half of the longest text
    for source in target:
        times = {copies.get(t, 0) for _, t, s in rows if s == source}
        assert max(times) - min(times) <= 1


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert {found[k] for k in range(1, 51)} == {0} and {found[k] for k in range(101, 140)} == {100} and found[300] == 200
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_groups_match_all_pairs(spark, docs, empty):
    def plain(value):
        found = re.findall(mixing.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
        shingles = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    long = text(9, 900).split()
    near = [" ".join([*long[:k], "changed", *long[k + 1:]]) for k in range(0, 900, 30)]
    frame = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").union(
        spark.createDataFrame([(1000 + k, t) for k, t in enumerate(near)], "doc_id bigint, text string"))
    rows = {r.doc_id: plain(r.text) for r in frame.collect()}
    group = {k: k for k in rows}
    for _ in rows:
        for a, b in itertools.combinations(rows, 2):
            if (rows[a] ^ rows[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a, b in itertools.combinations(rows, 2) if (rows[a] ^ rows[b]).bit_count() <= 2):
            break
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame).collect()}
    assert found == {k: (f"{rows[k]:016x}", group[k]) for k in rows}
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_fingerprint_links_when_many_share_a_segment(spark, distance):
    rng = np.random.default_rng(5)
    half = rng.integers(0, 1 << 32, 300, dtype=np.uint64)
    near = half[:100] ^ (np.uint64(1) << rng.integers(0, 32, 100, dtype=np.uint64))
    # Made-up fingerprints: 400 share their upper segment, some more are a bit or two from these.
    prints = np.concatenate([half, near, half[:50] ^ np.uint64(1 << 40), near[:50] ^ np.uint64(1 << 63),
                             rng.integers(0, 1 << 63, 100, dtype=np.uint64), np.array([0, 3, 1 << 63], np.uint64)])
    prints = np.unique(prints)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    signed = prints.astype(np.int64)
    group = signed.copy()
    for _ in range(len(group)):  # the smallest member spreads over its group
        group = np.where(close, group[None, :], np.iinfo(np.int64).max).min(axis=1)
    expected = {int(fp): int(g) for fp, g in zip(signed, group) if fp != g}
    frame = spark.createDataFrame([(int(fp),) for fp in signed], "fp bigint")
    for crowd in (0, 64):
        links = simhash.near_links(frame, distance, crowd)
        assert {r.node: r.component for r in components(links).collect()} == expected


def test_one_row_of_each_group_stays(spark, docs, empty):
    same, other = text(3, 131), text(77, 90)
    # Made-up repeats: an id with two texts, a repeated row, and rows without an id.
    rows = [(5, same, "a"), (3, same, "b"), (5, other, "c"), (5, other, "d"), (None, same, "e"),
            (None, text(78, 90), "f"), (None, text(78, 90), "f")]
    kept = simhash.distinct_documents(spark.createDataFrame(rows, "doc_id bigint, text string, fp string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, same), (5, other), (0, text(78, 90))])
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    left = simhash.distinct_documents(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == groups
    assert simhash.distinct_documents(empty).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    made = {"xx": "balo timu keva soru pani", "yy": "grunsk strelp vlaft krind plosh"}  # invented languages
    rows = [(k, " ".join(np.random.default_rng(k).permutation(made[lang].split() * 5)), lang)
            for k in range(60) for lang in made]
    ranked = language.profiles(spark.createDataFrame([*rows, (99, None, "xx"), (98, "text", None)],
                                                     "doc_id bigint, text string, lang string"))
    tests = [("Keva, soru: timu!", "xx"), ("vlaft-krind plosh", "yy"), (None, "und"), ("", "und"), ("123 !? 4", "und"), ("q" * 9000, None)]
    found = language.identify(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(tests)], "doc_id bigint, text string"), ranked)
    for row in found.collect():
        assert row.lang_pred == tests[row.doc_id][1] or tests[row.doc_id][1] is None
        assert 0 <= row.score <= 1
    assert language.profiles(empty) == {}
    assert language.Ranks({}).nearest("text") == ("und", 0.0)


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a.example/\r\nX: y", "é" * 40_000), (2, None, "<p>" + "q" * 2000), (3, "u", "<p>" + "q" * 2000),
             (4, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", "é" * 40_000), (9, "u", "z" * 70_000), (9, "u", "z" * 70_000)]
    folder = f"file://{tmp_path}/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3), folder,
                        segment=10_000, chunk=999)
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes,
              None if r.payload is None else bytes(r.payload))
             for r in warc.read_archives(spark, folder).collect()]
    expected = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        to = {2: 3, None: 1}.get(page_id)
        expected.append((page_id, "revisit" if to else "response", to, hashlib.sha1(body).hexdigest(), len(body),
                         None if to else body))
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_missing_segments_are_an_error(spark):
    part = [("<urn:page:1:x>", 1, "response", None, "x", 3, 1, None, b"ab"), ("<urn:page:1:x>", 1, "continuation", None, "", None, 3, 6, b"ef")]
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassembled(spark.createDataFrame(part, warc.RECORD)).collect()


def test_quality_measures_match_a_plain_count(docs, empty):
    found = {str((r.doc_id, r.n_words)): r for r in quality.judge(docs).collect()}
    for row in docs.collect():
        value = row.text or ""
        words = re.findall(mixing.WORD, value)
        lines = [line for line in value.split("\n") if re.search(mixing.WORD, line)]
        windows = list(zip(words, words[1:], words[2:]))
        inside = {k + n for k, w in enumerate(windows) if windows.count(w) > 1 for n in range(3)} if len(windows) < 1500 else None
        got = found[str((row.doc_id, len(words)))]
        assert (got.word_chars, got.n_symbols, got.n_dup_lines) == (
            sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value)), len(lines) - len(set(lines)))
        if inside is not None:
            assert got.n_repeat_words == len(inside)
            assert got.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert quality.judge(docs).where("kept").count() > 0
    assert quality.judge(empty).count() == 0


def test_running_text_is_kept_in_many_languages(spark):
    # Made-up paragraphs.
    texts = [
        "Wczoraj po południu poszliśmy z dziećmi do parku, który leży za rzeką. Pogoda była piękna, ale na ławkach nie było "
        "już miejsca. Starszy pan opowiadał nam o tym, jak kiedyś wyglądało to miasto i dlaczego most zbudowano tak późno. "
        "Potem wróciliśmy do domu, bo zaczął padać deszcz, a w kuchni czekała na nas gorąca zupa od babci.",
        "Вчера после обеда мы пошли с детьми в парк, который находится за рекой. Погода была прекрасная, но на скамейках не "
        "было свободных мест. Пожилой человек рассказал нам о том, как раньше выглядел этот город и почему мост построили так "
        "поздно. Потом мы вернулись домой, потому что начался дождь, а на кухне нас ждал горячий суп от бабушки.",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.kept for r in quality.judge(frame).collect()] == [True, True]


def test_filters_keep_whole_rows(docs, empty):
    order = lambda rows: sorted(map(str, rows))
    kept = {r.doc_id for r in quality.judge(docs).where("kept").collect()}
    good = quality.good_documents(docs)
    assert good.columns == docs.columns
    assert order(good.collect()) == order(r for r in docs.collect() if r.doc_id in kept)
    # A made-up model that knows one insult.
    model = toxicity.Model(toxicity.Landmarks(["lorem"]), np.array([2.0]), -1.0, np.array([5.0, 0.0]))
    low = {r.doc_id for r in toxicity.score_texts(docs, model).where("score < 0.7").collect()}
    civil = toxicity.civil_documents(docs, model, 0.7)
    assert 0 < len(low) < docs.count() - 1
    assert order(civil.collect()) == order(r for r in docs.collect() if r.doc_id in low)
    assert quality.good_documents(empty).count() == toxicity.civil_documents(empty, model, 0.7).count() == 0


def test_url_rules_decide_like_a_scan_of_the_list(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    hosts = ["EXAMPLE.net", "www.example.net", "badexample.net", "example.com", "a.b.example.com", "x.org", "org", "", "net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/en/1", "/en", "/de/x?y=/fr/", "?q=/en/", "#/", "/fr/a#b"]]
    urls += [None, "", "no scheme/en/", "://", "a://b://net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: r for r in url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect()}
    for k, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=(None, None, "allow"))
        assert tuple(found[k])[1:] == (host, path, best[0] and best[0] + best[1], best[2])
    assert url_rules.judge(pages, spark.createDataFrame([], "host string, path string, action string")).where("rule is null").count() == len(urls)


def test_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    built = url_rules.cascade(keys)
    assert all((f"k{n}" in built) == (n % 9 == 0) for n in range(3000))
