"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts, secrets included, are made up here for the tests.
"""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm import repeats, sharding
from clickloom.llm.fingerprints import document_fingerprints, likeness, with_next
from clickloom.llm.languages import identify, train
from clickloom.llm.mixing import mixture, rake, sample_to_targets, target_shares, train_topics
from clickloom.llm.near_duplicates import bands_for, similar_documents
from clickloom.llm.packing import pack_documents
from clickloom.llm.pages import main_text, page_texts
from clickloom.llm.quality import group_limits, keep_good_documents, quality_verdicts
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.secrets import find_secrets, mask_secrets
from clickloom.llm.sharding import shard_documents
from clickloom.llm.tokens import WordTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, counts string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def texts():
    rng = random.Random(5)
    base = [words(rng, rng.randint(60, 160)) for _ in range(40)]
    edited = []
    for text in base[:15]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "changed"
        edited.append(" ".join(changed))
    return [None, "", " \n\t", "one", "two words", *base, *base[:10], *edited, words(rng, 9000), "Ünïcode ✓ " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, len(t or ""), "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def grams(text):
    found = (text or "").split()
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_shards_are_whole_and_even(docs):
    rows = shard_documents(docs, shards=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts())))
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r["size"] == len((texts()[r.doc_id] or "").encode()) + 8 for r in rows)


def test_shards_cut_a_group_of_copies(spark):
    copies = spark.range(3000).selectExpr("id AS doc_id", "'the same text' AS text")
    sizes = Counter(r.shard for r in shard_documents(copies, shards=4).collect())
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 4


@pytest.mark.parametrize("slice_rows", [2_000_000, 9])
def test_shards_hold_the_whole_documents(spark, docs, tmp_path, monkeypatch, slice_rows):
    monkeypatch.setattr(sharding, "_SLICE_ROWS", slice_rows)
    path = str(tmp_path / "shards")
    placed = {(r.shard, r.slot): r.doc_id for r in shard_documents(docs, shards=3, path=path).collect()}
    stored = spark.read.parquet(path).select("shard", "slot", "document.*", F.input_file_name().alias("file")).toDF(
        "in_shard", "slot", *docs.columns, "file"
    )
    rows = stored.collect()
    assert sorted(r[2:-1] for r in rows) == sorted(tuple(r) for r in docs.collect())
    assert {(r.in_shard, r.slot): r.doc_id for r in rows} == placed and len(placed) == len(rows)
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.in_shard == shard) == list(range(sum(r.in_shard == shard for r in rows)))
    for file in {r.file for r in rows}:
        slots = [r.slot for r in rows if r.file == file]
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_near_duplicates_match_all_pairs(docs):
    sets = [grams(t) for t in texts()]
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    links, smallest = Counter(), list(range(len(sets)))
    for _ in range(3):
        for a, b in combinations(range(len(sets)), 2):
            if alike(sets[a], sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    for a, b in combinations(range(len(sets)), 2):
        if alike(sets[a], sets[b]):
            links[a] += 1
            links[b] += 1
    for row in similar_documents(docs).collect():
        assert (row.class_id, row.n_links) == (smallest[row.doc_id], links[row.doc_id])


def test_bands_reach_the_recall():
    bands, rows = bands_for(0.8, 0.998)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.998 and bands <= 20


def test_repeated_passages_match_brute_force(docs):
    data = [(t or "").encode() for t in texts()]
    starts = Counter(d[i : i + 60] for d in data for i in range(len(d) - 59))
    for row in remove_repeats(docs, length=60, with_text=True).collect():
        text = data[row.doc_id]
        gone = {j for i in range(len(text) - 59) if starts[text[i : i + 60]] > 1 for j in range(i, i + 60)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        assert bytes(row.kept) == kept and row.kept_sha256 == sha256(kept).hexdigest()
        assert row.n_removed == len(gone) and row.n_spans == sum(i - 1 not in gone for i in gone)


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = pack_documents(docs, TOKENIZER, length=256, with_ids=True).collect()
    for doc_id, text in enumerate(texts()):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        found = [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)]
        assert found == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        filled = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == filled
            filled += piece.length
        assert filled <= 256


@pytest.mark.parametrize("text", ["It's A TEST, isn't it?!", "naïve Ångström été.", "ΣΑΣ İx 12,5%", "a\x1cb\x85c d", "<|endoftext|> x"])
def test_remembered_words_encode_as_the_tokenizer_does(text):
    with open(TOKENIZER, encoding="utf-8") as file:
        fast = WordTokenizer(file.read())
    expected = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    for _ in range(2):
        ids = fast.encode(text)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == expected


def test_fingerprints_estimate_likeness(spark, docs):
    prints = with_next(document_fingerprints(docs), "doc_id", ["text", "hashes", "fingerprint"])
    from pyspark.sql import functions as F

    rows = prints.select("*", likeness(F.col("hashes"), F.col("next.hashes")).alias("near")).collect()
    last = len(texts()) - 1
    by_text = {}
    for row in rows:
        following = texts()[row.doc_id - 1 if row.doc_id else last] or ""
        assert row.next.text == following
        assert by_text.setdefault(row.text, row.fingerprint) == row.fingerprint
        a, b = grams(row.text), grams(following)
        assert abs(row.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.25


def test_quality_counts_and_verdicts(docs):
    rows = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert rows[5].n_words == len(texts()[5].split()) and rows[5].kept
    assert rows[len(texts()) - 1].base_failed  # the same words over and over
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}


def test_secrets_are_found_and_masked(spark):
    rng = random.Random(1)
    made_up = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    found = [f"{words(rng, 30)} token = \"{made_up()}\" {words(rng, 5)}" for _ in range(30)]
    harmless = [f"{words(rng, 30)} {rng.randrange(10**15, 10**16)} {words(rng, 5)}" for _ in range(30)]
    rows = [(i, t, "en", "s", len(t or ""), "", "") for i, t in enumerate([*found, *harmless, None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    hits = find_secrets(docs).collect()
    assert {h.doc_id for h in hits} == set(range(30))
    for hit in hits:
        value = rows[hit.doc_id][1][hit.start : hit.start + hit.length]
        assert sha256(value.encode()).hexdigest() == hit.value_sha256 and len(value) == 32
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert all("[SECRET]" in masked[i].text and masked[i].n_chars == len(masked[i].text) for i in range(30))
    assert all(masked[i].text == rows[i][1] for i in range(30, 62))


def test_secrets_in_addresses_quotes_long_tokens_and_repeated_rows(spark):
    rng = random.Random(8)
    made_up = lambda: "".join(rng.choices("0123456789abcdefXYZ", k=14))
    rows = []
    for i in range(120):
        value = [made_up(), f"{made_up()[:5]} {made_up()} {made_up()[:4]}", "k" * 70 + made_up() + made_up()][i % 3]
        text = [f"see postgres://admin:{value}@host/db", f'password = "{value}" in it', f"token={value} ends"][i % 3]
        rows.append((i, f"{words(rng, 20)} {text}", value))
    harmless = [(200 + i, f"{words(rng, 20)} {rng.randrange(10**15, 10**16)} more", "") for i in range(60)]
    table = spark.createDataFrame([*rows, *harmless, *rows[:3]], "doc_id long, text string, value string").selectExpr("*", "'s' AS source")
    hits = find_secrets(table).collect()
    texts_ = {i: (text, value) for i, text, value in rows}
    assert all(texts_[h.doc_id][0][h.start : h.start + h.length] == texts_[h.doc_id][1] for h in hits)
    found = Counter(h.doc_id for h in hits)
    assert all(found[i] == 2 for i in (0, 1)) and sum(i % 3 < 2 for i in found) == 80


def test_mixture_moves_shares_towards_targets(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 50), "en" if i % 4 else "fr", "big" if i % 5 else "small", 0, "", "") for i in range(800)]
    mixed = mixture(spark.createDataFrame(rows, SCHEMA)).collect()
    share = lambda pick: sum(r.tokens for r in mixed if pick(r) and r.source == "small") / sum(r.tokens for r in mixed if pick(r))
    assert share(lambda r: r.sampled) > share(lambda r: True)
    assert abs(sum(r.sampled for r in mixed) / 800 - 0.6) < 0.08


def test_mixture_shrinks_a_source_of_a_third_and_meets_given_shares(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 50), "en", "hot" if i % 3 == 0 else f"s{i % 19}", 0, "", "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)

    def weighted(source, **options):
        mixed = mixture(docs, **options).collect()
        assert abs(sum(r.weight * r.tokens for r in mixed) / sum(r.tokens for r in mixed) - 1) < 0.01
        return sum(r.weight * r.tokens for r in mixed if r.source == source) / sum(r.weight * r.tokens for r in mixed)

    assert 0.18 < weighted("hot") < 0.23
    assert abs(weighted("hot", targets={"source": {"hot": 0.1}}) - 0.1) < 0.01
    assert abs(weighted("s1", targets={"source": {"s1": 0.05, "hot": 0.3}}) - 0.05) < 0.01


def test_raking_reports_targets_out_of_reach(spark):
    rows = [(source, "en", "en/0", tokens) for source, tokens in (("rare", 100.0), ("a", 400.0), ("b", 500.0))]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")

    def gaps(rare):
        return {r.source: r.target_gap for r in rake(target_shares(cells, {"source": {"rare": rare}}), 1 / 0.6).collect()}

    assert max(gaps(0.15).values()) < 0.002
    # A tenth of the tokens, each drawn at most once, makes up a sixth of a sample of 60 %.
    assert gaps(0.5)["rare"] == pytest.approx(0.5 - 1 / 6, abs=0.002)


def _plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
    )


def test_quality_counts_equal_plain_ones(spark):
    rng = random.Random(9)
    pieces = ["a", "b", "é#", "<x>", "\u00a0", "\x1c", "漢字", " ", "  ", "\t", "\n", "\n", "\r", "\x0b", "|"]
    made = [None, "", "\n\n", "a a a a", *["".join(rng.choices(pieces, k=rng.randrange(1, 120))) for _ in range(150)]]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(made)], "doc_id long, text string, lang string, source string")
    for r in quality_verdicts(docs.union(docs.limit(3))).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain_counts(made[r.doc_id])


def test_one_more_text_hardly_moves_quality_limits(spark):
    rng = random.Random(10)
    counts = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_lines:long,n_repeat_words:long>"
    of = lambda source, symbols: ("en", source, (100, 500 + rng.randrange(50), symbols, 0, 10, 0))
    rows = [of("prose", rng.randrange(3)) for _ in range(900)] + [of("code", 10 + rng.randrange(9)) for _ in range(199)]

    def highest(rows):
        limits = group_limits(spark.createDataFrame(rows, f"lang string, source string, counts {counts}"))
        return {r.source: r.limits.symbols_high for r in limits.collect()}

    before, after = highest(rows), highest([*rows, of("code", 12), of("code", 12)])
    assert all(abs(before[source] - after[source]) < 0.01 for source in before)


def test_runs_around_a_common_head_do_not_meet_in_one_task(spark, monkeypatch):
    rng = random.Random(7)
    notice = words(rng, 30)
    data = [f"{words(rng, 10)} {notice} {words(rng, 10)}".encode() for _ in range(40)]
    docs = spark.createDataFrame([(i, d.decode()) for i, d in enumerate(data)], "doc_id long, text string")
    met = []

    def watched(texts, edges, length):
        met.extend(r["count"] for r in edges.groupBy("head").count().collect())
        return compare(texts, edges, length)

    compare = repeats._repeated_passages
    monkeypatch.setattr(repeats, "_repeated_passages", watched)
    monkeypatch.setattr(repeats, "_RUNS_PER_TASK", 5)
    starts = Counter(d[i : i + 60] for d in data for i in range(len(d) - 59))
    for row in remove_repeats(docs, length=60, with_text=True).collect():
        text = data[row.doc_id]
        gone = {j for i in range(len(text) - 59) if starts[text[i : i + 60]] > 1 for j in range(i, i + 60)}
        assert gone and bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
    assert max(met, default=0) <= 5


def test_a_wrapper_named_after_its_sidebar_keeps_its_article():
    long = "A sentence of the article. " * 20
    side = "<div class=sidebar><p>Side</p></div>"
    assert main_text(f"<body><nav>Menu</nav><div class='layout with-sidebar'><article><p>Short.</p></article>{side}</div></body>") == "Short."
    assert main_text(f"<div class='post no-comments'><p>{long}</p>{side}</div><footer>(c)</footer>") == long.strip()


@pytest.mark.parametrize("holder", ["div", "main", "body"])
def test_short_paragraphs_beside_adverts_stay(holder):
    long = "A sentence of the article. " * 40
    page = f"<{holder}><p>Opening.</p><div class=ad>Buy</div><p>{long}</p><form>Name</form><p>Closing.</p></{holder}>"
    assert main_text(page) == f"Opening.\n{long.strip()}\nClosing."


def test_a_source_full_of_junk_does_not_set_its_own_limits(spark):
    rng = random.Random(6)
    rows, junk = [], set()
    for i in range(2000):
        text, source = words(rng, 60), i % 5
        if source < 2 and rng.random() < (0.3, 0.5)[source]:
            text = " | ".join(text.split())  # made-up table rows
            junk.add(i)
        rows.append((i, text, "en", f"s{source}", len(text), "", ""))
    kept = {r.doc_id for r in keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept & junk and len(kept) >= 0.98 * (2000 - len(junk))


def test_whole_values_are_masked(spark):
    # Passwords made up for the test.
    values = ["Xy7Qa81k:kk99Zq", "a8F=3kL9=x2Q", "p4,T7;w<9>Zk2", "R7t2Yp9q1L:"]
    lines = [f'password={v} end' for v in values] + [f'db1_production_password: "{v}" end' for v in values]
    harmless = [f"number {10**15 + i} end" for i in range(8)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "", "") for i, t in enumerate([*lines, *harmless])], SCHEMA)
    texts_ = [r.text for r in mask_secrets(docs).orderBy("doc_id").collect()]
    assert texts_ == ["password=[SECRET] end"] * 4 + ['db1_production_password: "[SECRET]" end'] * 4 + harmless


def test_texts_without_certain_secrets_stay_as_they_are(spark):
    rows = [(i, f"order {10**15 + i} of customer_number_{i}_north", "en", "s", 0, "", "") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.text for r in mask_secrets(docs).orderBy("doc_id").collect()] == [r[1] for r in rows]


def test_topics_are_learned_from_all_texts(spark):
    rows = [(i, None if i % 2 else f"w{i} w{i % 7} w{i % 11}", "en", "s", 0, "", "") for i in range(12000)]
    assert sum(train_topics(spark.createDataFrame(rows, SCHEMA)).stages[-1].summary.clusterSizes) == 6000


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    letters = {"en": "thersouan", "de": "schüerdni", "fr": "éèauxleqi", "es": "ñóadoscir"}
    rows = [(words(rng, 40, letters[lang]), lang) for lang in letters for _ in range(60)]
    rng.shuffle(rows)
    model = train(spark.createDataFrame([*rows[:160], (None, "en"), ("abc", None)], "text string, lang string"))
    found = identify(spark.createDataFrame([*rows[160:], ("123", "x"), (None, "x")], "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found[:-2]) >= 0.95 * len(found[:-2])
    assert [r.lang_pred for r in found[-2:]] == ["und", "und"] and all(0 <= r.score <= 1 for r in found)


def test_main_text_of_a_page(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><ul><li>Menu</li></ul></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head&amp;line</h1><p>First  <b>bold</b> text<br>goes on.</p>"
        "<div class=ad>Buy</div><p>Last.</p></article><div id='comments'><p>Nice!</p></div><form><p>Name</p></form><footer>(c)</footer></body>"
    )
    assert main_text(page) == "Head&line\nFirst bold text goes on.\nLast."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<p>"), (4, "u", "plain < text")], "page_id long, url string, html string")
    assert [r.n_chars for r in page_texts(rows).orderBy("page_id").collect()] == [len(main_text(page)), 0, 0, 12]


@pytest.mark.parametrize(
    "operator",
    [shard_documents, similar_documents, remove_repeats, lambda d: pack_documents(d, TOKENIZER), quality_verdicts,
     keep_good_documents, find_secrets, mask_secrets, mixture, sample_to_targets, document_fingerprints],
)
def test_empty_tables_give_no_rows(nothing, operator):
    assert operator(nothing).collect() == []
