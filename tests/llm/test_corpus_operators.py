"""Corpus operators against brute-force versions on small tables, odd rows included.

All texts here are made up for the tests.
"""

import html
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import components, exact_dedup, html_text, line_frequency, mixing, near_dedup, packing, passages, quality, sharding, token_counts
from marketlens.session import written

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
RANKS = str(Path(os.environ["TOKENIZER_DIR"]) / packing.RANK_FILE)


def sentence(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    base = [sentence(rnd, n) for n in (3, 30, 80, 200, 400, 1500)]
    edited = []
    for share in (0.005, 0.01, 0.02, 0.1):
        words = base[4].split()
        edited.append(" ".join("changed" if rnd.random() < share else w for w in words))
    texts = [*base, *edited, base[1], base[1].upper(), "É" + base[1], "é" + base[1], "", None, " \n\t ", base[0], "x" * 30000]
    out = [(i, t, "en", rnd.choice(["s1", "s1", "s2", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*out, (None, base[2], None, None, None), (3, base[3], "en", "s1", 1), (3, base[3], "en", "s1", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(spark, docs, rows, nothing):
    groups = defaultdict(list)
    for r in rows:
        groups[fold(r[1])].append(r[0])
    got = exact_dedup.mark_copies(docs.withColumn("kept", F.lit("old"))).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = groups[fold(r.text)]
        assert r.keep_id == max((i for i in ids if i is not None), default=None) and r.group_size == len(ids)
    assert Counter(fold(r.text) for r in got if r.kept) == Counter(groups.keys())
    assert exact_dedup.drop_copies(nothing).columns == nothing.columns and not exact_dedup.drop_copies(nothing).count()


def test_a_text_with_very_many_copies_is_cut_into_chunks(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("same").alias("text"))
    assert len(exact_dedup._heavy_contents(many, "doc_id", "text", 8)) == 1
    got = exact_dedup.mark_copies(many).filter("text = 'same'").select("keep_id", "group_size", "kept").collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(2999, 2000)} and sum(r.kept for r in got) == 1


def test_near_copies_equal_all_pairs(docs, rows, nothing):
    def shingles(text):
        words = fold(text).encode().split()
        size = min(5, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    reach = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    got = near_dedup.near_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == reach.get(r.doc_id) and r.kept == (r.doc_id == r.component_id)
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])
    assert not near_dedup.near_copies(nothing).count()


def test_near_copies_from_a_lower_limit(spark):
    # 200 and 206 shingles, 183 of them shared: a similarity of 0.82.
    words = [f"w{i}" for i in range(204)]
    texts = [" ".join(words), " ".join([*words[:187], *(f"v{i}" for i in range(23))])]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert near_dedup.near_copies(table).filter("kept").count() == 2
    assert near_dedup.near_copies(table, link_percent=80).filter("kept").count() == 1
    assert corpus_pipeline.keep_dissimilar(spark, table, "").count() == 1


def test_near_copies_send_no_table_to_all_tasks(docs, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, name)

    monkeypatch.setattr(near_dedup, "written", noted)
    monkeypatch.setattr(components, "written", noted)
    noted(near_dedup.near_copies(docs), "near_copies")
    assert sum("SortMergeJoin" in plan for plan in plans) > 3
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_shards_are_even_and_whole(docs, rows, nothing):
    got = sharding.shard(docs, 8).collect()
    assert Counter(r[:5] for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert not sharding.shard(nothing).count()


def test_matrix_rows_have_the_given_margins():
    sources, targets = np.array([5, 0, 17, 8]), sharding.even_sizes(30, 7)
    matrix = np.array([sharding.matrix_row(sources, targets, b, 1) for b in range(4)])
    assert (matrix.sum(axis=1) == sources).all() and (matrix.sum(axis=0) == targets).all() and matrix.min() >= 0


def test_draws_are_as_likely_as_drawing_row_by_row():
    rng = np.random.default_rng(5)
    left, rounds = np.array([3, 0, 2]), 20000
    found = Counter(int(sharding._draw(rng, left, 2)[0]) for _ in range(rounds))
    # Of the ten pairs of five rows, one has no row of the first three, six have one and three have two.
    assert [round(found[n] / rounds, 1) for n in range(3)] == [0.1, 0.6, 0.3]


def test_draws_from_billions_of_rows_are_random_too():
    left, take = np.array([2_000_000_000, 2_000_000_000]), 2_000_000_000
    drawn = np.array([sharding._draw(np.random.default_rng(seed), left, take) for seed in range(200)])
    assert (drawn.sum(axis=1) == take).all()
    # The hypergeometric distribution's own deviation is 15811.
    assert 12_000 < drawn[:, 0].std() < 20_000


def test_packing_is_a_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    marked = ["see <|endoftext|> here", "<|endoftext|><|endoftext|>  x \n<|endoftext|>", "<|endoftext|", "a  <|endoftext|>" * 900]
    rows = [*rows, *((100 + i, t, "en", "s1", len(t)) for i, t in enumerate(marked))]
    docs = docs.sparkSession.createDataFrame(rows, DOCS).repartition(5)
    got = packing.pack(docs, RANKS).collect()
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    assert sum(r.length for r in got) == sum(len(ids[r[0]]) for r in rows)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id])
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert not packing.pack(nothing, RANKS).count()


def test_very_long_runs_of_white_space_have_the_same_tokens():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    tokens = packing.ByteTokens(RANKS)
    for text in ("a" + " " * 700_000 + "b", "\n" * 700_001 + "7", "\t" * 700_000, " " * packing.LONG_RUN + "c", "x\x1c" + "\u3000\n" * 90_000 + "\x1cy  z"):
        assert tokens.ids(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packer_takes_the_level_with_the_least_sum_of_squares():
    rnd, packer = random.Random(2), packing.Packer(16)
    for _ in range(300):
        size = rnd.randint(1, 15)
        before = packer.count.copy()

        def total(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return (after**2).sum()

        level = packer.level_for(size)
        assert total(level) == min(total(h) for h in range(17 - size) if not h or before[h])
        packer.add((0, 0, np.zeros(size), size), size)


def test_mixture_stays_within_a_block_of_its_shares(docs, rows, nothing):
    for weights in ({"a": 5, "b": 3, "c": 1, "d": 0.01}, {"a": 1}, {c: i + 1 for i, c in enumerate("abcdefghijk")}):
        blocks = mixing.quotas(weights, 100)
        slots = mixing.slots_of_period(blocks)
        period = sum(blocks.values())
        assert sorted(sum(slots.values(), [])) == list(range(period))
        for source, taken in slots.items():
            for t in range(period + 1):
                assert abs(sum(s < t for s in taken) - t * blocks[source] / period) < 1
    got = mixing.mix(docs, block_docs=2).collect()
    assert Counter(r[:5] for r in got) == Counter(rows)
    assert len({r.mix_position for r in got}) == len(rows)
    assert not mixing.mix(nothing).count()


def test_sequences_follow_the_mixture_whatever_the_order_of_files(spark, scratch):
    # Every text fills a window and leaves a rest.
    rows = [(i, "a b " * (550 + 7 * i), "en", "small" if i % 10 == 0 else "large", 0) for i in range(80)]
    mixed = corpus_pipeline.interleave(spark, spark.createDataFrame(rows, DOCS), "")
    mixed.repartition(6, "doc_id").write.parquet(f"{scratch}/mixed")
    stored = spark.read.parquet(f"{scratch}/mixed")
    position = {r.doc_id: r.mix_position for r in stored.collect()}
    packed = corpus_pipeline.pack(spark, stored, "").filter("start = 0").orderBy("sequence_id").collect()
    assert len(packed) == 80 and [position[r.doc_id] for r in packed] == sorted(position.values())


def test_surface_counts_and_boilerplate(spark, nothing):
    rnd = random.Random(9)
    for _ in range(40):
        words = [rnd.choice(["a", "b", "c"]).encode() for _ in range(rnd.randint(0, 60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        many = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(8)}
        assert line_frequency.repeated_words(words) == len(covered)
    footer = "all rights reserved by the owners of this site who may change these terms at any time"
    texts = [f"{sentence(rnd, 40)}\n{footer}" for _ in range(15)] + [f"{footer}\n{sentence(rnd, 4)}", None, "", "é # |\né # |"]
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in line_frequency.judge_lines(table).collect()}
    assert len(got) == len(texts)
    assert all(got[i].kept and got[i].lost_words == 17 for i in range(15))
    assert not got[15].kept and not got[15].base_failed
    assert got[16][1:6] == (0, 0, 0, 0, 0) and got[16].base_failed
    assert got[18][1:6] == (6, 6, 4, 1, 0)
    assert not line_frequency.judge_lines(nothing).count()
    cleaned = {r.doc_id: r.text for r in line_frequency.drop_boilerplate(table).collect()}
    assert cleaned == {i: texts[i].split("\n")[0] for i in range(15)}
    assert line_frequency.drop_boilerplate(nothing).columns == nothing.columns
    # The same lines in a source that has many other documents.
    others = [(100 + i, sentence(rnd, 30), "en", "s", 0) for i in range(400)]
    large = table.unionByName(spark.createDataFrame(others, DOCS))
    assert {r for r in line_frequency.judge_lines(large).collect() if (r.doc_id or 0) < 100} == set(got.values())
    assert {r.doc_id: r.text for r in line_frequency.drop_boilerplate(large).collect() if r.doc_id < 100} == cleaned


def test_quality_separates_held_out_labels(spark, data_dir, nothing):
    folder = str(data_dir / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality.quality_job(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert all((zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    model = quality.fit(nothing, labels)
    assert [r.score for r in quality.score_quality(empty, model).collect()] == [0, 0]


def test_helpers_keep_columns_named_like_their_own(spark):
    rnd = random.Random(3)
    names = ["kept", "score", "group_size", "keep_id", "text_sha256", "phases", "first_doc", "__block", "row", "family", "component", "id"]
    rows = [(i, sentence(rnd, 40) if i % 3 else "same text", "s", *(f"{n}{i}" for n in names)) for i in range(30)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names]).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(30)], "doc_id long, quality int")
    own = {r[0]: r for r in rows}
    helpers = (
        exact_dedup.drop_copies,
        near_dedup.drop_near_copies,
        line_frequency.drop_boilerplate,
        lambda d: quality.drop_poor(d, labels),
        lambda d: mixing.mix(d.drop("__block")),
    )
    for helper in helpers:
        got = helper(table)
        columns = [c for c in table.columns if c in got.columns]
        found = got.select(*columns).collect()
        assert found and all(tuple(r) == tuple(own[r.doc_id][table.columns.index(c)] for c in columns) for r in found)


def test_near_copies_are_no_boilerplate(spark):
    rnd = random.Random(12)
    lines = [sentence(rnd, 9) for _ in range(12)]
    copies = ["\n".join([*lines[:i], sentence(rnd, 9), *lines[i + 1 :]]) for i in range(12)]
    footer = "\n".join(sentence(rnd, 30) for _ in range(2))
    marked = ["\n".join([*(sentence(rnd, 9) for _ in range(5)), footer]) for _ in range(15)] + [f"{sentence(rnd, 8)}\n{footer}"]
    for others in (0, 3000):
        texts = [*copies, *marked, *("\n".join(sentence(rnd, 12) for _ in range(3)) for _ in range(others))]
        docs = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], "doc_id long, text string, source string")
        judged = line_frequency.judge_lines(docs).collect()
        assert {r.doc_id: r.lost_words for r in judged if r.lost_words} == {i: 60 for i in range(12, 28)}
        assert [r.doc_id for r in judged if not r.kept] == [27]


def text_of(html):
    page = html_text.read_page(html.encode())
    return html_text.joined_text(page)


def test_page_text(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Top</header><nav><ul><li>Home</ul></nav>"
        "<article><h1>Caf&eacute; &amp; bar</h1><p>One <b>two</b>\n three<br>four<div class='ad'>Buy</div><p>five"
        "<section id=comments><p>Nice!</section></article><footer>&copy; x</footer><script>var a='<p>no</p>'</script></body></html>"
    )
    assert text_of(page) == "Café & bar One two three four five"
    assert text_of("<p>cut off &am") == "cut off &am"
    rnd = random.Random(1)
    bodies = [sentence(rnd, 12) for _ in range(15)]
    pages = [(i, "http://H.example/x", f"<div><p>Read our daily letter</p>every morning</div><p>{html.escape(b)}</p>") for i, b in enumerate(bodies)]
    table = spark.createDataFrame([*pages, (None, None, None), (99, "http://h.example", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(table).collect()}
    assert got == {**dict(enumerate(bodies)), None: "", 99: ""}
    assert not html_text.main_text(table.limit(0)).count()


def test_wrappers_of_the_page_are_no_furniture():
    body = "<h1>Bread</h1><p>Flour, water, salt and time are all it takes.</p>"
    wanted = "Bread Flour, water, salt and time are all it takes."
    for tag, names in (
        ("div", 'class="content has-sidebar"'),
        ("main", 'class="no-sidebar"'),
        ("div", 'id="page" class="ad-free"'),
        ("div", 'class="layout banner"'),
        ("form", 'action="page.aspx"'),
    ):
        for inner in (body, f"<article>{body}</article>"):
            page = f"<div class='site-nav'>Home News</div><{tag} {names}>{inner}<div class='sidebar-left'>Latest</div></{tag}><form>Search</form>"
            assert text_of(f"<html><body>{page}</body></html>") == wanted
    long = "<p>I disagree with all of it.</p>" * 9
    assert text_of(f"<form><main>{body}</main></form><div id='comments' class='comments-area'>{long}</div>") == wanted
    assert text_of(f"{body}<div id='comments' class='comments-area'>{long}</div><div class='cookie-notice'>{long}</div>") == wanted


def test_articles_of_page_builders_are_kept():
    parts = [f"Paragraph {i} tells how bread is made at home." for i in range(6)]
    built = "".join(f"<div class='elementor-widget elementor-widget-text'><p>{part}</p></div>" for part in parts)
    assert text_of(f"<nav>Home</nav>{built}<div class='sidebar'>Latest</div>") == " ".join(parts)
    assert text_of(f"<div class='widget'>{''.join(f'<p>{part}</p>' for part in parts)}</div>") == " ".join(parts)
    teaser = "<article>Read next: cakes</article>"
    assert text_of(f"<div>{''.join(f'<p>{part}</p>' for part in parts)}</div>{teaser}") == f"{' '.join(parts)} Read next: cakes"


def test_subtrees_are_counted_by_host_menus_included(spark):
    rnd = random.Random(8)
    bars = ["<div class='bar'><ul><li>Home</li><li>Bread</li></ul></div>", "<nav><p>Home</p></nav>", "<div>Our shop opens at nine</div>"]
    rows = []
    for i in range(60):
        host = rnd.choice(("a", "b", "small" if i < 12 else "a"))
        body = "".join(bar for bar in bars if rnd.random() < 0.7) + f"<p>{sentence(rnd, 9)}</p>"
        rows.append((i, f"https://{host}.example/{i}", body))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    counts, sizes = Counter(), Counter()
    for _, url, body in rows:
        sizes[url.split("/")[2]] += 1
        counts.update({(url.split("/")[2], subtree) for subtree, *_ in html_text.read_page(body.encode()).subtrees})
    expected = {key for key, n in counts.items() if n >= 10 and n >= sizes[key[0]] / 2}
    parsed = html_text.parse_pages(pages, "html").withColumn("__host", html_text.host_of("url"))
    got = {(r["__host"], subtree) for r in html_text.site_templates(parsed).collect() for subtree in r.template}
    assert got == expected and expected
    texts = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert all("Our shop" not in texts[i] for i, url, _ in rows if "//small" not in url)
    assert any("Our shop" in text_of(body) for *_, body in rows)


def test_token_counts_equal_greedy_matching(docs, rows, nothing):
    vocabulary = [b"a", b"b", b"c", b" ", b"ab", b"abc", b"abcab", b"bca", b"cc", b" ab", b" abcc"]
    automaton = token_counts.LongestMatch(vocabulary)
    rnd = random.Random(3)
    for _ in range(500):
        word = b" " + bytes(rnd.choices(b"abc", k=rnd.randint(0, 14)))
        rest, tokens = word, 0
        while rest:
            rest, tokens = rest[max(len(v) for v in vocabulary if rest.startswith(v)) :], tokens + 1
        assert automaton.count(word) == tokens
    got = token_counts.count_tokens(docs, RANKS).collect()
    assert len(got) == len(rows) and sum(r.n_words for r in got) == sum(len((r[1] or "").encode().split()) for r in rows)
    assert not token_counts.count_tokens(nothing, RANKS).count()


def test_repeated_passages_are_found_and_others_left_alone(spark, nothing):
    rnd = random.Random(6)
    shared = sentence(rnd, 70).split()
    fuzzy = [w if i % 25 else "other" for i, w in enumerate(shared)]
    texts = [
        " ".join([sentence(rnd, 90), *shared, sentence(rnd, 60)]),
        " ".join([sentence(rnd, 20), *shared]),
        " ".join([*fuzzy, sentence(rnd, 40)]),
        sentence(rnd, 300),
        " ".join([sentence(rnd, 60), *shared[:30], sentence(rnd, 60)]),
        None,
        "",
    ]
    table = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in passages.repeated_passages(table).collect()}
    assert set(got) == {0, 1, 2}
    assert (got[0].start_word, got[0].n_words, got[0].n_matches) == (90, 70, 3)
    assert (got[1].start_word, got[1].n_words) == (20, 70) and got[2].start_word <= 1 and got[2].n_words >= 65
    assert not passages.repeated_passages(nothing).count()


def test_passages_with_other_text_between_them_are_found_apart(spark):
    rnd = random.Random(7)
    two, six = [sentence(rnd, 60) for _ in range(2)], [sentence(rnd, 120) for _ in range(6)]
    texts = [" ".join(f"{p} {sentence(rnd, 60)}" for p in two) for _ in range(2)]
    texts += [" ".join(f"{p} {sentence(rnd, gap)}" for p in six) for gap in (50, 44)]
    got = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    found = {i: sorted((r.start_word, r.n_words) for r in got if r.doc_id == i) for i in range(4)}
    wanted = {0: (2, 60, 60), 1: (2, 60, 60), 2: (6, 120, 50), 3: (6, 120, 44)}
    for i, (count, words, gap) in wanted.items():
        assert len(found[i]) == count
        # A word beside a passage may be equal by chance.
        assert all(abs(s - k * (words + gap)) <= 2 and abs(n - words) <= 4 for k, (s, n) in enumerate(found[i]))


def test_passages_with_a_fifth_of_their_words_changed_are_found(spark):
    rnd, texts = random.Random(8), []
    for _ in range(300):
        words = sentence(rnd, 50).split()
        changed = set(rnd.sample(range(50), 10))
        for copy in (words, [f"other{rnd.random()}" if i in changed else w for i, w in enumerate(words)]):
            texts.append(" ".join([sentence(rnd, 60), *copy, sentence(rnd, 60)]))
    got = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert sum({i, i + 1} <= got for i in range(0, 600, 2)) >= 0.97 * 300


def test_a_passage_is_found_wherever_the_first_document_repeats_it(spark):
    rnd = random.Random(10)
    shared = sentence(rnd, 80)
    texts = [" ".join([shared, sentence(rnd, 150), shared, sentence(rnd, 90), shared]), f"{sentence(rnd, 20)} {shared}"]
    got = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.other_id, round(r.start_word, -1), round(r.n_words, -1)) for r in got)
    assert found == [(0, 1, 0, 80), (0, 1, 230, 80), (0, 1, 400, 80), (1, 0, 20, 80)]


def test_seeds_are_moved_without_being_written(spark, monkeypatch):
    rnd, rows = random.Random(11), {}
    texts = [sentence(rnd, 400) for _ in range(40)]

    def counted(df, name, write=passages.written):
        out = write(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(passages, "written", counted)
    assert not passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).count()
    assert sum(rows.values()) < 40 * 400 / 10


def test_a_text_that_many_share_is_cut_in_batches_of_bounded_size(monkeypatch):
    monkeypatch.setattr(passages, "CUT_WORDS", 1000)
    cuts = [{"chain": n, "side": 1, "places": [100, 150]} for n in range(50)]
    kind = pa.list_(pa.struct([("chain", pa.int64()), ("side", pa.int32()), ("places", pa.list_(pa.int32()))]))
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([sentence(random.Random(12), 300)]), pa.array([cuts], kind)], ["id", "text", "cuts"])
    out = list(passages._cut(iter([batch])))
    assert sum(b.num_rows for b in out) == 50 and max(len(b.column("words").flatten()) for b in out) <= 1200
    assert {(tuple(p), s) for b in out for p, s in zip(b.column("places").to_pylist(), b.column("start").to_pylist())} == {((64, 114), 36)}
