"""Quality rules, secrets and licenses against plain Python, and main text on small pages."""

import itertools
import random
import re
import string
import textwrap
import time
from collections import defaultdict

from pyspark.sql import functions as F

from billtrail.llm import licenses, main_text, quality_rules, secrets

SCHEMA = "doc_id long, text string, n_chars long, n_words string"
LONG = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
# Made-up texts and credentials.
TEXTS = [None, "", " \n\t ", "one", LONG, f"{LONG}\n{LONG}\n{LONG} end", "a b " * 4000, "$$$ %%% " * 30,
         "\n".join([LONG, "", LONG.upper(), " ", LONG]), " ".join(f"w{i}" for i in range(5000)),
         "secret=token:abcdefgh", "é😀 password = 'ab.cdefg' TOKEN:xxxxxx apikey=12345 api_key:\"ABCDEF\"",
         "AKIA" + "A" * 16 + "AKIA" + "B" * 17, "f" * 24 + " " + "a" * 23, "password=password=abcdef",
         "Released under the MIT License.\nApache License, Version 2.0 and cc-by-nc", "under the MIT\nlicense",
         "This work is licensed under the GNU General Public License, version 3", "mit der license under"]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, text, len(text or ""), "x") for i, text in enumerate(texts)], SCHEMA)


def test_quality_measures(spark):
    found = quality_rules.measured_documents(documents(spark)).collect()
    for row in found:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        covered = {i + k for same in places.values() if len(same) > 1 for i in same for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(covered)), text[:50]
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = quality_rules.keep_good(documents(spark))
    assert kept.columns == documents(spark).columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.kept} == {9}
    assert quality_rules.measured_documents(documents(spark).limit(0)).count() == 0


def test_any_order_of_rules_gives_the_same_verdict(spark):
    measures = quality_rules.measures_of(F.col("text"))
    orders = [list(quality_rules.RULES), list(quality_rules.RULES)[::-1]]
    verdicts = documents(spark).select(*[quality_rules.rejected_by(measures, order).isNull().alias(str(i))
                                         for i, order in enumerate(orders)]).collect()
    assert all(a == b for a, b in verdicts)


def spans_by_hand(text):
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word) for word in
                    ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{secrets.KINDS[kind]}:{low}:{high}" for low, kind, high in sorted(spans)]


def test_secret_patterns(spark):
    for row in secrets.secret_places(documents(spark)).collect():
        found = [span for span in row.spans.split(",") if span and not span.startswith("random")]
        assert found == spans_by_hand(TEXTS[row.doc_id] or "")
    masked = {r.doc_id: r for r in secrets.without_secrets(documents(spark)).collect()}
    assert masked[14].text == "[secret]" and masked[14].n_chars == 8 and masked[0].text is None
    assert masked[11].text == "é😀 [secret]' [secret] apikey=12345 [secret]\""
    assert masked[9].text == TEXTS[9]


def test_random_strings_are_told_from_identifiers(spark, small_dir):
    pick = random.Random(5)
    strings = ["".join(pick.choice(letters) for _ in range(pick.randint(24, 40))) for letters in
               (string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_lowercase + string.digits)
               for _ in range(60)]
    names = ["build_session_from_configuration", "current_committee_status", "getElementsByClassName",
             "internationalization", "user-profile-settings-page", "release-notes-2024-final", "com/example/project"]
    ratios = secrets.train(secrets.labelled_tokens(spark.read.parquet(f"{small_dir}/documents.parquet")))
    scores = (spark.createDataFrame([(name,) for name in strings + names], "token string")
              .select("token", secrets.randomness(F.col("token"), ratios).alias("score")).collect())
    passed = {row.token for row in scores if row.score >= secrets.THRESHOLD}
    assert len(passed & set(strings)) >= 0.95 * len(strings) and not passed & set(names)


def test_many_secrets_in_one_text(spark):
    # Made-up log lines, each with an invented password.
    line, times = "user=1 password=hunter22 é\n", 100_000
    rows = spark.createDataFrame([(1, line * times, "x"), (2, "clean", "y")], "doc_id long, text string, _spans string")
    began = time.monotonic()
    masked = {row.doc_id: row for row in secrets.without_secrets(rows).collect()}
    assert masked[1].text == line.replace("password=hunter22", "[secret]") * times
    assert (masked[1]["_spans"], masked[2].text, masked[2]["_spans"]) == ("x", "clean", "y")
    assert time.monotonic() - began < 60  # in proportion to the length; it took many minutes otherwise


def test_ordinary_strings_of_other_kinds_are_no_secrets(spark, small_dir):
    names = ["-" * 20, "_" * 24, "-" * 300, "------+----------+-------", "MAX_CONNECTION_POOL_SIZE_DEFAULT",
             "DATABASE_READ_TIMEOUT_SECONDS", "HTTP_STATUS_NOT_ACCEPTABLE", "2024-03-15_2024-04-15", "2019-11-30T23-59-59",
             "backup-2023-12-31-full", "/usr/local/share/applications", "src/main/resources/templates"]
    ratios = secrets.train(secrets.labelled_tokens(spark.read.parquet(f"{small_dir}/documents.parquet")))
    scores = (spark.createDataFrame([(name,) for name in names], "token string")
              .select("token", secrets.randomness(F.col("token"), ratios).alias("score")).collect())
    assert [tuple(row) for row in scores if row.score >= secrets.THRESHOLD] == []


def test_the_sample_of_ordinary_strings_has_all_sources(spark):
    rows = [(i, "prose" if i < 900 else "code", f"text{i}") for i in range(1000)]
    texts = [row.text for row in secrets.sample_of_sources(
        spark.createDataFrame(rows, "doc_id long, source string, text string"), 100).collect()]
    late = sum(int(text[4:]) >= 900 for text in texts)
    assert 70 <= len(texts) <= 130 and 30 <= late <= 70


def test_licenses(spark):
    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    for row in licenses.license_summary(licenses.license_matches(documents(spark))).collect():
        text = TEXTS[row.doc_id] or ""
        words, places, best = plain(text), [], 0.0
        for label, phrase in licenses.PHRASES:
            parts = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
        labels = {label for _, label in places}
        for label, template in licenses.TEMPLATES:
            sought, longest = set(plain(template)), licenses.STRETCH * len(plain(template))
            share = max(len(sought & set(words[i:i + longest])) / len(sought) for i in range(len(words) or 1))
            if share >= licenses.CONTAINMENT:
                labels.add(label)
                best = max(best, share)
        starts = [i for i, _ in places] or [None]
        assert tuple(row)[1:] == (len(words), len(places), min(starts), max(starts),
                                  ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), best)


def test_notices_run_across_lines_but_not_across_texts(spark):
    notices = {label: template for label, template in licenses.TEMPLATES if len(template) > 90}
    wrapped = ["/*\n" + "\n".join(f" * {line}" for line in textwrap.wrap(template, 50)) for template in notices.values()]
    scattered = " and so on ".join(["released", *["word"] * 9, "under", "the", *["word"] * 9, "mit", "license"])
    twice = f"First\n{notices['bsd']}\n{notices['bsd']}"
    halves = [notices["bsd"][:70], notices["bsd"][70:]]
    rows = licenses.license_matches(documents(spark, [*wrapped, scattered, twice, *halves]).coalesce(1)).collect()
    found = {row.doc_id: [tuple(notice) for notice in row.notices] for row in rows}
    assert [found[i] for i in range(len(notices))] == [[(label, 1, 1.0)] for label in notices]
    assert found[len(notices)] == [] and found[len(notices) + 1] == [("bsd", 1, 1.0), ("bsd", 2, 1.0)]
    assert found[len(notices) + 2] == found[len(notices) + 3] == []


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(1)
    for _ in range(300):
        count = pick.randint(1, 7)
        costs = [pick.choice([-3, -1, 0.5, 2, 4.5]) for _ in range(count)]
        edges = [(a, b, pick.choice([0.5, 1, 2])) for a, b in itertools.combinations(range(count), 2) if pick.random() < 0.4]

        def total(labels):
            return (sum(abs(c) for c, label in zip(costs, labels) if (c > 0) != bool(label))
                    + sum(c for a, b, c in edges if labels[a] != labels[b]))

        assert abs(total(main_text.minimum_cut(costs, edges))
                   - min(map(total, itertools.product([0, 1], repeat=count)))) < 1e-6


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A  title</h1><p>First &amp; <b>bold</b>\n text.<p>Second one.<div class="ad">Buy</div>
    <script>var t="</p>";</script><form><input>Name</form></article>
    <section id="comments"><article><p>I disagree.</p></article></section><footer>&copy; us</footer></body></html>"""
    bare = "<div>" + "".join(f"<p>A plain sentence number {i} without any telling elements around it.</p>" for i in range(5)) + "</div>"
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", bare), (5, "u", "<p" * 2000 + "\"" * 2000)]
    found = {r.page_id: r for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A title\nFirst & bold text.\nSecond one." and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[4].text.count("\n") == 4 and 5 in found


WEIGHTS = main_text.FIRST_WEIGHTS
STORY = "".join(f"<p>This is sentence number {i} of a story, which goes on for a while.</p>" for i in range(4))
STORY_TEXT = "\n".join(f"This is sentence number {i} of a story, which goes on for a while." for i in range(4))


def test_elements_around_the_whole_page_do_not_hide_its_text():
    menu, end = '<nav><a href="/">Home</a></nav>', "<footer>All rights reserved</footer>"
    for page in (f"<form>{menu}<article>{STORY}</article>{end}</form>", f"<form>{menu}<div>{STORY}</div>{end}</form>",
                 f'{menu}<div class="with-sidebar"><article>{STORY}</article></div>{end}',
                 f'{menu}<article class="post has-sidebar">{STORY}</article>{end}',
                 f'<div class="search">{menu}<article>{STORY}</article><div class="sidebar">Top</div></div>{end}'):
        assert main_text.main_text(page, WEIGHTS) == STORY_TEXT, page
    for other in (f'<div class="footer">{STORY}</div>', f'<section class="comments"><article>{STORY}</article></section>'):
        assert main_text.main_text(f"<article><p>Short news.</p></article>{other}", WEIGHTS) == "Short news."


def test_unclosed_elements_hide_only_their_own_text():
    for page in (f"<article><object data=a>{STORY}</article>", f"<video src=a>No<article>{STORY}</article><video>No</video>",
                 f"<article>{STORY}<button>Buy</article>", f"<article><video><p>No video</p></video>{STORY}</article>"):
        assert main_text.main_text(page, WEIGHTS) == STORY_TEXT, page
    formula = "<article><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert main_text.main_text(formula, WEIGHTS) == "So a=2 holds."


def test_siblings_share_a_parent():
    blocks = main_text.page_blocks("<body><article><p>A</p><p>B</p>c <i>d</i></article><ul><li>E<li>F</ul></body>")
    parents = {block.text: block.parent for block in blocks}
    assert parents["A"] == parents["B"] == parents["c d"] != parents["E"] == parents["F"]


def test_long_unclosed_markup():
    began = time.monotonic()
    for piece in ("<b>word ", "<svg>word ", "<p>A few words. ", "<li><a href=x>x</a>", "<div>word "):
        main_text.main_text(piece * (1_000_000 // len(piece)), main_text.FIRST_WEIGHTS)
    assert time.monotonic() - began < 60  # in proportion to the length; it took many minutes otherwise
